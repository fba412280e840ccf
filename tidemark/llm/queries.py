"""Named corpus jobs over the tables of a folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, encode, filter_audit, language_model, licenses, near_duplicates, pii, quality, resample, secrets, shards, simhash, whitening
from tidemark.llm.spans import base_spans, count_of, joined_spans
from tidemark.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def test_text_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = decontaminate.find_test_text(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
        "longest_match",
    )


test_text_in_documents.__test__ = False


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, with linked credential parts."""
    found = secrets.find_secrets(_table(spark, folder, "documents"), keep=["doc_id"])
    return found.select(
        "doc_id",
        *(count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in secrets.BASE),
        _sha256(base_spans("secrets", secrets.BASE)).alias("base_sha256"),
        joined_spans(F.col("secrets")).alias("spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shuffled corpus in 16 shards: where each document goes."""
    text = F.coalesce("text", F.lit(""))
    measured = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "_metadata",
    )
    return shards.assign_shards(measured).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the latest policy's verdict for each document."""
    ledger = quality.rule_ledger(_table(spark, folder, "documents"), keep=["doc_id"])
    base = quality.mask("1")
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("failed_bits").bitwiseAND(F.lit(base)) != 0).alias("base_failed"),
        quality.passes().alias("kept"),
        "failed_bits",
    )


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents that resembles those labelled good and not toxic.

    As large a share is kept as is good among the labelled documents.
    """
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").dropna()
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.agg(F.coalesce(F.avg(good.cast("double")), F.lit(1.0))).first()[0]
    chosen = labels.filter(good).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(resample.TARGET_ROWS)
    flagged = docs.join(F.broadcast(chosen.withColumn("good", F.lit(True))), "doc_id", "left")
    ratio = resample.fit_ratio(flagged, F.col("good"))
    path = scratch_path(spark, "weights")
    resample.log_weights(docs, ratio, keep=["doc_id"]).write.parquet(path)
    return resample.gumbel_top_k(spark.read.parquet(path), share, "doc_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence sentences in each document, and the licences they show."""
    found = licenses.recognise_licenses(_table(spark, folder, "documents"))
    return found.select("doc_id", "license_sentences", "licenses")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, with the further spans that the trees select."""
    found = pii.find_personal_data(_table(spark, folder, "documents"), keep=["doc_id"])
    return found.select(
        "doc_id",
        *(count_of(F.col("personal"), kind).alias(f"n_{kind}") for kind in pii.BASE),
        _sha256(base_spans("personal", pii.BASE)).alias("base_sha256"),
        joined_spans(F.col("personal")).alias("spans"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    encoded = encode.encode_texts(_table(spark, folder, "documents"), encode.public_tokenizer(), keep=["doc_id"], digests=True)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a bigram model; a tenth of them, by the check sum of their ids, is held out."""
    docs = _table(spark, folder, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10
    return language_model.score_texts(docs, fold != 0, keep=["doc_id"])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document is in, named by its least document, and its text's links."""
    classes = near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"), "doc_id")
    return classes.select("doc_id", "class_id", "n_links")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's eight leading components, scaled to unit variance, from entries in steps of 1/1024."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding"), 1024, 100_000).alias("vector"))
    return whitening.whiten(vectors, "vec_id", "vector")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the least document that links of nearly equal fingerprints lead to."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"), "doc_id")
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each step of each order of five corpus filters keeps and removes in each language, with labelled losses."""
    failed = filter_audit.failed_filters(_table(spark, folder, "documents"), "doc_id", "lang")
    labels = _table(spark, folder, "labels").groupBy(F.col("doc_id").alias("id"))
    judged = labels.agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    return filter_audit.filter_interactions(failed.join(judged, "id", "left"))
