"""Files that report the same sales again, found by their lines and not by their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.components import components
from tidemark.session import scratch_path

#: What makes two lines the same sale, whoever reports it and for which month.
SALE = ("order_id", "product_id", "quantity", "amount", "status", "sale_date")


def repeated_file_groups(valid: DataFrame) -> DataFrame:
    """One row per file that shares a line with another file, with its group: all files linked through shared lines.

    valid: typed lines that pass the row rules. ``lines`` counts a file's
    different lines and ``repeated_lines`` those that another file holds too. Each
    file of a line is linked to the line's first one only, so a line that
    thousands of files repeat gives as many links and not their square.
    """
    spark = valid.sparkSession
    path = scratch_path(spark, "lines-by-file")
    # A line is known by two hashes, 128 bits together, which keeps the shuffles small.
    line = [F.xxhash64(F.lit(seed), *SALE).alias(f"line{seed}") for seed in (1, 2)]
    valid.select("source_file", *line).distinct().write.parquet(path)
    held = spark.read.parquet(path)
    shared = held.groupBy("line1", "line2").agg(F.min("source_file").alias("first"), F.max("source_file").alias("last")).filter("first < last")
    repeated = held.join(shared, ["line1", "line2"]).groupBy("source_file", "first").agg(F.count("*").alias("repeated"))
    path = scratch_path(spark, "file-links")
    repeated.write.parquet(path)
    repeated = spark.read.parquet(path)

    members = components(repeated.select(F.col("source_file").alias("a"), F.col("first").alias("b")))
    sizes = members.groupBy("least").agg(F.count("*").alias("group_files"))
    lines = held.groupBy("source_file").agg(F.count("*").alias("lines"))
    counts = lines.join(repeated.groupBy("source_file").agg(F.sum("repeated").alias("repeated_lines")), "source_file")
    return (
        members.join(sizes, "least")
        .join(counts, F.col("node") == F.col("source_file"))
        .select(F.col("node").alias("file_name"), F.col("least").alias("group_file"), "group_files", "lines", "repeated_lines")
    )
