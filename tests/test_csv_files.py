"""CSV files held as a table or a folder give the rows that Python's csv module reads from their bytes."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter

import pytest

from tidemark.plans import catalog
from tidemark.schemas import REGISTER_FILES, REQUIRED_COLUMNS, SALE_VALUE_COLUMNS, SALES_FILE_PATTERN

HEADER = b"order_id,product_id,quantity,amount,status,sale_date"

# Made-up files, each odd in its own way.
ODD = {
    "1_2025_01_sales.csv": b"\xef\xbb\xbf" + HEADER + b",note\r\nA1,7,1,9.90,completed,2025-01-02,\"x, \"\"y\"\"\"\r\n\r\nA2,7\r\n",
    "1_2025_02_sales.csv": b'"sale_date","status","amount","quantity","product_id","order_id"\n2025-02-01,completed,5,1,8,"B1",surplus',
    "1_2025_03_sales.csv": HEADER + b",note\nC1,7,1,9.90,completed,2025-03-02,caf\xe9 bom\n",
    "1_2025_04_sales.csv": HEADER + b",note,note\nD1,7,1,9.90,completed,2025-04-02,a,b\n",
    "1_2025_05_sales.csv": HEADER + b",amount\nE1,7,1,9.90,completed,2025-05-02,1\n",
    "1_2025_06_sales.csv": HEADER + b",Discount,warehouse\nF1,7,1,9.90,completed,2025-06-02,1,W9\n",
    "1_2025_07_sales.csv": HEADER,
    "_1_2025_08_sales.csv": HEADER + b"\nG1,7,1,9.90,completed,2025-08-02\n",
    "1_2025_09_sales.csv": b"",
    "1_2025_10_sales.csv": None,
}


def plain_rows(name: str, content: bytes | None) -> tuple[str, list[tuple]]:
    """The outcome of a file and its rows."""
    match = re.match(SALES_FILE_PATTERN, name)
    if not match or not 1 <= int(match[3]) <= 12:
        return "invalid_filename_pattern", []
    if content is None:
        return "read_error", []
    lines = content.decode("utf-8", "replace").removeprefix("\ufeff").split("\n")
    parsed = [next(csv.reader([line.removesuffix("\r")]), []) for line in lines]
    names = parsed[0]
    if any(names.count(c) != 1 for c in REQUIRED_COLUMNS):
        return "missing_required_columns", []
    places = [names.index(c) if names.count(c) == 1 else 10**6 for c in SALE_VALUE_COLUMNS]
    rows = [tuple((r[p] or None) if p < len(r) else None for p in places) for r in parsed[1:] if r]
    return "valid", [(*r, int(match[1]), int(match[2]), int(match[3]), name) for r in rows]


def table(spark, files):
    rows = [(name, dt.datetime(2025, 12, 1), None if content is None else bytearray(content)) for name, content in files.items()]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp, content binary")


@pytest.fixture(scope="module", params=["made up", "odd", "sf0.001"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param != "made up":
        return str(data_dir / request.param)
    path = tmp_path_factory.mktemp("csv")
    table(spark, ODD).write.parquet(str(path / "csv_files.parquet"))
    return str(path)


def test_table_of_files(spark, folder):
    files = {r["file_name"]: r["content"] for r in spark.read.parquet(f"{folder}/csv_files.parquet").collect()}
    wanted = {n: plain_rows(n, c) for n, c in files.items() if n.endswith(".csv") and n not in REGISTER_FILES}
    loaded = Counter(tuple(r)[:-1] for r in catalog.csv_landing_ingest(spark, folder).collect())
    assert loaded == Counter(row for _, rows in wanted.values() for row in rows)
    audit = {r["file_name"]: (r["outcome"], r["row_count"]) for r in catalog.csv_folder_audit(spark, folder).collect()}
    assert audit == {n: (outcome, len(rows) if outcome == "valid" else None) for n, (outcome, rows) in wanted.items()}
