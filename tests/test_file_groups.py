"""Groups of files that repeat each other's lines, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.operators.file_groups import SALE, repeated_file_groups
from tidemark.plans import catalog


def plain_groups(lines):
    """lines: (file, sale) pairs. file -> (group file, files in the group, lines, repeated lines)."""
    files, holders = defaultdict(set), defaultdict(set)
    for file, sale in lines:
        files[file].add(sale)
        holders[sale].add(file)
    found = {}
    for file in files:
        group, reached = {file}, [file]
        while reached:
            new = set().union(*(holders[sale] for sale in files[reached.pop()])) - group
            group |= new
            reached += new
        if len(group) > 1:
            found[file] = (min(group), len(group), len(files[file]), sum(len(holders[s]) > 1 for s in files[file]))
    return found


def as_dict(df):
    return {r["file_name"]: (r["group_file"], r["group_files"], r["lines"], r["repeated_lines"]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_groups_equal_plain_python(spark, data_dir, folder):
    path = str(data_dir / folder)
    valid = catalog.filter_valid_sales_query(spark, path)
    lines = [(r[0], tuple(r[1:])) for r in valid.select("source_file", *SALE).collect()]
    assert as_dict(catalog.repeated_file_groups(spark, path)) == plain_groups(lines)


def test_chains_and_files_of_their_own(spark):
    """Made-up files: each shares a line with the next one only; one file repeats just its own line."""
    lines = [(f"f{i:02d}", f"order {i + k}") for i in range(12) for k in (0, 1)] + [("alone", "x"), ("alone", "x")]
    sales = spark.createDataFrame(lines, "source_file string, order_id string")
    sales = sales.withColumns({c: F.lit(1) for c in SALE[1:]})
    found = as_dict(repeated_file_groups(sales))
    assert found == plain_groups(lines) and {v[:2] for v in found.values()} == {("f00", 12)}
    assert repeated_file_groups(sales.limit(0)).isEmpty()
