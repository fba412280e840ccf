"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duck_connection
from tidemark.plans import catalog
from tidemark.plans.reference_sql import reference_sql

QUERIES = {
    "parse_file_names": catalog.parse_file_names_query,
    "select_new_files": catalog.select_new_files_query,
    "type_sales_rows": catalog.type_sales_rows_query,
    "filter_valid_sales": catalog.filter_valid_sales_query,
    "dedup_sales": catalog.dedup_sales_query,
    "clean_seller_register": catalog.clean_seller_register_query,
    "clean_product_register": catalog.clean_product_register_query,
    "orphan_seller_ids": catalog.orphan_seller_ids_query,
    "orphan_product_ids": catalog.orphan_product_ids_query,
}

SQL = reference_sql()


def query_for(name):
    return QUERIES.get(name) or getattr(catalog, name)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    path = str(data_dir / request.param)
    return path, duck_connection(path)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, folder, name):
    path, con = folder
    problem = diff(query_for(name)(spark, path), con, SQL[name])
    assert problem is None, problem
