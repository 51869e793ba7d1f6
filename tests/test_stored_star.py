"""Tests that checks and reports give the same results on a built warehouse as on its feeds."""

import pytest

from larder.plans.build import build_warehouse
from larder.queries import QUERIES
from larder.sources.feeds import Feeds
from larder.storage.warehouse import Warehouse


@pytest.fixture(scope="module")
def root(spark, messy_dir, tmp_path_factory) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    build_warehouse(warehouse, Feeds.in_folder(spark, messy_dir))
    return warehouse.root


def test_report_reads_only_stored_fact_table(spark, root):
    files = QUERIES["category_sales_rollup"](spark, root).inputFiles()
    assert files
    assert all("/core/order_item_fact/" in file for file in files)


def test_full_build_has_no_overlapping_scd_versions(spark, root):
    assert QUERIES["check_scd_versions"](spark, root).isEmpty()
