"""Settling downloads twice, and crawl pages with rows outside their result."""

from __future__ import annotations

import datetime
import json

from studyloom.operators import listings as L
from studyloom.plans.response_jobs import settle_downloads
from studyloom.sources.catalog import ALL_SCHEMAS, read_table
from conftest import data_dir, sorted_rows


def test_settling_again_adds_nothing(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path)
    first = sorted_rows(settle_downloads(spark, root, out).collect())
    files = read_table(spark, out, "files").count()
    assert files > 0
    assert sorted_rows(settle_downloads(spark, root, out).collect()) == first
    assert read_table(spark, out, "files").count() == files


def test_rows_at_the_root_name_no_crawled_study(spark):
    # Both pages are made up for the test.
    bodies = [{"result": {"rows": [{"idno": "A"}], "found": 9}}, {"rows": [{"idno": "B"}], "found": 9}]
    names = [f.name for f in ALL_SCHEMAS["responses"].fields]
    rows = [dict.fromkeys(names) | {
        "source": "crawl", "kind": "listing", "request_key": "all", "page_no": i, "page_size": 1, "query_rank": 0,
        "http_status": 200, "body": json.dumps(b), "fetched_at": datetime.datetime(2024, 1, i)} for i, b in enumerate(bodies, 1)]
    responses = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], ALL_SCHEMAS["responses"])
    assert L.page_cutoff(responses).count() == 2
    assert [r["study_key"] for r in L.catalog_listing(responses).collect()] == ["A"]
