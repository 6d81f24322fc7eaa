"""CSV export: a header, every value read back as written, empty tables
skipped. The rows are made up for the test."""

from __future__ import annotations

import os
import tempfile

from studyloom.sources.catalog import (CATALOG_TABLES, CSV_READ_OPTIONS, SCHEMAS, Catalog,
                                       export_csv)

ODD_VALUES = ['plain', 'comma, inside', 'quote " inside', '"quoted"', 'line\nbreak',
              'crlf\r\nbreak', 'tab\there', '  outer spaces  ', 'São Tomé', 'Ελληνικά', '']


def test_csv_round_trip(spark):
    keywords = spark.createDataFrame([(i, 1, v) for i, v in enumerate(ODD_VALUES)],
                                     SCHEMAS["keywords"])
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in CATALOG_TABLES}
    empty["keywords"] = keywords
    out = tempfile.mkdtemp(prefix="export-")
    written = {r["table_name"]: r["rows_written"] for r in
               export_csv(Catalog(**empty), out).collect()}
    assert written["keywords"] == len(ODD_VALUES) and written["files"] == 0
    assert sorted(os.listdir(out)) == ["keywords"]
    back = spark.read.options(**CSV_READ_OPTIONS).schema(SCHEMAS["keywords"]).csv(
        f"{out}/keywords")
    assert back.columns == ["id", "project_id", "keyword"]
    got = {r["id"]: r["keyword"] for r in back.collect()}
    for i, v in enumerate(ODD_VALUES):
        assert got[i] == (v if v != "" else None)


def test_partitioned_responses_are_pruned(spark):
    from conftest import data_dir
    from studyloom.operators.listings import latest_usable
    from studyloom.sources.catalog import land_responses, read_table
    out = tempfile.mkdtemp(prefix="landed-")
    land_responses(read_table(spark, data_dir("sf0.001"), "responses"), f"{out}/responses")
    landed = read_table(spark, out, "responses")
    assert landed.count() == read_table(spark, data_dir("sf0.001"), "responses").count()
    plan = latest_usable(landed, "search", "detail")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(source" in plan and "(source#" in plan


def test_display_name(spark):
    from studyloom.functions.text import display_name
    df = spark.createDataFrame([("nada_archive",), ("dv_commons",)], "name string")
    got = [r[0] for r in df.select(display_name("name", {"dv_commons": "Dataverse Commons"})).collect()]
    assert got == ["Nada Archive", "Dataverse Commons"]
