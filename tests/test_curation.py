"""Laws of the jobs that keep a catalog in order, and HTML as the standard parser reads it."""

from __future__ import annotations

import html
from html.parser import HTMLParser

from pyspark.sql import functions as F

from studyloom.functions import html as H
from studyloom.operators.curation import spot_check_sample
from studyloom.operators.ids import max_id, with_ids_above
from studyloom.plans import curation_jobs as K
from studyloom.sources.catalog import ALL_SCHEMAS, read_table
from conftest import data_dir, sorted_rows


def test_settling_again_adds_nothing(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path)
    first = sorted_rows(K.run_settled_files(spark, root, out).collect())
    assert len(first) > read_table(spark, root, "files").count()
    assert sorted_rows(K.run_settled_files(spark, root, out).collect()) == first


def test_largest_id_is_read_before_ids_are_given(spark):
    stored = spark.createDataFrame([(7,), (None,), (7,)], "id bigint")
    rows = spark.createDataFrame([("b",), (None,), ("a",)], "name string")
    numbered = with_ids_above(rows, [F.col("name")], max_id((stored, "id"), (stored.limit(0), "id")))
    assert "subquery" not in numbered._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, numbered.select("id", "name").collect())) == [(8, None), (9, "a"), (10, "b")]
    first = with_ids_above(rows.limit(1), [F.col("name")], max_id((stored.limit(0), "id")))
    assert [r["id"] for r in first.collect()] == [1]


def test_outcomes_are_appended_once(spark, tmp_path):
    """A made-up manifest with one file stored, one listed twice and one still pending."""
    manifest = [(1, 1, 0, "u/a", "a.pdf", "pdf", "data/a.pdf", None), (3, 1, 2, "u/c", "c.pdf", "pdf", "data/c.pdf", None)]
    manifest += [(2, 1, 1, "u/b", "b.pdf", "pdf", "data/b.pdf", "FAILED_TIMEOUT")] * 2
    tables = {"manifest": manifest, "stored_paths": [("data/a.pdf",)], "files": [(9, 1, "old.pdf", "pdf", "SUCCEEDED")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, ALL_SCHEMAS[name]).write.parquet(f"{tmp_path}/in/{name}")
    for _ in range(2):
        K.append_outcomes(spark, f"{tmp_path}/in", f"{tmp_path}/in", f"{tmp_path}/out")
        added = read_table(spark, f"{tmp_path}/out", "files").select("id", "status").collect()
        assert sorted(map(tuple, added)) == [(1, "SUCCEEDED"), (2, "FAILED_TIMEOUT"), (2, "FAILED_TIMEOUT")]


def test_sample_depends_on_seed_and_ids_only(spark):
    root = data_dir("sf0.001")
    draw = lambda seed, projects: sorted(r["id"] for r in spot_check_sample(
        projects, read_table(spark, root, "keywords"), 20, seed).collect())
    projects = read_table(spark, root, "projects")
    assert len(set(draw(1, projects))) == 20
    assert draw(1, projects) == draw(1, projects.repartition(7, "title"))
    assert draw(1, projects) != draw(2, projects)


def test_archive_records_hold_every_child_row_once(spark):
    root = data_dir("sf0.001")
    records = K.run_archive_records(spark, root).cache()
    ids = read_table(spark, root, "projects").select(F.col("id").alias("project_id"))
    assert records.count() == ids.count()
    for column, table in {"keywords": "keywords", "persons": "person_role", "licenses": "licenses"}.items():
        rows = read_table(spark, root, table).join(ids, "project_id").count()
        assert records.agg(F.sum(F.size(column))).first()[0] == rows
    assert records.where("exists(files, f -> f.dest_path is null)").isEmpty()
    records.unpersist()


# Anchors made up for the test.
ANCHORS = ['<a title="a > b" href="/gt.pdf">x</a>', '<a title="see href=x.pdf" href="/real.pdf">x</a>',
           "<a href='/it\"s.pdf' >x</a>", "<a class=b href=/plain.pdf>x</a>", "<A HREF = '/up.pdf'>x</A>",
           '<a href="/a.pdf?x=1&amp;y=&eacute;">x</a>', "<a href>x</a>", '<a data-href="/no.pdf">x</a>']
TEXTS = ["caf&eacute; &ndash; 1&#8217;s &#x2019; &amp;lt; &#146; &#128512;", "a & b &unknown; &#0; &;", "", "&lt;b&gt; &copy;"]


def test_anchors_read_like_the_standard_parser(spark):
    class Links(HTMLParser):
        def handle_starttag(self, tag, attrs):
            found = dict(attrs)
            self.href = (found["href"] or "") if "href" in found else None

    def expected(text):
        parser = Links()
        parser.feed(text)
        return parser.href

    rows = spark.createDataFrame([(a,) for a in ANCHORS], "a string")
    got = rows.select("a", H.attribute(H.open_tag(H.anchors(F.col("a"))[0]), "href").alias("href")).collect()
    assert {r["a"]: r["href"] for r in got} == {a: expected(a) for a in ANCHORS}


def test_references_decode_like_the_standard_library(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = {r["t"]: r["d"] for r in rows.select("t", H.decode_entities(F.col("t")).alias("d")).collect()}
    assert got == {t: html.unescape(t) for t in TEXTS}
