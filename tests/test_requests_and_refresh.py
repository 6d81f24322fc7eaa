"""What to fetch next, and catalogs refreshed from what was fetched.

A small made-up server answers every request until none is left; its responses then fill
a small made-up catalog."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from studyloom.operators import ingest as I
from studyloom.operators import listings as L
from studyloom.plans import harvest_jobs as H
from studyloom.plans import refresh_jobs as R
from studyloom.session import step_writer
from studyloom.sources.catalog import ALL_SCHEMAS, read_table
from studyloom.sources.versions import current_version, publish, stored_version
from studyloom.streaming import harvest_stream as HS

from conftest import data_dir, sorted_rows
from test_listings_brute_force import _latest_usable, kept_pages, row_key, usable
from test_records_brute_force import CATALOG_BASE, DV_BASE, _crawl_last, _numeric, _search_winners, _site_links

SITE = "https://qual.example.edu"


def _ended(rows, source, key, pages) -> bool:
    """Whether the last kept page of a query was short or reached the total."""
    copies = [r for r in rows if (r["source"], r["kind"], r["request_key"], r["page_no"]) == (source, "listing", key, pages[-1][0])]
    size = max(copies, key=lambda r: (r["fetched_at"], r["body"] or ""))["page_size"] or 0
    keys = [row_key(source, x) for _, _, found, _ in pages for x in found]
    named = [k for k in keys if k is not None]
    counted = {"search": len(named), "crawl": len(set(named)), "dataverse": len(keys)}[source]
    return len(pages[-1][2]) < size or counted >= (pages[-1][3] or 0)


def _expected(rows, projects) -> list[tuple]:
    stored = {p["project_url"] for p in projects}
    wanted, kept = set(), kept_pages(rows)
    for source, key in {(r["source"], r["request_key"]) for r in rows if r["kind"] == "listing"}:
        pages = kept.get((source, key))
        if not (pages and _ended(rows, source, key, pages)):
            wanted.add((source, "listing", key, pages[-1][0] + 1 if pages else 1))
    for source, studies in (("search", _search_winners(rows)), ("crawl", _crawl_last(rows))):
        for key, row in studies.items():
            if f"{CATALOG_BASE}/{key}" not in stored:
                wanted.add((source, "detail", key, None))
                number = _numeric(row.get("id") or (row.get("nid") if source == "search" else None))
                if number is not None:
                    wanted.add((source, "materials", str(number), None))
    for (source, _), pages in kept.items():
        for key in {row_key(source, x) for _, _, found, _ in pages for x in found} - {None} if source == "dataverse" else ():
            if f"{DV_BASE}/dataset.xhtml?persistentId={key}" not in stored:
                wanted.add((source, "file_list", key, None))
    wanted |= {(r["source"], "seed", r["request_key"], None) for r in rows if r["kind"] == "seed"}
    wanted |= {("site", "page", url, None) for url in set(_site_links(rows)) - set(_latest_usable(rows, "site", "seed")) - stored}
    landed: dict = {}
    for r in sorted(rows, key=lambda r: (r["fetched_at"], usable(r), r["body"] or "")):
        request = (r["source"], r["kind"], r["request_key"], r["page_no"])
        # The latest copy of a listing page decides, any usable one of all else.
        landed[request] = usable(r) or (r["kind"] != "listing" and landed.get(request, False))
    return [(*w, "failed" if w in landed else "missing") for w in wanted if not landed.get(w)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_requests_equal_plain_version(spark, scale):
    folder = data_dir(scale)
    rows, projects = (pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in ("responses", "projects"))
    got = H.run_metadata_requests(spark, folder)
    assert got.columns == ["source", "kind", "request_key", "page_no", "reason"]
    assert sorted_rows(got.collect()) == sorted_rows(_expected(rows, projects))


# ---------------------------------------------------------------------------
# The made-up server

STUDIES = {"search": ["S1", "S2", "S3"], "crawl": ["S3", "C1"], "dataverse": ["doi:1/A", "doi:1/B"]}


def answer(source: str, kind: str, key: str, page_no: int | None) -> str:
    if kind == "listing":
        names = STUDIES[source][2 * (page_no - 1):2 * page_no]
        total = len(STUDIES[source]) + (source == "crawl")  # says too much, so an empty page ends the query
        if source == "dataverse":
            return json.dumps({"status": "OK", "data": {"items": [{"global_id": n, "name": n} for n in names], "total_count": total}})
        return json.dumps({"result": {"rows": [{"idno": n, "id": int(n[1:]), "title": n} for n in names], "found": total}})
    if kind == "detail":
        return json.dumps({"dataset": {"title": f"Title of {key}", "keywords": ["school"], "license": "CC BY"}})
    if kind == "materials":
        return f'<a href="/download/{key}" title="interviews.qdpx">Download</a>'
    if kind == "file_list":
        return json.dumps({"status": "OK", "data": [{"dataFile": {"id": 7, "filename": "talk.pdf"}}]})
    if kind == "seed":
        return f'<a href="{SITE}/study-1">One</a> <a href="{SITE}/known">Known</a>'
    return "<h1>A study</h1><p>About hospitals and the people who work in them.</p>"


def _row(source, kind, key, page_no, minute, status=200):
    listing = kind == "listing"
    return (source, kind, key, 1 if listing else None, page_no, 2 if listing else None, key if kind in ("seed", "page") else f"{SITE}/api",
            status, None, answer(source, kind, key, page_no) if status == 200 else None,
            dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute))


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    """A catalog with one stored project, and responses fetched as asked."""
    root = str(tmp_path_factory.mktemp("world"))
    when = dt.datetime(2023, 1, 1)
    project = (10, "q", 1, "u", f"{SITE}/known", None, "Known study", "", "en", None, None, when, "f", "p", None, "SCRAPING")
    tables = {
        "projects": [project],
        # What a deleted project left behind, under the next free id.
        "keywords": [(1, 11, "hospital"), (2, 10, "energy")],
        "files": [(5, 11, "old.qdpx", "qdpx", "SUCCEEDED")],
        # An earlier harvest's download that has arrived by now.
        "manifest": [(6, 10, 0, f"{SITE}/a.pdf", "a.pdf", "pdf", "data/a.pdf", None)],
        "stored_paths": [("data/a.pdf",)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, ALL_SCHEMAS[name]).write.parquet(f"{root}/{name}")
    # At first every listing query and the seed page failed.
    asked = [("search", "listing", "q", 1), ("crawl", "listing", "all", 1), ("dataverse", "listing", "dq", 1), ("site", "seed", SITE, None)]
    rows, rounds, answered = [_row(*a, 0, status=500) for a in asked], [], set()
    for minute in range(1, 9):
        spark.createDataFrame(rows, ALL_SCHEMAS["responses"]).write.mode("append").parquet(f"{root}/responses")
        requests = [tuple(r) for r in H.run_metadata_requests(spark, root).collect()]
        rounds.append(requests)
        if not requests:
            break
        assert not answered & {r[:4] for r in requests}, "an answered request came back"
        answered |= {r[:4] for r in requests}
        rows = [_row(*r[:4], minute) for r in requests]
    return root, rounds


def test_fetching_ends_when_all_is_answered(world):
    _, rounds = world
    assert {r[4] for r in rounds[0]} == {"failed"} and len(rounds[0]) == 4
    assert rounds[-1] == []
    asked = {r[:3] for requests in rounds for r in requests}
    assert {("search", "detail", "S3"), ("crawl", "detail", "C1"), ("crawl", "materials", "1"), ("dataverse", "file_list", "doi:1/B"),
            ("site", "page", f"{SITE}/study-1")} <= asked
    assert ("site", "page", f"{SITE}/known") not in asked
    assert {r for requests in rounds for r in requests if r[:2] == ("crawl", "listing")} == {
        ("crawl", "listing", "all", 1, "failed"), ("crawl", "listing", "all", 2, "missing")}


def _projects(spark, out):
    version = current_version(spark, out)
    return version and {r["project_url"]: r for r in R.labelled_projects(spark, version).collect()}


def test_refresh(spark, world, tmp_path, monkeypatch):
    root, _ = world
    out = str(tmp_path / "catalog")
    # A run that stops before its last step publishes nothing.
    with monkeypatch.context() as m:
        m.setattr(R, "publish", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            R.refresh_catalog(spark, root, root, out)
    assert current_version(spark, out) is None

    R.refresh_catalog(spark, root, root, out)
    first = _projects(spark, out)
    new = {url for url, r in first.items() if r["is_new"]}
    assert new == {f"{CATALOG_BASE}/{s}" for s in ("S1", "S2", "S3", "C1")} | {
        f"{DV_BASE}/dataset.xhtml?persistentId={d}" for d in STUDIES["dataverse"]} | {f"{SITE}/study-1"}
    known = first[f"{SITE}/known"]
    assert (known["title"], known["type"], known["primary_class"][:2]) == ("Known study", "QD_PROJECT", "35")
    # No new project takes over what the deleted one left behind.
    assert 11 not in {r["id"] for r in first.values()}
    assert {r["type"] for url, r in first.items() if r["is_new"]} == {"NOT_A_PROJECT"}
    assert first[f"{CATALOG_BASE}/S1"]["primary_class"][:2] == "85"

    # One of the planned downloads arrives; its project changes type, and nothing else does.
    version = current_version(spark, out)
    plan = version.table(spark, "manifest").filter(F.col("file_name") == "interviews.qdpx").orderBy("file_id").first()
    later = str(tmp_path / "inputs")
    read_table(spark, root, "responses").write.parquet(f"{later}/responses")
    spark.createDataFrame([("data/a.pdf",), (plan["dest_path"],)], ALL_SCHEMAS["stored_paths"]).write.parquet(f"{later}/stored_paths")
    R.refresh_catalog(spark, later, root, out)
    second = _projects(spark, out)
    changed = {r["id"]: r["type"] for url, r in second.items() if r["type"] != first[url]["type"]}
    assert changed == {plan["project_id"]: "QDA_PROJECT"}
    assert {r["is_new"] for r in second.values()} == {False}
    columns = [c for c in known.__fields__ if c not in ("is_new", "type")]
    assert sorted_rows([r[c] for c in columns] for r in first.values()) == sorted_rows([r[c] for c in columns] for r in second.values())
    latest = current_version(spark, out)
    assert latest.number == 2
    for name in ("files", "keywords", "person_role", "licenses", "manifest"):
        rows = latest.table(spark, name)
        key = "file_id" if name == "manifest" else "id"
        assert rows.count() == rows.select(key).distinct().count() >= version.table(spark, name).count()
    report = spark.read.parquet(f"{latest.folders['report'][0]}/type_distribution").collect()
    assert sum(r["n_projects"] for r in report) == len(second)


def test_publishing_twice_from_one_version_fails(spark, world, tmp_path):
    root, _ = world
    start = stored_version(spark, root)
    assert publish(spark, str(tmp_path), start).number == 1
    with pytest.raises(RuntimeError, match="another version"):
        publish(spark, str(tmp_path), start)
    # A list that was left half written is not a version, and its number is not used again.
    spark.range(1).write.parquet(f"{tmp_path}/_versions/2/half")
    assert publish(spark, str(tmp_path), current_version(spark, str(tmp_path))).number == 3


def test_late_detail_plans_one_study_again(spark, world, tmp_path):
    root, _ = world
    late = (F.col("kind") == "detail") & (F.col("request_key") == "S1")
    responses = read_table(spark, root, "responses")
    for name in ("projects", "keywords", "files", "manifest", "stored_paths"):
        read_table(spark, root, name).write.parquet(f"{tmp_path}/{name}")
    out = str(tmp_path / "out")
    for part in (responses.filter(~late), responses.filter(late)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/responses")
        HS.start_harvest_stream(HS.read_stream_responses(spark, str(tmp_path)), str(tmp_path), str(tmp_path), out,
                                f"{out}/_checkpoint").awaitTermination()
    snapshots = spark.read.parquet(f"{out}/_snapshots").orderBy("number").collect()
    assert len(snapshots) == 2
    touched = spark.read.parquet(f"{snapshots[1]['stage']}/_planned/touched").collect()
    assert [r["project_url"] for r in touched] == [f"{CATALOG_BASE}/S1"]
    H.harvest(spark, root, root, str(tmp_path / "batch"))
    for name in ("projects", "keywords", "person_role", "licenses", "manifest", "files"):
        streamed, batch = (sorted_rows(read_table(spark, folder, name).collect()) for folder in (snapshots[1]["path"], str(tmp_path / "batch")))
        assert streamed == batch, name


def _small_responses(spark, folder):
    """A listing of one study and its page of materials, both made up for the test."""
    at = dt.datetime(2024, 5, 1)
    listing = json.dumps({"result": {"found": 1, "rows": [{"idno": "S1", "id": 5, "title": "Diaries"}]}})
    page = '<a href="/index.php/catalog/5/download/1" title="Guide">Guide</a>'
    rows = [("search", "listing", "diary", 1, 1, 100, f"{CATALOG_BASE}?sk=diary", 200, None, listing, at),
            ("search", "materials", "5", None, None, None, f"{CATALOG_BASE}/5/related-materials", 200, None, page, at)]
    spark.createDataFrame(rows, ALL_SCHEMAS["responses"]).write.parquet(f"{folder}/responses")
    return spark.read.parquet(f"{folder}/responses")


def test_file_plan_parses_each_page_once(spark, tmp_path):
    responses = _small_responses(spark, tmp_path)
    projects, attempts, stored = (spark.createDataFrame([], ALL_SCHEMAS[n]) for n in ("projects", "attempts", "stored_paths"))
    _, plan = I.plan_harvest(responses, projects, attempts, stored, ("search",), materialize=step_writer(spark, f"{tmp_path}/steps"))
    # What the pages list was written before, so the plan reads no response again.
    assert not [f for f in plan.inputFiles() if f"{tmp_path}/responses" in f]
    assert [r["file_name"] for r in plan.collect()] == ["Guide.pdf"]


def test_responses_are_read_once_for_all_new_studies(spark, tmp_path):
    """Made-up responses that come twice, and once more without their request."""
    rows = _small_responses(spark, tmp_path)
    responses = rows.union(rows).union(rows.withColumn("request_key", F.lit(None).cast("string")))
    projects, attempts, stored = (spark.createDataFrame([], ALL_SCHEMAS[n]) for n in ("projects", "attempts", "stored_paths"))
    write, readers = step_writer(spark, f"{tmp_path}/steps"), []

    def step(rows, name):
        readers.extend([name] * any(f"{tmp_path}/responses" in f for f in rows.inputFiles()))
        return write(rows, name)

    records, plan = I.plan_harvest(responses, projects, attempts, stored, ("search", "site"), materialize=step)
    assert readers == ["pages", "site_responses", "answers"]
    assert sorted(r["title"] for r in records.collect()) == ["Blocked site", "Diaries"]
    assert sorted(r["file_name"] for r in plan.collect()) == ["Guide.pdf", "site_blocked"]


def test_listing_queries_are_cut_once_for_all_sources(spark, tmp_path):
    responses = _small_responses(spark, tmp_path)
    write, read = step_writer(spark, f"{tmp_path}/steps"), {}

    def step(rows, name):
        read[name] = {f.split("/")[-2] for f in rows.inputFiles()}
        return write(rows, name)

    candidates = I.all_candidates(responses, ("search", "crawl", "dataverse"), pages=step(L.listing_pages(responses), "pages"), materialize=step)
    assert "Window" not in candidates._jdf.queryExecution().optimizedPlan().toString()
    assert read["kept_pages"] == {"page_summary"}, "the rows of a page are read for its summary only"
    assert [r["study_key"] for r in candidates.collect()] == ["S1"]


def test_pages_kept_at_once_are_those_kept_by_source(spark, tmp_path):
    """Made-up listings: full, short, failed, missing and repeated pages, and some without a query."""
    rows = []
    for source in STUDIES:
        for query in ("a", "b", None):
            pages = {"a": (1, 1, 2, 4), "b": (2,), None: (1, 2)}[query]
            rows += [_row(source, "listing", query, page, minute) for minute, page in enumerate(pages)]
        rows.append(_row(source, "listing", "c", 1, 0, status=500))
        rows.append(_row(source, "listing", "d", None, 0, status=500))
    responses = spark.createDataFrame(rows, ALL_SCHEMAS["responses"])
    kept = L.kept_pages(responses, tuple(STUDIES), step_writer(spark, str(tmp_path)))
    for source in STUDIES:
        columns = ["request_key", "page_no", "pos", "study_key"]
        alone, at_once = (sorted_rows(L.kept_rows(given, source).select(*columns).collect()) for given in (responses, kept))
        assert alone == at_once and {r[0] for r in alone} == {"a"}


def test_repeated_responses_land_once(spark, tmp_path):
    rows = _small_responses(spark, tmp_path)
    landed, listing = f"{tmp_path}/landed", rows.filter("kind = 'listing'")
    HS.land_responses(spark, listing.union(listing), landed, f"{tmp_path}/1", 0)
    HS.land_responses(spark, rows.union(rows), landed, f"{tmp_path}/2", 1)
    got = spark.read.parquet(landed)
    assert sorted_rows(got.select(*rows.columns).collect()) == sorted_rows(rows.collect())
    assert sorted(map(tuple, got.select("_after_snapshot", "kind").collect())) == [(0, "listing"), (1, "materials")]
