"""Hand-written cases for the rules the catalog jobs apply.

All titles, bodies, pages and URLs below are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import pathlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studyloom.functions.text import extension, percent, strip
from studyloom.operators import classify as C
from studyloom.operators import downloads as D
from studyloom.operators import listings as L
from studyloom.operators import metadata as M
from studyloom.operators import pages as P
from studyloom.sources.catalog import ALL_SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def _responses(spark, rows):
    """rows: dicts with source, kind, request_key, body and optional fields."""
    fields = [f.name for f in ALL_SCHEMAS["responses"].fields]
    full = []
    for i, r in enumerate(rows):
        base = {"query_rank": None, "page_no": None, "page_size": None, "url": r.get("url", "u"),
                "http_status": 200, "error": None, "fetched_at": T0 + dt.timedelta(seconds=i)}
        base.update(r)
        full.append(tuple(base[f] for f in fields))
    return spark.createDataFrame(full, ALL_SCHEMAS["responses"])


# ---------------------------------------------------------------------------
# Subject classes

TOPIC_CASES = [
    ("School malaria trial", [], "86", "72"),
    ("Folk song archive", [], "86", "72"),
    ("Case studies", [], "64", "88"),
    ("Folklore", ["case studies"], "72", None),
    ("TB register", [], "72", None),
    ("Regional TB", [], "86", "72"),
    ("Sewage plants", [], "78", "84"),
    ("Health", [], "72", None),
    ("Folklore", ["diary", "solar"], "35", None),
    ("Livestock", [], "01", "72"),
    # A pattern that spans the description and the first keyword.
    ("Folklore", ["tb register"], "86", "72"),
]


def test_topic_rules(spark):
    projects = spark.createDataFrame(
        [(i, t, "Regional" if i == 10 else None) for i, (t, _, _, _) in enumerate(TOPIC_CASES)],
        "id bigint, title string, description string")
    kw = [(i * 10 + j, i, k) for i, (_, ks, _, _) in enumerate(TOPIC_CASES) for j, k in enumerate(ks)]
    keywords = spark.createDataFrame(kw, "id bigint, project_id bigint, keyword string")
    got = {r["id"]: r for r in C.topic_class(projects, keywords).collect()}
    for i, (title, _, primary, secondary) in enumerate(TOPIC_CASES):
        assert got[i]["primary_class"] == f"{primary}: {C.CLASS_NAMES[primary]}", title
        expected_secondary = None if secondary is None else f"{secondary}: {C.CLASS_NAMES[secondary]}"
        assert got[i]["secondary_class"] == expected_secondary, title


def test_topic_rules_match_joined_text(spark):
    """Matching keyword by keyword gives the same rule as matching the whole
    joined text, also with spaces and commas inside keywords."""
    titles = ["a", "Folk", "x dhs", "grade", "ies", "Census"]
    kws = ["", " tb ", "dhs", " school", "ies ", "studies", "lfs", "X,Y", "tb"]
    projects = spark.createDataFrame([(i, t, None) for i, t in enumerate(titles)],
                                     "id bigint, title string, description string")
    rows = [(i * 100 + j, i, kws[(i + j) % len(kws)]) for i in range(len(titles)) for j in range(4)]
    keywords = spark.createDataFrame(rows, "id bigint, project_id bigint, keyword string")
    got = {r["id"]: r["rule_no"] for r in C.topic_class(projects, keywords).collect()}
    for i, t in enumerate(titles):
        text = (t + " " + "" + " " + ", ".join(k for _, p, k in sorted(rows) if p == i)).lower()
        expected = next((n for n, rule in enumerate(C.DEFAULT_RULES, 1)
                         if any(p in text for p in rule.patterns)), None)
        assert got[i] == expected, t


# ---------------------------------------------------------------------------
# Project type

def test_project_type(spark):
    files = [
        (1, "qdpx", "FAILED_LOGIN_REQUIRED"),
        (2, "qdpx", "FAILED_TIMEOUT"), (2, "PDF ", "SUCCEEDED"),
        (3, "pdf", "SUCCEEDED"), (3, "nvp", "SUCCEEDED"),
        (4, "", "SUCCEEDED"),
        (5, "nvpx", "SUCCEEDED"),
        (6, "pdf", "SUCCESS"),
    ]
    projects = spark.createDataFrame([(i,) for i in range(7)], "id bigint")
    fdf = spark.createDataFrame([(n, p, f"f{n}", t, s) for n, (p, t, s) in enumerate(files)],
                                ALL_SCHEMAS["files"])
    got = {r["id"]: r["type"] for r in C.project_type(projects, fdf).collect()}
    assert got == {0: "NOT_A_PROJECT", 1: "NOT_A_PROJECT", 2: "QD_PROJECT", 3: "QDA_PROJECT",
                   4: "OTHER_PROJECT", 5: "OTHER_PROJECT", 6: "NOT_A_PROJECT"}
    aliased = C.project_type(projects, C.normalize_status(fdf))
    assert {r["id"]: r["type"] for r in aliased.collect()}[6] == "QD_PROJECT"


def test_normalize_status_is_exact(spark):
    files = spark.createDataFrame([(1, 1, "a", "pdf", "SUCCESS"), (2, 1, "b", "pdf", "success"),
                                   (3, 1, "c", "pdf", "SUCCESS ")], ALL_SCHEMAS["files"])
    got = [r["status"] for r in C.normalize_status(files).orderBy("id").collect()]
    assert got == ["SUCCEEDED", "success", "SUCCESS "]


# ---------------------------------------------------------------------------
# Download outcomes

def test_download_status(spark):
    cases = [(200, None, "SUCCEEDED"), (401, None, "FAILED_LOGIN_REQUIRED"),
             (403, None, "FAILED_LOGIN_REQUIRED"), (206, None, "FAILED_HTTP_206"),
             (404, None, "FAILED_HTTP_404"), (429, None, "FAILED_HTTP_429"),
             (500, None, "FAILED_HTTP_500"), (None, "timeout", "FAILED_TIMEOUT"),
             (200, "reset", "FAILED_HTTP_ERROR"), (None, "reset", "FAILED_HTTP_ERROR"),
             (None, None, "FAILED_HTTP_ERROR")]
    attempts = spark.createDataFrame(
        [(f"u{i}", f"p{i}", 1, s, e, T0) for i, (s, e, _) in enumerate(cases)],
        ALL_SCHEMAS["attempts"])
    got = {r["file_url"]: r["status"] for r in D.download_status(attempts).collect()}
    assert got == {f"u{i}": want for i, (_, _, want) in enumerate(cases)}


def test_latest_attempt_wins_even_when_late(spark):
    attempts = spark.createDataFrame([
        ("u", "p", 2, 200, None, T0),
        ("u", "p", 1, 500, None, T0 + dt.timedelta(days=1)),   # arrives late, lower number
        ("u", "p", 2, 200, None, T0),                           # exact repeat
    ], ALL_SCHEMAS["attempts"])
    assert D.latest_attempts(attempts).collect()[0]["status"] == "SUCCEEDED"


# ---------------------------------------------------------------------------
# Listing pages

def _listing(source, key, page_no, rows, total, page_size=2, status=200):
    body = {"result": {"rows": rows}} if source != "dataverse" else {"data": {"items": rows}}
    if total is not None:
        if source == "dataverse":
            body["data"]["total_count"] = total
        else:
            body["result"]["found"] = total
    return {"source": source, "kind": "listing", "request_key": key, "query_rank": 1,
            "page_no": page_no, "page_size": page_size, "http_status": status,
            "body": json.dumps(body) if status == 200 else None}


def test_page_cutoff(spark):
    def rows(n, start):
        return [{"idno": f"s{start + i}"} for i in range(n)]
    cases = {
        "a": ([2, 2, 2], 4, [1, 2]),
        "b": ([2, 1, 2], 9, [1, 2]),
        "c": ([2, None, 2], 6, [1]),
        "d": ([2, 2], None, [1]),
    }
    data = []
    for key, (sizes, total, _) in cases.items():
        for page_no, n in enumerate(sizes, 1):
            if n is None:
                data.append(_listing("search", key, page_no, [], total, status=500))
            else:
                data.append(_listing("search", key, page_no, rows(n, page_no * 10), total))
    kept = L.page_cutoff(_responses(spark, data)).collect()
    got = {}
    for r in kept:
        got.setdefault(r["request_key"], []).append(r["page_no"])
    assert {k: sorted(v) for k, v in got.items()} == {k: v[2] for k, v in cases.items()}


def test_search_listing_keys_and_positions(spark):
    body_rows = [{"idno": "", "id_no": "k1"}, {"title": "no key"}, {"study_idno": 7},
                 {"idno": 0, "id_no": "k3"}]
    data = [_listing("search", "q", 1, body_rows, 4, page_size=10)]
    got = [(r["pos"], r["study_key"]) for r in
           L.search_listing(_responses(spark, data)).orderBy("pos").collect()]
    assert got == [(0, "k1"), (2, "7"), (3, "k3")]


# ---------------------------------------------------------------------------
# Records from JSON

DETAIL = {"dataset": {"title": "", "name": "Demo panel", "notes": "Field notes", "lang": "fr",
                      "created": 0, "year_start": 2020,
                      "authoring_entity": [{"name": " Demo Unit "}, "Second Unit", {"name": ""}],
                      "keywords": [{"keyword": "wage"}, " diary "], "topics": [{"topic": "wage"}],
                      "access_conditions": ["Public", "Cite"]}}


def test_study_metadata(spark):
    data = [{"source": "search", "kind": "detail", "request_key": "demo", "body": json.dumps(DETAIL)}]
    r = M.study_metadata(_responses(spark, data)).collect()[0]
    assert (r["title"], r["description"], r["language"], r["doi"], r["upload_date"]) == (
        "Demo panel", "Field notes", "fr", None, "2020")
    assert r["authors"] == ["Demo Unit", "Second Unit"]
    assert r["keywords"] == ["wage", "diary", "wage"]
    assert r["license"] == "Public; Cite"


def test_dataset_metadata_and_files(spark):
    page = {"status": "OK", "data": {"total_count": 1, "items": [
        {"global_id": "doi:10.0000/XX/AB12", "name": "Life stories",
         "published_at": "2019-03-04T05:06:07Z", "authors": ["Demo Unit", {"name": "Dropped"}],
         "keywords": ["oral history", " "]}]}}
    files = {"status": "OK", "data": [
        {"restricted": True, "dataFile": {"id": 1, "filename": "a.sav"}},
        {"dataFile": {"id": 2, "filename": "b.DTA"}},
        {"dataFile": {"id": 3}}]}
    data = [dict(_listing("dataverse", "q", 1, [], None, page_size=10), body=json.dumps(page)),
            {"source": "dataverse", "kind": "file_list", "request_key": "doi:10.0000/XX/AB12",
             "body": json.dumps(files)}]
    responses = _responses(spark, data)
    r = M.dataset_metadata(responses).collect()[0]
    assert (r["title"], r["upload_date"], r["license"]) == ("Life stories", "2019-03-04", "CC0")
    assert r["authors"] == ["Demo Unit"] and r["keywords"] == ["oral history"]
    listed = L.file_listing(responses)
    plan = D.dataset_file_plan(listed, "https://dv.example.net", "dv").orderBy("pos").collect()
    assert [(p["file_name"], p["file_type"], p["status"]) for p in plan] == [
        ("a.sav", "sav", "FAILED_LOGIN_REQUIRED"), ("b.DTA", "dta", "FAILED_NO_DOWNLOAD_LINK"),
        ("file_3", "", None)]
    assert plan[2]["file_url"] == "https://dv.example.net/api/access/datafile/3"
    assert plan[2]["dest_path"] == "data/dv/doi_10.0000_XX_AB12/file_3"


# ---------------------------------------------------------------------------
# HTML pages

PAGE = """<title>Site</title><meta name="keywords" content="diary, ,letters">
<h1> </h1><h2>Life <b>stories</b></h2><p>Too short.</p><p>A longer paragraph that is never looked at.</p>
<span class="author">Demo Unit</span>
<a href="/f/guide.PDF?v=2">Guide</a>
<a href="/catalog/11/download/7" title="Codebook [1 MB]">x</a>
<a href="/catalog/11/download/7">Download</a>
<a href="/catalog/11/download/8"></a>
<script>var s = '<a href="/catalog/11/download/9">hidden</a>';</script>"""


def test_page_metadata_and_links(spark):
    pages = spark.createDataFrame([("https://site.example.org/s/1", "https://site.example.org/s/1",
                                    PAGE)], "request_key string, url string, body string")
    meta = P.page_metadata(pages, "site.example.org").collect()[0]
    assert (meta["title"], meta["description"], meta["keywords"]) == (
        "Lifestories", "", ["diary", "letters"])
    links = P.page_file_links(pages).collect()
    assert [(x["name"], x["extension"], x["url"]) for x in links] == [
        ("Guide", "pdf", "https://site.example.org/f/guide.PDF?v=2")]


def test_material_link_names(spark):
    data = [{"source": s, "kind": "materials", "request_key": "11",
             "url": "https://catalog.example.org/catalog/11/related-materials", "body": PAGE}
            for s in ("search", "crawl")]
    responses = _responses(spark, data)
    search = [r["name"] for r in P.material_links(responses, "search").orderBy("pos").collect()]
    assert search == ["Codebook.pdf", "7.pdf", "download.pdf"]
    crawl = P.dedup_links(P.material_links(responses, "crawl", ignore_case=True))
    assert [r["name"] for r in crawl.orderBy("pos").collect()] == ["Codebook.pdf", "8.pdf"]


def test_site_links_resolution(spark):
    seed = ('<a href=" /s/1 ">a</a><a href="s/2">b</a><a href="#top">t</a>'
            '<a href="https://other.example.com/?ref=site.example.org">x</a>'
            '<a href="mailto:info@elsewhere.example.com">m</a>')
    data = [{"source": "site", "kind": "seed", "request_key": "https://site.example.org/c/",
             "url": "https://site.example.org/c/", "body": seed}]
    got = sorted(r["url"] for r in P.site_links(_responses(spark, data), "site.example.org").collect())
    # The domain test is a substring test, so '#top' and 'mailto:' links
    # resolved under the page URL pass as well.
    assert got == ["https://other.example.com/?ref=site.example.org",
                   "https://site.example.org/c/#top",
                   "https://site.example.org/c/mailto:info@elsewhere.example.com",
                   "https://site.example.org/c/s/2", "https://site.example.org/s/1"]


# ---------------------------------------------------------------------------
# Formatting and string rules

def test_percent_rounding(spark):
    df = spark.createDataFrame([(1, 16), (430, 1518), (287, 1518), (132, 1518)], "n long, t long")
    got = [r[0] for r in df.select(percent("n", "t")).collect()]
    assert got == ["6.2", "28.3", "18.9", "8.7"]


_TEXT = st.text(alphabet=st.sampled_from(list("ab. /\t\n\x1c\x85\xa0 　x.Ωé")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(values=st.lists(_TEXT, min_size=1, max_size=20))
def test_strip_and_extension_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(strip("v").alias("s"), extension("v").alias("e")).collect()
    for v, r in zip(values, got):
        assert r["s"] == v.strip()
        assert r["e"] == pathlib.PurePosixPath(v).suffix.lower().lstrip(".") or v.rstrip("/") == ""


def test_class_label_split(spark):
    df = spark.createDataFrame([("01: Crop and animal production",), ("plain",), ("a: b: c",)], "c string")
    from studyloom.functions.text import class_code, class_name
    got = [(r[0], r[1]) for r in df.select(class_code("c"), class_name("c")).collect()]
    assert got == [("01", "Crop and animal production"), ("-", "plain"), ("a", "b: c")]


def test_file_status_summary_order(spark):
    files = spark.createDataFrame([(1, 1, "a", "", "b"), (2, 1, "b", "", "B"), (3, 1, "c", "", "b")],
                                  ALL_SCHEMAS["files"])
    from studyloom.operators.reports import file_status_summary
    got = [(r["status"], r["rank"], r["n_files"]) for r in
           file_status_summary(files).orderBy("rank").collect()]
    assert got == [("B", 1, 1), ("b", 2, 2)]
    assert files.select(F.count("*")).first()[0] == 3


def test_dataverse_pages_of_any_status_are_harvested(spark):
    from studyloom.operators import ingest as I

    def page(page_no, status, ids):
        body = {"status": status, "data": {"total_count": 6, "items": [
            {"global_id": f"doi:10.0/X{i}", "name": f"n{i}"} for i in ids]}}
        return {"source": "dataverse", "kind": "listing", "request_key": "q", "query_rank": 1,
                "page_no": page_no, "page_size": 2, "body": json.dumps(body)}
    responses = _responses(spark, [page(1, "OK", [1, 2]), page(2, "ERROR", [3, 4]),
                                   page(3, "OK", [5, 6])])
    listed = sorted(r["global_id"] for r in L.dataset_listing(responses).collect())
    assert listed == [f"doi:10.0/X{i}" for i in range(1, 7)]
    harvested = sorted(r["study_key"] for r in
                       I.profile_candidates(responses, "dataverse").collect())
    assert harvested == listed


def test_running_sum_across_blocks(spark):
    import random
    rng = random.Random(7)
    rows = [(g, n, rng.randint(0, 5)) for g in ("a", "b") for n in range(1, 40) if rng.random() < 0.8]
    df = spark.createDataFrame(rows, "g string, n int, v int")
    got = {(r["g"], r["n"]): r["s"] for r in
           L.running_sum(df, ["g"], "n", F.col("v"), "s", block=3).collect()}
    for g in ("a", "b"):
        total = 0
        for _, n, v in sorted(r for r in rows if r[0] == g):
            total += v
            assert got[(g, n)] == total


def test_page_cutoff_gaps(spark):
    def rows(n, start):
        return [{"idno": f"s{start}-{i}"} for i in range(n)]
    cases = {"no_first": [2, 3], "hole": [1, 2, 4, 5]}
    data = [_listing("search", key, p, rows(2, p), 100) for key, ps in cases.items() for p in ps]
    got = {}
    for r in L.page_cutoff(_responses(spark, data)).collect():
        got.setdefault(r["request_key"], []).append(r["page_no"])
    assert {k: sorted(v) for k, v in got.items()} == {"hole": [1, 2]}
