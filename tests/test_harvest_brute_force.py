"""Harvested project rows against a plain-Python plan of the same studies:
values per source, the cuts, and ids numbered in listing order above the
catalog's largest id."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from studyloom.plans import harvest_jobs as H

from conftest import data_dir, sorted_rows
from test_listings_brute_force import _latest_usable, first_truthy, kept_pages, parse, row_key, text
from test_records_brute_force import CATALOG_BASE, DV_BASE


@pytest.fixture(scope="module")
def inputs():
    folder = data_dir("sf0.01")
    rows = pq.read_table(f"{folder}/responses.parquet").to_pylist()
    projects = pq.read_table(f"{folder}/projects.parquet").to_pylist()
    return folder, rows, projects


def _winners(rows, source):
    best = {}
    for (src, _), pages in kept_pages(rows).items():
        if src != source:
            continue
        for page_no, rank, rs, _ in pages:
            for pos, row in enumerate(rs):
                k = row_key(src, row)
                if k is not None and (k not in best or (rank, page_no, pos) < best[k][0]):
                    best[k] = ((rank, page_no, pos), row)
    return best


def _numbered(plan, projects, run_ts):
    base = max(p["id"] for p in projects)
    known = {p["project_url"] for p in projects}
    fresh = sorted((o, url, vals) for o, url, vals in plan if url not in known)
    return [(url, base + i, *vals[:1], *vals[1:6], run_ts, *vals[6:])
            for i, (_, url, vals) in enumerate(fresh, 1)]


def _cut(v, n):
    return None if v is None else v[:n]


def test_harvest_search(spark, inputs):
    folder, rows, projects = inputs
    details = _latest_usable(rows, "search", "detail")
    plan = []
    for k, (order, row) in _winners(rows, "search").items():
        d = details.get(k)
        if d:
            v = parse(d["body"])
            rec = first_truthy(v.get("dataset"), v.get("study"), v.get(k)) or v
            g = rec.get
            title = text(first_truthy(g("title"), g("name"))) or k
            desc = text(first_truthy(g("abstract"), g("description"), g("notes"))) or ""
            lang = text(first_truthy(g("language"), g("lang"))) or "en"
            doi = text(first_truthy(g("doi"), g("doi_url")))
            date = text(first_truthy(g("created"), g("date_created"), g("year_start")))
        else:
            g = row.get
            title = text(g("title")) if g("title") else k
            desc = text(g("abstract")) if g("abstract") else ""
            lang = text(g("language")) if g("language") else "en"
            doi = text(g("doi")) if g("doi") else None
            date = text(g("created")) if g("created") else None
        plan.append((order, f"{CATALOG_BASE}/{k}", (
            1, title[:500], desc[:2000], lang[:20], doi, _cut(date, 20), k,
            "interview,qualitative,qdpx", "API-CALL")))
    run_ts = max(r["fetched_at"] for r in rows)
    expected = _numbered(plan, projects, run_ts)
    got = H.run_harvest_search(spark, folder).collect()
    assert sorted_rows(got) == sorted_rows(expected)


def test_harvest_dataverse(spark, inputs):
    folder, rows, projects = inputs
    plan = []
    for k, (order, item) in _winners(rows, "dataverse").items():
        g = item.get
        date = text(first_truthy(g("published_at"), g("createdAt"), g("publication_date")))
        plan.append((order, f"{DV_BASE}/dataset.xhtml?persistentId={k}", (
            2, (text(first_truthy(g("name"), g("title"))) or "Untitled")[:500],
            (text(first_truthy(g("description"))) or "")[:2000], "en", k, _cut(date, 10),
            k.replace("/", "_").replace(":", "_"), "interview,qualitative,longitudinal",
            "API-CALL")))
    run_ts = max(r["fetched_at"] for r in rows)
    expected = _numbered(plan, projects, run_ts)
    got = H.run_harvest_dataverse(spark, folder).collect()
    assert sorted_rows(got) == sorted_rows(expected)
    assert isinstance(run_ts, dt.datetime)
