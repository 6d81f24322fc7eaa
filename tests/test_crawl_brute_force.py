"""Whole-catalog crawl jobs against plain-Python versions of their rules, on the
scale whose crawl listing loads (the smaller ones time out on page 1)."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from studyloom.plans import response_jobs as R

from conftest import data_dir, sorted_rows
from test_listings_brute_force import (_latest_usable, _names, first_truthy, kept_pages, parse,
                                       row_key, text, truthy)
from test_records_brute_force import _numeric


@pytest.fixture(scope="module")
def crawl():
    folder = data_dir("sf0.1")
    rows = pq.read_table(f"{folder}/responses.parquet").to_pylist()
    seen = {}
    for (source, _), pages in kept_pages(rows).items():
        if source != "crawl":
            continue
        for page_no, _, rs, _ in pages:
            for pos, row in enumerate(rs):
                k = row_key(source, row)
                if k is not None:
                    seen.setdefault(k, []).append(((page_no, pos), row))
    return folder, rows, seen


def test_crawl_listing_dedup(spark, crawl):
    folder, _, seen = crawl
    assert seen, "the crawl listing should keep pages at this scale"
    listing, last_seen = [], []
    for k, hits in seen.items():
        hits.sort(key=lambda h: h[0])
        (fp, fpos), (lp, lpos) = hits[0][0], hits[-1][0]
        last = hits[-1][1]
        ident = last.get("id")
        listing.append((k, fp, fpos, _numeric(ident) if truthy(ident) else None,
                        text(last.get("title"))))
        last_seen.append((k, fp, fpos, lp, lpos, len(hits)))
    assert sorted_rows(R.run_catalog_listing(spark, folder).collect()) == sorted_rows(listing)
    assert sorted_rows(R.run_dedup_last_seen(spark, folder).collect()) == sorted_rows(last_seen)


def test_merged_study_metadata(spark, crawl):
    folder, rows, seen = crawl
    details = _latest_usable(rows, "crawl", "detail")
    expected = []
    for k, hits in seen.items():
        row = max(hits, key=lambda h: h[0])[1]
        d = details.get(k)
        v = parse(d["body"]) if d else None
        study = (first_truthy(v.get("dataset"), v.get("study")) or v) if truthy(v) else {}
        study = study if isinstance(study, dict) else {}
        g, rg = study.get, row.get
        date = (text(first_truthy(g("created"), rg("created"), rg("year_start")))
                if truthy(rg("year_start")) else None)
        if truthy(rg("authoring_entity")):
            authors = (_names(g("authoring_entity"), "name") if truthy(g("authoring_entity"))
                       else _names([text(rg("authoring_entity"))], "name"))
        else:
            authors = []
        lic = first_truthy(g("license"), g("access_conditions"), g("access_condition"))
        if isinstance(lic, list):
            lic = "; ".join("None" if x is None else text(x) for x in lic)
        expected.append((
            k, (text(first_truthy(g("title"), rg("title"))) or k)[:500],
            (text(first_truthy(g("abstract"), g("description"), g("notes"), rg("subtitle")))
             or "")[:2000],
            (text(first_truthy(g("language"))) or "en")[:20],
            text(first_truthy(g("doi"), rg("doi"))),
            None if date is None else date[:20], authors, _names(g("keywords"), "keyword"),
            (text(lic) or "CC BY")[:200]))
    got = R.run_merged_study_metadata(spark, folder).collect()
    assert sorted_rows(got) == sorted_rows(expected)
