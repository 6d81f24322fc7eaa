"""Listing and record jobs against plain-Python versions of the same rules,
run row by row over the landed responses of the test tables."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from studyloom.plans import response_jobs as R

from conftest import data_dir, sorted_rows


def truthy(v) -> bool:
    return bool(v)


def text(v):
    """A string as itself, any other JSON value as compact JSON text."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def first_truthy(*values):
    return next((v for v in values if truthy(v)), None)


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def usable(r) -> bool:
    if r["kind"] in ("listing", "detail", "file_list"):
        v = parse(r["body"])
        ok = (r["error"] is None and (r["http_status"] is None or r["http_status"] < 400)
              and r["body"] is not None and v is not None)
        if ok and r["source"] == "dataverse" and r["kind"] in ("detail", "file_list"):
            ok = isinstance(v, dict) and v.get("status") == "OK"
        return ok
    return r["http_status"] == 200 and r["error"] is None


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v)
    return None


def listing_rows(source, v):
    if not isinstance(v, dict):
        return None
    if source == "dataverse":
        data = v.get("data")
        rows = data.get("items") if isinstance(data, dict) else None
    else:
        cont = v.get("result") if "result" in v and v.get("result") is not None else v
        rows = cont.get("rows") if isinstance(cont, dict) else None
    return rows if isinstance(rows, list) else None


def reported_total(source, v):
    if not isinstance(v, dict):
        return None
    if source == "dataverse":
        data = v.get("data")
        return as_int(data.get("total_count")) if isinstance(data, dict) else None
    cont = v.get("result") if v.get("result") is not None else v
    return as_int(cont.get("found")) if isinstance(cont, dict) else None


def row_key(source, row):
    if not isinstance(row, dict):
        return None
    if source == "search":
        k = first_truthy(row.get("idno"), row.get("id_no"), row.get("study_idno"))
    elif source == "crawl":
        k = row.get("idno") if truthy(row.get("idno")) else None
    else:
        g = row.get("global_id")
        k = g if isinstance(g, str) and g else None
    return text(k)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def responses(request):
    folder = data_dir(request.param)
    return folder, pq.read_table(f"{folder}/responses.parquet").to_pylist()


def kept_pages(rows):
    """{(source, request_key): [(page_no, query_rank, rows, n_counted, total)]}"""
    chosen = {}
    for r in rows:
        if r["kind"] != "listing":
            continue
        k = (r["source"], r["request_key"], r["page_no"])
        cand = (r["fetched_at"], usable(r), r["body"] or "", r)
        if k not in chosen or cand[:3] > chosen[k][:3]:
            chosen[k] = cand
    queries = {}
    for (source, key, page_no), (_, ok, _, r) in chosen.items():
        queries.setdefault((source, key), {})[page_no] = (ok, r)
    out = {}
    for (source, key), pages in queries.items():
        kept, running, seen = [], 0, set()
        page_no = 1
        while page_no in pages:
            ok, r = pages[page_no]
            v = parse(r["body"]) if ok else None
            rows_ = listing_rows(source, v) if ok else None
            if not ok or not rows_:
                break
            keys = [row_key(source, x) for x in rows_]
            if source == "search":
                running += sum(k is not None for k in keys)
            elif source == "crawl":
                seen.update(k for k in keys if k is not None)
                running = len(seen)
            else:
                running += len(rows_)
            total = reported_total(source, v)
            kept.append((page_no, r["query_rank"], rows_, total))
            if len(rows_) < (r["page_size"] or 0) or running >= (total or 0):
                break
            page_no += 1
        if kept:
            out[(source, key)] = kept
    return out


def test_page_cutoff(spark, responses):
    folder, rows = responses
    expected = [(s, k, p, q, len(rs)) for (s, k), pages in kept_pages(rows).items()
                for p, q, rs, _ in pages]
    got = R.run_page_cutoff(spark, folder).collect()
    assert sorted_rows(got) == sorted_rows(expected)


def test_search_and_dataset_listing(spark, responses):
    folder, rows = responses
    search, dataverse = [], []
    for (source, key), pages in kept_pages(rows).items():
        for page_no, rank, rs, _ in pages:
            for pos, row in enumerate(rs):
                k = row_key(source, row)
                if k is None:
                    continue
                if source == "search":
                    search.append((key, rank, page_no, pos, k))
                elif source == "dataverse":
                    dataverse.append((key, rank, page_no, pos, k, text(row.get("name"))))
    got = R.run_search_listing(spark, folder).drop("row_json").collect()
    assert sorted_rows(got) == sorted_rows(search)
    assert sorted_rows(R.run_dataset_listing(spark, folder).collect()) == sorted_rows(dataverse)


def test_dedup_first_seen(spark, responses):
    folder, rows = responses
    best = {}
    for (source, key), pages in kept_pages(rows).items():
        if source == "crawl":
            continue
        for page_no, rank, rs, _ in pages:
            for pos, row in enumerate(rs):
                k = row_key(source, row)
                if k is not None:
                    cand = (rank, page_no, pos)
                    if (source, k) not in best or cand < best[(source, k)]:
                        best[(source, k)] = cand
    expected = [(s, k, *v) for (s, k), v in best.items()]
    assert sorted_rows(R.run_dedup_first_seen(spark, folder).collect()) == sorted_rows(expected)


def _latest_usable(rows, source, kind):
    best = {}
    for r in rows:
        if r["source"] == source and r["kind"] == kind and usable(r):
            cand = (r["fetched_at"], r["body"])
            if r["request_key"] not in best or cand > best[r["request_key"]][0]:
                best[r["request_key"]] = (cand, r)
    return {k: v[1] for k, v in best.items()}


def _suffix(name: str) -> str:
    m = re.search(r"[^/]\.([^./]+)/*$", name)
    return m.group(1).lower() if m else ""


def test_file_listing(spark, responses):
    folder, rows = responses
    expected = []
    for doi, r in _latest_usable(rows, "dataverse", "file_list").items():
        data = parse(r["body"]).get("data")
        if not isinstance(data, list):
            continue
        for pos, entry in enumerate(data):
            df = entry.get("dataFile") if isinstance(entry, dict) else None
            df = df if isinstance(df, dict) else {}
            fid = df.get("id")
            name = text(df.get("filename")) if truthy(df.get("filename")) else (
                f"file_{text(fid) if fid is not None else 'None'}")
            restricted = truthy(entry.get("restricted")) if isinstance(entry, dict) else False
            expected.append((doi, pos, as_int(fid), name, _suffix(name), restricted))
    assert sorted_rows(R.run_file_listing(spark, folder).collect()) == sorted_rows(expected)


def _names(v, key):
    items = v if isinstance(v, list) else ([v] if truthy(v) else [])
    out = []
    for it in items:
        n = text(it.get(key)) if isinstance(it, dict) else text(it)
        if n is not None and n.strip():
            out.append(n.strip())
    return out


def test_study_metadata(spark, responses):
    folder, rows = responses
    expected = []
    for k, r in _latest_usable(rows, "search", "detail").items():
        v = parse(r["body"])
        d = v if isinstance(v, dict) else {}
        rec = first_truthy(d.get("dataset"), d.get("study"), d.get(k))
        rec = rec if rec is not None else v
        rec = rec if isinstance(rec, dict) else {}
        g = rec.get
        lic = first_truthy(g("license"), g("access_conditions"), g("access_condition"))
        if isinstance(lic, list):
            lic = "; ".join("None" if x is None else text(x) for x in lic)
        date = first_truthy(g("created"), g("date_created"), g("year_start"))
        expected.append((
            k, (text(first_truthy(g("title"), g("name"))) or k)[:500],
            (text(first_truthy(g("abstract"), g("description"), g("notes"))) or "")[:2000],
            (text(first_truthy(g("language"), g("lang"))) or "en")[:20],
            text(first_truthy(g("doi"), g("doi_url"))),
            None if date is None else text(date)[:20],
            _names(first_truthy(g("authoring_entity"), g("authors")), "name"),
            _names(g("keywords"), "keyword") + _names(g("topics"), "topic"),
            (text(lic) or "Unknown")[:200]))
    assert sorted_rows(R.run_study_metadata(spark, folder).collect()) == sorted_rows(expected)


def test_keyword_counts(spark, responses):
    from studyloom.plans import catalog_jobs as C
    folder, _ = responses
    counts = {}
    for r in pq.read_table(f"{folder}/keywords.parquet").to_pylist():
        k = r["keyword"].strip().lower() if r["keyword"] is not None else None
        rows, projects = counts.setdefault(k, [0, set()])
        counts[k][0] += 1
        projects.add(r["project_id"])
    expected = [(k, n, len(ps)) for k, (n, ps) in counts.items()]
    assert sorted_rows(C.run_keyword_counts(spark, folder).collect()) == sorted_rows(expected)


def test_class_rule_audit(spark, responses):
    from studyloom.operators.classify import DEFAULT_RULES, CLASS_NAMES
    from studyloom.plans import catalog_jobs as C
    folder, _ = responses
    kws = {}
    for r in sorted(pq.read_table(f"{folder}/keywords.parquet").to_pylist(), key=lambda r: r["id"]):
        kws.setdefault(r["project_id"], []).append(r["keyword"])
    counts = {}
    for p in pq.read_table(f"{folder}/projects.parquet").to_pylist():
        joined = ", ".join(kws[p["id"]]) if p["id"] in kws else ""
        text = f"{p['title'] or ''} {p['description'] or ''} {joined}".lower()
        rule_no = next((i for i, r in enumerate(DEFAULT_RULES, 1)
                        if any(x in text for x in r.patterns)), None)
        if rule_no is None:
            continue
        rule = DEFAULT_RULES[rule_no - 1]
        label = f"{rule.primary}: {CLASS_NAMES[rule.primary]}"
        for pat in rule.patterns:
            if pat not in text:
                continue
            before = r"(?<![a-z0-9])" if pat[:1].isalnum() else ""
            after = r"(?![a-z0-9])" if pat[-1:].isalnum() else ""
            bounded = re.search(before + re.escape(pat) + after, text) is not None
            c = counts.setdefault((rule_no, label, pat), [0, 0])
            c[0] += 1
            c[1] += 0 if bounded else 1
    expected = [(k[0], k[1], k[2], v[0], v[1]) for k, v in counts.items()]
    assert sorted_rows(C.run_class_rule_audit(spark, folder).collect()) == sorted_rows(expected)
