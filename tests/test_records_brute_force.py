"""Record, page and planning jobs against plain-Python versions of their rules.

HTML is parsed here with the standard library's HTMLParser, independently of
the regular expressions the jobs use."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from studyloom.plans import response_jobs as R

from conftest import data_dir, sorted_rows
from test_listings_brute_force import (_latest_usable, _suffix, first_truthy, kept_pages,
                                       parse, row_key, text, truthy, usable)

DOMAIN = "qual.example.edu"
CATALOG_BASE = "https://catalog.arc-one.example.org/index.php/catalog"
DV_BASE = "https://dv.commons.example.net"


class Anchors(HTMLParser):
    """Anchors (attributes and stripped text pieces) and a few elements' text,
    outside scripts, styles and comments; an <a> ends at </a> or the next <a>."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors, self.current, self.hidden = [], None, 0
        self.first = {}
        self.open_el = []
        self.meta = {}

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.hidden += 1
            return
        if self.hidden:
            return
        if tag == "a":
            self.current = {"attrs": dict(attrs), "text": []}
            self.anchors.append(self.current)
        if tag == "meta":
            a = dict(attrs)
            name = (a.get("name") or "").lower()
            if name and name not in self.meta:
                self.meta[name] = a.get("content")
        if tag in ("h1", "h2", "title", "p") and tag not in self.first:
            self.first[tag] = []
            self.open_el.append(tag)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.hidden = max(0, self.hidden - 1)
            return
        if tag == "a":
            self.current = None
        if tag in self.open_el:
            self.open_el.remove(tag)

    def handle_data(self, data):
        if self.hidden:
            return
        piece = data.strip()
        if self.current is not None and piece:
            self.current["text"].append(piece)
        for tag in self.open_el:
            if piece:
                self.first[tag].append(piece)


def parse_html(body):
    p = Anchors()
    p.feed(body or "")
    p.close()
    return p


def origin(url):
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", url)
    return m.group(1) if m else ""


def resolve(href, page_url):
    if href.startswith("http"):
        return href
    if href.startswith("/"):
        return origin(page_url) + href
    return page_url.rstrip("/") + "/" + href


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def responses(request):
    folder = data_dir(request.param)
    return folder, pq.read_table(f"{folder}/responses.parquet").to_pylist()


def _material_links(rows, source, ignore_case):
    out = []
    for nid, r in _latest_usable(rows, source, "materials").items():
        pos = 0
        for a in parse_html(r["body"]).anchors:
            href = a["attrs"].get("href")
            if href is None or "/download/" not in href:
                continue
            url = href if href.startswith("http") else origin(r["url"]) + href
            name = a["attrs"].get("title") or "".join(a["text"]) or "download"
            name = re.sub(r"\[.*?\]", "", name).strip()
            is_dl = name.lower() == "download" if ignore_case else name == "Download"
            if not name or is_dl:
                name = href.split("/")[-1] or f"file_{nid}"
            ext = _suffix(name)
            if not ext:
                name, ext = name + ".pdf", "pdf"
            out.append((nid, pos, url, name, ext))
            pos += 1
    return out


def test_material_links(spark, responses):
    folder, rows = responses
    expected = _material_links(rows, "search", False)
    assert sorted_rows(R.run_material_links(spark, folder).collect()) == sorted_rows(expected)


def test_dedup_links(spark, responses):
    folder, rows = responses
    first = {}
    for nid, pos, url, name, ext in _material_links(rows, "crawl", True):
        if (nid, url) not in first or pos < first[(nid, url)][1]:
            first[(nid, url)] = (nid, pos, url, name, ext)
    assert sorted_rows(R.run_dedup_links(spark, folder).collect()) == sorted_rows(first.values())


ALLOWED = {"7z", "csv", "doc", "docx", "mp3", "mp4", "pdf", "rtf", "txt", "wav", "xls", "xlsx",
           "zip"}


def test_page_file_links(spark, responses):
    folder, rows = responses
    expected = []
    for _, r in _latest_usable(rows, "site", "page").items():
        anchors = [a for a in parse_html(r["body"]).anchors if a["attrs"].get("href") is not None]
        for pos, a in enumerate(anchors):
            href = a["attrs"]["href"].strip()
            ext = _suffix(href.split("?")[0])
            if ext not in ALLOWED:
                continue
            name = "".join(a["text"]) or href.split("/")[-1] or f"file.{ext}"
            expected.append((r["url"], pos, resolve(href, r["url"]), name, ext))
    assert sorted_rows(R.run_page_file_links(spark, folder).collect()) == sorted_rows(expected)


def _site_links(rows):
    links = set()
    for _, r in _latest_usable(rows, "site", "seed").items():
        for a in parse_html(r["body"]).anchors:
            href = a["attrs"].get("href")
            if href is not None:
                url = resolve(href.strip(), r["url"])
                if DOMAIN in url:
                    links.add(url)
    return links


def test_site_links_and_frontier(spark, responses):
    folder, rows = responses
    links = _site_links(rows)
    assert sorted_rows(R.run_site_links(spark, folder).collect()) == sorted_rows((u,) for u in links)
    loaded = set(_latest_usable(rows, "site", "seed"))
    frontier = [(u,) for u in links if u not in loaded]
    assert sorted_rows(R.run_crawl_frontier(spark, folder).collect()) == sorted_rows(frontier)


def test_page_metadata(spark, responses):
    folder, rows = responses
    expected = []
    for _, r in _latest_usable(rows, "site", "page").items():
        p = parse_html(r["body"])
        texts = {t: "".join(v) for t, v in p.first.items()}
        url = r["url"]
        title = (texts.get("h1") or texts.get("h2") or texts.get("title") or url.split("/")[-1]
                 or "Untitled")
        para = texts.get("p") or ""
        desc = p.meta.get("description") or (para if len(para) > 20 else "")
        kws = [k.strip() for k in (p.meta.get("keywords") or "").split(",") if k.strip()]
        slug = re.sub(r"[^a-zA-Z0-9_-]", "_", url.split(DOMAIN)[-1].strip("/")) or "root"
        expected.append((url, title[:500], desc[:2000], kws, slug))
    assert sorted_rows(R.run_page_metadata(spark, folder).collect()) == sorted_rows(expected)


def _dataverse_hits(rows):
    best = {}
    for (source, _), pages in kept_pages(rows).items():
        if source != "dataverse":
            continue
        for page_no, rank, rs, _ in pages:
            for pos, item in enumerate(rs):
                k = row_key(source, item)
                if k is not None and (k not in best or (rank, page_no, pos) < best[k][0]):
                    best[k] = ((rank, page_no, pos), item)
    return {k: v[1] for k, v in best.items()}


def _strings(v):
    items = v if isinstance(v, list) else ([v] if truthy(v) else [])
    return [s.strip() for s in items if isinstance(s, str) and s.strip()]


def test_dataset_metadata(spark, responses):
    folder, rows = responses
    expected = []
    for k, item in _dataverse_hits(rows).items():
        g = item.get
        date = first_truthy(g("published_at"), g("createdAt"), g("publication_date"))
        expected.append((
            k, (text(first_truthy(g("name"), g("title"))) or "Untitled")[:500],
            (text(first_truthy(g("description"))) or "")[:2000], "en",
            text(first_truthy(g("global_id"), g("identifier"))),
            None if date is None else text(date)[:10],
            _strings(g("authors")), _strings(g("keywords")),
            (text(first_truthy(g("license"))) or "CC0")[:200]))
    assert sorted_rows(R.run_dataset_metadata(spark, folder).collect()) == sorted_rows(expected)


def _numeric(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v)
    return None


def _search_winners(rows):
    best = {}
    for (source, _), pages in kept_pages(rows).items():
        if source != "search":
            continue
        for page_no, rank, rs, _ in pages:
            for pos, row in enumerate(rs):
                k = row_key(source, row)
                if k is not None and (k not in best or (rank, page_no, pos) < best[k][0]):
                    best[k] = ((rank, page_no, pos), row)
    return {k: v[1] for k, v in best.items()}


def _crawl_last(rows):
    last = {}
    for (source, _), pages in kept_pages(rows).items():
        if source != "crawl":
            continue
        for page_no, _, rs, _ in pages:
            for pos, row in enumerate(rs):
                k = row_key(source, row)
                if k is not None and (k not in last or (page_no, pos) > last[k][0]):
                    last[k] = ((page_no, pos), row)
    return {k: v[1] for k, v in last.items()}


def test_resolve_numeric_id_and_details(spark, responses):
    folder, rows = responses
    ids, details = [], []
    for source, studies in (("search", _search_winners(rows)), ("crawl", _crawl_last(rows))):
        detail = _latest_usable(rows, source, "detail")
        for k, row in studies.items():
            v = row.get("id") if truthy(row.get("id")) else (
                row.get("nid") if source == "search" and truthy(row.get("nid")) else None)
            ids.append((source, k, _numeric(v)))
            d = detail.get(k)
            details.append((source, k, d is not None, d["fetched_at"] if d else None))
    assert sorted_rows(R.run_resolve_numeric_id(spark, folder).collect()) == sorted_rows(ids)
    assert sorted_rows(R.run_attach_details(spark, folder).collect()) == sorted_rows(details)


def test_query_hit_counts(spark, responses):
    folder, rows = responses
    expected = []
    for (source, key), pages in kept_pages(rows).items():
        seen, hits = set(), 0
        for _, _, rs, _ in pages:
            keys = [row_key(source, x) for x in rs]
            if source == "search":
                hits += sum(k is not None for k in keys)
            elif source == "crawl":
                seen.update(k for k in keys if k is not None)
                hits = len(seen)
            else:
                hits += len(rs)
        expected.append((source, key, hits, pages[-1][3]))
    assert sorted_rows(R.run_query_hit_counts(spark, folder).collect()) == sorted_rows(expected)


def test_download_manifest(spark, responses):
    folder, rows = responses
    expected = []
    for doi, r in _latest_usable(rows, "dataverse", "file_list").items():
        data = parse(r["body"]).get("data")
        for pos, entry in enumerate(data if isinstance(data, list) else []):
            df = entry.get("dataFile") if isinstance(entry, dict) else None
            df = df if isinstance(df, dict) else {}
            fid = df.get("id")
            name = text(df.get("filename")) if truthy(df.get("filename")) else (
                f"file_{text(fid) if fid is not None else 'None'}")
            ext = _suffix(name)
            restricted = truthy(entry.get("restricted")) if isinstance(entry, dict) else False
            status = ("FAILED_LOGIN_REQUIRED" if restricted else
                      "FAILED_NO_DOWNLOAD_LINK" if ext in ("sav", "dta") else None)
            safe = name.replace("/", "_").replace("\\", "_")
            safe = "_" if re.fullmatch(r"\.+", safe) else safe
            folder_name = doi.replace("/", "_").replace(":", "_")
            expected.append((doi, pos, name, ext,
                             None if status else f"{DV_BASE}/api/access/datafile/{_numeric(fid)}",
                             None if status else f"data/dv_commons/{folder_name}/{safe}", status))
    assert sorted_rows(R.run_download_manifest(spark, folder).collect()) == sorted_rows(expected)


def test_new_projects(spark, responses):
    from studyloom.plans import harvest_jobs as H
    folder, rows = responses
    known = {r["project_url"] for r in pq.read_table(f"{folder}/projects.parquet").to_pylist()}
    expected = []
    for k in _search_winners(rows):
        expected.append(("search", k, f"{CATALOG_BASE}/{k}"))
    for k in _crawl_last(rows):
        expected.append(("crawl", k, f"{CATALOG_BASE}/{k}"))
    for k in _dataverse_hits(rows):
        expected.append(("dataverse", k, f"{DV_BASE}/dataset.xhtml?persistentId={k}"))
    expected = [e for e in expected if e[2] not in known]
    assert sorted_rows(H.run_new_projects(spark, folder).collect()) == sorted_rows(expected)


def test_usable_copies_are_parsed(responses):
    _, rows = responses
    assert any(usable(r) for r in rows)
