"""HTML pages to links, file links and study metadata.

Pages come from landed responses: seed pages of a plain site, its study
pages, and the related-materials pages of the catalog. Everything here is a
column expression over one page at a time (regular expressions over the page
with scripts, styles and comments removed), exploded to one row per anchor,
so pages are processed in parallel wherever they sit; the only shuffles are
the distinct links of a site and the per-page first-link rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions import html as H
from studyloom.functions.jsonvalues import stage
from studyloom.functions.text import cut, extension, folder_from_url, strip
from studyloom.operators.listings import latest_usable

# Document types a study page may link to that are worth fetching.
PAGE_FILE_EXTENSIONS = ("7z", "csv", "doc", "docx", "mp3", "mp4", "pdf", "rtf", "txt", "wav",
                        "xls", "xlsx", "zip")
DEFAULT_SITE_DOMAIN = "qual.example.edu"


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def _anchors_where(body: Column, keep) -> Column:
    """Anchors of a page, outside scripts, styles and comments, that pass
    ``keep(opening_tag)``, in document order."""
    return F.filter(H.anchors(H.visible_html(body)), lambda a: keep(H.open_tag(a)))


def _has_href(tag: Column) -> Column:
    return H.attribute(tag, "href").isNotNull()


def page_anchors(pages: DataFrame, keep=_has_href) -> DataFrame:
    """One row per kept anchor: (request_key, page_url, pos, href, tag, inner),
    pos counting kept anchors from 0. ``pages`` has request_key, url, body."""
    exploded = pages.select("request_key", F.col("url").alias("page_url"),
                            F.posexplode(_anchors_where(F.col("body"), keep))
                            .alias("pos", "anchor"))
    exploded = stage(exploded, {"tag": H.open_tag(F.col("anchor")),
                                "inner": H.inner_html(F.col("anchor"))})
    return stage(exploded, {"href": H.attribute(F.col("tag"), "href")}).drop("anchor")


# ---------------------------------------------------------------------------
# Site crawl

def site_links(responses: DataFrame, domain: str = DEFAULT_SITE_DOMAIN,
               source: str = "site") -> DataFrame:
    """Distinct absolute links of the loaded seed pages that mention the
    site's domain (a substring test, so '#top' and off-site URLs naming the
    domain pass too)."""
    seeds = latest_usable(responses, source, "seed")
    anchors = page_anchors(seeds)
    resolved = H.resolve(strip(F.col("href")), F.col("page_url"))
    return (anchors.select(resolved.alias("url"))
            .filter(F.col("url").contains(domain)).distinct())


def crawl_frontier(responses: DataFrame, domain: str = DEFAULT_SITE_DOMAIN,
                   source: str = "site") -> DataFrame:
    """Candidate study pages: the seed links minus seeds that loaded."""
    loaded = latest_usable(responses, source, "seed").select(
        F.col("request_key").alias("_seed")).distinct()
    links = site_links(responses, domain, source)
    return links.join(loaded, links["url"] == loaded["_seed"], "left_anti")


def page_file_links(pages: DataFrame, allowed=PAGE_FILE_EXTENSIONS) -> DataFrame:
    """Links of study pages to allowed document types:
    (page_url, pos, url, name, extension). pos counts every anchor with an
    href; repeated links are kept."""
    a = page_anchors(pages)
    a = stage(a, {"_href": strip(F.col("href"))})
    a = stage(a, {"extension": extension(F.split(F.col("_href"), r"\?", 2).getItem(0)),
                  "url": H.resolve(F.col("_href"), F.col("page_url")),
                  "_text": H.element_text(F.col("inner"))})
    name = F.coalesce(_nonempty(F.col("_text")), _nonempty(H.last_segment(F.col("_href"))),
                      F.concat(F.lit("file."), F.col("extension")))
    return (a.filter(F.col("extension").isin(*allowed))
            .select("page_url", F.col("pos").cast("int"), "url", name.alias("name"),
                    "extension"))


def page_metadata(pages: DataFrame, domain: str = DEFAULT_SITE_DOMAIN) -> DataFrame:
    """Study pages to (page_url, title, description, keywords, folder).

    title: the first h1, else the first h2, else <title>, else the URL's last
    segment, else 'Untitled' (first non-empty text wins); description: the
    description meta tag, else the first paragraph when it is longer than 20
    characters, else ''; keywords: the keywords meta tag split on commas."""
    p = stage(pages, {"_html": H.visible_html(F.col("body"))})
    p = stage(p, {"_h1": H.first_element_text(F.col("_html"), "h1"),
                  "_h2": H.first_element_text(F.col("_html"), "h2"),
                  "_title": H.first_element_text(F.col("_html"), "title"),
                  "_p": H.first_element_text(F.col("_html"), "p"),
                  "_meta_desc": H.meta_content(F.col("_html"), "description"),
                  "_meta_kw": H.meta_content(F.col("_html"), "keywords")})
    title = F.coalesce(_nonempty(F.col("_h1")), _nonempty(F.col("_h2")),
                       _nonempty(F.col("_title")), _nonempty(H.last_segment(F.col("url"))),
                       F.lit("Untitled"))
    description = F.coalesce(_nonempty(F.col("_meta_desc")),
                             F.when(F.char_length(F.col("_p")) > 20, F.col("_p")), F.lit(""))
    keywords = F.filter(F.transform(F.split(F.coalesce(F.col("_meta_kw"), F.lit("")), ","),
                                    lambda k: strip(k)), lambda k: k != "")
    return p.select(F.col("url").alias("page_url"), cut(title, 500).alias("title"),
                    cut(description, 2000).alias("description"), keywords.alias("keywords"),
                    folder_from_url(F.col("url"), domain).alias("folder"))


# ---------------------------------------------------------------------------
# Related-materials pages of the catalog

def _material_name(anchor_name: Column, href: Column, numeric_id: Column,
                   ignore_case: bool) -> Column:
    """File name of a download link: title attribute, else link text, else
    'download'; bracketed notes removed; a bare 'Download' (any case when
    ``ignore_case``) or empty name falls back to the href's last segment, then
    'file_<id>'; '.pdf' is added when there is no extension."""
    cleaned = strip(F.regexp_replace(anchor_name, r"\[.*?\]", ""))
    is_download = (F.lower(cleaned) == "download") if ignore_case else (cleaned == "Download")
    fallback = F.coalesce(_nonempty(H.last_segment(href)),
                          F.concat(F.lit("file_"), numeric_id))
    return F.when((cleaned == "") | is_download, fallback).otherwise(cleaned)


def material_links(responses: DataFrame, source: str = "search",
                   ignore_case: bool = False) -> DataFrame:
    """Download links of related-materials pages:
    (numeric_id, pos, url, name, extension); pos counts download links."""
    pages = latest_usable(responses, source, "materials")
    a = page_anchors(pages, lambda tag: F.coalesce(
        H.attribute(tag, "href").contains("/download/"), F.lit(False)))
    a = stage(a, {"_title": H.attribute(F.col("tag"), "title"),
                  "_text": H.element_text(F.col("inner"))})
    raw = F.coalesce(_nonempty(F.col("_title")), _nonempty(F.col("_text")), F.lit("download"))
    a = stage(a, {"_name": _material_name(raw, F.col("href"), F.col("request_key"),
                                          ignore_case)})
    a = stage(a, {"_ext": extension(F.col("_name"))})
    url = F.when(F.startswith(F.col("href"), F.lit("http")), F.col("href")).otherwise(
        F.concat(H.origin(F.col("page_url")), F.col("href")))
    return a.select(
        F.col("request_key").alias("numeric_id"), F.col("pos").cast("int"), url.alias("url"),
        F.when(F.col("_ext") == "", F.concat(F.col("_name"), F.lit(".pdf")))
        .otherwise(F.col("_name")).alias("name"),
        F.when(F.col("_ext") == "", F.lit("pdf")).otherwise(F.col("_ext")).alias("extension"))


def dedup_links(links: DataFrame) -> DataFrame:
    """The first link (lowest pos) per exact URL within each page."""
    best = links.groupBy("numeric_id", "url").agg(
        F.min(F.struct("pos", "name", "extension")).alias("_l"))
    return best.select("numeric_id", F.col("_l.pos").alias("pos"), "url",
                       F.col("_l.name").alias("name"), F.col("_l.extension").alias("extension"))
