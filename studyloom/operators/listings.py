"""Landed responses to listing rows: usability, page cutoff, keys and dedup.

A listing query is a sequence of pages. The fetcher stops at the first page
that failed, is missing or is empty (that page is not used) and after a short
page or once the rows collected reach the total the server reports. Here the
same rule is a window over one small summary row per page, so page bodies
never travel through the per-query window (the first query of a source can be
far larger than the rest).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions import jsonvalues as J
from studyloom.functions.text import extension

JSON_KINDS = ("listing", "detail", "file_list")
HTML_KINDS = ("materials", "seed", "page")
_STATUS_CHECKED = ("detail", "file_list")


def usable_flag(source: Column, kind: Column, http_status: Column, error: Column,
                body: Column) -> Column:
    """True when a response can be used for its kind.

    JSON kinds need no error, no 4xx/5xx status and a body that parses; the
    dataverse detail and file_list bodies must also carry status 'OK'. HTML
    kinds need status 200 and no error."""
    v = J.parse(body)
    json_ok = (error.isNull() & (http_status.isNull() | (http_status < 400)) & v.isNotNull()
               & (~((source == "dataverse") & kind.isin(*_STATUS_CHECKED))
                  | (J.as_text(J.field(v, "status")) == "OK")))
    html_ok = (http_status == 200) & error.isNull()
    return F.coalesce(F.when(kind.isin(*JSON_KINDS), json_ok)
                      .when(kind.isin(*HTML_KINDS), html_ok), F.lit(False))


def usable(df: DataFrame) -> Column:
    """:func:`usable_flag` over the columns of landed responses."""
    return usable_flag(F.col("source"), F.col("kind"), F.col("http_status"), F.col("error"),
                       F.col("body"))


def usable_responses(responses: DataFrame) -> DataFrame:
    """Rows whose status, error and body are usable for their kind."""
    return responses.filter(usable(responses))


def latest_usable(responses: DataFrame, source: str, kind: str) -> DataFrame:
    """The usable response per request_key of one source and kind; of differing
    copies the latest fetched_at wins (ties by the larger body)."""
    rows = responses.filter((F.col("source") == source) & (F.col("kind") == kind))
    rows = rows.filter(usable(rows))
    best = rows.groupBy("request_key").agg(
        F.max(F.struct("fetched_at", "body", "url", "http_status")).alias("_r"))
    return best.select("request_key", F.col("_r.fetched_at").alias("fetched_at"),
                       F.col("_r.body").alias("body"), F.col("_r.url").alias("url"))


# ---------------------------------------------------------------------------
# Pages of listing queries

def _row_key(source: Column, row: Column) -> Column:
    """Study key of one listing row, as VARIANT (NULL when it has none)."""
    idno = J.field(row, "idno")
    gid = J.field(row, "global_id")
    return (F.when(source == "search",
                   J.first_truthy(idno, J.field(row, "id_no"), J.field(row, "study_idno")))
            .when(source == "crawl", F.when(J.truthy(idno), idno))
            .when(source == "dataverse", F.when(J.is_string(gid) & J.truthy(gid), gid)))


def listing_pages(responses: DataFrame, sources=("search", "crawl", "dataverse")) -> DataFrame:
    """One row per (source, request_key, page_no): the latest copy of the page,
    whether it is usable, its rows and the total the server reported.

    Given pages instead of responses, it returns those of the sources. So a job
    whose steps read the pages several times can write them once and pass them
    wherever a listing step takes responses; each body is then parsed once."""
    if "reported_total" in responses.columns:
        return responses.filter(F.col("source").isin(*sources))
    pages = responses.filter((F.col("kind") == "listing") & F.col("source").isin(*sources))
    pages = pages.withColumn("_usable", usable(pages))
    chosen = pages.groupBy("source", "request_key", "page_no").agg(
        F.max(F.struct("fetched_at", "_usable", "body", "query_rank", "page_size")).alias("_c"))
    chosen = J.stage(chosen, {"_v": J.parse(F.col("_c.body"))})
    chosen = J.stage(chosen, {"_cont": F.when(
        F.col("source") == "dataverse", J.field(F.col("_v"), "data")).otherwise(
        F.coalesce(J.field(F.col("_v"), "result"), F.col("_v")))})
    dv = F.col("source") == "dataverse"
    chosen = J.stage(chosen, {
        "_rows": F.when(dv, J.field(F.col("_cont"), "items")).otherwise(
            J.field(F.col("_cont"), "rows")),
        "_total": F.when(dv, J.field(F.col("_cont"), "total_count")).otherwise(
            J.field(F.col("_cont"), "found"))})
    rows_of, total_of = F.col("_rows"), F.col("_total")
    is_usable = F.col("_c._usable")
    return chosen.select(
        "source", "request_key", "page_no",
        F.col("_c.query_rank").alias("query_rank"), F.col("_c.page_size").alias("page_size"),
        F.col("_c.fetched_at").alias("fetched_at"), is_usable.alias("usable"),
        F.when(is_usable & J.is_array(rows_of), F.try_variant_get(rows_of, "$", "array<variant>"))
        .alias("rows"),
        F.when(is_usable, J.as_long(total_of)).alias("reported_total"),
        J.field(F.col("_v"), "result").isNotNull().alias("has_result"))


def _keyed_rows(pages: DataFrame) -> DataFrame:
    """Every row of the given pages with its 0-based position and study key."""
    return (pages.select("source", "request_key", "query_rank", "page_no",
                         F.posexplode("rows").alias("pos", "row"))
            .withColumn("study_key", J.as_text(_row_key(F.col("source"), F.col("row")))))


def page_cutoff(responses: DataFrame, pages: DataFrame | None = None,
                sources=("search", "crawl", "dataverse"), materialize=None) -> DataFrame:
    """Pages kept per listing query, with the summary the cutoff used:
    (source, request_key, page_no, query_rank, n_rows, n_counted, reported_total,
    ends_query).

    n_counted is what the running count adds for the page: rows with a key
    (search), keys not seen on an earlier page (crawl) or all items
    (dataverse). ends_query tells that no page follows: this one is short or its
    running count reaches the reported total. ``sources`` names the sources ``pages`` may hold.
    The summary of the pages is read several times; ``materialize(df, name)`` may store it, so
    that their rows are read for it only once."""
    pages = listing_pages(responses, sources) if pages is None else pages
    n_rows = F.coalesce(F.size("rows"), F.lit(0))
    keyed = F.size(F.filter("rows", lambda r: _row_key(F.col("source"), r).isNotNull()))
    summary = pages.select(
        "source", "request_key", "page_no", "query_rank", "page_size", "usable",
        "reported_total", n_rows.alias("n_rows"),
        F.when(F.col("source") == "search", F.coalesce(keyed, F.lit(0)))
        .when(F.col("source") == "dataverse", n_rows).alias("_n_direct"))
    if "crawl" in sources:
        # Crawl counts distinct keys: a key counts on the first page it appears on.
        crawl_rows = _keyed_rows(pages.filter(F.col("source") == "crawl")).filter(
            F.col("study_key").isNotNull())
        first_seen = (crawl_rows.groupBy("source", "request_key", "study_key")
                      .agg(F.min("page_no").alias("page_no"))
                      .groupBy("source", "request_key", "page_no")
                      .agg(F.count(F.lit(1)).alias("_n_new")))
        summary = summary.join(first_seen, ["source", "request_key", "page_no"], "left")
    else:
        summary = summary.withColumn("_n_new", F.lit(None).cast("bigint"))
    counted = F.coalesce(F.col("_n_direct"), F.col("_n_new"), F.lit(0)).cast("bigint")
    summary = summary.withColumn("n_counted", counted).drop("_n_direct", "_n_new")

    summary = summary.filter(F.col("page_no") >= 1)
    if materialize:
        summary = materialize(summary, "page_summary")
    return _cut_pages(summary).select(
        "source", "request_key", "page_no", "query_rank",
        F.col("n_rows").cast("bigint").alias("n_rows"), "n_counted", "reported_total", "ends_query")


_QUERY = ("source", "request_key")
_PAGE = [*_QUERY, "page_no"]


def _cut_pages(summary: DataFrame) -> DataFrame:
    """Pages of each query before its first stop.

    A query stops at the first of: a page that is unusable or empty (before
    itself), the page after one that is short or whose running count reaches
    the reported total, and the first missing page number. Each is a per-query
    minimum, so no step gathers a whole query, however many pages it has,
    into one task: the running count is a blocked prefix sum, the stop is a
    partial aggregate, and gaps come from an anti-join on the page number."""
    counted = running_sum(summary, _QUERY, "page_no", F.col("n_counted"), "_cum")
    before = ~F.col("usable") | (F.col("n_rows") == 0)
    after = ((F.col("n_rows") < F.coalesce(F.col("page_size"), F.lit(0)))
             | (F.col("_cum") >= F.coalesce(F.col("reported_total"), F.lit(0))))
    counted = counted.withColumn("ends_query", after)
    stop = F.least(F.when(before, F.col("page_no")), F.when(after, F.col("page_no") + 1))
    stops = counted.groupBy(*_QUERY).agg(F.min(stop).alias("_stop"),
                                         F.min("page_no").alias("_first"))
    present = summary.select(*_QUERY, "page_no")
    following = present.select(*_QUERY, (F.col("page_no") + 1).alias("page_no"))
    gaps = (following.join(present, [*_QUERY, "page_no"], "left_anti")
            .groupBy(*_QUERY).agg(F.min("page_no").alias("_gap")))
    limits = stops.join(gaps, list(_QUERY), "left").select(
        *_QUERY, F.least("_stop", "_gap", F.when(F.col("_first") > 1, F.lit(1))).alias("_limit"))
    kept = counted.join(limits, list(_QUERY), "left")
    return kept.filter(F.col("_limit").isNull() | (F.col("page_no") < F.col("_limit"))).drop(
        "_cum", "_limit")


def running_sum(df: DataFrame, keys, order: str, value: Column, name: str,
                block: int = 4096) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows with the same ``keys``
    and an ``order`` (a non-negative integer) up to this row's.

    Rows are cut into fixed blocks of ``order``: a window sums inside each
    (keys, block), and each block's offset is the sum of the earlier blocks
    of its keys, read from one row per block. No task ever holds more than
    one block of a group, so a group holding most rows still spreads."""
    keys = list(keys)
    d = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block))).withColumn(
        "_val", F.coalesce(value.cast("bigint"), F.lit(0)))
    blocks = d.groupBy(*keys, "_blk").agg(F.sum("_val").alias("_bsum"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*keys, "_blk",
                            F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)).alias("_off"))
    inside = (Window.partitionBy(*keys, "_blk").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, 0))
    out = d.withColumn("_in", F.sum("_val").over(inside)).join(offsets, [*keys, "_blk"], "left")
    return out.withColumn(name, (F.col("_off") + F.col("_in")).cast("bigint")).drop(
        "_blk", "_val", "_in", "_off")


def kept_pages(responses: DataFrame, sources=("search", "crawl", "dataverse"),
               materialize=None) -> DataFrame:
    """The listing pages that come before their query's stop, marked as ``kept``.

    Given kept pages instead of responses, it returns those of the sources. So a job that
    reads several sources can cut all their queries at once and pass the kept pages wherever
    a listing step takes responses. ``materialize(df, name)`` may store what is read again."""
    pages = listing_pages(responses, sources)
    if "kept" in pages.columns:
        return pages
    kept = page_cutoff(responses, pages, sources, materialize).select(*_PAGE)
    if materialize:
        kept = materialize(kept, "kept_pages")
    return pages.join(kept, _PAGE, "left_semi").withColumn("kept", F.lit(True))


def kept_rows(responses: DataFrame, source: str) -> DataFrame:
    """Rows of the kept pages of one source, with position and study key."""
    pages = kept_pages(responses, (source,))
    if source == "crawl":
        # Rows at the root of a crawl page count for the cutoff but name no study.
        pages = pages.filter("has_result")
    return _keyed_rows(pages)


def search_listing(responses: DataFrame) -> DataFrame:
    """Keyword-search hits with a study key (search profile)."""
    rows = kept_rows(responses, "search").filter(F.col("study_key").isNotNull())
    return rows.select("request_key", "query_rank", "page_no", F.col("pos").cast("int"),
                       "study_key", F.to_json("row").alias("row_json"))


def dataset_listing(responses: DataFrame) -> DataFrame:
    """Dataset search items keyed by a truthy string global_id (dataverse)."""
    rows = kept_rows(responses, "dataverse").filter(F.col("study_key").isNotNull())
    return rows.select("request_key", "query_rank", "page_no", F.col("pos").cast("int"),
                       F.col("study_key").alias("global_id"),
                       J.as_text(J.field(F.col("row"), "name")).alias("name"),
                       F.to_json("row").alias("row_json"))


def _first_seen(hits: DataFrame, source: str) -> DataFrame:
    best = hits.groupBy("study_key").agg(
        F.min(F.struct("query_rank", "page_no", "pos", "row_json")).alias("_w"))
    return best.select(F.lit(source).alias("source"), "study_key",
                       F.col("_w.query_rank").alias("query_rank"),
                       F.col("_w.page_no").alias("page_no"), F.col("_w.pos").alias("pos"),
                       F.col("_w.row_json").alias("row_json"))


def dedup_first_seen(responses: DataFrame, sources=("search", "dataverse")) -> DataFrame:
    """One row per (source, study_key): the hit with the smallest
    (query_rank, page_no, pos), with its row as JSON text."""
    parts = []
    if "search" in sources:
        parts.append(_first_seen(search_listing(responses), "search"))
    if "dataverse" in sources:
        parts.append(_first_seen(dataset_listing(responses).withColumnRenamed(
            "global_id", "study_key"), "dataverse"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def crawl_studies(responses: DataFrame) -> DataFrame:
    """Whole-catalog listing rows per idno: first and last appearance, count
    and the last appearance's row (its payload wins)."""
    rows = kept_rows(responses, "crawl").filter(F.col("study_key").isNotNull())
    rows = rows.select("study_key", "query_rank", "page_no", F.col("pos").cast("int"),
                       F.to_json("row").alias("row_json"))
    agg = rows.groupBy("study_key").agg(
        F.min(F.struct("query_rank", "page_no", "pos")).alias("_f"),
        F.max(F.struct("query_rank", "page_no", "pos", "row_json")).alias("_l"),
        F.count(F.lit(1)).alias("n_seen"))
    return agg.select("study_key",
                      F.col("_f.query_rank").alias("first_rank"),
                      F.col("_f.page_no").alias("first_page"), F.col("_f.pos").alias("first_pos"),
                      F.col("_l.page_no").alias("last_page"), F.col("_l.pos").alias("last_pos"),
                      F.col("n_seen").cast("bigint"), F.col("_l.row_json").alias("row_json"))


def dedup_last_seen(responses: DataFrame) -> DataFrame:
    return crawl_studies(responses).select("study_key", "first_page", "first_pos", "last_page",
                                           "last_pos", "n_seen")


def catalog_listing(responses: DataFrame) -> DataFrame:
    """One row per crawled study at its first place, with the last payload's
    numeric id and title."""
    s = crawl_studies(responses)
    row = J.parse(F.col("row_json"))
    ident = J.field(row, "id")
    return s.select("study_key", F.col("first_page").alias("order_page"),
                    F.col("first_pos").alias("order_pos"),
                    F.when(J.truthy(ident), J.as_long(ident)).alias("numeric_id"),
                    J.as_text(J.field(row, "title")).alias("title"), "first_rank", "row_json")


def query_hit_counts(responses: DataFrame) -> DataFrame:
    """Per listing query with a kept page: counted hits and the total the
    server reported on the last kept page."""
    kept = page_cutoff(responses)
    return kept.groupBy("source", "request_key").agg(
        F.sum("n_counted").cast("bigint").alias("hits"),
        F.max_by("reported_total", "page_no").cast("bigint").alias("reported_total"))


def file_listing(responses: DataFrame) -> DataFrame:
    """Dataset file lists to one row per file: (doi, pos, datafile_id,
    file_name, extension, restricted)."""
    lists = latest_usable(responses, "dataverse", "file_list")
    v = J.parse(F.col("body"))
    data = J.field(v, "data")
    entries = F.when(J.is_array(data), F.try_variant_get(data, "$", "array<variant>"))
    files = lists.select(F.col("request_key").alias("doi"),
                         F.posexplode(entries).alias("pos", "entry"))
    df = J.field(F.col("entry"), "dataFile")
    fid = J.field(df, "id")
    name = J.field(df, "filename")
    file_name = F.when(J.truthy(name), J.as_text(name)).otherwise(
        F.concat(F.lit("file_"), F.coalesce(J.as_text(fid), F.lit("None"))))
    return files.select(
        "doi", F.col("pos").cast("int"), J.as_long(fid).alias("datafile_id"),
        file_name.alias("file_name"), extension(file_name).alias("extension"),
        J.truthy(J.field(F.col("entry"), "restricted")).alias("restricted"))
