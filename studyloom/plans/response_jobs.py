"""Jobs over landed harvest inputs: responses, the manifest, download attempts
and stored paths. ``root`` is the folder holding those tables beside the
catalog; each job returns the DataFrame it computes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.operators import downloads as D
from studyloom.operators import listings as L
from studyloom.operators import metadata as M
from studyloom.operators import pages as P
from studyloom.session import apply_runtime_conf, step_writer, work_dir
from studyloom.sources.catalog import append_new_ids, read_table


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    apply_runtime_conf(spark)
    return read_table(spark, root, name)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "responses")


# ---------------------------------------------------------------------------
# Listings

def run_usable_responses(spark: SparkSession, root: str) -> DataFrame:
    return L.usable_responses(_responses(spark, root))


def _listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """The landed listing pages, parsed once and written: steps read them several times."""
    pages = L.listing_pages(_responses(spark, root))
    return step_writer(spark, work_dir(spark, "listing_pages"))(pages, "pages")


def run_page_cutoff(spark: SparkSession, root: str) -> DataFrame:
    return L.page_cutoff(_listing_pages(spark, root)).select(
        "source", "request_key", "page_no", "query_rank", "n_rows")


def run_search_listing(spark: SparkSession, root: str) -> DataFrame:
    return L.search_listing(_listing_pages(spark, root))


def run_catalog_listing(spark: SparkSession, root: str) -> DataFrame:
    return L.catalog_listing(_listing_pages(spark, root)).select(
        "study_key", "order_page", "order_pos", "numeric_id", "title")


def run_dataset_listing(spark: SparkSession, root: str) -> DataFrame:
    return L.dataset_listing(_listing_pages(spark, root)).select(
        "request_key", "query_rank", "page_no", "pos", "global_id", "name")


def run_file_listing(spark: SparkSession, root: str) -> DataFrame:
    return L.file_listing(_responses(spark, root))


def run_dedup_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return L.dedup_first_seen(_listing_pages(spark, root)).select(
        "source", "study_key", "query_rank", "page_no", "pos")


def run_dedup_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return L.dedup_last_seen(_listing_pages(spark, root))


def run_query_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.query_hit_counts(_listing_pages(spark, root))


# ---------------------------------------------------------------------------
# Study records

def _listed_studies(pages: DataFrame) -> DataFrame:
    """(source, study_key, row_json): the winning listing row of each search
    study and the last payload of each crawled study."""
    search = L.dedup_first_seen(pages, ("search",)).select("source", "study_key", "row_json")
    crawl = L.catalog_listing(pages).select(F.lit("crawl").alias("source"), "study_key",
                                                "row_json")
    return search.unionByName(crawl)


def run_attach_details(spark: SparkSession, root: str) -> DataFrame:
    responses = _responses(spark, root)
    paired = M.attach_details(_listed_studies(_listing_pages(spark, root)), responses)
    return paired.select("source", "study_key",
                         F.col("detail_body").isNotNull().alias("has_detail"),
                         "detail_fetched_at")


def run_resolve_numeric_id(spark: SparkSession, root: str) -> DataFrame:
    studies = _listed_studies(_listing_pages(spark, root))
    return studies.select("source", "study_key",
                          M.resolve_numeric_id(F.col("row_json"), F.col("source"))
                          .alias("numeric_id"))


def run_study_metadata(spark: SparkSession, root: str) -> DataFrame:
    return M.study_metadata(_responses(spark, root))


def run_merged_study_metadata(spark: SparkSession, root: str) -> DataFrame:
    return M.merged_study_metadata(_responses(spark, root))


def run_dataset_metadata(spark: SparkSession, root: str) -> DataFrame:
    return M.dataset_metadata(_responses(spark, root))


# ---------------------------------------------------------------------------
# Downloads

def run_download_manifest(spark: SparkSession, root: str) -> DataFrame:
    profile = M.DATAVERSE
    return D.dataset_file_plan(L.file_listing(_responses(spark, root)), profile.project_base,
                               profile.repository_folder)


def run_download_status(spark: SparkSession, root: str) -> DataFrame:
    return D.download_status(_table(spark, root, "attempts"))


def run_skip_stored(spark: SparkSession, root: str) -> DataFrame:
    return D.skip_stored(_table(spark, root, "manifest"), _table(spark, root, "stored_paths"))


def settle_downloads(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Settle every pending manifest row and append the settled ones to the
    files table under ``out_root`` (only file ids not yet there); rows still
    without an outcome stay pending in the manifest. Returns the settlement."""
    manifest = _table(spark, root, "manifest")
    settled = D.settle_pending(manifest, _table(spark, root, "attempts"),
                               _table(spark, root, "stored_paths"))
    # Each run keeps its own settlement, so the job can run again as attempts arrive.
    settlement = f"{out_root}/settlements/{uuid.uuid4().hex}"
    settled.write.mode("errorifexists").parquet(settlement)
    result = spark.read.parquet(settlement)
    existing = _table(spark, root, "files").unionByName(read_table(spark, out_root, "files"))
    rows = result.filter(F.col("status").isNotNull()).select(
        F.col("file_id").alias("id"), "project_id", "file_name", "file_type", "status")
    append_new_ids(spark, out_root, "files", rows, existing)
    return result


def run_download_settlement(spark: SparkSession, root: str) -> DataFrame:
    return settle_downloads(spark, root, work_dir(spark, "download_settlement"))


def run_fetch_queue(spark: SparkSession, root: str) -> DataFrame:
    return D.fetch_queue(_table(spark, root, "manifest"), _table(spark, root, "attempts"),
                         _table(spark, root, "stored_paths"))


def run_retry_queue(spark: SparkSession, root: str) -> DataFrame:
    return D.retry_queue(_table(spark, root, "files"), _table(spark, root, "projects"),
                         _table(spark, root, "manifest"))


def run_apply_retries(spark: SparkSession, root: str) -> DataFrame:
    return D.apply_retries(_table(spark, root, "files"), _table(spark, root, "projects"),
                           _table(spark, root, "manifest"), _table(spark, root, "attempts"))


def run_retry_failed_files(spark: SparkSession, root: str, out_dir: str | None = None,
                           status: str = D.RETRY_STATUS) -> DataFrame:
    """Write the files table with retried statuses to a new location (the
    source is only read) and return it."""
    out = out_dir or work_dir(spark, "retry_failed_files")
    D.retry_failed_files(_table(spark, root, "files"), _table(spark, root, "manifest"),
                         _table(spark, root, "attempts"), status).write.mode(
        "errorifexists").parquet(f"{out}/files")
    return read_table(spark, out, "files")


def run_no_file_placeholders(spark: SparkSession, root: str) -> DataFrame:
    return D.no_file_placeholders(_table(spark, root, "projects"), _table(spark, root, "files"))


# ---------------------------------------------------------------------------
# Pages

def run_site_links(spark: SparkSession, root: str) -> DataFrame:
    return P.site_links(_responses(spark, root))


def run_crawl_frontier(spark: SparkSession, root: str) -> DataFrame:
    return P.crawl_frontier(_responses(spark, root))


def _site_pages(responses: DataFrame) -> DataFrame:
    return L.latest_usable(responses, "site", "page")


def run_page_file_links(spark: SparkSession, root: str) -> DataFrame:
    return P.page_file_links(_site_pages(_responses(spark, root)))


def run_page_metadata(spark: SparkSession, root: str) -> DataFrame:
    return P.page_metadata(_site_pages(_responses(spark, root)))


def run_material_links(spark: SparkSession, root: str) -> DataFrame:
    return P.material_links(_responses(spark, root), "search")


def run_dedup_links(spark: SparkSession, root: str) -> DataFrame:
    return P.dedup_links(P.material_links(_responses(spark, root), "crawl", ignore_case=True))


def run_retry_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return D.retry_outcome_summary(_table(spark, root, "files"), _table(spark, root, "manifest"),
                                   _table(spark, root, "attempts"))
