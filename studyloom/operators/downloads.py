"""Download planning and settlement.

Fetching happens outside the engine. The manifest lists each file to fetch
(status NULL means pending); stored paths and recorded attempts come back as
tables, and these operators turn them into file statuses. Every join here is
on (file_url, dest_path) or a file id, after attempts are reduced to one row
per file by a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.text import folder_from_doi, safe_file_name

# Extensions that are listed but never fetched (very large statistics files).
SKIPPED_EXTENSIONS = ("sav", "dta")
STATUS_SUCCEEDED = "SUCCEEDED"
STATUS_LOGIN_REQUIRED = "FAILED_LOGIN_REQUIRED"
STATUS_NO_DOWNLOAD_LINK = "FAILED_NO_DOWNLOAD_LINK"
STATUS_TIMEOUT = "FAILED_TIMEOUT"
STATUS_HTTP_ERROR = "FAILED_HTTP_ERROR"
RETRY_STATUS = "FAILED_HTTP_429"


def attempt_status(http_status: Column, error: Column) -> Column:
    """File status for one download attempt, testing the error first."""
    return (F.when(error == "timeout", F.lit(STATUS_TIMEOUT))
            .when(error.isNotNull(), F.lit(STATUS_HTTP_ERROR))
            .when(http_status == 200, F.lit(STATUS_SUCCEEDED))
            .when(http_status.isin(401, 403), F.lit(STATUS_LOGIN_REQUIRED))
            .when(http_status.isNotNull(),
                  F.concat(F.lit("FAILED_HTTP_"), http_status.cast("string")))
            .otherwise(F.lit(STATUS_HTTP_ERROR)))


def download_status(attempts: DataFrame) -> DataFrame:
    """Each attempt with its file status."""
    return attempts.select("file_url", "dest_path", "attempt_no", "attempted_at",
                           attempt_status(F.col("http_status"), F.col("error")).alias("status"))


def latest_attempts(attempts: DataFrame) -> DataFrame:
    """The deciding attempt per (file_url, dest_path): highest attempt_no, then
    latest attempted_at. A max over structs is a partial aggregate, so a file
    with many attempts costs one row per task before the shuffle."""
    best = attempts.groupBy("file_url", "dest_path").agg(
        F.max(F.struct("attempt_no", "attempted_at", "http_status", "error")).alias("_a"))
    return best.select("file_url", "dest_path",
                       F.col("_a.attempt_no").alias("attempt_no"),
                       F.col("_a.attempted_at").alias("attempted_at"),
                       attempt_status(F.col("_a.http_status"), F.col("_a.error")).alias("status"))


def _stored_set(stored_paths: DataFrame) -> DataFrame:
    return stored_paths.select(F.col("dest_path").alias("_stored")).distinct()


def skip_stored(manifest: DataFrame, stored_paths: DataFrame) -> DataFrame:
    """Pending rows whose destination is already stored succeed unfetched."""
    stored = _stored_set(stored_paths)
    joined = manifest.join(stored, manifest["dest_path"] == stored["_stored"], "left")
    set_here = F.col("status").isNull() & F.col("_stored").isNotNull()
    return joined.select("file_id", "dest_path",
                         F.when(set_here, F.lit(STATUS_SUCCEEDED)).otherwise(F.col("status"))
                         .alias("status"), set_here.alias("skipped"))


def settle_pending(manifest: DataFrame, attempts: DataFrame, stored_paths: DataFrame) -> DataFrame:
    """Every pending manifest row with its outcome: SUCCEEDED when stored, else
    the status of its deciding attempt, else NULL (still pending)."""
    pending = manifest.filter(F.col("status").isNull()).drop("status")
    stored = _stored_set(stored_paths)
    latest = latest_attempts(attempts).select(
        F.col("file_url").alias("_u"), F.col("dest_path").alias("_p"),
        F.col("status").alias("_attempt_status"))
    out = (pending.join(stored, pending["dest_path"] == stored["_stored"], "left")
           .join(latest, (pending["file_url"] == latest["_u"]) & (pending["dest_path"] == latest["_p"]),
                 "left"))
    status = F.when(F.col("_stored").isNotNull(), F.lit(STATUS_SUCCEEDED)).otherwise(
        F.col("_attempt_status"))
    return out.select("file_id", "project_id", "file_name", "file_type", "dest_path",
                      status.alias("status"))


def fetch_queue(manifest: DataFrame, attempts: DataFrame, stored_paths: DataFrame) -> DataFrame:
    """Pending rows neither stored nor attempted: what the fetcher does next."""
    pending = manifest.filter(F.col("status").isNull())
    stored = _stored_set(stored_paths)
    tried = attempts.select(F.col("file_url").alias("_u"), F.col("dest_path").alias("_p")).distinct()
    return (pending.join(stored, pending["dest_path"] == stored["_stored"], "left_anti")
            .join(tried, (pending["file_url"] == tried["_u"]) & (pending["dest_path"] == tried["_p"]),
                  "left_anti")
            .select("file_id", "project_id", "pos", "file_url", "dest_path"))


def dataset_file_plan(file_rows: DataFrame, base_url: str, repository_folder: str) -> DataFrame:
    """Decide what to fetch for listed dataset files (doi, pos, datafile_id,
    file_name, extension, restricted): restricted files need a login, skipped
    extensions have no link, the rest get an access URL and a destination."""
    status = (F.when(F.col("restricted"), F.lit(STATUS_LOGIN_REQUIRED))
              .when(F.col("extension").isin(*SKIPPED_EXTENSIONS), F.lit(STATUS_NO_DOWNLOAD_LINK)))
    url = F.concat(F.lit(base_url.rstrip("/") + "/api/access/datafile/"),
                   F.col("datafile_id").cast("string"))
    dest = F.concat_ws("/", F.lit("data"), F.lit(repository_folder), folder_from_doi("doi"),
                       safe_file_name("file_name"))
    return file_rows.select(
        "doi", "pos", "file_name", F.col("extension").alias("file_type"),
        F.when(status.isNull(), url).alias("file_url"),
        F.when(status.isNull(), dest).alias("dest_path"), status.alias("status"))


def no_file_placeholders(projects: DataFrame, files: DataFrame, scraping_repository_ids=(2,)) -> DataFrame:
    """A 'no_files' row for every projects row without any file row."""
    has_files = files.select(F.col("project_id").alias("_pid")).distinct()
    return placeholders(projects.join(has_files, projects["id"] == has_files["_pid"], "left_anti"),
                        scraping_repository_ids)


def placeholders(bare: DataFrame, scraping_repository_ids=(2,)) -> DataFrame:
    """A 'no_files' row for each of the given projects."""
    status =F.when((F.col("download_method") == "SCRAPING")
                    | F.col("repository_id").isin(*scraping_repository_ids),
                    F.lit(STATUS_NO_DOWNLOAD_LINK)).otherwise(F.lit(STATUS_LOGIN_REQUIRED))
    return bare.select(F.col("id").alias("project_id"), F.lit("no_files").alias("file_name"),
                       F.lit("").alias("file_type"), status.alias("status"))


def manifest_outcomes(files: DataFrame, manifest: DataFrame, attempts: DataFrame,
                      stored_paths: DataFrame) -> DataFrame:
    """A files row for every manifest row whose file is not in ``files`` yet: with the
    manifest's own status, else the settled one, else NULL (still pending)."""
    columns = ["file_id", "project_id", "file_name", "file_type", "status"]
    known = manifest.filter(F.col("status").isNotNull()).select(*columns)
    outcomes = known.unionByName(settle_pending(manifest, attempts, stored_paths).select(*columns))
    return (outcomes.join(files.select(F.col("id").alias("file_id")), "file_id", "left_anti")
            .withColumnRenamed("file_id", "id"))


def missing_placeholders(projects: DataFrame, files: DataFrame, pending: DataFrame,
                         documented_query: str = "interview,qualitative,qdpx") -> DataFrame:
    """'no_files' rows for projects without a row in ``pending`` that ended up without
    files: no files row at all, or, for projects of ``documented_query``, only
    documentation files that failed."""
    failed_document = (F.col("file_name").rlike(r"^documentation_[0-9]+\.pdf\z")
                       & ~F.col("status").isin(STATUS_SUCCEEDED, "SUCCESS"))
    held = files.groupBy(F.col("project_id").alias("_pid")).agg(
        F.bool_and(F.coalesce(failed_document, F.lit(False))).alias("_failed"))
    waiting = pending.select(F.col("project_id").alias("_pid"))
    bare = (projects.join(waiting, projects["id"] == waiting["_pid"], "left_anti")
            .join(held, projects["id"] == held["_pid"], "left")
            .filter(F.col("_failed").isNull()
                    | (F.col("_failed") & (F.col("query_string") == documented_query))))
    return placeholders(bare)


def _first_project_per_id(projects: DataFrame) -> DataFrame:
    return (projects.groupBy("id").agg(F.min(F.struct(
        "project_url", "download_repository_folder", "download_project_folder")).alias("_p"))
        .select(F.col("id").alias("_pid"), F.col("_p.project_url").alias("project_url"),
                F.col("_p.download_repository_folder").alias("download_repository_folder"),
                F.col("_p.download_project_folder").alias("download_project_folder")))


def retry_queue(files: DataFrame, projects: DataFrame, manifest: DataFrame,
                status: str = RETRY_STATUS) -> DataFrame:
    """Files in ``status`` whose project exists, with the URL to retry and a
    destination: the manifest's when it has the file, else one built from the
    project's URL and folders."""
    failed = files.filter(F.col("status") == status)
    proj = _first_project_per_id(projects)
    man = manifest.select(F.col("file_id").alias("_fid"), F.col("file_url").alias("_url"),
                          F.col("dest_path").alias("_dest"))
    out = (failed.join(proj, failed["project_id"] == proj["_pid"], "inner")
           .join(man, failed["id"] == man["_fid"], "left"))
    return out.select(
        "id", "project_id", "file_name",
        F.coalesce("_url", F.concat_ws("/", "project_url", "file_name")).alias("file_url"),
        F.coalesce("_dest", F.concat_ws("/", F.lit("data"), "download_repository_folder",
                                        "download_project_folder", "file_name")).alias("dest_path"))


def _apply_outcomes(files: DataFrame, queued: DataFrame, attempts: DataFrame) -> DataFrame:
    latest = latest_attempts(attempts).select(
        F.col("file_url").alias("_u"), F.col("dest_path").alias("_p"),
        F.col("status").alias("_new"))
    outcome = (queued.join(latest, (queued["file_url"] == latest["_u"])
                           & (queued["dest_path"] == latest["_p"]), "inner")
               .select(F.col("id").alias("_qid"), "_new"))
    out = files.join(outcome, files["id"] == outcome["_qid"], "left")
    return out.select("id", "project_id", "file_name", "file_type",
                      F.coalesce("_new", "status").alias("status"))


def apply_retries(files: DataFrame, projects: DataFrame, manifest: DataFrame,
                  attempts: DataFrame, status: str = RETRY_STATUS) -> DataFrame:
    """Queued files (see retry_queue) take the outcome of their newest attempt;
    all other rows are unchanged."""
    queued = retry_queue(files, projects, manifest, status).select(
        "id", "file_url", "dest_path").dropDuplicates(["id"])
    return _apply_outcomes(files, queued, attempts)


def retry_failed_files(files: DataFrame, manifest: DataFrame, attempts: DataFrame,
                       status: str = RETRY_STATUS) -> DataFrame:
    """Files in ``status`` that the manifest knows take their latest attempt's
    outcome; everything else keeps its status."""
    failed = files.filter(F.col("status") == status).select("id")
    man = manifest.select(F.col("file_id").alias("id"), "file_url", "dest_path")
    queued = failed.join(man, "id", "inner").dropDuplicates(["id"])
    return _apply_outcomes(files, queued, attempts)


def retry_outcome_summary(files: DataFrame, manifest: DataFrame, attempts: DataFrame,
                          status: str = RETRY_STATUS) -> DataFrame:
    """What a retry pass changed: for the files in ``status`` that the
    manifest knows, the number that now have each status (unchanged when
    no attempt was recorded)."""
    retried = files.filter(F.col("status") == status).join(
        manifest.select(F.col("file_id").alias("id")).distinct(), "id", "left_semi")
    after = retry_failed_files(files, manifest, attempts, status).select(
        "id", F.col("status").alias("status_after"))
    return (retried.select("id", F.col("status").alias("status_before"))
            .join(after, "id", "inner")
            .groupBy("status_before", "status_after")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_files")))
