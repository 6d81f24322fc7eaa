"""Harvest jobs: landed responses to new catalog rows.

A harvest reads the catalog (a read-only base plus the rows earlier harvests
appended under ``out_root``), plans the new batch with ids, stages it under
``out_root/_batches/<batch>``, then appends to each table only the ids it
lacks and marks the batch done. A restart first finishes any staged batch
that is not marked, so an interrupted run never loses children or writes a
row twice, and a second run over the same inputs adds nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.operators import ingest as I
from studyloom.operators import listings as L
from studyloom.operators import metadata as M
from studyloom.operators import pages as P
from studyloom.operators import requests as Q
from studyloom.operators.replan import replan_harvest
from studyloom.plans.curation_jobs import append_outcomes
from studyloom.session import apply_runtime_conf, folders_in, path_exists, step_writer, work_dir
from studyloom.sources.catalog import (CATALOG_TABLES, Catalog, append_new_ids, open_catalog,
                                       read_table, seed_repositories, typed, with_defaults)

BATCH_TABLES = ("projects", "keywords", "person_role", "licenses", "manifest", "files")
_KEYS = {"manifest": "file_id"}
_STAGED = "_staged"
_DONE = "_appended"

HARVEST_COLUMNS = ("project_url", "id", "repository_id", "title", "description", "language", "doi",
                   "upload_date", "download_date", "download_project_folder", "query_string",
                   "download_method")


def open_harvest_catalog(spark: SparkSession, catalog_root: str, out_root: str) -> Catalog:
    """The base catalog plus every row appended under ``out_root``."""
    return open_catalog(spark, catalog_root, out_root)


def _manifest(spark: SparkSession, catalog_root: str, out_root: str) -> DataFrame:
    return read_table(spark, catalog_root, "manifest").unionByName(
        read_table(spark, out_root, "manifest"))


def _append_batch(spark: SparkSession, catalog_root: str, out_root: str, stage: str) -> None:
    catalog = open_harvest_catalog(spark, catalog_root, out_root)
    for name in BATCH_TABLES:
        key = _KEYS.get(name, "id")
        existing = (_manifest(spark, catalog_root, out_root) if name == "manifest"
                    else catalog.table(name))
        append_new_ids(spark, out_root, name, read_table(spark, stage, name), existing, key)
    spark.range(1).write.mode("errorifexists").parquet(f"{stage}/{_DONE}")


def finish_staged_batches(spark: SparkSession, catalog_root: str, out_root: str) -> int:
    """Append any completely staged batch not marked done; returns how many were.

    A batch that stopped while it was staged is left out: nothing of it was appended,
    and its studies are planned again as new ones."""
    pending = [d for d in folders_in(spark, f"{out_root.rstrip('/')}/_batches")
               if path_exists(spark, f"{d}/{_STAGED}/_SUCCESS")
               and not path_exists(spark, f"{d}/{_DONE}")]
    for stage in pending:
        _append_batch(spark, catalog_root, out_root, stage)
    return len(pending)


def stage_batch(spark: SparkSession, stage: str, responses: DataFrame, attempts: DataFrame, stored: DataFrame,
                catalog: Catalog, manifest: DataFrame, profiles=I.DEFAULT_PROFILES, run_ts=None,
                settings: I.HarvestSettings = I.HarvestSettings(), changed: DataFrame | None = None,
                last: str | None = None) -> None:
    """Plan a harvest and write its new rows, with ids, to one folder per table under
    ``stage``. Listing pages, candidates, new studies and records are written beside
    them, so no later step repeats the ones before.

    With ``last``, the stage of an earlier plan from the same catalog, only the studies
    that the ``changed`` responses touch are planned again."""
    materialize = step_writer(spark, f"{stage}/_planned")
    if last is None:
        records, plan = I.plan_harvest(responses, catalog.projects, attempts, stored, profiles,
                                       run_ts, settings, materialize)
    else:
        records, plan = replan_harvest(responses, changed, lambda name: spark.read.parquet(f"{last}/_planned/{name}"),
                                       catalog.projects, attempts, stored, materialize, profiles, settings)
    batch = I.assign_ids(materialize(records, "records"), materialize(plan, "files"), catalog,
                         manifest, responses, run_ts, settings)
    for name in BATCH_TABLES:
        with_defaults(batch.table(name), name).write.mode("errorifexists").parquet(f"{stage}/{name}")


def harvest(spark: SparkSession, inputs_root: str, catalog_root: str, out_root: str,
            profiles=I.DEFAULT_PROFILES, run_ts=None,
            settings: I.HarvestSettings = I.HarvestSettings(),
            responses: DataFrame | None = None) -> DataFrame:
    """Run the chosen sources over the landed inputs under ``inputs_root`` (or
    the given ``responses``) and append their new rows under ``out_root``.
    Returns the batch's projects (catalog columns plus 'source')."""
    return spark.read.parquet(f"{harvest_batch(spark, inputs_root, catalog_root, out_root, profiles, run_ts, settings, responses)}/projects")


def harvest_batch(spark: SparkSession, inputs_root: str, catalog_root: str, out_root: str,
                  profiles=I.DEFAULT_PROFILES, run_ts=None, settings: I.HarvestSettings = I.HarvestSettings(),
                  responses: DataFrame | None = None, changed: DataFrame | None = None, last: str | None = None) -> str:
    """:func:`harvest`, but returns the folder that holds the batch's own rows per table.
    ``changed`` and ``last`` are those of :func:`stage_batch`."""
    apply_runtime_conf(spark)
    finish_staged_batches(spark, catalog_root, out_root)
    # The repositories the sources write to are added when their id is missing.
    stored_repositories = read_table(spark, catalog_root, "repositories").unionByName(
        read_table(spark, out_root, "repositories"))
    append_new_ids(spark, out_root, "repositories",
                   seed_repositories(stored_repositories.limit(0)), stored_repositories)
    catalog = open_harvest_catalog(spark, catalog_root, out_root)
    if responses is None:
        responses = read_table(spark, inputs_root, "responses")
    attempts = read_table(spark, inputs_root, "attempts")
    stored = read_table(spark, inputs_root, "stored_paths")
    stage = f"{out_root.rstrip('/')}/_batches/{uuid.uuid4().hex}"
    stage_batch(spark, stage, responses, attempts, stored, catalog, _manifest(spark, catalog_root, out_root),
                profiles, run_ts, settings, changed, last)
    spark.range(1).write.mode("errorifexists").parquet(f"{stage}/{_STAGED}")
    _append_batch(spark, catalog_root, out_root, stage)
    # Downloads that earlier harvests planned may have an outcome by now.
    append_outcomes(spark, inputs_root, catalog_root, out_root)
    summary = I.batch_summary(spark.read.parquet(f"{stage}/_planned/candidates"),
                              spark.read.parquet(f"{stage}/_planned/new_studies"),
                              spark.read.parquet(f"{stage}/_planned/files"), profiles)
    summary.write.mode("errorifexists").parquet(f"{stage}/_summary")
    print_summary(spark.read.parquet(f"{stage}/_summary"))
    return stage


def print_summary(summary: DataFrame) -> None:
    """Print the per-source ingest summary (one short line per source)."""
    for row in summary.orderBy("source").collect():
        print(f"harvest {row['source']}: {row['candidates']} candidates, {row['known']} known, "
              f"{row['new']} new, {row['files_succeeded']} files downloaded")


def _run(spark: SparkSession, root: str, profiles, with_source: bool = False) -> DataFrame:
    out = work_dir(spark, "harvest")
    projects = harvest(spark, root, root, out, profiles)
    cols = HARVEST_COLUMNS[:1] + (("source",) if with_source else ()) + HARVEST_COLUMNS[1:]
    return projects.select(*cols)


def run_harvest_search(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, ("search",))


def run_harvest_crawl(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, ("crawl",))


def run_harvest_dataverse(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, ("dataverse",))


def run_harvest_site(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, ("site",))


def run_harvest_all(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, I.DEFAULT_PROFILES, with_source=True)


# ---------------------------------------------------------------------------
# Steps of the harvest, each as its own job

def run_new_projects(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of the listing sources whose project URL is not stored."""
    apply_runtime_conf(spark)
    pages = step_writer(spark, work_dir(spark, "new_projects"))(L.listing_pages(read_table(spark, root, "responses")), "pages")
    parts = [I.profile_candidates(pages, n) for n in ("search", "crawl", "dataverse")]
    cands = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return I.new_studies(cands, read_table(spark, root, "projects")).select(
        "source", "study_key", "project_url")


def run_metadata_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every response that a harvest still needs: listing pages, details, materials, file
    lists, seeds and web pages. Listing pages are parsed once and written; what the
    studies and the cutoff need is read from there."""
    apply_runtime_conf(spark)
    step = step_writer(spark, work_dir(spark, "metadata_requests"))
    responses, projects = read_table(spark, root, "responses"), read_table(spark, root, "projects")
    pages = step(L.listing_pages(responses), "pages")
    return Q.metadata_requests(responses, pages, step(Q.listed_new_studies(pages, projects), "new_studies"), projects)


def run_documentation_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Search studies with a numeric id and no material links get their
    documentation PDF to fetch."""
    apply_runtime_conf(spark)
    responses = read_table(spark, root, "responses")
    studies = I.profile_candidates(responses, "search").select(
        "study_key", M.resolve_numeric_id(F.col("row_json"), F.lit("search")).alias("numeric_id"))
    links = P.material_links(responses, "search").select(
        F.col("numeric_id").alias("_nid")).distinct()
    bare = studies.filter(F.col("numeric_id").isNotNull()).join(
        links, F.col("numeric_id").cast("string") == F.col("_nid"), "left_anti")
    n = F.col("numeric_id").cast("string")
    return bare.select(
        "study_key", "numeric_id",
        F.concat(F.lit("documentation_"), n, F.lit(".pdf")).alias("file_name"),
        F.lit("pdf").alias("file_type"),
        F.concat(F.lit(I.DOCUMENTATION_BASE + "/catalog/"), n,
                 F.lit("/pdf-documentation")).alias("file_url"))


def blocked_placeholders(spark: SparkSession, out_root: str,
                         settings: I.HarvestSettings = I.HarvestSettings()) -> DataFrame:
    """The blocked-site placeholders a harvest appended under ``out_root``,
    read back from the appended tables: project, file, owner, license and
    keyword count."""
    site = settings.profile("site").project_base
    projects = read_table(spark, out_root, "projects").filter(F.col("project_url") == site)
    files = read_table(spark, out_root, "files").filter(F.col("file_name") == "site_blocked")
    owners = read_table(spark, out_root, "person_role").filter(F.col("role") == "OWNER")
    licenses = read_table(spark, out_root, "licenses")
    n_kw = read_table(spark, out_root, "keywords").groupBy("project_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_keywords"))
    p = projects.select(F.col("id").alias("project_id"), "project_url", "title")
    out = (p.join(files.select("project_id", "file_name", "file_type", "status"), "project_id")
           .join(owners.select("project_id", "role"), "project_id")
           .join(licenses.select("project_id", "license"), "project_id")
           .join(n_kw, "project_id", "left"))
    return out.select("project_url", "title", "file_name", "file_type", "status", "role",
                      "license", F.coalesce("n_keywords", F.lit(0)).alias("n_keywords"))


def run_blocked_sources(spark: SparkSession, root: str) -> DataFrame:
    """Harvest the plain site; when its seeds yield no candidate page the
    harvest appends the blocked-site placeholder, returned here (no row
    otherwise)."""
    out = work_dir(spark, "blocked_sources")
    harvest(spark, root, root, out, ("site",))
    return blocked_placeholders(spark, out)


def ingest_summary(responses: DataFrame, projects: DataFrame, attempts: DataFrame,
                   stored: DataFrame, step: Callable[[DataFrame, str], DataFrame],
                   profiles=I.DEFAULT_PROFILES) -> DataFrame:
    """Per source, as that source's own harvest would run: candidate studies,
    those already known, new ones, and the new studies' files settled
    SUCCEEDED. ``step`` writes what several of the figures are read from."""
    cands, plans = None, None
    pages = step(L.listing_pages(responses), "pages")
    for name in profiles:
        mine = I.profile_candidates(responses if name == "site" else pages, name).withColumn("profile_no", F.lit(0))
        mine = step(mine, f"candidates_{name}")
        records = step(I.profile_records(I.new_studies(mine, projects), responses, name), f"records_{name}")
        plan = I.profile_file_plan(records, responses, attempts, stored, name, materialize=step)
        cands = mine if cands is None else cands.unionByName(mine)
        plans = plan if plans is None else plans.unionByName(plan)
    return I.batch_summary(cands, I.new_studies(cands, projects), plans, profiles)


def run_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    apply_runtime_conf(spark)
    return ingest_summary(read_table(spark, root, "responses"), read_table(spark, root, "projects"),
                          read_table(spark, root, "attempts"), read_table(spark, root, "stored_paths"),
                          step_writer(spark, work_dir(spark, "ingest_summary")))


def run_project_records(spark: SparkSession, root: str) -> DataFrame:
    """New studies of every source as the fifteen project columns (no id),
    dated by the latest landed response."""
    apply_runtime_conf(spark)
    responses = read_table(spark, root, "responses")
    records, _ = I.plan_harvest(responses, read_table(spark, root, "projects"),
                                read_table(spark, root, "attempts"), read_table(spark, root, "stored_paths"),
                                materialize=step_writer(spark, work_dir(spark, "project_records")))
    latest = responses.agg(F.max("fetched_at").cast("timestamp_ntz").alias("_dl"))
    keyed = records.withColumn("_dl", latest.scalar())
    parts = []
    for name, profile in M.PROFILES.items():
        mine = keyed.filter(F.col("source") == name)
        parts.append(mine.select("source", *[c.alias(n) for n, c in
                                             I._project_columns(profile).items()]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_append_projects(spark: SparkSession, root: str) -> DataFrame:
    """Append the harvest's new projects above the current maximum id and
    return the appended rows, all columns."""
    return typed(harvest(spark, root, root, work_dir(spark, "harvest")), "projects")


def run_append_children(spark: SparkSession, root: str) -> DataFrame:
    """Append keyword, person, license and file rows for the new projects and
    return (table_name, id, project_id, value) for each appended row."""
    out = harvest_batch(spark, root, root, work_dir(spark, "harvest"))
    parts = [
        read_table(spark, out, "keywords").select(F.lit("keywords").alias("table_name"), "id",
                                                  "project_id", F.col("keyword").alias("value")),
        read_table(spark, out, "person_role").select(
            F.lit("person_role").alias("table_name"), "id", "project_id",
            F.concat_ws(" | ", "name", "role").alias("value")),
        read_table(spark, out, "licenses").select(F.lit("licenses").alias("table_name"), "id",
                                                  "project_id", F.col("license").alias("value")),
        read_table(spark, out, "files").select(
            F.lit("files").alias("table_name"), "id", "project_id",
            F.concat_ws(" | ", "file_name", "file_type", "status").alias("value")),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


__all__ = ["harvest", "finish_staged_batches", "ingest_summary", "CATALOG_TABLES"]
