"""One run from landed responses to a labelled, published catalog.

A refresh harvests all sources, settles every planned download, labels old and new
projects together, writes the report tables, and then publishes the result as the next
version of the catalog. Everything is written to the run's own folder, which readers
don't see before the last step. A run that stops is simply started again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.operators import classify as C
from studyloom.operators import downloads as D
from studyloom.operators import ingest as I
from studyloom.plans.catalog_jobs import report_tables
from studyloom.plans.curation_jobs import new_placeholders
from studyloom.plans.harvest_jobs import BATCH_TABLES, stage_batch
from studyloom.session import apply_runtime_conf, work_dir
from studyloom.sources.catalog import read_table, seed_repositories, typed
from studyloom.sources.versions import Version, current_version, publish, stored_version

REFRESH_COLUMNS = ("project_url", "is_new", "repository_id", "title", "type", "primary_class", "secondary_class")


def refresh_catalog(spark: SparkSession, inputs_root: str, catalog_root: str, out_root: str,
                    profiles=I.DEFAULT_PROFILES, run_ts=None, settings: I.HarvestSettings = I.HarvestSettings(),
                    rules=C.DEFAULT_RULES) -> Version:
    """Bring the catalog published under ``out_root`` up to date with the responses,
    attempts and stored paths under ``inputs_root``, and publish it.

    The first run starts from the plain tables under ``catalog_root``, which are only
    read. Stored projects keep their text and classes; their type can change when one of
    their pending files arrives. In the published projects, ``is_new`` marks those that
    this run added. The report tables lie beside them, in the folder of the version's
    ``report`` entry. One run at a time may refresh a catalog."""
    apply_runtime_conf(spark)
    version = current_version(spark, out_root) or stored_version(spark, catalog_root)
    run = f"{out_root.rstrip('/')}/runs/{uuid.uuid4().hex}"

    def add(version: Version, name: str, rows: DataFrame, folder: str) -> Version:
        typed(rows, name).write.mode("errorifexists").parquet(f"{run}/{folder}")
        return version.with_rows(name, f"{run}/{folder}")

    repositories = version.table(spark, "repositories")
    seeds = seed_repositories(repositories.limit(0)).join(repositories, "id", "left_anti")
    version = add(version, "repositories", seeds, "repositories")
    stored_projects = version.table(spark, "projects")

    responses, attempts, stored = (read_table(spark, inputs_root, name) for name in ("responses", "attempts", "stored_paths"))
    stage_batch(spark, run, responses, attempts, stored, version.catalog(spark), version.table(spark, "manifest"),
                profiles, run_ts, settings)
    for name in BATCH_TABLES:
        version = version.with_rows(name, f"{run}/{name}")

    manifest = version.table(spark, "manifest")
    outcomes = D.manifest_outcomes(version.table(spark, "files"), manifest, attempts, stored)
    outcomes.write.mode("errorifexists").parquet(f"{run}/outcomes")
    outcomes = spark.read.parquet(f"{run}/outcomes")
    version = add(version, "files", outcomes.filter(F.col("status").isNotNull()), "settled_files")
    bare = new_placeholders(version.table(spark, "projects"), version.table(spark, "files"), manifest,
                            outcomes.filter(F.col("status").isNull()))
    version = add(version, "files", bare, "placeholders")

    catalog = version.catalog(spark)
    projects = stored_projects.withColumn("is_new", F.lit(False)).unionByName(
        typed(spark.read.parquet(f"{run}/projects"), "projects").withColumn("is_new", F.lit(True)))
    C.classify_projects(projects, catalog.files, catalog.keywords, rules=rules).write.mode(
        "errorifexists").parquet(f"{run}/labelled_projects")
    version = version.with_table("projects", f"{run}/labelled_projects").with_table("report", f"{run}/report")
    for name, table in report_tables(labelled_projects(spark, version), catalog.repositories).items():
        table.write.mode("errorifexists").parquet(f"{run}/report/{name}")
    return publish(spark, out_root, version)


def labelled_projects(spark: SparkSession, version: Version) -> DataFrame:
    """The projects of a published version with their labels."""
    return spark.read.parquet(*version.folders["projects"])


def run_refresh_catalog(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Refresh the catalog under ``root`` into ``out_root``; one row per project."""
    version = refresh_catalog(spark, root, root, out_root or work_dir(spark, "refresh_catalog"))
    return labelled_projects(spark, version).select(*REFRESH_COLUMNS)


