"""Catalog checks and repairs: constraints, orphans and repeated file rows.

The stored catalog has no enforced keys, so these run as set operations:
anti-joins for foreign keys, grouped counts for duplicate ids and an
aggregate per (project, file name) for repeated files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.operators.classify import normalize_status
from studyloom.sources.catalog import Catalog

# Columns declared NOT NULL, per table (besides the id key).
NOT_NULL = {
    "repositories": ("name", "url"),
    "projects": ("repository_id", "repository_url", "project_url", "title", "download_date",
                 "download_repository_folder", "download_project_folder", "download_method"),
    "files": ("project_id", "file_name", "file_type", "status"),
    "keywords": ("project_id", "keyword"),
    "person_role": ("project_id", "name", "role"),
    "licenses": ("project_id", "license"),
}
# Allowed values of the two enumerated columns.
DOWNLOAD_METHODS = ("SCRAPING", "API-CALL")
ROLES = ("AUTHOR", "UPLOADER", "OWNER", "CONTRIBUTOR", "UNKNOWN")

_AUDIT_SCHEMA = "table_name string, id bigint, rule string"


def _row_rules(name: str, df: DataFrame) -> DataFrame:
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL[name]]
    if name == "projects":
        m = F.col("download_method")
        checks.append(F.when(m.isNotNull() & ~m.isin(*DOWNLOAD_METHODS), F.lit("download_method")))
    if name == "person_role":
        r = F.col("role")
        checks.append(F.when(r.isNotNull() & ~r.isin(*ROLES), F.lit("role")))
    return df.select(F.lit(name).alias("table_name"), F.col("id").cast("bigint").alias("id"),
                     F.explode(F.array_compact(F.array(*checks))).alias("rule"))


def _duplicate_ids(name: str, df: DataFrame) -> DataFrame:
    return (df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
            .select(F.lit(name).alias("table_name"), F.col("id").cast("bigint"),
                    F.lit("duplicate_id").alias("rule")))


def constraint_violations(catalog: Catalog) -> DataFrame:
    """(table_name, id, rule) for NOT NULL, enum and key-uniqueness breaks."""
    out = None
    for name in NOT_NULL:
        df = catalog.table(name)
        part = _row_rules(name, df).unionByName(_duplicate_ids(name, df))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def orphan_rows(catalog: Catalog) -> DataFrame:
    """(table_name, id, parent_id) for every child row whose parent is missing."""
    # Plain tables on both sides: adaptive execution splits the rows of a very large
    # project only where no aggregate sits between the shuffle and the join.
    repo_ids = catalog.repositories.select(F.col("id").alias("_parent"))
    project_ids = catalog.projects.select(F.col("id").alias("_parent"))
    parts = [("projects", "repository_id", repo_ids)] + [
        (t, "project_id", project_ids) for t in ("files", "keywords", "person_role", "licenses")]
    out = None
    for name, fk, parents in parts:
        child = catalog.table(name)
        part = (child.join(parents, child[fk] == parents["_parent"], "left_anti")
                .select(F.lit(name).alias("table_name"), F.col("id").cast("bigint"),
                        F.col(fk).cast("bigint").alias("parent_id")))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_file_ids(files: DataFrame) -> DataFrame:
    """Ids of file rows that repeat a lower-id row's (project_id, file_name).

    The lowest id per key is a partial aggregate, and rows that are not a lowest
    one are found by their id too, so that a heavily repeated key never meets in
    one task, as it would in a window."""
    key = ["project_id", "file_name"]
    first = files.groupBy(*key).agg(F.min("id").alias("id"))
    return files.dropna(subset=["id", *key]).join(first, ["id", *key], "left_anti").select("id")


def dedup_files(files: DataFrame) -> DataFrame:
    """Keep the lowest-id row per (project_id, exact file_name)."""
    kept = (files.groupBy("project_id", "file_name")
            .agg(F.min(F.struct("id", "file_type", "status")).alias("_k")))
    return kept.select(F.col("_k.id").alias("id"), "project_id", "file_name",
                       F.col("_k.file_type").alias("file_type"), F.col("_k.status").alias("status"))


def repair_files(files: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rewrite status aliases and drop repeated file rows."""
    return normalize_status(dedup_files(files), aliases)


def quality_audit(catalog: Catalog) -> DataFrame:
    """Every broken rule as (table_name, id, rule): constraints, orphans
    ('orphan') and repeated files ('duplicate_file')."""
    orphans = orphan_rows(catalog).select("table_name", "id", F.lit("orphan").alias("rule"))
    dups = duplicate_file_ids(catalog.files).select(
        F.lit("files").alias("table_name"), "id", F.lit("duplicate_file").alias("rule"))
    return constraint_violations(catalog).unionByName(orphans).unionByName(dups).distinct()


def duplicate_projects(projects: DataFrame) -> DataFrame:
    """Every projects row whose project_url is stored more than once:
    (project_url, id, keep_id, n_copies), keep_id being the lowest id of the
    URL. One row per stored row, so a URL with very many copies is never
    gathered into one list."""
    per_url = projects.groupBy("project_url").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("n_copies")).filter(
        F.col("n_copies") > 1)
    return projects.select("project_url", "id").join(per_url, "project_url", "inner").select(
        "project_url", F.col("id").cast("bigint"), F.col("keep_id").cast("bigint"),
        F.col("n_copies").cast("bigint"))
