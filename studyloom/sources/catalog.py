"""The catalog: six typed tables stored as Parquet folders under one root.

repositories 1→N projects 1→N files / keywords / person_role / licenses.
A missing table reads as an empty frame of its declared type, so every job can
run against a new catalog. Appends are idempotent on ids: rows whose id is
already stored are never written twice, which makes a restarted job safe.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from studyloom.session import path_exists

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "repositories": _schema(("id", _L), ("name", _S), ("url", _S)),
    "projects": _schema(("id", _L), ("query_string", _S), ("repository_id", _L),
                        ("repository_url", _S), ("project_url", _S), ("version", _S),
                        ("title", _S), ("description", _S), ("language", _S), ("doi", _S),
                        ("upload_date", _S), ("download_date", T.TimestampNTZType()),
                        ("download_repository_folder", _S), ("download_project_folder", _S),
                        ("download_version_folder", _S), ("download_method", _S)),
    "files": _schema(("id", _L), ("project_id", _L), ("file_name", _S), ("file_type", _S),
                     ("status", _S)),
    "keywords": _schema(("id", _L), ("project_id", _L), ("keyword", _S)),
    "person_role": _schema(("id", _L), ("project_id", _L), ("name", _S), ("role", _S)),
    "licenses": _schema(("id", _L), ("project_id", _L), ("license", _S)),
}
CATALOG_TABLES = list(SCHEMAS)

# Harvest inputs and download state kept beside the catalog.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "responses": _schema(("source", _S), ("kind", _S), ("request_key", _S), ("query_rank", _I),
                         ("page_no", _I), ("page_size", _I), ("url", _S), ("http_status", _I),
                         ("error", _S), ("body", _S), ("fetched_at", T.TimestampNTZType())),
    "manifest": _schema(("file_id", _L), ("project_id", _L), ("pos", _I), ("file_url", _S),
                        ("file_name", _S), ("file_type", _S), ("dest_path", _S), ("status", _S)),
    "attempts": _schema(("file_url", _S), ("dest_path", _S), ("attempt_no", _I),
                        ("http_status", _I), ("error", _S),
                        ("attempted_at", T.TimestampNTZType())),
    "stored_paths": _schema(("dest_path", _S)),
}
ALL_SCHEMAS = {**SCHEMAS, **INPUT_SCHEMAS}

# The two repositories the harvest profiles write to: (id, folder name, base URL).
SEED_REPOSITORIES = [
    (1, "nada_archive", "https://catalog.arc-one.example.org"),
    (2, "dv_commons", "https://dv.commons.example.net"),
]


def table_file(spark: SparkSession, root: str, name: str) -> str | None:
    """Where table ``name`` is stored under ``root``: '<name>.parquet' or '<name>'."""
    for candidate in (f"{root.rstrip('/')}/{name}.parquet", f"{root.rstrip('/')}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return None


def typed(rows: DataFrame, name: str) -> DataFrame:
    """The declared columns of table ``name``, each with its declared type."""
    return rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ALL_SCHEMAS[name].fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; empty when absent."""
    path = table_file(spark, root, name)
    return typed(spark.read.parquet(path), name) if path else spark.createDataFrame([], ALL_SCHEMAS[name])


# Landed responses are best stored partitioned by these columns: every step of
# a harvest reads one source and kind, so its scan is pruned to that folder.
RESPONSE_PARTITIONS = ("source", "kind")


def land_responses(responses: DataFrame, path: str) -> None:
    """Append fetched responses under ``path`` in the partitioned layout."""
    responses.write.mode("append").partitionBy(*RESPONSE_PARTITIONS).parquet(path)


@dataclass
class Catalog:
    """The six catalog tables as DataFrames."""
    repositories: DataFrame
    projects: DataFrame
    files: DataFrame
    keywords: DataFrame
    person_role: DataFrame
    licenses: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Catalog":
        current = {n: self.table(n) for n in CATALOG_TABLES}
        current.update(tables)
        return Catalog(**current)


def seed_repositories(repositories: DataFrame, seeds=None) -> DataFrame:
    """Add each seed repository whose id is missing; existing rows win."""
    spark = repositories.sparkSession
    seeds_df = spark.createDataFrame(list(seeds if seeds is not None else SEED_REPOSITORIES),
                                     SCHEMAS["repositories"])
    missing = seeds_df.join(repositories.select("id").distinct(), "id", "left_anti")
    return repositories.unionByName(missing)


def open_catalog(spark: SparkSession, root: str, *extra_roots: str, seeds=None,
                 add_seeds: bool = True) -> Catalog:
    """Open the catalog under ``root`` (plus rows appended under ``extra_roots``)
    with every table typed and seed repositories added when their id is missing."""
    tables = {}
    for name in CATALOG_TABLES:
        df = read_table(spark, root, name)
        for other in extra_roots:
            df = df.unionByName(read_table(spark, other, name))
        tables[name] = df
    if add_seeds:
        tables["repositories"] = seed_repositories(tables["repositories"], seeds)
    return Catalog(**tables)


# Values of child rows that may be left out when they are added.
CHILD_DEFAULTS = {"person_role": {"role": "UNKNOWN"}, "files": {"file_type": ""}}


def with_defaults(rows: DataFrame, name: str) -> DataFrame:
    """Rows for table ``name`` with the default of each value that is missing: a person's
    role is UNKNOWN, a file's type is empty."""
    for column, default in CHILD_DEFAULTS.get(name, {}).items():
        given = F.col(column) if column in rows.columns else F.lit(None).cast("string")
        rows = rows.withColumn(column, F.coalesce(given, F.lit(default)))
    return rows


def append_new_ids(spark: SparkSession, target_root: str, name: str, rows: DataFrame,
                   existing: DataFrame | None, key: str = "id") -> None:
    """Append ``rows`` to table ``name`` under ``target_root``, skipping any whose
    key is already in ``existing``; a rerun after a partial append adds only
    what is missing. Without ``existing``, the stored keys are left out of ``rows`` already."""
    if existing is not None:
        rows = rows.join(existing.select(key).distinct(), key, "left_anti")
    new = typed(with_defaults(rows, name), name)
    new.write.mode("append").parquet(f"{target_root.rstrip('/')}/{name}")


def table_row_counts(catalog: Catalog) -> DataFrame:
    """Rows per catalog table (0 for an empty one) plus a total row whose
    table_name is NULL."""
    counts = None
    for name in CATALOG_TABLES:
        one = catalog.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows")
        counts = one if counts is None else counts.unionByName(one)
    total = counts.agg(F.sum("n_rows").alias("n_rows")).select(
        F.lit(None).cast("string").alias("table_name"), "n_rows")
    return counts.unionByName(total).select("table_name", F.col("n_rows").cast("bigint"))


# Options that make Spark's CSV writer produce plain RFC 4180 text: a header,
# values kept exactly (no trimming), quotes only where needed, doubled inside.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def export_csv(catalog: Catalog, out_root: str) -> DataFrame:
    """Write each non-empty catalog table as CSV under ``out_root/<name>`` and
    return (table_name, rows_written); an empty table is skipped with 0."""
    spark = catalog.projects.sparkSession
    written = []
    for name in CATALOG_TABLES:
        df = catalog.table(name)
        n = df.count()
        if n > 0:
            df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(
                f"{out_root.rstrip('/')}/{name.lower()}")
        written.append((name, n))
    return spark.createDataFrame(written, "table_name string, rows_written bigint")
