"""Jobs that keep a catalog in order between harvests and hand it over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.operators import classify as C
from studyloom.operators import curation as K
from studyloom.operators import downloads as D
from studyloom.operators.ids import max_id, with_ids_above
from studyloom.session import apply_runtime_conf, work_dir
from studyloom.sources.catalog import CATALOG_TABLES, append_new_ids, open_catalog, read_table


def _read(spark: SparkSession, name: str, *roots: str) -> DataFrame:
    rows = read_table(spark, roots[0], name)
    for root in roots[1:]:
        rows = rows.unionByName(read_table(spark, root, name))
    return rows


def _outcomes(spark: SparkSession, inputs_root: str, files: DataFrame, manifest: DataFrame) -> DataFrame:
    return D.manifest_outcomes(files, manifest, read_table(spark, inputs_root, "attempts"),
                               read_table(spark, inputs_root, "stored_paths"))


def append_outcomes(spark: SparkSession, inputs_root: str, catalog_root: str, out_root: str) -> None:
    """Append to the files under ``out_root`` every download outcome known by now; only
    what is missing is added, so the job may be stopped and run again."""
    files, manifest = (_read(spark, name, catalog_root, out_root) for name in ("files", "manifest"))
    known = _outcomes(spark, inputs_root, files, manifest).filter(F.col("status").isNotNull())
    append_new_ids(spark, out_root, "files", known, None)


def new_placeholders(projects: DataFrame, files: DataFrame, manifest: DataFrame, pending: DataFrame) -> DataFrame:
    """Files rows, with new ids, for projects that ended up without files."""
    bare = D.missing_placeholders(projects, files, pending)
    return with_ids_above(bare, [F.col("project_id"), F.col("status")], max_id((files, "id"), (manifest, "file_id")))


def settle_catalog(spark: SparkSession, inputs_root: str, catalog_root: str, out_root: str) -> None:
    """Append the known download outcomes, then a placeholder for each project that ended
    up without files. Like :func:`append_outcomes` it may be stopped and run again."""
    append_outcomes(spark, inputs_root, catalog_root, out_root)
    projects, files, manifest = (_read(spark, name, catalog_root, out_root) for name in ("projects", "files", "manifest"))
    pending = _outcomes(spark, inputs_root, files, manifest).filter(F.col("status").isNull())
    append_new_ids(spark, out_root, "files", new_placeholders(projects, files, manifest, pending), files)


def run_settled_files(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Settle the catalog under ``root`` and return its files table afterwards."""
    apply_runtime_conf(spark)
    out = out_root or work_dir(spark, "settled_files")
    settle_catalog(spark, root, root, out)
    return _read(spark, "files", root, out)


def run_role_repair(spark: SparkSession, root: str) -> DataFrame:
    return K.role_repair(read_table(spark, root, "person_role"))


def run_repair_catalog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the repaired catalog, its manifest and the rows set aside to a new
    location and return the child counts of the projects that remain."""
    apply_runtime_conf(spark)
    out = out_dir or work_dir(spark, "repair_catalog")
    catalog, manifest, aside = K.repair_catalog(open_catalog(spark, root, add_seeds=False),
                                                read_table(spark, root, "manifest"))
    for name in CATALOG_TABLES:
        catalog.table(name).write.mode("errorifexists").parquet(f"{out}/{name}")
    manifest.write.mode("errorifexists").parquet(f"{out}/manifest")
    aside.write.mode("errorifexists").parquet(f"{out}/set_aside")
    return K.child_counts(open_catalog(spark, out, add_seeds=False))


def run_type_by_extension_mix(spark: SparkSession, root: str) -> DataFrame:
    return C.type_by_extension_mix(read_table(spark, root, "projects"), read_table(spark, root, "files"))


def run_qualitative_materials(spark: SparkSession, root: str) -> DataFrame:
    return K.qualitative_materials(read_table(spark, root, "projects"), read_table(spark, root, "files"))


def run_spot_check_sample(spark: SparkSession, root: str, n: int = 100, seed: int = 1) -> DataFrame:
    return K.spot_check_sample(read_table(spark, root, "projects"), read_table(spark, root, "keywords"), n, seed)


def run_archive_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one record per project to its own location and return the records."""
    apply_runtime_conf(spark)
    out = out_dir or f"{work_dir(spark, 'archive_records')}/records"
    records = K.archive_records(open_catalog(spark, root, add_seeds=False), read_table(spark, root, "manifest"))
    records.write.mode("errorifexists").parquet(out)
    return spark.read.schema(records.schema).parquet(out)
