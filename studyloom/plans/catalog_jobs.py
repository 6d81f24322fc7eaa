"""Jobs over an existing catalog: statistics, quality, classification and the
report tables. ``root`` is the folder holding the catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.functions.text import display_name
from studyloom.operators import classify as C
from studyloom.operators import quality as Q
from studyloom.operators import reports as R
from studyloom.session import apply_runtime_conf, work_dir
from studyloom.sources.catalog import (CATALOG_TABLES, SCHEMAS, Catalog, export_csv, open_catalog,
                                       read_table, table_row_counts)


def _catalog(spark: SparkSession, root: str, add_seeds: bool = False) -> Catalog:
    apply_runtime_conf(spark)
    return open_catalog(spark, root, add_seeds=add_seeds)


def classified(catalog: Catalog, rules=C.DEFAULT_RULES, aliases=None) -> DataFrame:
    return C.classify_projects(catalog.projects, catalog.files, catalog.keywords, rules=rules,
                               aliases=aliases)


# ---------------------------------------------------------------------------
# Statistics

def run_project_count(spark: SparkSession, root: str) -> DataFrame:
    return R.project_count(_catalog(spark, root).projects)


def run_file_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.file_status_summary(_catalog(spark, root).files)


def run_catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root)
    return R.catalog_stats(cat.projects, cat.files)


def run_extension_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.extension_counts(_catalog(spark, root).files)


def run_license_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.license_counts(_catalog(spark, root).licenses)


def run_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts(_catalog(spark, root))


def run_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Open the catalog (all six tables typed, empty where absent) and return
    its repositories with the seed rows added where their id is missing."""
    return _catalog(spark, root, add_seeds=True).repositories


def run_csv_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "csv_export")
    return export_csv(_catalog(spark, root), out)


# ---------------------------------------------------------------------------
# Quality

def run_normalize_status(spark: SparkSession, root: str) -> DataFrame:
    return C.normalize_status(_catalog(spark, root).files)


def run_dedup_files(spark: SparkSession, root: str) -> DataFrame:
    return Q.dedup_files(_catalog(spark, root).files)


def run_repair_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Repair the files table and write it to a new location; the source
    catalog is left untouched."""
    out = out_dir or work_dir(spark, "repair_files")
    Q.repair_files(_catalog(spark, root).files).write.mode("errorifexists").parquet(f"{out}/files")
    return read_table(spark, out, "files")


def run_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return Q.constraint_violations(_catalog(spark, root))


def run_orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphan_rows(_catalog(spark, root))


def run_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    return Q.quality_audit(_catalog(spark, root))


# ---------------------------------------------------------------------------
# Classification

def run_project_type(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root)
    return C.project_type(cat.projects, cat.files)


def run_project_text(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root)
    return C.project_text(cat.projects, cat.keywords)


def run_topic_class(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root)
    return C.topic_class(cat.projects, cat.keywords)


def run_project_file_counts(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root)
    return R.project_file_counts(cat.projects, cat.files)


def write_classified_catalog(catalog: Catalog, out_dir: str, rules=C.DEFAULT_RULES,
                             aliases=None) -> None:
    """Write the whole catalog to ``out_dir`` with the three label columns
    added to projects; the source is only read."""
    classified(catalog, rules, aliases).write.mode("errorifexists").parquet(f"{out_dir}/projects")
    for name in CATALOG_TABLES:
        if name != "projects":
            catalog.table(name).write.mode("errorifexists").parquet(f"{out_dir}/{name}")


def read_classified(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = SCHEMAS["projects"].fieldNames() + ["type", "primary_class", "secondary_class"]
    return spark.read.parquet(f"{out_dir}/projects").select(*schema)


def run_classified_catalog(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or work_dir(spark, "classified_catalog")
    write_classified_catalog(_catalog(spark, root), out)
    return read_classified(spark, out).select("id", "title", "type", "primary_class",
                                              "secondary_class")


def run_classification_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The classification spreadsheet rows, also written as a CSV export."""
    from studyloom.sources.catalog import CSV_WRITE_OPTIONS
    cat = _catalog(spark, root)
    table = R.classification_table(classified(cat), R.project_file_counts(cat.projects, cat.files))
    out = out_dir or work_dir(spark, "classification_table")
    (table.orderBy("rank").drop("id", "rank").write.mode("errorifexists")
     .options(**CSV_WRITE_OPTIONS).csv(out))
    return table


# ---------------------------------------------------------------------------
# Report tables (from the classified projects)

def _classified(spark, root):
    cat = _catalog(spark, root)
    return cat, classified(cat)


def run_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.type_distribution(_classified(spark, root)[1])


def run_repository_type_counts(spark: SparkSession, root: str) -> DataFrame:
    cat, cls = _classified(spark, root)
    return R.repository_type_counts(cls, cat.repositories)


def _class_counts(spark, root):
    cat = _catalog(spark, root)
    cls = C.with_topic(cat.projects.select("id", "title", "description", "repository_id"),
                       cat.keywords)
    return cat, R.repository_class_counts(cls, cat.repositories)


def run_repository_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return _class_counts(spark, root)[1]


def run_combined_class_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.combined_class_counts(_class_counts(spark, root)[1])


def run_repository_class_ranking(spark: SparkSession, root: str) -> DataFrame:
    return R.repository_class_ranking(_class_counts(spark, root)[1])


def run_repository_scorecard(spark: SparkSession, root: str) -> DataFrame:
    cat, cls = _classified(spark, root)
    return R.repository_scorecard(cls, cat.repositories)


def run_type_share(spark: SparkSession, root: str) -> DataFrame:
    cat, cls = _classified(spark, root)
    return R.type_share(cls, cat.repositories)


def run_top_classes(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root)
    return R.top_classes(C.topic_class(cat.projects, cat.keywords))


def run_overall_class_ranking(spark: SparkSession, root: str) -> DataFrame:
    cat, counts = _class_counts(spark, root)
    return R.overall_class_ranking(R.combined_class_counts(counts), R.project_count(cat.projects))


def run_repository_overview(spark: SparkSession, root: str) -> DataFrame:
    cat, cls = _classified(spark, root)
    counts = R.repository_class_counts(cls, cat.repositories)
    return R.repository_overview(cls, cat.repositories, counts)


def run_class_chart_series(spark: SparkSession, root: str) -> DataFrame:
    _, counts = _class_counts(spark, root)
    return R.class_chart_series(counts, R.combined_class_counts(counts))


def report_tables(classified_projects: DataFrame, repositories: DataFrame,
                  display_names: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """All tables behind the repository report, from classified projects. The
    scorecard also carries each repository's display name (``display_names``,
    else the name in title case)."""
    counts = R.repository_class_counts(classified_projects, repositories)
    combined = R.combined_class_counts(counts)
    scorecard = R.repository_scorecard(classified_projects, repositories)
    return {
        "repository_scorecard": scorecard.withColumn(
            "display_name", display_name("repository", display_names)),
        "type_share": R.type_share(classified_projects, repositories),
        "repository_class_ranking": R.repository_class_ranking(counts),
        "class_chart_series": R.class_chart_series(counts, combined),
        "overall_class_ranking": R.overall_class_ranking(
            combined, R.project_count(classified_projects)),
        "repository_overview": R.repository_overview(classified_projects, repositories, counts),
        "type_distribution": R.type_distribution(classified_projects),
    }


def run_report_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Classify once (cached as a written table), write every report table
    under ``out_dir`` and return an index of (table_name, n_rows)."""
    cat = _catalog(spark, root)
    out = out_dir or work_dir(spark, "report_tables")
    classified(cat).write.mode("errorifexists").parquet(f"{out}/classified_projects")
    cls = spark.read.parquet(f"{out}/classified_projects")
    index = None
    for name, df in report_tables(cls, cat.repositories).items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
        part = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), F.col("n_rows").cast("bigint"))
        index = part if index is None else index.unionByName(part)
    return index


# ---------------------------------------------------------------------------
# Further catalog checks

def run_duplicate_projects(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_projects(_catalog(spark, root).projects)


def run_repository_file_outcomes(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root)
    return R.repository_file_outcomes(cat.files, cat.projects, cat.repositories)


def run_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.keyword_counts(_catalog(spark, root).keywords)


def run_class_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root)
    return C.rule_pattern_audit(cat.projects, cat.keywords)
