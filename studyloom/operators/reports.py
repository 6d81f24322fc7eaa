"""Summary tables behind the catalog statistics and the repository report.

Inputs are the catalog tables or a classified projects frame (projects plus
type, primary_class, secondary_class). Every table is a grouped aggregate
over a handful of report keys (repository, type, class), so the shuffles
carry one partial row per key and task rather than one row per project.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyloom.functions.text import class_code, class_name, cut, percent, shorten, strip
from studyloom.operators.classify import PROJECT_TYPES, SUCCEEDED
from studyloom.operators.ids import with_dense_rank


def type_order(col) -> F.Column:
    """Display position of a project type (1 to 4)."""
    order = F.create_map(*[x for i, t in enumerate(PROJECT_TYPES, 1)
                           for x in (F.lit(t), F.lit(i))])
    return F.element_at(order, col).cast("int")


def _ranked(df: DataFrame, order, partition=None, name: str = "rank") -> DataFrame:
    w = Window.orderBy(*order) if partition is None else Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def _types_frame(spark) -> DataFrame:
    return spark.createDataFrame([(t, i) for i, t in enumerate(PROJECT_TYPES, 1)],
                                 "type string, ord int")


# ---------------------------------------------------------------------------
# Plain catalog statistics

def project_count(projects: DataFrame) -> DataFrame:
    return projects.agg(F.count(F.lit(1)).cast("bigint").alias("n_projects"))


def file_status_summary(files: DataFrame) -> DataFrame:
    """Files per exact status, ranked by status (code point order)."""
    counts = files.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("n_files"))
    # One row per distinct status: a small frame, so the global rank is cheap.
    return _ranked(counts, [F.col("status").asc_nulls_first()]).select("status", "rank", "n_files")


def catalog_stats(projects: DataFrame, files: DataFrame) -> DataFrame:
    """File rows per status with the project count repeated on each row."""
    total = project_count(projects).scalar()
    return file_status_summary(files).select("status", "rank", "n_files",
                                             total.alias("total_projects"))


def extension_counts(files: DataFrame, status: str = SUCCEEDED) -> DataFrame:
    """Files with the given status per normalized extension, largest first."""
    counts = (files.filter(F.col("status") == status)
              .groupBy(strip(F.lower(F.col("file_type"))).alias("file_type"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("n_files")))
    return _ranked(counts, [F.desc("n_files"), F.asc("file_type")]).select(
        "file_type", "rank", "n_files")


def license_counts(licenses: DataFrame) -> DataFrame:
    """License rows and distinct projects per exact license text."""
    return licenses.groupBy("license").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.countDistinct("project_id").cast("bigint").alias("n_projects"))


def project_file_counts(projects: DataFrame, files: DataFrame) -> DataFrame:
    """File rows per projects row, whatever their status; 0 when none."""
    counts = files.groupBy(F.col("project_id").alias("_pid")).agg(
        F.count(F.lit(1)).alias("n_files"))
    return (projects.select("id").join(counts, F.col("id") == F.col("_pid"), "left")
            .select("id", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files")))


# ---------------------------------------------------------------------------
# Tables over classified projects

def type_distribution(classified: DataFrame) -> DataFrame:
    """Projects per type, all four types shown even at zero."""
    counts = classified.groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    # The type list has four rows by definition.
    return (F.broadcast(_types_frame(classified.sparkSession)).join(counts, "type", "left")
            .select("type", "ord", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_projects")))


def _with_repository(classified: DataFrame, repositories: DataFrame) -> DataFrame:
    repos = repositories.select(F.col("id").alias("_rid"), F.col("name").alias("repository"))
    return classified.join(repos, classified["repository_id"] == repos["_rid"], "inner").drop("_rid")


def repository_type_counts(classified: DataFrame, repositories: DataFrame) -> DataFrame:
    """Projects per (repository name, type); projects of unknown repositories
    are left out."""
    counts = (classified.groupBy("repository_id", "type").agg(F.count(F.lit(1)).alias("n"))
              .transform(lambda d: _with_repository(d, repositories))
              .groupBy("repository", "type").agg(F.sum("n").cast("bigint").alias("n_projects")))
    return _ranked(counts, [F.col("repository").asc_nulls_first(),
                            F.col("type").asc_nulls_first()]).select(
        "repository", "type", "rank", "n_projects")


def repository_class_counts(classified: DataFrame, repositories: DataFrame) -> DataFrame:
    """Projects per (repository id, non-NULL primary class)."""
    counts = (classified.filter(F.col("primary_class").isNotNull())
              .groupBy("repository_id", "primary_class")
              .agg(F.count(F.lit(1)).cast("bigint").alias("n_projects")))
    return _with_repository(counts, repositories).select(
        "repository_id", "repository", "primary_class", "n_projects")


def combined_class_counts(class_counts: DataFrame) -> DataFrame:
    """Class counts summed across repositories."""
    return class_counts.groupBy("primary_class").agg(
        F.sum("n_projects").cast("bigint").alias("n_projects"))


def _repo_type_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("repository_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("type") == "QDA_PROJECT").alias("n_qda"),
        F.count_if(F.col("type") == "QD_PROJECT").alias("n_qd"),
        F.count_if(F.col("type") == "OTHER_PROJECT").alias("n_other"),
        F.count_if(F.col("type") == "NOT_A_PROJECT").alias("n_not"),
        F.count_distinct("primary_class").alias("n_classes"))


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def repository_scorecard(classified: DataFrame, repositories: DataFrame) -> DataFrame:
    """Per repository: total, QDA and QD counts and distinct classes; zeros for
    a repository without projects."""
    stats = _repo_type_counts(classified).withColumnRenamed("repository_id", "_rid")
    out = repositories.join(stats, repositories["id"] == stats["_rid"], "left")
    return out.select(F.col("id").alias("repository_id"), F.col("name").alias("repository"),
                      _zero("total"), _zero("n_qda"), _zero("n_qd"), _zero("n_classes"))


def class_ranking(class_counts: DataFrame, partition=None, top_n: int | None = 20) -> DataFrame:
    """Rank classes by count (descending), ties by class (ascending)."""
    ranked = _ranked(class_counts, [F.desc("n_projects"), F.asc("primary_class")], partition)
    return ranked.filter(F.col("rank") <= top_n) if top_n else ranked


def repository_class_ranking(class_counts: DataFrame, top_n: int = 20,
                             name_width: int = 52) -> DataFrame:
    """Top classes per repository as (rank, code, name, count)."""
    ranked = class_ranking(class_counts, ["repository_id"], top_n)
    return ranked.select("repository_id", "rank", class_code("primary_class").alias("code"),
                         shorten(class_name("primary_class"), name_width).alias("name"),
                         "n_projects")


def type_share(classified: DataFrame, repositories: DataFrame) -> DataFrame:
    """Each type's count and share (one decimal) within its repository."""
    counts = classified.groupBy("repository_id", "type").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(repositories.select(F.col("id").alias("repository_id")),
                         "repository_id", "left_semi")
    w = Window.partitionBy("repository_id")
    return counts.select(
        "repository_id", "type", type_order(F.col("type")).alias("ord"),
        F.col("n").cast("bigint").alias("n_projects"),
        percent(F.col("n"), F.sum("n").over(w)).alias("pct"))


def top_classes(classified: DataFrame, top_n: int = 15) -> DataFrame:
    counts = (classified.filter(F.col("primary_class").isNotNull())
              .groupBy("primary_class").agg(F.count(F.lit(1)).cast("bigint").alias("n_projects")))
    return class_ranking(counts, None, top_n).select("rank", "primary_class", "n_projects")


def overall_class_ranking(combined: DataFrame, n_projects_total: DataFrame, top_n: int = 15,
                          name_width: int = 48) -> DataFrame:
    """Top classes across repositories with their share of all projects."""
    ranked = class_ranking(combined, None, top_n)
    total = n_projects_total.select("n_projects").scalar()
    return ranked.select(
        "rank", class_code("primary_class").alias("code"),
        cut(class_name("primary_class"), name_width).alias("name"), "n_projects",
        percent(F.col("n_projects"), total).alias("pct"))


def repository_overview(classified: DataFrame, repositories: DataFrame,
                        class_counts: DataFrame) -> DataFrame:
    """Per repository: total, a count per type and the dominant class."""
    stats = _repo_type_counts(classified).withColumnRenamed("repository_id", "_rid")
    top = (class_ranking(class_counts, ["repository_id"], 1)
           .select(F.col("repository_id").alias("_tid"), F.col("primary_class").alias("top_class"),
                   F.col("n_projects").alias("top_count")))
    out = (repositories.join(stats, repositories["id"] == stats["_rid"], "left")
           .join(top, repositories["id"] == top["_tid"], "left"))
    return out.select(F.col("id").alias("repository_id"), F.col("name").alias("repository"),
                      _zero("total"), _zero("n_qda"), _zero("n_qd"), _zero("n_other"),
                      _zero("n_not"), "top_class", _zero("top_count"))


def classification_table(classified: DataFrame, file_counts: DataFrame) -> DataFrame:
    """The classification spreadsheet rows, ranked by repository, type, title, id."""
    counts = file_counts.withColumnRenamed("id", "_fid")
    rows = classified.join(counts, classified["id"] == counts["_fid"], "left").select(
        "id", "repository_id", F.col("type").alias("project_type"),
        F.col("title").alias("project_title"), "primary_class", "secondary_class",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("no_project_files"))
    # A total order over all projects, numbered by a distributed sort rather
    # than a single-partition window.
    order = [F.col(c).asc_nulls_first() for c in
             ("repository_id", "project_type", "project_title", "id")]
    return with_dense_rank(rows, order).select(
        "id", "rank", "repository_id", "project_type", "project_title", "primary_class",
        "secondary_class", "no_project_files")


def class_chart_series(class_counts: DataFrame, combined: DataFrame, top_n: int = 20,
                       label_width: int = 44) -> DataFrame:
    """Bar-chart series per repository and overall ('all'): top classes, a
    shortened label, the count and the count relative to the largest."""
    per_repo = class_counts.select(F.col("repository").alias("series"), "repository_id",
                                   "primary_class", "n_projects")
    overall = combined.select(F.lit("all").alias("series"),
                              F.lit(None).cast("bigint").alias("repository_id"),
                              "primary_class", "n_projects")
    both = per_repo.unionByName(overall)
    ranked = class_ranking(both, ["series", "repository_id"], top_n)
    w = Window.partitionBy("series", "repository_id")
    return ranked.select(
        "series", "rank", shorten(class_name("primary_class"), label_width).alias("label"),
        "n_projects", (F.col("n_projects") / F.max("n_projects").over(w)).alias("rel"))


def repository_file_outcomes(files: DataFrame, projects: DataFrame, repositories: DataFrame,
                             aliases: dict[str, str] | None = None) -> DataFrame:
    """File rows per repository and status (aliases rewritten first). Files
    are counted per (project, status) before meeting the projects, so one
    very large project costs one row per status."""
    from studyloom.operators.classify import normalize_status
    per_project = (normalize_status(files.select("project_id", "status"), aliases)
                   .groupBy("project_id", "status").agg(F.count(F.lit(1)).alias("n")))
    owners = projects.select(F.col("id").alias("project_id"), "repository_id")
    counts = (per_project.join(owners, "project_id", "inner")
              .groupBy("repository_id", "status").agg(F.sum("n").alias("n_files")))
    return _with_repository(counts, repositories).select(
        "repository_id", "repository", "status", F.col("n_files").cast("bigint"))


def keyword_counts(keywords: DataFrame) -> DataFrame:
    """Keyword rows and distinct projects per keyword, stripped and
    lower-cased, most used first (rank ties by keyword)."""
    counts = (keywords.groupBy(F.lower(strip(F.col("keyword"))).alias("keyword"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                   F.count_distinct("project_id").cast("bigint").alias("n_projects")))
    return counts
