"""Looking after a grown catalog: repairing it, picking out research material,
sampling it for review and handing it over."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.text import strip
from studyloom.operators import classify as C
from studyloom.operators.quality import ROLES
from studyloom.sources.catalog import Catalog

# What identifies a child row within its project.
CHILD_KEYS = {"files": ("file_name",), "keywords": ("keyword",), "person_role": ("name", "role"),
              "licenses": ("license",)}

# Kinds of research material and the words a file name must hold, first match wins.
MATERIAL_KINDS = (
    ("interview_instrument", ("interview", "instrument")),
    ("interview_schedule", ("interview", "schedule")),
    ("interview_document", ("interview",)),
    ("codebook", ("codebook",)),
    ("questionnaire", ("questionnaire",)),
)


# ---------------------------------------------------------------------------
# Repair

def repaired_role(role: Column) -> Column:
    """The allowed role that ``role`` misses only by case or outer spaces, else NULL."""
    name = F.translate(strip(role), ascii_lowercase, ascii_uppercase)
    return F.when(~role.isin(*ROLES) & name.isin(*ROLES), name)


def role_repair(person_role: DataFrame) -> DataFrame:
    """(id, project_id, role, repaired_role) for every row whose role can be repaired."""
    repaired = repaired_role(F.col("role"))
    return person_role.filter(repaired.isNotNull()).select(
        "id", "project_id", "role", repaired.alias("repaired_role"))


def _aside(rows: DataFrame, table: str, reason: str) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), "id", F.lit(reason).alias("reason"),
                       F.to_json(F.struct(*rows.columns)).alias("row"))


def repair_catalog(catalog: Catalog, manifest: DataFrame,
                   aliases: dict[str, str] | None = None) -> tuple[Catalog, DataFrame, DataFrame]:
    """(repaired catalog, repaired manifest, rows set aside).

    Projects of unknown repositories and child rows without a project are set
    aside. Projects with the same URL merge into the lowest id, which also takes
    their child and manifest rows. Then statuses and roles are corrected and of
    equal child rows of a project the lowest id stays."""
    projects, repositories = catalog.projects, catalog.repositories
    known = projects["repository_id"] == repositories["id"]
    placed = projects.join(repositories, known, "left_semi")
    aside = _aside(projects.join(repositories, known, "left_anti"), "projects", "unknown repository")

    # A missing URL equals no other.
    key = F.coalesce(F.concat(F.lit("="), "project_url"), F.col("id").cast("string"))
    columns = [F.col(c) for c in ["id", *[c for c in projects.columns if c != "id"]]]
    kept = placed.groupBy(key.alias("_key")).agg(F.min(F.struct(*columns)).alias("_p"))
    moved = (placed.select(F.col("id").alias("_from"), key.alias("_key"))
             .join(kept.select("_key", F.col("_p.id").alias("_to")), "_key")
             .filter(F.col("_from") != F.col("_to")).groupBy("_from").agg(F.min("_to").alias("_to")))
    tables = {"projects": kept.select("_p.*").select(*projects.columns)}

    def follow(rows: DataFrame) -> DataFrame:
        return (rows.join(moved, rows["project_id"] == moved["_from"], "left")
                .withColumn("project_id", F.coalesce("_to", "project_id")).drop("_from", "_to"))

    for name, keys in CHILD_KEYS.items():
        rows = catalog.table(name)
        has_project = rows["project_id"] == placed["id"]
        aside = aside.unionByName(_aside(rows.join(placed, has_project, "left_anti"), name, "no project"))
        rows = follow(rows.join(placed, has_project, "left_semi"))
        if name == "files":
            rows = C.normalize_status(rows, aliases)
        if name == "person_role":
            rows = rows.withColumn("role", F.coalesce(repaired_role(F.col("role")), "role"))
        rest = [c for c in rows.columns if c not in ("id", "project_id", *keys)]
        tables[name] = (rows.groupBy("project_id", *keys).agg(F.min(F.struct("id", *rest)).alias("_c"))
                        .select("project_id", *keys, "_c.*").select(*catalog.table(name).columns))
    return catalog.replace(**tables), follow(manifest), aside


def child_counts(catalog: Catalog) -> DataFrame:
    """Per project: id, project_url and the number of its child rows of each kind."""
    out = catalog.projects.select("id", "project_url")
    names = {"files": "n_files", "keywords": "n_keywords", "person_role": "n_persons",
             "licenses": "n_licenses"}
    columns = ["n_files", "n_succeeded", "n_keywords", "n_persons", "n_licenses"]
    for table, name in names.items():
        counts = [F.count(F.lit(1)).alias(name)]
        if table == "files":
            counts.append(F.count_if(F.col("status") == C.SUCCEEDED).alias("n_succeeded"))
        per_project = catalog.table(table).groupBy(F.col("project_id").alias("id")).agg(*counts)
        out = out.join(per_project, "id", "left")
    return out.select("id", "project_url", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                             for c in columns])


# ---------------------------------------------------------------------------
# Research material

def qualitative_materials(projects: DataFrame, files: DataFrame, kinds=MATERIAL_KINDS,
                          aliases: dict[str, str] | None = None) -> DataFrame:
    """(id, project_id, title, file_name, kind) for downloaded files whose name holds
    all words of a kind, in any case and also inside longer words; of equal names in
    a project the lowest id."""
    name = F.translate("file_name", ascii_uppercase, ascii_lowercase)
    kind = F.coalesce(*[F.when(reduce(Column.__and__, [name.contains(w) for w in words]), F.lit(label))
                        for label, words in kinds])
    named = C.normalize_status(files, aliases).filter((F.col("status") == C.SUCCEEDED) & kind.isNotNull())
    firsts = named.groupBy("project_id", "file_name").agg(F.min("id").alias("id"))
    # The join meets the plain projects table, so a project with very many files can be
    # split; a project stored twice is reduced afterwards, per file.
    titled = firsts.join(projects.select(F.col("id").alias("project_id"), "title"), "project_id")
    return (titled.groupBy("id", "file_name").agg(F.min("project_id").alias("project_id"),
                                                  F.min("title").alias("title"))
            .select("id", "project_id", "title", "file_name", kind.alias("kind")))


# ---------------------------------------------------------------------------
# Review and hand-over

def spot_check_sample(projects: DataFrame, keywords: DataFrame, n: int = 100, seed: int = 1) -> DataFrame:
    """``n`` projects drawn at random, with the text the subject rules saw and their
    classes. The draw depends on the seed and the project ids only, not on the order
    or partitions of the rows."""
    drawn = (projects.select("id", "title", "description")
             .orderBy(F.xxhash64(F.lit(seed), F.col("id")), "id").limit(n))
    # At most n ids.
    ids = F.broadcast(drawn.select(F.col("id").alias("project_id")))
    words = keywords.join(ids, "project_id", "left_semi")
    return C.with_topic(C.project_text(drawn, words), words).select(
        "id", "title", "description", "keywords", "primary_class", "secondary_class")


def archive_records(catalog: Catalog, manifest: DataFrame,
                    aliases: dict[str, str] | None = None) -> DataFrame:
    """One self-contained record per projects row: labels, repository name, and lists
    of keywords, people, licenses and downloaded files in child id order."""
    records = C.classify_projects(catalog.projects, catalog.files, catalog.keywords, aliases=aliases)
    places = manifest.groupBy(F.col("file_id").alias("id")).agg(F.min("dest_path").alias("dest_path"))
    files = C.normalize_status(catalog.files, aliases).filter(F.col("status") == C.SUCCEEDED)
    lists = {
        "keywords": (catalog.keywords, F.col("keyword")),
        "persons": (catalog.person_role, F.struct("name", "role")),
        "licenses": (catalog.licenses, F.col("license")),
        "files": (files.join(places, "id", "left"), F.struct("file_name", "file_type", "dest_path")),
    }
    for name, (rows, value) in lists.items():
        gathered = rows.groupBy(F.col("project_id").alias("id")).agg(
            F.sort_array(F.collect_list(F.struct("id", value.alias("value")))).alias(name))
        records = records.join(gathered, "id", "left").withColumn(
            name, F.coalesce(F.transform(name, lambda row: row["value"]), F.array()))
    built = lambda file: F.concat(F.lit("data/"), "download_repository_folder", F.lit("/"),
                                  "download_project_folder", F.lit("/"), file["file_name"])
    records = records.withColumn("files", F.transform("files", lambda file: file.withField(
        "dest_path", F.coalesce(file["dest_path"], built(file)))))
    names = catalog.repositories.groupBy(F.col("id").alias("repository_id")).agg(
        F.min("name").alias("repository"))
    return records.join(names, "repository_id", "left").select(
        "id", "project_url", "repository", "title", "description", "doi", "type", "primary_class",
        "secondary_class", *lists)
