"""Study records: listing rows and detail bodies to normalized metadata.

Each harvest profile reads the same few fields with its own fallbacks
(first truthy value wins) and cuts text to the catalog's column widths. The
record is one ``select`` over parsed JSON, so it runs inside the scan stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions import jsonvalues as J
from studyloom.functions.text import cut, folder_from_doi
from studyloom.operators import listings as L

RECORD_COLUMNS = ("title", "description", "language", "doi", "upload_date", "authors",
                  "keywords", "license")


@dataclass(frozen=True)
class Profile:
    """Settings of one harvest source."""
    name: str
    repository_id: int
    repository_url: str
    repository_folder: str
    project_base: str
    query_string: str
    method: str
    no_files_status: str


# The four harvest profiles and where their projects go.
SEARCH = Profile("search", 1, "https://catalog.arc-one.example.org", "nada_archive",
                 "https://catalog.arc-one.example.org/index.php/catalog",
                 "interview,qualitative,qdpx", "API-CALL", "FAILED_LOGIN_REQUIRED")
CRAWL = Profile("crawl", 1, "https://catalog.arc-one.example.org", "nada_archive",
                "https://catalog.arc-one.example.org/index.php/catalog",
                "full_catalog_crawl", "API-CALL", "FAILED_LOGIN_REQUIRED")
DATAVERSE = Profile("dataverse", 2, "https://dv.commons.example.net", "dv_commons",
                    "https://dv.commons.example.net", "interview,qualitative,longitudinal",
                    "API-CALL", "FAILED_NO_DOWNLOAD_LINK")
SITE = Profile("site", 3, "https://qual.example.edu", "qual_site", "https://qual.example.edu",
               "qualitative interview", "SCRAPING", "FAILED_NO_DOWNLOAD_LINK")
PROFILES = {p.name: p for p in (SEARCH, CRAWL, DATAVERSE, SITE)}
SITE_DOMAIN = "qual.example.edu"


def project_url(profile: Profile, key: Column) -> Column:
    if profile.name == "dataverse":
        return F.concat(F.lit(profile.project_base.rstrip("/") + "/dataset.xhtml?persistentId="), key)
    if profile.name == "site":
        return key
    return F.concat(F.lit(profile.project_base.rstrip("/") + "/"), key)


def _text_or_none(v: Column) -> Column:
    return F.when(J.truthy(v), J.as_text(v))


# ---------------------------------------------------------------------------
# Candidates and details

def candidates(responses: DataFrame, sources=("search", "crawl", "dataverse"),
               profiles: dict[str, Profile] = PROFILES) -> DataFrame:
    """(source, study_key, project_url, row_json, order) per deduplicated study."""
    parts = []
    first = [s for s in sources if s in ("search", "dataverse")]
    if first:
        seen = L.dedup_first_seen(responses, tuple(first))
        for s in first:
            parts.append(seen.filter(F.col("source") == s).select(
                "source", "study_key", project_url(profiles[s], F.col("study_key")).alias("project_url"),
                "row_json", F.struct("query_rank", "page_no", "pos").alias("order")))
    if "crawl" in sources:
        c = L.catalog_listing(responses)
        parts.append(c.select(
            F.lit("crawl").alias("source"), "study_key",
            project_url(profiles["crawl"], F.col("study_key")).alias("project_url"), "row_json",
            F.struct(F.col("first_rank").alias("query_rank"), F.col("order_page").alias("page_no"),
                     F.col("order_pos").alias("pos")).alias("order")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_projects(candidate_rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Candidates whose exact project_url is not in the catalog yet."""
    known = projects.select(F.col("project_url").alias("_known")).distinct()
    return candidate_rows.join(known, candidate_rows["project_url"] == known["_known"], "left_anti")


def attach_details(studies: DataFrame, responses: DataFrame) -> DataFrame:
    """Each (source, study_key) with its usable detail (latest copy), if any."""
    parts = []
    for source in ("search", "crawl"):
        d = L.latest_usable(responses, source, "detail").select(
            F.lit(source).alias("_ds"), F.col("request_key").alias("_dk"),
            F.col("fetched_at").alias("detail_fetched_at"), F.col("body").alias("detail_body"))
        parts.append(d)
    details = parts[0].unionByName(parts[1])
    return studies.join(details, (studies["source"] == details["_ds"])
                        & (studies["study_key"] == details["_dk"]), "left").drop("_ds", "_dk")


def resolve_numeric_id(row_json: Column, source: Column) -> Column:
    """The listing row's truthy id, else (search only) its truthy nid, read as
    a number; NULL for anything else."""
    row = J.parse(row_json)
    ident = J.field(row, "id")
    chosen = F.when(J.truthy(ident), ident).when(source == "search", F.when(
        J.truthy(J.field(row, "nid")), J.field(row, "nid")))
    return J.as_long(chosen)


# ---------------------------------------------------------------------------
# Records
#
# Each record is built in staged projections: parse the body once, read each
# field once, pick the first truthy value, then turn it into text. The helper
# columns start with '_' and are dropped at the end.

def _empty() -> Column:
    return F.array().cast("array<string>")


def _fields(df: DataFrame, root: str, names: list[str], prefix: str) -> DataFrame:
    return J.stage(df, {f"{prefix}{n}": J.field(F.col(root), n) for n in names})


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def with_study_record(df: DataFrame, body: str, key: str) -> DataFrame:
    """Search profile: add the eight record columns from a detail body."""
    df = J.stage(df, {"_v": J.parse(F.col(body))})
    df = J.stage(df, {"_d": J.field(F.col("_v"), "dataset"), "_s": J.field(F.col("_v"), "study"),
                      "_k": J.member(F.col("_v"), F.col(key))})
    df = J.stage(df, {"_st": F.coalesce(J.first_truthy(F.col("_d"), F.col("_s"), F.col("_k")),
                                        F.col("_v"))})
    names = ["title", "name", "abstract", "description", "notes", "language", "lang", "doi",
             "doi_url", "created", "date_created", "year_start", "authoring_entity", "authors",
             "keywords", "topics", "license", "access_conditions", "access_condition"]
    df = _fields(df, "_st", names, "_f_")
    df = J.stage(df, {
        "_title": J.first_truthy(F.col("_f_title"), F.col("_f_name")),
        "_desc": J.first_truthy(F.col("_f_abstract"), F.col("_f_description"), F.col("_f_notes")),
        "_lang": J.first_truthy(F.col("_f_language"), F.col("_f_lang")),
        "_doi": J.first_truthy(F.col("_f_doi"), F.col("_f_doi_url")),
        "_date": J.first_truthy(F.col("_f_created"), F.col("_f_date_created"),
                                F.col("_f_year_start")),
        "_auth": J.first_truthy(F.col("_f_authoring_entity"), F.col("_f_authors")),
        "_lic": J.first_truthy(F.col("_f_license"), F.col("_f_access_conditions"),
                               F.col("_f_access_condition")),
    })
    df = J.stage(df, {
        "title": cut(F.coalesce(J.as_text(F.col("_title")), F.col(key)), 500),
        "description": cut(F.coalesce(J.as_text(F.col("_desc")), F.lit("")), 2000),
        "language": cut(F.coalesce(J.as_text(F.col("_lang")), F.lit("en")), 20),
        "doi": J.as_text(F.col("_doi")),
        "upload_date": cut(J.as_text(F.col("_date")), 20),
        "authors": J.names_of(F.col("_auth"), "name"),
        "keywords": F.concat(J.names_of(F.col("_f_keywords"), "keyword"),
                             J.names_of(F.col("_f_topics"), "topic")),
        "license": cut(F.coalesce(J.joined_text(F.col("_lic"), "; "), F.lit("Unknown")), 200),
    })
    return _drop_helpers(df)


def with_listing_fallback_record(df: DataFrame, row_json: str, key: str) -> DataFrame:
    """Search profile without a detail: the listing row's title (else the
    key), abstract, language (else 'en'), DOI and creation date, cut to the
    catalog's widths, with no people or keywords and an unknown license."""
    df = J.stage(df, {"_r": J.parse(F.col(row_json))})
    df = _fields(df, "_r", ["title", "abstract", "language", "doi", "created"], "_f_")
    df = J.stage(df, {
        "title": cut(F.coalesce(_text_or_none(F.col("_f_title")), F.col(key)), 500),
        "description": cut(F.coalesce(_text_or_none(F.col("_f_abstract")), F.lit("")), 2000),
        "language": cut(F.coalesce(_text_or_none(F.col("_f_language")), F.lit("en")), 20),
        "doi": _text_or_none(F.col("_f_doi")),
        "upload_date": cut(_text_or_none(F.col("_f_created")), 20),
        "authors": _empty(), "keywords": _empty(), "license": F.lit("Unknown"),
    })
    return _drop_helpers(df)


def with_merged_record(df: DataFrame, body: str, row_json: str, key: str) -> DataFrame:
    """Crawl profile: detail fields merged with the listing row. A date and an
    author list are kept only when the listing row has year_start and
    authoring_entity respectively, as the crawler always did."""
    df = J.stage(df, {"_v": J.parse(F.col(body)), "_r": J.parse(F.col(row_json))})
    df = J.stage(df, {"_d": J.field(F.col("_v"), "dataset"), "_s": J.field(F.col("_v"), "study")})
    df = J.stage(df, {"_st": F.when(J.truthy(F.col("_v")), F.coalesce(
        J.first_truthy(F.col("_d"), F.col("_s")), F.col("_v")))})
    df = _fields(df, "_st", ["title", "abstract", "description", "notes", "language", "doi",
                             "created", "authoring_entity", "keywords", "license",
                             "access_conditions", "access_condition"], "_f_")
    df = _fields(df, "_r", ["title", "subtitle", "doi", "created", "year_start",
                            "authoring_entity"], "_g_")
    df = J.stage(df, {
        "_title": J.first_truthy(F.col("_f_title"), F.col("_g_title")),
        "_desc": J.first_truthy(F.col("_f_abstract"), F.col("_f_description"), F.col("_f_notes"),
                                F.col("_g_subtitle")),
        "_lang": J.first_truthy(F.col("_f_language")),
        "_doi": J.first_truthy(F.col("_f_doi"), F.col("_g_doi")),
        "_date": J.first_truthy(F.col("_f_created"), F.col("_g_created"), F.col("_g_year_start")),
        "_has_year": J.truthy(F.col("_g_year_start")),
        "_has_author": J.truthy(F.col("_g_authoring_entity")),
        "_study_auth": F.when(J.truthy(F.col("_f_authoring_entity")), F.col("_f_authoring_entity")),
        "_lic": J.first_truthy(F.col("_f_license"), F.col("_f_access_conditions"),
                               F.col("_f_access_condition")),
    })
    row_author = J.clean_names(F.array(J.as_text(F.col("_g_authoring_entity"))))
    df = J.stage(df, {
        "title": cut(F.coalesce(J.as_text(F.col("_title")), F.col(key)), 500),
        "description": cut(F.coalesce(J.as_text(F.col("_desc")), F.lit("")), 2000),
        "language": cut(F.coalesce(J.as_text(F.col("_lang")), F.lit("en")), 20),
        "doi": J.as_text(F.col("_doi")),
        "upload_date": F.when(F.col("_has_year"), cut(J.as_text(F.col("_date")), 20)),
        "authors": F.when(~F.col("_has_author"), _empty())
                    .when(F.col("_study_auth").isNotNull(),
                          J.names_of(F.col("_study_auth"), "name"))
                    .otherwise(row_author),
        "keywords": J.names_of(F.col("_f_keywords"), "keyword"),
        "license": cut(F.coalesce(J.joined_text(F.col("_lic"), "; "), F.lit("CC BY")), 200),
    })
    return _drop_helpers(df)


def with_dataset_record(df: DataFrame, item_json: str) -> DataFrame:
    """Dataverse profile: a search item to the eight record columns."""
    df = J.stage(df, {"_i": J.parse(F.col(item_json))})
    df = _fields(df, "_i", ["name", "title", "description", "global_id", "identifier",
                            "published_at", "createdAt", "publication_date", "authors",
                            "keywords", "license"], "_f_")
    df = J.stage(df, {
        "_title": J.first_truthy(F.col("_f_name"), F.col("_f_title")),
        "_desc": J.first_truthy(F.col("_f_description")),
        "_doi": J.first_truthy(F.col("_f_global_id"), F.col("_f_identifier")),
        "_date": J.first_truthy(F.col("_f_published_at"), F.col("_f_createdAt"),
                                F.col("_f_publication_date")),
        "_lic": J.first_truthy(F.col("_f_license")),
    })
    df = J.stage(df, {
        "title": cut(F.coalesce(J.as_text(F.col("_title")), F.lit("Untitled")), 500),
        "description": cut(F.coalesce(J.as_text(F.col("_desc")), F.lit("")), 2000),
        "language": F.lit("en"),
        "doi": J.as_text(F.col("_doi")),
        "upload_date": cut(J.as_text(F.col("_date")), 10),
        "authors": J.names_of(F.col("_f_authors"), None, strings_only=True),
        "keywords": J.names_of(F.col("_f_keywords"), None, strings_only=True),
        "license": cut(F.coalesce(J.as_text(F.col("_lic")), F.lit("CC0")), 200),
    })
    return _drop_helpers(df)


def study_metadata(responses: DataFrame) -> DataFrame:
    """Search-profile records from the usable detail responses (latest copy
    per key)."""
    d = L.latest_usable(responses, "search", "detail").select(
        F.col("request_key").alias("study_key"), "body")
    return with_study_record(d, "body", "study_key").select("study_key", *RECORD_COLUMNS)


def merged_study_metadata(responses: DataFrame) -> DataFrame:
    """Crawl-profile records: each crawled study's detail merged with its
    listing row (an empty record when the detail is missing)."""
    studies = L.catalog_listing(responses).select(F.lit("crawl").alias("source"), "study_key",
                                                  "row_json")
    with_detail = attach_details(studies, responses)
    return with_merged_record(with_detail, "detail_body", "row_json", "study_key").select(
        "study_key", *RECORD_COLUMNS)


def dataset_metadata(responses: DataFrame) -> DataFrame:
    """Dataverse-profile records from the winning search item per global_id."""
    hits = L.dedup_first_seen(responses, ("dataverse",))
    return with_dataset_record(hits.select(F.col("study_key").alias("global_id"), "row_json"),
                               "row_json").select("global_id", *RECORD_COLUMNS)


def project_records(records: DataFrame, profile: Profile, run_ts, folder: Column | None = None) -> DataFrame:
    """Records (with project_url and study_key) plus source settings to the
    catalog's project columns (without id)."""
    if folder is None:
        folder = (folder_from_doi("study_key") if profile.name == "dataverse"
                  else F.col("study_key"))
    return records.select(
        F.lit(profile.query_string).alias("query_string"),
        F.lit(profile.repository_id).cast("bigint").alias("repository_id"),
        F.lit(profile.repository_url).alias("repository_url"),
        "project_url", F.lit(None).cast("string").alias("version"),
        "title", "description", "language", "doi", "upload_date",
        F.lit(run_ts).cast("timestamp_ntz").alias("download_date"),
        F.lit(profile.repository_folder).alias("download_repository_folder"),
        folder.alias("download_project_folder"),
        F.lit(None).cast("string").alias("download_version_folder"),
        F.lit(profile.method).alias("download_method"))
