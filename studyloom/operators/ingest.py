"""Harvest: landed responses to new catalog projects, their children, a
download manifest and settled file rows.

Each source (profile) goes through the same plan:

1. candidates: the deduplicated studies its listings (or seed pages) name,
   each with the project URL it would be stored under;
2. new studies: candidates whose exact URL is not in the catalog (known
   projects are never refreshed);
3. records: the study's metadata from its detail, listing row or page;
4. file plan: the files to fetch (material links, dataset files, page
   links, a documentation fallback) and 'no_files' placeholders, settled
   from stored paths and recorded attempts;
5. ids: dense ids above the catalog's current maximum.

Nothing here fetches; fetching happens outside and lands as new responses,
attempts and stored paths. Every step joins on a key (study key, project
URL, numeric id, file URL and destination) so the plan scales with the
landed data, and a study with many files is expanded only after it has
been matched to its project.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.text import folder_from_url, safe_file_name, strip
from studyloom.operators import downloads as D
from studyloom.operators import listings as L
from studyloom.operators import metadata as M
from studyloom.operators import pages as P
from studyloom.operators.ids import max_id, unreferenced_base, with_dense_rank, with_ids_above

DEFAULT_PROFILES = ("search", "crawl", "dataverse", "site")
DOCUMENTATION_BASE = "https://catalog.arc-one.example.org/index.php"

# Keywords of the placeholder project recorded when a site blocks crawling.
BLOCKED_SITE_KEYWORDS = ("qualitative", "longitudinal", "social science")
BLOCKED_SITE_TITLE = "Blocked site"

_FILE_PLAN_COLUMNS = ("source", "project_url", "pos", "file_url", "file_name", "file_type",
                      "dest_path", "status", "in_manifest")


@dataclass
class HarvestSettings:
    """Where sources live and how their projects are stored."""
    profiles: dict = None
    site_domain: str = P.DEFAULT_SITE_DOMAIN
    documentation_base: str = DOCUMENTATION_BASE
    # Description of the placeholder project recorded when a site blocks crawling.
    blocked_description: str = ""

    def profile(self, name: str) -> M.Profile:
        return (self.profiles or M.PROFILES)[name]


def _as_is(df: DataFrame, name: str) -> DataFrame:
    return df


def _order(rank: Column, page: Column, pos: Column) -> Column:
    return F.struct(rank.cast("int").alias("query_rank"), page.cast("int").alias("page_no"),
                    pos.cast("int").alias("pos"))


# ---------------------------------------------------------------------------
# Candidates

def loaded_pages(responses: DataFrame, source: str = "site") -> DataFrame:
    return L.latest_usable(responses, source, "page")


def profile_candidates(responses: DataFrame, name: str,
                       settings: HarvestSettings = HarvestSettings()) -> DataFrame:
    """(source, study_key, project_url, row_json, ord) for one source; ord
    orders studies as the source lists them."""
    profile = settings.profile(name)
    if name in ("search", "dataverse"):
        seen = L.dedup_first_seen(responses, (name,))
        return seen.select("source", "study_key",
                           M.project_url(profile, F.col("study_key")).alias("project_url"),
                           "row_json", _order(F.col("query_rank"), F.col("page_no"),
                                              F.col("pos")).alias("ord"))
    if name == "crawl":
        c = L.catalog_listing(responses)
        return c.select(F.lit("crawl").alias("source"), "study_key",
                        M.project_url(profile, F.col("study_key")).alias("project_url"),
                        "row_json", _order(F.col("first_rank"), F.col("order_page"),
                                           F.col("order_pos")).alias("ord"))
    if name == "site":
        # Only frontier pages that loaded can become projects; pages are
        # taken in URL order.
        frontier = P.crawl_frontier(responses, settings.site_domain, "site")
        pages = loaded_pages(responses).select(F.col("request_key").alias("url"))
        kept = frontier.join(pages, "url", "left_semi")
        return kept.select(F.lit("site").alias("source"), F.col("url").alias("study_key"),
                           F.col("url").alias("project_url"),
                           F.lit(None).cast("string").alias("row_json"),
                           _order(F.lit(0), F.lit(0), F.lit(0)).alias("ord"))
    raise ValueError(f"unknown profile {name!r}")


def all_candidates(responses: DataFrame, profiles=DEFAULT_PROFILES,
                   settings: HarvestSettings = HarvestSettings(),
                   pages: DataFrame | None = None, materialize=None) -> DataFrame:
    """Candidates of several sources; when two name the same project URL the
    earlier source in ``profiles`` wins. ``pages`` are the listing pages of
    ``responses``, if they were read before. The queries of all sources are cut
    at once; ``materialize(df, name)`` may store which pages that keeps, and the
    site's candidates, whose HTML expressions would make the plan very large."""
    listed = [name for name in profiles if name != "site"]
    if listed:
        pages = L.kept_pages(responses if pages is None else pages, listed, materialize)
    parts = []
    for i, name in enumerate(profiles):
        mine = profile_candidates(responses if name == "site" else pages, name, settings)
        if materialize and name == "site":
            mine = materialize(mine, "candidates_site")
        parts.append(mine.withColumn("profile_no", F.lit(i)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    best = union.groupBy("project_url").agg(
        F.min(F.struct("profile_no", "source", "study_key", "row_json", "ord")).alias("_w"))
    return best.select(F.col("_w.source").alias("source"), F.col("_w.study_key").alias("study_key"),
                       "project_url", F.col("_w.row_json").alias("row_json"),
                       F.col("_w.ord").alias("ord"), F.col("_w.profile_no").alias("profile_no"))


def new_studies(candidates: DataFrame, projects: DataFrame) -> DataFrame:
    """Candidates whose exact project URL is not stored yet."""
    return M.new_projects(candidates, projects)


def study_requests(studies: DataFrame, *keep: str) -> DataFrame:
    """(source, kind, request_key) for everything that new studies (source, study_key,
    row_json) need: a detail and, with a numeric id, a materials page for catalog studies;
    a file list for datasets. The columns in ``keep`` are taken along."""
    cataloged = studies.filter(F.col("source").isin("search", "crawl"))
    numeric_id = M.resolve_numeric_id(F.col("row_json"), F.col("source")).cast("string")
    materials = cataloged.select("source", F.lit("materials").alias("kind"), numeric_id.alias("request_key"), *keep)
    return (cataloged.select("source", F.lit("detail").alias("kind"), F.col("study_key").alias("request_key"), *keep)
            .unionByName(materials.filter(F.col("request_key").isNotNull()))
            .unionByName(studies.filter(F.col("source") == "dataverse").select(
                "source", F.lit("file_list").alias("kind"), F.col("study_key").alias("request_key"), *keep)))


# ---------------------------------------------------------------------------
# Records

def _detail_bodies(responses: DataFrame, source: str) -> DataFrame:
    return L.latest_usable(responses, source, "detail").select(
        F.col("request_key").alias("_dk"), F.col("body").alias("detail_body"))


def _with_detail(studies: DataFrame, responses: DataFrame, source: str) -> DataFrame:
    details = _detail_bodies(responses, source)
    return studies.join(details, studies["study_key"] == details["_dk"], "left").drop("_dk")


def profile_records(studies: DataFrame, responses: DataFrame, name: str,
                    settings: HarvestSettings = HarvestSettings()) -> DataFrame:
    """The studies of one source with the eight record columns and a
    project folder."""
    if name == "search":
        paired = _with_detail(studies, responses, "search")
        with_d = M.with_study_record(paired.filter(F.col("detail_body").isNotNull()),
                                     "detail_body", "study_key")
        without = M.with_listing_fallback_record(paired.filter(F.col("detail_body").isNull()),
                                                 "row_json", "study_key")
        out = with_d.unionByName(without).drop("detail_body")
        return out.withColumn("folder", F.col("study_key"))
    if name == "crawl":
        paired = _with_detail(studies, responses, "crawl")
        out = M.with_merged_record(paired, "detail_body", "row_json", "study_key")
        return out.drop("detail_body").withColumn("folder", F.col("study_key"))
    if name == "dataverse":
        out = M.with_dataset_record(studies, "row_json")
        # The project's DOI is its listing key.
        return (out.withColumn("doi", F.col("study_key"))
                .withColumn("folder", F.translate(F.col("study_key"), "/:", "__")))
    if name == "site":
        pages = loaded_pages(responses)
        meta = P.page_metadata(pages, settings.site_domain)
        out = studies.join(meta, studies["study_key"] == meta["page_url"], "inner").drop("page_url")
        return out.select(
            *studies.columns, "title", "description", F.lit("en").alias("language"),
            F.lit(None).cast("string").alias("doi"), F.lit(None).cast("string").alias("upload_date"),
            F.array().cast("array<string>").alias("authors"), "keywords",
            F.lit("Unknown").alias("license"), "folder")
    raise ValueError(f"unknown profile {name!r}")


# ---------------------------------------------------------------------------
# File plans: what to fetch for each new study, and placeholders

def _dest(profile: M.Profile, folder: Column, name: Column) -> Column:
    return F.concat_ws("/", F.lit("data"), F.lit(profile.repository_folder), folder,
                       safe_file_name(name))


def _plan_rows(df: DataFrame, source: str, pos: Column, url: Column, name: Column,
               file_type: Column, dest: Column, status: Column, in_manifest: bool) -> DataFrame:
    return df.select(F.lit(source).alias("source"), "project_url", pos.cast("int").alias("pos"),
                     url.alias("file_url"), name.alias("file_name"), file_type.alias("file_type"),
                     dest.alias("dest_path"), status.cast("string").alias("status"),
                     F.lit(in_manifest).alias("in_manifest"))


def _placeholder(df: DataFrame, source: str, status: str, pos: Column) -> DataFrame:
    return _plan_rows(df, source, pos, F.lit(None).cast("string"), F.lit("no_files"), F.lit(""),
                      F.lit(None).cast("string"), F.lit(status), False)


def _settle(plan: DataFrame, attempts: DataFrame, stored_paths: DataFrame) -> DataFrame:
    """Give each manifest row without a status its outcome: SUCCEEDED when its
    destination is stored, else its deciding attempt's status, else NULL."""
    stored = stored_paths.select(F.col("dest_path").alias("_stored")).distinct()
    latest = D.latest_attempts(attempts).select(
        F.col("file_url").alias("_u"), F.col("dest_path").alias("_p"), F.col("status").alias("_a"))
    out = (plan.join(stored, plan["dest_path"] == stored["_stored"], "left")
           .join(latest, (plan["file_url"] == latest["_u"]) & (plan["dest_path"] == latest["_p"]),
                 "left"))
    settled = F.coalesce(F.col("status"),
                         F.when(F.col("in_manifest") & F.col("_stored").isNotNull(),
                                F.lit(D.STATUS_SUCCEEDED)),
                         F.when(F.col("in_manifest"), F.col("_a")))
    return out.select(*[settled.alias(c) if c == "status" else F.col(c) for c in _FILE_PLAN_COLUMNS])


def _answers(responses: DataFrame, keys: Column, records: DataFrame) -> DataFrame:
    """The responses to requests for the given records, so that pages of studies that are
    stored already are not parsed."""
    wanted = records.select(keys.cast("string").alias("request_key"))
    return responses.join(wanted, "request_key", "left_semi")


def _material_plan(records: DataFrame, links: DataFrame, profile: M.Profile, source: str,
                   numeric_id: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(link rows, studies with a numeric id and no links, studies without a
    numeric id) for the catalog profiles."""
    keyed = records.select("project_url", "folder", numeric_id.cast("string").alias("_nid"))
    with_id = keyed.filter(F.col("_nid").isNotNull())
    link_rows = with_id.join(links, with_id["_nid"] == links["numeric_id"], "inner")
    rows = _plan_rows(link_rows, source, F.col("pos"), F.col("url"), F.col("name"),
                      F.col("extension"), _dest(profile, F.col("folder"), F.col("name")),
                      F.lit(None), True)
    has_links = links.select(F.col("numeric_id").alias("_lid")).distinct()
    bare = with_id.join(has_links, with_id["_nid"] == has_links["_lid"], "left_anti")
    no_id = keyed.filter(F.col("_nid").isNull())
    return rows, bare, no_id


def profile_file_plan(records: DataFrame, responses: DataFrame, attempts: DataFrame,
                      stored_paths: DataFrame, name: str,
                      settings: HarvestSettings = HarvestSettings(),
                      materialize=_as_is) -> DataFrame:
    """Settled file rows of the new studies of one source: manifest rows
    (in_manifest true) and placeholders, keyed by (project_url, pos).

    The files that the source's pages list are needed several times, for the
    rows and for the studies without any. They pass through ``materialize``,
    as in :func:`plan_harvest`, so that each page is parsed once."""
    profile = settings.profile(name)
    if name == "search":
        nid = M.resolve_numeric_id(F.col("row_json"), F.lit("search"))
        links = materialize(P.material_links(_answers(responses, nid, records), "search"),
                            "links_search")
        rows, bare, no_id = _material_plan(records, links, profile, "search", nid)
        doc_name = F.concat(F.lit("documentation_"), F.col("_nid"), F.lit(".pdf"))
        docs = _plan_rows(bare, "search", F.lit(0),
                          F.concat(F.lit(settings.documentation_base.rstrip("/") + "/catalog/"),
                                   F.col("_nid"), F.lit("/pdf-documentation")),
                          doc_name, F.lit("pdf"), _dest(profile, F.col("folder"), doc_name),
                          F.lit(None), True)
        settled = materialize(_settle(rows.unionByName(docs), attempts, stored_paths),
                              "settled_search")
        # A documentation file that did not arrive leaves the study without
        # files, so it also gets a placeholder (its failed row stays).
        failed_docs = settled.filter(F.col("file_name").startswith("documentation_")
                                     & F.col("status").isNotNull()
                                     & (F.col("status") != D.STATUS_SUCCEEDED))
        failed_docs = failed_docs.join(rows.select("project_url").distinct(), "project_url",
                                       "left_anti")
        return (settled
                .unionByName(_placeholder(no_id, "search", profile.no_files_status, F.lit(0)))
                .unionByName(_placeholder(failed_docs, "search", profile.no_files_status,
                                          F.lit(1))))
    if name == "crawl":
        nid = M.resolve_numeric_id(F.col("row_json"), F.lit("crawl"))
        links = P.material_links(_answers(responses, nid, records), "crawl", ignore_case=True)
        links = materialize(P.dedup_links(links), "links_crawl")
        rows, bare, _ = _material_plan(records, links, profile, "crawl", nid)
        return (_settle(rows, attempts, stored_paths)
                .unionByName(_placeholder(bare, "crawl", profile.no_files_status, F.lit(0))))
    if name == "dataverse":
        listed = materialize(L.file_listing(_answers(responses, F.col("study_key"), records)),
                             "links_dataverse")
        keyed = records.select("project_url", "folder", F.col("study_key").alias("_doi"))
        files = keyed.join(listed, keyed["_doi"] == listed["doi"], "inner")
        status = (F.when(F.col("restricted"), F.lit(D.STATUS_LOGIN_REQUIRED))
                  .when(F.col("extension").isin(*D.SKIPPED_EXTENSIONS),
                        F.lit(D.STATUS_NO_DOWNLOAD_LINK)))
        url = F.concat(F.lit(profile.project_base.rstrip("/") + "/api/access/datafile/"),
                       F.col("datafile_id").cast("string"))
        rows = _plan_rows(files, "dataverse", F.col("pos"), url, F.col("file_name"),
                          F.col("extension"), _dest(profile, F.col("folder"), F.col("file_name")),
                          status, True)
        bare = keyed.join(listed.select(F.col("doi").alias("_ld")).distinct(),
                          keyed["_doi"] == F.col("_ld"), "left_anti")
        return (_settle(rows, attempts, stored_paths)
                .unionByName(_placeholder(bare, "dataverse", profile.no_files_status, F.lit(0))))
    if name == "site":
        links = materialize(P.page_file_links(loaded_pages(responses)), "links_site")
        keyed = records.select("project_url", "folder")
        files = keyed.join(links, keyed["project_url"] == links["page_url"], "inner")
        rows = _plan_rows(files, "site", F.col("pos"), F.col("url"), F.col("name"),
                          F.col("extension"), _dest(profile, F.col("folder"), F.col("name")),
                          F.lit(None), True)
        bare = keyed.join(links.select(F.col("page_url").alias("_pu")).distinct(),
                          keyed["project_url"] == F.col("_pu"), "left_anti")
        return (_settle(rows, attempts, stored_paths)
                .unionByName(_placeholder(bare, "site", profile.no_files_status, F.lit(0))))
    raise ValueError(f"unknown profile {name!r}")


# ---------------------------------------------------------------------------
# A site that yields nothing

def blocked_site(responses: DataFrame, projects: DataFrame,
                 settings: HarvestSettings = HarvestSettings()) -> DataFrame:
    """One placeholder study for the site when its seeds give no candidate
    page and the site itself is not stored yet; otherwise no row. Columns as
    profile_records, plus the placeholder's file row fields."""
    profile = settings.profile("site")
    frontier_size = P.crawl_frontier(responses, settings.site_domain, "site").agg(
        F.count(F.lit(1)).alias("_n"))
    site = frontier_size.filter(F.col("_n") == 0).select(
        F.lit("site").alias("source"), F.lit(profile.project_base).alias("study_key"),
        F.lit(profile.project_base).alias("project_url"),
        F.lit(None).cast("string").alias("row_json"),
        _order(F.lit(0), F.lit(0), F.lit(0)).alias("ord"),
        F.lit(BLOCKED_SITE_TITLE).alias("title"),
        F.lit(settings.blocked_description).alias("description"), F.lit("en").alias("language"),
        F.lit(None).cast("string").alias("doi"), F.lit(None).cast("string").alias("upload_date"),
        F.array().cast("array<string>").alias("authors"),
        F.array(*[F.lit(k) for k in BLOCKED_SITE_KEYWORDS]).alias("keywords"),
        F.lit("Unknown").alias("license"),
        folder_from_url(F.lit(profile.project_base), settings.site_domain).alias("folder"))
    return M.new_projects(site, projects)


# ---------------------------------------------------------------------------
# A whole batch

@dataclass
class HarvestBatch:
    """New rows for every table, ids assigned, ready to append."""
    projects: DataFrame      # catalog columns plus 'source'
    keywords: DataFrame
    person_role: DataFrame
    licenses: DataFrame
    manifest: DataFrame
    files: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def plan_harvest(responses: DataFrame, projects: DataFrame, attempts: DataFrame,
                 stored_paths: DataFrame, profiles=DEFAULT_PROFILES, run_ts=None,
                 settings: HarvestSettings = HarvestSettings(), materialize=_as_is):
    """(records, file plan) of the new studies of the chosen sources, without
    ids. The earlier source in ``profiles`` wins a shared project URL.

    ``materialize(df, name)`` may store an intermediate result and return it
    read back (a job passes a writer into its batch folder); the new studies
    and each source's records pass through it, which keeps later plans small
    instead of repeating every source's listing pipeline in each of them."""
    pages = materialize(L.listing_pages(responses), "pages")
    # Only the site's own responses are needed whole; of all others, what new studies ask for.
    site = materialize(responses.filter(F.col("source") == "site"), "site_responses") if "site" in profiles else None
    candidates = materialize(all_candidates(site, profiles, settings, pages, materialize), "candidates")
    fresh = materialize(new_studies(candidates, projects), "new_studies")
    asked = materialize(study_requests(fresh), "requests")
    answers = responses.filter(F.col("kind").isin("detail", "materials", "file_list")).join(
        asked, asked.columns, "left_semi").select(*responses.columns)
    answers = materialize(answers, "answers")
    return plan_studies(fresh, answers, projects, attempts, stored_paths, profiles, settings, materialize, site)


def plan_studies(fresh: DataFrame, responses: DataFrame, projects: DataFrame, attempts: DataFrame,
                 stored_paths: DataFrame, profiles=DEFAULT_PROFILES,
                 settings: HarvestSettings = HarvestSettings(), materialize=_as_is,
                 site: DataFrame | None = None):
    """(records, file plan) of the given new studies, and of the placeholder for a site
    that yields nothing. ``site`` are the site's responses, if they are stored apart."""
    records, plans = [], []
    for name in profiles:
        studies = fresh.filter(F.col("source") == name)
        own = site if name == "site" and site is not None else responses
        rec = materialize(profile_records(studies, own, name, settings),
                          f"records_{name}")
        plan = profile_file_plan(rec, own, attempts, stored_paths, name, settings,
                                 materialize)
        if name == "site":
            blocked = materialize(blocked_site(own, projects, settings).withColumn(
                "profile_no", F.lit(list(profiles).index("site"))), "blocked_site")
            rec = rec.unionByName(blocked)
            plan = plan.unionByName(_plan_rows(
                blocked, "site", F.lit(0), F.lit(None).cast("string"), F.lit("site_blocked"),
                F.lit(""), F.lit(None).cast("string"), F.lit(D.STATUS_LOGIN_REQUIRED), False))
        records.append(rec)
        plans.append(plan)
    rec_all, plan_all = records[0], plans[0]
    for r in records[1:]:
        rec_all = rec_all.unionByName(r)
    for p in plans[1:]:
        plan_all = plan_all.unionByName(p)
    return rec_all, plan_all


def assign_ids(records: DataFrame, plan: DataFrame, catalog, manifest: DataFrame,
               responses: DataFrame, run_ts=None,
               settings: HarvestSettings = HarvestSettings()) -> HarvestBatch:
    """Project, child and file ids above everything stored, in listing order.

    Without ``run_ts`` the download date is the time of the latest landed
    response, so a rerun over the same inputs writes the same rows."""
    if run_ts is None:
        latest = responses.agg(F.max("fetched_at").cast("timestamp_ntz").alias("_dl"))
        keyed = records.withColumn("_dl", latest.scalar())
    else:
        keyed = records.withColumn("_dl", F.lit(run_ts).cast("timestamp_ntz"))
    proj_rows = None
    for name, profile in (settings.profiles or M.PROFILES).items():
        mine = keyed.filter(F.col("source") == name)
        rows = mine.select(
            "source", "profile_no", "ord", "authors", "keywords", "license",
            *[c.alias(n) for n, c in _project_columns(profile).items()])
        proj_rows = rows if proj_rows is None else proj_rows.unionByName(rows)
    order = [F.col("profile_no"), F.col("ord"), F.col("project_url")]
    children = [catalog.files, catalog.keywords, catalog.person_role, catalog.licenses, manifest]
    base = unreferenced_base(catalog.projects, children, records.count())
    with_ids = with_dense_rank(proj_rows, order, "id", base)
    project_cols = [f.name for f in catalog.projects.schema.fields]
    projects_out = with_ids.select(*project_cols, "source")

    keywords = _children(with_ids, F.col("keywords"), "keyword", catalog.keywords)
    authors = _children(with_ids, F.col("authors"), "name", catalog.person_role,
                        {"role": F.lit("AUTHOR")})
    licenses = _children(with_ids, F.array(F.col("license")), "license", catalog.licenses)
    # The blocked-site placeholder is owned by its repository.
    blocked = with_ids.filter((F.col("source") == "site")
                              & (F.col("project_url") == F.col("repository_url")))
    owners = _children(blocked, F.array(F.col("download_repository_folder")), "name",
                       catalog.person_role, {"role": F.lit("OWNER")}, after=authors)
    persons = authors.unionByName(owners)

    # Files: manifest rows first, then placeholders, numbered per project.
    file_rows = plan.join(with_ids.select(F.col("id").alias("project_id"), "project_url"),
                          "project_url", "inner")
    file_base = max_id((catalog.files, "id"), (manifest, "file_id"))
    numbered = with_ids_above(file_rows, [F.col("project_id"), F.col("in_manifest").desc(),
                                          F.col("pos"), F.col("file_name")], file_base,
                              "file_id")
    manifest_out = numbered.filter(F.col("in_manifest")).select(
        "file_id", "project_id", "pos", "file_url", "file_name", "file_type", "dest_path", "status")
    files_out = numbered.filter(F.col("status").isNotNull()).select(
        F.col("file_id").alias("id"), "project_id", "file_name", "file_type", "status")
    return HarvestBatch(projects_out, keywords, persons, licenses, manifest_out, files_out)


def _children(projects: DataFrame, values: Column, value_name: str, table: DataFrame,
              extra: dict | None = None, after: DataFrame | None = None) -> DataFrame:
    """One child row per non-empty stripped value, ids above the table's (and
    ``after``'s) maximum, in (project id, position) order."""
    items = projects.select(F.col("id").alias("project_id"),
                            F.posexplode(values).alias("pos", value_name))
    items = items.withColumn(value_name, strip(F.col(value_name))).filter(
        F.col(value_name).isNotNull() & (F.col(value_name) != ""))
    for n, c in (extra or {}).items():
        items = items.withColumn(n, c)
    sources = [(table, "id")] + ([(after, "id")] if after is not None else [])
    cols = [f.name for f in table.schema.fields if f.name != "id"]
    return with_ids_above(items, [F.col("project_id"), F.col("pos")],
                          max_id(*sources)).select("id", *cols)


def _project_columns(profile: M.Profile) -> dict:
    return {
        "query_string": F.lit(profile.query_string),
        "repository_id": F.lit(profile.repository_id).cast("bigint"),
        "repository_url": F.lit(profile.repository_url),
        "project_url": F.col("project_url"),
        "version": F.lit(None).cast("string"),
        "title": F.col("title"), "description": F.col("description"),
        "language": F.col("language"), "doi": F.col("doi"),
        "upload_date": F.col("upload_date"),
        "download_date": F.col("_dl").cast("timestamp_ntz"),
        "download_repository_folder": F.lit(profile.repository_folder),
        "download_project_folder": F.col("folder"),
        "download_version_folder": F.lit(None).cast("string"),
        "download_method": F.lit(profile.method),
    }


def batch_summary(candidates: DataFrame, fresh: DataFrame, plan: DataFrame,
                  profiles=DEFAULT_PROFILES) -> DataFrame:
    """Per source of a harvest batch: candidate studies, those already known,
    new ones, and the new studies' files settled SUCCEEDED (0 for a source
    with nothing)."""
    spark = candidates.sparkSession
    names = spark.createDataFrame([(n,) for n in profiles], "source string")
    c = candidates.groupBy("source").agg(F.count(F.lit(1)).alias("candidates"))
    n = fresh.groupBy("source").agg(F.count(F.lit(1)).alias("new"))
    ok = plan.groupBy("source").agg(F.count_if(F.col("status") == D.STATUS_SUCCEEDED)
                                    .alias("files_succeeded"))
    # One row per source on every side: the joins are bounded by the source list.
    out = (names.join(F.broadcast(c), "source", "left").join(F.broadcast(n), "source", "left")
           .join(F.broadcast(ok), "source", "left"))
    zero = F.lit(0).cast("bigint")
    cands, new = F.coalesce("candidates", zero), F.coalesce("new", zero)
    return out.select("source", cands.cast("bigint").alias("candidates"),
                      (cands - new).cast("bigint").alias("known"), new.cast("bigint").alias("new"),
                      F.coalesce("files_succeeded", zero).cast("bigint").alias("files_succeeded"))
