"""Plan a harvest again after more responses have landed, for the studies they touch only.

A response touches few studies: a detail, a file list, a materials page or a web page
belongs to one; a listing page can change which studies its query names and their rows.
The steps of the last plan are kept, so only new listing pages are parsed, only the
bodies of touched studies are read, and all other records and file plans are taken over.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyloom.operators import ingest as I
from studyloom.operators import listings as L

_PAGE = ["source", "request_key", "page_no"]
_REQUEST = ["source", "kind", "request_key"]


def replan_harvest(responses: DataFrame, changed: DataFrame, last: Callable[[str], DataFrame], projects: DataFrame,
                   attempts: DataFrame, stored_paths: DataFrame, step: Callable[[DataFrame, str], DataFrame],
                   profiles=I.DEFAULT_PROFILES, settings: I.HarvestSettings = I.HarvestSettings()) -> tuple[DataFrame, DataFrame]:
    """(records, file plan) as :func:`plan_harvest` gives for all ``responses``.

    ``changed`` are those of them that the last plan did not know. ``last`` returns a step
    of that plan by name, ``step`` writes one of this plan; 'touched' lists the project
    URLs that were planned again."""
    listed = changed.filter(F.col("kind") == "listing").select(*_PAGE).distinct()
    again = L.listing_pages(responses.join(listed, _PAGE, "left_semi").select(*responses.columns))
    pages = step(last("pages").join(listed, _PAGE, "left_anti").unionByName(again), "pages")
    candidates = step(I.all_candidates(responses, profiles, settings, pages, step), "candidates")
    fresh = step(I.new_studies(candidates, projects), "new_studies")

    # A study is planned again when its listing row, its source or its place changed, or
    # when a response of its own has landed.
    answers = changed.select(*_REQUEST).distinct()
    answered = _requests(fresh).join(answers, _REQUEST, "left_semi").select("project_url")
    touched = step(fresh.subtract(last("new_studies").select(*fresh.columns)).select("project_url").union(answered).distinct(), "touched")

    studies = step(fresh.join(touched, "project_url", "left_semi").select(*fresh.columns), "touched_studies")
    # Seeds are few and decide whether the site counts as blocked.
    needed = responses.join(_requests(studies).select(*_REQUEST).distinct(), _REQUEST, "left_semi").select(*responses.columns)
    needed = step(needed.unionByName(responses.filter(F.col("kind") == "seed")), "touched_responses")
    records, plan = I.plan_studies(studies, needed, projects, attempts, stored_paths, profiles, settings, step)

    kept = step(fresh.select("project_url").join(touched, "project_url", "left_anti"), "kept")
    return (last("records").join(kept, "project_url", "left_semi").unionByName(records),
            last("files").join(kept, "project_url", "left_semi").unionByName(plan))


def _requests(studies: DataFrame) -> DataFrame:
    """(source, kind, request_key, project_url) of every response that belongs to a study."""
    web = studies.filter(F.col("source") == "site").select(
        "source", F.lit("page").alias("kind"), F.col("study_key").alias("request_key"), "project_url")
    return I.study_requests(studies, "project_url").unionByName(web)
