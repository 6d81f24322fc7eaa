"""Physical plans of the core jobs: no Python evaluation, no cartesian or
nested-loop joins, filters and column pruning reaching the Parquet scans."""

from __future__ import annotations

import pytest

from studyloom.operators import classify as K
from studyloom.plans import catalog_jobs as C
from studyloom.plans import harvest_jobs as H
from studyloom.plans import response_jobs as R

from conftest import data_dir

JOBS = {
    "catalog_stats": C.run_catalog_stats,
    "extension_counts": C.run_extension_counts,
    "project_type": C.run_project_type,
    "topic_class": C.run_topic_class,
    "repository_overview": C.run_repository_overview,
    "overall_class_ranking": C.run_overall_class_ranking,
    "class_chart_series": C.run_class_chart_series,
    "catalog_quality_audit": C.run_quality_audit,
    "fetch_queue": R.run_fetch_queue,
    "apply_retries": R.run_apply_retries,
    "page_cutoff": R.run_page_cutoff,
    "dedup_first_seen": R.run_dedup_first_seen,
    "study_metadata": R.run_study_metadata,
    "material_links": R.run_material_links,
    "page_metadata": R.run_page_metadata,
    "new_projects": H.run_new_projects,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_or_cartesian_nodes(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plan contains {node}"


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(C.run_extension_counts(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,SUCCEEDED)]" in plan
    assert "ReadSchema: struct<file_type:string,status:string>" in plan


def _rows_out(node, name: str) -> int:
    """Rows that the operators called ``name`` gave in an executed plan."""
    below = [node.children().apply(i) for i in range(node.children().size())]
    if node.nodeName() == "AdaptiveSparkPlan":
        below = [node.executedPlan()]
    elif "QueryStage" in node.nodeName():
        below = [node.plan()]
    own = node.metrics().apply("numOutputRows").value() if node.nodeName() == name else 0
    return own + sum(_rows_out(n, name) for n in below)


def test_rule_audit_makes_rows_only_of_patterns_found(spark):
    rules = (K.TopicRule(("crop", "harvest", *(f"term{i}" for i in range(40))), "01", "72"),)
    projects = spark.createDataFrame([(i, "Archive of crops", "Harvest") for i in range(30)],
                                     "id long, title string, description string")
    keywords = spark.createDataFrame([(1, 3, "crop")], "id long, project_id long, keyword string")
    audit = K.rule_pattern_audit(projects, keywords, rules)
    label = K.class_label("01")
    assert sorted(map(tuple, audit.collect())) == [(1, label, "crop", 30, 29), (1, label, "harvest", 30, 0)]
    # Two patterns in each project's head, and 'crop' in one head's first keyword again.
    assert _rows_out(audit._jdf.queryExecution().executedPlan(), "Generate") == 61
