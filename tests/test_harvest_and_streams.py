"""Harvest and streaming laws over the smallest test tables: a second harvest
adds nothing, an interrupted append is finished by the next run, and the
streaming jobs end equal to their batch counterparts whatever the batches."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from studyloom.operators import downloads as D
from studyloom.plans import harvest_jobs as H
from studyloom.plans import stream_jobs as SJ
from studyloom.sources.catalog import CATALOG_TABLES, read_table

from conftest import data_dir, sorted_rows

TABLES = CATALOG_TABLES + ["manifest"]


def _snapshot(spark, root):
    return {n: sorted_rows(read_table(spark, root, n).collect()) for n in TABLES}


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_second_harvest_adds_nothing(spark, small):
    out = tempfile.mkdtemp(prefix="harvest-")
    first = H.harvest(spark, small, small, out)
    assert first.count() > 0
    before = _snapshot(spark, out)
    assert H.harvest(spark, small, small, out).count() == 0
    assert _snapshot(spark, out) == before
    # Ids are new and unique in every table.
    base = read_table(spark, small, "projects").agg(F.max("id")).first()[0]
    new_ids = [r["id"] for r in read_table(spark, out, "projects").collect()]
    assert len(new_ids) == len(set(new_ids)) and min(new_ids) > base
    # Every new project has at least one file row or a pending manifest row.
    files = read_table(spark, out, "files").select("project_id")
    manifest = read_table(spark, out, "manifest").select("project_id")
    covered = files.unionByName(manifest).filter(F.col("project_id").isin(new_ids)).distinct().count()
    assert covered == len(new_ids)


def test_interrupted_append_is_finished(spark, small, monkeypatch):
    clean = tempfile.mkdtemp(prefix="harvest-clean-")
    H.harvest(spark, small, small, clean, run_ts="2024-06-01 00:00:00")

    out = tempfile.mkdtemp(prefix="harvest-crash-")
    real_append = H.append_new_ids
    calls = {"n": 0}

    def crash_after_projects(spark_, root, name, rows, existing, key="id"):
        calls["n"] += 1
        if calls["n"] > 1:
            raise RuntimeError("stopped mid-append")
        return real_append(spark_, root, name, rows, existing, key)

    monkeypatch.setattr(H, "append_new_ids", crash_after_projects)
    with pytest.raises(RuntimeError):
        H.harvest(spark, small, small, out, run_ts="2024-06-01 00:00:00")
    monkeypatch.setattr(H, "append_new_ids", real_append)
    assert read_table(spark, out, "keywords").count() == 0
    # The rerun finishes the staged batch and then finds nothing new.
    assert H.harvest(spark, small, small, out, run_ts="2024-06-01 00:00:00").count() == 0
    assert _snapshot(spark, out) == _snapshot(spark, clean)


def _split_table(spark, src_root, name, dest_root, parts):
    """Write table ``name`` as several files under dest_root/name, in an order
    that makes later rows arrive first."""
    df = read_table(spark, src_root, name).withColumn(
        "_part", F.abs(F.hash(F.to_json(F.struct("*")))) % parts)
    for p in reversed(range(parts)):
        (df.filter(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("append").parquet(f"{dest_root}/{name}"))


def test_stream_settlement_equals_batch(spark, small):
    root = tempfile.mkdtemp(prefix="stream-settle-")
    for name in ("manifest", "stored_paths"):
        read_table(spark, small, name).write.parquet(f"{root}/{name}")
    _split_table(spark, small, "attempts", root, 4)
    streamed = SJ.run_attempts_stream_settlement(spark, root, max_files_per_trigger=1)
    batch = D.settle_pending(read_table(spark, small, "manifest"),
                             read_table(spark, small, "attempts"),
                             read_table(spark, small, "stored_paths"))
    assert streamed.columns == batch.columns
    assert sorted_rows(streamed.collect()) == sorted_rows(batch.collect())


def test_stream_settlement_resumes_after_stop(spark, small):
    from studyloom.streaming import settlement as S
    root = tempfile.mkdtemp(prefix="stream-resume-")
    manifest = read_table(spark, small, "manifest")
    stored = read_table(spark, small, "stored_paths")
    attempts = read_table(spark, small, "attempts").withColumn(
        "_half", F.abs(F.hash("file_url", "attempt_no")) % 2)
    out, ckpt = f"{root}/out", f"{root}/checkpoint"
    for half in (0, 1):
        attempts.filter(F.col("_half") == half).drop("_half").write.mode("append").parquet(
            f"{root}/attempts")
        S.start_settlement(S.read_stream(spark, root, "attempts"), manifest, stored, out,
                           ckpt).awaitTermination()
    got = S.settled_view(spark, manifest, stored, out)
    batch = D.settle_pending(manifest, read_table(spark, small, "attempts"), stored)
    assert sorted_rows(got.collect()) == sorted_rows(batch.collect())


def test_stream_harvest_equals_batch(spark, small):
    root = tempfile.mkdtemp(prefix="stream-harvest-")
    for name in TABLES + ["attempts", "stored_paths"]:
        read_table(spark, small, name).write.parquet(f"{root}/{name}")
    _split_table(spark, small, "responses", root, 2)
    streamed = SJ.run_harvest_stream(spark, root, max_files_per_trigger=1)
    batch = H.run_harvest_all(spark, small)
    assert streamed.columns == batch.columns
    assert sorted_rows(streamed.collect()) == sorted_rows(batch.collect())


def test_blocked_site_placeholder_once(spark, small):
    root = tempfile.mkdtemp(prefix="blocked-")
    for name in TABLES + ["attempts", "stored_paths"]:
        read_table(spark, small, name).write.parquet(f"{root}/{name}")
    # Every seed page of the site failed to load, so there is no candidate page.
    responses = read_table(spark, small, "responses").withColumn(
        "http_status", F.when((F.col("source") == "site") & (F.col("kind") == "seed"), F.lit(500))
        .otherwise(F.col("http_status")))
    responses.write.parquet(f"{root}/responses")
    out = tempfile.mkdtemp(prefix="blocked-out-")
    assert H.harvest(spark, root, root, out, ("site",)).count() == 1
    rows = H.blocked_placeholders(spark, out).collect()
    assert [tuple(r) for r in rows] == [(
        "https://qual.example.edu", "Blocked site", "site_blocked", "", "FAILED_LOGIN_REQUIRED",
        "OWNER", "Unknown", 3)]
    assert H.harvest(spark, root, root, out, ("site",)).count() == 0
    assert H.blocked_placeholders(spark, out).count() == 1


def test_harvest_adds_missing_seed_repositories(spark, small):
    root = tempfile.mkdtemp(prefix="seeds-")
    for name in TABLES + ["attempts", "stored_paths", "responses"]:
        df = read_table(spark, small, name)
        if name == "repositories":
            df = df.filter(F.col("id") != 2)
        df.write.parquet(f"{root}/{name}")
    out = tempfile.mkdtemp(prefix="seeds-out-")
    H.harvest(spark, root, root, out, ("site",))
    added = [tuple(r) for r in read_table(spark, out, "repositories").collect()]
    assert added == [(2, "dv_commons", "https://dv.commons.example.net")]
    H.harvest(spark, root, root, out, ("site",))
    assert read_table(spark, out, "repositories").count() == 1


def test_stream_harvest_skips_batches_of_repeats(spark, small):
    from studyloom.streaming import harvest_stream as HS
    root = tempfile.mkdtemp(prefix="stream-repeats-")
    for name in TABLES + ["attempts", "stored_paths"]:
        read_table(spark, small, name).write.parquet(f"{root}/{name}")
    responses = read_table(spark, small, "responses")
    responses.write.parquet(f"{root}/responses")
    responses.write.mode("append").parquet(f"{root}/responses")
    out = tempfile.mkdtemp(prefix="stream-repeats-out-")
    HS.start_harvest_stream(HS.read_stream_responses(spark, root, 1), root, root, out,
                            f"{out}/_checkpoint").awaitTermination()
    pointers = spark.read.parquet(f"{out}/_snapshots").collect()
    # The second file repeats the first exactly, so only one snapshot is planned.
    assert len(pointers) == 1
    assert pointers[0]["n_landed"] == responses.distinct().count()
