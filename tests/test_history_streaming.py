"""Case history: batch-by-batch upserts, reruns, and streaming equal the batch answers."""

import os

from pyspark.sql import functions as F

from caselake.operators import history
from caselake.operators.clean import valid_cases
from caselake.plans import jobs
from caselake.schemas import RAW_CASE_COLUMNS
from caselake.session import work_dir
from caselake.streaming import cases as streaming
from tests.compare import bag


def _raw(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/case_reports.parquet")


def test_upsert_one_batch_at_a_time_equals_latest_state(spark, odd_dir):
    raw = _raw(spark, odd_dir)
    batches = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    state_dir = work_dir(spark, "test_state")
    for b in batches[: len(batches) // 2]:
        jobs.upsert_case_state(spark, state_dir, raw.filter(F.col("source_file") == b))
    jobs.upsert_case_state(spark, state_dir, raw.filter(F.col("source_file") == batches[0]))
    final = jobs.upsert_case_state(spark, state_dir, raw)
    again = jobs.upsert_case_state(spark, state_dir, raw)
    want = bag(history.latest_case_state(raw).collect())
    assert bag(final.collect()) == want
    assert bag(again.collect()) == want


def test_weekly_watermarked_stream_closes_weeks(spark, odd_dir, tmp_dir):
    raw = _raw(spark, odd_dir).select(*RAW_CASE_COLUMNS)
    src = os.path.join(tmp_dir, "weekly_src")
    raw.write.parquet(src)
    base = work_dir(spark, "test_weekly")
    streaming.weekly_cases_watermarked(streaming.read_raw_stream(spark, src), f"{base}/sink", f"{base}/ckpt")
    out = spark.read.parquet(f"{base}/sink")
    assert set(out.columns) == {"week_start", "week_end", "departamento_nom", "cases"}
    assert out.filter(F.dayofweek("week_start") != 2).count() == 0


def test_manifest_stream_lists_a_zone_once_a_run(spark, tmp_dir, monkeypatch):
    from caselake import session

    listed, real = [], session.list_files
    monkeypatch.setattr(session, "list_files", lambda *args: listed.append(args) or real(*args))
    for n in range(4):  # bodies made up for the test; the first is empty
        with open(f"{tmp_dir}/covid_data_2020050{n + 1}_000000.json", "w") as file:
            file.write('[{"id_de_caso": "1"}]' * (n > 0))
    base = work_dir(spark, "test_manifest_listing")
    streaming.ingest_manifest_stream(spark, tmp_dir, f"{base}/log", f"{base}/ckpt", "feed", max_files_per_trigger=1)
    log = streaming.read_manifest_log(spark, f"{base}/log").collect()
    assert len(listed) == 1 and sorted(r.status for r in log) == ["corrupt", "success", "success", "success"]


def test_latest_rows_are_sent_once_and_only_as_far_as_needed(spark):
    columns = ["id_de_caso", *history.STATE_COLUMNS, "rest", "source_file"]
    rows = [("1", "d", "x", "", None, None, "z", "b1"), ("1", "a", "x", "", None, None, "b", "b2"), ("1", "a", "y", "", None, None, "a", "b2"),
            ("1", None, "z", "", None, None, "c", "b2"), ("2", "a", None, None, None, None, "a", None)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    state = history.latest_case_state(raw)
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "rest" not in plan.split("Exchange hashpartitioning")[0]
    assert {tuple(r) for r in state.collect()} == {("1", "b2", "a", "y", "", None, None, 2), ("2", None, "a", None, None, None, None, 1)}
    assert {tuple(r) for r in history.current_rows(raw).collect()} == {rows[2], rows[4]}


def test_only_differing_rows_of_a_batch_are_sent_with_the_columns_that_rank_them(spark):
    rows = [("1", "a", "x", None, "b1"), ("1", "b", None, "x", "b1"), ("2", "c", "y", None, "b1"), ("2", "d", "z", None, "b2")]
    raw = spark.createDataFrame(rows, "id_de_caso string, edad string, estado string, recuperado string, source_file string")
    latest = {r.id_de_caso: r.row.asDict(recursive=True) for r in history.latest_rows(raw, ["recuperado"]).collect()}
    assert latest["1"]["recuperado"] == "x" and latest["1"]["tie_breaker"] == {"edad": "b", "estado": None, "recuperado": "x"}
    assert latest["2"] == {"source_file": "b2", "tie_breaker": None, "recuperado": None}


def test_weekly_stream_drops_rows_for_closed_weeks(spark, tmp_dir):
    from caselake.schemas import RAW_CASE_SCHEMA

    def batch(rows, name):
        # Records made up for the test: one department, ages valid, report dates chosen
        # around the lateness allowance.
        recs = [{**{c: None for c in RAW_CASE_COLUMNS}, "id_de_caso": str(i), "fecha_reporte_web": d,
                 "edad": "30", "departamento_nom": "alto", "source_file": name} for i, d in rows]
        spark.createDataFrame([tuple(r[c] for c in RAW_CASE_COLUMNS) for r in recs], RAW_CASE_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(src)

    src = os.path.join(tmp_dir, "weekly_stream")
    base = work_dir(spark, "test_weekly_late")
    batch([(1, "2020-08-03 00:00:00"), (2, "2020-08-04 00:00:00"), (3, "2020-09-01 00:00:00")], "a")
    streaming.weekly_cases_watermarked(streaming.read_raw_stream(spark, src), f"{base}/sink", f"{base}/ckpt",
                                       lateness="14 days")
    # The watermark is now 2020-08-18: the week of 3 August is closed and emitted.
    batch([(4, "2020-08-05 00:00:00"), (5, "2020-08-26 00:00:00"), (6, "2020-10-01 00:00:00")], "b")
    streaming.weekly_cases_watermarked(streaming.read_raw_stream(spark, src), f"{base}/sink", f"{base}/ckpt",
                                       lateness="14 days")
    out = {(str(r.week_start), r.cases) for r in spark.read.parquet(f"{base}/sink").collect()}
    assert ("2020-08-03", 2) in out            # closed before the late row came; the late row is dropped
    assert ("2020-08-24", 1) in out            # on time in the second batch, closed by its watermark
    assert ("2020-08-31", 1) in out
    assert not any(w == "2020-09-28" for w, _ in out)   # still open: newer than the watermark


def test_case_recurrence_compares_batches_without_sorting_all_rows(spark):
    rows = [("1", "b2"), ("1", "b1"), ("1", "b2"), ("2", "b3"), ("2", None), ("3", None), (None, "b1")]
    got = history.case_recurrence(spark.createDataFrame(rows, "id_de_caso string, source_file string"))
    assert {tuple(r) for r in got.collect()} == {
        ("1", 3, 2, "b1", "b2"), ("2", 2, 2, "b3", "b3"), ("3", 1, 1, None, None), (None, 1, 1, "b1", "b1")}
    assert "SortAggregate" not in got._jdf.queryExecution().executedPlan().toString()
