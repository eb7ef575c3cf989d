"""Standardisation, validation, quarantine and the union of sources."""

import datetime as dt

import pytest

from caselake.operators import clean, profiling
from caselake.plans import jobs
from caselake.schemas import RAW_CASE_COLUMNS

RUN_TS = dt.datetime(2022, 7, 1, tzinfo=dt.timezone.utc)


def raw_rows(spark, rows):
    """Raw records with only a few fields set; the texts are made up for the test."""
    full = []
    for r in rows:
        rec = {c: None for c in RAW_CASE_COLUMNS}
        rec.update(r)
        full.append(tuple(rec[c] for c in RAW_CASE_COLUMNS))
    return spark.createDataFrame(full, ",".join(f"{c} string" for c in RAW_CASE_COLUMNS))


def test_age_bounds_and_reasons(spark):
    raw = raw_rows(spark, [
        {"id_de_caso": "1", "fecha_reporte_web": "2020-05-01 00:00:00", "edad": "-1"},
        {"id_de_caso": "2", "fecha_reporte_web": "2020-05-01 00:00:00", "edad": "0"},
        {"id_de_caso": "3", "fecha_reporte_web": "2020-05-01 00:00:00", "edad": "120"},
        {"id_de_caso": "4", "fecha_reporte_web": "2020-05-01 00:00:00", "edad": "121"},
        {"id_de_caso": "5", "fecha_reporte_web": "2020-05-01 00:00:00", "edad": None},
        {"id_de_caso": "6", "fecha_reporte_web": "sin fecha", "edad": "n/a"},
    ])
    valid = clean.valid_cases(raw, RUN_TS)
    assert sorted(r.id_de_caso for r in valid.collect()) == ["2", "3"]
    reasons = {r.id_de_caso: r.reason for r in clean.quarantine_rejected(raw).collect()}
    assert reasons == {"1": "age_out_of_range", "4": "age_out_of_range", "5": "bad_age", "6": "bad_report_date"}
    rep = clean.quality_report(raw).first().asDict()
    assert rep == {"total_rows": 6, "valid_rows": 2, "rejected_rows": 4, "bad_report_date": 1,
                   "bad_age": 2, "age_out_of_range": 2}


def test_standardize_adds_missing_columns_and_one_load_time(spark):
    df = spark.createDataFrame([("7", "2020-05-03", "44", " leve ")],
                               "id_de_caso string, fecha_reporte_web string, edad string, estado string")
    out = clean.standardize_cases(df, RUN_TS).first()
    assert out.fecha_muerte is None and out.departamento_nom is None
    assert out.estado == "LEVE" and out.edad == 44
    assert (out["año"], out.mes, out.dia) == (2020, 5, 3)
    assert out.proceso_etl_timestamp == dt.datetime(2022, 7, 1)


def test_require_rows(spark):
    with pytest.raises(ValueError):
        clean.require_rows(spark.createDataFrame([], "a string"))


def test_status_summaries_null_group_and_order(spark):
    # Statuses and ages made up for the test.
    df = spark.createDataFrame(
        [("Leve", "45.5"), ("Leve", " 33"), ("LEVE", "x"), (None, "10"), ("Grave", None), ("Grave", "desconocido")],
        "estado string, edad string")
    by_count, by_age = jobs.status_summaries(df)
    assert [tuple(r) for r in by_count.collect()] == [("Grave", 2), ("Leve", 2), ("LEVE", 1), (None, 1)]
    ages = {r.estado: r.avg_age for r in by_age.collect()}
    assert ages == {"Leve": 39.25, None: 10.0, "LEVE": None, "Grave": None}
    assert by_age.collect()[0].estado == "Leve"


def test_repeated_rows_are_counted_by_digest(spark):
    # Rows made up for the test: equal when joined as text, but not in each column.
    rows = [("a", "bc", None, "f"), ("ab", "c", None, "f"), ("ab", None, "c", "f"), ("ab", "", "c", "f"), ("a", "bc", None, "f"), ("a", "bc", None, None)]
    repeats = profiling.duplicate_rows_by_file(spark.createDataFrame(rows, "a string, b string, c string, source_file string"))
    assert {tuple(r) for r in repeats.collect()} == {("f", 5, 4, 1), (None, 1, 1, 0)}
    sent = [line for line in repeats._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert sent[-1].split("hashpartitioning")[1].split(")")[0].count("#") == 2  # the file and the digest
