"""Case histories and comparisons of case sources, on small tables with hand-worked results.

All cases and predictions are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caselake.operators import comparison, history
from caselake.session import use_utc


def batch(day):
    return f"raw/covid_data_202005{day:02}_120000.json"


def deliveries(spark, rows):
    use_utc(spark)
    return spark.createDataFrame([(c, batch(d), s, r) for c, d, s, r in rows],
                                 "id_de_caso string, source_file string, estado string, recuperado string")


def test_case_history_starts_a_period_at_every_change(spark):
    raw = deliveries(spark, [("1", 1, "leve", None), ("1", 1, "leve", None), ("1", 2, " Leve", None), ("1", 4, "leve", "Recuperado"),
                             ("1", 5, "leve", None), ("2", 3, "GRAVE", "Activo")])
    got = history.case_history(raw).select(
        "id_de_caso", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"), "estado", "recuperado", "files")
    assert sorted(map(tuple, got.collect())) == [
        ("1", 1, 4, "LEVE", None, 2), ("1", 4, 5, "LEVE", "Recuperado", 1), ("1", 5, None, "LEVE", None, 1),
        ("2", 3, None, "GRAVE", "Activo", 1)]


def test_stale_cases_count_every_batch_since(spark):
    batches = deliveries(spark, [("1", d, None, None) for d in (1, 2, 3, 3)])
    state = deliveries(spark, [("1", 3, "a", "b"), ("2", 2, None, "b"), ("3", 1, "a", None)])
    assert {(r.id_de_caso, r.missed_batches) for r in history.stale_cases(state, batches).collect()} == {("2", 1), ("3", 2)}
    assert [r.id_de_caso for r in history.stale_cases(state, batches, 2).collect()] == ["3"]


def test_compare_cases(spark):
    schema = "estado string, sexo string, fuente_tipo_contagio string, recuperado string"
    trusted = spark.createDataFrame([(" leve ", "F", None, ""), ("LEVE", "M", None, None)], schema)
    simulated = spark.createDataFrame([("Grave", "F", None, " ")], schema)
    got = {(r.attribute, r.value): tuple(r)[2:] for r in comparison.compare_cases(trusted, simulated).collect()}
    assert got == {
        ("estado", "LEVE"): (2, 0, 1.0, 0.0), ("estado", "GRAVE"): (0, 1, 0.0, 1.0),
        ("sexo", "F"): (1, 1, 0.5, 1.0), ("sexo", "M"): (1, 0, 0.5, 0.0),
        ("fuente_tipo_contagio", None): (2, 1, 1.0, 1.0),
        ("recuperado", ""): (1, 1, 0.5, 1.0), ("recuperado", None): (1, 0, 0.5, 0.0)}
    none = comparison.compare_cases(trusted, simulated.limit(0)).collect()
    assert {r.simulated_share for r in none} == {None}
    assert comparison.compare_cases(trusted, simulated, "SELECT count(*) AS n FROM trusted_cases").first().n == 2


def test_locate_cases(spark):
    names = "departamento_nom string, ciudad_municipio_nom string"
    located = spark.createDataFrame([("Bogotá", "San  José", "2"), ("BOGOTA", "san jose\t", "2"), ("Bogotá", "San José", "1"),
                                     ("Ñ", "x", "9"), ("N", "X", "8"), ("Ñ", "y", None), (None, "x", "7")], f"{names}, ciudad_municipio string")
    cases = spark.createDataFrame([(1, "bogota", "SAN\xa0JOSÉ"), (2, "n", " x"), (3, "n", "y"), (4, None, "x")], f"sim_id long, {names}")
    assert sorted(map(tuple, comparison.locate_cases(cases, located).collect())) == [(1, "2", 2), (2, "8", 2), (3, None, 0), (4, None, 0)]


def test_prediction_quality_by_run(spark):
    parts = spark.createDataFrame([("out/run=1/a",), ("out/run=1/b",), ("out/run=2/a",)], "path string")
    cells = [(1, 1.0), (1, 1.0), (0, 1.0), (0, 0.0), (1, 0.0)]
    rows = spark.createDataFrame([("out/run=1/a", *c) for c in cells], "file string, recuperado_bin int, prediction double")
    got = sorted(map(tuple, comparison.prediction_quality_by_run(parts, rows).collect()))
    assert got == [("out/run=1", 2, 5, 2, 1, 1, 1, 0.6, 2 / 3, 2 / 3), ("out/run=2", 1, 0, 0, 0, 0, 0, None, None, None)]
