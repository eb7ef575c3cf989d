"""Current-state tables, the incremental trusted table, published tables, and comparing stores."""

import datetime as dt
import json
import os
import random

import pytest

from caselake.operators import comparison
from caselake.plans import jobs
from caselake.plans import queries as q
from caselake.schemas import RAW_CASE_COLUMNS, RAW_CASE_SCHEMA
from caselake.session import list_files
from caselake.sources import lake
from tests.compare import bag


def test_json_files_merge_in_any_order_and_are_read_once(spark, tmp_dir):
    # Bodies made up for the test.
    bodies = {
        "covid_data_20200503_000000.json": '[{"id_de_caso": "1", "estado": "new"}, {"id_de_caso": null}]',
        "covid_data_20200502_000000.json": '{"id_de_caso": "1", "estado": "old"}\n{"id_de_caso": "2"}',
        "covid_data_20200504_000000.json": '[{"id_de_caso": "3"',
        "covid_data_20200505_000000.json": "",
    }
    zone, state = f"{tmp_dir}/zone", f"{tmp_dir}/state"
    os.makedirs(zone)
    reported = []
    for name, body in bodies.items():
        with open(f"{zone}/{name}", "w") as file:
            file.write(body)
        result = jobs.merge_landed_files(spark, zone, state)
        assert result["files"] == [name]
        reported += result["unreadable"]
    assert jobs.merge_landed_files(spark, zone, state)["files"] == []
    got = {tuple(r) for r in jobs.json_state_table(spark, state).read(["estado"]).collect()}
    assert got == {("1", "covid_data_20200503_000000.json", "new", 2), ("2", "covid_data_20200502_000000.json", None, 1)}
    assert reported == list(bodies)[2:] == sorted(r["path"] for r in spark.read.parquet(f"{state}/unreadable").collect())


def test_incremental_etl_saves_rows_only_in_the_trusted_table(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(jobs, "reliable_checkpoint", lambda df: pytest.fail("rows were saved twice"))
    raw = [("1", "2020-05-01 00:00:00", "40", "a"), ("2", "2020-06-01 00:00:00", "41", "a"), ("3", "no date", "1", "b"), ("4", "2020-05-02 00:00:00", "42", "c")]
    values = [dict.fromkeys(RAW_CASE_COLUMNS, "x") | dict(zip(("id_de_caso", "fecha_reporte_web", "edad", "source_file"), r)) for r in raw]
    df = spark.createDataFrame(values, RAW_CASE_SCHEMA)
    months = []
    while (report := jobs.etl_new_batches(df, f"{tmp_dir}/trusted", q.QUERY_RUN_TS, max_batches=1))["batches"]:
        months.append(report["months"])
    assert months == [["año=2020/mes=5", "año=2020/mes=6"], [], ["año=2020/mes=5"]]
    got = jobs.read_trusted(spark, f"{tmp_dir}/trusted").select("id_de_caso", "mes").collect()
    assert sorted((r[0], int(r[1])) for r in got) == [("1", 5), ("2", 6), ("4", 5)]


def test_published_table_keeps_every_text_and_no_earlier_rows(spark, tmp_dir):
    texts = [None, "", " a ", 'say "x", y', "back\\slash\\", "line\nbreak\r\nend", "é", "\\N", "''", '"', "#1", "\t"]
    when = dt.datetime(2020, 2, 29, 1, 2, 3, 456789)
    rows = [(i, t, when, 2020 + i % 2) for i, t in enumerate(texts)] * 2
    df = spark.createDataFrame(rows, "n int, text string, at timestamp, year int")
    for part, number in ((df, "1"), (df.limit(5), "2")):
        lake.write_publishable_csv(part, f"{tmp_dir}/it's {number}", ["year"])
        table = lake.publish_table(spark, "published_test", f"{tmp_dir}/it's {number}", df.schema, ["year"])
        assert table.dtypes == df.dtypes
        assert bag(spark.sql("SELECT * FROM published_test").collect()) == bag(part.collect())
    lake.write_publishable_csv(df.select("n", "year"), f"{tmp_dir}/detected")
    assert lake.publish_table(spark, "published_test", f"{tmp_dir}/detected").dtypes == [("n", "int"), ("year", "int")]
    spark.sql("DROP TABLE published_test")


def test_disagreements_between_stores(spark, tmp_dir):
    columns = "id_de_caso string, estado string, edad int, proceso_etl_timestamp int"
    lake_rows = [("same", None, 1, 1), ("same", None, 1, 2), ("lake", "a", 1, 1), ("part", "a", 1, 1), ("part", "a", 2, 1), ("clash", "a", 1, 5), ("clash", None, 1, 5)]
    db_rows = [("same", None, 1, 9), ("db", "a", 1, 1), ("part", "a", 1, 1), ("clash", "b", 1, 5), ("clash", "b", None, 5)]
    a, b = spark.createDataFrame(lake_rows, columns), spark.createDataFrame(db_rows, columns)
    want = {("lake", "lake_only", 1, 0, 0, ()), ("db", "db_only", 0, 1, 0, ()), ("part", "differs", 2, 1, 1, ()),
            ("clash", "differs", 2, 2, 0, ("estado",))}
    for left, right in ((a, b), (a.union(a), b), (a, b.union(b))):
        found = comparison.disagreements(comparison.compare_stores(left, right)).collect()
        assert {(*r[:5], tuple(r.conflicts)) for r in found} == want
    jobs.reconcile_lake_and_db(a, b, f"{tmp_dir}/missing")
    missing = spark.read.parquet(f"{tmp_dir}/missing")
    assert missing.columns == a.columns and set(map(tuple, missing.collect())) == set(lake_rows[2:3] + lake_rows[4:])
