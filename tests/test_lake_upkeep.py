"""Layout by two dates, totals from batch summaries, misspelt names, failed ingests and even database slices.

All names, calls and rows are made up for the tests.
"""

import datetime as dt
import glob
import random
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caselake.operators import epidemic, layout, spelling
from caselake.plans import batch_totals
from caselake.session import use_utc
from caselake.streaming import ingests

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


# ---------------------------------------------------------------- misspelt names

def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misspelt_names_equal_brute_force(spark):
    rng = random.Random(5)
    names = {(p, "".join(rng.choices("AÑ😀 ", k=rng.randint(0, 5)))): rng.randint(1, 6) for p in "xy" for _ in range(150)}
    want = set()
    for (place, name), n in names.items():
        better = [(-m, other) for (p, other), m in names.items() if p == place and m > n and one_edit_apart(name, other)]
        if better:
            m, other = min(better, key=lambda b: (b[0], b[1].encode()))
            want.add((place, name, n, other, -m))
    table = spark.createDataFrame([(*k, n) for k, n in names.items()], "place string, name string, rows long")
    got = spelling.misspelt_names(table).collect()
    assert len(got) == len(want) > 50 and set(map(tuple, got)) == want
    assert spelling.misspelt_names(table.limit(0)).count() == 0


# ---------------------------------------------------------------- layout by two dates

def dated(spark, rows):
    use_utc(spark)
    return spark.createDataFrame(rows, "id int, a timestamp, b timestamp")


def meets(first, last, low, high):
    return first is not None and first <= high and last >= low


@pytest.mark.parametrize("hot", [0.0, 0.4])
def test_ranges_of_either_date_need_few_files(spark, tmp_dir, hot):
    rng, start = random.Random(1), dt.datetime(2020, 1, 1, 9)
    day = lambda: start + dt.timedelta(days=200 if rng.random() < hot else rng.randrange(720))
    rows = [(i, day(), None if i % 10 == 0 else day()) for i in range(6400)]
    df = dated(spark, rows)
    table = layout.write_by_two_dates(df, f"{tmp_dir}/t", "a", "b", 64)
    assert sorted(map(tuple, table.collect())) == sorted(rows) and table.columns == df.columns
    files = layout.file_date_ranges(table, "a", "b").collect()
    assert len(files) <= 64 and all(0 < f["rows"] <= 200 for f in files)
    for column, (first, last) in {1: ("first_report", "last_report"), 2: ("first_notified", "last_notified")}.items():
        for month in range(24):
            low = dt.date(2020 + month // 12, month % 12 + 1, 1)
            high = (low + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
            share = sum(r[column] is not None and low <= r[column].date() <= high for r in rows) / len(rows)
            needed = sum(meets(f[first], f[last], low, high) for f in files) / len(files)
            assert needed <= 0.4 + share, (column, low, needed, share)
    # The footers hold the ranges that let a scan skip the file.
    footer = pq.ParquetFile(glob.glob(f"{tmp_dir}/t/*.parquet")[0]).metadata.row_group(0)
    assert footer.column(1).statistics.has_min_max


def test_layout_of_small_and_repeated_tables(spark, tmp_dir):
    one = (1, dt.datetime(2020, 5, 1), None)
    for name, n in [("none", 0), ("few", 3), ("copies", 1000)]:
        table = layout.write_by_two_dates(dated(spark, [one] * n), f"{tmp_dir}/{name}", "a", "b", 10)
        sizes = [f["rows"] for f in layout.file_date_ranges(table, "a", "b").collect()]
        assert sum(sizes) == n and len(sizes) <= 10 and max(sizes, default=0) <= -(-2 * n // 10)


# ---------------------------------------------------------------- totals from batch summaries

def test_totals_come_from_summaries(spark, tmp_dir):
    use_utc(spark)
    batch = "raw/covid_data_2020{}_120000.json".format
    deliveries = [(str(i), "2020-05-01", "30", batch("0501")) for i in range(9000)] \
        + [(str(i), "2020-05-01", "200", batch("0520")) for i in range(6000, 12000)] \
        + [("", "2020-05-01", "5", batch("0601"))] * 2
    raw = spark.createDataFrame(deliveries, "id_de_caso string, fecha_reporte_web string, edad string, source_file string")
    saved = f"{tmp_dir}/summaries"
    assert batch_totals.read_summaries(spark, saved).count() == 0
    assert len(batch_totals.summarise_new_batches(raw.filter(F.col("source_file") < batch("0510")), saved)) == 1
    assert len(batch_totals.summarise_new_batches(raw, saved)) == 2
    assert batch_totals.summarise_new_batches(raw, saved) == []
    may, june = batch_totals.monthly_totals(batch_totals.read_summaries(spark, saved)).orderBy("month").collect()
    assert tuple(may)[:4] == (dt.date(2020, 5, 1), 2, 15000, 9000) and tuple(june)[:5] == (dt.date(2020, 6, 1), 1, 2, 2, 1)
    assert may.cases == may.cases_so_far == pytest.approx(12000, rel=0.02) and june.cases_so_far == pytest.approx(12001, rel=0.02)
    everything = batch_totals.totals(batch_totals.read_summaries(spark, saved)).first()
    assert (everything.files, everything["rows"]) == (3, 15002) and everything.cases == june.cases_so_far


# ---------------------------------------------------------------- failed ingests

def test_failed_ingests_whichever_stream_runs_ahead(spark, tmp_dir):
    use_utc(spark)
    at = lambda minute: dt.datetime(2020, 5, 1, 8) + dt.timedelta(minutes=minute)
    call_schema = "attempt_id long, started_at timestamp, source string, error string, landed_path string"
    calls = [[(1, at(0), "s", None, "a"), (2, at(0), "s", "timeout", "a"), (3, at(5), None, None, None)],
             [(4, at(5), "s", None, "late"), (5, at(300), "s", None, "b"), (6, at(301), "s", None, "early")],
             [(7, at(900), "s", None, "c"), (8, at(901), "s", None, "never")]]
    files = [[("a", at(60)), ("late", at(66))], [("early", at(300)), ("b", at(300))], [("c", at(905))]]
    want = {(2, "timeout"), (3, "file not found"), (4, "file not found"), (6, "file not found"), (8, "file not found")}
    for runs in [["cf", "cf", "cf"], ["c", "f", "cf", "c", "f"], ["ccc", "fff"], ["fff", "c", "cc"]]:
        base, counts = f"{tmp_dir}/{'-'.join(runs)}", {"c": 0, "f": 0}
        streams = {"c": (calls, call_schema), "f": (files, "path string, landed_at timestamp")}
        for kind, (_, schema) in streams.items():
            spark.createDataFrame([], schema).write.parquet(f"{base}/{kind}")

        def watch(ended=False):
            c, f = (spark.readStream.schema(schema).parquet(f"{base}/{kind}") for kind, (_, schema) in streams.items())
            ingests.watch_ingests(c, f, f"{base}/job", "1 hour", ended)

        for run in runs:
            for kind in run:
                rows, schema = streams[kind]
                spark.createDataFrame(rows[counts[kind]], schema).write.mode("append").parquet(f"{base}/{kind}")
                counts[kind] += 1
            watch()
        before = {r.attempt_id for r in ingests.read_ingest_errors(spark, f"{base}/job").collect()}
        assert 8 not in before and {2, 3} <= before and (4 in before or runs[0] != "cf")
        watch(ended=True)
        watch(ended=True)
        got = [(r.attempt_id, r.error) for r in ingests.read_ingest_errors(spark, f"{base}/job").collect()]
        assert len(got) == len(want) and set(got) == want, runs


# ---------------------------------------------------------------- even slices of a database table


# ---------------------------------------------------------------- the epidemic and its open cases

def test_nowcast_corrects_recent_days(spark):
    use_utc(spark)
    # Of ten cases a day, five are reported at once and five a day later; the last day lacks those.
    rows = [(f"2020-05-{d:02}", f"2020-05-{d + late:02}") for d in range(1, 11) for late in (0, 1) for _ in range(5) if d + late <= 10]
    cases = spark.createDataFrame([*rows, (None, "2020-05-01"), ("2020-05-09", "2020-05-01")], "fecha_inicio_sintomas string, fecha_reporte_web string")
    got = {r.onset_date.day: (r.reported, r.estimated) for r in epidemic.nowcast_by_onset(cases).collect()}
    assert got == {**{d: (10, 10.0) for d in range(1, 10)}, 10: (5, 10.0)}
    assert epidemic.nowcast_by_onset(cases.limit(0)).count() == 0
