"""Totals over any set of raw batches, from one small summary saved per batch.

A summary holds exact row counts and a sketch of the batch's case ids. Sketches of several batches
merge into that of their union, so a case delivered by many batches counts once, without reading
any case row again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselake.functions import parse_age, parse_timestamp
from caselake.operators.clean import valid_condition
from caselake.operators.history import BATCH, CASE, landing_instant
from caselake.sources.commits import CommitLog

#: Logarithm of a sketch's registers: a standard error of 0.4 % in at most 64 KB a batch.
SKETCH_SIZE = 16

SUMMARY_SCHEMA = f"{BATCH} string, rows bigint, valid_rows bigint, case_sketch binary"


def summarise_new_batches(raw: DataFrame, summary_dir: str) -> list[str]:
    """Save a summary of each raw batch that has none yet, and return the names of those batches.

    Only rows of new batches are read, apart from their names. Repeating a run changes nothing,
    and a stopped run leaves no summary that counts.
    """
    log = CommitLog(raw.sparkSession, summary_dir)
    number, content = log.latest()
    done, runs = content.get("batches", []), content.get("runs", [])
    new = sorted({r[0] for r in raw.select(BATCH).distinct().collect()} - set(done))
    if new:
        valid = valid_condition(parse_timestamp("fecha_reporte_web"), parse_age("edad"))
        run = uuid.uuid4().hex[:12]
        (raw.filter(F.col(BATCH).isin(new)).groupBy(BATCH).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid_rows"),
            # Ids are hashed first: the sketch itself would pass over an empty text.
            F.hll_sketch_agg(F.xxhash64(CASE), SKETCH_SIZE).alias("case_sketch"))
         .write.parquet(f"{summary_dir.rstrip('/')}/run={run}"))
        log.add(number, {"batches": [*done, *new], "runs": [*runs, run]})
    return new


def read_summaries(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The saved summaries, one row per batch."""
    runs = CommitLog(spark, summary_dir).latest()[1].get("runs", [])
    if not runs:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*[f"{summary_dir.rstrip('/')}/run={run}" for run in runs])


def _merged(summaries: DataFrame, *keys) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("valid_rows").alias("valid_rows"),
        F.hll_union_agg("case_sketch").alias("case_sketch"))


def totals(summaries: DataFrame, *keys) -> DataFrame:
    """Batches, rows, valid rows and different cases (to about 0.4 %) per group of batches."""
    return _merged(summaries, *keys).withColumn("cases", F.hll_sketch_estimate("case_sketch")).drop("case_sketch")


def monthly_totals(summaries: DataFrame) -> DataFrame:
    """Totals of the batches landed in each month, and the different cases of all batches so far.

    Batches whose name holds no landing instant are left out. The running union reads one row per
    month in one task.
    """
    landed = summaries.withColumn("month", F.to_date(F.trunc(landing_instant(BATCH), "month"))).filter("month IS NOT NULL")
    so_far = F.hll_union_agg("case_sketch").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return _merged(landed, "month").withColumn("so_far", so_far).select(
        "month", "files", "rows", "valid_rows", F.hll_sketch_estimate("case_sketch").alias("cases"),
        F.hll_sketch_estimate("so_far").alias("cases_so_far"))
