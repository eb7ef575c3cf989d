"""Standardisation and validation of raw case records (raw zone -> trusted zone)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions import audit_stamp, date_parts, fill_category, normalize_text, parse_age, parse_timestamp
from caselake.schemas import DATE_COLUMNS, ETL_FIELDS

# Names of the added report-date part columns; the first two partition the trusted table.
DATE_PART_COLUMNS = ("año", "mes", "dia")

MIN_AGE = 0
MAX_AGE = 120


def _run_ts_col(run_ts) -> Column:
    if run_ts is None:
        run_ts = dt.datetime.now(dt.timezone.utc)
    return audit_stamp(run_ts)


def add_missing_columns(df: DataFrame, columns=ETL_FIELDS) -> DataFrame:
    """Add named columns a load lacks entirely as typed NULL text, so later steps resolve."""
    missing = {c: F.lit(None).cast("string") for c in columns if c not in df.columns}
    return df.withColumns(missing) if missing else df


def standardize_cases(df: DataFrame, run_ts=None, part_columns=DATE_PART_COLUMNS) -> DataFrame:
    """Parse dates and age, normalise names and status, stamp the load time, add date parts.

    Rewrites the nine named columns in place and appends ``proceso_etl_timestamp`` and the
    year, month and day of the report date; every other column passes through unchanged.
    ``run_ts`` is fixed once per run so every sink of the run carries the same load time.
    """
    df = add_missing_columns(df)
    parsed = {c: parse_timestamp(c) for c in DATE_COLUMNS}
    parsed["edad"] = parse_age("edad")
    parsed["departamento_nom"] = normalize_text("departamento_nom")
    parsed["ciudad_municipio_nom"] = normalize_text("ciudad_municipio_nom")
    parsed["estado"] = fill_category("estado")
    df = df.withColumns(parsed)
    parts = dict(zip(part_columns, date_parts("fecha_reporte_web").values()))
    return df.withColumns({"proceso_etl_timestamp": _run_ts_col(run_ts), **parts})


def valid_condition(report_ts: Column = None, age: Column = None) -> Column:
    """A case is valid with a report date and an age from 0 to 120 inclusive."""
    report_ts = F.col("fecha_reporte_web") if report_ts is None else report_ts
    age = F.col("edad") if age is None else age
    return report_ts.isNotNull() & age.between(MIN_AGE, MAX_AGE)


def quality_filter(df: DataFrame) -> DataFrame:
    """Keep standardised rows with a report date and an age from 0 to 120 inclusive."""
    return df.filter(valid_condition())


def not_null_filter(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with NULL in any of the columns (before grouping a measure)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def valid_cases(raw: DataFrame, run_ts=None) -> DataFrame:
    """Raw case rows as the trusted zone holds them: standardised, then validated."""
    return quality_filter(standardize_cases(raw, run_ts))


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Fail before any write when the input has no rows."""
    if df.isEmpty():
        raise ValueError(f"No rows found in the {what}")
    return df


def quality_report(raw: DataFrame) -> DataFrame:
    """Total, valid and rejected rows of a raw load, and why rows fail, in one pass.

    ``bad_report_date``, ``bad_age`` and ``age_out_of_range`` may overlap.
    """
    ts = parse_timestamp("fecha_reporte_web")
    age = parse_age("edad")
    flagged = raw.select(
        ts.isNull().alias("bad_ts"),
        age.isNull().alias("bad_age"),
        (age < MIN_AGE) | (age > MAX_AGE),
    ).toDF("bad_ts", "bad_age", "out_of_range")
    valid = ~F.col("bad_ts") & ~F.col("bad_age") & ~F.coalesce(F.col("out_of_range"), F.lit(False))
    return flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(F.col("bad_ts")).alias("bad_report_date"),
        F.count_if(F.col("bad_age")).alias("bad_age"),
        F.count_if(F.col("out_of_range")).alias("age_out_of_range"),
    ).select(
        "total_rows", "valid_rows",
        (F.col("total_rows") - F.col("valid_rows")).alias("rejected_rows"),
        "bad_report_date", "bad_age", "age_out_of_range",
    )


def quarantine_rejected(raw: DataFrame) -> DataFrame:
    """Every raw row validation rejects, unchanged, with the first reason it failed."""
    ts = parse_timestamp("fecha_reporte_web")
    age = parse_age("edad")
    reason = (
        F.when(ts.isNull(), F.lit("bad_report_date"))
        .when(age.isNull(), F.lit("bad_age"))
        .when((age < MIN_AGE) | (age > MAX_AGE), F.lit("age_out_of_range"))
    )
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())
