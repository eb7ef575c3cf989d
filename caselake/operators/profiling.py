"""Profiles of the raw case columns, used to audit the feed before and after the ETL.

Each profile aggregates first (distinct texts are few compared with rows) and applies the
parsing rules to the aggregated texts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions import is_blank, normalize_text, parse_age, parse_timestamp


def parse_age_text(raw: DataFrame, column: str = "edad") -> DataFrame:
    """Every distinct non-NULL age text, its row count, and the age the ETL takes from it."""
    texts = (raw.filter(F.col(column).isNotNull())
             .groupBy(F.col(column).alias("edad_text")).agg(F.count(F.lit(1)).alias("rows")))
    return texts.withColumn("edad", parse_age("edad_text"))


def parse_case_dates(raw: DataFrame, column: str = "fecha_reporte_web") -> DataFrame:
    """Every distinct non-NULL date text, its row count, and the timestamp the ETL takes."""
    texts = (raw.filter(F.col(column).isNotNull())
             .groupBy(F.col(column).alias("date_text")).agg(F.count(F.lit(1)).alias("rows")))
    return texts.withColumn("parsed", parse_timestamp("date_text"))


def name_variants(raw: DataFrame, column: str = "departamento_nom") -> DataFrame:
    """Per distinct raw spelling: its normalised name, its rows, and how many spellings
    share that name."""
    spellings = (raw.filter(F.col(column).isNotNull())
                 .groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("name", normalize_text("raw")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("name"))
    return spellings.select("raw", "name", "rows", variants.alias("variants"))


def code_name_conflicts(raw: DataFrame, code: str = "ciudad_municipio",
                        name: str = "ciudad_municipio_nom") -> DataFrame:
    """(code, normalised name) pairs for codes that appear with two or more names."""
    pairs = (raw.filter(F.col(code).isNotNull() & F.col(name).isNotNull())
             .groupBy(F.col(code).alias(code), normalize_text(name).alias("name"))
             .agg(F.count(F.lit(1)).alias("rows")))
    names = F.count(F.lit(1)).over(Window.partitionBy(code))
    return pairs.withColumn("names", names).filter(F.col("names") >= 2)


def column_profile(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, NULLs, blanks, distinct non-NULL values and longest value.

    The table is unpivoted to (column, value) and counted per pair with a partial
    aggregate on each partition; a second, small aggregate folds the pairs per column.
    One scan serves all columns, and no per-column distinct forces an expand of the rows.
    """
    columns = list(raw.columns) if columns is None else columns
    long = raw.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        ids=[], values=columns, variableColumnName="column", valueColumnName="value")
    pairs = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    zero = F.lit(0).cast("bigint")
    return pairs.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), zero).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(is_blank(value), F.col("n"))), zero).cast("bigint").alias("blanks"),
        F.count(value).alias("distinct_values"),
        F.max(F.char_length(value)).cast("int").alias("max_length"),
    )


def duplicate_rows_by_file(raw: DataFrame, batch: str = "source_file") -> DataFrame:
    """Per raw file: rows, distinct rows, and exact repeats (rows equal in every column,
    NULLs equal), the copies an ingest can deliver inside one file.

    Rows are told apart by a SHA-256 digest of all their values, so only digests are shuffled. A
    row repeated many times is combined on each partition first.
    """
    # Each value with its length before it, so that no two rows give the same text.
    texts = [F.col(c).cast("string") for c in raw.columns]
    whole = F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts])
    copies = raw.groupBy(batch, F.unhex(F.sha2(whole, 256)).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    return copies.groupBy(batch).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    )
