"""A table layout that lets ranges of either of two dates skip most files."""

from __future__ import annotations

from itertools import groupby
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stripe_starts(df: DataFrame, day, stripes: int) -> list[int]:
    """First days (as day numbers) of at most ``stripes`` stripes of similar size, but the first.

    A day that fills a stripe or more by itself gets one of its own, so that it doesn't widen others.
    """
    if stripes < 2:
        return []
    shares = [k / stripes for k in range(1, stripes)]
    found = df.agg(F.percentile_approx(day, shares, 10_000)).first()[0] or []
    starts = set()
    for value, same in groupby(found):
        starts |= {value, value + 1} if len(list(same)) > 1 else {value}
    return sorted(starts)


def write_by_two_dates(df: DataFrame, path: str, first: str, second: str, files: int = 64) -> DataFrame:
    """Write ``df`` to at most ``files`` files of similar size, near in both dates.

    Rows are cut into stripes by the ``first`` date, and each stripe is sorted by the ``second``,
    up in one and down in the next, so that a file at the border of two stripes stays narrow too.
    A filter on either date then skips files by the ranges in their footers. A missing second date
    counts as equal to the first one. Repeated rows and days that hold a large share of all rows
    are spread over several files. Returns the written table.
    """
    spark = df.sparkSession
    number = lambda c: F.datediff(F.to_date(c), F.lit("1970-01-01"))
    starts = _stripe_starts(df, number(first), isqrt(files))
    stripe = sum((F.when(number(first) >= s, 1).otherwise(0) for s in starts), F.lit(0))
    direction = F.when(F.col("_stripe") % 2 == 0, 1).otherwise(-1)
    keys = {"_day": direction * F.coalesce(number(second), number(first)), "_row": F.monotonically_increasing_id()}
    rows = (df.withColumn("_stripe", stripe).withColumns(keys)
            .repartitionByRange(files, "_stripe", "_day", "_row").drop("_stripe", "_day", "_row"))
    # Parquet keeps no ranges for timestamps of Spark's default type.
    setting = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "TIMESTAMP_MICROS")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)


def file_date_ranges(table: DataFrame, first: str, second: str) -> DataFrame:
    """Per file of a table: its name, its rows and the smallest and greatest day of both dates."""
    days = table.select(F.col("_metadata.file_name").alias("file"), F.to_date(first).alias("a"), F.to_date(second).alias("b"))
    return days.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), F.min("a").alias("first_report"), F.max("a").alias("last_report"),
                                    F.min("b").alias("first_notified"), F.max("b").alias("last_notified"))
