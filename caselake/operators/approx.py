"""Approximate summaries with bounded error, each computed in one aggregation pass.

Sketches (HyperLogLog++, quantile summaries) merge map-side, so a department holding a third
of all rows is summarised by every partition before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.functions import normalize_text


def approx_distinct_by(raw: DataFrame, key, value: str = "id_de_caso", alias: str = "department",
                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values per group (HyperLogLog++, relative standard deviation rsd)."""
    key = normalize_text(key) if isinstance(key, str) else key
    return raw.groupBy(key.alias(alias)).agg(F.approx_count_distinct(value, rsd).alias("cases"))


def approx_quantiles_by(valid: DataFrame, key: str, value: str = "edad",
                        probs=(0.5, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate quantiles per group; rank error at most rows/accuracy."""
    q = F.percentile_approx(value, list(probs), accuracy)
    return (valid.groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select(key, "rows", F.col("q")[0].alias("median_age"), F.col("q")[1].alias("p90_age")))


def frequent_values(raw: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of all non-NULL rows of ``column``.

    Counts are exact: the per-value count is a partial aggregate (one pass over the rows,
    one shuffle of distinct values). The total is summed from those counts in a scalar
    subquery that reuses the same shuffle output, so the rows are read once and no join or
    single-task window is needed.
    """
    present = raw.filter(F.col(column).isNotNull())
    counts = present.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.filter(F.col("rows") >= F.lit(min_share) * total)
