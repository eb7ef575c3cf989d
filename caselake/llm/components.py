"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caselake.llm.tables import saved_small


def _stars(links: DataFrame, centre: str, other: str, rows: int) -> DataFrame:
    """Per ``centre`` the smallest id among itself and its neighbours, beside each neighbour."""
    least = links.groupBy(centre).agg(F.min(other).alias("least"))
    least = saved_small(least.select(centre, F.least(centre, "least").alias("least")), "star-centres", rows)
    return links.join(least, centre)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id in ``links``; the component is its smallest id.

    Alternates two steps until nothing changes: each node connects its larger neighbours, then
    its smaller ones, to the smallest node it knows. That ends with one star per component
    after few rounds, and no node's links are ever gathered in one place. Links to itself or to
    null are ignored. No links give no rows.
    """
    rows = links.count()
    ordered = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = saved_small(ordered.where("u > v").distinct(), "edges", rows)
    mark = None
    while mark != (mark := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both, "u", "v", rows).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = saved_small(large.distinct(), "large-stars", rows)
        stars = _stars(large, "u", "v", rows)
        to_least = [stars.select(F.col(c).alias("u"), F.col("least").alias("v")) for c in ("u", "v")]
        edges = saved_small(to_least[0].unionByName(to_least[1]).where("u > v").distinct(), "edges", rows)
    centres = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(centres)
