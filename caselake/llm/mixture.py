"""Mixing sources to target weights over a tree such as domain, language, source.

The token budget flows from the root to the leaves by weight. A node that cannot use its
share, because its documents run out even when repeated, leaves the rest to its siblings;
only what a whole family cannot use goes back to the level above. Each leaf then takes the
shortest prefix of its seeded epochs that reaches its target: whole epochs first, then the
beginning of one more, each epoch in an order of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from caselake.llm.tables import saved, small_side

#: Parts of a leaf's hash range. Only the part in which the prefix ends is sorted.
PARTS_BITS = 12


def estimated_tokens(text: Column) -> Column:
    """About four bytes of UTF-8 make a token; null and empty texts have none."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)


def _weight(path: list[str], weights: dict[tuple[str, ...], float]) -> Column:
    """The weight of the node at ``path``; nodes that are not listed weigh 1."""
    listed = [(k, w) for k, w in weights.items() if len(k) == len(path)]
    matches = [(reduce(lambda a, b: a & b, [F.col(c) == v for c, v in zip(path, k)]), w) for k, w in listed]
    return reduce(lambda otherwise, m: F.when(m[0], float(m[1])).otherwise(otherwise), matches, F.lit(1.0))


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Adds ``budget``: the parent's ``given`` tokens split by weight, none above its ``room``.

    Siblings are ordered by how soon they run out (room for each unit of weight). Those that
    do are filled, and the others share what is left in proportion to their weights.
    """
    family = Window.partitionBy(*parent, "given")
    by_room = family.orderBy(F.col("room") / F.col("weight"), "node")
    before = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    out = nodes.withColumn("level", (F.col("given") - before) / weight_left)
    full = F.col("room") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(family)
    return out.withColumn("budget", F.when(full, F.col("room").cast("double")).otherwise(level * F.col("weight")))


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget: int | None, max_epochs: int
) -> DataFrame:
    """(levels, size, target): tokens wanted from each leaf of ``leaves`` (levels, size).

    ``budget`` None asks for as many tokens as the leaves hold. Leaves below a node of weight
    0 take no part.
    """
    paths = [levels[: i + 1] for i in range(len(levels))]
    heavy = reduce(lambda a, b: a & b, [_weight(p, weights) > 0 for p in paths])
    usable = leaves.where(heavy & (F.col("size") > 0)).withColumn("room", F.col("size") * max_epochs)
    total = usable.agg(F.sum("room").alias("room"), F.sum("size").alias("size")).first()
    wanted = total["size"] if budget is None else budget
    given = None
    for path in paths:
        nodes = usable.groupBy(*path).agg(F.sum("room").alias("room"))
        if given is None:
            nodes = nodes.withColumn("given", F.lit(float(min(wanted or 0, total["room"] or 0))))
        else:
            nodes = nodes.join(given, path[:-1])
        nodes = nodes.withColumn("weight", _weight(path, weights)).withColumn("node", F.col(path[-1]))
        given = _share_out(nodes, path[:-1]).select(*path, F.col("budget").alias("given"))
    return usable.join(given, levels).select(*levels, "size", F.col("given").alias("target"))


def mix(
    docs: DataFrame,
    levels: list[str],
    weights: dict[tuple[str, ...], float] | None = None,
    budget: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The chosen documents, with all their columns in ``row``, and ``epoch`` and ``tokens``.

    ``levels`` are columns from the root down, ``weights`` the relative weight of a node among
    its siblings by its path, as in ``{("web",): 2, ("web", "de"): 0.5}``. A document that is
    used in several epochs has a row for each.

    Null keys form nodes of their own, named by the empty string. Documents without text have
    no tokens; they come with the epochs that hold them. Rows with equal ids and texts share a
    place in the order and are taken or left together. Empty tables give an empty mixture.
    """
    keys = [f"level{i}" for i in range(len(levels))]
    rows = docs.select(
        F.struct("*").alias("row"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k) for c, k in zip(levels, keys)],
        estimated_tokens(F.col(text_col)).alias("tokens"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("identity"),
    )
    leaves = saved(rows.groupBy(*keys).agg(F.sum("tokens").alias("size")), "leaves")
    budgets = leaf_budgets(leaves, keys, weights or {}, budget, max_epochs)
    plan = budgets.withColumn("whole", F.floor(F.col("target") / F.col("size")).cast("int"))
    plan = saved(plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("size")), "leaf-plan")

    # The last epoch of a leaf is ordered by a hash of its own. Find the hash at which it ends.
    place = F.xxhash64(F.lit(seed), "whole", "identity")
    part = F.shiftrightunsigned(place, 64 - PARTS_BITS)
    planned = rows.join(small_side(plan), keys).withColumn("place", place).withColumn("part", part)
    parts = planned.where("rest > 0").groupBy(*keys, "rest", "part").agg(F.sum("tokens").alias("held"))
    so_far = F.sum("held").over(Window.partitionBy(*keys).orderBy("part"))
    last = parts.withColumn("before", so_far - F.col("held")).where("before < rest and before + held >= rest")
    last = saved(last.select(*keys, F.col("part").alias("last_part"), "before"), "last-parts")
    inside = planned.join(small_side(last), keys).where("part = last_part").select(*keys, "place", "tokens", "rest", "before")
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy(*keys).orderBy("place"))
    ends = inside.withColumn("reached", reached).where("reached >= rest").groupBy(*keys).agg(F.min("place").alias("end"))
    ends = saved(last.join(ends, keys).select(*keys, "last_part", "end"), "prefix-ends")

    begun = (F.col("part") < F.col("last_part")) | ((F.col("part") == F.col("last_part")) & (F.col("place") <= F.col("end")))
    uses = F.col("whole") + F.coalesce(begun, F.lit(False)).cast("int")
    used = planned.join(small_side(ends), keys, "left").withColumn("uses", uses).where("uses > 0")
    return used.select("row", F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("epoch"), "tokens")
