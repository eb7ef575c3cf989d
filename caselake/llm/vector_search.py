"""Exact search for the vectors with the largest inner products.

Vectors are dealt to shards of a fixed size. Each shard is a KD-tree: nodes are split at the
median of their widest component and know the tight box around their vectors. A query visits
nodes best first, by the largest inner product that any point of a node's box could have, and
stops as soon as no box can beat the k-th best score found so far. One shard is searched first,
then ever more at once. The k-th best score so far goes along with each query, so that later
shards return only what can still be among the best: few answers, however many shards there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from caselake.llm.tables import saved

SHARD_ROWS = 16384
QUERY_BLOCK_ROWS = 4096
LEAF_ROWS = 256
#: Shards searched after a step for each one before it. The vectors are read once a step.
SHARDS_AHEAD = 15


class KdTree:
    """Integer vectors, ordered so that each node holds a contiguous range of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.arange(len(ids))
        self.ranges, self.children, low, high, first = [], [], [], [], []
        todo = [(0, len(ids), -1)]
        while todo:
            start, end, parent = todo.pop()
            node, rows = len(self.ranges), order[start:end]
            if parent >= 0:
                self.children[parent].append(node)
            box = vectors[rows].min(axis=0), vectors[rows].max(axis=0)
            low.append(box[0])
            high.append(box[1])
            first.append(ids[rows].min())
            self.ranges.append((start, end))
            self.children.append([])
            width = box[1] - box[0]
            if end - start > LEAF_ROWS and width.any():
                middle = (end - start) // 2
                order[start:end] = rows[np.argpartition(vectors[rows, width.argmax()], middle)]
                todo += [(start, start + middle, node), (start + middle, end, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high, self.first = np.array(low), np.array(high), np.array(first)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, the largest inner product that its box allows."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, own_id: int, query: np.ndarray, bounds: np.ndarray, k: int, least: float = -np.inf) -> list[tuple[int, int]]:
        """The k best (score, id) of at least ``least``, equal scores by smaller id, without the query itself."""
        scores, ids = np.empty(0), np.empty(0, np.int64)
        heap = [(-bounds[0], self.first[0], 0)]
        while heap:
            bound, first, node = heappop(heap)
            if -bound < least:
                break
            if len(ids) == k and (-bound, -first) < (scores[-1], -ids[-1]):
                break
            if self.children[node]:
                for child in self.children[node]:
                    heappush(heap, (-bounds[child], self.first[child], child))
                continue
            start, end = self.ranges[node]
            found, names = self.vectors[start:end] @ query, self.ids[start:end]
            good = (names != own_id) & (found >= least)
            if len(ids) == k:
                good &= found >= scores[-1]
            if good.any():
                scores, ids = np.append(scores, found[good]), np.append(ids, names[good])
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
        return list(zip(scores.astype(np.int64).tolist(), ids.tolist()))


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of ``vectors`` for each of ``queries``.

    Components x become the integers floor(scale * x), so scores are exact (below 2 ** 53). A
    query is never its own answer. Equal scores rank by smaller id. Rows whose id or vector is
    null, or whose vector holds a null or a non-finite component, take no part, and vectors
    are only compared with those of the same length. Repeated candidates all count, repeated
    queries once. Fewer than k candidates give as many rows as there are.
    """
    fine = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))

    def whole(df: DataFrame) -> DataFrame:
        numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
        rows = df.where(F.col(id_col).isNotNull() & fine & (F.size(vector_col) > 0))
        return rows.select(F.col(id_col).cast("long").alias("id"), numbers.alias("vector"), F.size(vector_col).alias("width"))

    shards = vectors.count() // SHARD_ROWS + 1
    blocks = queries.count() // QUERY_BLOCK_ROWS + 1
    dealt = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = whole(vectors).withColumn("shard", dealt(shards)).withColumn("block", every(blocks))
    asked = whole(queries).groupBy("id", "width").agg(F.min("vector").alias("vector"))
    asked = asked.withColumn("block", dealt(blocks))

    def search(wanted: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        def rows() -> Iterator[tuple[int, int, int]]:
            if len(wanted) and len(shard):
                tree = KdTree(shard["id"].to_numpy(), np.stack(shard["vector"]))
                for start in range(0, len(wanted), 256):
                    part = wanted.iloc[start : start + 256]
                    matrix = np.stack(part["vector"])
                    for own_id, query, bounds, least in zip(part["id"], matrix, tree.bounds(matrix), part["least"]):
                        for score, found in tree.search(own_id, query, bounds, k, least):
                            yield own_id, found, score

        return pd.DataFrame(list(rows()), columns=["query_id", "vec_id", "score"]).astype("int64")

    def answers(wanted: DataFrame, among: DataFrame) -> DataFrame:
        place = ["shard", "block", "width"]
        found = wanted.groupBy(*place).cogroup(among.groupBy(*place)).applyInPandas(search, "query_id long, vec_id long, score long")
        return saved(found, "shard-answers")

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return found.select("query_id", rank.cast("int").alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

    nothing = F.lit(float("-inf"))
    found = answers(asked.withColumns({"shard": F.lit(0), "least": nothing}), candidates.where("shard = 0"))
    done = 1
    while done < shards:
        upto = min(done * (1 + SHARDS_AHEAD), shards)
        kth = best(found).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
        bounded = asked.join(kth, "id", "left").withColumn("least", F.coalesce("least", nothing))
        ahead = F.explode(F.sequence(F.lit(done), F.lit(upto - 1)))
        found = found.unionByName(answers(bounded.withColumn("shard", ahead), candidates.where(F.col("shard").between(done, upto - 1))))
        done = upto
    return best(found)
