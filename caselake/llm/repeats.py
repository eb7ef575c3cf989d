"""Stretches of a text in which the same words come again and again.

A stretch with period p starts at a position i where the text from i on and the text from i + p
on agree for at least p words. Such pairs are found as in Kruskal's algorithm: suffixes are
neighbours in suffix order, linked by the length of their longest common prefix (LCP), and
classes of suffixes are united along the links with the longest first. Each class keeps its
positions in order. When two classes unite, only positions that become neighbours can start a
stretch, because any position between them would mean a shorter period.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: A stretch has at least so many words, and its period at least so many times.
MIN_WORDS = 6
MIN_TIMES = 4
_RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _close_suffixes(words: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(LCP, a, b) of neighbours in suffix order whose LCP is ``least`` or more."""
    n, width = len(words), 1
    rank = np.unique(words, return_inverse=True)[1]
    while width < n and rank.max() < n - 1:
        ahead = np.zeros(n, np.int64)
        ahead[: n - width] = rank[width:] + 1
        rank = np.unique(rank * (n + 1) + ahead, return_inverse=True)[1]
        width *= 2
    if width <= least and rank.max() == n - 1:
        return []
    order = np.argsort(rank)
    ended = np.concatenate([words, np.full(least, -1)])
    a, b = order[:-1], order[1:]
    close = np.maximum(a, b) + least <= n
    for i in range(least):
        close &= ended[a + i] == ended[b + i]
    before = dict(zip(b[close].tolist(), a[close].tolist()))
    found, text, last, lcp = [], [*words.tolist(), -1], -1, 0
    for b in sorted(before):  # in text order, an LCP is at most one shorter than the last
        a, lcp = before[b], max(lcp - (b - last), least)
        while text[a + lcp] == text[b + lcp]:
            lcp += 1
        found.append((lcp, a, b))
        last = b
    return found


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a list of word numbers, by start, then period.

    A run cannot be extended on either side without breaking its period, which is its smallest.
    """
    if len(words) < min_words:
        return []
    least = min(max(min_words, min_times * p) - p for p in range(1, min_words + 1))
    links = _close_suffixes(words, least)
    links.sort(key=lambda link: (-link[0], link[1]))
    group: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    runs = []

    def root(i: int) -> int:
        if i not in group:
            group[i], members[i] = i, [i]
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for lcp, a, b in links:
        small, large = sorted((root(a), root(b)), key=lambda r: len(members[r]))
        group[small] = large
        positions, moved = members[large], members.pop(small)
        for i, i_before, i_after in zip(moved, [-1, *moved], [*moved[1:], len(words)]):
            at = bisect(positions, i)
            pairs = []
            if at and positions[at - 1] > i_before:
                pairs.append((positions[at - 1], i))
            if at < len(positions) and positions[at] < i_after:
                pairs.append((i, positions[at]))
            for start, other in pairs:
                period = other - start
                long_enough = period <= lcp and period + lcp >= max(min_words, min_times * period)
                if long_enough and (start == 0 or words[start - 1] != words[other - 1]):
                    runs.append((start, period + lcp, period))
            positions.insert(at, i)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _numbered(words: list[bytes]) -> np.ndarray:
    numbers = defaultdict(count().__next__)
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by one space, without any that repeat a run's first period."""
    for start, length, period in runs:
        words[start + period : start + length] = [b""] * (length - period)
    return b" ".join(filter(None, words)).decode()


def label_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``repeats``, a struct of the runs of each text and the text without them.

    Words end at ASCII white space. ``runs`` is an array of (start, length, period), counted in
    words, by start, then period. ``collapsed`` has the words joined by one space, each run cut
    down to its first period. A null or blank text has no runs and an empty ``collapsed``. All
    rows stay, and all columns but an earlier ``repeats``.
    """

    @F.pandas_udf(_RUNS)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode().split()
            runs = find_runs(_numbered(words))
            rows.append((runs, _collapse(words, runs)))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.withColumn("repeats", find(F.col(text_col)))


def run_digests(labelled: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document: its number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of runs with the same length the first one counts, then the one with the smallest period.
    Documents without runs have nulls there.
    """
    runs = F.col("repeats.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = labelled.select(id_col, longest.alias("longest"), F.size(runs).cast("long").alias("n_runs"), "repeats")
    return found.select(
        id_col,
        "n_runs",
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("repeats.runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("repeats.collapsed", 256).alias("collapsed_sha256"),
    )
