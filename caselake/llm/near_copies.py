"""Near duplicates: an exact join of documents on the Jaccard similarity of word shingles.

1. Each document becomes the set of its five-word shingles. Documents with equal sets form a
   class, and one of each class goes on.
2. Min-hash keys bring candidates together. A pair at the threshold shares at least one of its
   40 keys with a probability of 1 - 1e-7, more similar pairs almost surely. Documents that
   only have a passage in common rarely share one.
3. Candidates meet in blocks, where a T-occurrence search finds every pair with the required
   overlap: a heap merges the short inverted lists of the query's shingles, and only documents
   that occur often enough there are looked up in the long lists by binary search (DivideSkip).
4. Only components are asked for, so a group of candidates is first compared with its smallest
   member. Then those that are not yet in the component of most of their group are searched for
   among all of them. Pairs never become rows, and known connections are not looked up again.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import merge
from itertools import groupby
from math import log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from caselake.llm.components import connected_components
from caselake.llm.tables import in_blocks, release_memory, remember_only, saved

WORDS = 5
#: Two documents link when 100 * intersection >= PERCENT * union.
PERCENT = 80
BANDS, HASHES_PER_BAND = 40, 5
BLOCK_CHARS = 1 << 20
#: Words whose hashes a Python worker remembers: about 50 MB, as other operators' caches stay too.
REMEMBERED_WORDS = 1 << 17
#: Shingles in a block of candidates, about, which bounds a task's memory.
BLOCK_SHINGLES = 500_000
#: Documents of one group after which it is dealt to several blocks.
GROUP_ROWS = 2000
#: Weighs merging a list against searching it (mu of DivideSkip).
SEARCH_COST = 0.0085

_PERMUTATIONS = np.random.default_rng(7).integers(1, 1 << 63, BANDS * HASHES_PER_BAND, np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles. Only A-Z are lower-cased, and words end at
    ASCII white space. A text of fewer words is one shingle, one without words has none."""
    known, parts, start = remember_only(_WordHashes), [], 0
    while start < len(text or ""):
        end = start + BLOCK_CHARS
        while end < len(text) and text[end] not in " \n":
            end += 1
        words = text[start:end].encode().lower().split()
        parts.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        start = end
    words = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    if not len(words):
        return words
    width = min(WORDS, len(words))
    hashes = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        hashes = _mixed(hashes + words[i : len(words) - width + 1 + i])
    return np.unique(hashes)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band, from the smallest shingle under each of its permutations."""
    least = np.full(len(_PERMUTATIONS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        block = shingles[start : start + 512, None] * _PERMUTATIONS
        np.minimum(least, block.min(axis=0), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, HASHES_PER_BAND).T:
        keys = _mixed(keys + column)
    return keys.view(np.int64)


class ShingleIndex:
    """Inverted lists over a block of documents, each a range of ``postings``."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.postings = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles, starts, lists = np.unique(shingles[order], return_index=True, return_inverse=True)
        self.starts = np.append(starts, len(shingles))
        # List and document as one number: sorted, so any list can be searched for any document.
        self.places = lists * len(sets) + self.postings

    def search(self, query: np.ndarray, wanted: np.ndarray) -> Iterator[int]:
        """Documents, of those ``wanted``, whose overlap with ``query`` reaches the similarity."""
        needed = -(-PERCENT * len(query) // 100)
        lists = np.searchsorted(self.shingles, query)
        lists = lists[lists < len(self.shingles)]
        lists = lists[self.shingles[lists] == query[: len(lists)]]
        if not len(lists) or len(lists) < needed:
            return
        lengths = self.starts[lists + 1] - self.starts[lists]
        lists = lists[np.argsort(-lengths, kind="stable")]
        long = min(needed - 1, int(needed / (SEARCH_COST * log2(lengths.max() + 1) + 1)))
        short = [self.postings[self.starts[i] : self.starts[i + 1]].tolist() for i in lists[long:]]
        counts = ((document, sum(1 for _ in group)) for document, group in groupby(merge(*short)))
        often = np.array([x for x in counts if x[1] >= needed - long and wanted[x[0]]], np.int64).reshape(-1, 2)
        documents, overlap = often.T
        if long:
            sought = lists[:long, None] * len(self.sizes) + documents
            at = np.minimum(np.searchsorted(self.places, sought), len(self.places) - 1)
            overlap = overlap + (self.places[at] == sought).sum(axis=0)
        yield from documents[100 * overlap >= PERCENT * (len(query) + self.sizes[documents] - overlap)].tolist()


def _search_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links from the block's asking documents, as many as it takes to connect components."""
    remember_only(None)
    release_memory()
    rows = rows.sort_values("id", ignore_index=True)
    ids, found = rows["id"].to_numpy(), []
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    sought = np.flatnonzero(rows["sought"])
    index, roots = ShingleIndex([sets[i] for i in sought]), np.arange(len(rows))
    for query in np.flatnonzero(rows["asks"]):
        for document in index.search(sets[query], roots[sought] != roots[query]):
            other = sought[document]
            if roots[other] != roots[query]:
                roots[roots == roots[other]] = roots[query]
                found.append((ids[query], ids[other]))
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def find_links(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect each asking document of a group with all similar ones in it.

    ``groups`` has (group, id, asks, n) and ``sets`` the shingles of each id. A large group is
    dealt to several blocks, and those who ask go to each of them.
    """
    groups = saved(groups, "search-groups")
    parts = groups.groupBy("group").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts"))
    blocks = int((groups.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES) + 1
    dealt = groups.join(saved(parts, "group-parts"), "group").withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    to = F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))
    dealt = dealt.withColumn("part", F.explode(to)).withColumn("block", F.pmod(F.xxhash64("group", "part"), F.lit(blocks)))
    roles = dealt.groupBy("block", "id").agg(F.max("asks").alias("asks"), F.max(F.col("part") == F.col("own")).alias("sought"))
    return saved(roles.join(sets, "id").groupBy("block").applyInPandas(_search_block, "a long, b long"), "links")


def near_copy_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_shingles, component_id.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    Documents without words (null, empty or blank) have no shingles and no links. Ids are whole
    numbers; a row without one keeps a null component. Repeated rows share a component.
    """

    @F.pandas_udf("n long, class string, keys array<long>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_blocks(batches):
            sets = map(shingle_set, texts)
            rows = [(len(s), xxhash.xxh3_128_hexdigest(s.tobytes()), band_keys(s)) if len(s) else (0, None, None) for s in sets]
            yield pd.DataFrame(rows, columns=["n", "class", "keys"])

    @F.pandas_udf("binary")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in in_blocks(batches):
            yield texts.map(lambda t: shingle_set(t).tobytes())

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = saved(rows.select("id", describe("text").alias("d")).select("id", "d.*"), "shingle-keys")
    usable = described.where("n > 0 and id is not null")
    classes = saved(usable.groupBy("class").agg(F.min_by(F.struct("id", "n", "keys"), "id").alias("r")).select("class", "r.*"), "classes")

    members = classes.select("id", "n", F.explode("keys").alias("key"))
    heads = members.groupBy("key").agg(F.min(F.struct("id", "n")).alias("head"), F.count("*").alias("size")).where("size > 1")
    heads = saved(heads.select("key", F.col("head.id").alias("head"), F.col("head.n").alias("head_n")), "candidate-groups")
    members = saved(members.join(heads, "key"), "candidates")
    involved = members.select("id").distinct()
    sets = saved(rows.join(involved, "id", "left_semi").select("id", shingles("text").alias("shingles")).dropDuplicates(["id"]), "shingle-sets")

    similar_size = 100 * F.least("n", "head_n") >= PERCENT * F.greatest("n", "head_n")
    near = members.where((F.col("id") != F.col("head")) & similar_size)
    near = near.select(F.col("head").alias("group"), "id", F.lit(False).alias("asks"), "n").distinct()
    heads = near.select("group").distinct().join(classes, F.col("group") == F.col("id")).select("group", "id", F.lit(True), "n")
    links = find_links(near.union(heads), sets)
    merged = connected_components(links)

    members = members.join(merged, "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("component"))
    shares = members.groupBy("key", "component").agg(F.count("*").alias("held"))
    most = F.max_by("component", F.struct("held", "component")).alias("group")
    largest = saved(shares.groupBy("key").agg(most, F.count("*").alias("parts")).where("parts > 1").select("key", "group"), "open-groups")
    rest = members.join(largest, "key").select("group", "id", (F.col("component") != F.col("group")).alias("asks"), "n")
    links = links.unionByName(find_links(rest.distinct(), sets))

    components = connected_components(links)
    labels = classes.join(components, "id", "left").select("class", F.coalesce("component", "id").alias("component"))
    labels = saved(labels, "class-components")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return described.join(labels, "class", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), own.alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that are not the smallest id of their component."""
    labels = near_copy_components(docs, id_col, text_col)
    dropped = labels.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    return docs.join(saved(dropped, "near-copies"), id_col, "left_anti")
