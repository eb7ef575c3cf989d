"""Phrases whose words belong together, the best ones of each language.

A phrase of 2 to 4 words scores by how often its parts occur without each other: for a cut into
two parts that occur l and r times, ``2000000 * a // (l + r)``, where a counts the phrase. Its
lowest cut decides.

Phrases grow word by word from those that can still lead to a good one. No phrase that begins
with a prefix of count f scores more than if every occurrence of the prefix went on that way, so
``2000000 * f // (f1 + f)`` bounds them all, f1 being the count of the first word. The search
opens the prefixes with the best bounds, a wave at a time. It is over in a language once enough
phrases survive that score at least as much as any prefix still closed could give.

Each step counts in one pass over the documents. A task combines its counts before the shuffle,
and looks up in a table of fixed size which phrases are wanted. Several phrases can share a slot
there; that only adds counts which nobody asks for. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from caselake.llm.tables import remember_only, saved

#: Occurrences of a phrase that make it a candidate.
LEAST_COUNT = 30
LONGEST = 4
#: A phrase is left out if a longer one has so many percent of its occurrences.
PART_PERCENT = 80
#: Phrases reported for each language.
BEST = 2000
SCALE = 2_000_000
#: Prefixes opened in the first wave, per reported phrase; four times as many in each further one.
FIRST_WAVE = 4
UNKNOWN_LANGUAGE = "und"

#: Words of a task that are counted at a time, which bounds its memory.
BLOCK_WORDS = 1 << 21
REMEMBERED_WORDS = 1 << 18
SLOTS, SLOTS_PER_PART = 1 << 24, 1 << 18
#: What a slot says of its phrases: longer ones that begin with it are wanted; its own count is
#: known; longer ones that end with it are wanted.
GROWS, COUNTED, CHECKED = 1, 2, 4
_BARRIER = b"\xff"
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", 10 * _BARRIER)


class _WordHashes(dict):
    """Hashes of words; 0 stands between the pieces of a text."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = 0 if word == _BARRIER else xxhash.xxh3_64_intdigest(word) or 1
        return value


def _words(text: str | None) -> list[bytes]:
    """Lower-case (A-Z) words of the whole text, with barriers where a phrase cannot go on."""
    return (text or "").encode().lower().translate(_MARKS).replace(_BARRIER, b" \xff ").split()


def _of_language(words: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Hashes that differ between languages."""
    mixed = (words ^ languages) * np.uint64(0x9E3779B97F4A7C15)
    return np.where(words == 0, words, (mixed ^ (mixed >> np.uint64(32))) | np.uint64(1))


def _language_hash(language: str) -> int:
    return xxhash.xxh3_64_intdigest(language, seed=1)


def _slot(words: list) -> np.ndarray:
    """The slot of each phrase; ``_slot_column`` does the same in Spark."""
    mixed = words[0]
    for i, word in enumerate(words[1:], 1):
        mixed = mixed ^ (word >> np.uint64(7 * i))
    return (mixed >> np.uint64(1) & np.uint64(SLOTS - 1)).astype(np.int64)


def _slot_column(size: int) -> Column:
    mixed = F.col("w1")
    for i in range(1, size):
        mixed = mixed.bitwiseXOR(F.shiftrightunsigned(f"w{i + 1}", 7 * i))
    return F.shiftrightunsigned(mixed, 1).bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def _names(size: int) -> list[str]:
    return [f"w{i + 1}" for i in range(size)]


def _slot_table(phrases: DataFrame, size: int) -> np.ndarray:
    """One byte per slot with the ``flags`` of all ``phrases`` there; made in parts, and never larger."""

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(SLOTS_PER_PART, np.uint8)
        part[rows["slot"] % SLOTS_PER_PART] = rows["flags"]
        return pd.DataFrame({"part": [rows["slot"].iloc[0] // SLOTS_PER_PART], "held": [part.tobytes()]})

    slots = phrases.select(_slot_column(size).alias("slot"), "flags").groupBy("slot").agg(F.bit_or("flags").alias("flags"))
    table = np.zeros(SLOTS, np.uint8)
    for row in slots.groupBy(F.expr(f"slot div {SLOTS_PER_PART}")).applyInPandas(fill, "part int, held binary").collect():
        start = row["part"] * SLOTS_PER_PART
        table[start : start + SLOTS_PER_PART] = np.frombuffer(row["held"], np.uint8)
    return table


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, w, f) of every word in every language; w is its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def drained() -> Iterator[pa.RecordBatch]:
            for language, found in counts.items():
                found.pop(_BARRIER, None)
                words = np.fromiter((xxhash.xxh3_64_intdigest(w) or 1 for w in found), np.uint64, len(found))
                hashes = _of_language(words, np.uint64(_language_hash(language))).view(np.int64)
                columns = [pa.array([language] * len(found)), pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(hashes), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "w", "f"])
            counts.clear()

        held = 0
        for batch in batches:
            for language, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = _words(text)
                counts.setdefault(language, Counter()).update(words)
                held += len(words)
                if held >= 2 * BLOCK_WORDS:
                    yield from drained()
                    held = 0
        yield from drained()

    found = texts.mapInArrow(run, "lang string, word string, w long, f long")
    return found.groupBy("lang", "word", "w").agg(F.sum("f").alias("f"))


def count_phrases(texts: DataFrame, size: int, table: np.ndarray) -> DataFrame:
    """(w1, ..., f) of the phrases of ``size`` words that ``table`` asks for, if frequent enough.

    Asked for are those whose first words grow while the count of their last words is known, and
    those whose last words are checked. Every count covers all occurrences.
    """

    def counted(words: np.ndarray) -> pa.RecordBatch:
        starts = max(len(words) - size + 1, 0)
        columns = [words[i : starts + i] for i in range(size)]
        first, last = table[_slot(columns[:-1])], table[_slot(columns[1:])]
        wanted = ((first & GROWS) != 0) & ((last & COUNTED) != 0) | ((last & CHECKED) != 0)
        for column in columns:
            wanted &= column != 0
        columns = [column[wanted] for column in columns]
        key = columns[0]
        for column in columns[1:]:
            key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + column
        order = np.argsort(key)
        columns = [column[order] for column in columns]
        differs = np.ones(len(key), bool)
        if len(key):
            differs[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
        at = np.flatnonzero(differs)
        arrays = [pa.array(column[at].view(np.int64)) for column in columns]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(np.diff(np.append(at, len(key))))], [*_names(size), "f"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, n = remember_only(_WordHashes), [], 0
        for batch in batches:
            for language, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = _words(text)
                words.append(_BARRIER)
                hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                held.append(_of_language(hashes, np.uint64(_language_hash(language))))
                n += len(words)
                if n >= BLOCK_WORDS:
                    yield counted(np.concatenate(held))
                    held, n = [], 0
        if held:
            yield counted(np.concatenate(held))

    columns = _names(size)
    found = texts.mapInArrow(run, ", ".join(f"{c} long" for c in [*columns, "f"]))
    return found.groupBy(*columns).agg(F.sum("f").alias("f")).where(F.col("f") >= LEAST_COUNT)


def _ratio(count: str, total: str) -> Column:
    """Exact also where the product needs more than 64 bits."""
    return F.expr(f"CAST({count} AS DECIMAL(20, 0)) * {SCALE} div ({total})")


def _scored(phrases: DataFrame, size: int, counts: dict[int, DataFrame]) -> DataFrame:
    """``phrases`` with language, score, the l and r of its lowest cut, and the bound of all that begin so.

    ``counts`` has the known phrases of each smaller size. Phrases with a part of unknown count go.
    """
    columns = _names(size)
    for cut in range(1, size):
        for name, part in (("l", columns[:cut]), ("r", columns[cut:])):
            known = counts[len(part)].select(*[F.col(a).alias(b) for a, b in zip(_names(len(part)), part)], F.col("f").alias(f"{name}{cut}"))
            phrases = phrases.join(known, part)
    cuts = [F.struct(_ratio("f", f"l{k} + r{k}").alias("score"), F.lit(k).alias("cut"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in range(1, size)]
    lowest = F.array_min(F.array(*cuts))
    languages = counts[1].select("w1", "lang")
    found = phrases.select(*columns, "f", lowest.alias("lowest"), _ratio("f", "l1 + f").alias("bound"))
    return found.join(languages, "w1").select("lang", *columns, "f", "bound", "lowest.score", "lowest.l", "lowest.r")


def _flagged(phrases: DataFrame, limits: DataFrame) -> DataFrame:
    """``phrases`` of the searched languages with the flags they have at the languages' limits."""
    flags = COUNTED + F.when(F.col("bound") >= F.col("least"), GROWS).otherwise(0) + F.when(F.col("score") >= F.col("least"), CHECKED).otherwise(0)
    return phrases.join(limits, "lang").withColumn("flags", flags.cast("int"))


def _without_parts(phrases: DataFrame, longer: DataFrame, size: int) -> DataFrame:
    """``phrases`` that no phrase of one more word contains in most of their occurrences.

    Even longer ones need no look: what they hold, the phrase in between holds as well.
    """
    columns = _names(size)
    ends = [longer.select(*[F.col(f"w{i + k}").alias(f"w{i}") for i in range(1, size + 1)], F.col("f").alias("held")) for k in (0, 1)]
    held = ends[0].unionByName(ends[1]).groupBy(*columns).agg(F.max("held").alias("held"))
    return phrases.join(held, columns, "left").where(F.expr(f"held IS NULL OR 100 * held < {PART_PERCENT} * f")).drop("held")


def _limits(pairs: DataFrame, languages: list[str], opened: int) -> dict[str, int]:
    """For each language the bound from which about ``opened`` pairs grow; 0 if there are no more."""
    steps = pairs.where(F.col("lang").isin(languages)).groupBy("lang", F.expr("bound div 1000").alias("step")).count()
    left, found = dict.fromkeys(languages, opened), dict.fromkeys(languages, 0)
    for row in sorted(steps.collect(), key=lambda r: -r["step"]):
        if left[row["lang"]] > 0:
            left[row["lang"]] -= row["count"]
            found[row["lang"]] = 1000 * row["step"]
    return {language: 0 if left[language] > 0 else least for language, least in found.items()}


def _search(texts: DataFrame, words: DataFrame, pairs: DataFrame, least: dict[str, int]) -> DataFrame:
    """All surviving phrases of the languages in ``least`` that score at least what it says."""
    texts = texts.where(F.col("lang").isin(list(least)))
    limits = F.broadcast(texts.sparkSession.createDataFrame(list(least.items()), "lang string, least long"))
    counts, found = {1: words, 2: pairs}, {2: saved(_flagged(pairs, limits), "pairs")}
    for size in range(3, LONGEST + 1):
        prefixes = found[size - 1]
        phrases = saved(count_phrases(texts, size, _slot_table(prefixes, size - 1)), "phrases")
        if size < LONGEST:
            # The next step cuts off first words, so it needs the counts of what follows them.
            flagged = _flagged(_scored(phrases, size, counts), limits)
            ends = flagged.where(F.col("bound") >= F.col("least")).select(*[F.col(f"w{i + 1}").alias(f"w{i}") for i in range(1, size)]).distinct()
            closed = prefixes.where(F.col("flags").bitwiseAND(F.lit(GROWS)) == 0)
            more = saved(closed.join(ends, _names(size - 1), "left_semi").withColumn("flags", F.lit(GROWS)), "opened")
            if more.count():
                table = _slot_table(more.unionByName(prefixes.withColumn("flags", F.lit(COUNTED))), size - 1)
                phrases = saved(phrases.unionByName(count_phrases(texts, size, table)).distinct(), "phrases")
        counts[size] = phrases
        found[size] = saved(_flagged(_scored(phrases, size, counts), limits), "scored")
    surviving = []
    for size, phrases in found.items():
        good = phrases.where(F.col("score") >= F.col("least"))
        surviving.append(_without_parts(good, counts[size + 1], size) if size < LONGEST else good)
    union = surviving[0]
    for phrases in surviving[1:]:
        union = union.unionByName(phrases, allowMissingColumns=True)
    return saved(union, "surviving")


def _first(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("f"), "phrase")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def best_phrases(docs: DataFrame, best: int = BEST, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Only A-Z are lower-cased. Words end at white space, and no phrase goes across punctuation or a
    line end. ``a`` counts the phrase, ``l`` and ``r`` the parts of its lowest cut, and ``n`` all
    words of the language. Rows without a language belong to ``und``. Null and empty texts count
    for nothing. Repeated rows count each time. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    all_words = saved(count_words(texts), "words")
    totals = all_words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = saved(all_words.where(F.col("f") >= LEAST_COUNT).withColumnRenamed("w", "w1"), "frequent-words")
    table = _slot_table(words.withColumn("flags", F.lit(GROWS | COUNTED)), 1)
    pairs = saved(_scored(count_phrases(texts, 2, table), 2, {1: words}), "pairs")

    languages = [row["lang"] for row in pairs.select("lang").distinct().collect()]
    opened, settled = FIRST_WAVE * best, []
    while languages:
        least = _limits(pairs, languages, opened)
        found = _search(texts, words, pairs, least)
        enough = {row["lang"] for row in found.groupBy("lang").count().where(F.col("count") >= best).collect()}
        done = [language for language in languages if language in enough or least[language] == 0]
        settled.append(found.where(F.col("lang").isin(done)))
        languages, opened = [language for language in languages if language not in done], 4 * opened
    if not settled:
        return totals.selectExpr("lang", "1L AS rank", "'' AS phrase", "0L AS a", "0L AS l", "0L AS r", "n", "0L AS score").limit(0)

    found = settled[0]
    for rows in settled[1:]:
        found = found.unionByName(rows)
    for column in _names(LONGEST):
        found = found.join(words.select(F.col("w1").alias(column), F.col("word").alias(f"{column}_word")), column, "left")
    found = found.withColumn("phrase", F.concat_ws(" ", *[f"{column}_word" for column in _names(LONGEST)]))
    # Ranked in parts first, so that no task gets all the phrases of a language.
    parts = _first(found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64))), ["lang", "part"], best)
    ranked = _first(parts, ["lang"], best).join(totals, "lang")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")
