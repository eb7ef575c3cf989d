"""Exact duplicates, with a Bloom filter that spares unique documents the shuffle.

Two texts are equal when they are identical after every run of ASCII white space became one
space. A first pass over the digests sets the bits of a filter that only slots hit more than
once keep; a second pass tests each digest. Rows whose bits are not all set have no copy and
pass straight through. Only the rest, true copies and a few false alarms, are shuffled and
compared by their full digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from caselake.llm.tables import saved

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Bits of one bitmap, as Spark's bitmap functions have it (4 KiB).
BITMAP_BITS = 32768
#: The filter has 16 bits a document, up to 8192 bitmaps: 32 MiB to broadcast at most. Beyond
#: some 30 M documents it lets more unique rows into the shuffle; results stay the same.
BITS_PER_ROW = 16
MAX_BITMAPS = 8192
#: Slots that a digest sets and that must all be set for it to count as repeated.
SLOTS = 2


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text with white space normalised; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def _slot(digest: Column, number: int, bitmaps: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(number)), F.lit(bitmaps * BITMAP_BITS))


def repeated_slots(digests: DataFrame, bitmaps: int) -> DataFrame:
    """First pass: bitmaps (bucket, bits) of the filter slots that were hit more than once."""
    slots = F.array(*[_slot(F.col("digest"), i, bitmaps) for i in range(SLOTS)])
    hit = digests.select(F.explode(slots).alias("slot")).groupBy("slot").agg(F.count("*").alias("hits"))
    return (
        hit.where("hits > 1")
        .groupBy(F.expr(f"slot div {BITMAP_BITS}").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias("bits"))
    )


def flag_possible_copies(rows: DataFrame, filter_bits: DataFrame, bitmaps: int) -> DataFrame:
    """Second pass: ``rows`` (with a ``digest``) plus ``maybe``, false only for unique digests."""
    maybe = F.lit(True)
    out = rows
    for i in range(SLOTS):
        slot = _slot(F.col("digest"), i, bitmaps)
        side = filter_bits.select(F.col("bucket").alias(f"bucket{i}"), F.col("bits").alias(f"bits{i}"))
        out = out.join(F.broadcast(side), F.expr(f"bucket{i}") == F.floor(slot / BITMAP_BITS), "left")
        place = slot % BITMAP_BITS
        byte = F.substring(F.col(f"bits{i}"), F.floor(place / 8).cast("int") + 1, F.lit(1))
        bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int"))
        maybe = maybe & (F.coalesce(bit, F.lit(0)) == 1)
    return out.select(*rows.columns, maybe.alias("maybe"))


def _filtered(rows: DataFrame, digests: DataFrame) -> DataFrame:
    bitmaps = min(MAX_BITMAPS, digests.count() * BITS_PER_ROW // BITMAP_BITS + 1)
    bits = saved(repeated_slots(digests, bitmaps), "repeated-slots")
    return flag_possible_copies(rows, bits, bitmaps)


def label_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id stays (``kept``); ``keep_id`` names it. Null
    texts equal empty ones. A null id is larger than any other. Rows that share both the text
    and the smallest id are all marked as kept. An empty table gives an empty result.
    """
    digests = saved(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "digests")
    flagged = _filtered(digests, digests)
    one = F.lit(1).cast("long")
    unique = flagged.where("not maybe").select("id", "digest", F.col("id").alias("keep_id"), one.alias("group_size"))
    repeated = flagged.where("maybe").select("id", "digest")
    # Saved, so that the join below reads both sides from files and can split a hot group.
    groups = saved(repeated.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    found = repeated.join(groups, "digest").select("id", "digest", "keep_id", "group_size")
    return unique.unionByName(found).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row, that of the smallest id, for each group of equal texts.

    Unique rows never leave their task. Copies are reduced to one row in each task before
    they are shuffled, so a text that fills a third of the table costs no more than any other.
    """
    keyed = docs.select(F.struct("*").alias("row"), text_digest(F.col(text_col)).alias("digest"))
    digests = saved(keyed.select("digest"), "digests")
    flagged = _filtered(keyed, digests)
    order = F.struct(F.isnull(f"row.{id_col}").alias("missing"), F.col(f"row.{id_col}").alias("id"))
    kept = flagged.where("maybe").groupBy("digest").agg(F.min_by("row", order).alias("row"))
    return flagged.where("not maybe").select("row.*").unionByName(kept.select("row.*"))
