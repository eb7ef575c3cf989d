"""Finding credentials in text.

Three kinds have patterns of their own: assigned passwords and tokens, access keys, and long
hexadecimal strings. Others are found by novelty: a string near a word such as "key" or
"secret" is compressed with a zstandard dictionary primed with common identifiers and the text
around it. Names, paths and words that occur nearby cost next to nothing; a string that stays
incompressible is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

#: Kinds in the order in which spans that begin together are listed.
KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: A sensitive word, and up to 40 characters later on the line a string of 20 or more.
_CONTEXT = re.compile(
    r"(?:key|secret|token|passw|credential|auth|bearer|private)[^\n]{0,40}?(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{20,})",
    re.IGNORECASE | re.ASCII,
)
#: A further candidate behind one that follows a sensitive word, as in a list of keys.
_FURTHER = re.compile(r"[^\n]{0,40}?(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{20,})", re.ASCII)
#: Words that code and configuration are full of.
IDENTIFIERS = (
    "access account address api application array authorization aws base64 bearer boolean bucket "
    "certificate class client config connection const container context controller credential "
    "database default description development directory document encoding endpoint environment "
    "exception export false function github handler header host http https identifier import index "
    "instance integer interface internal json key length localhost manager message method module "
    "name null object option package parameter password path permission port private production "
    "property protocol provider public python query request resource response return schema secret "
    "server service session setting source static status string system table template test token "
    "true type undefined update user username value variable version window www"
)
#: Characters on either side of a candidate that count as its surroundings.
SURROUNDINGS = 400
#: Marginal compressed bytes for each character from which a string counts as incompressible.
NOVELTY = 0.7


def marginal_bytes(candidate: str, surroundings: str) -> int:
    """Bytes that ``candidate`` adds to a frame compressed with what is already known."""
    known = zstandard.ZstdCompressionDict(f"{IDENTIFIERS} {surroundings}".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_checksum=False)
    return len(packer.compress(candidate.encode())) - len(packer.compress(b""))


def _candidates(text: str) -> Iterator[re.Match]:
    at = 0
    while m := _CONTEXT.search(text, at):
        while m:
            yield m
            at = m.end()
            m = _FURTHER.match(text, at)


def find_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) in code points; matches of one kind do not overlap."""
    taken = []
    for m in _ASSIGN.finditer(text):
        if len(m[2]) >= 8:
            taken.append(("assign", *m.span()))
    taken += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    taken += [("hex", *m.span()) for m in _HEX.finditer(text)]
    yield from taken
    starts = sorted(a for _, a, _ in taken)
    reached = list(accumulate((b for _, a, b in sorted(taken, key=lambda s: s[1])), max))
    for m in _candidates(text):
        start, end = m.span(1)
        before = bisect_left(starts, end)
        if before and reached[before - 1] > start:
            continue
        # Only other text can make a string cheap, not copies of it, whole or cut off at the edge.
        reach, blank = SURROUNDINGS + end - start, " " * (end - start)
        left = text[max(0, start - reach) : start].replace(m[1], blank)[-SURROUNDINGS:]
        right = text[end : end + reach].replace(m[1], blank)[:SURROUNDINGS]
        if marginal_bytes(m[1], f"{left} {right}") >= NOVELTY * (end - start):
            yield "novel", start, end


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end), by start and then kind.

    Offsets count code points and ``end`` is exclusive. Null and empty texts have none. All rows
    and columns stay.
    """

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def scan(texts: pd.Series) -> pd.Series:
        order = lambda s: (s[1], KINDS.index(s[0]), s[2])
        return texts.map(lambda t: sorted(find_secrets(t or ""), key=order))

    return docs.withColumn("secrets", scan(F.col(text_col)))
