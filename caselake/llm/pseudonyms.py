"""Replacing personal numbers, dates and mail addresses by pseudonyms of the same format.

Each value is checked first (card numbers by their check digit, dates by the calendar), then
turned into a number, permuted by a keyed Feistel network over exactly the values its format
allows, and written back in the same layout. Equal values get equal pseudonyms in every
document, and whoever has the key can undo them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date, timedelta
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, functions as F

ROUNDS = 8
#: First day and number of days of each period that keeps its dates: 1900 to 2099, before, after.
PERIODS = [(date(1900, 1, 1), 73049), (date(1, 1, 1), 693595), (date(2100, 1, 1), 2885415)]
#: Letters of a mail address that are permuted as one number.
MAIL_LETTERS = 60


def _feistel(value: int, size: int, key: bytes, kind: str, order: range) -> int:
    """Permute 0 .. size - 1; values that leave the range go round again until they are back."""
    side = isqrt(size - 1) + 1
    undo = order.step < 0
    while True:
        halves = list(divmod(value, side))
        for i in order:
            seed = f"{kind}:{size}:{i}:{halves[1 - i % 2]}".encode()
            step = int.from_bytes(blake2b(seed, key=key, digest_size=16).digest(), "big")
            halves[i % 2] = (halves[i % 2] + (-step if undo else step)) % side
        value = halves[0] * side + halves[1]
        if value < size:
            return value


def permute(value: int, size: int, key: bytes, kind: str = "") -> int:
    return _feistel(value, size, key, kind, range(ROUNDS)) if size > 1 else value


def restore(value: int, size: int, key: bytes, kind: str = "") -> int:
    """The value that ``permute`` turned into ``value``."""
    return _feistel(value, size, key, kind, range(ROUNDS - 1, -1, -1)) if size > 1 else value


def check_digit(digits: str) -> str:
    """The Luhn digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


_PRINTED_CARD = re.compile(r"[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5}")
Permutation = Callable[[int, int, str], int]


def _fill(layout: str, digits: str) -> str:
    """``layout`` with its digits replaced, one by one."""
    left = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(left), layout)


def _card(text: str, move: Permutation) -> str | None:
    digits = re.sub(r"[^0-9]", "", text)
    if not 13 <= len(digits) <= 19 or check_digit(digits[:-1]) != digits[-1]:
        return None
    body = str(move(int(digits[:-1]), 10 ** (len(digits) - 1), "card")).zfill(len(digits) - 1)
    return _fill(text, body + check_digit(body))


def _cards(text: str) -> list[tuple[int, int]]:
    """Where in a run of digit groups the card numbers are, which may have other numbers beside them.

    The whole run comes first, then groups as they are printed on cards, then any others of three
    digits or more: in a table of small numbers some would always fit.
    """
    groups = [m.span() for m in re.finditer(r"[0-9]+", text)]
    runs = []
    for i, (start, _) in enumerate(groups):
        length, small = 0, False
        for first, end in groups[i : i + 19]:
            length, small = length + end - first, small or end - first < 3
            if length > 19:
                break
            whole = end - start == len(text)
            if length >= 13 and (whole or not small):
                runs.append((not whole, not _PRINTED_CARD.fullmatch(text, start, end), start, -end))
    found, taken = [], bytearray(len(text))
    for _, _, start, end in sorted(runs):
        digits = re.sub(r"[^0-9]", "", text[start:-end])
        if check_digit(digits[:-1]) == digits[-1] and not any(taken[start:-end]):
            found.append((start, -end))
            taken[start:-end] = b"x" * (-end - start)
    return found


def _number(text: str, move: Permutation) -> str:
    """Phone and social security numbers: a country code, if any, stays."""
    country = re.match(r"\+[0-9]{1,3}(?=[ (.-])", text)
    head = country[0] if country else ""
    digits = re.sub(r"[^0-9]", "", text[len(head) :])
    return head + _fill(text[len(head) :], str(move(int(digits), 10 ** len(digits), "number")).zfill(len(digits)))


def _address(text: str, move: Permutation) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, move(int.from_bytes(bytes(parts), "big"), 1 << 32, "address").to_bytes(4, "big")))


def _date(text: str, move: Permutation) -> str | None:
    """Year last means day/month, or month/day if only that is a date.

    The new date is laid out like the old one. Its month and day have as many digits, and its day is
    no month number unless the old one was. So it is read in the same order and can be undone, and a
    date has one pseudonym however it is written.
    """
    mark = re.search(r"[^0-9]", text)[0]
    parts = text.split(mark)
    traits = lambda day: (day.month < 10, day.day < 10, day.day < 13)
    for order in (("year", "month", "day"),) if len(parts[0]) == 4 else (("day", "month", "year"), ("month", "day", "year")):
        try:
            new = old = date(**dict(zip(order, map(int, parts))))
        except ValueError:
            continue
        first, days = next(period for period in PERIODS if 0 <= (old - period[0]).days < period[1])
        while True:
            new = first + timedelta(move((new - first).days, days, "date"))
            if traits(new) == traits(old):
                return mark.join(f"{getattr(new, name):0{len(part)}}" for name, part in zip(order, parts))
    return None


def _mail(text: str, move: Permutation) -> str:
    """Letters and digits before the @ change within their own alphabets; the host stays."""
    name, _, host = text.rpartition("@")
    alphabets = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    places = [(i, a) for i, c in enumerate(name) for a in alphabets if c in a]
    out = list(name)
    for start in range(0, len(places), MAIL_LETTERS):
        piece, value, size = places[start : start + MAIL_LETTERS], 0, 1
        for i, a in piece:
            value, size = value * len(a) + a.index(name[i]), size * len(a)
        value = move(value, size, f"mail{start or ''}")
        for i, a in reversed(piece):
            value, place = divmod(value, len(a))
            out[i] = a[place]
    return f"{''.join(out)}@{host}"


#: Kind, pattern and replacement, in the order in which they are tried at one place.
_DETECTORS = (
    ("mail", r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+", _mail),
    ("address", r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])", _address),
    ("date", r"(?<![\w/.-])(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})(?:(?=[Tt][0-9]{2})|(?![\w]|[-/.][0-9]))", _date),
    ("card", r"(?<![\w.+-])[0-9](?:[ -]?[0-9]){12,}(?![\w]|-[0-9])", _card),
    ("phone", r"(?<!\w)(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?!\w)", _number),
    ("phone", r"(?<!\w)\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?!\w)", _number),
    ("social", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", _number),
)
_PATTERNS = [(kind, re.compile(pattern), change) for kind, pattern, change in _DETECTORS]
_HINT = re.compile(r"@|[0-9][^0-9\n]{0,3}[0-9]")


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with every validated value replaced, and how many were."""
    if not text or not _HINT.search(text):
        return text, 0
    move = lambda value, size, kind: permute(value, size, key, kind)
    found, rest = [], text
    for order, (kind, pattern, change) in enumerate(_PATTERNS):
        if kind == "mail" and "@" not in text:
            continue
        before = len(found)
        for m in pattern.finditer(rest):
            for start, end in _cards(m[0]) if kind == "card" else [(0, len(m[0]))]:
                if (new := change(m[0][start:end], move)) is not None:
                    start, end = start + m.start(), end + m.start()
                    found.append((start, order, end, new))
        if kind == "card" and len(found) > before:  # no phone number may begin before a card and end in it
            letters = list(text)
            for start, _, end, _ in found[before:]:
                letters[start:end] = "x" * (end - start)
            rest = "".join(letters)
    out, at, replaced = [], 0, 0
    for start, _, end, new in sorted(found):
        if start >= at:
            out += [text[at:start], new]
            at, replaced = end, replaced + 1
    return "".join([*out, text[at:]]), replaced


def pseudonymise_documents(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with ``pseudonymised``, a struct of text and replaced (how many values).

    Null texts stay null and empty ones empty. All rows and columns stay.
    """

    @F.pandas_udf("text string, replaced long")
    def change(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymise(t, key) for t in texts], columns=["text", "replaced"])

    return docs.withColumn("pseudonymised", change(F.col(text_col)))
