"""Token ids of whole texts, tokenising each distinct word only once.

Most of a tokeniser's time goes into words it has met before. Here a text is cut where no token
can span the cut, new words are tokenised together, and the ids of known words are looked up.
The ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

from caselake.llm.tables import remember_only

#: Characters whose unknown words are tokenised together.
BLOCK_CHARS = 1 << 18
#: Memory for remembered words in one Python worker, about.
REMEMBERED_BYTES = 192 << 20
#: About what a remembered word takes besides its letters and ids: two objects and their entry.
_ENTRY_BYTES = 170
#: ASCII punctuation that both tokenisers split off the end of a word as one piece.
TAIL = b"!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_OTHER_SPACE = re.compile(r"[\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_UNITS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_CUT = re.compile(f"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
#: Before a word that is meant with exactly the white space it has.
_LITERAL = b"\0"


class _Known(dict):
    """Ids by word; words that it lacks are noted and have None for now."""

    def __init__(self):
        self.unknown: list[bytes] = []

    def __missing__(self, word: bytes) -> None:
        self.unknown.append(word)


class WordTokenizer:
    """Ids by a BPE tokeniser file whose tokens hold at most the white space before a word.

    ``keeps_space`` tells whether white space is part of the tokens (byte-level files) or dropped.
    """

    def __init__(self, path: str, keeps_space: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        # Lower-case ASCII words need no other steps than the model's own, which are far quicker.
        self._plain = Tokenizer(self._tokenizer.model)
        self._plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._keeps_space = keeps_space
        vocab = self._tokenizer.get_vocab()
        self.size = len(vocab)
        marked = [i for token, i in vocab.items() if (token[0] == "Ġ" if keeps_space else token.endswith("</w>"))]
        self._marked = np.isin(np.arange(len(vocab)), marked)
        self._forget()

    def _forget(self) -> None:
        self._ids = _Known()
        self._parts: dict[bytes, bytes] = {b"": b""}
        self._held = 0

    def _split(self, text: str) -> list[bytes]:
        """Words as keys of ``_ids``. Where white space counts, a word stands for itself with one
        space before it, or with none if it begins with a line end."""
        if not self._keeps_space:
            return text.encode().split()
        words = text.encode().replace(b"\n", b" \n").split(b" ")
        if b"" in words[1:] or b"\n" in words or _OTHER_SPACE.search(text):
            return [_LITERAL + unit.encode() for unit in _UNITS.findall(text)]
        words[0] = _LITERAL + words[0]
        return words

    def _text(self, word: bytes) -> str:
        text = word.decode()
        if not self._keeps_space or text[:1] == "\n":
            return text
        return text[1:] if word[:1] == _LITERAL else " " + text

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _encode_stems(self, stems: list[bytes]) -> list[bytes]:
        """Words of letters only are tokenised as one text, which is cut at the marked tokens."""
        before = "Ġ" if self._keeps_space else ""
        text = " ".join([before + s.decode() for s in stems])
        ids = np.array(self._plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        marks = 4 * np.flatnonzero(self._marked[ids])
        cuts = [*marks.tolist(), 4 * len(ids)] if self._keeps_space else [0, *(marks + 4).tolist()]
        held = ids.tobytes()
        return [held[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, words: set[bytes]) -> None:
        split, others = [], []
        for word in words:
            stem = word.rstrip(TAIL)
            if stem.isalpha():
                split.append((word, stem if self._keeps_space else stem.lower(), word[len(stem) :]))
            # Lower-casing may leave a mark that is no letter and belongs to the punctuation.
            elif stem[:1] not in (_LITERAL, b"\n") and stem.decode().lower().isalpha():
                split.append((word, stem, word[len(stem) :]))
            else:
                others.append(word)
        new = {part for _, stem, tail in split for part in (stem, tail) if part not in self._parts}
        if plain := [part for part in new if part.isalpha()]:
            self._parts.update(zip(plain, self._encode_stems(plain)))
        if rest := [part for part in new if not part.isalpha()]:
            space = [" " if self._keeps_space and part[0] not in TAIL else "" for part in rest]
            self._parts.update(zip(rest, self._encode([s + part.decode() for s, part in zip(space, rest)])))
        known = self._parts
        self._ids.update((word, known[stem] + known[tail]) for word, stem, tail in split)
        self._ids.update(zip(others, self._encode(list(map(self._text, others)))))
        added = [*words, *new]
        self._held += _ENTRY_BYTES * len(added) + sum(map(len, added))

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, whose length is limited only by memory."""
        block, chars = [], 0
        for text in texts:
            if len(text) > BLOCK_CHARS:
                yield from self._encode_block(block)
                yield np.concatenate([ids for part in _parts(text) for ids in self._encode_block([part])])
                block, chars = [], 0
                continue
            block.append(text)
            chars += len(text)
            if chars > BLOCK_CHARS:
                yield from self._encode_block(block)
                block, chars = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, texts: list[str]) -> Iterator[np.ndarray]:
        if self._held > REMEMBERED_BYTES:
            self._forget()
        known = self._ids
        split = [self._split(text) for text in texts]
        found = [list(map(known.__getitem__, words)) for words in split]
        if known.unknown:
            self._learn(set(known.unknown))
            known.unknown.clear()
            found = [[known[w] if x is None else x for w, x in zip(words, ids)] if None in ids else ids for words, ids in zip(split, found)]
        for ids in found:
            yield np.frombuffer(b"".join(ids), "<u4")


def _parts(text: str) -> Iterator[str]:
    """Parts of about ``BLOCK_CHARS``, cut before single spaces between words."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + BLOCK_CHARS)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def word_tokenizer(path: str, keeps_space: bool) -> WordTokenizer:
    """Kept by the Python worker with the words it has met, until another operator runs there."""
    return remember_only(WordTokenizer, path, keeps_space)
