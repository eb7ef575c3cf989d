"""Phrase mining, repeated stretches and token files, held against plain computations.

All texts are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from caselake.llm import phrases, repeats, token_files, tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, id long, w1 string, f string, word string, rank int, repeats string, file string"


def documents(spark, rows):
    """Rows (text, lang) with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, *row, 7, "w", "f", "x", 1, "r", None) for i, row in enumerate(rows)], DOCS)


def plain_best_phrases(docs, best):
    counts = defaultdict(Counter)
    for text, lang in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3, 4):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(n)]))
    want = []
    for lang, c in counts.items():
        candidates = {p: a for p, a in c.items() if len(p) > 1 and a >= 30}
        held = Counter()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 1, len(p) + (i > 0)):
                    held[p[i:j]] = max(held[p[i:j]], a)
        rows = []
        for p, a in candidates.items():
            if 100 * held[p] < 80 * a:
                score, _, l, r = min((2000000 * a // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in c.items() if len(p) == 1)
        want += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(want)


@pytest.mark.parametrize("best", [5, 2000])
def test_phrases_equal_a_plain_count(spark, best):
    rng = random.Random(1)
    usual = ["the", "of", "New", "york", "a", "ß", "In", "x", "kilo", "watt", "hour", "san", "jose"]
    fixed = ["new york", "kilo watt hour", "in the san jose area", "a a a a a"]
    rows = [(None, "en"), ("", None), (" \n.,", "de"), ("one", None)]
    for i in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(usual) for _ in range(40)]
        rows.append(("".join(p + rng.choice([" ", "  ", "\t", " ", " ", ", ", "\n"]) for p in parts), rng.choice(["en", "de", "en", None])))
    rows += [("Same again and again, same again", "fr")] * 40
    got = sorted(map(tuple, phrases.best_phrases(documents(spark, rows), best).collect()))
    assert got == plain_best_phrases(rows, best)


def test_phrases_open_more_prefixes_until_enough_survive(spark, monkeypatch):
    """Passages whose parts all have high bounds, but of which only the longest phrases survive."""
    rows = [(" ".join(f"w{p}x{i}" for i in range(12)), "en") for p in range(6) for _ in range(30 + p)]
    rows += [(" ".join(f"v{i} common" for i in range(20)), "en")] * 31
    limits, opened = phrases._limits, []
    monkeypatch.setattr(phrases, "_limits", lambda pairs, languages, n: opened.append(n) or limits(pairs, languages, n))
    monkeypatch.setattr(phrases, "FIRST_WAVE", 1)
    got = sorted(map(tuple, phrases.best_phrases(documents(spark, rows), 60).collect()))
    assert got == plain_best_phrases(rows, 60) and len(opened) > 1


def test_no_documents(spark):
    none = documents(spark, [("a", "b")]).limit(0)
    assert phrases.best_phrases(none).count() == repeats.label_runs(none).count() == 0


def plain_runs(words, min_words, min_times):
    found = []
    for p in range(1, len(words) // min_times + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            run = words[i : j + p]
            smaller = any(run[q:] == run[:-q] for q in range(1, p))
            if j > i and len(run) >= max(min_words, min_times * p) and not smaller:
                found.append((i, len(run), p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [(6, 4), (4, 2), (5, 3)])
def test_runs_equal_a_plain_search(least):
    rng = random.Random(2)
    for _ in range(800):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 50))]
        words = words[: rng.randint(0, 50)] + words[: rng.randint(1, 8)] * rng.randint(1, 9) + words[-5:]
        assert repeats.find_runs(np.array(words, np.int64), *least) == plain_runs(words, *least)


def test_runs_of_documents(spark):
    texts = [None, " \n", "a b " * 4 + "c", "x " * 7 + "y " * 6, "no run in here", "a b a b a b a", " ".join(map(str, range(100))) + " z" * 50_000]
    labelled = repeats.label_runs(documents(spark, [(t, "en") for t in texts])).orderBy("doc_id").collect()
    assert [[tuple(run) for run in r.repeats.runs] for r in labelled] == [[], [], [(0, 8, 2)], [(0, 7, 1), (7, 6, 1)], [], [], [(100, 50_000, 1)]]
    assert [r.repeats.collapsed for r in labelled[:6]] == ["", "", "a b c", "x y", "no run in here", "a b a b a b a"]
    digests = repeats.run_digests(repeats.label_runs(documents(spark, [(t, "en") for t in texts]))).orderBy("doc_id").collect()
    assert tuple(digests[3])[:6] == (3, 2, 0, 7, 1, 7000) and tuple(digests[0])[1:6] == (0, None, None, None, None)


@pytest.mark.parametrize("length", [16, 2048])
def test_token_files_round_trip(spark, tmp_dir, length):
    rng = random.Random(3)
    texts = [None, "", "tie", "tie", "a  b\n\n c", "x" * 5000] + [" ".join(rng.choices(["one", "Two,", "é!", "four\n"], k=rng.randrange(400))) for _ in range(300)]
    rng.shuffle(texts)
    docs = documents(spark, [(t, None) for t in texts])
    manifest = token_files.write_token_files(docs, TOKENIZER, f"{tmp_dir}/files", sequence_tokens=length).collect()
    got = sorted(token_files.read_documents(spark, f"{tmp_dir}/files").collect())
    want = tokens.WordTokenizer(TOKENIZER, True)._tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
    start = 0
    for i, (row, encoding) in enumerate(zip(got, want, strict=True)):
        assert (row.id, row.start, row.n_tokens) == (i, start, len(encoding.ids) + 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*encoding.ids, 0]
        start += row.n_tokens
    assert sum(m.tokens for m in manifest) == start and sum(m.documents for m in manifest) == len(texts)
    for m in manifest:  # every sequence, by its number, is the next stretch of the documents
        found = [token_files.read_sequence(f"{tmp_dir}/files/{m.file}", i) for i in range(m.sequences)]
        first = sum(x.tokens for x in manifest if x.part < m.part)
        held = b"".join(bytes(r.ids) for r in got if first <= r.start < first + m.tokens)
        assert {(len(ids), len(mask)) for ids, mask in found} == {(length, length)}
        assert np.concatenate([ids[np.array(mask)] for ids, mask in found]).tolist() == np.frombuffer(held, "<u4").tolist()


def test_token_files_of_no_documents(spark, tmp_dir):
    none = documents(spark, [("a", "b")]).limit(0)
    assert token_files.write_token_files(none, TOKENIZER, f"{tmp_dir}/none").count() == 0
    assert token_files.read_documents(spark, f"{tmp_dir}/none").count() == 0
