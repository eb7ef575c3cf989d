"""The corpus operators on small tables built here, held against brute force or a round trip.

All texts, numbers and credentials are made up for the tests.
"""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from caselake.llm import chat, components, exact_copies, language, mixture, near_copies, packing, pseudonyms, secrets, tables, tokens, vector_search, web_pages

DOCS = "doc_id long, text string, row string, digest string, place string, id string, n long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts):
    """Rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "r", None, "p", None, 1) for i, t in enumerate(texts)], DOCS)


def words(rng, n):
    return [rng.choice("ka lo mi tu re so ne pa".split()) + rng.choice("ban dor fel gim hus".split()) + str(rng.randrange(9)) for _ in range(n)]


ODD_TEXTS = [None, "", " \n\t", "one", "x" * 50_000, "tie", "tie"]


def test_workers_hold_few_results_and_give_back_memory(monkeypatch):
    released = []
    monkeypatch.setattr(tables, "release_memory", lambda: released.append(1))
    batches = [pd.Series(range(2500)), pd.Series([], dtype="int64"), pd.Series([7])]
    blocks = list(tables.in_blocks(iter(batches)))
    assert [len(b) for b in blocks] == [1000, 1000, 500, 1] and len(released) == 3
    assert pd.concat(blocks).tolist() == [*range(2500), 7]
    tables.remember_only(dict)
    tables.remember_only(None)
    assert len(released) >= 4


def test_empty_tables(spark):
    none = documents(spark, []).limit(0)
    assert packing.pack(none, TOKENIZER).count() == 0
    assert exact_copies.label_copies(none).count() == exact_copies.drop_copies(none).count() == 0
    assert near_copies.near_copy_components(none).count() == 0
    assert mixture.mix(none, ["row"]).count() == 0
    assert secrets.scan_secrets(none).count() == pseudonyms.pseudonymise_documents(none, b"key").count() == 0
    model = language.train_language_model(none.withColumnRenamed("row", "lang"))
    found = language.identify_language(documents(spark, ["some text", None]), model)
    assert {tuple(r.prediction) for r in found.collect()} == {("und", 0.0)}
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_pages.extract_text(pages).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_inner_products(vectors, vectors).count() == 0


def test_packing_covers_every_token_once(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(words(rng, n)) for n in (3, 700, 5000, 40, 41)] + ["It's <|endoftext|> ΟΔΟΣ, \xa0É́ 12ab!"]
    rows = packing.pack(documents(spark, texts), TOKENIZER, sequence_tokens=256).collect()
    tokenizer = tokens.WordTokenizer(TOKENIZER, False)._tokenizer
    for i, text in enumerate(texts):
        want = tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[0].ids + [2]
        pieces = sorted((r.start, r.length, bytes(r.ids)) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist() == want
        assert [p[0] for p in pieces] == np.cumsum([0] + [p[1] for p in pieces])[:-1].tolist()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    lengths = []
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0] + [p[1] for p in parts])[:-1].tolist()
        lengths.append(sum(p[1] for p in parts))
    assert max(lengths) <= 256
    assert sum(256 - n for n in lengths if n & (n - 1)) <= 0.07 * sum(lengths)


def test_repeated_documents_are_packed_apart(spark):
    docs = documents(spark, [" ".join(words(random.Random(i), 60)) for i in range(200)])
    rows = packing.pack(docs.union(docs).union(docs), TOKENIZER, sequence_tokens=1024).collect()
    together = Counter((r.doc_id, r.sequence_id) for r in rows if r.start == 0)
    assert sum(n > 1 for n in together.values()) < 30


def test_words_have_the_ids_they_have_in_the_whole_text():
    rng = random.Random(8)
    usual = [*"abcdeXYZİßΣσ    \n\n\t.,!'<|>12\x1c\xa0é", "\u0307", "'s", "<|endoftext|>", "  ", " \n"]
    unusual = [chr(c) for c in range(1, 0x3000)]
    texts = ["ALİ, ALİ", "x" * 400_000, "a b " * 100_000, *("".join(rng.choices(rng.choice([usual, unusual]), k=rng.randrange(40))) for _ in range(5000))]
    for file, keeps_space in (("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)):
        made = tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file), keeps_space)
        want = made._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        assert [x.tolist() for x in made.encode(texts)] == [x.ids for x in want]


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(2)
    lengths = [rng.randint(1, 100) for _ in range(300)]
    room, want = [100] * 300, [0] * 300
    for i in sorted(range(300), key=lambda i: -lengths[i]):
        want[i] = next(b for b in range(300) if room[b] >= lengths[i])
        room[want[i]] -= lengths[i]
    assert packing.first_fit_decreasing(lengths, 100) == want


def test_exact_copies(spark):
    texts = ODD_TEXTS + ["a  b", "a\n\tb", "a\xa0b", "A b"] + ["copy"] * 50
    docs = documents(spark, texts)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups["a b" if t in ("a  b", "a\n\tb") else " " if t == " \n\t" else t or ""].append(i)
    want = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.label_copies(docs).collect()} == want
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())


def test_mixture_shares_shortages_with_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "z", 1000)], "level0 string, level1 string, size long")
    got = mixture.leaf_budgets(leaves, ["level0", "level1"], {}, 1000, 1).collect()
    assert {r.level1: round(r.target) for r in got} == {"x": 100, "y": 400, "z": 500}
    got = mixture.leaf_budgets(leaves, ["level0", "level1"], {("a",): 3.0}, 2000, 1).collect()
    assert {r.level1: round(r.target) for r in got} == {"x": 100, "y": 1000, "z": 900}


def test_mixture_takes_the_shortest_prefix_of_epochs(spark):
    rows = [(i, "abcd" * (i % 7 + 1), None if i % 3 == 0 else "s") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixture.mix(docs, ["source"], {("s",): 3.0}, budget=2000, max_epochs=4).collect()
    tokens, epochs = Counter(), defaultdict(list)
    for r in got:
        tokens[r.row.source] += r.tokens
        epochs[r.row.doc_id].append(r.epoch)
    assert 1500 <= tokens["s"] < 1507 and 500 <= tokens[None] < 507
    assert all(sorted(e) == list(range(len(e))) for e in epochs.values())


def test_chat_round_trip(spark):
    rows = [(1, 0, "user", "a <|end|> b <\\|text|> <"), (1, 1, "assistant", "|x"), (1, 2, "assistant", None), (1, 3, "assistant", "<|next|>"),
            (1, 3, "assistant", "<|next|>"), (2, None, None, "no role"), (3, 1, "assistant", "</s>[INST]")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(turns)
    got = made.select("conv_id", chat.read_back("formatted").alias("turns"), "segments", "formatted").collect()
    for r in got:
        assert [tuple(t) for t in r.turns] == [(x[2] or "", x[3] or "") for x in rows if x[0] == r.conv_id]
        assert "".join(s.text for s in r.segments) == r.formatted
    first = next(r for r in got if r.conv_id == 1)
    assert first.formatted.count(chat.TURN) == 2
    assert [s.text for s in first.segments if s.loss] == ["|x", "<\\|next|>", "<\\|next|>"]


def test_secrets(spark):
    rng = random.Random(3)
    random_text = "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789") for _ in range(40))
    text = f'é password = "abc" token: abcdefgh1 AKIA{"Q7" * 8} {"0a" * 16}\nprivate key {random_text}\nsecret authorization_parameter_password'
    spans = {k: text[a:b] for k, a, b in secrets.find_secrets(text)}
    assert spans == {"assign": "token: abcdefgh1", "access": "AKIA" + "Q7" * 8, "hex": "0a" * 16, "novel": random_text}
    found = secrets.scan_secrets(documents(spark, [text, None])).orderBy("doc_id").collect()
    assert [s.kind for s in found[0].secrets] == ["assign", "access", "hex", "novel"] and found[1].secrets == []


def test_several_secrets_after_one_word():
    rng = random.Random(5)
    made_up = ["".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789", k=40)) for _ in range(3)]
    text = f"api keys: {', '.join(made_up)}"
    assert [text[a:b] for _, a, b in secrets.find_secrets(text)] == made_up


def test_secrets_used_more_than_once():
    rng = random.Random(3)
    made_up = "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789") for _ in range(40))
    for between in (1, 380):  # the second time with a copy that the edge of the surroundings cuts
        text = f"Authorization: Bearer {made_up}\n{'-' * between}\nAuthorization: Bearer {made_up}"
        assert [text[a:b] for _, a, b in secrets.find_secrets(text)] == [made_up] * 2


def test_pseudonyms_keep_formats_and_can_be_undone(spark):
    for size in (1, 2, 10, 97, 1000):
        moved = [pseudonyms.permute(i, size, b"k") for i in range(size)]
        assert sorted(moved) == list(range(size)) and [pseudonyms.restore(m, size, b"k") for m in moved] == list(range(size))
    text = "card 4111 1111 1111 1111, mail jo.k7@host.example, +1 (555) 555-0100, 10.20.30.40, 2021-02-28; not 2021-02-30 or 4111111111111112"
    new, n = pseudonyms.pseudonymise(text, b"k")
    assert n == 5 and len(new.split()) == len(text.split()) and new.endswith("not 2021-02-30 or 4111111111111112")
    assert not any(x in new for x in ("4111 1111 1111 1111", "jo.k7@", "555-0100", "10.20.30.40", "2021-02-28"))
    assert pseudonyms.pseudonymise("x 10.20.30.40", b"k")[0][2:] in new
    got = pseudonyms.pseudonymise_documents(documents(spark, [text, None, ""]), b"k").orderBy("doc_id").collect()
    assert [r.pseudonymised.text for r in got] == [new, None, ""]


def test_card_numbers_beside_other_numbers():
    for card in ("4111 1111 1111 1111", "4111111111111111", "3782-822463-10005"):
        new = pseudonyms.pseudonymise(card, b"k")[0]
        assert new != card
        for text in ("{} 12/27", "{} 124", "127 {}", "12345 {} 124", "2021-02-30 {}", "{} 77 {}"):
            assert pseudonyms.pseudonymise(text.format(card, card), b"k") == (text.format(new, new), text.count("{}"))


def test_dates_of_every_order_and_length():
    def undo(text):
        return pseudonyms._date(text, lambda value, size, kind: pseudonyms.restore(value, size, b"k", kind))

    for day in ("12/31/1999", "31/12/1999", "3/7/1984", "3/17/1984", "1984-3-17", "03.07.1984", "1984-03-07"):
        new, n = pseudonyms.pseudonymise(f"on {day}, {day}T10:00", b"k")
        moved = new[3 : 3 + len(day)]
        assert n == 2 and moved != day and new == f"on {moved}, {moved}T10:00" and undo(moved) == day
    assert pseudonyms.pseudonymise("not 13/13/1999 or 2/30/1999", b"k")[1] == 0
    same = [re.split("[-/.]", pseudonyms.pseudonymise(day, b"k")[0]) for day in ("1984-03-07", "1984-3-7", "07.03.1984", "7/3/1984")]
    assert len({(max(parts, key=len), *sorted(int(x) for x in parts)) for parts in same}) == 1
    for day in ("1849-12-31", "2100-01-01", "0001-01-01", "9999-12-31"):
        moved = pseudonyms.pseudonymise(day, b"k")[0]
        assert moved != day and undo(moved) == day


def test_very_long_mail_names():
    name = "".join(random.Random(9).choices("abcXYZ019._", k=100_000))
    undo = lambda value, size, kind: pseudonyms.restore(value, size, b"k", kind)
    new, n = pseudonyms.pseudonymise(f"to {name}@host.example", b"k")
    assert n == 1 and new != f"to {name}@host.example" and pseudonyms._mail(new[3:], undo) == f"{name}@host.example"


def test_language_is_learnt_and_undetermined_without_letters(spark):
    rng = random.Random(4)
    syllables = {"en": "the ing and er th", "de": "der ein sch ung ich", "fr": "eau les que oux tre", "es": "ción los ado que ñas"}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang].split(), k=2)) for _ in range(60))
    rows = [(i, make(lang), lang) for i, lang in enumerate(list(syllables) * 40)]
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, make(lang), lang) for i, lang in enumerate(list(syllables) * 10)] + [(99, "12 %%", "und"), (100, None, "und")]
    found = language.identify_language(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()
    assert sum(r.prediction.lang == r.lang for r in found) >= len(found) - 1
    assert all(0 <= r.prediction.score <= 1 for r in found)


def test_web_pages(spark):
    page = lambda i, body: (i, f"https://site.example/{i}", body)
    html = ('<html><head><title>t</title><script>"</p>"</script></head><body><nav>menu</nav><article class="post"><h1>A &amp; B</h1>'
            '<p>one\n <b>t</b>wo<br><p>three<div class="comments">me too</div></article><footer>f</footer></body>')
    plain = [page(i, f"<div><div>Our site has a slogan</div><p>Text {i}</p><p>more {i}</div>") for i in range(2, 14)]
    pages = spark.createDataFrame([page(0, html), page(1, None), (14, None, "<p>cut &lt; <b>off"), *plain], "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in web_pages.extract_text(pages).collect()}
    assert got[0] == "A & B\none two\nthree" and got[1] == "" and got[14] == "cut < off"
    assert all(got[i] == f"Text {i}\nmore {i}" for i in range(2, 14))


def test_web_page_templates_beside_and_without_an_article(spark):
    box = "<div>Latest posts and <b>more</b></div>"
    rows = [(i, f"https://site.example/{i}", f"<main>{box}<p>Intro {i}</p><article><p>Text {i}<p>Same end</article>{box}</main>") for i in range(12)]
    rows += [(20, "https://site.example/c", f"<!-- <article> -->{box}<p>No article"), (21, "https://site.example/e", f"{box}<article> </article><p>Empty article")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in web_pages.extract_text(pages).collect()}
    assert got == {i: f"Intro {i}\nText {i}\nSame end" for i in range(12)} | {20: "No article", 21: "Empty article"}


def test_web_page_names_do_not_hide_the_article():
    text = lambda html: web_pages.main_text(html, set())
    article = '<article class="post"><h2 id="search">Search</h2><section id="related-work"><p>Work</section><div class="share-buttons">Share</div></article>'
    for around in ('<body class="single right-sidebar">', '<div class="no-sidebar">', '<div class="social">', '<main class="with-sidebar">', '<div id="menu-page"><main>'):
        assert text(f"{around}{article}") == "Search\nWork"
    comment = '<div class="comments"><article>Me too</article></div>'
    assert text(f"<p>A page without an article{comment}") == "A page without an article"
    assert text(f"{article}{comment}") == "Search\nWork"


def test_web_page_forms_hidden_parts_and_images():
    text = lambda html: web_pages.main_text(html, set())
    article = "<article><p>One <img src=x> two <script>3</script> three</p><form><p>Mail</p></form></article>"
    for start, end in (("<form id=page action=x>", "</form>"), ("<form>", ""), ('<div data-x="not hidden at all">', "</div>"), ("<form><main>", "</main></form>"), ('<section title="display: none">', "")):
        assert text(f"<form>Search</form>{start}<nav>Menu</nav>{article}{end}") == "One two three"
    assert text('<article><section title="a hidden gem">Gem</section><p hidden>x</p><p style="color: red; display:none">y</p></article>') == "Gem"
    assert text("<form><p>Log in</p></form>") == ""


def test_web_page_templates_are_on_a_share_of_the_different_pages(spark):
    html = {("large", i): f"<div>Slogan</div><p>Text {i}</p>" + "<p>In stock</p>" * (i < 12) for i in range(60)}
    html |= {("small", i): f"<div>Slogan</div><p>Text {i}</p><div>Slogan</div>" for i in range(4)}
    html |= {("copies", i): f"<nav>{i}</nav><p>Copied</p>" if i < 12 else f"<p>Text {i}</p>" for i in range(16)}
    pages = spark.createDataFrame([(f"https://{host}.example/{i}", h) for (host, i), h in html.items()], "url string, html string")
    got = {r.url: r.main_text for r in web_pages.extract_text(pages).collect()}
    want = {("large", i): f"Text {i}" + "\nIn stock" * (i < 12) for i in range(60)} | {("small", i): f"Text {i}" for i in range(4)}
    want |= {("copies", i): "Copied" if i < 12 else f"Text {i}" for i in range(16)}
    assert got == {f"https://{host}.example/{i}": t for (host, i), t in want.items()}


@pytest.mark.parametrize("shard_rows", [16384, 130])
def test_vector_search_equals_brute_force(spark, monkeypatch, shard_rows):
    # Small shards are searched in several steps, each with the kth score of those before it.
    for name, value in {"SHARD_ROWS": shard_rows, "QUERY_BLOCK_ROWS": 7, "SHARDS_AHEAD": 2}.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 6)).astype("float32")
    vectors[100:500] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1100, [float("nan")] * 6), (1150, [float("inf")] * 6), (None, [9.0] * 6), (1200, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = vector_search.top_inner_products(table, table.where("vec_id % 50 = 0")).collect()
    whole = np.floor(256 * vectors.astype(float)).astype(int)
    want = set()
    for q in range(0, 900, 50):
        scores = [(-int(whole[q] @ whole[i]), i) for i in range(900) if i != q]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_vector_tree_leaves_out_what_a_bound_excludes():
    vectors = np.random.default_rng(2).integers(-9, 9, size=(2000, 3)).astype(float)
    tree, query = vector_search.KdTree(np.arange(2000), vectors), np.array([3.0, -1.0, 2.0])
    bounds, scores = tree.bounds(query[None])[0], vectors @ query
    best = sorted(((s, i) for i, s in enumerate(scores)), key=lambda b: (-b[0], b[1]))
    assert tree.search(-1, query, bounds, 5) == best[:5]
    assert tree.search(-1, query, bounds, 5, best[2][0]) == [b for b in best[:5] if b[0] >= best[2][0]]
    assert tree.search(-1, query, bounds, 5, best[0][0] + 1) == []


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (45, 50), (45, 45), (7, None)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in got} == {(i, 0) for i in range(31)} | {(40, 40), (45, 40), (50, 40)} and len(got) == 34


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(6)
    texts = list(ODD_TEXTS)
    for _ in range(12):  # chains of copies of copies, a few words changed each time
        text = words(rng, rng.randint(20, 200))
        for _ in range(12):
            texts.append(" ".join(text))
            for _ in range(rng.randint(0, 3)):
                text = [*text]
                text[rng.randrange(len(text))] = words(rng, 1)[0]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_components(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
