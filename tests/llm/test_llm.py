"""Text operators against brute force, round trips and held-out accuracy, on small rows that the tests build."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnscale.llm import bpe, decontaminate, language, license_blocks, near_duplicates, quote_threads, template_removal, token_store, url_rules, winnowing
from learnscale.llm.components import connected_components
from learnscale.llm.queries import multilingual_ranks, tokenizer_file

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Made-up texts with odd contents.
ODD = [None, "", " ", "\n\n", "a", "É", "###", "it's  12  x \n y ", "x" * 70_000, "漢字 \U0001f600 é", "a\x00b\x1cc"]


def made_text(seed: int, n: int) -> str:
    """Invented words, some of them frequent."""
    r = random.Random(seed)
    return " ".join("the" if r.random() < 0.2 else "".join(r.choices("abcdeiouln", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, repeated rows, a null number, and a column that clashes with names used inside."""
    rows = [(i, t, "score") for i, t in enumerate(ODD)] + [(1, "", "score"), (None, "no number", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, unit string")


def test_windows_hit_like_brute_force(spark, odd):
    items = [made_text(k, n) for k, n in enumerate((30, 12, 10, 3))]
    docs = [items[0], "a " + items[1] + " b " + items[3], " ".join(items[0].split()[5:16]), " ".join(items[0].split()[5:14]), made_text(50, 60)]
    bench = spark.createDataFrame([(i, t) for i, t in enumerate([*items, items[2], "", None])], "item_id long, text string")
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = frame.select("doc_id", decontaminate.benchmark_matches(frame, bench).alias("r")).select(
        "doc_id", "r", decontaminate.words_hit(F.col("r.hits")).alias("hit")).collect()
    for row in got:
        words, hit, found = WORD.findall(docs[row.doc_id].lower()), set(), set()
        for i, item in enumerate([*items, items[2]]):
            own = WORD.findall(item.lower())
            size = min(10, len(own))
            for a in range(len(own) - size + 1):
                for b in range(len(words) - size + 1):
                    if own[a:a + size] == words[b:b + size]:
                        hit |= set(range(b, b + size))
                        found.add(str(i))
        assert (row.r.n_words, row.hit, {m["item"] for m in row.r.matches}) == (len(words), len(hit), found)
    longest = next(r for r in got if r.doc_id == 2).r.matches
    assert [(m["item"], m["item_start"], m["start"], m["n_words"]) for m in longest] == [("0", 5, 0, 11)]
    assert decontaminate.remove_contaminated(odd, bench).count() == odd.count()
    assert decontaminate.remove_contaminated(odd.limit(0), bench.limit(0)).count() == 0


def test_blocks_of_a_benchmark_find_what_one_block_finds(spark):
    items = spark.createDataFrame([(i, made_text(i, 25)) for i in range(6)], "item_id long, text string")
    whole, parts = (list(decontaminate.benchmark_blocks(items, block_words=n)) for n in (10 ** 6, 40))
    text = " ".join(made_text(i, 25) for i in (1, 4)).encode()

    def of(blocks):
        return sorted((m["item"], m["start"], m["n_words"]) for b in blocks for m in b.search([text])[0]["matches"])

    assert len(whole) == 1 and len(parts) > 2 and of(whole) == of(parts) == [("1", 0, 25), ("4", 25, 25)]


def test_short_items_are_found_before_unknown_words_and_at_the_end():
    items = [(str(i), t.encode().split()) for i, t in enumerate(("red green blue", "one two", "zebra yak xerus " * 4))]
    block = decontaminate.BenchmarkBlock.of(items)
    found = block.search([b"so one two apples", b"red green blue", b"red green blue one", b"red green", b"one", b"one two"])
    assert [[(m["item"], m["start"], m["n_words"]) for m in r["matches"]] for r in found] == [
        [("1", 1, 2)], [("0", 0, 3)], [("0", 0, 3)], [], [], [("1", 0, 2)]]


@pytest.mark.parametrize("rows", [1 << 20, 3])
def test_repeated_words_are_listed_once(monkeypatch, rows):
    monkeypatch.setattr(decontaminate, "ROWS_AT_ONCE", rows)
    items = [("same", [b"la"] * 800), *((str(i), [b"la"]) for i in range(500)), ("other", made_text(1, 30).encode().split())]
    text = b"la " * 8000 + b"x " + made_text(1, 30).encode()
    found = decontaminate.BenchmarkBlock.of(items).search([text, b"", b"x la"])
    assert [r["hits"] for r in found] == [[{"start": 0, "n_words": 8000}, {"start": 8001, "n_words": 30}], [], [{"start": 1, "n_words": 1}]]
    matches = {m["item"]: (m["item_start"], m["start"], m["n_words"]) for m in found[0]["matches"]}
    assert len(found[0]["matches"]) == len(matches) == 502
    assert (matches["same"], matches["other"], matches["7"]) == ((0, 0, 800), (0, 8001, 30), (0, 0, 1))


def test_a_long_text_is_scored_in_parts(monkeypatch):
    texts = [made_text(1, 500).encode(), b"", made_text(2, 3).encode(), "é".encode()]
    r = np.random.default_rng(1)
    model = language.LanguageModel(["a", "b"], r.normal(size=(language.BUCKETS, 2)).astype(np.float32), np.zeros(2))
    grams, whole = language.trigrams(texts), model.predict(texts)
    monkeypatch.setattr(language, "_LETTERS_AT_ONCE", 7)
    assert all((a == b).all() for a, b in zip(grams, language.trigrams(texts)))
    assert model.predict(texts)[0] == whole[0] and np.allclose(model.predict(texts)[1], whole[1])


def test_language_of_held_out_texts(spark, mid_dir, odd):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").withColumn("test", F.col("doc_id") % 4 == 0)
    model = language.train(docs.where("not test"))
    held_out = docs.where("test")
    right = held_out.select("lang", language.predicted(held_out, model).alias("p")).where("p.lang = lang").count()
    assert right >= 0.97 * held_out.count()
    found = {r.doc_id: r.p for r in odd.select("doc_id", language.predicted(odd, model).alias("p")).collect()}
    assert all(found[i]["lang"] == "und" and found[i]["score"] == 0 for i in (0, 1, 2, 3, 6))
    assert language.keep_identified(odd, model).columns == odd.columns
    nothing = language.train(docs.limit(0))
    assert {r.p["lang"] for r in odd.select(language.predicted(odd, nothing).alias("p")).collect()} == {"und"}


def test_bpe_equals_tiktoken_and_decodes(spark, odd):
    import tiktoken

    ranks = multilingual_ranks()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(r.choices(" \n\t\x85 'asdtlT1²é漢._", k=r.randint(0, 12))) for _ in range(3000)]
    coder = bpe.ByteBpe(ranks)
    for text, ids in zip(texts, coder.encode(texts)):
        assert ids.tolist() == other.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()
    both = odd.select("text", bpe.encoded(odd, ranks).alias("ids"))
    assert all(bytes(x.raw) == (x.text or "").encode() for x in both.select("text", bpe.decoded(both, ranks, "ids").alias("raw")).collect())
    assert all(bytes(x.r.raw) == (x.text or "").encode() and x.r.ids == x.ids
               for x in both.select("text", "ids", bpe.round_trip(both, ranks).alias("r")).collect())


def test_elias_fano_returns_every_number():
    r = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 1), (1, 10 ** 12), (2000, 3), (5000, 10 ** 9)):
        numbers = np.sort(r.integers(0, top, n))
        code = token_store.EliasFano.from_bytes(token_store.EliasFano.of(numbers).to_bytes())
        assert code.select(0, n).tolist() == numbers.tolist()
        for a, b in r.integers(0, n + 1, (30, 2)):
            assert code.select(a, b).tolist() == numbers[a:b].tolist()


def test_token_files_round_trip(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    token_store.write_tokens(odd, str(tmp_path / "tokens"), definition, end_id=2)
    got = token_store.read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    plain = Tokenizer.from_str(definition)
    rows = sorted(odd.collect(), key=lambda x: (x.doc_id is not None, x.doc_id or 0, x.text or ""))
    assert [r.doc for r in got] == [r.doc_id for r in rows]
    assert [r.ids for r in got] == [plain.encode(r.text or "", add_special_tokens=False).ids + [2] for r in rows]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_ids for r in got)])[:-1].tolist()


def test_samples_agree_like_weighted_jaccard():
    a, b = made_text(1, 400), made_text(1, 400).split()
    b[100] = b[250] = "other"
    sets = near_duplicates.shingles([a.encode(), " ".join(b).encode()], {b"the": 1.0})
    exact = near_duplicates.similarities(*sets)[0, 1]
    drawn = near_duplicates.samples(*sets)
    assert 0.9 < exact < 1 and abs((drawn[0] == drawn[1]).mean() - exact) < 0.2


def test_near_copies_share_a_class(spark, odd):
    base = [made_text(k, 200) for k in range(8)]
    edited = [t.replace(" ", " ", 1).rsplit(" ", 4)[0] + " new end of it" for t in base[:4]]
    rows = spark.createDataFrame(list(enumerate(base + edited + base[:2] + ["x", None, None])), "doc_id long, text string")
    rows = rows.union(rows.where("doc_id = 0"))
    found = {}
    for r in near_duplicates.near_duplicate_classes(rows).collect():
        found.setdefault(bytes(r["class"]), set()).add(r.doc_id)
    assert sorted(map(sorted, found.values())) == [[0, 8, 12], [1, 9, 13], [2, 10], [3, 11], [4], [5], [6], [7], [14]]
    assert sorted(r.doc_id for r in near_duplicates.keep_one_of_each(rows).collect()) == [*range(8), 14, 15, 16]
    assert near_duplicates.keep_one_of_each(odd).columns == odd.columns
    assert near_duplicates.keep_one_of_each(odd.limit(0)).count() == 0


def test_similarities_like_brute_force():
    texts = [made_text(1, 40), made_text(1, 50), made_text(2, 30), "a b " * 20, "a b " * 13, "a b " * 13 + made_text(1, 40), "one"]
    owner, shingle, weight = near_duplicates.shingles([t.encode() for t in texts], {b"the": 1.0, b"a": 1.1})
    sets = [dict(zip(shingle[owner == i].tolist(), weight[owner == i].tolist())) for i in range(len(texts))]
    want = [[sum(min(a.get(s, 0), b.get(s, 0)) for s in a | b) / sum(max(a.get(s, 0), b.get(s, 0)) for s in a | b) for b in sets] for a in sets]
    assert np.allclose(near_duplicates.similarities(owner, shingle, weight), want, atol=1e-6)


@pytest.mark.parametrize("block", [1000, 7])
def test_every_pair_of_a_bucket_is_compared(spark, monkeypatch, block):
    """Copies of a lost original, each edited in one to ten places, so that only some pairs are alike."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    original, r, texts = made_text(7, 150).split(), random.Random(3), []
    for i in range(60):
        own = list(original)
        for k in r.sample(range(150), r.randint(1, 10)):
            own[k] = f"edit{i}x{k}"
        texts.append(" ".join(own))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = near_duplicates.shingles([t.encode() for t in texts], near_duplicates.common_words(docs))
    drawn, alike = near_duplicates.samples(*sets).reshape(60, near_duplicates.BANDS, -1), near_duplicates.similarities(*sets) >= 0.8
    want = list(range(60))
    for a in range(60):
        for b in range(a):
            if alike[a, b] and (drawn[a] == drawn[b]).all(axis=1).any():
                want = [want[b] if x == want[a] else x for x in want]
    found = {}
    for row in near_duplicates.near_duplicate_classes(docs).collect():
        found.setdefault(bytes(row["class"]), set()).add(row.doc_id)
    assert sorted(map(sorted, found.values())) == sorted([i for i in range(60) if want[i] == x] for x in set(want))


def test_large_buckets_do_not_need_all_texts_again(spark, monkeypatch):
    """The texts are made-up words with one edit each."""
    texts = [made_text(7, 100) + f" edit{i}" for i in range(40)] + [made_text(i, 100) for i in range(100, 140)]

    def texts_read(block: int) -> int:
        monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
        read = spark.sparkContext.accumulator(0)

        def look(text):
            read.add(1)
            return text

        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        seen = docs.select("doc_id", F.udf(look)("text").alias("text"))
        assert near_duplicates.near_duplicate_classes(seen, threshold=0.99).count() == 80
        return read.value

    assert texts_read(7) == texts_read(1000)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 20)] + [(300, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(20)}}


def test_winnowing_like_brute_force(spark, odd):
    texts = [made_text(1, 60), made_text(2, 9), "a b", "the the the the the the the the the the the the the the", ""]
    rows = winnowing.add_fingerprint(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), "text", "fp")
    every = winnowing.add_fingerprint(rows, "text", "runs", window=1)
    for r in every.collect():
        runs = [((x >> 32), (1 << 31) - 1 - (x & 0xFFFFFFFF)) for x in r.runs]
        windows = [runs[max(0, i - 7):i + 1] for i in range(len(runs) + 7)] if runs else []
        kept = dict.fromkeys(min(w, key=lambda x: (x[0], -x[1])) for w in windows)
        assert [((x >> 32), (1 << 31) - 1 - (x & 0xFFFFFFFF)) for x in r.fp] == list(kept)
    short = [r.fp for r in winnowing.add_fingerprint(spark.createDataFrame(
        [("one two three four five six seven eight",), ("one two three four five other words now",)], "text string"), "text", "fp").collect()]
    assert short[0][0] == short[1][0]
    assert winnowing.add_fingerprint(odd, "text", "fp").count() == odd.count()


def test_next_row_wraps_around(spark):
    ids = random.Random(4).sample(range(-50, 10_000), 700) + [10 ** 12]
    rows = spark.createDataFrame([(i, str(i)) for i in ids], "k long, text string")
    order = sorted(ids, reverse=True)
    got = {r.k: int(r.next.text) for r in winnowing.with_next(rows, "k", ["text"], per_range=3).collect()}
    assert got == dict(zip(order, [*order[1:], order[0]]))


def test_notices_and_phrases(spark, odd):
    """Made-up texts with notices, against a search of every block for every template."""
    mit = next(t for t, label in license_blocks.TEMPLATES.items() if label == "mit" and len(t) > 99)
    texts = ["Licensed under the Apache License, Version 2.0.", "Under License the Apache version 2.0 licensed it", "the version 2 under it",
             "Released under the MIT License. Licensed under the Apache License, Version 2.0", "Licensed under CC BY-SA 4.0", "cc by 4.0 nc licensed under",
             "This work is licensed under a Creative Commons\n * Attribution 4.0 International License", made_text(1, 50) + "\n" + mit.replace(" ", "\n", 9) + made_text(2, 50),
             mit[:len(mit) // 2], "licensed " + made_text(3, 30) + " under the apache license version 2 0", "x CC  by\ncc-by all rights reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for r in license_blocks.template_matches(docs, "doc_id").collect():
        got.setdefault(r.doc_id, {})[r.label] = r.containment
    templates = [(label, WORD.findall(t.lower())) for t, label in license_blocks.TEMPLATES.items()]
    for i, text in enumerate(texts):
        words, want = WORD.findall(text.lower()), {}
        for label, template in templates:
            own, length = set(template), -(-len(template) * 5 // 4)
            others = [own - set(t) for name, t in templates if name != label and len(own & set(t)) >= 0.8 * len(own) and own - set(t)]
            for k in range(max(1, len(words) - length + 1)):
                block = set(words[k:k + length])
                if len(own & block) >= 0.8 * len(own) and all(block & o for o in others):
                    want[label] = max(want.get(label, 0), len(own & block) / len(own))
        assert got.get(i, {}) == pytest.approx(want), text
    assert [set(got.get(i, {})) for i in (3, 4, 5, 6, 7, 8, 9)] == [{"mit", "apache-2.0"}, {"cc-by-sa-4.0"}, {"cc-by-nc-4.0"}, {"cc-by-4.0"}, {"mit"}, set(), {"apache-2.0"}]
    places = docs.select("doc_id", license_blocks.phrase_places(license_blocks.words_column(F.col("text"))).alias("p")).where("doc_id = 10").first().p
    assert sorted((p.start, p.label) for p in places) == [(1, "cc-by"), (3, "cc-by"), (5, "reserved")]
    assert license_blocks.template_matches(odd, "doc_id").count() == 0
    assert license_blocks.template_matches(docs, "doc_id", templates={}).count() == 0


def test_urls(spark):
    urls = ["https://WWW.Example.com/en/1?x=/de/", "http://a.example.com/en/2", "http://b.net/es/3#t", "x.com/en/", None, "http://badexample.com/en/", "http://q.org"]
    frame = spark.createDataFrame(list(enumerate(urls)), "i int, url string")
    host, path = url_rules.host(F.col("url")), url_rules.path(F.col("url"))
    got = frame.select(host.alias("h"), path.alias("p"), url_rules.domain_rule(host, path)["rule"].alias("r")).collect()
    assert [tuple(x) for x in got] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("a.example.com", "/en/2", "example.com/en/"), ("b.net", "/es/3", "net/es/"),
        ("", "", None), ("", "", None), ("badexample.com", "/en/", "com/"), ("q.org", "", None)]


def test_mined_rules_match_whole_combinations(spark):
    rows = [(["a", "b"], "block")] * 8 + [(["a", "c"], "allow")] * 8 + [(["b", "c"], "allow")] * 8
    rules = url_rules.mine_rules(spark.createDataFrame(rows, "parts array<string>, verdict string"), min_support=0.1, min_confidence=0.9)
    urls = spark.createDataFrame([(1, ["a", "b", "z"]), (2, ["b", "c"]), (3, ["z"]), (4, [])], "id int, parts array<string>")
    assert {r.id: r.verdict for r in url_rules.match_rules(urls, rules, "id").collect()} == {1: "block", 2: "allow"}
    assert url_rules.mine_rules(spark.createDataFrame([], "parts array<string>, verdict string")).count() == 0


def test_page_text(spark):
    """Made-up pages of one site: a box without a telling name stands on each of them."""
    box = "<div><div>Free shipping this week</div></div>"
    pages = [(i, "s", f"<body><nav>m</nav>{box}<div>Story {i} &amp;  more<br>here</div><p>End {i}<p>of {i}") for i in range(8)] + [(8, None, None), (9, "t", "")]
    got = {r.i: r.text for r in template_removal.extract_main_text(spark.createDataFrame(pages, "i int, host string, html string")).collect()}
    assert got == {**{i: f"Story {i} & more here\nEnd {i}\nof {i}" for i in range(8)}, 8: "", 9: ""}
    page = ("<header><h1>Site</h1></header><main><header><h1>Title</h1></header><p>One<p>Two <b>bold</b><ul><li>a<li>b</ul>"
            "<div class='comments'><p>first!</div><form>mail</form></main><aside>s</aside>")
    assert template_removal.main_text(page) == "Title\nOne\nTwo bold\na\nb"


@pytest.mark.parametrize("name", ["content has-sidebar", "layout with-sidebar", "post-content no-comments", "page-with-menu", "sidebar-left", "comments-open post"])
def test_class_names_keep_the_article(name):
    """Made-up pages whose wrapper names a box that stands elsewhere."""
    story = "<h1>Title</h1><p>Story</p><div class='comments'><p>first!</p></div><div class='sidebar'><p>links</p></div>"
    assert template_removal.main_text(f"<body><div class='{name}'>{story}</div>") == "Title\nStory"
    assert template_removal.main_text(f"<body><div id='{name}'><article>{story}</article></div><p>other</p>") == "Title\nStory"
    assert template_removal.main_text("<div class='ad'><h1>Buy</h1><p>now</p></div><div class='menu'><p>a</p></div>") == ""


def test_copies_of_an_article_are_no_template(spark):
    """Made-up pages of one site: a story under ten addresses, six others, and a notice on all of them."""
    page = "<body><div><div>Call us any time</div></div><div><h1>{0}</h1><div><p>{0} begins here.</p><p>{0} ends.</p></div><span>{1}</span></div>"
    rows = [(i, "s", page.format("A long story" if i < 10 else f"Story {i}", i)) for i in range(16)] + [(16, "s", None), (17, None, page.format("x", 1))] * 2
    got = template_removal.extract_main_text(spark.createDataFrame(rows, "i int, host string, html string")).collect()
    assert sorted((r.i, r.text) for r in got if r.i < 16) == [
        (i, "{0}\n{0} begins here.\n{0} ends.\n{1}".format("A long story" if i < 10 else f"Story {i}", i)) for i in range(16)]
    assert [r.text for r in got if r.i == 16] == ["", ""] and all(r.text.startswith("Call us") for r in got if r.i == 17)


def test_quotes_lead_to_threads(spark):
    """Made-up mails: whole and partial quotes, a missing message between, equal openings, rows given twice and without a number."""
    mails = [(1, "Shall we meet?\n\nI have time on Friday."), (2, "Yes.\n\nOn Monday Ann wrote:\n> shall  we meet?\n>\n> I have time on Friday."),
             (3, "Good\n> Yes.\n>\n> > Shall we meet?\n> > \n> > I have time on Friday."), (4, "Unrelated"), (5, None), (6, "> gone\nhello"),
             (7, "Which one?\n> I have time on Friday."), (8, "late\n> lost mail\n> > Which one?"), (9, "Shall we meet?"), (10, "No\n> Shall we meet?"),
             (10, "No\n> Shall we meet?"), (None, "x\n> Unrelated")]
    links = quote_threads.link_quotes(spark.createDataFrame(mails, "id long, text string"), "id")
    rows = quote_threads.conversations(links).collect()
    assert sorted((r.id, r.parent, r.thread, r.depth, r.text) for r in rows if r.id) == [
        (1, None, 1, 0, "Shall we meet?\n\nI have time on Friday."), (2, 1, 1, 1, "Yes."), (3, 2, 1, 2, "Good"), (4, None, 4, 0, "Unrelated"),
        (5, None, 5, 0, ""), (6, None, 6, 0, "hello"), (7, 1, 1, 1, "Which one?"), (8, 7, 1, 2, "late"), (9, None, 9, 0, "Shall we meet?"),
        (10, 9, 9, 1, "No"), (10, 9, 9, 1, "No")]
    assert [(r.parent, r.text) for r in rows if r.id is None] == [(None, "x")]
    assert quote_threads.conversations(quote_threads.link_quotes(spark.createDataFrame([], "id long, text string"), "id")).count() == 0


def test_common_passages_lead_to_the_latest_message(spark, monkeypatch):
    """Made-up mails: the same greeting opens many threads, and every reply quotes the one before it."""
    monkeypatch.setattr(quote_threads, "_PER_RANGE", 7)
    mails = [(i, "Good morning" if i % 3 == 0 else f"answer {i}\n> Good morning") for i in range(1, 100)]
    got = quote_threads.link_quotes(spark.createDataFrame(mails, "id long, text string"), "id").collect()
    assert {r.id: r.parent for r in got} == {i: None if i % 3 == 0 or i < 3 else i - i % 3 for i in range(1, 100)}


def test_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, small_dir).collect()
    assert out and all(r.round_trip for r in out) and len(out) > 150
    assert os.environ["TOKENIZER_DIR"]
