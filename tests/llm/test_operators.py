"""Every corpus operator against a brute-force version on small rows that the
tests make up, with odd rows among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.llm import language, line_dedup, repeats, simhash, urls
from clickwise.llm.contamination import find_contamination
from clickwise.llm.language import label_languages, train_languages
from clickwise.llm.line_dedup import deduplicate_lines, within_edits
from clickwise.llm.main_text import best_path, extract_main_text, text_under
from clickwise.llm.packing import pack_documents, pack_sizes
from clickwise.llm.quality import judge_quality
from clickwise.llm.urls import build_cascade, judge_urls

WORDS = "the of and to in river stone cloud paper seven green light under walks slowly".split()


def _text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "."]) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: null, empty, blank, short, very long, repeated rows and
    columns named like those that the operators add."""
    rng = random.Random(5)
    base = [_text(rng, 60) for _ in range(6)]
    rows = [(i, t) for i, t in enumerate([None, "", " \n\t", "one", "é ü", *base, base[0], base[1] + " more", "a" * 5000, "x y " * 20_000])]
    rows += [(3, "one"), (None, base[2])]
    return spark.createDataFrame([(*r, "old", 1, "old") for r in rows], "doc_id bigint, text string, fingerprint string, kept int, lang_pred string")


def _empty(df):
    return df.where("false")


def _tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_packing_is_an_exact_round_trip(spark, odd):
    from tokenizers import Tokenizer

    path = _tokenizer()
    plain = Tokenizer.from_file(path)
    docs = odd.where("doc_id is not null").dropDuplicates(["doc_id"]).union(odd.limit(1).selectExpr("100L", "'a  b \\n  c   d '", "''", "1", "''"))
    pieces, sequences = {}, Counter()
    for r in pack_documents(docs, path, capacity=256).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids), r.length, r.doc_tokens))
        assert r.offset + r.length <= 256 and len(r.ids) == 4 * r.length
        sequences[r.sequence_id] += r.length
    for doc in docs.collect():
        own = sorted(pieces[doc.doc_id])
        ids = plain.encode(doc.text or "", add_special_tokens=False).ids + [1]
        assert b"".join(p[1] for p in own) == np.array(ids, "<u4").tobytes()
        assert {p[3] for p in own} == {len(ids)}
    assert all(n & (n - 1) == 0 for n in sequences.values())
    assert pack_documents(_empty(odd), path).count() == 0


def test_packed_windows_are_full():
    rng = random.Random(1)
    sizes = [rng.randint(1, 900) for _ in range(400)] + [5000]
    full, left = pack_sizes(sizes, 1000, last=False)
    assert all(sum(p[2] for p in w) == 1000 for w in full) and sum(p[2] for p in left) < 1000
    assert sum(p[2] for w in full for p in w) + sum(p[2] for p in left) == sum(sizes)


def test_main_text_follows_the_host(spark):
    # Made-up pages.
    page = '<html><head><title>T</title></head><body><nav>menu</nav><div class="ad-1">buy</div><div class="post {n}"><h1>Head {n}</h1><p>One &amp; two<br>three &#233;</div>{rest}</body></html>'
    rows = [(i, f"http://h.org/{i}", page.format(n=i, rest="<footer>f</footer>" + "<div class='comments'>" + "long comment " * 30 + "</div>")) for i in range(5)]
    rows += [(5, "http://h.org/5", page.format(n=5, rest="<div class=teaser><p>" + "other long text " * 20 + "</div>")), (6, None, None), (7, "x", ""), (8, "http://o.org", "plain <b>text")]
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id int, url string, html string, main_text string")
    got = {r.page_id: r.main_text for r in extract_main_text(pages).collect()}
    assert got == {**{i: f"Head {i}\nOne & two three é" for i in range(6)}, 6: "", 7: "", 8: "plain text"}
    assert extract_main_text(_empty(pages)).count() == 0


def test_main_text_keeps_all_parts_of_an_article():
    # Made-up pages.
    long = "long text " * 30
    for page, want in (
        (f"<body><div>x</div><article><h1>T</h1><section>{long}</section></article>", ["T", long.strip()]),
        (f"<body><article><div class=a>{long}</div><div class=b>{long}end</div></article>", [long.strip(), long + "end"]),
        (f"<body><div class=top>x</div><div class=post><h1>T</h1><div class=text>{long}</div></div>", ["T", long.strip()]),
        (f"<body><div class=page><div class=a>{long}</div><div class=b>{long}end</div></div>", [long.strip(), long + "end"]),
    ):
        assert text_under(page, best_path(page)).split("\n") == want


def test_main_text_survives_unlucky_names():
    # Made-up pages.
    long = "long text " * 30
    for page, want in (
        (f"<body class=has-sidebar><article class='post has-sidebar no-comments'><h1>T</h1><p>{long}</article><div class=sidebar>x</div>", ["T", long.strip()]),
        (f"<body><form action=/><nav>menu</nav><div class=content><p>{long}</div></form><footer>f</footer>", [long.strip()]),
        (f"<body><form><input><div class=widget-page><h1>T</h1><p>{long}<div class=comments>no</div></div></form><p>end", ["T", long.strip()]),
        (f"<article><p class=advert>buy<p>{long}<p class='cookie-notice'>ok?</p><ul><li class=ad>buy<li>one</ul><h2 class=related>more</h2>end</article>", [long.strip(), "one", "end"]),
        ("<body><nav>menu</nav><footer>f</footer>", [""]),
    ):
        assert text_under(page, best_path(page)).split("\n") == want


def test_columns_with_clashing_names_stay(spark):
    pages = spark.createDataFrame([("http://h.org", "<p>x", 1, 2, 3)], "url string, html string, host int, page int, main_path int")
    (row,) = extract_main_text(pages).collect()
    assert (row.host, row.page, row.main_path, row.main_text) == (1, 2, 3, "x")
    (row,) = judge_quality(spark.createDataFrame([("a b", 1, 2)], "text string, _words int, _lines int")).collect()
    assert (row["_words"], row["_lines"], row.n_words) == (1, 2, 2)


def test_unclosed_elements_keep_the_text_behind_them():
    # Made-up pages.
    for page, want in (
        ("<html><head><title>x</title><meta charset=utf-8><body><article><p>one<p>two</article>", "one\ntwo"),
        ("<head><title>x</title><article><p>one<p>two</article>", "one\ntwo"),
        ("<article><p>one <svg width='1'/><p>two<svg><svg>x</svg>y</svg></article>", "one\ntwo"),
        ("<article><p>one<button><p>two<select><p>three<button>x</button></article>", "one\ntwo\nthree"),
        ("<article><p>one<script>x<p>two</article>", "one"),
    ):
        assert text_under(page, best_path(page)) == want


def _kept(docs, length):
    seen, out = set(), {}
    for i, t in docs:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p : p + length] in seen:
                gone[p : p + length] = b"\1" * length
            seen.add(data[p : p + length])
        out[i] = hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
    return out


@pytest.mark.parametrize("group", [20_000, 1])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "MAX_GROUP", group)
    rng = random.Random(3)
    parts = [_text(rng, 40) for _ in range(6)] + ["ab" * 120, "é" * 90, "a" * 130]
    rows = [(i, "".join(rng.choice(parts)[rng.randint(0, 30) :] for _ in range(rng.randint(0, 4)))) for i in range(60)] + [(60, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(5)
    got = {r.doc_id: r.kept_sha256 for r in repeats.remove_repeats(docs).collect()}
    assert got == _kept(rows, 100)


def test_repeated_bytes_of_odd_rows(spark, odd):
    assert repeats.remove_repeats(odd).count() == odd.count()
    assert repeats.remove_repeats(_empty(odd)).count() == 0


def test_quality_counts_match_brute_force(spark, odd):
    for r in judge_quality(odd).collect():
        t = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.kept and r.base_failed)
    assert judge_quality(_empty(odd)).count() == 0


@pytest.mark.parametrize("block", [50_000, 3])
def test_simhash_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "MAX_BLOCK", block)
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = [c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(12)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in set(signed)], "fingerprint bigint")
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 3:
                parent[find(a)] = find(b)
    linked = {v: v for v in signed}

    def root(v):
        while linked[v] != v:
            v = linked[v]
        return v

    for e in simhash.link_fingerprints(prints).collect():
        assert ((e.a ^ e.b) & (1 << 64) - 1).bit_count() <= 3
        linked[root(e.a)] = root(e.b)
    pairs = {(find(u), root(s)) for u, s in zip(values, signed)}
    assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})


def test_simhash_of_odd_rows(spark, odd):
    groups = simhash.group_near_duplicates(odd).collect()
    by_id = {r.doc_id: r for r in groups}
    assert len(groups) == odd.count()
    assert by_id[0].fingerprint == by_id[1].fingerprint == by_id[2].fingerprint == 0 and by_id[2].component_id == 0
    assert by_id[11].component_id == by_id[5].component_id == 5
    assert simhash.group_near_duplicates(_empty(odd)).count() == 0


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 4])
def test_edit_distance_within_a_band(spark, most):
    rng, pairs = random.Random(most), []
    for _ in range(400):
        a = "".join(rng.choice("abü😀") for _ in range(rng.randint(1, 12)))
        b = list(a)
        for _ in range(rng.randint(0, most + 2)):
            i = rng.randrange(len(b) + 1)
            b[i : i + rng.randint(0, 1)] = rng.choice(["", "a", "b", "😀"])
        pairs.append((a, "".join(b) or "a"))
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", within_edits(F.col("a"), F.col("b"), most).alias("near")).collect()
    assert [r.near for r in got] == [_edits(r.a, r.b) <= most for r in got]
    assert len({r.near for r in got}) == 2


@pytest.mark.parametrize("most_pairs", [line_dedup.MAX_PAIRS, 12])
def test_line_dedup_matches_brute_force(spark, odd, monkeypatch, most_pairs):
    monkeypatch.setattr(line_dedup, "MAX_PAIRS", most_pairs)
    rng = random.Random(6)
    lines = [_text(rng, 6)[:34] for _ in range(8)]

    def changed(line):
        for _ in range(rng.randint(0, 4)):
            i = rng.randrange(len(line))
            line = line[:i] + rng.choice(["", "q", line[i] + "z"]) + line[i + 1 :]
        return line

    def alike(a, b):
        shorter = min(len(a), len(b))
        return shorter >= 9 and re.sub("[^0-9]", "", a) == re.sub("[^0-9]", "", b) and _edits(a, b) <= min(2, shorter // 9)

    short = ["on 2023-01-05", "on 2023-02-06", "Price: 100 EUR", "Price: 250 EUR", "Prices: 100 EUR", "short", "shirt", "", " \t", "今日は雨です。", "今日は雪です。", "twelve chars", "twelve chart"]
    rows = [(i, "\n".join([*(changed(rng.choice(lines)) for _ in range(3)), *rng.sample(short, 3)])) for i in range(40)]
    earlier, want = [], {}
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            if not line.strip() or not any(line == e or alike(line, e) for e in earlier):
                kept.append(line)
            earlier.append(line)
        want[i] = "\n".join(kept)
    got = deduplicate_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert deduplicate_lines(odd).count() == odd.count() and deduplicate_lines(_empty(odd)).count() == 0


def test_lines_with_a_common_opening(spark):
    rng = random.Random(3)
    # Made-up lines; few are near another one.
    lines = ["The committee met again and decided to " + "".join(rng.choice("abcdefgh ") for _ in range(25)) for _ in range(3000)]
    lines += [line[:-3] + "xyz"[:2] + line[-1] for line in lines[:20]]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")
    found = {r.doc_id for r in deduplicate_lines(docs).where("n_removed_lines > 0").collect()}
    assert found == set(range(3000, 3020))


def test_unshared_segments_go_before_the_shuffle(spark, monkeypatch):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("key"), "id")
    few = line_dedup._with_likely_key(rows, rows.where("id < 500").select("key"))
    assert few.where("id < 500").count() == 500 and few.count() < 600
    # Made-up lines.
    lines = ["the harbour opened at noon", "the harbour opens at noon", "nobody came to the market", "rain fell over the old town"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")
    monkeypatch.setattr(line_dedup, "MAX_SHARED_KEYS", 0)
    assert [r.doc_id for r in deduplicate_lines(docs).where("n_removed_lines > 0").collect()] == [1]


def test_contamination_finds_new_parameters(spark, odd):
    # A made-up question and variants of it.
    item = "A train leaves Boston at 40 mph and another train leaves Denver at 60 mph so when do the two of them meet on the way from Boston"
    other = item.replace("Boston", "Lisbon").replace("40", "75")
    mixed = item.replace("Boston at", "Lisbon at").replace("40", "75")  # one name, two values
    rng = random.Random(7)
    texts = {1: item, 2: _text(rng, 30) + ". " + other + " " + _text(rng, 30), 3: _text(rng, 90), 4: mixed, 5: None, 6: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "short")], "item_id int, text string")
    assert {(r.doc_id, r.item_id, r.verbatim) for r in find_contamination(docs, benchmark).collect()} == {(1, 9, True), (2, 9, False)}
    assert find_contamination(odd, benchmark).count() == 0 and find_contamination(docs, _empty(benchmark)).count() == 0


def test_contamination_survives_other_word_counts(spark):
    # Made-up questions and variants of them.
    item = "A farmer gives Anna twelve red apples and she then puts half of them away so how many apples does Anna still have left over today"
    long_item = " ".join(f"{a}{b}" for a in "bcdfghjk" for b in ("an", "el", "ir", "os", "um", "ay", "ek"))
    texts = {
        1: item.replace("apples and", "apples now and"), 2: item.replace("then puts", "puts"), 3: item.replace("Anna", "Mary Ann"),
        4: "He said " + " ".join(long_item.split()[15:40]) + " and left", 5: " ".join(long_item.split()[15:27]),
        6: item + " Answer follows",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, item), (2, long_item)], "item_id int, text string")
    got = {(r.doc_id, r.item_id, r.verbatim) for r in find_contamination(docs, benchmark).collect()}
    assert got == {(1, 1, True), (2, 1, True), (3, 1, False), (4, 2, True), (6, 1, True)}


def test_contamination_finds_items_without_a_window(spark):
    # Made-up questions.
    items = {1: "What is 12 * 7 ?", 2: "Who wrote Hamlet?", 3: "What is the capital of France?", 4: "Add 3 Tom 4 Ann 5 Bob 6 Eve 7 Kim 8 Joe 9", 5: "", 6: None}
    texts = {
        1: "Now solve this: What is 12 * 7 ? It is easy", 2: "what is 12 + 7 ?", 3: "the question Who wrote Hamlet? was asked",
        4: "they asked What is the capital of Spain? again", 5: "see Add 3 Tom 4 Ann 5 Bob 6 Eve 7 Kim 8 Joe 9 there", 6: "nothing", 7: None,
    }
    found = find_contamination(spark.createDataFrame(list(texts.items()), "doc_id int, text string"), spark.createDataFrame(list(items.items()), "item_id int, text string"))
    assert {(r.doc_id, r.item_id, r.coverage, r.verbatim) for r in found.collect()} == {(1, 1, 1.0, True), (3, 2, 1.0, True), (4, 3, 1.0, False), (5, 4, 1.0, True)}


def test_very_short_items_are_found_as_whole_lines(spark):
    # Made-up items and texts.
    texts = {1: "We went to Paris in May.", 2: "Paris", 3: "The answer:\n paris. \nand more", 4: "Yes Paris", 5: "yes, it is"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    items = spark.createDataFrame([(1, "Paris"), (2, "Yes"), (3, "the")], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()} == {(2, 1), (3, 1)}


@pytest.mark.parametrize("limit", [1 << 26, 200])
def test_many_rules_take_several_cascades(spark, monkeypatch, limit):
    monkeypatch.setattr(urls, "MAX_FILTER_BITS", limit)
    rules = [(f"h{i}.org", path, "block" if i % 3 else "allow") for i in range(12) for path in ("/", "/a/")] + [("org", "/", "allow")]
    wanted = {(i, path): (f"h{i}.org{path}" if i < 12 else "org/") for i in range(15) for path in ("/", "/a/")}
    pages = spark.createDataFrame([(i, path, f"http://x.h{i}.org{path}z") for i, path in wanted], "i int, p string, url string")
    rows = judge_urls(pages, rules).collect()
    assert {(r.i, r.p): r.rule for r in rows} == {(i, p): rule if i < 12 and p == "/a/" else rule for (i, p), rule in wanted.items()}
    assert all(r.verdict == ("block" if r.i < 12 and r.i % 3 else "allow") for r in rows)


def test_url_rules(spark):
    urls = {
        1: "http://A.Example.org/es/x?q#f", 2: "https://example.org/en/12", 3: "http://example.org/en/2", 4: "http://org", 5: None, 6: "no scheme",
        7: "http://b.com/fr/1", 8: "http://notexample.org/es/", 9: "http://x.net?u=http://example.org/es/",
        10: "http://a\nexample.org/es/",
    }
    pages = spark.createDataFrame([(*u, "old") for u in urls.items()], "page_id int, url string, host string")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, default="none").collect()}
    assert got[1] == ("a.example.org", "/es/x", "example.org/es/", "block") and got[2][2:] == ("example.org/en/1", "block")
    assert got[3][2:] == got[8][2:] == ("org/", "allow") and got[7][2:] == ("com/fr/", "allow")
    assert got[10][2:] == ("org/", "allow")
    assert got[4] == ("org", "", None, "none") and got[5] == got[6] == ("", "", None, "none") and got[9] == ("x.net", "", None, "none")
    assert judge_urls(_empty(pages), rules).count() == 0


def test_cascade_is_exact_over_its_universe(spark, monkeypatch):
    monkeypatch.setattr(urls, "BITS_PER_KEY", 8)
    monkeypatch.setattr(urls, "MIN_FILTER_BITS", 64)
    universe = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    cascade = build_cascade(universe.where("cast(key as int) % 7 = 0"), universe)
    assert len(cascade.levels) > 1 and all((str(i) in cascade) == (i % 7 == 0) for i in range(3000))


def test_languages_and_mixed_spans(spark, odd):
    rng = random.Random(8)
    # Made-up languages; the third has a script of its own.
    parts = {"aa": ["tion", "ing", "the", "er"], "bb": ["sch", "ung", "keit", "zu"], "cc": ["при", "вет", "ой"]}

    def speak(lang, n):
        return " ".join("".join(rng.choice(parts[lang]) for _ in range(2)) for _ in range(n))

    rows = [(speak(lang, 30), lang) for lang in parts for _ in range(30)] + [(None, "aa"), ("no label", None)]
    model = train_languages(spark.createDataFrame(rows, "text string, lang string"))
    mixed = speak("aa", 12) + " " + speak("bb", 20)
    tests = [(speak(lang, 8), lang) for lang in parts for _ in range(10)] + [(mixed, "bb"), (None, "und"), ("12 !", "und")]
    got = label_languages(spark.createDataFrame(tests, "text string, want string"), model).collect()
    assert all(r.lang_pred == r.want and 0 <= r.lang_score <= 1 for r in got)
    spans = got[-3].lang_spans
    assert [s.lang for s in spans] == ["aa", "bb"] and mixed[spans[0].begin : spans[0].end].count(" ") == 11
    assert label_languages(odd, model).count() == odd.count()
    assert label_languages(odd, train_languages(_empty(spark.createDataFrame(rows, "text string, lang string")))).count() == odd.count()


def test_any_number_of_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_CELLS", 1 << 16)
    names = "abcdefghijklmnopqrstuvwxyz"
    rows = [(f"{a}{b}{a} {b}{a}{a}{b} {a}{a}", a + b) for a in names for b in "xyz"]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = train_languages(docs)
    assert model.weights.size <= 1 << 16 and len(model.languages) == 78
    found = label_languages(docs, model).collect()
    assert sum(r.lang_pred == r.lang for r in found) > 60


def test_unknown_scripts_count_for_no_language(spark):
    import corpus_pipeline

    # Made-up documents; none of the labelled ones is in Cyrillic.
    rows = [(i, f"the stone under the bridge {i}", "en") for i in range(20)] + [(i, f"der Stein unter der Bruecke {i}", "de") for i in range(20, 40)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    new = spark.createDataFrame([(100, "камень под мостом", None), (101, "the stone мост under the bridge", None)], docs.schema)
    got = {r.doc_id: r for r in label_languages(new, train_languages(docs)).collect()}
    assert (got[100].lang_score, got[100].lang_known) == (0, 0) and got[101].lang_pred == "en" and 0.8 < got[101].lang_score < 1
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs.union(new), "").collect()}
    assert kept == {*range(40), 101}
