"""Ranked search, similar sets and source wording against brute-force versions,
on small rows that the tests make up, with odd rows among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickwise.llm import search, similar_sets
from clickwise.llm.components import connected_components
from clickwise.llm.divergence import source_divergence
from clickwise.llm.search import search_documents
from clickwise.llm.similar_sets import group_similar_sets, shingle_set, signatures, sketch
from clickwise.session import materialize

WORDS = "the of and to in river Stone cloud paper seven green light under walks slowly Été 12 x9".split()


def _text(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", ", ", "\n", "-"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents with null, empty, blank, short, very long and repeated rows."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "ÉTÉ é", "one", "x y " * 20_000, *[_text(rng, rng.choice([3, 20, 60, 200])) for _ in range(150)]]
    copies = [t.replace("river", "sea", 1) for t in texts[-60:]] + texts[-20:]
    found = [(i, t, rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "ä", None, ""])) for i, t in enumerate(texts + copies)]
    return [*found, (None, texts[-1], "en", "a"), found[20]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "old") for r in rows], "doc_id bigint, text string, lang string, source string, n int, node string").repartition(5)


# Ranked search


def _ranked(rows: list, items: dict) -> dict:
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return pattern.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    counts = [(r[0], Counter(terms(r[1]))) for r in rows]
    counts = [(d, c) for d, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = {}
    for item, text in items.items():
        scored = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, doc is None, doc))
        found[item] = [(rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:10], 1)]
    return {k: v for k, v in found.items() if v}


@pytest.mark.parametrize(("leaf", "entries", "items_a_pass"), [(32, 2_000_000, 2_000), (2, 150, 3)])
def test_ranked_search_matches_brute_force(spark, rows, docs, monkeypatch, leaf, entries, items_a_pass):
    monkeypatch.setattr(search, "LEAF_DOCUMENTS", leaf)
    monkeypatch.setattr(search, "TREE_ENTRIES", entries)
    monkeypatch.setattr(search, "PASS_ITEMS", items_a_pass)
    items = {1: "River river, stone", 2: "x9 12 SEA", 3: "nowhere", 4: None, 5: "", 6: "one", None: "the of été", 8: rows[40][1]}
    table = spark.createDataFrame([*items.items(), (1, "River river, stone")], "item_id int, text string")
    found = defaultdict(list)
    for r in sorted(search_documents(docs, table).collect(), key=lambda r: r["rank"]):
        found[r.item_id].append((r["rank"], r.doc_id, r.score))
    assert found == _ranked(rows, items)


def test_ranked_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "river")], "item_id int, text string")
    assert search_documents(docs.where("false"), items).count() == 0
    assert search_documents(docs, items.where("false")).count() == 0


def test_bounds_of_balls_hold_and_prune():
    rng = np.random.default_rng(1)
    # Ten subjects with terms of their own, so that balls differ.
    parts = [np.unique(i % 10 * 20 + rng.integers(0, 20, 12)) for i in range(600)]
    sizes = np.array(list(map(len, parts)))
    rows = search.Rows(np.append(0, np.cumsum(sizes)[:-1]), np.concatenate(parts), rng.integers(1, 10**6, sizes.sum()).astype(float))
    tree = search.BallTree(rows, 200)
    terms, weights = np.arange(5, 25), rng.integers(1, 20_000, 20)
    dense = np.zeros(200, np.int64)
    dense[terms] = weights
    scores, visited, best = rows.sums(dense), [], []

    def visit(members, products):
        visited.extend(members)
        assert (products == scores[members]).all()
        best.extend(products)
        return sorted(best)[-3] if len(best) > 2 else 1

    tree.search(terms, weights, 1, visit)
    assert sorted(best)[-3:] == sorted(scores)[-3:]
    assert len(set(visited)) == len(visited) < 600
    bounds = tree.bounds(terms, weights)
    assert bounds[0] >= scores.max() and all(bounds[n] >= scores[m].max() for n, (m, _) in tree.leaves.items())


# Similar sets


def _components(nodes, edges) -> dict:
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def _near_copies(rng: random.Random) -> list[str]:
    """Made-up texts with copies at all distances around the threshold."""
    found = []
    for size in (4, 5, 6, 7, 8, 12, 20, 35, 60, 120, 400):
        for _ in range(4):
            words = [f"w{rng.randrange(3000)}" for _ in range(size)]
            found.append(" ".join(words))
            for edits in range(1, 2 + size // 20):
                copy = list(words)
                for _ in range(edits):
                    at = rng.randrange(len(copy))
                    copy[at : at + 1] = rng.choice([["new"], [], [copy[at], "more"]])
                found.append(" ".join(copy))
                words = rng.choice([words, copy])
            found.append(" ".join([*words, "tail"]))
    return found


@pytest.mark.parametrize("group", [4_000, 5])
def test_similar_sets_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(similar_sets, "MAX_GROUP", group)
    rng = random.Random(8)
    passage = " ".join(f"common{i}" for i in range(40))
    texts = _near_copies(rng) + [f"{passage} {' '.join(f'own{i}x{j}' for j in range(rng.randrange(25)))}" for i in range(40)]
    rng.shuffle(texts)
    texts += [None, "", " ", "Few words", "few WORDS", texts[0]]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    edges = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 80 * len(a | b)]
    expected = _components(range(len(texts)), edges)
    assert len(edges) > 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar_sets(docs).collect()}
    assert found == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_similar_pairs_share_a_signature():
    rng = np.random.default_rng(2)
    for size in [*range(4, 60), 100, 333, 2000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**64, size, np.uint64))
            extra = rng.integers(0, size // 4 + 1)
            kept = a[rng.permutation(len(a))[: len(a) - rng.integers(0, size // 5 + 1)]]
            b = np.unique(np.append(kept, rng.integers(0, 2**64, extra, np.uint64)))
            common = len(np.intersect1d(a, b))
            apart = len(a) + len(b) - 2 * common
            bits = similar_sets._sketches([sketch(a), sketch(b)])
            assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= apart
            if 100 * common >= 80 * (common + apart):
                assert len(np.intersect1d(signatures(a), signatures(b)))


@pytest.mark.parametrize("group", [similar_sets.MAX_GROUP, 20])
def test_near_copies_are_not_paired_with_each_other(spark, monkeypatch, group):
    monkeypatch.setattr(similar_sets, "MAX_GROUP", group)
    # Made-up sets with one signature, all similar, in components of their own.
    common = np.arange(1, 200, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    sets = [np.sort(np.append(common, np.uint64(i << 20))) for i in range(1, 61)]
    groups = spark.createDataFrame([(1, i, i, len(s), bytearray(sketch(s))) for i, s in enumerate(sets)], "key bigint, node bigint, component bigint, n bigint, sketch binary")
    few = similar_sets._candidates(groups, 80, spanning=True)
    assert few.count() < (60 if group > 60 else 60 * 6)
    assert len({r.component for r in connected_components(few).collect()}) == 1
    assert similar_sets._candidates(groups, 80).count() == 60 * 59 // 2


def test_sketches_are_shuffled_by_signature_once(spark, monkeypatch, capsys):
    shuffled = []

    def written(df, name="intermediate"):
        if name == "set-candidates":
            df.explain("formatted")
            exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
            shuffled.append(sum("key#" in columns and "sketch#" in columns for columns in exchanges))
        return materialize(df, name)

    monkeypatch.setattr(similar_sets, "materialize", written)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as on large tables
    try:
        docs = spark.createDataFrame(list(enumerate(_near_copies(random.Random(8))[:8])), "doc_id bigint, text string")
        group_similar_sets(docs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert shuffled and set(shuffled) == {1}


def test_texts_of_sets_are_picked_without_a_shuffle(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "CAST(CONCAT('text ', id) AS BINARY) AS text")
    sets = docs.selectExpr("doc_id", "doc_id DIV 2 AS node")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as on large tables
    try:
        texts = similar_sets._texts_with(sets.where("node < 10").select("node").distinct(), docs, sets)
        before_filter = texts._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
        assert "BroadcastHashJoin" in before_filter and "Exchange" not in before_filter
        found = {bytes(r.text) for r in texts.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {b"text %d" % (2 * node) for node in range(10)} <= found and len(found) < 20


def test_similar_sets_of_odd_rows(spark, rows, docs):
    found = group_similar_sets(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[0].n_shingles == by_id[2].n_shingles == 0 and by_id[2].component_id == 2
    assert (by_id[3].component_id, by_id[5].component_id, by_id[6].n_shingles) == (3, 3, 2)
    assert by_id[None].component_id is not None
    assert len(shingle_set(b"A b\x0bc")) == 1
    assert group_similar_sets(docs.where("false")).count() == 0


@pytest.mark.parametrize("ordered", [True, False])
def test_components_take_few_rounds(spark, monkeypatch, ordered):
    from clickwise.llm import components

    written = []
    monkeypatch.setattr(components, "materialize", lambda df, name: written.append(name) or similar_sets.materialize(df, name))
    nodes = list(range(1600))
    if not ordered:
        random.Random(1).shuffle(nodes)
    chain = list(zip(nodes[:1000], nodes[1:1001])) + list(zip(nodes[1001:], nodes[1002:]))
    groups = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert written.count("groups") < 20
    assert len({groups[n] for n in nodes[:1001]}) == len({groups[n] for n in nodes[1001:]}) == 1 and len(set(groups.values())) == 2


# Source wording


def _wording(rows: list, min_documents: int) -> set:
    pattern = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    uses, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        terms = pattern.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        uses[lang, source].update(terms)
        uses[lang].update(terms)
        holders[lang].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= min_documents]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q = shares(uses[lang])
        for source in sources:
            p = shares(uses[lang, source])
            pairs = [(-sum(abs(p[t] - o[t]) for t in kept), other.encode()) for other in sources - {source} for o in [shares(uses[lang, other])]]
            terms = [(q[t] - p[t], t.encode()) for t in kept if uses[lang, source][t] and p[t] > q[t]]
            found |= {(lang, source, "pair", item.decode(), -v, i) for i, (v, item) in enumerate(sorted(pairs), 1)}
            found |= {(lang, source, "term", item.decode(), -v, i) for i, (v, item) in enumerate(sorted(terms)[:50], 1)}
    return found


@pytest.mark.parametrize("min_documents", [1, 30, 10_000])
def test_source_wording_matches_brute_force(rows, docs, min_documents):
    found = [tuple(r) for r in source_divergence(docs, min_documents=min_documents).collect()]
    assert len(found) == len(set(found)) and set(found) == _wording(rows, min_documents)


def test_source_wording_of_an_empty_table(docs):
    assert source_divergence(docs.where("false")).count() == 0
