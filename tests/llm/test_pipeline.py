"""All stages of the corpus pipeline in a row, on documents that the test makes up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from clickwise.llm import jobs
from clickwise.session import work_dir

WORDS = {
    "en": "the of and with river window garden letter under morning people water little always before house never",
    "de": "der und nicht mit fenster garten brief unter morgen leute wasser kleine immer vor haus niemals schnee",
}
QUESTION = "If a baker sells seventeen loaves each hour and opens for six hours how many loaves does the baker sell in one day"


def _line(rng: random.Random, lang: str, words: int) -> str:
    # Invented endings keep lines from being alike.
    return " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "", "a", "is", "on", "er"]) for _ in range(words))


@pytest.fixture(scope="module")
def stored(spark):
    """A folder with made-up documents and a benchmark, and the documents."""
    rng = random.Random(11)
    texts = {i: (_line(rng, lang, 90) + "\n" + _line(rng, lang, 60), lang) for i in range(40) for lang in [("en", "de")[i % 2]]}
    long = _line(rng, "en", 3000)
    texts |= {
        100: texts[4],  # an exact copy
        101: (long, "en"),
        102: (long.replace(long.split()[1500], "harbour", 1), "en"),  # a near copy
        103: (f"{_line(rng, 'en', 50)}\n{QUESTION}\n{_line(rng, 'en', 40)}", "en"),
        104: ("Мы шли вдоль реки и долго говорили о погоде и о доме", None),
        105: ("12 34 -- 56", None),
        106: (None, None),
        107: ("", "en"),
        108: (f"{texts[6][0].splitlines()[0]}\n{_line(rng, 'en', 70)}", "en"),  # its first line came earlier
    }
    folder = work_dir(spark, "corpus")
    rows = [(i, text, lang, "web", len(text or "")) for i, (text, lang) in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {i: text for i, (text, _) in texts.items()}


def test_stages_drop_what_they_should_and_keep_the_rest(spark, stored):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    folder, texts = stored
    docs, after = jobs.read(spark, folder, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        target = work_dir(spark, "stage")
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
        if name != "packing":
            assert docs.columns == columns
            after[name] = {r.doc_id: r.text for r in docs.collect()}

    assert texts.keys() - after["language"].keys() == {104, 105, 106, 107}
    assert after["lines"].keys() == after["language"].keys()
    assert after["lines"][108] == texts[108].splitlines()[1]
    assert not after["lines"][100].strip()
    changed = {i for i, text in after["lines"].items() if text != texts[i]}
    assert changed == {100, 108}
    assert after["lines"].keys() - after["near duplicates"].keys() == {102}
    assert after["near duplicates"].keys() - after["benchmark"].keys() == {103}

    tokenizer, ids = Tokenizer.from_file(jobs.tokenizer_file()), {}
    for r in docs.orderBy("doc_id", "start").collect():
        ids.setdefault(r.doc_id, []).extend(int.from_bytes(r.ids[i : i + 4], "little") for i in range(0, len(r.ids), 4))
    assert {i: tokenizer.decode(found[:-1], skip_special_tokens=False) for i, found in ids.items()} == after["benchmark"]
