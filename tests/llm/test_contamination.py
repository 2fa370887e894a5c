"""Benchmark passages found through the positional index equal those of a direct search."""

from __future__ import annotations

import random
import re

import pytest

from starwright.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    w, hit, found = split(text), set(), set()
    for item_id, t in items:
        v = split(t)
        for p in {tuple(v[i : i + window]) for i in range(max(1, len(v) - window + 1))} if v else ():
            for i in range(len(w) - len(p) + 1):
                if tuple(w[i : i + len(p)]) == p:
                    hit |= set(range(i, i + len(p)))
                    found |= {str(item_id)} if item_id is not None else set()
    return len(w), len(hit), sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = [" ".join(rng.choices("a B c, É. d2".split(), k=rng.randint(0, 60))) for _ in range(300)]
    return made + [None, "", "...", "a", "a b c É d2 " * 3000, "a B c,", "a B c,"]


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices("a b c é d2".split(), k=rng.randint(4, 9)))) for i in range(10, 30)]
    items += [(1, "a b"), (2, ""), (3, None), (None, "c c c É É"), (10, "d2 d2 d2 d2 d2")]
    return items


@pytest.mark.parametrize("block_chars", [10**6, 60])
def test_spans_match_brute_force(spark, documents, texts, benchmark, block_chars):
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    rows = contamination.find_passages(documents(texts), table, window=5, block_chars=block_chars).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = r.n_words, sum(s.end - s.start for s in r.spans), r["items"]
        assert got == brute_force(texts[r.doc_id], benchmark, 5), texts[r.doc_id]


def test_proximity(spark, documents):
    table = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    docs = documents(["red x green blue", "red x x x green blue", "so red green blue", "blue green red"])
    found = contamination.find_passages(docs, table, slop=1).collect()
    assert {r.doc_id for r in found if r.spans} == {0, 2}


def test_filter_keeps_clean_documents_and_columns(spark, documents):
    table = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    kept = contamination.without_passages(documents(["One, two three!", "one two", None, "one two"]), table)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_filter_judges_rows_without_or_with_a_shared_id(spark, documents):
    table = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = documents({None: "one two three", 4: "one two three"}).union(documents({None: "clean", 4: "clean as well"}))
    kept = contamination.without_passages(docs, table)
    assert sorted(r.text for r in kept.collect()) == ["clean", "clean as well"]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_passages(documents([]), none).count() == 0
    assert [r.spans for r in contamination.find_passages(documents(["a b"]), none).collect()] == [[]]
