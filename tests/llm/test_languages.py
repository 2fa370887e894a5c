"""Held-out texts get their language; texts without letters get none.

The three languages here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm import languages

SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "schö ver lich ein to".split(), "cc": "привет мир дом".split()}


def text(lang, rng):
    words = ("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(4, 60)))
    return " ".join(words).capitalize() + ", 12."


def test_held_out_texts(spark, documents):
    rng = random.Random(9)
    spoken = [rng.choice(list(SYLLABLES)) for _ in range(400)]
    texts = [text(x, rng) for x in spoken]
    docs = documents(texts).drop("lang").join(
        spark.createDataFrame(list(enumerate(spoken)), "doc_id long, lang string"), "doc_id"
    )
    model = languages.learn(docs.where("doc_id < 300").union(docs.limit(1).withColumn("lang", F.lit(None).cast("string")).select(docs.columns)))
    odd = documents({500: None, 501: "", 502: "12, !", 503: "x", 504: texts[0] * 3000})
    found = {r.doc_id: r for r in languages.identify(docs.drop("lang").unionByName(odd.drop("lang")), model).collect()}
    right = sum(found[i].lang_pred == spoken[i] for i in range(300, 400))
    assert right >= 98
    assert [found[i].lang_pred for i in (500, 501, 502)] == ["und"] * 3
    assert found[503].lang_pred in SYLLABLES and found[504].lang_pred == spoken[0]
    assert all(0 <= r.score <= 1 for r in found.values())


@pytest.mark.parametrize("largest", [23, 15])
def test_language_sets_equal_plain_sets(spark, monkeypatch, largest):
    """A hundred languages with one short text each, in one filter and in many parts."""
    monkeypatch.setattr(languages, "LARGEST", largest)
    monkeypatch.setattr(languages, "SLOTS_PER_GRAM", 64)  # so that false positives are rare
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyzäöüß"
    texts = [" ".join("".join(rng.choices(letters, k=5)) for _ in range(6)) + " und" for _ in range(100)]
    names = [f"l{i:02}" for i in range(100)]
    rows = spark.createDataFrame(list(zip(range(100), texts, names)), "doc_id long, text string, lang string")
    model = languages.learn(rows)
    assert model.languages == names and (model.parts > 1) == (largest == 15)

    own = [set(languages.grams([t])[0].tolist()) for t in texts]
    every = np.array(sorted(set().union(*own)), dtype=np.uint64)
    found = {}
    for part in range(model.parts):
        mine = every[every.view(np.int64) % model.parts == part]
        for gram, mask in zip(mine.tolist(), languages.look_up(mine, model.part(part)).tolist()):
            found[gram] = {i for i in range(100) if mask[i // 64] >> (i % 64) & 1}
    expected = {g: {i for i, grams in enumerate(own) if g in grams} for g in every.tolist()}
    assert all(found[g] >= expected[g] for g in expected)
    assert sum(found[g] != expected[g] for g in expected) < 0.02 * len(expected)
    predicted = {r.doc_id: r.lang_pred for r in languages.identify(rows, model).collect()}
    assert predicted == dict(enumerate(names))


def test_registered_columns(spark, documents, tmp_path):
    documents(["made up words", None, "12"]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = languages.identified_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.asDict() for r in rows] == [
        {"doc_id": i, "held_out": zlib.crc32(str(i).encode()) % 4 == 2, "lang_pred": lang, "score": score}
        for i, (lang, score) in enumerate([("en", 1.0), ("und", 0.0), ("und", 0.0)])
    ]


def test_nothing_to_learn_from(documents):
    docs = documents([])
    model = languages.learn(docs)
    assert languages.identify(docs, model).count() == 0
    assert [r.lang_pred for r in languages.identify(documents(["abc"]), model).collect()] == ["und"]
