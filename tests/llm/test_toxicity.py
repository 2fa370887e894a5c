"""Disguised words are restored, and held-out rows are scored right.

All words and labels here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import toxicity

PLAIN = "garden river stone window table basket orange yellow morning silver people holiday".split()
BAD = "grumbor snarfid".split()


def disguise(word, rng):
    return rng.choice(
        [
            word,
            word.replace("o", "0").replace("i", "1"),
            " ".join(word),
            word.replace("r", "rrrr", 1),
            word.upper().replace("A", "@"),
        ]
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(7)
    texts, toxic = [], []
    for i in range(600):
        words = rng.choices(PLAIN, k=rng.randint(3, 40))
        bad = i % 4 == 0
        if bad:
            words.insert(rng.randrange(len(words)), rng.choice(BAD) if i % 8 else disguise(rng.choice(BAD), rng))
        texts.append(" ".join(words))
        toxic.append(int(bad))
    return texts, toxic


@pytest.fixture(scope="module")
def decoder(documents, corpus):
    return toxicity.Decoder(toxicity.letter_costs(toxicity.letter_counts(documents(corpus[0]))))


def test_letter_counts(documents):
    counts = toxicity.letter_counts(documents(["ab ab", None, "AB"]))
    a, b = toxicity._CLASS["a"], toxicity._CLASS["b"]
    assert counts[a, b, 0] == counts[0, a, b] == 3


def test_disguises_are_undone(decoder):
    for word in ("grumb0r", "grummmbor", "5narf1d"):
        assert decoder.restored(word) in ("grumbor", "snarfid")
    assert decoder.joined("the g r u m b o r sat") == "the grumbor sat"
    assert decoder.joined("s.n.a.r.f.1.d") == "snarfid"
    assert decoder.restored("garden") == "garden"


@pytest.mark.parametrize("before, after", [("", "."), ("", ","), ('"', '"'), ("'", "'"), ("(", ")"), ("“", "”.")])
def test_disguises_beside_punctuation(decoder, before, after):
    disguised = {
        "grumbor": ["grumb0r", "grummmbor", "gruumbbor", "g r u m b o r", "g.r.u.m.b.o.r"],
        "snarfid": ["5narf1d", "s-n-a-r-f-i-d"],
        "table": ["tabl3"],
    }
    for meant, word in [(meant, word) for meant, words in disguised.items() for word in words]:
        text = decoder.joined(f"the {before}{word}{after} sat")
        assert toxicity._LETTERS.findall(" ".join(map(decoder.restored, text.split()))) == ["the", meant, "sat"]


def test_letters_set_apart_beside_punctuation_are_met(decoder):
    reader = toxicity.Reader(toxicity.Model(np.array(decoder.costs)))
    texts = ["you g.r.u.m.b.o.r.", 'a "g r u m b o r" sat', "g-r-u-m-b-o-r, you"]
    assert all("grumbor" in " ".join(reader.words(pa.array([t]))[2]) for t in texts)


def test_decoding_finds_the_cheapest_spelling(decoder):
    """Against all paths through the lattice, one by one."""
    costs, k = np.array(decoder.costs), toxicity.K
    for token in ("s1lv3r", "4pp1e", "t4bl3s"):
        signs = toxicity.STANDS_FOR
        choices = [
            [(x, toxicity.SUBSTITUTED) for x in signs[c]] + [(" ", toxicity.MEANT)] if c in signs else [(c, 0)]
            for c in re.findall("pp|.", token)
        ]
        choices = [[("pp", 0), ("p", toxicity.HALVED)] if x == [("pp", 0)] else x for x in choices]

        def price(path):
            a = b = 0
            total = sum(x[1] for x in path)
            for c in [0 if x == " " else toxicity._CLASS[x] for letters, _ in path for x in letters] + [0]:
                if c or b:
                    total += costs[(a * k + b) * k + c]
                    a, b = b, c
            return total

        best = min(product(*choices), key=price)
        assert decoder.decode(token).split() == "".join(x[0] for x in best).split()


def test_held_out_rows_are_scored_right(spark, documents, corpus):
    texts, toxic = corpus
    docs = documents(texts + [None, "", "x" * 200_000])
    labels = spark.createDataFrame([*enumerate(toxic), (10**6, 1), (5, None)], "doc_id long, toxic int")
    rows = toxicity.score(docs, toxicity.learn_from_labels(docs, labels)).collect()
    assert len(rows) == len(texts) + 3
    found = {r.doc_id: r.score for r in rows}
    assert sum((found[i] >= 0.5) == bool(t) for i, t in enumerate(toxic)) >= 0.98 * len(toxic)
    assert all(found[i] < 0.5 for i in range(len(texts), len(texts) + 3))
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, s in found.items() if s < 0.5}


def test_without_labels_or_rows(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.without_toxic(documents(["a b", None]), none).count() == 2
    assert toxicity.without_toxic(documents([]), none).count() == 0
