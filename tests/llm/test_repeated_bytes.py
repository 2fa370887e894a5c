"""Removed bytes equal those of a direct search for every repeated string."""

from __future__ import annotations

import random

import pytest

from starwright.llm import repeated_bytes


def direct(texts):
    seen, out = {}, {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if seen.setdefault(part, (i, at)) != (i, at):
                gone[at : at + 100] = b"\1" * 100
        out[i] = bytes(x for x, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("crowd", [repeated_bytes.CROWD, 2])
def test_matches_direct_search(documents, crowd):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefé", k=rng.randint(1, 9))) for _ in range(400)]
    passages = [" ".join(rng.choices(words, k=rng.choice([12, 18, 25, 40, 80]))) for _ in range(12)]
    texts = {}
    for i in range(80):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(passages), "", rng.choice(passages)]
        texts[i] = " ".join(rng.sample(parts, rng.randint(1, 4)))
    texts |= {100: None, 101: "", 102: texts[5], 103: "a" * 1000, 104: "a" * 99, 105: "b" * 100, 106: "ab" * 300, 107: "b" * 101}
    rows = repeated_bytes.without_repeated_bytes(documents(texts), crowd).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == direct(texts)
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.spans) for r in rows)


def test_repeated_rows_and_none(documents):
    docs = documents({1: "c" * 150, 2: "x y " * 50})
    rows = repeated_bytes.without_repeated_bytes(docs.union(docs)).collect()
    assert len(rows) == 4 and len({(r.doc_id, bytes(r.kept)) for r in rows}) == 2
    assert repeated_bytes.without_repeated_bytes(documents([])).count() == 0
