"""Packing keeps every token id in exactly one piece and pads almost nothing."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starwright.llm import packing, tokens

PATH = tokens.tokenizer_file("byte_bpe_50k.json")
ODD = ["", None, " ", "a  b   c \n \n d\t \tx", "<|endoftext|> it's 12", "word " * 5000, "same", "same"]


def check(pieces, texts, window):
    tokenizer = Tokenizer.from_file(PATH)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pieces:
        assert r.length == len(r.ids) // 4
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert set(docs) == set(range(len(texts)))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        rows = sorted(docs[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist() == want
        assert [r.start for r in rows] == [0, *np.cumsum([r.length for r in rows])[:-1].tolist()]
        assert {r.doc_tokens for r in rows} == {len(want)}
    padding = 0
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [0, *np.cumsum([r.length for r in rows])[:-1].tolist()]
        used = sum(r.length for r in rows)
        assert used <= window
        padding += window - used if used & (used - 1) else 0
    assert padding == 0


def test_every_id_lies_in_one_piece(documents):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices(["alpha", "beta,", "gamma.", "Ünder"], k=rng.randint(0, 900))) for _ in range(200)]
    check(packing.pack(documents(texts), PATH).collect(), texts, 2048)


def test_open_windows_stay_bounded():
    done = []
    packer = packing.SumOfSquaresPacker(16, done.append, most_open=5)
    for i in range(100):
        packer.add(i, np.arange(9))
    packer.finish()
    assert sum(x[2] for x in done) == 900
    assert max(x[6] + x[2] for x in done) <= 16


def test_level_choice_matches_brute_force():
    rng = random.Random(2)
    packer = packing.SumOfSquaresPacker(12, lambda piece: None)
    for i in range(500):
        size, before = rng.randint(1, 11), packer.counts.copy()

        def cost(level):
            after = before.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 12
            return (after**2).sum()

        levels = [h for h in range(13 - size) if h == 0 or before[h]]
        assert packer.best_level(size) == min(levels, key=lambda h: (cost(h), -h))
        packer.add(i, np.arange(size))


def test_empty_table(documents):
    assert packing.pack(documents([]), PATH).count() == 0
