"""Token ids come back from their files exactly, in order of doc_id."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from starwright.llm import tables, token_files, tokens

PATH = tokens.tokenizer_file("word_bpe_49k.json")


def test_round_trip(spark, documents):
    rng = random.Random(10)
    texts = {i * 3: " ".join(rng.choices("alpha Beta, gamma. Ünder 12".split(), k=rng.randint(0, 300))) for i in range(300, 0, -1)}
    texts |= {1: None, 2: "", 4: " \n ", 5: "<|endoftext|> it's\x1c x", 7: "long word " * 30_000, 8: "same", 10: "same"}
    folder = tables.shared_folder(spark, "token-test")
    token_files.write_token_files(documents(texts).repartition(5), folder, PATH)
    rows = sorted(token_files.read_token_files(spark, folder).collect())
    tokenizer, start = Tokenizer.from_file(PATH), 0
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        want = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert (r.start, r.n_tokens) == (start, len(want))
        start += len(want)
    assert token_files.read_token_files(spark, folder, doc_id=9).collect() == [r for r in rows if r.doc_id == 9]


def test_few_rows_and_none(spark, documents):
    for texts in ([], [None], ["a", "a"]):
        folder = tables.shared_folder(spark, "token-test")
        token_files.write_token_files(documents(texts), folder, PATH)
        assert token_files.read_token_files(spark, folder).count() == len(texts)
