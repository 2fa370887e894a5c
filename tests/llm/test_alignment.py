"""Token groups and link counts against plain tokenizers and an all-pairs search."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starwright.llm import alignment, tokens

PIECES = ["a", "B", " ", "  ", "\n", "\t", "é", "中", "12", "'s", ",", "<s>", "<|endoftext|>", "the", "ing", "▁", "\x85", "🙂", "\x00"]


@pytest.fixture(scope="module")
def plain():
    a = Tokenizer.from_file(tokens.tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=tokens.tokenizer_file("piece_bpe_32k.model"))


def _spans(ids, raw):
    ends = np.cumsum([len(raw(x)) for x in ids]).tolist()
    return list(zip([0, *ends], ends, ids))


def _by_all_pairs(plain, text):
    """(a tokens, b tokens, linked pairs, groups as text) by comparing every a token with every b token."""
    a, b = plain
    alphabet = alignment.byte_level_alphabet()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    raw_a = lambda x: bytes(alphabet[c] for c in a.id_to_token(x))
    raw_b = lambda x: bytes([int(b.id_to_piece(x)[3:5], 16)]) if b.is_byte(x) else b.id_to_piece(x).replace("▁", " ").encode()
    if not text or b"".join(map(raw_a, ids_a)) != (" " + text).encode() or b"".join(map(raw_b, ids_b)) != (" " + text).encode():
        return [], [], [], ""
    spans_a, spans_b = _spans(ids_a, raw_a), _spans(ids_b, raw_b)
    links = [(x[2], y[2]) for x in spans_a for y in spans_b if x[0] < y[1] and y[0] < x[1]]
    shared = sorted({x[1] for x in spans_a} & {x[1] for x in spans_b})
    groups = [
        ",".join(str(x[2]) for x in spans_a if start < x[1] <= end) + "|" + ",".join(str(x[2]) for x in spans_b if start < x[1] <= end)
        for start, end in zip([0, *shared], shared)
    ]
    return ids_a, ids_b, links, ";".join(groups)


def test_groups_and_counts_equal_an_all_pairs_search(spark, documents, plain, monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(600)]
    texts += [None, "", " ", "a ", "same words again", "same words again", "word " * 3000, "x" * 5000]
    expected = [_by_all_pairs(plain, x or "") for x in texts]
    counts = Counter(x for _, _, links, _ in expected for x in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)

    aligned = alignment.align(
        documents(texts), tokens.tokenizer_file("byte_bpe_50k.json"), tokens.tokenizer_file("piece_bpe_32k.model")
    )
    for block_pairs in (1_000_000, 150):  # one block of counts, then several
        monkeypatch.setattr(alignment, "BLOCK_PAIRS", block_pairs)
        found = {r.doc_id: r for r in alignment.with_link_counts(aligned).collect()}
        assert len(found) == len(texts)
        for i, (a, b, links, groups) in enumerate(expected):
            row = found[i]
            assert row.groups == groups, texts[i]
            assert (row.n_a, row.n_b, row.n_links) == (len(a), len(b), len(links))
            assert row.n_groups == (groups.count(";") + 1 if groups else 0)
            assert row.count_sum == sum(counts[x] for x in links)
            assert row.n_best == sum(counts[x] == most[x[1]] for x in links)


def test_empty_table_and_other_columns(spark, documents):
    paths = tokens.tokenizer_file("byte_bpe_50k.json"), tokens.tokenizer_file("piece_bpe_32k.model")
    assert alignment.with_link_counts(alignment.align(documents([]), *paths)).isEmpty()
    rows = documents(["one two"]).withColumn("groups", F.lit("mine")).withColumn("links", F.lit(1))
    assert alignment.align(rows, *paths).first().groups != "mine"


def test_registered_columns(spark, documents, tmp_path):
    documents(["one two", None]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in alignment.aligned_documents(spark, str(tmp_path)).collect()}
    assert found[1].groups_sha256 == "" and found[1].n_links == 0
    assert len(found[0].groups_sha256) == 64 and found[0].count_sum == found[0].n_links == found[0].n_best


def test_long_chains_reach_their_last_token():
    ends_a = np.append(np.arange(2, 20_000, 2), 20_001)
    ends_b = np.append(np.arange(1, 20_000, 2), 20_001)
    over_a, over_b = alignment.last_of_group(ends_a, ends_b)
    assert set(over_a.tolist()) == set(over_b.tolist()) == {len(ends_a) + len(ends_b) - 1}
