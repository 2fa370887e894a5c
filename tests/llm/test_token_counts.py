"""Counts equal the libraries' own, and a second run encodes only new texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starwright.llm import tables, token_counts, tokens

TEXTS = [None, "", " ", "One two  three\n\nfour", "a <|endoftext|> b", "A <|ENDOFTEXT|> b", "é é", "long " * 30_000, "中文" * 500, "One two  three\n\nfour"]


def _own_counts(name):
    path = tokens.tokenizer_file(name)
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return [len(model.encode(x or "")) for x in TEXTS]
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(x or "", add_special_tokens=False).ids) for x in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
@pytest.mark.parametrize("most_sent", [500_000, 0])
def test_counts_equal_the_library(spark, documents, name, most_sent, monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_SENT", most_sent)
    docs = documents(TEXTS).withColumn("digest", F.lit(1)).withColumn("n_tokens", F.lit(-1))
    cache = tables.shared_folder(spark, "counts")
    rows = token_counts.count_tokens(docs, tokens.tokenizer_file(name), cache).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == _own_counts(name)
    assert [r.n_bytes for r in rows] == [len((x or "").encode()) for x in TEXTS]


def test_later_runs_encode_only_new_texts(spark, documents):
    cache, path = tables.shared_folder(spark, "counts"), tokens.tokenizer_file("byte_bpe_50k.json")
    token_counts.count_tokens(documents(["a b", "a b", "c"]), path, cache).collect()
    assert spark.read.parquet(cache).count() == 2
    spark.read.parquet(cache).withColumn("n_tokens", F.lit(77).cast("long")).write.parquet(f"{cache}-marked")
    rows = token_counts.count_tokens(documents(["a b", "d e f"]), path, f"{cache}-marked").orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [77, 3]
    # Another tokenizer has counts of its own.
    other = token_counts.count_tokens(documents(["a b"]), tokens.tokenizer_file("word_bpe_49k.json"), f"{cache}-marked")
    assert other.first().n_tokens == 2


def test_counts_stored_twice_count_once(spark, documents):
    cache, path = tables.shared_folder(spark, "counts"), tokens.tokenizer_file("byte_bpe_50k.json")
    token_counts.count_tokens(documents(["a b"]), path, cache).collect()
    spark.read.parquet(cache).write.parquet(f"{cache}-twice")
    spark.read.parquet(cache).write.mode("append").parquet(f"{cache}-twice")
    assert token_counts.count_tokens(documents(["a b"]), path, f"{cache}-twice").count() == 1


def test_empty_table(spark, documents):
    cache = tables.shared_folder(spark, "counts")
    assert token_counts.count_tokens(documents([]), tokens.tokenizer_file("byte_bpe_50k.json"), cache).isEmpty()


def test_registered_columns(spark, documents, tmp_path):
    documents({3: "word " * 600, 4: None}).write.parquet(f"{tmp_path}/documents.parquet")
    rows = token_counts.counted_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(3, 3000, 601, True), (4, 0, 0, False)]
