"""Token counts from a cache that is keyed by what a text and a tokenizer hold.

A count depends only on the normalised text and on the tokenizer, so the cache
stores one count per pair of their SHA-256 digests.  A run joins its texts'
digests with the cache, encodes each missing text once however often it occurs,
appends the new counts and answers every document from the cache.  A later run
over a grown corpus encodes only what is new.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tables, tokens, worker_memory

TOKEN_LIMIT = 512
#: Missing digests sent to every task, so that only their texts move; with more, texts are joined by shuffle.
MOST_SENT = 100_000
CACHE = "tokenizer string, digest binary, n_tokens long"


class Counter:
    """Counts tokens as the tokenizer's own library does, special strings in a text included."""

    def __init__(self, raw: bytes, is_piece_model: bool):
        self.encoder = self.tokenizer = self.pieces = None
        if is_piece_model:
            from sentencepiece import SentencePieceProcessor

            self.pieces = SentencePieceProcessor(model_proto=raw)
            return
        definition = raw.decode()
        parts = json.loads(definition)
        if parts["normalizer"] is None and (parts["pre_tokenizer"] or {}).get("type") == "ByteLevel":
            self.encoder = tokens.Encoder(definition, space_starts_word=True)
            return
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [x["content"] for x in parts["added_tokens"]]

    @property
    def normalises(self) -> bool:
        return self.pieces is not None or (self.tokenizer is not None and self.tokenizer.normalizer is not None)

    def normalised(self, text: str) -> str:
        """A text with the same tokens, in the tokenizer's own normal form.

        A text whose normal form holds a special string stays as it is.
        """
        if self.pieces is not None:
            return self.pieces.normalize(text)
        form = self.tokenizer.normalizer.normalize_str(text)
        return text if any(x in form or x in text for x in self.special) else form

    def count(self, texts: pa.Array) -> list[int]:
        if self.encoder is not None:
            return [len(x) // 4 for x in self.encoder.encode(texts)]
        if self.pieces is not None:
            return [len(x) for x in self.pieces.encode(texts.to_pylist(), num_threads=1)]
        return [len(x.ids) for x in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]


class SharedTokenizer:
    """A tokenizer file on every executor, and the digest of its content and library."""

    def __init__(self, spark: SparkSession, path: str):
        raw = Path(path).read_bytes()
        self.is_piece_model = path.endswith(".model")
        library = "sentencepiece" if self.is_piece_model else "tokenizers"
        self.digest = hashlib.sha256(f"{library} {version(library)}\n".encode() + raw).hexdigest()
        self.normalises = Counter(raw, self.is_piece_model).normalises
        self.shared = spark.sparkContext.broadcast(raw)

    def counter(self) -> Counter:
        """This worker's counter, kept between tasks."""
        tokens.one_thread()
        return worker_memory.kept(("counter", self.digest), lambda: Counter(self.shared.value, self.is_piece_model))


def content_digest(text: Column, tokenizer: SharedTokenizer) -> Column:
    """SHA-256 of the normalised text."""
    if tokenizer.normalises:

        @F.arrow_udf("string")
        def normal_form(texts: pa.Array) -> pa.Array:
            normalised = tokenizer.counter().normalised
            return pa.array([normalised(x) for x in texts.to_pylist()], pa.string())

        text = normal_form(text)
    return F.unhex(F.sha2(text, 256))


def _cached(spark: SparkSession, cache: str, tokenizer: SharedTokenizer) -> DataFrame:
    """Known counts of one tokenizer; runs side by side may have stored a count twice."""
    try:
        stored = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE)
    return stored.where(F.col("tokenizer") == tokenizer.digest).select("digest", "n_tokens").distinct()


def _count_misses(texts: DataFrame, misses: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """(digest, n_tokens) of the missing digests, each text encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = tokenizer.counter()
        for batch in batches:
            counts = pa.array(counter.count(batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["digest"], counts], names=["digest", "n_tokens"])

    if misses.count() <= MOST_SENT:
        texts = texts.join(F.broadcast(misses), "digest", "left_semi")
        misses = None
    once = texts.groupBy("digest").agg(F.first("text").alias("text"))
    if misses is not None:
        once = once.join(misses, "digest", "left_semi")
    return once.select("digest", "text").mapInArrow(run, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``docs`` (doc_id, text).

    ``cache`` is a folder that all executors reach; it is made when it does not
    exist and may serve many tokenizers.  A null text counts as empty, which
    has no bytes and, as the libraries have it, no tokens.  Rows repeat as
    often as they occur, also with a null or repeated doc_id; an empty table
    gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", content_digest(F.col("text"), tokenizer))
    digests = tables.stored(
        texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "text-digests"
    )
    misses = digests.select("digest").distinct().join(_cached(spark, cache, tokenizer), "digest", "left_anti")
    misses = tables.stored(misses, "missing-counts")
    if not misses.isEmpty():
        counts = _count_misses(texts.select("digest", "text"), misses, tokenizer)
        counts.select(F.lit(tokenizer.digest).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    return digests.join(_cached(spark, cache, tokenizer), "digest").select("doc_id", "n_bytes", "n_tokens")


def counted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = count_tokens(
        tables.read(spark, source_dir, "documents"),
        tokens.tokenizer_file("byte_bpe_50k.json"),
        tables.shared_folder(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
