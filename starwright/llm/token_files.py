"""Token ids as compressed files with one shared zstandard dictionary.

Every document's ids are compressed on their own, so a short document can be
read without its neighbours; a dictionary trained on a sample of id arrays
keeps small frames small.  Frames lie in ascending order of doc_id in blocks.
A block names the dictionary it needs by hash and carries an offset index:
where each document's frame starts and how many ids it holds.

The files are written by Spark, so a lost task leaves nothing behind, and any
store that Spark reaches will do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tables, tokens

END_OF_DOCUMENT = 2
#: Documents that the dictionary is trained on, at most, and its size in bytes.
SAMPLE_DOCUMENTS = 2000
DICTIONARY_BYTES = 65_536
BLOCK_BYTES = 1_000_000

_BLOCK = pa.schema(
    [
        ("shard", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("first_doc_id", pa.int64()),
        ("last_doc_id", pa.int64()),
        ("dictionary", pa.string()),
        ("doc_ids", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int64())),
        ("data", pa.binary()),
    ]
)
BLOCK = (
    "shard long, start long, n_tokens long, first_doc_id long, last_doc_id long, dictionary string, "
    "doc_ids array<long>, offsets array<long>, sizes array<long>, data binary"
)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for id arrays; too few samples are themselves the dictionary."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or bytes(8)


def _ids_of(docs: DataFrame, tokenizer_path: str, end_id: int, pack, schema: str) -> DataFrame:
    """Encode each text and pass its ids (as bytes) to ``pack()``, which each task makes once."""
    shared = tokens.share_tokenizer(docs.sparkSession, tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packed = tokens.encoder(shared, space_starts_word=False), pack()
        for batch in (b.slice(at, 2000) for b in batches for at in range(0, b.num_rows, 2000)):
            ids = [x + end for x in encoder.encode(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(map(packed, ids), pa.binary())],
                names=["doc_id", "n_tokens", "frame"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Write the ids of ``docs`` (doc_id, text) to a new folder, in ascending order of doc_id.

    A null or empty text is ``end_id`` alone.  Repeated rows are written as
    often as they occur, and rows without a doc_id come first.
    """
    spark, schema = docs.sparkSession, "doc_id long, n_tokens long, frame binary"
    few = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id")  # at most SAMPLE_DOCUMENTS rows
    head = _ids_of(sample, tokenizer_path, end_id, lambda: lambda ids: ids[:DICTIONARY_BYTES], schema)
    dictionary = train_dictionary([bytes(r.frame) for r in head.select("frame").collect()])
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "dictionary string, content binary").write.parquet(f"{folder}/dictionary")

    def compressor():
        return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, ids, sizes, frames = TaskContext.get().partitionId(), 0, [], [], []

        def block() -> pa.RecordBatch:
            nonlocal start
            ends = np.cumsum([len(x) for x in frames])
            row = {
                "shard": shard,
                "start": start,
                "n_tokens": sum(sizes),
                "first_doc_id": ids[0],
                "last_doc_id": ids[-1],
                "dictionary": name,
                "doc_ids": list(ids),
                "offsets": [0, *ends.tolist()],
                "sizes": list(sizes),
                "data": b"".join(frames),
            }
            start += row["n_tokens"]
            for x in (ids, sizes, frames):
                x.clear()
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

        held = 0
        for batch in batches:
            for doc_id, n, frame in zip(*(batch[c].to_pylist() for c in ("doc_id", "n_tokens", "frame"))):
                ids.append(doc_id)
                sizes.append(n)
                frames.append(frame)
                held += len(frame)
                if held >= BLOCK_BYTES:
                    yield block()
                    held = 0
        if ids:
            yield block()

    frames = tables.stored(_ids_of(docs, tokenizer_path, end_id, compressor, schema), "token-frames")
    ordered = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from the files; ``start`` counts the ids of all documents before.

    With ``doc_id``, only blocks that can hold it are read and only its frames decompressed.
    """
    found = spark.read.parquet(f"{folder}/dictionary").collect()  # one row
    dictionaries = {r.dictionary: bytes(r.content) for r in found}
    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")
    shards = {r.shard: r.n for r in blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect()}  # one per task
    before, total = {}, 0
    for shard in sorted(shards):
        before[shard] = total
        total += shards[shard]
    if doc_id is not None:
        blocks = blocks.where((F.col("first_doc_id") <= doc_id) & (F.col("last_doc_id") >= doc_id))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {
            k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(v)).decompress for k, v in dictionaries.items()
        }
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                read, data = readers[row["dictionary"]], memoryview(row["data"])
                starts = before[row["shard"]] + row["start"] + np.cumsum([0, *row["sizes"]])
                wanted = [k for k, x in enumerate(row["doc_ids"]) if doc_id is None or x == doc_id]
                for at in range(0, len(wanted), 1000):
                    part = wanted[at : at + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([row["doc_ids"][k] for k in part], pa.int64()),
                            pa.array([int(starts[k]) for k in part], pa.int64()),
                            pa.array([row["sizes"][k] for k in part], pa.int64()),
                            pa.array([read(data[row["offsets"][k] : row["offsets"][k + 1]]) for k in part], pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as its token files give it back, with a checksum of its ids."""
    folder = tables.shared_folder(spark, "token-files")
    write_token_files(tables.read(spark, source_dir, "documents"), folder, tokens.tokenizer_file("word_bpe_49k.json"))
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
