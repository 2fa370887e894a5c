"""Find benchmark passages in training documents through a positional inverted index.

The documents are indexed in shards: each shard holds whole documents and, for
every term that a benchmark uses, the sorted positions where it stands.  The
index is stored as a table.  A phrase is found by intersecting its terms'
position lists, each shifted by the term's place in the phrase, from the
rarest term of the shard on.  Shards answer every phrase alone, so neither
postings nor texts are ever shuffled, however common a term is.

Benchmarks reach the executors in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tables

WINDOW = 10
#: Words of the documents in one shard of the index (a longer document is a shard of its own).
SHARD_WORDS = 1_000_000
#: Characters of benchmark text that are sent to the executors at a time.
BLOCK_CHARS = 50_000_000

INDEX = (
    "shard long, doc_ids array<long>, doc_words array<long>, terms array<string>, counts array<long>, positions binary"
)
MATCHES = "shard long, place int, doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"

#: ASCII letters in lower case; every other ASCII character but digits is a space.
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of letters a-z (from either case), digits and characters beyond ASCII."""
    return (text or "").encode().translate(_FOLDED).split()


def phrases(items: list[tuple], window: int) -> dict[tuple[bytes, ...], set[str]]:
    """Every window of consecutive words, with the items that hold it; a shorter item is one window."""
    found: dict[tuple[bytes, ...], set[str]] = {}
    for item_id, text in items:
        w = words(text)
        for at in range(max(1, len(w) - window + 1) if w else 0):
            found.setdefault(tuple(w[at : at + window]), set()).update([str(item_id)] if item_id is not None else [])
    return found


def build_index(docs: DataFrame, terms: Broadcast, gap: int) -> DataFrame:
    """One row per shard: its documents and the positions of each of ``terms``.

    ``gap`` unused positions stand before every document, so no phrase that
    is shorter than the gap can run from one document into the next.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {w: i for i, w in enumerate(terms.value)}
        base, made, held = TaskContext.get().partitionId() << 32, 0, 0
        doc_ids, sizes, codes = [], [], []

        def shard() -> pa.RecordBatch:
            nonlocal made, held
            found = np.concatenate(codes)
            at = np.flatnonzero(found >= 0)
            positions = at[np.argsort(found[at], kind="stable")].astype("<i4")
            counts = np.bincount(found[at], minlength=len(known))
            used = np.flatnonzero(counts)
            row = {
                "shard": base + made,
                "doc_ids": list(doc_ids),
                "doc_words": list(sizes),
                "terms": [terms.value[i].decode() for i in used],
                "counts": counts[used].tolist(),
                "positions": positions.tobytes(),
            }
            made, held = made + 1, 0
            for x in (doc_ids, sizes, codes):
                x.clear()
            return pa.RecordBatch.from_pylist([row], schema=_INDEX_SCHEMA)

        apart = np.full(gap, -1, dtype=np.int32)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                w = words(text.as_py())
                doc_ids.append(doc_id)
                sizes.append(len(w))
                codes += [apart, np.fromiter(map(known.get, w, repeat(-1)), np.int32, len(w))]
                held += len(w)
                if held >= SHARD_WORDS:
                    yield shard()
        if doc_ids:
            yield shard()

    return docs.select("doc_id", "text").mapInArrow(run, INDEX)


_INDEX_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_words", pa.list_(pa.int64())),
        ("terms", pa.list_(pa.string())),
        ("counts", pa.list_(pa.int64())),
        ("positions", pa.binary()),
    ]
)
_MATCH_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("place", pa.int32()),
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def phrase_starts(postings: dict[bytes, np.ndarray], phrase: tuple[bytes, ...], slop: int = 0) -> np.ndarray:
    """Where ``phrase`` starts, each term at most ``slop`` words from its place."""
    lists = []
    for offset, term in enumerate(phrase):
        if (at := postings.get(term)) is None:
            return np.empty(0, dtype=np.int64)
        lists.append((len(at), offset, at))
    lists.sort(key=lambda x: x[:2])
    _, offset, at = lists[0]
    starts = at.astype(np.int64) - offset
    for _, offset, at in lists[1:]:
        if not len(starts):
            break
        near = np.searchsorted(at, starts + offset - slop)
        met = at[np.minimum(near, len(at) - 1)]
        starts = starts[(near < len(at)) & (met <= starts + offset + slop)]
    return starts


def search_index(index: DataFrame, wanted: Broadcast, gap: int, slop: int = 0) -> DataFrame:
    """Per document, the merged spans of words that any phrase covers, and the items found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = [(p, sorted(items)) for p, items in wanted.value.items()]
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                all_positions = np.frombuffer(row["positions"], dtype="<i4")
                cuts = np.cumsum(row["counts"])[:-1] if row["counts"] else []
                postings = dict(zip((t.encode() for t in row["terms"]), np.split(all_positions, cuts)))
                sizes = np.array(row["doc_words"], dtype=np.int64)
                first = np.cumsum(sizes + gap) - sizes
                edges = np.zeros(int(sizes.sum()) + gap * (len(sizes) + 1) + 1, dtype=np.int32)
                items: dict[int, set[str]] = {}
                for phrase, ids in listed:
                    starts = phrase_starts(postings, phrase, slop)
                    if len(starts):
                        docs = np.searchsorted(first, starts + min(slop, len(phrase)), side="right") - 1
                        np.add.at(edges, np.maximum(starts, first[docs]), 1)
                        np.add.at(edges, np.minimum(starts + len(phrase), first[docs] + sizes[docs]), -1)
                        for d in set(docs.tolist()):
                            items.setdefault(d, set()).update(ids)
                covered = np.diff(np.concatenate([[0], np.cumsum(edges) > 0, [0]]).astype(np.int8))
                begin, end = np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)
                spans: dict[int, list[dict]] = {}
                for d, b, e in zip((np.searchsorted(first, begin, side="right") - 1).tolist(), begin.tolist(), end.tolist()):
                    spans.setdefault(d, []).append({"start": b - int(first[d]), "end": e - int(first[d])})
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": [row["shard"]] * len(sizes),
                        "place": list(range(len(sizes))),
                        "doc_id": row["doc_ids"],
                        "n_words": row["doc_words"],
                        "spans": [spans.get(d, []) for d in range(len(sizes))],
                        "items": [sorted(items.get(d, [])) for d in range(len(sizes))],
                    },
                    schema=_MATCH_SCHEMA,
                )

    return index.mapInArrow(run, MATCHES)


def _merged(parts: list[DataFrame]) -> DataFrame:
    """One row per document from the results of several benchmark blocks."""
    union = parts[0]
    for x in parts[1:]:
        union = union.unionByName(x)
    last = "element_at(done, -1)"
    return (
        union.groupBy("shard", "place", "doc_id", "n_words")
        .agg(
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .withColumn(
            "spans",
            F.expr(
                f"""aggregate(spans, slice(spans, 1, 0), (done, x) ->
                if(size(done) > 0 and {last}.end >= x.start,
                   concat(slice(done, 1, size(done) - 1),
                          array(named_struct('start', {last}.start, 'end', greatest({last}.end, x.end)))),
                   concat(done, array(x))))"""
            ),
        )
    )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Benchmark passages in ``docs`` (doc_id, text), one row per document.

    A passage is any window of ``window`` consecutive words of a benchmark
    item (item_id, text), or a whole shorter item.  ``spans`` lists the
    covered word ranges (end exclusive, merged), ``items`` the item ids as
    sorted text.  With ``slop`` above 0, terms may stand that many words away
    from their place (a proximity match).

    Null and empty texts have no words and match nothing; an item without an
    id still covers words but is not listed; repeated rows are answered each;
    an empty benchmark gives rows without spans.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars) or 1
    found = []
    for block in range(blocks):
        # Each block is bounded: an even share of the items by hash.
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        wanted = phrases([tuple(r) for r in mine.collect()], window)
        terms = sorted(set(chain.from_iterable(wanted)))
        gap = window + 2 * slop
        index = tables.stored(build_index(docs, spark.sparkContext.broadcast(terms), gap), "word-positions")
        found.append(search_index(index, spark.sparkContext.broadcast(wanted), gap, slop))
    result = _merged(found) if blocks > 1 else found[0]
    return result.select("doc_id", "n_words", "spans", "items")


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged.

    Rows are told apart by doc_id and text, so each is judged by its own text
    even where its doc_id is null or shared.  Null and empty texts stay, and an
    empty benchmark keeps every row.
    """
    key = F.xxhash64("doc_id", "text")
    found = find_passages(docs.select(key.alias("doc_id"), "text"), benchmark)
    hit = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("hit")).distinct()
    return docs.join(hit, key == F.col("hit"), "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the number of its words inside benchmark passages."""
    found = find_passages(tables.read(spark, source_dir, "documents"), tables.read(spark, source_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
