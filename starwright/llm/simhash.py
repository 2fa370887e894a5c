"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A fingerprint has 64 bits, each the majority vote of the shingles' hashes.
Fingerprints that differ in at most two bits are linked, exactly:

* The 64 bits form six blocks.  Two differing bits touch at most two blocks,
  so linked fingerprints share the bits of at least one choice of four blocks.
  Each such shared pattern is an upper node of the index and the shuffle key.
  It fixes at least 42 bits, so a node holds few fingerprints however many
  documents there are.
* Below an upper node, fingerprints are sorted by Gray rank, which puts similar
  ones side by side.  Every run of eight forms a node with the bits that all of
  them share, and so on up to the upper node.
* A search walks down from its upper node and adds up the differences in the
  bits that each node shares beyond its parent; a node with more than two is
  left out with all that is below it.

Exact copies have one fingerprint and meet the index once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import components, tables

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
FANOUT = 8
#: Fingerprints searched at a time, which bounds a task's memory.
SEARCHED = 20_000
#: Rows read before the complete groups among them are searched.
BLOCK_ROWS = 200_000

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = 256 * np.arange(8)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; a text without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=n)
    votes = np.bincount((hashes.view(np.uint8).reshape(n, 8) + _BYTE_PLACE).ravel(), minlength=2048)
    ones = np.einsum("bv,vk->bk", votes.reshape(8, 256), _BITS_OF_BYTE).ravel()
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint's 64 bits in a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def masks(most_bits: int) -> list[int]:
    """Bit masks of which linked fingerprints share at least one: all blocks but ``most_bits``."""
    blocks = most_bits + 4
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    full = (1 << 64) - 1
    return [full & ~sum(out) for out in combinations(parts, most_bits)]


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit code in Gray order (as a signed long)."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


class GrayIndex:
    """Nodes over fingerprints that are sorted by upper node, then by Gray rank."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.codes = codes
        new = np.concatenate([[True], groups[1:] != groups[:-1]])
        starts, owner = np.flatnonzero(new), np.cumsum(new) - 1
        self.root, self.sizes = owner, np.bincount(owner)
        self.levels = [(np.full(len(codes), ~np.uint64(0)), codes, np.arange(len(codes)), np.ones(len(codes), np.int64))]
        both, either = codes, codes
        while len(both) > len(starts):
            place = np.arange(len(both)) - starts[owner]
            first = np.flatnonzero(place % FANOUT == 0)
            both, either = np.bitwise_and.reduceat(both, first), np.bitwise_or.reduceat(either, first)
            shared = ~(both ^ either)
            width = np.diff(np.append(first, len(place)))
            self.levels.append((shared, both & shared, first, width))
            owner = owner[first]
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))

    def links(self, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places whose codes differ in at most ``most_bits`` bits, per group."""
        found = [], []
        asked = np.flatnonzero(self.sizes[self.root] > 1)
        for at in range(0, len(asked), SEARCHED):
            query = asked[at : at + SEARCHED]
            node, differ = self.root[query], np.zeros(len(query), dtype=np.int64)
            for level in range(len(self.levels) - 1, 0, -1):
                shared, _, first, width = self.levels[level]
                n = width[node]
                ends = np.cumsum(n)
                child = np.repeat(first[node] - (ends - n), n) + np.arange(n.sum())
                query, differ, above = np.repeat(query, n), np.repeat(differ, n), np.repeat(shared[node], n)
                below, pattern, _, _ = self.levels[level - 1]
                differ = differ + np.bitwise_count((self.codes[query] ^ pattern[child]) & below[child] & ~above)
                keep = differ <= most_bits
                query, node, differ = query[keep], child[keep], differ[keep]
            later = node > query
            found[0].append(query[later])
            found[1].append(node[later])
        empty = np.empty(0, dtype=np.int64)
        return np.concatenate([empty, *found[0]]), np.concatenate([empty, *found[1]])


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For places 0..n-1 joined by links (a, b): the smallest place of each one's component."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, before[a], least)
        np.minimum.at(label, before[b], least)
        label = label[label]
        if (label == before).all():
            return label


def near_links(nodes: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most ``most_bits`` bits.

    ``nodes`` holds (node, fingerprint), each fingerprint once.  Within an
    upper node only as many links are returned as keep its members connected.
    """
    code = F.col("fingerprint")
    shared = [code.bitwiseAND(F.lit(_signed(m))) for m in masks(most_bits)]
    uppers = F.array(*[F.struct(F.lit(i).alias("mask"), x.alias("pattern")) for i, x in enumerate(shared)])
    entries = (
        nodes.select("node", "fingerprint", F.explode(uppers).alias("upper"))
        .select("upper.mask", "upper.pattern", "node", "fingerprint")
        .repartition("mask", "pattern")
        .sortWithinPartitions("mask", "pattern", gray_rank(code))
    )

    def search(rows: pa.Table) -> pa.RecordBatch:
        mask, pattern = rows["mask"].to_numpy(), rows["pattern"].to_numpy()
        node, codes = rows["node"].to_numpy(), rows["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
        groups = np.cumsum(np.concatenate([[False], (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])]))
        a, b = GrayIndex(codes, groups).links(most_bits)
        label = smallest_linked(len(codes), a, b)
        joined = np.flatnonzero(label != np.arange(len(codes)))
        return pa.RecordBatch.from_arrays([pa.array(node[joined]), pa.array(node[label[joined]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) < BLOCK_ROWS:
                continue
            rows = pa.Table.from_batches(held)
            mask, pattern = rows["mask"].to_numpy(), rows["pattern"].to_numpy()
            whole = np.flatnonzero((mask != mask[-1]) | (pattern != pattern[-1]))
            cut = int(whole[-1]) + 1 if len(whole) else 0
            if cut:  # the last group may go on in the next batch
                yield search(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
        if held:
            yield search(pa.Table.from_batches(held))

    return entries.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most
    ``most_bits`` bits; ``component_id`` is the smallest doc_id that links
    reach.  Null and empty texts have fingerprint 0 and are linked like others.
    Repeated rows give repeated results.  A row without a doc_id takes part
    in no link and is its own group, with a null component_id.
    """
    marked = tables.stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes = tables.stored(nodes, "fingerprint-nodes")
    reached = components.smallest_reachable(near_links(nodes, most_bits))
    named = nodes.join(reached, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each near-duplicate group.

    Rows without a doc_id stay; rows that repeat a doc_id are copies, of which one stays.
    """
    found = tables.stored(near_duplicates(docs, shingle_words, most_bits), "near-duplicates")
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(tables.read(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
