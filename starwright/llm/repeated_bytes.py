"""Remove byte strings that occurred before, anywhere in the corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier.
The strings that may repeat are put in suffix order by deep-shallow sorting:

1. Every string has an anchor, the smallest hash of the short strings in it.
   Equal strings have equal anchors, so strings whose anchor occurs once are new.
2. Neighbouring strings with one anchor form a run.  Of equal runs only the
   earliest goes on, so a passage with a million copies is sorted once.
3. The runs of an anchor meet in one task.  It sorts their strings by multikey
   quicksort to a shallow depth, and orders those that still agree by blind
   tries, which look only at the places where strings branch.
4. What the sort does not report as the first of its kind has occurred before.

An anchor with over ``CROWD`` different runs is too much for one task: its
strings are told apart by hashes instead, in a plain grouped minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tables

LENGTH = 100
ANCHOR = 50
WIDTH = LENGTH - ANCHOR + 1
SHALLOW = 16
CROWD = 10_000
PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    value, done = _mixed(data.astype(np.uint64) + _BASE), 1
    total, at = None, 0
    while True:  # doubling: the hash of 2n bytes from the hashes of n and n
        if length & done:
            part = value[at:]
            total = part if total is None else _mixed(total[: len(part)] * _BASE + part)
            at += done
        if 2 * done > length:
            return total[: len(data) - length + 1]
        value = _mixed(value[:-done] * _BASE + value[done:])
        done *= 2


def _sliding(best, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``width`` values in a row."""
    done = 1
    while 2 * done <= width:
        x, done = best(x[:-done], x[done:]), 2 * done
    return best(x[: len(x) - width + done], x[width - done :]) if done < width else x


def _pieces(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text, with their places, that together hold each string once."""
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    for at in range(0, len(data) - LENGTH + 1, PIECE):
        yield at, data[at : at + PIECE + LENGTH - 1]


def anchors(data: np.ndarray) -> np.ndarray:
    """The anchor hashes in ``data``, once for each place where they occur."""
    hashes = string_hashes(data, ANCHOR)
    edge = np.zeros(WIDTH - 1, np.uint64)
    around = np.concatenate([edge, _sliding(np.minimum, hashes, WIDTH), edge])
    return hashes[_sliding(np.maximum, around, WIDTH) == hashes]


def runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, hash of all bytes, start, number of strings) of each run in ``data``."""
    least = _sliding(np.minimum, string_hashes(data, ANCHOR), WIDTH)
    change = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    place = np.arange(len(least)) - np.repeat(change, np.diff(np.append(change, len(least))))
    start = np.flatnonzero(place % WIDTH == 0)
    size = np.diff(np.append(start, len(least)))
    strings = string_hashes(data, LENGTH)  # the first and the last string cover the run
    whole = _mixed(strings[start] * _BASE + _mixed(strings[start + size - 1] + size.astype(np.uint64)))
    return least[start], whole, start, size


def _anchor_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch["text"]:
            for _, data in _pieces(text.as_py()):
                yield pa.RecordBatch.from_arrays([pa.array(anchors(data).view(np.int64))], names=["anchor"])


def _run_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            for at, data in _pieces(text.as_py()):
                anchor, whole, start, size = runs(data)
                columns = [anchor.view(np.int64), whole.view(np.int64), np.full(len(start), doc_id), start + at, size]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["anchor", "whole", "doc_id", "start", "size"]
                )


def _run_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed runs of each text."""
    for batch in batches:
        for doc_id, text, found in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"]):
            data = text.as_py().encode()
            anchor, start, size = (found.values.field(x).to_numpy() for x in ("anchor", "start", "size"))
            for i in range(0, len(start), 10_000):
                a, s, n = anchor[i : i + 10_000], start[i : i + 10_000], size[i : i + 10_000]
                parts = [data[x : x + k + LENGTH - 1] for x, k in zip(s.tolist(), n.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a), pa.array(np.full(len(s), doc_id), pa.int64()), pa.array(s), pa.array(parts, pa.binary())],
                    names=["anchor", "doc_id", "start", "bytes"],
                )


def _run_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each single string of the given runs."""
    for batch in batches:
        for anchor, doc_id, start, data in zip(*(batch[x].to_pylist() for x in ("anchor", "doc_id", "start", "bytes"))):
            value = string_hashes(np.frombuffer(data, np.uint8), LENGTH).view(np.int64)
            columns = [np.full(len(value), anchor), value, np.full(len(value), doc_id), start + np.arange(len(value))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["anchor", "value", "doc_id", "start"]
            )


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by ``keys`` (the first counts most), and where new groups begin in it."""
    order = np.lexsort(keys[::-1])
    begins = np.zeros(len(order), bool)
    begins[:1] = True
    for key in keys:
        key = key[order]
        begins[1:] |= key[1:] != key[:-1]
    return order, begins


def first_of_their_kind(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether no earlier one of ``places`` starts an equal string in ``text``.

    Deep-shallow sorting with symbols of eight bytes.
    """
    word = text.astype(np.uint64)
    for n in (1, 2, 4):
        word = (word[:-n] << np.uint64(8 * n)) | word[n:]
    new = np.ones(len(places), bool)
    left, group = np.arange(len(places)), np.zeros(len(places), np.int64)

    def regroup(*keys: np.ndarray) -> None:
        nonlocal left, group
        order, begins = _groups(group, *keys)
        alone = begins & np.append(begins[1:], True)
        left, group = left[order][~alone], np.cumsum(begins)[~alone]

    for depth in range(0, SHALLOW, 8):  # multikey quicksort: part by one symbol, go on among equals
        regroup(word[places[left] + depth])
    depths = [*range(SHALLOW, LENGTH - 8, 8), LENGTH - 8]
    while len(left):  # blind tries: each group hangs its strings where they branch off its first
        begins = np.append(True, group[1:] != group[:-1])
        head = places[left[np.flatnonzero(begins)]][np.cumsum(begins) - 1]
        at = places[left]
        branch, symbol = np.full(len(left), LENGTH), np.zeros(len(left), np.uint64)
        same = np.flatnonzero(~begins)
        for depth in depths:
            seen = word[at[same] + depth]
            off = seen != word[head[same] + depth]
            branch[same[off]], symbol[same[off]] = depth, seen[off]
            same = same[~off]
        new[left[same]] = False
        rest = branch < LENGTH
        left, group, branch, symbol = left[rest], group[rest], branch[rest], symbol[rest]
        regroup(branch, symbol)
    return new


def _new_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of starts whose strings start nowhere earlier; rows come sorted by anchor."""

    def answer(rows: pa.Table) -> pa.RecordBatch:
        order = np.lexsort((rows["start"].to_numpy(), rows["doc_id"].to_numpy()))
        rows = rows.take(pa.array(order))
        parts = rows["bytes"].to_pylist()
        length = np.array([len(x) for x in parts])
        size = length - LENGTH + 1
        row = np.repeat(np.arange(len(parts)), size)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        places = (np.cumsum(length) - length)[row] + inside
        new = np.flatnonzero(first_of_their_kind(np.frombuffer(b"".join(parts), np.uint8), places))
        begin = np.flatnonzero(np.append(True, (np.diff(new) != 1) | (np.diff(row[new]) != 0)))
        at = new[begin]
        columns = [
            rows["doc_id"].to_numpy()[row[at]],
            rows["start"].to_numpy()[row[at]] + inside[at],
            np.diff(np.append(begin, len(new))),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "size"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= CROWD:
            rows = pa.Table.from_batches(held)
            anchor = rows["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if cut:
                yield answer(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
    if held and sum(x.num_rows for x in held):
        yield answer(pa.Table.from_batches(held))


def _starts(ranges) -> np.ndarray:
    """All numbers in a list of (start, size)."""
    if not ranges.is_valid or not len(ranges.values):
        return np.zeros(0, np.int64)
    start, size = ranges.values.field("start").to_numpy(), ranges.values.field("size").to_numpy()
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
        sizes, spans, kept = [], [], []
        for text, runs_, new in zip(batch["text"], batch["runs"], batch["new"]):
            data = (text.as_py() or "").encode()
            at = np.setdiff1d(_starts(runs_), _starts(new), assume_unique=True)
            at.sort()
            far = np.flatnonzero(np.diff(at) > LENGTH)
            begin = at[np.append(0, far + 1)] if len(at) else at
            end = at[np.append(far, len(at) - 1)] + LENGTH if len(at) else at
            cuts = [0, *np.column_stack([begin, end]).ravel().tolist(), len(data)]
            sizes.append(len(data))
            spans.append([{"start": a, "end": b} for a, b in zip(begin.tolist(), end.tolist())])
            kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "spans", "kept"],
        )


def without_repeated_bytes(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for each row of ``docs`` (doc_id, text).

    ``spans`` are the removed byte ranges (end exclusive), ``kept`` the bytes
    that stay.  "Earlier" means a smaller doc_id, or the same document and an
    earlier start, judged on the input.  A null text is empty.  A doc_id names
    one text: rows that repeat it get the same result, and rows without a
    doc_id are left whole.  An anchor with more than ``crowd`` different runs
    is spread over tasks.
    """
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id is not null")
    if _repeats(named):
        named = named.dropDuplicates(["doc_id"])
    repeated = named.select("text").mapInArrow(_anchor_table, "anchor long").groupBy("anchor").count()
    repeated = tables.stored(repeated.where("count > 1").select("anchor"), "repeated-anchors")
    found = named.mapInArrow(_run_table, "anchor long, whole long, doc_id long, start long, size long")
    found = tables.stored(found.join(repeated, "anchor", "left_semi"), "runs")

    earliest = found.groupBy("anchor", "whole").agg(F.min(F.struct("doc_id", "start", "size")).alias("run"))
    earliest = tables.stored(earliest.select("anchor", "run.*"), "different-runs")
    crowded = tables.stored(earliest.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"), "crowded")

    def with_bytes(some: DataFrame) -> DataFrame:
        some = some.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("runs"))  # of one text
        return named.join(some, "doc_id").mapInArrow(_run_bytes, "anchor long, doc_id long, start long, bytes binary")

    ranges = "doc_id long, start long, size long"
    few = with_bytes(earliest.join(crowded, "anchor", "left_anti"))
    new = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_new_strings, ranges)
    if not crowded.isEmpty():
        many = with_bytes(earliest.join(crowded, "anchor", "left_semi"))
        many = many.mapInArrow(_run_strings, "anchor long, value long, doc_id long, start long")
        many = many.groupBy("anchor", "value").agg(F.min(F.struct("doc_id", "start")).alias("first"))
        new = new.union(many.select("first.*", F.lit(1).cast("long").alias("size")))

    def listed(some: DataFrame, name: str) -> DataFrame:
        return some.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias(name))  # of one text

    marked = texts.join(listed(found, "runs"), "doc_id", "left").join(listed(new, "new"), "doc_id", "left")
    return marked.mapInArrow(_cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def _repeats(docs: DataFrame) -> bool:
    return not docs.groupBy("doc_id").count().where("count > 1").isEmpty()


def documents_without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with how many bytes were said before, and a digest of the rest."""
    found = without_repeated_bytes(tables.read(spark, source_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
