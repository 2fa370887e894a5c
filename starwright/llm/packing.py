"""Pack documents into fixed-size training windows, online, by sum of squares.

A level array counts the open windows at each fill level.  Every document goes
to the level that makes the sum of the squared counts smallest, which keeps
few windows open at any level and so lets later documents complete them.
Documents longer than a window fill whole windows first; only their rest is
placed.  When a task ends (or too many windows are open), the contents of the
emptiest open windows are cut to fill the fullest ones, and the one rest that
remains is cut at powers of two, lengths that need no padding.

Each task packs the documents of its own input split, so nothing is shuffled,
no window spans tasks, and a task that is run again gives the same windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tables, tokens

WINDOW = 2048
END_OF_DOCUMENT = 1
#: Open windows of one task; each holds at most one window of ids.
MOST_OPEN = 4096

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class SumOfSquaresPacker:
    """Places (doc_id, ids) items into windows; finished pieces go to ``emit``.

    A piece is (doc_id, start, length, ids, doc_tokens, sequence, offset).
    """

    def __init__(self, window: int, emit: Callable[[tuple], None], most_open: int = MOST_OPEN):
        self.window, self.emit, self.most_open = window, emit, most_open
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.open: list[list[list]] = [[] for _ in range(window + 1)]  # per level: windows, each a list of pieces
        self.sequences = 0

    def _close(self, pieces: list) -> None:
        at = 0
        for doc_id, start, ids, total in pieces:
            self.emit((doc_id, start, len(ids), ids, total, self.sequences, at))
            at += len(ids)
        self.sequences += 1

    def add(self, doc_id, ids: np.ndarray) -> None:
        total, window = len(ids), self.window
        whole = total - total % window
        for start in range(0, whole, window):
            self._close([(doc_id, start, ids[start : start + window], total)])
        size = total - whole
        if not size:
            return
        level = self.best_level(size)
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append((doc_id, whole, ids[whole:], total))
        if level + size == window:
            self._close(pieces)
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1
            if self.counts.sum() > self.most_open:
                self.finish()

    def best_level(self, size: int) -> int:
        """The level (0: a new window) that minimises the sum of squared counts; ties go to the fullest."""
        n = self.counts
        last = self.window - size
        change = 2 * n[size : self.window + 1] + 1  # the level reached gains a window
        change[last] = 0  # a full window is no longer open
        change[1:] += 1 - 2 * n[1 : last + 1]  # the level left loses one
        change[1:][n[1 : last + 1] == 0] = np.iinfo(np.int64).max
        return last - int(np.argmin(change[::-1]))

    def finish(self) -> None:
        """Complete the open windows by cutting the contents of the emptiest ones."""
        left = [x for level in self.open for x in level]
        self.open = [[] for _ in self.open]
        self.counts[:] = 0
        first, last, size = 0, len(left) - 1, lambda x: sum(len(p[2]) for p in x)
        while first < last:
            space = self.window - size(left[last])
            while space and first < last:
                doc_id, start, ids, total = left[first].pop()
                left[last].append((doc_id, start, ids[:space], total))
                if len(ids) > space:
                    left[first].append((doc_id, start + space, ids[space:], total))
                space -= min(space, len(ids))
                first += not left[first]
            if not space:
                self._close(left[last])
                last -= 1
        if first == last:
            self._close_at_powers_of_two(left[first])

    def _close_at_powers_of_two(self, pieces: list) -> None:
        pieces = pieces[::-1]
        left = sum(len(p[2]) for p in pieces)
        while left:
            space = 1 << (left.bit_length() - 1)
            left -= space
            part = []
            while space:
                doc_id, start, ids, total = pieces.pop()
                part.append((doc_id, start, ids[:space], total))
                if len(ids) > space:
                    pieces.append((doc_id, start + space, ids[space:], total))
                space -= min(space, len(ids))
            self._close(part)


def pack(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) in windows of at most ``window`` ids.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit
    integers, ``start`` is the number of its document's ids before it,
    ``offset`` its place in the window ``sequence_id``.  Every document ends
    with ``end_id``; an empty or null text is that id alone.  Repeated rows
    are packed as often as they occur; an empty table gives no pieces; other
    columns are ignored.
    """
    shared = tokens.share_tokenizer(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(shared, space_starts_word=True)
        base = TaskContext.get().partitionId() << 40
        done: list[tuple] = []
        packer = SumOfSquaresPacker(window, done.append)

        def ready() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 7
            columns[3] = [x.tobytes() for x in columns[3]]
            columns[5] = [base + x for x in columns[5]]
            done.clear()
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"])):
                    packer.add(doc_id, np.concatenate([np.frombuffer(ids, dtype="<u4"), end]))
                yield ready()
        packer.finish()
        yield ready()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 ids, one row per piece."""
    docs = tables.read(spark, source_dir, "documents")
    return piece_digests(pack(docs, tokens.tokenizer_file("byte_bpe_50k.json")))
