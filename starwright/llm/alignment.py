"""Groups of tokens that two tokenizers give the same text, by pointer jumping.

Both tokenizers tile a text's bytes.  Every token points to the farthest-right
token that it overlaps; replacing each pointer by its target's pointer, over
and over, doubles the reach, until every token points to the last token of its
group.  Groups are the shortest stretches at whose ends both tokenizers end a
token.

Neither tokenizer has a token that goes on over a space after another
character, so texts are cut there, and each worker aligns a repeated word once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tables, tokens, worker_memory

#: Words remembered per worker; beyond it the memory starts anew.
REMEMBERED_WORDS = 300_000
LONGEST_REMEMBERED = 64
BYTES_PER_STEP = 4_000_000
#: New words that go through the tokenizers at a time.
WORDS_PER_STEP = 20_000
#: Linked id pairs counted in a task before they are summed, and pair counts sent to the executors at a time.
LINKS_PER_STEP = 1_000_000
BLOCK_PAIRS = 5_000_000

_WORD_END = re.compile(r"(?<=\S)(?= )")
_SPACE_AFTER_SPACE = r"(^|[\s\v\x1c-\x1f\x85\p{Z}]) "
_SPACE = "▁"

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary"


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of two tilings of the same bytes, the last token of its group.

    ``ends_a`` and ``ends_b`` are the tokens' ends in ascending order.  Tokens
    are numbered through, those of ``a`` first.
    """
    over_a = len(ends_a) + np.searchsorted(ends_b, ends_a)  # the b token that holds a token's last byte
    over_b = np.searchsorted(ends_a, ends_b)
    itself = len(ends_a) + np.arange(len(ends_b))
    target = np.concatenate([over_a, np.where(ends_a[over_b] > ends_b, over_b, itself)])
    while True:
        further = target[target]
        if np.array_equal(further, target):
            return target[: len(ends_a)], target[len(ends_a) :]
        target = further


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (a) and a piece model (b)."""

    def __init__(self, definition_a: str, model_b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition_a)
        self.a.encode_special_tokens = True  # a special string in a text is plain text
        self.b = SentencePieceProcessor(model_proto=model_b)
        alphabet = byte_level_alphabet()
        plain = self.a.get_vocab_size(with_added_tokens=False)
        names = [self.a.id_to_token(i) or "" for i in range(plain)]
        self.bytes_a = [bytes(alphabet[c] for c in x) if set(x) <= alphabet.keys() else b"" for x in names]
        self.bytes_b = [
            bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace(_SPACE, " ").encode()
            for i, x in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        if any(_SPACE in x.lstrip(_SPACE) for x in map(self.b.id_to_piece, range(self.b.get_piece_size()))):
            raise ValueError("the piece model joins words, so its texts cannot be cut at spaces")
        self.lengths_a, self.lengths_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        self.names = list(map(str, range(max(len(self.bytes_a), len(self.bytes_b)))))
        self.lone_space = [self.b.piece_to_id(_SPACE)]
        self.known: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.known.clear()
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.sizes = np.empty((0, 5), dtype=np.int64)  # a tokens, b tokens, groups, links, 1 if the bytes differ

    @staticmethod
    def _bytes(vocabulary: list[bytes], ids: list[list[int]]) -> bytes:
        return b"".join(map(vocabulary.__getitem__, chain.from_iterable(ids)))

    def _learn(self, words: list[str]) -> None:
        """Align new words, each of which starts with a space."""
        ids_a = [x.ids for x in self.a.encode_batch_fast(words, add_special_tokens=False)]
        ids_b = [x or self.lone_space for x in self.b.encode([x[1:] for x in words], num_threads=1)]
        differ = np.zeros(len(words), dtype=np.int64)
        if not "".join(words).encode() == self._bytes(self.bytes_a, ids_a) == self._bytes(self.bytes_b, ids_b):
            for i, word in enumerate(words):
                if not word.encode() == self._bytes(self.bytes_a, ids_a[i : i + 1]) == self._bytes(self.bytes_b, ids_b[i : i + 1]):
                    differ[i], ids_a[i], ids_b[i] = 1, (), ()
        n_a = np.fromiter(map(len, ids_a), np.int64, len(words))
        n_b = np.fromiter(map(len, ids_b), np.int64, len(words))
        a = np.fromiter(chain.from_iterable(ids_a), np.int64, n_a.sum())
        b = np.fromiter(chain.from_iterable(ids_b), np.int64, n_b.sum())
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        group_a, group_b = last_of_group(ends_a, ends_b)
        # Each stretch between two neighbouring ends lies in one token of either side: a link.
        cuts = np.union1d(ends_a, ends_b)
        links = pair_keys(a[np.searchsorted(ends_a, cuts)], b[np.searchsorted(ends_b, cuts)])
        firsts_a = np.flatnonzero(np.diff(group_a, prepend=-1))
        firsts_b = np.flatnonzero(np.diff(group_b, prepend=-1))
        word_ends = np.concatenate([[0], np.cumsum(n_a)])
        group_cuts = np.searchsorted(firsts_a, word_ends)
        link_cuts = np.searchsorted(cuts, np.concatenate([[0], ends_a])[word_ends], side="right")
        names_a = list(map(self.names.__getitem__, a.tolist()))
        names_b = list(map(self.names.__getitem__, b.tolist()))
        cuts_a, cuts_b = [*firsts_a.tolist(), len(a)], [*firsts_b.tolist(), len(b)]
        shown = [
            ",".join(names_a[i:j]) + "|" + ",".join(names_b[k:m])
            for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])
        ]
        at_group, at_link = group_cuts.tolist(), link_cuts.tolist()
        start = len(self.groups)
        self.groups += [";".join(shown[i:j]) for i, j in zip(at_group, at_group[1:])]
        self.links += [links[i:j].tobytes() for i, j in zip(at_link, at_link[1:])]
        new = np.stack([n_a, n_b, np.diff(group_cuts), np.diff(link_cuts), differ], axis=1)
        self.sizes = np.concatenate([self.sizes, new])
        self.known.update(zip(words, range(start, start + len(words))))

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """The columns after ``doc_id`` of :data:`ALIGNED` for a step of texts."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        lists = pc.split_pattern(texts, " ")
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words = lists.flatten().dictionary_encode()
        kinds = [" " + x for x in words.dictionary.to_pylist()]
        # White space in a row may share a token: such texts are cut only after other characters.
        spaced = np.flatnonzero(pc.match_substring_regex(texts, _SPACE_AFTER_SPACE).to_numpy(zero_copy_only=False))
        cut = {i: _WORD_END.split(" " + texts[i].as_py()) for i in spaced.tolist()}
        wanted = dict.fromkeys(kinds)
        for parts in cut.values():
            wanted.update(dict.fromkeys(parts))
        if len(self.known) + len(wanted) > REMEMBERED_WORDS:
            self._forget()
        new = [x for x in wanted if x not in self.known]
        for at in range(0, len(new), WORDS_PER_STEP):
            self._learn(new[at : at + WORDS_PER_STEP])
        kind_codes = np.fromiter(map(self.known.__getitem__, kinds), np.int64, len(kinds))
        codes = kind_codes[words.indices.to_numpy()]
        empty = pc.equal(pc.binary_length(texts), 0).to_pylist()
        sizes, groups, links = [], [], []
        for i, (start, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
            own = np.array([self.known[x] for x in cut[i]]) if i in cut else codes[start:end]
            size = self.sizes[own].sum(axis=0)
            if empty[i] or size[4]:
                sizes.append(np.zeros(5, dtype=np.int64))
                groups.append("")
                links.append(b"")
                continue
            own = own.tolist()
            sizes.append(size)
            groups.append(";".join([self.groups[x] for x in own]))
            links.append(b"".join([self.links[x] for x in own]))
        for x in new:
            if len(x) > LONGEST_REMEMBERED:
                number = self.known.pop(x)
                self.groups[number], self.links[number] = "", b""
        counts = np.array(sizes).reshape(-1, 5)
        return [pa.array(counts[:, i]) for i in range(4)] + [pa.array(groups, pa.string()), pa.array(links, pa.binary())]


def pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number per id pair: the first id in the upper half, the second in the lower."""
    return (a.astype("<u4") << 16) | b.astype("<u4")


def _steps(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose ``column`` holds about ``most`` bytes or a single row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most)))
        yield batch.slice(at, end - at)
        at = end


def align(docs: DataFrame, tokenizer_a: str, model_b: str) -> DataFrame:
    """Token groups of every row of ``docs`` (doc_id, text), see :data:`ALIGNED`.

    The tokens are those of a space and the text.  ``groups`` lists them as
    ``a1,a2|b1;a3|b2,b3``; ``links`` holds one :func:`pair_keys` number per
    overlapping pair, little-endian.  A null or empty text has no tokens, nor
    has one whose tokens do not give back its bytes.  Rows repeat as often as
    they occur; an empty table gives no rows; other columns are ignored.
    Both vocabularies must have at most 65,536 entries.
    """
    spark = docs.sparkSession
    with open(tokenizer_a, encoding="utf-8") as a, open(model_b, "rb") as b:
        shared = spark.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens.one_thread()
        aligner = worker_memory.kept(("aligner", hash(shared.value)), lambda: Aligner(*shared.value))
        names = [x.split()[0] for x in ALIGNED.split(", ")]
        for batch in batches:
            for part in _steps(batch, "text", BYTES_PER_STEP):
                yield pa.RecordBatch.from_arrays([part["doc_id"], *aligner.align(part["text"])], names=names)

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how many links hold an id pair; ``best`` if none of its b id has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_memory.release()
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate([np.empty(0, "<u4"), *held]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], names=["pair", "n"])

        for batch in batches:
            for part in _steps(batch, "links", 4 * LINKS_PER_STEP):
                held.append(np.frombuffer(b"".join(part["links"].to_pylist()), dtype="<u4"))
                size += len(held[-1])
                if size > LINKS_PER_STEP:
                    yield summed()
                    size = 0
        yield summed()

    counts = aligned.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = tables.stored(counts.withColumn("b", F.col("pair").bitwiseAND(0xFFFF)), "pair-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its links.

    ``count_sum`` adds up the corpus-wide counts of a row's links; ``n_best``
    counts the links whose pair is the commonest of its b id.  The counts go to
    the executors in blocks of bounded size, usually a single one.
    """
    spark = aligned.sparkSession
    counts = tables.stored(pair_counts(aligned), "best-pairs")
    blocks = max(1, -(-counts.count() // BLOCK_PAIRS))
    out = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for number in range(blocks):
        rows = counts.where(F.pmod("pair", F.lit(blocks)) == number).toArrow().sort_by("pair")
        arrays = tuple(rows[x].to_numpy() for x in ("pair", "n", "best"))
        shared = spark.sparkContext.broadcast((arrays[0].astype("<u4"), arrays[1], arrays[2].astype(np.int64)))
        last = number == blocks - 1
        out = _add_counts(out, shared, keep_links=not last)
        if not last:
            out = tables.stored(out, "link-counts")
            shared.destroy()
    return out


def _add_counts(rows: DataFrame, shared, keep_links: bool) -> DataFrame:
    schema = rows.schema if keep_links else rows.drop("links").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_memory.release()
        pairs, counts, best = shared.value
        for batch in batches:
            for part in _steps(batch, "links", 4 * LINKS_PER_STEP):
                held = part["links"].to_pylist()
                links = np.frombuffer(b"".join(held), dtype="<u4")
                ends = np.cumsum([0] + [len(x) // 4 for x in held])
                kinds, kind = np.unique(links, return_inverse=True)
                at = np.minimum(np.searchsorted(pairs, kinds), max(len(pairs) - 1, 0))
                found = pairs[at] == kinds if len(pairs) else np.zeros(len(kinds), dtype=bool)
                columns = {x: part[x] for x in schema.names}
                for name, values in (("n_best", best), ("count_sum", counts)):
                    of_kind = np.where(found, values[at], 0) if len(pairs) else np.zeros(len(kinds), dtype=np.int64)
                    sums = np.concatenate([[0], np.cumsum(of_kind[kind])])
                    columns[name] = pa.array(part[name].to_numpy() + sums[ends[1:]] - sums[ends[:-1]])
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, schema)


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups and links of every document between a byte-level and a piece vocabulary."""
    aligned = align(
        tables.read(spark, source_dir, "documents"),
        tokens.tokenizer_file("byte_bpe_50k.json"),
        tokens.tokenizer_file("piece_bpe_32k.model"),
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    stored = tables.stored(
        aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "links"), "aligned-tokens"
    )
    return with_link_counts(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
