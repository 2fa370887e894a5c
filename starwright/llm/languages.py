"""Identify languages with one bit-sliced Bloom filter for all of them.

Each slot of the filter holds a bit mask with two bits per language: one for the
n-grams that the language contains, one for those that are typical of it, which
are not much rarer there than where they are most common.  The AND of an
n-gram's slots is the mask of every language that contains the n-gram, so one
look-up answers for all languages at once.  A text's bits are counted per
language, corrected for the false positives that the language's share of set
slots predicts, and the language with the largest share wins.  Typical n-grams
count twice, as quotations and wrong labels bring each language some n-grams of
the others.

Every n-gram of every labelled text is in the filter, which grows with them.  A
filter too large for one broadcast is split by n-gram, and texts meet its parts
one after another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tables

N = 4
HASHES = 3
#: Slots for each n-gram, and the most slots (as a power of two) of a part of the filter.
SLOTS_PER_GRAM, LARGEST = 4, 23
#: A typical n-gram's rate in a language, compared with its highest rate in any, at least.
SHARE = 0.2
UNKNOWN = "und"


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts as 64-bit hashes, and the text that each belongs to.

    Letters are in lower case; a word's n-grams include the space before and after it.
    """
    lengths, parts = [], []
    for text in texts:
        parts.append(f"  {(text or '').lower()}  ")
        lengths.append(len(parts[-1]))
    codes = np.frombuffer("".join(parts).encode("utf-32-le"), dtype="<u4")
    owner = np.repeat(np.arange(len(texts)), lengths)
    letter = _is_letter()[codes]
    keep = letter.copy()  # of other characters, only those next to a letter count, as a space
    keep[1:] |= letter[:-1]
    keep[:-1] |= letter[1:]
    codes, letter, owner = np.where(letter, codes, 32)[keep].astype(np.uint64), letter[keep], owner[keep]
    if len(codes) < N:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(codes) - N + 1
    value, inner = np.zeros(size, np.uint64), np.ones(size, bool)
    for i in range(N):
        value = value * np.uint64(0x100000001B3) + codes[i : i + size]
        if 0 < i < N - 1:
            inner &= letter[i : i + size]
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(32)
    return value[inner], owner[:size][inner]


def slots(gram, size_bits: int) -> list:
    """An n-gram's places in the filter: different bits of its hash."""
    step = (64 - size_bits) // (HASHES - 1)
    return [(gram >> np.uint64(i * step)) & np.uint64((1 << size_bits) - 1) for i in range(HASHES)]


@dataclass
class LanguageFilter:
    """Bit i of a mask: ``languages[i]`` contains the n-gram; bit len(languages) + i: it is typical.

    ``slots`` holds (part, slot, word, mask); a mask has as many 64-bit words as its bits need.
    """

    languages: list[str]
    slots: DataFrame | None = None
    parts: int = 0
    size_bits: int = 0

    @property
    def words(self) -> int:
        return -(-2 * len(self.languages) // 64)

    def part(self, number: int) -> np.ndarray:
        """The masks of one part of the filter, a row per slot."""
        masks = np.zeros((1 << self.size_bits, self.words), dtype=np.uint64)
        table = self.slots.where(F.col("part") == number).toArrow()  # at most one row per slot and word
        masks[table["slot"].to_numpy(), table["word"].to_numpy()] = table["mask"].to_numpy().view(np.uint64)
        return masks


def look_up(found: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """The mask of each n-gram: the AND of its slots."""
    places = slots(found, len(masks).bit_length() - 1)
    return masks[places[0]] & masks[places[1]] & masks[places[2]]


def bit_counts(texts: list[str | None], masks: np.ndarray, part: int, parts: int, bits: int) -> np.ndarray:
    """Per text, the n-grams of this part with each bit, less the expected false positives; last, all n-grams."""
    found, owner = grams(texts)
    mine = found.view(np.int64) % parts == part
    found, owner = found[mine], owner[mine]
    mask = look_up(found, masks)
    n = np.bincount(owner, minlength=len(texts))
    out = np.zeros((len(texts), bits + 1))
    out[:, bits] = n
    for i in range(bits):
        word, bit = i // 64, np.uint64(1 << (i % 64))
        hits = np.bincount(owner[(mask[:, word] & bit) != 0], minlength=len(texts))
        wrong = ((masks[:, word] & bit) != 0).mean() ** HASHES
        out[:, i] = (hits - wrong * n) / max(1e-9, 1 - wrong)
    return out


def language_grams(labelled: DataFrame, languages: list[str]) -> DataFrame:
    """(gram, lang, n): how often each language's texts hold an n-gram; ``lang`` is a place in ``languages``."""
    number = {x: i for i, x in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            spoken = np.array([number[x] for x in batch["lang"].to_pylist()], dtype=np.int64)
            for i in np.unique(spoken):
                texts = batch["text"].take(pa.array(np.flatnonzero(spoken == i))).to_pylist()
                found, n = np.unique(grams(texts)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.full(len(found), i)), pa.array(n)], names=["gram", "lang", "n"]
                )

    return labelled.select("text", "lang").mapInArrow(count, "gram long, lang long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame) -> LanguageFilter:
    """Build the filter from all rows of ``labelled`` (text, lang); rows with a null are left out."""
    labelled = labelled.select("text", "lang").dropna()
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    counts = tables.stored(language_grams(labelled, languages), "language-grams")
    kinds = counts.select("gram").distinct().count()
    if not kinds:
        return LanguageFilter(languages)
    parts = -(-SLOTS_PER_GRAM * kinds // (1 << LARGEST))
    parts += parts % 2 == 0  # an odd number deals by all bits of a hash
    model = LanguageFilter(languages, None, parts, max(10, (SLOTS_PER_GRAM * kinds // parts).bit_length()))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    members = (
        counts.join(F.broadcast(totals), "lang")  # one row per language
        .groupBy("gram")
        .agg(F.collect_list(F.struct("lang", (F.col("n") / F.col("total")).alias("rate"))).alias("spoken"))
        .withColumn("typical", F.expr(f"filter(spoken, x -> x.rate >= {SHARE} * array_max(spoken.rate))"))
        .withColumn("bits", F.expr(f"concat(spoken.lang, transform(typical, x -> x.lang + {len(languages)}))"))
    )
    masks = [
        F.expr(f"aggregate(filter(bits, x -> x div 64 = {w}), 0L, (mask, x) -> mask | shiftleft(1L, cast(x % 64 as int)))")
        for w in range(model.words)
    ]
    step = (64 - model.size_bits) // (HASHES - 1)
    places = [F.shiftrightunsigned("gram", i * step).bitwiseAND(F.lit((1 << model.size_bits) - 1)) for i in range(HASHES)]
    model.slots = tables.stored(
        members.select(F.pmod("gram", F.lit(parts)).alias("part"), F.explode(F.array(*places)).alias("slot"), F.array(*masks).alias("masks"))
        .select("part", "slot", F.posexplode("masks").alias("word", "mask"))
        .groupBy("part", "slot", "word")
        .agg(F.bit_or("mask").alias("mask")),
        "language-filter",
    )
    return model


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs`` (doc_id, text).

    The score is the winner's part of all languages' shares; ties go to the
    first language by name.  A null text and a text without letters, like any
    text when no language was learned, is ``und`` with score 0.  Rows repeat as
    often as they occur; other columns are ignored.
    """
    rows = docs.select("doc_id", "text")
    if not model.parts:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = rows.withColumn("counts", F.lit(None).cast("binary"))
    for number in range(model.parts):
        shared = docs.sparkSession.sparkContext.broadcast(model.part(number))
        if number == model.parts - 1:
            return _met(rows, model, number, shared)
        rows = tables.stored(_met(rows, model, number, shared), "language-counts")
        shared.destroy()


def _met(rows: DataFrame, model: LanguageFilter, number: int, shared) -> DataFrame:
    """``rows`` after meeting one part of the filter: with their counts so far, or with the decision."""
    languages, parts = model.languages, model.parts
    schema = "doc_id long, lang_pred string, score double" if number == parts - 1 else rows.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            texts = part["text"].to_pylist()
            counts = bit_counts(texts, shared.value, number, parts, 2 * len(languages))
            if number:
                counts += np.frombuffer(b"".join(part["counts"].to_pylist())).reshape(counts.shape)
            if number < parts - 1:
                columns = [part["doc_id"], part["text"], pa.array([x.tobytes() for x in counts], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "counts"])
                continue
            shares = np.maximum(0, counts[:, :-1]) / np.maximum(1, counts[:, -1:])
            shares = shares[:, : len(languages)] + shares[:, len(languages) :]
            spoken = [any(map(str.isalpha, x or "")) for x in texts]
            best = shares.argmax(1)
            score = np.where(spoken, shares.max(1) / np.maximum(1e-12, shares.sum(1)), 0.0)
            names = [languages[i] if x else UNKNOWN for i, x in zip(best.tolist(), spoken)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"]
            )

    return rows.mapInArrow(run, schema)


def is_held_out(doc_id: Column) -> Column:
    """One row in four, by checksum, is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its predicted language and whether it was kept from learning."""
    docs = tables.read(spark, source_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    return identify(docs, learn(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
