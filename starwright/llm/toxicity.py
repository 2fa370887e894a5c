"""Score documents for toxicity after undoing disguised spellings.

Disguised words (digits and signs for letters, doubled or stretched letters,
letters set apart) are read as the output of a noisy channel.  A token spans a lattice of
possible spellings, and the Viterbi path through it is the likeliest one under
a character language model that is counted over the whole corpus.  The
restored words are then scored by a logistic model over word beginnings.

The language model's size depends on its alphabet only, and the classifier is
fitted on a bounded sample of labelled rows; every text is scored whole.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tables, worker_memory

#: Labelled rows of each class that the classifier is fitted on, at most.
SAMPLE_PER_CLASS = 4000
#: Word beginnings that the classifier weighs.
FEATURES = 1000
PREFIXES = range(3, 8)

#: Letters that a digit or sign may stand for.
STANDS_FOR = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
}
#: Costs in nats.  MEANT: a sign stands for itself; HALVED: a letter written twice is meant once, which is rarer.
SUBSTITUTED, SHORTENED, HALVED, JOINED, MEANT = 1.5, 0.5, 3.0, 0.2, 3.0

_SIGNS = re.escape("".join(STANDS_FOR))
_DISGUISED = re.compile(rf"[{_SIGNS}][^\W\d_]|[^\W\d_][0-9@$+€]+(?![^\W_])|([^\W\d_])\1")
#: Letters set apart stand between white space or punctuation; an apostrophe after or before a letter belongs to a word.
_SET_APART = rf"(^|[^\p{{L}}\p{{N}}])[\p{{L}}{_SIGNS}]([ .*_-][\p{{L}}{_SIGNS}]){{2,}}([^\p{{L}}\p{{N}}]|$)"
_APART = re.compile(
    rf"(?<![^\W_])(?<![^\W_]['’])(?:[^\W\d_]|[{_SIGNS}])(?:[ .*_-](?:[^\W\d_]|[{_SIGNS}])){{2,}}(?![^\W_])(?!['’][^\W_])"
)
_LETTERS = re.compile(r"[^\W\d_]+")

#: Class 0 is everything between words, class 1 any letter beyond the alphabet.
ALPHABET = [c for c in map(chr, range(0x61, 0x180)) if c.isalpha() and c.islower()]
K = len(ALPHABET) + 2
_CLASS = {c: i + 2 for i, c in enumerate(ALPHABET)}
_CLASS_OF_CODE = np.array([_CLASS.get(chr(c), int(chr(c).isalpha())) for c in range(0x250)] + [1], dtype=np.int64)


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each three letters follow one another, over all texts; (K, K, K)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(K**3, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                texts = [x or "" for x in batch["text"].slice(at, 500).to_pylist()]
                text = "  ".join(["", *texts, ""]).lower()
                codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
                c = _CLASS_OF_CODE[np.minimum(codes, 0x250)]
                total += np.bincount((c[:-2] * K + c[1:-1]) * K + c[2:], minlength=K**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["letters", "n"])

    counts = np.zeros(K**3)
    sums = docs.select("text").mapInArrow(run, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n"))
    for row in sums.collect():  # at most K ** 3 rows, whatever the corpus
        counts[row.letters] = row.n
    return counts.reshape(K, K, K)


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log-probabilities of a letter after two others, backed off to shorter contexts."""
    single = (counts.sum((0, 1)) + 1) / (counts.sum() + K)
    pairs = counts.sum(0)
    double = (pairs + 5 * single) / (pairs.sum(1, keepdims=True) + 5)
    triple = (counts + 5 * double[None]) / (counts.sum(2, keepdims=True) + 5)
    return -np.log(triple).astype(np.float32)


class Decoder:
    """Restores disguised words."""

    def __init__(self, costs: np.ndarray):
        self.costs = memoryview(np.ascontiguousarray(costs).reshape(-1))

    def steps(self, token: str, at: int, apart: bool) -> list[tuple[int, str, float]]:
        """Ways on through the lattice: (next place, letters read, cost)."""
        c = token[at]
        if apart and c in " .*_-":
            return [(at + 1, "", JOINED), (at + 1, " ", 0.0)]
        steps = [(at + 1, x, SUBSTITUTED) for x in STANDS_FOR.get(c, "")]
        steps.append((at + 1, c if c.isalpha() else " ", MEANT if c in STANDS_FOR else 0.0))
        if c.isalpha() and token[at : at + 2] == c * 2 and (at == 0 or token[at - 1] != c):
            end = at + 2
            while token[end : end + 1] == c:
                end += 1
            steps += [(end, c, HALVED)] if end == at + 2 else [(end, c, SHORTENED), (end, c + c, SHORTENED)]
        return steps

    def decode(self, token: str, apart: bool = False) -> str:
        """The likeliest spelling; words that the token joins come apart at a space."""
        costs, n = self.costs, len(token)
        best: list[dict] = [{} for _ in range(n + 1)]
        best[0][0, 0] = (0.0, None)
        for at in range(n):
            here, best[at] = best[at], {}
            if not here:
                continue
            for end, letters, extra in self.steps(token, at, apart):
                classes = [0 if x == " " else _CLASS.get(x, 1) for x in letters]
                after = best[end]
                for (a, b), (cost, path) in here.items():
                    cost += extra
                    for c in classes:
                        if c or b:  # white space in a row counts once
                            cost += costs[(a * K + b) * K + c]
                            a, b = b, c
                    if (a, b) not in after or cost < after[a, b][0]:
                        after[a, b] = (cost, (path, letters))
        ends = [(cost + (costs[(a * K + b) * K] if b else 0), i, p) for i, ((a, b), (cost, p)) in enumerate(best[n].items())]
        path, out = min(ends, key=lambda x: x[:2])[2], []
        while path:
            path, letters = path
            out.append(letters)
        return "".join(reversed(out)).strip()

    def restored(self, token: str) -> str:
        return self.decode(token) if _DISGUISED.search(token) else token

    def joined(self, text: str) -> str:
        """A text with its letters set apart put together again."""
        return _APART.sub(lambda m: self.decode(m[0], apart=True), text)


def beginnings(word: str) -> list[str]:
    """A word's features: its first letters, and the whole word."""
    return [word[:k] for k in PREFIXES if len(word) >= k] + [word + "."]


@dataclass
class Model:
    """What a scoring task needs; ``features`` maps a word beginning to its column."""

    costs: np.ndarray
    features: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = -5.0
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


class Reader:
    """Turns texts into restored words; remembers those that take time to read."""

    MOST_WORDS = 200_000

    def __init__(self, model: Model):
        self.model = model
        self.decoder = Decoder(model.costs)
        self.known: dict[str, tuple[int, ...]] = {}
        self.stems = {f.rstrip(".")[: PREFIXES[0]] for f in model.features}  # no other word has features

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Where each text's tokens start, the tokens' codes, and the distinct tokens."""
        texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
        apart = np.flatnonzero(pc.match_substring_regex(texts, _SET_APART).to_numpy(zero_copy_only=False))
        if len(apart):
            all_texts = texts.to_pylist()
            for i in apart:
                all_texts[i] = self.decoder.joined(all_texts[i])
            texts = pa.array(all_texts, pa.large_string())
        lists = pc.utf8_split_whitespace(texts)
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        tokens = lists.flatten().dictionary_encode()
        return offsets, tokens.indices.to_numpy(zero_copy_only=False), tokens.dictionary.to_pylist()

    def token_features(self, token: str) -> tuple[int, ...]:
        found = self.known.get(token)
        if found is None:
            columns = self.model.features
            restored = self.decoder.restored(token)
            words = [w for w in _LETTERS.findall(restored) if w[: PREFIXES[0]] in self.stems]
            found = tuple([columns[f] for w in words for f in beginnings(w) if f in columns])
            if words or restored is not token:
                if len(self.known) >= self.MOST_WORDS:
                    self.known.clear()
                self.known[token] = found
        return found

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How often each feature occurs in each text, as log(1 + n)."""
        offsets, codes, tokens = self.words(texts)
        columns = [self.token_features(t) for t in tokens]
        n = np.fromiter(map(len, columns), np.int64, len(columns))
        out = np.zeros((len(texts), len(self.model.features)), dtype=np.float32)
        met = np.flatnonzero(n[codes] > 0) if len(codes) else np.zeros(0, np.int64)
        for doc, code in zip((np.searchsorted(offsets, met, side="right") - 1).tolist(), codes[met].tolist()):
            for column in columns[code]:
                out[doc, column] += 1
        return np.log1p(out)


def _reader(shared: Broadcast) -> Reader:
    """This worker's reader for a model, kept between tasks."""
    model = shared.value
    return worker_memory.kept(("reader", model.key), lambda: Reader(model))


def _telling_beginnings(sample: DataFrame, shared: Broadcast, most: int) -> list[str]:
    """The word beginnings that speak most clearly for toxic rows of the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            reader = _reader(shared)
            offsets, codes, tokens = reader.words(batch["text"])
            features = [{f for w in _LETTERS.findall(reader.decoder.restored(t)) for f in beginnings(w)} for t in tokens]
            for i, toxic in enumerate(batch["toxic"].to_pylist()):
                met = set(codes[offsets[i] : offsets[i + 1]].tolist())
                found[toxic].update(set().union(*[features[c] for c in met]))
        names = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_pydict(
            {"feature": names, "clean": [found[0][x] for x in names], "toxic": [found[1][x] for x in names]}
        )

    totals = sample.groupBy("toxic").count().collect()
    n = {r.toxic: r["count"] for r in totals}
    rate = (F.col("toxic") + 0.5) / (n.get(1, 0) + 1) / ((F.col("clean") + 0.5) / (n.get(0, 0) + 1))
    rows = (
        sample.select("text", "toxic")
        .mapInArrow(run, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("toxic >= 3")
        .orderBy((F.col("toxic") * F.log(rate)).desc(), "feature")
        .limit(most)
        .collect()
    )
    return [r.feature for r in rows]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Ridge logistic regression by accelerated gradient steps; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())).astype(np.float32)
    step = 4 / max(1e-6, float((share * (x**2).sum(1)).sum()))
    w = last = np.zeros(x.shape[1], dtype=np.float32)
    for i in range(rounds):
        ahead = w + i / (i + 3) * (w - last)
        wrong = share * (1 / (1 + np.exp(-(x @ ahead))) - y)
        last, w = w, ahead - step * (wrong @ x + ridge * np.append(ahead[:-1], 0))
    return w[:-1].astype(np.float64), float(w[-1])


def learn(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, most_features: int = FEATURES) -> Model:
    """Count the language model over ``docs`` (doc_id, text) and fit the classifier on ``labels`` (doc_id, toxic).

    At most ``per_class`` labelled documents of each class are used, picked by
    hash.  Without rows of both classes every score is low.
    """
    spark = docs.sparkSession
    model = Model(letter_costs(letter_counts(docs)))
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    picked = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    few = F.broadcast(picked[0].union(picked[1]))  # at most per_class rows of each
    sample = tables.stored(docs.select("doc_id", "text").join(few, "doc_id").select("text", "toxic"), "labelled-sample")
    names = _telling_beginnings(sample, spark.sparkContext.broadcast(model), most_features)
    if not names:
        return model
    model = Model(model.costs, {f: i for i, f in enumerate(names)})
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [r.tobytes() for r in _reader(shared).counts(batch["text"]).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()), batch["toxic"]], names=["x", "toxic"])

    rows = sample.mapInArrow(run, "x binary, toxic int").collect()
    x = np.frombuffer(b"".join(r.x for r in rows), dtype=np.float16).reshape(len(rows), -1).astype(np.float32)
    model.weights, model.bias = _logistic(x, np.array([r.toxic for r in rows], dtype=np.float32))
    return Model(model.costs, model.features, model.weights, model.bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text); 1 is surely toxic.

    Null and empty texts get the score of a text without telling words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _scored(batches, shared):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def _scored(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches, with a score for each row."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            logit = _reader(shared).counts(part["text"]) @ shared.value.weights + shared.value.bias
            yield part, 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def is_held_out(doc_id: Column) -> Column:
    """One row in five, by checksum, is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from ``labels`` (doc_id, toxic) of the rows that are not held out."""
    labels = labels.where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    return learn(docs, labels)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_from_labels(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _scored(batches, shared):
            yield part.filter(pa.array(found < threshold))

    return docs.mapInArrow(run, docs.schema)


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its toxicity score and whether it was kept from learning."""
    docs = tables.read(spark, source_dir, "documents")
    found = score(docs, learn_from_labels(docs, tables.read(spark, source_dir, "labels")))
    return found.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
