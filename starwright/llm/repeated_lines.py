"""Delete later copies of repeated line runs, found with a suffix array over line ids.

Every line gets an id, and a text is a sequence of ids.  Texts that several
documents share are one long repeated run: only the first of these documents
goes on, for all of them, however many there are.  Lines that occur once in the
different texts cannot be part of another repeated run: they drop out at once
and end the suffixes before them.  Prefix doubling then orders the suffixes by their first
1, 2, 4, ... lines, each order from the one before, until no run of that many
lines repeats.

Neighbours in the last order share the longest runs.  The length of what they
share follows from the stored orders: the last order in which both stand at one
place gives a power of two, and the rest is read in the same way where that run
ends.  The longer of a suffix's two common prefixes is the longest run from its
first line on that stands elsewhere too; such runs that no earlier start covers
are the maximal repeated runs of a document.

Every repeated run counts, a single short line too, unless the caller asks for
runs of at least ``min_words`` words.  The suffixes that share such a beginning
are one longest-common-prefix interval; its first run stays and the others go.
It is enough to compare the shortest runs of that many words from each line on
and up to each line: together they cover every longer repeated run and nothing
else.  Without a minimum these are the single lines, as each line of a repeated
run repeats.

A very common line is one key of a grouped count and of a join that Spark can
split; it is never collected.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.llm import tables

#: Scripts written without spaces, where each letter counts as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
#: A word; a longer string without white space counts once per 20 characters.
_WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]{{1,20}}"

_DOC = ["doc_id", "text_hash"]


def _text_hash(text: str) -> Column:
    return F.unhex(F.md5(text)).alias("text_hash")


def _different_texts(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per text: the first document with it, whether others have it too, and its lines that are not blank."""

    def read(line: Column, n: Column) -> Column:
        line = F.trim(line)
        words = F.greatest(F.regexp_count(line, F.lit(_WORD)), F.lit(1)) if min_words > 1 else F.lit(1)  # any line is enough for 1
        ids = F.xxhash64(line).alias("id_a"), F.xxhash64(F.lit(1), line).alias("id_b")
        return F.when(line != "", F.struct(n.alias("n"), *ids, words.alias("words")))

    return (
        docs.where("text is not null")
        .select(F.struct("doc_id").alias("doc"), _text_hash("text"), F.array_compact(F.transform(F.split("text", "\n"), read)).alias("lines"))
        .groupBy("text_hash")
        .agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.first("lines").alias("lines"))
        .where(F.size("lines") > 0)
        .select("first.doc_id", "text_hash", (F.col("first") < F.col("last")).alias("copied"), "lines")
    )


def _line_table(texts: DataFrame, min_words: int) -> DataFrame:
    """One row per line: its number, ids, words and the words up to its end."""
    lines = texts.select(*_DOC, F.posexplode("lines").alias("place", "line")).select(*_DOC, (F.col("place") + 1).alias("place"), "line.*")
    in_order = Window.partitionBy(*_DOC).orderBy("place")
    return lines.withColumn("through", F.sum("words").over(in_order) if min_words > 1 else F.col("place").cast("long"))


def _in_order(groups: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number the groups in the order of their keys; the numbers of one partition have no gaps."""
    return tables.stored(
        groups.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(name, F.monotonically_increasing_id()),
        "line-order",
    )


def _suffix_order(lines: DataFrame) -> tuple[DataFrame, int]:
    """The lines that repeat, with ``suffix``, the place of what starts there among all suffixes.

    Lines that occur once cut a document into stretches; ``since`` counts the
    lines of the stretch before each line and ``left`` those from it on.  Also
    returns the number of orders by the first 1, 2, 4, ... lines, whose places
    are s0, s1, s2, ...; there, -1 stands for a suffix that the order before has
    read to its end.  A stretch takes part in the doubling only while it is
    longer than what the last order has read.
    """
    repeated = lines.groupBy("id_a", "id_b").count().where("count > 1").drop("count")
    in_order = Window.partitionBy(*_DOC).orderBy("place")
    stretch = Window.partitionBy(*_DOC, "stretch")
    going_on = (
        lines.join(_in_order(repeated, ["id_a", "id_b"], "s0"), ["id_a", "id_b"])
        .drop("id_a", "id_b")
        .withColumn("stretch", F.col("place") - F.row_number().over(in_order))
        .withColumn("since", F.col("place") - F.min("place").over(stretch))
        .withColumn("left", F.max("place").over(stretch) - F.col("place") + 1)
        .drop("stretch")
    )
    going_on = tables.stored(going_on, "suffix-order")
    read = []
    for k in count(1):
        half, last = 1 << (k - 1), f"s{k - 1}"
        long = F.col("since") + F.col("left") > half
        read.append(going_on.where(~long))
        after = F.when(F.col("left") > half, F.lead(last, half).over(in_order)).otherwise(-1)  # an ended suffix is first
        runs = going_on.where(long).withColumn("after", after)
        groups = _in_order(runs.groupBy(last, "after").agg(F.count("*").alias("copies")), [last, "after"], f"s{k}")
        going_on = tables.stored(runs.join(groups.drop("copies"), [last, "after"]).drop("after"), "suffix-order")
        if groups.where("after >= 0 and copies > 1").isEmpty():
            break
    ordered = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [going_on, *read])
    places = [f"s{j}" for j in range(k + 1)]
    ended = {f"s{j}": F.when(F.col("left") > 1 << (j - 1), F.col(f"s{j}")).otherwise(-1) for j in range(1, k + 1)}
    ordered = ordered.withColumns(ended)
    suffixes = _in_order(ordered.select(places).distinct(), places, "suffix")
    return tables.stored(ordered.join(suffixes, places), "suffix-order"), k + 1


def _common_prefixes(ordered: DataFrame, levels: int) -> DataFrame:
    """(suffix, before, shared): how many lines each different suffix shares with the one before it in the order."""
    at = F.struct(*_DOC, "place", "left", "suffix", *[f"s{k}" for k in range(levels)])
    # The upper bits of a place in the order are the number of its sorted partition.
    suffixes = tables.stored(
        ordered.groupBy("suffix").agg(F.min(at).alias("a")).withColumn("part", F.shiftright("suffix", 33)),
        "suffixes",
    )
    ends = suffixes.groupBy("part").agg(F.max_by("a", "suffix").alias("end"))  # one row per partition
    ends = ends.select("part", F.lag("end").over(Window.orderBy("part")).alias("end"))
    before = F.lag("a").over(Window.partitionBy("part").orderBy("suffix"))
    pairs = (
        suffixes.withColumn("b", before)
        .join(ends, "part")
        .withColumn("b", F.coalesce("b", "end"))
        .where("b is not null")
        .select("suffix", F.col("b.suffix").alias("before"), "a", "b", F.lit(0).cast("long").alias("so_far"))
    )
    settled = []
    while True:
        same = [(F.col(f"a.s{k}") == F.col(f"b.s{k}")) & (F.col(f"a.s{k}") >= 0) for k in range(levels)]
        equal = sum(x.cast("int") for x in same)
        step = F.when(equal > 0, F.least(F.expr("shiftleft(1L, equal - 1)"), "a.left", "b.left")).otherwise(0)
        pairs = tables.stored(pairs.withColumn("equal", equal).withColumn("step", step), "suffix-pairs")
        goes_on = (F.col("equal") > 1) & (F.least("a.left", "b.left") > F.col("step"))
        settled.append(pairs.where(~goes_on).select("suffix", "before", (F.col("so_far") + F.col("step")).alias("shared")))
        pairs = pairs.where(goes_on)
        if pairs.isEmpty():
            return reduce(DataFrame.union, settled)
        for side in ("a", "b"):
            there = ordered.where("since > 1").select(at.alias("there"))  # what goes on has shared two lines or more
            same = [F.col(f"there.{c}").eqNullSafe(F.col(f"{side}.{c}")) for c in _DOC]
            pairs = (
                pairs.join(there, [*same, F.col("there.place") == F.col(f"{side}.place") + F.col("step")])
                .withColumn(side, F.col("there"))
                .drop("there")
            )
        pairs = pairs.select("suffix", "before", "a", "b", (F.col("so_far") + F.col("step")).alias("so_far"))


def _maximal_runs(ordered: DataFrame, levels: int) -> DataFrame:
    """(doc_id, text_hash, start, n_lines): runs that stand elsewhere too and would not with a line more on either side."""
    common = _common_prefixes(ordered, levels)
    whole = ordered.groupBy("suffix").agg(F.count("*").alias("copies"), F.max("left").alias("shared"))
    longest = (
        common.select("suffix", "shared")
        .union(common.select("before", "shared"))
        .union(whole.where("copies > 1").select("suffix", "shared"))
        .groupBy("suffix")
        .agg(F.max("shared").alias("n_lines"))
    )
    end = F.col("place") + F.col("n_lines")
    end_before = F.lag(end).over(Window.partitionBy(*_DOC).orderBy("place"))
    return (
        ordered.join(tables.stored(longest, "longest-runs"), "suffix")
        .withColumn("new", F.coalesce(end > end_before, F.lit(True)))
        .where("new")
        .select(*_DOC, F.col("n").alias("start"), "n_lines")
    )


def _shortest_runs(ranked: DataFrame, levels: int, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` words from each line on and up to each line, with their names."""
    in_order = Window.partitionBy(*_DOC).orderBy("place")
    whole = {f"r{k}": F.when(F.col("left") >= 1 << k, F.col(f"s{k}")) for k in range(levels)}  # ranks of runs from a line on
    ends = {f"e{k}": F.lag(f"r{k}", (1 << k) - 1).over(in_order) for k in range(levels)}  # and of runs up to it
    ranked = ranked.withColumns(whole).withColumns(ends).withColumn("before", F.col("through") - F.col("words"))
    onward = Window.partitionBy(*_DOC).orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy(*_DOC).orderBy("through").rangeBetween(1 - min_words, 0)

    def by_length(length: Column, column) -> Column:
        """The column of the longest level that fits into the run."""
        pick = column(0)
        for k in range(1, levels):
            pick = F.when(length >= 1 << k, column(k)).otherwise(pick)
        return pick

    def runs(window, start: Column, last: Column, head, tail) -> DataFrame:
        length = last - start + 1
        found = ranked.select(
            *_DOC,
            start.alias("start"),
            last.alias("last"),
            by_length(length, head).alias("head"),
            by_length(length, tail).alias("tail"),
            (F.count("*").over(window) == length).alias("unbroken"),
            F.sum("words").over(window).alias("words"),
        )
        return found.where(F.col("unbroken") & (F.col("words") >= min_words)).drop("unbroken", "words").dropna(subset=["head", "tail"])

    here = F.col("place")
    return (
        runs(onward, here, F.max("place").over(onward), lambda k: F.col(f"r{k}"), lambda k: F.last(f"e{k}").over(onward))
        .union(runs(back, F.min("place").over(back), here, lambda k: F.first(f"r{k}").over(back), lambda k: F.col(f"e{k}")))
        .distinct()
    )


def repeated_lines(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """Per text with repeated lines: the numbers of the lines to delete, and its maximal repeated runs.

    ``gone`` holds for the first document with the text, ``doc_id``, and ``gone_later`` for all others.
    """
    texts = tables.stored(_different_texts(docs, min_words), "texts")
    ranked, levels = _suffix_order(_line_table(texts, min_words))
    maximal = _maximal_runs(ranked, levels)
    runs = tables.stored(_shortest_runs(ranked, min(levels, max(1, min_words.bit_length())), min_words), "repeated-runs")
    name = ["head", "tail", (F.col("last") - F.col("start")).alias("length")]
    at = F.struct(*_DOC, "start")
    named = runs.select(*_DOC, "start", "last", *name)
    firsts = named.groupBy("head", "tail", "length").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = tables.stored(firsts, "first-runs")  # so that Spark can split the join at a very common run
    later = named.join(firsts, ["head", "tail", "length"]).where(at > F.col("first"))
    reach = later.groupBy(*_DOC, F.col("start").alias("place")).agg(F.max("last").alias("last"))
    so_far = Window.partitionBy(*_DOC).orderBy("place")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*_DOC, "place"]]
    gone = (
        ranked.alias("a")
        .join(reach.alias("b"), same, "left")
        .select("a.doc_id", "a.text_hash", "a.place", "a.n", "b.last")
        .withColumn("reached", F.max("last").over(so_far))
        .where("reached >= place")
    )
    enough = F.aggregate("lines.words", F.lit(0), lambda a, b: a + b) >= min_words
    whole = texts.where("copied").select(
        *_DOC,
        F.when(enough, F.col("lines.n")).alias("gone_later"),
        F.array(F.struct(F.col("lines")[0]["n"].alias("start"), F.size("lines").cast("long").alias("n_lines"))).alias("whole"),
    )
    parts = gone.select(*_DOC, "n").unionByName(
        maximal.select(*_DOC, F.struct("start", F.col("n_lines").cast("long").alias("n_lines")).alias("run")), allowMissingColumns=True
    )
    return (
        parts.unionByName(whole, allowMissingColumns=True)
        .groupBy(*_DOC)
        .agg(
            F.array_sort(F.collect_list("n")).alias("gone"),
            F.first("gone_later", ignorenulls=True).alias("gone_later"),
            F.coalesce(F.first("whole", ignorenulls=True), F.array_sort(F.collect_list("run"))).alias("runs"),
        )
    )


def without_repeated_lines(docs: DataFrame, min_words: int = 1) -> DataFrame:
    """``docs`` (doc_id, text) without later copies of line runs, ``n_removed`` and ``repeated_runs``.

    ``repeated_runs`` lists the maximal runs of a text, as it was, that stand
    elsewhere in the corpus too: the number of the first line, from 0, and how
    many lines that are not blank.  They may overlap.

    Copies are compared in the order of doc_id and line.  Blank lines stay, as
    do runs of fewer than ``min_words`` words, and null and empty texts are
    unchanged.  Rows that repeat a document are one document and get the same
    result.  Other columns are kept as they are; columns ``n_removed`` and
    ``repeated_runs`` are replaced.
    """
    others = [c for c in docs.columns if c not in ("n_removed", "repeated_runs")]
    gone, runs, lines = ("_".join([*docs.columns, x]) for x in ("gone", "runs", "lines"))  # names that no column has
    found = tables.stored(repeated_lines(docs, min_words), "repeated-lines")  # so that Spark can split the join at a very common text
    own = F.when(F.col("d.doc_id").eqNullSafe(F.col("g.doc_id")), F.col("g.gone")).otherwise(F.col("g.gone_later"))
    joined = (
        docs.alias("d")
        .join(found.alias("g"), _text_hash("d.text") == F.col("g.text_hash"), "left")
        .select("d.*", F.when(F.size(own) > 0, own).alias(gone), F.col("g.runs").alias(runs))
    )
    kept = F.expr(
        f"""array_join(flatten(transform(sequence(0, size(`{gone}`)), i ->
               slice(`{lines}`, if(i = 0, 0, `{gone}`[i - 1] + 1) + 1,
                     if(i = size(`{gone}`), size(`{lines}`), `{gone}`[i]) - if(i = 0, 0, `{gone}`[i - 1] + 1)))), '\n')"""
    )
    return (
        joined.withColumn(lines, F.when(F.col(gone).isNotNull(), F.split("text", "\n")))
        .withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(kept))
        .withColumn("n_removed", F.coalesce(F.array_size(gone), F.lit(0)))
        .withColumn("repeated_runs", F.coalesce(runs, F.array()))
        .select(*others, "n_removed", "repeated_runs")
    )


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without repeated line runs, how many lines went, and its maximal repeated runs in numbers."""
    docs = tables.read(spark, source_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select(
        "doc_id",
        "text",
        "n_removed",
        F.size("repeated_runs").alias("n_runs"),
        F.coalesce(F.array_max("repeated_runs.n_lines"), F.lit(0)).alias("longest_run"),
    )
