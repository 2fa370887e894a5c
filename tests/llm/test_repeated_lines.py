"""Deleted lines equal those of a direct search for every repeated run."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starwright.llm import repeated_lines


def direct(texts, min_words):
    """Delete lines of every run of enough words that also starts earlier."""
    docs = {i: [(n, x) for n, x in enumerate((t or "").split("\n")) if x.strip(" ")] for i, t in sorted(texts.items())}
    seen, gone = {}, {i: set() for i in texts}
    for i, lines in docs.items():
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(x for _, x in lines[a:b])
                if run in seen and sum(len(x.strip(" ").split(" ")) for x in run) >= min_words:
                    gone[i] |= {n for n, _ in lines[a:b]}
                seen.setdefault(run, (i, a))
    return {
        i: t if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone[i]) for i, t in texts.items()
    }


def direct_runs(texts):
    """Every run of lines that stands elsewhere too, but not with one more line on either side."""
    docs = {i: [(n, x) for n, x in enumerate((t or "").split("\n")) if x.strip(" ")] for i, t in texts.items()}
    spans = [(i, a, b) for i, lines in docs.items() for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)]
    copies = Counter(tuple(x for _, x in docs[i][a:b]) for i, a, b in spans)
    repeated = {(i, a, b) for i, a, b in spans if copies[tuple(x for _, x in docs[i][a:b])] > 1}
    return {(i, docs[i][a][0], b - a) for i, a, b in repeated if not {(i, a - 1, b), (i, a, b + 1)} & repeated}


@pytest.mark.parametrize("seed", range(4))
def test_maximal_runs_match_direct_search(documents, seed):
    rng = random.Random(seed)
    lines = [*"abcdefgh"[: 2 + 2 * seed], "", " "]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(1, 20))) for i in range(30)}
    long = "\n".join(str(n % 50) for n in range(70))
    texts |= {50: None, 51: "", 52: long, 53: f"new\n{long}\nx", 54: "a\n" * 37, 55: texts[4], 56: "only here"}
    found = repeated_lines.without_repeated_lines(documents(texts)).collect()
    assert {(r.doc_id, x.start, x.n_lines) for r in found for x in r.repeated_runs} == direct_runs(texts)


@pytest.mark.parametrize("min_words", [1, 4, 10])
def test_matches_direct_search(documents, min_words):
    rng = random.Random(8)
    lines = ["a", "b b", "c c c", "d d d d d", "e", "é ü", "", "  ", "f f f f f f f f f f f"]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randint(1, 14))) for i in range(40)}
    texts |= {100: None, 101: "", 102: texts[3], 103: texts[3] + "\nnew line", 104: "\n\n", 105: "a\n" * 30}
    found = repeated_lines.without_repeated_lines(documents(texts), min_words)
    assert {r.doc_id: r.text for r in found.collect()} == direct(texts, min_words)


def test_other_columns_and_repeated_rows(documents):
    text = "one two three four five six seven eight nine ten"
    docs = documents({1: text, 2: text + "\nmore"})
    docs = docs.union(docs.where("doc_id = 1")).withColumnRenamed("lang", "gone")
    rows = repeated_lines.without_repeated_lines(docs)
    assert rows.columns == ["doc_id", "text", "gone", "source", "n_chars", "n_removed", "repeated_runs"]
    assert sorted((r.doc_id, r.text, r.n_removed) for r in rows.collect()) == [(1, text, 0), (1, text, 0), (2, "more", 1)]


def test_short_lines_go_as_well(documents):
    texts = {1: "All rights reserved.\nfirst", 2: "second\nAll rights reserved.", 3: "Yes.\nfirst\nYes."}
    found = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(documents(texts)).collect()}
    assert found == {1: texts[1], 2: "second", 3: "Yes."}


@pytest.mark.parametrize("line", ["这是一个没有空格的很长的句子", "1\t2\t3\t4\t5\t6\t7\t8\t9\t10", "x" * 200])
def test_text_without_spaces_counts_in_full(documents, line):
    texts = {1: f"{line}\nfour short words here", 2: f"{line}\nfour short words here too", 3: "four short words here"}
    found = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(documents(texts), 10).collect()}
    assert found == {1: texts[1], 2: "four short words here too", 3: texts[3]}


def test_empty_table(documents):
    assert repeated_lines.without_repeated_lines(documents([])).count() == 0
