"""SimHash groups equal those of a direct comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from starwright.llm import components, simhash


def direct_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def direct_components(ids, codes, most_bits):
    parent = dict(zip(ids, ids))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in zip(ids, codes):
        for j, b in zip(ids, codes):
            if i < j and (a ^ b).bit_count() <= most_bits and find(i) != find(j):
                parent[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i in ids}


def test_fingerprints_and_groups(documents):
    rng = random.Random(5)
    base = [" ".join(rng.choices("ab Cd é f g, h".split(" "), k=rng.randint(0, 90))) for _ in range(60)]
    near = [t + " tail" for t in base[:30]]
    texts = base + near + base[:20] + [None, "", " \n\t", "one", "One", "two words", "\x0bx\x0cy z " * 4000]
    rows = simhash.near_duplicates(documents(texts)).collect()
    codes = {r.doc_id: r.fingerprint % 2**64 for r in rows}
    assert codes == {i: direct_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in rows} == direct_components(list(codes), list(codes.values()), 2)


@pytest.mark.parametrize("most_bits", [0, 1, 2, 3])
def test_links_connect_all_close_fingerprints(spark, most_bits):
    rng = random.Random(6)
    codes = {rng.getrandbits(64) for _ in range(100)}
    for x in list(codes)[:30]:  # chains of small changes, and a dense cluster
        for _ in range(6):
            x ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            codes.add(x)
    codes |= {0b1011 ^ 1 << i ^ 1 << j for i in range(20) for j in range(20)}
    codes = sorted(codes)
    nodes = spark.createDataFrame([(i, int(np.uint64(c).astype(np.int64))) for i, c in enumerate(codes)], "node long, fingerprint long")
    found = {r.node: r.component for r in components.smallest_reachable(simhash.near_links(nodes, most_bits)).collect()}
    want = direct_components(list(range(len(codes))), codes, most_bits)
    assert {i: found.get(i, i) for i in want} == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (None, 3), (200, 199)]
    found = components.smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == 51 + 40 + 2
    assert {r.component for r in found} == {0, 100, 199}


def test_one_of_each_group_stays(spark, documents):
    docs = documents({5: "a b c d", 3: "A b c D", 9: "something else here", 1: None, 2: ""})
    docs = docs.union(docs.where("doc_id = 9"))
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 9]


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0
