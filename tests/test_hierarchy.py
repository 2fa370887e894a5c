"""Team totals against a walk through every person's reporting lines."""

from __future__ import annotations

import random

import pytest

from starwright.operators.hierarchy import team_totals
from starwright.sources.warehouse import run_warehouse


def _walk(rows):
    """(size, total) of every team, by visiting everyone below each person."""
    below = {}
    for person, manager, _ in rows:
        below.setdefault(manager, []).append(person)
    value = {person: v for person, _, v in rows}
    out = {}
    for person in value:
        seen, to_visit = {person}, [person]
        while to_visit:
            for x in below.get(to_visit.pop(), []):
                if x not in seen:
                    seen.add(x)
                    to_visit.append(x)
        values = [value[x] for x in seen if value[x] is not None]
        out[person] = (len(seen), sum(values) if values else None)
    return out


def _teams(spark, rows):
    wh = run_warehouse(spark, "teams")
    people = spark.createDataFrame(rows, "id long, boss long, amount long")
    found = team_totals(people, "id", "boss", ["amount"], lambda df, name: wh.read_snapshot(wh.replace(name, df)))
    return {r.id: (r.team_size, r.amount) for r in found.collect()}


@pytest.mark.parametrize("seed", range(4))
def test_any_shape_equals_a_walk(spark, seed):
    rng = random.Random(seed)
    people = rng.sample(range(1000), 60)
    bosses = [*people[: 60 if seed % 2 else 12], None, 5000]  # circles, a few large teams, unknown managers
    rows = [(p, rng.choice(bosses), rng.choice([None, 1, 10, 100])) for p in people]
    assert _teams(spark, rows) == _walk(rows)


def test_circles_of_one_two_and_many(spark):
    rows = [(1, 1, 1), (2, 3, 2), (3, 2, 4), (4, 3, 8), (5, 4, None)]
    rows += [(10 + i, 10 + (i + 1) % 7, 1) for i in range(7)] + [(30, 12, 5)]
    assert _teams(spark, rows) == _walk(rows)


def test_no_people(spark):
    assert _teams(spark, []) == {}


def test_long_chain(spark):
    n = 10_000
    found = _teams(spark, [(i, i + 1 if i < n else None, 1) for i in range(1, n + 1)])
    assert found == {i: (i, i) for i in range(1, n + 1)}
