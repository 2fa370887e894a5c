"""The corrected history answers any day at any state of knowledge as a replay of the changes does."""

from __future__ import annotations

import datetime as dt
import random

from starwright.operators.corrections import corrected_history


def test_every_day_and_state_equals_a_replay(spark):
    rng = random.Random(3)
    day = lambda n: dt.date(1999, 1, 1) + dt.timedelta(n)
    images = [(who, f"start {who}", day(0), None) for who in (1, 2)]
    images += [(rng.choice([1, 1, 1, 3]), f"image {k}", day(rng.randint(-3, 12)), k) for k in range(1, 41)]
    rows = corrected_history(
        spark.createDataFrame(images, "who long, name string, valid_from date, known_from long"), "who", ["name"]
    ).collect()
    for known in range(0, 42):
        for who in (1, 2, 3):
            for n in range(-4, 15):
                holding = [(f, k or 0, name) for w, name, f, k in images if w == who and f <= day(n) and (k or 0) <= known]
                expected = [max(holding)[2]] if holding else []
                found = [
                    r.name for r in rows
                    if r.who == who and r.valid_from <= day(n) < r.valid_to
                    and (r.known_from or 0) <= known and (r.known_to is None or known < r.known_to)
                ]
                assert found == expected
    spans = [(r.who, r.valid_from, r.known_from) for r in rows]
    assert len(set(spans)) == len(spans) <= 2 * len(images)
