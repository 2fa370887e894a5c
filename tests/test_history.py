"""Type 2 history: the one-pass apply equals applying the log change by change."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from starwright.operators import scd
from starwright.operators.scd import OPEN_END, SHIPPER_HISTORY
from starwright.sources.schemas import SHIPPER_CHANGES

SHIPPERS = T.StructType(
    [T.StructField("shipper_id", T.LongType()), T.StructField("company_name", T.StringType()),
     T.StructField("phone", T.StringType())]
)


def sequential(seed_rows, log_rows, seed_date=dt.date(1999, 1, 1)):
    """The change-by-change loop: close current versions on Update, then insert."""
    hist = []
    # Seed keys follow the columns' ascending order, NULLs first.
    def order(row):
        return tuple((v is not None, v if v is not None else "") for v in row)

    for i, (sid, name, phone) in enumerate(sorted(seed_rows, key=order), start=1):
        hist.append([i, sid, name, phone, seed_date, OPEN_END, True])
    n = len(hist)
    for ck, (ctype, cdate, sid, name, phone) in enumerate(log_rows, start=1):
        if ctype == "Update":
            for row in hist:
                if row[1] is not None and row[1] == sid and row[6]:
                    row[6] = False
                    row[5] = cdate
        hist.append([n + ck, sid, name, phone, cdate, OPEN_END, True])
    return sorted(tuple(r) for r in hist)


def staged_log(spark, log_rows):
    rows = [
        (seq, 1, ctype, cdate, sid, name, phone)
        for seq, (ctype, cdate, sid, name, phone) in enumerate(log_rows, start=1)
    ]
    return scd.stage_changes(spark.createDataFrame(rows, SHIPPER_CHANGES))


def apply(spark, seed_rows, log_rows, segment_size):
    seed = scd.scd2_init(spark.createDataFrame(seed_rows, SHIPPERS), SHIPPER_HISTORY)
    out = scd.scd2_apply(seed, staged_log(spark, log_rows), SHIPPER_HISTORY, segment_size=segment_size)
    return sorted(tuple(r) for r in out.collect())


def test_one_update_and_one_insert(spark):
    # Two seed shippers and the two-change log: an update of 1, an insert of 7.
    seed = [(1, "North Freight", "555-0101"), (2, "Bay Cargo", "555-0102")]
    d = dt.date(2000, 1, 1)
    log = [("Update", d, 1, "Harbour Lines", "555-0171"), ("Insert", d, 7, "Ridgeway Couriers", "555-0172")]
    got = apply(spark, seed, log, scd.SEGMENT_SIZE)
    assert got == [
        (1, 1, "North Freight", "555-0101", dt.date(1999, 1, 1), d, False),
        (2, 2, "Bay Cargo", "555-0102", dt.date(1999, 1, 1), OPEN_END, True),
        (3, 1, "Harbour Lines", "555-0171", d, OPEN_END, True),
        (4, 7, "Ridgeway Couriers", "555-0172", d, OPEN_END, True),
    ]


def test_odd_cases(spark):
    seed = [(1, "A", "1"), (2, "B", None), (2, "B", None)]
    d1, d2 = dt.date(2000, 1, 1), dt.date(1998, 5, 5)
    log = [
        ("Insert", d1, 1, "A2", "x"),      # insert on a live key: two current rows
        ("Update", d1, 1, "A3", "y"),      # closes both current versions of 1
        ("Update", d1, 1, "A4", "z"),      # same key, same day
        ("Update", d2, 9, "new", None),    # update of an unknown key inserts
        (None, None, 2, "B2", None),       # NULL type acts as insert, NULL date stays
        ("Update", None, 2, "B3", None),   # NULL date closes with NULL expiry
        ("Update", d2, None, "nokey", None),  # NULL key closes nothing
    ]
    got = apply(spark, seed, log, scd.SEGMENT_SIZE)
    assert got == sequential(seed, log)


@pytest.mark.parametrize("segment_size", [1, 2, 3, 7, 1 << 20])
def test_matches_sequential_model(spark, segment_size):
    rnd = random.Random(segment_size)
    seed = [(rnd.choice([1, 2, 3, None]), f"s{i}", None) for i in range(6)]
    log = []
    for i in range(60):
        ctype = rnd.choice(["Update", "Update", "Insert", None])
        date = rnd.choice([None, dt.date(2000, 1, 1) + dt.timedelta(days=rnd.randint(-400, 400))])
        sid = rnd.choice([1, 1, 1, 2, 3, 4, None])
        log.append((ctype, date, sid, f"c{i}", rnd.choice([None, "p"])))
    assert apply(spark, seed, log, segment_size) == sequential(seed, log)


def test_empty_log_and_empty_dimension(spark):
    seed = [(1, "A", "1")]
    assert apply(spark, seed, [], 4) == sequential(seed, [])
    log = [("Update", dt.date(2000, 1, 1), 1, "A", "1")]
    assert apply(spark, [], log, 4) == sequential([], log)


def test_expire_and_append_are_the_two_halves(spark):
    seed = [(1, "A", "1"), (2, "B", "2")]
    d = dt.date(2000, 1, 1)
    log = [("Update", d, 1, "A2", "1"), ("Update", d + dt.timedelta(1), 1, "A3", "1"), ("Insert", d, 2, "B2", "2")]
    dim = scd.scd2_init(spark.createDataFrame(seed, SHIPPERS), SHIPPER_HISTORY)
    staged = staged_log(spark, log)
    expired = sorted(tuple(r) for r in scd.scd2_expire(dim, staged, SHIPPER_HISTORY).collect())
    assert expired[0][5:] == (d, False)          # first update's date
    assert expired[1][5:] == (OPEN_END, True)    # an insert closes nothing
    appended = scd.scd2_append(dim, staged, SHIPPER_HISTORY).collect()
    assert len(appended) == 5 and sum(r.is_current for r in appended) == 5


def test_rejected_change_types(spark):
    rows = [(1, 1, "Update", None, 1, "a", "p"), (2, 1, "update", None, 1, "b", "p"),
            (3, 1, "Delete", None, 1, "c", "p"), (4, 1, None, None, 1, "d", "p")]
    changes = spark.createDataFrame(rows, SHIPPER_CHANGES)
    assert sorted(r.change_seq for r in scd.rejected_changes(changes).collect()) == [2, 3]
    staged = scd.stage_changes(changes).orderBy("changes_key").collect()
    assert [(r.changes_key, r.change_seq) for r in staged] == [(1, 1), (2, 4)]


def test_every_batch_snapshot_equals_applying_its_prefix(spark, odd_dir):
    """The one-pass batch job commits, per batch, what applying the log up to it gives."""
    import tempfile

    from pyspark.sql import functions as F

    from starwright.plans import shipper_history as h
    from starwright.sources.operational import SourceTables
    from starwright.sources.warehouse import Warehouse

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    h.apply_by_batches(SourceTables(spark, odd_dir), wh)
    log = wh.read("shipper_changes_batched")
    seed_version = 1
    seeded = wh.read(h.HISTORY, version=seed_version)
    ids = sorted(r[0] for r in log.select("changes_id").distinct().collect())
    for i, batch in enumerate(ids, start=1):
        prefix = log.where(F.col("changes_id") <= batch)
        want = scd.scd2_apply(seeded, prefix, SHIPPER_HISTORY, offset=seeded.count())
        got = wh.read(h.HISTORY, version=seed_version + i)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())), batch


@pytest.mark.parametrize("short_days", [0, 3, 31])
def test_version_in_force_equals_a_brute_force_lookup(spark, short_days):
    rnd = random.Random(short_days)
    base = dt.date(1997, 1, 1)
    versions = []
    for key in range(1, 60):
        eff = base + dt.timedelta(days=rnd.randint(-40, 200))
        exp = rnd.choice([eff + dt.timedelta(days=rnd.randint(0, 90)), OPEN_END, None])
        versions.append((key, rnd.choice([1, 1, 1, 2, 3, None]), f"v{key}", None, eff, exp, True))
    history = spark.createDataFrame(
        versions,
        "shipper_key bigint, shipper_id bigint, company_name string, phone string, "
        "effective_date date, expiry_date date, is_current boolean",
    )
    facts = [(i, rnd.choice([1, 2, 3, 4, None]), base + dt.timedelta(days=rnd.randint(0, 150))) for i in range(80)]
    fact_df = spark.createDataFrame(facts, "fid bigint, shipper_id bigint, full_date date")
    got = {
        r.fid: (r.version_shipper_key, r.version_company_name)
        for r in scd.version_in_force(
            fact_df, "full_date", history, SHIPPER_HISTORY, grain=["fid"], show=["company_name"],
            short_days=short_days,
        ).collect()
    }

    def lookup(sid, d):
        found = [
            (eff, key, name)
            for key, vsid, name, _, eff, exp, _ in versions
            if sid is not None and vsid == sid and eff is not None and exp is not None and eff <= d < exp
        ]
        return (max(found)[1], max(found)[2]) if found else (None, None)

    assert got == {fid: lookup(sid, d) for fid, sid, d in facts}


def most_rows_of_a_step(df) -> int:
    """The largest number of rows that one step of the plan made while ``df`` ran."""
    df.collect()
    steps, most = [df._jdf.queryExecution().executedPlan()], 0
    while steps:
        step = steps.pop()
        rows = step.metrics().get("numOutputRows")
        most = max(most, rows.get().value() if rows.isDefined() else 0)
        kind = step.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            steps.append(step.executedPlan())
        elif kind.endswith("QueryStageExec"):
            steps.append(step.plan())
        steps += [step.children().apply(i) for i in range(step.children().size())]
    return most


def test_versions_that_overlap_do_not_multiply_the_facts(spark):
    history = spark.range(1, 2001).selectExpr(
        "id as shipper_key", "1L as shipper_id", "concat('v', id) as company_name", "'' as phone",
        "date'1997-01-01' as effective_date", "date'9999-12-31' as expiry_date", "true as is_current",
    )
    facts = spark.range(500).selectExpr("id as fid", "1L as shipper_id", "date'1997-03-10' as full_date")
    found = scd.version_in_force(facts, "full_date", history, SHIPPER_HISTORY, grain=["fid"], show=["company_name"])
    assert {(r.version_shipper_key, r.version_company_name) for r in found.collect()} == {(2000, "v2000")}
    assert most_rows_of_a_step(found) <= 2000
