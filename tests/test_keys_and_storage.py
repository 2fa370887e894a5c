"""Surrogate keys, the versioned warehouse store, schema checks and CSV files."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starwright.operators.keys import append_with_keys, assign_surrogate_keys
from starwright.sources import csvfiles
from starwright.sources.operational import SchemaMismatchError, source_scan
from starwright.sources.warehouse import Warehouse


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_keys_equal_rank_under_any_partitioning(spark, small_dir, partitions):
    customers = spark.read.parquet(f"{small_dir}/customers.parquet").repartition(partitions)
    keyed = assign_surrogate_keys(customers, "customer_key")
    expected = customers.select(
        F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in customers.columns]))
        .cast("bigint").alias("customer_key"),
        *customers.columns,
    )
    got = sorted(tuple(r) for r in keyed.collect())
    want = sorted(tuple(r) for r in expected.collect())
    assert got == want
    assert [r[0] for r in got] == list(range(1, customers.count() + 1))


def test_keys_with_repeated_rows_and_nulls(spark):
    rows = [("a", 1), ("a", 1), (None, None), ("b", None), (None, 2)] * 3
    df = spark.createDataFrame(rows, "s string, n int").repartition(4)
    keyed = assign_surrogate_keys(df, "k").collect()
    assert sorted(r.k for r in keyed) == list(range(1, 16))
    assert sorted((r.s or "", r.n or 0) for r in keyed) == sorted((s or "", n or 0) for s, n in rows)


def test_appended_keys_continue(spark):
    first = assign_surrogate_keys(spark.createDataFrame([("x",), ("y",)], "s string"), "k")
    more = append_with_keys(first, spark.createDataFrame([("z",), ("w",)], "s string"), "k")
    assert sorted((r.k, r.s) for r in more.collect()) == [(3, "w"), (4, "z")]


def test_replace_is_atomic_and_a_failed_rebuild_keeps_the_old_table(spark):
    wh = Warehouse(spark, fresh_dir())
    wh.replace("t", spark.createDataFrame([(1,), (2,)], "a int"))
    wh.replace("t", spark.createDataFrame([(3,)], "a int"))
    assert [r.a for r in wh.read("t").collect()] == [3]
    # A write that fails in its tasks publishes nothing.
    bad = spark.createDataFrame([("x",)], "s string").select(
        F.raise_error(F.lit("boom")).cast("int").alias("a")
    )
    with pytest.raises(Exception):
        wh.replace("t", bad)
    assert [r.a for r in wh.read("t").collect()] == [3]
    assert wh.read("t", version=1).count() == 2


def test_append_keeps_existing_parts(spark):
    wh = Warehouse(spark, fresh_dir())
    wh.create_empty("t", spark.createDataFrame([], "a int, b string").schema)
    s1 = wh.append("t", spark.createDataFrame([(1,)], "a int"))
    s2 = wh.append("t", spark.createDataFrame([(2,)], "a int"))
    assert s2.parts[: len(s1.parts)] == s1.parts
    assert sorted((r.a, r.b) for r in wh.read("t").collect()) == [(1, None), (2, None)]


def test_source_scan_rejects_a_schema_mismatch(spark):
    folder = fresh_dir()
    # The quantity column is text here, not the declared int.
    spark.createDataFrame(
        [(1, 2, None, "three", 0.0)],
        "order_id bigint, product_id bigint, unit_price decimal(10,2), quantity string, discount float",
    ).write.parquet(f"{folder}/order_details.parquet")
    with pytest.raises(SchemaMismatchError):
        source_scan(spark, folder, "order_details")
    spark.createDataFrame([(1,)], "order_id bigint").write.parquet(f"{folder}/products.parquet")
    with pytest.raises(SchemaMismatchError):
        source_scan(spark, folder, "products")


@pytest.mark.parametrize("lacking", [0, 1])
def test_one_file_without_a_column_fails_the_scan(spark, small_dir, lacking):
    folder = fresh_dir()
    lines = spark.read.parquet(f"{small_dir}/order_details.parquet").limit(10).coalesce(1)
    for i in range(2):
        part = lines.drop("quantity") if i == lacking else lines
        part.write.parquet(f"{folder}/part {i}")
        next(Path(f"{folder}/part {i}").glob("*.parquet")).rename(f"{folder}/{i} lines.parquet")
    table = Path(f"{folder}/order_details.parquet")
    table.mkdir()
    for i in range(2):
        Path(f"{folder}/{i} lines.parquet").rename(table / f"{i} lines.parquet")
    with pytest.raises(SchemaMismatchError, match=f"{lacking} lines.*missing column quantity"):
        source_scan(spark, folder, "order_details")
    (table / f"{lacking} lines.parquet").rename(f"{folder}/{lacking} lines.parquet")
    assert source_scan(spark, folder, "order_details").count() == 10


def test_csv_round_trip_keeps_text(spark):
    # Made-up names with commas, quotes, line breaks, accents and spaces.
    rows = [
        ("Bev, Cold", 'Say "hi"', "1.50"),
        ("Pâté", "two\nlines", "10.00"),
        ("trail ", " lead", "0.10"),
        ("", None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string").select(
        "a", "b", F.col("c").cast("decimal(38,2)").alias("c")
    )
    path = csvfiles.csv_export(df.coalesce(1), f"{fresh_dir()}/out")
    back = csvfiles.read_csv_text(spark, path, ["a", "b", "c"]).collect()
    assert sorted((tuple(r) for r in back), key=str) == sorted(
        [("Bev, Cold", 'Say "hi"', "1.50"), ("Pâté", "two\nlines", "10.00"),
         ("trail ", " lead", "0.10"), ("", None, None)], key=str
    )
    text = "".join(open(p, encoding="utf-8").read() for p in _part_files(path))
    assert text.startswith("a,b,c\n")
    assert '"Say ""hi"""' in text and '"Bev, Cold"' in text


def _part_files(path):
    import glob

    return sorted(glob.glob(f"{path}/part-*.csv"))


def test_inline_values_are_typed(spark):
    from starwright.sources.operational import inline_values

    df = inline_values(spark, [(1, "a"), (2, None)], "id bigint, name string")
    assert df.schema.simpleString() == "struct<id:bigint,name:string>"
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, "a"), (2, None)]


def test_fixed_calendar_and_reversed_bounds(spark):
    import datetime as dt

    from starwright.functions.calendar import spine_between
    from starwright.operators.dimensions import dim_day_between

    days = dim_day_between(spark, "1997-01-01", "1997-12-31").orderBy("day_key").collect()
    assert len(days) == 365 and days[0].day_key == 1 and str(days[-1].full_date) == "1997-12-31"
    assert (days[0].month_name, days[0].month_abbr, days[0].quarter, days[0].fiscal_period) == (
        "January", "Jan", 1, "FY1997",
    )
    with pytest.raises(ValueError):
        spine_between(spark, dt.date(1997, 2, 1), dt.date(1997, 1, 1))


def test_insert_select_by_position_and_repeated_append(spark):
    from starwright.plans.storage import insert_select
    from starwright.sources.schemas import SHIPPER_HISTORY

    wh = Warehouse(spark, fresh_dir())
    wh.create_empty("h", SHIPPER_HISTORY)
    # Made-up shippers; the source names its columns differently.
    rows = spark.createDataFrame([(5, "Ship A", "1"), (6, "Ship B", None)], "id int, name string, tel string")
    insert_select(wh, "h", rows, "shipper_key", columns=["shipper_id", "company_name", "phone"])
    out = insert_select(wh, "h", rows, "shipper_key", columns=["shipper_id", "company_name", "phone"])
    got = sorted(tuple(r) for r in out.collect())
    assert [r[0] for r in got] == [1, 2, 3, 4]
    assert {r[1:4] for r in got} == {(5, "Ship A", "1"), (6, "Ship B", None)}
    assert all(r[4:] == (None, None, None) for r in got)
    with pytest.raises(ValueError):
        insert_select(wh, "h", rows, "shipper_key", columns=["shipper_id"])


def test_drill_across_three_facts(spark):
    from starwright.operators import drill

    fact = "k bigint, q bigint"
    a = drill.FactMeasure(spark.createDataFrame([(1, 2), (1, 3), (2, 1)], fact), "q", "a")
    b = drill.FactMeasure(spark.createDataFrame([(2, 5)], fact), "q", "b")
    c = drill.FactMeasure(spark.createDataFrame([(3, 7)], fact), "q", "c")
    rows = {r.k: (r.a, r.b, r.c) for r in drill.drill_across(a, b, c, on=["k"]).collect()}
    assert rows == {1: (5, None, None), 2: (1, 5, None), 3: (None, None, 7)}


@pytest.mark.parametrize("chunk_rows", [1, 3, 1 << 20])
def test_a_row_with_many_copies_is_keyed_in_chunks(spark, chunk_rows):
    from starwright.operators.keys import assign_surrogate_keys

    rows = [("hot", 1)] * 40 + [("a", 2), (None, None), ("z", 3), ("z", 3)]
    df = spark.createDataFrame(rows, "s string, n int").repartition(3)
    keyed = assign_surrogate_keys(df, "k", chunk_rows=chunk_rows).collect()
    assert sorted(r.k for r in keyed) == list(range(1, 45))
    by_key = {r.k: (r.s, r.n) for r in keyed}
    # NULLs first, then 'a', then the hot row's 40 copies, then the two 'z'.
    assert by_key[1] == (None, None) and by_key[2] == ("a", 2)
    assert {by_key[k] for k in range(3, 43)} == {("hot", 1)}
    assert by_key[43] == by_key[44] == ("z", 3)
