"""Stopped runs resume without losing or repeating work."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest

from small_source import ROWS, write_small_source
from starwright.plans import sales_mart, shipper_history
from starwright.sources.operational import SourceTables
from starwright.sources.warehouse import Warehouse
from starwright.streaming import late_lookups, order_lines, shipper_changes


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batches_resume_after_a_stop(spark, odd_dir):
    src = SourceTables(spark, odd_dir)
    straight = shipper_history.apply_by_batches(src, Warehouse(spark, fresh_dir()))
    wh = Warehouse(spark, fresh_dir())
    shipper_history.apply_by_batches(src, wh, max_batches=1)
    assert wh.snapshot(shipper_history.HISTORY).meta["batches_applied"] == 1
    shipper_history.apply_by_batches(src, wh, max_batches=1)
    resumed = shipper_history.apply_by_batches(src, wh)
    assert rows(resumed) == rows(straight)
    # Running again applies nothing more.
    again = shipper_history.apply_by_batches(src, wh)
    assert rows(again) == rows(straight)


def _split_copy(spark, source_dir: str, table: str, key: str) -> tuple[str, str]:
    """A copy of the sources whose ``table`` arrives in two files, the second held back."""
    folder = fresh_dir()
    for p in Path(source_dir).glob("*.parquet"):
        if p.stem != table:
            shutil.copy(p, folder)
    df = spark.read.parquet(f"{source_dir}/{table}.parquet")
    cut = df.approxQuantile(key, [0.5], 0.0)[0]
    staging = fresh_dir()
    df.where(df[key] < cut).coalesce(1).write.parquet(f"{staging}/first")
    df.where(df[key] >= cut).coalesce(1).write.parquet(f"{staging}/second")
    shutil.copy(next(Path(f"{staging}/first").glob("*.parquet")), f"{folder}/{table}.parquet")
    return folder, str(next(Path(f"{staging}/second").glob("*.parquet")))


def test_change_stream_restarts_without_loss_or_repeats(spark, odd_dir):
    folder, second = _split_copy(spark, odd_dir, "shipper_changes", "change_seq")
    wh = Warehouse(spark, fresh_dir())
    shipper_changes.run_stream(spark, folder, wh)
    first_snapshot = wh.snapshot(shipper_history.HISTORY)
    # The second half arrives later as another file of the table.
    shutil.copy(second, f"{folder}/shipper_changes-0002.parquet")
    final = shipper_changes.run_stream(spark, folder, wh)
    assert wh.snapshot(shipper_history.HISTORY).version > first_snapshot.version
    full = shipper_history.shipper_history_load(spark, odd_dir)
    assert rows(final) == rows(full)
    # A restart with nothing new changes nothing.
    assert rows(shipper_changes.run_stream(spark, folder, wh)) == rows(full)


def test_line_stream_restarts_without_loss_or_repeats(spark, small_dir):
    folder, second = _split_copy(spark, small_dir, "order_details", "order_id")
    wh = Warehouse(spark, fresh_dir())
    order_lines.run_stream(spark, folder, wh)
    shutil.copy(second, f"{folder}/order_details-0002.parquet")
    final = order_lines.run_stream(spark, folder, wh)
    assert rows(final) == rows(sales_mart.sales_star_load(spark, small_dir))
    assert rows(order_lines.run_stream(spark, folder, wh)) == rows(final)


def test_lines_of_a_product_new_since_the_start_are_set_aside(spark):
    folder, wh = write_small_source(spark, fresh_dir()), Warehouse(spark, fresh_dir())
    order_lines.run_stream(spark, folder, wh)
    # The made-up product 20 is entered after the start, then sold together with a known one.
    later = fresh_dir()
    price, line = ROWS["products"][0], ROWS["order_details"][0]
    rows = {"products": [*ROWS["products"], (20, *price[1:])], "order_details": [(100, 20, *line[2:]), line]}
    write_small_source(spark, later, rows)
    for name in ("products", "order_details"):
        Path(f"{later}/{name}.parquet").rename(f"{folder}/{name}-later.parquet")
    Path(f"{folder}/products.parquet").rename(f"{later}/products-before.parquet")
    Path(f"{folder}/products-later.parquet").rename(f"{folder}/products.parquet")
    before = sum(r.quantity_ordered for r in wh.read("fact_sales").collect())
    after = sum(r.quantity_ordered for r in order_lines.run_stream(spark, folder, wh).collect())
    assert after - before == line[3]
    aside = [(r.product_id, r.reason) for r in wh.read(order_lines.UNMATCHED).collect()]
    assert sorted(aside) == [(13, "no_category"), (20, "no_product")]


@pytest.mark.parametrize(
    "table, stream, stored",
    [
        ("products", late_lookups, late_lookups.STATE),
        ("order_details", order_lines, sales_mart.FACT),
        ("shipper_changes", shipper_changes, shipper_history.HISTORY),
    ],
)
def test_small_files_are_taken_in_together(spark, table, stream, stored):
    folder, wh = write_small_source(spark, fresh_dir()), Warehouse(spark, fresh_dir())
    shutil.copytree(f"{folder}/{table}.parquet", f"{folder}/{table}-0002.parquet")
    stream.run_stream(spark, folder, wh)
    assert wh.snapshot(stored).meta["batch_id"] == 0
