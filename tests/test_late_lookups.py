"""Lines wait for what they refer to, whatever arrives first and wherever the stream stops."""

from __future__ import annotations

import random
import shutil
import tempfile
from pathlib import Path

import pytest

from small_source import ROWS, write_small_source
from starwright.sources.schemas import SOURCE_SCHEMAS
from starwright.sources.warehouse import Warehouse
from starwright.streaming import late_lookups


def _folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _deliver(spark, folder: str, table: str, rows: list, number: int) -> None:
    """One more file of a table."""
    staging = _folder()
    spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.parquet(f"{staging}/part")
    shutil.copy(next(Path(f"{staging}/part").glob("*.parquet")), f"{folder}/{table}-{number:03}.parquet")


def _sales(df) -> dict:
    return {tuple(r)[:4]: tuple(r)[4:] for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_arrival_order_gives_the_same_fact(spark, monkeypatch, seed):
    monkeypatch.setattr(late_lookups, "MOST_PARTS", 2)
    rng = random.Random(seed)
    rows = dict(ROWS, customers=[*ROWS["customers"], ROWS["customers"][0]])  # a customer stored twice
    everything = late_lookups.run_stream(spark, write_small_source(spark, _folder(), rows), Warehouse(spark, _folder()))
    expected = _sales(everything)
    assert expected and sum(q for q, _ in expected.values()) == 2 * (2 + 3 + 1 + 4) + 5

    empty = dict(rows, **{name: [] for name in late_lookups.STREAMED})
    folder, wh = write_small_source(spark, _folder(), empty), Warehouse(spark, _folder())
    deliveries = [(name, row) for name in late_lookups.STREAMED for row in rows[name]]
    deliveries += [("order_headers", rows["order_headers"][0])]  # an order sent again
    rng.shuffle(deliveries)
    for number in range(0, len(deliveries), 6):
        for at, (name, row) in enumerate(deliveries[number : number + 6]):
            _deliver(spark, folder, name, [row], number + at)
        found = late_lookups.run_stream(spark, folder, wh)  # each run restarts from the checkpoint
    assert _sales(found) == expected
    assert wh.read(late_lookups.SIDE_TABLE).isEmpty()


def test_lines_without_order_or_product_are_set_aside(spark):
    line = ROWS["order_details"][0]
    rows = dict(ROWS, order_details=[line, (999, *line[1:]), (100, 77, *line[2:])])
    wh = Warehouse(spark, _folder())
    late_lookups.run_stream(spark, write_small_source(spark, _folder(), rows), wh)
    waiting = {(r.order_id, r.product_id, r.waits_for) for r in wh.read(late_lookups.SIDE_TABLE).collect()}
    assert waiting == {(999, 10, "no_order"), (100, 77, "no_product")}


def test_a_batch_replayed_after_a_stop_counts_once(spark, monkeypatch):
    folder, wh = write_small_source(spark, _folder()), Warehouse(spark, _folder())
    commit = wh.commit

    def stop(table, *rest):
        if table == late_lookups.STATE and wh.exists(table):
            raise RuntimeError("stopped before the batch was complete")
        return commit(table, *rest)

    monkeypatch.setattr(wh, "commit", stop)
    with pytest.raises(Exception, match="stopped before"):
        late_lookups.run_stream(spark, folder, wh)
    monkeypatch.setattr(wh, "commit", commit)
    found = late_lookups.run_stream(spark, folder, wh)
    assert _sales(found) == _sales(late_lookups.run_stream(spark, folder, Warehouse(spark, _folder())))
