"""The shipper change log applied as a stream, keeping the versioned dimension current.

The log is read with Structured Streaming in arrival order.  Each micro-batch
is staged (rejected change types go to a quarantine table), numbered after
the changes accepted so far, and applied with :func:`scd.scd2_apply` to the
newest history snapshot; the result is published as a new snapshot whose
metadata records the micro-batch id.  A micro-batch replayed after a restart
finds its id already recorded and is skipped, so no change is lost or applied
twice; the stream's own checkpoint tracks which input files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starwright.operators import scd
from starwright.plans.shipper_history import HISTORY, apply_changes, seed_history
from starwright.sources.operational import SourceTables, table_stream
from starwright.sources.schemas import SHIPPER_CHANGES
from starwright.sources.warehouse import Warehouse, run_warehouse

QUARANTINE = "shipper_changes_rejected"
QUARANTINE_SCHEMA = T.StructType(
    SHIPPER_CHANGES.fields + [T.StructField("failed_rule", T.StringType(), False)]
)


class HistoryApplier:
    """``foreachBatch`` handler applying each micro-batch to the stored history."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def seed(self, src: SourceTables) -> None:
        """Store the first versions; a start that was stopped on the way is completed."""
        if not self.wh.exists(QUARANTINE):
            self.wh.create_empty(QUARANTINE, QUARANTINE_SCHEMA)
        if not self.wh.exists(HISTORY):
            seed_history(src, self.wh)
        snap = self.wh.snapshot(HISTORY)
        if "batch_id" in snap.meta:
            return
        self.wh.commit(HISTORY, list(snap.parts), snap.schema, dict(snap.meta, batch_id=-1, accepted=0))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        snap = self.wh.snapshot(HISTORY)
        if batch_id <= snap.meta["batch_id"]:
            return  # already applied before a restart
        quarantine = self.wh.snapshot(QUARANTINE)
        if batch_id > quarantine.meta.get("batch_id", -1):
            self.wh.append(QUARANTINE, scd.rejected_changes(batch), meta={"batch_id": batch_id})
        accepted = snap.meta["accepted"]
        log = scd.stage_changes(batch, ("change_seq",), start=accepted + 1)
        added = log.count()
        apply_changes(self.wh, snap, log, {"batch_id": batch_id, "accepted": accepted + added})


def run_stream(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    """Apply every change available now, then return the published history."""
    applier = HistoryApplier(wh)
    applier.seed(SourceTables(spark, source_dir))
    query = (
        table_stream(spark, source_dir, "shipper_changes")
        .writeStream.foreachBatch(applier)
        .option("checkpointLocation", f"{wh.root}/_streams/shipper_changes")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return wh.read(HISTORY)


def shipper_changes_stream_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_stream(spark, source_dir, run_warehouse(spark, "shipper-stream"))
