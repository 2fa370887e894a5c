"""Type 2 history of shippers: seed, stage the change log, apply it, store snapshots.

Every applied history is written as a new warehouse version, so readers see
only complete snapshots.  Closed versions are stored in parts that later
snapshots list again unchanged; only current versions are rewritten.
:func:`apply_by_batches` commits one snapshot per ``changes_id`` batch and
records the last applied batch in each, so a stopped run resumes after the
last complete snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starwright.operators import corrections, scd
from starwright.operators.scd import SHIPPER_HISTORY
from starwright.sources.operational import SourceTables
from starwright.sources.schemas import SHIPPER_HISTORY as HISTORY_SCHEMA
from starwright.sources.warehouse import Snapshot, Warehouse, conform, run_warehouse

SEED_DATE = dt.date(1999, 1, 1)
AS_OF = dt.date(2000, 6, 30)
HISTORY = "dim_shipper_history"
HISTORY_SCHEMA_TAGGED = T.StructType(
    HISTORY_SCHEMA.fields + [T.StructField("__tag", T.StringType(), False)]
)


def publish(
    wh: Warehouse, versions: DataFrame, closed_parts: list[str], meta: dict
) -> Snapshot:
    """Store ``versions`` as a new history snapshot: closed rows apart from current ones.

    A closed version never changes again, so closed rows go to a part that
    later snapshots keep listing as it is; only the current rows are
    rewritten when the next change arrives.  The snapshot records which part
    holds its current rows.
    """
    state = F.when(F.col("is_current"), F.lit("current")).otherwise(F.lit("closed"))
    parts = wh.write_split(HISTORY, conform(versions, HISTORY_SCHEMA).withColumn("__state", state), "__state")
    closed = [parts["closed"]] if "closed" in parts else []
    current = parts.get("current")
    meta = dict(meta, closed_parts=[*closed_parts, *closed], current_part=current)
    listed = [*closed_parts, *closed, *([current] if current else [])]
    return wh.commit(HISTORY, listed, HISTORY_SCHEMA, meta)


def current_rows(wh: Warehouse, snap: Snapshot) -> DataFrame:
    """The current versions of a published snapshot: only its current part is read."""
    if not snap.meta.get("current_part"):
        return wh.spark.createDataFrame([], HISTORY_SCHEMA)
    return wh.spark.read.schema(HISTORY_SCHEMA).parquet(snap.meta["current_part"])


def apply_changes(
    wh: Warehouse, snap: Snapshot, log: DataFrame, meta: dict, positions=None
) -> Snapshot:
    """Apply a staged log (global ``changes_key`` positions) to a published snapshot."""
    applied = scd.scd2_apply(
        current_rows(wh, snap), log, SHIPPER_HISTORY, offset=snap.meta["seeded"], positions=positions
    )
    return publish(wh, applied, list(snap.meta["closed_parts"]), dict(snap.meta, **meta))


def seed_history(src: SourceTables, wh: Warehouse, effective_date: dt.date = SEED_DATE) -> DataFrame:
    """Write every shipper as a current version: the history's first snapshot."""
    seeded = scd.scd2_init(src["shippers"], SHIPPER_HISTORY, effective_date)
    snap = publish(wh, seeded, [], {"seeded": seeded.count(), "batches_applied": 0})
    return wh.read_snapshot(snap)


def stage_log(src: SourceTables, wh: Warehouse, order_by=("change_seq",)) -> DataFrame:
    """Quarantine rejected change types, number the rest, store both."""
    changes = src["shipper_changes"]
    wh.replace("shipper_changes_rejected", scd.rejected_changes(changes))
    wh.replace("shipper_changes_staged", scd.stage_changes(changes, order_by))
    return wh.read("shipper_changes_staged")


def load_history(src: SourceTables, wh: Warehouse, effective_date: dt.date = SEED_DATE) -> DataFrame:
    """Seed, stage, apply the whole log in arrival order, store the full history."""
    seed_history(src, wh, effective_date)
    log = stage_log(src, wh)
    snap = apply_changes(wh, wh.snapshot(HISTORY), log, {})
    return wh.read_snapshot(snap)


def apply_by_batches(
    src: SourceTables, wh: Warehouse, max_batches: int | None = None
) -> DataFrame:
    """Apply the log batch by batch in ``changes_id`` order, one snapshot per batch.

    Within a batch changes apply in ``change_seq`` order, so the global order
    is ``(changes_id, change_seq)`` and ``changes_key`` numbers it.  Each
    snapshot records how many batches it includes and the last ``changes_id``;
    a rerun resumes after them, never applying a batch twice.  ``max_batches``
    stops early (as a crash would) after that many batches.

    All pending batches are computed in one pass: every version learns the
    batch that creates it and the batch whose update closes it, which fixes
    its state in every later snapshot.  One write then stores each batch's
    newly closed versions and each snapshot's current versions, and the
    snapshots are committed one after another, in batch order.
    """
    if wh.snapshot(HISTORY) is None:
        seed_history(src, wh)
    if wh.snapshot("shipper_changes_batched") is None:
        stage_log(src, wh, order_by=("changes_id", "change_seq"))
        wh.replace("shipper_changes_batched", wh.read("shipper_changes_staged"))
    log = wh.read("shipper_changes_batched")
    # One small row per batch: its id and the positions of its changes.
    batches = (
        log.groupBy("changes_id")
        .agg(F.min("changes_key").alias("lo"), F.max("changes_key").alias("hi"))
        .orderBy(F.col("changes_id").asc_nulls_first())
        .collect()
    )
    snap = wh.snapshot(HISTORY)
    done = snap.meta["batches_applied"]
    if done and batches[done - 1]["changes_id"] != snap.meta.get("last_changes_id"):
        raise RuntimeError("the stored history does not match the staged log's batches")
    pending = batches[done:] if max_batches is None else batches[done : done + max_batches]
    if not pending:
        return wh.read_snapshot(snap)
    for snap in apply_pending_batches(wh, snap, log, pending, done):
        pass
    return wh.read_snapshot(snap)


def apply_pending_batches(wh: Warehouse, snap: Snapshot, log: DataFrame, pending, done: int):
    """Apply ``pending`` batches in one pass; yield each committed snapshot in order."""
    spark = wh.spark
    count = len(pending)
    numbering = spark.createDataFrame(
        [(b["changes_id"], i + 1) for i, b in enumerate(pending)], "changes_id bigint, __batch int"
    )
    lo, hi = pending[0]["lo"], pending[-1]["hi"]
    part = log.where(F.col("changes_key").between(lo, hi))
    part = part.join(numbering, part["changes_id"].eqNullSafe(numbering["changes_id"])).drop(
        numbering["changes_id"]
    )
    versions = scd.versions_with_closer(
        current_rows(wh, snap), part, SHIPPER_HISTORY,
        offset=snap.meta["seeded"], positions=(lo, hi), carry="__batch",
    )
    created = F.coalesce(F.col("__batch"), F.lit(0))
    closed_in = F.col(scd.CLOSER).getField("__batch")
    closed = scd.close_versions(versions).where(closed_in.isNotNull()).select(
        *HISTORY_SCHEMA.fieldNames(), F.concat(F.lit("closed-"), closed_in.cast("string")).alias("__tag")
    )
    # A version is current in snapshots from its creating batch (or the first)
    # up to the one before its closing batch (or the last).
    first = F.greatest(created, F.lit(1))
    last = F.coalesce(closed_in - 1, F.lit(count))
    current = versions.where(first <= last).select(
        *HISTORY_SCHEMA.fieldNames(),
        F.explode(F.sequence(first, last)).alias("__snapshot"),
    ).select(
        *HISTORY_SCHEMA.fieldNames(),
        F.concat(F.lit("current-"), F.col("__snapshot").cast("string")).alias("__tag"),
    )
    written = wh.write_split(
        HISTORY, conform(closed.unionByName(current), HISTORY_SCHEMA_TAGGED).repartition("__tag"), "__tag"
    )
    closed_parts = list(snap.meta["closed_parts"])
    for i, b in enumerate(pending, start=1):
        if f"closed-{i}" in written:
            closed_parts.append(written[f"closed-{i}"])
        current_part = written.get(f"current-{i}")
        meta = dict(
            snap.meta,
            last_changes_id=b["changes_id"],
            batches_applied=done + i,
            closed_parts=list(closed_parts),
            current_part=current_part,
        )
        listed = [*closed_parts, *([current_part] if current_part else [])]
        yield wh.commit(HISTORY, listed, HISTORY_SCHEMA, meta)


# --------------------------------------------------------------------- jobs


def _src(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


def scd2_init_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return seed_history(_src(spark, source_dir), run_warehouse(spark, "shippers"))


def change_log_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_log(_src(spark, source_dir), run_warehouse(spark, "shippers"))


def _seed_and_log(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    src = _src(spark, source_dir)
    wh = run_warehouse(spark, "shippers")
    return seed_history(src, wh), stage_log(src, wh)


def scd2_expire_job(spark: SparkSession, source_dir: str) -> DataFrame:
    seeded, log = _seed_and_log(spark, source_dir)
    return scd.scd2_expire(seeded, log, SHIPPER_HISTORY)


def scd2_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    seeded, log = _seed_and_log(spark, source_dir)
    return scd.scd2_append(seeded, log, SHIPPER_HISTORY)


def shipper_history_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_history(_src(spark, source_dir), run_warehouse(spark, "shippers"))


def shipper_current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    history = shipper_history_load(spark, source_dir)
    return scd.current_versions(history).select(
        "shipper_key", "shipper_id", "company_name", "phone", "effective_date"
    )


def shipper_version_as_of(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    history = shipper_history_load(spark, source_dir)
    return scd.versions_as_of(history, as_of).select(
        "shipper_id", "shipper_key", "company_name", "phone", "effective_date", "expiry_date"
    )


def shipper_history_current_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return scd.multiple_current(shipper_history_load(spark, source_dir), "shipper_id")


def shipper_history_by_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return apply_by_batches(_src(spark, source_dir), run_warehouse(spark, "shippers"))


CORRECTED = "shipper_history_corrected"


def unplaceable_changes(changes: DataFrame) -> DataFrame:
    """Changes that no day or shipper can be given, or whose type is not allowed, with the reason."""
    reason = (
        F.when(~scd.change_type_ok(), "change_type")
        .when(F.col("shipper_id").isNull(), "no_shipper_id")
        .when(F.col("change_date").isNull(), "no_change_date")
    )
    return changes.withColumn("reason", reason).where("reason is not null")


def shipper_history_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store shipper history on two time axes: valid days, and the changes known so far."""
    src, wh = SourceTables(spark, source_dir), run_warehouse(spark, "corrected-history")
    changes = src["shipper_changes"]
    wh.replace("shipper_changes_unplaceable", unplaceable_changes(changes))
    columns = ["shipper_id", "company_name", "phone"]
    placed = changes.where(scd.change_type_ok()).dropna(subset=["shipper_id", "change_date"])
    images = (
        src["shippers"]
        .select(*columns, F.lit(SEED_DATE).alias("valid_from"), F.lit(None).cast("bigint").alias("known_from"))
        .union(placed.select(*columns, "change_date", "change_seq"))
    )
    wh.replace(CORRECTED, corrections.corrected_history(images, "shipper_id", columns[1:]))
    return wh.read(CORRECTED)
