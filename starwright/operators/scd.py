"""Type 2 slowly changing dimensions kept from a change log, without a row loop.

Applying a log change by change ("an ``Update`` closes every current version
of its key, then every change adds a new current version") reduces to one
rule: *a current version is closed by the first later ``Update`` of its
natural key*, and takes that update's date as its expiry.  So the whole log is
applied in one pass:

1. every change becomes a new open version at position ``changes_key``
   (existing versions sit at position 0), keyed ``offset + changes_key``;
2. for every current version, find the nearest later ``Update`` of the same
   natural key.

Step 2 is a window per natural key ordered by position *descending*, taking
``last(update, ignorenulls)`` over the rows before the current one: a growing
frame that Spark evaluates in one linear pass.  A natural key may hold a large
share of all changes (a hot shipper), so the window runs per
``(natural key, position segment)``: segments bound every window partition,
and a small per-segment table carries the first update of later segments
across segment borders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.keys import assign_surrogate_keys, next_key

OPEN_END = dt.date(9999, 12, 31)
UPDATE, INSERT = "Update", "Insert"
ALLOWED_CHANGE_TYPES = (UPDATE, INSERT)
# Positions per window segment: bounds the rows one window partition holds.
SEGMENT_SIZE = 1 << 20

_POS = "__pos"
_SEG = "__seg"
_UPD = "__upd"
_NEXT = "__next"


@dataclass(frozen=True)
class HistorySpec:
    """Names of a versioned dimension's key, natural key and copied attributes."""

    key: str
    natural_key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [
            self.key, self.natural_key, *self.attributes,
            "effective_date", "expiry_date", "is_current",
        ]


SHIPPER_HISTORY = HistorySpec("shipper_key", "shipper_id", ("company_name", "phone"))


def scd2_init(
    source: DataFrame, spec: HistorySpec, effective_date: dt.date = dt.date(1999, 1, 1)
) -> DataFrame:
    """Every source row as a current version from ``effective_date``, open-ended."""
    rows = source.select(spec.natural_key, *spec.attributes)
    keyed = assign_surrogate_keys(rows, spec.key)
    return keyed.select(
        spec.key,
        spec.natural_key,
        *spec.attributes,
        F.lit(effective_date).alias("effective_date"),
        F.lit(OPEN_END).alias("expiry_date"),
        F.lit(True).alias("is_current"),
    )


# ---------------------------------------------------------------- staging

STAGED_COLUMNS = (
    "changes_key", "change_seq", "changes_id", "change_type", "change_date",
    "shipper_id", "company_name", "phone",
)


def change_type_ok() -> F.Column:
    """The log's CHECK: exactly 'Update' or 'Insert'; NULL passes as in SQL."""
    return F.col("change_type").isNull() | F.col("change_type").isin(list(ALLOWED_CHANGE_TYPES))


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Changes that fail the change-type check, with the rule they broke."""
    return changes.where(~change_type_ok()).withColumn(
        "failed_rule", F.lit("change_type in ('Update', 'Insert')")
    )


def stage_changes(
    changes: DataFrame, order_by: Sequence[str] = ("change_seq",), start: int = 1
) -> DataFrame:
    """Accepted changes numbered ``changes_key`` = start.. in ``order_by`` order."""
    accepted = changes.where(change_type_ok())
    keyed = assign_surrogate_keys(accepted, "changes_key", list(order_by), start=start)
    return keyed.select(*[c for c in keyed.columns if c in STAGED_COLUMNS or c == "changes_key"])


# ------------------------------------------------------------ the two halves


def _new_versions(log: DataFrame, spec: HistorySpec, offset: int) -> DataFrame:
    return log.select(
        (F.lit(offset).cast("bigint") + F.col("changes_key")).alias(spec.key),
        F.col(spec.natural_key),
        *[F.col(a) for a in spec.attributes],
        F.col("change_date").alias("effective_date"),
        F.lit(OPEN_END).alias("expiry_date"),
        F.lit(True).alias("is_current"),
    )


def key_offset(dim: DataFrame, spec: HistorySpec) -> int:
    """New versions are keyed ``offset + changes_key``: offset is ``max(key)``."""
    return next_key(dim, spec.key) - 1


def scd2_expire(dim: DataFrame, log: DataFrame, spec: HistorySpec) -> DataFrame:
    """Close current versions whose key the log updates, at its first update's date.

    Adds no version.  One grouped ``min`` per natural key (partially
    aggregated before the shuffle) and one join.
    """
    first = (
        log.where((F.col("change_type") == UPDATE) & F.col(spec.natural_key).isNotNull())
        .groupBy(spec.natural_key)
        .agg(F.min(F.struct("changes_key", "change_date")).alias(_UPD))
    )
    joined = dim.join(first, spec.natural_key, "left")
    close = F.col("is_current") & F.col(_UPD).isNotNull()
    return joined.select(
        *[
            F.when(close, F.col(f"{_UPD}.change_date")).otherwise(F.col("expiry_date")).alias(c)
            if c == "expiry_date"
            else F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias(c)
            if c == "is_current"
            else F.col(c)
            for c in spec.columns
        ]
    )


def scd2_append(dim: DataFrame, log: DataFrame, spec: HistorySpec, offset: int | None = None) -> DataFrame:
    """Add one open version per change, of either type; nothing existing changes."""
    off = key_offset(dim, spec) if offset is None else offset
    return dim.select(*spec.columns).unionByName(_new_versions(log, spec, off))


# ------------------------------------------------------------- the whole log


def versions_with_closer(
    dim: DataFrame,
    log: DataFrame,
    spec: HistorySpec,
    offset: int | None = None,
    segment_size: int = SEGMENT_SIZE,
    positions: tuple[int, int] | None = None,
    carry: str | None = None,
) -> DataFrame | None:
    """Existing and new versions, each current one with the update that closes it.

    Returns ``spec.columns`` plus ``__pos`` (the version's position; existing
    versions sit just before the log) and ``__closer``: a struct of the
    closing update's ``pos`` and ``date`` (and its ``carry`` column, when
    named), or NULL for versions the log leaves open or that were already
    closed.  ``carry`` is copied onto new versions too; existing versions
    get NULL.  None when the log is empty.
    """
    off = key_offset(dim, spec) if offset is None else offset
    lo, hi = positions if positions is not None else log.agg(
        F.min("changes_key"), F.max("changes_key")
    ).first()
    if lo is None:
        return None
    nk = spec.natural_key
    carried = [carry] if carry else []
    # Existing versions precede every change of the log.
    base = lo - 1
    existing = dim.select(
        *spec.columns,
        F.lit(base).cast("bigint").alias(_POS),
        F.lit(False).alias("__is_update"),
        *[F.lit(None).cast(log.schema[c].dataType).alias(c) for c in carried],
    )
    # New versions keep their position and whether their change is an update.
    added = log.select(
        (F.lit(off).cast("bigint") + F.col("changes_key")).alias(spec.key),
        F.col(nk),
        *[F.col(a) for a in spec.attributes],
        F.col("change_date").alias("effective_date"),
        F.lit(OPEN_END).alias("expiry_date"),
        F.lit(True).alias("is_current"),
        F.col("changes_key").cast("bigint").alias(_POS),
        F.coalesce(F.col("change_type") == UPDATE, F.lit(False)).alias("__is_update"),
        *[F.col(c) for c in carried],
    )
    versions = existing.unionByName(added)

    # Only rows with a natural key take part in closing; closed rows stay closed.
    takes_part = F.col(nk).isNotNull() & (F.col("is_current") | F.col("__is_update"))
    active = versions.where(takes_part)
    passive = versions.where(~takes_part)

    one_segment = hi - base < segment_size
    seg = F.lit(0) if one_segment else F.floor((F.col(_POS) - F.lit(base)) / F.lit(segment_size))
    active = active.withColumn(_SEG, seg.cast("bigint"))
    upd = F.when(
        F.col("__is_update"),
        F.struct(
            F.col(_POS).alias("pos"),
            F.col("effective_date").alias("date"),
            *[F.col(c).alias(c) for c in carried],
        ),
    )
    later_in_segment = Window.partitionBy(nk, _SEG).orderBy(F.col(_POS).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    active = active.withColumn(_NEXT, F.last(upd, ignorenulls=True).over(later_in_segment))
    closer = F.col(_NEXT)
    if not one_segment:
        # First update of each (key, segment), then the first update of any later segment.
        per_segment = active.groupBy(nk, _SEG).agg(F.min(upd).alias("__first"))
        later_segments = Window.partitionBy(nk).orderBy(F.col(_SEG).desc()).rowsBetween(
            Window.unboundedPreceding, -1
        )
        following = per_segment.select(
            nk, _SEG, F.last("__first", ignorenulls=True).over(later_segments).alias("__after")
        )
        active = active.join(following, [nk, _SEG], "left")
        closer = F.coalesce(F.col(_NEXT), F.col("__after"))
    closer = F.when(F.col("is_current"), closer)
    null_closer = F.lit(None).cast(active.select(closer.alias("c")).schema["c"].dataType)
    out_cols = [*spec.columns, _POS, *carried]
    return active.select(*out_cols, closer.alias(CLOSER)).unionByName(
        passive.select(*out_cols, null_closer.alias(CLOSER))
    )


CLOSER = "__closer"


def close_versions(versions: DataFrame) -> DataFrame:
    """Apply each version's closer: not current, expiring on the update's date."""
    closed = F.col(CLOSER).isNotNull()
    return versions.withColumn(
        "expiry_date", F.when(closed, F.col(CLOSER).getField("date")).otherwise(F.col("expiry_date"))
    ).withColumn("is_current", F.when(closed, F.lit(False)).otherwise(F.col("is_current")))


def scd2_apply(
    dim: DataFrame,
    log: DataFrame,
    spec: HistorySpec,
    offset: int | None = None,
    segment_size: int = SEGMENT_SIZE,
    positions: tuple[int, int] | None = None,
) -> DataFrame:
    """Apply the staged ``log`` in ``changes_key`` order to the versioned ``dim``.

    An ``Update`` closes every version of its natural key current at that
    point (including versions opened earlier in the same log); every change
    adds a version keyed ``offset + changes_key`` (default offset: the
    largest existing key).  NULL natural keys close nothing; a NULL change
    type acts as an insert; NULL dates stay NULL.  ``positions`` are the
    smallest and largest ``changes_key`` of the log when already known.
    """
    versions = versions_with_closer(dim, log, spec, offset, segment_size, positions)
    if versions is None:
        return dim.select(*spec.columns)
    return close_versions(versions).select(*spec.columns)


def current_versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def versions_as_of(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Versions in force on ``as_of``: ``effective_date <= as_of < expiry_date``."""
    d = F.lit(as_of)
    return history.where((F.col("effective_date") <= d) & (d < F.col("expiry_date")))


def multiple_current(history: DataFrame, natural_key: str) -> DataFrame:
    """Natural keys with two or more current versions: the one-current rule broken."""
    return (
        history.where(F.col("is_current") & F.col(natural_key).isNotNull())
        .groupBy(natural_key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("current_versions"))
        .where(F.col("current_versions") > 1)
    )


def version_in_force(
    facts: DataFrame,
    date_col: str,
    history: DataFrame,
    spec: HistorySpec,
    grain: Sequence[str],
    show: Sequence[str] = (),
    short_days: int = 31,
) -> DataFrame:
    """Each fact row with the version of its natural key in force on its date.

    A version is in force on ``d`` when ``effective_date <= d < expiry_date``.
    When several are (an insert on a live key leaves two current rows), the
    latest ``effective_date`` wins, then the highest key; with none, the
    version columns are NULL.  ``grain`` names the columns that identify a fact row.

    The best version is found once per key and day that occurs in ``facts``, not
    once per fact row.  A version is listed under each whole month it covers and
    under each other day; one valid for at most ``short_days`` days (within the
    facts' months) is listed by day only.  Only the best version of a key is kept
    per listed month or day, so versions that overlap never multiply the facts.
    """
    nk = spec.natural_key
    lo, hi = facts.agg(F.min(date_col), F.max(date_col)).first()
    if lo is None:
        return facts.select(
            *facts.columns,
            F.lit(None).cast("bigint").alias(f"version_{spec.key}"),
            *[F.lit(None).cast(history.schema[c].dataType).alias(f"version_{c}") for c in show],
        )
    asked = facts.select(F.col(nk).alias("__nk"), F.col(date_col).alias("__day")).dropna().distinct()
    # The part of each version's validity inside the facts' months; versions that
    # share it are reduced to the best one before they are listed.
    first_day = F.greatest(F.col("effective_date"), F.trunc(F.lit(lo), "month"))
    last_day = F.least(F.date_sub(F.col("expiry_date"), 1), F.last_day(F.lit(hi)))
    version = F.struct(
        F.col("effective_date"), F.col(spec.key).alias("__key"), *[F.col(c).alias(f"__v_{c}") for c in show]
    )
    covering = (
        history.where(F.col("effective_date").isNotNull() & F.col("expiry_date").isNotNull())
        .where(first_day <= last_day)
        .withColumnRenamed(nk, "__nk")
        .join(asked.select("__nk").distinct(), "__nk", "left_semi")
        .groupBy("__nk", first_day.alias("__first"), last_day.alias("__last"))
        .agg(F.max(version).alias("__version"))
    )
    first, last = F.col("__first"), F.col("__last")
    # The whole months are those from month_from up to, not including, month_to.
    month_from = F.trunc(F.add_months(F.date_sub(first, 1), 1), "month")
    month_to = F.trunc(F.date_add(last, 1), "month")
    by_month = (F.datediff(last, first) >= short_days) & (month_from < month_to)
    months = F.sequence(month_from, F.add_months(month_to, -1), F.expr("INTERVAL 1 MONTH"))
    outside = F.filter(F.sequence(first, last), lambda d: ~by_month | (d < month_from) | (d >= month_to))

    def best(listed: DataFrame, bucket: str, name: str) -> DataFrame:
        return listed.groupBy("__nk", bucket).agg(F.max("__version").alias(name))

    best_by_day = best(covering.select("__nk", "__version", F.explode(outside).alias("__day")), "__day", "__of_day")
    best_by_month = best(
        covering.where(by_month).select("__nk", "__version", F.explode(months).alias("__month")), "__month", "__of_month"
    )
    found = (
        asked.withColumn("__month", F.trunc("__day", "month"))
        .join(best_by_day, ["__nk", "__day"], "left")
        .join(best_by_month, ["__nk", "__month"], "left")
        .select("__nk", "__day", F.greatest("__of_day", "__of_month").alias("__best"))
    )
    return facts.join(found, (F.col(nk) == F.col("__nk")) & (F.col(date_col) == F.col("__day")), "left").select(
        *facts.columns,
        F.col("__best.__key").alias(f"version_{spec.key}"),
        *[F.col(f"__best.__v_{c}").alias(f"version_{c}") for c in show],
    )
