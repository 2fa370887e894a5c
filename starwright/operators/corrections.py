"""History on two time axes: when an image was valid, and when that was known.

Every change is a full image of its entity, valid from its own date until the
next date known for the entity.  A back-dated change therefore shortens the
image before it, from the moment it is known on; the longer image stays
readable as what was believed until then.

An entity's dates, each with the moment it was first known, say how the days
are cut at any state of knowledge.  One pass over them in date order finds
every cut, with a stack: a date ends the image of the latest earlier date that
was known before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = dt.date(9999, 12, 31)
#: Stands for "known from the start" while moments are compared.
START = -(2**63)


def day_cuts(dates: DataFrame, entity: str) -> DataFrame:
    """(entity, valid_from, known_from, valid_to): where a date's image ends, from each moment on.

    ``dates`` holds each entity's different dates with the moment each was
    first known.  A task keeps only the stack of one entity, which no more
    dates than the calendar's can fill.
    """
    kind = dates.schema[entity].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, stack = None, []
        for batch in batches:
            cuts = []
            for who, date, known in zip(*[batch[c].tolist() for c in (entity, "valid_from", "known_from")]):
                if who != current:
                    cuts += [(current, d, k, OPEN_END) for d, k in stack]
                    current, stack = who, []
                while stack and stack[-1][1] > known:
                    cuts.append((who, *stack.pop(), date))
                if stack:
                    cuts.append((who, stack[-1][0], known, date))
                stack.append((date, known))
            yield pd.DataFrame(cuts, columns=[entity, "valid_from", "known_from", "valid_to"])
        yield pd.DataFrame([(current, d, k, OPEN_END) for d, k in stack], columns=[entity, "valid_from", "known_from", "valid_to"])

    ordered = dates.select(entity, "valid_from", "known_from").repartition(entity).sortWithinPartitions(entity, "valid_from")
    return ordered.mapInPandas(run, f"{entity} {kind}, valid_from date, known_from bigint, valid_to date")


def corrected_history(images: DataFrame, entity: str, attributes: Sequence[str]) -> DataFrame:
    """Every image with the days it held for and the span of knowledge in which it did.

    ``images`` has the entity, its attributes, ``valid_from`` and
    ``known_from`` (NULL: known from the start), none of the others NULL and no
    moment twice for an entity.  ``valid_to`` and ``known_to`` are exclusive;
    ``known_to`` is NULL while a row still stands.  Of images valid from the
    same date, the last known counts.
    """
    images = images.withColumn("known_from", F.coalesce("known_from", F.lit(START)))
    dates = images.groupBy(entity, "valid_from").agg(F.min("known_from").alias("known_from"))
    image = F.struct(*attributes).alias("image")
    moments = images.select(entity, "valid_from", "known_from", image, F.lit(None).cast("date").alias("valid_to")).unionByName(
        day_cuts(dates, entity), allowMissingColumns=True
    )
    # An image's first moment brings the image and its end as two rows.
    moments = moments.groupBy(entity, "valid_from", "known_from").agg(
        F.max("image").alias("image"), F.max("valid_to").alias("valid_to")
    )
    of_date = Window.partitionBy(entity, "valid_from").orderBy("known_from")
    return moments.select(
        entity,
        F.last("image", ignorenulls=True).over(of_date).alias("image"),
        "valid_from",
        F.last("valid_to", ignorenulls=True).over(of_date).alias("valid_to"),
        F.when(F.col("known_from") != START, F.col("known_from")).alias("known_from"),
        F.lead("known_from").over(of_date).alias("known_to"),
    ).select(entity, "image.*", "valid_from", "valid_to", "known_from", "known_to")
