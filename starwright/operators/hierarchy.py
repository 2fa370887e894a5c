"""Totals over everyone below a person, for reporting lines of any shape.

Pointers double their reach each round: a person's total first covers the
people less than 1, then less than 2, 4, 8 levels below, and so on.  A chain of
n levels takes about log2(n) rounds of joins, and no (manager, member) pair is
ever listed.  People whose reporting lines run in a circle share one team, so
each circle counts as a single node.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Store = Callable[[DataFrame, str], DataFrame]


def circles(links: DataFrame, store: Store) -> DataFrame:
    """(person, head) for everyone on a circle of ``links`` (person, up); the head is its smallest id."""
    people = links.count()
    paths = links.select("person", "up", F.col("person").alias("head"))
    reach = 1
    while reach < people:  # whoever has more people above than there are is below a circle, or on it
        further = paths.select(F.col("person").alias("up"), F.col("up").alias("next"), F.col("head").alias("other"))
        paths = store(
            paths.join(further, "up").select("person", F.col("next").alias("up"), F.least("head", "other").alias("head")),
            "reporting_paths",
        )
        if paths.isEmpty():
            break
        reach *= 2
    return paths.join(paths.select(F.col("up").alias("person")).distinct(), "person", "left_semi").select("person", "head")


def team_totals(
    people: DataFrame, person: str, manager: str, measures: Sequence[str], store: Store
) -> DataFrame:
    """``person``, ``team_size`` and the team's sum of each measure, for every row of ``people``.

    A team is a person and everyone who reports to them, directly or through
    others.  ``person`` is unique and not NULL; a ``manager`` that is NULL or
    no person leads nowhere.  Sums skip NULLs and are NULL without any value.
    ``store`` writes a table under a name and returns it read back.
    """
    known = people.select(F.col(person).alias("up"))
    links = store(
        people.select(F.col(person).alias("person"), F.col(manager).alias("up")).join(known, "up", "left_semi"),
        "reporting_links",
    ).select("person", "up")
    on_circle = store(circles(links, store), "reporting_circles")

    heads = people.select(F.col(person).alias("person"), *measures).join(on_circle, "person", "left")
    heads = heads.withColumn("node", F.coalesce("head", "person"))
    own = heads.groupBy("node").agg(F.count("*").alias("team_size"), *[F.sum(m).alias(m) for m in measures])
    above = (
        links.join(on_circle, "person", "left_anti")
        .join(on_circle.select(F.col("person").alias("up"), "head"), "up", "left")
        .select(F.col("person").alias("node"), F.coalesce("head", "up").alias("up"))
    )
    sums = ["team_size", *measures]
    teams = store(own.join(above, "node", "left").select("node", "up", *sums), "reporting_teams")
    while not teams.where("up is not null").isEmpty():
        added = teams.select("node", *sums).union(teams.where("up is not null").select("up", *sums))
        pointers = teams.select("node", "up").join(
            teams.select(F.col("node").alias("up"), F.col("up").alias("next")), "up", "left"
        )
        teams = store(
            added.groupBy("node")
            .agg(*[F.sum(c).alias(c) for c in sums])
            .join(pointers, "node")
            .select("node", F.col("next").alias("up"), *sums),
            "reporting_teams",
        )
    return heads.select("person", "node").join(teams, "node").select(F.col("person").alias(person), *sums)
