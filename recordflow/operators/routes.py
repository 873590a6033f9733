"""Sequences of neighbouring steps that many visits share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.sources.sinks import written


def frequent_routes(steps: DataFrame, percent: int = 1, least: int = 2) -> DataFrame:
    """`route, length, visits` for every run of two or more pages that enough visits hold.

    `steps` has one row per page seen: `visit, place` (1, 2, ... without gaps) and `page`. Enough
    are `least` visits and `percent` of the visits with two pages or more. A visit counts once.

    Routes grow page by page: one of n + 1 pages can be frequent only where two frequent ones of
    n pages follow each other. Steps meet by visit and place, so a very long visit is spread over
    many tasks, and only steps on frequent routes stay for the next pass.
    """
    enough = max(least, -(-steps.where("place = 2").count() * percent // 100))

    def frequent(of: DataFrame, *route: str) -> DataFrame:
        return of.groupBy(*route, "visit").agg(F.lit(1).alias("held")).groupBy(*route).agg(
            F.count("held").alias("visits")).where(F.col("visits") >= enough)

    # Numbers stand for routes; `last` is the page that a route ends with.
    pages = frequent(steps, "page").withColumn("id", F.monotonically_increasing_id())
    names = written(pages.select("id", F.col("page").alias("route"), F.col("page").alias("last")), "frequent-pages")
    at = written(steps.join(names, F.col("page") == F.col("last")).select("visit", "place", "id"), "steps")
    found, length = None, 1
    while True:
        length += 1
        after = at.select("visit", (F.col("place") - 1).alias("place"), F.col("id").alias("next"))
        pairs = written(at.join(after, ["visit", "place"]), "route-pairs")
        longer = written(frequent(pairs, "id", "next").withColumn("longer", F.monotonically_increasing_id()), "longer-routes")
        ends = names.select(F.col("id").alias("next"), F.col("last").alias("end"))
        named = longer.join(names.select("id", "route"), "id").join(ends, "next").select(
            F.col("longer").alias("id"), F.concat_ws(" ", "route", "end").alias("route"), F.col("end").alias("last"), "visits")
        names = written(named, "routes")
        result = names.select("route", F.lit(length).alias("length"), "visits")
        found = result if found is None else found.unionByName(result)
        if longer.isEmpty():
            return found
        at = written(pairs.join(longer, ["id", "next"]).select("visit", "place", F.col("longer").alias("id")), "steps")
