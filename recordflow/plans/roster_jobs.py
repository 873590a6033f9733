"""Jobs over the mixed city and user input (`roster_lines`).

A line of exactly two fields is a city (`city_id city_name`), exactly three a user
(`user_id user_name city_id`); city ids are integers compared as numbers, so `07` is 7.
Duplicate city ids are settled by taking the greatest name in byte order. Users are joined
to the one-row-per-id city table, which never multiplies users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import records as R
from recordflow.operators.joins import lookup_join, unmatched
from recordflow.operators.sorts import checkpoint_sorted
from recordflow.plans.common import line_table
from recordflow.session import new_scratch_dir
from recordflow.sources.lines import read_line_table
from recordflow.sources.sinks import as_text, check_output_is_not_input, set_aside, write_text, written

ROSTER_SQL = """
roster_fields AS (
  SELECT line_id, path, line, string_split(rtrim(line, ' '), ' ') AS f FROM roster_lines),
cities AS (
  SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS city_id, f[2] AS city_name FROM roster_fields
  WHERE len(f) = 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL),
users AS (
  SELECT line_id, f[1] AS user_id, f[2] AS user_name, TRY_CAST(f[3] AS BIGINT) AS city_id FROM roster_fields
  WHERE len(f) = 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL),
current_cities AS (SELECT city_id, max(city_name) AS city_name FROM cities GROUP BY city_id)
"""

ROSTER_CITIES_SQL = f"WITH {ROSTER_SQL} SELECT * FROM cities"
ROSTER_USERS_SQL = f"WITH {ROSTER_SQL} SELECT * FROM users"
CITY_CURRENT_SQL = f"WITH {ROSTER_SQL} SELECT * FROM current_cities"

USERS_UNKNOWN_CITY_SQL = f"""
WITH {ROSTER_SQL}
SELECT line_id, user_id, user_name, city_id, CAST(NULL AS VARCHAR) AS city_name FROM users u
WHERE NOT EXISTS (SELECT 1 FROM cities c WHERE c.city_id = u.city_id)
"""

CITY_USER_COUNTS_SQL = f"""
WITH {ROSTER_SQL}
SELECT city_id, any_value(c.city_name) AS city_name, count(*) AS users
FROM users u JOIN current_cities c USING (city_id) GROUP BY city_id
"""

USER_CITY_FILES_SQL = f"""
WITH {ROSTER_SQL}
SELECT city_id, user_id, user_name, city_name,
       CAST(city_id AS VARCHAR) || chr(9) || 'userID' || user_id || ',userName' || user_name
         || ',cityName' || city_name AS line
FROM users u JOIN current_cities c USING (city_id)
"""

USER_CITY_STREAM_SQL = f"""
WITH {ROSTER_SQL}
SELECT line_id, city_id, user_id, user_name, city_name FROM users JOIN current_cities USING (city_id)
"""


def cities(lines: DataFrame) -> DataFrame:
    """Valid city lines: `line_id, city_id, city_name`."""
    return R.valid_records(lines, R.CITY)


def users(lines: DataFrame) -> DataFrame:
    """Valid user lines: `line_id, user_id, user_name, city_id`."""
    return R.valid_records(lines, R.USER)


def current_cities(city_records: DataFrame) -> DataFrame:
    """One name per city id: the greatest name in byte order."""
    return city_records.groupBy("city_id").agg(F.max("city_name").alias("city_name"))


def users_with_city(user_records: DataFrame, current: DataFrame, how: str = "inner") -> DataFrame:
    """Users with their city's name: `line_id, city_id, user_id, user_name, city_name`."""
    joined = lookup_join(user_records, current, on=["city_id"], how=how)
    return joined.select("line_id", "city_id", "user_id", "user_name", "city_name")


def user_city_line() -> F.Column:
    """Report line: city_id TAB userID<id>,userName<name>,cityName<city>."""
    return F.concat(
        as_text("city_id"), F.lit("\t"),
        F.lit("userID"), as_text("user_id"),
        F.lit(",userName"), as_text("user_name"),
        F.lit(",cityName"), as_text("city_name"),
    )


def user_city_files(spark: SparkSession, source: str, destination: str, rejects: str | None = None) -> DataFrame:
    """Route a mixed line table into cities and users, attach city names, write report lines.

    Lines of other widths or with a bad city id are set aside under `rejects` (when given)
    and counted. Earlier output at `destination` is replaced. Returns the written rows.
    """
    lines = read_line_table(spark, source)
    check_output_is_not_input(lines, destination)
    city_flag = R.parse_records(lines, R.CITY).select("line_id", "path", "line", F.col("valid").alias("city_ok"))
    rejected = R.parse_records(city_flag, R.USER).where(~F.col("city_ok") & ~F.col("valid"))
    set_aside({"roster": rejected.select("line_id", "path", "line")}, rejects, replace=True)
    result = users_with_city(users(lines), written(current_cities(cities(lines)), "current-cities"))
    staged = checkpoint_sorted(result.withColumn("line", user_city_line()))
    write_text(staged.select(F.col("line").alias("value")), destination, mode="overwrite")
    return staged.select("city_id", "user_id", "user_name", "city_name", "line")


# Queries over a data folder.


def roster_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """City records routed out of the mixed input."""
    return cities(line_table(spark, data_dir, "roster_lines"))


def roster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User records routed out of the mixed input."""
    return users(line_table(spark, data_dir, "roster_lines"))


def city_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One city name per city id."""
    return current_cities(cities(line_table(spark, data_dir, "roster_lines")))


def users_unknown_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid users whose city id names no city, with a null city name."""
    lines = line_table(spark, data_dir, "roster_lines")
    lost = unmatched(users(lines), cities(lines), ["city_id"])
    return lost.select("line_id", "user_id", "user_name", "city_id", F.lit(None).cast("string").alias("city_name"))


def city_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of users per city that has users, with the city's name."""
    lines = line_table(spark, data_dir, "roster_lines")
    counts = users(lines).groupBy("city_id").agg(F.count(F.lit(1)).alias("users"))
    return lookup_join(counts, current_cities(cities(lines)), on=["city_id"]).select("city_id", "city_name", "users")


def user_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user and city report written to a fresh folder."""
    return user_city_files(
        spark,
        f"{data_dir}/roster_lines.parquet",
        new_scratch_dir(spark, "user-city-report"),
        rejects=new_scratch_dir(spark, "user-city-rejects"),
    )
