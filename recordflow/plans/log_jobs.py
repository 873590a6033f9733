"""Jobs over the web access log (`access_log`) and the student warehouse table (`student`).

Log times are normalised with one shared expression (see `recordflow.functions.logtime`),
available to SQL as the function `normalize_log_time`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.logtime import (
    LOG_TIME_FUNCTION,
    MONTHS,
    register_functions,
    unreadable_log_time_text,
    with_log_time,
)
from recordflow.operators.intervals import most_open
from recordflow.operators.links import link_rank
from recordflow.operators.routes import frequent_routes
from recordflow.operators.sketches import approx_distinct_by
from recordflow.operators.words import top_k
from recordflow.plans.common import table, table_path
from recordflow.sources.sinks import written
from recordflow.sources.warehouse import leading_columns, read_table, register_table

_MONTH_CASE = "CASE lower(m.mon) " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in MONTHS.items()) + " END"

# Normalised time of every log row; RE2 has no look-ahead, so "no digit after the seconds"
# is written as a following non-digit or the end of the text.
NORMALIZED_SQL = f"""
matched AS (
  SELECT *, regexp_extract(replace(time_local, '"', ''),
    '^[ \\t]*([0-9]{{1,2}})/([A-Za-z]+)/([0-9]{{4}}):([0-9]{{1,2}}):([0-9]{{1,2}}):([0-9]{{1,2}})([^0-9]|$)',
    ['d', 'mon', 'y', 'h', 'mi', 's']) AS m
  FROM access_log),
normalized AS (
  SELECT * EXCLUDE (m),
    CASE WHEN m.d <> '' AND {_MONTH_CASE} IS NOT NULL THEN strftime(
      make_timestamp(TRY_CAST(m.y AS BIGINT), {_MONTH_CASE}, 1, 0, 0, 0)
        + to_days(TRY_CAST(m.d AS INTEGER) - 1) + to_hours(TRY_CAST(m.h AS BIGINT))
        + to_minutes(TRY_CAST(m.mi AS BIGINT)) + to_seconds(TRY_CAST(m.s AS BIGINT)),
      '%Y-%m-%d %H:%M:%S') END AS time_norm
  FROM matched)
"""

LOG_TIME_NORMALIZE_SQL = f"WITH {NORMALIZED_SQL} SELECT log_id, time_local, time_norm FROM normalized"

LOG_TIME_SQL_FUNCTION_SQL = f"WITH {NORMALIZED_SQL} SELECT log_id, time_norm FROM normalized"

LOG_TIME_NORMALIZE_STREAM_SQL = f"""
WITH {NORMALIZED_SQL} SELECT log_id, remote_addr, request, status, body_bytes, time_norm FROM normalized
"""

LOG_UNPARSED_TIMES_SQL = f"""
WITH {NORMALIZED_SQL}
SELECT log_id, time_local FROM normalized
WHERE time_local IS NOT NULL AND regexp_replace(time_local, '[ \\t]', '', 'g') <> '' AND time_norm IS NULL
"""

LOG_REQUESTS_PER_HOUR_SQL = f"""
WITH {NORMALIZED_SQL}
SELECT substr(time_norm, 1, 13) || ':00:00' AS hour, count(*) AS requests,
       CAST(coalesce(sum(body_bytes), 0) AS BIGINT) AS bytes
FROM normalized WHERE time_norm IS NOT NULL GROUP BY 1
"""

LOG_STATUS_PER_HOUR_SQL = f"""
WITH {NORMALIZED_SQL}
SELECT substr(time_norm, 1, 13) || ':00:00' AS hour, status, count(*) AS requests,
       CAST(coalesce(sum(body_bytes), 0) AS BIGINT) AS bytes
FROM normalized WHERE time_norm IS NOT NULL GROUP BY 1, 2
"""

# Seconds of silence after which a client's next request starts a new session.
SESSION_GAP = 1800

# Every request with a readable time and the number of its client's session.
_SESSION_REQUESTS_SQL = f"""
{NORMALIZED_SQL},
r AS (SELECT log_id, remote_addr, request, time_norm, body_bytes, epoch(CAST(time_norm AS TIMESTAMP)) AS second
      FROM normalized WHERE time_norm IS NOT NULL),
g AS (SELECT *, CASE WHEN second - lag(second) OVER (PARTITION BY remote_addr ORDER BY second) <= {SESSION_GAP}
                THEN 0 ELSE 1 END AS opens FROM r),
s AS (SELECT *, sum(opens) OVER (PARTITION BY remote_addr ORDER BY second) AS session FROM g)
"""

LOG_SESSIONS_SQL = f"""
WITH {_SESSION_REQUESTS_SQL}
SELECT remote_addr, min(time_norm) AS started, max(time_norm) AS ended, count(*) AS requests,
       CAST(coalesce(sum(body_bytes), 0) AS BIGINT) AS bytes
FROM s GROUP BY remote_addr, session
"""

VISIT_REQUESTS_SQL = f"WITH {_SESSION_REQUESTS_SQL} SELECT remote_addr, session, request FROM s ORDER BY time_norm, log_id"

LOG_CONCURRENT_VISITS_SQL = f"""
WITH visits AS ({LOG_SESSIONS_SQL}),
v AS (SELECT CAST(started AS TIMESTAMP) AS s, CAST(ended AS TIMESTAMP) AS e FROM visits),
hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e), INTERVAL 1 HOUR)) AS hour FROM v),
moments AS (SELECT hour, hour AS moment FROM hours UNION SELECT date_trunc('hour', s), s FROM v),
counted AS (SELECT hour, moment, count(*) AS n FROM moments JOIN v ON moment BETWEEN s AND e GROUP BY hour, moment)
SELECT strftime(hour, '%Y-%m-%d %H:%M:%S') AS hour, max(n) AS peak,
       strftime(arg_min(moment, (-n, moment)), '%Y-%m-%d %H:%M:%S') AS peak_at
FROM counted GROUP BY hour
"""

# The web site whose pages the access log's requests name.
SITE = "http://shop.example"

LOG_HITS_PER_ADDR_SQL = """
SELECT remote_addr, count(*) AS requests, CAST(coalesce(sum(body_bytes), 0) AS BIGINT) AS bytes
FROM access_log GROUP BY remote_addr
"""

LOG_BYTES_PER_STATUS_SQL = """
SELECT status, count(*) AS requests, CAST(coalesce(sum(body_bytes), 0) AS BIGINT) AS bytes
FROM access_log GROUP BY status
"""

LOG_TOP_PATHS_SQL = """
WITH p AS (
  SELECT split_part(split_part(request, ' ', 2), '?', 1) AS path, body_bytes
  FROM access_log WHERE len(string_split(request, ' ')) >= 2),
c AS (SELECT path, count(*) AS requests, CAST(coalesce(sum(body_bytes), 0) AS BIGINT) AS bytes FROM p GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INTEGER) AS rank, path, requests, bytes
FROM c ORDER BY requests DESC, path LIMIT 100
"""

STUDENT_LEADING_COLUMNS_SQL = "SELECT CAST(id AS VARCHAR) AS col1, name AS col2 FROM student"


def with_normalized_time(log: DataFrame) -> DataFrame:
    """The log with `time_norm`, its normalised `time_local` (null where unreadable)."""
    return with_log_time(log, "time_local", "time_norm")


def traffic(df: DataFrame, key, *extra: F.Column) -> DataFrame:
    """Requests and bytes served per key (bytes ignore nulls and are 0 when all are null)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("body_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        *extra,
    )


def hour_of(time_norm: str = "time_norm") -> F.Column:
    """The clock hour of a normalised time as `yyyy-MM-dd HH:00:00`."""
    return F.concat(F.substring(time_norm, 1, 13), F.lit(":00:00"))


def requests_per_hour(log: DataFrame) -> DataFrame:
    """Requests and bytes per clock hour of the normalised time; unreadable times left out.

    Unreadable times form one group that is dropped after the aggregation by its count of
    readable times; a filter on the hour itself would be pushed below the aggregation and
    repeat the normalisation for every row.
    """
    per_hour = traffic(with_normalized_time(log), hour_of().alias("hour"), F.count("time_norm").alias("_readable"))
    return per_hour.where(F.col("_readable") > 0).drop("_readable")


def second_of(time_norm: str) -> F.Column:
    """Seconds from 1970 to a normalised time.

    Counted from the text, so that the session's time zone and its clock changes play no part.
    """
    day, clock = F.substring_index(time_norm, " ", 1), F.split(F.substring_index(time_norm, " ", -1), ":")
    return F.unix_date(day.cast("date")).cast("bigint") * 86400 + sum(
        F.get(clock, i).cast("bigint") * seconds for i, seconds in enumerate((3600, 60, 1)))


def time_of(second: str) -> F.Column:
    """The normalised time of a number of seconds from 1970, as text."""
    part = lambda unit, most: F.format_string("%02d", F.pmod(F.floor(F.col(second) / unit), F.lit(most)))
    day = F.date_from_unix_date(F.floor(F.col(second) / 86400).cast("int")).cast("string")
    return F.concat(day, F.lit(" "), F.concat_ws(":", part(3600, 24), part(60, 60), part(1, 60)))


SLOT_SCHEMA = (
    "remote_addr STRING, slot BIGINT, first BIGINT, last BIGINT, started STRING, ended STRING, requests BIGINT, bytes BIGINT"
)


def merge_slots(slots: DataFrame) -> DataFrame:
    """One row per client and slot, from any number of partial ones."""
    return slots.groupBy("remote_addr", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("started").alias("started"),
        F.max("ended").alias("ended"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))


def session_slots(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Requests with a readable time, summed per client and slot of `gap` seconds."""
    timed = with_normalized_time(log).select("remote_addr", "body_bytes", "time_norm", second_of("time_norm").alias("at"))
    slots = timed.groupBy("remote_addr", F.floor(F.col("at") / gap).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min("time_norm").alias("started"),
        F.max("time_norm").alias("ended"), F.count("time_norm").alias("requests"), F.sum("body_bytes").alias("bytes"))
    return slots.where("requests > 0")


def numbered_visits(slots: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Each client's slots with `visit`, the number of the visit that they belong to."""
    in_order = Window.partitionBy("remote_addr").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    return slots.withColumn("opens", opens.cast("int")).withColumn("visit", F.sum("opens").over(in_order))


def visits_of(slots: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Each client's slots joined into visits separated by more than `gap` seconds."""
    return numbered_visits(slots, gap).groupBy("remote_addr", "visit").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes")).drop("visit")


def sessions(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Requests of each client grouped into visits separated by more than `gap` seconds.

    Requests within one slot of `gap` seconds always belong together. So each client's slots
    are summed first, on every task, and only slots are put in order: a client sending a
    tenth of all requests has at most one row per slot there.
    """
    return visits_of(session_slots(log, gap), gap)


def concurrent_visits(visits: DataFrame) -> DataFrame:
    """The most visits open in one second of each clock hour: `hour, peak, peak_at`."""
    open_at = visits.select(second_of("started").alias("start"), second_of("ended").alias("end"))
    busiest = most_open(open_at, "start", "end").withColumn("first", F.col("slot") * 3600)
    return busiest.select(time_of("first").alias("hour"), "peak", time_of("peak_at").alias("peak_at"))


def page_links(log: DataFrame, site: str) -> DataFrame:
    """`page, source, requests` by pair: how often each page was requested, and from which page.

    A page is an address without its `#` part. Requests whose target is no path of the site are
    left out; `source` is null where the referer is no web page.
    """
    target = F.get(F.split(F.col("request"), " ", -1), 1)
    whole = lambda address: F.substring_index(address, "#", 1)
    referer = F.when(F.rlike("referer", F.lit("^https?://")), whole(F.col("referer")))
    paths = log.where(target.startswith("/"))
    return paths.groupBy(whole(F.concat(F.lit(site), target)).alias("page"), referer.alias("source")).agg(F.count(F.lit(1)).alias("requests"))


def page_rank(log: DataFrame, site: str) -> DataFrame:
    """`page, clicks, score` for every page of the log: requests from other pages, and its rank by links."""
    links = written(page_links(log, site), "page-links")
    pages = links.select(F.col("page"), F.when(F.col("source").isNotNull(), F.col("requests")).alias("clicks")).unionByName(
        links.where("source IS NOT NULL").select(F.col("source").alias("page"), F.lit(None).cast("bigint").alias("clicks")))
    # Numbers stand for the addresses, which may be very long.
    pages = pages.groupBy("page").agg(F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"))
    pages = written(pages.withColumn("id", F.monotonically_increasing_id()), "pages")
    number = lambda side: pages.select(F.col("page").alias(f"{side}_page"), F.col("id").alias(side))
    numbered = links.join(number("source_id"), F.col("source") == F.col("source_id_page")).join(
        number("target_id"), F.col("page") == F.col("target_id_page"))
    numbered = written(numbered.select(F.col("source_id").alias("source"), F.col("target_id").alias("target"), F.col("requests").alias("weight")), "numbered-links")
    return pages.join(link_rank(pages, numbered), "id").select("page", "clicks", "score")


def visit_pages(log: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """The pages of each visit in order: `visit, place, page`; requests without a page are passed over.

    Requests are put in order within a slot of `gap` seconds only, and slots within their visit,
    so a client with a tenth of all requests is spread over many tasks.
    """
    page = request_path()
    timed = with_normalized_time(log).where((page != "") & F.col("time_norm").isNotNull())
    slot = F.floor(second_of("time_norm") / gap).alias("slot")
    pages = written(timed.select("remote_addr", slot, "time_norm", "log_id", page.alias("page")), "page-requests")
    held = pages.groupBy("remote_addr", "slot").agg(F.count(F.lit(1)).alias("pages"))
    visits = numbered_visits(session_slots(log, gap), gap).join(held, ["remote_addr", "slot"])
    earlier = Window.partitionBy("remote_addr", "visit").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(visits.select(
        "remote_addr", "slot", F.concat_ws(" ", "remote_addr", "visit").alias("visit"),
        F.coalesce(F.sum("pages").over(earlier), F.lit(0)).alias("before")), "visit-slots")
    inside = Window.partitionBy("remote_addr", "slot").orderBy("time_norm", "log_id")
    placed = pages.withColumn("inside", F.row_number().over(inside))
    return placed.join(starts, ["remote_addr", "slot"]).select("visit", (F.col("before") + F.col("inside")).alias("place"), "page")


# Queries over a data folder.


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "access_log")


def log_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row's time rewritten as `yyyy-MM-dd HH:mm:ss`, null where unreadable."""
    return with_normalized_time(_log(spark, data_dir)).select("log_id", "time_local", "time_norm")


def log_time_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalisation called from SQL, after registering the function and the log table."""
    register_functions(spark)
    register_table(spark, "access_log", table_path(data_dir, "access_log"))
    return spark.sql(f"SELECT log_id, {LOG_TIME_FUNCTION}(time_local) AS time_norm FROM access_log")


def log_unparsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose time text is present but cannot be read."""
    return _log(spark, data_dir).where(unreadable_log_time_text("time_local")).select("log_id", "time_local")


def log_requests_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per clock hour; late rows count in the hour they name."""
    return requests_per_hour(_log(spark, data_dir))


def log_status_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per clock hour and status code (null status as its own group)."""
    timed = with_normalized_time(_log(spark, data_dir))
    per_hour = timed.groupBy(hour_of().alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("body_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count("time_norm").alias("_readable"),
    )
    return per_hour.where(F.col("_readable") > 0).drop("_readable")


def log_hits_per_addr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per client address."""
    return traffic(_log(spark, data_dir), "remote_addr")


def log_bytes_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per status code, null status as its own group."""
    return traffic(_log(spark, data_dir), "status")


def approx_distinct_addrs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact requests and an estimate (within 2%) of distinct client addresses.

    Sketches are merged in two levels, so a day's reducer never receives one sketch from
    every task of the log.
    """
    timed = with_normalized_time(_log(spark, data_dir))
    day = F.substring("time_norm", 1, 10).alias("day")
    per_day = approx_distinct_by(
        timed, [day], "remote_addr", "addrs",
        {"requests": F.count(F.lit(1)), "_readable": F.count("time_norm")},
    )
    return per_day.where(F.col("_readable") > 0).select("day", "requests", "addrs")


def request_path(request: str = "request") -> F.Column:
    """The path of a `METHOD path PROTOCOL` request line, without its query string.

    Null when the request has no second space-separated field.
    """
    target = F.get(F.split(F.col(request), " ", -1), 1)
    return F.substring_index(target, "?", 1)


def log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client's visits with their first and last time, requests and bytes."""
    return sessions(_log(spark, data_dir))


def log_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour the most visits open at the same moment, and when that was first so."""
    return concurrent_visits(sessions(_log(spark, data_dir)))


def log_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of the site by how visitors reach it through links."""
    return page_rank(_log(spark, data_dir), SITE)


def log_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page sequences that at least one in a hundred visits share, to see how visitors move through the site."""
    return frequent_routes(written(visit_pages(_log(spark, data_dir)), "visit-pages"))


def log_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most requested paths (query strings removed) with requests and bytes.

    Counts are partially aggregated per task before the shuffle, so a very popular path
    or a client sending a tenth of all requests is reduced early; only 100 rows are kept.
    """
    per_path = traffic(_log(spark, data_dir).where(request_path().isNotNull()), request_path().alias("path"))
    return top_k(per_path, 100, [F.col("requests").desc(), F.col("path").asc()])


def student_leading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first two columns of the student table, read through the session catalog."""
    register_table(spark, "student", table_path(data_dir, "student"))
    return leading_columns(read_table(spark, "student"), 2)
