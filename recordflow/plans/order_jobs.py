"""Jobs over the customer file (`buyer_lines`) and the order file (`purchase_lines`).

Customer lines are `cust_id name address phone`, order lines `order_id cust_id amount`;
surplus fields are ignored and ids compare as numbers. Among valid customer lines of one
id the one with the greatest line_id is current. Orders are enriched with a lookup join
against the current customers, which never multiplies orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.fields import money_or_null
from recordflow.operators import records as R
from recordflow.operators.joins import lookup_join, one_row_per_key, unmatched
from recordflow.operators.selection import exact_quantiles
from recordflow.operators.words import top_k
from recordflow.plans.common import line_table, strict_outcome
from recordflow.session import new_scratch_dir
from recordflow.sources.lines import read_line_table
from recordflow.sources.sinks import as_text, check_output_is_not_input, set_aside, write_text, written

# Valid customer and order lines, and the current customer per id.
CUSTOMERS_SQL = """
customer_fields AS (
  SELECT line_id, path, line, string_split(rtrim(line, ' '), ' ') AS f FROM buyer_lines),
customer_parsed AS (
  SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS cust_id
  FROM customer_fields),
customers AS (
  SELECT line_id, cust_id, f[2] AS name, f[3] AS address, f[4] AS phone
  FROM customer_parsed WHERE len(f) >= 4 AND cust_id IS NOT NULL),
current_customers AS (
  SELECT cust_id, line_id, name, address, phone FROM customers
  QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY line_id DESC) = 1)
"""

ORDERS_SQL = """
order_fields AS (
  SELECT line_id, path, line, string_split(rtrim(line, ' '), ' ') AS f FROM purchase_lines),
order_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS order_id,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS cust_id
  FROM order_fields),
orders AS (
  SELECT line_id, order_id, cust_id, f[3] AS amount
  FROM order_parsed WHERE len(f) >= 3 AND order_id IS NOT NULL AND cust_id IS NOT NULL)
"""

ENRICHED_SQL = """
enriched AS (
  SELECT o.line_id, o.order_id, o.cust_id, o.amount, c.name, c.address, c.phone
  FROM orders o JOIN current_customers c USING (cust_id))
"""

BUYER_RECORDS_PARSE_SQL = f"WITH {CUSTOMERS_SQL} SELECT line_id, cust_id, name, address, phone FROM customers"

BUYER_LINE_REJECTS_SQL = f"""
WITH {CUSTOMERS_SQL}
SELECT line_id, path, line FROM customer_parsed WHERE NOT (len(f) >= 4 AND cust_id IS NOT NULL)
"""

BUYER_CURRENT_SQL = f"WITH {CUSTOMERS_SQL} SELECT * FROM current_customers"

BUYER_KEY_CONFLICTS_SQL = f"""
WITH {CUSTOMERS_SQL}
SELECT cust_id, count(*) AS lines, max(line_id) AS winner_line_id
FROM customers GROUP BY cust_id HAVING count(*) >= 2
"""

PURCHASE_RECORDS_PARSE_SQL = f"WITH {ORDERS_SQL} SELECT * FROM orders"

PURCHASE_LINE_REJECTS_SQL = f"""
WITH {ORDERS_SQL}
SELECT line_id, path, line FROM order_parsed
WHERE NOT (len(f) >= 3 AND order_id IS NOT NULL AND cust_id IS NOT NULL)
"""

ORDER_ENRICHMENT_FILES_SQL = f"""
WITH {CUSTOMERS_SQL}, {ORDERS_SQL}, {ENRICHED_SQL}
SELECT cust_id, order_id, amount, name, address, phone,
       CAST(cust_id AS VARCHAR) || chr(9) || CAST(order_id AS VARCHAR) || chr(9) || amount || ' ' || name
         || ' ' || address || ' ' || phone AS line
FROM enriched
"""

ORDER_ENRICHMENT_STREAM_SQL = f"""
WITH {CUSTOMERS_SQL}, {ORDERS_SQL}, {ENRICHED_SQL}
SELECT line_id, cust_id, order_id, amount, name, address, phone FROM enriched
"""

ORDER_ENRICHMENT_LEFT_SQL = f"""
WITH {CUSTOMERS_SQL}, {ORDERS_SQL}, {ENRICHED_SQL}
SELECT o.line_id, o.order_id, o.cust_id, o.amount, c.name, c.address, c.phone
FROM orders o LEFT JOIN current_customers c USING (cust_id)
"""

ORDERS_UNKNOWN_CUSTOMER_SQL = f"""
WITH {CUSTOMERS_SQL}, {ORDERS_SQL}, {ENRICHED_SQL}
SELECT line_id, order_id, cust_id, amount FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.cust_id = o.cust_id)
"""

TOP_CUSTOMERS_SQL = f"""
WITH {CUSTOMERS_SQL}, {ORDERS_SQL}, {ENRICHED_SQL},
counts AS (SELECT cust_id, any_value(name) AS name, count(*) AS orders FROM enriched GROUP BY cust_id)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, cust_id ASC) AS INTEGER) AS rank, cust_id, name, orders
FROM counts ORDER BY orders DESC, cust_id ASC LIMIT 100
"""

CUSTOMER_ORDER_TOTALS_SQL = f"""
WITH {CUSTOMERS_SQL}, {ORDERS_SQL}, {ENRICHED_SQL},
amounts AS (
  SELECT *, CASE WHEN regexp_full_match(amount, '-?[0-9]+([.][0-9]{{1,2}})?')
                 THEN TRY_CAST(amount AS DECIMAL(38, 2)) END AS value
  FROM enriched)
SELECT cust_id, any_value(name) AS name, count(*) AS orders,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38, 2)) AS total,
       count(*) FILTER (WHERE value IS NULL) AS bad_amounts
FROM amounts GROUP BY cust_id
"""

DATED_AMOUNTS_SQL = f"""
{ORDERS_SQL.replace("purchase_lines", "dated_purchase_lines").replace("f[3] AS amount", "f[3] AS amount, f[4] AS order_date")},
amounts AS (
  SELECT line_id, order_id, cust_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND left(order_date, 4) <> '0000'
              THEN TRY_CAST(order_date AS DATE) END AS day,
         CASE WHEN regexp_full_match(amount, '-?[0-9]{{1,18}}([.][0-9]{{1,2}})?') THEN CAST(amount AS DECIMAL(38, 2)) END AS value
  FROM orders)
"""

ORDER_AMOUNT_TOTALS_BY_DAY_SQL = f"""
WITH {DATED_AMOUNTS_SQL}
SELECT day, count(*) AS orders, CAST(coalesce(sum(value), 0) AS DECIMAL(38, 2)) AS total,
       count(*) FILTER (WHERE value IS NULL) AS bad_amounts
FROM amounts GROUP BY day
"""

EXACT_ORDER_AMOUNT_QUANTILES_SQL = f"""
WITH {DATED_AMOUNTS_SQL},
ranked AS (SELECT day, value, row_number() OVER w AS r, count(*) OVER (PARTITION BY day) AS n
           FROM amounts WHERE value IS NOT NULL WINDOW w AS (PARTITION BY day ORDER BY value))
SELECT day, any_value(n) AS orders, max(value) FILTER (WHERE r = (n * 50 + 99) // 100) AS p50,
       max(value) FILTER (WHERE r = (n * 90 + 99) // 100) AS p90, max(value) FILTER (WHERE r = (n * 99 + 99) // 100) AS p99
FROM ranked GROUP BY day
"""


def customers(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid customer records: `line_id, cust_id, name, address, phone`."""
    return R.valid_records(lines, R.CUSTOMER, keep=("line_id",), on_error=on_error)


def orders(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid order records: `line_id, order_id, cust_id, amount` (amount as written)."""
    return R.valid_records(lines, R.ORDER, keep=("line_id",), on_error=on_error)


def current_customers(customer_records: DataFrame) -> DataFrame:
    """One row per cust_id from its valid line with the greatest line_id."""
    best = one_row_per_key(customer_records, ["cust_id"], ["line_id"])
    return best.select("cust_id", "line_id", "name", "address", "phone")


def enrich_orders(order_records: DataFrame, current: DataFrame, how: str = "inner") -> DataFrame:
    """Orders with their customer's name, address and phone (null for unknown under `how="left"`)."""
    dim = current.select("cust_id", "name", "address", "phone")
    joined = lookup_join(order_records, dim, on=["cust_id"], how=how)
    return joined.select("line_id", "order_id", "cust_id", "amount", "name", "address", "phone")


def enrichment_line() -> F.Column:
    """Report line: cust_id TAB order_id TAB amount, name, address and phone joined by spaces."""
    return F.concat(
        as_text("cust_id"), F.lit("\t"), as_text("order_id"), F.lit("\t"),
        F.concat_ws(" ", *[as_text(c) for c in ("amount", "name", "address", "phone")]),
    )


def order_enrichment_files(
    spark: SparkSession,
    orders_location: str,
    customers_location: str,
    destination: str,
    rejects: str | None = None,
    on_error: str = "drop",
) -> DataFrame:
    """Enrich order lines with customer fields and write report lines to `destination`.

    Both inputs are line tables. Lines are written ordered by cust_id then order_id, and
    replace earlier output. Invalid lines are written under `rejects` (when given) and
    counted; with `on_error="fail"` the first invalid line fails the job instead.
    Returns the written lines read back with their fields.
    """
    order_lines = read_line_table(spark, orders_location)
    customer_lines = read_line_table(spark, customers_location)
    check_output_is_not_input(order_lines, destination, customer_lines)
    if on_error == "drop":
        set_aside(
            {
                "order": R.rejected_lines(order_lines, R.ORDER),
                "customer": R.rejected_lines(customer_lines, R.CUSTOMER),
            },
            rejects,
            replace=True,
        )
    else:
        R.require_records(order_lines, R.ORDER)
        R.require_records(customer_lines, R.CUSTOMER)
    current = written(current_customers(customers(customer_lines, on_error)), "current-customers")
    enriched = enrich_orders(orders(order_lines, on_error), current)
    ordered = enriched.orderBy("cust_id", "order_id")
    write_text(ordered.select(enrichment_line().alias("value")), destination, mode="overwrite")
    back = spark.read.text(destination)
    head = F.split(back["value"], "\t", 3)
    tail = F.split(F.get(head, 2), " ", -1)
    return back.select(
        F.get(head, 0).cast("bigint").alias("cust_id"),
        F.get(head, 1).cast("bigint").alias("order_id"),
        F.get(tail, 0).alias("amount"),
        F.get(tail, 1).alias("name"),
        F.get(tail, 2).alias("address"),
        F.get(tail, 3).alias("phone"),
        F.col("value").alias("line"),
    )


def _amount_totals(value: F.Column) -> list[F.Column]:
    """Number of orders, exact total of their well-formed amounts, and malformed amounts."""
    return [
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("total"),
        F.count(F.when(value.isNull(), True)).alias("bad_amounts"),
    ]


def customer_order_totals_of(enriched: DataFrame) -> DataFrame:
    """Per customer: matched orders, exact total of well-formed amounts, and malformed amounts."""
    return enriched.groupBy("cust_id").agg(F.first("name").alias("name"), *_amount_totals(money_or_null("amount")))


def amount_of_order() -> F.Column:
    """The exact amount of an order record, null if it is malformed."""
    return F.when(F.col("amount").rlike(r"\A-?[0-9]{1,18}(\.[0-9]{1,2})?\z"), F.col("amount").try_cast("decimal(20,2)"))


def dated_orders(lines: DataFrame) -> DataFrame:
    """`line_id, order_id, cust_id, day, value` of valid dated order lines.

    `day` is null where the date is no real day, and `value` where the amount is malformed.
    """
    dated = R.valid_records(lines, R.DATED_ORDER)
    written_date = F.col("order_date").rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    day = F.when(written_date, F.col("order_date").try_cast("date"))
    return dated.select("line_id", "order_id", "cust_id", day.alias("day"), amount_of_order().alias("value"))


def dated_amounts(lines: DataFrame) -> DataFrame:
    """`day, value` of valid dated order lines."""
    return dated_orders(lines).select("day", "value")


def totals_by_day(lines: DataFrame) -> DataFrame:
    """Exact totals per order date of dated order lines."""
    return dated_amounts(lines).groupBy("day").agg(*_amount_totals(F.col("value")))


def amount_quantiles_by_day(lines: DataFrame, percents: dict[str, int]) -> DataFrame:
    """Exact quantiles of the well-formed amounts of each order date: `day, orders` and one column per name."""
    cents = dated_amounts(lines).where("value IS NOT NULL").select("day", (F.col("value") * 100).cast("decimal(38,0)").alias("cents"))
    found = exact_quantiles(cents, "day", "cents", percents)
    return found.select("day", F.col("rows").alias("orders"), *[(F.col(p) / 100).cast("decimal(20,2)").alias(p) for p in percents])


# Queries over a data folder.


def _orders_and_current(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    o = orders(line_table(spark, data_dir, "purchase_lines"))
    c = current_customers(customers(line_table(spark, data_dir, "buyer_lines")))
    return o, c


def parse_with_rejects(lines: DataFrame, kind: R.RecordKind, rejects: str | None) -> DataFrame:
    """Valid records of `kind`, after writing the invalid lines under `rejects` and counting them."""
    set_aside({kind.name: R.rejected_lines(lines, kind)}, rejects)
    return R.valid_records(lines, kind)


def buyer_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer records of the valid customer lines; invalid lines are set aside."""
    lines = line_table(spark, data_dir, "buyer_lines")
    return parse_with_rejects(lines, R.CUSTOMER, new_scratch_dir(spark, "customer-rejects"))


def buyer_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer lines that are not valid customer records."""
    return R.rejected_lines(line_table(spark, data_dir, "buyer_lines"), R.CUSTOMER)


def buyer_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every customer id."""
    return current_customers(customers(line_table(spark, data_dir, "buyer_lines")))


def buyer_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids on two or more valid lines, with the winning line."""
    c = customers(line_table(spark, data_dir, "buyer_lines"))
    return (
        c.groupBy("cust_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.max("line_id").alias("winner_line_id"))
        .where(F.col("lines") >= 2)
    )


def purchase_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order records of the valid order lines; invalid lines are set aside."""
    lines = line_table(spark, data_dir, "purchase_lines")
    return parse_with_rejects(lines, R.ORDER, new_scratch_dir(spark, "order-rejects"))


def purchase_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that are not valid order records."""
    return R.rejected_lines(line_table(spark, data_dir, "purchase_lines"), R.ORDER)


def order_enrichment_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid order with its customer's fields, null for unknown customers."""
    o, c = _orders_and_current(spark, data_dir)
    return enrich_orders(o, written(c, "current-customers"), how="left")


def orders_unknown_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders whose cust_id has no valid customer line."""
    o = orders(line_table(spark, data_dir, "purchase_lines"))
    c = customers(line_table(spark, data_dir, "buyer_lines"))
    return unmatched(o, c, ["cust_id"]).select("line_id", "order_id", "cust_id", "amount")


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers with the most matched orders."""
    o, c = _orders_and_current(spark, data_dir)
    counts = o.groupBy("cust_id").agg(F.count(F.lit(1)).alias("orders"))
    named = lookup_join(counts, c.select("cust_id", "name"), on=["cust_id"])
    return top_k(named.select("cust_id", "name", "orders"), 100, [F.col("orders").desc(), F.col("cust_id").asc()])


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: matched orders, total amount and malformed amounts."""
    o, c = _orders_and_current(spark, data_dir)
    totals = o.groupBy("cust_id").agg(*_amount_totals(money_or_null("amount")))
    return lookup_join(totals, c.select("cust_id", "name"), on=["cust_id"]).select(
        "cust_id", "name", "orders", "total", "bad_amounts")


def order_amount_totals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date: orders, exact total amount and malformed amounts."""
    return totals_by_day(line_table(spark, data_dir, "dated_purchase_lines"))


def exact_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and upper quantiles of the order amounts of each order date."""
    return amount_quantiles_by_day(line_table(spark, data_dir, "dated_purchase_lines"), {"p50": 50, "p90": 90, "p99": 99})


def order_enrichment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment report written to a fresh folder, read back."""
    return order_enrichment_files(
        spark,
        f"{data_dir}/purchase_lines.parquet",
        f"{data_dir}/buyer_lines.parquet",
        new_scratch_dir(spark, "order-report"),
        rejects=new_scratch_dir(spark, "order-rejects"),
    )


def strict_order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment in strict mode and report the outcome as one row.

    Columns: `mode`, `outcome` ('ok' or 'failed'), `rows` written when it succeeded, and
    `error`, the failure message naming the malformed line that stopped the job.
    """
    destination = new_scratch_dir(spark, "order-report-strict")
    return strict_outcome(
        spark,
        lambda: order_enrichment_files(
            spark,
            f"{data_dir}/purchase_lines.parquet",
            f"{data_dir}/buyer_lines.parquet",
            destination,
            on_error="fail",
        ).count(),
    )
