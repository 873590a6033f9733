"""Jobs that keep orders by date: account statements and the stored order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators import records as R
from recordflow.operators.joins import lookup_join, one_row_per_key
from recordflow.operators.similar import similar_names
from recordflow.plans.common import line_table, table_path
from recordflow.plans.order_jobs import CUSTOMERS_SQL, DATED_AMOUNTS_SQL, amount_of_order, buyer_current, current_customers, customers, dated_orders
from recordflow.session import new_scratch_dir
from recordflow.sources.lines import read_line_table
from recordflow.sources.sinks import check_output_is_not_input, set_aside, written

CUSTOMER_STATEMENTS_SQL = f"""
WITH {DATED_AMOUNTS_SQL}
SELECT line_id, cust_id, order_id, day, CAST(value AS DECIMAL(20, 2)) AS amount, row_number() OVER w AS entry, sum(value) OVER w AS balance
FROM amounts WHERE day IS NOT NULL AND value IS NOT NULL
WINDOW w AS (PARTITION BY cust_id ORDER BY day, order_id, line_id ROWS UNBOUNDED PRECEDING)
"""

ORDER_TABLE_LOAD_SQL = f"""
WITH {CUSTOMERS_SQL}, {DATED_AMOUNTS_SQL},
undated_fields AS (SELECT line_id, string_split(rtrim(line, ' '), ' ') AS f FROM purchase_lines),
undated AS (
  SELECT line_id, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS order_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS cust_id,
         CASE WHEN regexp_full_match(f[3], '-?[0-9]{{1,18}}([.][0-9]{{1,2}})?') THEN CAST(f[3] AS DECIMAL(38, 2)) END AS value
  FROM undated_fields WHERE len(f) >= 3),
both_tables AS (
  SELECT 'dated_purchase_lines' AS source, line_id, order_id, cust_id, value, day FROM amounts
  UNION ALL SELECT 'purchase_lines', line_id, order_id, cust_id, value, NULL FROM undated WHERE order_id IS NOT NULL AND cust_id IS NOT NULL),
latest AS (SELECT * FROM both_tables QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source, line_id DESC) = 1)
SELECT order_id, source, o.line_id, cust_id, name, CAST(value AS DECIMAL(20, 2)) AS amount, day
FROM latest o LEFT JOIN current_customers c USING (cust_id)
"""


def statements(orders: DataFrame) -> DataFrame:
    """Each customer's orders in date order with a running balance.

    `orders` is as `dated_orders` returns it; orders without a day or an amount are left out.
    Days are summed first, and each order then adds what its own day holds before it. So a
    customer with a tenth of all orders is put in order day by day, in many tasks.
    """
    entries = written(orders.where("day IS NOT NULL AND value IS NOT NULL"), "statement-entries")
    days = entries.groupBy("cust_id", "day").agg(F.count(F.lit(1)).alias("entries"), F.sum("value").alias("total"))
    earlier = Window.partitionBy("cust_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(days.select(
        "cust_id", "day", F.coalesce(F.sum("entries").over(earlier), F.lit(0)).alias("entries"),
        F.coalesce(F.sum(F.col("total").cast("decimal(38,2)")).over(earlier), F.lit(0)).cast("decimal(38,2)").alias("carried")), "statement-days")
    so_far = Window.partitionBy("cust_id", "day").orderBy("order_id", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = entries.withColumn("inside", F.row_number().over(so_far)).withColumn("added", F.sum("value").over(so_far))
    return placed.join(starts, ["cust_id", "day"]).select(
        "line_id", "cust_id", "order_id", "day", F.col("value").alias("amount"), (F.col("entries") + F.col("inside")).alias("entry"),
        (F.col("carried") + F.col("added")).cast("decimal(38,2)").alias("balance"))


def load_order_table(
    spark: SparkSession, orders_location: str, dated_orders_location: str, customers_location: str, destination: str, rejects: str | None = None,
) -> DataFrame:
    """Load the order files into one table at `destination`, divided by day: one row per order id.

    An order of the dated file wins over one of the undated file, then the later line wins. The
    customer's name comes from their current record. Invalid lines are written under `rejects`
    (when given) and counted. A rerun replaces the table and the rejects.
    """
    undated, dated, buyers = (read_line_table(spark, p) for p in (orders_location, dated_orders_location, customers_location))
    check_output_is_not_input(undated, destination, dated, buyers)
    set_aside({
        "order": R.rejected_lines(undated, R.ORDER), "dated-order": R.rejected_lines(dated, R.DATED_ORDER),
        "customer": R.rejected_lines(buyers, R.CUSTOMER)}, rejects, replace=True)
    plain = R.valid_records(undated, R.ORDER).select(
        "line_id", "order_id", "cust_id", F.lit(None).cast("date").alias("day"), amount_of_order().alias("value"))
    every = dated_orders(dated).withColumn("is_dated", F.lit(True)).unionByName(plain.withColumn("is_dated", F.lit(False)))
    latest = one_row_per_key(every, ["order_id"], ["is_dated", "line_id"])
    names = written(current_customers(customers(buyers)).select("cust_id", "name"), "customer-names")
    source = F.when(F.col("is_dated"), "dated_purchase_lines").otherwise("purchase_lines")
    table = lookup_join(latest, names, on=["cust_id"], how="left").select(
        "order_id", source.alias("source"), "line_id", "cust_id", "name", F.col("value").alias("amount"), "day")
    # By range, a day has few files, and the many orders without a day are still written by many tasks.
    table.repartitionByRange("day", "order_id").write.mode("overwrite").partitionBy("day").parquet(destination)
    return spark.read.schema(table.schema).parquet(destination)


# Queries over a data folder.


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's account statement from the dated order file."""
    return statements(dated_orders(line_table(spark, data_dir, "dated_purchase_lines")))


def order_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both order files loaded into a fresh order table, read back."""
    return load_order_table(
        spark, *(table_path(data_dir, name) for name in ("purchase_lines", "dated_purchase_lines", "buyer_lines")),
        new_scratch_dir(spark, "order-table"), rejects=new_scratch_dir(spark, "order-table-rejects"))


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of current customers that nearly match, to spot customers entered twice or misspelt."""
    found = similar_names(buyer_current(spark, data_dir).select("name"))
    return found.withColumnsRenamed({"rows_a": "customers_a", "rows_b": "customers_b"})
