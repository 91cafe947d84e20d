"""One row per order, kept up to date as status changes arrive.

What is known of an order is a set of greatest and smallest values, so changes
can be applied in any order and more than once without a different result, and
a stored table is brought up to date without reading earlier changes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.windows import floor_div
from kestrel.plans import monitoring
from kestrel.session import fresh_path

# Status codes of the order log and the column that holds the time of each step.
STEPS = {"1": "created_at", "2": "paid_at", "3": "cancelled_at", "4": "shipped_at", "5": "received_at"}


def order_states(orders: DataFrame) -> DataFrame:
    """What ``orders``, the output of :func:`kestrel.functions.parsing.parse_orders`,
    says of each order; other statuses are left out."""
    known = orders.where(F.col("status").isin(*STEPS))
    return known.groupBy("order_id").agg(
        F.max(F.struct("event_time", "seq", "status")).alias("latest"),
        *(F.min(F.when(F.col("status") == code, F.col("event_time"))).alias(name) for code, name in STEPS.items()),
        F.max(F.when(F.col("price").isNotNull(), F.struct("event_time", "seq", "price"))).alias("priced"))


def merged(states: DataFrame, changes: DataFrame) -> DataFrame:
    """Bring order states up to date with those of new changes."""
    return states.unionByName(changes).groupBy("order_id").agg(
        F.max("latest").alias("latest"), *(F.min(name).alias(name) for name in STEPS.values()),
        F.max("priced").alias("priced"))


def update_order_table(orders: DataFrame, output: str, stored: str | None = None) -> DataFrame:
    """Apply ``orders`` to the table in the folder ``stored`` and write the result to ``output``.

    The two folders must differ: the old table stays whole until the new one is
    written.  Without ``stored`` a new table begins.
    """
    spark, changes = orders.sparkSession, order_states(orders)
    states = merged(spark.read.schema(changes.schema).parquet(stored), changes) if stored else changes
    states.write.parquet(output)
    return spark.read.schema(changes.schema).parquet(output)


def current_orders(states: DataFrame) -> DataFrame:
    """The order table as people read it: status, time of each step, price."""
    return states.select("order_id", "latest.status", *STEPS.values(), "priced.price")


def order_tracker(spark: SparkSession, tables_dir: str, output: str | None = None,
                  quarantine: str | None = None) -> DataFrame:
    """The order table after all changes of the order log."""
    orders = monitoring.parse_orders(spark, tables_dir, quarantine)
    return current_orders(update_order_table(orders, output or fresh_path(spark, "order-table")))


def daily_sales(orders: DataFrame) -> DataFrame:
    """Orders created, paid and refunded on each day (UTC), with their amounts.

    ``orders`` is the output of :func:`current_orders`.  A cancelled order that
    was paid is refunded on the day of the later of the two steps.
    """
    refunded = F.when(F.col("paid_at").isNotNull() & F.col("cancelled_at").isNotNull(),
                      F.greatest("paid_at", "cancelled_at"))
    steps = {"created": F.col("created_at"), "paid": F.col("paid_at"), "refunded": refunded}
    days = orders.select("price", F.inline(F.array(*(
        F.struct(F.lit(step).alias("step"), time.alias("time")) for step, time in steps.items()))))

    def count(step: str) -> Column:
        return F.count_if(F.col("step") == step).alias(f"{step}_count")

    def amount(step: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("step") == step, F.col("price"))), F.lit(0.0)).alias(f"{step}_amount")

    return (days.where(F.col("time").isNotNull())
            .groupBy((floor_div(F.col("time"), 86_400) * 86_400).alias("day"))
            .agg(count("created"), count("paid"), amount("paid"), count("refunded"), amount("refunded")))


def sales_by_day(spark: SparkSession, tables_dir: str, output: str | None = None,
                 quarantine: str | None = None) -> DataFrame:
    """What the shop took each day, from the order table."""
    return daily_sales(order_tracker(spark, tables_dir, output, quarantine))


# ------------------------------------------------------------ results as SQL

ORDER_TRACKER_SQL = f"""
SELECT order_id, arg_max(status, (event_time, seq)) AS status,
       min(event_time) FILTER (status = '1') AS created_at, min(event_time) FILTER (status = '2') AS paid_at,
       min(event_time) FILTER (status = '3') AS cancelled_at, min(event_time) FILTER (status = '4') AS shipped_at,
       min(event_time) FILTER (status = '5') AS received_at,
       arg_max(price, (event_time, seq)) FILTER (price IS NOT NULL) AS price
FROM ({monitoring.PARSE_ORDERS_SQL}) WHERE status IN ('1', '2', '3', '4', '5') GROUP BY order_id
"""

SALES_BY_DAY_SQL = f"""
WITH o AS ({ORDER_TRACKER_SQL}),
s AS (SELECT 'created' AS step, created_at AS t, price FROM o
      UNION ALL SELECT 'paid', paid_at, price FROM o
      UNION ALL SELECT 'refunded', greatest(paid_at, cancelled_at), price FROM o
                WHERE paid_at IS NOT NULL AND cancelled_at IS NOT NULL)
SELECT t // 86400 * 86400 AS day, count(*) FILTER (step = 'created') AS created_count,
       count(*) FILTER (step = 'paid') AS paid_count,
       coalesce(sum(price) FILTER (step = 'paid'), 0) AS paid_amount,
       count(*) FILTER (step = 'refunded') AS refunded_count,
       coalesce(sum(price) FILTER (step = 'refunded'), 0) AS refunded_amount
FROM s WHERE t IS NOT NULL GROUP BY 1
"""
