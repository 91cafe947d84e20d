"""What the shop does with its behavior log: reminders of items left in carts,
suggestions, view forecasts and counts of active users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.windows import floor_div
from kestrel.plans import monitoring
from kestrel.plans.visitors import ALSO_VIEWED_SQL, DAY, viewed_together
from kestrel.session import fresh_path
from kestrel.sources.tables import read_table

HOUR = 3600

# ---------------------------------------------------------------- carts


def left_in_carts(behavior: DataFrame) -> DataFrame:
    """Users and items put in a cart and not bought then or later."""
    last = {kind: F.max(F.when(F.col("behavior") == kind, F.col("ts"))) for kind in ("cart", "buy")}
    return (behavior.where(F.col("behavior").isin(*last)).groupBy("user_id", "item_id")
            .agg(last["cart"].alias("cart_time"), last["buy"].alias("_bought"))
            .where(F.col("cart_time").isNotNull() & F.coalesce(F.col("_bought") < F.col("cart_time"), F.lit(True)))
            .drop("_bought"))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items to remind users of, with the time they last went into the cart."""
    return left_in_carts(read_table(spark, tables_dir, "behavior_events"))


# ---------------------------------------------------------------- suggestions


def suggestions(behavior: DataFrame, partners: DataFrame, n: int = 10) -> DataFrame:
    """For each user, the ``n`` items new to them that most of their viewed items have as a partner.

    ``partners`` is the output of :func:`kestrel.plans.visitors.viewed_together`:
    an item has few partners, so a user's candidates grow with what they viewed
    and not with the shop.  Any row of a user for an item makes it known to them.
    """
    views = F.max(F.col("behavior") == "pv")
    known = behavior.groupBy("user_id", "item_id").agg(F.coalesce(views, F.lit(False)).alias("viewed"))
    # Partners travel as lists to the user, where candidates and known items meet.
    lists = partners.groupBy("item_id").agg(F.collect_list("other_item_id").alias("others"),
                                            F.collect_list("shared_users").alias("shared"))
    # Lists of ten grow a lot when they are opened, which sizes measured before do not show.
    tasks = max(behavior.sparkSession.sparkContext.defaultParallelism, behavior.count() // 200_000)
    by_user = (known.join(lists.withColumn("viewed", F.lit(True)), ["item_id", "viewed"], "left")
               .repartition(tasks, "user_id"))
    none = F.lit(None).cast("long")
    own = F.array(F.struct(F.col("item_id").alias("item_id"), none.alias("shared_users")))
    found = F.zip_with(F.coalesce("others", F.array().cast("array<bigint>")), "shared",
                       lambda item, users: F.struct(item.alias("item_id"), users.alias("shared_users")))
    new = (by_user.select("user_id", F.inline(F.concat(own, F.coalesce(found, F.array().cast(
               "array<struct<item_id:bigint,shared_users:bigint>>")))))
           .groupBy("user_id", "item_id")
           .agg(F.count("shared_users").alias("match_count"), F.sum("shared_users").alias("shared_users"),
                F.count_if(F.col("shared_users").isNull()).alias("_known"))
           .where(F.col("_known") == 0))
    best = Window.partitionBy("user_id").orderBy(F.desc("match_count"), F.desc("shared_users"), "item_id")
    return (new.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= n)
            .select("user_id", "rank", "item_id", "match_count", "shared_users"))


def suggested_items(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Items to suggest to each user in the shop."""
    behavior = read_table(spark, tables_dir, "behavior_events")
    path = fresh_path(spark, "viewed-together")
    viewed_together(behavior).write.parquet(path)
    return suggestions(behavior, spark.read.parquet(path), n)


# ---------------------------------------------------------------- forecasts

HISTORY = 14                                    # days that a forecast looks back
FADING = (1.0, 0.95, 0.9, 0.8, 0.65, 0.5, 0.3)  # weights of a day against the day after it


def forecast_views(behavior: DataFrame, day: date) -> DataFrame:
    """Views expected of each item on ``day``, from the days before it.

    An item's forecast is the mean of its daily views, in which older days
    weigh less.  How fast they fade is learned from the log: every weight
    forecasts the last known day from the days before it, and the one with the
    smallest error is taken.  Days on which the whole log is silent don't count.
    """
    spark, start = behavior.sparkSession, (day - date(1970, 1, 1)).days
    age = F.lit(start) - floor_div(F.col("ts"), DAY)
    ages = range(1, HISTORY + 2)
    path = fresh_path(spark, "daily-views")
    (monitoring.page_views(behavior).where(F.col("ts") < start * DAY).groupBy("item_id")
     .agg(*(F.count_if(age == a).alias(f"d{a}") for a in ages)).write.parquet(path))
    items = spark.read.parquet(path)
    seen = items.agg(*(F.sum(f"d{a}").alias(f"d{a}") for a in ages)).first()

    def expected(fading: float, skip: int) -> Column:
        weights = {a: fading ** (a - skip - 1) for a in ages if skip < a <= skip + HISTORY and seen[f"d{a}"]}
        views = sum((F.col(f"d{a}") * w for a, w in weights.items()), F.lit(0.0))
        return views / (sum(weights.values()) or 1.0)

    errors = items.agg(*(F.sum(F.abs(expected(f, 1) - F.col("d1"))) for f in FADING)).first()
    fading = min(zip((e or 0.0 for e in errors), FADING))[1]
    return items.select("item_id", F.lit(start * DAY).cast("long").alias("day"),
                        expected(fading, 0).alias("expected_views"))


def view_forecast(spark: SparkSession, tables_dir: str, day: str = "2025-03-09") -> DataFrame:
    """How often each item will be viewed on ``day`` (UTC)."""
    return forecast_views(read_table(spark, tables_dir, "behavior_events"), date.fromisoformat(day))


# ---------------------------------------------------------------- active users

SKETCH_BITS = 14        # 16 KB a sketch; counts are off by 0.8 % (one standard deviation)


def hourly_users(behavior: DataFrame) -> DataFrame:
    """One sketch of the users seen in each hour; hours are numbered from 1970."""
    return behavior.groupBy(floor_div(F.col("ts"), HOUR).alias("hour")).agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def update_hourly_users(behavior: DataFrame, output: str, stored: str | None = None) -> DataFrame:
    """Add new events to the sketches in the folder ``stored`` and write the result to ``output``.

    Earlier events are not read again, and events that come twice or in another
    order change nothing.  The two folders must differ.  Without ``stored`` a
    new table begins.
    """
    spark, hours = behavior.sparkSession, hourly_users(behavior)
    schema = hours.schema
    if stored:
        hours = (spark.read.schema(schema).parquet(stored).unionByName(hours)
                 .groupBy("hour").agg(F.hll_union_agg("users").alias("users")))
    hours.write.parquet(output)
    return spark.read.schema(schema).parquet(output)


def users_up_to(hours: DataFrame, day: int = 24, week: int = 168) -> DataFrame:
    """Different users in each hour, and in the day and the week that end with it.

    Hours are cut into blocks of a week, each of which also gets the week before
    it, so that a long history spreads over many tasks.
    """
    block, reach = floor_div(F.col("hour"), week), floor_div(F.col("hour") + week - 1, week)
    blocks = hours.withColumn("_block", F.explode(F.array_distinct(F.array(block, reach))))
    in_time = Window.partitionBy("_block").orderBy("hour")

    def users(span: int) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("users").over(in_time.rangeBetween(1 - span, 0)))

    return (blocks.select("hour", "_block", F.hll_sketch_estimate("users").alias("hour_users"),
                          users(day).alias("day_users"), users(week).alias("week_users"))
            .where(F.col("_block") == block)
            .select((F.col("hour") * HOUR).alias("hour"), "hour_users", "day_users", "week_users"))


def active_users(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Active users per hour, day and week over the whole behavior log."""
    behavior = read_table(spark, tables_dir, "behavior_events")
    return users_up_to(update_hourly_users(behavior, output or fresh_path(spark, "hourly-users")))


# ------------------------------------------------------------ results as SQL
# DuckDB statements over the raw tables, stating what each job returns.

ABANDONED_CARTS_SQL = """
WITH c AS (SELECT user_id, item_id, max(ts) AS cart_time FROM behavior_events WHERE behavior = 'cart' GROUP BY 1, 2)
SELECT * FROM c WHERE NOT EXISTS (
    SELECT 1 FROM behavior_events b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
    AND b.ts >= c.cart_time)
"""

SUGGESTED_ITEMS_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, item_id FROM behavior_events WHERE behavior = 'pv'),
p AS ({ALSO_VIEWED_SQL}),
c AS (SELECT v.user_id, p.other_item_id AS item_id, count(*) AS match_count,
             CAST(sum(p.shared_users) AS BIGINT) AS shared_users
      FROM v JOIN p USING (item_id) GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY match_count DESC, shared_users DESC, item_id)
       AS rank, item_id, match_count, shared_users
FROM c ANTI JOIN behavior_events USING (user_id, item_id) QUALIFY rank <= 10
"""
