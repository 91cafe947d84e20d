"""What shoppers and site visitors do: items viewed together, returning users,
visits to the site, and logins that follow a burst of failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from kestrel.functions.durations import seconds
from kestrel.operators.history import frequent_keys, with_latest_before
from kestrel.operators.windows import floor_div, top_n
from kestrel.plans import monitoring
from kestrel.session import fresh_path
from kestrel.sources.tables import read_table

DAY = 86_400

# ---------------------------------------------------------------- shoppers


def viewed_together(behavior: DataFrame, n: int = 10, block_items: int = 1000,
                    popular: int = 100_000) -> DataFrame:
    """For each item, the ``n`` others that most of its viewers also viewed.

    Views are reduced to one list of distinct items a user.  Each item gets the
    lists of its viewers, so that its partners are counted and ranked in one place
    and pairs never move one by one.  There are as many tasks as the pairs need
    to be counted in memory.  Only the pairs of items with more than ``popular``
    viewers spread over many tasks.  Users with more than ``block_items`` items
    have several lists, each two of which meet in a row of their own.

    Copying a list for each of its items makes it grow many times over, so the
    lists are first dealt out to as many tasks as their copies need.
    """
    spark = behavior.sparkSession
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("item_id"))
    path = fresh_path(spark, "viewed-items")
    (monitoring.page_views(behavior).select("user_id", "item_id").repartition("user_id").distinct()
     .withColumn("_block", F.floor((number - 1) / block_items))
     .groupBy("user_id", "_block").agg(F.collect_list("item_id").alias("items")).write.parquet(path))
    lists = spark.read.parquet(path)
    pairs = lists.agg(F.sum(F.size("items").cast("double") ** 2)).first()[0] or 0
    copying, counting = (max(spark.sparkContext.defaultParallelism, int(pairs / each))
                         for each in (8_000_000, 2_000_000))
    one_of_many = (F.col("_block") > 0) | (F.size("items") == block_items)
    many = lists.where(one_of_many).select("user_id", "items")
    met = (lists.where(~one_of_many).repartition(copying, "user_id").select("items", F.col("items").alias("others"))
           .union(many.join(many.withColumnRenamed("items", "others"), "user_id").select("items", "others")
                  .repartition(spark.sparkContext.defaultParallelism)))
    viewed = met.select(F.explode("items").alias("item_id"), "others")
    busy = F.broadcast(lists.select(F.explode("items").alias("item_id")).groupBy("item_id").count()
                       .where(F.col("count") > popular).select("item_id"))

    def best(found: DataFrame) -> DataFrame:
        shared = (found.select("item_id", F.explode("others").alias("other_item_id"))
                  .where(F.col("item_id") != F.col("other_item_id"))
                  .groupBy("item_id", "other_item_id").agg(F.count("*").alias("shared_users")))
        return top_n(shared, "item_id", "shared_users", "other_item_id", n).select(
            "item_id", "rank", "other_item_id", "shared_users")

    return best(viewed.join(busy, "item_id", "left_anti").repartition(counting, "item_id")).union(
        best(viewed.join(busy, "item_id", "left_semi")))


def also_viewed(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Items to show beside each item in the shop."""
    return viewed_together(read_table(spark, tables_dir, "behavior_events"), n)


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many were there on each later day.

    Rows are reduced to distinct users and days before anything else, so a
    user's history holds at most one row a day.  Days are the epoch seconds of
    their midnight (UTC).
    """
    days = (read_table(spark, tables_dir, "behavior_events")
            .select("user_id", (floor_div(F.col("ts"), DAY) * DAY).alias("day")).distinct())
    cohorts = (days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
               .groupBy("first_day", "day").agg(F.count("*").alias("user_count")))
    everyone = F.max(F.when(F.col("day") == F.col("first_day"), F.col("user_count"))).over(
        Window.partitionBy("first_day"))
    return cohorts.select("first_day", "day", "user_count", (F.col("user_count") / everyone).alias("share"))


# ---------------------------------------------------------------- visits


def visits(lines: DataFrame, pause="30 minutes", block="6 hours") -> DataFrame:
    """Split each user's requests into visits, which a pause of ``pause`` or more ends.

    ``lines`` is the output of :func:`kestrel.functions.parsing.parse_access_log`.
    Lines move once, to the task of their user, where visits are found and summed
    up.  The few users with a large part of all lines spread over many tasks.
    """
    rows = lines.select("user_id", "line_no", "event_time", "url").dropna(subset=["user_id", "event_time"])
    busy = F.col("user_id").isin(frequent_keys(rows, "user_id"))
    in_time = Window.partitionBy("user_id").orderBy("event_time", "line_no")
    numbered = rows.where(~busy).withColumn("_begins", begins_visit(in_time, pause)).withColumn(
        "visit_no", F.sum(F.col("_begins").cast("long")).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    by_url = numbered.groupBy("user_id", "visit_no", "url").agg(*requests())
    return sum_up_visits(by_url).union(sum_up_visits(visits_of_busy_users(rows.where(busy), pause, block)))


def requests() -> list[Column]:
    """What is kept of the requests for one URL: how many, the first and the last."""
    place = F.struct("event_time", "line_no")
    return [F.count("*").alias("n"), F.min(place).alias("first"), F.max(place).alias("last")]


def begins_visit(in_time: WindowSpec, pause) -> Column:
    """Whether a request is the first one, or comes ``pause`` or more after the one before it."""
    return F.coalesce(F.col("event_time") - F.lag("event_time").over(in_time) >= seconds(pause), F.lit(True))


def visits_of_busy_users(rows: DataFrame, pause, block) -> DataFrame:
    """Requests for each URL in each visit: ``user_id, visit_no, url, n, first, last``.

    Visits are first found within blocks of time, so a busy user spreads over
    many tasks, and then joined across the edges of the blocks, where only one
    row a visit is left.
    """
    in_block = Window.partitionBy("user_id", "_block").orderBy("event_time", "line_no")
    parts = (rows.withColumn("_block", floor_div(F.col("event_time"), seconds(block)))
             .withColumn("_begins", begins_visit(in_block, pause))
             .withColumn("_part", F.max(F.when(F.col("_begins"), F.col("event_time"))).over(
                 in_block.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("user_id", "_block", "_part", "url").agg(*requests()))

    in_time = Window.partitionBy("user_id").orderBy("_part")
    numbered = (parts.groupBy("user_id", "_block", "_part").agg(F.max("last.event_time").alias("_end"))
                .withColumn("_new", F.coalesce(F.col("_part") - F.lag("_end").over(in_time) >= seconds(pause),
                                               F.lit(True)))
                .select("user_id", "_block", "_part", F.sum(F.col("_new").cast("long")).over(
                    in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("visit_no")))
    return (parts.join(numbered, ["user_id", "_block", "_part"])
            .groupBy("user_id", "visit_no", "url")
            .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))


def sum_up_visits(by_url: DataFrame) -> DataFrame:
    return by_url.groupBy("user_id", "visit_no").agg(
        F.min("first.event_time").alias("start_time"), F.max("last.event_time").alias("end_time"),
        F.sum("n").alias("request_count"), F.count("*").alias("url_count"),
        F.min_by("url", "first").alias("entry_url"), F.max_by("url", "last").alias("exit_url"))


def visit_sessions(spark: SparkSession, tables_dir: str, pause="30 minutes",
                   quarantine: str | None = None) -> DataFrame:
    """Visits in the access log; unusable lines go to the quarantine folder."""
    return visits(monitoring.parse_access_log(spark, tables_dir, quarantine), pause)


def moves_between_pages(lines: DataFrame, pause="30 minutes", block="6 hours") -> DataFrame:
    """How often visitors went from one URL to another, or left (a null ``next_url``).

    ``lines`` is the output of :func:`kestrel.functions.parsing.parse_access_log`.
    Each line looks back at the one before it in its visit.  A URL's exits are
    its lines that no other line looks back at, so every number comes from one
    count of URL pairs.
    """
    known = with_latest_before(
        lines.select("user_id", "line_no", "event_time", "url"), "user_id",
        floor_div(F.col("event_time"), seconds(block)), ["event_time", "line_no"],
        before=F.struct("event_time", "line_no", "url"))
    same_visit = F.col("event_time") - F.col("before.event_time") < seconds(pause)
    pairs = known.groupBy(F.when(same_visit, F.col("before.url")).alias("from"), "url").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    counts = pairs.select(F.inline(F.array(
        F.struct(F.col("from").alias("url"), F.col("url").alias("next_url"), F.col("n").alias("moves"),
                 none.alias("lines")),
        F.struct(F.col("url"), F.lit(None).cast("string").alias("next_url"), none.alias("moves"),
                 F.col("n").alias("lines"))))).where(F.col("url").isNotNull())
    pages = counts.groupBy("url").agg(F.sum("lines").alias("all"), F.sum("moves").alias("left_by_link"))
    moves = counts.groupBy("url", "next_url").agg(F.sum("moves").alias("moves"))
    count = F.when(F.col("next_url").isNull(), F.col("all") - F.col("left_by_link")).otherwise(F.col("moves"))
    return (moves.join(pages, "url").select("url", "next_url", count.alias("move_count"),
                                            (count / F.col("all")).alias("share"))
            .where(F.col("move_count") > 0))


def page_flow(spark: SparkSession, tables_dir: str, pause="30 minutes",
              quarantine: str | None = None) -> DataFrame:
    """Where visitors go from each page of the site, and how often they leave there."""
    return moves_between_pages(monitoring.parse_access_log(spark, tables_dir, quarantine), pause)


# ---------------------------------------------------------------- logins


def successes_after_bursts(logins: DataFrame, within="2 seconds", block="1 hour") -> DataFrame:
    """The first success after each burst of failures of one username.

    ``logins`` is the output of :func:`kestrel.functions.parsing.parse_logins`.
    A burst is two failures less than ``within`` apart with no success between
    them.  Rows move once, to the task of their username.  Only the few usernames
    with a large part of all rows, like one that is attacked without end, spread
    over many tasks.
    """
    rows = logins.where(F.col("failed") | F.col("login_attempt").isNull())
    busy = F.col("username").isNull() | F.col("username").isin(frequent_keys(rows, "username"))
    return ends_of_bursts(rows.where(~busy), within, None).union(
        ends_of_bursts(rows.where(busy), within, floor_div(F.col("event_time"), seconds(block))))


def ends_of_bursts(rows: DataFrame, within, block: Column | None) -> DataFrame:
    """The successes of :func:`successes_after_bursts`, with histories cut into blocks if there is a ``block``.

    Every row is keyed by the success before it, so the failures that lead to a
    success are counted within each task before they move.
    """
    place = F.struct("event_time", "seq")
    known = with_latest_before(
        rows, "username", block, ["event_time", "seq"],
        success=F.when(~F.col("failed"), place), failure=F.when(F.col("failed"), place))
    close = (F.col("failed") & (F.col("success").isNull() | (F.col("failure") > F.col("success")))
             & (F.col("event_time") - F.col("failure.event_time") < seconds(within)))
    failed_at = F.when(F.col("failed"), F.col("event_time"))
    runs = known.groupBy("username", "success").agg(
        F.max(F.when(~F.col("failed"), F.struct("event_time", "seq", "ip"))).alias("end"),
        F.count(failed_at).alias("failure_count"), F.min(failed_at).alias("first_failure_time"),
        F.max(failed_at).alias("last_failure_time"), F.bool_or(close).alias("burst"))
    return runs.where(F.col("burst") & F.col("end").isNotNull()).select(
        "end.seq", "username", F.col("end.event_time").alias("login_time"), "end.ip", "failure_count",
        "first_failure_time", (F.col("end.event_time") - F.col("last_failure_time")).alias("wait_seconds"))


def guessed_logins(spark: SparkSession, tables_dir: str, within="2 seconds",
                   quarantine: str | None = None) -> DataFrame:
    """Logins where a guessed password may have let someone in."""
    return successes_after_bursts(monitoring.parse_logins(spark, tables_dir, quarantine), within)


# ------------------------------------------------------------ results as SQL
# DuckDB statements over the raw tables, stating what each job returns.

ALSO_VIEWED_SQL = """
WITH v AS (SELECT DISTINCT user_id, item_id FROM behavior_events WHERE behavior = 'pv'),
p AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS shared_users
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY shared_users DESC, other_item_id) AS rank,
       other_item_id, shared_users
FROM p QUALIFY rank <= 10
"""

VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, ts // 86400 * 86400 AS day FROM behavior_events),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY 1),
s AS (SELECT first_day, count(*) AS n FROM f GROUP BY 1)
SELECT first_day, day, count(*) AS user_count, count(*) / any_value(n) AS share
FROM d JOIN f USING (user_id) JOIN s USING (first_day) GROUP BY 1, 2
"""

VISIT_SESSIONS_SQL = f"""
WITH g AS (SELECT *, coalesce(event_time - lag(event_time) OVER w >= 1800, true) AS new
           FROM ({monitoring.PARSE_ACCESS_LOG_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY event_time, line_no)),
v AS (SELECT *, CAST(count(*) FILTER (new) OVER (PARTITION BY user_id ORDER BY event_time, line_no) AS BIGINT)
             AS visit_no FROM g)
SELECT user_id, visit_no, min(event_time) AS start_time, max(event_time) AS end_time,
       count(*) AS request_count, count(DISTINCT url) AS url_count,
       first(url ORDER BY event_time, line_no) AS entry_url, last(url ORDER BY event_time, line_no) AS exit_url
FROM v GROUP BY 1, 2
"""

PAGE_FLOW_SQL = f"""
WITH n AS (SELECT url, lead(event_time) OVER w - event_time AS wait, lead(url) OVER w AS after
           FROM ({monitoring.PARSE_ACCESS_LOG_SQL}) WINDOW w AS (PARTITION BY user_id ORDER BY event_time, line_no))
SELECT url, CASE WHEN wait < 1800 THEN after END AS next_url, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY url) AS share
FROM n GROUP BY 1, 2
"""

GUESSED_LOGINS_SQL = f"""
WITH l AS (SELECT * FROM ({monitoring.PARSE_LOGINS_SQL}) WHERE failed OR login_attempt IS NULL),
s AS (SELECT seq, username, event_time, ip,
             lag((event_time, seq)) OVER (PARTITION BY username ORDER BY event_time, seq) AS before
      FROM l WHERE NOT failed),
f AS (SELECT s.seq, s.username, s.event_time AS login_time, s.ip, l.event_time AS t,
             l.event_time - lag(l.event_time) OVER (PARTITION BY s.seq ORDER BY l.event_time, l.seq) AS gap
      FROM s JOIN l ON l.username = s.username AND l.failed AND (l.event_time, l.seq) < (s.event_time, s.seq)
       AND (s.before IS NULL OR (l.event_time, l.seq) > s.before))
SELECT seq, username, login_time, ip, count(*) AS failure_count, min(t) AS first_failure_time,
       login_time - max(t) AS wait_seconds
FROM f GROUP BY seq, username, login_time, ip HAVING min(gap) < 2
"""
