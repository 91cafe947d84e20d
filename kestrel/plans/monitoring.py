"""E-commerce monitoring jobs: hot items and URLs, login-failure alerts and
unpaid-order timeouts, in batch over whole logs.

Times are epoch seconds throughout; windows are epoch-aligned ``[start, end)``.
The streaming forms are in :mod:`kestrel.streaming.monitoring` and produce
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import parsing
from kestrel.functions.durations import seconds
from kestrel.operators.patterns import first_match_within, pairs_within
from kestrel.operators.windows import floor_div, pane_counts, sliding_counts, tasks_for, top_n
from kestrel.session import fresh_path, use_utc
from kestrel.sources.tables import read_table

# ---------------------------------------------------------------- hot items


def page_views(behavior: DataFrame) -> DataFrame:
    """Rows that count as views: behavior exactly 'pv' (case and spaces matter)."""
    return behavior.where(F.col("behavior") == "pv")


def within_reach(counts: DataFrame, views: DataFrame, key: str, ts: str, size, slide, n: int,
                 tasks: int | None = None) -> DataFrame:
    """The window ``counts`` that can be among the ``n`` greatest of their window.

    Every window holds a whole half-window block of time.  The ``n``-th count in that
    block is reached by ``n`` keys of the window, so keys with fewer views in
    the window are out before anything is sorted.  There is one such bound for
    each half window in which ``n`` keys have two views or more.
    """
    step = seconds(slide)
    half = seconds(size) // step // 2 * step
    if half <= step:                # hardly any window shares its rows with others
        return counts
    blocks = (pane_counts(views, key, ts, half, tasks or tasks_for(views)).where(F.col("n") > 1)
              .withColumnsRenamed({"pane": "_half", "n": "_least"}))
    bounds = (top_n(blocks, "_half", "_least", key, n).where(F.col("rank") == n)
              .select((F.col("_half") + 1).alias("_half"), "_least"))
    return (counts.withColumn("_half", floor_div(F.col("window_end") - step, half))
            .join(F.broadcast(bounds), "_half", "left")
            .where(F.col("_least").isNull() | (F.col("view_count") >= F.col("_least"))).select(*counts.columns))


def rank_windows(views: DataFrame, key: str, ts: str, size, slide, n: int) -> DataFrame:
    """Top ``n`` keys by count in every sliding window: ``window_end, rank, key, view_count``."""
    tasks = tasks_for(views)
    counts = within_reach(sliding_counts(views, key, ts, size, slide, tasks=tasks), views, key, ts, size, slide, n,
                          tasks)
    return top_n(counts, "window_end", "view_count", key, n).select(
        "window_end", "rank", key, "view_count")


def item_window_counts(spark: SparkSession, tables_dir: str, size="60 minutes",
                       slide="5 minutes") -> DataFrame:
    """Per-item view counts in every sliding window, before ranking."""
    views = page_views(read_table(spark, tables_dir, "behavior_events"))
    return sliding_counts(views, "item_id", "ts", size, slide).select(
        "window_end", "item_id", "view_count")


def hot_items(spark: SparkSession, tables_dir: str, size="60 minutes",
              slide="5 minutes", n: int = 3) -> DataFrame:
    """Top ``n`` most viewed items in every one-hour window sliding by five minutes."""
    views = page_views(read_table(spark, tables_dir, "behavior_events"))
    return rank_windows(views, "item_id", "ts", size, slide, n)


def hot_items_hourly(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` items per calendar hour: the tumbling form of :func:`hot_items`."""
    return hot_items(spark, tables_dir, size="60 minutes", slide="60 minutes", n=n)


def hot_categories(spark: SparkSession, tables_dir: str, size="60 minutes",
                   slide="5 minutes", n: int = 3) -> DataFrame:
    """Top ``n`` categories by views per sliding window; rows without a category do not count."""
    views = page_views(read_table(spark, tables_dir, "behavior_events")) \
        .where(F.col("category_id").isNotNull())
    return rank_windows(views, "category_id", "ts", size, slide, n)


def format_ranking(ranked: DataFrame, key: str = "item_id", label: str = "itemId") -> DataFrame:
    """Render each window's ranking as the printed text block.

    First line: the window end as ``yyyy-MM-dd HH:mm:ss.0`` (UTC); then one
    line ``No.<rank>: itemId=<id>,viewCount=<n>`` per rank; every line ends
    with a newline.  A window holds at most ``n`` ranks, so the per-window
    list is small.
    """
    line = F.format_string(f"No.%d: {label}=%d,viewCount=%d\n",
                           F.col("rank"), F.col(key), F.col("view_count"))
    grouped = ranked.groupBy("window_end").agg(
        F.array_sort(F.collect_list(F.struct("rank", line.alias("line")))).alias("lines"))
    # The calendar repeats every 400 years, so any window end is rendered from
    # the same moment of the first such period, also beyond Spark's time range.
    period = F.lit(146_097 * 86_400)
    moment = F.timestamp_seconds(F.pmod("window_end", period))
    year = F.year(moment) + 400 * F.call_function(
        "div", F.col("window_end") - F.pmod("window_end", period), period)
    stamp = F.concat(year.cast("string"), F.date_format(moment, "-MM-dd HH:mm:ss"))
    header = F.concat(stamp, F.lit(".0\n"))
    return grouped.select(
        "window_end",
        F.concat(header, F.array_join(F.transform("lines", lambda x: x["line"]), "")).alias("report"))


def ranking_report(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The hot-item ranking of each window as the text the monitor prints."""
    use_utc(spark)
    return format_ranking(hot_items(spark, tables_dir, n=n))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One copy of each row.

    Rows are dealt out before they are compared: few are copies, so a task that
    compared those of its own file first would hold nearly all of them in memory.
    """
    return rows.repartition(*rows.columns).distinct()


def behavior_dedup(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Remove repeated deliveries: one copy of each distinct behavior row.

    All five columns are compared (two null categories are equal) and values
    are kept unchanged.  The result is written as a table (under the work
    folder unless ``output`` is given) and read back from there.
    """
    rows = distinct_rows(read_table(spark, tables_dir, "behavior_events"))
    path = output or fresh_path(spark, "behavior_dedup")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- hot URLs


def parse_access_log(spark: SparkSession, tables_dir: str,
                     quarantine: str | None = None) -> DataFrame:
    """Typed access-log rows; unusable lines are written with their line
    number, text and reason to a quarantine folder."""
    rows, rejects = parsing.parse_access_log(read_table(spark, tables_dir, "access_lines"))
    rejects.write.mode("overwrite").parquet(quarantine or fresh_path(spark, "access_rejects"))
    return rows


def hot_urls(spark: SparkSession, tables_dir: str, size="10 minutes", slide="5 seconds",
             n: int = 3, quarantine: str | None = None) -> DataFrame:
    """Top ``n`` most requested URLs in every ten-minute window sliding by five seconds.

    Every usable line counts, whatever its method; the URL is compared
    exactly.  Unusable lines go to the quarantine folder.
    """
    rows = parse_access_log(spark, tables_dir, quarantine)
    return rank_windows(rows, "url", "event_time", size, slide, n)


# ---------------------------------------------------------------- logins


def parse_logins(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed login rows; rows whose time does not read are quarantined whole."""
    use_utc(spark)
    rows, rejects = parsing.parse_logins(read_table(spark, tables_dir, "login_events"))
    rejects.write.mode("overwrite").parquet(quarantine or fresh_path(spark, "login_rejects"))
    return rows


def failure_pairs(logins: DataFrame, within="2 seconds") -> DataFrame:
    """Every pair of failures of one username less than ``within`` apart.

    ``logins`` is the output of :func:`kestrel.functions.parsing.parse_logins`.
    Extra columns kept on each side: ``ip`` and ``operate_url``.
    """
    fails = logins.where(F.col("failed")).select(
        "username", "seq", F.col("event_time").alias("time"), "ip", "operate_url")
    return pairs_within(fails, "username", "time", "seq", within, carry=["ip", "operate_url"])


def login_fail_alerts(spark: SparkSession, tables_dir: str, within="2 seconds",
                      quarantine: str | None = None) -> DataFrame:
    """Every pair of failed logins of one username less than two seconds apart."""
    return failure_pairs(parse_logins(spark, tables_dir, quarantine), within).select(
        "username", "first_seq", "first_time", "first_ip",
        "second_seq", "second_time", "second_ip")


def format_alert(pairs: DataFrame, within="2 seconds") -> DataFrame:
    """Render each of the :func:`failure_pairs` as the three-line alert."""
    def record(side: str):
        return F.format_string(
            "UserLoginData(ip=%s, username=%s, operateUrl=%s, time=%s, loginAttempt=FAILED)",
            F.col(f"{side}_ip"), F.col("username"), F.col(f"{side}_operate_url"),
            parsing.time_text(F.col(f"{side}_time")))

    head = F.format_string(
        f"Send alert to username=%s because detected 2 login fails within {seconds(within)} seconds:",
        F.col("username"))
    return pairs.select(
        "first_seq", "second_seq",
        F.concat_ws("\n", head, F.concat(F.lit("First record: "), record("first")),
                    F.concat(F.lit("Second record: "), record("second"))).alias("alert"))


def alert_report(spark: SparkSession, tables_dir: str, within="2 seconds") -> DataFrame:
    """Each login-failure pair as the alert text the monitor prints."""
    return format_alert(failure_pairs(parse_logins(spark, tables_dir), within), within)


# ---------------------------------------------------------------- orders

CREATED, PAID = "1", "2"


def parse_orders(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed order rows; rows whose time does not read are quarantined whole."""
    use_utc(spark)
    rows, rejects = parsing.parse_orders(read_table(spark, tables_dir, "order_events"))
    rejects.write.mode("overwrite").parquet(quarantine or fresh_path(spark, "order_rejects"))
    return rows


def judge_creations(orders: DataFrame, within="15 minutes") -> DataFrame:
    """Decide every creation once: paid by its first timely payment, or timed out.

    ``orders`` is the output of :func:`kestrel.functions.parsing.parse_orders`.
    Returns ``create_seq, order_id, create_time, price, outcome, pay_seq,
    pay_time, pay_price, wait_seconds, deadline``.  Other statuses,
    cancellations included, are ignored.
    """
    width = seconds(within)
    matched = first_match_within(
        orders.select("seq", "order_id", "event_time", "status", "price"),
        key="order_id", ts="event_time", seq="seq",
        is_first=F.col("status") == CREATED, is_second=F.col("status") == PAID,
        within=width, carry=["price"], match_col="pay")
    return matched.select(
        F.col("seq").alias("create_seq"), "order_id",
        F.col("event_time").alias("create_time"), "price",
        F.when(F.col("pay").isNotNull(), F.lit("paid")).otherwise(F.lit("timeout")).alias("outcome"),
        F.col("pay.seq").alias("pay_seq"), F.col("pay.event_time").alias("pay_time"),
        F.col("pay.price").alias("pay_price"),
        (F.col("pay.event_time") - F.col("event_time")).alias("wait_seconds"),
        (F.col("event_time") + F.lit(width)).alias("deadline"))


def unpaid_orders(spark: SparkSession, tables_dir: str, within="15 minutes") -> DataFrame:
    """Order creations that no payment followed within fifteen minutes."""
    judged = judge_creations(parse_orders(spark, tables_dir), within)
    return judged.where(F.col("outcome") == "timeout").select(
        F.col("create_seq").alias("seq"), "order_id", "create_time", "price", "deadline")


def paid_orders(spark: SparkSession, tables_dir: str, within="15 minutes") -> DataFrame:
    """For each order creation, the first payment that followed it within fifteen minutes."""
    judged = judge_creations(parse_orders(spark, tables_dir), within)
    return judged.where(F.col("outcome") == "paid").select(
        "create_seq", "order_id", "pay_seq", "pay_time", "pay_price", "wait_seconds")


def split_outcomes(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route judged creations to two outputs: paid matches and timeouts."""
    return (judged.where(F.col("outcome") == "paid"),
            judged.where(F.col("outcome") == "timeout"))


def write_outcomes(judged: DataFrame, path: str) -> tuple[str, str]:
    """Write paid matches and timeouts as two separate outputs in one pass.

    The judged rows are computed once and partitioned by outcome on write, so
    ``<path>/outcome=paid`` and ``<path>/outcome=timeout`` are the two outputs.
    """
    judged.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return f"{path}/outcome=paid", f"{path}/outcome=timeout"


def order_outcome_split(spark: SparkSession, tables_dir: str, within="15 minutes",
                        output: str | None = None) -> DataFrame:
    """The order-timeout job as a whole: judge each creation once, write paid
    ones and timeouts to separate outputs, and return both, read back."""
    judged = judge_creations(parse_orders(spark, tables_dir), within)
    path = output or fresh_path(spark, "order_outcomes")
    write_outcomes(judged, path)
    return spark.read.schema(judged.schema).parquet(path).select(
        "create_seq", "order_id", "create_time", "outcome", "pay_seq", "deadline")


def format_double(col) -> F.Column:
    """Shortest text that reads back to the same double, in plain decimal
    notation with at least one digit after the point ('295.0', '42.5',
    '12000000.0'), or 'null'."""
    text = col.cast("string")
    # Spark writes very large and very small values as d.ddE+-n: the same digits
    # are moved past the point, with zeros where digits are missing.
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.0?$|\.", "")
    power = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    whole = F.greatest(power + 1, F.lit(0))
    padded = F.rpad(digits, F.greatest(whole, F.length(digits)), "0")
    rest = F.substring(padded, whole + 1, F.length(padded))
    plain = F.when(power < 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)) \
        .otherwise(F.concat(sign, F.substring(padded, F.lit(1), whole), F.lit("."),
                            F.when(rest == "", "0").otherwise(rest)))
    return F.coalesce(F.when(text.contains("E"), plain).otherwise(text), F.lit("null"))


def format_timeout(unpaid: DataFrame, within="15 minutes") -> DataFrame:
    """Render each of the :func:`unpaid_orders` as the cancellation notice."""
    minutes = seconds(within) // 60
    return unpaid.select(
        "seq",
        F.format_string(
            f"orderId=%s will be cancelled because it did not receive payment within {minutes} mins:"
            " OrderData(orderId=%s, status=1, orderCreateTime=%s, price=%s)",
            F.col("order_id"), F.col("order_id"), parsing.time_text(F.col("create_time")),
            format_double(F.col("price"))).alias("notice"))


def timeout_report(spark: SparkSession, tables_dir: str, within="15 minutes") -> DataFrame:
    """Each unpaid order creation as the cancellation notice the monitor prints."""
    return format_timeout(unpaid_orders(spark, tables_dir, within), within)


# ------------------------------------------------------------ results as SQL
# DuckDB statements over the raw tables, registered as views under their
# names, that state what each job above returns.  The tests compare the jobs
# with them.


ITEM_WINDOW_COUNTS_SQL = """
SELECT CAST((ts // 300 + i) * 300 AS BIGINT) AS window_end, item_id,
       CAST(count(*) AS BIGINT) AS view_count
FROM behavior_events, range(1, 13) AS r(i)
WHERE behavior = 'pv'
GROUP BY 1, 2
"""

HOT_ITEMS_SQL = f"""
SELECT window_end, rank, item_id, view_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end
                 ORDER BY view_count DESC, item_id) AS BIGINT) AS rank
  FROM ({ITEM_WINDOW_COUNTS_SQL}))
WHERE rank <= 3
"""

HOT_ITEMS_HOURLY_SQL = """
SELECT window_end, rank, item_id, view_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end
                 ORDER BY view_count DESC, item_id) AS BIGINT) AS rank
  FROM (SELECT CAST((ts // 3600 + 1) * 3600 AS BIGINT) AS window_end, item_id,
               CAST(count(*) AS BIGINT) AS view_count
        FROM behavior_events WHERE behavior = 'pv' GROUP BY 1, 2))
WHERE rank <= 3
"""

HOT_CATEGORIES_SQL = """
SELECT window_end, rank, category_id, view_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end
                 ORDER BY view_count DESC, category_id) AS BIGINT) AS rank
  FROM (SELECT CAST((ts // 300 + i) * 300 AS BIGINT) AS window_end, category_id,
               CAST(count(*) AS BIGINT) AS view_count
        FROM behavior_events, range(1, 13) AS r(i)
        WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

RANKING_REPORT_SQL = f"""
SELECT window_end,
       strftime(make_timestamp(window_end * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No.' || rank || ': itemId=' || item_id || ',viewCount=' || view_count
                     || chr(10), '' ORDER BY rank) AS report
FROM ({HOT_ITEMS_SQL})
GROUP BY window_end
"""

BEHAVIOR_DEDUP_SQL = """
SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM behavior_events
"""

PARSE_ACCESS_LOG_SQL = """
SELECT line_no, p[1] AS ip, p[2] AS user_id, CAST(p[3] AS BIGINT) AS event_time,
       p[4] AS method, p[5] AS url
FROM (SELECT line_no, string_split(line, ',') AS p FROM access_lines)
WHERE len(p) >= 5 AND regexp_full_match(p[3], '[0-9]{1,18}') AND p[5] <> ''
"""

HOT_URLS_SQL = f"""
SELECT window_end, rank, url, view_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end
                 ORDER BY view_count DESC, url) AS BIGINT) AS rank
  FROM (SELECT CAST((event_time // 5 + i) * 5 AS BIGINT) AS window_end, url,
               CAST(count(*) AS BIGINT) AS view_count
        FROM ({PARSE_ACCESS_LOG_SQL}), range(1, 121) AS r(i)
        GROUP BY 1, 2))
WHERE rank <= 3
"""

_EPOCH = ("CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
          " THEN CAST(epoch(try_strptime(time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END")

PARSE_LOGINS_SQL = f"""
SELECT seq, ip, username, operate_url, event_time,
       nullif(login_attempt, '') AS login_attempt,
       coalesce(login_attempt = 'FAILED', false) AS failed
FROM (SELECT *, {_EPOCH} AS event_time FROM login_events)
WHERE event_time IS NOT NULL
"""

LOGIN_FAIL_ALERTS_SQL = f"""
WITH f AS (SELECT * FROM ({PARSE_LOGINS_SQL}) WHERE failed)
SELECT a.username, a.seq AS first_seq, a.event_time AS first_time, a.ip AS first_ip,
       b.seq AS second_seq, b.event_time AS second_time, b.ip AS second_ip
FROM f a JOIN f b ON a.username = b.username
 AND (b.event_time > a.event_time OR (b.event_time = a.event_time AND b.seq > a.seq))
 AND b.event_time - a.event_time < 2
"""

ALERT_REPORT_SQL = f"""
WITH p AS ({LOGIN_FAIL_ALERTS_SQL})
SELECT p.first_seq, p.second_seq,
  'Send alert to username=' || a.username || ' because detected 2 login fails within 2 seconds:'
  || chr(10) || 'First record: UserLoginData(ip=' || a.ip || ', username=' || a.username
  || ', operateUrl=' || a.operate_url || ', time=' || a.time || ', loginAttempt='
  || coalesce(a.login_attempt, 'null') || ')'
  || chr(10) || 'Second record: UserLoginData(ip=' || b.ip || ', username=' || b.username
  || ', operateUrl=' || b.operate_url || ', time=' || b.time || ', loginAttempt='
  || coalesce(b.login_attempt, 'null') || ')' AS alert
FROM p JOIN login_events a ON a.seq = p.first_seq JOIN login_events b ON b.seq = p.second_seq
"""

PARSE_ORDERS_SQL = f"""
SELECT seq, order_id, status, event_time, price
FROM (SELECT *, {_EPOCH} AS event_time FROM order_events)
WHERE event_time IS NOT NULL
"""

ORDER_MATCHES_SQL = f"""
WITH o AS ({PARSE_ORDERS_SQL}),
c AS (SELECT * FROM o WHERE status = '1'),
p AS (SELECT * FROM o WHERE status = '2'),
m AS (
  SELECT c.seq AS create_seq, c.order_id, c.event_time AS create_time, c.price,
         p.seq AS pay_seq, p.event_time AS pay_time, p.price AS pay_price,
         row_number() OVER (PARTITION BY c.seq ORDER BY p.event_time, p.seq) AS k
  FROM c LEFT JOIN p ON p.order_id = c.order_id
   AND (p.event_time > c.event_time OR (p.event_time = c.event_time AND p.seq > c.seq))
   AND p.event_time - c.event_time < 900)
SELECT create_seq, order_id, create_time, price, pay_seq, pay_time, pay_price,
       pay_time - create_time AS wait_seconds, create_time + 900 AS deadline
FROM m WHERE k = 1
"""

UNPAID_ORDERS_SQL = f"""
SELECT create_seq AS seq, order_id, create_time, price, deadline
FROM ({ORDER_MATCHES_SQL}) WHERE pay_seq IS NULL
"""

PAID_ORDERS_SQL = f"""
SELECT create_seq, order_id, pay_seq, pay_time, pay_price, wait_seconds
FROM ({ORDER_MATCHES_SQL}) WHERE pay_seq IS NOT NULL
"""

ORDER_OUTCOME_SPLIT_SQL = f"""
SELECT create_seq, order_id, create_time,
       CASE WHEN pay_seq IS NULL THEN 'timeout' ELSE 'paid' END AS outcome,
       pay_seq, deadline
FROM ({ORDER_MATCHES_SQL})
"""

TIMEOUT_REPORT_SQL = f"""
SELECT u.seq, 'orderId=' || u.order_id
  || ' will be cancelled because it did not receive payment within 15 mins: OrderData(orderId='
  || u.order_id || ', status=1, orderCreateTime=' || o.time || ', price='
  || coalesce(CAST(u.price AS VARCHAR), 'null') || ')' AS notice
FROM ({UNPAID_ORDERS_SQL}) u JOIN order_events o ON o.seq = u.seq
"""


# ---------------------------------------------------------------- funnels


def category_funnel(behavior: DataFrame) -> DataFrame:
    """Per category and UTC day (``day_start`` in epoch seconds): views,
    carts, favorites and purchases (exact behavior values, every row
    counted) and purchases per view."""
    day = F.col("ts") - F.pmod(F.col("ts"), F.lit(86400))
    counted = behavior.where(F.col("category_id").isNotNull()).groupBy(
        "category_id", day.alias("day_start")).agg(
        *[F.count_if(F.col("behavior") == b).cast("bigint").alias(name)
          for b, name in (("pv", "views"), ("cart", "carts"), ("fav", "favorites"),
                          ("buy", "purchases"))])
    return counted.withColumn(
        "purchase_rate",
        F.when(F.col("views") > 0, F.col("purchases") / F.col("views")))


def category_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily view-to-purchase funnel per category."""
    return category_funnel(read_table(spark, tables_dir, "behavior_events"))


def hourly_payment_rate(judged: DataFrame) -> DataFrame:
    """Per UTC hour of creation: creations, those paid in time, the paid
    share and the mean and longest wait of the paid ones."""
    hour = (F.col("create_time") - F.pmod(F.col("create_time"), F.lit(3600))).alias("hour_start")
    return judged.groupBy(hour).agg(
        F.count(F.lit(1)).alias("creations"),
        F.count_if(F.col("outcome") == "paid").cast("bigint").alias("paid"),
        F.avg("wait_seconds").alias("mean_wait_seconds"),
        F.max("wait_seconds").alias("max_wait_seconds"),
    ).withColumn("paid_share", F.col("paid") / F.col("creations"))


def order_payment_rate(spark: SparkSession, tables_dir: str, within="15 minutes") -> DataFrame:
    """How many order creations of each hour were paid in time, and how fast."""
    return hourly_payment_rate(judge_creations(parse_orders(spark, tables_dir), within))


CATEGORY_CONVERSION_SQL = """
SELECT category_id, ts - ts % 86400 AS day_start,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favorites,
       count(*) FILTER (WHERE behavior = 'buy') AS purchases,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy')
                 / count(*) FILTER (WHERE behavior = 'pv') END AS purchase_rate
FROM behavior_events WHERE category_id IS NOT NULL
GROUP BY 1, 2
"""

ORDER_PAYMENT_RATE_SQL = f"""
SELECT create_time - create_time % 3600 AS hour_start, count(*) AS creations,
       count(*) FILTER (WHERE pay_seq IS NOT NULL) AS paid,
       avg(wait_seconds) AS mean_wait_seconds, max(wait_seconds) AS max_wait_seconds,
       count(*) FILTER (WHERE pay_seq IS NOT NULL) / count(*) AS paid_share
FROM ({ORDER_MATCHES_SQL}) GROUP BY 1
"""
