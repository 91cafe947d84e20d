"""Turning raw log text into typed rows, with unusable rows set aside.

Each parser returns ``(rows, rejects)``: the typed rows and the input rows
that could not be read, kept whole with a ``reason`` so that bad input is
quarantined instead of failing the job or being silently dropped.  All work
is column expressions, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Layout of every time text in the logs.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
EPOCH_DIGITS_PATTERN = r"^[0-9]{1,18}\z"
PRICE_PATTERN = r"^[0-9]+([.][0-9]+)?\z"

# Comma-separated fields of each raw log file, in order.
LOG_FIELDS = {
    "behavior": ["user_id", "item_id", "category_id", "behavior", "time"],
    "login": ["ip", "username", "operate_url", "time", "login_attempt"],
    "order": ["order_id", "status", "time", "price"],
}
# What the lines of all raw logs become, each with its own columns filled.
LOG_SCHEMA = ("line_no long, log string, line string, event_time long, user_id long, item_id long, "
              "category_id long, behavior string, ip string, username string, operate_url string, "
              "login_attempt string, order_id string, status string, price double, kind string")


def epoch_seconds(text: Column, fmt: str = TIME_FORMAT, pattern: str = TIME_PATTERN) -> Column:
    """Epoch seconds of a time text, null unless it has the exact layout and
    names a real instant (year 0, month 13 or hour 25 give null).  Read in the session
    time zone, which the jobs pin to UTC."""
    parsed = F.try_to_timestamp(text, F.lit(fmt))
    return F.when(text.rlike(pattern) & ~text.startswith("0000"), F.unix_seconds(parsed))


def time_text(epoch: Column) -> Column:
    """The text that :func:`epoch_seconds` reads as ``epoch``; there is only one."""
    return F.date_format(F.timestamp_seconds(epoch), TIME_FORMAT)


def time_fault(text: Column) -> Column:
    """Why a time text gives no instant: ``no_time`` (null or empty), ``bad_format``
    or ``no_such_time`` (like 30 February); null for one that reads."""
    return (F.when(F.coalesce(text, F.lit("")) == "", F.lit("no_time"))
            .when(~text.rlike(TIME_PATTERN), F.lit("bad_format"))
            .when(epoch_seconds(text).isNull(), F.lit("no_such_time")))


def strict_int(text: Column) -> Column:
    """Integer value of a text: optional minus and ASCII digits after trimming
    spaces; anything else (empty, '100.0', 'NaN', overflow) gives null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def parse_access_log(lines: DataFrame, line_col: str = "line",
                     id_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Split ``ip,user_id,event_time,method,url`` lines into typed rows.

    A line is usable when it has at least five comma-separated fields, the
    third is one to eighteen ASCII digits (epoch seconds, kept as given even
    when it looks like milliseconds) and the fifth is not empty.  Nothing is
    trimmed and extra fields are ignored.
    """
    parts = F.split(F.col(line_col), ",", -1)
    staged = lines.select(
        F.col(id_col), F.col(line_col), parts.alias("_parts"),
    ).select(
        id_col, line_col,
        F.size("_parts").alias("_n"),
        _field(F.col("_parts"), 0).alias("ip"),
        _field(F.col("_parts"), 1).alias("user_id"),
        _field(F.col("_parts"), 2).alias("_time"),
        _field(F.col("_parts"), 3).alias("method"),
        _field(F.col("_parts"), 4).alias("url"),
    )
    reason = (F.when(F.col("_n") < 5, F.lit("too_few_fields"))
              .when(~F.col("_time").rlike(EPOCH_DIGITS_PATTERN), F.lit("bad_time"))
              .when(F.col("url") == "", F.lit("empty_url")))
    staged = staged.withColumn("_reason", reason)
    rows = staged.where(F.col("_reason").isNull()).select(
        id_col, "ip", "user_id", F.col("_time").cast("bigint").alias("event_time"),
        "method", "url")
    rejects = staged.where(F.col("_reason").isNotNull()).select(
        id_col, line_col, F.col("_reason").alias("reason"))
    return rows, rejects


def parse_behavior_lines(lines: DataFrame, line_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split ``user_id,item_id,category_id,behavior,timestamp`` lines.

    Numbers that do not read give a reject instead of a failed job.
    """
    parts = F.split(F.col(line_col), ",", -1)
    staged = lines.select(F.col(line_col), parts.alias("_p")).select(
        line_col,
        F.size("_p").alias("_n"),
        _field(F.col("_p"), 0).try_cast("bigint").alias("user_id"),
        _field(F.col("_p"), 1).try_cast("bigint").alias("item_id"),
        _field(F.col("_p"), 2).try_cast("bigint").alias("category_id"),
        _field(F.col("_p"), 3).alias("behavior"),
        _field(F.col("_p"), 4).try_cast("bigint").alias("ts"),
    )
    reason = (F.when(F.col("_n") < 5, F.lit("too_few_fields"))
              .when(F.col("user_id").isNull() | F.col("item_id").isNull()
                    | F.col("ts").isNull(), F.lit("bad_number")))
    staged = staged.withColumn("_reason", reason)
    rows = staged.where(F.col("_reason").isNull()).select(
        "user_id", "item_id", "category_id", "behavior", "ts")
    rejects = staged.where(F.col("_reason").isNotNull()).select(
        line_col, F.col("_reason").alias("reason"))
    return rows, rejects


def parse_logins(logins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type the login log.

    ``event_time`` is the time text in epoch seconds; an empty
    ``login_attempt`` becomes null and ``failed`` is true exactly for
    ``'FAILED'`` (case matters).  Rows whose time does not read are rejects,
    kept whole.
    """
    staged = logins.withColumn("event_time", epoch_seconds(F.col("time")))
    rows = staged.where(F.col("event_time").isNotNull()).select(
        "seq", "ip", "username", "operate_url", "event_time",
        F.nullif(F.col("login_attempt"), F.lit("")).alias("login_attempt"),
        F.coalesce(F.col("login_attempt") == "FAILED", F.lit(False)).alias("failed"),
    )
    rejects = staged.where(F.col("event_time").isNull()).drop("event_time") \
        .withColumn("reason", time_fault(F.col("time")))
    return rows, rejects


def parse_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type the order log: time text to epoch seconds, all else unchanged.

    Rows whose time does not read are rejects, kept whole.
    """
    staged = orders.withColumn("event_time", epoch_seconds(F.col("time")))
    rows = staged.where(F.col("event_time").isNotNull()).select(
        "seq", "order_id", "status", "event_time", "price")
    rejects = staged.where(F.col("event_time").isNull()).drop("event_time") \
        .withColumn("reason", time_fault(F.col("time")))
    return rows, rejects


def parse_log_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw ``lines (line_no, log, line)`` of the behavior, login and order files.

    ``usable`` tells whether a line has all its fields (``login_attempt`` may be
    missing) and they read: ids and behavior times as one to eighteen digits,
    other times in the log layout, prices as plain decimals.  Nothing is trimmed
    and extra fields are ignored.  Fields that do not read, and those of other
    logs, are null.  Columns of ``lines`` named in ``keep`` stay.
    """
    parts = F.split(F.col("line"), ",", -1)

    def field(log: str, name: str) -> Column:
        return F.when(F.col("log") == log, F.get("_parts", F.lit(LOG_FIELDS[log].index(name))))

    def digits(name: str) -> Column:
        text = field("behavior", name)
        return F.when(text.rlike(EPOCH_DIGITS_PATTERN), text.try_cast("bigint"))

    price = field("order", "price")
    typed = lines.select("line_no", "log", "line", *keep, parts.alias("_parts")).select(
        "line_no", "log", "line", *keep,
        F.coalesce(digits("time"), epoch_seconds(field("login", "time")),
                   epoch_seconds(field("order", "time"))).alias("event_time"),
        *(digits(name).alias(name) for name in ("user_id", "item_id", "category_id")),
        field("behavior", "behavior").alias("behavior"),
        *(field("login", name).alias(name) for name in ("ip", "username", "operate_url")),
        F.nullif(field("login", "login_attempt"), F.lit("")).alias("login_attempt"),
        *(field("order", name).alias(name) for name in ("order_id", "status")),
        F.when(price.rlike(PRICE_PATTERN), price.try_cast("double")).alias("price"))
    ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("category_id").isNotNull()
    usable = F.col("event_time").isNotNull() & (
        (F.col("log") == "login") | ((F.col("log") == "behavior") & ids)
        | ((F.col("log") == "order") & F.col("price").isNotNull()))
    return typed.withColumn("usable", F.coalesce(usable, F.lit(False)))
