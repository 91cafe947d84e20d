"""Allow or block URLs by rules and, where none fits, by a linear classifier.

The classifier is a logistic regression on hashed character n-grams of host
and path.  It is fitted on a small table of labelled URLs; scoring a URL adds
up the weights of its n-grams in SQL.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table

SIZE = 32768                    # hash buckets of the classifier
GRAMS = (3, 4, 5)
BLOCK_AT = 0.6                  # chance from which a URL without a rule is blocked

# Verdict, host and path of each rule.  A rule holds for the host and all its subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Hosts and paths by label: invented ones, after the names that such sites tend to have.
BLOCKED = """
casino-royal.example.org/play cheap-pills.example.net/buy poker-win.example.org/bonus
spam-links.example.net/page free-viagra.example.org/order payday-loans.example.net/apply
link-farm.example.org/list xxx-video.example.net/watch replica-watches.example.org/sale
win-money.example.net/now slots-casino.example.org/free seo-spam.example.net/links
cheap-meds.example.org/pharmacy adult-cams.example.net/live bet-win.example.org/odds
content-farm.example.net/article pills-online.example.org/discount casino-bonus.example.net/en/1
cheap-loans.example.org/en/20 spam-mail.example.net/de/7 www.online-casino.example.org/en/12
www.cheap-replica.example.net/en/431 m.pills-shop.example.org/fr/90 ad-farm.example.net/es/5
crypto-win.example.org/en/3 fake-news-farm.example.net/en/88 hot-adult.example.org/en/62
adult-chat.example.org/fr/8 www.adult-films.example.net/en/77 free-bet-tips.example.org/en/6
best-bets.example.net/en/19 blog.casino-tips.example.net/en/14 free-spins-win.example.org/de/51 buy-followers.example.net/en/9
"""
ALLOWED = """
www.library.example.org/catalogue news.example.net/world blog.gardening.example.org/roses
docs.python.example.net/tutorial museum.example.org/visit www.university.example.net/courses
weather.example.org/today recipes.example.net/bread www.cityhall.example.org/services
m.trains.example.net/timetable history.example.org/rome science.example.net/physics
www.theatre.example.org/en/12 blog.northern.example.net/en/431 m.other.example.org/fr/90
thinking.example.net/es/5 mountain.example.org/en/3 www.hospital.example.net/en/88
blog.teacher.example.org/en/62 encyclopedia.example.net/en/14 forum.sailing.example.org/de/51
www.bakery.example.net/en/9 m.bridge.example.org/en/1 painting.example.net/en/20
blog.weather.example.org/de/7 www.the-herald.example.net/en/825 station.example.org/fr/17
northshore.example.org/en/6 www.earthwatch.example.net/en/77 monthly.example.org/fr/8 blog.lighthouse.example.net/es/19
kitchen.example.net/de/301 www.there.example.org/en/471 m.another.example.net/en/25
"""


class Classifier(NamedTuple):
    intercept: float
    weights: list


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in ASCII lower case, and path; both empty where there is no ``://``."""
    text, parts = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(text, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, parts, 2)


def gram_buckets(host: Column, path: Column) -> Column:
    """Distinct hash buckets of the n-grams of host and path, told apart by a prefix."""
    def grams(kind: str, text: Column, n: int) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.pmod(
            F.xxhash64(F.lit(kind), F.substring(padded, i, F.lit(n))), F.lit(SIZE)).cast("int"))

    return F.array_distinct(F.concat(*(grams(kind, text, n) for kind, text in (("host", host), ("path", path))
                                       for n in GRAMS)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table: ``url, blocked``."""
    rows = [(f"https://{u}", float(label)) for label, urls in enumerate((ALLOWED, BLOCKED)) for u in urls.split()]
    return spark.createDataFrame(rows, "url string, blocked double")


def fit(labelled: DataFrame) -> Classifier:
    """Fit on ``labelled (url, blocked)``, a small table with both labels."""
    buckets = gram_buckets(*host_and_path(F.col("url")))
    rows = [(r.blocked, Vectors.sparse(SIZE, sorted(r.buckets), [1.0] * len(r.buckets)))
            for r in labelled.select("blocked", buckets.alias("buckets")).collect()]
    features = labelled.sparkSession.createDataFrame(rows, ["blocked", "features"]).coalesce(1).cache()
    model = LogisticRegression(labelCol="blocked", regParam=0.01, maxIter=30, standardization=False).fit(features)
    features.unpersist()
    return Classifier(float(model.intercept), [float(w) for w in model.coefficients.toArray()])


def blocked_chance(host: Column, path: Column, model: Classifier) -> Column:
    """Probability that the URL belongs to a blocked site."""
    weights = F.split(F.lit(",".join(map(repr, model.weights))), ",").cast("array<double>")
    total = F.aggregate(gram_buckets(host, path), F.lit(model.intercept),
                        lambda s, i: s + F.get(weights, i))
    return 1 / (1 + F.exp(-total))


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, model: Classifier, rules=RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_chance``.

    Columns of these names are replaced, all others stay.  A null URL or one
    without ``://`` has an empty host and path, fits no rule and is judged by
    the classifier.  Each row is judged by itself, so repeated rows agree.
    """
    names = ["host", "path", "rule", "verdict", "blocked_chance"]
    host, path = host_and_path(F.col("url"))
    parts = pages.withColumns({"host": host, "path": path})
    judged = parts.withColumns({"_rule": rule_for(F.col("host"), F.col("path"), rules),
                                "blocked_chance": blocked_chance(F.col("host"), F.col("path"), model)})
    verdict = F.coalesce("_rule.verdict", F.when(F.col("blocked_chance") >= BLOCK_AT, "block").otherwise("allow"))
    others = [F.col(f"`{c}`") for c in pages.columns if c not in names]
    return judged.select(*others, "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"),
                         "blocked_chance")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, fit(labelled_urls(spark))).select(
        "page_id", "host", "path", "rule", "verdict", "blocked_chance")
