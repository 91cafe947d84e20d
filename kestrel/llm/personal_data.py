"""Find personal data in texts: patterns propose, checksums confirm, context decides.

Every kind has a pattern, a check of what matched and a score.  Matches that
fail their check are dropped.  Words nearby that name the kind raise the score
of a match; kinds that look like many other things start below the threshold
and are reported only in such company.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table

THRESHOLD = 0.5
CONTEXT = 0.3                   # what a word nearby adds
REACH = 40                      # code points on either side of a match in which words count
# Length of an account number by the country code that it begins with.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                for length, codes in IBAN_LENGTHS.items())


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _is_iban(match: Column) -> Column:
    """Mod-97: the first four characters go last, letters count from 10."""
    bare = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(bare, 5, 34), F.substring(bare, 1, 4))

    def digit(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.array_remove(F.split(moved, ""), ""), F.lit(0), digit) == 1


class Kind(NamedTuple):
    name: str
    pattern: str
    likely: str                 # a text without this holds no match
    check: Callable[[Column], Column]
    score: float
    context: str                # words that name the kind


# A run of characters that a match may begin with is tried once, at its start or
# where the last match ended; what follows is possessive.  Both save the search
# from going over long runs again and again, and change no match.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+", r"[0-9]\.[0-9]", _is_ip, 0.6,
         r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){11}", _is_card, 0.7,
         "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.7,
         "phone|tel|call|mobile|fax"),
    Kind("iban", rf"\b(?:{IBAN})\b", r"\b[A-Z]{2}[0-9]{2}", _is_iban, 0.9,
         "iban|account|bank"),
    Kind("local_phone", r"(?<![0-9+-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
         r"[0-9]{3}[\x20.-][0-9]{4}", lambda m: F.lit(True), 0.3, "phone|tel|call|mobile|fax"),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]-[0-9]{2}-[0-9]",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, r"\bssn\b|social security"),
)
SPAN = "array<struct<start:int,kind:string,end:int,score:double>>"


def _matches(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind.  What lies between the matches gives their places."""
    between = F.split(text, kind.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,match:string>>").alias("out"))
    placed = F.aggregate(
        F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("gap"), found.alias("match")), empty,
        lambda a, x: F.struct(
            (a["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
            F.concat(a["out"], F.array(F.struct((a["at"] + F.length(x["gap"])).alias("start"),
                                                x["match"].alias("match")))).alias("out")),
        lambda a: a["out"])

    def scored(m: Column) -> Column:
        before = F.substring(text, F.greatest(m["start"] - REACH, F.lit(0)) + 1, F.least(m["start"], F.lit(REACH)))
        after = F.substring(text, m["start"] + F.length(m["match"]) + 1, F.lit(REACH))
        near = F.lower(F.concat_ws("\n", before, after)).rlike(kind.context)
        return F.struct(m["start"].alias("start"), F.lit(kind.name).alias("kind"),
                        (m["start"] + F.length(m["match"])).alias("end"),
                        F.least(F.lit(1.0), kind.score + F.when(near, CONTEXT).otherwise(0.0)).alias("score"))

    spans = F.transform(F.filter(placed, lambda m: kind.check(m["match"])), scored)
    likely = F.contains(text, F.lit("@")) if kind.likely == "@" else text.rlike(kind.likely)
    return F.when(likely, spans).otherwise(F.array()).cast(SPAN)


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``personal_data``: spans of code points with kind and score.

    Spans come by start, then in the order of ``KINDS``; ends are exclusive.
    A null or empty text has none.  A column of the result's name is replaced,
    all others stay.  Each row stands by itself, so no value is a hot key.
    """
    text = F.coalesce("text", F.lit(""))
    every = F.concat(*(_matches(text, kind) for kind in KINDS))
    order = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k.name, i)))
    ranked = F.array_sort(F.transform(
        F.filter(every, lambda s: s["score"] >= threshold),
        lambda s: F.struct(s["start"].alias("start"), F.element_at(order, s["kind"]).alias("rank"), s.alias("span"))))
    return docs.withColumn("personal_data", F.transform(ranked, lambda r: r["span"]))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    base = ["email", "ip", "card", "phone"]
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(spans).alias("spans"))
