"""Small document tables with odd rows, made up for the tests."""

import random

SCHEMA = "doc_id long, text string, source string, root string, count string, shard string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6))) for _ in range(n))


def odd_docs(spark, extra=()):
    """Null ids and texts, repeated rows, an empty, a blank and a long text, clashing columns."""
    rng = random.Random(3)
    long = words(rng, 9000)
    some = [(i, words(rng, rng.randint(1, 60))) for i in range(20)]
    rows = [*some, some[3], some[3], (40, some[5][1]), (41, some[5][1]), (50, None), (51, ""), (52, " \n\t "),
            (None, "null id here"), (None, None), (None, "null id here"), (60, long), (61, long + " end"),
            *extra]
    return spark.createDataFrame([(i, t, "s", "r", "c", "h") for i, t in rows], SCHEMA), rows


def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
