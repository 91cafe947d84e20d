"""Set-membership operators over ``(entity, member)`` rows.

Each entity's members form a set; these operators compare those sets with a
list of values or with an anchor entity's set, and return entity keys.  All
of them are grouped aggregates (partial aggregation before the shuffle) or
semi joins, so no entity's members are ever paired with another's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def having_all(df: DataFrame, entity: str, member: str, values) -> DataFrame:
    """Entities that have every one of ``values`` among their members.

    Distinct members are counted, so repeated rows do not make up for a
    missing value.
    """
    wanted = sorted(set(values))
    return (df.where(F.col(member).isin(wanted) & F.col(entity).isNotNull())
              .groupBy(entity).agg(F.count_distinct(member).alias("_n"))
              .where(F.col("_n") == len(wanted)).select(entity))


def having_except(df: DataFrame, entity: str, member: str, has, lacks) -> DataFrame:
    """Entities with member ``has`` and without member ``lacks``."""
    return (df.where(F.col(member).isin(has, lacks) & F.col(entity).isNotNull())
              .groupBy(entity)
              .agg(F.bool_or(F.col(member) == has).alias("_has"),
                   F.bool_or(F.col(member) == lacks).alias("_lacks"))
              .where(F.col("_has") & ~F.col("_lacks")).select(entity))


def members_in_universe(df: DataFrame, entity: str, member: str,
                        universe: DataFrame, universe_col: str) -> DataFrame:
    """Per entity, the number of its distinct members that are in ``universe``."""
    known = universe.select(F.col(universe_col).alias(member)).distinct()
    return (df.where(F.col(entity).isNotNull())
              .join(known, member, "left_semi")
              .groupBy(entity).agg(F.count_distinct(member).alias("members")))


def anchor_members(df: DataFrame, entity: str, member: str, anchor) -> DataFrame:
    """The distinct members of the anchor entity."""
    return df.where(F.col(entity) == anchor).select(member).distinct()


def overlapping(df: DataFrame, entity: str, member: str, anchor) -> DataFrame:
    """Entities other than ``anchor`` sharing at least one member with it."""
    mine = anchor_members(df, entity, member, anchor)
    return (df.where(F.col(entity).isNotNull() & (F.col(entity) != anchor))
              .join(mine, member, "left_semi").select(entity).distinct())


def member_sets(df: DataFrame, entity: str, member: str, name: str = "members") -> DataFrame:
    """Each entity's sorted array of distinct members (bounded by the member
    catalog, never by the number of rows)."""
    return (df.where(F.col(entity).isNotNull()).select(entity, member).distinct()
              .groupBy(entity).agg(F.sort_array(F.collect_list(member)).alias(name)))


def same_set(df: DataFrame, entity: str, member: str, anchor) -> DataFrame:
    """Entities other than ``anchor`` whose member set equals the anchor's.

    Empty when the anchor has no members; entities without rows never match.
    """
    sets = member_sets(df, entity, member, "_set")
    target = sets.where(F.col(entity) == anchor).select(F.col("_set"))
    return (sets.where(F.col(entity) != anchor)
                .join(F.broadcast(target), "_set", "left_semi").select(entity))


def signature(df: DataFrame, entity: str, member: str, sep: str = ",",
              name: str = "courses") -> DataFrame:
    """Each entity's distinct members, sorted in byte order and joined by ``sep``."""
    sets = member_sets(df, entity, member, "_set")
    return sets.select(entity, F.array_join("_set", sep).alias(name))
