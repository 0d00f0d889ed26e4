"""Comparing the members of large groups with a few of their own before pairing the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Flips of a hash's first three bits: the smallest member after each is another leader.
_FLIPS = [k << 61 for k in range(-4, 4) if k]
#: Groups of a member by which pairs are told that share many groups.
FIRST_GROUPS = 8


def shared_groups(members: DataFrame, group: str, member: str) -> DataFrame:
    """The ``members`` of each ``group`` that has at least two. They are shuffled once, though most groups have only one."""
    of_group = Window.partitionBy(group)
    ends = members.withColumns({"low": F.min(member).over(of_group), "high": F.max(member).over(of_group)})
    return ends.where("low != high").drop("low", "high")


def first_groups(members: DataFrame, group: str, member: str, place: str, kind: str) -> DataFrame:
    """The first ``FIRST_GROUPS`` groups of each ``member`` by ``place``, as ``firsts``, for each ``kind`` of group.

    Two members that share many groups would be paired in each. :func:`is_first` picks one of these.
    """
    groups = F.array_sort(F.collect_list(F.struct(place, group)))
    return members.groupBy(member, kind).agg(F.slice(groups, 1, FIRST_GROUPS)[group].alias("firsts"))


def is_first(group: str, firsts_a: str, firsts_b: str) -> Column:
    """Whether ``group`` may be the first of its kind that two members share, by their ``firsts``.

    That is certain where their ``firsts`` have a group in common, as any earlier one would be in both, too.
    Where they have none, each shared group may be the first.
    """
    return F.coalesce(F.get(F.array_intersect(firsts_a, firsts_b), F.lit(0)), F.col(group)) == F.col(group)


def with_leaders(members: DataFrame, group: str, member: str, place: str | None = None) -> DataFrame:
    """``members`` of each ``group`` that has at least two, beside the group's ``leaders``.

    ``member`` is a 64-bit hash, so the leaders, nine at most, are a random choice, and groups
    with mostly the same members have mostly the same leaders. They are found by aggregates that
    combine before the shuffle, so no task has to hold a group.

    Of groups with exactly the same members only one is returned, as the others lead to the same
    pairs: the one that comes first by ``place``, the group's place among those of a member, which
    must follow one order for all members.
    """
    places = F.sum(F.col(place) if place else F.lit(0)).alias("places")  # least for the group that comes first for each member
    picked = [F.min(F.col(member).bitwiseXOR(F.lit(flip))).alias(f"pick{k}") for k, flip in enumerate(_FLIPS)]
    # Sums of hashes tell sets of members apart; 31 bits of each can't overflow the sum.
    marks = [F.sum(F.shiftrightunsigned(F.xxhash64(member, F.lit(k)), 33)).alias(f"mark{k}") for k in range(2)]
    ends = [F.min(member).alias("low"), F.max(member).alias("high"), F.count("*").alias("size")]
    groups = members.groupBy(group).agg(*ends, places, *picked, *marks).where("low != high")
    leaders = F.array_distinct(F.array("low", "high", *[F.col(f"pick{k}").bitwiseXOR(F.lit(flip)) for k, flip in enumerate(_FLIPS)]))
    same = groups.groupBy("low", "high", "size", "mark0", "mark1")
    kept = same.agg(F.min(F.struct("places", group, leaders.alias("leaders"))).alias("kept"))
    return members.join(kept.select(f"kept.{group}", "kept.leaders"), group)


def leader_pairs(members: DataFrame, member: str) -> DataFrame:
    """The distinct pairs (a < b) of a member and one of its group's ``leaders``."""
    pairs = members.select(member, F.explode("leaders").alias("leader")).where(F.col(member) != F.col("leader"))
    return pairs.select(F.least(member, "leader").alias("a"), F.greatest(member, "leader").alias("b")).distinct()
