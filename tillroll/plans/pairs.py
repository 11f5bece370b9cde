"""Members that occur together, such as the products of one order.

The input has one row per group: ``group``, its id, and ``members``, an array. Within a group, a
pair counts the entries of one member multiplied by the entries of the other, and null members pair
with nothing.

No single piece of work pairs more than about ``tile`` members with ``tile`` others. A group up to
that size is handled inside its row. A larger one is cut into tiles that are spread over the
cluster, unless the question can be answered without expanding it at all.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.plans.lookup import join_dimension
from tillroll.plans.ordered import RunningTotal, scan_in_order
from tillroll.plans.ranking import order_by_measure_desc, top_per_key
from tillroll.plans.sizes import get_shuffle_partitions
from tillroll.plans.totals import union_by_name
from tillroll.sources.scratch import materialize

TILE = 256

# As ``needed``: no number of large groups makes a pair of interest by itself.
NEVER = 2**62

# Whether ``a`` and ``b`` would be of interest if they shared so many groups.
PairPredicate = Callable[[Column], Column]

_OCCURRENCE = ["group", "a", "b", "times"]


def generate_member_pairs(groups: DataFrame, tile: int = TILE) -> DataFrame:
    """Every pair as rows of ``a < b`` and ``times``, with the group's other columns.

    Sum ``times`` at once, so that the rows are never shuffled whole.
    """
    in_large_groups = _generate_tiled_pairs(_explode_large_groups(groups, tile), tile)
    return _generate_pairs_in_row(groups, tile).unionByName(in_large_groups)


def generate_candidate_pairs(
    groups: DataFrame, needed: int | Column, tile: int = TILE
) -> DataFrame:
    """Rows of ``group``, ``a < b`` and ``times`` for every pair that may share ``needed`` groups.

    ``needed`` is one number, or an expression of ``member``. A pair that reaches the numbers of
    both its members is always returned, as is one that shares a group of at most ``tile`` members.
    A pair comes with all its groups or not at all.

    A pair that shares n groups shares one that is not among the n - 1 largest of either member.
    Each member therefore sets those groups aside, and they are only probed for pairs that showed
    up elsewhere. Crawlers' visits and wholesale orders are thus not expanded. This is prefix
    filtering (Chaudhuri, Ganti and Kaushik, 2006). ``groups`` is read several times.
    """
    paired, entries = _pairs_not_set_aside(groups, needed, tile)
    if entries is None:
        return paired
    candidates = _with_group_counts(paired.select("a", "b").distinct(), entries)
    return paired.unionByName(
        _probe_suffix_groups(materialize(candidates, "candidates"), entries)
    )


def count_candidate_pairs(
    groups: DataFrame,
    needed: int | Column,
    tile: int = TILE,
    qualifies: PairPredicate | None = None,
) -> DataFrame:
    """``a``, ``b`` and the exact ``count`` of the ``recurring_pairs``, each formed only once.

    With ``qualifies``, for groups without repeated members, a pair is dropped as soon as the most
    that it could still reach fails that test: before it is counted, and before it is probed.
    """
    paired, entries = _pairs_not_set_aside(groups, needed, tile)
    if qualifies is None:
        return _count_pairs(paired, entries)
    counts = _count_pairs(paired.filter(qualifies(lit(NEVER))), entries, qualifies)
    return counts.filter(qualifies(col("count")))


def get_top_partners(
    groups: DataFrame, eligible: DataFrame, limit: int, tile: int = TILE
) -> DataFrame:
    """Each ``member`` with its most frequent ``partner`` values, their ``count`` and ``rank``.

    Partners must be listed in ``eligible``, and ties go to the lower one. A pair that is not among
    the recurring pairs meets in a single large group. It can then only make the top if the partner
    is one of the first few of that group, so all its other pairs are never formed.
    """

    def best(pairs: DataFrame) -> DataFrame:
        return top_per_key(
            pairs, ["member"], order_by_measure_desc("count", "partner"), limit
        )

    paired, entries = _pairs_not_set_aside(groups, 2, tile)
    counts = symmetrize_pairs(_count_pairs(paired, entries), "member", "partner")
    recurring = best(join_dimension(counts, eligible, ["partner"], "semi"))
    if entries is None:
        return recurring

    partners = join_dimension(
        _alias_pair_side(entries, "partner"), eligible, ["partner"], "semi"
    )
    most_entries_first = order_by_measure_desc("partner_times", "partner")
    leaders = top_per_key(partners, ["group"], most_entries_first, limit + 1)
    met_once = (
        join_dimension(entries, leaders, ["group"])
        .filter(col("member") != col("partner"))
        .withColumn("count", col("times") * col("partner_times"))
    )
    candidates = union_by_name([recurring, met_once]).groupBy("member", "partner")
    return best(candidates.agg(F.max("count").alias("count")))


def symmetrize_pairs(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Each pair of ``a`` and ``b`` twice, once in each direction, under the two new names."""
    directions = array(
        struct(col("a").alias(first), col("b").alias(second)),
        struct(col("b").alias(first), col("a").alias(second)),
    )
    return pairs.select(inline(directions), *pairs.drop("a", "b").columns)


def _generate_pairs_in_row(groups: DataFrame, tile: int) -> DataFrame:
    others = groups.drop("members").columns
    small = groups.filter(size("members").between(2, tile))
    ordered = small.withColumn("members", sort_array("members"))
    heads = ordered.select("*", posexplode_outer("members").alias("at", "a"))
    followers = F.slice("members", col("at") + 2, tile)
    pairs = heads.select(*others, "a", explode(followers).alias("b"))
    return pairs.filter(col("a") < col("b")).withColumn("times", lit(1).cast("long"))


def _explode_large_groups(groups: DataFrame, tile: int) -> DataFrame:
    """One row per large group and ``member``, with the group's ``size`` and how many ``times``."""
    large = groups.withColumn("size", size("members")).filter(col("size") > tile)
    entries = large.withColumn("member", explode("members")).drop("members")
    present = entries.filter(col("member").isNotNull())
    return present.groupBy(*entries.columns).agg(count("*").alias("times"))


def _alias_pair_side(entries: DataFrame, side: str) -> DataFrame:
    return entries.select("group", "member", "times").toDF(
        "group", side, f"{side}_times"
    )


def _generate_tiled_pairs(entries: DataFrame, tile: int) -> DataFrame:
    """Pair a group's entries on a grid: a member has its own row as ``a`` and column as ``b``."""
    others = entries.drop("member", "times", "size").columns
    lanes = ceil(col("size") / tile)
    own_lane = pmod(xxhash64("member"), lanes)
    every_lane = explode(sequence(lit(0).cast("long"), lanes - 1))
    # Few bytes grow into many rows here, so neither coalescing nor a broadcast may go by size.
    spread = entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "group", "member"
    )
    firsts = spread.select(
        *others,
        col("member").alias("a"),
        col("times").alias("a_times"),
        own_lane.alias("row"),
        every_lane.alias("column"),
    )
    seconds = spread.select(
        "group",
        col("member").alias("b"),
        col("times").alias("b_times"),
        own_lane.alias("column"),
        every_lane.alias("row"),
    )
    tiles = firsts.join(seconds.hint("merge"), ["row", "column", "group"])
    times = col("a_times") * col("b_times")
    return tiles.filter(col("a") < col("b")).select(
        *others, "a", "b", times.alias("times")
    )


def _pairs_not_set_aside(
    groups: DataFrame, needed: int | Column, tile: int
) -> tuple[DataFrame, DataFrame | None]:
    """Those pairs, and the marked entries of the large groups if there are any."""
    in_small_groups = _generate_pairs_in_row(groups, tile).select(_OCCURRENCE)
    if groups.filter(size("members") > tile).isEmpty():
        return in_small_groups, None
    entries = _explode_large_groups(groups.select("group", "members"), tile)
    entries = materialize(_flag_suffix_entries(entries, needed), "large-groups")
    in_large_groups = _generate_tiled_pairs(entries.filter(~col("aside")), tile).select(
        _OCCURRENCE
    )
    return in_small_groups.unionByName(in_large_groups), entries


def _flag_suffix_entries(entries: DataFrame, needed: int | Column) -> DataFrame:
    entries = materialize(entries, "large-groups")
    ranked = scan_in_order(
        entries.withColumns({"smallness": -col("size"), "one": lit(1)}),
        keys=["member"],
        order=["smallness", "group"],
        scans={"rank": RunningTotal("one")},
    )
    return ranked.select(*entries.columns, (col("rank") < needed).alias("aside"))


def _with_group_counts(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Add how many ``large`` groups each side of a pair is in, and how many it set ``aside``."""
    reserves = entries.groupBy("member").agg(count("*"), count_if("aside"))
    for side in ("a", "b"):
        names = [f"{side}_large", f"{side}_aside"]
        pairs = join_dimension(
            pairs, reserves.toDF(side, *names), [side], "left"
        ).fillna(0, names)
    return pairs


def _max_remaining_overlap() -> Column:
    """All members rank groups alike, so the groups not yet counted are all set aside by one."""
    return least("a_large", "b_large", greatest("a_aside", "b_aside"))


def _probe_suffix_groups(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """The groups that hold a pair ``_with_reserves`` and that either member has set aside.

    The member with fewer large groups lists them, so a best seller costs no more than its partner.
    """
    a = col("a")
    b = col("b")
    a_lists = col("a_large") <= col("b_large")
    probes = candidates.filter(_max_remaining_overlap() > 0).select(
        a,
        b,
        when(a_lists, a).otherwise(b).alias("member"),
        when(a_lists, b).otherwise(a).alias("other"),
    )
    own = entries.select("group", "member", "times", "aside")
    others = own.toDF("group", "other", "other_times", "other_aside")
    found = join_dimension(
        join_dimension(probes, own, ["member"]), others, ["group", "other"]
    )
    found = found.filter(col("aside") | col("other_aside"))
    return found.withColumn("times", col("times") * col("other_times")).select(
        _OCCURRENCE
    )


def _count_pairs(
    paired: DataFrame, entries: DataFrame | None, qualifies: PairPredicate | None = None
) -> DataFrame:
    counts = paired.groupBy("a", "b").agg(F.sum("times").alias("count"))
    if entries is None:
        return counts
    counts = _with_group_counts(counts, entries)
    if qualifies is not None:
        counts = counts.filter(qualifies(col("count") + _max_remaining_overlap()))
    counts = materialize(counts, "candidates")
    more = (
        _probe_suffix_groups(counts, entries)
        .groupBy("a", "b")
        .agg(F.sum("times").alias("more"))
    )
    total = col("count") + zeroifnull("more")
    return counts.join(more, ["a", "b"], "left").select("a", "b", total.alias("count"))
