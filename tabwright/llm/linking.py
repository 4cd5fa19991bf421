"""Links between similar sets that share an inverted list, without comparing all members of a list."""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.components import connected_components
from tabwright.llm.staging import staged

#: Members of a component that are compared at once.
BLOCK_DOCUMENTS = 32
#: Families of one list, and members of a component, whose meetings are gathered in one row.
LISTED_FAMILIES = 200
#: Allowance for the rounding of distances.
ROUNDING = 1e-6


def _hubs(postings: DataFrame, similarity: float) -> DataFrame:
    """``(value, n, hub)``: the most typical document of comparable size in the list.

    Near copies of one text differ from each other more than from the text itself, which is the most typical.
    """
    best = F.max(F.struct("typical", "rep"))
    sizes = postings.groupBy("value", "n").agg(best.alias("best")).withColumn("log_n", F.round(F.ln("n") * 1_000_000).cast("long"))
    reach = 2 - round(log(similarity) * 1_000_000)
    near = Window.partitionBy("value").orderBy("log_n").rangeBetween(-reach, reach)
    return sizes.select("value", "n", F.max("best").over(near)["rep"].alias("hub"))


def _remaining_links(
    postings: DataFrame, groups: DataFrame, hubs: DataFrame, full: Callable[[DataFrame], DataFrame], similarity: float,
    as_set: Callable[[Column], Column],
) -> DataFrame:
    """Links between components that share an inverted list, as ``(a, b)`` pairs of component ids.

    A document outside its hub's component still belongs to the hub's family. Components meet families
    in blocks, so the rows between them grow with the number of blocks and not with that of pairs.
    """
    known = groups.withColumnRenamed("node", "rep")
    size = known.groupBy("component").agg(F.count("*").alias("size"))
    above = hubs.groupBy(F.col("b").alias("rep")).agg(F.min("a").alias("hub"))
    above = above.join(known.toDF("hub", "family"), "hub", "left").select("rep", F.coalesce("family", "hub").alias("family"))
    reps = postings.select("rep", "n", "typical").distinct().join(known.join(size, "component"), "rep", "left").join(above, "rep", "left")
    own = F.coalesce("component", "rep")
    rank = F.struct(F.coalesce("size", F.lit(1)).alias("size"), own.alias("component"))
    family = F.when(F.col("component").isNull(), F.coalesce("family", "rep")).otherwise(own)
    reps = staged(reps.select("rep", "n", "typical", rank.alias("rank"), family.alias("family")), "placed")

    # Where a family is a hub and one other document, the two have already been compared.
    alone = (F.count("*") == 2) & F.max(F.col("rep") == F.col("family"))
    tops = reps.groupBy("family").agg(F.max("rank").alias("top"), alone.alias("alone")).where("not alone")
    at_home = reps.select("rank", "family").distinct().join(tops, "family").where("rank < top").select("rank", "family")
    placed = postings.select("value", "rep").join(reps.drop("typical"), "rep")
    span = [F.min("n").alias("low"), F.max("n").alias("high")]
    families = placed.groupBy("value", "family").agg(F.max("rank").alias("top"), *span).toDF("value", "family", "top", "from", "to")
    # A list holds its families in arrays, so that a guest meets them in few rows, however many there are,
    # and a family that it finds in many lists is counted once.
    several = families.groupBy("value").agg(F.ceil(F.count("*") / LISTED_FAMILIES).alias("chunks"), F.count("*").alias("families")).where("families > 1")
    chunk = F.pmod(F.xxhash64("family"), F.col("chunks"))
    listed = families.join(several, "value").groupBy("value", chunk).agg(F.collect_list(F.struct("family", "top", "from", "to")).alias("others"))
    guests = placed.groupBy("value", "rank", F.col("family").alias("home")).agg(*span).join(listed.select("value", "others"), "value")

    def comparable(other: Column) -> Column:
        sizes = (F.col("high") >= other["from"] * similarity) & (other["to"] >= F.col("low") * similarity)
        return (other["family"] != F.col("home")) & (F.col("rank") < other["top"]) & sizes

    met = F.transform(F.filter("others", comparable), lambda other: other["family"])
    share = F.pmod(F.xxhash64("value"), F.ceil(F.col("rank.size") / LISTED_FAMILIES))
    met = guests.select("rank", share.alias("share"), met.alias("met")).where(F.size("met") > 0).groupBy("rank", "share")
    met = met.agg(F.array_distinct(F.flatten(F.collect_list("met"))).alias("met")).select("rank", F.explode("met").alias("family"))
    pairs = staged(met.unionAll(at_home).distinct(), "apart")
    wanted = reps.join(pairs.select("rank").distinct(), "rank", "left_semi").unionByName(
        reps.join(pairs.select("family").distinct(), "family", "left_semi")
    )
    wanted = wanted.distinct()
    members = staged(wanted.join(full(wanted.select(F.col("rep").alias("id"))).withColumnRenamed("id", "rep"), "rep"), "sets")

    visitors, settled = _within_reach(members, pairs, similarity, as_set)
    sizes = settled.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).alias("block")
    blocked = settled.join(visitors.select("family").distinct(), "family", "left_semi").join(members.select("family", "rep", "n", "full"), ["family", "rep"])
    blocked = blocked.join(sizes, "family").groupBy("family", block).agg(F.collect_list(F.struct("rank", "apart", "n", "full")).alias("others"))
    # Behind the grouping, each set is worked out once for all its visitors.
    blocked = blocked.withColumn("others", F.transform("others", lambda other: other.withField("full", as_set(other["full"]))))

    def comparable_member(other: Column) -> Column:
        low, high = F.least("n", other["n"]), F.greatest("n", other["n"])
        near = F.abs(F.col("apart") - other["apart"]) <= 1 - similarity + ROUNDING
        return (other["rank"] > F.col("rank")) & (low >= high * similarity) & near

    turns = visitors.join(sizes, "family").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    meeting = turns.join(members.select("rep", "n", "full"), "rep").join(blocked.select("family", "block", "others"), ["family", "block"])
    meeting = meeting.withColumn("others", F.filter("others", comparable_member)).where(F.size("others") > 0)
    # Inside a function of an array's element the visitor's set is a value, which is not worked out for each other member.
    linked = F.transform(
        F.array(as_set(F.col("full"))),
        lambda own: F.filter("others", lambda other: similar_sets(own, other["full"], F.col("n") + other["n"], similarity)),
    )[0]
    found = meeting.select(F.col("rank.component").alias("a"), F.transform(linked, lambda other: other["rank"]["component"]).alias("found"))
    return found.select("a", F.explode("found").alias("b")).distinct()


def _within_reach(
    members: DataFrame, pairs: DataFrame, similarity: float, as_set: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """The members that may be similar to one of a family they have to meet, and all members in their own family.

    Both have ``(rep, rank, family, apart)``, where ``apart`` is the Jaccard distance from the family's
    centre. That distance is a metric: two sets are at least as far apart as their distances from
    the centre differ. One comparison so settles most meetings of a member with a whole family.
    """
    centres = members.groupBy("family").agg(F.max_by(F.struct("n", "full"), F.struct("typical", "rep")).alias("c"))
    centres = staged(centres.select("family", F.col("c.n").alias("centre_n"), F.col("c.full").alias("centre")), "centres")
    # Ahead of the joins, each centre's set is worked out once for all members and guests.
    centres = centres.withColumn("centre", as_set(F.col("centre")))
    shared = F.size(F.array_intersect(as_set(F.col("full")), F.col("centre")))
    both = F.col("n") + F.col("centre_n")
    apart = (2 - both / (both - shared)).alias("apart")
    settled = staged(members.join(centres, "family").select("rep", "rank", "family", apart), "settled")
    reach = settled.groupBy("family").agg((F.max("apart") + 1 - similarity + ROUNDING).alias("reach"))
    # Most members meet their own family, and their distance from its centre is known.
    at_home = settled.join(pairs, ["rank", "family"]).select("rep", "rank", "family", "apart")
    away = pairs.join(members.select("rank", "rep", "n", "full", F.col("family").alias("home")), "rank").where("family <> home")
    guests = at_home.unionAll(away.join(centres, "family").select("rep", "rank", "family", apart))
    return staged(guests.join(reach, "family").where("apart <= reach").drop("reach"), "visitors"), settled


def similar_sets(one: Column, other: Column, sizes: Column, similarity: float) -> Column:
    """Whether two arrays of distinct values, whose sizes sum up to ``sizes``, have the given Jaccard similarity.

    Each array stands here once, so that one which is worked out on the spot is worked out once.
    """
    percent = round(similarity * 100)
    return F.size(F.array_intersect(one, other)).cast("long") * (100 + percent) >= sizes * percent


def link_lists(
    postings: DataFrame, full: Callable[[DataFrame], DataFrame], similarity: float, linked: Callable[[DataFrame], DataFrame],
    likely: Callable[[DataFrame], DataFrame] | None = None, as_set: Callable[[Column], Column] = lambda full: full,
) -> DataFrame:
    """``(rep, component)`` of every set that is linked with another one of Jaccard similarity or more.

    ``postings`` has ``(value, rep, n, typical)``: the lists, their members, the members' set sizes and
    how typical they are. ``full`` returns ``(id, full)``, the whole sets of a table of ids, and
    ``linked`` the similar ones of a table of pairs ``(a, b)``. ``likely`` may drop pairs beforehand
    that cannot be similar. Where a set takes much more room than what it is made of, ``full`` may
    return the latter and ``as_set`` turn it into the array of distinct values where two sets meet.

    Every member is first compared with the most typical one of each of its lists, which joins large
    groups of near copies by few comparisons. Components that still share a list are then compared
    member by member, so no link between two of them is missed.
    """
    first = postings.join(_hubs(postings, similarity), ["value", "n"]).where("rep <> hub")
    first = staged(first.select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct(), "hubs")
    near = staged(likely(first), "pairs") if likely else first
    links = staged(linked(near), "links")
    groups = staged(connected_components(links), "components")

    more = staged(_remaining_links(postings, groups, first, full, similarity, as_set), "links")
    merged = staged(connected_components(more), "components").toDF("component", "above")
    everyone = groups.unionAll(merged.join(groups, "component", "left_anti").select(F.col("component").alias("node"), "component"))
    placed = everyone.join(merged, "component", "left")
    return placed.select(F.col("node").alias("rep"), F.coalesce("above", "component").alias("component"))
