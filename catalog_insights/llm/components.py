"""Connected groups of nodes, and similarity groups from shared tokens.

Near-duplicate detection yields nodes (documents, lines) that share tokens.
``similarity_groups`` finds the groups that verified links connect, without
listing all pairs of a large group: every node is compared with one leading node
of its tokens, and what did not join then with another one, as long as a turn still
joins a tenth of what the first one did; after that all pairs from different groups are compared.
No link is lost, since two nodes of one group are connected already.

Nodes that share a passage share all of its tokens.  ``merged_tokens`` makes one token of those
that the same nodes hold, so that two nodes meet once for a passage, however long it is.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_insights.llm.workspace import cut_lineage


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every node of the links ``a, b``; the group is its smallest node.

    Every round hangs each node's larger neighbours, then its smaller ones, on
    its smallest neighbour (Kiveris et al., "Connected Components in MapReduce
    and Beyond"); the links end as stars after about log(n) rounds.  A round
    only aggregates and joins by node.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = cut_lineage(links.where("a != b").select(larger.alias("a"), smaller.alias("b")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (
            edges.join(least, "a")
            .select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
            .select("e.a", F.col("e.m").alias("b"))
            .where("a != b")
            .distinct()
        )
        edges = cut_lineage(edges)
        before, state = state, _state(edges)
        if state == before:
            break
    own = F.struct(F.col("b").alias("node"), F.col("b").alias("group"))
    star = F.struct(F.col("a").alias("node"), F.col("b").alias("group"))
    return cut_lineage(edges.select(F.explode(F.array(star, own)).alias("s")).select("s.*").distinct())


def merged_tokens(tokens: DataFrame) -> DataFrame:
    """``node, token, times, weight`` from distinct ``node, token`` rows, without tokens of a single node.

    Tokens of exactly the same nodes become one, and ``times`` tells how many they were.  ``weight``
    is the number of holders of all of a node's tokens.  Should two sets of nodes ever get the same hash, their
    nodes only meet needlessly.
    """
    token = Window.partitionBy("token")
    return (
        tokens.withColumn("holders", F.count("*").over(token))
        .where("holders > 1")
        .select("node", "holders", F.xxhash64("holders", F.bit_xor(F.xxhash64("node")).over(token)).alias("token"))
        .repartition("node")
        .groupBy("node", "token")
        .agg(F.count("*").alias("times"), F.sum("holders").alias("holders"))
        .select("node", "token", "times", F.sum("holders").over(Window.partitionBy("node")).alias("weight"))
    )


def _with_leader(postings: DataFrame, needed: Callable[[Column, Column], Column], turn: int) -> DataFrame:
    """For each group the pair ``a, b`` that shares most, of a node in it and a leading node in the group ``top``.

    A token's leading node is the one of most ``weight``; after the first turn only a quarter of
    the nodes, another one each time, goes before the others.
    """
    drawn = F.xxhash64("item.node", F.lit(turn))
    rank = F.struct((drawn % 4 == 0) | F.lit(turn == 0), "weight", drawn)
    lead = F.max(F.struct(rank.alias("rank"), "item", "group", "times")).over(Window.partitionBy("token"))
    return (
        postings.withColumn("lead", lead)
        .where("group != lead.group")
        .select(
            "group", F.col("item.node").alias("a"), F.col("lead.item.node").alias("b"), F.col("lead.group").alias("top"),
            needed(F.col("item"), F.col("lead.item")).alias("needed"), F.greatest("times", "lead.times").alias("times"),
        )
        .where("needed is not null")
        .groupBy("group", "a", "b", "top", "needed")
        .agg(F.sum("times").alias("shared"))
        .where("shared >= needed")
        .groupBy("group")
        .agg(F.max(F.struct("shared", "a", "b", "top")).alias("best"))
        .select("group", "best.a", "best.b", "best.top")
    )


def _still_apart(postings: DataFrame, joined: DataFrame) -> DataFrame:
    """The postings of those tokens that several groups hold, once each ``group`` of ``joined`` belongs to its ``top``.

    Follows two steps from group to group.  Longer chains stay divided for now.  ``largest`` marks
    the postings of each token's largest group.
    """
    further = joined.select(F.col("group").alias("top"), F.col("top").alias("further"))
    moves = joined.join(further, "top", "left").select("group", F.coalesce("further", "top").alias("top"))
    held = F.count("*").over(Window.partitionBy("token", "group"))
    token = Window.partitionBy("token")
    return (
        postings.join(moves, "group", "left")
        .select("token", "item", "times", "weight", F.coalesce("top", "group").alias("group"))
        .withColumn("held", held)
        .withColumn("most", F.max(F.struct("held", "group")).over(token))
        .withColumn("holders", F.count("*").over(token))
        .where("holders > most.held")
        .select("token", "item", "times", "weight", "group", "holders", (F.col("group") == F.col("most.group")).alias("largest"))
    )


def _candidates(postings: DataFrame, needed: Callable[[Column, Column], Column]) -> DataFrame:
    """The pairs ``a, b`` of nodes from different groups that share as many tokens as they need (``_still_apart`` gives ``postings``).

    Per token, only nodes outside its largest group look for partners, so a large group costs no
    more than its size times the number of the others.  With a node's tokens in one order, rarest first, the first one
    that a pair shares has the other needed ones behind it, so a node's last tokens, which most others have too, bring
    no pairs.  Pairs that cannot be links are left out by the join's own
    condition and never become rows.
    """
    last_first = Window.partitionBy("item.node").orderBy(F.desc("holders"), F.desc("token")).rowsBetween(Window.unboundedPreceding, 0)
    rows = postings.select("token", "group", "item", "times", "largest", F.sum("times").over(last_first).alias("left"))
    x, y = rows.where("not largest").alias("x"), rows.alias("y")
    once = F.col("y.largest") | (F.col("x.item.node") < F.col("y.item.node"))
    least = needed(F.col("x.item"), F.col("y.item"))
    met = (F.col("x.token") == F.col("y.token")) & (F.col("x.group") != F.col("y.group")) & once
    left = F.least("x.left", "y.left")
    ends = F.col("x.item.node"), F.col("y.item.node")
    times = F.greatest("x.times", "y.times").alias("times")
    return (
        x.join(y, met & (left >= least))
        .select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"), least.alias("needed"), times, left.alias("left"))
        .groupBy("a", "b", "needed")
        .agg((F.sum("times") + F.min(F.col("left") - F.col("times"))).alias("most"))
        .where("most >= needed")
        .select("a", "b")
    )


def similarity_groups(
    postings: DataFrame,
    needed: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """``node, group`` for the nodes that verified links connect; nodes without links may be missing.

    ``postings`` has ``token, times, weight`` from ``merged_tokens`` and ``item``, a struct whose first field is ``node``.  Nodes of more ``weight`` are compared with others first; those
    in the middle of a group should have more.  ``needed(item_1, item_2)`` is the number of tokens that two
    items share if they are linked, and NULL if they cannot be; it is the same in either order.  ``verify`` gets
    candidate pairs ``a, b`` of nodes and returns those that are links.
    """
    apart, first, links = postings.withColumn("group", F.col("item.node")), 0, []
    for turn in itertools.count():
        led = cut_lineage(_with_leader(apart, needed, turn))
        links.append(cut_lineage(verify(led.select("a", "b"))))
        joined = links[-1].count()
        first = first or joined
        if turn and joined <= first / 10:
            break
        apart = cut_lineage(_still_apart(apart, led.join(links[-1], ["a", "b"]).select("group", "top")))
    links.append(verify(cut_lineage(_candidates(apart, needed))))
    return connected_groups(functools.reduce(DataFrame.union, links))
