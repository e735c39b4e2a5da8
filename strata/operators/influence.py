"""Influence of the members of a weighted directed graph (PageRank).

With damping ``d``, a member's score is ``d`` times what its sources pass on, in
proportion to their weights, plus a part that is the same for all: the ``1 - d`` dealt
out evenly and the scores of members that pass nothing on.  As that part is equal for
all, it only scales the result.  So it's enough to follow one unit that starts at every
member, to add up what passes by, and to divide by the total.

The flow need not be followed to its end.  If, some hops later, every member gets between
``low`` and ``high`` times what it got before, the same holds for all that follows, which
so lies between two geometric sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.store import materialize


def influence(members: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 2e-6, hops: int = 8) -> DataFrame:
    """``member, score`` from ``members(member)`` and ``edges(source, target, weight)``; the scores sum to 1.

    Both have no row twice and every end of an edge is a member.  Each round follows the
    flow over ``hops`` edges in one plan and is written, so a lost executor repeats one
    round at most.  It ends when what is still to come is known to ``tolerance`` of every sum.
    """
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    passed = edges.join(totals, "source").select("source", "target", (damping * F.col("weight") / F.col("total")).alias("share"), F.lit(0.0).alias("kept"))
    # A link to itself carries a member's sum along, so that each hop reads the state once.
    own = members.select(F.col("member").alias("source"), F.col("member").alias("target"), F.lit(0.0).alias("share"), F.lit(1.0).alias("kept"))
    links = materialize(passed.unionByName(own), "influence_links")
    state = members.select("member", F.lit(1.0).alias("flow"), F.lit(1.0).alias("sum"))
    while True:
        before = state.select("member", F.col("flow").alias("flow_before"), F.col("sum").alias("sum_before"))
        for _ in range(hops):
            state = (
                state.select("member", "flow", "sum").join(links, F.col("member") == F.col("source"))
                .groupBy("target")
                .agg(F.sum(F.col("flow") * F.col("share")).alias("flow"), F.sum(F.col("sum") * F.col("kept")).alias("sum"))
                .select(F.col("target").alias("member"), "flow", (F.col("sum") + F.col("flow")).alias("sum"))
            )
        state = materialize(state.join(before, "member").withColumn("gained", F.col("sum") - F.col("sum_before")), "influence")
        ratio = F.try_divide("flow", "flow_before")
        low, high, most = state.agg(F.min(ratio), F.max(ratio), F.max(F.col("gained") / F.col("sum"))).first()
        if high is None:  # nothing flows any more
            low = high = most = 0.0
        if high < 1 and (high / (1 - high) - low / (1 - low)) / 2 * most <= tolerance:
            whole = F.col("sum") + (high / (1 - high) + low / (1 - low)) / 2 * F.col("gained")
            total = state.agg(F.sum(whole)).first()[0]
            return state.select("member", (whole / F.lit(total)).alias("score"))
