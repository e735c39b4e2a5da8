"""Web sessions and funnels over page-view hits.

A hit carries ``sessionid``, ``t`` (epoch milliseconds), ``pageurl``,
``userid``, ``referrer`` and ``hit_id``.  Within a session, hits are ordered by
``t`` and then by the tie-break columns (NULL first), so a session's order is a
total order and never depends on how the rows were shuffled.

Nothing here collects a session's hits into an array: a session of one monitoring
robot can hold a large share of all hits.  Summaries are plain aggregates
(partial aggregation happens before the shuffle), and the funnel walk passes once
over the hits of every hour of a session, then over its hours.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import epoch_day, parse_integer, url_host
from strata.sources.store import materialize

# Order of hits within a session after the time: ties fall to these columns.
TIEBREAK = ("pageurl", "userid", "referrer", "hit_id")

Goal = tuple[str, Sequence[str]]


def hit_key(tiebreak: Sequence[str] = TIEBREAK) -> Column:
    """Struct that orders hits: time first, then the tie-break columns.

    Struct ordering in Spark puts NULL fields first, as required.
    """
    return F.struct(F.col("t"), *[F.col(c) for c in tiebreak])


def prepare_hits(pageviews: DataFrame, id_col: str = "hit_id", ts_col: str = "timestamp") -> DataFrame:
    """One row per distinct hit id with a readable time ``t``.

    Re-delivered hits are identical rows, so a row-level ``distinct`` (a hash
    aggregate, no sort) removes them.  Hits whose time is not an integer
    (after trimming) are dropped.
    """
    return (
        pageviews.select(
            F.col(id_col).alias("hit_id"), "sessionid", "userid", "pageurl", "referrer",
            parse_integer(F.col(ts_col)).alias("t"),
        )
        .where(F.col("t").isNotNull())
        .distinct()
    )


def summarize_sessions(hits: DataFrame, tiebreak: Sequence[str] = TIEBREAK) -> DataFrame:
    """One row per session: hit count, first user and referrer, start, duration, exit page."""
    key = hit_key(tiebreak)
    agg = hits.groupBy("sessionid").agg(
        F.count(F.lit(1)).alias("total"), F.min(key).alias("first"), F.max(key).alias("last")
    )
    return agg.select(
        "sessionid",
        F.col("first.userid").alias("userid"),
        F.col("total"),
        F.col("first.t").alias("starttime"),
        F.floor((F.col("last.t") - F.col("first.t")) / F.lit(1000)).cast("bigint").alias("timespent"),
        F.col("first.referrer").alias("referrer"),
        F.col("last.pageurl").alias("exitpage"),
    )


def goals_from_table(goals: DataFrame) -> list[Goal]:
    """Funnel definitions as a list: configuration, which becomes literals of the plan."""
    return [(r["goal"], list(r["steps"] or [])) for r in goals.select("goal", "steps").collect()]


def _step_matches(url: Column, goals: Sequence[Goal]) -> dict[str, list[Column]]:
    """For every goal, whether ``url`` starts with its step 1, 2 and so on; a goal listed twice takes either URL."""
    found: dict[str, list[Column]] = {}
    for goal, steps in goals:
        known = found.setdefault(goal, [])
        for j, step in enumerate(steps):
            match = url.startswith(F.lit(step))
            known[j:j + 1] = [known[j] | match if j < len(known) else match]
    return found


def matched_steps(hits: DataFrame, goals: Sequence[Goal], tiebreak: Sequence[str] = TIEBREAK,
                  chunk: int = 3_600_000, unmatched: bool = False) -> DataFrame:
    """Greedy in-order funnel walk: ``(sessionid, goal, matched)`` for sessions with a match.

    Step ``j`` is matched by the first hit after the hit that matched step
    ``j - 1`` whose URL starts with the step.  The hits are read and sorted
    once, however many goals and steps there are.

    A session is cut into slices of ``chunk`` milliseconds that are walked side
    by side, so one with very many hits (a robot, a reused id) is no long task.
    A slice doesn't know how many steps were matched before it.  It therefore
    tells for every step how many that must be for the slice to reach the step;
    then the slices of a session are followed in order.

    Sessions without any matched step give no row, and hits that match no step
    are left out before anything is shuffled.  With ``unmatched``, every
    session gives a row for every goal, and the time of its first hit as ``starttime``.
    Hits without a session id are nobody's way through the site and match one step at most.
    """
    if not unmatched:
        steps = [step for known in _step_matches(F.col("pageurl"), goals).values() for step in known]
        hits = hits.where(reduce(or_, steps, F.lit(False)))
    order = [*dict.fromkeys([*tiebreak, "pageurl"])]
    # Hits that tie up to the page match the same steps: once copies are gone, their order doesn't matter.
    key = hit_key(order[:order.index("pageurl") + 1])
    hits = hits.select("sessionid", "t", *order).distinct().select("sessionid", F.expr(f"t div {chunk}").alias("slice"), key.alias("at"))
    before = Window.partitionBy("sessionid", "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)

    matches = _step_matches(F.col("at.pageurl"), goals)
    # need[g][j]: the least number of steps matched before the slice with which it reaches step j + 1 of goal g.
    need = [[F.min(F.when(steps[0], F.lit(0)))] if steps else [] for steps in matches.values()]
    for j in range(1, max(map(len, matches.values()), default=0)):
        longer = {g: steps for g, steps in enumerate(matches.values()) if len(steps) > j}
        hits = hits.withColumns({f"need_{g}_{j}": F.coalesce(need[g][-1].over(before), F.lit(j)) for g in longer})
        for g, steps in longer.items():
            need[g].append(F.min(F.when(steps[j], F.col(f"need_{g}_{j}"))))
    slices = hits.groupBy("sessionid", "slice").agg(F.min("at.t").alias("starttime"), *[
        F.array(*[F.coalesce(x, F.lit(j)) for j, x in enumerate(steps, start=1)]).cast("array<int>").alias(f"need_{g}")
        for g, steps in enumerate(need)
    ])
    sessions = slices.groupBy("sessionid").agg(
        F.min("starttime").alias("starttime"),
        F.sort_array(F.collect_list(F.struct("slice", *[f"need_{g}" for g in range(len(need))]))).alias("slices"),
    )

    def walked(g: int) -> Column:
        matched = F.reduce("slices", F.lit(0), lambda m, s: F.size(F.filter(s[f"need_{g}"], lambda n: n <= m)))
        return F.when(F.col("sessionid").isNull(), F.least(matched, F.lit(1))).otherwise(matched)

    ways = F.array(*[F.struct(F.lit(goal).alias("goal"), walked(g).alias("matched")) for g, goal in enumerate(matches)])
    found = sessions.select("sessionid", "starttime", F.inline(ways.cast("array<struct<goal:string,matched:int>>")))
    return found if unmatched else found.where("matched > 0").drop("starttime")


def _status(matched: Column, nsteps: Column) -> Column:
    m = F.coalesce(matched, F.lit(0))
    return (
        F.when((nsteps == 0) | (m == 0), F.lit(0)).when(m >= nsteps, F.lit(2)).otherwise(F.lit(1)).cast("int")
    )


def _goal_sizes(goals: Sequence[Goal]) -> Column:
    """Map goal -> number of steps, as a literal."""
    if not goals:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*[x for g, s in goals for x in (F.lit(g), F.lit(len(s)))])


def _every_status(hits: DataFrame, goals: Sequence[Goal], tiebreak: Sequence[str]) -> DataFrame:
    """``(sessionid, starttime, goal, flowstatus)`` of every session and goal; hits without a session id have status 0."""
    matched = F.when(F.col("sessionid").isNotNull(), F.col("matched"))
    status = _status(matched, F.element_at(_goal_sizes(goals), F.col("goal")))
    return matched_steps(hits, goals, tiebreak, unmatched=True).select("sessionid", "starttime", "goal", status.alias("flowstatus"))


def funnel_status(
    hits: DataFrame, goals: Sequence[Goal], goal: str, sessions: DataFrame | None = None,
    tiebreak: Sequence[str] = TIEBREAK,
) -> DataFrame:
    """Status 0 (not entered), 1 (entered) or 2 (completed) of every session against one goal."""
    chosen = [(g, s) for g, s in goals if g == goal]
    if sessions is None:
        sessions = hits.select("sessionid").distinct()
    nsteps = len(chosen[0][1]) if chosen else 0
    if nsteps == 0:
        return sessions.select("sessionid", F.lit(goal).alias("goal"), F.lit(0).alias("flowstatus"))
    m = matched_steps(hits, chosen, tiebreak).drop("goal")
    return sessions.select("sessionid").join(m, "sessionid", "left").select(
        "sessionid", F.lit(goal).alias("goal"), _status(F.col("matched"), F.lit(nsteps)).alias("flowstatus")
    )


def funnel_status_all(
    hits: DataFrame, goals: Sequence[Goal], sessions: DataFrame | None = None,
    tiebreak: Sequence[str] = TIEBREAK,
) -> DataFrame:
    """Status of every session against every goal (goals without steps give 0)."""
    if sessions is None:
        return _every_status(hits, goals, tiebreak).drop("starttime")
    names = [g for g, _ in goals]
    grid = sessions.select("sessionid", F.explode(F.array(*[F.lit(g) for g in names]).cast("array<string>")).alias("goal"))
    m = matched_steps(hits, goals, tiebreak)
    return grid.join(m, ["sessionid", "goal"], "left").select(
        "sessionid", "goal", _status(F.col("matched"), F.element_at(_goal_sizes(goals), F.col("goal"))).alias("flowstatus")
    )


def funnel_step_reach(hits: DataFrame, goals: Sequence[Goal], tiebreak: Sequence[str] = TIEBREAK) -> DataFrame:
    """For each goal and step position, the sessions that matched at least that many steps."""
    spark = hits.sparkSession
    m = matched_steps(hits, goals, tiebreak)
    per_level = m.groupBy("goal", "matched").agg(F.count(F.lit(1)).alias("n"))
    steps = spark.createDataFrame(
        [(g, j, url) for g, s in goals for j, url in enumerate(s, start=1)],
        "goal string, step int, url string",
    )
    return (
        steps.join(per_level, (steps.goal == per_level.goal) & (per_level.matched >= steps.step), "left")
        .groupBy(steps.goal, steps.step, steps.url)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("sessions"))
        .select(steps.goal.alias("goal"), "step", "url", "sessions")
    )


def funnel_status_by_day(hits: DataFrame, goals: Sequence[Goal], tiebreak: Sequence[str] = TIEBREAK) -> DataFrame:
    """Sessions per goal, UTC day of their first hit and status: ``not_entered, entered, completed``.

    Sessions whose start no date can hold are left out.
    """
    status = F.col("flowstatus")
    return (
        _every_status(hits, goals, tiebreak)
        .withColumn("day", epoch_day(F.col("starttime")))
        .where("day is not null")
        .groupBy("goal", "day")
        .agg(
            F.count_if(status == 0).alias("not_entered"),
            F.count_if(status == 1).alias("entered"),
            F.count_if(status == 2).alias("completed"),
        )
    )


def exit_pages(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pages on which most sessions end; ties to the smaller page string."""
    top = (
        summary.groupBy("exitpage")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy(F.col("sessions").desc(), F.col("exitpage").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("sessions").desc(), F.col("exitpage").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "exitpage", "sessions")


def conversion_by_referrer(sessions: DataFrame) -> DataFrame:
    """Sessions, converted sessions and rate per host of the first referrer, from summaries with their ``flowstatus``."""
    s = sessions.select(url_host(F.col("referrer")).alias("host"), "flowstatus")
    return (
        s.groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("flowstatus") == 2).alias("converted"),
        )
        .select("host", "sessions", "converted", (F.col("converted") / F.col("sessions")).alias("rate"))
    )


def daily_visitors(hits: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct visitors per UTC day from a HyperLogLog sketch; hits whose day no date can hold are left out."""
    return (
        hits.where(F.col("userid").isNotNull() & (F.col("userid") != ""))
        .where(epoch_day(F.col("t")).isNotNull())
        .groupBy(epoch_day(F.col("t")).alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userid", lg_k)).alias("visitors"))
    )


def visitor_journeys(sessions: DataFrame) -> DataFrame:
    """One row per visitor: their sessions, and the visits and seconds until the first converted one.

    Takes summaries with their ``flowstatus``.  Sessions are ordered by start, ties by id.
    Nobody's sessions are sorted or collected: visits are those up to the first converted
    session, counted after a join to it that splits for visitors with very many sessions.
    """
    at = F.struct("starttime", "sessionid", "referrer")
    known = sessions.where(F.col("userid") != "").select("userid", "flowstatus", at.alias("at"))
    known = materialize(known, "visitor_sessions")
    ends = known.groupBy("userid").agg(
        F.count(F.lit(1)).alias("sessions"), F.min("at").alias("first"), F.min(F.when(F.col("flowstatus") == 2, F.col("at"))).alias("converted")
    )
    until = known.join(ends.where("converted is not null").select("userid", "converted"), "userid").where(F.col("at") <= F.col("converted"))
    visits = until.groupBy("userid").agg(F.count(F.lit(1)).alias("visits"))
    return ends.join(visits, "userid", "left").select(
        "userid", "sessions", F.col("first.starttime").alias("firststart"), F.col("first.referrer").alias("first_referrer"),
        "visits", F.col("converted.starttime").alias("converted_start"), F.col("converted.referrer").alias("converted_referrer"),
        F.expr("(cast(converted.starttime as decimal(20,0)) - first.starttime) div 1000").alias("waited"),
    )
