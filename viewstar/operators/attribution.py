"""What each referrer contributes to a goal that shoppers reach, over all their visits.

A device's sessions are cut after each one that reaches the goal.  Each piece is a journey
through the hosts that led to its sessions, and ends at the goal or is lost.  All journeys
together make a Markov chain whose steps have the shares they were observed with.  A host's
removal effect is the part of the chance to reach the goal that would be lost with the host.

Sessions are counted into steps between hosts by Spark, and only these counts, a table of
hosts by hosts at most, are read by the tasks that solve the chain, each for some hosts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewstar.operators.analytics import session_views
from viewstar.session import fresh_dir

HOSTS_AT_ONCE = 64
START, GOAL, LOST = "start", "goal", "lost"


def journey_sessions(events: DataFrame, goal: str) -> DataFrame:
    """(device_id, session_ts, entry_host, success) of every session.
    (events: device_id, time_stamp, kafka_ts and the record key, referrer_host, collection)"""
    order = ["kafka_ts", "kafka_partition", "kafka_offset", "referrer_host"]
    reached = F.coalesce(F.col("collection") == goal, F.lit(False))
    return (session_views(events, keep=[*order, "collection"]).groupBy("device_id", "session_ts")
            .agg(F.min(F.struct("ts", *order)).alias("first"), F.max(reached).alias("success"))
            .select("device_id", "session_ts", F.col("first.referrer_host").alias("entry_host"), "success"))


def _state(host: str) -> Column:
    """A host's name in the chain, which no other state has; NULL is a host too."""
    return F.coalesce(F.concat(F.lit("host "), F.col(host)), F.lit("no host"))


def journey_steps(sessions: DataFrame) -> DataFrame:
    """(source, target, n): how often journeys go from one state of the chain to the next."""
    in_order = Window.partitionBy("device_id").orderBy("session_ts")
    here = _state("entry_host")
    onward = F.when(F.col("success"), F.lit(GOAL)).otherwise(F.coalesce(F.lead(here).over(in_order), F.lit(LOST)))
    begins = F.coalesce(F.lag("success").over(in_order), F.lit(True))
    return (sessions.select(here.alias("here"), onward.alias("onward"), begins.alias("begins"))
            .groupBy("here", "onward", "begins").agg(F.count(F.lit(1)).alias("n"))
            .select("n", F.explode(F.array(F.struct(F.col("here").alias("source"), F.col("onward").alias("target")),
                                           F.when(F.col("begins"), F.struct(F.lit(START).alias("source"), F.col("here").alias("target")))))
                    .alias("step"))
            .where("step IS NOT NULL").groupBy("step.source", "step.target").agg(F.sum("n").alias("n")))


def solve_chain(source: np.ndarray, target: np.ndarray, n: np.ndarray, part: int = 0, parts: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Every ``parts``-th host of the chain, from ``part`` on, and its removal effect.

    Journeys that are lost with a host are those that come to it and reach the goal from there.
    The chance to come to it is the number of visits expected from the start, over that
    expected from the host itself.  Steps from a host to itself change neither and are left out.
    """
    states, at = np.unique(np.r_[source, target], return_inverse=True)
    source, target = at[:len(source)], at[len(source):]
    place = {s: int(np.searchsorted(states, s)) for s in (START, GOAL)}
    hosts = np.flatnonzero(~np.isin(states, [START, GOAL, LOST]))[part::parts]
    if GOAL not in states:
        return states[hosts], np.zeros(len(hosts))
    moving = np.flatnonzero(source != target)
    moving = moving[np.argsort(source[moving], kind="stable")]
    source, target, n = source[moving], target[moving], n[moving].astype(float)
    first = np.flatnonzero(np.r_[True, source[1:] != source[:-1]])
    share = n / np.repeat(np.add.reduceat(n, first), np.diff(np.r_[first, len(n)]))
    # One column for the goal and one for each host: what is expected to be met from each state.
    term = np.zeros((len(states), len(hosts) + 1))
    term[place[GOAL], 0] = 1
    term[hosts, np.arange(1, len(hosts) + 1)] = 1
    met = term.copy()
    while term.max() > 1e-18:
        step = np.zeros_like(term)
        step[source[first]] = np.add.reduceat(share[:, None] * term[target], first)
        term = step
        met += term
    visited = met[place[START], 1:] / met[hosts, np.arange(1, len(hosts) + 1)]
    return states[hosts], visited * met[hosts, 0] / met[place[START], 0]


def referrer_goal_credit(events: DataFrame, goal: str) -> DataFrame:
    """Sessions, removal effect and credit of every host that led to a session.

    The credits sum to the number of sessions that reached the goal; without any, effects and
    credits are 0.
    """
    spark, path = events.sparkSession, fresh_dir(events.sparkSession, "journeys")
    journey_sessions(events, goal).write.parquet(path)
    sessions = spark.read.parquet(path)
    hosts = sessions.groupBy("entry_host").agg(F.count(F.lit(1)).alias("sessions"), F.count_if("success").alias("successes"))
    parts = max(1, -(-hosts.count() // HOSTS_AT_ONCE))

    def solve(key: tuple, steps: pd.DataFrame) -> pd.DataFrame:
        found, effects = solve_chain(*(steps[c].to_numpy() for c in ("source", "target", "n")), key[0], parts)
        return pd.DataFrame({"state": found, "removal_effect": effects})

    effects = (journey_steps(sessions).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
               .groupBy("part").applyInPandas(solve, "state string, removal_effect double"))
    everything = Window.partitionBy()
    credit = F.sum("successes").over(everything) * F.try_divide("removal_effect", F.sum("removal_effect").over(everything))
    return (hosts.withColumn("state", _state("entry_host")).join(effects, "state")
            .select("entry_host", "sessions", "removal_effect", F.coalesce(credit, F.lit(0.0)).alias("credit")))
