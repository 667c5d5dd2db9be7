"""Who holds up whom: the heads of blocking chains within each sample."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthlens import schemas as S
from healthlens.functions import expressions as E
from healthlens.operators import extract as X

KEY = ["sql_instance", "event_time"]
_HEADS = "array<struct<head_session:int,blocked_sessions:bigint,longest_wait_ms:bigint,head_statement:string>>"


def _reachable(start: int, links: dict[int, set[int]]) -> set[int]:
    """Sessions reached from `start` by one link or more."""
    found, todo = set(), [start]
    while todo:
        fresh = links[todo.pop()] - found
        found |= fresh
        todo.extend(fresh)
    return found


def chain_heads(reports: list[tuple]) -> list[tuple]:
    """Heads of one sample's reports (blocked, blocking, wait_ms, statement).

    A session is a head, alone or with those it waits on in a circle, when
    everything it waits on also waits on it.
    """
    waits_on, held_up, longest, statements = defaultdict(set), defaultdict(set), {}, {}
    for blocked, blocking, wait_ms, statement in reports:
        waits_on[blocked].add(blocking)
        held_up[blocking].add(blocked)
        if wait_ms is not None:
            longest[blocked] = max(wait_ms, longest.get(blocked, wait_ms))
        if statement:
            statements[blocking] = min(statement, statements.get(blocking, statement))
    heads, seen = [], set()
    for session in sorted(held_up, key=lambda s: (s in waits_on, s)):
        if session in seen:
            continue
        behind = _reachable(session, held_up) | {session}
        ahead = _reachable(session, waits_on) | {session}
        # Whoever waits on this session is in the same circle or is no head.
        seen |= behind
        if ahead <= behind:
            head = min(ahead)
            blocked = behind - {head}
            waits = [longest[s] for s in blocked if s in longest]
            heads.append((head, len(blocked), max(waits, default=None), statements.get(head)))
    return heads


def blocking_chains(samples: DataFrame) -> DataFrame:
    """One row per sample and head of a blocking chain.

    The reports of a sample come from one event, so a sample's chains are small
    and are followed in one call.
    """
    report = F.from_xml("report_xml", S.BLOCKED_PROCESS_REPORT, S.XML_OPTIONS)
    links = X.blocked_process_reports(samples).select(*KEY, report.alias("r")).select(
        *KEY,
        E.parse_int(F.col("r.blocked-process.process._spid")).alias("blocked"),
        E.parse_int(F.col("r.blocking-process.process._spid")).alias("blocking"),
        E.parse_long(F.col("r.blocked-process.process._waittime")).alias("wait_ms"),
        F.col("r.blocking-process.process.inputbuf").alias("statement"),
    ).filter(F.col("blocked") != F.col("blocking"))
    find_heads = F.udf(chain_heads, _HEADS, useArrow=True)
    return (
        links.groupBy(*KEY)
        .agg(F.collect_list(F.struct("blocked", "blocking", "wait_ms", "statement")).alias("reports"))
        .select(*KEY, F.inline(find_heads("reports")))
    )


def blocking_episodes(chains: DataFrame, intervals: DataFrame, most_minutes: int = 10) -> DataFrame:
    """Blocking in successive samples as one episode, with its heads and its worst moment.

    ``chains`` has the rows of `blocking_chains`, ``intervals`` those of all samples.
    An episode ends before a sample without blocking and before a gap of more than
    ``most_minutes``.
    """
    worst = F.struct((-F.col("blocked_sessions")).alias("order"), "head_session", "head_statement")
    blocked = chains.groupBy(*KEY).agg(
        F.collect_set("head_session").alias("heads"),
        F.max("blocked_sessions").alias("most"),
        F.max("longest_wait_ms").alias("longest"),
        F.min(worst).alias("worst"),
    )
    # Samples count one up, so blocked neighbours have the same number less their place.
    joined = intervals.select(*KEY, "rn", "prev_event_time").join(blocked, KEY)
    by_time = Window.partitionBy("sql_instance").orderBy("event_time")
    gap = F.unix_millis("event_time") - F.unix_millis("prev_event_time") > most_minutes * E.MINUTE_MS
    starts = (F.col("rn") != F.coalesce(F.lag("rn").over(by_time), F.lit(-1)) + 1) | gap
    episodes = joined.withColumn("starts", starts.cast("int")).withColumn("episode", F.sum("starts").over(by_time))
    worst_of_all = F.min(F.struct("worst.order", "event_time", "worst.head_session", "worst.head_statement"))
    return (
        episodes.groupBy("sql_instance", "episode")
        .agg(
            F.min("event_time").alias("started"),
            F.max("event_time").alias("ended"),
            F.count("*").alias("samples"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("heads")))).alias("head_sessions"),
            F.max("most").alias("most_blocked_sessions"),
            F.max("longest").alias("longest_wait_ms"),
            worst_of_all["head_statement"].alias("head_statement"),
        )
        .drop("episode")
    )
