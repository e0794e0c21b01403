"""Alerts for events that fail to follow another in time.

A key starts to wait with its first starting event, and an event-time timeout ends
the wait.  Until then its events are kept, so that the alert depends on their
times alone and not on how the stream is cut into batches.  A wait whose outcome has
come in time, whatever events are still under way, ends at once and needs no timeout.
After that only the verdict is kept, which a last timeout forgets: the state shrinks
again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from brook.operators.ranking import keep_first
from brook.streaming.operators import keyed_process

SECOND = 1_000_000
VERDICT = ("since long, alert long, last_status string, outcome string, resolved long, "
           "outcome_seq int")
#: A key's events while it waits, then its verdict; `until` is when the next of the
#: two is dropped.
STATE = f"held array<struct<at:long,seq:int,status:string>>, {VERDICT}, until long"
#: How long a key is remembered after its wait, so that repeated or later starting
#: events do not begin another one.
REMEMBER_SECONDS = 30 * 86400


def await_outcome(starts: Sequence[str], outcomes: Sequence[str], wait_seconds: int,
                  remember_seconds: int, delay: int) -> Callable:
    """A `keyed_process` function for `missing_followups`.  Times are microseconds, as is
    `delay`, by which events may be out of order; timeouts take milliseconds, rounded up."""
    wait, remember = wait_seconds * SECOND, remember_seconds * SECOND

    def first_outcome(events: list[tuple], after: int | None = None) -> tuple:
        """Status, time and number of the earliest outcome after a time, ties to the
        largest number."""
        later = [(at, -seq, status) for at, seq, status in events
                 if status in outcomes and (after is None or at > after)]
        if not later:
            return None, None, None
        at, seq, status = min(later)
        return status, at, -seq

    def settled(held: list[tuple], since: int) -> bool:
        """Whether an outcome is in time even for the earliest start that can still come."""
        outcome = first_outcome(held)[1]
        return outcome is not None and outcome <= min(since, held[-1][0] - delay) + wait

    def judged(held: list[tuple], since: int) -> tuple:
        """The verdict at the end of a wait; without a last status there is no alert."""
        alert = since + wait
        in_time = [row for row in held if row[0] <= alert]
        if first_outcome(in_time)[0]:
            return since, alert, None, None, None, None
        return since, alert, max(in_time, key=lambda row: row[1])[2], *first_outcome(held, alert)

    def process(key, parts, state):
        new = [row for part in parts for row in zip(
            part["at"].tolist(), part["seq"].tolist(), part["status"].tolist())]
        held, *verdict, until = state.get if state.exists else ([], *[None] * 7)
        verdict, known = tuple(verdict), tuple(verdict)
        now = state.getCurrentWatermarkMs()

        def over() -> bool:
            return -(-until // 1000) < now

        if verdict[0] is None:
            held = sorted({*map(tuple, held), *new})
            since = min((at for at, _, status in held if status in starts), default=None)
            until = held[-1][0] + remember if since is None else since + wait
            if since is not None and (over() or settled(held, since)):
                verdict, until = judged(held, since), held[-1][0] + wait + remember
                held = []
        elif verdict[2] is not None:
            status, at, seq = first_outcome(new, verdict[1])
            if status and (verdict[3] is None or (at, -seq) < (verdict[4], -verdict[5])):
                verdict = *verdict[:3], status, at, seq
        if over():  # nothing to wait for, or remembered long enough
            state.remove()
        else:
            state.update((held, *verdict, until))
            state.setTimeoutTimestamp(-(-until // 1000))
        if verdict != known and verdict[2] is not None:
            row = pd.DataFrame([(*key, *verdict)], columns=[
                "key", "since", "alert", "last_status", "outcome", "resolved", "outcome_seq"])
            yield row.astype({"resolved": "Int64", "outcome_seq": "Int32"})

    return process


def missing_followups(events: DataFrame, key: str, time: str, seq: str, status: str,
                      starts: Sequence[str], outcomes: Sequence[str], wait_seconds: int,
                      delay: str, remember_seconds: int = REMEMBER_SECONDS) -> DataFrame:
    """A stream of alerts: one row when a key has waited `wait_seconds` without an
    outcome since its earliest starting event, and a further row when the outcome
    comes after all.  `latest_alerts` makes one row per key of them.

    `key` is text.  An outcome at the very end of the wait is in time, and so is one
    before its start.  Events up to `delay` out of order are taken into account; the
    end of a bounded stream needs a later row to end the last waits.  Columns: `key`,
    `waiting_since`, `alert_time`, `last_status` (that of the largest `seq` by then),
    `outcome`, `resolved_at`, `outcome_seq`."""
    delay_micros = events.sparkSession.sql(
        "SELECT unix_micros(timestamp_micros(0) + CAST(:delay AS interval))",
        {"delay": delay}).first()[0]
    rows = events.withWatermark(time, delay).select(
        F.col(key).alias("key"), F.col(time).alias("_time"), F.unix_micros(time).alias("at"),
        F.col(seq).cast("int").alias("seq"), F.col(status).alias("status"))
    found = keyed_process(
        rows, ["key"], await_outcome(
            starts, outcomes, wait_seconds, remember_seconds, delay_micros),
        f"key string, {VERDICT}", STATE, GroupStateTimeout.EventTimeTimeout)
    return found.select(
        "key", F.timestamp_micros("since").alias("waiting_since"),
        F.timestamp_micros("alert").alias("alert_time"), "last_status", "outcome",
        F.timestamp_micros("resolved").alias("resolved_at"), "outcome_seq")


def latest_alerts(alerts: DataFrame) -> DataFrame:
    """One row per key of a table of alerts: the one with the earliest outcome."""
    return keep_first(alerts, ["key"], [F.col("resolved_at").asc_nulls_last(),
                                        F.desc("outcome_seq")]).drop("outcome_seq")
