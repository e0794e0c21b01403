"""Generic stream operators: each works on a streaming DataFrame (with a
watermark where state must be bounded) and on a batch DataFrame alike.

Aggregations are given as a dict of output name -> Column expression.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from brook.functions.payload import enclosed, only_object
from brook.operators.ranking import top_k
from brook.operators.sequence import gap_sessions

Aggs = dict[str, Column]


def _agg(g, aggs: Aggs) -> DataFrame:
    return g.agg(*[c.alias(n) for n, c in aggs.items()])


def _flatten(df: DataFrame, window: str = "window") -> DataFrame:
    rest = [c for c in df.columns if c != window]
    return df.select(F.col(f"{window}.start").alias("window_start"),
                     F.col(f"{window}.end").alias("window_end"), *rest)


def filter_project(df: DataFrame, predicate: Column,
                   columns: Sequence[str | Column]) -> DataFrame:
    """Rows where `predicate` is true, with `columns` derived from them."""
    return df.where(predicate).select(*columns)


def json_fields(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Lift the fields of the JSON text in `column` into columns (missing
    fields are null); the other columns are kept."""
    parsed = F.from_json(F.col(column), schema)
    return df.select("*", *[parsed[n].alias(n) for n in _names(schema)])


def _names(schema: str) -> list[str]:
    """Field names of a schema given as text, types of any form."""
    return StructType.fromDDL(schema).fieldNames()


def quarantine(df: DataFrame, column: str, schema: str,
               required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split messages into (valid, rejected).  A message is valid when its
    `column` bytes are one JSON object holding every `required` field;
    rejects keep their bytes and get `reason` bad_json or missing_field."""
    text = F.col(column).cast("string")
    obj = only_object(enclosed(text)).isNotNull()
    parsed = F.from_json(text, schema)
    missing = None
    for r in required:
        cond = parsed[r].isNull()
        missing = cond if missing is None else (missing | cond)
    reason = (F.when(~F.coalesce(obj, F.lit(False)), F.lit("bad_json"))
              .when(missing, F.lit("missing_field")))
    checked = df.withColumn("reason", reason)
    valid = (checked.where(F.col("reason").isNull())
             .select("*", *[parsed[n].alias(n) for n in _names(schema)])
             .drop("reason"))
    return valid, checked.where(F.col("reason").isNotNull())


def enrich(stream: DataFrame, table: DataFrame, on: Column | str,
           ) -> DataFrame:
    """Add lookup columns; events without a match are kept."""
    return stream.join(table, on, "left")


def running_totals(df: DataFrame, keys: Sequence[str], aggs: Aggs
                   ) -> DataFrame:
    """Aggregates per key since the stream began (update or complete mode
    on a stream)."""
    return _agg(df.groupBy(*keys), aggs)


def allow_lateness(df: DataFrame, time: str, delay: str) -> DataFrame:
    """How long later stateful steps wait for out-of-order rows; rows older
    than the watermark are dropped by them (`jobs.LateRows` counts them)."""
    return df.withWatermark(time, delay) if df.isStreaming else df


def tumbling(df: DataFrame, time: str, size: str, keys: Sequence[str],
             aggs: Aggs, delay: str | None = None,
             flat: bool = True) -> DataFrame:
    """Epoch-aligned [start, end) windows; empty windows emit nothing and
    rows without a time fall in no window.  With flat=False the result keeps
    the `window` struct, which `window_rollup` takes."""
    src = allow_lateness(df, time, delay) if delay else df
    g = src.groupBy(F.window(time, size).alias("window"), *keys)
    return _flatten(_agg(g, aggs)) if flat else _agg(g, aggs)


def sliding(df: DataFrame, time: str, size: str, slide: str,
            keys: Sequence[str], aggs: Aggs,
            delay: str | None = None) -> DataFrame:
    """Overlapping windows of `size` starting every `slide`."""
    src = allow_lateness(df, time, delay) if delay else df
    g = src.groupBy(F.window(time, size, slide).alias("window"), *keys)
    return _flatten(_agg(g, aggs))


def sessions(df: DataFrame, time: str, gap: str, keys: Sequence[str],
             aggs: Aggs, delay: str | None = None) -> DataFrame:
    """A key's rows until a quiet `gap`; a session ends at its last row plus
    the gap.  Rows without a time belong to no session.  As in Spark's
    `session_window`, a row exactly `gap` after the last one still joins the
    session.

    Spark's operator sorts all rows of a key in one task.  On batch input the
    sessions are found in slices of time instead, and their rows aggregated before
    they are sent."""
    if not df.isStreaming:
        end = F.max(time) + F.expr(f"INTERVAL {gap}")
        labeled = gap_sessions(df, keys, time, F.expr(f"INTERVAL {gap}"), "window_start")
        return labeled.groupBy("window_start", *keys).agg(
            end.alias("window_end"), *[c.alias(n) for n, c in aggs.items()]).select(
            "window_start", "window_end", *keys, *aggs)
    src = allow_lateness(df, time, delay) if delay else df
    g = src.groupBy(F.session_window(time, gap).alias("window"), *keys)
    return _flatten(_agg(g, aggs))


def window_rollup(windowed: DataFrame, size: str, keys: Sequence[str],
                  aggs: Aggs, window: str = "window") -> DataFrame:
    """Combine closed windows (rows with a `window` struct) into larger
    ones of `size`; only additive aggregates roll up."""
    g = windowed.groupBy(F.window(F.window_time(window), size)
                         .alias("window"), *keys)
    return _flatten(_agg(g, aggs))


def window_distinct(df: DataFrame, time: str, size: str, column: str,
                    delay: str | None = None, exact: bool = True
                    ) -> DataFrame:
    """Distinct values of `column` per window: exactly (group by window and
    value, then count per window) or with HyperLogLog++."""
    src = allow_lateness(df, time, delay) if delay else df
    w = F.window(time, size).alias("window")
    if exact:
        pairs = src.where(F.col(column).isNotNull()).groupBy(w, column).agg(
            F.count(F.lit(1)).alias("_n"))
        g = pairs.groupBy("window").agg(F.count(F.lit(1)).alias("n_distinct"))
    else:
        g = src.groupBy(w).agg(F.approx_count_distinct(column)
                               .alias("n_distinct"))
    return _flatten(g)


def window_top_k(closed: DataFrame, order_by: Sequence[Column], k: int,
                 window_cols: Sequence[str] = ("window_start",)
                 ) -> DataFrame:
    """The best `k` rows of each closed window; `order_by` must break ties.
    On a stream of closed windows use `top_k_sink`."""
    return top_k(closed, list(window_cols), list(order_by), k)


def deduplicate(df: DataFrame, keys: Sequence[str], time: str,
                delay: str | None = None) -> DataFrame:
    """Each key once.  Streams keep the keys for the watermark delay past
    their first row (bounded state); give `delay` unless `allow_lateness`
    already set the watermark.  Batches keep the earliest row by `time`
    (rows without a time last)."""
    if df.isStreaming:
        src = df.withWatermark(time, delay) if delay else df
        return src.dropDuplicatesWithinWatermark(list(keys))
    from brook.operators.ranking import keep_first
    # A row without a time is never the earliest; remaining ties go to the
    # smallest other columns, so the choice is deterministic.
    rest = [c for c in df.columns if c not in keys and c != time]
    return keep_first(df, list(keys), [F.col(time).asc_nulls_last(),
                                       *[F.col(c).asc_nulls_last()
                                         for c in rest]])


def keyed_process(df: DataFrame, keys: Sequence[str],
                  func: Callable, output_schema: str, state_schema: str,
                  timeout: str = GroupStateTimeout.NoTimeout) -> DataFrame:
    """Run `func(key, pdf_iter, state)` per key with state kept across
    micro-batches (`applyInPandasWithState`, append mode).  The input must be
    a streaming DataFrame."""
    return df.groupBy(*keys).applyInPandasWithState(
        func, output_schema, state_schema, "append", timeout)


def threshold_crossing(amount_col: str, order_cols: Sequence[str],
                       threshold_cents: int, out_cols: Sequence[str]):
    """A `keyed_process` function: emit, per key, the row whose running total
    of `amount_col` (summed in integer cents, never negative) first reaches
    `threshold_cents` in the order of `order_cols`, with `total_cents`.

    A row that arrives later but comes earlier in that order can move the
    crossing; the new one is then emitted too and replaces the former, so write
    the output with `upsert_sink`.  The state (`rows binary`) holds a key's
    rows up to its crossing, as later ones cannot change it.
    """
    columns = list(dict.fromkeys([*order_cols, *out_cols, amount_col]))

    def up_to_crossing(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(list(order_cols), ignore_index=True)
        cents = (rows[amount_col].fillna(0) * 100).round().astype("int64")
        rows["total_cents"] = cents.cumsum()
        before = rows["total_cents"] - cents
        return rows[before < threshold_cents].reset_index(drop=True)

    def crossing(rows: pd.DataFrame) -> pd.DataFrame:
        last = rows.tail(1).reset_index(drop=True)
        return last[last["total_cents"] >= threshold_cents][
            [*out_cols, "total_cents"]]

    def fn(key, pdfs, state):
        rows = (pd.read_feather(io.BytesIO(state.get[0])) if state.exists
                else None)
        known = None if rows is None else crossing(rows)
        for pdf in pdfs:
            rows = up_to_crossing(pd.concat(
                [part[columns] for part in (rows, pdf) if part is not None]))
        packed = io.BytesIO()
        rows.to_feather(packed)
        state.update((packed.getvalue(),))
        found = crossing(rows)
        if len(found) and (known is None or not found.equals(known)):
            yield found

    return fn


def interval_join_stream(left: DataFrame, right: DataFrame,
                         keys: Sequence[str], left_time: str,
                         right_time: str, within: str, delay: str,
                         how: str = "inner") -> DataFrame:
    """Stream-stream interval join: rows with equal `keys` where the right
    row is 0 to `within` after the left one, both ends included.  Watermarks
    of `delay` on both sides bound the join state.  With how="leftOuter" a
    left row without a match is emitted, with nulls, once the watermark has
    passed its time plus `within` (so the end of a bounded input needs a
    later row to flush the last ones).  Right columns other than `keys` must
    not clash with left columns."""
    lw = left.withWatermark(left_time, delay)
    rw = right.withWatermark(right_time, delay)
    renamed = rw
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [F.col(k) == F.col(f"_r_{k}") for k in keys]
    cond += [F.col(right_time) >= F.col(left_time),
             F.col(right_time) <= F.col(left_time) + F.expr(
                 f"INTERVAL {within}")]
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    j = lw.join(renamed, cond_all, how)
    return j.drop(*[f"_r_{k}" for k in keys])
