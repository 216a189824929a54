"""Backfill of daily export runs in one pass over the history, instead of one job per run.

Runs ``T_1 < ... < T_K`` each see the rows inserted at or before them and start from the cursor
the previous run stored. A row becomes visible at run ``v`` (the first ``T_k`` at or after its
insert time). For one customer and table, the rows on date ``d`` are the latest from the first
run that sees any of them until, exclusively, the first run that sees a later date: call that
``hi(d)``. So each row is latest exactly for runs ``v .. hi(d) - 1``.

1. The cursor chain needs only usage rows. A usage row's update time reaches the cursor of every
   run from ``max(v, first run that sees the subscriber)`` on, if that run still has the row as
   latest; the cursor is the running maximum of those times, so K values reach the driver.
2. With the cursors known, a row is kept by runs ``v .. min(hi(d) - 1, n)``, where ``n`` is the
   number of runs whose starting cursor is before its update time. Each customer's count per
   table therefore changes only at a few runs: the rows become +1/-1 events, summed per customer
   and run, and a window over each customer's (at most K + 1) event runs gives the per-table
   counts, their product, and how long it holds. Summing products per run gives the records of
   every run.

All steps aggregate before they shuffle; the per-customer windows run over pre-aggregated rows,
so a customer holding a large share of a table costs no more than any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telefeat.functions.columns import cursor_literal
from telefeat.operators.relational import union_all
from telefeat.sources.tables import SourceTables
from telefeat.specs import EPOCH, HISTORY_TABLES


def _first_visible_run(runs: Column) -> Column:
    """1-based index of the first run at or after ``created_at``; K + 1 if none."""
    return F.size(F.filter(runs, lambda t: t < F.col("created_at"))) + 1


def _latest_until(rows: DataFrame, k_runs: int) -> DataFrame:
    """``hi`` per (customer, date): the first run that sees a later date of that customer."""
    per_date = rows.groupBy("customer_id", "row_date").agg(F.min("v").alias("first_v"))
    later = Window.partitionBy("customer_id").orderBy(F.col("row_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return per_date.select(
        "customer_id", "row_date", F.coalesce(F.min("first_v").over(later), F.lit(k_runs + 1)).alias("hi")
    )


def _history(tables: SourceTables, name: str, date_col: str, runs: Column, k_runs: int) -> DataFrame:
    return (
        tables[name]
        .where(F.col("customer_id").isNotNull() & F.col(date_col).isNotNull())
        .select("customer_id", F.col(date_col).alias("row_date"), "updated_at",
                _first_visible_run(runs).alias("v"))
        .where(F.col("v") <= k_runs)
    )


def _subscriber_first_run(tables: SourceTables, runs: Column, k_runs: int) -> DataFrame:
    return (
        tables["subscriber"].select(F.col("id").alias("customer_id"), _first_visible_run(runs).alias("v"))
        .where(F.col("v") <= k_runs)
        .groupBy("customer_id").agg(F.min("v").alias("s_v"))
    )


def cursor_chain(tables: SourceTables, run_times: Sequence[dt.datetime],
                 first_cursor: dt.datetime) -> list[dt.datetime]:
    """Starting cursor of each run and the final cursor: K + 1 values."""
    k_runs = len(run_times)
    runs = F.array(*[cursor_literal(t.isoformat()) for t in run_times])
    usage = _history(tables, "usage_minutes", "period_date", runs, k_runs)
    hi = _latest_until(usage, k_runs)
    newest = usage.where(F.col("updated_at").isNotNull()).groupBy("customer_id", "row_date", "v").agg(
        F.max("updated_at").alias("mu")
    )
    starts = (
        newest.join(hi, ["customer_id", "row_date"])
        .join(_subscriber_first_run(tables, runs, k_runs), "customer_id")
        .select(F.greatest("v", "s_v").alias("start"), "hi", "mu")
        .where((F.col("start") < F.col("hi")) & (F.col("start") <= k_runs))
        .groupBy("start").agg(F.max("mu").alias("mu"))
    )
    best = {r["start"]: r["mu"] for r in starts.collect()}
    cursors = [first_cursor]
    for k in range(1, k_runs + 1):
        step = best.get(k)
        cursors.append(max(cursors[-1], step) if step is not None else cursors[-1])
    return cursors


def run_record_counts(tables: SourceTables, run_times: Sequence[dt.datetime],
                      cursors_in: Sequence[dt.datetime]) -> list[int]:
    """Records each run exports, given every run's starting cursor."""
    k_runs = len(run_times)
    runs = F.array(*[cursor_literal(t.isoformat()) for t in run_times])
    starts = F.array(*[cursor_literal(c.isoformat()) for c in cursors_in])
    # Runs whose starting cursor is before the update time (cursors never decrease).
    kept_runs = F.when(F.col("updated_at").isNull(), F.lit(0)).otherwise(
        F.size(F.filter(starts, lambda c: c < F.col("updated_at")))
    )
    events = []
    for spec in HISTORY_TABLES:
        rows = _history(tables, spec.name, spec.date_col, runs, k_runs)
        grouped = rows.groupBy("customer_id", "row_date", "v", kept_runs.alias("n")).agg(
            F.count(F.lit(1)).alias("cnt")
        )
        spans = grouped.join(_latest_until(rows, k_runs), ["customer_id", "row_date"]).select(
            "customer_id", "cnt", F.col("v").alias("k_from"),
            F.least(F.col("hi") - 1, F.col("n")).alias("k_to"),
        ).where(F.col("k_from") <= F.col("k_to"))
        events.append(spans.select("customer_id", F.col("k_from").alias("k"), F.lit(spec.name).alias("t"),
                                   F.col("cnt").alias("delta")))
        events.append(spans.where(F.col("k_to") < k_runs).select(
            "customer_id", (F.col("k_to") + 1).alias("k"), F.lit(spec.name).alias("t"),
            (-F.col("cnt")).alias("delta")))
    events.append(
        tables["subscriber"].select(F.col("id").alias("customer_id"), _first_visible_run(runs).alias("k"))
        .where(F.col("k") <= k_runs).select("customer_id", "k", F.lit("subscriber").alias("t"),
                                            F.lit(1).cast("bigint").alias("delta"))
    )
    events.append(
        tables["demographics"].where(F.col("customer_id").isNotNull())
        .select("customer_id", _first_visible_run(runs).alias("k"))
        .where(F.col("k") <= k_runs).select("customer_id", "k", F.lit("demographics").alias("t"),
                                            F.lit(1).cast("bigint").alias("delta"))
    )
    names = ["subscriber", "demographics", *[s.name for s in HISTORY_TABLES]]
    per_run = union_all(events).groupBy("customer_id", "k").agg(
        *[F.sum(F.when(F.col("t") == n, F.col("delta")).otherwise(F.lit(0))).alias(n) for n in names]
    )
    w = Window.partitionBy("customer_id").orderBy("k")
    running = per_run.select(
        "customer_id", "k",
        F.lead("k", 1, k_runs + 1).over(w).alias("k_next"),
        *[F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(n) for n in names],
    )
    product = F.col("subscriber")
    for n in names[1:]:
        product = product * F.greatest(F.lit(1), F.col(n))
    spans = running.select("k", "k_next", product.cast("bigint").alias("p")).where(F.col("p") != 0)
    deltas = union_all([
        spans.select("k", F.col("p").alias("d")),
        spans.where(F.col("k_next") <= k_runs).select(F.col("k_next").alias("k"), (-F.col("p")).alias("d")),
    ]).groupBy("k").agg(F.sum("d").alias("d"))
    change = {r["k"]: r["d"] for r in deltas.collect()}
    counts, total = [], 0
    for k in range(1, k_runs + 1):
        total += change.get(k, 0)
        counts.append(int(total))
    return counts


def replay_in_one_pass(tables: SourceTables, run_times: Sequence[dt.datetime],
                       first_cursor: str = EPOCH) -> DataFrame:
    """One row per run: ``run_ts``, ``cursor_in``, ``cursor_out`` and ``rows``."""
    run_times = sorted(run_times)
    cursors = cursor_chain(tables, run_times, dt.datetime.fromisoformat(first_cursor))
    counts = run_record_counts(tables, run_times, cursors[:-1])
    rows = [(t, cursors[i], cursors[i + 1], counts[i]) for i, t in enumerate(run_times)]
    return tables.spark.createDataFrame(
        rows, "run_ts timestamp_ntz, cursor_in timestamp_ntz, cursor_out timestamp_ntz, rows bigint"
    )
