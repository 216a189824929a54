"""The one-pass backfill equals running the incremental export run by run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telefeat.plans.exports import daily_runs, replay_exports
from telefeat.plans.replay import replay_in_one_pass
from telefeat.sources.tables import load_sources
from tests.conftest import data_dir
from tests.fixtures import edge_tables, frame, ts


def _rows(df):
    return [tuple(r) for r in df.orderBy("run_ts").collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_pass_matches_run_by_run(spark, scale):
    t = load_sources(spark, data_dir(scale))
    first, last = dt.date(2024, 12, 20), dt.date(2025, 1, 10)
    assert _rows(replay_in_one_pass(t, daily_runs(first, last))) == _rows(replay_exports(t, first, last))


def test_one_pass_with_rows_arriving_between_runs(spark):
    t = edge_tables(spark)
    # Rows made up for the test: inserted on different days so each run sees more.
    late_billing = frame(spark, "billing", [
        {"id": 50, "customer_id": 4, "period_date": dt.date(2024, 3, 1), "updated_at": ts("2024-03-06"),
         "created_at": ts("2024-03-06T12:00:00")},
        {"id": 51, "customer_id": 1, "period_date": dt.date(2024, 2, 1), "updated_at": ts("2024-03-07"),
         "created_at": ts("2024-03-07T01:00:00")},
    ])
    late_usage = frame(spark, "usage_minutes", [
        {"id": 60, "customer_id": 5, "period_date": dt.date(2024, 3, 1), "updated_at": ts("2024-03-05"),
         "created_at": ts("2024-03-05T08:00:00")},
        {"id": 61, "customer_id": 8, "period_date": dt.date(2024, 3, 1), "updated_at": ts("2024-03-08"),
         "created_at": ts("2024-03-05T08:00:00")},
    ])
    late_subscriber = frame(spark, "subscriber", [{"id": 8, "created_at": ts("2024-03-06T00:00:00")}])
    t = t.with_frames(
        billing=t["billing"].unionByName(late_billing),
        usage_minutes=t["usage_minutes"].unionByName(late_usage),
        subscriber=t["subscriber"].unionByName(late_subscriber),
    )
    got = _rows(replay_in_one_pass(t, daily_runs(dt.date(2024, 3, 3), dt.date(2024, 3, 9))))
    want = _rows(replay_exports(t, dt.date(2024, 3, 3), dt.date(2024, 3, 9)))
    assert got == want
    assert len({r[2] for r in got}) > 1
