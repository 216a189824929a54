"""Small hand-built tables for edge cases; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from telefeat.sources.tables import SourceTables
from telefeat.specs import SPECS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def frame(spark: SparkSession, name: str, rows: list[dict]):
    """A DataFrame with the table's declared schema; unlisted columns are NULL."""
    cols = SPECS[name].columns
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SPECS[name].schema)


def edge_tables(spark: SparkSession) -> SourceTables:
    """Seven customers covering ties, corrections, strict cursors, NULL dates and duplicates.

    Customer 1: latest period wins, stored DroppedBlockedCalls. 2: no child rows. 3: a corrected
    older period. 4: tied billing and usage rows. 5: update time equal to a later cursor.
    6: NULL activation date and NULL update time. 7: two demographics rows.
    """
    subscriber = [{"id": 1, "new_cellphone_user": True}, {"id": 2, "new_cellphone_user": None}] + [
        {"id": i, "new_cellphone_user": False} for i in range(3, 8)
    ]
    for r in subscriber:
        r["created_at"] = ts("2024-01-01T00:00:00")
    demographics = [
        {"id": 1, "customer_id": 1, "occupation": "Crafts"},
        {"id": 2, "customer_id": 7, "occupation": "Student"},
        {"id": 3, "customer_id": 7, "occupation": "Retired"},
    ]
    billing = [
        (1, "2024-01-01", "10", "2024-02-01"), (1, "2024-02-01", "20", "2024-03-02"),
        (3, "2024-01-01", "31", "2024-03-05"), (3, "2024-02-01", "32", "2024-02-28"),
        (4, "2024-02-01", "41", "2024-03-02"), (4, "2024-02-01", "42", "2024-03-02"),
        (5, "2024-02-01", "50", "2024-03-09"), (6, "2024-02-01", "60", None),
    ]
    billing = [
        {"id": i + 1, "customer_id": c, "period_date": day(p), "monthly_revenue": Decimal(v),
         "updated_at": ts(u) if u else None}
        for i, (c, p, v, u) in enumerate(billing)
    ]
    usage = [(1, "2024-02-01", 200, "2024-03-03"), (4, "2024-02-01", 401, "2024-03-02"),
             (4, "2024-02-01", 402, "2024-03-04"), (5, "2024-02-01", 500, "2024-03-01")]
    usage = [
        {"id": i + 1, "customer_id": c, "period_date": day(p), "monthly_minutes": m, "updated_at": ts(u)}
        for i, (c, p, m, u) in enumerate(usage)
    ]
    calls = [{"id": 1, "customer_id": 1, "period_date": day("2024-02-01"), "dropped_calls": 1,
              "blocked_calls": 2, "dropped_blocked_calls": 9, "updated_at": ts("2024-03-02")}]
    device = [
        {"id": 1, "customer_id": 1, "activation_date": day("2023-01-01"), "handset_price": Decimal("99.99"),
         "updated_at": ts("2024-03-02")},
        {"id": 2, "customer_id": 1, "activation_date": None, "handset_price": Decimal("5"),
         "updated_at": ts("2024-03-02")},
        {"id": 3, "customer_id": 6, "activation_date": None, "handset_price": Decimal("66"),
         "updated_at": ts("2024-03-02")},
    ]
    for rows in (demographics, billing, usage, calls, device):
        for r in rows:
            r.setdefault("created_at", ts("2024-01-01T00:00:00"))
    return SourceTables.of(
        spark,
        subscriber=frame(spark, "subscriber", subscriber),
        demographics=frame(spark, "demographics", demographics),
        billing=frame(spark, "billing", billing),
        usage_minutes=frame(spark, "usage_minutes", usage),
        call_details=frame(spark, "call_details", calls),
        device=frame(spark, "device", device),
        deletion_requests=spark.createDataFrame(
            [(1, 4, ts("2024-04-01"), "moved"), (2, 4, ts("2024-04-02"), "Moved "),
             (3, 99, ts("2024-04-03"), None), (4, None, ts("2024-04-04"), None)],
            SPECS["deletion_requests"].schema,
        ),
    )
