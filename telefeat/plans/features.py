"""The wide feature table behind every training-record export.

A history row (billing, usage_minutes or call_details by ``period_date``; device by
``activation_date``) is *latest* when its date is its customer's maximum non-NULL date over the
whole table. Ties all count. With a cursor, a latest row is *kept* only if it was updated strictly
after the cursor; the date is chosen first, so a change to an older period is never exported.
Every subscriber row is left-joined to its demographics and kept history rows: matches multiply,
misses give NULLs, and without a cursor every latest row is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telefeat.functions.columns import cursor_literal, fill_zero, negate_flag
from telefeat.operators.relational import (
    attach,
    attach_spread,
    changed_since,
    distinct_keys,
    drop_control_columns,
    latest_changed,
    order_by_update,
    project_features,
    union_all,
)
from telefeat.sources.tables import SourceTables, load_sources
from telefeat.specs import (
    CURSOR_COLUMN,
    FEATURE_LAYOUT,
    FEATURE_NAMES,
    HISTORY_TABLES,
    SNAPSHOT_FEATURES,
    SOURCE_TABLES,
    SPECS,
)

# The fixed cursor of the audit and inspection queries.
AUDIT_CURSOR = "2025-01-01T00:00:00"

_SUBSCRIBER_FEATURES = tuple(
    (src, name) for name, table, src in FEATURE_LAYOUT
    if table == "subscriber" and name != "NotNewCellphoneUser"
)
_DEMOGRAPHIC_FEATURES = tuple(
    (src, name) for name, table, src in FEATURE_LAYOUT if table == "demographics"
)


def latest_rows(tables: SourceTables, name: str, since: str | None = None) -> DataFrame:
    """All columns of a history table's latest rows, kept by the cursor when one is given."""
    spec = SPECS[name]
    return latest_changed(tables[name], ["customer_id"], spec.date_col, since)


def latest_snapshot(tables: SourceTables, name: str, since: str | None = None) -> DataFrame:
    """Latest (and kept) rows of one history table as ``customer_id`` plus its export features."""
    return project_features(latest_rows(tables, name, since), SNAPSHOT_FEATURES[name])


def latest_snapshot_ordered(tables: SourceTables, name: str, since: str | None = AUDIT_CURSOR,
                            ) -> DataFrame:
    """A snapshot sorted by ascending update time, as a standalone report."""
    rows = order_by_update(latest_rows(tables, name, since))
    return project_features(rows, SNAPSHOT_FEATURES[name])


def subscriber_base(tables: SourceTables) -> DataFrame:
    sub = tables["subscriber"]
    return sub.select(
        F.col("id").alias("customer_id"),
        *[F.col(src).alias(dst) for src, dst in _SUBSCRIBER_FEATURES],
        negate_flag(F.col("new_cellphone_user")).alias("NotNewCellphoneUser"),
    )


def demographic_features(tables: SourceTables) -> DataFrame:
    return project_features(tables["demographics"], _DEMOGRAPHIC_FEATURES)


def customer_features(tables: SourceTables, since: str | None = AUDIT_CURSOR,
                      keep_key: bool = True, shares: int = 1) -> DataFrame:
    """The wide table: ``customer_id`` (optional), 56 features and the usage ``updated_at``.

    ``since=None`` keeps every latest row whatever its update time. Values are not filled.
    Row order is unspecified. With ``shares`` above 1, the tied rows of one customer are spread over several tasks.
    """
    parts = [demographic_features(tables), *[latest_snapshot(tables, s.name, since) for s in HISTORY_TABLES]]
    base = subscriber_base(tables)
    wide = attach_spread(base, parts, shares) if shares > 1 else attach(base, parts)
    cols = (["customer_id"] if keep_key else []) + list(FEATURE_NAMES)
    return wide.select(*cols)


def training_records(tables: SourceTables, since: str | None = AUDIT_CURSOR, shares: int = 1) -> DataFrame:
    """The export's content: 56 columns, no key, no update time, no NULLs."""
    feats = drop_control_columns(customer_features(tables, since, keep_key=False, shares=shares), (CURSOR_COLUMN,))
    return fill_zero(feats)


def changed_customer_ids(tables: SourceTables, since: str) -> DataFrame:
    """Distinct subscriber ids with any source row (latest or not) updated after the cursor."""
    parts = [
        distinct_keys(changed_since(tables[spec.name], since), spec.customer_col)
        for spec in SOURCE_TABLES
    ]
    return union_all(parts).distinct()


def restrict_to_customers(tables: SourceTables, ids: DataFrame, names: Sequence[str] = tuple(s.name for s in SOURCE_TABLES)) -> SourceTables:
    """The six tables, or those of them in ``names``, cut down to the given customers.

    Latest rows are chosen per customer, so restricting first gives the same rows for those
    customers while the maxima and joins only touch their history.
    """
    def cut(name: str, df: DataFrame) -> DataFrame:
        col = SPECS[name].customer_col
        return df.join(ids.withColumnRenamed("customer_id", col), on=col, how="left_semi")

    return tables.mapped(cut, names)


def changed_customer_records(tables: SourceTables, since: str = AUDIT_CURSOR) -> DataFrame:
    """Complete zero-filled records (no cursor on the history) of customers changed since ``since``.

    Only subscribers are cut down to the changed customers, as every other table is joined to them. A join
    of a whole history table with the ids would bring all rows of one busy customer into one task.
    """
    ids = changed_customer_ids(tables, since)
    feats = customer_features(restrict_to_customers(tables, ids, ["subscriber"]), None, keep_key=True)
    return fill_zero(feats.drop(CURSOR_COLUMN), keep=("customer_id",))


def as_known_at(tables: SourceTables, moment: str) -> SourceTables:
    """The six tables cut down to the rows inserted at or before a moment."""
    return tables.mapped(lambda _name, df: df.where(F.col("created_at") <= cursor_literal(moment)),
                         [s.name for s in SOURCE_TABLES])


__all__ = [
    "AUDIT_CURSOR",
    "HISTORY_TABLES",
    "as_known_at",
    "changed_customer_ids",
    "changed_customer_records",
    "customer_features",
    "latest_rows",
    "latest_snapshot",
    "latest_snapshot_ordered",
    "restrict_to_customers",
    "training_records",
]


# Entry points over a base folder of tables.

def latest_billing_job(spark, base_dir: str) -> DataFrame:
    return latest_snapshot_ordered(load_sources(spark, base_dir), "billing")


def latest_usage_job(spark, base_dir: str) -> DataFrame:
    return latest_snapshot_ordered(load_sources(spark, base_dir), "usage_minutes")


def latest_calls_job(spark, base_dir: str) -> DataFrame:
    return latest_snapshot_ordered(load_sources(spark, base_dir), "call_details")


def latest_device_job(spark, base_dir: str) -> DataFrame:
    return latest_snapshot_ordered(load_sources(spark, base_dir), "device")


def customer_features_job(spark, base_dir: str) -> DataFrame:
    return customer_features(load_sources(spark, base_dir), AUDIT_CURSOR)


def customer_features_full_job(spark, base_dir: str) -> DataFrame:
    return customer_features(load_sources(spark, base_dir), None)


def training_records_job(spark, base_dir: str) -> DataFrame:
    return training_records(load_sources(spark, base_dir), AUDIT_CURSOR)


def changed_customer_records_job(spark, base_dir: str) -> DataFrame:
    return changed_customer_records(load_sources(spark, base_dir), AUDIT_CURSOR)
