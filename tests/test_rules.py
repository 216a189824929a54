"""Table rules: validation with quarantine, keys, references, cascades and id assignment."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from telefeat.operators.rules import (
    assign_ids,
    check_primary_key,
    create_tables,
    stamp_audit_columns,
    validate,
)
from telefeat.plans.maintenance import cascade_delete_customers, cascade_delete_preview, merge_versions, read_version
from telefeat.plans.quality import validate_table
from telefeat.specs import SOURCE_TABLES, SPECS
from tests.fixtures import edge_tables, frame, ts


def test_primary_key_reports_repeats_and_null_group(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, "x"), (3, "y")], "id bigint, v string")
    got = {r["id"]: (r["copies"], r["versions"]) for r in check_primary_key(df).collect()}
    assert got == {1: (2, 1), 3: (2, 2)}
    got_null = check_primary_key(spark.createDataFrame([(None, "a"), (None, "b")], "id bigint, v string")).collect()
    assert [(r["id"], r["copies"], r["versions"]) for r in got_null] == [(None, 2, 2)]


def test_validate_dedupes_repeats_and_rejects_conflicts(spark):
    df = spark.createDataFrame(
        [(1, "ok"), (1, "ok"), (2, "a"), (2, "b"), (3, "toolongvalue"), (4, None)], "id bigint, v string"
    )
    valid, rejected = validate(df, [("too_long_v", F.coalesce(F.length("v") > 5, F.lit(False)))])
    assert sorted(tuple(r) for r in valid.collect()) == [(1, "ok"), (4, None)]
    assert sorted((r["id"], r["rule"]) for r in rejected.collect()) == [
        (2, "key_conflict"), (2, "key_conflict"), (3, "too_long_v"),
    ]


def test_validate_computes_a_table_three_times(spark):
    """For its keys, for the rows to set aside and for the valid rows, however often both results' parts use it."""
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "c"), (2, "toolong"), (2, "d"), (2, "toolong"), (3, None), (4, "e"), (4, "f"), (4, "f")]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "id bigint, v string")
    valid, rejected = validate(df, [("too_long_v", F.coalesce(F.length("v") > 5, F.lit(False)))])
    assert Counter(map(tuple, valid.collect())) == Counter([(1, "a"), (2, "d"), (3, None)])
    assert Counter(map(tuple, rejected.collect())) == Counter({
        (None, "b", "key_conflict"): 1, (None, "c", "key_conflict"): 1, (2, "toolong", "too_long_v"): 2,
        (4, "e", "key_conflict"): 1, (4, "f", "key_conflict"): 2})
    assert computed.value == 3 * len(rows)


def test_child_validation_checks_references(spark):
    t = edge_tables(spark)
    orphan = frame(spark, "billing", [{"id": 100, "customer_id": 99, "period_date": dt.date(2024, 1, 1),
                                       "created_at": ts("2024-01-01")},
                                      {"id": 101, "customer_id": 1, "period_date": None,
                                       "created_at": ts("2024-01-01")}])
    t = t.with_frames(billing=t["billing"].unionByName(orphan))
    valid, rejected = validate_table(t, "billing")
    assert valid.count() == 8
    assert sorted((r["id"], r["rule"]) for r in rejected.collect()) == [
        (100, "unknown_customer"), (101, "missing_period_date"),
    ]


def test_assign_ids_is_gap_free_and_independent_of_partitioning(spark):
    base = spark.createDataFrame([(30,), (10,), (20,)], "line_id bigint")
    for parts in (1, 3):
        got = assign_ids(base.repartition(parts), "line_id", 7, partitions=parts).orderBy("line_id").collect()
        assert [(r["line_id"], r["id"]) for r in got] == [(10, 8), (20, 9), (30, 10)]


def test_stamp_audit_columns_only_adds_missing(spark):
    df = spark.createDataFrame([(1, None)], "id bigint, updated_at timestamp_ntz")
    row = stamp_audit_columns(df, "2024-05-01T00:00:00").first()
    assert row["created_at"] == dt.datetime(2024, 5, 1)
    assert row["updated_at"] is None


def test_cascade_delete_removes_customer_and_children(spark, tmp_path):
    t = edge_tables(spark)
    preview = {r["customer_id"]: r for r in cascade_delete_preview(t).collect()}
    assert set(preview) == {4, 99}
    assert preview[4]["requests"] == 2 and preview[4]["known"] and preview[4]["billing_rows"] == 2
    assert not preview[99]["known"]
    counts = {r["table_name"]: (r["rows_before"], r["rows_removed"], r["rows_after"])
              for r in cascade_delete_customers(t, str(tmp_path / "versions")).collect()}
    assert counts["subscriber"] == (7, 1, 6)
    assert counts["billing"] == (8, 2, 6)
    assert counts["usage_minutes"] == (4, 2, 2)
    assert counts["device"] == (3, 0, 3)


def test_cascade_delete_counts_while_it_writes(spark, tmp_path):
    """Rows are computed once, also repeated ones and those without a customer; an empty table gives zeros."""
    t = edge_tables(spark)
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    bills = t["billing"].collect()
    bills += [bills[0], *frame(spark, "billing", [{"id": 100, "created_at": ts("2024-01-01")}]).collect()]
    source = spark.createDataFrame(spark.sparkContext.parallelize(bills, 2).map(counted), SPECS["billing"].schema)
    t = t.with_frames(billing=source, device=t["device"].limit(0))
    got = {r[0]: tuple(r)[1:] for r in cascade_delete_customers(t, str(tmp_path)).collect()}
    assert computed.value == len(bills)
    assert got["billing"] == (10, 2, 8) and got["device"] == (0, 0, 0) and len(got) == 6
    stored = read_version(spark, str(tmp_path), "billing").collect()
    assert Counter(stored) == Counter(r for r in bills if r.customer_id != 4)


def test_merge_versions_keeps_newest_and_drops_ambiguous(spark):
    df = spark.createDataFrame(
        [(1, "a", ts("2024-01-01")), (1, "b", ts("2024-02-01")), (1, "b", ts("2024-02-01")),
         (2, "a", ts("2024-01-01")), (2, "b", ts("2024-01-01")), (3, "a", None), (3, "b", ts("2023-01-01")),
         (4, "a", None)],
        "id bigint, v string, updated_at timestamp_ntz",
    )
    got = sorted((r["id"], r["v"]) for r in merge_versions(df).collect())
    assert got == [(1, "b"), (3, "b"), (4, "a")]


def test_create_tables_is_idempotent(spark, tmp_path):
    loc = str(tmp_path / "store")
    create_tables(spark, "telefeat_test", loc, SOURCE_TABLES)
    spark.sql("INSERT INTO telefeat_test.subscriber (id) VALUES (1)")
    create_tables(spark, "telefeat_test", loc, SOURCE_TABLES)
    assert spark.table("telefeat_test.subscriber").count() == 1


def test_conform_schema_types_rounds_and_rejects(spark):
    from telefeat.operators.rules import conform_schema
    from telefeat.specs import BILLING, SUBSCRIBER

    # Raw text rows made up for the test.
    raw = spark.createDataFrame(
        [("1", "x", "AAA"), ("2", "12", "ABCDEFGHIJK"), ("3", "7", "B")],
        "id string, months_in_service string, credit_rating string",
    )
    valid, rejected = conform_schema(raw, SUBSCRIBER)
    assert [(r["id"], r["months_in_service"]) for r in valid.collect()] == [(3, 7)]
    assert sorted((r["id"], r["reason"]) for r in rejected.collect()) == [
        ("1", "bad_months_in_service"), ("2", "too_long_credit_rating"),
    ]
    bills = spark.createDataFrame(
        [("1", "1.005"), ("2", "-1.005"), ("3", "1000")], "id string, perc_change_revenues string"
    )
    valid, rejected = conform_schema(bills, BILLING)
    assert sorted((r["id"], str(r["perc_change_revenues"])) for r in valid.collect()) == [
        (1, "1.01"), (2, "-1.01"),
    ]
    assert [(r["id"], r["reason"]) for r in rejected.collect()] == [("3", "bad_perc_change_revenues")]
