"""Typed extracts and cancellation records against plain Python versions."""

import csv
import datetime as dt
import io
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from telefeat.functions.columns import fill_zero
from telefeat.plans.cancellations import churn_drivers, records_at_cancellation
from telefeat.plans.churn import churn_training_set
from telefeat.plans.extracts import EXTRACTED, TypedExtracts, differences, reconcile_extracts, records_from_extracts_job
from telefeat.plans.features import customer_features, restrict_to_customers
from telefeat.sources.tables import load_sources
from telefeat.specs import CURSOR_COLUMN, DEMOGRAPHICS, EXPORT_COLUMNS, SOURCE_TABLES, SUBSCRIBER
from tests.conftest import data_dir


def line(**values):
    """A subscriber line, made up for the test."""
    return ",".join(values.get(c, "") for c in SUBSCRIBER.columns)


def test_lines_are_typed_or_quarantined(spark, tmp_path):
    lines = {
        1: line(id=" 7 ", service_area='" A ""x"", b "', new_cellphone_user="T", created_at="2024-01-01T05:06:07"), 2: line(id='"8"', service_area='""', credit_rating=" "),
        3: line(id="1", service_area='"a"b'), 4: line(id="1") + ",", 5: line(id="1")[:-1], 6: line(id=""), 7: line(id="1", unique_subs="2147483648"),
        8: line(id="1", new_cellphone_user="yes"), 9: line(id="1", credit_rating="elevenchars"), 10: line(id="1", service_area='"open'),
        11: line(id="1", service_area='"' + 'x""' * 20_000 + '"'),
    }
    rows = [(i, "f", None, "subscriber", text) for i, text in lines.items()] + [(12, "f", None, "Subscriber", "1"), (13, "f", None, "billing", "1")]
    typed = TypedExtracts(spark, str(tmp_path)).write(spark.createDataFrame(rows, "line_id bigint, extract_file string, received_at timestamp_ntz, table_name string, line string"))
    got = {r.id: (r.service_area, r.credit_rating, r.new_cellphone_user, r.created_at) for r in typed.table(SUBSCRIBER).collect()}
    assert got == {7: (' A "x", b ', None, True, dt.datetime(2024, 1, 1, 5, 6, 7)), 8: ("", " ", None, None)}
    assert {r.line_id: (r.column_name, r.problem) for r in typed.quarantine().collect()} == {
        3: (None, "malformed"), 4: (None, "too_many_fields"), 5: (None, "too_few_fields"), 6: ("id", "missing"), 7: ("unique_subs", "out_of_range"),
        8: ("new_cellphone_user", "invalid"), 9: ("credit_rating", "out_of_range"), 10: (None, "malformed"), 11: ("service_area", "out_of_range"),
        12: (None, "unknown_table"), 13: (None, "unknown_table")}


def test_accepted_demographics_match_a_csv_reader(spark, tmp_path):
    extracts = load_sources(spark, data_dir("odd"))["table_extracts"]
    typed = TypedExtracts(spark, str(tmp_path)).write(extracts)
    shapes = {"bigint": r"-?\d+", "int": r"-?\d+", "boolean": "(?i)t|f|true|false", "timestamp_ntz": r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?)?"}
    expected = Counter()
    for r in extracts.where("table_name = 'demographics'").collect():
        fields = next(csv.reader(io.StringIO(r.line, newline="")))
        if len(fields) != len(DEMOGRAPHICS.columns):
            continue
        good = all(re.fullmatch(shapes[f.dataType.simpleString()], v.strip()) or v.strip() == "" and f.name not in DEMOGRAPHICS.required
                   if f.dataType.simpleString() in shapes else len(v) <= DEMOGRAPHICS.text_limits[f.name] for f, v in zip(DEMOGRAPHICS.schema, fields))
        if good and all(abs(int(v)) < 2**31 for f, v in zip(DEMOGRAPHICS.schema, fields) if f.dataType.simpleString() == "int" and v.strip()):
            expected[int(fields[0]), int(fields[1]), fields[DEMOGRAPHICS.columns.index("occupation")] or None] += 1
    assert expected and Counter(tuple(r) for r in typed.table(DEMOGRAPHICS).select("id", "customer_id", "occupation").collect()) == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reconciliation_matches_row_sets(spark, tmp_path, scale):
    tables = load_sources(spark, data_dir(scale))
    typed = TypedExtracts(spark, str(tmp_path)).write(tables["table_extracts"])
    expected = {}
    for spec in EXTRACTED:
        ours, theirs = (defaultdict(set), defaultdict(set))
        for held, df in ((ours, typed.table(spec)), (theirs, tables[spec.name])):
            for r in df.collect():
                held[r.id].add(tuple(r))
        for i, rows in ours.items():
            if rows - theirs[i]:
                lacking = [c for k, c in enumerate(spec.columns) if {r[k] for r in rows} - {r[k] for r in theirs[i]}]
                expected[spec.name, i] = ("different", lacking) if theirs[i] else ("missing", None)
    got = reconcile_extracts(typed, tables).collect()
    assert expected and len(got) == len(expected) and {(r.table_name, r.id): (r.problem, r.differing) for r in got} == expected


def test_values_may_differ_only_in_their_combination(spark):
    rows = lambda *areas: spark.createDataFrame([(1, i, a) for i, a in areas], "id bigint, months_in_service int, service_area string")
    spec = type(SUBSCRIBER)("subscriber", rows().schema)
    got = differences(rows((1, "b"), (2, None)), rows((1, None), (2, "b")), spec).collect()
    assert [tuple(r) for r in got] == [("subscriber", 1, "different", [])]


def test_records_from_extracts_have_all_accepted_subscribers(spark):
    got = records_from_extracts_job(spark, data_dir("sf0.001"))
    known = load_sources(spark, data_dir("sf0.001"))["subscriber"].select("id").distinct().count()
    assert 0.8 * known < got.select("customer_id").distinct().count() <= 1.1 * known
    assert got.where("MonthlyRevenue is not null and MonthlyMinutes is not null and MonthsInService is not null").count() > 0


def test_records_stand_as_before_each_cancellation(spark):
    tables = load_sources(spark, data_dir("sf0.001"))
    got = defaultdict(Counter)
    for r in records_at_cancellation(tables).collect():
        got[r.cancellation_id][tuple(r)[1:]] += 1
    ended = tables["cancellation"].where("customer_id is not null and cancelled_on is not null").orderBy("cancellation_id").collect()
    assert len(got) > 1 and set(got) <= {c.cancellation_id for c in ended}
    for c in ended[:: len(ended) // 4]:
        before = tables.mapped(lambda _n, df: df.where(F.col("created_at") < F.lit(str(c.cancelled_on)).cast("timestamp_ntz")), [s.name for s in SOURCE_TABLES])
        own = restrict_to_customers(before, spark.createDataFrame([(c.customer_id,)], "customer_id bigint"))
        records = fill_zero(customer_features(own, None, keep_key=False).drop(CURSOR_COLUMN)).collect()
        assert got.get(c.cancellation_id, Counter()) == Counter((c.customer_id, c.cancelled_on, c.reason, *r) for r in records)


def test_drivers_match_pairwise_comparison(spark):
    records = churn_training_set(load_sources(spark, data_dir("sf0.001"))).limit(200).persist()
    rows, got = records.collect(), {r.feature: r for r in churn_drivers(records).collect()}
    assert set(got) == set(EXPORT_COLUMNS)
    for name in ("MonthlyRevenue", "PercChangeMinutes", "TruckOwner", "Occupation", "AgeHH1"):
        value = {r[name]: None for r in rows}
        for v in value:
            same = [r.churned for r in rows if r[name] == v]
            value[v] = {"True": 1, "False": 0, "0": 0}[v] if name == "TruckOwner" else sum(same) / len(same) if name == "Occupation" else float(v)
        gone, stayed = ([value[r[name]] for r in rows if r.churned is kind] for kind in (True, False))
        wins = sum((a > b) + (a == b) / 2 for a in gone for b in stayed)
        assert got[name].separation == pytest.approx(wins / len(gone) / len(stayed))
        assert (got[name].mean_churned, got[name].mean_stayed) == pytest.approx((sum(gone) / len(gone), sum(stayed) / len(stayed)))
    none = churn_drivers(records.where("not churned")).first()
    assert none.separation is None and none.mean_churned is None and none.mean_stayed is not None
    assert churn_drivers(records.limit(0)).where("separation is null and mean_stayed is null").count() == len(EXPORT_COLUMNS)
