"""Streaming jobs resume from their checkpoints and end where the batch jobs are."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from telefeat.functions.columns import fill_zero
from telefeat.plans.features import customer_features
from telefeat.sources.files import Files
from telefeat.sources.tables import load_sources
from telefeat.specs import BILLING, CURSOR_COLUMN, SOURCE_TABLES
from telefeat.streaming.billing import LATEST_COLUMNS, latest_billing_rows, maintain_latest_billing
from telefeat.streaming.changes import track_changed_customers
from telefeat.streaming.export import continuous_export
from telefeat.streaming.io import latest_publication
from telefeat.streaming.latest import LatestRows
from tests.fixtures import day, edge_tables, frame


def _write_tables(tables, base, split):
    """Append each table's rows whose id is in ``split`` as new files under ``base``."""
    for spec in SOURCE_TABLES:
        tables[spec.name].where(split).write.mode("append").parquet(f"{base}/{spec.name}.parquet")


def _records(spark, base):
    feats = customer_features(load_sources(spark, base), None, keep_key=True).drop(CURSOR_COLUMN)
    return Counter(tuple(r) for r in fill_zero(feats, keep=("customer_id",)).collect())


def test_continuous_export_resumes_from_stored_rows_alone(spark, tmp_path):
    t = edge_tables(spark)
    whole, base, out = (str(tmp_path / n) for n in ("whole", "src", "out"))
    run = lambda: continuous_export(spark, base, out, str(tmp_path / "ckpt"), str(tmp_path / "latest")).awaitTermination()
    _write_tables(t, base, F.col("id") <= 2)
    run()
    for spec in SOURCE_TABLES:  # files that a batch has read are not needed again
        for part in (tmp_path / "src" / f"{spec.name}.parquet").glob("*.parquet"):
            part.unlink()
    _write_tables(t, base, F.col("id") > 2)
    run()
    assert sorted(p.name for p in (tmp_path / "out").glob("batch_id=*")) == ["batch_id=0", "batch_id=1"]
    _write_tables(t, whole, F.lit(True))
    assert Counter(tuple(r) for r in latest_publication(spark, out).collect()) == _records(spark, whole)


def _bills(bills):
    """Billing rows in the store's form."""
    return bills.select(F.lit("billing").alias("table_name"), "customer_id", F.col("period_date").alias("row_date"),
                        F.struct(*bills.columns).alias("billing"))


def test_a_replayed_batch_stores_the_same_rows(spark, tmp_path):
    store = LatestRows(spark, str(tmp_path), [BILLING], bucket_rows=2)
    rows = _bills(edge_tables(spark)["billing"])
    store.merge(rows.where("billing.id <= 4"), 0)
    store.merge(rows.where("billing.id > 4"), 1)
    once = sorted(r["id"] for r in store.table(store.newest(), "billing").collect())
    store.merge(rows.where("billing.id > 4"), 1)
    assert sorted(r["id"] for r in store.table(store.newest(), "billing").collect()) == once == [2, 4, 5, 6, 7, 8]


def test_a_batch_is_computed_once(spark, tmp_path):
    """Also after an empty first batch; repeated rows stay, rows without a customer or date don't."""
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    bills = edge_tables(spark)["billing"].collect()
    bills += [bills[-1], *frame(spark, "billing", [{"id": 90, "customer_id": 1}, {"id": 91, "period_date": day("2024-09-01")}]).collect()]
    batch = lambda rows: _bills(spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), BILLING.schema))
    ids = lambda store: sorted(r["id"] for r in store.table(store.newest(), "billing").collect())
    whole = LatestRows(spark, f"{tmp_path}/whole", [BILLING])
    assert whole.merge(batch(bills), 0).count() == 7 and computed.value == len(bills)
    assert ids(whole) == [2, 4, 5, 6, 7, 8, 8]
    late = LatestRows(spark, f"{tmp_path}/late", [BILLING])
    assert late.merge(batch([]), 0).count() == 0
    for n, rows in enumerate((bills[:4], bills[4:]), 1):
        late.merge(batch(rows), n)
    assert ids(late) == ids(whole) and computed.value == 2 * len(bills)


def test_state_grows_with_customers_and_not_with_batches(spark, tmp_path):
    columns = [(F.lit(None) if f.name not in ("id", "customer_id", "period_date") else F.col(f.name)).cast(f.dataType).alias(f.name) for f in BILLING.schema]
    bills = lambda first, step, day: _bills(spark.range(first, 20_000, step).selectExpr(
        "id", "id as customer_id", f"date_add(DATE'2024-01-01', {day}) as period_date").select(*columns)).coalesce(2)
    files = Files(spark)
    store = LatestRows(spark, str(tmp_path), [BILLING], bucket_rows=5_000, most_changes=3)
    store.merge(bills(0, 1, 0), 0)
    start, sizes = files.size(str(tmp_path)), []
    for day in range(1, 13):  # each batch brings a newer bill of every hundredth customer
        assert store.merge(bills(day, 100, day), day).count() == 200
        assert files.size(f"{tmp_path}/change-{day}") < start / 20
        sizes.append(files.size(str(tmp_path)))
        if day == 6:  # another run goes on, with other settings
            store = LatestRows(spark, str(tmp_path), [BILLING], bucket_rows=3_000, most_changes=2)
    assert max(sizes) < 1.4 * start
    store.merge(bills(0, 2, 20), 13)
    assert store.manifest(13)["buckets"] > store.manifest(0)["buckets"]
    got = {r.customer_id: r.row_date for r in store.newest().collect()}
    assert len(got) == 20_000 and {i: (d - dt.date(2024, 1, 1)).days for i, d in got.items()} == {
        i: 20 if i % 2 == 0 else i % 100 if i % 100 <= 12 else 0 for i in range(20_000)}
    assert set(store.superseded()) <= {f"{tmp_path}/{n}" for n in files.names(str(tmp_path))}


def test_changed_customers_count_once_across_restarts(spark, tmp_path):
    t = edge_tables(spark)
    base, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_tables(t, base, F.col("id") <= 2)
    track_changed_customers(spark, base, out, ckpt, since="2024-03-01T00:00:00").awaitTermination()
    _write_tables(t, base, F.col("id") > 2)
    track_changed_customers(spark, base, out, ckpt, since="2024-03-01T00:00:00").awaitTermination()
    got = {r["customer_id"]: r["changes"] for r in latest_publication(spark, out).collect()}
    src = load_sources(spark, base)
    want = Counter()
    for spec in SOURCE_TABLES:
        for r in src[spec.name].where("updated_at > TIMESTAMP_NTZ'2024-03-01 00:00:00'").select(spec.customer_col).collect():
            if r[0] is not None:
                want[r[0]] += 1
    assert got == dict(want)


def test_latest_billing_state_matches_batch(spark, tmp_path):
    t = edge_tables(spark)
    base, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_tables(t, base, F.col("id") <= 3)
    maintain_latest_billing(spark, base, out, ckpt).awaitTermination()
    _write_tables(t, base, F.col("id") > 3)
    maintain_latest_billing(spark, base, out, ckpt).awaitTermination()
    got = Counter(tuple(r) for r in latest_billing_rows(spark, out).collect())
    billing = load_sources(spark, base)["billing"]
    latest = billing.join(
        billing.groupBy("customer_id").agg(F.max("period_date").alias("period_date")),
        ["customer_id", "period_date"], "left_semi",
    )
    assert got == Counter(tuple(r) for r in latest.select(*LATEST_COLUMNS).collect())
