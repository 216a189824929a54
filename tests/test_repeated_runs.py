"""Runs that are repeated, after success or failure, neither lose nor double anything."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from telefeat.functions.parsing import decimal_field
from telefeat.plans import refresh
from telefeat.plans.exports import (
    INCREMENTAL_JOB,
    ExportLedger,
    full_export,
    incremental_export,
    published_files,
    single_file_export_job,
)
from telefeat.plans.landing import ingest
from telefeat.plans.maintenance import read_version
from telefeat.sources.csv_export import read_csv_text, write_csv_file
from telefeat.sources.tables import load_sources
from telefeat.specs import EXPORT_COLUMNS
from tests.conftest import data_dir

RUN = dt.datetime(2025, 2, 1, 3)


def test_repeating_an_ingest_keeps_its_rows_and_ids(spark, tmp_path):
    tables = load_sources(spark, data_dir("sf0.001"))
    rows = lambda: sorted((r.line_id, r.id) for r in spark.read.parquet(f"{tmp_path}/appended").select("line_id", "id").collect())
    ingest(tables, f"{tmp_path}/appended", f"{tmp_path}/bad", RUN)
    first = rows()
    assert first
    assert ingest(tables, f"{tmp_path}/appended", f"{tmp_path}/bad", RUN).count() == len(first)
    assert rows() == first
    assert ingest(tables, f"{tmp_path}/appended", f"{tmp_path}/bad", RUN + dt.timedelta(days=1)).count() == 0
    assert rows() == first


def test_retried_exports_agree_with_the_ledger(spark, tmp_path):
    tables = load_sources(spark, data_dir("sf0.001"))
    ledger = ExportLedger(spark, f"{tmp_path}/ledger")
    ledger.append({"job": INCREMENTAL_JOB, "run_ts": RUN, "path": None, "rows": None, "cursor_in": "2001-01-01T00:00:00", "cursor_out": None})
    done = lambda: ledger.frame().where(F.col("path").isNotNull()).collect()
    first = incremental_export(tables, ledger, f"{tmp_path}/out", RUN).first()
    assert first.cursor_in == "1970-01-01T00:00:00"
    assert done() == [first] and ledger.cursor(INCREMENTAL_JOB) == first.cursor_out
    assert incremental_export(tables, ledger, f"{tmp_path}/out", RUN).first() == first
    assert done() == [first]
    full = full_export(tables, ledger, f"{tmp_path}/out", RUN).first()
    assert full_export(tables, ledger, f"{tmp_path}/out", RUN).first() == full
    assert len(done()) == 2


def test_one_file_replaces_itself(spark, tmp_path):
    tables = load_sources(spark, data_dir("sf0.001"))
    ledger = ExportLedger(spark, f"{tmp_path}/ledger")
    folder = f"{tmp_path}/out/{INCREMENTAL_JOB}"
    parts = incremental_export(tables, ledger, f"{tmp_path}/parts", RUN).first()
    expected = Counter(map(tuple, read_csv_text(spark, parts.path, EXPORT_COLUMNS).collect()))
    for _ in range(2):
        run = incremental_export(tables, ledger, f"{tmp_path}/out", RUN, single_file=True).first()
        assert [n for n in os.listdir(folder) if n[0] != "."] == [f"{INCREMENTAL_JOB}_1738378800.csv"]
        assert Counter(map(tuple, read_csv_text(spark, run.path, EXPORT_COLUMNS).collect())) == expected
        assert [tuple(r) for r in published_files(spark, folder).collect()] == [(os.path.basename(run.path), ",".join(EXPORT_COLUMNS), run.rows)]
    assert not [n for n in os.listdir(folder) if n.startswith(".") and not n.endswith(".crc")]


def test_one_file_job_and_empty_store(spark, tmp_path):
    got, = single_file_export_job(spark, data_dir("sf0.001"), str(tmp_path / "state")).collect()
    assert got.file_name == "training_records_1736467200.csv" and got.records > 0
    frame = spark.createDataFrame([], "a string, b int")
    write_csv_file(frame, f"{tmp_path}/empty.csv")
    assert (tmp_path / "empty.csv").read_text() == "a,b\n"
    tables = load_sources(spark, data_dir("sf0.001"))
    nobody = tables.with_frames(subscriber=tables["subscriber"].limit(0))
    assert incremental_export(nobody, ExportLedger(spark, f"{tmp_path}/l"), f"{tmp_path}/none", RUN, single_file=True).count() == 0
    assert published_files(spark, f"{tmp_path}/none/{INCREMENTAL_JOB}").count() == 0


@pytest.mark.parametrize("broken", ["cascade_delete_customers", "stored_tables", "incremental_export", None])
def test_a_refresh_cycle_can_be_repeated(spark, tmp_path, monkeypatch, broken):
    """A cycle stops after one of its steps, or not at all, and is run again."""
    tables, state = load_sources(spark, data_dir("sf0.001")), str(tmp_path)
    ledger = ExportLedger(spark, f"{state}/ledger")
    if broken:
        calls, real = [], getattr(refresh, broken)

        def stop(*args):
            calls.append(args)
            if broken == "stored_tables" and len(calls) == 1:  # its second use comes after the tables are stored
                return real(*args)
            raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(refresh, broken, stop)
            with pytest.raises(InterruptedError):
                refresh.refresh(tables, ledger, state, RUN)
    else:
        refresh.refresh(tables, ledger, state, RUN)
    records = refresh.refresh(tables, ledger, state, RUN)[2]
    stored = read_version(spark, f"{state}/tables", "billing")
    lines = spark.read.parquet(f"{state}/billing_appended")
    gone = tables["deletion_requests"].where("customer_id is not null").select("customer_id")
    whole = tables["billing"].unionByName(lines.select(*stored.columns)).join(gone, "customer_id", "left_anti").select(*stored.columns)
    assert lines.count() > 0 and stored.exceptAll(whole).count() == 0 and whole.exceptAll(stored).count() == 0
    assert records == refresh.refresh(tables, ledger, state, RUN)[2]


def test_an_unfinished_batch_is_written_anew(spark, tmp_path):
    tables, run = load_sources(spark, data_dir("sf0.001")), f"run={RUN:%Y%m%dT%H%M%S%f}"
    whole = ingest(tables, f"{tmp_path}/whole", f"{tmp_path}/bad", RUN)
    whole.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/part/{run}")
    assert ingest(tables, f"{tmp_path}/part", f"{tmp_path}/bad", RUN).exceptAll(whole).count() == 0
    assert spark.read.parquet(f"{tmp_path}/part").count() == whole.count()


def test_decimals_are_rounded_once(spark):
    texts = ["0.0049999999999999999999", "0.005", "-0.005", "1.00500000000000000000001", "99999999.994", "7"]
    wide = decimal_field(10, 2).wide(F.col("t"))
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(wide).collect()]
    assert got == [Decimal(x) for x in ("0.00", "0.01", "-0.01", "1.01", "99999999.99", "7.00")]
