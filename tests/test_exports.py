"""Export runs: CSV text, ledger cursor, idle runs, retries, failures and empty sources."""

import datetime as dt

import pytest

from telefeat.plans.exports import ExportLedger, full_export, incremental_export
from telefeat.plans.ledger import read_cursor, stored_cursors
from telefeat.sources.csv_export import read_csv_text, write_csv
from telefeat.specs import EXPORT_COLUMNS, LEDGER_SCHEMA
from tests.fixtures import edge_tables


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Values made up for the test: quotes, commas, outer spaces, an empty string, a line break.
    df = spark.createDataFrame(
        [('a"b,c', "  padded  ", "", "two\nlines", 5)], "a string, b string, c string, d string, n int"
    )
    path = str(tmp_path / "out.csv")
    write_csv(df, path)
    text = "".join(p.read_text() for p in sorted((tmp_path / "out.csv").glob("*.csv")))
    assert '"a""b,c"' in text and "  padded  " in text and '""' in text
    back = read_csv_text(spark, path, df.columns).first()
    assert tuple(back) == ('a"b,c', "  padded  ", "", "two\nlines", "5")


def _ledger(spark, tmp_path, rows=()):
    seed = str(tmp_path / "seed")
    spark.createDataFrame(list(rows), LEDGER_SCHEMA).write.mode("overwrite").parquet(seed)
    return ExportLedger(spark, str(tmp_path / "ledger"), [seed])


def test_cursor_ignores_unreadable_values(spark, tmp_path):
    rows = [
        ("training_records", dt.datetime(2024, 3, 1), "p1", 1, None, "2024-03-01T00:00:00"),
        ("training_records", dt.datetime(2024, 3, 2), "p2", 1, "2024-03-01", "0"),
        ("training_records", dt.datetime(2024, 3, 3), None, None, None, None),
        ("training_records", dt.datetime(2024, 3, 4), "p4", 1, "x", "2024-02-01"),
    ]
    ledger = _ledger(spark, tmp_path, rows)
    assert ledger.cursor("training_records") == "2024-03-01T00:00:00"
    assert ledger.cursor("other_job") == "1970-01-01T00:00:00"
    info = stored_cursors(ledger.frame()).first()
    assert (info["runs"], info["failed_runs"], info["unparsed"]) == (4, 1, 1)


def test_incremental_runs_move_hold_and_retry(spark, tmp_path):
    t = edge_tables(spark)
    ledger = _ledger(spark, tmp_path, [
        ("training_records", dt.datetime(2024, 3, 1), "p", 1, None, "2024-03-01T00:00:00"),
    ])
    root = str(tmp_path / "exports")
    first = incremental_export(t, ledger, root, dt.datetime(2024, 3, 10)).first()
    assert (first["rows"], first["cursor_in"], first["cursor_out"]) == (11, "2024-03-01T00:00:00", "2024-03-04T00:00:00")
    text = read_csv_text(spark, first["path"], EXPORT_COLUMNS)
    assert text.count() == 11
    # No usage row is newer than the new cursor: the idle run keeps it.
    second = incremental_export(t, ledger, root, dt.datetime(2024, 3, 11)).first()
    assert (second["rows"], second["cursor_in"], second["cursor_out"]) == (8, "2024-03-04T00:00:00", "2024-03-04T00:00:00")
    # A retry of the first run starts from its recorded cursor and appends nothing.
    again = incremental_export(t, ledger, root, dt.datetime(2024, 3, 10)).first()
    assert again["rows"] == 11 and again["path"] == first["path"]
    assert ledger.frame().where("job = 'training_records'").count() == 3
    assert read_cursor(ledger.frame()) == "2024-03-04T00:00:00"


def test_failed_write_leaves_the_cursor(spark, tmp_path):
    t = edge_tables(spark)
    ledger = _ledger(spark, tmp_path)
    blocker = tmp_path / "not_a_folder"
    blocker.write_text("a file where the export folder should go")
    with pytest.raises(Exception):
        incremental_export(t, ledger, str(blocker), dt.datetime(2024, 3, 10))
    assert ledger.cursor("training_records") == "1970-01-01T00:00:00"


def test_empty_subscriber_writes_nothing(spark, tmp_path):
    t = edge_tables(spark)
    t = t.with_frames(subscriber=t["subscriber"].limit(0))
    ledger = _ledger(spark, tmp_path)
    out = incremental_export(t, ledger, str(tmp_path / "exports"), dt.datetime(2024, 3, 10))
    assert out.count() == 0
    assert not (tmp_path / "exports").exists()


def test_full_export_leaves_incremental_cursor(spark, tmp_path):
    t = edge_tables(spark)
    ledger = _ledger(spark, tmp_path)
    row = full_export(t, ledger, str(tmp_path / "exports"), dt.datetime(2024, 3, 10)).first()
    assert (row["job"], row["rows"], row["cursor_in"], row["cursor_out"]) == (
        "training_records_full", 11, None, "2024-03-04T00:00:00")
    assert ledger.cursor("training_records") == "1970-01-01T00:00:00"
