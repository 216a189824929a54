"""CSV exports: one folder of parts per run or, where asked for, one file; and their reading back as text.

Every value is rendered as text before writing, so the file shows each column in its declared
form: integers as ``5``, decimals with their scale (``50.10``, ``0.00``), strings exactly as
stored with outer spaces kept. Fields holding a comma, a quote or a line break are quoted with
inner quotes doubled; an empty string is written as ``""`` and stays distinct from a missing one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from telefeat.sources.files import Files

# Writer and reader options for the export's CSV dialect.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": "true",
    # Exports hold no NULLs: an empty field reads back as the empty string.
    "nullValue": "\u0000",
    "emptyValue": "",
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to its text form (decimals keep their scale)."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header and no index column, replacing ``path``."""
    as_text(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write one CSV file with one header line, replacing any file of that name in a single step.

    Rows are computed in parallel and written by one task, as one object asks for, row by row. The file takes
    shape in a hidden folder beside its place, so readers only ever see a whole one.
    """
    folder, _, name = path.rpartition("/")
    hidden = f"{folder}/.{name}.{uuid.uuid4().hex}"
    files = Files(df.sparkSession)
    try:
        as_text(df).repartition(1).write.options(**CSV_WRITE_OPTIONS).csv(hidden)
        parts = [n for n in files.names(hidden) if n.startswith("part-")]
        if parts:
            files.replace(f"{hidden}/{parts[0]}", path)
        else:  # no rows and so no part: the file has its header alone
            files.write_text(path, ",".join(df.columns) + "\n")
    finally:
        files.remove_made(hidden)


def read_csv_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """An export folder read back with every column as a string."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def run_stamp(run_ts: dt.datetime) -> int:
    """Unix seconds of a zone-free run time, read as UTC."""
    return int(run_ts.replace(tzinfo=dt.timezone.utc).timestamp())


def export_path(root: str, job: str, run_ts: dt.datetime) -> str:
    """A run's export, a folder of parts or one file: ``<root>/<job>/<job>_<unix seconds>.csv``."""
    return f"{root.rstrip('/')}/{job}/{job}_{run_stamp(run_ts)}.csv"
