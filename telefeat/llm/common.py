"""Helpers shared by the corpus operators: table access, stored results and bounded batches."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from telefeat.session import work_dir


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the cluster's shared folder and read it back, which cuts its lineage."""
    path = f"{work_dir(df.sparkSession, purpose)}/table.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a path as Spark writes it, for tasks that read parts of files."""
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def without(df: DataFrame, *names: str) -> DataFrame:
    """`df` without columns of these names in any letter case, so that new ones can't clash."""
    taken = {n.lower() for n in names}
    return df.select(*[f"`{c.replace('`', '``')}`" for c in df.columns if c.lower() not in taken])


def bounded(batches: Iterable[pa.RecordBatch], column: int, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about `max_bytes` of a text or list column, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        measure = (lambda c: pc.multiply(pc.list_value_length(c), 4)) if pa.types.is_list(batch.column(column).type) else pc.binary_length
        sizes = pc.fill_null(measure(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches flat[start : start + length] laid end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each stretch begins and, last, where all end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
