"""Read the source tables with their declared schemas.

Tables live as Parquet under one base folder, one ``<name>.parquet`` file or directory each.
Reading with the declared schema (never inference) keeps types stable across files and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from telefeat.specs import SPECS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One source table with its declared schema."""
    return spark.read.schema(SPECS[name].schema).parquet(table_path(base_dir, name))


class SourceTables(Mapping[str, DataFrame]):
    """Lazily read tables under one base folder, or DataFrames given directly.

    ``SourceTables.of(subscriber=df, ...)`` wraps in-memory frames, so every plan accepts both
    stored tables and DataFrames built by a caller.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "SourceTables":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base_dir is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def with_frames(self, **frames: DataFrame) -> "SourceTables":
        """A copy in which some tables are replaced."""
        merged = {**self._frames, **frames}
        return SourceTables(self.spark, self.base_dir, merged)

    def mapped(self, fn, names) -> "SourceTables":
        """A copy in which each named table is replaced by ``fn(name, df)``."""
        return self.with_frames(**{n: fn(n, self[n]) for n in names})


def load_sources(spark: SparkSession, base_dir: str) -> SourceTables:
    return SourceTables(spark, base_dir)
