"""Partitioned reads of relational source tables over JDBC.

Each table is read on its own, split into range queries on a numeric column, so executors fetch in
parallel; joins happen in Spark afterwards. The range comes from the database itself unless it is given.
Timestamps without a zone are read as ``timestamp_ntz``. The result is conformed to the table's declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telefeat.operators.rules import conform_to
from telefeat.specs import SOURCE_TABLES, SPECS


def jdbc_reader(spark: SparkSession, url: str, properties: dict | None):
    return spark.read.format("jdbc").options(url=url, preferTimestampNTZ="true", **(properties or {}))


def scan_jdbc(spark: SparkSession, url: str, table: str, num_partitions: int, partition_column: str = "id",
              bounds: tuple[int, int] | None = None, properties: dict | None = None) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised query with an alias) in ``num_partitions`` parallel queries.

    Without ``bounds`` the least and greatest value of the partition column are asked for first, in one small query.
    They only shape the split: rows outside them, or without a value, are still read. To read a table in one task,
    ask for one partition.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    reader = jdbc_reader(spark, url, properties).option("dbtable", table)
    if num_partitions > 1:
        if bounds is None:
            ask = f"SELECT min({partition_column}) AS least, max({partition_column}) AS most FROM {table}"
            least, most = jdbc_reader(spark, url, properties).option("query", ask).load().first()
            bounds = (int(least or 0), int(most or 0))
        low, high = bounds
        reader = reader.options(partitionColumn=partition_column, lowerBound=str(low), upperBound=str(max(high, low + 1)), numPartitions=str(num_partitions))
    df = reader.load()
    name = table.split(".")[-1]
    return conform_to(df, SPECS[name].schema) if name in SPECS else df


def snapshot_jdbc(spark: SparkSession, url: str, out_dir: str, num_partitions: int, properties: dict | None = None) -> list[str]:
    """Copy the six source tables from a database into Parquet folders under ``out_dir``."""
    written = []
    for spec in SOURCE_TABLES:
        path = f"{out_dir.rstrip('/')}/{spec.name}.parquet"
        scan_jdbc(spark, url, spec.name, num_partitions, properties=properties).write.mode("overwrite").parquet(path)
        written.append(path)
    return written
