"""The rows that make up every customer's current record, kept up to date from streams of new rows.

The store has a base, cut into buckets of customers, and changes. A micro-batch writes one change: the complete
current rows of the customers it touches, so what it writes grows with the batch and not with the store. Of
several versions of a customer the newest counts. When changes become many they are merged into one, and when
they hold half as many rows as the base, both are merged into a new base, whose number of buckets follows its size.

A small manifest per batch names the base and the changes as of that batch. A replayed batch starts from the
manifest before it, so it writes the same rows again, and the files it read from the source are never needed later.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from telefeat.sources.files import Files
from telefeat.specs import SPECS, TableSpec
from telefeat.streaming.io import table_stream

BUCKET_ROWS = 1_000_000
MOST_CHANGES = 8
EMPTY = {"buckets": 1, "base": None, "changes": {}}


def row_schema(specs: Sequence[TableSpec]) -> StructType:
    """A table's row sits in the column named after the table; the others are NULL."""
    return StructType([
        StructField("table_name", StringType()), StructField("customer_id", LongType()), StructField("row_date", DateType()),
        *[StructField(s.name, s.schema) for s in specs],
    ])


def source_rows(spark: SparkSession, base_dir: str, specs: Sequence[TableSpec],
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New rows of all tables as one stream. Tables without history have one date, so all their rows stay."""
    out = None
    for spec in specs:
        rows = table_stream(spark, base_dir, spec.name, max_files_per_trigger).select(
            F.lit(spec.name).alias("table_name"), F.col(spec.customer_col).alias("customer_id"),
            (F.col(spec.date_col) if spec.date_col else F.lit("1970-01-01").cast("date")).alias("row_date"),
            *[(F.struct(*spec.columns) if s is spec else F.lit(None).cast(s.schema)).alias(s.name) for s in specs],
        )
        out = rows if out is None else out.unionByName(rows)
    return out


class LatestRows:
    """Latest rows under ``root``. ``bucket_rows`` and ``most_changes`` may differ from run to run."""

    def __init__(self, spark: SparkSession, root: str, specs: Sequence[TableSpec],
                 bucket_rows: int = BUCKET_ROWS, most_changes: int = MOST_CHANGES):
        self.spark, self.root, self.specs = spark, root.rstrip("/"), specs
        self.bucket_rows, self.most_changes = bucket_rows, most_changes
        self.files = Files(spark)
        self.made: set[str] = set()

    def manifest(self, batch_id: int) -> dict:
        """What the store consists of after a batch: folders, each with its number of rows."""
        return json.loads(self.files.read_text(f"{self.root}/manifests/{batch_id}.json")) if batch_id >= 0 else EMPTY

    def live(self, batch_id: int) -> set[str]:
        now = self.manifest(batch_id)
        return {*now["changes"], *([now["base"][0]] if now["base"] else [])}

    def superseded(self) -> list[str]:
        """Folders that no coming batch reads, for a clean-up of what earlier runs have left."""
        last = self.last_batch()
        live = self.live(last) | self.live(last - 1) if last >= 0 else set()
        return [f"{self.root}/{name}" for name in self.files.names(self.root) if name != "manifests" and name not in live]

    def last_batch(self) -> int:
        return max((int(n.removesuffix(".json")) for n in self.files.names(f"{self.root}/manifests") if n.endswith(".json") and n[0] != "."), default=-1)

    def bucket(self, buckets: int) -> F.Column:
        return F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")

    def read(self, *folders: str, buckets: Sequence[int] | None = None) -> DataFrame:
        schema = StructType([*row_schema(self.specs), StructField("version", LongType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/{f}" for f in folders] if buckets is None else [f"{self.root}/{f}/bucket={b}" for f in folders for b in buckets]
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def stored(self, state: dict, touched: DataFrame | None = None) -> DataFrame:
        """All versions of the stored rows; with ``touched``, only of these customers, from their buckets."""
        base = state["base"]
        rows = self.read(*state["changes"])
        if base and touched is None:
            rows = rows.union(self.read(base[0]))
        elif base:
            wanted = {r[0] for r in touched.select(self.bucket(state["buckets"])).distinct().collect()}
            rows = rows.union(self.read(base[0], buckets=sorted(wanted & set(base[2]))))
        return rows if touched is None else rows.join(touched, "customer_id", "left_semi").select(*rows.columns)

    def current(self, rows: DataFrame) -> DataFrame:
        """Of each customer's versions only the newest."""
        newest = F.max("version").over(Window.partitionBy("customer_id"))
        return rows.withColumn("_newest", newest).where("version = _newest").drop("_newest")

    def newest(self) -> DataFrame:
        """All latest rows as of the last finished batch."""
        return self.current(self.stored(self.manifest(self.last_batch())))

    def table(self, rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("table_name") == name).select(f"{name}.*").select(*SPECS[name].columns)

    def write(self, rows: DataFrame, folder: str, buckets: int | None = None) -> int:
        """Write rows to a new folder, or again to that of a replayed batch; returns their number."""
        seen = Observation()
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
        if buckets:
            spread = F.pmod(F.xxhash64("customer_id", "table_name"), F.lit(4))
            writer = rows.withColumn("bucket", self.bucket(buckets)).repartition("bucket", spread).write.partitionBy("bucket")
        else:
            writer = rows.write
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(f"{self.root}/{folder}")
        self.made.add(folder)
        return seen.get["rows"]

    def write_base(self, rows: DataFrame, size: int, batch_id: int) -> dict:
        """The state after everything has been written into one base, cut by its size."""
        folder, buckets = f"base-{batch_id}", max(1, math.ceil(size / self.bucket_rows))
        written = self.write(rows, folder, buckets)
        filled = [int(n.removeprefix("bucket=")) for n in self.files.names(f"{self.root}/{folder}") if n.startswith("bucket=")]
        return {"buckets": buckets, "base": [folder, written, filled], "changes": {}}

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Merge a micro-batch and return the current rows of the customers it touched."""
        before = self.manifest(batch_id - 1)
        first = not (before["base"] or before["changes"])
        if not first:  # its customers are looked up first; the first batch, often the whole history, is used only once
            batch = batch.persist()
        try:
            known = batch.where("customer_id is not null").withColumn("version", F.lit(batch_id).cast("long"))
            merged = known if first else self.stored(before, known.select("customer_id").distinct()).unionByName(known)
            customer = Window.partitionBy("customer_id")
            stored = F.max(F.when(F.col("version") < batch_id, F.col("version"))).over(customer)
            rank = F.rank().over(Window.partitionBy("customer_id", "table_name").orderBy(F.desc("row_date")))
            merged = (merged.where("row_date is not null").withColumn("_stored", stored).where(f"version = {batch_id} or version = _stored")
                      .withColumn("_rank", rank).where("_rank = 1").drop("_stored", "_rank").withColumn("version", F.lit(batch_id).cast("long")))
            change = f"change-{batch_id}"
            now = {**before, "changes": {**before["changes"], change: self.write(merged, change)}}
        finally:
            if not first:
                batch.unpersist()
        now = self.compacted(now, batch_id)
        touched = now["base"][0] if first and now["base"] else change
        self.files.write_text(f"{self.root}/manifests/{batch_id}.json", json.dumps(now))
        self.remove_old(batch_id, touched)
        return self.read(touched)

    def compacted(self, state: dict, batch_id: int) -> dict:
        """The state with its changes merged, if there are too many of them or too many rows in them."""
        changed, held = sum(state["changes"].values()), state["base"][1] if state["base"] else 0
        if 2 * changed > held:
            rows = self.stored(state)
            only = len(state["changes"]) == 1 and not held  # then each customer has a single version
            return self.write_base(rows if only else self.current(rows), changed + held, batch_id)
        if len(state["changes"]) > self.most_changes:
            folder = f"merged-{batch_id}"
            return {**state, "changes": {folder: self.write(self.current(self.read(*state["changes"])), folder)}}
        return state

    def remove_old(self, batch_id: int, touched: str) -> None:
        """Delete what this run has made and neither this batch, with its ``touched`` rows, nor a replay of it reads."""
        for folder in self.made - self.live(batch_id) - self.live(batch_id - 1) - {touched}:
            self.files.remove_made(f"{self.root}/{folder}")
            self.made.discard(folder)
