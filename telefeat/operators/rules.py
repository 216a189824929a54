"""Declared table rules as DataFrame jobs.

Parquet tables accept NOT NULL without enforcing it and have no keys, references or cascading
deletes, so each rule a relational source would enforce on write becomes a check or a rewrite
here. All of them are joins and aggregations; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from telefeat.session import ensure_checkpoint_dir

# Repeated keys are broadcast up to this number (some 10 MB).
BROADCAST_KEYS = 500_000
AUDIT_COLUMNS = ("created_at", "updated_at")


def over_length(df: DataFrame, limits: Mapping[str, int], table_name: str) -> DataFrame:
    """One row per value longer than its column's limit, counted in characters, untrimmed."""
    found = F.array(*[
        F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.length(c).cast("int").alias("length")))
        for c, n in limits.items()
    ])
    return df.where(any_over_length(limits)).select(
        F.lit(table_name).alias("table_name"), "id", F.inline(F.array_compact(found)))


def any_over_length(limits: Mapping[str, int]) -> Column:
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.length(F.col(c)) > n, F.lit(False))
    return cond


def check_not_null(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """One row per row and required column that is NULL."""
    found = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return df.where(any_null(cols)).select(
        F.lit(table_name).alias("table_name"), "id", F.explode(F.array_compact(found)).alias("column_name"))


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def repeated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Key values held by two or more rows (NULL is one value), found from the key column alone.

    They are stored and counted, and broadcast to their users only when there are few.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = df.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows >= 2")
    keys = keys.select("_repeated").checkpoint()
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def check_primary_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Key values held by two or more rows: ``copies`` rows, ``versions`` distinct rows.

    Only rows with a repeated key are compared as a whole. Exact repeats are combined first
    (map-side), so a key with many identical copies is cheap. NULL keys form one group.
    """
    per_row = (
        df.join(repeated_keys(df, key), F.col(key).eqNullSafe(F.col("_repeated")), "left_semi")
        .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    )
    return per_row.groupBy(key).agg(F.sum("_copies").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))


def check_foreign_key(child: DataFrame, parent_keys: DataFrame, on: str = "customer_id") -> DataFrame:
    """Child rows whose non-NULL reference matches no parent (NULLs are a separate rule)."""
    return child.where(F.col(on).isNotNull()).join(parent_keys, on, "left_anti")


def flag_parent(child: DataFrame, parent_keys: DataFrame, on: str = "customer_id",
                flag: str = "_has_parent") -> DataFrame:
    """Adds a boolean: does the row's reference match a parent key (NULL reference: false)."""
    marked = parent_keys.select(F.col(on), F.lit(True).alias(flag))
    return child.join(marked, on, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def validate(df: DataFrame, rules: Sequence[tuple[str, Column]], key: str = "id",
             repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split a table into (valid, rejected) rows.

    ``rules`` are (name, breaks) pairs in priority order. Rows breaking a rule are rejected
    with the first rule they break. Exact repeats of a passing row count once; a key held by two
    or more different passing rows is a conflict and all of its rows are rejected with rule
    ``key_conflict``. ``valid`` has one row per remaining key, values unchanged. Whole rows are compared
    only where a key is repeated; ``repeated`` gives those keys if the caller has a cheaper way to them.
    Rows that break a rule or repeat a key are stored once, so that the table isn't read again for each use of them.
    """
    cols = df.columns
    rule = F.lit(None).cast("string")
    for name, breaks in reversed(rules):
        rule = F.when(breaks, F.lit(name)).otherwise(rule)
    tagged = df.withColumn("_rule", rule)
    repeated = repeated_keys(df, key) if repeated is None else repeated
    same = F.col(key).eqNullSafe(F.col("_repeated"))
    ensure_checkpoint_dir(df.sparkSession)
    set_aside = (
        tagged.join(repeated.withColumn("_again", F.lit(True)), same, "left")
        .where(F.col("_rule").isNotNull() | F.col("_again")).select(*cols, "_rule").checkpoint()
    )
    candidates = set_aside.where(F.col("_rule").isNull()).select(*cols)
    versions = (
        candidates.dropDuplicates()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_versions"), F.any_value(F.struct(*cols)).alias("_row"))
    )
    valid = tagged.where(F.col("_rule").isNull()).select(*cols).join(repeated, same, "left_anti").unionByName(
        versions.where("_versions = 1").select("_row.*"))
    rejected = set_aside.where(F.col("_rule").isNotNull()).withColumnRenamed("_rule", "rule")
    rejected = rejected.unionByName(
        candidates.join(versions.where("_versions > 1").select(F.col(key).alias("_repeated")), same, "left_semi")
        .withColumn("rule", F.lit("key_conflict"))
    )
    return valid, rejected


def cascade_delete(df: DataFrame, ids: DataFrame, on: str, counts: Observation | None = None) -> DataFrame:
    """Rows whose ``on`` column is not among the distinct ids; NULL references stay.

    ``counts`` receives the number of rows ``before`` and ``after`` from the job that computes the result.
    """
    marked = flag_parent(df, ids.withColumnRenamed("customer_id", on), on, "_deleted")
    if counts:
        # Counted after the join, in the stage that gives the result, as Spark counts its tasks only once.
        marked = marked.observe(counts, F.count(F.lit(1)).alias("before"), F.count_if(~F.col("_deleted")).alias("after"))
    return marked.where(~F.col("_deleted")).select(*df.columns)


def assign_ids(df: DataFrame, order_col: str, start: Column | int, id_col: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Gap-free increasing ids ``start + 1, start + 2, ...`` in ``order_col`` order.

    The rows are range-partitioned on the order column and the lineage is cut with a reliable
    checkpoint, so every later use sees the same partitions. Each row's id is its position within
    its partition plus the row count of all earlier partitions: no window ever spans the data,
    and the result does not depend on how the input was partitioned.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, F.col(order_col))
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_pid").orderBy(order_col))
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: bounded by the partition count, so this window is tiny.
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (base + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_pid", "_pos", "_offset")
    )


def stamp_audit_columns(df: DataFrame, now: Column | str | None = None,
                        cols: Sequence[str] = AUDIT_COLUMNS) -> DataFrame:
    """Adds absent audit columns set to ``now``; a present column, NULLs included, is kept."""
    if now is None:
        stamp = F.localtimestamp()
    elif isinstance(now, str):
        stamp = F.lit(now).cast("timestamp_ntz")
    else:
        stamp = now
    missing = {c: stamp.cast("timestamp_ntz") for c in cols if c not in df.columns}
    return df.withColumns(missing) if missing else df


def conform_schema(df: DataFrame, spec) -> tuple[DataFrame, DataFrame]:
    """Type a table by its declared spec: (rows that fit, rejected rows with a reason).

    Every column is cast with ``try_cast``; a non-NULL input that casts to NULL (bad text, a
    number too large for its precision) rejects the row, as does text longer than its limit.
    Decimals round half away from zero to their scale. The first failing column names the reason.
    """
    typed = df.select(
        *[F.col(f.name).alias(f"_in_{f.name}") for f in spec.schema.fields if f.name in df.columns],
        *[
            (F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType))
            .alias(f.name)
            for f in spec.schema.fields
        ],
    )
    reason = F.lit(None).cast("string")
    for f in reversed(spec.schema.fields):
        checks = []
        if f.name in df.columns:
            checks.append((F.col(f"_in_{f.name}").isNotNull() & F.col(f.name).isNull(), f"bad_{f.name}"))
        limit = spec.text_limits.get(f.name)
        if limit is not None and isinstance(f.dataType, StringType):
            checks.append((F.coalesce(F.length(F.col(f.name)) > limit, F.lit(False)), f"too_long_{f.name}"))
        for cond, name in reversed(checks):
            reason = F.when(cond, F.lit(name)).otherwise(reason)
    flagged = typed.withColumn("reason", reason)
    valid = flagged.where(F.col("reason").isNull()).select(*spec.columns)
    rejected = flagged.where(F.col("reason").isNotNull()).select(
        *[F.col(f"_in_{c}").alias(c) for c in spec.columns if c in df.columns], "reason"
    )
    return valid, rejected


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns reordered and cast to a declared schema (missing ones NULL)."""
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def column_definition(spec, name: str, dtype) -> str:
    """A column as declared: text with its limit, audit times defaulting to the insert time."""
    limit = spec.text_limits.get(name)
    kind = f"varchar({limit})" if limit else dtype.simpleString()
    return f"`{name}` {kind}" + (" DEFAULT localtimestamp()" if name in AUDIT_COLUMNS else "")


def create_tables(spark: SparkSession, namespace: str, location: str, specs) -> list[str]:
    """Create the tables (parent first) as external Parquet tables; reruns change nothing.

    Each table is declared over ``<location>/<name>``, so rows already stored there survive a
    rerun, in this session or a later one. Inserts of text beyond its declared limit fail.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    names = []
    for spec in specs:
        cols = ", ".join(column_definition(spec, f.name, f.dataType) for f in spec.schema.fields)
        path = f"{location.rstrip('/')}/{spec.name}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {namespace}.{spec.name} ({cols}) USING parquet "
            f"LOCATION '{path}'"
        )
        names.append(f"{namespace}.{spec.name}")
    return names
