"""Raw text extracts of the source tables: typing, quarantine and comparison with the store.

A line holds one row as comma-separated text in its table's column order. It is accepted if it is well formed,
names a known table and gives every column a value that fits its declaration; otherwise it is quarantined with
the first column that fails and why.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.functions.parsing import Field, field_type, first_problem, parse_fields
from telefeat.operators.relational import union_all
from telefeat.plans.features import customer_features
from telefeat.plans.landing import conform
from telefeat.session import state_folder
from telefeat.sources.tables import SourceTables, load_sources
from telefeat.specs import BILLING, SOURCE_TABLES, TableSpec

EXTRACTED = tuple(s for s in SOURCE_TABLES if s is not BILLING)  # billing arrives by its own feed
# A field has no quotes, or stands in quotes with inner ones doubled. Every field follows a comma here.
FIELD_TEXT = r',("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
LINE_TEXT = rf"^(?:{FIELD_TEXT})+$"
QUARANTINE = ("line_id", "extract_file", "table_name", "column_name", "problem", "raw_value")


def split_line(line: F.Column) -> tuple[F.Column, F.Column]:
    """(whether a line is well formed, its fields as text: NULL if empty and not quoted)."""
    led = F.concat(F.lit(","), line)
    fields = F.regexp_extract_all(led, F.lit(FIELD_TEXT), F.lit(1))
    plain = lambda f: F.when(f.startswith('"'), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).when(f != "", f)
    return led.rlike(LINE_TEXT), F.transform(fields, plain)


def parse_extract(extracts: DataFrame, spec: TableSpec) -> DataFrame:
    """Every line of one table: its typed columns, and the first failing column with the reason."""
    whole, fields = split_line(F.col("line"))
    lines = extracts.where(F.col("table_name") == spec.name).select("line_id", "extract_file", "line", whole.alias("_whole"), fields.alias("_fields"))
    shape = (F.when(~F.col("_whole"), "malformed").when(F.size("_fields") < len(spec.columns), "too_few_fields")
             .when(F.size("_fields") > len(spec.columns), "too_many_fields"))
    named = lines.select("line_id", "extract_file", "line", shape.alias("_shape"), *[F.get("_fields", F.lit(i)).alias(c) for i, c in enumerate(spec.columns)])
    kinds = [Field(f.name, field_type(f.dataType, spec.text_limits.get(f.name)), f.name in spec.required) for f in spec.schema.fields]
    parsed = parse_fields(named, kinds, keep=("line_id", "extract_file", "line", "_shape"))
    column, problem, raw = first_problem(kinds)
    formed = F.col("_shape").isNull()
    return parsed.select(
        *spec.columns, "line_id", "extract_file", F.when(formed, column).alias("column_name"), F.coalesce("_shape", problem).alias("problem"),
        F.when(formed, raw).otherwise(F.col("line")).alias("raw_value"))


class TypedExtracts:
    """Extracts typed in one pass per table and stored under ``root``: accepted rows and, beside them, the quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, extracts: DataFrame) -> TypedExtracts:
        def store(spec: TableSpec) -> None:
            parsed = parse_extract(extracts, spec)
            parsed.withColumn("accepted", F.col("problem").isNull()).write.partitionBy("accepted").mode("overwrite").option(
                "partitionOverwriteMode", "static").parquet(f"{self.root}/{spec.name}")

        with ThreadPoolExecutor(len(EXTRACTED)) as pool:
            list(pool.map(store, EXTRACTED))
        unknown = extracts.where(~F.coalesce(F.col("table_name").isin([s.name for s in EXTRACTED]), F.lit(False)))
        unknown.select("line_id", "extract_file", "table_name", F.lit(None).cast("string").alias("column_name"), F.lit("unknown_table").alias("problem"),
                       F.col("line").alias("raw_value")).write.mode("overwrite").parquet(f"{self.root}/unknown")
        return self

    def _stored(self, spec: TableSpec) -> DataFrame:
        kinds = {f.name: f.dataType.simpleString() for f in spec.schema.fields}
        rest = {"line_id": "bigint", "extract_file": "string", "column_name": "string", "problem": "string", "raw_value": "string", "accepted": "boolean"}
        return self.spark.read.schema(", ".join(f"`{c}` {t}" for c, t in {**kinds, **rest}.items())).parquet(f"{self.root}/{spec.name}")

    def table(self, spec: TableSpec) -> DataFrame:
        """The accepted rows with the table's declared columns."""
        return self._stored(spec).where("accepted").select(*spec.columns)

    def quarantine(self) -> DataFrame:
        """Every rejected line with the column that failed first, the reason and the text at fault."""
        rejected = [self._stored(s).where("not accepted").withColumn("table_name", F.lit(s.name)).select(*QUARANTINE) for s in EXTRACTED]
        return union_all([*rejected, self.spark.read.parquet(f"{self.root}/unknown").select(*QUARANTINE)])


def records_from_extracts(typed: TypedExtracts, billing_feed: DataFrame) -> DataFrame:
    """The wide feature table over the accepted lines of all extracts and of the billing feed."""
    accepted = conform(billing_feed)[0]
    billing = accepted.select(*[(F.col(f.name) if f.name in accepted.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in BILLING.schema.fields])
    return customer_features(SourceTables.of(typed.spark, billing=billing, **{s.name: typed.table(s) for s in EXTRACTED}), None)


def differences(extracted: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """`table_name`, `id`, `problem` and `differing` of each id with an extracted row that the store lacks.

    Rows are equal if all columns are, NULLs included. Only stored rows of extracted ids are compared, and columns
    only where an id has a row that fails; their values are counted, never gathered.
    """
    sides = extracted.select("*", F.lit(True).alias("_ours")).union(
        stored.select(*spec.columns).join(extracted.select("id").distinct(), "id", "left_semi").select(*spec.columns, F.lit(False)))
    either = [F.bool_or("_ours").alias("_extracted"), F.bool_or(~F.col("_ours")).alias("_stored")]
    rows = sides.groupBy(*spec.columns).agg(*either)
    wrong = rows.groupBy("id").agg(F.bool_or(F.col("_extracted") & ~F.col("_stored")).alias("_wrong"), F.bool_or("_stored").alias("_known")).where("_wrong")
    columns = F.array(*[F.struct(F.lit(i).alias("at"), F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for i, c in enumerate(spec.columns)])
    values = (rows.join(wrong.where("_known").select("id"), "id", "left_semi").select("id", "_extracted", "_stored", F.inline(columns))
              .groupBy("id", "at", "name", "value").agg(F.bool_or("_extracted").alias("_extracted"), F.bool_or("_stored").alias("_stored")))
    named = values.where("_extracted and not _stored").groupBy("id").agg(F.array_sort(F.collect_set(F.struct("at", "name")))["name"].alias("_columns"))
    none = F.array().cast("array<string>")
    return wrong.join(named, "id", "left").select(
        F.lit(spec.name).alias("table_name"), "id", F.when(F.col("_known"), "different").otherwise("missing").alias("problem"),
        F.when(F.col("_known"), F.coalesce("_columns", none)).alias("differing"))


def reconcile_extracts(typed: TypedExtracts, tables: SourceTables) -> DataFrame:
    """What the store lacks of the extracts' accepted rows, over all extracted tables."""
    return reduce(DataFrame.union, [differences(typed.table(s), tables[s.name], s) for s in EXTRACTED])


def records_from_extracts_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    tables = load_sources(spark, base_dir)
    typed = TypedExtracts(spark, state_folder(spark, "records_from_extracts", state_dir)).write(tables["table_extracts"])
    return records_from_extracts(typed, tables["billing_landing"])


def reconcile_extracts_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    tables = load_sources(spark, base_dir)
    typed = TypedExtracts(spark, state_folder(spark, "reconcile_extracts", state_dir)).write(tables["table_extracts"])
    return reconcile_extracts(typed, tables)
