"""Schemaless item collections: export scans, flattening and snapshots.

An item export is one JSON object per line. Flattening infers one table
whose columns are the union of all attributes, using Spark's JSON inference
(a distributed pass merged across partitions): an attribute seen as both a
number and a string becomes a string holding the number's JSON text, nested
objects become structs and missing attributes are NULL.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from patronage.sources.catalog import log_preview, new_version, quote
from patronage.sources.files import new_work_dir

log = logging.getLogger("patronage")

# What JSON allows around a value.
JSON_SPACE = " \t\r\n"


def item_scan(spark: SparkSession, path: str, fmt: str = "text", column: str = "item", **options) -> DataFrame:
    """Read an item export as a one-column DataFrame of JSON texts."""
    df = spark.read.format(fmt).options(**options).load(path)
    if fmt == "text":
        df = df.withColumnRenamed("value", column)
    return df.select(column)


def is_blank(line: Column) -> Column:
    return F.coalesce(F.trim(line, F.lit(JSON_SPACE)) == "", F.lit(True))


def is_object(line: Column) -> Column:
    """Whether the line is one JSON object and nothing else.

    Put between brackets, it must read as a list of one element; text after the
    object would spoil the list.
    """
    alone = F.size(F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>")) == 1
    return F.coalesce(F.ltrim(line, F.lit(JSON_SPACE)).startswith("{") & alone, F.lit(False))


def object_lines(items: DataFrame, column: str = "item") -> DataFrame:
    """Lines that hold a JSON object; blank lines and other JSON values are not items."""
    return items.where(is_object(F.col(column)))


def apply_hints(schema: StructType, hints: dict[str, str] | None) -> StructType:
    """Replace the inferred type of hinted top-level attributes, adding absent ones.

    Hints declare attributes known to arrive both as numbers and as strings,
    so their column is a string even when a sample happens to hold only numbers.
    """
    if not hints:
        return schema
    fields = {f.name: f for f in schema.fields}
    for name, type_string in hints.items():
        fields[name] = StructField(name, _parse_type(type_string))
    return StructType([fields[n] for n in sorted(fields)])


def _parse_type(type_string: str) -> DataType:
    return DataType.fromDDL(type_string)


def infer_item_schema(items: DataFrame, column: str = "item", hints: dict[str, str] | None = None) -> StructType:
    """The union schema of the items, by Spark's JSON inference; malformed lines are skipped.

    Inference runs on the JVM over the items as they are. Where the JVM is not
    reachable from Python (a Spark Connect session), the object lines are first
    written as a JSON-lines export under the shared folder and inferred from there.
    """
    texts = object_lines(items, column).select(F.col(column).alias("value"))
    try:
        schema = infer_on_jvm(texts)
    except AttributeError:
        schema = infer_from_export(texts)
    return apply_hints(schema, hints)


def infer_on_jvm(texts: DataFrame) -> StructType:
    spark = texts.sparkSession
    jvm = spark.sparkContext._jvm
    jds = getattr(texts._jdf, "as")(jvm.org.apache.spark.sql.Encoders.STRING())
    jdf = spark._jsparkSession.read().option("mode", "DROPMALFORMED").json(jds)
    return StructType.fromJson(json.loads(jdf.schema().json()))


def infer_from_export(texts: DataFrame) -> StructType:
    spark = texts.sparkSession
    path = f"{new_work_dir(spark, 'item-export')}/lines"
    texts.write.mode("overwrite").text(path)
    return spark.read.option("mode", "DROPMALFORMED").json(path).schema


# Whatever comes before the next number, strings taken whole, and that number.
NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
JSON_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def with_attributes(df: DataFrame, line: str, schema: StructType) -> DataFrame:
    """Add a column for each attribute of the JSON object in column ``line``.

    An attribute that does not fit its column's type is NULL. A number in a
    string column keeps its text: as parsing would respell it (18159.70 as
    18159.7), it is taken from the line with all numbers quoted.

    A line is parsed once for all attributes together, in columns of their own,
    since Spark would parse it again for each attribute taken from the expression itself.
    """
    texts = StructType([f for f in schema.fields if isinstance(f.dataType, StringType)])
    rows = df.select("*", F.from_json(line, schema).alias("_item_parsed")) if schema.fields else df
    if texts.fields:
        rows = rows.select("*", F.from_json(F.regexp_replace(line, NEXT_NUMBER, '$1"$2"'), texts).alias("_item_quoted"))

    def value(field: StructField) -> Column:
        parsed = F.col("_item_parsed")[field.name]
        if field not in texts.fields:
            return parsed
        text = F.col("_item_quoted")[field.name]
        return F.when(text.rlike(JSON_NUMBER), text).otherwise(parsed)

    return rows.select(*(quote(c) for c in df.columns), *(value(f).alias(f.name) for f in schema.fields))


def parse_items(items: DataFrame, schema: StructType, column: str = "item") -> DataFrame:
    """Each line's attributes by the schema, plus whether it is a well-formed object (``_ok``)."""
    line = F.col(column)
    lines = items.select(line.alias("_line"), is_blank(line).alias("_blank"), is_object(line).alias("_ok"))
    return with_attributes(lines, "_line", schema)


def items_to_table(
    items: DataFrame, schema: StructType | None = None, column: str = "item", hints: dict[str, str] | None = None
) -> DataFrame:
    """One row per well-formed item line, one column per attribute."""
    schema = schema or infer_item_schema(items, column, hints)
    return parse_items(items, schema, column).where("_ok").select(*[quote(f.name) for f in schema.fields])


def bad_lines(items: DataFrame, schema: StructType, column: str = "item") -> DataFrame:
    """Non-blank lines that are not a well-formed JSON object."""
    return parse_items(items, schema, column).where(~F.col("_ok") & ~F.col("_blank")).select(
        F.col("_line").alias(column)
    )


@dataclass(frozen=True)
class ItemSnapshot:
    collection: str
    row_count: int
    bad_lines: int
    path: str


def snapshot_items(
    items: DataFrame,
    root: str,
    collection: str,
    schema: StructType | None = None,
    column: str = "item",
    preview_rows: int = 0,
    hints: dict[str, str] | None = None,
) -> ItemSnapshot:
    """Flatten one collection and replace <root>/<collection> with it.

    Written rows and bad lines are counted while the table is written, in the
    same single pass.
    """
    schema = schema or infer_item_schema(items, column, hints)
    parsed = parse_items(items, schema, column)
    obs = Observation()
    counted = parsed.observe(
        obs,
        F.count_if(F.col("_ok")).alias("rows"),
        F.count_if(~F.col("_ok") & ~F.col("_blank")).alias("bad"),
    )
    with new_version(items.sparkSession, f"{root.rstrip('/')}/{collection}") as made:
        counted.where("_ok").select(*[quote(f.name) for f in schema.fields]).write.mode("append").parquet(made["folder"])
        made["schema"] = schema
    metrics, path = obs.get, made["folder"]
    log.info("items %s: %d rows, %d bad lines at %s", collection, metrics["rows"], metrics["bad"], path)
    log_preview(items.sparkSession.read.parquet(path), collection, preview_rows)
    return ItemSnapshot(collection, int(metrics["rows"]), int(metrics["bad"]), path)


def ingest_items(
    collections: dict[str, DataFrame],
    root: str,
    column: str = "item",
    preview_rows: int = 0,
    hints: dict[str, dict[str, str]] | None = None,
) -> list[ItemSnapshot]:
    """Snapshot each named item collection to <root>/<collection>, one after another."""
    hints = hints or {}
    return [
        snapshot_items(df, root, name, None, column, preview_rows, hints.get(name))
        for name, df in collections.items()
    ]


def item_snapshots_frame(spark: SparkSession, snaps: list[ItemSnapshot]) -> DataFrame:
    rows = [(s.collection, s.row_count, s.bad_lines, s.path) for s in snaps]
    return spark.createDataFrame(rows, "collection string, row_count bigint, bad_lines bigint, path string")
