"""Schemas of message payloads that grow: which fields there are, since which version, and which records keep to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from equilake.operators.messages import DECODED_SQL

#: Fields of a tick's first schema version, all numbers.
TICK_FIELDS = ("open_price", "high_price", "low_price", "close_price", "volume", "value")
REQUIRED = ("close_price",)
FIELDS = "field string, json_type string, required boolean, schema_version int"
#: Table columns for the JSON types; objects and arrays are kept as JSON text.
COLUMN_TYPES = {"number": "double", "string": "string", "boolean": "boolean", "object": "string", "array": "string"}


def json_type(value: Column) -> Column:
    """number, string, boolean, object or array; null for a JSON null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.isNull() | kind.isin("VOID", "NULL"), F.lit(None)).when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )


def with_payload_types(records: DataFrame) -> DataFrame:
    """Add ``types``, the JSON type of each payload field whose value is not null."""
    data = F.try_variant_get(F.try_parse_json("message_value"), "$.data", "map<string,variant>")
    return records.withColumn("types", F.map_filter(F.transform_values(data, lambda _, v: json_type(v)), lambda _, t: t.isNotNull()))


def first_fields(spark) -> DataFrame:
    return spark.createDataFrame([(f, "number", f in REQUIRED, 1) for f in TICK_FIELDS], FIELDS)


def with_new_fields(records: DataFrame, known: DataFrame) -> DataFrame:
    """The ``known`` fields and those that ``records`` add, each with a schema version of its own.

    A field's type is that of its earliest value, and new fields are numbered in the order of these. The new fields' names are
    found first, so that one aggregate over all records keeps a single value a field and nothing is sorted.
    """
    names = records.select(F.explode(F.map_keys("types")).alias("field")).distinct()
    added = [r.field for r in names.join(known.select("field"), "field", "left_anti").collect()]  # one row a column
    if not added:
        return known
    place = ["broker_time", "kafka_partition", "kafka_offset", "field"]
    first = [F.min(F.when(F.map_contains_key("types", F.lit(f)), F.struct(
        *place[:-1], F.lit(f).alias("field"), F.element_at("types", F.lit(f)).alias("json_type")))) for f in added]
    new = records.agg(F.array(*first).alias("first")).select(F.inline("first"))
    last = known.select(F.max("schema_version")).scalar()
    version = last + F.row_number().over(Window.orderBy(*place))
    return known.unionByName(new.select("field", "json_type", F.lit(False).alias("required"), version.cast("int").alias("schema_version")))


def judge_records(records: DataFrame, fields: list[Row]) -> DataFrame:
    """Add ``broken``, the fields with a value of another type, or required and without one; accepted records have none."""
    types = F.create_map(*(F.lit(x) for f in fields for x in (f.field, f.json_type)))
    required = F.array(*(F.lit(f.field) for f in fields if f.required))
    wrong = F.map_keys(F.map_filter("types", lambda f, t: t != F.element_at(types, f)))
    return records.withColumn("broken", F.concat(wrong, F.array_except(required, F.map_keys("types"))))


def field_report(judged: DataFrame, fields: DataFrame) -> DataFrame:
    """Each field with the accepted records that have a value of it, and the records refused because of it."""
    loaded = F.when(F.size("broken") == 0, F.map_keys("types")).otherwise(F.array().cast("array<string>"))
    counted = judged.select(F.explode(F.concat(
        F.transform(loaded, lambda f: F.struct(f.alias("field"), F.lit(1).alias("loaded"), F.lit(0).alias("refused"))),
        F.transform("broken", lambda f: F.struct(f.alias("field"), F.lit(0).alias("loaded"), F.lit(1).alias("refused"))),
    )).alias("c")).groupBy("c.field").agg(F.sum("c.loaded").alias("loaded"), F.sum("c.refused").alias("refused"))
    none = F.lit(0).cast("bigint")
    return fields.join(counted, "field", "left").select(
        "field", "json_type", "required", "schema_version", F.coalesce("loaded", none).alias("loaded"), F.coalesce("refused", none).alias("refused"))


def payload_columns(accepted: DataFrame, fields: list[Row]) -> DataFrame:
    """Accepted records as table rows with a typed column for each field, null where they lack it.

    Table columns don't differ by case alone, so a field whose name is taken also bears its schema version.
    """
    place = ["kafka_partition", "kafka_offset", "message_key", "broker_time"]
    data, taken, columns = F.try_variant_get(F.try_parse_json("message_value"), "$.data", "map<string,variant>"), set(place), []
    for f in fields:
        name = f"{f.field}_{f.schema_version}" if f.field.lower() in taken else f.field
        taken.add(name.lower())
        columns.append(F.try_variant_get(F.try_element_at("_data", F.lit(f.field)), "$", COLUMN_TYPES[f.json_type]).alias(name))
    return accepted.withColumn("_data", data).select(*place, *columns)


# Reference SQL (DuckDB) over market_messages.
TICK_SCHEMA_EVOLUTION_SQL = f"""
WITH {DECODED_SQL}, tick_data AS (
  SELECT broker_time, kafka_partition, kafka_offset, json_extract(j, '$.data') AS data FROM env WHERE topic = 'market.ticks' AND message_type = 'tick'
), keys AS (SELECT *, unnest(json_keys(data)) AS field FROM tick_data),
typed AS (
  SELECT *, CASE json_type(data, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
    WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN NULL ELSE 'number' END AS kind FROM keys
), found AS (
  SELECT field, arg_min(kind, (broker_time, kafka_partition, kafka_offset)) AS json_type, min((broker_time, kafka_partition, kafka_offset)) AS place
  FROM typed WHERE kind IS NOT NULL AND field NOT IN {TICK_FIELDS} GROUP BY field
), fields AS (
  SELECT unnest({list(TICK_FIELDS)}) AS field, 'number' AS json_type, 1 AS schema_version
  UNION ALL SELECT field, json_type, 1 + row_number() OVER (ORDER BY place, field) FROM found
), breaks AS (
  SELECT DISTINCT kafka_partition, kafka_offset, field FROM typed JOIN fields USING (field) WHERE kind <> json_type
  UNION ALL SELECT kafka_partition, kafka_offset, 'close_price' FROM tick_data
  WHERE coalesce(json_type(data, '$.close_price'), 'NULL') = 'NULL'
)
SELECT field, json_type, field = 'close_price' AS required, CAST(schema_version AS INTEGER) AS schema_version,
  (SELECT count(*) FROM typed t WHERE t.field = f.field AND kind IS NOT NULL
     AND (kafka_partition, kafka_offset) NOT IN (SELECT (kafka_partition, kafka_offset) FROM breaks)) AS loaded,
  (SELECT count(*) FROM breaks b WHERE b.field = f.field) AS refused
FROM fields f
"""
