"""Vendor feed, growing schemas, retention of the layers, and reports of refused loads."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from equilake.operators import history, schemas
from equilake.plans import bus, lake as lake_jobs, layers
from equilake.sources import lake

PAYLOADS = ("payload_id bigint, source string, endpoint string, symbol string, request_from date, request_to date, received_at timestamp_ntz, "
            "http_status int, body string")


def tick(offset, data, time="09:00:00"):
    # A tick made up for the test; only its payload varies.
    value = {"source": "SSI", "symbol": "AAA", "timestamp": f"2024-12-02T{time}", "message_type": "tick", "data": data}
    return ("market.ticks", 0, offset, "AAA", json.dumps(value), dt.datetime(2024, 12, 2, 9, 0, offset))


def test_new_fields_are_found_without_sorting_records(spark):
    records = spark.createDataFrame(
        [(9, 0, 1, {"a": "string", "close_price": "number"}), (8, 1, 5, {"a": "number", "b": "boolean"}), (8, 1, 4, {"b": "string"}), (7, 0, 0, {})],
        "broker_time int, kafka_partition int, kafka_offset bigint, types map<string,string>")
    found = schemas.with_new_fields(records, schemas.first_fields(spark))
    assert "SortAggregate(key=[field" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.where("schema_version > 1").collect()] == [("b", "string", False, 2), ("a", "number", False, 3)]


def test_payload_schemas_grow_and_keep_their_types(spark, tmp_path):
    bus_schema = "topic string, kafka_partition int, kafka_offset bigint, message_key string, message_value string, broker_time timestamp_ntz"
    table = str(tmp_path / "ticks")

    def load(name, *ticks):
        root = tmp_path / name
        spark.createDataFrame(ticks, bus_schema).write.parquet(str(root / "market_messages.parquet"))
        return {r.field: tuple(r)[1:] for r in bus.load_evolving_ticks(spark, str(root), table).collect()}

    first = load("one", tick(0, {"close_price": 5.0, "venue": "X"}), tick(1, {"close_price": "5", "lot": 3}), tick(2, {"close_price": 6, "venue": 7}),
                 tick(3, {"volume": 1}), tick(4, {"close_price": 7.0, "open_price": None, "lot": 2}))
    assert first["close_price"] == ("number", True, 1, 2, 2)
    assert first["venue"] == ("string", False, 2, 1, 1)
    assert first["lot"] == ("number", False, 3, 1, 0)
    assert first["open_price"] == ("number", False, 1, 0, 0)
    second = load("two", tick(5, {"close_price": 8.0, "venue": "Y", "auction": True, "Venue": 1}), tick(6, {"close_price": 8.0, "lot": "many"}))
    assert second["Venue"][2] == 4 and second["auction"] == ("boolean", False, 5, 1, 0) and second["lot"] == ("number", False, 3, 0, 1)
    accepted = spark.read.option("mergeSchema", True).parquet(f"{table}/accepted")
    found = accepted.select("kafka_offset", "close_price", "venue", "lot", "auction", "Venue_4").collect()
    assert sorted(map(tuple, found)) == [(0, 5.0, "X", None, None, None), (4, 7.0, None, 2.0, None, None), (5, 8.0, "Y", None, True, 1.0)]
    assert sorted(map(tuple, spark.read.parquet(f"{table}/refused").select("kafka_offset", "broken").collect())) == [
        (1, ["close_price"]), (2, ["venue"]), (3, ["close_price"]), (6, ["lot"])]
    assert spark.read.schema(schemas.FIELDS).parquet(f"{table}/fields").count() == 10


def test_writers_add_columns_but_change_no_type(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("A", 1, 2024)], "symbol string, volume bigint, year int")
    lake.write_partitioned(rows, path, ["year"])
    lake.write_partitioned(rows.withColumn("venue", F.lit("X")), path, ["year"])
    lake.write_partitioned(rows.drop("volume"), path, ["year"])
    with pytest.raises(ValueError, match="volume"):
        lake.write_partitioned(rows.withColumn("volume", F.lit("many")), path, ["year"])
    with pytest.raises(ValueError, match="volume"):
        lake.replace_partitions(rows.withColumn("volume", F.lit(1.5)), path, ["year"])
    stored = spark.read.option("mergeSchema", True).parquet(path).select("symbol", "volume", "venue").collect()
    assert sorted(map(tuple, stored), key=str) == [("A", 1, "X"), ("A", 1, None), ("A", None, None)]
    assert [s.fieldNames() for s in lake.schema_versions(spark, path)] == [["symbol", "volume", "year"], ["symbol", "volume", "year", "venue"]]


def test_layers_are_retained_by_their_policy(spark, tmp_path):
    days = [dt.datetime(2024, 12, 1), dt.datetime(2024, 8, 31), dt.datetime(2023, 12, 31), dt.datetime(2023, 1, 5)]
    table = spark.createDataFrame([("A", d, d.year, d.month) for d in days], "symbol string, timestamp timestamp_ntz, year int, month int")
    hot, cold = str(tmp_path / "hot"), str(tmp_path / "cold")
    tiers = lake_jobs.retain_layer(table, "silver", hot, cold, dt.date(2024, 12, 31)).collect()
    assert {(r.year, r.month): r.tier for r in tiers} == {(2024, 12): "hot", (2024, 8): "cold", (2023, 12): "expired", (2023, 1): "expired"}
    assert [spark.read.parquet(p).count() for p in (hot, cold)] == [1, 1]


def test_every_response_is_reported(spark, tmp_path):
    # Vendor responses made up for the test: one with a good point, one without points, one that is no batch of prices.
    arrived = dt.datetime(2024, 6, 3, 16)
    good = json.dumps({"code": "200", "data": [{"date": "2024-06-03", "open": 5, "high": 6, "low": 4, "close": 5, "volume": 10, "value": 50}]})
    rows = [(1, "VNDIRECT", "history", "AAA", None, None, arrived, 200, good), (2, "VNDIRECT", "history", "BBB", None, None, arrived, 200, "{}"),
            (3, "SSI", "company", "AAA", None, None, arrived, 200, "{}")]
    reports = {r.payload_id: r for r in layers.ingest_responses(spark.createDataFrame(rows, PAYLOADS), str(tmp_path / "bronze")).collect()}
    assert reports.keys() == {1, 2}
    assert reports[1].accepted and not reports[2].accepted and reports[2].score == 0
    assert spark.read.parquet(str(tmp_path / "bronze")).count() == 1


def test_labels_that_name_nothing_say_why(spark):
    root = data_dir("sf0.001")
    labels, changes = (spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in ("snapshot_labels", "price_history"))
    assert "no snapshot" in history.label_problem(labels, changes, "unknown")
    ahead = labels.where(F.col("version") > changes.agg(F.max("_version")).first()[0]).first()
    assert "latest" in history.label_problem(labels, changes, ahead.label)
    assert history.label_problem(labels, changes, "eom-2024-11") is None
