"""Results do not depend on input order or partitioning."""

import os

from pyspark.sql import functions as F

from conftest import data_dir
from equilake.operators import cleanse, indicators as ind, messages as msg
from equilake.sources.messages import parse_envelope


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_bars_and_indicators_ignore_partitioning(spark):
    bronze = spark.read.parquet(os.path.join(data_dir("odd"), "bronze_prices.parquet"))
    shuffled = bronze.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    a = cleanse.clean_daily_bars(bronze)
    b = cleanse.clean_daily_bars(shuffled)
    assert _sorted(a) == _sorted(b)
    assert _sorted(ind.moving_averages(a)) == _sorted(ind.moving_averages(b))
    assert _sorted(ind.ema_recursive(a)) == _sorted(ind.ema_recursive(b.repartition(3)))


def test_latest_state_ignores_record_order(spark):
    records = spark.read.parquet(os.path.join(data_dir("odd"), "market_messages.parquet"))
    shuffled = records.repartition(5, F.rand(seed=11))
    a = msg.latest_prices(parse_envelope(records), dedup=True)
    b = msg.latest_prices(parse_envelope(shuffled), dedup=True)
    assert _sorted(a) == _sorted(b)
    assert _sorted(msg.active_signals(parse_envelope(records))) == _sorted(msg.active_signals(parse_envelope(shuffled)))
