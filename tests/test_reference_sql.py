"""Queries that a SQL statement can state, checked against DuckDB on the same tables."""

import pytest

from conftest import data_dir
from oracle import assert_matches

from equilake.operators import  messages as msg
from equilake.plans import bars, bus, tables


def test_signal_table_keys_match_reference_sql(spark):
    root = data_dir("sf0.01")
    assert_matches(bus.signal_table_load(spark, root).select("signal_id"), root, msg.SIGNAL_TABLE_KEYS_SQL, key=[0])
