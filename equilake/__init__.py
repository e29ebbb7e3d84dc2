"""equilake: Spark-native market-data lake operators.

Daily bars, ticks, vendor payloads and message-bus records are processed as
DataFrame plans: landed data is cleansed into trusted bars, indicators and
risk metrics are computed with window functions, bus records are validated,
routed and aggregated in batch or Structured Streaming, and keyed tables are
merged, versioned and read back as of a version or time.
"""

__all__ = ["market"]
