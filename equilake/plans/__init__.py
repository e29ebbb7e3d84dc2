"""Jobs: read the lake's tables from a folder and run one operator chain each.

Every job takes ``(spark, root)`` where ``root`` holds the tables as
``<name>.parquet`` and returns a lazy DataFrame.
"""
