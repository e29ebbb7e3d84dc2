"""Windows that close as soon as every bus partition has passed them.

The engine's watermark follows the newest record of all partitions, so it either
drops records of a partition that is read later than others, or makes every
window wait for the longest lag to expect. Here each partition's progress is kept
by itself. A partition's records come in the order of their broker time and are
late beyond a fixed allowance behind it, so once all partitions have passed a
window's end by that allowance, the window is complete: it is appended once, and
equals the batch result.

Rows of open windows wait in the job's checkpoint folder, one version per
micro-batch. A replayed micro-batch starts from the version before it and replaces
what it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake import market
from equilake.operators.messages import bucket_start
from equilake.sources.lake import remove_folder
from equilake.sources.messages import drop_redeliveries, not_late

PARTITION = ["topic", "kafka_partition"]


def closed_windows(select: Callable[[DataFrame], DataFrame], summarize: Callable[[DataFrame], DataFrame], seconds: int, sink: str, state: str,
                   partitions: int | None = None, idle_seconds: int | None = None, lateness_seconds: int = market.LATENESS_SECONDS):
    """A foreachBatch function that appends ``summarize`` of each closed window to ``sink``, one folder per micro-batch.

    ``select`` turns bus records into rows with ``event_time`` and the columns that tell redeliveries; ``seconds`` is the
    windows' length. Windows wait for the partitions met so far, or for as many as ``partitions`` says: give the number
    where some may first be read long after others. A silent partition holds all windows open, unless ``idle_seconds``
    says how far behind the newest record it may fall before it is no longer waited for.
    """
    written: list[str] = []

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        before, now = (os.path.join(state, str(e)) for e in (epoch - 1, epoch))
        batch = batch.persist()
        rows = select(batch).where(not_late(lateness_seconds))
        reached = batch.groupBy(*PARTITION).agg(F.max("broker_time").alias("reached"))
        if epoch:
            rows = spark.read.schema(rows.schema).parquet(os.path.join(before, "rows")).unionByName(rows)
            reached = spark.read.schema(reached.schema).parquet(os.path.join(before, "reached")).unionByName(reached)
        reached.groupBy(*PARTITION).agg(F.max("reached").alias("reached")).coalesce(1).write.mode("overwrite").parquet(os.path.join(now, "reached"))
        reached = spark.read.schema(reached.schema).parquet(os.path.join(now, "reached"))
        newest, known = reached.agg(F.max("reached"), F.count("*")).first()
        if idle_seconds is not None and newest is not None:
            reached = reached.where(F.col("reached") >= F.lit(newest) - F.make_dt_interval(secs=F.lit(idle_seconds)))
        passed = reached.agg(F.min("reached") - F.make_dt_interval(secs=F.lit(lateness_seconds))).first()[0]
        if partitions and known < partitions:
            passed = None
        end = F.timestamp_add("SECOND", F.lit(seconds), bucket_start(F.col("event_time"), seconds))
        closed = F.coalesce(end <= F.lit(passed).cast("timestamp_ntz"), F.lit(False))
        summarize(drop_redeliveries(rows.where(closed))).write.mode("overwrite").parquet(os.path.join(sink, f"epoch={epoch}"))
        rows.where(~closed).write.mode("overwrite").parquet(os.path.join(now, "rows"))
        batch.unpersist()
        written.append(now)
        if len(written) > 2:  # the one before last is still needed if this micro-batch is replayed
            remove_folder(spark, written.pop(0))

    return write
