"""Session helpers: table locations and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` (file or folder)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def table_glob(root: str, name: str) -> str:
    """A path pattern for a table that a file stream source can follow.

    A file stream source needs a folder or a glob; the glob also matches a
    table stored as a single file.
    """
    return os.path.join(root, f"{name}.parq[u]et")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Clusters name it in ``spark.checkpoint.dir``; it is read from the session.
    Only when it is unset (a local session, as in tests) a private scratch
    folder is created and recorded in the session.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="equilake-")
        spark.conf.set(CHECKPOINT_CONF, path)
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
    except Exception:
        # Connect sessions have no SparkContext; the conf value still names the folder.
        pass
    return path


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh, unused path below the work folder for one run's output."""
    return os.path.join(work_dir(spark).rstrip("/"), kind, uuid.uuid4().hex)


def staged(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    A written table survives the loss of executors and cuts the lineage, so
    later steps that read it several times don't compute it again.
    """
    path = new_location(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
