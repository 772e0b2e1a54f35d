"""Where jobs keep the tables they write.

Jobs write history, staging, quarantine and outbox tables under the shared folder that the
session names in ``spark.checkpoint.dir``, so every executor sees them and lineage can be cut by
a written table. The setting is read from the session. Only a local session (``local[...]``
master, one machine) that names no folder gets a fresh folder of its own; a cluster session must
name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured(spark: SparkSession) -> str | None:
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    return path or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set for local sessions if absent)."""
    path = _configured(spark)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="quoteflow-")
        spark.conf.set("spark.checkpoint.dir", path)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
    except Exception:
        pass
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/quoteflow/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, so that later jobs start from the files."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
