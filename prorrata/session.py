"""Session settings and shared-storage helpers.

The settings favour large inputs: adaptive execution re-plans joins and shuffle
sizes at run time, splits skewed join partitions and turns small join sides into
broadcasts only after it has measured them.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keeps derived AES keys (64 hex digits) out of plan strings and the event log.
    "spark.sql.redaction.string.regex": "(?i)[0-9a-f]{64}",
    "spark.ui.enabled": "false",
    # Keeps the state of streams, such as every payment id seen, on disk instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the settings this library expects."""
    builder = SparkSession.builder.appName("prorrata")
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Written tables and cut lineages go below it, so that any executor (and a
    restarted driver) can read them. Where the session names none, a session that
    runs in one process (`local[...]`) gets a fresh temporary folder; on a cluster
    this raises, since executors cannot read each other's local folders.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/prorrata/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a fresh folder on shared storage and read it back.

    Later steps start from the written rows: nothing before them is computed again,
    and losing an executor costs no more than rereading a file. The files are packed
    tightly, as they lie beside the shuffles and results of the steps that read them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
