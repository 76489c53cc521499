"""Session settings, checkpoint folder and scratch folders.

Iterative operators (Louvain, connected components, k-truss) cut their
lineage with reliable ``DataFrame.checkpoint()``, which writes to the folder
named by ``spark.checkpoint.dir``. On a cluster that folder must be shared
storage, so it is read from the session. Only a local-mode session without
one gets a fresh folder in its warehouse.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators are designed around: adaptive execution re-plans
# joins and coalesces partitions at run time, and skew-join handling splits a
# partition that holds a hub vertex or a giant community. The state of streams
# goes to RocksDB, so that it may outgrow the executors' memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "edgeloom",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the context.

    The folder comes from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting. A local-mode session with neither gets a
    fresh folder in its warehouse; a cluster session with neither is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "so iterative operators can checkpoint"
            )
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints-{uuid.uuid4().hex[:12]}"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def materialize_counting(df: DataFrame, condition, name: str = "stage") -> tuple[DataFrame, int]:
    """``materialize`` that also counts the rows meeting ``condition`` in the same job."""
    from pyspark.sql import functions as F

    out, metrics = materialize_observing(df, {"n": F.count_if(condition)}, name)
    return out, int(metrics["n"] or 0)


def materialize_observing(df: DataFrame, metrics: dict, name: str = "stage") -> tuple[DataFrame, dict]:
    """``materialize`` that also evaluates aggregate ``metrics`` in the same job."""
    from pyspark.sql import Observation

    obs = Observation(f"{name}-metrics")
    out = materialize(df.observe(obs, *[expr.alias(key) for key, expr in metrics.items()]), name)
    return out, dict(obs.get)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh Parquet folder under the checkpoint folder and read it back.

    Used once per iteration of a loop: the plan of the result is a plain
    scan, so plans do not grow with the number of iterations, a lost executor
    recomputes nothing older, and the optimizer's size estimates come from
    the real file sizes rather than compounding across iterations (as the
    estimates carried by ``DataFrame.checkpoint`` do).
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    out = spark.read.schema(df.schema).parquet(path)  # a given schema saves a job that reads it
    out._edgeloom_scratch = path
    return out


def release(df: DataFrame) -> None:
    """Delete the folder behind a DataFrame returned by ``materialize``.

    Only folders this process wrote are ever removed; anything else is left
    alone. Call it once nothing refers to ``df`` any more.
    """
    path = getattr(df, "_edgeloom_scratch", None)
    if path is None:
        return
    df._edgeloom_scratch = None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
