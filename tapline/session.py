"""Session helpers: building a session, the shared checkpoint folder and
size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a join side may hold to be broadcast. A side is only
# broadcast after its row count has been measured under this bound.
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(app_name: str = "tapline", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session configured for these jobs (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Spark removes a checkpoint once nothing refers to it any more, also
        # after a failed gate.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Pages may repeat a key inside one object; the last value wins.
        "spark.sql.variant.allowDuplicateKeys": "true",
        # Stream state (one key per fetch attempt for de-duplication) lives in
        # RocksDB on local disk instead of the executor heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on to an existing session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and intermediate tables go there. When the setting is
    missing (a local session), a fresh folder under the system temp directory
    is named and registered, but only for a local master; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="tapline-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_step(df: DataFrame) -> DataFrame:
    """Write what one step of a loop made to the shared folder and read it back.

    A checkpoint keeps the size that the planner estimated for it. Where a loop
    joins its own results, these estimates multiply and gain digits at every step,
    until planning takes longer than the work. A stored table has the size of its files.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when measured small.

    The small side is counted first; when it holds at most ``row_limit`` rows
    it is broadcast, otherwise the join is left to a shuffle join (and AQE).
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "leftsemi", "left_anti", "leftanti"):
        return big.join(small, on, how)
    n = small.count()
    if n <= row_limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` when it arrives in fewer partitions
    than the cluster has cores (a few large files), so that per-row parsing
    uses every core. Inputs already split finer are left as they are.
    """
    if df.isStreaming:
        return df
    sc = df.sparkSession.sparkContext
    if df.rdd.getNumPartitions() < sc.defaultParallelism:
        return df.repartition(sc.defaultParallelism, *keys)
    return df
