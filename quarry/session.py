"""Session settings and durable scratch locations.

Jobs that cut lineage (iterative PageRank, model training rounds) or keep
state (loads, streams) write to the folder the cluster names in
``spark.checkpoint.dir``. It must be a shared file system path so that a lost
executor's work can be read back by any other executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from
# measured sizes (broadcasting only sides proven small at run time) and splits
# skewed shuffle partitions, such as the cast rows of one very large film.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF to keys the session leaves at their defaults."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The durable folder for lineage cuts and job state.

    Taken from the SparkContext, or from the ``spark.checkpoint.dir`` setting.
    Raises when neither is set: a machine-local default would not survive the
    loss of the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and sc.master.startswith("local"):
        # In local mode the one machine is the whole cluster, so its own
        # folder is shared by every executor thread.
        import tempfile

        configured = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path)"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the checkpoint root and read it back: later steps neither repeat its work nor its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of an existing session.

    Zips the package on the driver and hands it to ``addPyFile``, which
    distributes it to every executor, like ``spark-submit --py-files``. Not
    needed where the package is installed on the executors.
    """
    import os
    import tempfile
    import zipfile

    conf_key = "spark.quarry.shipped"
    if spark.conf.get(conf_key, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="quarry-pkg-"), "quarry.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(conf_key, "true")


def spread(df):
    """Round-robin ``df`` over the cluster when it has fewer partitions than cores.

    Large inputs arrive in many file splits and pass through unchanged (no
    shuffle); a small input stored as one row group would otherwise feed a
    costly Python stage from a single task. A stream is always dealt out, as
    an arriving file is often one split.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
