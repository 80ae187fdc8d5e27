"""Session settings and the shared work folder.

Jobs that write intermediate or published tables put them under the folder
the cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so written tables survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting) and times without a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, app: str = "loko") -> SparkSession:
    """A local session for trials and tests; clusters bring their own."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none, so jobs never fall back to a folder
    that only one machine can see.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if spark.sparkContext.master.startswith("local"):
        # In local mode every executor runs in this process, so a scratch
        # folder on this machine is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loko-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by "
        "the cluster before running jobs that write tables"
    )


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files, so the work is not repeated and a lost
    executor costs no more than its running tasks.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def lasting_folder(spark: SparkSession, name: str, *about: str) -> str:
    """The folder of ``name`` for what ``about`` describes, such as a folder of tables.

    Every application with the same ``spark.checkpoint.dir`` gets the same
    folder, so one finds what another published.
    """
    # Spark gives each application a folder of its own below the named one.
    own = checkpoint_root(spark)
    shared = spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(own.rstrip("/"))
    digest = hashlib.sha256("\n".join(about).encode()).hexdigest()[:16]
    return os.path.join(shared, f"{name}-{digest}")


def broadcast_row_limit(spark: SparkSession) -> int:
    """Largest row count a join side may have to be broadcast."""
    return int(spark.conf.get("loko.broadcast.maxRows", "200000"))
