"""Reading a published sensor table from a process of its own.

    python -m loko.reader STORE_FOLDER NEW_FOLDER

copies the table's rows to a new Parquet folder, as a dashboard or another
program would that shares nothing with the publisher but the storage. A reader
takes the version that is current when it opens the store and keeps it while
newer ones are published. It runs on its own machine and asks no cluster for
executors, which a publisher that holds them all would make it wait for.
"""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import DataFrame, SparkSession

from loko.schema import SENSOR_DATA
from loko.session import configure, fresh_folder
from loko.sources.store import read_sensor_store

#: Settings that belong to one application, which a new one must not take over.
OWN_SETTINGS = (
    "spark.app.", "spark.driver.host", "spark.driver.port", "spark.driver.bindAddress", "spark.submit.",
    "spark.master", "spark.executor.", "spark.cores.max", "spark.dynamicAllocation.", "spark.ui.enabled",
)

#: Bytes of a table file that a thread of the reader gathers before writing them.
ROW_GROUP_BYTES = 16 * 1024 * 1024


def _submit_args(settings: list[tuple[str, str]]) -> str:
    """A session's settings as arguments for starting a local one that reads the same storage."""
    args = ["--master local[*]", "--conf spark.ui.enabled=false"]
    for key, value in settings:
        if key.startswith("spark.") and not key.startswith(OWN_SETTINGS) and "\n" not in value and '"' not in value:
            args.append(f'--conf "{key}={value}"')
    return " ".join([*args, "pyspark-shell"])


def read_in_new_process(spark: SparkSession, path: str) -> DataFrame:
    """The rows that a newly started application reads from the store at ``path``."""
    out = fresh_folder(spark, "read-by-another")
    library = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k not in ("PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")}
    env["PYSPARK_SUBMIT_ARGS"] = _submit_args(spark.sparkContext.getConf().getAll())
    env["PYTHONPATH"] = os.pathsep.join(p for p in (library, env.get("PYTHONPATH")) if p)
    done = subprocess.run([sys.executable, "-m", "loko.reader", path, out], env=env, capture_output=True, text=True)
    if done.returncode:
        raise RuntimeError(f"the reader of {path} failed: {done.stderr[-2000:]}")
    return spark.read.schema(SENSOR_DATA).parquet(out)


def main(path: str, out: str) -> None:
    """Copy the store's rows to the new folder ``out``."""
    spark = configure(SparkSession.builder.appName("loko-reader").getOrCreate())
    read_sensor_store(spark, path).write.mode("errorifexists").option("parquet.block.size", ROW_GROUP_BYTES).parquet(out)
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
