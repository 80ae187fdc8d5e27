"""What newly received readings would change in the sensor table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loko.functions.timefmt import month_of
from loko.operators.sizing import dealt
from loko.operators.stacking import drop_missing, stack_order
from loko.schema import SENSOR_KEY


def review_changes(published: DataFrame, received: DataFrame, rows: int = 0) -> DataFrame:
    """Per variable, site and month: rows before and after taking in ``received``,
    rows added and rows whose value changes.

    Both inputs are stacked readings. The two versions of the table are not
    built: one aggregate per key finds the winner among the published rows and
    the winner among all, so each reading is shuffled once. Few rows share a key,
    so they are grouped after the shuffle only, in more tasks the more ``rows`` there are.
    """
    stacked = drop_missing(
        published.withColumn("_known", F.lit(True)).unionByName(received.withColumn("_known", F.lit(False)))
    )
    order = stack_order(F.col("priority"), F.col("line_no"), F.col("value"))
    needed = stacked.select(*SENSOR_KEY, "value", "priority", "line_no", "_known")
    keys = dealt(needed, [F.col(c) for c in SENSOR_KEY], rows).groupBy(*SENSOR_KEY).agg(
        # Rows without an order do not take part.
        F.min_by("value", F.when(F.col("_known"), order)).alias("_before"),
        F.min_by("value", order).alias("_after"),
    )
    return keys.groupBy("variable", "site", month_of(F.col("date_time_hst")).alias("month")).agg(
        F.count("_before").alias("n_before"),
        F.count("_after").alias("n_after"),
        F.count_if(F.col("_before").isNull()).alias("n_added"),
        F.count_if(F.col("_before") != F.col("_after")).alias("n_changed"),
    )
