"""Loggers whose clock was hours off, found by their daily rhythm.

Temperature, pH and oxygen rise and fall with the sun. A logger set to UTC, or
with morning and afternoon swapped, shows the rhythm of the others at its place
shifted by whole hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loko.operators.stacking import drop_missing, union_deployments

#: Spans and differences of correlations below this count as none.
TINY = 1e-9


def _centred(profile: Column) -> Column:
    mean = F.aggregate(profile, F.lit(0.0), lambda total, x: total + x) / 24
    return F.transform(profile, lambda x: x - mean)


def _length(profile: Column) -> Column:
    return F.sqrt(F.aggregate(profile, F.lit(0.0), lambda total, x: total + x * x))


def clock_errors(readings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Per deployment, site and variable: by how many hours its daily profile fits
    that of all other deployments there best, and how well it does then and unshifted.

    10 means a logger on UTC. All three are null if either profile lacks an
    hour or is flat. Equal fits go to the smallest shift, then to the later
    hour. Repeated rows and entries listed twice count once.
    """
    stacked = drop_missing(union_deployments(readings, deployments)).where(F.col("site").isNotNull())
    rows = stacked.select(*[c for c in stacked.columns if c != "priority"]).distinct()
    # From here on there are at most 24 rows per deployment, site and variable.
    hourly = rows.groupBy("deployment_id", "site", "variable", F.hour("date_time_hst").alias("hour")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")
    )
    pooled = Window.partitionBy("site", "variable", "hour")
    others = F.try_divide(F.sum("total").over(pooled) - F.col("total"), F.sum("n").over(pooled) - F.col("n"))
    held = F.struct("hour", (F.col("total") / F.col("n")).alias("own"), F.col("others").alias("others"))
    profiles = hourly.withColumn("others", others).groupBy("deployment_id", "site", "variable").agg(
        F.array_sort(F.collect_list(held)).alias("hours"),
        (F.max(F.col("total") / F.col("n")) - F.min(F.col("total") / F.col("n"))).alias("own_span"),
        (F.max("others") - F.min("others")).alias("others_span"),
        F.count("others").alias("whole"),
    )
    own, reference = (_centred(F.col(f"hours.{side}")) for side in ("own", "others"))
    usable = (F.col("whole") == 24) & (F.col("own_span") >= TINY) & (F.col("others_span") >= TINY)
    centred = profiles.select(
        "deployment_id", "site", "variable", F.when(usable, own).alias("own"), F.when(usable, reference).alias("others")
    )

    def fit(shift: Column) -> Column:
        products = F.zip_with("others", F.sequence(F.lit(0), F.lit(23)), lambda r, x: r * F.get("own", F.pmod(x + shift, F.lit(24))))
        return F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / (_length(F.col("own")) * _length(F.col("others")))

    fits = F.transform(F.sequence(F.lit(-11), F.lit(12)), lambda h: F.struct(F.abs(h).alias("size"), (-h).alias("back"), fit(h).alias("fit")))
    fitted = centred.withColumn("fits", F.when(F.col("own").isNotNull(), fits))
    highest = F.array_max(F.transform("fits", lambda f: f["fit"]))
    best = F.array_min(F.filter("fits", lambda f: f["fit"] >= F.col("highest") - TINY))
    return fitted.withColumn("highest", highest).withColumn("best", best).select(
        "deployment_id", "site", "variable", (-F.col("best.back")).cast("int").alias("shift_hours"), F.col("best.fit").alias("correlation"),
        F.get(F.filter("fits", lambda f: f["size"] == 0), F.lit(0))["fit"].alias("correlation_unshifted"),
    )
