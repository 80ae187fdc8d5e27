"""The share of the ocean tide in what loggers measure."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loko.functions.timefmt import month_of, wall_micros
from loko.schema import SERIES_KEY

#: Periods in hours: the day, half of it, and the main lunar tide.
DAY, HALF_DAY, LUNAR_TIDE = PERIODS = (24.0, 12.0, 12.4206)
#: A month needs readings on this many days and in this many of the day's hours.
LEAST_DAYS, LEAST_HOURS = 15, 6
#: Waves that explain each other to this share leave a fit without a single answer.
TINY = 1e-12


def amplitudes(sums: np.ndarray) -> np.ndarray:
    """Amplitude of each period from the summed products of a fit's terms.

    ``sums`` holds per fit the products of every two terms: a constant, a sine
    and a cosine for each period, and the measured value last. Fits that have
    no single answer give NaN.
    """
    products, answers = sums[:, :-1, :-1], sums[:, :-1, -1]
    # Terms of equal length make the smallest eigenvalue comparable.
    length = np.sqrt(np.maximum(np.diagonal(products, axis1=1, axis2=2), 1e-300))
    scaled = products / (length[:, :, None] * length[:, None, :])
    unique = np.linalg.eigvalsh(scaled)[:, 0] > TINY
    found = np.full((len(sums), len(PERIODS)), np.nan)
    fit = np.linalg.solve(scaled[unique], (answers / length)[unique][:, :, None])[:, :, 0] / length[unique]
    found[unique] = np.hypot(fit[:, 1::2], fit[:, 2::2])
    return found


@F.pandas_udf(T.StructType().add("daily", T.DoubleType()).add("tidal", T.DoubleType()))
def _amplitudes(products: pd.Series) -> pd.DataFrame:
    terms = 2 + 2 * len(PERIODS)
    upper = np.triu_indices(terms)
    sums = np.zeros((len(products), terms, terms))
    sums[:, upper[0], upper[1]] = np.stack(products.to_list()) if len(products) else 0.0
    sums[:, upper[1], upper[0]] = sums[:, upper[0], upper[1]]
    found = amplitudes(sums)
    return pd.DataFrame({"daily": found[:, PERIODS.index(DAY)], "tidal": found[:, PERIODS.index(LUNAR_TIDE)]})


def _bits(number: Column) -> Column:
    """How many different small numbers a group has."""
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), number)))


def tidal_influence(df: DataFrame) -> DataFrame:
    """Per series and month: readings, and how far they swing with the day and with the lunar tide.

    Waves of all ``PERIODS`` and a constant are fitted together by least
    squares. The fit needs only sums of products, which Spark adds up before
    shuffling; each month's few sums are then solved for. Amplitudes are null
    if the month has readings on too few days or in too few of the day's
    hours, or if the fit has no single answer.
    """
    time = F.col("date_time_hst")
    hours = (wall_micros(time) - wall_micros(F.col("month").cast("timestamp_ntz"))) / 3.6e9
    timed = df.select(*SERIES_KEY, time, month_of(time).alias("month"), "value").withColumn("_hours", hours)
    waves = [wave(F.col("_hours") * (2 * math.pi / period)) for period in PERIODS for wave in (F.sin, F.cos)]
    names = [f"_t{i}" for i in range(2 + len(waves))]
    terms = timed.select(
        *SERIES_KEY, "month", F.dayofmonth(time).alias("_day"), F.hour(time).alias("_clock"),
        *[term.alias(name) for name, term in zip(names, [F.lit(1.0), *waves, F.col("value")])],
    )
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    sums = terms.groupBy(*SERIES_KEY, "month").agg(
        F.count(F.lit(1)).alias("n"), _bits(F.col("_day")).alias("_days"), _bits(F.col("_clock")).alias("_clocks"), F.array(*products).alias("_products")
    )
    enough = (F.col("_days") >= LEAST_DAYS) & (F.col("_clocks") >= LEAST_HOURS)
    fitted = sums.withColumn("_swing", _amplitudes("_products"))
    return fitted.select(
        *SERIES_KEY, "month", "n",
        F.when(enough, F.col("_swing.daily")).alias("daily_amplitude"), F.when(enough, F.col("_swing.tidal")).alias("tidal_amplitude"),
    )
