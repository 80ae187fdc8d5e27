"""Salinity of water from its electrical conductance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Conductance of sea water of salinity 35, in µS/cm at 25 °C.
SEA_WATER = 53087.0
#: Coefficients of the salinity by powers of the root of the conductance over that of sea water.
BY_ROOT_OF_RATIO = [0.0120, -0.2174, 25.3283, 13.7714, -6.4788, 2.5842]


def practical_salinity(conductance: Column) -> Column:
    """Practical salinity of water with this conductance in µS/cm at 25 °C."""
    root = F.sqrt(conductance / F.lit(SEA_WATER))
    return sum((F.lit(c) * F.pow(root, F.lit(float(i))) for i, c in enumerate(BY_ROOT_OF_RATIO)), F.lit(0.0))
