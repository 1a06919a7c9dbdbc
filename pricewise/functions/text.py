"""Text formatting helpers that need Python's exact float formatting."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _two_decimals(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else f"{v:.2f}")


# Python's fixed-point formatting rounds the exact binary value half-to-even
# (0.125 -> '0.12', 2.675 -> '2.67'); Java's formatter rounds half-up, so this
# small formatting step runs as an Arrow-batched pandas function.
two_decimals = F.pandas_udf(_two_decimals, StringType())
