"""Column expressions for measurements and forecast error metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def round_measure(value: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(value, 2)


def round_column(name: str) -> Column:
    """Apply ``round_measure`` to a double column, with a fast path that reads it several times.

    Spark rounds a double via its decimal string, which only near-ties and very large values need.
    """
    hundredths = F.col(name) * 100
    nearest = F.rint(hundredths)
    use_fast_path = (F.abs(hundredths - nearest) < 0.49) & (F.abs(hundredths) < 1e12)
    # Adding zero normalises -0.0 to 0.0, matching decimal rounding.
    return F.when(use_fast_path, nearest / 100 + 0.0).otherwise(
        round_measure(F.col(name))
    )


def mean_ignoring_nulls(*values: Column) -> Column:
    """Return the row-wise mean of the non-null ``values``, or null if all are null."""
    total = sum(F.coalesce(value, F.lit(0.0)) for value in values)
    return F.try_divide(total, sum(value.isNotNull().cast("int") for value in values))


def mean_absolute_error(error: Column) -> Column:
    """Return an aggregate expression for the mean absolute error (MAE)."""
    return F.avg(F.abs(error))


def root_mean_squared_error(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error (RMSE)."""
    return F.sqrt(F.avg(error * error))
