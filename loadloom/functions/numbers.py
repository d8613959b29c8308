"""Numeric expressions that treat NaN as missing and tolerate floating-point error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.columns import ColumnOrName, as_column

# A value must exceed a threshold by this margin, so that summation order cannot flip a flag.
COMPARISON_TOLERANCE = 1e-6
# A mean this small relative to the standard deviation is floating-point cancellation error.
CANCELLATION_TOLERANCE = 1e-12


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with null; Spark would otherwise sort it above every number."""
    return F.nanvl(column, F.lit(None).cast("double"))


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {col: nan_to_null(col) for col, dtype in df.dtypes if dtype == "double"}
    )


def exceeds(value: ColumnOrName, threshold: ColumnOrName) -> Column:
    """Check if ``value`` exceeds ``threshold`` beyond the tolerance; false if either is null."""
    return F.coalesce(
        as_column(value) - as_column(threshold) > COMPARISON_TOLERANCE, F.lit(False)
    )


def positive_part(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise 0 (including for null)."""
    return F.when(as_column(value) > 0, as_column(value)).otherwise(0.0)


def clamp(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``; null becomes the lower bound."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(as_column(part) * 100.0, total)


def stable_mean(value: ColumnOrName) -> Column:
    """Compute a group's mean, without rounding error when all values are equal."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def stable_stddev(value: ColumnOrName, *, sample: bool) -> Column:
    """Compute a group's sample or population standard deviation; exactly 0 for equal values."""
    std = F.stddev_samp(value) if sample else F.stddev_pop(value)
    return F.when(std.isNotNull() & (F.min(value) == F.max(value)), 0.0).otherwise(std)


def coefficient_of_variation(std: ColumnOrName, mean: ColumnOrName) -> Column:
    """Return the signed ratio ``std / mean``, or null if the mean is effectively 0."""
    std, mean = as_column(std), as_column(mean)
    return F.when(F.abs(mean) > std * CANCELLATION_TOLERANCE, F.try_divide(std, mean))


def peak_sort_key(value: ColumnOrName, time: ColumnOrName) -> Column:
    """Build a sort key for descending ``value``, then ascending ``time``; null for a null value."""
    value, time = as_column(value), as_column(time)
    return F.when(
        value.isNotNull(), F.struct((-value).alias("depth"), time.alias("time"))
    )


def time_of_peak(value: ColumnOrName, time: ColumnOrName) -> Column:
    """Return the earliest time of a group's maximum value, or null if all values are null."""
    return F.min(peak_sort_key(value, time))["time"]
