"""Number formatting for labels and alert text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_nan(value: Column) -> Column:
    """``value`` as a double with NaN turned into NULL."""
    return F.nanvl(value.cast("double"), F.lit(None).cast("double"))


def one_decimal(value: Column, missing: str = "n/a") -> Column:
    """``value`` rounded to one decimal and printed with exactly one digit after the point.

    Rounding works on the exact binary value, as Python's ``round(x, 1)`` does; there is no
    digit grouping, a negative value keeps its minus sign, and NULL or NaN prints as
    ``missing``.
    """
    text = F.call_function("format_number", not_nan(value), F.lit("0.0"))
    return F.coalesce(text, F.lit(missing))
