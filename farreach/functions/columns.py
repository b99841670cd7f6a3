"""Column expressions for truncating dates and controlling evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_start(time_col: str, period: str) -> Column:
    """Truncate a date or timestamp to the first day of its ``week`` (Monday), ``month`` or ``quarter``."""
    return F.trunc(F.col(time_col).cast("date"), period)


def as_generated_column(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters reuse its result instead of re-evaluating it."""
    return F.explode(F.array(expr))
