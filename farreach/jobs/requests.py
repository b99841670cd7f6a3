"""Helpers for run request tables, which may have gained rows since a job last processed them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farreach.lineage import Measured, measure


def get_pending_requests(
    requests_df: DataFrame, processed_df: DataFrame, argument_columns: Sequence[str]
) -> Measured:
    """Return requests whose ``run_id`` is not in ``processed_df``. Raise if a processed run's arguments changed."""
    previous_args_df = processed_df.select(
        "run_id", F.struct(*argument_columns).alias("_earlier")
    ).distinct()
    joined_df = requests_df.select("run_id", *argument_columns).join(
        previous_args_df, "run_id", "left"
    )
    new_or_changed_df = joined_df.filter(
        ~F.struct(*argument_columns).eqNullSafe(F.col("_earlier"))
    )
    pending = measure(
        new_or_changed_df,
        changed=F.min(F.when(F.col("_earlier").isNotNull(), F.col("run_id"))),
    )
    if (changed_run_id := pending.figures["changed"]) is not None:
        raise ValueError(
            f"run {changed_run_id} was answered for other arguments; give it a new run_id or another folder"
        )
    return pending.derived(pending.frame.drop("_earlier"))
