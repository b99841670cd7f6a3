"""Input fingerprinting to detect whether a job is rerun on the same data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_fingerprint(df: DataFrame) -> str:
    """Return a row count and checksum string, independent of row order, files and partitioning. Scans ``df`` once."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(F.struct("*")).cast("decimal(20, 0)"))
    ).first()
    return f"{row_count} rows, checksum {int(hash_sum or 0) % 2**64:016x}"
