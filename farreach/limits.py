"""Size thresholds for selecting execution strategies, and argument validation."""

import math
from dataclasses import dataclass, fields
from numbers import Integral, Real

from pyspark.sql import DataFrame

SETTING_PREFIX = "spark.farreach."


@dataclass(frozen=True)
class Limits:
    """Size thresholds above which an operator switches execution strategy. Exceeding one never drops rows.

    Each field can be set on the session as ``spark.farreach.<field>``.

    Attributes:
        broadcast_bytes: maximum measured size of a table that is broadcast to every executor.
        task_rows: maximum rows per group that a single task processes with a linear algorithm.
        solver_rows: maximum rows per group that a single task processes with a quadratic algorithm.
        tree_rows: maximum rows per group that a single task solves with search trees instead of a distance matrix.
        tile_rows: maximum rows per side for one join key in a many-to-many join.
        top_rows: maximum size of a top-n list that is selected per partition instead of by a distributed sort.
        inline_terms: maximum number of center coordinates compiled into one expression. Much longer
            expressions exceed the JVM's method size limit for JIT compilation and run ten times slower.
    """

    broadcast_bytes: int = 64 << 20
    task_rows: int = 1_000_000
    solver_rows: int = 4096
    tree_rows: int = 32_768
    tile_rows: int = 2048
    top_rows: int = 1000
    inline_terms: int = 64

    @classmethod
    def of(cls, df: DataFrame) -> "Limits":
        """Read the limits from the Spark session configuration of ``df``."""
        conf = df.sparkSession.conf
        return cls(
            **{
                f.name: int(conf.get(SETTING_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            }
        )

    def task_points(self, dimension: int) -> int:
        """Return ``task_rows``, scaled down proportionally for points with more than eight dimensions."""
        return max(2, self.task_rows * 8 // max(dimension, 8))


def require_integer(name: str, value: object, min_value: int) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer of at least ``min_value``."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < min_value:
        raise ValueError(
            f"{name} must be a whole number of at least {min_value}, not {value!r}"
        )


def require_non_negative(name: str, value: object) -> None:
    """Raise ``ValueError`` unless ``value`` is a finite, non-negative number."""
    if not isinstance(value, Real) or not 0 <= value < math.inf:
        raise ValueError(f"{name} must be a finite number of at least 0, not {value!r}")


def require_non_empty_string(name: str, value: object) -> None:
    """Raise ``ValueError`` unless ``value`` is a non-empty string."""
    if not isinstance(value, str) or not value:
        raise ValueError(f"{name} must be a non-empty string, not {value!r}")


def require_valid_budget(k: object, z: object) -> None:
    """Raise ``ValueError`` unless ``k`` (centers) is a positive integer and ``z`` (outliers) a non-negative one."""
    require_integer("k", k, 1)
    require_integer("z", z, 0)
