"""Single-pass clustering of point streams, using fixed-size summaries in Spark's state store.

Points are pre-aggregated within each partition, so a hot key sends few rows through the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from farreach.kernels.doubling import (
    select_summary_centers,
    summarize_chunk,
    merge_summaries,
    deserialize_summaries,
    serialize_summary,
)
from farreach.limits import Limits, require_valid_budget, require_integer
from farreach.lineage import measure
from farreach.models.centers import collect_center_ids
from farreach.operators.grouped import apply_per_chunk, apply_per_group
from farreach.operators.points import drop_null_keys, valid_points
from farreach.sources.store import BatchTable
from farreach.streaming.job import StreamJob, build_foreach_batch_writer

_CENTERS_SCHEMA = "center_id long, features array<double>, n_points long, last_day int"
_STATE_SCHEMA = "summary binary, day int"
_CHUNKS_PER_MERGE = 64


class GroupCoresets(StreamJob):
    """Maintains a coreset of at most ``size`` weighted points for each value of the bigint column ``key``.

    Every point is within distance ``reach`` of the coreset point that represents it. ``reach`` is at most eight
    times the optimal radius for ``size`` centers, regardless of arrival order.
    """

    def __init__(
        self, spark: SparkSession, output: str, key: str, size: int, dimension: int
    ):
        require_integer("size", size, 1)
        super().__init__(spark, output, key=key, size=size, dimension=dimension)
        self.key = key
        self.size = size
        self.dimension = dimension
        self.columns = f"{key} long, n_points long, point_ids array<long>, weights array<long>, reach double"
        self.coresets = BatchTable(self.folder, "coresets", self.columns, keys=[key])

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        chunk_summaries_df = _summarize_chunks(
            stream_df, [self.key], self.size, 1, self.dimension
        )
        update_fn = partial(
            _update_coreset,
            size=self.size,
            dimension=self.dimension,
            columns=self.coresets.schema.names,
        )
        updates_df = _apply_with_state(
            chunk_summaries_df, self.key, update_fn, self.columns
        )
        return {
            "coresets": build_foreach_batch_writer(
                updates_df, self.coresets.upsert, "update"
            )
        }

    def result(self) -> DataFrame:
        return self.coresets.read()


class RunningCenters(StreamJob):
    """Maintains ``k`` centers over all points seen so far, within 24 times the optimal objective with ``z`` outliers.

    The state is sharded into ``lanes`` independent summaries of at most ``(k + z) * (z + 1)`` rows each, which are
    updated in parallel. After each micro-batch, centers are computed from their union and written to ``centers``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        k: int,
        z: int,
        dimension: int,
        lanes: int = 32,
    ):
        require_valid_budget(k, z)
        require_integer("lanes", lanes, 1)
        super().__init__(spark, output, k=k, z=z, dimension=dimension, lanes=lanes)
        self.k = k
        self.z = z
        self.dimension = dimension
        self.lanes = lanes
        self.days = 1
        self.centers = BatchTable(self.folder, "centers", _CENTERS_SCHEMA)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        size, members = self.k + self.z, self.z + 1
        chunk_summaries_df = _summarize_chunks(
            stream_df.withColumns(self._routing()),
            ["home", "day"],
            size,
            members,
            self.dimension,
        )
        # Fan out a row per chunk to every lane, so that all lanes see the current day and emit their summary.
        fanout_df = chunk_summaries_df.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(self.lanes - 1)))
        )
        fanout_df = fanout_df.selectExpr(
            "lane", "day", "if(lane = home, summary, NULL) AS summary"
        )
        update_fn = partial(
            _update_lane,
            size=size,
            members=members,
            dimension=self.dimension,
            days=self.days,
        )
        summaries_df = _apply_with_state(fanout_df, "lane", update_fn, _STATE_SCHEMA)
        return {
            "centers": build_foreach_batch_writer(
                summaries_df, self._store_centers, "update"
            )
        }

    def result(self) -> DataFrame:
        return collect_center_ids(self.centers.read(), ["n_points"])

    def _routing(self) -> dict[str, Column]:
        """Return each point's ``home`` lane and ``day`` columns. The day is constant here, so state never expires."""
        return {"home": F.spark_partition_id() % self.lanes, "day": F.lit(0)}

    def _store_centers(self, batch_id: int, summaries_df: DataFrame) -> bool:
        compute_centers = partial(
            _compute_centers_from_lanes, k=self.k, z=self.z, dimension=self.dimension
        )
        centers = measure(
            apply_per_group(
                summaries_df, (), compute_centers, _CENTERS_SCHEMA, ["summary"]
            )
        )
        if centers.rows:
            self.centers.replace(batch_id, centers.frame)
        return True


class SlidingCenters(RunningCenters):
    """Maintains centers over a sliding window of ``days`` calendar days, ending at the latest ``seen_at``.

    The lanes form a ring buffer with one day per lane. A day is evicted from the state when it leaves the window.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        k: int,
        z: int,
        dimension: int,
        days: int,
    ):
        super().__init__(spark, output, k, z, dimension, lanes=days)
        self.days = days

    def result(self) -> DataFrame:
        centers_df = self.centers.read().withColumn(
            "window_end", F.date_from_unix_date("last_day")
        )
        return collect_center_ids(centers_df, ["window_end", "n_points"])

    def _routing(self) -> dict[str, Column]:
        day = F.unix_date(F.col("seen_at").cast("date"))
        return {"home": F.pmod(day, F.lit(self.lanes)), "day": day}


def _summarize_chunks(
    df: DataFrame, keys: Sequence[str], size: int, members: int, dimension: int
) -> DataFrame:
    """Pre-aggregate the stream into one serialized ``summary`` per group and chunk."""

    def summarize(chunk: dict) -> dict:
        return {
            "summary": np.array(
                [serialize_summary(summarize_chunk(chunk, size, members))], dtype=object
            )
        }

    points_df = drop_null_keys(valid_points(df, dimension), keys).select(
        *keys, "point_id", "features"
    )
    return apply_per_chunk(
        points_df,
        keys,
        summarize,
        "summary binary",
        Limits.of(df).task_points(dimension),
        ["point_id"],
    )


def _apply_with_state(
    df: DataFrame, key: str, update_fn: Callable, output_schema: str
) -> DataFrame:
    return df.groupBy(key).applyInPandasWithState(
        update_fn, output_schema, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def _merge_summaries(
    summary: bytes,
    chunk_summaries: Iterable[bytes],
    size: int,
    members: int,
    dimension: int,
) -> bytes:
    for merge_batch in batched(chunk_summaries, _CHUNKS_PER_MERGE):
        summary = serialize_summary(
            merge_summaries(
                deserialize_summaries([summary, *merge_batch], dimension), size, members
            )
        )
    return summary


def _update_coreset(
    key: tuple,
    parts: Iterator[pd.DataFrame],
    state: GroupState,
    size: int,
    dimension: int,
    columns: list[str],
) -> Iterator[pd.DataFrame]:
    summary = state.get[0] if state.exists else b""
    for pdf in parts:
        summary = _merge_summaries(summary, pdf["summary"], size, 1, dimension)
    state.update((summary, 0))
    points = deserialize_summaries([summary], dimension)
    id_order = np.argsort(points["point_id"])
    weights = points["weight"][id_order]
    coreset = (
        *key,
        weights.sum(),
        points["point_id"][id_order].tolist(),
        weights.tolist(),
        points["reach"].max(),
    )
    yield pd.DataFrame(np.array([coreset], dtype=object), columns=columns, dtype=object)


def _update_lane(
    key: tuple,
    parts: Iterator[pd.DataFrame],
    state: GroupState,
    size: int,
    members: int,
    dimension: int,
    days: int,
) -> Iterator[pd.DataFrame]:
    """Update and emit the summary for the single day in the window that maps to this lane."""
    summary, day = state.get if state.exists else (b"", -np.inf)
    for pdf in parts:
        latest_day = int(pdf["day"].max())
        if (lane_day := latest_day - (latest_day - int(key[0])) % days) > day:
            summary, day = b"", lane_day
        summary = _merge_summaries(
            summary,
            pdf["summary"][pdf["day"] == day].dropna(),
            size,
            members,
            dimension,
        )
    state.update((summary, day))
    if summary:
        yield pd.DataFrame({"summary": [bytes(summary)], "day": [day]})


def _compute_centers_from_lanes(lanes: dict, k: int, z: int, dimension: int) -> dict:
    return select_summary_centers(
        deserialize_summaries(lanes["summary"], dimension), k, z
    ) | {"last_day": lanes["day"].max()}
