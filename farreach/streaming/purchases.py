"""Product popularity from a stream of invoice lines. Product-customer pairs are deduplicated in Spark's state store."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farreach.limits import require_non_empty_string, require_integer
from farreach.operators.popularity import product_popularity_two_phase, top_products
from farreach.operators.purchases import (
    PAIR_KEYS,
    country_key,
    filter_country,
    filter_purchases,
)
from farreach.sources.store import BatchTable
from farreach.sources.text import parse_invoice_lines
from farreach.streaming.job import StreamJob, build_foreach_batch_writer

_QUARANTINE_SCHEMA = "transaction_id string, product_id string, customer_id long, quantity int, invoice_ts timestamp_ntz, loaded_on date"


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication shuffles rows without partial aggregation, so without this step a hot key would
    overload a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream without a watermark, so duplicates are dropped however late they arrive."""
    return deduplicate_within_batches(df).dropDuplicates()


class NewBuyers(StreamJob):
    """Appends each product-customer pair to ``pairs`` when its first purchase arrives."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.pairs = BatchTable(
            self.folder, "pairs", "product_id string, customer_id long"
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "pairs": build_foreach_batch_writer(
                deduplicate_stream(filter_purchases(stream_df).select(*PAIR_KEYS)),
                self.pairs.append,
            )
        }

    def result(self) -> DataFrame:
        return self.pairs.read()


class CountryPopularity(StreamJob):
    """Maintains exact popularity per country and product, upserting the rows that each micro-batch changes."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "country string, product_id string, popularity long"
        self.popularity = BatchTable(
            self.folder, "popularity", schema, keys=["country", "product_id"]
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        buyers_df = deduplicate_stream(
            filter_purchases(stream_df).select(
                country_key().alias("country"), *PAIR_KEYS
            )
        )
        counts_df = product_popularity_two_phase(buyers_df, ["country"])
        return {
            "popularity": build_foreach_batch_writer(
                counts_df, self.popularity.upsert, "update"
            )
        }

    def result(self) -> DataFrame:
        return self.popularity.read()


class LiveTopProducts(StreamJob):
    """Maintains a ``report`` of a country's most popular products from raw log lines, and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, output: str, top: int, country: str):
        require_integer("top", top, 1)
        require_non_empty_string("country", country)
        super().__init__(spark, output, top=top, country=country.lower())
        self.top, self.country = top, country
        self.report = BatchTable(
            self.folder, "report", "rank int, product_id string, popularity long"
        )
        self.quarantine = BatchTable(
            self.folder, "quarantine", "file_name string, line string, reason string"
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        parsed_df = parse_invoice_lines(stream_df)
        is_valid = F.col("reason").isNull()
        purchases_df = filter_country(
            filter_purchases(parsed_df.filter(is_valid)), self.country
        )
        counts_df = product_popularity_two_phase(
            deduplicate_stream(purchases_df.select(*PAIR_KEYS))
        )
        return {
            "report": build_foreach_batch_writer(
                counts_df, self._update_report, "update"
            ),
            "quarantine": build_foreach_batch_writer(
                parsed_df.filter(~is_valid), self.quarantine.append
            ),
        }

    def result(self) -> DataFrame:
        return self.report.read()

    def _update_report(self, batch_id: int, updates_df: DataFrame) -> bool:
        # Counts never decrease, so a product can only enter the report in a batch that updates its count.
        candidates_df = updates_df.unionByName(
            self.report.read(before=batch_id).drop("rank")
        )
        latest_counts_df = candidates_df.groupBy("product_id").agg(
            F.max("popularity").alias("popularity")
        )
        return self.report.replace(batch_id, top_products(latest_counts_df, self.top))


class DailyPopularity(StreamJob):
    """Counts distinct buyers per product and invoice date from lines that arrive in ``loaded_on`` order.

    Purchases that have no date, or are loaded more than ``grace_days`` after their invoice date, are quarantined in
    ``set_aside``. A day's deduplication state is evicted once ``loaded_on`` has moved past its grace period.
    """

    def __init__(self, spark: SparkSession, output: str, grace_days: int):
        require_integer("grace_days", grace_days, 0)
        super().__init__(spark, output, grace_days=grace_days)
        self.grace_days = grace_days
        schema = "invoice_date date, product_id string, popularity long"
        self.popularity = BatchTable(
            self.folder, "popularity", schema, keys=["invoice_date", "product_id"]
        )
        self.set_aside = BatchTable(self.folder, "set_aside", _QUARANTINE_SCHEMA)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        purchases_df = filter_purchases(stream_df)
        invoice_date = F.col("invoice_ts").cast("date")
        is_on_time = F.coalesce(
            F.datediff("loaded_on", invoice_date) <= self.grace_days, F.lit(False)
        )
        buyers_df = deduplicate_within_batches(
            purchases_df.filter(is_on_time).select(
                invoice_date.alias("invoice_date"), *PAIR_KEYS
            )
        )
        buyers_df = self._watermarked(buyers_df, "invoice_date")

        # Spark uses the minimum of the two watermarks. This branch emits no rows; it bounds the global watermark by
        # the load date, so that a single future-dated invoice cannot finalize the days before it.
        load_watermark_df = self._watermarked(
            stream_df.select("loaded_on"), "loaded_on"
        ).filter(F.col("day").isNull())
        deduplicated_df = buyers_df.unionByName(
            load_watermark_df.select("day"), allowMissingColumns=True
        ).dropDuplicates()
        counts_df = product_popularity_two_phase(
            deduplicated_df, ["day", "invoice_date"]
        )
        return {
            "popularity": build_foreach_batch_writer(
                counts_df, self.popularity.upsert, "update"
            ),
            "set_aside": build_foreach_batch_writer(
                purchases_df.filter(~is_on_time), self.set_aside.append
            ),
        }

    def result(self) -> DataFrame:
        return self.popularity.read()

    def _watermarked(self, df: DataFrame, date_col: str) -> DataFrame:
        # Use whole days since the epoch, so that the session time zone and DST transitions have no effect.
        event_time = F.timestamp_seconds(F.unix_date(date_col).cast("long") * 86_400)
        return df.withColumn("day", event_time).withWatermark(
            "day", f"{self.grace_days + 1} days"
        )
