"""Strict parsers for text fields. Each returns null for invalid input, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark casts tolerate padding, fractions and type suffixes, so validate the format before casting.
INTEGER_PATTERN = r"[+-]?[0-9]++"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
PRICE_PATTERN = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"
NUMBER_LIST_PATTERN = r"[0-9eE+\-.,\s]++"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional sign. The value must fit ``data_type`` (``int`` or ``bigint``)."""
    return F.when(_matches_fully(text, INTEGER_PATTERN), text.try_cast(data_type))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return F.when(
        _matches_fully(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def parse_price(text: Column) -> Column:
    """Parse an amount with at most ten integer digits and two decimal places."""
    return F.when(_matches_fully(text, PRICE_PATTERN), text.try_cast("decimal(12,2)"))


def parse_number_list(text: Column) -> Column:
    """Parse comma-separated numbers, allowing padding and trailing commas. An invalid token yields a null."""
    tokens = F.split(F.rtrim(text, F.lit(",")), ",")
    return F.when(
        _matches_fully(text, NUMBER_LIST_PATTERN), tokens.try_cast("array<double>")
    )


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
