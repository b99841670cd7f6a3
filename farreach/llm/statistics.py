"""Statistics of whole texts, in built-in expressions, and labelled tables of them to learn from."""

from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farreach.llm.text import text_or_empty
from farreach.llm.training import sample_labelled_documents

# What the quality models see, as SQL over the counts of ``text_counts``. A share of nothing is 0.
FEATURES = {
    "word_count": "n_words",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "full_stops_per_word": "n_full_stops / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
}

# Splitting at a single character is faster than matching words, so all other white space first becomes a space.
_NON_SPACE_WHITESPACE_PATTERN = r"[\t\n\x0B\f\r]"
# Most characters are not counted by kind. They are removed first, in one pass, which leaves the marks.
_LOWERCASE_OR_SPACE_PATTERN = f"[{ascii_lowercase} ]+"


class TrainingExamples(NamedTuple):
    """A row of ``FEATURES`` for each labelled document, and whether it is good."""

    features: np.ndarray
    good: np.ndarray


def compute_text_counts(documents: DataFrame, *carried: str) -> DataFrame:
    """The ``carried`` columns and these counts over the white-space words of each ``text``; all are 0 for null.

    ``n_words`` and ``n_distinct_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters of
    ``#*$%&|<>``; ``n_lines`` with a word, and ``n_dup_lines`` that equal an earlier one; ``n_repeat_words``, the words
    inside any three-word window that occurs twice or more; ``n_capitals``, ``n_digits``, ``n_full_stops`` and
    ``n_exclamations``. The work per text is that of sorting its words.
    """
    texts = documents.select(*carried, text_or_empty().alias("text"))
    words = F.array_remove(
        F.split(F.regexp_replace("text", _NON_SPACE_WHITESPACE_PATTERN, " "), " "), ""
    )
    texts = _with_generated_columns(
        texts,
        words=words,
        marks=F.regexp_replace("text", _LOWERCASE_OR_SPACE_PATTERN, ""),
    )
    texts = texts.withColumn("hashed", _hash_trigrams())
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    texts = _with_generated_columns(
        texts, lines=lines, suspects=_find_candidate_repeat_trigrams()
    )
    counts = {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_marks("[#*$%&|<>]"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(),
        "n_capitals": _count_marks(r"\p{Lu}"),
        "n_digits": _count_marks("[0-9]"),
        "n_full_stops": _count_marks("[.]"),
        "n_exclamations": _count_marks("!"),
    }
    counted = _with_generated_columns(
        texts, **{name: count.cast("long") for name, count in counts.items()}
    )
    return counted.select(*carried, *counts)


def feature(name: str) -> Column:
    """One of ``FEATURES``."""
    return F.expr(FEATURES[name]).cast("double")


def feature_vector() -> Column:
    """All ``FEATURES``, in order."""
    return F.array(*map(feature, FEATURES))


def collect_quality_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, where: Column | None = None
) -> TrainingExamples:
    """The features of at most ``max_rows`` documents with a ``quality`` in ``labels``, where 1 is good.

    ``where`` is a condition on the counts that an example must meet.
    """
    sample = sample_labelled_documents(
        documents, labels.select("doc_id", F.col("quality").alias("label")), max_rows
    )
    counted = compute_text_counts(sample, "doc_id", "label").filter(
        F.lit(True) if where is None else where
    )
    rows = sorted(
        counted.groupBy("doc_id", "label")
        .agg(F.min(feature_vector()).alias("features"))
        .collect()
    )
    features = np.array([row.features for row in rows]).reshape(-1, len(FEATURES))
    return TrainingExamples(
        features, np.array([row.label == 1 for row in rows], dtype=bool)
    )


def _with_generated_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once, however many later expressions and filters read them."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def _count_marks(pattern: str) -> Column:
    return F.regexp_count("marks", F.lit(pattern))


def _hash_trigrams() -> Column:
    """For every three-word window, half a hash and its start in one number, sorted. Plain numbers sort fastest."""
    windows = F.arrays_zip(
        *[
            F.slice("words", first, F.greatest(F.size("words") - 2, F.lit(0)))
            for first in (1, 2, 3)
        ]
    )
    return F.sort_array(
        F.transform(
            windows,
            lambda words, start: F.shiftleft(F.xxhash64(words), 32).bitwiseOR(start),
        )
    )


def _find_candidate_repeat_trigrams() -> Column:
    """The ``words`` and the ``start`` of the few windows that share their hash with another, sorted."""

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0xFFFFFFFF).cast("int")
        words = F.concat_ws(" ", *[F.get("words", start + step) for step in range(3)])
        return F.struct(words.alias("words"), start.alias("start"))

    def if_twins(number: Column, following: Column) -> Column:
        same_hash = F.shiftright(number.bitwiseXOR(following), 32) == 0
        return F.when(same_hash, F.array(number, following)).otherwise(F.array())

    twins = F.flatten(
        F.zip_with("hashed", F.slice("hashed", 2, F.size("hashed")), if_twins)
    )
    return F.sort_array(F.transform(F.array_distinct(twins), spelled))


def _count_repeated_words() -> Column:
    def has_twin(window: Column, index: Column) -> Column:
        before, after = (F.get("suspects", index + step)["words"] for step in (-1, 1))
        return (window["words"] == before) | (window["words"] == after)

    starts = F.filter("suspects", has_twin)["start"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
            )
        )
    )
