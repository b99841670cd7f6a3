"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farreach.lineage import create_local_dataframe
from farreach.llm.tables import SCHEMAS
from farreach.sources.tables import table_path

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "ta",
    "ver",
    "pol",
    "dri",
    "um",
    "é",
    "ßa",
    "Or",
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "digest",
    "key_id",
    "lines",
    "words",
    "count",
    "label",
    "term",
    "position",
    "size",
    "removed",
    "component",
    "serial",
    "number",
    "others",
    "original",
    "arc",
    "rank",
    "site",
    "pos",
    "col",
    "n_words",
    "odd.name",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\n",
    "one",
    "One",
    "a b c d",
    "... !!! 123",
    "É é İ \x00   😀 梦",
    "x" * 5000,
    "la " * 900,
)


def generate_text(
    seed: int, n_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    """Generate random words, twelve per line. Texts with different seeds share no long substring."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return ".\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of ``text``, replacing random words with tokens that other near-duplicates may share."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of documents spread across seven sources, numbered from 0 unless ``ids`` is given."""
    texts = list(texts)
    rows = [
        (doc_id, text, "xx", f"site{index % 7}", text and len(text) or None)
        for index, (doc_id, text) in enumerate(
            zip(range(len(texts)) if ids is None else ids, texts, strict=True)
        )
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["documents"])


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def write_tables(
    spark: SparkSession, data_dir: Path, **rows_by_table: list[tuple]
) -> str:
    """Write every table to ``data_dir`` with conflicting columns added, and return the path. Omitted tables are empty."""
    for table_name, schema in SCHEMAS.items():
        df = add_conflicting_columns(
            create_local_dataframe(spark, rows_by_table.get(table_name, []), schema)
        )
        pq.write_table(df.toArrow(), table_path(str(data_dir), table_name))
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def uses_python_udf(df: DataFrame, capsys) -> bool:
    df.explain()
    plan = capsys.readouterr().out
    return any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
