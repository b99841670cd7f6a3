"""A positional inverted index of a corpus, and phrase and proximity search in it, in built-in functions only.

Terms are the plain words of a text with A to Z in lower case. Positions count words from 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farreach.limits import require_integer
from farreach.lineage import Measured, as_table, checkpoint, measure
from farreach.llm.text import (
    DOCUMENT_KEY,
    document_key,
    lower_ascii,
    text_or_empty,
    extract_words,
)
from farreach.operators.skew import lookup_join, split_skewed_groups

# Lists are joined by document, term and block of positions, so neither a common term nor a long text is a hot key.
_BLOCK_BITS = 5

_CANDIDATE_COLUMNS = (*DOCUMENT_KEY, "phrase_id", "length", "start")

# A plain word as it is written. Java matches a list of single characters faster than a list of ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def extract_terms() -> Column:
    """The terms of the ``text`` column; null has none."""
    return F.transform(extract_words(text_or_empty(), _WORD_PATTERN), lower_ascii)


def term_count() -> Column:
    """How many ``terms`` there are."""
    return F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")


def build_postings(
    documents: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """``term``, ``DOCUMENT_KEY`` and ``position`` of every word, or of those that are a ``term`` of ``vocabulary``.

    Write this table once to search it for any number of phrases. Repeated rows are listed once.
    """
    keyed = documents.select(*document_key(), "text")
    single, sharing_ids = split_skewed_groups(keyed, ["key_id"], limit=1)
    distinct = (
        single if sharing_ids is None else single.unionByName(sharing_ids.distinct())
    )
    listed = distinct.select(
        F.inline(
            F.array(
                F.struct(
                    *DOCUMENT_KEY,
                    extract_words(text_or_empty(), _WORD_PATTERN).alias("words"),
                )
            )
        )
    )
    index = listed.select(
        *DOCUMENT_KEY, F.posexplode("words").alias("position", "term")
    )
    # Word by word, few need the slow way to lower case. Were the term nullable, a join would compute it twice.
    index = index.withColumn("term", F.coalesce(lower_ascii(F.col("term")), F.lit("")))
    return (
        index
        if vocabulary is None
        else lookup_join(index, vocabulary.select("term").distinct(), ["term"], "semi")
    )


def build_index(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Store the postings that a search for ``phrases`` can need."""
    return as_table(
        build_postings(documents, phrases.select(F.explode("terms").alias("term")))
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Every occurrence of the ``phrases`` (a unique ``phrase_id`` and ``terms``) in a stored table of postings.

    The rarest term of a phrase, the first of equals, fixes its ``start``. Each other term must occur within ``slop``
    words of its place. Returns ``DOCUMENT_KEY``, ``phrase_id``, ``length``, ``start`` and ``displacement``, the
    farthest that any term is from its place: 0 marks an exact occurrence.

    The lists of the two rarest terms are intersected first. The long lists of the common terms are then shuffled only
    for the few documents that remain.
    """
    require_integer("slop", slop, 0)
    ranked = _rank_terms_by_rarity(index, phrases)
    rarest = lookup_join(
        index, ranked.derived(ranked.frame.filter("rarity = 1")), ["term"]
    )
    candidates = rarest.withColumn("start", F.col("position") - F.col("offset"))
    candidates = candidates.select(*_CANDIDATE_COLUMNS, F.lit(0).alias("displacement"))

    paired = _intersect_postings(
        candidates, index, ranked.derived(ranked.frame.filter("rarity = 2")), slop
    )
    paired = checkpoint(paired.drop("n_found"))
    nearby = lookup_join(
        index, paired.select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY, "semi"
    )
    longer = _intersect_postings(
        paired, nearby, ranked.derived(ranked.frame.filter("rarity > 2")), slop
    )
    matches = (
        longer.filter("n_found = length - 2")
        .drop("n_found")
        .unionByName(paired.filter("length = 2"))
    )
    if ranked.figures["shortest"] == 1:
        matches = matches.unionByName(candidates.filter("length = 1").distinct())
    return matches


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> Measured:
    """Each ``term`` of each phrase, with its ``offset`` and its ``rarity``: 1 for the shortest list of postings."""
    wanted = phrases.select(
        "phrase_id",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    counted = lookup_join(wanted, index.groupBy("term").count(), ["term"], "left")
    rarity = F.row_number().over(
        Window.partitionBy("phrase_id").orderBy(F.asc_nulls_first("count"), "offset")
    )
    return measure(
        counted.withColumn("rarity", rarity).drop("count"), shortest=F.min("length")
    )


def _intersect_postings(
    candidates: DataFrame, index: DataFrame, wanted: Measured, slop: int
) -> DataFrame:
    """The candidates for which ``n_found`` of the ``wanted`` terms of their phrase, one at least, are in place."""
    lists = lookup_join(
        index, wanted.derived(wanted.frame.select("term").distinct()), ["term"], "semi"
    )
    lists = lists.withColumn("block", F.shiftright("position", _BLOCK_BITS))

    place = F.col("start") + F.col("offset")
    blocks = F.sequence(
        F.shiftright(place - slop, _BLOCK_BITS), F.shiftright(place + slop, _BLOCK_BITS)
    )
    expected = lookup_join(
        candidates,
        wanted.derived(wanted.frame.select("phrase_id", "offset", "term")),
        ["phrase_id"],
    )
    distance = F.abs(F.col("position") - place)
    found = expected.withColumn("block", F.explode(blocks)).join(
        lists.hint("merge"), [*DOCUMENT_KEY, "term", "block"]
    )

    per_term = found.filter(distance <= slop).groupBy(*_CANDIDATE_COLUMNS, "offset")
    per_term = per_term.agg(
        F.min(F.greatest(distance, "displacement")).alias("displacement")
    )
    return per_term.groupBy(*_CANDIDATE_COLUMNS).agg(
        F.max("displacement").alias("displacement"), F.count("*").alias("n_found")
    )
