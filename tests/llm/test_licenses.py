import pytest
from hypothesis import given
from hypothesis import strategies as st

from farreach.llm import plans
from farreach.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from farreach.llm.licenses import LicenseScanner, scan_licenses
from farreach.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_tables,
)
from tests.support.rows import assert_same_rows

token_lists = st.lists(st.integers(0, 2), max_size=12)
MIT_LICENSE_TEXT = max(
    (text for label, text in LICENSE_TEMPLATES if label == "mit"), key=len
)


def compute_expected_findings(doc_id, text):
    words = brute.tokenize_words(text)
    matches = [
        (start, label)
        for label, phrase in LICENSE_PHRASES
        for start, window in enumerate(
            brute.sliding_windows(words, len(phrase.split()))
        )
        if window == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def run_license_scan(spark, texts, scanner=None):
    return (
        scan_licenses(make_documents_df(spark, texts).coalesce(1), scanner)
        .orderBy("doc_id")
        .collect()
    )


@given(st.lists(token_lists, max_size=4), token_lists)
def test_matching_statistics_return_longest_matches(sequences, stream):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(
        zip(*automaton.matching_statistics(stream)), start=1
    ):
        occurrences = {
            size: [
                (sequence_index, start + size - 1)
                for sequence_index, sequence in enumerate(sequences)
                for start, window in enumerate(brute.sliding_windows(sequence, size))
                if window == stream[end - size : end]
            ]
            for size in range(1, end + 1)
        }
        assert length == max(
            (size for size, matches in occurrences.items() if matches), default=0
        )
        assert automaton.ends[state] == occurrences.get(length, [])


def test_plan_matches_brute_force(spark, sample_texts, tmp_path):
    phrase_edge_cases = [
        "CC-BY cc by cc",
        "by all rights",
        "reserved general public",
        "license",
        "ALL\nRIGHTS_reserved",
        "écc by",
    ]
    texts = [
        *sample_texts.values(),
        *EDGE_CASE_TEXTS,
        *phrase_edge_cases,
        "cc by " * 3000,
        *(text for _, text in LICENSE_TEMPLATES),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=[(n, text, None, None, None) for n, text in enumerate(texts)],
    )
    result = plans.license_findings(spark, data_dir)
    assert_same_rows(
        result.drop("labels", "score"),
        [compute_expected_findings(*row) for row in enumerate(texts)],
    )
    for row in result.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_distinguishes_each_template_from_similar_licenses(spark):
    rows = run_license_scan(
        spark,
        [
            f"{generate_text(1, 20)} {text} {generate_text(2, 20)}"
            for _, text in LICENSE_TEMPLATES
        ],
    )
    for row, (label, text) in zip(rows, LICENSE_TEMPLATES, strict=True):
        assert [tuple(span) for span in row.spans] == [
            (label, 20, 19 + len(brute.tokenize_words(text)), 1.0)
        ]


def test_match_chaining_tolerates_edits_but_not_reordering_or_large_gaps(spark):
    words = brute.tokenize_words(MIT_LICENSE_TEXT)
    fragments = [" ".join(words[start : start + 21]) for start in (0, 21, 42)]
    edited_text = MIT_LICENSE_TEXT.replace(
        "any person", "every member of Example Club"
    ).replace("publish,", "")
    edited, reordered, scattered, clean = run_license_scan(
        spark,
        [
            edited_text,
            " ".join(reversed(fragments)),
            f" {generate_text(1, 40)} ".join(fragments),
            generate_text(2, 500),
        ],
    )
    assert [span.label for span in edited.spans] == ["mit"]
    assert edited.score == (len(words) - 3) / len(words)
    assert reordered.spans == scattered.spans == clean.spans == []
    assert reordered.score == scattered.score == 21 / len(words)
    assert clean.score == 0


def test_supports_custom_templates(spark):
    (row,) = run_license_scan(
        spark,
        ["For HOUSE use only!"],
        LicenseScanner([("house", "house use only")], phrases=()),
    )
    assert [tuple(span) for span in row.spans] == [("house", 1, 3, 1.0)]
    with pytest.raises(ValueError, match="must have a word"):
        LicenseScanner([("empty", "...")])
