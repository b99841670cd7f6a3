"""Fuzzy detection of license notices, tolerating filled-in names and changed words.

Each text is streamed word by word through a single suffix automaton built from all templates, which gives the longest
match ending at each word. Long matches that occur in the same order in the text and a template are chained, and chains
that cover enough of their template are reported. Texts are tokenized with ``PLAIN_WORD_PATTERN``, with A-Z lowercased.
Word positions are 0-based.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farreach.limits import require_integer
from farreach.llm.batches import hash_words, map_batches
from farreach.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from farreach.llm.suffix_automaton import SuffixAutomaton
from farreach.llm.text import PLAIN_WORD_PATTERN

_RESULT_SCHEMA = (
    "doc_id long, n_words long, places array<struct<label: string, first_word: long>>, "
    "spans array<struct<label: string, first_word: long, last_word: long, coverage: double>>, score double"
)

# Templates with at most this many words are treated as license names and require full coverage.
_NAME_WORDS = 8
_NO_TOKEN = -1


class _TemplateMatch(NamedTuple):
    """A text span ending at ``last_word`` that matches ``covered`` words of a template, ending at ``template_end``."""

    template: int
    first_word: int
    last_word: int
    template_end: int
    covered: int


class LicenseScanner:
    """Scanner compiled from labelled ``templates`` and ``phrases``.

    A template is reported when matches of at least ``min_match`` words, at most ``max_gap`` words apart in the text,
    together cover at least ``min_coverage`` of it.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
        phrases: Sequence[tuple[str, str]] = LICENSE_PHRASES,
        min_match: int = 4,
        max_gap: int = 12,
        min_coverage: float = 0.7,
    ):
        require_integer("min_match", min_match, 1)
        require_integer("max_gap", max_gap, 0)
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        self.n_phrases = len(phrases)
        self.labels = [label for label, _ in (*phrases, *templates)]
        words, offsets = hash_words(
            pa.array([text for _, text in (*phrases, *templates)], pa.string()),
            PLAIN_WORD_PATTERN,
        )
        if not self.labels or not np.diff(offsets).all():
            raise ValueError(
                "there must be templates or phrases, and each must have a word"
            )
        self.vocabulary, tokens = np.unique(words, return_inverse=True)
        self.sequences = [
            sequence.tolist() for sequence in np.split(tokens, offsets[1:-1])
        ]
        self.shortest = min(min_match, *map(len, self.sequences))
        self.automaton = SuffixAutomaton(self.sequences)
        self._reportable = np.array(
            [
                self._least_reportable(state)
                for state in range(len(self.automaton.moves))
            ]
        )

    def scan(self, batch: pa.RecordBatch) -> dict:
        """Scan a batch of ``doc_id`` and ``text`` and return the result columns."""
        words, offsets = hash_words(batch["text"], PLAIN_WORD_PATTERN)
        phrase_positions = [[]] * len(batch)
        spans = [[]] * len(batch)
        scores = np.zeros(len(batch))
        for row, matches in self._matches(words, offsets).items():
            phrase_matches = [
                match
                for match in matches
                if match.template < self.n_phrases and self._coverage(match) == 1
            ]
            chains = self._chained(
                [match for match in matches if match.template >= self.n_phrases]
            )
            phrase_positions[row] = [
                (self.labels[match.template], match.first_word)
                for match in phrase_matches
            ]
            spans[row] = [
                (
                    self.labels[chain.template],
                    chain.first_word,
                    chain.last_word,
                    self._coverage(chain),
                )
                for chain in self._strongest(chains, offsets[row + 1] - offsets[row])
            ]
            scores[row] = max(
                map(self._coverage, [*phrase_matches, *chains]), default=0
            )
        findings = {"places": phrase_positions, "spans": spans, "score": scores}
        return {"doc_id": batch["doc_id"], "n_words": np.diff(offsets)} | findings

    def _matches(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[int, list[_TemplateMatch]]:
        """Return each row's maximal matches (those the next word does not extend), ordered by end position."""
        stream, positions = self._token_stream(words, offsets)
        states, lengths = self.automaton.matching_statistics(stream.tolist())
        matches_by_row = defaultdict(list)
        for index in np.flatnonzero(lengths >= self._reportable[states]).tolist():
            row = int(np.searchsorted(offsets, positions[index], "right")) - 1
            last_word = int(positions[index] - offsets[row])
            for template, end, length in self._occurrences(
                int(states[index]), int(lengths[index])
            ):
                if self.sequences[template][end + 1 : end + 2] != [stream[index + 1]]:
                    matches_by_row[row].append(
                        _TemplateMatch(
                            template, last_word - length + 1, last_word, end, length
                        )
                    )
        return matches_by_row

    def _token_stream(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and positions of the runs of in-vocabulary words that are long enough to match.

        Each run is terminated by the ``_NO_TOKEN`` sentinel.
        """
        tokens = np.searchsorted(self.vocabulary, words)
        known = np.flatnonzero(self.vocabulary.take(tokens, mode="clip") == words)
        is_text_start = np.zeros(len(words) + 1, dtype=bool)
        is_text_start[offsets] = True
        run_lengths = np.diff(
            np.flatnonzero((np.diff(known, prepend=-2) > 1) | is_text_start[known]),
            append=len(known),
        )
        is_long_enough = run_lengths >= self.shortest
        positions = known[is_long_enough.repeat(run_lengths)]
        run_ends = run_lengths[is_long_enough].cumsum()
        return np.insert(tokens[positions], run_ends, _NO_TOKEN), np.insert(
            positions, run_ends, 0
        )

    def _occurrences(self, state: int, length: int) -> Iterator[tuple[int, int, int]]:
        """Yield ``(template, end, length)`` for the template occurrences of a match and its suffixes.

        An occurrence must have at least ``min_match`` words or cover its whole template.
        """
        seen = set()
        for suffix_state, match_length in self.automaton.suffixes(state, length):
            if match_length < self.shortest:
                return
            for template, end in self.automaton.ends[suffix_state]:
                if (template, end) not in seen and match_length >= min(
                    self.min_match, len(self.sequences[template])
                ):
                    seen.add((template, end))
                    yield template, end, match_length

    def _least_reportable(self, state: int) -> int:
        """Return the minimum match length at which ``state`` can have a reportable occurrence."""
        occurrences = self._occurrences(state, self.automaton.longest[state])
        return min(
            [
                self.min_match,
                *(len(self.sequences[template]) for template, _, _ in occurrences),
            ]
        )

    def _chained(self, matches: list[_TemplateMatch]) -> list[_TemplateMatch]:
        """Return, for each match, the chain ending with it that has the highest template coverage."""
        chains = defaultdict(list)
        for match in matches:
            best = match
            for previous in reversed(chains[match.template]):
                if match.first_word - previous.last_word > self.max_gap + 1:
                    break
                end_deltas = (
                    match.last_word - previous.last_word,
                    match.template_end - previous.template_end,
                )
                gain = min(match.covered, *end_deltas)
                if gain > 0 and previous.covered + gain > best.covered:
                    best = match._replace(
                        first_word=previous.first_word, covered=previous.covered + gain
                    )
            chains[match.template].append(best)
        return [
            chain for template_chains in chains.values() for chain in template_chains
        ]

    def _strongest(
        self, chains: list[_TemplateMatch], n_words: int
    ) -> list[_TemplateMatch]:
        """Return the chains with enough coverage, in text order, dropping those that mostly overlap better ones."""
        occupied = np.zeros(n_words, dtype=bool)
        selected = []
        for chain in sorted(
            chains, key=lambda chain: (-chain.covered * self._coverage(chain), chain)
        ):
            required_coverage = (
                1
                if len(self.sequences[chain.template]) <= _NAME_WORDS
                else self.min_coverage
            )
            span_mask = occupied[chain.first_word : chain.last_word + 1]
            if self._coverage(chain) >= required_coverage and span_mask.mean() <= 0.5:
                span_mask[:] = True
                selected.append(chain)
        return sorted(selected, key=lambda chain: chain.first_word)

    def _coverage(self, match: _TemplateMatch) -> float:
        return match.covered / len(self.sequences[match.template])


def scan_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, phrase matches (``places``), template ``spans`` and ``score``.

    The score is the highest coverage of any template or phrase. A null text is treated as empty: no words, no matches
    and score 0. Texts of any length are scanned in full and rows are processed independently, so there is no shuffle.
    Ties between templates go to the one listed first. Ids are passed through, other columns are ignored, and empty
    input gives empty output.
    """
    return map_batches(
        documents.select("doc_id", "text"),
        (scanner or LicenseScanner()).scan,
        _RESULT_SCHEMA,
    )
