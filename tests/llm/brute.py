"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import groupby

WHITESPACE_WORD_PATTERN = r"[^ \t\n\v\f\r]+"
ALPHANUMERIC_WORD_PATTERN = r"[0-9a-z\x80-\U0010ffff]+"


def tokenize_words(
    text: str | None, pattern: str = ALPHANUMERIC_WORD_PATTERN
) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def sliding_windows(items: list | bytes, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def build_shingles(tokens: list[str], size: int) -> set[tuple]:
    return (
        set(map(tuple, sliding_windows(tokens, min(size, len(tokens)))))
        if tokens
        else set()
    )


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    results = []
    window_counts = Counter(
        hash(window)
        for data in encoded_texts
        for window in sliding_windows(data, length)
    )
    for data in encoded_texts:
        removal_mask, spans, start = bytearray(len(data)), [], 0
        for offset, window in enumerate(sliding_windows(data, length)):
            if window_counts[hash(window)] > 1:
                removal_mask[offset : offset + length] = b"\1" * length
        for is_removed, run in groupby(removal_mask):
            end = start + len(list(run))
            spans += [(start, end)] * is_removed
            start = end
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_masked in zip(data, removal_mask) if not is_masked
                ),
            )
        )
    return results


def similar_groups(
    texts: list[str | None], size: int = 5, percent: int = 80
) -> list[tuple]:
    """Return each text's id, shingle count, connected component and degree in the Jaccard similarity graph."""
    shingle_sets = [
        build_shingles(tokenize_words(text, WHITESPACE_WORD_PATTERN), size)
        for text in texts
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for a in shingle_sets
    ]
    labels, prev_labels = list(range(len(shingle_sets))), None
    while labels != prev_labels:
        prev_labels, labels = labels, [
            min([i, *(labels[j] for j in neighbors)])
            for i, neighbors in enumerate(adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), labels[i], max(len(adjacency[i]) - 1, 0))
        for i in range(len(shingle_sets))
    ]


def find_benchmark_overlap(
    text: str | None, benchmark_items: list[tuple], size: int = 10
) -> tuple[int, list[int], list[int]]:
    """Return a text's word count, the positions of words that overlap the benchmark, and the matched item ids."""
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    positions_by_word = {word: [] for word in words}
    for position, word in enumerate(words):
        positions_by_word[word].append(position)
    for item_id, item_text in benchmark_items:
        for shingle in build_shingles(tokenize_words(item_text), size):
            for start in positions_by_word.get(shingle[0], []):
                if tuple(words[start : start + len(shingle)]) == shingle:
                    matched_positions.update(range(start, start + len(shingle)))
                    matched_item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_item_ids - {None})


def compute_base_statistics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag fixed-rule failures."""
    words = re.findall(WHITESPACE_WORD_PATTERN, text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(WHITESPACE_WORD_PATTERN, line)
    ]
    trigrams = list(map(tuple, sliding_windows(words, 3)))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    fails_fixed_rule = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_fixed_rule,
    )
