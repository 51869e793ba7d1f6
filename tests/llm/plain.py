"""Naive in-memory reference implementations of the operators."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER if lower else {})
    )


def ngrams(sequence: list, length: int) -> list[tuple]:
    return [tuple(sequence[i : i + length]) for i in range(len(sequence) - length + 1)]


def repeated_positions(texts: list, window: int) -> list[set[int]]:
    """Return each text's word positions covered by windows that are repeated in the corpus."""
    windows_by_doc = [ngrams(words(text), window) for text in texts]
    counts = Counter(ngram for windows in windows_by_doc for ngram in windows)
    return [
        {
            i + j
            for i, ngram in enumerate(windows)
            if counts[ngram] > 1
            for j in range(window)
        }
        for windows in windows_by_doc
    ]


def classes(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component."""
    labels = {vertex: vertex for vertex in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def shingles(text: str | None, size: int) -> set:
    tokens = words(text, lower=True)
    return set(ngrams(tokens, min(size, len(tokens)))) if tokens else set()


def similar_texts(texts: dict, size: int) -> list[tuple]:
    """Return the id pairs whose shingle sets have a Jaccard similarity of at least 0.8."""
    sets = {key: shingles(text, size) for key, text in texts.items()}
    inverted_index = defaultdict(list)
    for key, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(key)
    overlaps = Counter(
        pair for keys in inverted_index.values() for pair in combinations(keys, 2)
    )
    return [
        (a, b) for (a, b), n in overlaps.items() if 5 * n >= 4 * len(sets[a] | sets[b])
    ]


def similar_vectors(matrix: np.ndarray, threshold: float) -> list[tuple]:
    norms = np.linalg.norm(matrix, axis=1)
    return np.argwhere(
        np.triu(matrix @ matrix.T / np.outer(norms, norms) >= threshold, 1)
    ).tolist()


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def without_repeated_lines(
    texts: list[str], max_edits: int, min_length: int
) -> list[str]:
    def is_duplicate(line: str, earlier: str) -> bool:
        comparable = min(len(line), len(earlier)) >= min_length
        comparable &= abs(len(line) - len(earlier)) <= max_edits
        return (
            line == earlier or comparable and edit_distance(line, earlier) <= max_edits
        )

    seen, results = set(), []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            if not (
                words(line) and any(is_duplicate(line, earlier) for earlier in seen)
            ):
                kept_lines.append(line)
            if words(line):
                seen.add(line)
        results.append("\n".join(kept_lines))
    return results


def quality_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    [repeated] = repeated_positions([text], 3)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def unigram_scores(train_texts: list, texts: list) -> list[tuple]:
    """Return each text's token count, known token count and add-one smoothed log10 probability."""
    counts = Counter(
        token for text in train_texts for token in [*words(text, lower=True), None]
    )
    total = counts.total() + len(counts) + 1
    freqs_by_doc = [
        [counts[token] for token in [*words(text, lower=True), None]] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / total) for count in freqs),
        )
        for freqs in freqs_by_doc
    ]
