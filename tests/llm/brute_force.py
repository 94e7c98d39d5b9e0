"""Brute-force reference implementations of the operators, written for clarity over speed."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import numpy as np

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)
_BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def allocate_targets(sizes: dict, weights: dict, total: float, max_copies: int) -> dict:
    """Allocate ``total`` by weight, redistributing the excess until no source exceeds its cap."""
    capped: dict = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        per_weight = (total - sum(capped.values())) / (sum(uncapped.values()) or 1)
        over_cap = [
            source
            for source in uncapped
            if uncapped[source] * per_weight > max_copies * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * per_weight for source, weight in uncapped.items()
            }
        capped |= {source: max_copies * sizes[source] for source in over_cap}


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words((text or "").translate(_LOWER_CASE))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def connected_components(
    texts: dict[int, str | None], size: int, threshold: str
) -> dict[int, int]:
    """Map each ID to the smallest ID in its component. Skip only pairs that share no shingle."""
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in texts}
    numerator, denominator = Fraction(threshold).as_integer_ratio()

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            match_id for shingle in doc_shingles for match_id in inverted_index[shingle]
        ).items():
            if overlap * denominator >= numerator * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                low, high = sorted([find_root(doc_id), find_root(other_id)])
                parent[high] = low
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return {doc_id: find_root(doc_id) for doc_id in texts}


def find_overlapping_words(
    text: str, item: str, window: int = 13, min_matches: int = 11
) -> set[int]:
    """Return the word positions in ``text`` that overlap ``item``, checking every alignment."""
    text_words, item_words = (re.findall(r"[^\W_]+", s.lower()) for s in (text, item))
    min_matches = min(min_matches, len(item_words))
    covered = set()
    for shift in range(-len(item_words), len(text_words)):
        aligned = range(max(shift, 0), min(shift + len(item_words), len(text_words)))
        matches = [i for i in aligned if text_words[i] == item_words[i - shift]]
        for first, last in zip(matches, matches[min_matches - 1 :]):
            if last - first < window:
                covered.update(range(first, last + 1))
    return covered


def nearest_neighbors(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> dict[int, list[int]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbors = {}
    for query_id in query_ids:
        ranked_ids = ids[
            np.lexsort((ids, -(matrix * vectors[query_id]).cumsum(axis=1)[:, -1]))
        ]
        neighbors[query_id] = ranked_ids[ranked_ids != query_id][:k].tolist()
    return neighbors


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern) in enumerate(_BASE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15
