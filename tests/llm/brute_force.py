"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def remove_duplicate_spans(rows: list[tuple], ngram_size: int) -> list[list[str]]:
    """Return the words of each (doc_id, text), excluding n-grams that occur in a lower doc_id."""
    min_doc_ids: dict[tuple, int] = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for ngram in windows(split_on_whitespace(text), ngram_size):
            min_doc_ids.setdefault(ngram, doc_id)
    deduplicated = []
    for doc_id, text in rows:
        words, removed_positions = split_on_whitespace(text), set()
        for start, ngram in enumerate(windows(words, ngram_size)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + ngram_size))
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduplicated


def find_benchmark_matches(
    texts: list, items: list[tuple], ngram_size: int
) -> list[tuple[int, set, list]]:
    """Return each text's word count, matched word positions and matched benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := folded_words(text):
            for ngram in windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for words in map(folded_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(words), matched_positions, sorted(map(str, matched_ids - {None})))
        )
    return results


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to (smallest ID in its connected component, node degree)."""
    neighbors = {node: set() for node in ids}
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    components = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = root, len(neighbors[node])
                stack += neighbors[node]
    return components


def find_jaccard_pairs(
    rows: list[tuple], threshold: float = 0.8, shingle_size: int = 5
) -> list[tuple]:
    shingles, postings = {}, defaultdict(list)
    for doc_id, text in rows:
        if words := split_on_whitespace(text):
            shingles[doc_id] = set(windows(words, min(shingle_size, len(words))))
            for shingle in shingles[doc_id]:
                postings[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in postings.values() for pair in combinations(ids, 2)
    )
    return [
        (left_id, right_id)
        for (left_id, right_id), overlap in overlap_counts.items()
        if overlap / (len(shingles[left_id]) + len(shingles[right_id]) - overlap)
        >= threshold
    ]


def find_cosine_pairs(rows: list[tuple], threshold: float) -> list[tuple]:
    """Return similar same-label ID pairs from (vec_id, embedding, label). Assumes valid vectors."""
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    return [(int(ids[i]), int(ids[j])) for i, j in np.argwhere(np.triu(adjacency, 1))]


def find_rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment = (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = [
        ("assign", assignment, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (rule_name, *match.span())
        for rule_name, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_license_mentions(text: str | None) -> tuple:
    """Return word count, match count, first/last position and labels for three common licenses."""
    licenses = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    words = folded_words(text)
    matches = [
        (start, label)
        for name, label in licenses.items()
        for start, ngram in enumerate(windows(words, len(name.split())))
        if " ".join(ngram) == name
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)
