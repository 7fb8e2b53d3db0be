"""Brute-force reference implementations of the exact corpus operators."""

import hashlib
import math
import re
import string
from itertools import combinations, groupby

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def remove_repeated_spans(docs: list[tuple], min_length: int) -> list[tuple]:
    """Remove spans seen in earlier ``(doc_id, text)`` rows and return ``(doc_id, n_bytes, spans, kept)`` rows."""
    ranked_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_seen_rank, results = {}, []
    for _, rank, data in sorted(ranked_docs, key=lambda doc: doc[1]):
        for start in range(len(data) - min_length + 1):
            first_seen_rank.setdefault(data[start : start + min_length], rank)
    for doc_id, rank, data in ranked_docs:
        duplicate_mask, spans, offset = [False] * len(data), [], 0
        for start in range(len(data) - min_length + 1):
            if first_seen_rank[data[start : start + min_length]] < rank:
                duplicate_mask[start : start + min_length] = [True] * min_length
        for is_duplicate, run in groupby(duplicate_mask):
            start, offset = offset, offset + len(list(run))
            spans += [{"start": start, "end": offset}] * is_duplicate
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_masked in zip(data, duplicate_mask, strict=True)
                    if not is_masked
                ),
            )
        )
    return results


def ruled_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each email address, IP address, card number and phone number."""

    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(match: str) -> bool:
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def measure_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, int, list[str]]:
    """Return the word count, the matched word count and the IDs of the matching benchmark items."""

    def tokenize(content: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (content or "").translate(_LOWER)
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(ngram_size, len(item_words))
        ngrams = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        ]
        for start in range(len(words) if width else 0):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER))
    width = min(shingle_words, len(words))
    shingles = [
        " ".join(words[start : start + width])
        for start in range(len(words) - width + 1)
        if words
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(bits)]
            for bits in zip(*hash_bits, strict=True)
        ),
        2,
    )


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def group_near_duplicates(fingerprints, max_distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def top_k_by_dot_product(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    """Return each query's top ``k`` matches as ``(query_id, rank, vec_id, score)``, given ``(id, vector)`` rows."""
    results = []
    for query_id, query in queries:
        dot_products = (
            (sum(map(math.prod, zip(query, vector, strict=False))), vec_id)
            for vec_id, vector in vectors
        )
        clamped_scores = (
            (max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for score, vec_id in dot_products
        )
        ranked = sorted(
            (-score, vec_id) for score, vec_id in clamped_scores if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)
