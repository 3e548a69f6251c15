"""Pure-Python reference implementations of the exact operators."""

import hashlib
import re
from itertools import combinations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, width: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def groups(
    texts: dict[int, str | None], width: int, threshold_pct: int = 80
) -> dict[int, int]:
    """Map each document to the lowest id in its connected component of Jaccard-similar pairs."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in texts}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        min_size, max_size = sorted((len(shingles_a), len(shingles_b)))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and components[a] != components[b]
        ):
            overlap = len(shingles_a & shingles_b)
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                low, high = sorted((components[a], components[b]))
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return components


def compute_contamination(
    texts: list, items: list[tuple], width: int = 10
) -> list[tuple[int, int, set]]:
    """Return (word count, matched word count, matched benchmark item ids) for each text."""

    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - width + 1, bool(words))):
            ngram_index.setdefault(words[i : i + width], set()).add(item_id)
    results, lengths = [], set(map(len, ngram_index))
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[i : i + length]):
                    matched_positions.update(range(i, i + length))
                    matched_ids |= item_ids
        results.append((len(words), len(matched_positions), matched_ids - {None}))
    return results


def generic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])
