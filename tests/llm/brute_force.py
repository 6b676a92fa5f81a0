"""Brute-force, single-machine reference implementations of the operators."""

import re
from collections import Counter
from itertools import combinations, groupby

from xxhash import xxh64_intdigest


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_duplicate_masks(sequences, window_size):
    """Return a boolean mask per sequence, marking the items covered by a duplicated n-gram."""
    start_ranges = [range(len(seq) - window_size + 1) for seq in sequences]
    ngram_counts = Counter(
        seq[i : i + window_size]
        for seq, starts in zip(sequences, start_ranges)
        for i in starts
    )
    masks = [[False] * len(seq) for seq in sequences]
    for seq, starts, mask in zip(sequences, start_ranges, masks):
        for i in starts:
            if ngram_counts[seq[i : i + window_size]] > 1:
                mask[i : i + window_size] = [True] * window_size
    return masks


def drop_masked(items, mask):
    return [item for item, is_masked in zip(items, mask, strict=True) if not is_masked]


def n_runs(mask):
    return sum(is_masked for is_masked, _ in groupby(mask))


def without_repeated_bytes(docs, window_size):
    encoded_docs = [(text or "").encode() for _, text in docs]
    for (doc_id, _), data, mask in zip(
        docs,
        encoded_docs,
        compute_duplicate_masks(encoded_docs, window_size),
        strict=True,
    ):
        yield doc_id, len(data), sum(mask), n_runs(mask), bytes(drop_masked(data, mask))


def without_repeated_words(docs, window_size):
    tokenized_docs = [tuple(words(text)) for _, text in docs]
    for (doc_id, _), tokens, mask in zip(
        docs,
        tokenized_docs,
        compute_duplicate_masks(tokenized_docs, window_size),
        strict=True,
    ):
        yield doc_id, len(tokens), sum(mask), " ".join(drop_masked(tokens, mask))


def without_repeated_lines(docs, min_chars=1):
    """Deduplicate runs of lines, keeping the first occurrence in document ID order.

    Distinct texts with the same ID must not share a line, as their order is undefined here.
    """
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = tuple(text.split("\n")) if text else ()
        mask = [False] * len(lines)
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = lines[start:end]
                if run in seen and sum(map(len, filter(words, run))) >= min_chars:
                    mask[start:end] = [True] * len(run)
                seen.add(run)
        results[doc_id, text] = (
            len(lines),
            sum(mask),
            text and "\n".join(drop_masked(lines, mask)),
        )
    return [(doc_id, *results[doc_id, text]) for doc_id, text in docs]


def compute_quality_counts(text):
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_repeated = sum(compute_duplicate_masks([tokens], 5)[0])
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )


def simhash(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - 2, 1)) if tokens else ()
    hashes = [xxh64_intdigest(" ".join(tokens[i : i + 3]).encode(), 42) for i in starts]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def smallest_reachable(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_overlap_positions(doc_tokens, item_tokens):
    """Return document positions in spans of up to 13 tokens where 11 match the benchmark item.

    Items shorter than 11 tokens must match in full.
    """
    min_matches = min(len(item_tokens), 11)
    positions = set()
    if len(set(item_tokens) & set(doc_tokens)) == 0:
        return positions
    matches_by_offset = {}
    for doc_pos, doc_token in enumerate(doc_tokens):
        for item_pos, item_token in enumerate(item_tokens):
            if doc_token == item_token:
                matches_by_offset.setdefault(doc_pos - item_pos, []).append(doc_pos)
    for matches in matches_by_offset.values():
        for first, last in zip(matches, matches[min_matches - 1 :]):
            if last - first < 13:
                positions.update(range(first, last + 1))
    return positions
