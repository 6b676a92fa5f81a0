"""Build the suffix array and permuted longest common prefix (PLCP) array of one shard.

Uses SA-IS induced sorting (Nong, Zhang and Chan, 2009) and irreducible PLCP values (Kärkkäinen,
Manzini and Puglisi, 2009). A text is an integer array terminated by a unique zero sentinel.
"""

import numpy as np

from fleetlake.llm.batches import concat_ranges

_PENDING = -1
_MIN_BLOCK, _MAX_BLOCK = 64, 32768


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``text`` in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _s_type_mask(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)

    substring_order = _induced_sort(text, is_s_type, lms_positions)
    sorted_lms = substring_order[is_lms[substring_order]]
    ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[build_suffix_array(ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous
    position. Only the remaining (irreducible) values require a comparison.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    match_end = np.arange(len(text))
    starts = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    prev_starts, length = predecessors[starts], 0
    while len(starts):
        equal = text[length:][starts] == text[length:][prev_starts]
        starts = starts[equal]
        prev_starts = prev_starts[equal]
        length = length + 1
        match_end[starts] += 1
    return np.maximum.accumulate(match_end) - np.arange(len(text))


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). Equal-symbol runs take their last's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS (leftmost S-type) substring, in text order."""
    by_position = np.empty(len(text), np.int32)
    by_position[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_position[sorted_lms]
    is_new_rank = lengths[1:] != lengths[:-1]
    length_ties = np.flatnonzero(~is_new_rank)
    left, right = (
        text[concat_ranges(sorted_lms[length_ties + offset], lengths[length_ties])]
        for offset in (0, 1)
    )
    is_new_rank[np.repeat(length_ties, lengths[length_ties])[left != right]] = True
    by_position[sorted_lms] = np.concatenate([[0], np.cumsum(is_new_rank)])
    return by_position[lms_positions]


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at their bucket tails, then induce the L-type and S-type suffixes."""
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    l_type_counts = np.bincount(text[~is_s_type], minlength=len(bucket_sizes))
    is_l_type_slot = np.zeros(len(text), bool)
    is_l_type_slot[concat_ranges(bucket_ends - bucket_sizes, l_type_counts)] = True

    # Suffix 0 induces nothing, so it doubles as a placeholder in slots that a scan must skip.
    slots = np.where(is_l_type_slot, _PENDING, 0)
    _append_to_buckets(
        slots[::-1],
        len(text) - bucket_ends,
        lms_positions[::-1],
        text[lms_positions[::-1]],
    )
    _induce_pass(
        slots, bucket_ends - bucket_sizes, _preceding_symbols(text, ~is_s_type)
    )
    slots[~is_l_type_slot] = _PENDING
    slots[0] = len(text) - 1
    _induce_pass(
        slots[::-1], len(text) - bucket_ends, _preceding_symbols(text, is_s_type)
    )
    return slots


def _preceding_symbols(text: np.ndarray, type_mask: np.ndarray) -> np.ndarray:
    """Return the symbol preceding each position, or -1 if that symbol is not in ``type_mask``."""
    symbols = np.full(len(text), -1, text.dtype)
    np.copyto(symbols[1:], text[:-1], where=type_mask[:-1])
    return symbols


def _induce_pass(
    slots: np.ndarray, bucket_heads: np.ndarray, preceding_symbols: np.ndarray
) -> None:
    """Scan ``slots`` once, appending each suffix's predecessor in the text to its bucket.

    All slots before the next pending one are final, so they are processed in one vectorized step.
    """
    offset, block_size = 0, _MIN_BLOCK
    while offset < len(slots):
        block = slots[offset : offset + block_size]
        min_index = block.argmin()
        if block[min_index] == _PENDING:
            block = block[:min_index]
        offset = offset + len(block)
        block_size = min(2 * len(block) + _MIN_BLOCK, _MAX_BLOCK)
        symbols = preceding_symbols[block]
        inducing = (symbols >= 0).nonzero()[0]
        _append_to_buckets(slots, bucket_heads, block[inducing] - 1, symbols[inducing])


def _append_to_buckets(
    slots: np.ndarray,
    bucket_heads: np.ndarray,
    suffixes: np.ndarray,
    symbols: np.ndarray,
) -> None:
    """Append ``suffixes``, in order, to the buckets of their first ``symbols``."""
    indices = np.arange(len(suffixes))
    keys = (symbols.astype(np.int64) << 32) | indices
    keys.sort()
    buckets = keys >> 32
    targets = bucket_heads[buckets] + indices - buckets.searchsorted(buckets)
    slots[targets] = suffixes[keys & 0xFFFFFFFF]
    bucket_heads[buckets] = targets + 1
