"""Per-shard suffix array (SA-IS) and permuted longest-common-prefix (PLCP) array construction.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting", 2009,
and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009. A text is an
array of non-negative integers terminated by a sentinel that is smaller than every other symbol.
"""

import numpy as np

_PENDING = -1
_NOT_INDUCED = -1
_MIN_LOOKAHEAD = 4096
_SHORT_RUN_LENGTH = 64


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    # Ordering the leftmost S-type (LMS) seeds by first symbol is enough to sort the LMS substrings.
    initial_order = buckets.induce(
        lms_positions[_stable_argsort(text[lms_positions])[0]]
    )
    sorted_lms = initial_order[is_lms[initial_order]]
    ranks = _rank_lms_substrings(
        text, lms_positions, np.cumsum(is_lms, dtype=np.int32)[sorted_lms] - 1
    )
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[suffix_array(ranks)]
    return buckets.induce(sorted_lms)


def permuted_lcp(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``order`` and their LCP length, both in text order.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous
    position. Only the remaining (irreducible) positions are compared.
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    prev_symbols = np.roll(text, 1)
    positions = np.flatnonzero(prev_symbols != prev_symbols[predecessors])
    match_ends = np.zeros(len(text), np.int64)
    cursors = positions
    pred_cursors = predecessors[positions].astype(np.int64)
    while len(positions):
        match_ends[positions] = cursors
        equal = np.flatnonzero(text[cursors] == text[pred_cursors])
        positions = positions[equal]
        cursors = cursors[equal] + 1
        pred_cursors = pred_cursors[equal] + 1
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). Equal-symbol runs take their last type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = np.append(text[run_ends] < text[run_ends + 1], True)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return dense ranks of the LMS substrings, given their sort order ``lms_order``."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    is_new_rank = np.append(False, lengths[1:] != lengths[:-1])
    tied, depth = np.flatnonzero(~is_new_rank)[1:], 0
    while len(tied):
        differs = text[starts[tied] + depth] != text[starts[tied - 1] + depth]
        is_new_rank[tied[differs]] = True
        depth += 1
        tied = tied[~differs & (lengths[tied] > depth)]
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = np.cumsum(is_new_rank)
    return ranks


class _Buckets:
    """Suffix array bucket layout: one bucket per symbol, with L-type suffixes before S-type."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        self._text = text
        counts = np.bincount(2 * text + is_s_type, minlength=2 * (int(text.max()) + 1))
        self._holds_smaller = np.repeat(
            np.tile([False, True], len(counts) // 2), counts
        )
        self._ends = np.cumsum(counts)[1::2]
        self._larger_before, self._smaller_before = (
            np.insert(np.where(type_mask, text, _NOT_INDUCED)[:-1], 0, _NOT_INDUCED)
            for type_mask in (~is_s_type, is_s_type)
        )

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the ordered LMS suffixes in ``seeds``."""
        size, symbols = len(self._text), self._text[seeds]
        # Suffix 0 has no predecessor to induce, so 0 can also mark an empty slot.
        order = np.where(self._holds_smaller, np.int32(0), np.int32(_PENDING))
        cumulative_seeds = np.cumsum(np.bincount(symbols, minlength=len(self._ends)))
        order[(self._ends - cumulative_seeds)[symbols] + np.arange(len(seeds))] = seeds
        _induce_sort(order, self._larger_before, np.append(0, self._ends[:-1]))
        order[1:][self._holds_smaller[1:]] = _PENDING
        _induce_sort(order[::-1], self._smaller_before, size - self._ends)
        return order


def _induce_sort(
    order: np.ndarray, prev_symbols: np.ndarray, next_slot: np.ndarray
) -> None:
    """Scan ``order`` once, and append the predecessor of each suffix to its symbol's bucket.

    All slots before the first pending one are final, so that run is processed in one vectorized
    step. Rare symbols produce runs too short to amortize the NumPy call overhead, so those fall
    back to a scalar loop.
    """
    start, n_final = 0, 0
    while start < len(order):
        lookahead = order[start : start + 2 * n_final + _MIN_LOOKAHEAD]
        n_final = int((lookahead == _PENDING).argmax()) or len(lookahead)
        if n_final < _SHORT_RUN_LENGTH:
            stop = start + 2 * _SHORT_RUN_LENGTH
            _induce_sort_range(
                order.data, prev_symbols.data, next_slot.data, start, stop
            )
            start = stop
            continue
        symbols = prev_symbols.take(lookahead[:n_final])
        inducing = (symbols != _NOT_INDUCED).nonzero()[0]
        if len(inducing):
            by_symbol, symbols = _stable_argsort(symbols[inducing])
            slots = (
                next_slot[symbols]
                + np.arange(len(symbols))
                - symbols.searchsorted(symbols)
            )
            order[slots] = lookahead[inducing[by_symbol]] - 1
            next_slot[symbols] = slots + 1
        start += n_final


def _induce_sort_range(
    order: memoryview,
    prev_symbols: memoryview,
    next_slot: memoryview,
    start: int,
    stop: int,
) -> None:
    for suffix in order[start:stop]:
        symbol = prev_symbols[suffix]
        if symbol != _NOT_INDUCED:
            slot = next_slot[symbol]
            order[slot] = suffix - 1
            next_slot[symbol] = slot + 1


def _stable_argsort(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort ``symbols``, and the sorted symbols."""
    packed = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    packed.sort()
    return packed & 0xFFFFFFFF, packed >> 32
