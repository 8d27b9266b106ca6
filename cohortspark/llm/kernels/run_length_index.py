"""A run-length compressed Burrows-Wheeler transform (BWT) with suffix-array samples at run boundaries.

This is the r-index of Gagie, Navarro and Prezza (2020). Matching statistics are streamed from it using
longest-common-extension (LCE) queries between samples, following Boucher et al. (2021).
"""

from typing import NamedTuple

import numpy as np

from cohortspark.llm.kernels.arrays import counts_to_offsets, parent_indices, run_bounds
from cohortspark.llm.kernels.texts import Texts, eight_byte_view

# Every text is followed by a separator, and the last separator by the terminator. Byte symbols sort after both.
_TERMINATOR, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9


class RunLengthIndex(NamedTuple):
    """The BWT of a batch of texts, stored as one entry per run of equal symbols and one per text."""

    # The first row of each run, followed by the number of rows.
    bounds: np.ndarray
    symbols: np.ndarray
    # Suffix-array values at each run's first and last row. Positions include separators.
    first_samples: np.ndarray
    last_samples: np.ndarray
    # The row of the suffix that starts at each text's separator.
    end_rows: np.ndarray


def build_index(texts: Texts) -> RunLengthIndex:
    symbols = np.append(
        np.insert(
            texts.data.astype(np.int16) + _FIRST_BYTE, texts.offsets[1:], _SEPARATOR
        ),
        _TERMINATOR,
    )
    suffix_array, ranks = sort_suffixes(symbols)
    bwt = symbols[suffix_array - 1]
    bounds = run_bounds(bwt)
    first_rows = bounds[:-1]
    last_rows = bounds[1:] - 1
    return RunLengthIndex(
        bounds,
        bwt[first_rows],
        suffix_array[first_rows],
        suffix_array[last_rows],
        ranks[_separator_positions(texts)],
    )


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only the suffixes that are still tied.

    The last symbol must be smaller than all others.
    """
    num_symbols, prefix_length = len(symbols), 4
    padded = np.append(symbols.astype(np.int64), np.zeros(prefix_length, np.int64))
    keys = sum(
        padded[i : i + num_symbols] << _SYMBOL_BITS * (prefix_length - 1 - i)
        for i in range(prefix_length)
    )
    index_bits = num_symbols.bit_length()
    tied = np.arange(num_symbols)
    rows = np.arange(num_symbols, dtype=np.int32)
    ranks = np.empty(num_symbols, np.int32)
    while len(tied):
        keys, tied = _sort_by(keys, tied, index_bits)
        is_boundary = np.ones(len(tied) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        group_ranks = np.maximum.accumulate(rows * is_boundary[:-1])
        ranks[tied] = group_ranks
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied, rows = tied[still_tied], rows[still_tied]
        keys = (
            group_ranks[still_tied].astype(np.int64) << index_bits
            | ranks[tied + prefix_length]
        )
        prefix_length *= 2
    suffix_array = np.empty(num_symbols, np.int64)
    suffix_array[ranks] = np.arange(num_symbols)
    return suffix_array, ranks


def matching_statistics(
    index: RunLengthIndex, texts: Texts, text_ids: np.ndarray
) -> np.ndarray:
    """For each byte of the texts in ``text_ids``, return the length of the longest repeated substring starting there.

    A suffix's longest match is with the row above or below it. The texts are traversed backwards in
    lockstep using last-to-first (LF) mapping. Within a run, both neighbours stay adjacent and their matches grow
    by one. At a run boundary, the neighbour is the sampled end of the adjacent run of the same symbol.
    """
    run_lengths = np.diff(index.bounds)
    by_symbol = np.argsort(index.symbols.astype(np.int16), kind="stable")
    boundary_lce = _common_extensions(
        texts,
        index.last_samples[by_symbol[:-1]] - 1,
        index.first_samples[by_symbol[1:]] - 1,
    )
    run_table = np.empty((len(run_lengths), 4), np.int32)
    run_table[by_symbol, 0] = counts_to_offsets(run_lengths[by_symbol])[:-1]
    run_table[:, 1] = run_lengths - 1
    run_table[by_symbol, 2], run_table[by_symbol, 3] = np.append(
        0, boundary_lce
    ), np.append(boundary_lce, 0)

    sizes = np.diff(texts.offsets)[text_ids]
    longest_first = text_ids[np.argsort(-sizes)]
    rows = index.end_rows[longest_first].astype(np.int64)
    positions = texts.offsets[longest_first + 1]
    lce_above = lce_below = np.zeros(len(text_ids), np.int32)
    match_lengths = np.zeros(len(texts.data), np.int32)
    for num_active in (len(sizes) - np.cumsum(np.bincount(sizes))[:-1]).tolist():
        rows = rows[:num_active]
        positions = positions[:num_active] - 1
        run_ids = parent_indices(index.bounds, rows)
        offset_in_run = rows - index.bounds[run_ids]
        lf_start, last_offset, boundary_above, boundary_below = run_table.take(
            run_ids, axis=0
        ).T
        lce_above = np.where(
            offset_in_run == 0, boundary_above, lce_above[:num_active] + 1
        )
        lce_below = np.where(
            offset_in_run == last_offset, boundary_below, lce_below[:num_active] + 1
        )
        match_lengths[positions] = np.maximum(lce_above, lce_below)
        rows = lf_start + offset_in_run
    return match_lengths


def _separator_positions(texts: Texts) -> np.ndarray:
    return texts.offsets[1:] + np.arange(len(texts.offsets) - 1)


def _sort_by(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    # Sorting packed integers is several times faster than sorting one array by another.
    packed = np.sort(keys << value_bits | values)
    return packed >> value_bits, packed & (1 << value_bits) - 1


def _common_extensions(texts: Texts, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCE in bytes of each position pair, up to the end of either text. Position -1 is the terminator."""
    separators = _separator_positions(texts)
    uint64_view = eight_byte_view(np.insert(texts.data, texts.offsets[1:], 0))
    remaining_bytes = np.append(
        np.repeat(separators, np.diff(texts.offsets) + 1)
        - np.arange(len(uint64_view) - 1),
        0,
    )
    limits = np.minimum(remaining_bytes[left], remaining_bytes[right])
    match_lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(limits)
    while len(active_pairs):
        offsets = match_lengths[active_pairs]
        diff_bits = (
            uint64_view[left[active_pairs] + offsets]
            ^ uint64_view[right[active_pairs] + offsets]
        )
        match_lengths[active_pairs] = (
            offsets + np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        )
        active_pairs = active_pairs[
            (diff_bits == 0) & (offsets + 8 < limits[active_pairs])
        ]
    return np.minimum(match_lengths, limits)
