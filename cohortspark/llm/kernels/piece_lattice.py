"""Sample segmentations from a subword lattice (Kudo, 2018).

No piece can span two bytes that are never adjacent in any piece, so the lattice splits at those points into
independent units of roughly one word. Forward filtering runs once per distinct unit in a batch, and backward
sampling runs for every occurrence, vectorized across units. A long unit, such as "aaaa...", would stall the
batch, so it is processed separately in blocks, with the same probabilities.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np

from cohortspark.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    ragged_indices,
)
from cohortspark.llm.kernels.texts import Texts

LONG_UNIT_BYTES = 512
_BLOCK_BYTES = 1 << 15
_UNITS_PER_BATCH = 1 << 16

# Takes a byte array and the maximum piece length at each position. Returns the start positions and ids of the
# matching pieces for each length, starting at one byte.
PieceFinder = Callable[[np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


class PieceTrie:
    """Byte-level trie of pieces. Out-of-vocabulary bytes map to fallback pieces, so any text can be segmented."""

    def __init__(self, pieces: Mapping[bytes, int], fallback_ids: list[int]):
        piece_ids = {
            bytes([byte]): piece_id for byte, piece_id in enumerate(fallback_ids)
        } | dict(pieces)
        inner_prefixes = {
            piece[:end] for piece in piece_ids for end in range(len(piece))
        }
        prefixes = [
            *sorted(inner_prefixes, key=lambda prefix: (len(prefix), prefix)),
            *sorted(piece_ids.keys() - inner_prefixes),
        ]
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self.inner_nodes = len(inner_prefixes)
        self.longest = max(map(len, piece_ids))
        self.pieces = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self.arrivals = np.array(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]],
            np.int32,
        )
        self.neighbours = np.zeros(1 << 16, bool)
        self.neighbours[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True

    def transitions(self) -> np.ndarray:
        """Map ``node << 8 | byte`` to the child node, or 0. The table is large and sparse, so it is built in tasks."""
        table = np.zeros(self.inner_nodes << 8, np.min_scalar_type(len(self.pieces)))
        table[self.arrivals] = np.arange(1, len(self.pieces))
        return table


class Lattice(NamedTuple):
    """Incoming edges of each node, longest first, with the probability that a path through the node uses each edge."""

    last_nodes: np.ndarray
    first_edges: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    sources: np.ndarray
    chances: np.ndarray


def sample_pieces(
    texts: Texts, seeds: np.ndarray, trie: PieceTrie, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return piece ids and per-text offsets, sampling segmentations in proportion to ``exp`` of their total ``weights``.

    Each random draw is a hash of the text's seed and the byte position, so results are independent of batching.
    """
    if not len(texts.data):
        return np.empty(0, np.int32), texts.offsets
    bounds = _unit_bounds(texts, trie)
    find_pieces = partial(_find_pieces, trie, trie.transitions())
    first_units = bounds.searchsorted(texts.offsets)
    rng_streams = np.repeat(
        mix64(seeds.view(np.uint64))
        - texts.offsets[:-1].view(np.uint64) * GOLDEN_GAMMA,
        np.diff(first_units),
    )
    units = Texts(texts.data, bounds).arrow()
    ends = bounds[1:]
    piece_by_end = np.full(len(texts.data) + 1, -1, np.int32)

    if (is_long := np.diff(bounds) > LONG_UNIT_BYTES).any():
        for start, end, rng_stream in zip(
            bounds[:-1][is_long], ends[is_long], rng_streams[is_long]
        ):
            draws = _uniform_draws(rng_stream, np.arange(start + 1, end + 1))
            sampled = _sample_long_unit(
                texts.data[start:end], draws, find_pieces, weights, trie.longest
            )
            piece_by_end[start + 1 : end + 1] = sampled
        units = units.filter(~is_long)
        ends = ends[~is_long]
        rng_streams = rng_streams[~is_long]
    if len(units):
        units = units.dictionary_encode()
        lattice = filter_forward(Texts.of(units.dictionary), find_pieces, weights)
        last_nodes = lattice.last_nodes[units.indices.to_numpy()]
        for start in range(0, len(last_nodes), _UNITS_PER_BATCH):
            batch = slice(start, start + _UNITS_PER_BATCH)
            _sample_backward(
                lattice,
                last_nodes[batch],
                ends[batch],
                rng_streams[batch],
                piece_by_end,
            )
    ends = np.flatnonzero(piece_by_end >= 0)
    return piece_by_end[ends], ends.searchsorted(texts.offsets, "right")


def filter_forward(
    units: Texts, find_pieces: PieceFinder, weights: np.ndarray
) -> Lattice:
    """Sum the weights of all paths to each node. Nodes are numbered by depth in the unit; 0 is the shared start."""
    sizes = np.diff(units.offsets)
    ranks = np.argsort(np.argsort(-sizes, kind="stable"))
    level_offsets = counts_to_offsets(
        np.append(1, len(sizes) - np.cumsum(np.bincount(sizes))[:-1])
    )
    unit_ids, depths = ragged_indices(sizes)
    node_after = (level_offsets[depths + 1] + ranks[unit_ids]).astype(np.int32)
    node_before = np.where(depths > 0, np.roll(node_after, 1), 0)

    matches = find_pieces(units.data, (sizes[unit_ids] - depths).astype(np.int32))
    in_degrees = np.zeros(level_offsets[-1], np.int32)
    for length, (starts, _) in enumerate(matches, 1):
        in_degrees[node_after[starts + (length - 1)]] += 1
    first_edges = counts_to_offsets(in_degrees)
    pieces, lengths, sources = np.empty((3, first_edges[-1]), np.int32)
    write_cursors = first_edges[1:].copy()
    for length, (starts, matched_ids) in enumerate(matches, 1):
        targets = node_after[starts + (length - 1)]
        write_cursors[targets] = edges = write_cursors[targets] - 1
        pieces[edges], lengths[edges], sources[edges] = (
            matched_ids,
            length,
            node_before[starts],
        )

    log_alpha = np.zeros(level_offsets[-1])
    edge_probs = np.empty(len(pieces), np.float32)
    for start, stop in zip(level_offsets[1:-1].tolist(), level_offsets[2:].tolist()):
        edges = slice(first_edges[start], first_edges[stop])
        group_starts = first_edges[start:stop] - first_edges[start]
        targets = np.repeat(np.arange(stop - start), in_degrees[start:stop])
        scores = log_alpha[sources[edges]] + weights[pieces[edges]]
        max_scores = np.maximum.reduceat(scores, group_starts)
        exp_scores = np.exp(scores - max_scores[targets])
        sums = np.bincount(targets, exp_scores)
        log_alpha[start:stop], edge_probs[edges] = (
            max_scores + np.log(sums),
            exp_scores / sums[targets],
        )
    # The last edge into each node absorbs any probability mass lost to rounding.
    edge_probs[first_edges[2:] - 1] = np.inf
    return Lattice(
        node_after[units.offsets[1:] - 1],
        first_edges,
        pieces,
        lengths,
        sources,
        edge_probs,
    )


def _sample_backward(
    lattice: Lattice,
    nodes: np.ndarray,
    ends: np.ndarray,
    rng_streams: np.ndarray,
    piece_by_end: np.ndarray,
) -> None:
    """Sample a path back from each unit's last node, writing each piece to ``piece_by_end`` at its end offset."""
    while len(nodes):
        draws = _uniform_draws(rng_streams, ends)
        edges = lattice.first_edges.take(nodes)
        draws -= lattice.chances.take(edges)
        pending = np.flatnonzero(draws >= 0)
        draws = draws.take(pending)
        while len(pending):
            edges[pending] = next_edges = edges.take(pending) + 1
            draws -= lattice.chances.take(next_edges)
            still_pending = np.flatnonzero(draws >= 0)
            pending = pending.take(still_pending)
            draws = draws.take(still_pending)
        piece_by_end[ends] = lattice.pieces.take(edges)
        nodes = lattice.sources.take(edges)
        ends = ends - lattice.lengths.take(edges)
        active = np.flatnonzero(nodes != 0)
        nodes = nodes.take(active)
        ends = ends.take(active)
        rng_streams = rng_streams.take(active)


def _uniform_draws(rng_streams: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (mix64(rng_streams + ends.view(np.uint64) * GOLDEN_GAMMA) >> 40).astype(
        np.float32
    ) * np.float32(2**-24)


def _sample_long_unit(
    data: np.ndarray,
    draws: np.ndarray,
    find_pieces: PieceFinder,
    weights: np.ndarray,
    max_length: int,
) -> np.ndarray:
    """Return the sampled piece ending at each byte, or -1. Only the forward scores are retained between blocks."""

    def get_incoming_edges(start: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces ending at each byte of a block and their weights, ordered from ``max_length`` down."""
        overlap = min(start, max_length)
        block = data[start - overlap : start + _BLOCK_BYTES]
        pieces = np.full((len(block), max_length), -1, np.int32)
        for length, (starts, matched_ids) in enumerate(
            find_pieces(block, np.arange(len(block), 0, -1)), 1
        ):
            pieces[starts + (length - 1), max_length - length] = matched_ids
        return (
            pieces[overlap:],
            np.where(pieces >= 0, weights[pieces], -np.inf)[overlap:],
        )

    # The forward score of all paths up to and including byte n is stored at n + max_length.
    log_alpha = np.zeros(len(data) + max_length)
    block_starts = range(0, len(data), _BLOCK_BYTES)
    for start in block_starts:
        for pos, edge_weights in enumerate(get_incoming_edges(start)[1], start):
            log_alpha[pos + max_length] = np.logaddexp.reduce(
                log_alpha[pos : pos + max_length] + edge_weights
            )

    piece_by_end = np.full(len(data), -1, np.int32)
    pos = len(data) - 1
    for start in reversed(block_starts):
        pieces, edge_weights = get_incoming_edges(start)
        while pos >= start:
            cdf = np.exp(
                log_alpha[pos : pos + max_length]
                + edge_weights[pos - start]
                - log_alpha[pos + max_length]
            ).cumsum()
            edge = cdf.searchsorted(draws[pos] * cdf[-1], "right")
            piece_by_end[pos] = pieces[pos - start, edge]
            pos -= max_length - edge
    return piece_by_end


def _unit_bounds(texts: Texts, trie: PieceTrie) -> np.ndarray:
    data = texts.data
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~trie.neighbours[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _find_pieces(
    trie: PieceTrie, transitions: np.ndarray, data: np.ndarray, room: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    matches = []
    starts = np.arange(len(data), dtype=np.int32)
    nodes = np.zeros(len(data), np.int32)
    while len(starts):
        nodes = transitions.take(nodes << 8 | data.take(starts + len(matches))).astype(
            np.int32
        )
        pieces = trie.pieces.take(nodes)
        matched = np.flatnonzero(pieces >= 0)
        matches.append((starts.take(matched), pieces.take(matched)))
        active = np.flatnonzero(
            (nodes > 0)
            & (nodes < trie.inner_nodes)
            & (room.take(starts) > len(matches))
        )
        starts = starts.take(active)
        nodes = nodes.take(active)
    return matches
