"""Text quality statistics for any language with whitespace-delimited words."""

import numpy as np

from cohortspark.llm.kernels.arrays import hash_pairs, run_bounds, sliding_reduce
from cohortspark.llm.kernels.texts import Texts

_BYTE_CLASSES = {
    "upper": bytes(range(ord("A"), ord("Z") + 1)),
    "digit": b"0123456789",
    "space": b" \t\n\v\f\r",
    "stop": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "words",
    "lines",
    "bytes_per_word",
    "words_per_line",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "short_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def compute_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute all :data:`STATISTICS` over each full text. Ratios with a zero denominator are 0."""
    words = texts.words()
    num_texts = len(texts.offsets) - 1
    word_counts = np.diff(words.offsets)
    word_lengths = words.ends - words.starts
    rows = np.repeat(np.arange(num_texts), word_counts)
    hashes = texts.hashes(words.starts, words.ends)

    def mean_per_word(
        item_rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(item_rows, weights, num_texts) / np.maximum(word_counts, 1)

    # A line runs from its first word to its last, so blank lines do not count.
    line_feeds = np.flatnonzero(texts.data == ord("\n"))
    line_bounds = np.union1d(words.starts.searchsorted(line_feeds), words.offsets)
    line_rows = rows[line_bounds[:-1]]
    line_hashes = texts.hashes(
        words.starts[line_bounds[:-1]], words.ends[line_bounds[1:] - 1]
    )
    line_counts = np.bincount(line_rows, minlength=num_texts)
    is_valid_trigram = rows[2:] == rows[:-2]

    return {
        "words": word_counts,
        "lines": line_counts,
        "bytes_per_word": mean_per_word(rows, word_lengths),
        "words_per_line": word_counts / np.maximum(line_counts, 1),
        **_byte_class_ratios(texts),
        "short_word_share": mean_per_word(rows[word_lengths == 1]),
        "stutter_share": mean_per_word(
            rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])]
        ),
        "repeated_word_share": mean_per_word(_duplicate_item_rows(rows, hashes)),
        "repeated_trigram_share": mean_per_word(
            _duplicate_item_rows(
                rows[2:][is_valid_trigram],
                sliding_reduce(hashes, 3, hash_pairs)[is_valid_trigram],
            )
        ),
        "repeated_line_share": np.bincount(
            _duplicate_item_rows(line_rows, line_hashes), None, num_texts
        )
        / np.maximum(line_counts, 1),
    }


def _byte_class_ratios(texts: Texts) -> dict[str, np.ndarray]:
    table = bytearray(256)
    for class_id, members in enumerate(_BYTE_CLASSES.values(), 1):
        for byte in members:
            table[byte] = class_id
    classes = np.frombuffer(texts.data.tobytes().translate(table), np.uint8)
    sizes = np.diff(texts.offsets)
    return {
        f"{name}_share": np.diff(
            np.flatnonzero(classes == class_id).searchsorted(texts.offsets)
        )
        / np.maximum(sizes, 1)
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }


def _duplicate_item_rows(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the row of each item that duplicates an earlier hash in that row. Only the top 40 bits are compared."""
    packed = np.sort(rows << 40 | (hashes >> 24).view(np.int64))
    return np.delete(packed, run_bounds(packed)[:-1]) >> 40
