"""Tokenisation and 64-bit hashing of words and word shingles for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftwright.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_start_mask,
    segment_sums,
    flatten_text_bytes,
)

_SPACE = 0x20
_WHITE_SPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
)

# UTF-8 prefixes and byte widths of Latin-1 symbols, general punctuation and CJK punctuation.
_WIDE_PUNCTUATION = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Words as byte ranges of ``data``. Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_length`` bytes."""
        return hash_ranges(
            self.data,
            self.starts,
            (
                self.sizes
                if prefix_length is None
                else np.minimum(self.sizes, prefix_length)
            ),
        )

    def vocabulary(self) -> tuple["Words", np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = pa.array(self.hashes()).dictionary_encode()
        vocab_indices = encoded.indices.to_numpy()
        unique_positions = np.empty(len(encoded.dictionary), np.int64)
        unique_positions[vocab_indices] = np.arange(len(vocab_indices))
        bounds = np.array([0, len(unique_positions)])
        return (
            Words(
                self.data,
                self.starts[unique_positions],
                self.sizes[unique_positions],
                bounds,
            ),
            vocab_indices,
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    data, bounds = flatten_text_bytes(texts)
    return _split_at_spaces(_translate_bytes(data, _WHITE_SPACE_TO_SPACE), bounds)


def extract_normalised_words(texts: pa.Array) -> Words:
    """Tokenise texts into lower-cased runs of letters and digits."""
    data, bounds = flatten_text_bytes(pc.utf8_lower(texts))
    cleaned = _translate_bytes(data, _PUNCTUATION_TO_SPACE)
    for prefix, width in _WIDE_PUNCTUATION:
        match_starts = np.flatnonzero(data == prefix[0])
        for offset, byte in enumerate(prefix[1:], 1):
            match_starts = match_starts[data[match_starts + offset] == byte]
        cleaned[match_starts[:, None] + np.arange(width)] = _SPACE
    return _split_at_spaces(cleaned, bounds)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the bounds of these sets.

    A shingle is ``shingle_size`` consecutive whitespace-separated words, ignoring ASCII case. A text with
    fewer words produces a single shingle, and a text without words produces none.
    """
    words = split_on_whitespace(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    padded_bounds = sizes_to_bounds(word_counts + shingle_size)
    padded = np.zeros(padded_bounds[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_bounds[:-1], word_counts)] = words.hashes()
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return distinct_per_segment(
        hash_pattern(padded, range(shingle_size))[
            concat_ranges(padded_bounds[:-1], shingle_counts)
        ],
        sizes_to_bounds(shingle_counts),
    )


def distinct_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated values of each segment and their new bounds. Sorts ``values`` in place."""
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:stop].sort()
    keep_mask = run_start_mask(values)
    keep_mask[bounds[bounds < len(values)]] = True
    return values[keep_mask], sizes_to_bounds(keep_mask)[bounds]


def hash_pattern(hashes: np.ndarray, offsets: range | list[int]) -> np.ndarray:
    """Combine the word hashes at the ascending ``offsets`` from each position where all are in bounds."""
    combined = np.zeros(max(len(hashes) - offsets[-1], 0), np.uint64)
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


def hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_ranges = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        uint64_view[starts[range_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[range_ids] - offsets, 8)]
    )
    hashes[long_ranges] += segment_sums(
        mix64(tail_chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        sizes_to_bounds(n_tail_chunks),
    )
    return hashes


def _translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data.data).translate(table), np.uint8)


def _split_at_spaces(data: np.ndarray, text_bounds: np.ndarray) -> Words:
    in_word = np.append(data != _SPACE, False)
    is_boundary = run_start_mask(in_word)
    is_boundary[text_bounds] = True
    starts = np.flatnonzero(is_boundary & in_word)
    ends = np.flatnonzero(in_word[:-1] & is_boundary[1:]) + 1
    return Words(data, starts, ends - starts, np.searchsorted(starts, text_bounds))
