"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 2000).

A serialized grammar is little-endian and has four sections:

=========  ==============================================================================================
header     ``RPG1``, then the first nonterminal, the rule count and the symbol count, each as uint64
lengths    the number of tokens that each rule expands to, as uint32
rules      the two symbols of each rule; rule ``i`` defines the symbol ``first nonterminal + i``
sequence   the compressed ids, directly after the rules; both are bit-packed at the minimum symbol width
=========  ==============================================================================================
"""

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftwright.llm.arrays import sizes_to_bounds, run_start_mask

_MAGIC = b"RPG1"
_HEADER = "<4sQQQ"


class Grammar(NamedTuple):
    """A compressed sequence. Symbols from ``first_rule`` up are nonterminals that expand to two smaller symbols."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(
        cls, ids: np.ndarray, min_count: int = 5, min_gain: float = 0.02
    ) -> "Grammar":
        """Replace frequent pairs with new symbols until a pass yields a relative size reduction of at most ``min_gain``.

        Each pass replaces every pair that is more frequent than the two it overlaps, as sequential Re-Pair
        would replace those first. A rule must be used at least ``min_count`` times to offset its storage cost.
        """
        sequence = ids.astype(np.uint32)
        first_rule = int(ids.max(initial=0)) + 1
        rules = np.zeros((0, 2), np.uint32)
        lengths = np.ones(first_rule, np.uint32)
        while len(sequence) > 1:
            pairs, positions, rule_indices = _select_rule_pairs(sequence, min_count)
            sequence[positions] = len(lengths) + rule_indices
            sequence = np.delete(sequence, positions + 1)
            rules = np.vstack([rules, pairs])
            lengths = np.append(lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]])
            if len(positions) <= min_gain * len(sequence):
                break
        return cls(first_rule, rules, lengths[first_rule:], sequence)

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, using the rule lengths to expand only the symbols in that range."""
        lengths = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])
        bounds = sizes_to_bounds(lengths[self.sequence])
        start = max(start, 0)
        stop = bounds[-1] if stop is None else min(stop, bounds[-1])
        if start >= stop:
            return np.zeros(0, np.uint32)
        first = np.searchsorted(bounds, start, "right") - 1
        last = np.searchsorted(bounds, stop)
        symbols = self.sequence[first:last]
        positions = bounds[first:last] - bounds[first]
        ids = np.empty(bounds[last] - bounds[first], np.uint32)
        while len(symbols):
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            left, right = self.rules.take(
                symbols[nonterminals] - self.first_rule, axis=0
            ).T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[nonterminals], positions[nonterminals] + lengths[left]]
            )
        return ids[start - bounds[first] : stop - bounds[first]]

    def to_bytes(self) -> bytes:
        """Serialize the grammar to its bit-packed binary format."""
        symbols = (
            np.concatenate([self.rules.ravel(), self.sequence])
            .astype("<u4")
            .view(np.uint8)
            .reshape(-1, 4)
        )
        bits = np.unpackbits(
            symbols, 1, (self.first_rule + len(self.rules)).bit_length(), "little"
        )
        header = struct.pack(
            _HEADER, _MAGIC, self.first_rule, len(self.rules), len(self.sequence)
        )
        return (
            header
            + self.lengths.astype("<u4").tobytes()
            + np.packbits(bits, bitorder="little").tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        """Deserialize a grammar written by ``to_bytes``."""
        magic, first_rule, n_rules, n_symbols = struct.unpack_from(_HEADER, data)
        width = (first_rule + n_rules).bit_length()
        count = 2 * n_rules + n_symbols
        header_size = struct.calcsize(_HEADER)
        if (
            magic != _MAGIC
            or len(data) != header_size + 4 * n_rules + (width * count + 7) // 8
        ):
            raise ValueError("These bytes are not a whole packed grammar.")
        bits = np.zeros((count, 32), np.uint8)
        stream = np.frombuffer(data, np.uint8, offset=header_size + 4 * n_rules)
        bits[:, :width] = np.unpackbits(
            stream, count=width * count, bitorder="little"
        ).reshape(count, width)
        rules, sequence = np.split(
            np.packbits(bits, bitorder="little").view("<u4"), [2 * n_rules]
        )
        return cls(
            first_rule,
            rules.reshape(-1, 2),
            np.frombuffer(data, "<u4", n_rules, header_size),
            sequence,
        )


def _select_rule_pairs(
    sequence: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs that become rules, the non-overlapping positions to replace, and each position's rule index."""
    keys = np.ndarray(len(sequence) - 1, np.uint64, sequence, strides=(4,)).copy()
    sorted_keys = np.sort(keys)
    key_starts = np.flatnonzero(run_start_mask(sorted_keys))
    counts = np.diff(key_starts, append=len(keys))
    frequent = np.flatnonzero(counts >= min_count)
    keys_by_count = sorted_keys[
        key_starts[frequent[np.argsort(counts[frequent], kind="stable")]]
    ]
    priority = pc.index_in(keys, pa.array(keys_by_count)).fill_null(-1).to_numpy()

    is_local_max = priority >= 0
    is_local_max[1:] &= priority[1:] >= priority[:-1]
    is_local_max[:-1] &= priority[:-1] >= priority[1:]
    positions = np.flatnonzero(is_local_max)
    # Adjacent pairs tie only within a run of the same symbol; take every other pair to avoid overlaps.
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    positions = positions[(positions - run_starts) & 1 == 0]

    pair_ids = priority[positions]
    meets_min_count = np.bincount(pair_ids, minlength=len(keys_by_count)) >= min_count
    is_replaced = meets_min_count[pair_ids]
    return (
        keys_by_count[meets_min_count].view(np.uint32).reshape(-1, 2),
        positions[is_replaced],
        (np.cumsum(meets_min_count) - 1)[pair_ids[is_replaced]],
    )
