"""Encode batches of texts with a tokenizer from the ``tokenizers`` library."""

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from liftwright.llm.arrays import sizes_to_bounds, flatten_text_bytes

_CACHE_BYTES = 64 << 20
_PIECES_PER_CALL = 64

# Lookup table of the bytes that cannot start a whitespace character in UTF-8.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


class CachingEncoder:
    """A caching tokenizer wrapper that produces the same ids as encoding whole texts without adding special tokens.

    Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split at those boundaries and each
    distinct piece is encoded once. Each worker caches the encoded pieces up to a fixed size limit. Other kinds
    of tokenizer fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._by_pieces = _is_plain_byte_level_bpe(json.loads(definition))
        self._known = pa.table(
            {
                "piece": pa.array([], pa.large_string()),
                "ids": pa.array([], pa.list_(pa.uint32())),
            }
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and their per-text bounds."""
        if not self._by_pieces:
            return self._encode_whole(pc.fill_null(texts, ""))
        data, bounds = flatten_text_bytes(texts)
        split_points = _find_split_points(data, bounds)
        pieces = _to_arrow_strings(data, split_points).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(split_points, bounds)
        ].astype(np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_bounds(
            np.fromiter(map(len, ids), np.int64)
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        match_indices = pc.index_in(self._known["piece"], pieces)
        cache_hits = match_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(pieces)), cache_hits)
        new_entries = pa.table(
            {
                "piece": pieces.take(cache_misses),
                "ids": self._encode_pieces(pieces.take(cache_misses)),
            }
        )
        ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(match_indices.is_valid()).chunks,
                *new_entries["ids"].chunks,
            ]
        )
        if self._known.nbytes < _CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Batch space-separated pieces into one tokenizer call, then split the ids per piece by byte offset."""
        data, bounds = flatten_text_bytes(pieces)
        starts = bounds[:-1]
        joins_previous = (
            (data[starts] == 0x20)
            & (np.diff(bounds) > 1)
            & _IS_NON_SPACE_LEAD_BYTE[np.append(data, 0)[starts + 1]]
        )
        joins_previous[::_PIECES_PER_CALL] = False
        ids, _ = self._encode_whole(
            _to_arrow_strings(data, np.append(starts[~joins_previous], len(data)))
        )
        id_bounds = np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
        return pa.ListArray.from_arrays(id_bounds.astype(np.int32), ids)


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not definition.get("normalizer")
        and all(
            _is_split_safe_token(token) for token in definition.get("added_tokens", ())
        )
    )


def _is_split_safe_token(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token.get(option) for option in ("lstrip", "rstrip", "single_word")
    )
    return (
        not is_context_sensitive
        and added_token["content"].isascii()
        and set(added_token["content"]).isdisjoint(" \n,.")
    )


def _find_split_points(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer always splits and each side can be tokenized independently.

    These fall before a space not followed by whitespace, before a newline that follows a visible ASCII character,
    and before a comma or period that follows an ASCII letter.
    """
    is_split_point = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_split_point[spaces] = _IS_NON_SPACE_LEAD_BYTE[data[spaces + 1]]
    previous, current = data[:-1], data[1:]
    is_split_point[1:-1] |= (
        (current == ord("\n")) & (previous > 0x20) & (previous < 0x7F)
    )
    is_split_point[1:-1] |= ((current == ord(",")) | (current == ord("."))) & (
        (previous | 0x20) - ord("a") < 26
    )
    is_split_point[text_bounds] = True
    return np.flatnonzero(is_split_point)


def _to_arrow_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
