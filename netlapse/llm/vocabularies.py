"""Byte-level BPE vocabularies that encode individual pre-tokens as token ids.

A vocabulary is loaded once on the driver and broadcast. Each Python worker reuses its copy,
including the cache, across tasks. Token ids are packed as little-endian unsigned 32-bit integers,
the format that training data loaders memory-map.
"""

import base64
import codecs
import heapq
import json
import os
import struct
import weakref
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models

from netlapse.errors import InputError
from netlapse.llm.arrays import Ragged, release_memory
from netlapse.llm.pretokens import PreTokens

ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 40 * 2**20

# Memory overhead of one dict entry and two bytes objects, excluding their contents.
_ENTRY_BYTES = 128


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class PieceCache(dict[bytes, bytes]):
    """Cache of packed token ids keyed by pre-token, limited to roughly `max_bytes`.

    When full, it evicts the newest half. Frequent pre-tokens tend to appear early, so they remain
    cached.
    """

    def __init__(
        self, encode: Callable[[bytes], list[int]], max_bytes: int = CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, piece: bytes) -> bytes:
        if self._bytes > self._max_bytes:
            while self._bytes > self._max_bytes // 2:
                self._bytes -= sum(map(len, self.popitem()), _ENTRY_BYTES)
        ids = self._encode(piece)
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        self._bytes += len(piece) + len(packed) + _ENTRY_BYTES
        return packed


class Vocabulary(ABC):
    """Base class for batch text encoding that runs BPE on a pre-token only on a cache miss."""

    special_strings: Collection[bytes] = ()

    @abstractmethod
    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode one pre-token as token ids."""

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        return PreTokens(Ragged.of(texts), self.special_strings)

    def packed_ids(self, pieces: list[bytes]) -> pa.Array:
        return pa.array(list(map(self._cache.__getitem__, pieces)), pa.binary())

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids."""
        pre_tokens = self.pre_tokens(texts)
        pieces, piece_indices = pre_tokens.distinct()
        ids = Ragged.of(self.packed_ids(pieces).take(piece_indices), ID_TYPE)
        return Ragged(ids.values, ids.offsets[pre_tokens.per_text.offsets])

    @cached_property
    def _cache(self) -> PieceCache:
        # Avoid a reference cycle so the cache is freed as soon as the worker drops the broadcast.
        return PieceCache(partial(type(self).encode_piece, weakref.proxy(self)))


class RankFile(Vocabulary):
    """Vocabulary from a `.tiktoken` file: one base64 token and rank per line, no special tokens."""

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        self.ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode a pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

        A heap of candidate merges keeps this O(n log n), even for multi-megabyte pre-tokens.
        """
        ranks, size = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        # Segments are indexed by start offset. An end of 0 marks one merged into its predecessor.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := ranks.get(piece[start : start + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = ends[start]
            if not 0 < middle < size or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := ranks.get(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := ranks.get(piece[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[end]))
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]

    def tokens(self, ids: np.ndarray) -> Ragged:
        """Decode each token id to its bytes."""
        in_range = ids.max(initial=0) < len(self._tokens)
        if not in_range or (tokens := self._tokens.take(ids)).null_count:
            raise InputError("an id is not in the vocabulary")
        return Ragged.of(tokens)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())


class TokenizerFile(Vocabulary):
    """Vocabulary from a byte-level BPE `.json` file in the `tokenizers` library format.

    As in that library, each occurrence of an added token in a text is encoded as a single token.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if not self._is_plain_byte_level(config):
            raise InputError(
                f"{path} is not a byte-level BPE with the standard pre-tokens"
            )
        added_tokens = config["added_tokens"]
        self.special_strings = {
            token["content"].encode(): token["id"] for token in added_tokens
        }

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.special_strings:
            return [self.special_strings[piece]]
        unicode_piece, _ = codecs.charmap_decode(piece, "strict", _BYTE_TO_UNICODE)
        return [token.id for token in self._model.tokenize(unicode_piece)]

    @cached_property
    def _model(self) -> models.Model:
        model = Tokenizer.from_str(self._definition).model
        release_memory()
        return model

    @staticmethod
    def _is_plain_byte_level(config: dict) -> bool:
        pre_tokenizer = config.get("pre_tokenizer") or {}
        flags = ("single_word", "lstrip", "rstrip")
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not config["model"].get("dropout")
            and not any(
                token.get(flag) for token in config["added_tokens"] for flag in flags
            )
        )


# Byte-level vocabularies map the space and unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
