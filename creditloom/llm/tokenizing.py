"""Exact token ids for a public tokenizer, computed once per distinct pre-token."""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable
from functools import cached_property, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from creditloom.llm.arrays import as_binary, mix, lengths_to_offsets, concat_ranges
from creditloom.llm.texts import Spans, TextBatch

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Cache slots per worker, 73 bytes each. Pre-tokens too long for a slot are never cached.
CACHE_SLOTS = 1 << 19
_KEY_BYTES, _IDS_PER_SLOT = 24, 12

# The tokenizer allocates large objects for every pre-token, so encode in small batches.
_PARTS_PER_CALL = 1024

_UNSEEN, _LETTER, _DIGIT, _SYMBOL, _WHITE = range(5)


def load_encoder(path: str | None = None) -> Encoder:
    """Load a ``.json`` or ``.model`` tokenizer, defaulting to the byte BPE in ``TOKENIZER_DIR``."""
    tokenizer_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = tokenizer_path.read_bytes()
    if tokenizer_path.suffix == ".model":
        return SentencePieceEncoder(definition)
    return (ByteLevelEncoder if _is_plain_byte_level(definition) else Encoder)(
        definition
    )


def _is_plain_byte_level(definition: bytes) -> bool:
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def pre_tokens_to_arrow(pre_tokens: Spans) -> pa.Array:
    """Convert pre-tokens to an Arrow binary array. The spans must cover the texts without gaps."""
    return as_binary(
        pre_tokens.data, np.append(pre_tokens.starts, len(pre_tokens.data))
    )


Encoded = tuple[np.ndarray, np.ndarray]


class TokenIdCache:
    """Fixed-size, direct-mapped cache of token ids for short pre-tokens, backed by flat arrays."""

    def __init__(self) -> None:
        self._keys = np.zeros((CACHE_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._counts = np.zeros(CACHE_SLOTS, np.uint8)
        self._ids = np.zeros(CACHE_SLOTS * _IDS_PER_SLOT, TOKEN_ID_DTYPE)

    def get(
        self, pre_tokens: pa.Array, encode: Callable[[list[str]], Encoded]
    ) -> pa.Array:
        """Return the ids of distinct pre-tokens as binary values, calling ``encode`` on misses."""
        keys, is_short = _build_padded_keys(TextBatch.of(pre_tokens))
        hashes = reduce(lambda acc, word: mix(acc + word), keys.T, np.uint64(0))
        slots = (hashes % len(self._keys)).view(np.int64)
        is_hit = is_short & (self._keys[slots] == keys).all(axis=1)
        counts = self._counts[slots[is_hit]]
        ids = self._ids[concat_ranges(slots[is_hit] * _IDS_PER_SLOT, counts)]
        chunks = [as_binary(ids, lengths_to_offsets(counts))]
        misses = np.flatnonzero(~is_hit)
        for start in range(0, len(misses), _PARTS_PER_CALL):
            batch = misses[start : start + _PARTS_PER_CALL]
            ids, offsets = encode(
                pre_tokens.take(batch).view(pa.large_string()).to_pylist()
            )
            chunks.append(as_binary(ids, offsets))
            self._put(slots[batch], keys[batch], is_short[batch], (ids, offsets))
        result_indices = (
            np.where(is_hit, is_hit.cumsum(), is_hit.sum() + (~is_hit).cumsum()) - 1
        )
        return pa.concat_arrays(chunks).take(result_indices)

    def _put(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        is_short: np.ndarray,
        encoded: Encoded,
    ) -> None:
        ids, offsets = encoded
        cacheable = np.flatnonzero(is_short & (np.diff(offsets) <= _IDS_PER_SLOT))
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        counts = np.diff(offsets)[selected]
        self._keys[slots], self._counts[slots] = keys[selected], counts
        self._ids[concat_ranges(slots * _IDS_PER_SLOT, counts)] = ids[
            concat_ranges(offsets[selected], counts)
        ]


def _build_padded_keys(pre_tokens: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width cache keys and a mask of the pre-tokens shorter than the key width.

    Each key holds a pre-token's leading bytes, padded with 0xFF, which never occurs in UTF-8.
    """
    widths = np.minimum(np.diff(pre_tokens.offsets), _KEY_BYTES)
    keys = np.full((len(pre_tokens), _KEY_BYTES), 0xFF, np.uint8)
    keys[np.arange(_KEY_BYTES) < widths[:, None]] = pre_tokens.data[
        concat_ranges(pre_tokens.offsets[:-1], widths)
    ]
    return keys.view(np.uint64), widths < _KEY_BYTES


def _flatten_token_ids(id_lists: list[list[int]]) -> Encoded:
    return np.fromiter(chain(*id_lists), TOKEN_ID_DTYPE), lengths_to_offsets(
        [len(ids) for ids in id_lists]
    )


class Encoder:
    """Cached encoder for any ``tokenizers`` definition. Treats each text as one pre-token."""

    def __init__(self, definition: bytes) -> None:
        self._definition = definition

    @cached_property
    def _cache(self) -> TokenIdCache:
        return TokenIdCache()

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pre_tokens(self, texts: TextBatch) -> Spans:
        """Split texts into pre-tokens whose concatenated encodings equal those of the texts."""
        starts = texts.offsets[:-1]
        lengths = np.diff(texts.offsets)
        return Spans(texts.data, starts, lengths, np.arange(len(texts) + 1))

    def encode(self, pre_tokens: pa.Array) -> Encoded:
        """Return the flattened token ids and each pre-token's offset into them."""
        dict_array = pre_tokens.dictionary_encode()
        ids = TextBatch.of(
            self._cache.get(dict_array.dictionary, self._encode_anew).take(
                dict_array.indices
            )
        )
        return ids.data.view(TOKEN_ID_DTYPE), ids.offsets // TOKEN_ID_DTYPE.itemsize

    def _encode_anew(self, pre_tokens: list[str]) -> Encoded:
        encoding = self._library.encode(
            pre_tokens, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pre_tokens)
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(counts)


class SentencePieceEncoder(Encoder):
    """Encoder for a SentencePiece model. Pieces may span spaces, so texts are not split."""

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def _encode_anew(self, pre_tokens: list[str]) -> Encoded:
        return _flatten_token_ids(self._library.encode(pre_tokens, num_threads=1))


class ByteLevelEncoder(Encoder):
    """Byte-level BPE encoder. Merges stay within runs of letters, digits, symbols or spaces."""

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(0x110000, _UNSEEN, np.uint8)

    @cached_property
    def _symbols(self) -> str:
        """Map each byte to itself if printable, otherwise to the next code point above 255."""
        alphabet = ByteLevel.alphabet()
        substitutes = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 255))
        return "".join(
            chr(byte) if chr(byte) in alphabet else next(substitutes)
            for byte in range(256)
        )

    @cached_property
    def _special_strings(self) -> re.Pattern[bytes]:
        added_tokens = self._library.get_added_tokens_decoder().values()
        escaped = (re.escape(token.content.encode()) for token in added_tokens)
        return re.compile(b"|".join(sorted(escaped, key=len, reverse=True)) or b"(?!)")

    def pre_tokens(self, texts: TextBatch) -> Spans:
        """Split like the ByteLevel pre-tokenizer, but keep apostrophes with following letters."""
        content = texts.data.tobytes()
        code_points = np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.append(
            np.flatnonzero(texts.data & 0xC0 != 0x80), len(content)
        )
        special_spans = np.searchsorted(
            byte_offsets, self._special_spans(content, texts.offsets)
        )
        is_forced_split = np.zeros(len(byte_offsets), bool)
        is_forced_split[np.searchsorted(byte_offsets, texts.offsets)] = is_forced_split[
            special_spans
        ] = True

        char_classes = self._kinds(code_points)
        is_whitespace = char_classes == _WHITE
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_forced_split[1:-1]
        )
        is_contraction = (code_points[:-1] == ord("'")) & (char_classes[1:] == _LETTER)
        is_split = is_forced_split.copy()
        is_split[1:-1] |= (
            (char_classes[1:] != char_classes[:-1])
            & (code_points[:-1] != ord(" "))
            & ~is_contraction
        )
        is_split[:-2] |= is_last_whitespace
        for start, end in special_spans:
            is_split[start + 1 : end] = False
        boundaries = byte_offsets[np.flatnonzero(is_split)]
        offsets = np.searchsorted(boundaries, texts.offsets)
        return Spans(texts.data, boundaries[:-1], np.diff(boundaries), offsets)

    def _encode_anew(self, pre_tokens: list[str]) -> Encoded:
        """Call the BPE model directly where possible to skip the expensive pre-tokenizer."""
        tokenizer = self._library
        symbols = self._symbols
        is_special = self._special_strings.match
        tokenize, id_lists = tokenizer.model.tokenize, []
        for pre_token in pre_tokens:
            content = pre_token.encode()
            if "'" in pre_token or is_special(content):
                id_lists.append(
                    tokenizer.encode(pre_token, add_special_tokens=False).ids
                )
            else:
                byte_level_text, _ = codecs.charmap_decode(content, "strict", symbols)
                id_lists.append([token.id for token in tokenize(byte_level_text)])
        return _flatten_token_ids(id_lists)

    def _special_spans(self, content: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = [
            match.span()
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
            for match in self._special_strings.finditer(content, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._known_kinds.take(code_points)
        if char_classes.all():
            return char_classes
        for code_point in np.unique(code_points[char_classes == _UNSEEN]):
            self._known_kinds[code_point] = self._ask_kind(chr(code_point))
        return self._known_kinds.take(code_points)

    def _ask_kind(self, character: str) -> int:
        """Classify a character with the pre-tokenizer so the result matches its Unicode tables."""
        for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SYMBOL, "!")):
            if (
                len(self._library.pre_tokenizer.pre_tokenize_str(example + character))
                == 1
            ):
                return char_class
        return _WHITE
