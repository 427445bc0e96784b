"""Encode whole texts into token ids using a tokenizer file from the `tokenizers` library.

Most words in a corpus repeat, so texts are split at boundaries that no token can span and each worker caches the
token ids of the resulting fragments. The ids are identical to those from encoding the whole text at once.
"""

import hashlib
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martwright.llm.words import sizes_to_offsets

_REMEMBERED_FRAGMENTS = 1_000_000
_ENCODE_BATCH_SIZE = 5_000
# Fragment splitting is enabled for a tokenizer only if it leaves the token ids of these texts unchanged.
_PROBE_TEXTS = (
    "It's 12,5 km,  isn't it?!\n\n Yes. \tÉté    naïve é ́x, ΟΔΟΣ 東京 <|endoftext|>. ",
    " a",
    "",
)


def _byte_set(values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


_WHITE_SPACE = _byte_set(b" \t\n\v\f\r\x1c\x1d\x1e\x1f")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_WHITE_SPACE = _byte_set(b"\xc2\x80\x81\x9a")
_LETTERS = _byte_set(bytes(value for value in range(128) if chr(value).isalpha()))
_PUNCTUATION = _byte_set(b".,;:!?")


def _split_fragments(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts before each space that follows a word, and between a letter and punctuation (zero-copy)."""
    _, offset_buffer, data = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data or b"", np.uint8)[text_offsets[0] : text_offsets[-1]]
    is_boundary = np.zeros(len(content) + 1, bool)
    spaces = np.flatnonzero(content[2:] == ord(" ")) + 2
    punctuation = np.flatnonzero(_PUNCTUATION[content])
    maybe_whitespace = (content[spaces - 1] > 127) & _MULTIBYTE_WHITE_SPACE[
        content[spaces - 2]
    ]
    is_boundary[spaces] = ~(_WHITE_SPACE[content[spaces - 1]] | maybe_whitespace)
    is_boundary[punctuation] = _LETTERS[content[punctuation - 1]]
    is_boundary[text_offsets - text_offsets[0]] = True
    splits = (np.flatnonzero(is_boundary) + text_offsets[0]).astype(np.int32)
    return np.searchsorted(splits, text_offsets), pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data
    )


class _CachingEncoder:
    """A tokenizer wrapper with a bounded cache of token ids per fragment."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        probes = pa.array(_PROBE_TEXTS)
        self._may_cut = (
            self._encode_each(_split_fragments(probes)[1]).flatten()
            == self._encode_each(probes).flatten()
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded_batches = [self._ids[:0]]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(encoded_batches)

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        if len(self._known) > _REMEMBERED_FRAGMENTS:
            # Evict the newest entries, since frequent fragments tend to be cached first.
            self._known, self._ids = (
                self._known[: _REMEMBERED_FRAGMENTS // 2],
                self._ids[: _REMEMBERED_FRAGMENTS // 2],
            )
        dict_array = pc.dictionary_encode(fragments)
        batch_indices = (
            pc.index_in(self._known, value_set=dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._ids = pa.concat_arrays([self._ids, self._encode_each(cache_misses)])
        self._known = pa.concat_arrays([self._known, cache_misses])
        return self._ids.take(cache_indices).take(dict_array.indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._may_cut:
            text_offsets, fragments = _split_fragments(texts.cast(pa.string()))
            token_ids = self._recall(fragments)
        else:
            text_offsets = np.arange(len(texts) + 1)
            token_ids = self._encode_each(texts)
        return (
            sizes_to_offsets(token_ids.value_lengths().to_numpy())[text_offsets],
            token_ids.flatten().to_numpy(),
        )


_ENCODERS: dict[str, _CachingEncoder] = {}


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer for use in Spark tasks. `version` combines the file stem and a content hash."""

    version: str
    size: int
    _definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, name: str, folder: str | None = None) -> Self:
        """Load and broadcast a tokenizer file from `folder` (default: TOKENIZER_DIR). Executors need no local copy."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        tokenizer_json = path.read_text(encoding="utf-8")
        version = (
            f"{path.stem}@{hashlib.sha256(tokenizer_json.encode()).hexdigest()[:12]}"
        )
        size = max(Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        return cls(version, size, spark.sparkContext.broadcast(tokenizer_json))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and flattened token ids, without adding special tokens."""
        if self.version not in _ENCODERS:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            _ENCODERS[self.version] = _CachingEncoder(self._definition.value)
        return _ENCODERS[self.version].encode(texts)
