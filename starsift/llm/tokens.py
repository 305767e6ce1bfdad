"""Tokenize full texts inside Spark tasks using a saved ``tokenizers`` vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starsift.llm.batches import (
    build_binary_column,
    sizes_to_offsets,
    flatten_binary_column,
)
from starsift.llm.corpus import encode_utf8
from starsift.llm.word_memory import WordCache

BLOCK_BYTES = 2 << 20

_REMEMBERED_BYTES = 48 << 20
_TEXTS_PER_CALL = 256
_WORDS_PER_RUN = 64
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Possible first bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def to_encoder_input(text: Column | str = "text") -> Column:
    """Convert text to the valid UTF-8 bytes that encoders expect; null becomes empty."""
    return encode_utf8(F.make_valid_utf8(text))


class Encoder:
    """Encodes a column of texts. Special token strings are treated as ordinary text."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        id_lists = self._id_lists(texts)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy().astype(
            np.int64
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and stop character offsets in the concatenated texts."""
        spans, text_start = [], 0
        for text in texts.cast(pa.string()).to_pylist():
            offsets = self._tokenizer.encode(text, add_special_tokens=False).offsets
            spans.append(np.array(offsets, np.int64).reshape(-1, 2) + text_start)
            text_start += len(text)
        return tuple(np.concatenate(spans).T)

    def _id_lists(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            strings = texts.slice(start, _TEXTS_PER_CALL).cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


class ByteLevelEncoder(Encoder):
    """Byte-level BPE encoder that matches ``Encoder`` but tokenizes only uncached words.

    This type of tokenizer has no lookbehind. It always starts a token at a space followed by
    non-whitespace, and at a boundary between a letter and a non-letter. The substrings between these
    split points, called words here, can therefore be tokenized independently.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = ~np.isin(np.arange(256), list(_WHITESPACE_LEAD_BYTES))
        self._memory = WordCache()

    @staticmethod
    def suits(definition: str) -> bool:
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_binary_column(texts)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) & ~is_boundary[:-2])
        is_boundary[spaces] = self._opens_word[data[spaces + 1]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_column(data, word_offsets).dictionary_encode()
        id_lists = self._recall(words.dictionary).take(words.indices)
        token_offsets = id_lists.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ]
        return id_lists.flatten().to_numpy(), token_offsets.astype(np.int64)

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        byte_offsets = sizes_to_offsets(self._token_bytes[self.ids(texts)[0]])
        cumulative_chars = np.cumsum(
            flatten_binary_column(texts)[0] & 0xC0 != 0x80, dtype=np.int32
        )
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding any cache misses.

        When the cache is full, its newer half is evicted, since those words tend to be rarer.
        """
        if self._memory.nbytes > _REMEMBERED_BYTES:
            self._memory.forget_newer_half()
        cache_idx = self._memory.find(words)

        data, offsets = flatten_binary_column(words)
        can_concat = (data[offsets[:-1]] == ord(" ")) & (np.diff(offsets) > 1)
        can_concat[can_concat] = self._opens_word[data[offsets[:-1][can_concat] + 1]]
        concat_idx, single_idx = (
            np.flatnonzero((cache_idx < 0) & mask) for mask in (can_concat, ~can_concat)
        )
        new_ids = [
            self._ids_of_runs(words.take(concat_idx)),
            self._id_lists(words.take(single_idx)),
        ]
        misses = np.concatenate([concat_idx, single_idx])
        cache_idx[misses] = self._memory.add(
            words.take(misses), pa.concat_arrays(new_ids)
        )
        return self._memory.ids(cache_idx)

    def _ids_of_runs(self, words: pa.Array) -> pa.ListArray:
        """Encode space-prefixed words in concatenated runs, which halves the cost."""
        data, offsets = flatten_binary_column(words)
        runs = build_binary_column(
            data, np.append(offsets[::_WORDS_PER_RUN], offsets[-1])
        )
        ids = self._id_lists(runs).flatten()
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast the vocabulary at the local ``path`` and return an encoder getter for tasks.

    Python workers retain broadcast values between tasks, so the encoder's cache is reused too.
    """
    definition = Path(path).read_text(encoding="utf-8")
    encoder_cls = ByteLevelEncoder if ByteLevelEncoder.suits(definition) else Encoder
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = encoder_cls(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
