"""Tokenization with a per-task cache that avoids re-encoding repeated words.

Token ids are packed into binary values as little-endian uint32. Training jobs can memory-map this
layout, and Spark can slice and hash it without unpacking.
"""

import os
import re
import string
import struct
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import length
from tokenizers import Tokenizer
from tokenizers.models import Model

from eventdock.functions import ColumnOrName
from eventdock.llm.batches import texts_to_buffers, texts_from_buffers

ID_TYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Each task clears its cache of encoded chunks once it exceeds this size.
MAX_CACHE_BYTES = 48 << 20

_CHUNK_BATCH_SIZE = 10_000

_LATIN_LETTERS = [char for char in map(chr, range(0x250)) if char.isalpha()]

_PROBE_TEXT = "It's  a test,\n\nof 12 words; café, déjà vu!? \tOK. "


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``directory`` (default: ``$TOKENIZER_DIR``).

    Only the driver reads the file. Executors receive its contents.
    """
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack_token_ids(ids: list[int]) -> bytes:
    """Pack token ids into a single binary value."""
    return struct.pack(f"<{len(ids)}I", *ids)


def count_token_ids(ids: ColumnOrName) -> Column:
    """Count the token ids in a packed binary value."""
    return (length(ids) / ID_TYPE.itemsize).cast("long")


def validate_word_boundaries(tokenizer: Tokenizer) -> None:
    """Reject tokenizers that treat the start of a text specially or merge across words."""
    for token in tokenizer.get_added_tokens_decoder().values():
        is_normalized = token.normalized and tokenizer.normalizer is not None
        if is_normalized or token.lstrip or token.rstrip or token.single_word:
            raise ValueError(
                f"The added token {token.content} must match its plain spelling"
            )
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    (chunked_ids,) = ChunkEncoder(tokenizer)(pa.array([_PROBE_TEXT])).to_pylist()
    if np.frombuffer(chunked_ids, ID_TYPE).tolist() != expected_ids:
        raise ValueError("The tokenizer must encode words independently of each other")


class WordEncoder:
    """Encodes a short text by splitting on special tokens, then pre-tokenizing the rest into words.

    ``encode_word`` overrides the tokenizer's model. Most inputs contain only Latin letters, so each
    letter's pre-tokenized form is precomputed, letting those inputs skip the tokenizer call.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode_word: Callable[[str], bytes] | None = None
    ):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._encode_word = encode_word or partial(_encode_by_model, tokenizer.model)
        self._special = {
            t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        probe_words = {char: self._words(f"a{char}a") for char in _LATIN_LETTERS}
        char_map = {
            char: words[0][1:-1]
            for char, words in probe_words.items()
            if len(words) == 1
        }
        pattern = f"[{''.join(char_map)}]+" if char_map else "(?!)"
        if len(space_probe := self._words(" a")) == 1:
            char_map[" "], pattern = space_probe[0][:-1], f" ?{pattern}"
        if any(re.fullmatch(pattern, token) for token in self._special):
            pattern = "(?!)"
        self._is_plain = re.compile(pattern).fullmatch
        self._spellings = str.maketrans(char_map)

    def __call__(self, text: str) -> bytes:
        """Encode the text as packed token ids."""
        if self._is_plain(text):
            return self._encode_word(text.translate(self._spellings))
        encoded_parts = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                encoded_parts.append(pack_token_ids([self._special[part]]))
            else:
                encoded_parts += map(self._encode_word, self._words(part))
        return b"".join(encoded_parts)

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]


class ChunkEncoder:
    """Encodes texts by splitting them into chunks at word boundaries, which no token crosses.

    Texts are split before whitespace that follows a visible character, and before punctuation that
    follows an ASCII letter. A :class:`WordEncoder` encodes each distinct chunk.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode_word: Callable[[str], bytes] | None = None
    ):
        self._encode = WordEncoder(tokenizer, encode_word)
        special_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._is_break = np.zeros(256, bool)
        self._is_break[
            [ord(c) for c in f" \t\n\r{string.punctuation}" if c not in special_chars]
        ] = True
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, text_offsets = texts_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._word_ends(data)] = is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = texts_from_buffers(data, chunk_offsets).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(chunk_offsets, text_offsets), ids
        )
        return pc.binary_join(ids_by_text, b"")

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        breaks = np.flatnonzero(self._is_break[data[2:]]) + 2
        prev_byte = data[breaks - 1]
        lead_byte = data[breaks - 2]
        after_letter = ((prev_byte | 0x20) >= ord("a")) & (
            (prev_byte | 0x20) <= ord("z")
        )
        # UTF-8 lead bytes 0xC3 to 0xDF cover U+00C0 to U+07FF, a range with no whitespace.
        after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        )
        return breaks[after_letter | (after_visible & (data[breaks] <= 0x20))]

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy().copy()
        )
        is_miss = cache_indices < 0
        misses = chunks.filter(is_miss)
        cache_indices[is_miss] = len(self._chunks) + np.arange(len(misses))
        batches = (
            misses[i : i + _CHUNK_BATCH_SIZE]
            for i in range(0, len(misses), _CHUNK_BATCH_SIZE)
        )
        string_batches = (batch.to_numpy(zero_copy_only=False) for batch in batches)
        encoded = [
            pa.array(list(map(self._encode, batch)), pa.binary())
            for batch in string_batches
        ]
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.binary()
        )


def _encode_by_model(model: Model, word: str) -> bytes:
    return pack_token_ids([token.id for token in model.tokenize(word)])
