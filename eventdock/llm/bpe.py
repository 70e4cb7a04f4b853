"""Byte-pair encoding (BPE) and decoding using the vocabulary and merges of a tokenizer file.

The tokenizer's normalizer and pre-tokenizer prepare the text; this module implements merging and
decoding as column expressions that need no shuffle. See :mod:`.chunks` for the packed id format.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from eventdock.functions import ColumnOrName, as_column
from eventdock.llm.batches import Converter, converted, texts_to_buffers
from eventdock.llm.chunks import (
    ID_TYPE,
    ChunkEncoder,
    load_tokenizer,
    pack_token_ids,
    validate_word_boundaries,
)
from eventdock.llm.expressions import null_to_empty

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_WORD_CACHE_SIZE = 200_000
_NONE = -1


def encode(text: ColumnOrName, definition: str) -> Column:
    """Encode the full text as packed token ids, given a BPE tokenizer's JSON ``definition``.

    Special tokens are not added, but any that appear literally in the text map to their ids. Null
    or empty text produces no ids. Raises ``ValueError`` for unsupported tokenizer options.
    """
    return converted(
        null_to_empty(text), _make_encoder_factory(definition), pa.binary()
    )


def decode(ids: ColumnOrName, definition: str) -> Column:
    """Decode packed token ids to a string, including special tokens.

    Byte-level tokenizers reconstruct the text, replacing invalid UTF-8 with U+FFFD. If the
    tokenizer has no decoder, tokens are joined with spaces. Null input decodes to an empty string,
    and out-of-vocabulary ids are skipped.
    """
    return converted(
        coalesce(as_column(ids), lit(b"")),
        _make_decoder_factory(definition),
        pa.string(),
    )


def encode_and_decode(text: ColumnOrName, definition: str) -> Column:
    """Return a struct of token ``ids`` and ``decoded`` text, using one Python worker for both."""
    encoder_factory = _make_encoder_factory(definition)
    decoder_factory = _make_decoder_factory(definition)
    result_type = pa.struct({"ids": pa.binary(), "decoded": pa.string()})

    def make_converter() -> Converter:
        encoder = encoder_factory()
        decoder = decoder_factory()

        def convert(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], result_type.names)

        return convert

    return converted(null_to_empty(text), make_converter, result_type)


class MergeRules:
    """BPE merge rules, given as ``(left, right, result)`` tuples in rank order."""

    def __init__(self, rules: Iterable[tuple[int, int, int]]):
        self._ranks = defaultdict(dict)
        self._results = [_NONE]
        for rank, (left, right, result) in enumerate(rules, 1):
            self._ranks[left][right] = rank
            self._results.append(result)

    def apply(self, symbols: list[int]) -> list[int]:
        """Apply merges until no rule matches, lowest rank first and leftmost on ties.

        Symbols form a doubly linked list, and a min-heap stores each adjacent pair's rank and
        position as a single integer. Entries whose pair has since changed are stale and are
        skipped when popped. Runs in O(n log n) for n symbols.
        """
        # A single sentinel marks both the end of the list and, at index -1, the start.
        symbols, ranks, size = [*symbols, _NONE], self._ranks, len(symbols) + 1
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))
        pair_ranks = [ranks[a].get(b) for a, b in zip(symbols, symbols[1:])] + [None]
        heap = [rank * size + left for left, rank in enumerate(pair_ranks) if rank]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), size)
            if pair_ranks[left] != rank:
                continue
            predecessor = prev_index[left]
            right = next_index[left]
            symbols[left] = merged = self._results[rank]
            symbols[right], pair_ranks[right] = _NONE, None
            next_index[left] = successor = next_index[right]
            prev_index[successor] = left
            pair_ranks[predecessor] = rank = ranks[symbols[predecessor]].get(merged)
            if rank:
                heappush(heap, rank * size + predecessor)
            pair_ranks[left] = rank = ranks[merged].get(symbols[successor])
            if rank:
                heappush(heap, rank * size + left)
        return [symbol for symbol in symbols if symbol != _NONE]


def _make_encoder_factory(definition: str) -> Callable[[], Converter]:
    model = json.loads(definition)["model"]
    if model.get("type") != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    ):
        raise ValueError(
            f"Expected a BPE model without any of {', '.join(_UNSUPPORTED_OPTIONS)}"
        )
    validate_word_boundaries(load_tokenizer(definition))
    return lambda: ChunkEncoder(
        load_tokenizer(definition), _make_word_encoder(definition)
    )


def _make_decoder_factory(definition: str) -> Callable[[], Converter]:
    decoder = json.loads(definition)["decoder"]
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"Can't decode for {decoder['type']}")
    return lambda: _Decoder(definition)


def _make_word_encoder(definition: str) -> Callable[[str], bytes]:
    model = json.loads(definition)["model"]
    vocab = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = MergeRules((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)

    @lru_cache(_WORD_CACHE_SIZE)
    def encode_word(word: str) -> bytes:
        char_ids = map(vocab.get, [*word[:-1], word[-1] + word_suffix])
        return pack_token_ids(
            merges.apply([char_id for char_id in char_ids if char_id is not None])
        )

    return encode_word


class _Decoder:
    def __init__(self, definition: str):
        config = json.loads(definition)
        tokens = {i: token for token, i in config["model"]["vocab"].items()}
        self._is_byte_level = config["decoder"] is not None
        if self._is_byte_level:
            alphabet = _byte_alphabet()
            token_bytes = {
                i: bytes(map(alphabet.get, token)) for i, token in tokens.items()
            }
        else:
            token_bytes = {i: token.encode() for i, token in tokens.items()}
        token_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._tokens = pa.array(
            [token_bytes.get(i) for i in range(max(token_bytes) + 2)], pa.binary()
        )

    def __call__(self, ids: pa.Array) -> pa.Array:
        data, offsets = texts_to_buffers(ids)
        offsets //= ID_TYPE.itemsize
        tokens = self._tokens.take(data.view(ID_TYPE).clip(max=len(self._tokens) - 1))
        if tokens.null_count:
            unknown_indices = pc.indices_nonzero(tokens.is_null()).to_numpy()
            tokens = tokens.drop_null()
            offsets = offsets - unknown_indices.searchsorted(offsets)
        tokens_by_text = pa.LargeListArray.from_arrays(offsets, tokens)
        if not self._is_byte_level:
            return pc.binary_join(tokens_by_text, b" ").cast(pa.string())
        texts = pc.binary_join(tokens_by_text, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping for byte-level BPE.

    Visible bytes keep their code point; the rest are assigned code points in order from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {chr(b): b for b in range(256)} | {
        chr(256 + i): b for i, b in enumerate(remapped_bytes)
    }
