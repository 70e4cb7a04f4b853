"""Test encoding, decoding and packing against the tokenizers library."""

import json
import random
import struct
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from eventdock.llm import bpe
from eventdock.llm.chunks import read_tokenizer
from eventdock.llm.packing import pack_documents
from tests.llm.corpus import make_random_text

TEXT_FRAGMENTS = [
    *"aZ'st19.,!<|>_-  \t\n\r\x0b\x00\x1c\x85\xa0\u2003\u2028\u3000\ufeff",
    *(
        "'ll",
        "the",
        "é",
        "e\u0301",
        "\u0338",
        "İ",
        "ΟΔΟΣ",
        "ß",
        "漢字",
        "😀",
        "½",
        "</w>",
        "\n\n",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


def make_edge_case_texts():
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)
    ]
    return [
        None,
        "",
        " ",
        "ab" * 30_000,
        " " * 5000,
        make_random_text(0, 30_000),
        *texts,
    ]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def library(tokenizer_name):
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_name))
    return (
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids,
        lambda ids: tokenizer.decode(ids, skip_special_tokens=False),
    )


def groups(rows, group_key, sort_key):
    sorted_rows = sorted(rows, key=itemgetter(group_key, sort_key))
    return {
        value: list(group)
        for value, group in groupby(sorted_rows, itemgetter(group_key))
    }


def test_applies_merges_by_rank_then_left_to_right_and_skips_stale_merges():
    merges = bpe.MergeRules([(2, 3, 23), (1, 2, 12), (1, 1, 11), (1, 23, 123)])
    assert merges.apply([1, 2, 3]) == [123]
    assert merges.apply([1, 1, 1]) == [11, 1]
    assert merges.apply([1, 1, 2, 3, 1, 2]) == [11, 23, 12]
    assert merges.apply([]) == []
