import os
import re
from itertools import product

import pytest

from eventdock.functions.text import parse_integer
from tests.compare import collect_rows
from tests.rows import make_df


def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(spark):
    tokens = [
        "",
        "+",
        "-",
        "0",
        "7",
        ".",
        ",",
        "e",
        "L",
        " ",
        "\t",
        "\x7f",
        "４",
        str(2**31),
    ]
    texts = {"".join(parts) for parts in product(tokens, repeat=3)}
    numbers = {text: int(text) for text in texts if re.fullmatch("[+-]?[0-9]+", text)}
    df = make_df(spark, "text string", [{"text": text} for text in texts])
    parsed_df = df.select("text", parse_integer(df.text, "int")).dropna()
    expected = {text: n for text, n in numbers.items() if -(2**31) <= n < 2**31}
    assert dict(collect_rows(parsed_df)) == expected
