import json
import textwrap

import pytest
from eventdock.llm.licenses import find_licenses, train_license_model
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    index_by_id,
    documents,
    make_random_text,
)

NOTICES = {
    "Our code is made available under the MIT licence.": ["mit"],
    '# Licensed under the Apache License, Version 2.0 (the "License");': ["apache"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
    " * it under the terms of the GNU General Public License as published by": ["gpl"],
    "Shared under the GNU Lesser General Public License v2.1": ["lgpl"],
    "UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE": ["agpl"],
    "This Source Code Form is subject to the terms of the Mozilla Public License": [
        "mpl"
    ],
    "Photo under CC BY 4.0\nText under CC BY-SA 3.0\nMaps under CC BY 4.0": [
        "cc-by",
        "cc-by-sa",
    ],
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy": [
        "mit"
    ],
    "© 2020 Example Ltd. All rights reserved.": ["proprietary"],
    "His fishing license was under the seat, and all the boats were reserved.": [],
    "Licensed under the Frobnicator License.": [],
    "The general public may visit MIT under supervision.": [],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def model(spark):
    texts = (
        [make_random_text(n, 40) for n in range(100)]
        + ["Released under the MIT License."] * 50
        + [None]
    )
    return train_license_model(documents(spark, texts))


def test_classifies_unseen_notices_without_false_positives(spark, model):
    texts = [*NOTICES] * 2
    rows_by_id = index_by_id(
        find_licenses(documents(spark, texts, licenses=texts), model)
    )
    assert {row["text"]: row["licenses"] for row in rows_by_id.values()} == NOTICES
    assert len(rows_by_id) == len(texts)
    assert_extra_columns_preserved(rows_by_id.values())


def test_confirms_notice_at_end_of_long_text_but_not_bare_keywords(spark, model):
    long_text = "\n".join(
        [*(make_random_text(n, 20) for n in range(5000)), "Released under GPLv3"]
    )
    docs_df = documents(spark, [long_text, "the Apache License, Apache 2.0"])
    rows_by_id = index_by_id(find_licenses(docs_df, model))
    (notice,), (keyword_match,) = (rows_by_id[n]["license_findings"] for n in (0, 1))
    assert (notice["paragraph"], notice["family"], notice["confirmed"]) == (
        5000,
        "gpl",
        True,
    )
    assert (
        keyword_match["family"],
        keyword_match["confirmed"],
        rows_by_id[1]["licenses"],
    ) == ("apache", False, [])


def test_line_wrapping_does_not_change_license_family(spark, model):
    notices = {
        "mit": "This project is released under the MIT License",
        "lgpl": "You can modify it under the terms of the GNU Lesser General Public License",
        "cc-by-sa": "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0",
    }
    wrapped_notices = {
        "Title\n\n" + textwrap.indent(textwrap.fill(notice, width), " * "): [family]
        for family, notice in notices.items()
        for width in range(12, 80)
    }
    rows = index_by_id(
        find_licenses(documents(spark, [*wrapped_notices]), model)
    ).values()
    assert {row["text"]: row["licenses"] for row in rows} == wrapped_notices
    assert (
        min(finding["paragraph"] for row in rows for finding in row["license_findings"])
        == 2
    )


def test_notices_do_not_span_blank_lines_or_documents(spark, model):
    texts = [
        "Released under the\n\nMIT License",
        *["Released under the", "MIT License"] * 20,
    ]
    rows_by_id = index_by_id(find_licenses(documents(spark, texts), model))
    assert not any(row["licenses"] for row in rows_by_id.values())


def test_detects_multiple_license_families_in_one_paragraph(spark, model):
    notices = {
        "Licensed under the MIT License or the Apache License, as you like.": [
            "apache",
            "mit",
        ],
        "All rights reserved. Distributed under the\nBSD License.": [
            "bsd",
            "proprietary",
        ],
        "Under the MIT License. Yes, under the MIT License.": ["mit"],
    }
    rows = index_by_id(find_licenses(documents(spark, [*notices]), model)).values()
    assert {row["text"]: row["licenses"] for row in rows} == notices
    assert all(len(row["license_findings"]) == len(row["licenses"]) for row in rows)


def test_custom_templates_and_empty_input(spark):
    empty_df = documents(spark, [])
    model = train_license_model(empty_df, {"house": ["shared under the house rules"]})
    assert find_licenses(empty_df, model).isEmpty()
    result_df = find_licenses(
        documents(spark, ["Shared under the house rules."], [None]), model
    )
    assert result_df.first().licenses == ["house"]
