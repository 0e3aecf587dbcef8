"""Tests for the licence classifier on held-out notices and on the corpus. The notices are synthetic."""

import pytest

from logtally.llm import queries
from logtally.llm.licences import scan_licences, train_licence_model
from tests.llm.samples import (
    assert_no_python_udfs,
    collect_by_doc_id,
    make_documents,
    generate_prose,
    collect_records,
    read_records,
    with_conflicting_columns,
)

SEEDED_LICENCES = {
    "GNU General Public License": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "MIT License": "MIT",
    "Apache License": "Apache",
    "All rights reserved": "all-rights-reserved",
}
HELD_OUT = {
    "Our code is published under the MIT licence, so do what you like.": "MIT",
    "Permission is hereby granted, free of charge, to anyone obtaining a copy\nof this software and the associated "
    "documentation files, to deal\nin the Software without restriction.": "MIT",
    "# SPDX-License-Identifier: Apache-2.0": "Apache",
    "You may redistribute it under the GNU General Public License v2 or later.": "GPL",
    "This library comes under the GNU Lesser General Public License 2.1.": "LGPL",
    "The server is covered by the GNU Affero General Public License.": "AGPL",
    "Photo by somebody, CC BY-SA 3.0, via an archive.": "CC-BY-SA",
    "Image: CC BY 2.0": "CC-BY",
    "Shared under a Creative Commons Attribution-NonCommercial 3.0 licence.": "CC-BY-NC",
    "Redistribution and use in source or binary forms, with or without modification, is permitted provided the "
    "following conditions are met.": "BSD",
    "© 2020 Some Company. All Rights Reserved.": "all-rights-reserved",
    "Copyright 2020 Somebody. All rights reserved.\nProvided under the Mozilla Public License.": "MPL",
    "Licensed under the Acme Source License, Version 1.1.": "unknown",
    "My cousin went to MIT and got a fishing license there.": "unknown",
    "Die Katze spielt mit dem Ball.": "unknown",
    "The general public has no rights to the reserved area.": "unknown",
    "Apache helicopters flew over the commons.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(make_documents(spark, []))


def test_classifies_held_out_notices(spark, model):
    result_df = scan_licences(make_documents(spark, list(HELD_OUT)), model)
    results = collect_records(result_df)
    assert {row["text"]: row["licence"] for row in results} == HELD_OUT
    assert all(
        0.5 < row["probability"] <= 1 for row in results if row["licence"] != "unknown"
    )
    assert "Exchange" not in assert_no_python_udfs(result_df)


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    fragment = "Redistribution and use in source and binary forms, with or without modification"
    (row,) = collect_records(scan_licences(make_documents(spark, [fragment]), model))
    assert [(notice["family"], notice["confirmed"]) for notice in row["notices"]] == [
        ("BSD", False)
    ]
    assert (row["licence"], row["probability"]) == ("unknown", None)


def test_handles_edge_case_rows_and_empty_input(spark, model):
    notice = "Released under the MIT License."
    texts = [
        None,
        "",
        "\n\n",
        f"{generate_prose(0, 100_000)}.\n{notice}",
        f"{notice}\n{notice}",
        f"{notice}\n{notice}",
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [0, 1, None, 3, 4, 4], None),
        "licence notices probability",
    )
    results = collect_records(scan_licences(docs, model))
    assert [row["licence"] for row in results] == ["unknown"] * 3 + ["MIT"] * 3
    assert [[notice["paragraph"] for notice in row["notices"]] for row in results] == [
        [],
        [],
        [],
        [1],
        [0, 1],
        [0, 1],
    ]
    assert collect_records(scan_licences(make_documents(spark, []), model)) == []


def test_detects_all_corpus_licences_without_false_positives(spark, medium_dir):
    results = collect_by_doc_id(queries.document_licences(spark, medium_dir))
    expected = {
        doc["doc_id"]: next(
            (
                family
                for phrase, family in SEEDED_LICENCES.items()
                if phrase in doc["text"]
            ),
            "unknown",
        )
        for doc in read_records(medium_dir)
    }
    assert {doc_id: row["licence"] for doc_id, row in results.items()} == expected
    assert set(expected.values()) > set(SEEDED_LICENCES.values())
