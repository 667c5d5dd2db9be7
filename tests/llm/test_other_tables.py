"""Conversations, embeddings, personal data and licence notices, over small
made-up rows.  All persons, addresses, keys and chats here are invented."""

import math

import pytest

from healthlens.llm.chat_format import format_conversations, read_conversations
from healthlens.llm.embedding_dedup import near_vectors
from healthlens.llm.graph import connected_components
from healthlens.llm.licenses import fit_licenses, license_scan


def test_conversations_read_back(spark):
    rows = [(1, 0, "system", "</s>[INST] \\- \\\\"), (1, 1, "user", "["), (1, 2, "assistant", "<"), (2, 1, "assistant", "no question"),
            (2, None, "tool [/INST]", None), (3, 0, "user", "twice"), (3, 0, "user", "twice"), (None, 0, None, "x\ny")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    written = format_conversations(turns)
    back = sorted((str(r.conv_id), r.position, r.role, r.text, r.trained) for r in read_conversations(written).collect())
    assert back == sorted([
        ("1", 0, "system", rows[0][3], ""), ("1", 1, "user", "[", ""), ("1", 2, "assistant", "<", "<"), ("2", 0, "tool [/INST]", "", ""),
        ("2", 1, "assistant", "no question", "no question"), ("3", 0, "user", "twice", ""), ("3", 1, "user", "twice", ""), ("None", 0, "", "x\ny", "")])
    fine = {(r.conv_id, r.position) for r in written.where("in_order").collect()}
    assert fine == {(1, 0), (1, 1), (1, 2), (3, 0)}
    assert format_conversations(turns.limit(0)).count() == 0


def test_vectors_against_all_pairs(spark):
    angles = [0, 0.1, 0.2, 0.5, 0.9, 1.6, 3.1, 3.2, 3.2]
    rows = [(i, [math.cos(a), math.sin(a)]) for i, a in enumerate(angles)]
    odd = [(20, None), (21, [0.0, 0.0]), (22, [float("nan"), 1.0]), (23, [None, 1.0]), (24, []), (25, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    near = lambda i, j: math.cos(angles[i] - angles[j]) >= 0.9
    assert {i: got[i][0] for i in range(9)} == {i: sum(near(i, j) for j in range(9)) - 1 for i in range(9)}
    assert [got[i][1] for i in range(9)] == [0, 0, 0, 0, 0, 5, 6, 6, 6]
    assert all(got[i] == (0, i) for i, _ in odd)


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (70, 70), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 60: 50}


@pytest.fixture(scope="module")
def personal(spark):
    texts = ["é me@mail.example.com, a@b.c_d@e.f", "1.2.3.4 and 999.1.1.1", "card 4111 1111 1111 1111", "+1 (555) 010-9999 now", None, "", "version 2.0 of 2024-01-05", "1" * 100_000]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_license_families(spark):
    apache = 'Licensed under the Apache License,\nVersion 2.0 (the "License"); you may not\nuse this file except in compliance with the License.'
    cases = [
        ("Some prose.\nReleased under the MIT License.", (1, "mit", True)), (apache, (0, "apache", True)), ("Title\n \nCC BY-SA 4.0", (1, "cc-by-sa", True)),
        ("// SPDX-License-Identifier: MIT", (0, "mit", True)), ("BSD-3-Clause", (0, "bsd", True)),
        ("Distributed under the Eclipse Public License 2.0", (0, "unknown", False)), ("Licensed under the terms of the Foo License", (0, "unknown", False)),
        ("x " * 50_000 + "\n\nAll rights reserved.", (1, "proprietary", True)),
        ("We released it to the public.", None), ("Der Mann mit dem Hund.", None), (None, None), ("", None),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(cases)], "doc_id long, text string, paragraph string")
    model = fit_licenses(docs)
    got = {r.doc_id: (r.paragraph, r.family, r.confirmed) for r in license_scan(docs, model).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases) if want}
    assert license_scan(docs.limit(0), model).count() == 0
