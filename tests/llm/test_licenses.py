"""Tests for license scanning. The notices are synthetic or modified for testing."""

import textwrap

import pytest

from stopwise.llm import jobs, licenses
from stopwise.llm.license_templates import FULL_TEXTS, bare_names, standard_templates
from stopwise.llm.licenses import LicenseScanner, align, scan_licenses
from stopwise.sources.inputs import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents

SCANNER = LicenseScanner(standard_templates())


def confirmed(text):
    return sorted(
        notice.license for notice in SCANNER.notices(text.encode()) if notice.confirmed
    )


@pytest.mark.parametrize("name, wording", standard_templates())
def test_each_template_matches_only_its_own_license(name, wording):
    generator = TextGenerator(3)
    wrapped = wording.upper().replace(" ", "\n * ", 3)
    assert confirmed(f"{generator.text(30)}. {wording}. {generator.text(30)}") == [name]
    assert confirmed(f"{generator.text(300)} {wrapped} {generator.text(300)}") == [name]


@pytest.mark.parametrize(
    "text, names",
    [
        ("Distributed under the terms of the GNU GPLv3.", ["GPL-3.0"]),
        (
            "Code is released under MIT and text is available under CC BY 4.0",
            ["CC-BY-4.0", "MIT"],
        ),
        ("This is not licensed under the MIT License.", []),
        ("It isn't released under the Apache License, Version 2.0.", []),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("Licensed under the Example Public License 2.0.", []),
        ("This code cannot be distributed under the MIT License.", []),
        ("This work is not, and never will be, licensed under the MIT License.", []),
        ("It isn’t released under the Apache License, Version 2.0.", []),
        ("No part of this work is licensed under the MIT License.", []),
        ("Code licensed under the MIT License is not accepted.", []),
        (
            "Do not ask. It is not licensed under GPL v3 but released under MIT.",
            ["MIT"],
        ),
        (
            "Licensed under Apache 2.0; you may not use it except in compliance.",
            ["Apache-2.0"],
        ),
        ("Some rights reserved.", []),
        ("A driving license lay under the table.", []),
    ],
)
def test_confirms_only_affirmative_statements_of_known_licenses(text, names):
    assert confirmed(text) == names


@pytest.mark.parametrize(
    "expression, notices",
    [
        ("MIT AND GPL-3.0-only", [("GPL-3.0", True), ("MIT", True)]),
        (
            "(ISC OR GPL-2.0+) WITH Some-1",
            [("GPL-2.0", True), ("ISC", True), ("Some-1", False)],
        ),
        ("MIT-0", [("MIT-0", False)]),
        ("BUSL-1.1", [("BUSL-1.1", False)]),
    ],
)
def test_each_spdx_identifier_is_matched_in_full(expression, notices):
    actual = SCANNER.notices(f"/* SPDX-License-Identifier: {expression} */".encode())
    assert sorted(notice[:2] for notice in actual) == notices


def as_printed(name):
    """Format a full license text as a line-wrapped block comment with numbered clauses."""
    text = FULL_TEXTS[name].replace("name of the copyright holder", "name of Example")
    for number, prefix in enumerate(
        ["Redistributions of", "Redistributions in", "Neither"], 1
    ):
        text = text.replace(f" {prefix}", f"\n\n{number}. {prefix}")
    lines = (
        line for part in f"{text}.".split("\n") for line in textwrap.wrap(part) or [""]
    )
    return "".join(f" * {line}\n" for line in lines)


def test_identifies_full_licenses_individually_and_concatenated():
    for name in FULL_TEXTS:
        (notice,) = SCANNER.notices(as_printed(name).encode())
        assert notice[:2] == (name, True)
    assert confirmed("".join(map(as_printed, FULL_TEXTS))) == sorted(FULL_TEXTS)


def test_detects_clause_inserted_after_grant():
    clause = "Users owe the author a yearly fee."
    text = FULL_TEXTS["MIT"].replace("The software is", f"{clause} The software is")
    (notice,) = SCANNER.notices(text.encode())
    assert notice[:2] == ("MIT", False)
    assert notice.differences == ["+users", "+owe", "+author", "+yearly", "+fee"]


def test_compression_ranking_determines_best_match():
    class ReversedScanner(LicenseScanner):
        def ranked(self, words):
            return [
                (template, -saved, 0.0)
                for template, saved, _ in super().ranked(words)[::-1]
            ]

    notices = ReversedScanner(standard_templates()).notices(
        as_printed("BSD-3-Clause").encode()
    )
    assert "BSD-3-Clause" not in [notice.license for notice in notices]


def test_scanner_matches_brute_force_alignment():
    generator = TextGenerator(7)
    templates = [
        (name, licenses._tokenize(wording)) for name, wording in standard_templates()
    ]
    for _, wording in generator.random.sample(standard_templates(), 30) + list(
        FULL_TEXTS.items()
    ):
        text = f"{generator.text(15)}. {wording}.\n{generator.text(15)}"
        words = licenses._tokenize(text)
        exact = [
            (len(tokens), name)
            for name, tokens in templates
            if not align(tokens, words)[1]
        ]
        assert confirmed(text) == [max(exact)[1]]


def test_template_ties_are_broken_by_license_name():
    wording = "You can buy me a beer in return"
    scanner = LicenseScanner([("Zeta", wording), ("Alpha", wording)])
    assert [notice.license for notice in scanner.notices(wording.encode())] == ["Alpha"]


SHORT_FORMS = {
    "CC BY-SA 4.0": "CC-BY-SA-4.0",
    "Photo of a bus (CC BY-NC 3.0), cropped": "CC-BY-NC-3.0",
    "Redistribution and use in source and binary forms, with or without\nmodification, are"
    " permitted provided that the following conditions are met:": "BSD",
    "// SPDX-License-Identifier: MIT\nint main": "MIT",
    "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
    "License: MIT": "MIT",
    "License: GPLv3": "GPL-3.0",
    "# MIT License\nCopyright 2020 Example": "MIT",
}


def test_detects_tags_headings_credits_and_bsd_grant(spark):
    scanned_df = scan_licenses(documents(spark, list(enumerate(SHORT_FORMS))))
    actual = [
        [notice[:2] for notice in row.notices] for row in sorted(scanned_df.collect())
    ]
    assert actual == [[(name, True)] for name in SHORT_FORMS.values()]


@pytest.mark.parametrize("name, wording", bare_names())
def test_bare_name_is_confirmed_only_when_standalone(name, wording):
    assert confirmed(f"A title\n{wording}\nSome text") == [name]
    for mention in (f"We read {wording} twice.", f"This is not covered by\n{wording}."):
        assert [notice[:2] for notice in SCANNER.notices(mention.encode())] == [
            (name, False)
        ]


@pytest.mark.parametrize(
    "text", ["Studied at MIT.", "Free, provided by 3 inns", "Tee mit Eis"]
)
def test_unrelated_text_has_no_notices(text):
    assert SCANNER.notices(text.encode()) == []


def test_scan_supports_custom_templates(spark):
    templates = [
        ("Beerware", "You can buy me a beer in return"),
        ("Free", "Копирование разрешено"),
    ]
    docs = documents(spark, list(enumerate(wording for _, wording in templates)))
    actual = (
        scan_licenses(docs, templates).selectExpr("doc_id", "notices.license").collect()
    )
    assert sorted(actual) == [(0, ["Beerware"]), (1, ["Free"])]


def test_modified_notice_reports_differences():
    grant = dict(standard_templates())["MIT"]
    (benign,) = SCANNER.notices(grant.replace("any person", "any party").encode())
    (altered,) = SCANNER.notices(
        grant.replace("and/or sell", "and/or not sell").encode()
    )
    assert (benign.confirmed, benign.differences) == (True, ["-person", "+party"])
    assert (altered.license, altered.confirmed, altered.differences) == (
        "MIT",
        False,
        ["+not"],
    )
    assert altered.size_reduction > 0.7


def test_alignment_ignores_surrounding_text():
    assert align(list("abcdefg"), list("xxabdeyfgx")) == (range(2, 9), 2, ["-c", "+y"])


def test_handles_edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{TextGenerator(1).text(200_000)} All rights reserved. " * 2,
    ]
    rows = [*enumerate(texts), (6, texts[6])]
    actual = (
        scan_licenses(documents(spark, rows))
        .selectExpr("doc_id", "notices.license")
        .collect()
    )
    assert sorted(actual) == [
        (i, ["All-Rights-Reserved"] if i == 6 else []) for i, _ in rows
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_job_detects_declared_licenses(spark, medium_dir):
    phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "MIT": "Released under the MIT",
    }
    docs = read_table(spark, medium_dir, "documents")
    rows = jobs.license_report(spark, medium_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count() and any(row.license for row in rows)
    for row in rows:
        declared = [name for name, phrase in phrases.items() if phrase in row.text]
        assert (row.license or "") == " AND ".join(declared)
