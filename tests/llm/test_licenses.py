"""Test license detection on injected declarations, their variants, and texts that only mention licenses."""

from __future__ import annotations

import textwrap

import pytest

from quayload.llm import queries
from quayload.llm.license_templates import LICENSE_KEYWORDS, TEMPLATES, Template
from quayload.llm.licenses import Scanner, scan
from quayload.sources.tables import read_table
from tests.helpers import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, create_corpus, generate_prose

SCANNER = Scanner(TEMPLATES, LICENSE_KEYWORDS, 0.75)


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=lambda template: f"{template.license} {template.form}"
)
def test_distinguishes_similar_templates(template):
    commented = textwrap.fill(
        template.text.upper(), 40, initial_indent="# ", subsequent_indent="# "
    )
    for prefix, declaration, suffix in (
        ("", template.text, ""),
        (generate_prose(1) + "\n", commented, "\n" + generate_prose(2)),
    ):
        (finding,) = SCANNER.findings(prefix + declaration + suffix)
        assert (
            finding.license,
            finding.form,
            finding.similarity,
            finding.confirmed,
        ) == (*template[:2], 1.0, True)
        assert (prefix + declaration)[finding.start : finding.end] == declaration.strip(
            "# ."
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Distributed under the MIT License.", ("MIT", "released", "", True)),
        (
            "This work is not licensed under the GNU General Public License, version 3.",
            ("GPL-3.0", "", "not", False),
        ),
        (
            "Licensed under the Apache License, Version 1.1.",
            ("Apache-2.0", "2.0", "", False),
        ),
        ("Released under the BSD License.", ("MIT", "mit", "bsd", False)),
    ],
)
def test_reports_wording_differences_and_confirmation_status(text, expected):
    (finding,) = SCANNER.findings(f"{generate_prose(1)} {text} {generate_prose(2)}")
    assert (
        finding.license,
        finding.missing_words,
        finding.added_words,
        finding.confirmed,
    ) == expected


def test_finds_all_adjacent_declarations():
    text = "All rights reserved. Licensed under CC BY-SA 4.0. Licensed under CC BY 4.0. All rights reserved."
    licenses = [finding.license for finding in SCANNER.findings(text)]
    assert licenses == [
        "All-Rights-Reserved",
        "CC-BY-SA-4.0",
        "CC-BY-4.0",
        "All-Rights-Reserved",
    ]


def test_ignores_keywords_outside_a_declaration():
    assert not list(
        SCANNER.findings(
            "She lost her driving licence, and with it all rights to the reserved car park."
        )
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, text and text.strip() and f"{text} All rights reserved.")
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (doc_id, len(text) - 20, len(text) - 1) for doc_id, text in rows if text
    ]
    assert_rows_equal(
        scan(create_corpus(spark, rows)).select("doc_id", "start", "end"), expected
    )
    assert scan(create_corpus(spark, [])).collect() == []


def test_custom_templates_require_a_keyword(spark):
    custom_templates = [Template("House", "notice", "For use within this house only.")]
    docs = create_corpus(spark, [])
    with pytest.raises(ValueError, match="House"):
        scan(docs, custom_templates)
    assert (
        scan(
            create_corpus(spark, [(1, custom_templates[0].text)]),
            custom_templates,
            cues=["House"],
        )
        .first()
        .license
        == "House"
    )


def test_query_finds_every_verbatim_notice(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = [
        (doc.doc_id, template.license)
        for doc in docs
        for template in TEMPLATES
        for _ in range(doc.text.count(template.text[:-1]))
    ]
    assert expected
    assert_rows_equal(
        queries.license_scan(spark, sample_dir)
        .filter("similarity = 1")
        .select("doc_id", "license"),
        expected,
    )
