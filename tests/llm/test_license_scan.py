import numpy as np
import pytest

from cytoscore.llm import queries
from cytoscore.llm.license_scan import scan_licenses, train_license_classifier
from tests.llm.corpora import documents, collect_sorted, read_sorted_rows

# Synthetic notices; none matches a template verbatim.
NOTICES = {
    "Widget 2 is distributed under the MIT license, see the file COPYING.": "MIT",
    "LICENSED UNDER THE APACHE LICENSE, VERSION 1.1": "Apache",
    "# Foo is free software: you can redistribute it and/or modify it under the\n"
    "# terms of the GNU General Public License as published by the Free\n"
    "# Software Foundation, either version 2 or any later version.": "GPL",
    "Our library is released under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server code is available under the GNU Affero General Public License.": "AGPL",
    "Photo by A. Nonymous, licensed under CC BY 2.0, cropped.": "CC-BY",
    "Maps are published under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Slides licensed under a Creative Commons Attribution-NonCommercial 3.0 License.": "CC-BY-NC",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "(c) 1999 Example Ltd. All Rights Reserved": "proprietary",
}
OTHER_TEXTS = (
    "His driving license was issued under the new rules.",
    "Researchers at MIT released a general report to the public.",
    "An Apache helicopter flew under the bridge.",
    "We reserved all the tables and knew our rights.",
    "Licensed under the Frobnicate Community Agreement.",
)
SEEDED_LICENSE_PHRASES = {
    "Apache": "Apache License",
    "CC-BY-NC": "CC BY-NC",
    "GPL": "GNU General Public",
    "MIT": "MIT License",
    "proprietary": "All rights reserved",
}


@pytest.fixture(scope="module")
def classifier(spark, small_dir):
    return train_license_classifier(
        queries.read_corpus_table(spark, small_dir, "documents")
    )


def test_classifies_unseen_notices_and_ignores_other_texts(spark, classifier):
    rows = collect_sorted(
        scan_licenses(documents(spark, [*NOTICES, *OTHER_TEXTS]), classifier)
    )
    expected = [[family] for family in NOTICES.values()] + [[]] * len(OTHER_TEXTS)
    assert [row.licenses for row in rows] == expected


def test_classifies_unseen_prose_as_unknown_with_high_confidence(
    classifier, medium_dir
):
    lines = "\n".join(
        row["text"] for row in read_sorted_rows(medium_dir, "documents")
    ).split("\n")
    is_prose = [
        not any(phrase in line for phrase in SEEDED_LICENSE_PHRASES.values())
        for line in lines
    ]
    probabilities = classifier.probabilities(lines)
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert np.mean((probabilities[:, 0] - is_prose) ** 2) < 1e-3


def test_notices_are_detected_per_paragraph_and_confirmed_by_template(
    spark, classifier
):
    text = "é😀 Intro.\r\nReleased under the MIT License.\n\nAll rights reserved.\nApache License"
    (row,) = scan_licenses(documents(spark, [text]), classifier).collect()
    assert (row.n_paragraphs, row.licenses) == (4, ["MIT", "proprietary"])
    assert [
        (notice.family, text[notice.start : notice.end], notice.confirmed)
        for notice in row.notices
    ] == [
        ("MIT", "Released under the MIT License.", True),
        ("proprietary", "All rights reserved.", True),
        ("Apache", "Apache License", False),
    ]


def test_distinguishes_gpl_variants_by_keyword(spark, classifier):
    template = (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU {} General Public License as published by the Free Software Foundation."
    )
    variants = {
        "": ["GPL"],
        "Affero": ["AGPL"],
        "Lesser": ["LGPL"],
        "Library": ["LGPL"],
        "Odd": [],
    }
    rows = collect_sorted(
        scan_licenses(documents(spark, map(template.format, variants)), classifier)
    )
    assert [row.licenses for row in rows] == list(variants.values())


def test_nearby_following_license_supersedes_only_bare_all_rights_reserved(
    spark, classifier
):
    rights_reserved = "(c) 2001 Example. All rights reserved.\n"
    grant = "Released under the BSD License."
    cases = {
        f"{rights_reserved}{rights_reserved}\n{grant}": ["BSD"],
        rights_reserved + "Some other paragraph.\n" * 3 + grant: ["BSD", "proprietary"],
        f"Unauthorized copying of this file, via any medium, is strictly prohibited.\n{grant}": [
            "BSD",
            "proprietary",
        ],
        rights_reserved: ["proprietary"],
        grant: ["BSD"],
    }
    rows = collect_sorted(
        scan_licenses(documents(spark, cases).coalesce(1), classifier)
    )
    assert [row.licenses for row in rows] == list(cases.values())
    assert [notice.superseded for notice in rows[0].notices] == [True, True, False]


def test_detects_notice_wrapped_after_whitespace_or_hyphen(spark, classifier):
    notice_text = (
        "Licensed under the \t\r\n  Creative Commons Attribution-\nShareAlike License."
    )
    text = f"Title\n \n {notice_text}{' ' * 200_000}\nMore."
    (row,) = scan_licenses(documents(spark, [text]), classifier).collect()
    assert (row.n_paragraphs, row.licenses) == (3, ["CC-BY-SA"])
    assert [text[notice.start : notice.end] for notice in row.notices] == [notice_text]


def test_learns_custom_license_family_from_templates_only(spark):
    templates = {"house": ["For use within the household of the recipient only"]}
    custom_classifier = train_license_classifier(documents(spark, []), templates)
    docs_df = documents(
        spark, ["Recipe. For use within the household of the recipient.", "Recipe."]
    )
    assert [
        row.licenses
        for row in collect_sorted(scan_licenses(docs_df, custom_classifier))
    ] == [["house"], []]


def test_query_finds_exactly_the_seeded_notices(spark, medium_dir):
    expected = [
        [
            family
            for family, phrase in SEEDED_LICENSE_PHRASES.items()
            if phrase in row["text"]
        ]
        for row in read_sorted_rows(medium_dir, "documents")
    ]
    assert any(expected)
    rows = collect_sorted(queries.license_notices(spark, medium_dir))
    assert [row.licenses for row in rows] == expected
