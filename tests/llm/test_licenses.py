"""Test the license scan's filtered join against a brute-force comparison of all blocks and templates."""

import random
import re

import pytest

from kilowatch.llm.license_notices import TEMPLATES
from kilowatch.llm.licenses import scan_licenses
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    fold,
    make_edge_case_rows,
    generate_text,
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def expected_license_notices(
    text: str | None, templates: list[tuple], threshold: float
) -> list[tuple]:
    words, matches = split(text), []
    bigrams = list(zip(words, words[1:]))
    for template_id, (label, notice) in enumerate(templates):
        notice_words = split(notice)
        if len(notice_words) <= 10:
            matches += [
                (label, template_id, pos, 1.0)
                for pos, word in enumerate(words)
                if word == notice_words[0]
                and words[pos : pos + len(notice_words)] == notice_words
            ]
            continue
        notice_bigrams, stride = set(zip(notice_words, notice_words[1:])), next(
            2**power for power in range(30) if 2**power >= len(notice_words) * 5 // 4
        )
        containment = {
            pos: len(notice_bigrams.intersection(bigrams[pos : pos + 2 * stride]))
            / len(notice_bigrams)
            for pos in range(0, max(len(words) - stride, 1), stride)
        }
        matches += [
            (label, template_id, pos, score)
            for pos, score in containment.items()
            if score >= threshold
        ]
    return sorted(matches, key=lambda notice: (notice[2], notice[1]))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(2)
    templates = [
        *TEMPLATES,
        *(
            (f"own{i}", " ".join(rng.choices("abcdefgh", k=rng.randint(2, 25))))
            for i in range(20)
        ),
    ]

    def add_noise(notice: str) -> str:
        return rng.choice([" ", "\n# "]).join(
            word for word in notice.split() if rng.random() > 0.06
        )

    rows = [
        (
            i,
            f"{generate_text(rng, rng.randrange(200))} {add_noise(rng.choice(templates)[1])} {generate_text(rng, rng.randrange(99))}",
        )
        for i in range(200)
    ]
    rows += [
        (200 + i, " ".join(rng.choices("abcdefgh", k=rng.randrange(300))))
        for i in range(40)
    ] + make_edge_case_rows(rng)
    result = scan_licenses(documents(spark, rows), threshold, templates)
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.notices)))
        for row in result.collect()
    ]
    assert_same_rows(
        actual,
        [
            (
                doc_id,
                len(split(text)),
                expected_license_notices(text, templates, threshold),
            )
            for doc_id, text in rows
        ],
    )
    assert sum(bool(notices) for _, _, notices in actual) > 80
    assert_passed_through(result)


def test_phrase_matches_do_not_span_documents(spark):
    rows = [
        (1, "MIT-License; the GNU General\nPublic_License, mit"),
        (2, "license émit license apache"),
    ]
    result = scan_licenses(documents(spark, rows).coalesce(1)).collect()
    assert {row.doc_id: list(map(tuple, row.phrases)) for row in result} == {
        1: [("mit", 0), ("gpl", 4)],
        2: [],
    }


def test_handles_empty_input_and_rejects_single_word_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), templates=[("short", "word")])


def test_labels_modified_licenses_without_false_positives(spark):
    # The text surrounding the licenses is synthetic.
    rng = random.Random(5)
    notice_by_label = dict(reversed(TEMPLATES))
    cases = {
        "Please cc by email. The form was issued by NC state.": [],
        f"all rights of tenants {generate_text(rng, 60)} mineral rights reserved": [],
        "Copyright 2020 Example Press. All rights reserved.": ["proprietary"],
        f"Copyright 2020 Example Labs. All rights reserved.\n{notice_by_label['bsd'].replace('THE COPYRIGHT HOLDER', 'EXAMPLE LABS')}": [
            "bsd"
        ],
        f"{generate_text(rng, 240)} "
        + " ".join(
            word if i % 17 else "\n * changed"
            for i, word in enumerate(notice_by_label["mit"].split())
        ): ["mit"],
        notice_by_label["gpl"].replace("version 3", "version 2"): ["gpl"],
        notice_by_label["lgpl"].replace("program", "library"): ["gpl", "lgpl"],
        "// SPDX-License-Identifier: Zlib": ["zlib"],
    }
    result = scan_licenses(documents(spark, list(enumerate(cases))))
    assert {row.text: row.labels for row in result.collect()} == cases

    long_template_result = scan_licenses(
        documents(spark, list(enumerate(cases))),
        templates=[*TEMPLATES, ("long", generate_text(rng, 1500))],
    )
    assert_same_rows(
        long_template_result.select("doc_id", "notices").collect(),
        result.select("doc_id", "notices").collect(),
    )
