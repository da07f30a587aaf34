"""Test the license join against a brute-force scan of all block-template pairs. Texts are synthetic."""

import random
import re
from fractions import Fraction

import pytest

from tests.llm.corpus import create_documents_df
from tests.support import assert_same_rows, collect_rows
from tests.test_physical_plans import explain_plan
from trendlens.llm.licenses import NOTICES, STATEMENTS, LicenseTemplate, scan_licenses
from trendlens.llm.queries import document_licenses

TEMPLATES = STATEMENTS + NOTICES


def brute_force_license_scan(text, min_containment, stride):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    block_size = stride + max(len(notice.split()) for _, notice in TEMPLATES) - 1
    matches = []
    for start in range(0, len(words), stride):
        for label, notice in sorted(TEMPLATES):
            phrase = notice.split()
            score = Fraction(
                len(set(phrase) & set(words[start : start + block_size])),
                len(set(phrase)),
            )
            candidate_positions = range(start, start + stride)
            match_positions = [
                n for n in candidate_positions if words[n : n + len(phrase)] == phrase
            ]
            if score >= Fraction(str(min_containment)):
                matches.append((start, label, notice, float(score), match_positions))
    return len(words), matches


@pytest.mark.parametrize(("containment", "stride"), [(0.8, 32), (0.5, 3), (1, 1)])
def test_filters_keep_all_brute_force_matches(spark, containment, stride):
    rng = random.Random(6)
    separators = [" ", " ", ", ", "\n", "-", "_", "\x00", " @[`{/: "]

    def generate_noisy_notice():
        notice = rng.choice(TEMPLATES).notice
        words = [word for word in notice.split() if rng.random() < 0.9]
        words += rng.choices(["the", "license", "É", "MİT", "a\xa0b", "\u212a"], k=4)
        mixed_case_words = [rng.choice([word, word.upper()]) for word in words]
        return "".join(rng.choice(separators) + word for word in mixed_case_words)

    texts = [
        "".join(generate_noisy_notice() for _ in range(rng.randint(1, 9)))
        for _ in range(80)
    ]
    rows = [
        *enumerate([*texts, None, "", "?"]),
        (0, texts[0]),
        (0, texts[1]),
        (None, texts[2]),
    ]
    actual = scan_licenses(
        create_documents_df(spark, rows), TEMPLATES, containment, stride
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.n_words, [tuple(match) for match in row.matches])
            for row in actual
        ],
        [
            (doc_id, *brute_force_license_scan(text, containment, stride))
            for doc_id, text in rows
        ],
    )


def test_counts_license_statements_at_any_position(spark, tmp_path):
    texts = [
        "x " * 30 + "Released UNDER the MIT-License; CC BY-NC 4.0, cc by nc",
        "x " * 300_000 + "Apache License, Version 2.0",
        "The MIT license, under which this is not. All rights reserved.",
        "under the mit licenses, cc by ncé, under the MİT license",
        None,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        collect_rows(document_licenses(spark, str(tmp_path))),
        [
            (0, 43, 3, 31, 40, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
            (1, 300_005, 1, 300_000, 300_000, "apache-2", "apache-2", 1.0),
            (2, 11, 0, None, None, "", "all-rights-reserved,mit", 1.0),
            (3, 11, 0, None, None, "", "mit", 1.0),
            (4, 0, 0, None, None, "", "", 0.0),
        ],
    )


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark, sample_dir):
    plan = explain_plan(document_licenses(spark, sample_dir))
    assert not re.search("Python|Arrow|Pandas|Nested", plan)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="template"):
        scan_licenses(create_documents_df(spark, []), [LicenseTemplate("none", "---")])
