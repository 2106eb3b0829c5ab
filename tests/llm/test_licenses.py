"""Tests for license detection, including a comparison with brute-force template matching."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow
import pytest

from shelfcast.llm import license_templates as known
from shelfcast.llm.license_templates import LicenseTemplate
from shelfcast.llm.licenses import scan_licenses
from tests.llm.corpus import make_documents_df, collect_in_doc_order, generate_words


def test_identifies_each_template_inside_code_comment(spark):
    templates = known.standard_templates()
    texts = [
        "x = 1\n# " + template.text.upper().replace("\n", "\n# ") + "\ny = 2"
        for template in templates
    ]
    actual = collect_in_doc_order(
        scan_licenses(make_documents_df(spark, texts)), "license", "dice"
    )
    assert actual == [(template.license_id, 1) for template in templates]


def test_tolerates_minor_edits_but_not_different_name_or_version(spark):
    third_clause = known.BSD_THIRD_CONDITION.replace(
        "the copyright holder", "Example Ltd"
    )
    cases = {
        known.MIT_TEXT.replace("Software", "Work"): "MIT",
        known.BSD_CONDITIONS + third_clause + known.BSD_DISCLAIMER: "BSD-3-Clause",
        "Released under the MIT licence.": "MIT",
        "Licensed under the GNU General Public License, version 1.": "GPL",
        "Licensed under the Example License, Version 2.0.": None,
        "She studied at MIT and lost her driving license under the bridge.": None,
        known.MIT_TEXT[:300]: None,
        "This is not licensed under the MIT License.": None,
        "It isn't released under the MIT License but released under the ISC License.": "ISC",
    }
    assert collect_in_doc_order(
        scan_licenses(make_documents_df(spark, cases)), "license"
    ) == list(cases.values())


def test_long_license_outranks_referenced_licenses_with_or_without_appendix(spark):
    names = ("Apache-2.0", "GPL-2", "GPL-3", "LGPL-2", "MPL-1.1")
    license_by_path = {
        Path("/usr/share/common-licenses", name): name if "." in name else f"{name}.0"
        for name in names
    }
    license_by_path |= dict.fromkeys(
        Path(pyarrow.__file__).parents[1].glob("pyarrow-*/**/LICENSE.txt"), "Apache-2.0"
    )
    cases = {}
    for path in filter(Path.exists, license_by_path):
        full_text = path.read_text("utf-8")
        terms = full_text.partition("END OF TERMS AND CONDITIONS")[0]
        cases |= dict.fromkeys(
            [full_text, terms, re.sub(r"(?m)^.*\bpatent.*$", "", terms)],
            license_by_path[path],
        )
    assert cases and collect_in_doc_order(
        scan_licenses(make_documents_df(spark, cases)), "license"
    ) == list(cases.values())


def test_lists_all_matches_with_offsets_and_breaks_ties_by_license_id(spark):
    text = "All rights reserved. Released under the MIT License, or released under the ISC License."
    assert collect_in_doc_order(
        scan_licenses(make_documents_df(spark, [text])), "license_matches"
    ) == [[("ISC", 1, 9, 14), ("MIT", 1, 3, 8), ("All-Rights-Reserved", 1, 0, 3)]]


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(5)
    tokenized_templates = [generate_words(rng, length) for length in (4, 9, 25)]

    def compute_max_dice(words: list[str], template_words: list[str]) -> float:
        template_bigrams = set(pairwise(template_words))
        span_bigrams = (
            set(pairwise(words[start:end]))
            for start, end in combinations(range(len(words) + 1), 2)
        )
        return max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for bigrams in span_bigrams
        )

    texts, expected = [], []
    for template_words in tokenized_templates * 80:
        words = generate_words(rng, 3) + template_words + generate_words(rng, 3)
        for _ in range(rng.randint(0, 5)):
            edit_pos = rng.randrange(len(words))
            words[edit_pos : edit_pos + rng.randint(0, 2)] = generate_words(
                rng, rng.randint(0, 3)
            )
        texts.append(" ".join(words))
        expected.append(
            dice if (dice := compute_max_dice(words, template_words)) >= 0.7 else 0
        )
    templates = [
        LicenseTemplate(str(len(template_words)), " ".join(template_words))
        for template_words in tokenized_templates
    ]
    assert collect_in_doc_order(
        scan_licenses(make_documents_df(spark, texts), templates, 0.7), "dice"
    ) == pytest.approx(expected)
    assert 30 < expected.count(0) < 210
