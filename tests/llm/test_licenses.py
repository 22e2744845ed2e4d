"""Tests for license detection by compression scoring and template matching."""

import random
from pathlib import Path

import pytest

from metricloom.llm.kernels.notices import LicenseScanner, words_of
from metricloom.llm.license_templates import TEMPLATES, Template
from metricloom.llm.licenses import scan_licenses
from metricloom.llm.queries import license_notices, read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_row_counts,
    get_physical_plan,
    generate_text,
)


def collect_license_scan(frame, texts, **options):
    return (
        scan_licenses(frame(list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_identifies_every_template_standalone_and_embedded_in_text(frame):
    cases = [
        (
            template,
            f"{generate_text(n, padding)}\n{template.wording.upper()}\n{generate_text(-n, padding)}",
        )
        for n, template in enumerate(TEMPLATES)
        for padding in (0, 7, 300)
    ]
    for (template, text), row in zip(
        cases, collect_license_scan(frame, [text for _, text in cases])
    ):
        (notice,) = row.notices
        assert (row.licenses, notice.verdict) == ([template.license], "exact")
        assert text[notice.start : notice.end] == template.wording.upper().rstrip(".")
        assert notice.saved_bytes > 0


def test_detects_single_line_notices_regardless_of_preceding_text(frame):
    single_line_templates = [
        template for template in TEMPLATES if "\n" not in template.wording
    ]
    cases = [
        (
            template.license,
            f"{generate_text(1000 * n + length, length)}\n{template.wording}",
        )
        for n, template in enumerate(single_line_templates)
        for length in (*range(1, 80), 300, 2000)
    ]
    rows = collect_license_scan(frame, [text for _, text in cases])
    assert [row.licenses for row in rows] == [[license] for license, _ in cases]


def test_detects_notice_with_low_compression_savings(spark, sample):
    documents = read_table(spark, str(Path(sample).with_name("sf0.1")), "documents")
    (row,) = scan_licenses(documents.filter("doc_id = 6492")).collect()
    assert "Released under the MIT License." in row.text
    assert (row.licenses, [notice.verdict for notice in row.notices]) == (
        ["MIT"],
        ["exact"],
    )


def test_wording_differences_determine_verdict(frame):
    # These texts intentionally deviate from the templates.
    texts = [
        "Distributed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 1.0.",
        "This part is not licensed under the MIT License.",
        "She lost her driving license, and asked permission to walk.",
    ]
    variant, other_version, negated, unrelated = collect_license_scan(frame, texts)
    assert (variant.licenses, variant.notices[0].verdict) == (["Apache-2.0"], "variant")
    assert variant.notices[0].added == ["distributed"]
    assert (other_version.licenses, other_version.notices[0].verdict) == ([], "altered")
    assert (other_version.notices[0].missing, other_version.notices[0].added) == (
        ["2"],
        ["1"],
    )
    assert (negated.licenses, negated.notices[0].added) == ([], ["not"])
    assert unrelated.notices == []


def test_evaluates_full_sentence_and_recognizes_license_aliases(frame):
    # Synthetic notices, some of which negate or restrict the named license.
    denied = [
        "This file isn't licensed under the MIT License.",
        "It is no longer licensed under the MIT License.",
        "It may not be\nreleased under the MIT License.",
        "Licensed under the MIT License with the Commons Clause.",
        "Use is prohibited under the MIT License.",
        "Licensed under MIT-0.",
        "Licensed under the terms of the GPLv4.",
    ]
    granted = {
        "Licensed under the GNU General Public License, version 2 or later.": "GPL-2.0-or-later",
        "Licensed under the GNU General Public License, version 2.0.": "GPL-2.0",
        "Licensed under the Apache 2.0 License.": "Apache-2.0",
        "Licensed under the GPLv3.": "GPL-3.0",
        "It is not big. It is available under the MIT License. Use it with care.": "MIT",
        "Do not remove this line\n# Released under the LGPL v2.1\n\nwith love": "LGPL-2.1",
    }
    rows = collect_license_scan(frame, [*denied, *granted])
    assert [row.licenses for row in rows] == [[]] * len(denied) + [
        [n] for n in granted.values()
    ]
    assert all(len(row.notices) == 1 for row in rows)


def test_compression_savings_determine_matched_template(frame, monkeypatch):
    header = next(
        template for template in TEMPLATES if "in compliance" in template.wording
    ).wording
    (ranked,) = collect_license_scan(frame, [header])[0].notices
    monkeypatch.setattr(LicenseScanner, "_saving", lambda *_: 0)
    (unranked,) = collect_license_scan(frame, [header])[0].notices
    assert unranked.end < ranked.end == len(header) - 1


def test_best_match_agrees_with_brute_force_alignment(frame):
    def min_edit_distance(template_words, words):
        edits = [0] * (len(words) + 1)
        for target in template_words:
            prev, edits = edits, [edits[0] + 1]
            for i, word in enumerate(words):
                edits.append(
                    min(prev[i] + (word != target), prev[i + 1] + 1, edits[-1] + 1)
                )
        return min(edits)

    def find_best_licenses(text):
        licenses_by_score = {}
        for license, template_words in (
            (t.license, words_of(t.wording)) for t in non_spdx_templates
        ):
            if (edits := min_edit_distance(template_words, words_of(text))) <= len(
                template_words
            ) // 5:
                licenses_by_score.setdefault(
                    len(template_words) - 2 * edits, set()
                ).add(license)
        return licenses_by_score[max(licenses_by_score)] if licenses_by_score else set()

    non_spdx_templates = [
        template for template in TEMPLATES if "SPDX" not in template.wording
    ]
    rng, texts = random.Random(1), []
    for seed, template in enumerate(rng.sample(non_spdx_templates, 120)):
        words = template.wording.split()
        words[0] = rng.choice([words[0], "Distributed"])
        texts.append(
            f"{generate_text(seed, 4)}. {' '.join(words)}. {generate_text(-seed, 4)}"
        )
    for row in collect_license_scan(frame, texts):
        detected = {notice.license for notice in row.notices}
        best = find_best_licenses(row.text)
        assert detected <= best and bool(detected) == bool(best), row.text


def test_recognizes_under_the_terms_of_phrasing(frame):
    # Synthetic notices.
    expected = {
        "Licensed under the terms of the MIT License.": (["MIT"], "exact"),
        "Released under the terms of CC BY-SA 4.0.": (["CC-BY-SA-4.0"], "exact"),
        "Distributed under the terms of the ISC License.": (["ISC"], "variant"),
        "This is not licensed under the terms of the MIT License.": ([], "altered"),
    }
    rows = collect_license_scan(frame, expected)
    assert {
        row.text: (row.licenses, *(n.verdict for n in row.notices)) for row in rows
    } == expected


def test_parses_every_spdx_identifier_in_full(frame):
    # SPDX expressions for synthetic file headers, mapped to their confirmed licenses and verdicts.
    expected = {
        "MIT": (["MIT"], "exact"),
        "GPL-2.0-only": (["GPL-2.0"], "exact"),
        "GPL-2.0+": (["GPL-2.0-or-later"], "exact"),
        "GPL-2.0 or later": (["GPL-2.0-or-later"], "exact"),
        "(MIT OR Apache-2.0) AND ISC": (
            ["Apache-2.0", "ISC", "MIT"],
            "exact",
            "exact",
            "exact",
        ),
        "Zlib or MIT": (["MIT"], "altered", "exact"),
        "MIT-0": ([], "altered"),
        "BSD-3-Clause-Clear": ([], "altered"),
        "CC-BY-3.0-US": ([], "altered"),
        "Apache-2.0 WITH LLVM-exception OR MIT": (["MIT"], "altered", "exact"),
        "MIT. Released under the ISC License.": (["ISC", "MIT"], "exact", "exact"),
    }
    rows = collect_license_scan(
        frame, [f"/* SPDX-License-Identifier: {tag} */\nint x;" for tag in expected]
    )
    actual = [
        (row.licenses, *(notice.verdict for notice in row.notices)) for row in rows
    ]
    assert dict(zip(expected, actual)) == expected
    compound_row = next(row for row in rows if "AND ISC" in row.text)
    assert [compound_row.text[n.start : n.end] for n in compound_row.notices[1:]] == [
        "Apache-2.0",
        "ISC",
    ]


def test_detects_adjacent_notices_at_end_of_long_text(frame):
    footer = "😀 All rights reserved. Licensed under CC BY-NC 4.0. Released under the MIT License."
    (row,) = collect_license_scan(frame, [f"{generate_text(1, 200_000)} {footer}"])
    assert row.licenses == ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved", "MIT"]
    assert row.text[row.notices[0].start : row.notices[0].end] == "All rights reserved"


def test_custom_templates_do_not_require_license_keywords(frame):
    # A fictional license.
    custom = Template(
        "LicenseRef-Tea", "Whoever keeps this notebook owes the author a cup of tea"
    )
    (row,) = collect_license_scan(
        frame, [f"{generate_text(1, 99)} {custom.wording}."], templates=[custom]
    )
    assert row.licenses == [custom.license]
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(frame([]), [Template("LicenseRef-Blank", "")])


def test_sample_licenses_match_known_notices(spark, sample):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    documents = read_table(spark, sample, "documents").collect()
    expected = {
        d.doc_id: [name for name in phrases if phrases[name] in d.text]
        for d in documents
    }
    result_df = license_notices(spark, sample)
    assert {row.doc_id: row.licenses for row in result_df.collect()} == expected
    assert "Exchange" not in get_physical_plan(result_df)


def test_edge_case_rows_and_empty_input_produce_no_notices(spark, corpus, frame):
    documents = frame(EDGE_CASE_DOCUMENTS)
    unmatched_df = scan_licenses(documents).filter(
        "size(notices) = 0 AND size(licenses) = 0"
    )
    assert to_row_counts(unmatched_df.drop("notices", "licenses")) == to_row_counts(
        documents.drop("notices", "licenses")
    )
    assert license_notices(spark, corpus()).collect() == []
