"""Tests for license scanning. All files and their authors are fictional."""

import math
import textwrap
from collections import Counter
from itertools import pairwise

from airledger.llm.license_templates import ALL_RIGHTS_RESERVED, NOTICES, TEMPLATES
from airledger.llm.licenses import scan_licenses
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.made_up import prose, table

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
FULL_LICENSE_TEXT = (
    f"Mozilla Public License Version 2.0\n\n{' license '.join(map(prose, range(30)))}"
)


def make_text_with_license_header(notice: str) -> str:
    lines = [
        "Copyright (c) 2020 Kari Moshane. All rights reserved.",
        "",
        *textwrap.wrap(notice),
    ]
    return "\n".join(f"# {line}" for line in lines) + "\n\n" + prose(1, 300)


def run_license_scan(spark, texts: list[str], *scan_args) -> list[tuple]:
    """Scan each text as a non-license file and return its (license, similarity)."""
    files = table(
        spark, "files", [(n, f"{n}.txt", text) for n, text in enumerate(texts)]
    )
    rows = sorted(scan_licenses(files, *scan_args).collect())
    return [(row.license, row.similarity) for row in rows]


def test_detects_notices_at_any_position(spark):
    cases = [
        (make_text_with_license_header(" ".join(notice.split())), name)
        for name, notice in NOTICES.items()
    ]
    cases += [
        (f"{prose(2, 200_000)}\n{MIT}", "MIT"),
        (f"{prose(3)}. {APACHE} {prose(4)}", "Apache-2.0"),
        ("This work is licenced under the GNU General Public Licence v2.", "GPL-2.0"),
        ("// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        ("LICENSED UNDER CC BY-NC 4.0", "CC-BY-NC-4.0"),
        (f"All rights reserved.\n{prose(5, 99)}\nThis tool is {MIT}", "MIT"),
        ("Copyright 2020 Kari Moshane. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("Licensed under the Moshane Community License.", None),
        ("You need a license to drive, and permission to park here.", None),
        ("license " * 100_000, None),
    ]
    files = table(
        spark, "files", [(n, f"{n}.txt", text) for n, (text, _) in enumerate(cases)]
    )
    assert collect_sorted_rows(scan_licenses(files), "doc_id", "license", "basis") == [
        (n, name, "notice" if name else "none") for n, (_, name) in enumerate(cases)
    ]


def test_detects_every_template_embedded_in_a_document(spark):
    texts = [f"{prose(1)}.\n{template}\n\n{prose(2)}" for _, template in TEMPLATES]
    assert [name for name, _ in run_license_scan(spark, texts)] == [
        name for name, _ in TEMPLATES
    ]


def test_custom_templates_match_without_legal_keywords(spark):
    templates = [
        ("Frei", "Frei für alle Zwecke"),
        ("Secret", "Confidential"),
        ("Code", "47 11"),
    ]
    texts = [f"{prose(1)}\n{template}\n{prose(2)}" for _, template in templates]
    texts.append(f"{prose(3)}. Frei für\nalle Zwecke. {prose(4)}")
    expected_licenses = ["Frei", "Secret", "Code", "Frei"]
    assert run_license_scan(spark, texts, templates) == [
        (name, 1.0) for name in expected_licenses
    ]


def test_ignores_short_template_fragments(spark):
    lines = [
        "Mit.",
        "By nd.",
        "[0, 1]",
        "29 June 2007",
        "The license gives all rights of way.",
    ]
    texts = [f"{prose(1)}.\n{line}\n\n{prose(2)}" for line in lines]
    assert run_license_scan(spark, texts) == [(None, None)] * len(lines)


def test_detects_notices_despite_surrounding_text(spark):
    imports = "import os\nimport torch\nimport torch.distributed as dist\n"
    license_reference = "see the LICENSE.md file for details"
    cases = [
        ("MIT", f"# Licensed under the MIT License.\n{imports}"),
        ("MIT", f"# SPDX-License-Identifier: MIT\nimport re\nimport sys\n{imports}"),
        (
            "MIT",
            f"This project is licensed under the MIT License - {license_reference}",
        ),
    ]
    filler = " distributed ".join(prose(n, 15) for n in range(20)).replace(".", "")
    cases += [(name, f"{filler} {template} {filler}") for name, template in TEMPLATES]
    cases.append((None, "Kari studied under the MIT professor for years."))
    actual = run_license_scan(spark, [text for _, text in cases])
    assert actual[:3] == [("MIT", 1.0)] * 3
    assert [name for name, _ in actual] == [name for name, _ in cases]


def test_file_inherits_from_nearest_ancestor_with_license_files(spark):
    cases = [
        ("LICENSE", NOTICES["ISC"], "ISC", "license_file", None),
        ("top.txt", None, "ISC", "inherited", ""),
        ("a/COPYING.txt", NOTICES["GPL-3.0"], "GPL-3.0", "license_file", None),
        ("a/own.py", MIT, "MIT", "notice", None),
        ("a/license.py", "", "GPL-3.0", "inherited", "a"),
        *[("/a//x/./y/deep.txt", "text", "GPL-3.0", "inherited", "a")] * 2,
        ("ab/beside.txt", "text", "ISC", "inherited", ""),
        ("a/b/LICENSE-MIT", MIT, "MIT", "license_file", None),
        ("a/b/licence.md", APACHE, "Apache-2.0", "license_file", None),
        ("a/b/c/both.txt", "text", "Apache-2.0 AND MIT", "inherited", "a/b"),
        ("m/LICENSE", FULL_LICENSE_TEXT, "MPL-2.0", "license_file", None),
        ("a/v/LICENSE", "Ask me first.", "NOASSERTION", "license_file", None),
        ("a/v/hidden.txt", "text", "NOASSERTION", "inherited", "a/v"),
        (None, "text", None, "none", None),
    ]
    files = table(spark, "files", [(None, path, text) for path, text, *_ in cases])
    actual = scan_licenses(files).select("path", "license", "basis", "inherited_from")
    assert_rows_equal(actual, [(path, *expected) for path, _, *expected in cases])


def test_similarity_is_tfidf_cosine_with_ties_broken_by_name(spark):
    templates = [
        ("B", "license x x y"),
        ("A", "license x x y"),
        ("C", "license y z z z"),
    ]
    texts = ["license x y", "z z license y q", "license x x y", "q license q"]

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tfidf(text: str) -> dict:
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log(4 / (1 + max(doc_freq[term], 1))))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text: str) -> tuple[str, float]:
        text_vector = compute_tfidf(text)
        similarities = {
            name: sum(
                text_vector.get(term, 0) * weight
                for term, weight in compute_tfidf(template).items()
            )
            for name, template in sorted(templates)
        }
        return max(similarities.items(), key=lambda match: match[1])

    files = table(spark, "files", [(n, "file", text) for n, text in enumerate(texts)])
    actual = scan_licenses(files, templates, 0).select(
        "doc_id", "license", "similarity"
    )
    assert_rows_equal(
        actual, [(n, *find_best_match(text)) for n, text in enumerate(texts)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(scan_licenses(table(spark, "files", []))) == []
