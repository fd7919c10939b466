"""Tests for license detection and inheritance. All file paths and source code are synthetic."""

import math
import re
import textwrap
from collections import Counter
from itertools import product

import pytest

from shoplake.llm.licenses import scan_licenses, standard_templates
from tests.helpers import assert_same_rows, frame, physical_plan
from tests.llm.corpora import generate_text, with_clashing_columns

FILES_SCHEMA = "doc_id bigint, path string, text string"
MIT = "Released under the MIT License."
GPL = "Licensed under the GNU GPL version 3."
APACHE_HEADER = """# Copyright 2031 Example Works
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at the usual place

print("hello")
"""


def scan_files(spark, files, **options):
    return scan_licenses(
        frame(
            spark, FILES_SCHEMA, ((doc_id, *file) for doc_id, file in enumerate(files))
        ),
        **options,
    )


def test_detects_all_templates_and_common_variants(spark):
    templates = standard_templates()
    cases = [
        (text, name) for name, variants in templates.items() for text in variants
    ] + [
        (APACHE_HEADER, "Apache-2.0"),
        (
            f"{generate_text(1, 30_000)} the end. This is licenced under the MIT licence! {generate_text(2)}",
            "MIT",
        ),
        (
            f"Copyright 2031 Nobody. All rights reserved.\n\n{templates['BSD-3-Clause'][-1]}",
            "BSD-3-Clause",
        ),
        ("You need a driving license and the owner's permission.", None),
        ("Licensed under the Teapot Gardening License.", None),
        (generate_text(3), None),
    ]
    result = scan_files(spark, [("file", text) for text, _ in cases])
    assert [row.license for row in result.orderBy("doc_id").collect()] == [
        name for _, name in cases
    ]
    assert "Python" not in physical_plan(result)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_first_license_in_file_takes_precedence_over_bundled_licenses(spark, line_end):
    templates = standard_templates()
    preamble, *clauses = re.split(
        r"(?<=[:.]) (?=Redistributions|Neither)", templates["BSD-3-Clause"][-1]
    )
    bsd_paragraphs = [
        preamble,
        *(f"  {number}. {clause}" for number, clause in enumerate(clauses, 1)),
    ]
    cases = {
        "BSD-3-Clause": [
            "All rights reserved.",
            *bsd_paragraphs,
            generate_text(4, 900),
            templates["MIT"][-1],
        ],
        "Apache-2.0": [
            templates["Apache-2.0"][2],
            generate_text(5, 900),
            *bsd_paragraphs,
        ],
        "LicenseRef-Proprietary": ["All rights reserved.", generate_text(6)],
    }
    result = scan_files(
        spark,
        [
            (f"{name}/LICENSE", (2 * line_end).join(parts))
            for name, parts in cases.items()
        ],
    )
    assert [row.license for row in result.orderBy("doc_id").collect()] == list(cases)


def get_full_license_headers():
    """Yield (license name, paragraphs) for complete license headers with a fictional copyright holder."""
    templates = standard_templates()
    copyright_line = "Copyright (c) 2031 Example Works. All rights reserved."
    gpl_boilerplate = [
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
        " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License"
        " for more details.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see"
        " <https://www.gnu.org/licenses/>.",
    ]
    mit_boilerplate = [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software.",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED'
        " TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL"
        " THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF"
        " CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER"
        " DEALINGS IN THE SOFTWARE.",
    ]
    for name in ("GPL-2.0", "GPL-3.0"):
        yield name, [copyright_line, templates[name][3], *gpl_boilerplate]
    yield "MIT", [copyright_line, templates["MIT"][-1], *mit_boilerplate]
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        text = templates[name][-1].replace("the copyright holder", "Example Works")
        preamble, *clauses, disclaimer = re.split(
            r"(?<=[:.]) (?=Redistributions|Neither|THIS)", text
        )
        for bullet in ("{}. ", "* ", ""):
            list_items = (
                bullet.format(number) + clause
                for number, clause in enumerate(clauses, 1)
            )
            yield name, [copyright_line, preamble, *list_items, disclaimer]


def test_detects_full_headers_across_comment_styles(spark):
    styles = [("", prefix, "") for prefix in ("# ", "// ", "-- ", ";; ", "% ", "")]
    styles += [
        ("/*", " * ", " */"),
        ("/*", "   ", "*/"),
        ("<!--", "  ", "-->"),
        ('"""', "", '"""'),
    ]
    cases = []
    for (name, paragraphs), style, separator, line_end in product(
        get_full_license_headers(), styles, ["\n\n", "\n"], ["\n", "\r\n"]
    ):
        opening, prefix, closing = style
        lines = separator.join(map(textwrap.fill, paragraphs)).split("\n")
        comment = [opening, *((prefix + line).rstrip() for line in lines), closing]
        cases.append((line_end.join([*comment, "print('hello')"]), name))
    result = scan_files(spark, [("file", text) for text, _ in cases])
    assert [row.license for row in result.orderBy("doc_id").collect()] == [
        name for _, name in cases
    ]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": ["license alpha alpha beta"], "B": ["license beta gamma"]}
    notice = "license alpha beta beta new"

    def vectorize(text):
        doc_freq = Counter(
            term for (template,) in templates.values() for term in set(template.split())
        )
        term_freq = Counter(re.findall(r"\w+", text))
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (doc_freq[term] + 1)))
            for term, n in term_freq.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * vectorize(templates["A"][0]).get(term, 0)
        for term, weight in vectorize(notice).items()
    )
    row = scan_files(
        spark, [("file", notice)], templates=templates, min_similarity=0.1
    ).first()
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_files_inherit_from_nearest_ancestor_license_file(spark, large_table_plans):
    files = {
        "app/LICENSE": (MIT, "MIT", False, "app/LICENSE"),
        "app/license.py": (APACHE_HEADER, "Apache-2.0", False, "app/license.py"),
        "app/lib/COPYING.txt": (GPL, "GPL-3.0", False, "app/lib/COPYING.txt"),
        "app/lib/LICENSE-MIT": (MIT, "MIT", False, "app/lib/LICENSE-MIT"),
        "/app//lib/a/b/c.txt": ("code", "GPL-3.0", True, "app/lib/COPYING.txt"),
        "app/library/c.txt": ("code", "MIT", True, "app/LICENSE"),
        "app/own/LICENCE.md": (
            "Ask us first.",
            "NOASSERTION",
            False,
            "app/own/LICENCE.md",
        ),
        "app/own/d.txt": ("code", "NOASSERTION", True, "app/own/LICENCE.md"),
        "apple/e.txt": ("code", None, None, None),
        **{f"app/hot/{i}.txt": ("code", "MIT", True, "app/LICENSE") for i in range(60)},
    }
    result = scan_files(spark, [(path, text) for path, (text, *_) in files.items()])
    expected = [(path, *license_fields) for path, (_, *license_fields) in files.items()]
    assert_same_rows(
        result.select("path", "license", "inherited", "license_path"), expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "LICENSE", GPL),
        (2, "", None),
        (3, None, "code"),
        (None, None, MIT),
        (4, "a/b", MIT),
        (4, "a/b", MIT),
    ]
    result = scan_licenses(
        with_clashing_columns(frame(spark, FILES_SCHEMA, rows))
    ).select("doc_id", "license")
    assert_same_rows(
        result,
        [
            (1, "GPL-3.0"),
            (2, "GPL-3.0"),
            (3, None),
            (None, "MIT"),
            (4, "MIT"),
            (4, "MIT"),
        ],
    )
    assert scan_files(spark, []).collect() == []
