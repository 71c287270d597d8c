"""Tests for license scanning, using synthetic files and fictional copyright holders."""

import math
import random
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from airtally.llm.license_templates import LICENSE_NAMES, LICENSE_TEXTS, LICENSE_TITLES
from airtally.llm.licenses import UNRECOGNISED, match_templates, scan_licenses
from tests.builders import make_df
from tests.comparison import rows_of

FILES_SCHEMA = "doc_id long, repo string, path string, text string"
COPYRIGHT_NOTICE = "Copyright (c) 2021 Example Ltd. All rights reserved."


def make_license_header(text, prefix):
    return textwrap.indent(f"{COPYRIGHT_NOTICE}\n{textwrap.fill(text, 70)}\n", prefix)


DECLARED_LICENSE_CASES = {
    **{
        make_license_header(text, "# ") + "import os\n": name
        for name, text in LICENSE_TEXTS.items()
    },
    **{
        f"/*\n{make_license_header(text, '  ')}*/ int x;": name
        for name, text in LICENSE_TEXTS.items()
    },
    **{f"// SPDX-License-Identifier: {name}\ncode();": name for name in LICENSE_NAMES},
    "Prose.\nThis work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "A long story ends here. Licensed under CC BY-NC 4.0. And more follows.": "CC-BY-NC-4.0",
    "Distributed under the GPLv2 licence.": "GPL-2.0",
    "# filler\n" * 100_000 + "Released under the MIT License.": "MIT",
    "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
    "Licensed under a Creative Commons Attribution-NoDerivs 2.0 Generic License.": "CC-BY-ND-2.0",
    "Released under the Mozilla Public License Version 1.1.": "MPL-1.1",
    "GNU Free Documentation License\n  Version 1.3": "GFDL-1.3",
    "She lost her driving license in the rain.": None,
    "Licensed under the Frobnicator Community Agreement.": None,
    "Licensed under the Frob License.": None,
    "See the license.": None,
    "": None,
    None: None,
}
# A project's own license, one sentence per paragraph, followed by the licenses of vendored code.
MULTI_LICENSE_TEXT = "\n\n".join(
    [
        COPYRIGHT_NOTICE,
        *LICENSE_TEXTS["BSD-3-Clause"].split(". "),
        *map(LICENSE_TEXTS.get, ["MIT", "GPL-3.0", "Apache-2.0"]),
    ]
)
TERMS = "\n\n".join(f"Clause {number} applies." for number in range(500))
# Each case is (repo, path, text, expected license, path of the file that declares it).
REPO_TREE_CASES = [
    ("r", "LICENSE", f"{COPYRIGHT_NOTICE}\n\n{LICENSE_TEXTS['MIT']}", "MIT", "LICENSE"),
    ("r", "a.py", "code", "MIT", "LICENSE"),
    ("r", "a.py", "code", "MIT", "LICENSE"),
    ("r", "src/license.py", "code", "MIT", "LICENSE"),
    ("r", "src/deep/er/b.py", None, "MIT", "LICENSE"),
    ("r", "lib/COPYING", LICENSE_TEXTS["BSD-3-Clause"], "BSD-3-Clause", "lib/COPYING"),
    ("r", "lib/LICENSE.md", LICENSE_TEXTS["ISC"], "ISC", "lib/LICENSE.md"),
    ("r", "./lib//x/c.py", "code", "BSD-3-Clause", "lib/COPYING"),
    (
        "r",
        "lib/d.py",
        make_license_header(LICENSE_TEXTS["MPL-2.0"], "# "),
        "MPL-2.0",
        "lib/d.py",
    ),
    ("r", "library/e.py", "code", "MIT", "LICENSE"),
    ("r", "odd/LICENSE.txt", "Ask us first.", UNRECOGNISED, "odd/LICENSE.txt"),
    ("r", "odd/f.py", "code", UNRECOGNISED, "odd/LICENSE.txt"),
    ("r", None, "code", None, None),
    ("bundle", "LICENSE", MULTI_LICENSE_TEXT, "BSD-3-Clause", "LICENSE"),
    *(
        (
            name,
            "COPYING",
            f"{title}\n\n{TERMS}\n\n{LICENSE_TEXTS['MIT']}",
            name,
            "COPYING",
        )
        for name, title in LICENSE_TITLES.items()
    ),
    ("other", "lib/g.py", "code", None, None),
    (None, "licence", LICENSE_TEXTS["ISC"], "ISC", "licence"),
    (None, "x/h.py", "code", "ISC", "licence"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        (doc_id, "loose", f"{doc_id}.txt", text)
        for doc_id, text in enumerate(DECLARED_LICENSE_CASES)
    ]
    files_df = make_df(
        spark, rows + [(None, *row[:3]) for row in REPO_TREE_CASES], FILES_SCHEMA
    )
    conflicting_columns = dict.fromkeys(
        ["license", "folder", "place", "term"], lit("extra")
    )
    return scan_licenses(files_df.withColumns(conflicting_columns)).collect()


def test_detects_license_declared_in_file(scanned):
    actual = {row.doc_id: row.license for row in scanned if row.repo == "loose"}
    assert actual == dict(enumerate(DECLARED_LICENSE_CASES.values()))


def test_files_without_declaration_inherit_from_nearest_license_file(scanned):
    actual = [row for row in scanned if row.repo != "loose"]
    assert Counter(
        (row.repo, row.path, row.license, row.stated_in) for row in actual
    ) == Counter(
        (repo, path, *expected) for repo, path, _, *expected in REPO_TREE_CASES
    )
    assert all(
        row.inherited == (row.license and row.path != row.stated_in) for row in actual
    )


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(make_df(spark, [], FILES_SCHEMA)).collect() == []


def test_similarity_is_the_cosine_of_tf_idf_vectors(spark):
    rng = random.Random(0)
    templates = [rng.choices("abcdefgh", k=12) for _ in range(6)]
    passages = [rng.choices("abcdefghxy", k=15) for _ in range(20)]

    def count_terms(words):
        return Counter([*words, *pairwise(words)])

    def compute_tf_idf(words):
        weights = {
            term: (1 + math.log(count))
            * (
                1
                + math.log(
                    7
                    / (1 + sum(term in count_terms(template) for template in templates))
                )
            )
            for term, count in count_terms(words).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    matches_df = match_templates(
        make_df(spark, enumerate(map(" ".join, passages)), "id long, text string"),
        ["id"],
        make_df(
            spark,
            zip("012345", map(" ".join, templates)),
            "license string, text string",
        ),
    )
    for (_, name, similarity), vector in zip(
        rows_of(matches_df), map(compute_tf_idf, passages), strict=True
    ):
        cosines = [
            sum(w * vector.get(t, 0) for t, w in compute_tf_idf(template).items())
            for template in templates
        ]
        assert similarity == pytest.approx(max(cosines), abs=1e-6) == cosines[int(name)]
