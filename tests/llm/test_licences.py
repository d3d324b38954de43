"""Tests for licence scanning on a sample file tree, with a pure Python cosine reference."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from holdfast.llm import licences
from holdfast.llm.licence_templates import TEMPLATES
from holdfast.llm.licences import STOP_WORDS, scan_licences
from holdfast.session import create_small_df
from tests.llm.corpora import generate_text
from tests.support import get_physical_plan, collect_rows

# The copyright holder and the files are fictional test data.
COPYRIGHT = "Copyright 2021 Example Holder. All rights reserved."
NOTICE = "Shared by its author under the GNU General Public License, version 2."


def make_licence_header(licence):
    body = textwrap.fill(" ".join(TEMPLATES[licence][-1].split()), 70)
    return textwrap.indent(f"{COPYRIGHT}\n\n{body}\n", "# ", lambda line: True)


# Each row is (path, text, expected licence, expected origin, expected licence path).
FILE_TREE = [
    (
        "app/LICENSE",
        f"{COPYRIGHT}\n\n{TEMPLATES['MIT'][0]}",
        "MIT",
        "own",
        "app/LICENSE",
    ),
    ("app/main.py", "print(1)", "MIT", "inherited", "app/LICENSE"),
    ("app/main.py", "print(1)", "MIT", "inherited", "app/LICENSE"),
    ("/app//a/./b/empty", None, "MIT", "inherited", "app/LICENSE"),
    ("app/a/LICENSE.md", generate_text(1, 50), "MIT", "inherited", "app/LICENSE"),
    (
        "app/a/x.c",
        make_licence_header("BSD-3-Clause") + "\nint x;",
        "BSD-3-Clause",
        "own",
        "app/a/x.c",
    ),
    (
        "app/a/y.c",
        make_licence_header("BSD-2-Clause") + "\nint y;",
        "BSD-2-Clause",
        "own",
        "app/a/y.c",
    ),
    ("app/lib/COPYING", TEMPLATES["GPL-3.0"][1], "GPL-3.0", "own", "app/lib/COPYING"),
    ("app/lib/deep/er/z.c", "", "GPL-3.0", "inherited", "app/lib/COPYING"),
    (
        "app/library/z.c",
        "A driving licence from MIT Road",
        "MIT",
        "inherited",
        "app/LICENSE",
    ),
    (
        "apple/z.c",
        "Licensed under the Homemade License, Version 2.0.",
        None,
        None,
        None,
    ),
    ("z.c", "// SPDX-License-Identifier: Apache-2.0", "Apache-2.0", "own", "z.c"),
    (
        "long",
        f"{generate_text(2, 30_000)}\nLicensed under CC BY-NC 4.0.",
        "CC-BY-NC-4.0",
        "own",
        "long",
    ),
    (
        "closed",
        f"{generate_text(3, 30)}\nAll rights reserved.",
        "LicenseRef-Proprietary",
        "own",
        "closed",
    ),
    (None, f"{generate_text(4, 300)}\n{NOTICE}", "GPL-2.0", "own", None),
    (None, None, None, None, None),
    ("", "", None, None, None),
]


def create_files_df(spark, tree):
    rows = [(i or None, path, text) for i, (path, text, *_) in enumerate(tree)]
    files_df = create_small_df(spark, rows, "doc_id long, path string, text string")
    return files_df.withColumns(
        {name: F.lit(0) for name in ("file", "folder", "licence", "own")}
    )


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_rows(scan_licences(create_files_df(spark, FILE_TREE)))


def test_files_use_own_licence_or_inherit_from_nearest_licence_file(scanned):
    actual = [
        (path, licence, origin, licence_path)
        for _, path, licence, origin, _, licence_path in scanned
    ]
    assert actual == [(path, *expected) for path, _, *expected in FILE_TREE]


def test_detects_notices_on_copyright_lines_or_without_legal_keywords(spark):
    # The copyright holders and their headers are fictional test data.
    notices = {
        "// Copyright (c) Example Corporation. Licensed under the MIT License.": "MIT",
        "Copyright 2019 Acme Widgets Inc. Licensed under the Apache License, v. 2.0.": "Apache-2.0",
        "Released under GPL-3.0": "GPL-3.0",
        "# Distributed under the terms of the LGPL, version 2.1": "LGPL-2.1",
        "Written by Acme Widgets in 2019. Released under ISC.": "ISC",
        "Unauthorized copying is strictly prohibited.": "LicenseRef-Proprietary",
        "Kommst du\nmit?": None,
    }
    result_df = scan_licences(
        create_files_df(spark, [(text, text) for text in notices])
    )
    assert dict(collect_rows(result_df, "path", "licence")) == notices


def test_keywords_are_derived_from_custom_templates(spark):
    tree = [("a", "Released under the house rules"), ("b", "Available under OWN-1.0")]
    result_df = scan_licences(create_files_df(spark, tree), {"Own-1": ["house rules"]})
    assert collect_rows(result_df, "licence") == [("Own-1",), ("Own-1",)]


def test_cosine_similarity_matches_tf_idf_reference(scanned):
    def count_terms(text):
        tokens = re.findall(r"([^\W\d_]+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?", text.lower())
        words = [word for word in tokens if word not in STOP_WORDS]
        return Counter([*words, *pairwise(words)])

    def to_unit_vector(counts):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(template_counts)) / (1 + doc_freq[term])))
            for term, count in counts.items()
            if doc_freq[term] or isinstance(term, str)
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_counts = [
        count_terms(text)
        for name, texts in TEMPLATES.items()
        for text in (name, *texts)
    ]
    doc_freq = Counter(term for counts in template_counts for term in counts)
    notice_vector = to_unit_vector(count_terms(NOTICE))
    max_similarity = max(
        sum(notice_vector.get(t, 0) * w for t, w in to_unit_vector(counts).items())
        for counts in template_counts
    )
    (cosine,) = [row[4] for row in scanned if row[2] == "GPL-2.0"]
    assert cosine == pytest.approx(max_similarity) and max_similarity < 1


def test_root_licence_is_inherited_and_plans_have_no_python_udfs(spark, monkeypatch):
    def spy_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    plans = []
    original_checkpoint = licences.checkpoint
    monkeypatch.setattr(licences, "checkpoint", spy_checkpoint)
    tree = [
        ("LICENSE-A", "House rules"),
        ("LICENSE-B", "House rules"),
        ("a/b/c", "x"),
        ("d", "x"),
    ]
    result_df = scan_licences(create_files_df(spark, tree), {"Own-1": ["house rules"]})
    assert collect_rows(
        result_df.where("origin = 'inherited'"), "licence", "licence_path"
    ) == [
        ("Own-1", "LICENSE-B"),
        ("Own-1", "LICENSE-B"),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_physical_plan(result_df) + str(plans),
    )


def test_skewed_folder_is_salted_and_rows_stay_in_jvm(spark, monkeypatch):
    files_df = spark.range(40_000).selectExpr(
        "id AS doc_id",
        "IF(id = 0, 'LICENSE', IF(id % 2 = 0, 'all/' || id, id || '/a')) AS path",
        "IF(id = 0, 'House rules', 'x') AS text",
    )
    for attr_name in ("toArrow", "toPandas", "rdd"):
        monkeypatch.setattr(type(files_df), attr_name, None)
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    result_df = scan_licences(files_df, {"Own-1": ["house rules"]})
    for key in ("folder", "ancestor"):
        assert re.search(rf"\[{key}#\d+, _stripe#\d+\]", get_physical_plan(result_df))
    counts = result_df.groupBy("licence", "origin").count().collect()
    assert sorted(map(tuple, counts)) == [
        ("Own-1", "inherited", 39_999),
        ("Own-1", "own", 1),
    ]


def test_no_licence_is_detected_without_templates(spark):
    result_df = scan_licences(create_files_df(spark, [("LICENSE", "House rules")]), {})
    assert collect_rows(result_df, "path", "licence") == [("LICENSE", None)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licences(create_files_df(spark, []))) == []
