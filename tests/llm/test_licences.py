import hashlib
import re
import textwrap
from collections import Counter
from importlib.resources import files

from evenkeel.llm import queries
from evenkeel.llm.licence_texts import ALL_RIGHTS_RESERVED, TEXTS
from evenkeel.llm.licences import read_licences, scan_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_column_by_key,
)
from tests.support import bag, get_executed_plan

# The copyright holders and the custom licence are fictional.
HOLDER = "Copyright (c) 2019-2024 Jo Example <jo@example.com>"
CUSTOM_LICENCE = (
    "You may analyse this programme & its licence,\nif the copyright\nowner agrees."
)


def wrap_as_comment(text, width):
    return "\r\n".join(f" * {line}" for line in textwrap.wrap(text, width))


def test_licence_matching_ignores_only_cosmetic_changes(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    bulleted = re.sub(r"\n\d\.", "\n  -", bsd).replace("HOLDER OR", "OWNER OR")
    cases = [
        (f"The MIT Licence (MIT)\n\n{HOLDER}\n© Someone Else\n{mit}", "MIT", ["MIT"]),
        (
            mit.upper().replace('"', "“").replace("SUBLICENSE", "sub-licence"),
            "MIT",
            ["MIT"],
        ),
        *(
            (f"/* {HOLDER}\n{wrap_as_comment(mit, width)} */", "MIT", ["MIT"])
            for width in range(20, 60)
        ),
        (
            f"{HOLDER}\nAll rights reserved.\n{bulleted}",
            "BSD-3-Clause",
            ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        ),
        (TEXTS["BSD-2-Clause"], "BSD-2-Clause", ["BSD-2-Clause"]),
        (mit.replace("without restriction", "with restriction"), None, []),
        (f"{mit}\nThe Software shall not be used on Sundays.", None, ["MIT"]),
        (
            f"{prose(0)}\n\n{TEXTS['Apache-2.0']}\n{prose(1, 50_000)}",
            None,
            ["Apache-2.0"],
        ),
        (
            f"# SPDX-License-Identifier: ISC\n{prose(2)}\nLicense: CC0",
            None,
            ["CC0-1.0", "ISC"],
        ),
        ("This is not released under the MIT License.", None, []),
        *((text, None, []) for text in [HOLDER, *EDGE_CASE_TEXTS]),
    ]
    rows = collect_sorted_by_id(
        scan_licences(documents(spark, [case[0] for case in cases]))
    )
    assert [(row.licence, row.licences) for row in rows] == [case[1:] for case in cases]


def test_detects_long_licences_regardless_of_line_wrapping(spark):
    gnu = ["GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only"]
    names = ["Apache-2.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0", "Unlicense", *gnu]
    licence_dir = files("evenkeel.llm") / "long_licences"
    texts = {name: (licence_dir / f"{name}.txt").read_text("utf-8") for name in names}
    apache = texts["Apache-2.0"]
    cases = [
        (apache.partition("APPENDIX")[0], "Apache-2.0"),
        (
            apache.replace("Copyright [yyyy] [name of copyright owner]", HOLDER),
            "Apache-2.0",
        ),
    ]
    for name, text in texts.items():
        cases += [
            (text, name),
            *((wrap_as_comment(text, width), name) for width in (60, 97, 50_000)),
        ]
        # Deliberately altered wording, which must not match.
        cases.append((text.replace(" any ", " no "), None))
    rows = collect_sorted_by_id(
        scan_licences(documents(spark, [text for text, _ in cases]))
    )
    assert [row.licence for row in rows] == [name for _, name in cases]
    assert all(row.licence in row.licences for row in rows if row.licence)


def test_loads_licence_catalogue_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(CUSTOM_LICENCE)
    (tmp_path / "Blank.txt").write_text("...")
    normalized_text = (
        "you may analyze this program and its license if the copyright holder agrees"
    )
    docs = documents(
        spark, [normalized_text, normalized_text, "Other", None], [1, 1, 1, None]
    )
    result = scan_licences(docs, read_licences(spark, str(tmp_path)))
    custom_hash, other_hash, blank_hash = (
        hashlib.sha256(text.replace(" ", "").encode()).hexdigest()
        for text in (normalized_text, "other", "")
    )
    matched = [(1, custom_hash, "House-1.0", ["House-1.0"])] * 2
    assert bag(result) == bag(
        [*matched, (1, other_hash, None, []), (None, blank_hash, None, [])]
    )


def test_detects_corpus_notices_without_python_udfs(spark, given_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (doc_id, [name for line, name in notices.items() if line in text.split("\n")])
        for doc_id, text in read_column_by_key(given_dir, "documents", "text").items()
    ]
    findings = queries.licence_findings(spark, given_dir)
    assert bag(findings.select("doc_id", "licences")) == bag(expected)
    assert not re.search("Python|Arrow|RDD", get_executed_plan(findings))


def test_heavily_duplicated_row_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("evenkeel.llm.licences._COPIES_AT_ONCE", 10)
    counts_by_id = {None: 1001, 1: 20, 2: 11, 3: 10, 4: 1}
    ids = [doc_id for doc_id, count in counts_by_id.items() for _ in range(count)]
    result = scan_licences(
        documents(spark, ["SPDX-License-Identifier: MIT"] * len(ids), ids)
    )
    rows = result.selectExpr(
        "doc_id", "licence", "spark_partition_id() AS task"
    ).collect()
    assert Counter(row.doc_id for row in rows) == counts_by_id
    assert {row.licence for row in rows} == {"MIT"}
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3
