import textwrap
from pathlib import Path

import pytest

from docketry.llm import license_catalog, queries
from docketry.llm.license_catalog import (
    LicenseText,
    read_license_texts,
    standard_catalog,
)
from docketry.llm.licenses import find_licenses, license_report
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)

LICENSE_TEXTS_DIR = Path(license_catalog.__file__).with_name("license_texts")
MIT, BSD = (
    (LICENSE_TEXTS_DIR / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause")
)


def test_detects_reformatted_licenses_but_not_reworded_ones(spark):
    # The copyright holders are fictional.
    commented_mit = textwrap.indent(textwrap.fill(MIT, 45), " * ")
    bsd_variant = (
        BSD.replace("holder", "owner").replace(" AND ", " & ").replace('"', "”")
    )
    texts = {
        1: f"Copyright (c) 2019 Jo Example\r\n\r\n{MIT.upper()}",
        2: f"/*\n * © 2020 Sample Ltd\n{commented_mit}\n */\nint main() {{}}",
        3: bsd_variant,
        4: MIT.replace("is hereby", "is not hereby"),
        5: MIT[:-40],
        6: f"{prose(1, 50)}\nRELEASED under the M.I.T. licence!\n// SPDX-License-Identifier: ISC",
        7: "It was never released under the MIT License.",
        8: f"Copyright 2001 Sample Ltd. All rights reserved.\n{BSD}",
    }
    report = license_report(documents(spark, texts.items())).collect()
    assert {row.doc_id: tuple(row)[1:] for row in report} == {
        1: ("MIT", ["MIT"], True),
        2: ("MIT", ["MIT"], False),
        3: ("BSD-3-Clause", ["BSD-3-Clause"], True),
        4: (None, [], False),
        5: (None, [], False),
        6: ("MIT", ["ISC", "MIT"], False),
        7: (None, [], False),
        8: ("BSD-3-Clause", ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"], False),
    }


def test_reports_line_ranges_for_custom_catalog_matches(spark, tmp_path):
    (tmp_path / "House_short.txt").write_text("For use within the office only.")
    docs = documents(
        spark, [(1, "Memo\n\nFor use within\nthe office only\n\nText"), (2, MIT)]
    )
    assert collect_multiset(find_licenses(docs, read_license_texts(tmp_path))) == {
        (1, "House", 3, 4, False): 1
    }


def test_catalog_digests_are_unique():
    assert len({entry.digest for entry in standard_catalog()}) == len(
        standard_catalog()
    )


@pytest.mark.parametrize("name", ["Apache-2.0", "MPL-2.0", "LGPL-2.1"])
def test_stored_digests_match_current_canonical_form(name):
    license_path = Path("/usr/share/common-licenses", name)
    if not license_path.exists():
        pytest.skip("this system has no copy of the licence")
    assert LicenseText.of(name, license_path.read_text()) in standard_catalog()


def test_edge_case_rows_and_empty_input_have_no_licenses(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "license digest size whole"
    )
    report = license_report(docs).collect()
    assert {row.doc_id: row.licenses for row in report} == {
        doc_id: [] for doc_id, _ in EDGE_CASE_ROWS
    }
    assert license_report(documents(spark, [])).collect() == []


def test_job_detects_exactly_the_license_notices_in_sample(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        doc_id: ",".join(
            name for line, name in notices.items() if line in text.split("\n")
        )
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    }
    actual_df = queries.document_licenses(spark, sample_dir).select(
        "doc_id", "licenses"
    )
    assert dict(actual_df.collect()) == expected and any(expected.values())
