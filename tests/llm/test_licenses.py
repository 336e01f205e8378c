"""Test that license detection ignores formatting but requires matching wording."""

import textwrap

from tallyguard.llm import license_catalog
from tallyguard.llm.licenses import read_catalog, scan_licenses
from tallyguard.llm.queries import document_licenses
from tests.llm.corpus import documents

NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def test_detects_all_notice_lines(spark, corpus_dir, corpus_rows):
    expected = {
        doc_id: sorted(
            map(NOTICES.get, NOTICES.keys() & (row["text"] or "").split("\n"))
        )
        for doc_id, row in corpus_rows.items()
    }
    assert any(expected.values())
    actual_df = document_licenses(spark, corpus_dir).select("doc_id", "licenses")
    assert dict(actual_df.collect()) == expected


def test_ignores_formatting_but_requires_matching_wording(spark):
    # The copyright holders are fictional.
    mit_comment = textwrap.indent(textwrap.fill(license_catalog.MIT.upper(), 31), "// ")
    texts = [
        f"The MIT Licence\r\n\r\nCopyright (c) 1999 A. Nobody\r\n{mit_comment}",
        "© 2001 Example Ltd\nAll rights reserved.\n\n"
        + license_catalog.BSD_3_CLAUSE.replace("HOLDER", "OWNER").replace(
            " and ", " & "
        ),
        "Prose.\nreleased under the mit licence\nSPDX-License-Identifier: GPL-3.0\nMore prose.",
        f"Intro\n\n{license_catalog.APACHE_HEADER}\n\ncode()",
        license_catalog.MIT.replace("free of charge", "for a fee"),
        "This is not released under the MIT License.",
        None,
    ]
    corpus_df = documents(spark, texts)
    assert [
        row[1:4] for row in sorted(scan_licenses(corpus_df.union(corpus_df)).collect())
    ] == [
        (["MIT"], "permissive", True),
        (["BSD-3-Clause"], "permissive", True),
        (["GPL-3.0", "MIT"], "copyleft", False),
        (["Apache-2.0"], "permissive", False),
        *[([], None, False)] * 3,
    ]


def test_custom_catalog(spark, no_broadcast):
    entries = [
        ("Own", "restricted", "Keep out!"),
        ("Twin", None, "keep  out"),
        ("No", None, None),
    ]
    catalog_df = spark.createDataFrame(
        entries, "license string, kind string, text string"
    )
    rows = scan_licenses(documents(spark, ["KEEP OUT.", ""]), catalog_df).collect()
    assert sorted(row[:3] for row in rows) == [
        (0, ["Own", "Twin"], "restricted"),
        (1, [], None),
    ]


def test_distinguishes_related_licenses_by_file_header(spark):
    headers = {
        "GPL-2.0": license_catalog.GPL_2_HEADER.replace(":", ";"),
        "GPL-3.0": license_catalog.GPL_3_HEADER,
        "LGPL-3.0": license_catalog.LGPL_3_HEADER,
        "AGPL-3.0": license_catalog.AGPL_3_HEADER,
        "MPL-2.0": license_catalog.MPL_2_HEADER.replace("https", "http"),
    }
    texts = [
        textwrap.indent(header, "# ") + "\n#\ncode()" for header in headers.values()
    ]
    rows = sorted(scan_licenses(documents(spark, texts)).collect())
    assert [row.licenses for row in rows] == [[name] for name in headers]


def test_reads_catalog_from_license_files(spark, tmp_path):
    # Both license texts are synthetic.
    (tmp_path / "GPL-3.0.txt").write_text(
        "Copyright <year> <name>\n\nShare this\nprogramme alike."
    )
    (tmp_path / "House-1.0").write_text("Ask first.")
    corpus_df = documents(
        spark, ["© 2020 Example\nShare this program alike!", "ASK FIRST", "Ask."]
    )
    rows = scan_licenses(corpus_df, read_catalog(spark, str(tmp_path))).collect()
    assert [row[1:4] for row in sorted(rows)] == [
        (["GPL-3.0"], "copyleft", True),
        (["House-1.0"], None, True),
        ([], None, False),
    ]


def test_empty_corpus(spark, empty_corpus_dir):
    assert document_licenses(spark, empty_corpus_dir).collect() == []
