"""Test that license detection ignores formatting and rejects incomplete license texts."""

import re
import textwrap

from reelrank.llm.license_texts import (
    APACHE_HEADER,
    BSD_2_CLAUSE,
    BSD_3_CLAUSE,
    GNU_HEADER,
    ISC,
    MIT,
    ZLIB,
)
from reelrank.llm.licenses import (
    build_catalogue,
    load_builtin_catalogue,
    read_licenses,
    scan_licenses,
)
from reelrank.operators import skew
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

# The copyright holders named in these notices and clauses are fictitious.
CUSTOM_BSD_LICENSE = (
    re.sub(r"\n\n[123]\.", "\n  *", BSD_3_CLAUSE)
    .replace("of the copyright holder", "of Nobody\nLtd.")
    .replace("SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS", "SHALL\nNOBODY LTD.")
)
LGPL_HEADER = GNU_HEADER.format(
    work="library", name="GNU Lesser General Public License", version="2.1"
)
CASES = [
    (
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Nobody Ltd.\r\nAll rights reserved.\r\n\r\n{MIT}",
        ["MIT"],
        True,
    ),
    (
        textwrap.fill(
            MIT.upper().replace("SUBLICENSE", "SUB-LICENCE").replace('"', "“"), 33
        ),
        ["MIT"],
        True,
    ),
    (
        "© Someone\n" + textwrap.indent(ISC.replace(" and ", " & "), " * "),
        ["ISC"],
        True,
    ),
    (APACHE_HEADER.replace("http:", "https:"), ["Apache-2.0"], True),
    (MIT.replace("free of charge", "for a fee"), [], False),
    (MIT[:400], [], False),
    (CUSTOM_BSD_LICENSE, ["BSD-3-Clause"], True),
    (CUSTOM_BSD_LICENSE.replace("must retain", "need not retain"), [], False),
    (
        textwrap.indent(textwrap.fill(APACHE_HEADER, 50), "# ") + "\nimport os",
        ["Apache-2.0"],
        False,
    ),
    (f"/* A parser.\n{LGPL_HEADER} */ int main;", ["LGPL-2.1"], False),
    (
        f"Ours:\n{BSD_3_CLAUSE}\nTheirs:\n{MIT}\n{ZLIB}\n{MIT}",
        ["BSD-3-Clause", "MIT", "Zlib"],
        False,
    ),
    (f"{BSD_2_CLAUSE}\nAnd never on a Sunday.", ["BSD-2-Clause"], False),
    ("Permission is hereby granted.\n" * 5_000 + ISC, ["ISC"], False),
    (
        "Text.\nReleased under the MIT License.\nMore.\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        False,
    ),
    (
        "Text.\n \nThis work is licensed under the GNU\nGeneral Public Licence, version 3.\n\nMore.",
        ["GPL-3.0"],
        False,
    ),
    (
        "word " * 200_000 + "\nAll rights reserved.",
        ["LicenseRef-All-Rights-Reserved"],
        False,
    ),
    ("// SPDX-License-Identifier: GPL-2.0\nint main;", ["GPL-2.0"], False),
    ("This is not released under the MIT License.", [], False),
    *((text, [], False) for text in EDGE_CASE_TEXTS),
]


def test_detects_license_texts_and_notices_without_udfs(spark):
    rows = [(doc_id, case[0]) for doc_id, case in enumerate(CASES)]
    result_df = scan_licenses(
        documents(
            spark, [*rows, rows[0], (None, MIT), (None, ISC)], "license", "digest"
        )
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)]
    assert_same_rows(result_df, [*expected, (None, ["ISC", "MIT"], True)])
    assert [
        node
        for node in ("Python", "Pandas", "Arrow", "Cartesian")
        if node in get_physical_plan(result_df)
    ] == []


def test_custom_catalogue_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    license_rows = [
        ("Own", "Do as you like."),
        ("Twin", "DO AS YOU LIKE"),
        ("Blank", "..."),
        ("Null", None),
        (None, "one"),
    ]
    docs_df = documents(
        spark,
        [
            (1, "do as\nyou like!"),
            (2, ""),
            (3, "one"),
            (4, f"Terms:\nÜber {ZLIB} The end."),
        ],
    )
    result_df = scan_licenses(
        docs_df,
        make_df(
            spark,
            [*license_rows, ("Long", f"ÜBER {ZLIB}")],
            "license string, text string",
        ),
    )
    assert_same_rows(
        result_df,
        [
            (1, ["Own", "Twin"], True),
            (2, [], False),
            (3, [], False),
            (4, ["Long"], False),
        ],
    )


def test_license_directory_extends_builtin_catalogue(spark, tmp_path):
    (tmp_path / "Own 1.0+.txt").write_text("Do as\n\nyou like.")
    catalogue_df = load_builtin_catalogue(spark).union(
        build_catalogue(read_licenses(spark, str(tmp_path)))
    )
    result_df = scan_licenses(
        documents(spark, [(1, "do as you like"), (2, ISC)]), catalogue_df
    )
    assert_same_rows(result_df, [(1, ["Own 1.0+"], True), (2, ["ISC"], True)])


def test_empty_documents_or_catalogue(spark):
    assert collect_rows(scan_licenses(documents(spark, []))) == []
    empty_catalogue_df = make_df(spark, [], "license string, text string")
    assert collect_rows(
        scan_licenses(documents(spark, [(1, MIT)]), empty_catalogue_df)
    ) == [(1, (), False)]
