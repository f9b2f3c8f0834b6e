import textwrap

import pytest

from casario.llm.licenses import fit_license_model, scan_licenses
from tests.llm.support import make_corpus_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_tuples

# Synthetic notices, with wordings that are not in the model's training data.
HELD_OUT_NOTICES = {
    "You may reuse this code under the MIT license, like the rest of the site.": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in it freely': "mit",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
    " except in compliance with the License.": "apache",
    "Our tool comes to you under the GNU General Public License, version 2.": "gpl",
    "The parser is covered by the GNU Lesser General Public License.": "lgpl",
    "The server falls under the GNU AFFERO GENERAL PUBLIC LICENSE v3": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "Offered on BSD 3-Clause terms": "bsd",
    "Photo by a reader (CC BY 4.0)": "cc-by",
    "Text: CC BY-SA 3.0; other terms may apply": "cc-by-sa",
    "Shared as Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc",
    "Maps: CC-BY-ND-4.0": "cc-by-nd",
    "We place the data set under CC0.": "public-domain",
    "© 2019 Example Press. ALL RIGHTS RESERVED": "proprietary",
    "Licensed under the zlib License.": "unknown",
    "Released under the Example Community License, Version 2.0.": "unknown",
    "He lost his fishing license last spring.": "unknown",
    "She studied at MIT and flew an Apache helicopter.": "unknown",
    "The general public was not told about their rights.": "unknown",
    "Wir kommen mit dem Auto.": "unknown",
}

# Standard MIT license text with a fictitious copyright line.
WRAPPED_MIT = """\
Copyright (c) 2020 Example Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


@pytest.fixture(scope="module")
def model(spark):
    # Notices in the training corpus must not be learned as negative examples.
    texts = [f"{generate_text(n, 30)} mit\nAll rights reserved." for n in range(200)]
    return fit_license_model(
        make_corpus_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    )


def test_classifies_held_out_notices(spark, model):
    texts = [
        f"{generate_text(n, 50)}\n{line}\n{generate_text(n, 9)}"
        for n, line in enumerate(HELD_OUT_NOTICES)
    ]
    results = sorted(
        scan_licenses(make_corpus_df(spark, enumerate(texts)), model).collect()
    )
    assert (
        dict(zip(HELD_OUT_NOTICES, (row.family for row in results))) == HELD_OUT_NOTICES
    )
    for row in results:
        assert (
            (row.probability is None)
            if row.family == "unknown"
            else row.probability > 0.5
        )
        assert all(notice.paragraph == 1 for notice in row.notices)


def test_lists_all_notices_but_only_confirmed_families(spark, model):
    text = "Released under the MIT License.\n\nAffero\nLicensed under CC BY-NC 4.0."
    [row] = scan_licenses(make_corpus_df(spark, [(1, text)]), model).collect()
    notices = [
        (notice.paragraph, notice.family, notice.confirmed) for notice in row.notices
    ]
    assert [notice for notice in notices if notice[2]] == [
        (0, "mit", True),
        (3, "cc-by-nc", True),
    ]
    assert row.families == ["cc-by-nc", "mit"]

    [strict_row] = scan_licenses(
        make_corpus_df(spark, [(1, text)]), model, min_match=1.1
    ).collect()
    assert (strict_row.family, strict_row.families, len(strict_row.notices)) == (
        "unknown",
        [],
        len(notices),
    )


def test_line_wrapped_notice_is_confirmed_and_listed_once(spark, model):
    commented = textwrap.indent(WRAPPED_MIT, " * ", lambda line: True).replace(
        "\n", "\r\n"
    )
    rewrapped = textwrap.fill(WRAPPED_MIT, 20)
    texts = [WRAPPED_MIT, commented, rewrapped]
    results = sorted(
        scan_licenses(make_corpus_df(spark, enumerate(texts)), model).collect()
    )
    assert [(row.family, row.families) for row in results] == [("mit", ["mit"])] * 3
    for row in results[:2]:
        assert [
            (notice.paragraph, notice.template_match) for notice in row.notices
        ] == [(2, 1), (9, 1)]


def test_multiline_match_replaces_partial_names_but_keeps_other_notices(spark, model):
    # Synthetic examples.
    expected = {
        "Shared as Creative Commons Attribution-\nNonCommercial 4.0": ["cc-by-nc"],
        "Code: MIT License\nFonts: Apache License": ["apache", "mit"],
        f"Fonts: Apache License\n{WRAPPED_MIT.split(maxsplit=5)[-1]}": [
            "apache",
            "mit",
        ],
    }
    results = sorted(
        scan_licenses(make_corpus_df(spark, enumerate(expected)), model).collect()
    )
    assert dict(zip(expected, (row.families for row in results))) == expected


def test_handles_edge_case_rows(spark, model):
    notice = "Released under the MIT License."
    licensed_rows = [
        (5, notice),
        (5, notice),
        (None, notice),
        (9, f"{generate_text(1, 100_000)} {notice}"),
    ]
    results = scan_licenses(
        make_corpus_df(spark, make_edge_case_rows() + licensed_rows), model
    ).toArrow()
    expected = [(i, "unknown", []) for i, _ in make_edge_case_rows()]
    expected += [(i, "mit", ["mit"]) for i, _ in licensed_rows]
    assert_same_rows(collect_tuples(results, "doc_id", "family", "families"), expected)
    assert (
        len(
            {
                p
                for i, p in collect_tuples(results, "doc_id", "probability")
                if p and i != 9
            }
        )
        == 1
    )
