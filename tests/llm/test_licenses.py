import random
import re

import pytest

from headroom.llm.license_templates import BASE_PHRASES, LicenseTemplate
from headroom.llm.licenses import scan_licenses
from tests.support.plans import get_final_plan

LICENSE_GRANT_TEMPLATE = (
    "Permission is hereby granted, free of charge, to {} person obtaining a copy of this software "
    "and associated documentation files (the Software), to deal in the Software {} restriction"
)


def test_notices_require_key_phrases_but_allow_fuzzy_matches(documents):
    cases = {
        None: [],
        "": [],
        "Under the MIT license": [(0, "mit")],
        "x CC-BY-NC, then cc_by_nc": [(1, "cc-by-nc"), (5, "cc-by-nc")],
        "under the mit licenseé, under a mit license, license mit the under": [],
        "GNU General Public License version 3": [(0, "gpl-3")],
        "under the GNU General Public License (GPL), version 2": [(2, "gpl-2")],
        "under the GNU General Public License": [],
        "// SPDX-License-Identifier: Apache-2.0": [(0, "apache-2")],
        LICENSE_GRANT_TEMPLATE.format("any", "without"): [(0, "mit")],
        LICENSE_GRANT_TEMPLATE.format("each and every", "without"): [(0, "mit")],
        LICENSE_GRANT_TEMPLATE.format("any", "with one"): [],
        "word " * 100_000 + "All rights reserved.": [(100_000, "all-rights-reserved")],
    }
    rows = [*enumerate(cases), (2, "Under the MIT license"), (None, "cc by sa")]
    result_df = scan_licenses(documents(rows))
    assert not re.findall(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_final_plan(result_df)
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert (
        result_df.count() == len(cases) + 1
        and rows_by_id[None].notices[0].label == "cc-by-sa"
    )
    for doc_id, expected in enumerate(cases.values()):
        assert [
            (notice.word, notice.label) for notice in rows_by_id[doc_id].notices
        ] == expected
    assert [rows_by_id[doc_id].n_words for doc_id in (0, 1, 2, 12)] == [
        0,
        0,
        4,
        100_003,
    ]
    assert 0.9 < rows_by_id[10].notices[0].score < rows_by_id[9].notices[0].score == 1


def test_index_lookup_matches_brute_force_search(documents):
    rng = random.Random(9)
    fragments = "under the,mit license,under,mit,cc,by nc,cc by,nc,apache license,version 2,2".split(
        ","
    )
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(200)]
    phrases = {t.label: re.findall(r"\w+", t.text.lower()) for t in BASE_PHRASES}
    for row in scan_licenses(documents(enumerate(texts)), BASE_PHRASES).collect():
        words = texts[row.doc_id].split()
        assert [(notice.word, notice.label) for notice in row.notices] == [
            (start, label)
            for start in range(len(words))
            for label, phrase in phrases.items()
            if words[start : start + len(phrase)] == phrase
        ]


def test_empty_input(documents):
    assert scan_licenses(documents([])).collect() == []


def test_rejects_template_without_key_phrase(documents):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents([]), [LicenseTemplate("loose", "mit", "any words")])
