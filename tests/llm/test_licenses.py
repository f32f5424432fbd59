"""Licence notices and their inheritance, on made-up files."""

import numpy as np
import pytest

from fleetmatch.llm.licenses import SIMILARITY, TEMPLATES, Templates, _groups, scan_licenses

APACHE = "# Licensed under the Apache License, Version 2.0 (the \"License\");\n"
MIT = "Released under the MIT License."
SCHEMA = "doc_id long, path string, text string, license string, salt int"


def scan(spark, rows):
    return scan_licenses(spark.createDataFrame([(*r, "own column", 1) for r in rows], SCHEMA))


def test_notices_and_nearest_folder(spark):
    rows = [
        (1, "repo/LICENSE", "Some words first. " * 50 + MIT),
        (2, "repo/a.py", "x = 1"),
        (3, "repo/lib/deep/b.py", None),
        (4, "repo/lib/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        (5, "repo/lib/LICENSE-APACHE", APACHE),
        (6, "repo/c.py", APACHE + "import os\n" * 30_000),
        (7, "repo/own/LICENSE", "All rights reserved."),
        (8, "repo/own/d.py", ""),
        (9, "other/e.py", "we license the under version general"),
        (10, None, MIT),
        (11, None, "nothing"),
        (2, "repo/a.py", "x = 1"),
        (None, "repository/f.py", "A licence is granted under the Wonder License, Version 2.0"),
    ]
    result = [(r.doc_id, r.licenses, r.origin, r.license_folder) for r in scan(spark, rows).collect()]
    assert sorted(result, key=lambda r: r[0] or 0) == [
        (None, [], None, None),
        (1, ["MIT"], "notice", None),
        (2, ["MIT"], "folder", "repo"),
        (2, ["MIT"], "folder", "repo"),
        (3, ["Apache-2.0", "GPL-3.0"], "folder", "repo/lib"),
        (4, ["GPL-3.0"], "notice", None),
        (5, ["Apache-2.0"], "notice", None),
        (6, ["Apache-2.0"], "notice", None),
        (7, [], "folder", "repo/own"),
        (8, [], "folder", "repo/own"),
        (9, [], None, None),
        (10, ["MIT"], "notice", None),
        (11, [], None, None),
    ]


def test_root_license_and_empty_table(spark):
    result = scan(spark, [(1, "LICENSE", MIT), (2, "a/b/c", "text"), (3, "d", "text")]).orderBy("doc_id").collect()
    assert [(r.licenses, r.license_folder) for r in result] == [(["MIT"], None), (["MIT"], ""), (["MIT"], "")]
    assert scan(spark, []).count() == 0


def test_closest_equals_comparing_every_passage():
    import pyarrow as pa

    known = Templates(TEMPLATES)
    rng = np.random.default_rng(3)
    known.weigh(1000, rng.integers(1, 900, len(known.words) + 1).astype(float))
    words = " ".join(text for _, text in TEMPLATES[:16]).split() + ["other"]
    texts = [" ".join(rng.choice(words, n)) for n in (0, 1, 3, 8, 400)]
    texts += [f"{words[k]} {text} license license" for k, (_, text) in enumerate(TEMPLATES)]
    for least in (SIMILARITY, 0.4):
        for slots, at in _groups(pa.array(texts), known):
            best, _ = known.closest(slots, at, least)
            for row, (i, j) in enumerate(zip(at[:-1], at[1:], strict=True)):
                scores = [
                    known._similarity(slots[k : min(k + n, j)], t)
                    for t, n in enumerate(known.lengths)
                    for k in range(i, max(i + 1, j - n + 1))
                    if j > i
                ]
                top = max(scores, default=0)
                assert best[row] == pytest.approx(top if top >= least else 0)


def test_the_two_bsd_licenses(spark):
    two = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. ..."
    three = two + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software."
    result = scan(spark, [(1, "a/LICENSE", two), (2, "b/LICENSE", three)]).orderBy("doc_id").collect()
    assert [r.licenses for r in result] == [["BSD-2-Clause"], ["BSD-3-Clause"]]
