import math
import re
from collections import Counter

from marketframe.llm import licenses as L


def terms(text):
    return Counter(re.findall(r"[^\W_]+(?:\.[0-9]+)*", text.lower()))


def plain_scores(sentences):
    every = [(k, terms(t)) for k, t in L.NOTICES] + [(None, terms(s)) for s in sentences]
    df = Counter(w for _, t in every for w in t)
    idf = {w: 1 + math.log((1 + len(every)) / (1 + n)) for w, n in df.items()}
    vector = lambda t: {w: n * idf[w] for w, n in t.items()}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))
    out = {}
    for s in sentences:
        a = vector(terms(s))
        best = []
        for k, t in L.NOTICES:
            b = vector(terms(t))
            if dot := sum(x * b.get(w, 0) for w, x in a.items()):
                best.append((-round(dot / norm(a) / norm(b), 9), k))
        if best:
            out[s] = (min(best)[1], -min(best)[0])
    return out


SENTENCES = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "licensed under cc by-nc 4.0", "ALL RIGHTS RESERVED.",
             "This work is licensed under the GNU General Public License, version 3.", "He renewed the driving license of his aunt.", "xyzzy", "The public domain of Éa"]


def test_scores_equal_plain_cosines(spark):
    got = {r.sentence: (r.licence, r.cosine) for r in L.notice_scores(spark.createDataFrame([(s,) for s in SENTENCES], "sentence string")).collect()}
    want = plain_scores(SENTENCES)
    assert got.keys() == want.keys()
    for s, (licence, cosine) in want.items():
        assert got[s][0] == licence and math.isclose(got[s][1], cosine, abs_tol=1e-8), s


def test_every_notice_shows_a_sign_and_finds_itself(spark):
    assert all(re.search(L.SIGNS, t) for _, t in L.NOTICES)
    got = {r.sentence: (r.licence, r.cosine) for r in L.notice_scores(spark.createDataFrame([(t,) for _, t in L.NOTICES], "sentence string")).collect()}
    assert got == {t: (k, 1.0) for k, t in L.NOTICES}


def test_files_inherit_from_the_nearest_directory(spark):
    mit, gpl, apache = (SENTENCES[i] for i in (0, 4, 1))
    rows = [("LICENSE", mit + "\n" + "more words of the text " * 30), ("a/b/COPYING.txt", gpl), ("a/x.py", "import os"), ("a/b/c/d.py", "code"), ("a/b/e.py", f"# {apache}\n" + "code\n" * 90),
            ("top.py", None), ("f/note.txt", apache), ("f/g.py", ""), (None, "nameless"), ("a/x.py", "import os"), ("f/z.txt", mit)]
    files = spark.createDataFrame([(*r, "x", "y") for r in rows], "path string, text string, licence string, source string")
    found = L.file_licences(files).collect()
    assert len(found) == len(rows)
    got = {r.path: (r.licence, r.evidence, r.source) for r in found}
    assert got == {
        "LICENSE": ("MIT", "file", None), "a/b/COPYING.txt": ("GPL-3.0", "file", None), "a/b/e.py": ("Apache-2.0", "header", None),
        "a/x.py": ("MIT", "inherited", ""), "top.py": ("MIT", "inherited", ""), "": ("MIT", "inherited", ""), "a/b/c/d.py": ("GPL-3.0", "inherited", "a/b"),
        "f/note.txt": ("Apache-2.0", "header", None), "f/z.txt": ("MIT", "header", None), "f/g.py": ("MIT", "inherited", ""),
    }
    assert L.file_licences(files.limit(0)).count() == 0
    assert {r.licence for r in L.file_licences(files.where("path = 'a/x.py'")).collect()} == {None}


def test_whole_notices_decide_over_single_lines(spark):
    gnu = """# This {0} is free software; you can redistribute it and/or
# modify it under the terms of the GNU {1}General Public
# License as published by the Free Software Foundation; either
# version {2} of the License, or (at your option) any later version.
import os
x = os.getcwd()
"""
    bsd = "Copyright (c) 2020, Some Body\nAll rights reserved.\n\n" + L._BSD.partition("reserved. ")[2].replace(", ", ",\n")
    texts = {"BSD-3-Clause": bsd + "\n" + L._BSD_3 + "\n\n" + L._BSD_END, "BSD-2-Clause": bsd + "\n\n" + L._BSD_END, "GPL-2.0": gnu.format("program", "", 2), "GPL-3.0": gnu.format("program", "", 3),
             "LGPL-2.1": gnu.format("library", "Lesser ", 2.1), "AGPL-3.0": gnu.format("program", "Affero ", 3), "CC-BY-SA-4.0": "Text.\nLicensed under CC BY-SA 4.0."}
    files = spark.createDataFrame([(f"{k}/x.py", t) for k, t in texts.items()], "path string, text string")
    assert {r.path: r.licence for r in L.file_licences(files).collect()} == {f"{k}/x.py": k for k in texts}


def test_customary_lines(spark):
    texts = {"MIT": "# SPDX-License-Identifier: MIT\ncode", "Apache-2.0": "/* SPDX-License-Identifier: Apache-2.0 */", "GPL-3.0": "SPDX-License-Identifier: GPL-3.0-only\n", "ISC OR MIT": "-- SPDX-License-Identifier: ISC OR MIT\r\n",
             "MPL-2.0": "// This project is licensed under the Mozilla Public License 2.0 - see the LICENSE file for details.\ncode",
             "BSD-3-Clause": "// Copyright 2009 The Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.\n",
             "LicenseRef-Proprietary": "/* Copyright (c) 2010 Some Works. All rights reserved. */"}
    files = spark.createDataFrame([(f"{k}/x.py", t) for k, t in texts.items()], "path string, text string")
    assert {r.path: r.licence for r in L.file_licences(files).collect()} == {f"{k}/x.py": k for k in texts}
    # a copyright line does not take a file out of its project's licence
    both = files.union(spark.createDataFrame([("LicenseRef-Proprietary/LICENSE", "MIT LICENSE")], files.schema))
    assert {(r.licence, r.source) for r in L.file_licences(both).collect() if r.path.startswith("LicenseRef") and r.evidence != "file"} == {("MIT", "LicenseRef-Proprietary")}


def plain_licence(text):
    """The licence a stored file names, by the few wordings that such files use."""
    if tag := re.search("SPDX-License-Identifier: ([^*\r\n]*[^*\\s])", text or ""):
        return tag[1].replace("-only", "")
    for licence, name in L._NAMES:
        if re.search(rf"(?im)(?:licensed under the |^){re.escape(name)}(?:\.?\r?$| - see)", text or ""):
            return licence
    return L.GENERIC if "All rights reserved" in (text or "") else None


def test_query_over_stored_files(spark, sf001):
    files = {r.path: r.content for r in spark.read.parquet(f"{sf001}/source_files.parquet").collect()}
    passing = {p.rpartition("/")[0]: plain_licence(t) for p, t in files.items() if re.search(L.FILE_NAMES, p.rpartition("/")[2]) and plain_licence(t)}
    df = L.source_licences(spark, sf001)
    got = {r.path: r.licence for r in df.collect()}
    assert got.keys() == files.keys()
    for path, text in files.items():
        own, folder = plain_licence(text), path.rpartition("/")[0]
        if own is None or own == L.GENERIC and not re.search(L.FILE_NAMES, path.rpartition("/")[2]):
            while folder and folder not in passing:
                folder = folder.rpartition("/")[0]
            own = passing.get(folder, own)
        assert got[path] == own, (path, text)
    assert not re.search("Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString())
