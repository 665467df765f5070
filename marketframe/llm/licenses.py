"""Licences of files: from notices in their text, or from the nearest directory that has one.

Header blocks and licence files are compared as a whole with known notices and licence texts
by the cosine of their sparse TF-IDF vectors, so small changes of wording don't matter and a
word counts for more the fewer notices hold it. Single sentences count where no block does,
and an SPDX identifier line before both. Files named as licence files give their directory a
licence; files without a notice of their own inherit from the nearest ancestor directory that
has one. All of it is DataFrame operations.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.session import materialize

_AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.'
_BSD = "Copyright (c) All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
_BSD_3 = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
_BSD_END = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.'


def _gnu(licence: str, name: str) -> list[tuple[str, str]]:
    """Short notice, grant, and whole header of a GNU licence."""
    version = licence.rpartition("-")[2].removesuffix(".0")
    grant = f"This program is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
    rest = f" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."
    return [(licence, f"Licensed under the {name}, version {version}"), (licence, grant), (licence, grant + rest)]


# Names of licences as notices write them, by SPDX identifier.
_NAMES = [
    ("AGPL-3.0", "GNU Affero General Public License v3"), ("Apache-2.0", "Apache License, Version 2.0"), ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"), ("GPL-2.0", "GNU General Public License v2"), ("GPL-3.0", "GNU General Public License v3"), ("ISC", "ISC License"),
    ("LGPL-2.1", "GNU Lesser General Public License v2.1"), ("LGPL-3.0", "GNU Lesser General Public License v3"), ("MIT", "MIT License"), ("MPL-2.0", "Mozilla Public License 2.0"),
]
# Customary wording of licence notices and whole licence texts, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "You may not use this file except in compliance with the License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "You can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    ("LicenseRef-Proprietary", "All rights reserved"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", _BSD + _BSD_3 + _BSD_END),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work and dedicated it to the public domain under CC0 1.0 Universal"),
    ("ISC", "Released under the ISC License"),
    ("ISC", 'Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.'),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. ' + _AS_IS),
    *_gnu("GPL-2.0", "GNU General Public License"),
    *_gnu("GPL-3.0", "GNU General Public License"),
    *_gnu("LGPL-2.1", "GNU Lesser General Public License"),
    *_gnu("LGPL-3.0", "GNU Lesser General Public License"),
    *_gnu("AGPL-3.0", "GNU Affero General Public License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    *[(k, wording.format(name)) for k, name in _NAMES for wording in ("{}", "These files are licensed under the {}.", "This project is licensed under the {} - see the LICENSE file for details.")],
    *[(f.stem, f.read_text("utf-8")) for f in sorted((Path(__file__).parent / "notices").glob("*.txt"))],
]
#: Reserves rights but grants none, so it yields to any other notice of a file.
GENERIC = "LicenseRef-Proprietary"
#: Each notice has one of these words; a sentence without any is none.
SIGNS = r"(?i)licen[cs]e|rights reserved|redistribution|permission (?:is|to)|public domain"
#: An identifier line, up to the end of the expression.
IDENTIFIER = r"SPDX-License-Identifier:[ \t]*((?:[A-Za-z0-9.+()-]+[ \t]*)*[A-Za-z0-9.+)])"
#: Names of files that hold the licence of their directory.
FILE_NAMES = r"(?i)^(un)?licen[cs]e|^copying|^notice"


def words(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}0-9]+(?:\.[0-9]+)*"), F.lit(0))


def notice_scores(sentences: DataFrame) -> DataFrame:
    """``sentence, licence, cosine`` of the best notice for each distinct ``sentence``.

    Document frequencies are counted over all given sentences and the notices. Of equally
    good notices the one whose licence comes first in the alphabet wins.
    """
    known = sentences.sparkSession.range(1).select(F.inline(F.array(*[F.struct(F.lit(k).alias("licence"), F.lit(t).alias("sentence")) for k, t in NOTICES])))
    every = sentences.select(F.lit(None).cast("string").alias("licence"), "sentence").unionByName(known).withColumn("key", F.sha2("sentence", 256))  # texts can be long
    terms = (every.select("licence", "key", F.explode(words(F.col("sentence"))).alias("word")).groupBy("licence", "key", "word").agg(F.count("*").alias("tf")))
    terms = materialize(terms)
    total = every.agg(F.count("*").alias("total"))
    rare = terms.groupBy("word").agg(F.count("*").alias("df")).withColumn("n", F.lit(total.first().total)).select("word", (1 + F.log((1 + F.col("n")) / (1 + F.col("df")))).alias("idf"))
    vectors = terms.join(rare, "word").withColumn("x", F.col("tf") * F.col("idf"))
    norms = vectors.groupBy("licence", "key").agg(F.sqrt(F.sum(F.col("x") ** 2)).alias("norm"))
    of = lambda rows, name: rows.where(F.col("licence").isNotNull()).select("licence", F.col("key").alias("notice"), *name)
    notices, ours = of(vectors, ["word", F.col("x").alias("y")]), vectors.where("licence is null").drop("licence", "tf", "idf")
    dots = ours.join(notices, "word").groupBy("key", "licence", "notice").agg(F.sum(F.col("x") * F.col("y")).alias("dot"))
    best = (dots.join(of(norms, [F.col("norm").alias("other")]), ["licence", "notice"]).join(norms.where("licence is null").drop("licence"), "key")
            .withColumn("cosine", F.round(F.col("dot") / F.col("norm") / F.col("other"), 9))
            .groupBy("key").agg(F.min(F.struct((-F.col("cosine")).alias("far"), "licence")).alias("best")))
    return sentences.withColumn("key", F.sha2("sentence", 256)).join(best, "key").select("sentence", "best.licence", (-F.col("best.far")).alias("cosine"))


def header_blocks(text: Column, share: float = 0.8) -> Column:
    """Runs of lines that consist mostly of words of notices; blank and copyright lines don't end a run."""
    vocabulary = sorted({w for _, t in NOTICES for w in re.findall(r"[^\W_]+(?:\.[0-9]+)*", t.lower())})
    kept = lambda line, known: (F.size(F.array_intersect(words(line), known)) >= share * F.size(F.array_distinct(words(line)))) | line.rlike("(?i)copyright")
    runs = lambda known: F.array_join(F.transform(F.split(text, "\n"), lambda line: F.when(kept(line, known), line).otherwise("\0")), "\n")
    # an array of one, so that the words of a text are looked up once and not once a line
    return F.split(F.transform(F.array(F.array_intersect(words(text), F.lit(vocabulary))), runs)[0], "\0")


def file_licences(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``path, licence, cosine, evidence, source`` for every row of ``path, text``.

    ``evidence`` is ``file`` for a licence file, ``header`` for a notice in another file,
    ``inherited`` for one that was found in the directory ``source`` or null if there is
    none. An SPDX identifier counts first, as it is written but for ``-only``. Other notices
    count from a cosine of ``least``, whole blocks before single sentences; of several such
    notices the best counts, of several licence files in a directory the one with the best
    notice, and in both the first in the alphabet on a tie. A mere reservation of rights
    counts only without any other notice, and outside licence files only where no directory
    has a licence. A null path is the empty one; rows that share a path are one file. Null
    and empty texts have no notice.
    """
    path = F.coalesce("path", F.lit("")).alias("path")
    tag = F.regexp_replace(F.regexp_extract("text", IDENTIFIER, 1), "-only", "")
    sentences = F.split("text", r"\n|(?<=[.!?;])\s+")
    units = F.concat(*[F.transform(parts, lambda x, n=n: F.struct(F.lit(n).alias("level"), F.trim(x).alias("sentence"))) for n, parts in enumerate((header_blocks(F.col("text")), sentences))])
    signed = files.where(F.col("text").rlike(SIGNS))
    spoken = materialize(signed.where(tag == "").select(path, F.inline(units)).where(F.col("sentence").rlike(SIGNS)))
    scores = notice_scores(spoken.select("sentence").distinct()).where(F.col("cosine") >= least)
    order = F.struct((F.col("licence") == GENERIC).alias("generic"), "level", (-F.col("cosine")).alias("far"), "licence")
    held = spoken.join(scores, "sentence").groupBy("path").agg(F.min(order).alias("best")).select("path", "best.licence", (-F.col("best.far")).alias("cosine"))
    tagged = signed.where(tag != "").groupBy(path).agg(F.min(tag).alias("licence")).withColumn("cosine", F.lit(1.0))
    named = F.regexp_extract("path", r"[^/]*$", 0).rlike(FILE_NAMES)
    best = F.min(F.struct((-F.col("cosine")).alias("far"), "licence")).alias("best")
    own = materialize(held.unionByName(tagged).groupBy("path").agg(best).select("path", "best.licence", (-F.col("best.far")).alias("cosine"), F.when(named, "file").otherwise("header").alias("evidence")))
    order = F.struct((-F.col("cosine")).alias("far"), "licence")

    above = lambda p: F.regexp_replace(p, r"/?[^/]*$", "")
    of_folder = own.where("evidence = 'file'").groupBy(above(F.col("path")).alias("source")).agg(F.min(order).alias("best"))
    folders = files.select(above(path).alias("folder")).distinct()
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("source")))
    # stored, so that its size is known: a small table is broadcast, and no large folder meets in one task
    nearest = materialize(folders.select("folder", F.inline(ancestors)).join(of_folder, "source").groupBy("folder")
                          .agg(F.max(F.struct("depth", "source", "best")).alias("near")).select("folder", "near.source", F.col("near.best").alias("passed")))
    found = files.select(path).join(own, "path", "left").withColumn("folder", above(F.col("path"))).join(nearest, "folder", "left")
    passed = F.col("passed").isNotNull() & (F.col("licence").isNull() | (F.col("licence") == GENERIC) & (F.col("evidence") == "header"))
    return found.select(
        "path",
        F.when(passed, F.col("passed.licence")).otherwise(F.col("licence")).alias("licence"),
        F.when(passed, -F.col("passed.far")).otherwise(F.col("cosine")).alias("cosine"),
        F.when(passed, "inherited").otherwise(F.col("evidence")).alias("evidence"),
        F.when(passed, F.col("source")).alias("source"),
    )


def source_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence that applies to each source file, from its own notice or from its directories."""
    files = spark.read.parquet(f"{tables}/source_files.parquet")
    return files.select("file_id", "path").join(file_licences(files.select("path", F.col("content").alias("text"))), "path").select("file_id", "path", "licence", "cosine", "evidence", "source")
