"""Finding licences by the digest of their canonical text.

Whole documents and whole lines are brought to a canonical form and joined by digest
with known licence texts and notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names that notices use for a licence.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"),
    "MIT": ("the MIT License", "MIT", "the terms of the MIT License"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the New BSD License"),
    "ISC": ("the ISC License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL 2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU General Public License v2", "GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU General Public License v3", "GPLv3"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "AGPLv3"),
    "CC-BY-4.0": ("CC BY 4.0", "the Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
}
OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This document is licensed under",
    "This text is licensed under",
    "This file is licensed under",
    "This project is licensed under",
    "This software is licensed under",
)
#: Whole texts of short licences, without their copyright lines, and the usual header of the Apache License.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
}
#: SHA-256 of the canonical form of longer licences, each the whole text as its steward publishes it.
DIGESTS = {
    "Apache-2.0": "f149b3d0417240cae3cfb4d477f14eea217660135608ff4aca949d496e1de8e6",
    "CC0-1.0": "bd0e52fb1af40ab9797ba72f1d627b83d449e9926f66d21c51209413ac988137",
    "GPL-2.0": "7d65f2dde3183c505b752e8b02e9144ed0b27b360f87143949a1ffd0fd221d07",
    "GPL-3.0": "65924a18bf6c6edc9a142d48220789ed764c82991f21d91606a07874552c2c25",
    "LGPL-3.0": "f0cae4b317f4f263dca8e79625f8d9c7618c87e0ca6665c79b0f1c12ac856938",
    "MPL-2.0": "bbdc25e5afce2d65cb5b3d1d6497d5c8b325448017cf7e905d4618e21f61d635",
}
#: Titles that may stand above a short licence.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License"),
}
#: Spellings that mean the same, in canonical form.
SAME = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "copyright holder s": "copyright holders",
    " licenced ": " licensed ",
    " v 2 ": " version 2 ",
    " v 3 ": " version 3 ",
    " v2 ": " version 2 ",
    " v3 ": " version 3 ",
}
#: A line that names a copyright holder, in canonical form.
HOLDER = r"^ (all rights reserved|(portions )?copyright( c)? .*[0-9]{4}.*|c [0-9]{4}.*) $"


def _one_spelling(text: Column) -> Column:
    for other, one in SAME.items():
        text = F.replace(text, F.lit(other), F.lit(one))
    return text


def canonical_lines(text: Column) -> Column:
    """The lines in lower case, with single spaces for punctuation, one spelling for equal words, no copyright lines."""

    def canonical(line: Column) -> Column:
        out = F.concat(F.lit(" "), F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
        return _one_spelling(F.replace(out, F.lit("  "), F.lit(" ")))

    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), canonical)
    return F.filter(lines, lambda line: (F.char_length(line) > 2) & ~line.rlike(HOLDER))


def _whole(lines: Column) -> Column:
    """The joined lines; spellings that a line end had broken become one here."""
    return _one_spelling(F.replace(F.array_join(lines, ""), F.lit("  "), F.lit(" ")))


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest`` and ``license`` of known texts: by default common notices and some whole licences."""
    if texts is None:
        texts = [(k, f"{opening} {name}") for k, names in NAMES.items() for name in names for opening in OPENINGS]
        texts += [(k, f"SPDX-License-Identifier: {k}") for k in NAMES] + list(TEXTS.items())
        texts += [(k, f"{title}\n{text}") for k, text in TEXTS.items() for title in TITLES.get(k, ())]
        longer = spark.createDataFrame(list(DIGESTS.items()), "license string, digest string")
    else:
        longer = spark.createDataFrame([], "license string, digest string")
    known = spark.createDataFrame(texts, "license string, text string")
    digest = F.sha2(_whole(canonical_lines(F.col("text"))), 256)
    return known.select("license", digest.alias("digest")).unionByName(longer).groupBy("digest").agg(F.min("license").alias("license"))


def find_licenses(df: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """Add ``license``, that of the whole text or null, and ``notices``, the sorted licences of its single lines.

    Only entire texts and entire lines match, so a mention of a licence in other prose does not. A
    null text has neither. Spark broadcasts ``known`` if its size allows it. Only
    digests and the other columns of ``df`` are shuffled.
    """
    others = [c for c in df.columns if c not in (text, "license", "notices")]
    lines = df.select(
        F.monotonically_increasing_id().alias("_row"), F.struct(F.lit(0).alias("_"), *others).alias("_rest"), canonical_lines(F.col(text)).alias("_lines")
    )
    units = F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), _whole(F.col("_lines")).alias("text"))),
        F.transform(F.array_distinct("_lines"), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text"))),
    )
    each = lines.select("_row", "_rest", F.explode(units).alias("unit"))
    each = each.select("_row", F.when(F.col("unit.whole"), F.col("_rest")).alias("_rest"), "unit.whole", F.sha2("unit.text", 256).alias("digest"))
    hits = each.join(known, "digest", "left").filter(F.col("whole") | F.col("license").isNotNull())
    return (
        hits.groupBy("_row")
        .agg(
            F.first("_rest", ignorenulls=True).alias("_rest"),
            F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
            F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
        )
        .select(*[F.col("_rest")[c].alias(c) for c in others], "license", "notices")
    )
