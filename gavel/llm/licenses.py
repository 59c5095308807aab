"""Find known licences in documents by looking up canonical digests.

A text is brought to a canonical form (lower case, no punctuation, no copyright lines, one spelling
for equivalent words, single spaces) and hashed. The whole text, each of its paragraphs and each of
its lines are hash-joined to the digests of known licence texts and notices. So is, from every line that
opens like a known text of some length, as much text as the known one has. A licence is thus found both
as a file of its own and inside a longer document, however many paragraphs it has.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_ASF_HEADER = """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See
the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses
this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with""" + _APACHE_HEADER.split("compliance with", 1)[1]

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_BSD_CLAUSES = ("""Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.""", """Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution.""",
                """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.""")

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT {} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED
OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd(clauses: int) -> tuple[str, ...]:
    """The licence with so many clauses, in its usual spellings: numbered or not, with and without title."""
    grant = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
             "the following conditions are met:")
    return tuple("\n".join([title, rights, grant, *(f"{i if numbered else '*'} {c}" for i, c in enumerate(_BSD_CLAUSES[:clauses], 1)),
                            _BSD_DISCLAIMER.format(holder)])
                 for title in ("", f"BSD {clauses}-Clause License") for rights in ("", "All rights reserved.")
                 for numbered in (True, False) for holder in ("HOLDER", "OWNER"))


def _stored(license_id: str) -> tuple[str, ...]:
    """A complete licence text, also without what follows its terms, and its terms alone."""
    text = resources.files("gavel.llm").joinpath("license_texts", f"{license_id}.txt").read_text("utf-8")
    terms = re.search(r"^[^\n]*\bTERMS AND CONDITIONS\b.*?^ *END OF TERMS AND CONDITIONS", text, re.DOTALL | re.MULTILINE)
    return (text, text[:terms.end()], text[:terms.end()].rsplit("\n", 1)[0], terms[0].rsplit("\n", 1)[0]) if terms else (text,)


# Known texts by SPDX identifier: complete licences, standard file headers and one-line notices.
KNOWN_LICENSES: dict[str, tuple[str, ...]] = {
    "MIT": (_MIT_GRANT, "The MIT License (MIT)\n" + _MIT_GRANT, "MIT License\n" + _MIT_GRANT, "The MIT License\n" + _MIT_GRANT,
            "Released under the MIT License.", "Licensed under the MIT License.",
            "This project is licensed under the MIT License."),
    "ISC": (_ISC_GRANT + "\n\n" + _ISC_DISCLAIMER, "ISC License\n" + _ISC_GRANT + "\n\n" + _ISC_DISCLAIMER,
            "Licensed under the ISC License."),
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
             "is hereby granted.\n\n" + _ISC_DISCLAIMER,),
    "Apache-2.0": (*_stored("Apache-2.0"), _APACHE_HEADER, _ASF_HEADER, "Licensed under the Apache License, Version 2.0.",
                   "Released under the Apache License, Version 2.0."),
    "GPL-3.0-only": (*_stored("GPL-3.0-only"), "This work is licensed under the GNU General Public License, version 3.",
                     "Licensed under the GNU General Public License, version 3."),
    "GPL-2.0-only": (*_stored("GPL-2.0-only"), "This work is licensed under the GNU General Public License, version 2.",
                     "Licensed under the GNU General Public License, version 2."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    "BSD-2-Clause": _bsd(2),
    "BSD-3-Clause": (*_stored("BSD-3-Clause"), *_bsd(3)),
    "MPL-2.0": (*_stored("MPL-2.0"), _MPL_HEADER),
} | {name: _stored(name) for name in ("GPL-1.0-only", "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-1.1",
                                      "GFDL-1.2-only", "GFDL-1.3-only", "CC0-1.0", "Artistic-1.0-Perl")}

# Known texts of at least so many words are also looked up across paragraphs, from lines with the same first words.
LONG_TEXT = 25
OPENING = r"^(?:\S+\s+){3}\S+"

# Spellings that licence guidelines treat as the same word, matched on lower-case text.
EQUIVALENT_SPELLINGS: dict[str, str] = {
    "licence": "license",
    "noncommercial": "non commercial",
    "non-infringement": "noninfringement",
    "sub-license": "sublicense",
    "https": "http",
    "&": " and ",
}


def canonical_text(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, one spelling a word; line feeds stay.

    Every line has single spaces between its words and none around them.
    """
    out = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n©]*(?:copyright\b(?! notice| holder)|\(c\)|©)[^\n]*$", "")
    for spelling, usual in EQUIVALENT_SPELLINGS.items():
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(out, r"(?m)^ | $", "")


def _joined(block: Column) -> Column:
    return F.trim(F.regexp_replace(block, r"\n+", " "))


def text_digest(text: Column) -> Column:
    """The digest under which a whole text is looked up."""
    return F.sha2(_joined(canonical_text(text)), 256)


def known_digests(spark: SparkSession, known: Mapping[str, tuple[str, ...]] = KNOWN_LICENSES) -> DataFrame:
    """One row ``(digest, license_id, opening, length)`` for each different canonical text of ``known``.

    ``opening`` has the first words of a long text and ``length`` its characters; they are NULL for notices.
    """
    rows = [(license_id, text) for license_id, texts in known.items() for text in texts]
    frame = spark.createDataFrame(rows, "license_id string, text string").withColumn("_text", _joined(canonical_text(F.col("text"))))
    long = F.size(F.split("_text", " ")) >= LONG_TEXT
    return frame.select(F.sha2("_text", 256).alias("digest"), "license_id", F.when(long, F.regexp_extract("_text", OPENING, 0)).alias("opening"),
                        F.when(long, F.length("_text")).alias("length")).distinct()


def _run_digests(text: Column, joined: Column, digests: DataFrame) -> Column:
    """Digests of the parts of a canonical text that open like a long known text and are as long."""
    lengths = defaultdict(list)
    for row in digests.where("length IS NOT NULL").select("opening", "length").distinct().collect():
        lengths[row["opening"]].append(row["length"])
    none = F.array().cast("array<string>")
    if not lengths:
        return none
    openings = sorted(lengths)
    opens = "(?m)^(?:" + "|".join(o.replace(" ", r"\s+") for o in openings) + r")(?=\s|$)"
    known = F.map_from_arrays(F.array(*map(F.lit, openings)), F.array(*[F.array(*map(F.lit, sorted(lengths[o]))) for o in openings]))
    # Joined lines keep their order and length, except that several line feeds become one space.
    parts = F.transform(F.split(F.ltrim(F.regexp_replace(text, r"^\n+", "")), f"(?={opens})"), lambda part: F.regexp_replace(part, r"\n+", " "))

    def add(done: Column, part: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(1))
        return F.array_append(done, F.struct(start.alias("start"), (start + F.length(part)).alias("end"),
                                             F.try_element_at(known, F.regexp_extract(part, OPENING, 0)).alias("lengths")))

    places = F.aggregate(parts, F.array().cast("array<struct<start: int, end: int, lengths: array<int>>>"), add)
    found = F.transform(F.filter(places, lambda p: p["lengths"].isNotNull()), lambda p: F.transform(
        F.filter(p["lengths"], lambda n: (p["start"] + n == F.length(joined) + 1) | (F.substring(joined, p["start"] + n, F.lit(1)) == " ")),
        lambda n: F.sha2(F.substring(joined, p["start"], n), 256)))
    return F.when(F.regexp_like(text, F.lit(opens)), F.flatten(found)).otherwise(none)


def find_licenses(docs: DataFrame, digests: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences of each document: ``key, text_digest, text_license, licenses, is_license_file``.

    ``text_digest`` is the digest of the whole canonical text, ``text_license`` the licence it equals
    (NULL if none), and ``licenses`` the sorted identifiers of all licences found as the whole text, a
    paragraph, a line or, if they are long, from the start of a line on. A NULL or empty text has the digest of the empty text and no licences. Rows
    that repeat a key are read as one document: their licences are pooled and the smallest digest is
    shown. Other columns are ignored. ``digests`` comes from
    ``known_digests`` and is joined as it is; its size decides how.
    """
    canonical = docs.select(F.col(key).alias("_key"), canonical_text(F.coalesce(F.col(text), F.lit(""))).alias("_text"))
    whole = canonical.withColumn("_joined", _joined(F.col("_text"))).withColumn("_whole", F.sha2("_joined", 256))
    blocks = F.flatten(F.array(F.split("_text", "\n"), F.transform(F.split("_text", r"\n{2,}"), _joined)))
    units = whole.select("_key", "_whole", F.explode(F.array_distinct(F.concat(
        F.array("_whole"), F.transform(F.filter(blocks, lambda b: b != ""), lambda b: F.sha2(b, 256)),
        _run_digests(F.col("_text"), F.col("_joined"), digests)))).alias("_digest"))
    known = digests.select(F.col("digest").alias("_digest"), F.col("license_id").alias("_license"))
    found = units.join(known, "_digest", "left")
    return (found.groupBy("_key")
            .agg(F.min("_whole").alias("text_digest"),
                 F.min(F.when(F.col("_digest") == F.col("_whole"), F.col("_license"))).alias("text_license"),
                 F.sort_array(F.collect_set("_license")).alias("licenses"))
            .select(F.col("_key").alias(key), "text_digest", "text_license", "licenses",
                    F.col("text_license").isNotNull().alias("is_license_file")))
