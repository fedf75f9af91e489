"""Find licence texts and notices by looking up canonical digests.

A text is brought to a canonical form that ignores case, punctuation, white
space, copyright lines and equivalent spellings, then its digest is joined with
those of known licences. Whole documents are looked up, and so is every
paragraph and line in them, since a notice often stands inside another text. A
licence of several paragraphs is found where all of them follow one another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.storage import write_scratch_table

#: Spellings that licence texts use for the same word.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization", "favour": "favor", "https": "http"}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_GNU = [(f"{short}-{v}", f"GNU {name} General Public License", v) for short, name, vs in
        (("GPL", "", "123"), ("LGPL", "Library", "2"), ("LGPL", "Lesser", ["2.1", "3"]), ("AGPL", "Affero", "3")) for v in vs]
_CC = [f"CC {kind} {v}.0" for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for v in "1234"]

#: Names of licences that a short notice may state, beside their identifiers.
NAMED = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    **{c.replace(" ", "-"): [c] for c in _CC},
    **{i: [f"{' '.join(n.split())}, version {v}", f"{' '.join(n.split())} v{v}"] for i, n, v in _GNU},
}
#: How notices introduce the name.
PHRASES = ["Licensed under {}", "Licensed under the {}", "Released under the {}", "Released under {}", "Distributed under the {}",
           "This work is licensed under {}", "This work is licensed under the {}", "{}"]
_CLAUSE_3 = """3. Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
_GNU_HEADER = """This {} is free software{} you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation; either version {}{} or (at your option) any later version."""
_APACHE = """under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"""
#: Notices that licences ask to put at the head of every file.
HEADERS = [
    ("Apache-2.0", f"Licensed {_APACHE}"),
    ("Apache-2.0", f"Licensed {_APACHE} http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("Apache-2.0", f"Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You {_APACHE}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *[(i, _GNU_HEADER.format(what, ":", " ".join(n.split()), v, of)) for i, n, v in _GNU for what in ("program", "library") for of in (" of the License,", ",")],
]

_TABLE = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b >= 128 or b == 10 else 32 for b in range(128)) + bytes(range(128, 256))
#: Punctuation beyond ASCII that word processors put into such texts.
_MARKS = [c.encode() for c in "\u00a0\u00a9\u00ab\u00bb\u2010\u2011\u2012\u2013\u2014\u2018\u2019\u201c\u201d\u2022\u2026"]
_SPELLED = re.compile(rb"\b(?:" + "|".join(SPELLINGS).encode() + rb")\b")
_COPYRIGHT = re.compile(rb"(?:all rights reserved|copyright\b.*|c (?:\d{4}\b).*)\Z")
#: Copyright lines that cannot be the middle of a wrapped sentence.
_DATED = re.compile(rb"(?:all rights reserved|(?:copyright )?c .*|copyright \d{4}\b.*)\Z")
_SPDX = b"spdx license identifier "
_SPDX_PARTS = re.compile(rb" (?:or(?! later)|and|with) ")


def canonical_lines(text: str) -> list[bytes]:
    """Each line in the form in which equal licences are equal; copyright lines are dropped."""
    data = text.encode("utf-8", "replace")
    if not data.isascii():
        for mark in _MARKS:
            data = data.replace(mark, b" ")
    data = _SPELLED.sub(lambda m: SPELLINGS[m[0].decode()].encode(), data.translate(_TABLE))
    lines = [b" ".join(line.split()) for line in data.split(b"\n")]
    return [
        line
        for before, line in zip([b"", *lines], lines, strict=False)
        if not line.startswith((b"c", b"a"))
        or not _COPYRIGHT.match(line)
        or not _DATED.match(line) and before and not _COPYRIGHT.match(before)
    ]


def units(text: str) -> Iterator[tuple[str, bytes]]:
    """The whole text, its paragraphs and its lines, each in canonical form."""
    lines = canonical_lines(text)
    yield "document", b" ".join(filter(None, lines))
    for filled, group in groupby(lines, bool):
        if filled:
            yield "paragraph", b" ".join(group)
    for line in filter(None, lines):
        if line.startswith(_SPDX):
            for part in _SPDX_PARTS.split(line.removeprefix(_SPDX)):
                yield "line", _SPDX + part
        else:
            yield "line", line


def digest(plain: bytes) -> bytes:
    return hashlib.sha256(plain).digest()


def _full_texts() -> Iterator[tuple[str, str]]:
    """Licences as published, also without their title, appendix or clause numbers."""
    for file in files("linkrank.llm").joinpath("licence_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        if name != "BSD-2-Clause":
            for body in (text, re.split(r"END OF TERMS AND CONDITIONS", text)[0]):
                paragraphs = re.split(r"\n\s*\n", body.strip())
                yield from ((name, "\n\n".join(paragraphs[start:])) for start in range(3))
            continue
        *clauses, disclaimer = text.strip().split("\n\n")
        bsd = [(name, [*clauses, disclaimer])]
        for holder in ("the copyright holder", "the University", "the author"):
            bsd.append(("BSD-3-Clause", [*clauses, _CLAUSE_3.format(holder), disclaimer]))
        for licence, parts in bsd:
            for plain in (parts, [re.sub(r"^\d\. ", "", part) for part in parts]):
                yield licence, "\n\n".join(plain)
                yield licence, "\n".join(plain)
                # Clauses without blank lines between them, as most copies have them.
                yield licence, "\n\n".join([plain[0], "\n".join(plain[1:-1]), plain[-1]])
                yield licence, "\n\n".join(["\n".join(plain[:-1]), plain[-1]])


def known_licences(spark: SparkSession) -> DataFrame:
    """Licence identifiers with the texts and notices that stand for them."""
    rows = [(i, f"{title}{text}") for i, text in (("MIT", _MIT), ("ISC", _ISC)) for title in ("", f"{i} License\n")]
    rows += [(i, text.replace("\n", "\n\n")) for i, text in rows]
    rows += [*_full_texts(), *HEADERS]
    rows += [(i, phrase.format(name)) for i, names in NAMED.items() for name in names for phrase in PHRASES]
    gnu = {f"{i}": i if "." in i else f"{i}.0" for i, _, _ in _GNU}
    rows += [(i, f"SPDX-License-Identifier: {gnu.get(i, i)}{end}") for i in NAMED for end in ("", "-only", "-or-later")[: 3 if i in gnu else 1]]
    return spark.createDataFrame(rows, "licence string, text string")


def _digests(rows: DataFrame, key: str, whole: bool) -> DataFrame:
    """Digest of every text, or of every unit of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [
                    (i, scope, place, digest(plain))
                    for i, text in enumerate(part.column("text"))
                    for place, (scope, plain) in enumerate(islice(units(text.as_py() or ""), 1 if whole else None))
                    if plain
                ]
                at, scopes, places, digests = zip(*found, strict=True) if found else ([], [], [], [])
                keys = part.column("key").take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(scopes, pa.string()), pa.array(places, pa.int64()), pa.array(digests, pa.binary())],
                    ["key", "scope", "place", "digest"],
                )

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(F.col(key).alias("key"), "text").mapInArrow(run, f"key {kind}, scope string, place long, digest binary")


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Every licence found: ``doc_id, licence, scope, n_found``.

    ``known`` has ``licence, text``; more licences are more rows. ``scope`` is
    ``document``, ``paragraph`` or ``line``: the unit whose entire text is the
    licence; or ``paragraphs``, several in a row that are the licence together.
    A text that counts as several units is reported for each. Null and
    empty texts hold none. If two licences share a text, the first by name counts.
    """
    table = _digests(known, "licence", True).groupBy("digest").agg(F.min("key").alias("licence"))
    # Every digest of interest, with the places that it has in licences of several paragraphs.
    texts = known.groupBy("text").agg(F.min("licence").alias("licence"))
    parts = _digests(texts.select(F.struct("licence", F.sha2("text", 256).alias("text_id")).alias("id"), "text"), "id", False)
    parts = parts.where("scope = 'paragraph'")
    sizes = parts.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    steps = parts.join(sizes, "key").groupBy("digest").agg(F.collect_list(F.struct("key", "place", "size")).alias("steps"))
    wanted = table.join(steps, "digest", "full")
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id").alias("id"), "text")
    found = write_scratch_table(_digests(rows, "id", False).join(F.broadcast(wanted), "digest"), "licence-digests")

    single = found.where("licence is not null").select("key.doc_id", "licence", "scope")
    runs = (
        found.where("scope = 'paragraph'")
        .select("key", "place", F.explode("steps").alias("step"))
        .groupBy("key", F.col("step.key").alias("text"), (F.col("place") - F.col("step.place")).alias("shift"))
        .agg(F.count(F.lit(1)).alias("held"), F.max("step.size").alias("size"), F.min("place").alias("start"), F.max("place").alias("end"))
        .where("held = size")
        .select("key", "text.licence", "start", "end")
    )
    # Variants of one licence overlap where it stands once.
    before = Window.partitionBy("key", "licence").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("reached", F.max("end").over(before)).where("reached is null or start > reached")
    several = runs.select("key.doc_id", "licence", F.lit("paragraphs").alias("scope"))
    return single.union(several).groupBy("doc_id", "licence", "scope").agg(F.count(F.lit(1)).alias("n_found"))
