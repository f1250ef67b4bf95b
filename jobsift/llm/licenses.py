"""Recognises licence texts and notices by the digest of their canonical form.

Canonical form: lower case, copyright lines left out, British spellings as American ones,
everything but letters and digits as one space. Only DataFrame functions are used.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.frames import col, settled
from jobsift.plans.tables import load

#: Spellings that licence texts use for one another.
SPELLINGS = {"licence": "license", "organisation": "organization", "authoris": "authoriz", "recognis": "recogniz", "non-commercial": "noncommercial", "http://": "https://"}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Licence texts and one-line notices, each with its SPDX name.
KNOWN = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
]

#: Names that notices call licences by.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPL v2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPL v3", "GPLv3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPL v3", "LGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
}
_OPENINGS = ["Licensed under the ", "Released under the ", "Distributed under the ", "This work is licensed under the ", "This project is licensed under the "]


def known_licenses() -> list[tuple[str, str]]:
    """All built-in texts and notices: those above, the full texts in `license_texts`, and notices by name."""
    texts = [(f.stem, f.read_text("utf-8")) for f in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    notices = [(spdx, opening + name) for spdx, names in NAMES.items() for name in names for opening in _OPENINGS]
    return [*KNOWN, *texts, *notices, *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES)]


_OWN_WORDS = "notices?|holders?|owners?|laws?|licenses?|statements?|permissions?|interests?|protection|infringement|and|or|on|in|of|to|is"
_OWNED = (
    r"(?m)^[^\p{L}\p{N}\n(©]*(?:(?:portions[ \t]+)?(?:\(c\)|©|copyright[ \t]*©|copyright\b(?![ \t]*(?:,|(?:" + _OWN_WORDS + r")\b))[^\p{L}\p{N}\n]*[\p{L}\p{N}]).*"
    r"|all rights reserved[^\p{L}\p{N}\n]*)$"
)


def canonical_lines(text: Column) -> Column:
    """Canonical form of a text, its line breaks kept."""
    lower = F.lower(text)
    for british, american in SPELLINGS.items():
        lower = F.replace(lower, F.lit(british), F.lit(american))
    # A line that begins with a copyright sign or word and names a year or a holder, not a licence's own sentence about copyright.
    owned = F.regexp_replace(lower, _OWNED, "")
    return F.regexp_replace(owned, r"[^\p{L}\p{N}\n]+", " ")


def _digest(text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(text, r"\s+", " ")), 256)


def find_licenses(docs: DataFrame, known: DataFrame | None = None, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, canonical digest of the whole text, the licence it is, and notices among its lines.

    `known` has columns license and text; the built-in texts are used without it. `license` is null
    unless the whole text is a known one (the first name, if several have it); `notices` has the
    sorted licences named by lines that are known notices as a whole. Null and empty texts match
    nothing. Repeated rows get a row each. Only id and text are read.
    """
    known = docs.sparkSession.createDataFrame(known_licenses(), "license string, text string") if known is None else known
    lines = known.select("license", canonical_lines(F.col("text")).alias("text"))
    digests = settled(lines.select("license", _digest(F.col("text")).alias("digest"), F.length("text").alias("size")).where("size > 0").groupBy("digest").agg(F.min("license").alias("license"), F.max("size").alias("size")))
    longest = digests.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
    own = docs.select(col(key).alias("id"), canonical_lines(col(text)).alias("text"))
    short = F.filter(F.split("text", "\n"), lambda x: (F.length(x) > 1) & (F.length(x) <= longest + 2))
    rows = settled(own.select("id", _digest(F.col("text")).alias("digest"), F.transform(short, _digest).alias("lines")).withColumn("row", F.monotonically_increasing_id()))
    names = digests.select("digest", "license")
    notices = rows.select("row", F.explode("lines").alias("digest")).join(names, "digest").groupBy("row").agg(F.array_sort(F.collect_set("license")).alias("notices"))
    none = F.array().cast("array<string>")
    return rows.join(names, "digest", "left").join(notices, "row", "left").select(F.col("id").alias(key), "digest", "license", F.coalesce("notices", none).alias("notices"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether it is a licence text, and which licence notices it carries."""
    return find_licenses(load(spark, tables_dir, "documents"))
