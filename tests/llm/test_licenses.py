"""Licence texts and notices, whatever their case, punctuation, spelling and copyright lines."""

from __future__ import annotations

from jobsift.llm.licenses import KNOWN, find_licenses, known_licenses

MIT = KNOWN[0][1]


def test_variants_of_known_texts_are_found(spark):
    docs = [
        (1, "Copyright (c) 2021 A. Person\n\n" + MIT.upper().replace(",", " ;")),
        (2, MIT.replace("free of charge", "for a fee")),
        (3, "Some prose.\n  ** Released under the MIT LICENCE **\nMore prose.\nLicensed under CC BY-NC 4.0"),
        (4, "They said: released under the MIT License. Then more."),
        (5, None),
        (6, ""),
        (7, "..\n\n" * 5000),
        (3, "licensed under cc by-nc 4.0!"),
    ]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, license string")
    got = sorted((r.doc_id, r.license, r.notices) for r in find_licenses(table).collect() if r.doc_id != 3)
    assert got == [(1, "MIT", []), (2, None, []), (4, None, []), (5, None, []), (6, None, []), (7, None, [])]
    third = sorted((r.license or "", r.notices) for r in find_licenses(table).collect() if r.doc_id == 3)
    assert third == [("", ["CC-BY-NC-4.0", "MIT"]), ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"])]


def test_lines_that_name_a_holder_do_not_count(spark):
    # Holders made up for the test.
    lines = ["Copyright Jane Doe", "Copyright: 2020 X", "Portions copyright (c) 2020 X", "(c) X\nAll rights reserved.", "Copyright © 2020 X"]
    wrapped = MIT.replace("above copyright", "above\ncopyright").replace("OR COPYRIGHT", "OR\nCOPYRIGHT")
    docs = [(i, f"{line}\n\n{wrapped}") for i, line in enumerate(lines)]
    found = find_licenses(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, "MIT") for i in range(len(lines))]


def test_full_texts_and_notices_of_common_licenses(spark):
    full = {name: text for name, text in known_licenses() if len(text) > 1000}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"} <= set(full)
    docs = [*((name, text.upper()) for name, text in full.items()), ("notice", "Some prose.\nLicensed under the GPL v3.")]
    found = {r.doc_id: r for r in find_licenses(spark.createDataFrame(docs, "doc_id string, text string")).collect()}
    assert all(found[name].license == name for name in full)
    assert found["notice"].notices == ["GPL-3.0-only"]


def test_empty_tables_and_no_python_in_the_plan(spark):
    table = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    assert find_licenses(table.limit(0)).count() == 0
    known = spark.createDataFrame([], "license string, text string")
    found = find_licenses(table, known)
    assert found.first().license is None
    assert "Python" not in found._jdf.queryExecution().toString()
