"""Licence texts and notices in other spellings, and texts that are none."""

from tidewater.llm import licences


def test_spellings_of_known_licences(spark):
    mit = (licences.TEXT_FOLDER / "MIT.txt").read_text()
    rows = [
        (1, "Copyright (c) 2021 A. Person\r\n\r\n" + mit.upper().replace(", ", " , ")),
        (2, "Some words.\nReleased under the MIT licence!\nMore words."),
        (3, mit + " And one more condition."),
        (4, None),
        (5, "All rights reserved."),
        (6, "Licensed under CC BY-NC 4.0."),
        (7, "This speaks of the MIT License in passing."),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licence string")
    found = {r.doc_id: (r.whole_text, r.licences, r.n_lines) for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert found[1] == ("MIT", ["MIT"], 0)
    assert found[2] == (None, ["MIT"], 1)
    assert found[6] == ("CC-BY-NC-4.0", ["CC-BY-NC-4.0"], 1)
    assert all(found[k] == (None, [], 0) for k in (3, 4, 5, 7))


def test_texts_under_their_titles_and_usual_headers(spark):
    text = {path.stem: path.read_text() for path in licences.TEXT_FOLDER.glob("*.txt")}
    apache = text["Apache-2.0"]
    wholes = [(name, whole) for name, whole in text.items()] + [
        ("MIT", "MIT License\n\nCopyright (c) 2021 A. Person\n\n" + text["MIT"]),
        ("MIT", "# The MIT License (MIT)\n\n" + text["MIT"]),
        ("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2021, A. Person\nAll rights reserved.\n\n" + text["BSD-3-Clause"].replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
        ("Apache-2.0", apache.replace("Copyright [yyyy] [name of copyright owner]", "Copyright 2021 A. Person")),
        ("Apache-2.0", apache[: apache.index("APPENDIX")]),
        ("GPL-3.0", text["GPL-3.0"].split("\n", 3)[3]),
    ]
    lines = [
        ("Apache-2.0", '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'),
        ("BSD-3-Clause", "// SPDX-License-Identifier: BSD-3-Clause\nint x;"),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ]
    docs = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(wholes + lines)], "doc_id long, text string")
    found = {r.doc_id: r for r in licences.find_licences(docs, licences.known_licences(spark)).collect()}
    assert [found[k].whole_text for k in range(len(wholes))] == [name for name, _ in wholes]
    assert [found[len(wholes) + k].licences for k in range(len(lines))] == [[name] for name, _ in lines]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert licences.find_licences(none, licences.known_licences(spark)).collect() == []
    one = spark.createDataFrame([(1, "MIT")], "doc_id long, text string")
    assert [r.licences for r in licences.find_licences(one, licences.known_licences(spark).where("false")).collect()] == [[]]
