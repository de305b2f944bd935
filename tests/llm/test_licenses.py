"""Licence statements against a plain search with the same rules, and in well-known notices."""

import re

from pyspark.sql import functions as F

from goldmart.llm.license_rules import KINDS, PHRASES, all_rules
from goldmart.llm.licenses import license_finds
from goldmart.llm.queries import license_statements


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(words, pattern):
    spaced = f" {' '.join(words)} "
    for m in re.finditer(f"(?<= )(?:{pattern})(?= )", spaced):
        start = spaced[: m.start()].count(" ") - 1
        yield start, start + m[0].count(" ") + 1


def expected_finds(words):
    rules = [rule for rules in all_rules().values() for rule in rules]
    found = [(*place, KINDS.index(kind) + 1, n, label) for n, (label, kind, p) in enumerate(rules) for place in places(words, p)]

    def covers(a, b):
        wider = a[0] <= b[0] and a[1] >= b[1] and a[2] <= b[2]
        return wider and (a[:2] != b[:2] or a[2:4] < b[2:4])

    return sorted((*f[:3], f[4]) for f in found if not any(covers(other, f) for other in found))


def finds(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("other")).coalesce(1)
    return {r["doc_id"]: r for r in license_finds(df).collect()}


def test_documents(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
        rows = license_statements(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            words = words_of(texts[r["doc_id"]])
            base = [(start, label) for phrase, label in PHRASES.items() for start, _ in places(words, phrase)]
            starts = [start for start, _ in base]
            assert tuple(r)[1:5] == (len(words), len(base), min(starts, default=None), max(starts, default=None))
            assert r["base_labels"] == ",".join(sorted({label for _, label in base}))
            found = expected_finds(words)
            assert r["labels"] == ",".join(sorted({label for _, label in base} | {f[3] for f in found}))
            assert (r["score"] > 0) == bool(found)


# The openings of public licence notices.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\")",
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "gpl-3.0-or-later": "// SPDX-License-Identifier: GPL-3.0-or-later",
    "lgpl-2.1": "GNU Lesser General Public License version 2.1",
    "bsd-3-clause": "Released under the 3-clause BSD license.",
    "cc-by-nc-sa-4.0": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}


def test_notices(spark):
    found = finds(spark, list(NOTICES.values()))
    for i, label in enumerate(NOTICES):
        assert label in {f["label"] for f in found[i]["finds"]}, (label, found[i])


def test_texts_of_all_kinds(spark):
    texts = [
        None, "", " \n", "MIT License MIT License", "the permit licensed mitigation", "GNU General\nPublic-License!",
        "许可 MIT license é", "mit license " * 30_000, "x" * 300_000, "Apache License, Version 2.0 and Apache License",
    ]
    found = finds(spark, texts)
    assert [found[i]["n_words"] for i in range(10)] == [0, 0, 0, 4, 4, 4, 4, 60_000, 1, 8]
    for i in (3, 4, 5, 6, 9):
        assert [tuple(f) for f in found[i]["finds"]] == expected_finds(words_of(texts[i]))
    assert [len(found[i]["phrases"]) for i in range(10)] == [0, 0, 0, 2, 0, 1, 1, 30_000, 0, 2]
    # A name within a name and its version is not a find of its own.
    assert [tuple(f) for f in found[9]["finds"]] == [(0, 5, 2, "apache-2.0"), (6, 8, 3, "apache")]
    df = spark.createDataFrame([(1, "cc by")] * 2, "doc_id long, text string")
    assert len(license_finds(df).collect()) == 2 and license_finds(df.limit(0)).count() == 0
