"""Trained models: accuracy on held-out documents, and odd texts."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language, licences, quality

ODD = [(1, None), (2, ""), (3, " \n"), (4, "x" * 200_000), (5, "!!! ???"), (6, "7 7 7"), (7, "a")]


@pytest.fixture(scope="module")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("clash")).withColumn("lang", F.lit(None).cast("string"))


def test_quality_on_held_out_documents(spark, corpus):
    found = quality.quality_scores(spark, corpus).join(spark.read.parquet(f"{corpus}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert len(found) > 50 and (found["predicted"] == found["quality"]).mean() > 0.95


def test_quality_of_odd_texts_and_without_labels(spark, odd):
    model = quality.train(odd, spark.createDataFrame([], "doc_id long, quality int"))
    scores = [r[0] for r in odd.select(quality.scorer(model)("text")).collect()]
    assert scores == [0.5] * len(ODD)
    labels = spark.createDataFrame([(1, 0), (4, 1), (4, 1), (5, 0), (5, 1), (6, None), (None, 1)], "doc_id long, quality int")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.scorer(quality.train(odd, labels))("text")).collect())


def test_language_of_held_out_documents(spark, corpus):
    found = language.document_languages(spark, corpus).join(spark.read.parquet(f"{corpus}/documents.parquet"), "doc_id").filter("held_out").toPandas()
    assert len(found) > 100 and (found["lang_pred"] == found["lang"]).mean() > 0.97


def test_language_of_odd_texts(spark, odd):
    learnt = language.train(spark.createDataFrame([("the cat sat on the mat", "en"), ("der Hund und die Katze", "de"), (None, "fr")], "text string, lang string"))
    found = [r[0] for r in odd.select(language.identifier(learnt)("text")).collect()]
    assert [r["lang"] == "und" for r in found] == [True, True, True, False, True, True, False]
    nothing = language.train(odd)
    assert {r[0]["lang"] for r in odd.select(language.identifier(nothing)("text")).collect()} == {"und"}


def test_licences(spark):
    texts = ["Some words.\nReleased under the MIT License.\nMore of it.", "Licensed under the Apache License, Version 2.0", None, "",
             "We spoke of the weather and of work.", "This work is licensed under the GNU General Public License, version 3.",
             "the license plate of this car is missing"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit(1))
    model = licences.train(["It rained all day.", "They went to the market and came back."])
    found = licences.find_licences(docs.unionByName(docs.limit(1)), model)
    assert sorted((r.doc_id, r.paragraph_no, r.licence) for r in found.collect()) == [(0, 1, "mit"), (0, 1, "mit"), (1, 0, "apache"), (5, 0, "gpl")]


def test_notices_are_found_where_the_corpus_uses_their_words(spark):
    prose = ["The above is subject to the conditions of use and to notice.", "Permission to obtain a copy is granted to any person free of charge.",
             "Files in source and binary forms are provided with the software and its documentation.", "It rained all day, and they went to the market."]
    notices = [("mit", licences.NOTICES["mit"][2]), ("mit", licences.NOTICES["mit"][3]), ("bsd", licences.NOTICES["bsd"][1])]
    model = licences.train(prose * 20 + [n for _, n in notices])
    texts = [n for _, n in notices] + [f"{prose[3]} {prose[2]} {notices[2][1]}. {prose[0]}"] + prose
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(0, "mit"), (1, "mit"), (2, "bsd"), (3, "bsd")]
    assert model.bias != licences.train([]).bias  # the background that shares words with notices has a say


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""


def test_wrapped_paragraphs_tags_and_related_families(spark):
    gnu = "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version 3 of the License."
    texts = {MIT_TEXT: ["mit"] * 3, MIT_TEXT.replace("\n", " ").replace("  ", "\n"): ["mit"] * 3, gnu.format(""): ["gpl"], gnu.format("Lesser "): ["lgpl"], gnu.format("Affero "): ["agpl"],
             "// SPDX-License-Identifier: MIT": ["mit"], "# SPDX-License-Identifier: Apache-2.0\nimport this": ["apache"], "SPDX-License-Identifier: LGPL-3.0-or-later": ["lgpl"],
             "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": ["isc"],
             "This is free and unencumbered software released into the public domain.": ["unlicense"],
             "word " * 100_000 + "\nReleased under the MIT License": ["mit"], "The identifier of the license plate is hidden": []}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = licences.train(["It rained all day.", "They went to the market and came back."] * 50)
    found = licences.find_licences(docs, model).collect()
    assert {k: sorted(r.licence for r in found if r.doc_id == k) for k in range(len(texts))} == dict(enumerate(texts.values()))
    assert licences.find_licences(docs.limit(0), model).count() == 0
