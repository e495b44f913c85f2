"""Licence scan: find paragraphs that state a licence and name its family.

A logistic regression over word n-grams scores every paragraph for each licence
family and for "unknown". It is trained on notice texts, and on background
paragraphs of the corpus, which also calibrate how sure a prediction must be. A
prediction counts once the paragraph shares enough word pairs with a notice of the
predicted family. Scoring is done with DataFrame functions alone."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import hash_sample
from ledgerline.sources import tables

# Common notices by family.
NOTICES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0-or-later",
             "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "apache": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0",
               "you may not use this file except in compliance with the License",
               "software distributed under the License is distributed on an AS IS basis, without warranties or conditions of any kind"],
    "bsd": ["Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "cc": ["Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0",
           "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "gpl": ["Licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-or-later", "This work is licensed under the GNU General Public License, version 2",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "isc": ["Licensed under the ISC License", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0-or-later",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT",
            "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "Licensed under the Mozilla Public License, version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain", "SPDX-License-Identifier: Unlicense",
                  "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary"],
}
BACKGROUND = 4_000  # paragraphs of the corpus the model is trained and calibrated on, about
WITHIN = 40  # background paragraphs that each notice is put into for training, about
FALSE_SHARE = 0.001  # of background paragraphs that may pass as a licence
SHARED_PAIRS = 0.5
LEAST_PAIRS = 3  # shared with a notice by background that is taken for one
BACKGROUND_CHARS = 2_000  # of a background paragraph that the model sees
NOT_WORD = "[^a-z0-9]+"
# A break within a paragraph: after 40 characters or more that end no sentence, and before text, which
# may follow the marks of a comment.
WRAPPED = r"(?<=[^\n]{40})(?<![.:;!?\s])[ \t\r]*\n[ \t]*(?:(?:#+|\*+|//+|;+|--)[ \t]*)?(?=[^\s#*/;-])"


def words_of(text: str) -> list[str]:
    return [w for w in re.split(NOT_WORD, text.lower()) if w]


def grams_of(words: list[str]) -> list[str]:
    """Distinct words and pairs of neighbouring words."""
    return list(dict.fromkeys([*words, *map(" ".join, zip(words, words[1:]))]))


@dataclass
class LicenceModel:
    """``weights``: for each n-gram, its weight by family, against the class unknown, which has 0.
    ``telling``: words of which every paragraph with a score of 0.5 or more has at least one."""

    families: list[str]
    weights: dict[str, list[float]]
    bias: list[float]
    telling: list[str]


def pairs_of(text: str) -> set[str]:
    return {g for g in grams_of(words_of(text)) if " " in g}


NOTICE_PAIRS = [pairs_of(n) for notices in NOTICES.values() for n in notices]


def reads_like_a_notice(paragraph: str) -> bool:
    """Whether it shares enough word pairs with a notice, and more than everyday English would."""
    own = pairs_of(paragraph)
    return any(len(own & pairs) >= max(LEAST_PAIRS, SHARED_PAIRS * min(len(own), len(pairs))) for pairs in NOTICE_PAIRS)


def train(background: list[str], steps: int = 300) -> LicenceModel:
    """Fit the regression on the notices, pieces of them, notices within other text, and
    background paragraphs. Its n-grams are all those of the notices."""
    families = sorted(NOTICES)
    # Background that reads like a notice would teach the model to overlook it.
    plain = [words_of(p) for p in background if not {"license", "licence", "licensed", "licenced"} & set(words_of(p)) and not reads_like_a_notice(p)]
    labelled = []
    for k, family in enumerate(families):
        for i, words in enumerate(map(words_of, NOTICES[family])):
            labelled += [(words, k)] * 4 + [(words[a:a + size], k) for size in (6, 10) for a in range(0, len(words) - size, 3)]
            labelled += [(words + around, k) for around in plain[i::max(1, len(plain) // WITHIN)]]
    vocabulary = sorted({g for notices in NOTICES.values() for n in notices for g in grams_of(words_of(n))})
    places = {g: i for i, g in enumerate(vocabulary)}
    labelled += [(words, len(families)) for words in plain] + [([], len(families))] * 20
    rows = np.zeros((len(labelled), len(vocabulary) + 1))
    rows[:, -1] = 1
    for i, (words, _) in enumerate(labelled):
        rows[i, [places[g] for g in grams_of(words) if g in places]] = 1
    classes = np.array([k for _, k in labelled])
    target = np.eye(len(families) + 1)[classes]
    share = 1 / np.bincount(classes, minlength=len(families) + 1)[classes]  # every class weighs the same
    step = 2 / np.linalg.norm(rows * np.sqrt(share)[:, None], 2)**2  # the longest that cannot overshoot
    weights = last = np.zeros((rows.shape[1], len(families) + 1))
    for k in range(steps):  # gradient steps with momentum
        ahead = weights + k / (k + 3) * (weights - last)
        last, weights = weights, ahead + step * (rows.T @ ((target - _softmax(rows @ ahead)) * share[:, None]) - 1e-4 * ahead)
    weights -= weights[:, -1:]
    # Calibration: shift the class unknown until the background that has any of the n-grams stays within its share.
    lead = (rows[(classes == len(families)) & (rows.sum(axis=1) > 1)] @ weights)[:, :-1].max(axis=1)
    weights[-1, :-1] -= max(0.0, float(np.quantile(lead, 1 - FALSE_SHARE))) if len(lead) else 0.0
    used = Counter(w for words in plain for w in set(words))
    return LicenceModel(families, {g: weights[i, :-1].round(6).tolist() for g, i in places.items()}, weights[-1, :-1].round(6).tolist(),
                        _telling_words(places, weights[:, :-1], used))


def _telling_words(places: dict[str, int], weights: np.ndarray, used: Counter) -> list[str]:
    """The words of the n-grams without the most used ones, as many as cannot lift any family
    above the class unknown, even all together. A pair counts with its less used word."""
    lift: dict[str, np.ndarray] = {}
    for gram, i in places.items():
        word = min(gram.split(), key=lambda w: used[w])
        lift[word] = lift.get(word, 0) + np.maximum(weights[i], 0)
    left, telling = -weights[-1] - 0.01, []
    for word in sorted(lift, key=lambda w: (-used[w], w)):
        if used[word] and (lift[word] < left).all():
            left = left - lift[word]
        else:
            telling.append(word)
    return telling


def _softmax(logits: np.ndarray) -> np.ndarray:
    scaled = np.exp(logits - logits.max(axis=1, keepdims=True))
    return scaled / scaled.sum(axis=1, keepdims=True)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), NOT_WORD), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                                       F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b)))


def background_paragraphs(docs: DataFrame, text: str = "text") -> list[str]:
    """About BACKGROUND different paragraphs, each the first of a document, taken by hash."""
    first = docs.select(F.left(F.substring_index(text, "\n", 1), F.lit(BACKGROUND_CHARS)).alias("line")).filter("line != ''")
    return [r["line"] for r in first.filter(hash_sample("line", docs.count(), BACKGROUND)).distinct().collect()]


def find_licences(docs: DataFrame, model: LicenceModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each paragraph that states a licence: id, its number in the text from 0, ``licence``,
    ``score`` (0 to 1), ``shared_pairs`` with the nearest notice, and the paragraph.

    Paragraphs end at line breaks, but for those that only wrap a paragraph's lines, which read as
    spaces. Null and empty texts have none; repeated rows give repeated finds. Where two families
    score the same, the later one by name counts."""
    weights = F.map_from_arrays(F.array(*map(F.lit, model.weights)), F.array(*(F.array(*map(F.lit, w)) for w in model.weights.values())))
    noted = sorted(set().union(*NOTICE_PAIRS))
    few = SHARED_PAIRS * F.lit(min(map(len, NOTICE_PAIRS)))
    may_match = lambda pairs: F.size(F.filter(pairs, lambda g: g.isin(noted))) >= F.least(few, SHARED_PAIRS * F.greatest(F.size(pairs), F.lit(1)))
    notices = F.array(*(F.array(*(F.array(*map(F.lit, sorted(pairs_of(n)))) for n in NOTICES[f])) for f in model.families))
    shared = lambda pairs, candidates: F.array_max(F.transform(candidates, lambda n: F.size(F.array_intersect(pairs, n))
                                                               / F.greatest(F.least(F.size(n), F.size(pairs)), F.lit(1))))
    matches = lambda pairs: may_match(pairs) & (shared(pairs, F.flatten(notices)) >= SHARED_PAIRS)
    telling = F.array(*map(F.lit, model.telling))
    # Each paragraph's words and pairs are passed on as bound values, so that they are made once.
    lines = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).filter(F.arrays_overlap(F.split(F.lower("text"), NOT_WORD), telling))
             .select("doc_id", F.posexplode(F.split(F.regexp_replace("text", WRAPPED, " "), "\n")).alias("paragraph_no", "paragraph"))
             .filter(F.arrays_overlap(F.split(F.lower("paragraph"), NOT_WORD), telling))
             .filter(F.exists(F.transform(F.array(_words(F.col("paragraph"))), _pairs), matches))
             .withColumn("words", _words(F.col("paragraph"))).withColumn("pairs", _pairs(F.col("words"))))
    known = F.filter(F.transform(F.concat(F.array_distinct("words"), "pairs"), lambda g: F.try_element_at(weights, g)), lambda w: w.isNotNull())
    logits = F.aggregate(known, F.array(*map(F.lit, model.bias)), lambda total, w: F.zip_with(total, w, lambda a, b: a + b))
    best = F.array_max(F.transform("logits", lambda x, i: F.struct(x.alias("logit"), i.alias("family"))))
    whole = F.aggregate("logits", F.lit(1.0), lambda total, x: total + F.exp(x))
    return (lines.withColumn("logits", logits).withColumn("best", best).withColumn("score", F.exp("best.logit") / whole)
            .filter("score >= 0.5").withColumn("shared_pairs", shared(F.col("pairs"), F.get(notices, F.col("best.family")))).filter(F.col("shared_pairs") >= SHARED_PAIRS)
            .select("doc_id", "paragraph_no", F.get(F.array(*map(F.lit, model.families)), F.col("best.family")).alias("licence"),
                    "score", "shared_pairs", "paragraph"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of the documents that states a licence."""
    docs = tables.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_licences(docs, train(background_paragraphs(docs)))
