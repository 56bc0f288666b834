"""Licence statements in documents, by a trained passage classifier that templates confirm.

A paragraph is a run of lines with words. Its passages are its single lines and overlapping windows
of its words, so that wrapped notices and those inside longer text are read whole. A passage's words
and word pairs, hashed, are the sparse features of a multinomial logistic regression with one class
for each licence family and one for all other text. The
classifier learns from the templates below, cut and mixed with corpus words, and from ordinary
passages of the corpus. A held-out part of these examples calibrates its probabilities. A
statement of another licence, one that it is not sure about, or one that shares too few word pairs
with the family's templates, is reported as unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import MARKS, mix, slices, words
from tidewater.session import load

#: Usual wordings of each family's notice: headings, headers, permission texts and SPDX lines.
TEMPLATES = {
    "apache": ("Licensed under the Apache License, Version 2.0.",
               "Apache License Version 2.0, January 2004",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License.",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an \"AS IS\" BASIS.",
               "SPDX-License-Identifier: Apache-2.0"),
    "bsd": ("Released under the BSD License.",
            "BSD 3-Clause License", "BSD 2-Clause License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met.",
            "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    "cc": ("Licensed under CC BY 4.0.", "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.",
           "This work is licensed under a Creative Commons Attribution 4.0 International License.",
           "SPDX-License-Identifier: CC-BY-4.0"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.",
            "GNU General Public License Version 3, 29 June 2007",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation.",
            "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: GPL-2.0-only"),
    "mit": ("Released under the MIT License.", "Licensed under the MIT License.", "The MIT License (MIT)", "MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction.",
            "SPDX-License-Identifier: MIT"),
    "lgpl": ("Licensed under the GNU Lesser General Public License, version 3.",
             "GNU Lesser General Public License Version 2.1, February 1999",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation.",
             "SPDX-License-Identifier: LGPL-2.1-or-later"),
    "agpl": ("Licensed under the GNU Affero General Public License, version 3.",
             "GNU Affero General Public License Version 3, 19 November 2007",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation.",
             "SPDX-License-Identifier: AGPL-3.0-or-later"),
    "mpl": ("Licensed under the Mozilla Public License, version 2.0.",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
            "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
            "SPDX-License-Identifier: MPL-2.0"),
    "epl": ("Licensed under the Eclipse Public License, version 2.0.",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
            "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
            "SPDX-License-Identifier: EPL-2.0"),
    "isc": ("Released under the ISC License.", "ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.",
            "SPDX-License-Identifier: ISC"),
    "unlicense": ("Released under the Unlicense.",
                  "This is free and unencumbered software released into the public domain.",
                  "SPDX-License-Identifier: Unlicense"),
    "cc0": ("Released under CC0 1.0.", "CC0 1.0 Universal",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
            "work.",
            "SPDX-License-Identifier: CC0-1.0"),
    "boost": ("Distributed under the Boost Software License, Version 1.0.",
              "Boost Software License - Version 1.0 - August 17th, 2003",
              "SPDX-License-Identifier: BSL-1.0"),
    # Notices of other licences, for those that have no family here.
    "unknown": ("Licensed under the Artistic License 2.0.", "Released under the zlib License.",
                "Licensed under the European Union Public Licence, version 1.2.",
                "This font software is licensed under the SIL Open Font License, Version 1.1.",
                "The contents of this file are subject to the terms of the Common Development and Distribution License.",
                "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
                "to alter it and redistribute it freely, subject to the following restrictions.",
                "This software is proprietary and may not be copied, modified or distributed without a written license.",
                "Licensed under the terms of the license agreement that comes with this software.",
                "SPDX-License-Identifier: Zlib", "SPDX-License-Identifier: Artistic-2.0", "SPDX-License-Identifier: OFL-1.1"),
}
#: Ordinary sentences in the words of licences, which give no rights to a text.
MENTIONS = ("He lost his driving license after the accident.", "The city issued a new license to the restaurant last week.",
            "She asked for permission to use the library on Sunday.", "A license from the general public works office is required.",
            "The court ruled that the copyright had expired.", "Fishing without a license is punished with a fine.",
            "You need a software license for every computer in the office.", "The terms of the contract were made public.",
            "Conditions on the road are met with caution.", "The foundation published a free guide to the city.",
            "The software was distributed to all schools.", "Students at MIT built the first version in 1998.")
FAMILIES = ("none", *TEMPLATES)
#: Ordinary passages that the classifier learns from, at most, and the examples made of each notice.
SAMPLE_PASSAGES = 4000
EXAMPLES = 40
FEATURE_BITS = 16
LEAST_PROBABILITY = 0.8
LEAST_SHARED = 0.5
#: Words in a window; the next one begins a third of that later.
WINDOWS = (12, 24, 48)


def _features(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and word pairs of each paragraph, one after another; the paragraph of each; pairs or not."""
    hashes, offsets = words(paragraphs, MARKS)
    owner = np.repeat(np.arange(len(paragraphs)), np.diff(offsets))
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = mix(hashes[inner] + hashes[inner + 1] * np.uint64(3))
    return (np.concatenate([hashes, pairs]), np.concatenate([owner, owner[inner]]),
            np.arange(len(hashes) + len(inner)) >= len(hashes))


def _slots(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight row of every feature, the paragraph of each, and the root of every paragraph's number of features."""
    hashes, owner, _ = _features(paragraphs)
    return ((hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), owner,
            np.sqrt(np.maximum(1, np.bincount(owner, minlength=len(paragraphs)))))


def _logits(slot: np.ndarray, owner: np.ndarray, count: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scaled sum of the weights of each paragraph's features for each class; the last row of `weights` is the intercept."""
    sums = [np.bincount(owner, own[slot], len(count)) / count for own in np.ascontiguousarray(weights.T)]
    return np.stack(sums, 1) + weights[-1]


def _probabilities(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def _examples(ordinary: list[str], seed: int = 5) -> tuple[pa.Array, np.ndarray]:
    """Ordinary passages, and notices and mentions whole, cut at either end and set among ordinary words."""
    rng = np.random.default_rng(seed)
    texts, classes = list(ordinary), [0] * len(ordinary)
    pool = " ".join(ordinary).split() or ["text"]
    for family, notices in {"none": MENTIONS, **TEMPLATES}.items():
        for notice in notices:
            parts = notice.split()
            for _ in range(EXAMPLES):
                cut = int(rng.integers(0, max(1, len(parts) // 5) + 1))
                kept = parts[cut:] if rng.random() < 0.5 else parts[:len(parts) - cut]
                around = [pool[k] for k in rng.integers(0, len(pool), int(rng.integers(0, 6)))]
                texts.append(" ".join([*around[:2], *kept, *around[2:]]))
                classes.append(FAMILIES.index(family))
    order = rng.permutation(len(texts))
    return pa.array([texts[k] for k in order], pa.string()), np.array(classes)[order]


def train_classifier(ordinary: list[str], rounds: int = 30, batches: int = 8, decay: float = 1e-4) -> np.ndarray:
    """Weights for each hashed feature and class, scaled so that probabilities are right on held-out examples."""
    texts, classes = _examples(ordinary)
    held = len(texts) // 5
    wanted = np.eye(len(FAMILIES))[classes]
    parts = []
    for a, b in pairwise(np.linspace(held, len(texts), batches + 1).astype(int).tolist()):
        features = _slots(texts[a:b])
        parts.append((features, wanted[a:b], *np.unique(features[0], return_inverse=True)))
    weights = np.zeros(((1 << FEATURE_BITS) + 1, len(FAMILIES)))
    squares = np.full(weights.shape, 1e-8)
    for (slot, owner, count), right, used, place in parts * rounds:
        wrong = (_probabilities(_logits(slot, owner, count, weights)) - right) / len(right)
        slope = np.stack([np.bincount(place, own[owner], len(used)) for own in (wrong / count[:, None]).T], 1)
        for rows, change in ((used, slope + decay * weights[used]), (len(weights) - 1, wrong.sum(0))):
            squares[rows] += change**2
            weights[rows] -= 0.5 * change / np.sqrt(squares[rows])
    logits = _logits(*_slots(texts[:held]), weights)
    scales = np.geomspace(0.1, 10, 41)
    loss = [-np.log(_probabilities(s * logits)[np.arange(held), classes[:held]] + 1e-12).mean() for s in scales]
    return weights * scales[int(np.argmin(loss))]


def _passages(hashes: np.ndarray, offsets: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every line with words and of the windows of every paragraph.

    Line k has the words from offset k to offset k + 1; `begins` are the first lines of the texts.
    """
    full = np.diff(offsets) > 0
    fresh = full.copy()
    fresh[1:] &= ~full[:-1]
    firsts = begins[begins < len(full)]
    fresh[firsts] = full[firsts]
    first = offsets[:-1][fresh]
    end = np.append(first[1:], len(hashes))[:len(first)]
    starts, ends = [offsets[:-1][full]], [offsets[1:][full]]
    for width in WINDOWS:
        step = width // 3
        n = 1 + np.maximum(0, -(-(end - first - width) // step))
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        starts.append(np.repeat(first, n) + place * step)
        ends.append(np.minimum(starts[-1] + width, np.repeat(end, n)))
    return np.concatenate(starts), np.concatenate(ends)


def _passage_logits(hashes: np.ndarray, pairs: np.ndarray, start: np.ndarray, end: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What `_logits` gives for each passage, from running sums over all words and pairs."""
    shift = np.uint64(64 - FEATURE_BITS)
    word, pair = (hashes >> shift).astype(np.int64), (pairs >> shift).astype(np.int64)
    count = np.sqrt(2 * (end - start) - 1)
    out = np.empty((len(start), weights.shape[1]))
    for c in range(weights.shape[1]):
        own = np.ascontiguousarray(weights[:, c])
        by_word, by_pair = (np.concatenate([[0.0], np.cumsum(own[slot])]) for slot in (word, pair))
        out[:, c] = (by_word[end] - by_word[start] + by_pair[end - 1] - by_pair[start]) / count + own[-1]
    return out


@lru_cache
def _template_pairs() -> list[tuple[int, np.ndarray]]:
    """Class and different word pairs of every template."""
    found = []
    for c, family in enumerate(FAMILIES[1:], 1):
        for notice in TEMPLATES[family]:
            hashes, _, pair = _features(pa.array([notice]))
            found.append((c, np.unique(hashes[pair])))
    return found


def _shared(pairs: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Largest share of a template's word pairs that a passage holds, for each passage and class."""
    size = end - start - 1
    owner = np.repeat(np.arange(len(start)), size)
    held = pairs[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(start, size)]
    best = np.zeros((len(start), len(FAMILIES)))
    for c, own in _template_pairs():
        place = np.minimum(np.searchsorted(own, held), len(own) - 1)
        hit = own[place] == held
        found = np.unique(owner[hit] * len(own) + place[hit]) // len(own)
        best[:, c] = np.maximum(best[:, c], np.bincount(found, minlength=len(start)) / len(own))
    return best


def _statements(hashes: np.ndarray, offsets: np.ndarray, begins: np.ndarray, weights: np.ndarray) -> list[tuple]:
    """(line, family, probability, shared) of the passages that read like a licence, in the order of lines.

    Of passages that overlap the one counts that is sure, shares most with a template and is shortest.
    """
    if not len(hashes):
        return []
    pairs = mix(hashes[:-1] + hashes[1:] * np.uint64(3))
    start, end = _passages(hashes, offsets, begins)
    chance = _probabilities(_passage_logits(hashes, pairs, start, end, weights))
    likely = np.flatnonzero(chance[:, 0] < 0.5)
    start, end, chance = start[likely], end[likely], chance[likely]
    shared = _shared(pairs, start, end)
    family = chance[:, 1:].argmax(1) + 1
    rows = np.arange(len(likely))
    probability, own = chance[rows, family], shared[rows, family]
    sure = (probability >= LEAST_PROBABILITY) & (own >= LEAST_SHARED)
    taken, found = np.zeros(len(hashes), bool), []
    for k in np.lexsort((start, end - start, -own, ~sure)).tolist():
        if (sure[k] or shared[k].max() > 0) and not taken[start[k]:end[k]].any():
            taken[start[k]:end[k]] = True
            line = int(np.searchsorted(offsets, start[k], "right")) - 1
            found.append((line, FAMILIES[family[k]] if sure[k] else "unknown", float(probability[k]), float(own[k])))
    return sorted(found)


def license_statements(docs: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """`docs` without the text, with `licenses`: an array of (line, family, probability, shared).

    line is where the passage begins that shows the notice. family is one of the template families, or
    unknown where it reads like another licence, the classifier is less sure than LEAST_PROBABILITY or
    the templates share less than LEAST_SHARED of their word pairs. Every paragraph of every text is read. Null and empty texts
    have an empty array. Repeated rows stay; a column named `licenses` is replaced. Nothing is shuffled.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    carried = [c for c in docs.columns if c not in (text, "licenses")]
    found = "array<struct<line:bigint,family:string,probability:double,shared:double>>"
    schema = docs.select(*carried, F.lit(None).cast(found).alias("licenses")).schema
    kind = pa.list_(pa.struct([("line", pa.int64()), ("family", pa.string()), ("probability", pa.float64()),
                               ("shared", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                split = [(value.as_py() or "").split("\n") for value in part[text]]
                start = np.concatenate([[0], np.cumsum(list(map(len, split)))])
                hashes, offsets = words(pa.array([line for lines in split for line in lines], pa.string()), MARKS)
                out: list[list[dict]] = [[] for _ in split]
                for line, family, probability, shared in _statements(hashes, offsets, start[:-1], sent.value):
                    owner = int(np.searchsorted(start, line, "right")) - 1
                    out[owner].append({"line": line - int(start[owner]), "family": family, "probability": probability,
                                       "shared": shared})
                yield pa.RecordBatch.from_arrays([*(part[c] for c in carried), pa.array(out, kind)],
                                                 names=[*carried, "licenses"])

    return docs.select(*carried, text).mapInArrow(scan, schema)


def ordinary_passages(docs: DataFrame, most: int = SAMPLE_PASSAGES, text: str = "text") -> list[str]:
    """At most `most` passages of corpus lines without the words of licences, as examples of other text.

    All lines of all documents are dealt by hash into `most` lots, and one line is drawn from each, so
    neither order nor partitions matter and only the drawn ones reach the driver. Of a line longer than
    the widest window the classifier learns one window, as it reads no longer ones.
    """
    notice = "(?i)licen[sc]e|copyright|permission|redistribut|creative commons|public domain|cc0"
    lines = docs.select(F.explode(F.split(text, "\n")).alias("line")).where(r"line rlike '\\S'").where(~F.col("line").rlike(notice))
    parts, widest = F.split(F.trim("line"), r"\s+"), WINDOWS[-1]
    start = F.pmod(F.xxhash64("line"), F.greatest(F.lit(1), F.size(parts) - widest + 1)).cast("int") + 1
    ticket = F.struct(F.xxhash64(F.lit(1), "line").alias("draw"), F.array_join(F.slice(parts, start, widest), " ").alias("passage"))
    drawn = lines.groupBy(F.pmod(F.xxhash64(F.lit(2), "line"), F.lit(most)).alias("lot")).agg(F.min(ticket).alias("ticket"))
    return sorted(row["passage"] for row in drawn.select("ticket.passage").collect())


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document: how many, their families, and where they stand."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = license_statements(docs, train_classifier(ordinary_passages(docs)))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_statements"),
                        F.array_sort(F.array_distinct("licenses.family")).alias("families"), "licenses")
