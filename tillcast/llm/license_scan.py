"""Find licence notices in paragraphs of text and name the licence family.

A multinomial logistic regression over hashed word n-grams tells families and "unknown" apart.
It is trained on variations of the notices below, amid words of the corpus, and on paragraphs
of the corpus itself.  Its probabilities are calibrated on examples it has not seen.  A
prediction counts only if enough of one of the family's notices stands in the paragraph, with the
words that tell the family from its relatives, and not in a sentence that denies it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import words as W
from tillcast.llm.tables import lowest_hashes
from tillcast.session import ship_package

#: Usual notices by family.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org licenses LICENSE-2.0",
                   "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Licensed under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-SA": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "CC-BY-ND": ["This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "Licensed under CC BY-ND 4.0."],
    "CC-BY-NC": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0.",
                 "Licensed under CC BY-NC-SA 4.0.", "Licensed under CC BY-NC-ND 4.0."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "Licensed under the GPL version 2.", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "LGPL": ["This work is licensed under the GNU Lesser General Public License, version 3.",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "Licensed under the LGPL version 2.1.", "SPDX-License-Identifier: LGPL-2.1-or-later"],
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
             "Licensed under the AGPL version 3.", "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
            "Licensed under the Eclipse Public License 2.0.", "SPDX-License-Identifier: EPL-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "Proprietary": ["Copyright. All rights reserved.", "No part of this publication may be reproduced without the prior written permission of the publisher."],
}
_NC, _SA, _ND = r"non-?commercial|\bnc\b", r"share-?\s?alike|\bsa\b", r"no-?\s?deriv|\bnd\b"
_LESSER, _AFFERO = r"\blesser\b|\blibrary general\b|\blgpl", r"\baffero\b|\bagpl"
#: Words that a family's notice has, and words that it lacks because they name a relative.  Non-commercial
#: licences of all kinds are one family.
TELLING = {
    "Apache-2.0": (r"\bapache\b|except in compliance with the license", None),
    "CC-BY": (r"creative commons|\bcc\b", f"{_NC}|{_SA}|{_ND}"), "CC-BY-SA": (_SA, f"{_NC}|{_ND}"), "CC-BY-ND": (_ND, _NC), "CC-BY-NC": (_NC, None),
    "GPL": (r"\bgpl|general public license", f"{_LESSER}|{_AFFERO}"), "LGPL": (_LESSER, _AFFERO), "AGPL": (_AFFERO, None),
    "EPL": (r"\beclipse\b|\bepl\b", None), "MPL-2.0": (r"\bmozilla\b|\bmpl\b", None), "MIT": (r"\bmit\b|permission is hereby granted", None),
}
#: A sentence that says that something is not under a licence.
DENIAL = re.compile(r"[^.!?]*\b(?:not|never|no longer|neither|isn't|aren't)\s+(?:\w+\s+){0,2}?(?:released|licensed|available|distributed|published|covered|"
                    r"provided|offered|under)\b[^.!?]*", re.IGNORECASE)
#: Sentences that speak of licences without granting one; they train the unknown class.
OTHER_USES = ["You need a driving license to rent a car.", "The license agreement was discussed in the meeting.", "Copyright law protects authors.",
              "He studied at MIT for four years.", "The Apache helicopter was under repair.", "The general public is welcome.", "The creative commons of the town",
              "Version 2.0 was released in May.", "This work is published under the name of the author."]

#: Corpus paragraphs for the unknown class, least probability, and least share of a notice's word pairs.
MOST_PARAGRAPHS, LEAST_PROBABILITY, LEAST_OVERLAP = 2000, 0.5, 0.6
_SLOT_BITS, _GRAMS, _COPIES = 18, (1, 2, 3), 60


@dataclass
class NoticeClassifier:
    """``families`` with "unknown" last; ``weights`` has a row for each slot in ``slots`` and the base last."""

    families: list[str]
    slots: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        sums = np.stack([np.bincount(rows, self.weights[columns, f], n) for f in range(len(self.families))], axis=1) + self.weights[-1]
        chances = np.exp((sums - sums.max(axis=1, keepdims=True)) / self.temperature)
        return chances / chances.sum(axis=1, keepdims=True)


def name_family(model: NoticeClassifier, chances: np.ndarray, text: str, pairs: list[list[set[int]]]) -> tuple[int, float, float]:
    """The likeliest family whose telling words ``text`` has: its number, its probability among those left, and its overlap.

    The overlap is the largest share of word pairs of one of the family's notices; it is 0 for the unknown class.
    """
    text = DENIAL.sub("", text)
    fits = [(needs is None or re.search(needs, text, re.IGNORECASE)) and not (lacks and re.search(lacks, text, re.IGNORECASE))
            for needs, lacks in (TELLING.get(family, (None, None)) for family in model.families)]
    left = np.where([bool(f) for f in fits], chances, 0)
    best = int(left.argmax())
    own = _word_pairs(text)
    return best, float(left[best] / left.sum()), max((len(own & notice) / len(notice) for notice in pairs[best]), default=0.0)


def paragraph_slots(paragraphs: pa.Array, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct known n-grams of each paragraph; ``place`` numbers known slots and has -1 elsewhere."""
    hashes, offsets = W.hash_words(paragraphs, W.NOT_IN_TERMS)
    pairs = []
    for size in _GRAMS:
        runs, owner = W.grams(hashes, offsets, size)
        found = place[(W.mix(runs + np.uint64(size)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)]
        pairs.append(np.stack([owner[found >= 0], found[found >= 0]], axis=1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    return pairs[:, 0], pairs[:, 1]


def fit_notices(paragraphs: list[str], seed: int = 5) -> NoticeClassifier:
    """Train on varied notices and on paragraphs of the corpus, half of them for calibration."""
    random = np.random.default_rng(seed)
    families = [*NOTICES, "unknown"]
    fill = " ".join(paragraphs).split()[:200_000] or ["text"]
    texts, labels = list(paragraphs), [len(families) - 1] * len(paragraphs)
    for label, notices in enumerate([*NOTICES.values(), OTHER_USES]):
        for notice in notices:
            for copy in range(_COPIES):
                words = [w for w in notice.split() if not copy or random.random() > 0.1]
                before, after = random.integers(0, 30, 2) * (copy % 3 > 0)
                at = random.integers(0, len(fill), 2)
                texts.append(" ".join([*fill[at[0]:at[0] + before], *words, *fill[at[1]:at[1] + after]]))
                labels.append(label)
    # only n-grams of notices and of other uses can tell, so all others have no weight
    every = np.arange(1 << _SLOT_BITS)
    slots = np.unique(paragraph_slots(pa.array([n for notices in NOTICES.values() for n in notices] + OTHER_USES), every)[1])
    place = np.full(1 << _SLOT_BITS, -1)
    place[slots] = np.arange(len(slots))
    rows, columns = paragraph_slots(pa.array(texts), place)
    wanted = np.eye(len(families))[labels]
    model = NoticeClassifier(families, slots, np.zeros((len(slots) + 1, len(families))), 1.0)
    train = np.arange(len(texts)) % 2 == 0
    pick = train[rows]
    seen = np.full(model.weights.shape, 1e-8)
    for _ in range(200):
        error = (model.probabilities(rows[pick], columns[pick], len(texts)) - wanted) * train[:, None] / train.sum()
        pull = np.stack([np.bincount(columns[pick], error[rows[pick], f], len(slots)) for f in range(len(families))], axis=1)
        gradient = np.concatenate([pull, error.sum(axis=0, keepdims=True)]) + 1e-5 * model.weights
        seen += gradient ** 2
        model.weights -= 0.3 * gradient / np.sqrt(seen)
    losses = {}
    for temperature in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0):
        model.temperature = temperature
        chances = model.probabilities(rows, columns, len(texts))[~train]
        losses[temperature] = -np.log(np.maximum(1e-12, (chances * wanted[~train]).sum(axis=1))).mean()
    model.temperature = min(losses, key=losses.get)
    return model


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST_PROBABILITY,
                  overlap: float = LEAST_OVERLAP) -> DataFrame:
    """Per row of ``docs``: id and ``notices``, structs of paragraph (from 0), family, probability and overlap.

    Paragraphs end at line feeds; all of every text are judged.  A notice wrapped over several lines
    is found in the run of lines that holds most of it, and has the number of the first.  Null and empty texts have no
    notices.  The unknown class learns from at most ``MOST_PARAGRAPHS`` paragraphs, up to 2,000 characters of
    the first of the texts whose ids have the lowest hashes.  Equal texts get equal results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    first = texts.select("id", F.substring_index("text", "\n", 1).substr(1, 2000).alias("text")).where("text <> ''")
    sample = lowest_hashes(first, "id", MOST_PARAGRAPHS, texts.count(), ("id", "text")).collect()
    model = fit_notices([r.text for r in sample if "icen" not in r.text])
    shared = spark.sparkContext.broadcast(model)

    def scan(batches):
        model = shared.value
        place = np.full(1 << _SLOT_BITS, -1)
        place[model.slots] = np.arange(len(model.slots))
        pairs = [[_word_pairs(notice) for notice in NOTICES.get(family, [])] for family in model.families]
        wrapped = _Wrapped(model, place, pairs, least, overlap)
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("overlap", pa.float64())]))
        for batch in batches:
            for part in W.text_slices(batch, "text"):
                lists = pc.split_pattern(part.column("text").fill_null("").cast(pa.large_string()), "\n")
                paragraphs, starts = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
                rows, columns = paragraph_slots(paragraphs, place)
                some, rows = np.unique(rows, return_inverse=True)  # paragraphs without a known n-gram are unknown
                chances = model.probabilities(rows, columns, len(some)) if len(some) else np.empty((0, len(model.families)))
                notices: list[list] = [[] for _ in range(part.num_rows)]
                for i in np.flatnonzero(1 - chances[:, -1] >= least):
                    best, chance, share = name_family(model, chances[i], paragraphs[int(some[i])].as_py(), pairs)
                    if chance >= least and share >= overlap:
                        text = int(np.searchsorted(starts, some[i], "right")) - 1
                        notices[text].append({"paragraph": int(some[i] - starts[text]), "family": model.families[best],
                                              "probability": chance, "overlap": share})
                for text in wrapped.texts(part.column("text")):
                    lines = paragraphs[int(starts[text]):int(starts[text + 1])].to_pylist()
                    notices[text] = sorted(notices[text] + wrapped.notices(lines, {n["paragraph"] for n in notices[text]}), key=lambda n: n["paragraph"])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(notices, kind)], names=["id", "notices"])

    return texts.mapInArrow(scan, f"id {texts.schema['id'].dataType.simpleString()}, notices array<struct<paragraph: int, family: string, "
                                  "probability: double, overlap: double>>").withColumnRenamed("id", id_col)


class _Wrapped:
    """Finds notices that are wrapped over adjacent lines.  ``pairs`` has the word pairs of each notice by family."""

    def __init__(self, model: NoticeClassifier, place: np.ndarray, pairs: list[list[set[int]]], least: float, overlap: float):
        self.model, self.place, self.pairs, self.least, self.overlap = model, place, pairs, least, overlap
        every = [notice for family in pairs for notice in family]
        self.known = np.array(sorted(set().union(*every)), np.uint64)
        self.holds = np.array([[int(k) in notice for notice in every] for k in self.known], float)
        self.needed = overlap * self.holds.sum(axis=0)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.known >> np.uint64(48)).astype(np.int64)] = True
        self.longest = max(len(notice) for notice in every) + 1

    def _found(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which word pairs are known, and their numbers."""
        some = np.flatnonzero(self.maybe[(runs >> np.uint64(48)).astype(np.int64)])
        number = np.minimum(np.searchsorted(self.known, runs[some]), len(self.known) - 1)
        same = self.known[number] == runs[some]
        return some[same], number[same]

    def texts(self, texts: pa.Array) -> list[int]:
        """The texts of several lines that hold enough of a notice's word pairs anywhere."""
        runs, owner = W.grams(*W.hash_words(texts, W.NOT_IN_TERMS), 2)
        some, number = self._found(runs)
        both = np.unique(owner[some] * len(self.known) + number)
        text, first = np.unique(both // len(self.known), return_index=True)
        if not len(text):
            return []
        enough = np.concatenate([(np.add.reduceat(self.holds[both[a:b] % len(self.known)], first[i:i + 1000] - a) >= self.needed).any(axis=1)
                                 for i in range(0, len(text), 1000)
                                 for a, b in [(first[i], first[i + 1000] if i + 1000 < len(first) else len(both))]])
        return [int(t) for t in text[enough] if "\n" in texts[int(t)].as_py()]

    def notices(self, lines: list[str], taken: set[int]) -> list[dict]:
        """Notices in runs of lines without a blank line or one of ``taken`` between them, best first, none overlapping."""
        hashes, offsets = W.hash_words(pa.array(lines), W.NOT_IN_TERMS)
        some, number = self._found(W.chain(hashes, 2))
        block = np.cumsum([i in taken or not line.strip() for i, line in enumerate(lines)])
        full = [i for i in np.flatnonzero(np.diff(offsets)).tolist() if i not in taken]
        runs = []
        for at, a in enumerate(full):
            for b in full[at + 1:]:
                if block[b] != block[a] or offsets[b] - offsets[a + 1] > self.longest:
                    break
                low, high = np.searchsorted(some, (offsets[a], offsets[b + 1] - 1))
                if high - low >= self.needed.min() and (self.holds[np.unique(number[low:high])].sum(axis=0) >= self.needed).any():
                    runs.append((a, b))
        if not runs:
            return []
        rows, columns = paragraph_slots(pa.array([" ".join(lines[a:b + 1]) for a, b in runs]), self.place)
        chances = self.model.probabilities(rows, columns, len(runs))
        found = []
        for (a, b), chance in zip(runs, chances, strict=True):
            best, sure, share = name_family(self.model, chance, " ".join(lines[a:b + 1]), self.pairs)
            if sure >= self.least and share >= self.overlap:
                found.append((-share, b - a, a, best, sure))
        out, used = [], set()
        for share, more, a, best, chance in sorted(found):
            if used.isdisjoint(range(a, a + more + 1)):
                used.update(range(a, a + more + 1))
                out.append({"paragraph": a, "family": self.model.families[best], "probability": chance, "overlap": -share})
        return out


def _word_pairs(text: str) -> set[int]:
    return set(W.chain(W.hash_words(pa.array([text]), W.NOT_IN_TERMS)[0], 2).tolist())
