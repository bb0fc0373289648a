"""Licence notices in text: a trained paragraph classifier names the licence family, an unknown
class takes everything else, and the family's templates confirm each prediction.

The classifier is a logistic regression on hashed word n-grams."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.texts import hashes, map_texts, quoted, window_hashes

FEATURES = 1 << 14
# Short notices by which projects usually name their licence, per family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "lgpl": ["This work is licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "isc": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "epl": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "bsd": ["Licensed under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.",
           "This work is licensed under a Creative Commons Attribution 4.0 International License."],
}
# Identifiers by which files declare a licence in one line.
IDENTIFIERS = {"apache": ["Apache-2.0"], "mit": ["MIT"], "lgpl": ["LGPL-2.1-or-later", "LGPL-3.0-only"], "agpl": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
               "isc": ["ISC"], "epl": ["EPL-2.0"], "gpl": ["GPL-2.0-only", "GPL-3.0-or-later"], "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
               "mpl": ["MPL-2.0"], "cc": ["CC-BY-4.0", "CC-BY-SA-4.0"]}
for _family, _names in IDENTIFIERS.items():
    TEMPLATES[_family] += [f"{mark} {name}" for name in _names for mark in ("SPDX-License-Identifier:", "License:")]
# Words of which a notice of these families must hold one; a notice of another family holds none.
TELLING = {"lgpl": ["lesser", "library general"], "agpl": ["affero"]}
# A statement that denies a licence grants none.
DENIED = re.compile(r"\bnot\s+(?:\w+\s+)?(?:licen[sc]ed|released|available)\b", re.IGNORECASE)
FAMILIES = [None, *TEMPLATES]
_WORD = re.compile(r"\w+(?:[.-]\w+)*")


def _hashed(paragraph: str) -> np.ndarray:
    return hashes([w.encode() for w in _WORD.findall(paragraph.lower())])


def features(words: np.ndarray) -> np.ndarray:
    """Sorted distinct feature numbers of a paragraph: its words and word pairs."""
    return np.unique(np.concatenate([words, window_hashes(words, 2)]) % np.uint64(FEATURES)).astype(np.int64)


def paragraphs(text: str | None) -> list[list[tuple[int, str]]]:
    """Runs of consecutive lines with words, each line as (start, line). Lines of nothing but
    comment marks count as blank."""
    out, at, inside = [], 0, False
    for line in (text or "").split("\n"):
        filled = _WORD.search(line) is not None
        if filled:
            if not inside:
                out.append([])
            out[-1].append((at, line))
        at, inside = at + len(line) + 1, filled
    return out


def key_words(template: str, confirm: float) -> set[str]:
    """Words of which at least one stands in any text that holds the share ``confirm`` of the
    template's word pairs: the longest ones, until they touch more pairs than may be missing."""
    found = _WORD.findall(template.lower())
    pairs, chosen = list(zip(found, found[1:])), set()
    for word in sorted(set(found), key=lambda w: (-len(w), w)):
        if sum(bool(chosen & set(p)) for p in pairs) > (1 - confirm) * len(pairs):
            break
        chosen.add(word)
    return chosen


def _declared(notice: str) -> bool:
    return any(name.lower() in notice.lower() for names in IDENTIFIERS.values() for name in names if "-" in name)


def stands(family: str, notice: str) -> bool:
    """Whether the notice grants a licence, and of this family rather than a related one."""
    held = {f for f, words in TELLING.items() if any(w in " ".join(notice.lower().split()) for w in words)}
    return not DENIED.search(notice) and (family in held if family in TELLING and not _declared(notice) else not held)


CONFIRM = 0.6


class LicenceModel:
    """Weights per family, the least certainty that counts as known, and the templates' pairs."""

    def __init__(self, weights: np.ndarray, intercepts: np.ndarray, least: float = 0.5):
        self.weights, self.intercepts, self.least = weights, intercepts, least
        self.keys = sorted(set().union(*(key_words(t, CONFIRM) for v in TEMPLATES.values() for t in v)))
        self.templates = {k: [set(window_hashes(_hashed(t), 2).tolist()) for t in v] for k, v in TEMPLATES.items()}
        #: Words after which a span of lines holds any template with a line to spare on both sides.
        self.longest = 2 * max(len(t) for v in self.templates.values() for t in v)

    def probabilities(self, words: np.ndarray) -> np.ndarray:
        margin = self.weights[:, features(words)].sum(axis=1) + self.intercepts
        share = np.exp(margin - margin.max())
        return share / share.sum()

    def possible(self, text: str) -> bool:
        """False when no template can confirm a prediction for the text, which makes it unknown."""
        text = text.lower()
        return any(k in text for k in self.keys)

    def match(self, paragraph: str) -> tuple | None:
        """(family, probability, template share) of a notice, or None for other text."""
        if not self.possible(paragraph):
            return None
        return self._judge(_hashed(paragraph))

    def _judge(self, words: np.ndarray) -> tuple | None:
        chance = self.probabilities(words)
        best = int(chance[1:].argmax()) + 1
        if chance[best] < self.least:
            return None
        pairs = set(window_hashes(words, 2).tolist())
        share = max(len(t & pairs) / len(t) for t in self.templates[FAMILIES[best]])
        return (FAMILIES[best], float(chance[best]), share) if share >= CONFIRM else None

    def _wrapped(self, lines: list[np.ndarray]) -> list[tuple[int, int, tuple]]:
        """(first line, last line, match) of the notices that go over several of the lines."""
        if len(lines) < 2 or not self._confirmed(np.concatenate(lines)):
            return []
        spans = []
        for first in range(len(lines) - 1):
            size = len(lines[first])
            for last in range(first + 1, len(lines)):
                size += len(lines[last])
                words = np.concatenate(lines[first:last + 1])
                if self._confirmed(words) and (found := self._judge(words)):
                    spans.append((-found[2], size, first, last, found))
                if size > self.longest:
                    break
        # The fullest and shortest spans come first; what overlaps them is the same notice.
        out, taken = [], np.zeros(len(lines), bool)
        for _, _, first, last, found in sorted(spans):
            if not taken[first:last + 1].any():
                taken[first:last + 1] = True
                out.append((first, last, found))
        return sorted(out)

    def _confirmed(self, words: np.ndarray) -> bool:
        """Whether any template has enough of its word pairs among the words."""
        pairs = set(window_hashes(words, 2).tolist())
        return any(len(t & pairs) >= CONFIRM * len(t) for v in self.templates.values() for t in v)

    def notices(self, text: str | None) -> list[tuple[int, int, tuple]]:
        """(start, end, match) of all notices of a text: single lines, and what is wrapped over
        several lines of a paragraph between them."""
        out = []
        for lines in paragraphs(text) if text and self.possible(text) else ():
            if not any(self.possible(line) for _, line in lines):
                continue
            held = []
            for start, line in [*lines, (0, None)]:
                found = line and self.match(line)
                if line is not None and not found:
                    held.append((start, line))
                    continue
                if len(held) > 1 and any(self.possible(x) for _, x in held):
                    out += [(held[a][0], held[b][0] + len(held[b][1]), f)
                            for a, b, f in self._wrapped([_hashed(x) for _, x in held])]
                held = []
                if found:
                    out.append((start, start + len(line), found))
        return [(start, end, found) for start, end, found in out if stands(found[0], text[start:end])]


def fit_softmax(rows: list[np.ndarray], labels: np.ndarray, rounds: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights and intercepts of a multinomial logistic regression on sparse 0/1 rows, by full
    gradient steps scaled with each weight's past gradients; families count alike."""
    kinds, sizes = len(FAMILIES), np.array([len(r) for r in rows])
    flat, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), sizes)
    truth = np.eye(kinds)[labels]
    share = 1.0 / (np.bincount(labels, minlength=kinds)[labels] * kinds)
    weights, intercepts = np.zeros((kinds, FEATURES)), np.zeros(kinds)
    past = np.full((kinds, FEATURES), 1e-8)
    for _ in range(rounds):
        margin = np.stack([np.bincount(owner, w[flat], len(rows)) for w in weights], 1) + intercepts
        chance = np.exp(margin - margin.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - truth) * share[:, None]
        slope = np.stack([np.bincount(flat, e[owner], FEATURES) for e in error.T])
        past += slope ** 2
        weights -= 0.1 * slope / np.sqrt(past)
        intercepts -= error.sum(axis=0)
    return weights, intercepts


def train_licences(docs: DataFrame, text: str = "text", sample: int = 2000, seed: int = 11) -> LicenceModel:
    """Fit on the templates, whole and with words missing or ordinary words around them, against
    paragraphs of at most ``sample`` documents as the unknown class.

    The certainty that counts as known is calibrated on ordinary paragraphs left out of the fit:
    it lies above all of them that hold no notice."""
    rng = np.random.default_rng(seed)
    texts = [r[0] for r in docs.select(F.col(quoted(text))).where(F.col(quoted(text)).isNotNull())
             .orderBy(F.xxhash64(quoted(text))).limit(sample).toLocalIterator()]
    other = [p[:2000] for t in texts for _, p in list(chain.from_iterable(paragraphs(t)))[:3]] or ["no text"]
    notices = {" ".join(_WORD.findall(t.lower())) for v in TEMPLATES.values() for t in v}
    other = [p for p in other if not any(n in " ".join(_WORD.findall(p.lower())) for n in notices)] or ["no text"]
    rows = [(0, _hashed(p)) for p in other[::2]]
    for label, family in enumerate(FAMILIES[1:], 1):
        for template in TEMPLATES[family]:
            words = _hashed(template)
            for i in range(40):
                part = words[rng.random(len(words)) > 0.1] if i else words
                around = _hashed(other[rng.integers(len(other))])[:rng.integers(0, 6)]
                rows.append((label, np.concatenate([part, around]) if i % 2 else part))
    model = LicenceModel(*fit_softmax([features(w) for _, w in rows], np.array([y for y, _ in rows])))
    held_out = [model.probabilities(_hashed(p))[1:].max() for p in other[1::2]]
    model.least = min(max([0.5, *held_out]), 0.9)
    return model


NOTICE = "array<struct<family:string,start:int,end:int,probability:double,template_share:double>>"


def find_licences(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, notices) for every row: family, place in code points, probability and template share of
    each line, or span of wrapped lines, that is a licence notice. NULL and empty texts have none."""
    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text)).alias("text"))
    names = ("family", "start", "end", "probability", "template_share")

    def notices(body):
        return [dict(zip(names, (found[0], start, end, *found[1:]))) for start, end, found in model.notices(body)]

    return map_texts(rows, lambda texts: [[notices(t) for t in texts]], [("notices", NOTICE)], ["id"])
