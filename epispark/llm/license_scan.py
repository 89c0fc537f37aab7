"""Licence notices in documents.

Templates are fingerprinted by winnowing: of each few neighbouring word runs the
one with the least hash.  An inverted index from fingerprint to template picks
the places of a text that may hold one, and a banded alignment of the two word
sequences there reports how much of the template is matched, and where.  In a
whole licence text the band follows the copy: stretches of equal words are chained
across insertions and cuts, and only the words between them are aligned.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_WORDS, WINDOW = 3, 3
#: Words that an alignment may be off its diagonal, and the share of a template that must match.
BAND, COVERAGE = 8, 0.8
WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")
#: Words that tell one licence from another: a short notice must have its own, and no other of the named ones.
NAMED = (
    "lesser library affero attribution attribution-noncommercial attribution-sharealike attribution-noderivatives "
    "attribution-noncommercial-sharealike attribution-noncommercial-noderivatives noncommercial sharealike noderivatives noderivs "
    "by by-sa by-nd by-nc by-nc-sa by-nc-nd apache mit isc mozilla cc0"
).split()
#: Longest notice, in words, that is aligned as one piece.  Longer texts may have insertions of up to GAP words.
SHORT, GAP = 60, 1000
#: Words at the beginning of a whole licence text that may name it and its version.
TITLE = 8

#: Notices by SPDX licence identifier, in the wording their publishers ask for or that is usual.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 2 of the License",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 2.1 of the License",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Released under CC0 1.0 Universal.",
    ],
    "ISC": ["Released under the ISC License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "all-rights-reserved": ["All rights reserved."],
}


def _templates() -> dict[str, list[str]]:
    """The notices, and the whole licence texts in the folder `licenses`."""
    found = {name: list(texts) for name, texts in NOTICES.items()}
    for path in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        found.setdefault(path.stem, []).append(path.read_text(encoding="utf-8"))
    return found


TEMPLATES = _templates()


def fingerprints(codes: np.ndarray) -> dict[int, int]:
    """Winnowed fingerprints of a template's word codes, each with its place."""
    runs = [hash(tuple(codes[i : i + RUN_WORDS].tolist())) for i in range(max(len(codes) - RUN_WORDS + 1, 1))]
    chosen = {}
    for i in range(max(len(runs) - WINDOW + 1, 1)):
        least = min(range(i, min(i + WINDOW, len(runs))), key=lambda k: (runs[k], -k))
        chosen.setdefault(runs[least], least)
    return chosen


class LicenseIndex:
    """Templates as word codes, and the inverted index of their fingerprints.
    Words that no template has get code 0, so that most of a text is skipped."""

    def __init__(self, templates: Mapping[str, list[str]]):
        self.notices = [(name, [w.lower() for w in WORD.findall(text)]) for name, texts in templates.items() for text in texts]
        self.codes = {w: k for k, w in enumerate(dict.fromkeys(w for words in (*(n for _, n in self.notices), NAMED) for w in words), 1)}
        self.templates = [np.array([self.codes[w] for w in words]) for _, words in self.notices]
        self.named = {self.codes[w] for w in NAMED}
        versions = {code for w, code in self.codes.items() if w[0].isdigit()}
        self.deciding = [set(codes.tolist()) & (self.named | versions) for codes in self.templates]
        self.counts = [np.unique(codes, return_counts=True) for codes in self.templates]
        self.index = defaultdict(list)
        for number, codes in enumerate(self.templates):
            for print_, place in fingerprints(codes).items():
                self.index[print_].append((number, place))

    def find(self, text: str) -> list[tuple[str, float, int, int, list[tuple[int, int]]]]:
        """Licence, matched share of the template, start and end in code points,
        and the matched spans between them, of the best notice at each place."""
        codes = np.fromiter((self.codes.get(w.lower(), 0) for w in WORD.findall(text)), np.int64)
        known = np.flatnonzero(codes)
        starts = [i for i in known.tolist() if codes[i : i + RUN_WORDS].all()]
        places = Counter(
            (number, i - place)
            for i in starts
            for number, place in self.index.get(hash(tuple(codes[i : i + RUN_WORDS].tolist())), ())
        )
        if not places:
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        found = []
        diagonals = defaultdict(list)
        for number, start in places:
            if len(self.templates[number]) > SHORT:
                diagonals[number].append(start)
            elif self.may_match(number, codes, start):
                coverage, matched, first, last = self.align(self.templates[number], codes, start)
                if coverage >= COVERAGE and self.decided(number, codes[first : last + 1]):
                    found.append((number, matched, [(first, last + 1)]))
        for number, starts in diagonals.items():
            found += [(number, *copy) for copy in self.copies(number, codes, sorted(starts))]
        kept: list[tuple[str, float, int, int, list[tuple[int, int]]]] = []
        found = [(n, n / len(self.templates[number]), pieces, self.notices[number][0]) for number, n, pieces in found]
        for _, coverage, pieces, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            own = [(spans[first][0], spans[end - 1][1]) for first, end in pieces]
            if all(end <= a or start >= b for *_, taken in kept for a, b in taken for start, end in own):
                kept.append((name, coverage, own[0][0], own[-1][1], own))
        return sorted(kept, key=lambda k: k[2])

    def decided(self, number: int, matched: np.ndarray) -> bool:
        """Whether the matched text of a short notice has the words that decide its licence."""
        words, own = set(matched.tolist()), self.deciding[number]
        return own <= words and words & self.named <= own

    def title(self, codes: np.ndarray) -> tuple[set[int], set[int]]:
        """The named licences and the versions in the first words of a licence text."""
        words, version = codes.tolist(), self.codes.get("version")
        return set(words) & self.named, {b for a, b in zip(words, words[1:]) if a == version}

    def copies(self, number: int, codes: np.ndarray, diagonals: list[int]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Copies of a whole licence text: matched words, and the matched pieces of
        the text as first word and end.  At least half of the matched words must be
        in runs of RUN_WORDS.  Each diagonal is a place where the text may begin."""
        template = self.templates[number]
        words, counts = self.counts[number]
        if np.minimum(np.bincount(codes, minlength=len(self.codes) + 1)[words], counts).sum() < COVERAGE * len(template):
            return
        blocks = []
        for start in diagonals:
            skip = max(-start, 0)
            part = codes[start + skip : start + len(template)]
            equal = np.concatenate(([False], template[skip : skip + len(part)] == part, [False]))
            first, end = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2).T
            blocks += [(start + skip + a, skip + a, b - a) for a, b in zip(first.tolist(), end.tolist()) if b - a >= RUN_WORDS]
        if not blocks:
            return
        for chain in chains(np.array(sorted(blocks)), COVERAGE / 2 * len(template)):
            # Single words just before the first and after the last equal stretch.
            (place, own, _), (last, last_own, size) = chain[0], chain[-1]
            head = template[max(own - BAND, 0) : own][::-1], codes[max(place - 2 * BAND, 0) : place][::-1]
            tail = template[last_own + size :][:BAND], codes[last + size :][: 2 * BAND]
            matched = sum(self.align(words, near, 0)[1] for words, near in (head, tail) if len(words))
            pieces, before = [], None
            for place, own, size in chain:
                if before:
                    # Single words between two equal stretches.
                    between, near = template[before[1] : own], codes[before[0] : place]
                    if len(between):
                        matched += max(self.align(between, near, 0)[1], self.align(between[::-1], near[::-1], 0)[1])
                if before and place - before[0] <= BAND:
                    pieces[-1] = (pieces[-1][0], place + size)
                else:
                    pieces.append((place, place + size))
                matched, before = matched + size, (place + size, own + size)
            if matched < COVERAGE * len(template):
                continue
            place, own, _ = chain[0]
            if own < TITLE:
                begin = max(place - own, 0)
                (names, versions), (known, own_versions) = self.title(codes[begin : begin + TITLE]), self.title(template[:TITLE])
                if names - known or versions - own_versions:
                    continue
            yield matched, pieces

    def may_match(self, number: int, codes: np.ndarray, start: int) -> bool:
        """Whether the text near `start` has enough of the template's words, near their places."""
        template = self.templates[number]
        near = codes[max(start - BAND, 0) : max(start + len(template) + BAND, 0)]
        if len(near) < COVERAGE * len(template):
            return False
        words, counts = self.counts[number]
        if np.minimum(np.bincount(near, minlength=len(self.codes) + 1)[words], counts).sum() < COVERAGE * len(template):
            return False
        # Each word must also be at most BAND words from its place.
        matched = np.zeros(len(template), bool)
        for first in range(start - BAND, start + BAND + 1):
            skip = max(-first, 0)
            part = codes[first + skip : max(first + len(template), 0)]
            matched[skip : skip + len(part)] |= template[skip : skip + len(part)] == part
        return matched.sum() >= COVERAGE * len(template)

    @staticmethod
    def align(template: np.ndarray, codes: np.ndarray, start: int) -> tuple[float, int, int, int]:
        """Longest common subsequence of a template and the text near `start`,
        at most BAND words off the diagonal: the matched share of the template,
        the matched words, and the first and last matched word of the text."""
        best = {0: (0, -1, -1)}  # by diagonal, the matches so far with their first and last place
        for i, word in enumerate(template.tolist()):
            row: dict[int, tuple[int, int, int]] = {}
            for shift in range(-BAND, BAND + 1):
                j = start + i + shift
                skip = max(best.get(shift + 1, (0, -1, -1)), row.get(shift - 1, (0, -1, -1)), key=lambda s: s[0])
                count, first, last = best.get(shift, (0, -1, -1))
                if 0 <= j < len(codes) and codes[j] == word and count + 1 > skip[0]:
                    skip = (count + 1, j if first < 0 else first, j)
                row[shift] = skip
            best = row
        count, first, last = max(best.values(), key=lambda s: (s[0], s[1] - s[2]))
        return count / len(template), count, first, last


def chains(blocks: np.ndarray, least: float) -> Iterator[list[tuple[int, int, int]]]:
    """Chains of equal stretches (place in the text, place in the template, words),
    sorted by place, that go forward in both and have at least `least` words; each
    stretch is in one chain.  Stretches that overlap are cut; of two chains with as
    many words the one with smaller gaps counts."""
    place, own, size = blocks.T
    score, before, cut = size.astype(float), np.full(len(blocks), -1), np.zeros(len(blocks), np.int64)
    lowest = np.searchsorted(place, place - GAP - size.max())
    for i, low in enumerate(lowest.tolist()):
        ends, own_ends = place[low:i] + size[low:i], own[low:i] + size[low:i]
        overlap = np.maximum(np.maximum(ends - place[i], own_ends - own[i]), 0)
        gap = place[i] - ends
        forward = (place[low:i] < place[i]) & (own[low:i] < own[i]) & (overlap < size[i]) & (gap <= GAP)
        if forward.any():
            total = np.where(forward, score[low:i] + size[i] - overlap - np.maximum(gap, 0) / (2 * GAP), -1.0)
            best = int(total.argmax())
            if total[best] > score[i]:
                score[i], before[i], cut[i] = total[best], low + best, overlap[best]
    used = np.zeros(len(blocks), bool)
    for last in np.argsort(-score, kind="stable").tolist():
        if score[last] < least:
            break
        chain, i = [], last
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append((int(place[i] + cut[i]), int(own[i] + cut[i]), int(size[i] - cut[i])))
            i = before[i]
        if chain:
            yield chain[::-1]


def scan_licenses(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES) -> DataFrame:
    """Licence notices in every whole text: doc_id, license, coverage (matched
    share of the template), start and end (code points, end exclusive), and spans,
    the matched parts between them; one row for each notice; where templates
    overlap the one with more matched words.  A whole licence text is found with
    up to GAP other words in any place, unless its title names another licence
    or version.

    Null or empty texts hold none.  Repeated rows are all scanned; only doc_id
    and text are read; an empty table gives no rows.  There is no shuffle, and a
    task holds one batch of texts and the templates.
    """
    index = LicenseIndex(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *hit) for i, text in enumerate(batch.column(1)) for hit in index.find(text.as_py() or "")]
            if rows:
                places, *found = zip(*rows)
                span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                types = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.list_(span)]
                found[-1] = [[{"start": a, "end": b} for a, b in pieces] for pieces in found[-1]]
                arrays = [batch.column(0).take(pa.array(places)), *(pa.array(c, t) for c, t in zip(found, types))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "license", "coverage", "start", "end", "spans"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scan,
        f"doc_id {key}, license string, coverage double, start long, end long, spans array<struct<start: long, end: long>>",
    )
