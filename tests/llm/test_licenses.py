"""Licence notices and whole licence texts."""

from __future__ import annotations

import random

import pytest

from epispark.llm import license_scan


@pytest.fixture(scope="module")
def index():
    return license_scan.LicenseIndex(license_scan.TEMPLATES)


@pytest.mark.parametrize("name", ["MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-2.0", "LGPL-2.1", "MPL-2.0"])
def test_whole_texts_are_covered_to_their_end(index, name):
    text = license_scan.TEMPLATES[name][-1].strip()
    found = index.find(f"Some words before. {text}")
    assert [f[0] for f in found] == [name]
    assert found[0][3] - found[0][2] > 0.98 * len(text)


def test_reserved_rights_are_reported(index):
    assert [f[0] for f in index.find("Copyright Example Ltd. All rights reserved.")] == ["all-rights-reserved"]


GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
    "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (GNU.format("", "2"), ["GPL-2.0"]),
        (GNU.format("", "3"), ["GPL-3.0"]),
        (GNU.format("Lesser ", "2.1"), ["LGPL-2.1"]),
        (GNU.format("Affero ", "3"), ["AGPL-3.0"]),
        (GNU.format("Affero ", "9"), []),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", []),
        ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        ("Released under the ISC License.", ["ISC"]),
    ],
)
def test_deciding_words_name_the_licence(text, names):
    for templates in (license_scan.TEMPLATES, {k: v for k, v in license_scan.TEMPLATES.items() if k in ("GPL-3.0", "CC-BY-4.0")}):
        found = [f[0] for f in license_scan.LicenseIndex(templates).find(text)]
        assert found == [name for name in names if name in templates]


def common_subsequence(a, b):
    """Length of the longest common subsequence of two word lists."""
    row = [0] * (len(b) + 1)
    for word in a:
        last = 0
        for j, other in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if word == other else max(row[j], row[j - 1])
    return row[-1]


@pytest.mark.parametrize("inserted", [12, 50, 200])
@pytest.mark.parametrize("name", ["ISC", "MIT", "BSD-3-Clause", "GPL-3.0"])
def test_inserted_words_split_a_licence_into_spans(index, name, inserted):
    words = license_scan.TEMPLATES[name][-1].split()
    middle = len(words) // 2
    first, second = " ".join(words[:middle]), " ".join(words[middle:])
    # Made-up words.
    text = f"before {first} {'zzz ' * inserted}{second} after"
    found = index.find(text)
    assert [f[0] for f in found] == [name]
    assert found[0][1] > 0.99
    spans = [text[a:b] for a, b in found[0][4]]
    assert len(spans) == 2
    assert sum(map(len, spans)) > 0.97 * (len(first) + len(second))
    assert not any("zzz" in span for span in spans)


def test_coverage_of_edited_licences_equals_a_full_alignment(index):
    rng = random.Random(5)
    template = license_scan.TEMPLATES["MIT"][-1]
    plain = [w.lower() for w in license_scan.WORD.findall(template)]
    for _ in range(40):
        words = list(plain)
        for _ in range(rng.randint(0, 12)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 2)] = ["zzz"] * rng.randint(0, 3)
        share = common_subsequence(plain, words) / len(plain)
        found = [f for f in index.find(" ".join(words)) if f[3] - f[2] > 500]
        if share >= 0.82:
            assert [f[0] for f in found] == ["MIT"]
            assert share - 0.02 <= found[0][1] <= share


def test_copies_after_one_another_are_reported_apart(index):
    texts = [license_scan.TEMPLATES[name][-1] for name in ("MIT", "ISC", "MIT", "MIT")]
    assert [f[0] for f in index.find("\n\n".join(texts))] == ["MIT", "ISC", "MIT", "MIT"]
    many = index.find(license_scan.TEMPLATES["ISC"][-1] * 2000)
    assert len(many) == 2000


@pytest.mark.parametrize("edit", [("GNU GENERAL", "GNU AFFERO GENERAL"), ("Version 3", "Version 4")])
def test_the_title_of_a_whole_text_decides(index, edit):
    text = license_scan.TEMPLATES["GPL-3.0"][-1]
    assert "GPL-3.0" in {f[0] for f in index.find(text) if f[3] - f[2] > 10_000}
    assert not [f for f in index.find(text.replace(*edit, 1)) if f[3] - f[2] > 10_000]
