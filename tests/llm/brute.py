"""Plain Python versions of what the text operators return, for small tables."""

from __future__ import annotations

import collections
import hashlib
import re

import numpy as np

#: Made-up texts: null, empty, white space, repeated rows, other scripts, control
#: characters, one very long word and one long text.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "The cat sat on the mat and the dog sat on the log, didn't it?",
    "The cat sat on the mat and the dog sat on the log, didn't it?",
    "Ünïcode ́ 日本語 😀 İstanbul ΣΑΣ ½ x\x1cy\x85z\x00",
    "letters" * 900,
    " ".join(f"word{i % 700} again" for i in range(6000)),
    "a b c a b c\na b c\n\na b c\n#$% | <tag> !!",
]


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def runs_of_five(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def near_duplicates(rows: list[tuple[int, str | None]], least: float = 0.8) -> dict[int, tuple[int, int]]:
    """Class and number of links of each document, by comparing all pairs."""
    sets, links, root = [(i, runs_of_five(t)) for i, t in rows], collections.Counter(), {i: i for i, _ in rows}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and len(a & b) >= least * len(a | b) - 1e-9:
                links[i] += 1
                links[j] += 1
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return {i: (top(i), links[i]) for i, _ in rows}


SECRETS = [
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]


def secrets(text: str | None) -> list[tuple[int, int, str, int]]:
    """(start, order, kind, end) of every base secret."""
    return sorted(
        (m.start(), k, kind, m.end())
        for k, (kind, pattern, group, least) in enumerate(SECRETS)
        for m in pattern.finditer(text or "")
        if len(m[group]) >= least
    )


def statistics(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = collections.Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def repeated_bytes(rows: list[tuple[int, str | None]], keep_first: bool, length: int = 400) -> dict[int, tuple[int, int, int, bytes]]:
    """n_bytes, n_removed, n_spans and the bytes kept of each document."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    times = collections.Counter(b[s : s + length] for _, b in texts for s in range(len(b) - length + 1))
    met, out = set(), {}
    for i, b in texts:
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - length + 1):
            string = b[s : s + length]
            if string in met if keep_first else times[string] > 1:
                gone[s : s + length] = True
            met.add(string)
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out[i] = (len(b), int(gone.sum()), spans, np.frombuffer(b, np.uint8)[~gone].tobytes())
    return out
