"""Byte-pair encoding and decoding by forced-boundary splitting.

Two neighbouring symbols that stand side by side in no vocabulary token can
never end up in one token, so a word can be cut between them before any merge
is tried.  Each fragment is encoded on its own and the ids are concatenated:
the result is the one merging the whole word would give, from shorter inputs.
Words repeat far more often than the texts between two spaces, which differ in
capitals and punctuation; the ids of both are kept in bounded caches.

The normalizer and the splitting into words come from the vocabulary file (a
`tokenizers` JSON file with an end-of-word suffix); merging is done here.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Entries of a worker's caches of encoded pieces and words; a full one starts afresh.
CACHE_PIECES, CACHE_WORDS = 300_000, 200_000

#: Texts encoded together.
BATCH = 256

#: Fragments up to this length are merged many at a time, so many in a block.
SHORT, ROWS = 24, 20_000

#: ASCII text splits the same way under the vocabulary's own pattern.
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")


#: Shows whether a vocabulary splits printable ASCII as ASCII_WORDS does.
ASCII_SAMPLE = "Don't I'LL we'd x'y 'tis 42nd 3.14 a_b c-d (e)!! #$% <f> \\g/ ~h` i@j.k; l'm, [n]|{o}?=\"p\"+*&^q:"


def splits_as_expected(library: Tokenizer) -> bool:
    """Whether ASCII_WORDS stands for the vocabulary's own splitting."""
    words = library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(ASCII_SAMPLE))
    return [word for word, _ in words] == ASCII_WORDS.findall(ASCII_SAMPLE.lower())


class ForcedBoundaryBpe:
    """Encoder and decoder for one vocabulary.  Encoding equals the
    `tokenizers` library's encode(text, add_special_tokens=False), decoding its
    decode(ids, skip_special_tokens=False) for a file without a decoder: the
    tokens joined by spaces."""

    def __init__(self, vocabulary_json: str):
        parsed = json.loads(vocabulary_json)
        model = parsed["model"]
        if parsed.get("decoder") is not None or model.get("end_of_word_suffix") is None:
            raise ValueError("a BPE vocabulary with an end-of-word suffix and no decoder is expected")
        self.suffix = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        library = Tokenizer.from_str(vocabulary_json)
        self._plain = splits_as_expected(library)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._special_ids = {token: np.array([i], "<u4").tobytes() for token, i in self.special.items()}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = np.full(max([*self.ids.values(), *self.special.values()]) + 1, "", object)
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        # Merges as sorted numbers left * base + right, with the rank and the merged id of each.
        self.base, self.never = len(self.tokens) + 1, len(self.ranks)
        pairs = np.array([self.ids[a] * self.base + self.ids[b] for a, b in self.ranks], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], order
        self.merged = np.array([self.ids[a + b] for a, b in self.ranks], np.int64)
        self.inner, self.final = np.zeros((2, 1 + max(map(ord, (t for t in self.ids if len(t) == 1)))), np.int64)
        for code in range(len(self.inner)):
            self.inner[code] = self.ids.get(chr(code), 0)
            self.final[code] = self.ids.get(chr(code) + self.suffix, 0)
        inside = (token.removesuffix(self.suffix) for token in self.ids)
        neighbours = {token[i : i + 2] for token in inside for i in range(len(token) - 1)}
        self.joined = np.array([ord(a) * len(self.inner) + ord(b) for a, b in neighbours], np.int64)
        self._pieces: dict[str, bytes] = {}
        self._known_words: dict[str, bytes] = {}

    def _words(self, piece: str) -> list[str]:
        if self._plain and piece.isascii() and piece.isprintable():
            return ASCII_WORDS.findall(piece.lower())
        return [word for word, _ in self._split(self._normalize(piece))]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.pair_ranks[at], self.never)

    def _merge_short(self, codes: np.ndarray, lengths: np.ndarray, ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of short fragments, one after the other, and the number of ids of
        each.  `codes` are the characters of all fragments."""
        starts = np.concatenate([[0], np.cumsum(lengths)])
        blocks = [slice(i, min(i + ROWS, len(lengths))) for i in range(0, len(lengths), ROWS)]
        merged = [self._merge_block(codes[starts[b.start] : starts[b.stop]], lengths[b], ends_word[b]) for b in blocks]
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *(ids for ids, _ in merged)]), np.concatenate([none, *(counts for _, counts in merged)])

    def _merge_block(self, codes: np.ndarray, lengths: np.ndarray, ends_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for one block.  All fragments take a merge at once: in each
        row the pair of lowest rank, the leftmost of equals."""
        ids, last = self.inner[codes], np.cumsum(lengths) - 1
        ids[last[ends_word]] = self.final[codes[last[ends_word]]]
        width = int(lengths.max()) + 1
        rows = np.full((len(lengths), width), -1, np.int64)
        rows[np.arange(width) < lengths[:, None]] = ids
        done, live, columns = rows.copy(), np.arange(len(rows)), np.arange(width - 1)
        ranks, paired = np.full((len(rows), width - 1), self.never), rows[:, 1:] >= 0
        ranks[paired] = self._rank(rows[:, :-1][paired], rows[:, 1:][paired])
        while len(live):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(live)), at]
            if (ended := best >= self.never).any():
                done[live[ended]] = rows[ended]
                rows, ranks, live, at, best = (x[~ended] for x in (rows, ranks, live, at, best))
                if not len(live):
                    break
            each = np.arange(len(live))
            rows[:, :-1] = np.take_along_axis(rows, columns + (columns > at[:, None]), axis=1)
            rows[:, -1] = -1
            rows[each, at] = self.merged[best]
            ranks[:, :-1] = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), axis=1)
            ranks[:, -1] = self.never
            ranks[each, at] = self._rank(rows[each, at], rows[each, at + 1])
            before = np.maximum(at - 1, 0)
            ranks[each, before] = np.where(at > 0, self._rank(rows[each, before], rows[each, before + 1]), ranks[each, before])
        kept = done >= 0
        return done[kept], kept.sum(axis=1)

    def _merge_long(self, fragment: str, ends_word: bool) -> list[int]:
        """Ids of one long fragment: the same merges from a heap, so that a run
        of letters without a space costs little more than its length."""
        parts = [*fragment[:-1], fragment[-1] + self.suffix * ends_word]
        after, before = [*range(1, len(parts)), -1], [-1, *range(len(parts) - 1)]
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(len(parts) - 1) if (r := self.ranks.get((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = left + right, "", after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := self.ranks.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return [self.ids[part] for part in parts if part]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of every word, from its fragments: a word is cut wherever two
        neighbours are joined in no token."""
        if not words:
            return []
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        word_ends = np.zeros(len(codes), bool)
        word_ends[np.cumsum([len(word) for word in words]) - 1] = True
        cuts = word_ends.copy()
        cuts[:-1] |= ~np.isin(codes[:-1] * len(self.inner) + codes[1:], self.joined)
        ends, ends_word = np.flatnonzero(cuts) + 1, word_ends[cuts]
        lengths = np.diff(ends, prepend=0)
        short = lengths <= SHORT
        long = [
            self._merge_long(text[end - length : end], last)
            for end, length, last in zip(*(x[~short].tolist() for x in (ends, lengths, ends_word)))
        ]
        counts = np.zeros(len(ends), np.int64)
        merged, counts[short] = self._merge_short(codes[np.repeat(short, lengths)], lengths[short], ends_word[short])
        counts[~short] = [len(ids) for ids in long]
        ids, from_short = np.zeros(counts.sum(), "<u4"), np.repeat(short, counts)
        ids[from_short] = merged
        ids[~from_short] = [i for own in long for i in own]
        joined = ids.tobytes()
        bounds = (4 * np.cumsum(counts)[ends_word]).tolist()
        return [joined[a:b] for a, b in zip([0, *bounds], bounds)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of every piece, from its words and special tokens."""
        if len(self._known_words) >= CACHE_WORDS:
            self._known_words = {}
        known = self._known_words
        split: list[list] = []  # of each piece: its words, and the ids of special tokens
        for piece in pieces:
            steps: list = []
            for part in self._special_pattern.split(piece) if self._special_pattern else [piece]:
                if part in self._special_ids:
                    steps.append(self._special_ids[part])
                elif part:
                    steps += self._words(part)
            split.append(steps)
        missing = [word for word in set().union(*split) if isinstance(word, str) and word not in known]
        missing.sort(key=len)  # fragments of like length are merged together with less padding
        known.update(zip(missing, self._encode_words(missing)))
        return [b"".join([known.get(step, step) for step in steps]) for steps in split]

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """Of each text its ids as little-endian unsigned 32-bit integers.  A
        space or line feed always ends a word, so the pieces between them are
        encoded once each and looked up afterwards."""
        if len(self._pieces) >= CACHE_PIECES:
            self._pieces = {}
        known = self._pieces
        split = [text.replace("\n", " ").split(" ") for text in texts]
        missing = [piece for piece in set().union(*split) if piece not in known]
        known.update(zip(missing, self._encode_pieces(missing)))
        for pieces in split:
            yield b"".join([known[piece] for piece in pieces])

    def decode(self, ids: bytes) -> str:
        """The text of ids as `encode_batch` returns them."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")].tolist())


@functools.lru_cache(maxsize=2)
def encoder(vocabulary_json: str) -> ForcedBoundaryBpe:
    """The encoder of a vocabulary, built once in each Python process."""
    return ForcedBoundaryBpe(vocabulary_json)


def read_vocabulary(path: str) -> str:
    """A vocabulary file's text; the driver reads it and ships it to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _mapped(batches: Iterator[pa.RecordBatch], vocabulary_json: str, digests: bool) -> Iterator[pa.RecordBatch]:
    bpe = encoder(vocabulary_json)
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            keys, texts = part.column(0), part.column(1)
            encoded = [(ids, bpe.decode(ids)) for ids in bpe.encode_batch([text or "" for text in texts.to_pylist()])]
            counts = pa.array([len(ids) // 4 for ids, _ in encoded], pa.int64())
            if digests:
                columns = [
                    pa.array([hashlib.sha256(ids).hexdigest() for ids, _ in encoded]),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for _, text in encoded]),
                ]
                names = ["ids_sha256", "decoded_sha256"]
            else:
                columns = [pa.array([ids for ids, _ in encoded], pa.binary()), pa.array([text for _, text in encoded], pa.string())]
                names = ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays([keys, counts, *columns], ["doc_id", "n_tokens", *names])


def encode_documents(docs: DataFrame, vocabulary_path: str, digests: bool = False) -> DataFrame:
    """Encode and decode every whole text.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and
    decoded; with `digests`, the SHA-256 of both in lowercase hex instead, as
    ids_sha256 and decoded_sha256.  A null or empty text has no tokens and
    decodes to an empty text.  Only doc_id and text are read; repeated rows are
    encoded each.  There is no shuffle: a task holds one batch of texts and the
    bounded cache.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    fields = "ids_sha256 string, decoded_sha256 string" if digests else "ids binary, decoded string"
    vocabulary = read_vocabulary(vocabulary_path)
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        lambda batches: _mapped(batches, vocabulary, digests), f"doc_id {key}, n_tokens long, {fields}"
    )
