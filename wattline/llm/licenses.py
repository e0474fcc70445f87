"""License scan: winnowed fingerprints of notice templates pick candidate places
in a text, and an alignment there reports how much of the template is there."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattline.llm.notices import Notice, standard_notices

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SKIPPED = bytes(c for c in range(256) if not (48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122))
GRAM, WINDOW = 8, 4
LONG = 400  # letters from which a template is a whole text, known by many fingerprints
WORD_END = re.compile(rb"[0-9A-Za-z]*(?:\.[0-9]+)*")


def squash(text: bytes) -> bytes:
    """Only the ASCII letters, in lower case, and digits of a UTF-8 text."""
    return text.translate(LOWER, SKIPPED)


def winnow(squashed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a squashed text and their positions: the least 8-gram hash of every 4 in a row.

    Two texts that share 11 letters in a row share a fingerprint there.
    """
    b = np.frombuffer(squashed, dtype=np.uint8).astype(np.uint64)
    if len(b) < GRAM + WINDOW - 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for step in (1, 2, 4):
        b = b[:-step] | b[step:] << np.uint64(8 * step)
    h = b * np.uint64(0x9E3779B97F4A7C15)
    least = np.minimum(h[:-1], h[1:])
    least = np.minimum(least[:-2], least[2:])
    return least, np.arange(len(least))


def align(template: bytes, text: bytes, anchored: bool = False) -> tuple[int, int]:
    """(edits, end) of the best alignment of the whole template with a part of ``text``.

    The part starts anywhere, or at the first letter if ``anchored``. One bit
    per template letter holds a column of the edit-distance table (Myers).
    """
    places: dict[int, int] = defaultdict(int)
    for i, letter in enumerate(template):
        places[letter] |= 1 << i
    mask, last = (1 << len(template)) - 1, 1 << len(template) - 1
    up, down, edits = mask, 0, len(template)
    best = edits, 0
    for end, letter in enumerate(text, 1):
        same = places.get(letter, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (mask & ~(across | up)), up & across
        edits += bool(more & last) - bool(less & last)
        more, less = more << 1 | anchored, less << 1
        same |= down
        up, down = (less | ~(same | more)) & mask, more & same & mask
        if edits < best[0]:
            best = edits, end
    return best


class NoticeScanner:
    """Inverted index from winnowed fingerprints to places in the templates."""

    def __init__(self, notices: Sequence[Notice], min_coverage: float = 0.85):
        self.min_coverage = min_coverage
        self.names = [n.license for n in notices]
        self.must = [re.compile(n.must.encode(), re.IGNORECASE | re.DOTALL) for n in notices]
        self.templates = [squash(n.text.encode()) for n in notices]
        self.index = defaultdict(set)
        self.least_hits = []
        for number, template in enumerate(self.templates):
            step = 1 if len(template) < LONG else 16
            seeds = [*zip(*winnow(template))][::step]
            self.least_hits.append(1 if step == 1 else max(2, len(seeds) // 8))
            for value, at in seeds:
                self.index[int(value)].add((number, int(at)))
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[[v >> 44 for v in self.index]] = True

    def _places(self, squashed: bytes) -> list[tuple[int, int, int]]:
        """(template, start, end) of each part of the text that may hold a template, with room for all edits allowed."""
        values, _ = winnow(squashed)
        starts = defaultdict(set)
        for at in np.flatnonzero(self.known[values >> np.uint64(44)]):
            for number, place in self.index.get(int(values[at]), ()):
                starts[number].add(int(at) - place)
        parts = []
        for number, places in starts.items():
            size = len(self.templates[number])
            room, group = max(12, int(size * (1 - self.min_coverage)) + 1), []
            for place in [*sorted(places), None]:
                if group and (place is None or place - group[0] > room):
                    if len(group) >= self.least_hits[number]:
                        parts.append((number, max(0, group[0] - room), min(len(squashed), group[-1] + size + room)))
                    group = []
                group.append(place)
        return parts

    def scan(self, text: bytes | None) -> list[tuple[str, float, int, int]]:
        """(license, coverage, start, end) of each notice found, in code points; the best one where several overlap."""
        squashed = squash(text or b"")
        parts = self._places(squashed)
        if not parts:
            return []
        raw = np.frombuffer(text, np.uint8)
        letters = np.flatnonzero(~np.isin(raw, np.frombuffer(SKIPPED, np.uint8)))

        def named(number: int, start: int, end: int) -> bool:
            """Whether the passage, up to the end of its last word or number, has what its license must have."""
            stop = WORD_END.match(text, int(letters[end - 1]) + 1).end()
            return self.must[number].search(text, int(letters[start]), stop) is not None

        found, rest = [], []
        for number, low, high in parts:
            template = self.templates[number]
            if high <= low or not named(number, low, high):
                continue
            start = squashed.find(template, low, high)
            if start >= 0 and named(number, start, start + len(template)):
                found.append((1.0, start, start + len(template), number))
            else:
                rest.append((number, low, high))
        verbatim = [hit[1:3] for hit in found]
        for number, low, high in rest:
            template, middle = self.templates[number], (low + high) // 2
            if any(a <= middle < b and len(template) <= b - a for a, b in verbatim):
                continue  # a part of a longer notice that stands there word for word
            edits, size = align(template, squashed[low:high])
            if 1 - edits / len(template) < self.min_coverage:
                continue
            end = low + size
            start = end - align(template[::-1], squashed[low:end][::-1], anchored=True)[1]
            if named(number, start, end):
                found.append((1 - edits / len(template), start, end, number))
        kept: list[tuple] = []
        for hit in sorted(found, key=lambda f: (-round(f[0] * len(self.templates[f[3]])), -f[0], f[1], f[3])):
            if all(hit[2] <= k[1] or hit[1] >= k[2] for k in kept):
                kept.append(hit)
        point = np.cumsum((raw & 0xC0) != 0x80) - 1
        return sorted((self.names[n], c, int(point[letters[a]]), int(point[letters[b - 1]]) + 1) for c, a, b, n in kept)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] | None = None, min_coverage: float = 0.85) -> DataFrame:
    """(doc_id, license, coverage, start, end) for every notice in every whole text.

    ``coverage`` is the share of the template's letters that the aligned passage
    has; start and end are code points, end exclusive. Texts without a notice,
    empty and NULL texts have no row; repeated documents have rows each. Without
    ``notices``, the standard ones are looked for.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(NoticeScanner(notices or standard_notices(), min_coverage))

    def run(batches):
        for batch in batches:
            rows = [(doc_id, *hit) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                    for hit in scanner.value.scan(text)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "license", "coverage", "start", "end"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, license string, coverage double, start long, end long")
