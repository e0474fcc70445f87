"""Periodic runs in texts: stretches that repeat the same few words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that spans at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words
and that no neighbouring word extends. Runs are found with a suffix automaton
over words and link-cut access to its suffix links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from wattline.llm.batches import map_columns

MIN_WORDS = 6
MIN_REPEATS = 4


def repetitive_parts(hashes: np.ndarray, max_depth: int = 30) -> list[tuple[int, int]]:
    """(begin, end) of the parts of a text that can hold runs, from the hashes of its words.

    Every three consecutive words inside a run occur at least three times in it.
    So a sequence that is rarer within its part belongs to no run, and the part
    is divided there. Equal buckets of different sequences only keep more.
    """
    with np.errstate(over="ignore"):
        triples = (hashes[:-2] * 0x9E3779B97F4A7C1 + hashes[1:-1]) * 0x2545F4914F6CDD1D + hashes[2:]
    triples ^= triples >> 29
    found, open_parts = [], [(0, len(triples), 0)]
    while open_parts:
        begin, end, depth = open_parts.pop()
        part = triples[begin:end] & ((1 << (4 * (end - begin)).bit_length()) - 1)
        often = np.bincount(part)[part] >= 3
        if depth == max_depth or often.all():
            found.append((begin, end + 2))
            continue
        edges = np.flatnonzero(np.diff(often, prepend=False, append=False)).reshape(-1, 2)
        open_parts += [(begin + b, begin + e, depth + 1) for b, e in edges.tolist() if e - b >= MIN_WORDS - 2]
    return found


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """(suffix links, longest lengths, state of every prefix) of the suffix automaton; state 0 is the empty word."""
    moves, links, lengths, ends, last = [{}], [-1], [0], [], 0
    for word in words:
        new = len(links)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        state = last
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = links[state]
        if state >= 0:
            target = moves[state][word]
            if lengths[target] > lengths[state] + 1:
                copy = len(links)
                moves.append(moves[target].copy())
                lengths.append(lengths[state] + 1)
                links.append(links[target])
                links[target] = copy
                while state >= 0 and moves[state].get(word) == target:
                    moves[state][word] = copy
                    state = links[state]
                target = copy
            links[new] = target
        ends.append(new)
        last = new
    return links, lengths, ends


class LastOccurrences:
    """Where the suffixes of each prefix ended before, kept as coloured paths of a link-cut tree.

    The tree is that of the suffix links. A path segment holds suffixes that
    last ended at the same word; it is a splay tree, ordered by length, whose
    root carries that word's number. Node 0 stands for none.
    """

    def __init__(self, links: list[int], lengths: list[int]):
        self.up = [0, *(link + 1 for link in links)]
        self.lengths = [0, *lengths]
        self.shorter = [0] * len(self.up)
        self.longer = [0] * len(self.up)
        self.seen = [-1] * len(self.up)

    def _raise(self, node: int) -> None:
        """Make ``node`` the root of its segment's splay tree."""
        up, shorter, longer = self.up, self.shorter, self.longer
        while True:
            above = up[node]
            on_left = shorter[above] == node
            if not above or not (on_left or longer[above] == node):
                return
            top = up[above]
            top_left = shorter[top] == above
            inner = top and (top_left or longer[top] == above)
            if not inner:
                self.seen[node] = self.seen[above]
                turns = ((above, on_left),)
            else:
                over = up[top]
                if not over or not (shorter[over] == top or longer[over] == top):
                    self.seen[node] = self.seen[top]
                turns = ((top, top_left), (above, on_left)) if top_left == on_left else ((above, on_left), (top, top_left))
            for parent, left in turns:
                child = shorter[parent] if left else longer[parent]
                if left:
                    moved = shorter[parent] = longer[child]
                    longer[child] = parent
                else:
                    moved = longer[parent] = shorter[child]
                    shorter[child] = parent
                if moved:
                    up[moved] = parent
                over = up[child] = up[parent]
                if over:
                    if shorter[over] == parent:
                        shorter[over] = child
                    elif longer[over] == parent:
                        longer[over] = child
                up[parent] = child

    def append(self, state: int, position: int) -> list[tuple[int, int]]:
        """Colour all suffixes of the prefix ``state`` with ``position``.

        Returns (earlier position, longest suffix that last ended there) for
        every segment that the path met.
        """
        met, below, node = [], 0, state + 1
        while node:
            self._raise(node)
            before = self.seen[node]
            if before >= 0:
                met.append((before, self.lengths[node]))
            rest = self.longer[node]
            if rest:
                self.seen[rest] = before
            self.longer[node] = below
            below, node = node, self.up[node]
        self.seen[below] = position
        return met


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a list of words, by start and period.

    A suffix of length m that ends here and last ended q words before makes a
    stretch of m + q words with smallest period q; m is the greatest possible, so
    no word before extends it. It is a whole run once the next word breaks the period.
    """
    links, lengths, ends = suffix_automaton(words)
    occurrences, found = LastOccurrences(links, lengths), []
    for i, state in enumerate(ends):
        for before, same in occurrences.append(state, i):
            period = i - before
            length = same + period
            if (same >= (MIN_REPEATS - 1) * period and length >= MIN_WORDS
                    and (i + 1 == len(words) or words[i + 1] != words[i + 1 - period])):
                found.append((i + 1 - length, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text and the text with each run cut to its first period, words joined by single spaces."""
    words = (text or "").encode().split()
    runs: list[tuple[int, int, int]] = []
    if len(words) >= MIN_WORDS:
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        for begin, end in sorted(repetitive_parts(hashes)):
            runs += [(begin + start, length, period) for start, length, period in runs_of(words[begin:end])]
    if runs:
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return runs, b" ".join(words).decode()


def detect_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every row with the runs in its text, and the text without the repeats.

    ``run_starts``, ``run_lengths`` and ``run_periods`` (words, counted from 0)
    list the runs by start, then period. ``collapsed`` keeps only the first
    period of every run, words joined by single spaces. Words are separated by
    ASCII white space. A NULL or empty text has no runs and collapses to an
    empty text. Rows are treated one by one, so repeated rows and ids stay as
    they are. Memory follows the longest repetitive part of one text.
    """
    def measure(texts: list) -> tuple:
        results = [find_runs(t) for t in texts]
        columns = [[[run[k] for run in runs] for runs, _ in results] for k in range(3)]
        return *columns, [collapsed for _, collapsed in results]

    return map_columns(docs, [text], {"run_starts": "array<long>", "run_lengths": "array<long>",
                                      "run_periods": "array<long>", "collapsed": "string"}, measure, keep)
