"""Benchmark decontamination: a generalised suffix automaton of the test items
reads every training document word by word, tracks the longest match, and marks
each place where a window of an item occurs."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from wattline.llm.batches import map_columns, stored

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORDS_ONLY = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                   for c in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Bytes that an automaton takes for each byte of its items' text.
MEMORY_PER_LETTER = 200


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or b"").translate(WORDS_ONLY).split()


@dataclass
class ItemAutomaton:
    """Suffix automaton over the words of all items.

    ``ending[state]`` lists, longest first, the windows that end where the
    automaton is in that state: (words in the window, ids of items holding it).
    A window is ``width`` consecutive words of an item, or all words of a
    shorter item.
    """

    width: int
    vocabulary: dict[bytes, int]
    moves: list[dict[int, int]]
    link: list[int]
    longest: list[int]
    ending: list[tuple[tuple[int, frozenset], ...]]

    def matches(self, text: list[bytes]) -> list[tuple[int, int, frozenset]]:
        """(first word, word after the last, item ids) of every window occurrence, in order of its end."""
        moves, link, longest, ending, known = self.moves, self.link, self.longest, self.ending, self.vocabulary.get
        state = length = 0
        found = []
        for at, word in enumerate(text):
            symbol = known(word)
            if symbol is None:
                state = length = 0
                continue
            while symbol not in moves[state]:
                state = link[state]
                if state < 0:
                    break
                length = longest[state]
            if state < 0:
                state = length = 0
                continue
            state, length = moves[state][symbol], length + 1
            for size, items in ending[state]:
                if size <= length:
                    found.append((at + 1 - size, at + 1, items))
        return found


def build_automaton(items: list[tuple[object, bytes | None]], width: int = 13) -> ItemAutomaton:
    """Automaton of (id, text) items. Items without words have no window; a NULL id matches but is not reported."""
    vocabulary: dict[bytes, int] = {}
    moves, link, longest = [{}], [-1], [0]

    def split(state: int, symbol: int, target: int) -> int:
        """A copy of ``target`` for the shorter strings that reach it from ``state``."""
        copy = len(moves)
        moves.append(dict(moves[target]))
        link.append(link[target])
        longest.append(longest[state] + 1)
        link[target] = copy
        while state >= 0 and moves[state].get(symbol) == target:
            moves[state][symbol] = copy
            state = link[state]
        return copy

    texts = [(item, [vocabulary.setdefault(w, len(vocabulary)) for w in words(text)]) for item, text in items]
    for _, text in texts:
        last = 0
        for symbol in text:
            target = moves[last].get(symbol)
            if target is not None:
                last = target if longest[target] == longest[last] + 1 else split(last, symbol, target)
                continue
            made, state = len(moves), last
            moves.append({})
            link.append(0)
            longest.append(longest[last] + 1)
            while state >= 0 and symbol not in moves[state]:
                moves[state][symbol] = made
                state = link[state]
            if state >= 0:
                target = moves[state][symbol]
                link[made] = target if longest[target] == longest[state] + 1 else split(state, symbol, target)
            last = made

    # Each window is the one string of its length in some state; find that state and note the item there.
    holders: dict[tuple[int, int], set] = defaultdict(set)
    for item, text in texts:
        size = min(width, len(text))
        state = length = 0
        for symbol in text:
            state, length = moves[state][symbol], length + 1
            if length >= size:
                home = state
                while longest[link[home]] >= size:
                    home = link[home]
                holders[home, size].update([] if item is None else [item])
    own = defaultdict(list)
    for (state, size), held in holders.items():
        own[state].append((size, frozenset(held)))
    ending: list = [()] * len(moves)
    for state in sorted(range(1, len(moves)), key=longest.__getitem__):
        ending[state] = (*sorted(own.get(state, ()), key=lambda w: -w[0]), *ending[link[state]])
    return ItemAutomaton(width, vocabulary, moves, link, longest, ending)


def load_automaton(items: DataFrame, width: int = 13, part: int = 0, parts: int = 1) -> ItemAutomaton:
    """Automaton of a benchmark table (item_id, text), or of one of ``parts`` parts of its items."""
    rows = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
            .select("item_id", F.col("text").cast("binary").alias("text")).collect())
    return build_automaton([(r["item_id"], None if r["text"] is None else bytes(r["text"])) for r in rows], width)


def load_automata(items: DataFrame, width: int = 13, max_megabytes: int = 200) -> Iterator[ItemAutomaton]:
    """Automata of a benchmark table (item_id, text), each over a part of the items.

    An automaton goes to every task, so there are as many parts as keep each
    below ``max_megabytes`` of memory. They are built one after the other, when
    they are asked for. An item is never divided.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size * MEMORY_PER_LETTER // (max_megabytes * 1_000_000)))
    for part in range(parts):
        yield load_automaton(items, width, part, parts)


def _merged(matches: Iterable[Sequence]) -> list[list[int]]:
    """Overlapping or touching word ranges as one."""
    spans: list[list[int]] = []
    for start, end in sorted((m[0], m[1]) for m in matches):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans


def _found(text: bytes | None, marks: str | None, automaton: ItemAutomaton) -> tuple[int, list, list, list]:
    """(word count, spans of all windows, spans of full windows, item ids as text), with what ``marks`` has from before."""
    tokens = words(text)
    matches = automaton.matches(tokens)
    spans, full, items = json.loads(marks) if marks else ([], [], [])
    return (len(tokens), _merged([*spans, *matches]),
            _merged([*full, *(m for m in matches if m[1] - m[0] >= automaton.width)]),
            sorted({*items, *(str(i) for _, _, held in matches for i in held)}))


def _read_all_but_last(docs: DataFrame, automata: ItemAutomaton | Iterable[ItemAutomaton]) -> tuple[DataFrame, Broadcast]:
    """``docs`` with a column ``benchmark_marks`` of what all automata but the last find, and the last one.

    Each has a pass of its own, so that a task never holds two.
    """
    context = docs.sparkSession.sparkContext
    automata = iter([automata] if isinstance(automata, ItemAutomaton) else automata)
    docs, shared = docs.withColumn("benchmark_marks", F.lit(None).cast("string")), context.broadcast(next(automata))
    for following in automata:
        def mark(texts, marks, shared=shared):
            return [[json.dumps(_found(t, m, shared.value)[1:]) for t, m in zip(texts, marks)]]

        binary = docs.withColumn("benchmark_text", F.col("text").cast("binary"))
        docs = stored(map_columns(binary, ["benchmark_text", "benchmark_marks"], {"benchmark_marks": "string"}, mark,
                                  keep=[c for c in docs.columns if c != "benchmark_marks"]), "benchmark-marks")
        shared.unpersist()
        shared = context.broadcast(following)
    return docs, shared


def exceeds(n_hit: int, n_words: int, coverage: float) -> bool:
    """True when item windows cover at least ``coverage`` of a document's words."""
    return n_hit > 0 and n_hit >= coverage * n_words


def find_contamination(docs: DataFrame, automata: ItemAutomaton | Iterable[ItemAutomaton],
                       coverage: float = 0.05) -> DataFrame:
    """Per document: word count, words inside item windows, the items found, and whether coverage is too high.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined
    ids, sorted as text), contaminated, items (the ids as text), hit_spans
    (start:end in words). NULL and empty texts have no words and are clean.
    """
    texts, shared = _read_all_but_last(docs.select("doc_id", F.col("text").cast("binary").alias("text")), automata)

    def run(texts, marks):
        rows = []
        for text, mark in zip(texts, marks):
            n_words, spans, _, items = _found(text, mark, shared.value)
            n_hit = sum(end - start for start, end in spans)
            rows.append((n_words, n_hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(),
                         exceeds(n_hit, n_words, coverage), items, [f"{a}:{b}" for a, b in spans]))
        return list(zip(*rows))

    return map_columns(texts, ["text", "benchmark_marks"], {
        "n_words": "long", "n_hit": "long", "n_items": "long", "items_sha256": "string", "contaminated": "boolean",
        "items": "array<string>", "hit_spans": "array<string>"}, run, keep=["doc_id"])


def remove_contamination(docs: DataFrame, automata: ItemAutomaton | Iterable[ItemAutomaton],
                         coverage: float = 0.05) -> DataFrame:
    """Documents without benchmark text, with all their columns.

    A document of which windows cover ``coverage`` or more goes; from any other
    the matched passages are cut (as a whole, from their first word to their
    last) and the rest of its text stays as it was. Items shorter than a full
    window count towards coverage but are not cut: a text that holds a common
    word or phrase is not a copy of the item. Untouched texts are
    returned unchanged; ``n_chars`` keeps the length of the text as it arrived.
    """
    import pyarrow as pa

    schema, place = docs.schema, docs.columns.index("text")
    marked, shared = _read_all_but_last(docs, automata)

    def run(batches):
        for batch in batches:
            texts, marks, keep = batch.column(place).to_pylist(), batch.column("benchmark_marks").to_pylist(), []
            batch = batch.select(schema.names)
            for i, (text, mark) in enumerate(zip(texts, marks)):
                raw = (text or "").encode()
                n_words, spans, cuts, _ = _found(raw, mark, shared.value)
                keep.append(not exceeds(sum(b - a for a, b in spans), n_words, coverage))
                if cuts and keep[-1]:
                    at = [m.span() for m in WORD.finditer(raw)]
                    for start, end in reversed(cuts):
                        raw = raw[:at[start][0]] + raw[at[end - 1][1]:]
                    texts[i] = raw.decode()
            columns = list(batch.columns)
            columns[place] = pa.array(texts, type=batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(keep, type=pa.bool_()))

    return marked.select(*schema.names, "benchmark_marks").mapInArrow(run, schema)
