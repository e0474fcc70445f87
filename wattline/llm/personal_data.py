"""Personal data in text: fixed patterns plus a character-level bidirectional
LSTM with a conditional random field (CRF), trained in numpy on labelled spans."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, functions as F

from wattline.llm.batches import map_columns

KINDS = ("email", "ip", "card", "phone")
TAGS = 1 + 2 * len(KINDS)  # 0 outside, then for each kind one tag for its first character and one for the rest
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Checksum of card numbers."""
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(t - 9 * (t > 9) for t in twice)) % 10 == 0


def plausible(kind: str, found: str) -> bool:
    """Whether text of the right shape can be of its kind: value ranges, number of digits, checksum."""
    digits = re.sub(r"[^0-9]", "", found)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Looking outwards from each @ keeps the time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = max(done, at + 1)
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) by fixed patterns, in the order of :data:`KINDS` and of the text.

    Matches of one kind don't overlap; a match that is not plausible is dropped
    and not tried again in part. Offsets count code points, ends are exclusive.
    """
    spans = [("email", a, b) for a, b in _emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if plausible(kind, m.group())]
    return spans


def characters(text: str) -> np.ndarray:
    """Input symbols: ASCII by code with all digits as one and letters in lower case, other characters as one."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return np.where((codes >= 48) & (codes <= 57), 48, np.minimum(codes, 127)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _legal_moves() -> np.ndarray:
    """Penalty matrix: inner tags follow only the first or an inner character of the same kind."""
    penalty = np.zeros((TAGS, TAGS))
    for inner in range(2, TAGS, 2):
        penalty[:, inner] = -1e4
        penalty[[inner - 1, inner], inner] = 0
    return penalty


class SpanTagger:
    """Bidirectional LSTM over characters whose outputs score tags; a CRF scores tag transitions."""

    def __init__(self, hidden: int = 16, seed: int = 5):
        rng, self.hidden = np.random.default_rng(seed), hidden
        self.params = {}
        for way in ("forward", "backward"):
            self.params[f"{way}_input"] = rng.normal(0, 0.3, (128, 4 * hidden))
            self.params[f"{way}_state"] = rng.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
        self.params["output"] = rng.normal(0, 0.3, (2 * hidden, TAGS))
        self.params["bias"] = np.zeros(TAGS)
        self.params["moves"] = np.zeros((TAGS, TAGS))
        self.penalty = _legal_moves()

    def _lstm(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States (time, batch, hidden) of one direction over ``x`` (time, batch), and what training needs of each step."""
        size, w, u = self.hidden, self.params[f"{way}_input"], self.params[f"{way}_state"]
        h = c = np.zeros((x.shape[1], size))
        states, steps = np.empty((*x.shape, size)), []
        for t in range(len(x)):
            z = w[x[t]] + h @ u
            gates, new = _sigmoid(z[:, :3 * size]), np.tanh(z[:, 3 * size:])
            before, last = c, h
            c = gates[:, size:2 * size] * c + gates[:, :size] * new
            squashed = np.tanh(c)
            h = gates[:, 2 * size:] * squashed
            states[t] = h
            steps.append((last, before, gates, new, squashed))
        return states, steps

    def emissions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        """Tag scores (time, batch, tag) of symbols (time, batch)."""
        ahead, first = self._lstm("forward", x)
        back, second = self._lstm("backward", x[::-1])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ self.params["output"] + self.params["bias"], states, first, second

    def loss(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences, and its gradient for every parameter."""
        scores, states, first, second = self.emissions(x)
        moves, (length, batch) = self.params["moves"] + self.penalty, x.shape
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        start = np.where(np.arange(TAGS) % 2 + (np.arange(TAGS) == 0) > 0, 0, -1e4)
        alpha[0] = scores[0] + start
        for t in range(1, length):
            alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            beta[t] = _log_sum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        rows, times = np.arange(batch), np.arange(length)[:, None]
        gold = scores[times, rows, tags].sum(axis=0) + moves[tags[:-1], tags[1:]].sum(axis=0) + start[tags[0]]
        d_scores = np.exp(alpha + beta - total[:, None])
        d_moves = np.zeros((TAGS, TAGS))
        for t in range(1, length):
            d_moves += np.exp(alpha[t - 1][:, :, None] + moves + (scores[t] + beta[t])[:, None, :]
                              - total[:, None, None]).sum(axis=0)
        d_scores[times, rows, tags] -= 1
        np.subtract.at(d_moves, (tags[:-1], tags[1:]), 1)
        d_scores /= batch
        grads = {"moves": d_moves / batch, "bias": d_scores.sum(axis=(0, 1)),
                 "output": np.tensordot(states, d_scores, ((0, 1), (0, 1)))}
        d_states = d_scores @ self.params["output"].T
        self._lstm_gradient("forward", x, d_states[:, :, :self.hidden], first, grads)
        self._lstm_gradient("backward", x[::-1], d_states[::-1, :, self.hidden:], second, grads)
        return float((total - gold).mean()), grads

    def _lstm_gradient(self, way: str, x: np.ndarray, d_states: np.ndarray, steps: list, grads: dict) -> None:
        size, u = self.hidden, self.params[f"{way}_state"]
        d_u, d_z = np.zeros_like(u), np.empty((*x.shape, 4 * size))
        d_h = d_c = np.zeros((x.shape[1], size))
        for t in range(len(x) - 1, -1, -1):
            last, before, gates, new, squashed = steps[t]
            take, keep, show = gates[:, :size], gates[:, size:2 * size], gates[:, 2 * size:]
            d_h = d_h + d_states[t]
            d_c = d_c + d_h * show * (1 - squashed ** 2)
            d_gates = np.concatenate([d_c * new, d_c * before, d_h * squashed], axis=1) * gates * (1 - gates)
            d_z[t] = np.concatenate([d_gates, d_c * take * (1 - new ** 2)], axis=1)
            d_u += last.T @ d_z[t]
            d_h, d_c = d_z[t] @ u.T, d_c * keep
        grads[f"{way}_state"] = d_u
        grads[f"{way}_input"] = np.zeros((128, 4 * size))
        np.add.at(grads[f"{way}_input"], x.ravel(), d_z.reshape(-1, 4 * size))

    def train(self, x: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 48, rate: float = 0.02) -> None:
        """Adam over random batches of windows (window, time)."""
        rng, first, second = np.random.default_rng(9), {}, {}
        for step in range(1, steps + 1):
            take = rng.integers(0, len(x), batch)
            _, grads = self.loss(x[take].T, tags[take].T)
            norm = np.sqrt(sum((g ** 2).sum() for g in grads.values()))
            for name, g in grads.items():
                g = g * min(1.0, 5 / (norm + 1e-9))
                first[name] = 0.9 * first.get(name, 0) + 0.1 * g
                second[name] = 0.99 * second.get(name, 0) + 0.01 * g ** 2
                self.params[name] -= rate * (1 - step / (steps + 1)) * (first[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Most likely legal tags (time, batch) for tag scores (time, batch, tag)."""
        moves = self.params["moves"] + self.penalty
        best = scores[0] + np.where(np.arange(TAGS) % 2 + (np.arange(TAGS) == 0) > 0, 0, -1e4)
        came = np.empty(scores.shape, dtype=np.int8)
        for t in range(1, len(scores)):
            options = best[:, :, None] + moves
            came[t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[t]
        tags = np.empty(scores.shape[:2], dtype=np.int64)
        tags[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = came[t, np.arange(scores.shape[1]), tags[t]]
        return tags


@dataclass
class PersonalDataModel:
    """Trained tagger and its window length. Windows overlap by half."""

    tagger: SpanTagger
    window: int = 64

    def stretches(self, text: str) -> list[tuple[int, int]]:
        """Ranges of overlapping windows that hold a digit or an @.

        Every kind of personal data needs one, so a window without any can't
        hold a span and isn't read.
        """
        step, ranges = self.window // 2, []
        for mark in MARK.finditer(text):
            place = mark.start() // step
            start, end = max(0, place - 1) * step, (place + 2) * step
            if ranges and start <= ranges[-1][1]:
                ranges[-1][1] = max(end, ranges[-1][1])
            else:
                ranges.append([start, end])
        return [(a, b) for a, b in ranges]

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Plausible spans that the tagger sees in each text.

        Each window is scored by the LSTM. Where windows overlap, a character's
        scores are averaged, weighing the window higher that has it nearer to
        its middle; the CRF then decodes each stretch of windows as a whole. Very
        long stretches are decoded in overlapping pieces, to bound the memory.
        """
        step, window = self.window // 2, self.window
        places = [(i, a, b) for i, text in enumerate(texts) for start, end in self.stretches(text)
                  for a, b in pieces(start, end, step)]
        found: list[list[Span]] = [[] for _ in texts]
        places.sort(key=lambda p: p[2] - p[1])
        weight = np.minimum(np.arange(1, window + 1), np.arange(window, 0, -1))[:, None].astype(float)
        group: list[tuple[int, int, int]] = []
        for n, place in enumerate(places):
            group.append(place)
            if n + 1 < len(places) and len(group) * (places[n + 1][2] - places[n + 1][1]) < 40_000:
                continue
            longest = group[-1][2] - group[-1][1]
            symbols = np.full((len(group), longest), 32, dtype=np.int64)
            for row, (i, a, b) in enumerate(group):
                seen = characters(texts[i][a:b])
                symbols[row, :len(seen)] = seen
            starts = np.arange(0, longest - step, step)
            windows = symbols[:, starts[:, None] + np.arange(window)].reshape(-1, window)
            seen = np.concatenate([self.tagger.emissions(windows[i:i + 1024].T)[0] for i in range(0, len(windows), 1024)], axis=1)
            seen = seen.reshape(window, len(group), len(starts), TAGS) * weight[:, None, None]
            scores, weights = np.zeros((longest, len(group), TAGS)), np.zeros((longest, 1, 1))
            for n_start, start in enumerate(starts):
                scores[start:start + window] += seen[:, :, n_start]
                weights[start:start + window] += weight[:, None]
            tags = self.tagger.decode(scores / weights)
            for row, (i, a, _) in enumerate(group):
                found[i] += [(k, s, e) for k, s, e in tagged_spans(tags[:, row], a)
                             if e <= len(texts[i]) and _complete(k, texts[i][s:e])]
            group = []
        return [without_overlaps(spans) for spans in found]


def pieces(start: int, end: int, step: int, steps: int = 512, shared: int = 16) -> list[tuple[int, int]]:
    """A range cut into pieces of at most ``steps`` steps, each sharing ``shared`` steps with the next."""
    length, advance = steps * step, (steps - shared) * step
    return [(a, min(a + length, end)) for a in range(start, max(end - shared * step, start + 1), advance)]


def without_overlaps(spans: list[Span]) -> list[Span]:
    """Spans in order of place; of those that overlap, which pieces with a common part may give, the longest stay."""
    kept: list[Span] = []
    for span in sorted(set(spans), key=lambda s: (s[1], -s[2])):
        if kept and span[1] < kept[-1][2]:
            if span[2] - span[1] > kept[-1][2] - kept[-1][1]:
                kept[-1] = span
        else:
            kept.append(span)
    return kept


def tagged_spans(tags: np.ndarray, offset: int = 0) -> list[Span]:
    """Spans that a tag sequence marks."""
    spans = []
    for start in np.flatnonzero(tags % 2 == 1):
        end = start + 1
        while end < len(tags) and tags[end] == tags[start] + 1:
            end += 1
        spans.append((KINDS[tags[start] // 2], int(start) + offset, int(end) + offset))
    return spans


def _complete(kind: str, found: str) -> bool:
    """Whether tagged text has the parts its kind needs and is plausible."""
    if kind == "email":
        local, at, domain = found.partition("@")
        return bool(local and at and "." in domain)
    return (kind != "ip" or re.fullmatch(r"[0-9]+(\.[0-9]+){3}", found) is not None) and plausible(kind, found)


def all_spans(texts: list[str], model: PersonalDataModel) -> list[tuple[list[Span], list[Span]]]:
    """(pattern spans, all spans) of each text. Pattern spans stay; tagged ones are added where they overlap none."""
    result = []
    for text, tagged in zip(texts, model.find(texts)):
        base = pattern_spans(text)
        spans, covered = list(base), bytearray(len(text))
        for _, start, end in base:
            covered[start:end] = b"\1" * (end - start)
        spans += [s for s in tagged if not any(covered[s[1]:s[2]])]
        result.append((base, sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return result


def training_windows(texts: list[str], window: int, max_spans: int = 2_000) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Symbols and tags of windows around labelled spans and around other digits.

    Labels are the pattern spans. Each phone number also appears without its
    plus sign, so that the tagger learns the form and not the sign. A text with
    more than ``max_spans`` spans gives windows around evenly chosen ones.
    """
    symbols, tags = [], []
    for text in texts:
        spans = pattern_spans(text)
        marked = np.zeros(len(text) + window, dtype=np.int8)
        for kind, a, b in spans:
            marked[a:b] = 2 + 2 * KINDS.index(kind)
            marked[a] -= 1
        others = list(islice((m.start() for m in re.finditer(r"[0-9@]\S*", text) if not marked[m.start()]), 20))
        chosen = spans[::-(-len(spans) // max_spans) or 1]
        for n, (at, plus) in enumerate([(a, 0) for _, a, _ in chosen] + [(a, 1) for k, a, _ in chosen if k == "phone"]
                                       + [(a, 0) for a in others] + [(len(text) // 2, 0)]):
            start = max(0, at - (7 + 31 * n + len(text)) % (window - 24))
            part, marks = text[start:start + window], marked[start:start + window].astype(np.int64)
            marks[0] -= marks[0] > 0 and marks[0] % 2 == 0  # a span cut by the window begins with it
            seen = np.full(window, 32, dtype=np.int64)
            seen[:len(part)] = characters(part)
            if plus:
                cut = at - start
                seen, marks = np.append(np.delete(seen, cut), 32), np.append(np.delete(marks, cut), 0)
                marks[cut] -= marks[cut] > 0 and marks[cut] % 2 == 0
            symbols.append(seen)
            tags.append(marks)
    return symbols, tags


def fit(docs: DataFrame, max_documents: int = 20_000, max_windows: int = 4_000, window: int = 64,
        steps: int = 400) -> PersonalDataModel:
    """Train the tagger on labelled windows from about ``max_documents`` documents, chosen by a hash of their text.

    At most ``max_windows`` windows, again by hash, reach the driver. Without
    any window the untrained tagger is replaced by one that marks nothing.
    """
    share = max(1, docs.count() // max_documents)
    texts = docs.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(share)) == 0)).select("text")

    def run(texts):
        made = [training_windows([t], window) for t in texts]
        return [[np.concatenate(m[0]) for m in made], [np.concatenate(m[1]) for m in made]]

    windows = map_columns(texts, ["text"], {"symbols": "array<int>", "tags": "array<int>"}, run)
    each = F.explode(F.expr(f"""transform(sequence(1, size(tags), {window}),
        i -> struct(slice(symbols, i, {window}) AS symbols, slice(tags, i, {window}) AS tags))"""))
    # Windows with a label come first: most text has none.
    sample = (windows.select(each.alias("w")).select("w.*")
              .withColumn("plain", F.array_max("tags") == 0).withColumn("order", F.xxhash64("symbols")))
    labelled = sample.where("NOT plain").orderBy("order").limit(max_windows * 3 // 4)
    rows = labelled.unionByName(sample.where("plain").orderBy("order").limit(max_windows // 4)).toPandas()
    tagger = SpanTagger()
    if len(rows):
        tagger.train(np.stack(rows["symbols"]).astype(np.int64), np.stack(rows["tags"]).astype(np.int64), steps)
    else:
        tagger.params["bias"][1:] = -1e3
    return PersonalDataModel(tagger, window)


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Counts and spans of personal data in every whole text; a NULL text counts as empty.

    Columns: doc_id, n_email, n_ip, n_card, n_phone (by pattern), base_sha256
    (of the pattern spans as kind:start:end, comma-joined), spans (all spans,
    joined likewise), n_added (spans that only the tagger found).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts):
        rows = []
        for base, spans in all_spans([t or "" for t in texts], shared.value):
            joined, every = (",".join(f"{k}:{a}:{b}" for k, a, b in s) for s in (base, spans))
            rows.append((*(sum(k == kind for k, _, _ in base) for kind in KINDS),
                         hashlib.sha256(joined.encode()).hexdigest(), every, len(spans) - len(base)))
        return list(zip(*rows))

    outputs = {f"n_{kind}": "long" for kind in KINDS} | {"base_sha256": "string", "spans": "string", "n_added": "long"}
    return map_columns(docs, ["text"], outputs, run, keep=["doc_id"])


def mask_text(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one mark."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """The documents with personal data in ``text`` replaced by marks; other columns and texts stay as they are."""
    import pyarrow as pa

    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = part.column(place).to_pylist()
                spans = all_spans([t or "" for t in texts], shared.value)
                columns = list(part.columns)
                columns[place] = pa.array([t and mask_text(t, s) for t, (_, s) in zip(texts, spans)],
                                          type=part.schema.field(place).type)
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema)

    return docs.mapInArrow(run, docs.schema)
