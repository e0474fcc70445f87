"""Periodic runs, shared lines and hard negatives against brute-force versions, on small rows with odd cases."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from wattline.llm import hard_negatives, lines, periodic_runs


def runs_by_comparison(words):
    """All runs, found by comparing every word with the one q words before, for every q."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [i >= period and words[i] == words[i - period] for i in range(len(words))]
        for equal, group in itertools.groupby(range(len(words)), key=same.__getitem__):
            group = list(group)
            start, length = group[0] - period, len(group) + period
            stretch = words[start:start + length] if equal else []
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, period))
            if equal and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_comparison_of_all_periods():
    rng = random.Random(5)
    for _ in range(1500):
        words = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.6:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert periodic_runs.find_runs(" ".join(words))[0] == runs_by_comparison(words), words


@pytest.mark.parametrize("period", [1, 7, 900])
def test_long_repetition_is_one_run(period):
    words = ["start", *[str(i % period) for i in range(5000)], "end"]
    runs, collapsed = periodic_runs.find_runs(" \t".join(words))
    assert runs == [(1, 5000, period)]
    assert collapsed.split() == ["start", *map(str, range(period)), "end"]


def test_documents_without_runs_keep_their_words(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, " a b \n a b ", "x"), (None, "z " * 6, "x")],
                                 "doc_id long, text string, run_starts string")
    got = periodic_runs.detect_runs(docs).collect()
    assert sorted((r.doc_id or 0, r.run_lengths, r.collapsed) for r in got) == [
        (0, [6], "z"), (1, [], ""), (2, [], ""), (2, [], "a b a b")]
    assert periodic_runs.detect_runs(docs.limit(0)).count() == 0


def test_shared_lines_go_but_for_the_largest_id(spark):
    menu, other = "Home | About | Contact us", "Übersicht und Anmeldung hier"
    rows = [(1, f"{menu}\nown line of the first text\n"), (2, f"\t{menu.upper()} \nshort\nshort"), (3, f"a\n{menu}\n{menu}"),
            (4, other), (5, f"{other} "), (5, f"{menu} not\n{other}"), (6, None), (7, ""), (8, "short\nshort"),
            (None, menu), (None, f"{other}\nx"), (9, "short")]
    keys = defaultdict(set)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t"))
    for doc, text in rows:
        for line in (text or "").split("\n"):
            keys[key(line)].add(doc)
    expected = []
    for doc, text in rows:
        all_lines = (text or "").split("\n")
        kept = [line for line in all_lines if len(key(line)) < 20 or len(keys[key(line)]) < 3
                or doc == max(i for i in keys[key(line)] if i is not None)]
        expected.append((doc or 0, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, position string")
    got = lines.drop_shared_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.kept_text, r.n_lines, r.n_dropped) for r in got) == sorted(expected)
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 2), (5, 1)])
def test_curve_visits_neighbouring_cells(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    order = sorted(range(len(cells)), key=lambda i, keys=hard_negatives.curve_positions(cells, bits): keys[i].tobytes())
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def negatives_by_sorting(rows):
    """Every anchor's hard negatives from all scores, sorted."""
    found = []
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, label, vec in rows:
        if anchor % 5:
            continue
        ranked = sorted((-score(vec, v), i, other) for i, other, v in rows if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -minus <= 100 * -r[0] <= 95 * -minus][:3]
            found += [(anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows, clustered", [(16, False), (7, True), (2048, True)])
def test_hard_negatives_equal_full_sort(spark, monkeypatch, block_rows, clustered):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 9)
    monkeypatch.setattr(hard_negatives, "PAGE_ZONES", 4)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = (centres[rng.integers(0, 6, 150)] + 0.1 * rng.normal(size=(150, 8))) if clustered else rng.normal(size=(150, 8))
    vectors[10:40] = vectors[10]  # copies, so that scores tie
    table = [(i, i * 7 % 4, [float(x) for x in v], "clash") for i, v in enumerate(vectors)]
    odd = [(200, None, table[0][2], ""), (201, 1, None, ""), (205, 1, [float("nan")] * 8, ""), (210, 1, [None] * 8, ""),
           (None, 1, table[0][2], ""), (215, 2, [1.0, 2.0], ""), (220, 3, [], "")]
    frame = spark.createDataFrame(table + odd, "vec_id long, label int, embedding array<double>, block string")
    rows = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v, _ in table]
    rows += [(215, 2, [256, 512]), (220, 3, [])]
    got = hard_negatives.mine_hard_negatives(hard_negatives.quantise(frame), "vec_id % 5 = 0")
    assert sorted(map(tuple, got.collect())) == negatives_by_sorting(rows)


def test_hard_negatives_of_no_rows(spark):
    frame = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(hard_negatives.quantise(frame), "vec_id % 5 = 0").count() == 0
