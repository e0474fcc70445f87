"""More languages than one block holds, and texts with very many numbers."""

import time

import numpy as np
import pytest

from wattline.llm import language, personal_data


def test_languages_in_several_blocks_give_the_same_result(spark):
    rng = np.random.default_rng(9)
    alphabets = ["aeiouklm", "aeiourst", "яжшщюэаи", "bcdfgoua", "hjnpqxyz"]
    word = lambda letters: "".join(rng.choice(list(letters), rng.integers(3, 8)))
    rows = [(i, " ".join(word(alphabets[i % 5]) for _ in range(40)), f"l{i % 5}") for i in range(60)] + [(99, "12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language.fit(docs)
    whole, blocks = (sorted(map(tuple, language.identify(docs, prototypes, n).collect())) for n in (1_000, 2))
    assert [r[:2] for r in whole] == [(i, lang or "und") for i, _, lang in sorted(rows)]
    assert [r[:2] for r in blocks] == [r[:2] for r in whole]
    assert [r[2] for r in blocks] == pytest.approx([r[2] for r in whole], abs=1e-5)


def test_training_windows_of_a_long_phone_list_take_seconds():
    text = "".join(f"+1 555 {i:07d}\n" for i in range(100_000))  # made-up numbers
    begin = time.monotonic()
    symbols, tags = personal_data.training_windows([text], 64)
    assert time.monotonic() - begin < 60
    assert 2_000 <= len(symbols) == len(tags) <= 5_000
    assert all(tag.max() > 0 for tag in tags[:2_000])


def test_a_long_stretch_is_cut_into_pieces_that_overlap():
    assert personal_data.pieces(0, 16_384, 32) == [(0, 16_384)]
    ranges = personal_data.pieces(64, 100_000, 32)
    assert ranges[0][0] == 64 and ranges[-1][1] == 100_000
    assert all(b - a <= 16_384 for a, b in ranges) and all(c < b for (_, b), (c, _) in zip(ranges, ranges[1:]))
    assert personal_data.without_overlaps([("ip", 5, 9), ("phone", 3, 20), ("phone", 3, 20), ("ip", 20, 25)]) == [
        ("phone", 3, 20), ("ip", 20, 25)]
