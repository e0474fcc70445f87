"""Search, mixing, archives, duplicates, licenses and decontamination against brute force or exact round trips."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.llm import decontamination, licenses, mixing, notices, simhash, topk, warc
from wattline.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size string, fingerprint string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], DOCS)


def words(rng, n, kinds=300):
    return " ".join(f"w{k}" for k in rng.integers(0, kinds, n))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in rng.normal(0, 0.2, (300, 12))]
    vectors[7] = vectors[8] = vectors[100]
    odd = [(900, None), (1000, [float("nan")] * 12), (1100, [None] * 12), (None, vectors[0]), (1200, []), (1300, [0.5])]
    table = spark.createDataFrame(list(enumerate(vectors)) + odd, "vec_id long, embedding array<float>")
    q = topk.quantise(table)
    stored = {r.vec_id: np.pad(np.array(r.vec, dtype=np.int64), (0, 12 - len(r.vec))) for r in q.collect()}
    assert len(stored) == 302
    found = topk.exact_top_k(q, q.where("vec_id % 50 = 0"), shard_rows=64, query_rows=3).collect()
    for own in (i for i in stored if i % 50 == 0):
        best = sorted((-int(v @ stored[own]), i) for i, v in stored.items() if i != own)[:10]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == own) == [
            (n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert topk.exact_top_k(q.limit(0), q).count() == 0
    assert topk.exact_top_k(q.where("vec_id < 2"), q.where("vec_id = 0")).count() == 1


def test_targets_share_what_full_sources_leave(spark):
    def targets(sizes, weights):
        docs = documents(spark, [(i, "w " * n, f"s{i}") for i, n in enumerate(sizes)])
        rows = mixing.plan_mix(docs, weights=weights).sources.orderBy("place").collect()
        assert [r["source_size"] for r in rows] == sizes
        return [r.target for r in rows]

    assert targets([10, 1000, 990], (1, 1, 2)) == pytest.approx([30, 1970 / 3, 3940 / 3])
    assert targets([0, 0], (1, 2)) == pytest.approx([0, 0])


def test_as_many_sources_as_documents(spark):
    docs = documents(spark, [(i, f"word{i} " * (i % 90), f"host{i}" if i else None) for i in range(6000)])
    plan = mixing.plan_mix(docs, block_words=8, shard_slots=512)
    places = [r.source for r in plan.sources.orderBy("place").collect()]
    assert places == sorted(f"host{i}" for i in range(1, 6000)) + [None]
    taken = defaultdict(int)
    for r in mixing.taken_words(plan).collect():
        # Half a block for rounding, and a last block of 1 word may stand for one of 8.
        assert abs(r.taken - r.target) <= 12 and r.taken <= 3 * r["size"]
        taken[r.doc_id] += r.taken
    assert len(taken) == 6000
    words_of = defaultdict(int)
    for r in mixing.mixed_text(docs, plan).collect():
        words_of[r.doc_id] += len(r.text.split())
    assert {i: n for i, n in taken.items() if n} == words_of


def test_permutation_has_every_position_once():
    for n in (1, 2, 5, 64, 1000):
        made = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 77))
        assert sorted(made) == list(range(n))


def test_mix_reaches_targets_and_text_agrees_with_counts(spark):
    rng = np.random.default_rng(2)
    rows = [(i, words(rng, int(rng.integers(1, 400))), ["a", "b", None][min(i % 6, 2)]) for i in range(240)]
    docs = documents(spark, rows + [(500, None, "a"), (501, "", "b"), rows[3], (None, "no id here", None)])
    plan = mixing.plan_mix(docs, block_words=16, shard_slots=256)
    taken = mixing.taken_words(plan).collect()
    assert len(taken) == 244 and all(r.taken <= 3 * r["size"] for r in taken)
    for source in ("a", "b", None):
        mine = [r for r in taken if r.source == source]
        assert sum(r.taken for r in mine) == pytest.approx(mine[0].target, rel=0.02)
    assert sorted(map(tuple, taken), key=str) == sorted(
        map(tuple, mixing.taken_words(mixing.plan_mix(docs.repartition(7), block_words=16, shard_slots=256)).collect()), key=str)
    pieces = mixing.mixed_text(docs, plan)
    assert pieces.select(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0] == sum(r.taken for r in taken)
    assert mixing.mixed_text(docs.limit(0), mixing.plan_mix(docs.limit(0))).count() == 0


def test_archives_return_every_page(spark, tmp_path):
    pages = [(i, f"http://example.org/{i}", "<p>same</p>" if i % 5 == 0 else f"<p>é {i}</p>\r\n\r\n" * 40) for i in range(50)]
    pages += [(60, None, None), (61, "u\r\nv", ""), (45, "again", "<p>same</p>"), (None, "x", "<p>same</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(table.coalesce(2), path)
    records = warc.read_archives(spark, path).collect()
    html = {i: (h or "").encode() for i, _, h in pages}
    assert sorted(str(r.page_id) for r in records) == sorted(str(i) for i, _, _ in pages)
    for r in records:
        body = html[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), warc.payload_digest(body))
        holder = 45 if body == b"<p>same</p>" else 61 if body == b"" else r.page_id
        assert (r.record_type, r.refers_to) == (("response", None) if r.page_id == holder else ("revisit", holder))
        headers, block = warc.read_record(spark, r.file, r.frame_start, r.frame_bytes, r.record_start)
        assert headers["WARC-Type"] == r.record_type
        assert block.endswith(body) if r.record_type == "response" else block == b""


def test_frames_can_be_read_alone():
    records = [warc.warc_record(i, "u", bytes([65 + i % 20]) * 50_000, None, False, "1970-01-01T00:00:00Z") for i in range(30)]
    data = b"".join(warc.bundle(records)) + warc.SEPARATOR
    import zstandard
    frames = [zstandard.ZstdDecompressor().decompress(data[a:a + n]) for a, n in warc.seek_table(data)]
    assert len(frames) > 3 and b"".join(frames) == b"".join(records)


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [(i, words(rng, 60), "s") for i in range(150)]
    for i in range(150, 330):  # copies with a few words changed, many of one text
        text = rows[i % 5 if i % 2 else i - 150][1].split()
        text[int(rng.integers(len(text)))] = "changed"
        rows.append((i, " ".join(text), "s"))
    rows += [(400, None, "s"), (401, "", "s"), (402, "One  two", "s"), (403, "one two", "s"), (3, rows[3][1], "s"), (None, "x y", "s")]
    docs = documents(spark, rows)
    found = simhash.near_duplicates(docs).collect()
    prints = np.array([int(r.fingerprint, 16) for r in found], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    for start in range(len(found)):
        seen, todo = {start}, [start]
        while todo:
            new = set(np.flatnonzero(near[todo.pop()])) - seen
            seen |= new
            todo += new
        ids = [found[k].doc_id for k in seen if found[k].doc_id is not None]
        assert found[start].component_id == (min(ids) if ids else None)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(
        {r.component_id for r in found} - {None})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_agrees_with_a_plain_count():
    import xxhash
    text = "The cat SAT on\tthe mat the cat sat"
    tokens = text.lower().split()
    votes = [xxhash.xxh64_intdigest(" ".join(tokens[i:i + 3]), 42) for i in range(len(tokens) - 2)]
    assert simhash.fingerprint(text.encode()) == sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(3, 60)] + [(100, 99), (99, 100), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 3 for i in range(3, 61)}, 99: 99, 100: 99}


def windows_of(tokens, width):
    size = min(width, len(tokens))
    return {tuple(tokens[i:i + size]) for i in range(len(tokens) - size + 1)} if tokens else set()


def test_contamination_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    items = [(i, words(rng, int(rng.integers(1, 30)), 6)) for i in range(12)] + [(50, None), (51, "..."), (None, "zz yy xx")]
    items.append(items[0])
    rows = [(i, words(rng, 150, 7) + (" " + items[i % 12][1].upper() if i % 3 else ""), "s") for i in range(60)]
    rows += [(100, None, "s"), (101, "", "s"), (102, "zz, YY; xx", "s"), rows[0]]
    docs = documents(spark, rows)
    automaton = decontamination.load_automaton(spark.createDataFrame(items, "item_id long, text string"), width=5)
    found = decontamination.find_contamination(docs, automaton).collect()
    assert len(found) == len(rows)
    texts = {i: t for i, t, _ in rows}
    for r in found:
        tokens, hit, held = decontamination.words((texts[r.doc_id] or "").encode()), set(), set()
        for item, text in items:
            for window in windows_of(decontamination.words((text or "").encode()), 5):
                for at in range(len(tokens) - len(window) + 1):
                    if tuple(tokens[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        held |= {str(item)} - {"None"}
        assert (r.n_words, r.n_hit, r["items"]) == (len(tokens), len(hit), sorted(held))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(tokens))


def test_small_contamination_is_cut_and_large_removes_the_document(spark):
    item = "Which of these made-up words stands for the moon?"
    automaton = decontamination.build_automaton([(1, item.encode())], width=5)
    rng = np.random.default_rng(5)
    long = words(rng, 400)
    docs = documents(spark, [(1, f"{long}. {item} {long}", "s"), (2, f"a b {item}", "s"), (3, "ü clean", "s"), (4, None, "s")])
    left = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, automaton).collect()}
    assert left == {1: f"{long}. ? {long}", 3: "ü clean", 4: None}


def test_license_notices_with_typos_and_places(spark):
    text = "é intro. Licensed under the Apache Licence, Version 2.0. More text.\nALL RIGHTS RESERVED"
    rows = [(1, text, "s"), (2, None, "s"), (3, "", "s"), (4, "rights", "s"), (1, text, "s"), (5, "all right then " * 9, "s")]
    found = licenses.scan_licenses(documents(spark, rows)).collect()
    assert len(found) == 4
    spans = {r.license: (text[r.start:r.end], r.coverage) for r in found}
    assert spans["all rights reserved"] == ("ALL RIGHTS RESERVED", 1.0)
    assert spans["Apache-2.0"][0] == "Licensed under the Apache Licence, Version 2.0" and 0.9 < spans["Apache-2.0"][1] < 1


@pytest.mark.parametrize("text, license", [
    ("This file is licensed under the MIT License.", "MIT"),
    ("licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("licensed under the GNU General Public License, version 7", "GPL"),
    ("Licensed under CC BY 3.0", "CC-BY-3.0"),
    ("This work is licensed under the Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("Foo is free software; you can redistribute it and/or modify\n# it under the terms of the GNU Lesser General Public "
     "License as published by\n# the Free Software Foundation; either version 2.1 of the License, or\n# (at your option) "
     "any later version.", "LGPL-2.1"),
    ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    (notices.MIT, "MIT"), (notices.MIT[:100], "MIT (opening only)"),
    (notices.ISC_GRANT.replace("and/or", "and") + notices.ISC_CONDITION, "ISC"), (notices.UNLICENSE, "Unlicense"),
    ("Licensed under the XYZ License", None),
])
def test_license_names_and_versions(text, license):
    scanner = licenses.NoticeScanner(notices.standard_notices())
    assert [hit[0] for hit in scanner.scan(f"Some words. {text} More words.".encode())] == ([license] if license else [])


def test_whole_license_text_is_one_notice():
    whole = next(n.text for n in notices.standard_notices() if n.license == "GPL-3.0" and len(n.text) > 10_000)
    (name, coverage, start, end), = licenses.NoticeScanner(notices.standard_notices()).scan(whole.replace("you", "thou").encode())
    assert name == "GPL-3.0" and 0.98 < coverage < 1 and end - start > 0.98 * len(whole.strip())


def test_pages_with_one_payload_are_packed_by_several_tasks(spark, tmp_path):
    rng = np.random.default_rng(12)
    common = rng.bytes(20_000).hex()  # made-up page, long enough not to shrink in shuffles
    rows = [(i, f"u{i}", common if i % 2 else rng.bytes(200).hex()) for i in range(240)]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(12)
        warc.write_archives(pages, str(tmp_path / "a"))
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    found = warc.read_archives(spark, str(tmp_path / "a")).where("page_id % 2 = 1").collect()
    assert len(found) == 120 and len({r.file for r in found}) > 1
    assert {r.refers_to for r in found if r.record_type == "revisit"} == {239}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = np.random.default_rng(13)
    a, b, c, d = (words(rng, 80) for _ in range(4))
    rows = [(1, a, "s"), (1, b, "s"), (2, b, "s"), (None, a, "s"), (None, c, "s"), (None, c, "s"), (None, c, "t"), (3, d, "s"),
            (3, d, "s")]
    kept = simhash.keep_one_of_each(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, a), (1, b), (0, c), (3, d)])


def test_short_items_are_not_cut_from_clean_documents(spark):
    automaton = decontamination.build_automaton([(1, b"yes"), (2, b"one two three four five six")], width=5)
    text = "yes " + "word " * 200 + "one two three four five six end"
    left = decontamination.remove_contamination(documents(spark, [(1, text, "s"), (2, "yes no", "s")]), automaton).collect()
    assert [(r.doc_id, r.text) for r in left] == [(1, "yes " + "word " * 200 + " end")]


def test_items_in_parts_find_what_one_automaton_finds(spark):
    rng = np.random.default_rng(14)
    items = [(i, words(rng, 20)) for i in range(40)]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert len([*decontamination.load_automata(table, 5, max_megabytes=1)]) == 1
    many = [(i, f"{text} " * 8) for i, text in items]
    table = spark.createDataFrame(many, "item_id long, text string")
    whole = decontamination.build_automaton([(i, t.encode()) for i, t in many], 5)
    docs = documents(spark, [(i, f"{words(rng, 300)} {items[i][1]} {items[i + 1][1]} {words(rng, 30 * i)}", "s") for i in range(30)])
    parts = lambda: decontamination.load_automata(table, 5, max_megabytes=3)
    assert len([*parts()]) > 1
    for use in (decontamination.find_contamination, decontamination.remove_contamination):
        assert sorted(use(docs, parts(), 0.1).collect()) == sorted(use(docs, whole, 0.1).collect())


def test_slots_are_made_by_several_tasks_and_in_small_batches(spark):
    docs = documents(spark, [(i, "word " * 100, f"s{i % 3}") for i in range(300)])
    mix = mixing.plan_mix(docs, block_words=1, shard_slots=100)
    tasks = mix.slots.groupBy(F.input_file_name()).count().collect()
    assert len(tasks) > 2 and sum(r["count"] for r in tasks) == 30_000
    assert mix.slots.select("shard", "slot").distinct().count() == 30_000


def test_divided_leaf_compares_all_close_pairs_and_few_others():
    rng = np.random.default_rng(4)
    tree = simhash.VantageTree(*(np.zeros(0, np.int64) for _ in range(5)))
    assert [len(x) for x in tree.route(np.zeros(3, np.uint32), 1)] == [3, 3, 3]
    work = []
    for n in (2_000, 64_000):
        codes = rng.integers(0, 2 ** 32, n, dtype=np.uint32)
        codes[1::2] = codes[::2] ^ (np.uint32(1) << rng.integers(0, 32, n // 2, dtype=np.uint32))  # pairs one bit apart
        home = rng.random(n) < 0.5
        parts = list(simhash.divided_leaf(codes, home, reach=1, leaf_rows=100))
        met = set()
        for rows, at_home in parts:
            pair, members = np.unique(rows // 2, return_counts=True)
            met |= set(pair[members == 2]) & set(rows[at_home] // 2)
        assert met >= {i // 2 for i in range(0, n, 2) if home[i] or home[i + 1]}
        work.append(sum(len(rows) * int(at_home.sum()) for rows, at_home in parts) / home.sum())
    assert work[1] < 4 * work[0]  # 32 times the codes


def test_helper_columns_clash_with_none_of_the_documents(spark):
    docs = documents(spark, [(1, "a b c d", "s"), (2, "a b c d", "s"), (3, "e f g h", "s")]).withColumn("row_hash", F.lit("mine"))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {(r.doc_id, r.row_hash) for r in kept.collect()} == {(1, "mine"), (3, "mine")}
