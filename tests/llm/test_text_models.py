"""Classifiers and taggers: learned from small made-up texts, tried on others, and on odd rows."""

import numpy as np
import pytest

from wattline.llm import language, personal_data, quality, toxicity

DOCS = "doc_id long, text string, lang string, n_chars long, score string"  # score: an unrelated column of the same name
ODD = [(900, None), (901, ""), (902, " \n\t "), (None, "text of a row without an id"), (903, "42 !? 17")]


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, len(t or ""), "x") for i, t in texts], DOCS)


def made_up_words(rng, n, letters="abcdefghilmnoprstu"):
    return " ".join("".join(rng.choice(list(letters), rng.integers(2, 8))) for _ in range(n))


def test_toxicity_finds_made_up_insults_in_new_texts(spark):
    rng = np.random.default_rng(1)
    texts = [(i, made_up_words(rng, 40) + (" you zorgface" if i % 4 == 0 else "") + made_up_words(rng, 40)) for i in range(160)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(100)] + [(1, None, None)],
                                   "doc_id long, quality int, toxic int")
    docs = documents(spark, texts + ODD + [(5, texts[5][1])])
    model = toxicity.fit(docs, labels)
    scored = toxicity.score_documents(docs, model).collect()
    assert len(scored) == 166
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in scored if r.doc_id is not None and r.doc_id < 160)
    assert all(0 <= r.score < 0.5 for r in scored if r.doc_id is None or r.doc_id >= 900)
    kept = toxicity.keep_clean(docs, model)
    assert kept.columns == docs.columns and kept.count() == 126


@pytest.mark.parametrize("module,label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_without_rows_or_with_one_label(spark, module, label):
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    docs = documents(spark, [(1, "a b c")])
    for rows, table in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):
        result = module.score_documents(rows, module.fit(docs, table)).collect()
        assert len(result) == rows.count() and all(0 <= r.score <= 1 for r in result)


def test_quality_tells_junk_from_prose(spark):
    rng = np.random.default_rng(2)
    junk = lambda t: " | ".join(t.split()).upper()
    texts = [(i, junk(made_up_words(rng, 60)) if i % 3 == 0 else made_up_words(rng, 60)) for i in range(180)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(120)], "doc_id long, quality int, toxic int")
    docs = documents(spark, texts + ODD)
    scored = quality.score_documents(docs, quality.fit(docs, labels)).collect()
    assert len(scored) == 185
    assert all(r.predicted == (r.doc_id % 3 > 0) for r in scored if r.doc_id is not None and r.doc_id < 180)


def test_pair_term_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    model = quality.FactorisationMachine((), 0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    index, value = np.array([1, 4, 5, 8]), rng.normal(size=4)
    pairs = sum(model.factors[index[a]] @ model.factors[index[b]] * value[a] * value[b] for a in range(4) for b in range(a))
    assert model.margin(index, value) == pytest.approx(0.3 + model.weights[index] @ value + pairs)


def test_languages_of_made_up_alphabets(spark):
    rng = np.random.default_rng(4)
    alphabets = {"aa": "aeiouklm", "bb": "aeiourst", "cc": "яжшщюэаи"}
    rows = [(i, made_up_words(rng, 50, alphabets[lang]), lang) for i, lang in enumerate(list(alphabets) * 20)]
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in ODD], "doc_id long, text string, lang string")
    profiles = language.fit(docs, "doc_id < 30")
    found = language.identify(docs, profiles).collect()
    wanted = {i: lang for i, _, lang in rows}
    assert all(r.lang_pred == wanted[r.doc_id] and 0 < r.score <= 1 for r in found if r.doc_id in wanted)
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id is not None and r.doc_id >= 900)
    assert language.identify(docs.limit(0), profiles).count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.fit(docs.limit(0))).collect()} == {"und"}


# Made-up addresses and numbers; the card numbers only have a right checksum.
SPANS = [("mail a.b+c@ex-1.example.org.", [("email", 5, 27)]), ("@x.y a@b a@b.", []), ("a@b.c@d.e f", [("email", 0, 5)]),
         ("1.2.3.4.5.6.7.8", [("ip", 0, 7), ("ip", 8, 15)]), ("256.1.1.1 0001.2.3.255", [("ip", 10, 22)]),
         ("4111 1111-1111 1111x", [("card", 0, 19)]), ("4111111111111112", []), ("1" * 5000 + ".", []),
         ("é+1 (555) 010-9999 +12 3", [("phone", 1, 18)]), ("", [])]


@pytest.mark.parametrize("text,spans", SPANS)
def test_patterns(text, spans):
    assert personal_data.pattern_spans(text) == spans


def test_addresses_equal_a_plain_search():
    import re
    rng = np.random.default_rng(5)
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(rng.choice(list("ab1.@@-% "), 24))
        assert [s[1:] for s in personal_data.pattern_spans(text) if s[0] == "email"] == [m.span() for m in plain.finditer(text)]


def test_tagger_gradient():
    tagger, rng = personal_data.SpanTagger(5), np.random.default_rng(6)
    x, tags = rng.integers(30, 120, (6, 2)), np.array([[0, 1, 2, 2, 0, 3], [5, 6, 0, 0, 7, 8]]).T
    _, slope = tagger.loss(x, tags)
    for name, values in tagger.params.items():
        at = (x[2, 1] if name.endswith("input") else 1, 1)[:values.ndim]
        kept = values[at]
        values[at] = kept + 1e-5
        above = tagger.loss(x, tags)[0]
        values[at] = kept - 1e-5
        below = tagger.loss(x, tags)[0]
        values[at] = kept
        assert (above - below) / 2e-5 == pytest.approx(slope[name][at], abs=1e-6)


def test_personal_data_is_found_and_masked(spark):
    rng = np.random.default_rng(7)
    number = lambda: f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
    texts = [(i, f"{made_up_words(rng, 12)} {number()} {made_up_words(rng, 9)} u{i}@mail.example.com {made_up_words(rng, 5)}")
             for i in range(60)]
    docs = documents(spark, texts + ODD + [(904, "a" * 200_000), (904, "a" * 200_000)])
    model = personal_data.fit(docs, steps=60)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, model).collect()}
    assert all((found[i].n_phone, found[i].n_email) == (1, 1) for i in range(60))
    assert found[900].spans == found[904].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs, model).collect()}
    assert all("[PHONE]" in masked[i] and "[EMAIL]" in masked[i] and "@" not in masked[i] for i in range(60))
    assert masked[900] is None and masked[903] == "42 !? 17"
    assert personal_data.fit(docs.limit(0)).find(["+1 (555) 010-9999"]) == [[]]
