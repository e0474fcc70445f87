"""The document pipeline: toxic, copied and contaminated documents go, clean ones stay."""

import numpy as np

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdefghilmnoprstu"), rng.integers(2, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    item = prose(30)
    texts = {i: prose(120) for i in range(80)}
    texts |= {i: f"{prose(60)} zorgface you zorgface {prose(60)}" for i in range(100, 130)}  # made-up insult
    texts |= {200: texts[3], 201: texts[3], 202: f"{prose(40)} {item} {prose(40)}", 203: prose(90) + " a.b@mail.example.com",
              204: None, 205: ""}
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i >= 100)) for i in [*range(60), *range(100, 120)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    kept = {r.doc_id: r.text for r in kept.collect()}
    assert set(kept) == set(range(80)) | {203, 204}  # 204 and 205 have no words and count as copies
    assert all(kept[i] == texts[i] for i in range(80)) and "[EMAIL]" in kept[203]
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in mix.select("doc_id").distinct().collect()} <= set(range(80)) | {203}
