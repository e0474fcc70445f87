"""The corpus operators applied to whole tables, with production parameters.

Each function takes a session and a folder that holds the tables as
``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.llm import (decontamination, language, licenses, lines, mixing, personal_data, quality, simhash, topk,
                          toxicity, warc)
from wattline.llm.batches import id_fold
from wattline.session import configure, new_work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{root}/{name}.parquet")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 best vectors by integer inner product for every vector whose id is divisible by 100."""
    vectors = topk.quantise(_table(spark, root, "embeddings"))
    return topk.exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of each document."""
    return mixing.taken_words(mixing.plan_mix(_table(spark, root, "documents")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, held_out = _table(spark, root, "documents"), f"{id_fold(5)} = 0"
    model = toxicity.fit(docs, _table(spark, root, "labels"), f"NOT ({held_out})")
    return toxicity.score_documents(docs, model).selectExpr(
        "doc_id", f"coalesce({held_out}, false) AS held_out", "score", "predicted")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a known one."""
    docs, held_out = _table(spark, root, "documents"), f"{id_fold(3)} = 1"
    profiles = language.fit(docs, f"NOT ({held_out})")
    return language.identify(docs, profiles).selectExpr(
        "doc_id", f"coalesce({held_out}, false) AS held_out", "lang_pred", "score")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives below the shared work folder, and what the archives then hold."""
    path = new_work_dir(configure(spark), "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    return warc.read_archives(spark, path)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=3)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in every document."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in a 13-word window of a benchmark item."""
    automata = decontamination.load_automata(_table(spark, root, "benchmark"), width=13)
    return decontamination.find_contamination(_table(spark, root, "documents"), automata, coverage=0.05)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs, held_out = _table(spark, root, "documents"), f"{id_fold(4)} = 2"
    model = quality.fit(docs, _table(spark, root, "labels"), f"NOT ({held_out})")
    return quality.score_documents(docs, model).selectExpr(
        "doc_id", f"coalesce({held_out}, false) AS held_out", "score", "predicted")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, by pattern and by a tagger trained on the same documents."""
    docs = _table(spark, root, "documents")
    return personal_data.find_personal_data(docs, personal_data.fit(docs))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document loses because at least 3 documents hold them, and a hash of the rest."""
    return lines.drop_shared_lines(_table(spark, root, "documents"), min_documents=3, min_chars=20).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256")
