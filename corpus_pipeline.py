"""From raw documents to a weighted training mix.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and applies the
stages in order. Each stage works on all documents that the one before kept and
is written to the shared work folder before the next begins, so a lost executor
costs no more than its tasks of one stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.llm import decontamination, mixing, personal_data, simhash, toxicity
from wattline.llm.batches import stored
from wattline.session import configure


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learned from ``labels`` scores below 0.5."""
    return toxicity.keep_clean(docs, toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of every group whose fingerprints are linked by 3 bits or fewer."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is text of ``benchmark``, with that text cut out."""
    automata = decontamination.load_automata(spark.read.parquet(f"{folder}/benchmark.parquet"), width=13)
    return decontamination.remove_contamination(docs, automata, coverage=0.05)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with addresses, card and phone numbers replaced by marks."""
    return personal_data.mask_personal_data(docs, personal_data.fit(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: pieces of documents in output shards and slots, with sources at their target weights."""
    return mixing.mixed_text(docs, mixing.plan_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the training mix."""
    docs = configure(spark).read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
