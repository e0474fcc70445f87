"""Language identification with hyperdimensional profiles: random letter vectors
are permuted by position and bound into trigram vectors, trigram vectors are
bundled into a document vector, and documents are compared with language
prototypes by cosine."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattline.llm.batches import map_columns, stored

LETTER_BITS = 6
SLOTS = 1 << LETTER_BITS
DIMENSIONS = 1024
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_slots() -> np.ndarray:
    """Slot of each code point: 0 for anything but a letter, 1 to 26 for a to z, a hashed slot for other letters."""
    slots = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = ord(c.lower()[0])
            slots[code] = low - 96 if 97 <= low <= 122 else 27 + (low * 2654435761 >> 7) % (SLOTS - 27)
    return slots


@lru_cache(maxsize=1)
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random +1/-1 vectors of the slots, permuted (rotated) for each of the three positions."""
    base = np.random.default_rng(20).choice(np.array([-1, 1], dtype=np.float32), (SLOTS, DIMENSIONS))
    return tuple(np.roll(base, 2 - i, axis=1) for i in range(3))


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigrams with a letter in the middle, as codes, and how often each occurs."""
    slots = letter_slots()[np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), dtype=np.uint32)]
    codes = (slots[:-2] << 2 * LETTER_BITS) | (slots[1:-1] << LETTER_BITS) | slots[2:]
    return np.unique(codes[slots[1:-1] > 0], return_counts=True)


def bundle(profiles: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One hypervector per profile: the sum of its trigrams' bound vectors, each times its count."""
    first, second, third = letter_vectors()
    every = np.unique(np.concatenate([p[0] for p in profiles] or [np.zeros(0, np.uint32)]))
    made = np.zeros((len(profiles), DIMENSIONS), dtype=np.float32)
    for start in range(0, len(every), 4096):  # bounds the memory for texts with very many distinct trigrams
        part = every[start:start + 4096]
        bound = first[part >> 2 * LETTER_BITS] * second[part >> LETTER_BITS & SLOTS - 1] * third[part & SLOTS - 1]
        counts = np.zeros((len(profiles), len(part)), dtype=np.float32)
        for row, (codes, n) in enumerate(profiles):
            lo, hi = np.searchsorted(codes, (part[0], part[-1] + 1))
            counts[row, np.searchsorted(part, codes[lo:hi])] = n[lo:hi]
        made += counts @ bound
    return made


@dataclass
class LanguageProfiles:
    """Language names in code-point order and their unit-length prototype vectors."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Nearest language of each text and its cosine; ``und`` with 0 for texts without a letter."""
        profiles = [trigram_counts(t) for t in texts]
        vectors = bundle(profiles)
        lengths = np.linalg.norm(vectors, axis=1)
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        cosine = vectors @ self.prototypes.T / np.maximum(lengths, 1e-9)[:, None]
        best = cosine.argmax(axis=1)
        found = [len(codes) > 0 for codes, _ in profiles]
        return ([self.languages[b] if f else UNKNOWN for b, f in zip(best, found)],
                [float(cosine[i, b]) if f else 0.0 for i, (b, f) in enumerate(zip(best, found))])


def fit(docs: DataFrame, learn_from: str = "true") -> DataFrame:
    """(lang, prototype): unit-length vectors of all values of ``lang``, bundled from every document that ``learn_from`` (SQL) admits.

    Tasks add up the trigrams of each language, so what is shuffled is bounded
    by languages times trigrams, whatever the number of documents. The vectors
    are bundled in tasks too and stored.
    """
    labelled = docs.where(f"lang IS NOT NULL AND text IS NOT NULL AND ({learn_from})").select("lang", "text")

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                codes, n = trigram_counts(text)
                if lang not in sums:
                    sums[lang] = np.zeros(SLOTS ** 3, dtype=np.int64)
                sums[lang][codes] += n
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), type=pa.string()), pa.array(used), pa.array(total[used])],
                names=["lang", "trigram", "n"])

    counts = (labelled.mapInArrow(count, "lang string, trigram long, n long")
              .groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("trigram", "n"))).alias("profile"))
              .select("lang", "profile.trigram", "profile.n"))

    def prototypes(trigrams, n):
        vectors = bundle([(np.asarray(t, dtype=np.uint32), np.asarray(k)) for t, k in zip(trigrams, n)])
        lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
        return [(vectors / lengths[:, None]).astype(np.float64).tolist()]

    return stored(map_columns(counts, ["trigram", "n"], {"prototype": "array<double>"}, prototypes, keep=["lang"]), "languages")


def identify(docs: DataFrame, prototypes: DataFrame, block_languages: int = 1_000) -> DataFrame:
    """(doc_id, lang_pred, score) of every document, from its whole text.

    The score is the cosine with the nearest language, cut at 0. Documents are
    compared with blocks of about ``block_languages`` languages in turn, so any
    number of languages will do and each task holds one block at a time. Of
    equally near languages the first in code-point order counts.
    """
    blocks = max(1, -(-prototypes.count() // block_languages))
    found = docs.select("doc_id", "text", F.lit(UNKNOWN).alias("lang_pred"), F.lit(-2.0).alias("cosine"))
    for block in range(blocks):
        rows = prototypes.where(F.pmod(F.xxhash64("lang"), F.lit(blocks)) == block).orderBy("lang").toPandas()
        vectors = np.stack(rows["prototype"]).astype(np.float32) if len(rows) else np.zeros((0, DIMENSIONS), np.float32)
        shared = docs.sparkSession.sparkContext.broadcast(LanguageProfiles(list(rows["lang"]), vectors))

        def nearer(texts, languages, cosines, shared=shared):
            if not shared.value.languages:
                return languages, cosines
            pairs = [min((-before, lang), (-now, other))
                     for lang, before, other, now in zip(languages, cosines, *shared.value.predict(texts))]
            return [lang for _, lang in pairs], [-minus for minus, _ in pairs]

        kept = ["doc_id", "text"] if block + 1 < blocks else ["doc_id"]
        found = map_columns(found, ["text", "lang_pred", "cosine"], {"nearest": "string", "near": "double"}, nearer, kept
                            ).withColumnsRenamed({"nearest": "lang_pred", "near": "cosine"})
    return found.select("doc_id", "lang_pred", F.greatest("cosine", F.lit(0.0)).alias("score"))
