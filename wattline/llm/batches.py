"""Small helpers shared by the corpus operators: column-wise maps over Arrow
batches, stored intermediate tables and deterministic samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from wattline.session import new_work_dir

SLICE_ROWS = 256

ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()), "array<string>": pa.list_(pa.string()),
}


def map_columns(df: DataFrame, inputs: Sequence[str], outputs: dict[str, str], make: Callable,
                keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns of ``df`` plus new columns computed in Python tasks.

    ``make`` takes one list per input column, for a slice of at most 256 rows,
    and returns one sequence per output column. ``outputs`` maps new column
    names to types. Rows are neither added nor dropped.
    """
    fields = [df.schema[c] for c in keep]
    schema = StructType(fields + [StructField(n, _parse_datatype_string(t)) for n, t in outputs.items()])
    types = [ARROW_TYPES[t] for t in outputs.values()]
    names = [*keep, *outputs]
    kept, used = list(keep), list(inputs)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                made = make(*[part.column(c).to_pylist() for c in used])
                arrays = [part.column(c) for c in kept] + [pa.array(v, type=t) for v, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.select(*dict.fromkeys([*kept, *used])).mapInArrow(run, schema)


def filter_rows(df: DataFrame, column: str, keep: Callable) -> DataFrame:
    """Rows of ``df`` for which ``keep`` is true; no column is added or changed.

    ``keep`` takes the list of values of ``column`` for a slice of rows and
    returns one boolean per row.
    """
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                yield part.filter(pa.array(keep(part.column(column).to_pylist()), type=pa.bool_()))

    return df.mapInArrow(run, df.schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later stages then start from files that outlive any executor, and nothing
    above them is computed twice.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(folds: int) -> str:
    """SQL for the fold (0 to folds - 1) of a document: CRC-32 of its id as text, modulo ``folds``."""
    return f"crc32(cast(doc_id AS string)) % {folds}"


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: str, max_rows: int,
                    extra: Sequence[str] = ()) -> DataFrame:
    """(text, label, extra columns) of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``learn_from`` is a SQL condition on ``doc_id``. The chosen ids are few by
    construction, so they are broadcast and the texts never shuffle. A document
    labelled more than once counts with its highest label.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & F.expr(learn_from))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text", *extra).join(F.broadcast(chosen), "doc_id")
    return stored(texts.select(F.coalesce("text", F.lit("")).alias("text"), "label", *extra), "labelled-texts")
