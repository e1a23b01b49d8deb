"""Running a function over the whole texts of a table, batch by batch.

Texts travel to the Python workers as Arrow batches and are handed over in
slices of a few megabytes, so a worker's memory depends on the slice and the
longest single text, not on the table. A NULL text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.sources.tables import read_table

SLICE_BYTES = 4 << 20


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose texts hold about ``most`` bytes, one row at least."""
    ends = np.cumsum(np.asarray(pc.binary_length(batch.column(column)), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    docs: DataFrame,
    outputs: str,
    prepare: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """The ``keep`` columns of every row and what a function makes of its text.

    ``prepare`` runs once per task and returns the function, which takes a
    string array without NULLs and returns one array per column of
    ``outputs`` (a DDL schema). A kept column whose name, in any case, is
    also an output's gives way to the output.
    """
    made = StructType.fromDDL(outputs)
    names = {f.name.lower() for f in made}
    kept = [c for c in keep if c.lower() not in names]
    schema = StructType([docs.schema[c] for c in kept] + list(made))
    source = docs.select(*kept, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            for part in slices(batch, len(kept)):
                columns = [*part.columns[:-1], *function(part.column(len(kept)))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)
