"""Split each row's array into small chunks and reassemble the per-chunk results.

Chunking bounds the size of Arrow batches regardless of row length. As long as there is no shuffle,
a row's chunks stay contiguous and ordered, so reassembly needs no key.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_into_chunks(
    df: DataFrame, columns: Sequence[str], items: Column, chunk_size: int
) -> DataFrame:
    """Explode each row into one or more chunks: a ``run`` of up to ``chunk_size`` items and a ``head``.

    For a row's first chunk, ``head`` is an array with one struct of the row's ``columns``; for all
    other chunks it is empty. Whole-stage code generation reads the row in place for all its chunks.
    If it is disabled, or there are more than 100 columns, the row is copied for each chunk, which
    is slow for very long rows.
    """
    last_index = F.greatest(F.array_size("items") - 1, F.lit(0))
    offsets = F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
    exploded = df.select(*columns, items.alias("items")).withColumn("position", offsets)
    header = F.when(F.col("position") == 0, F.array(F.struct(*columns, "position")))
    chunk = F.slice("items", F.col("position") + 1, chunk_size)
    return exploded.select(
        header.otherwise(F.array()).alias("head"), chunk.alias("run")
    )


def reassemble_chunks(
    batches: Iterable[tuple[pa.ListArray, pa.BinaryArray]],
    output_col: str,
    convert: Callable[[list[bytes]], pa.Array],
) -> Iterator[pa.RecordBatch]:
    """Yield the original rows with their chunk results concatenated and converted in ``output_col``.

    Args:
        batches: Pairs of chunk headers (``head``) and result bytes. A row may span many batches.
    """

    def build_batch(rows: pa.StructArray, results: list[bytes]) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_struct_array(rows)
        return batch.append_column(output_col, convert(results)).drop_columns(
            "position"
        )

    pending_row, pending_result = None, bytearray()
    for headers, chunk_results in batches:
        row_starts = np.flatnonzero(headers.value_lengths().to_numpy())
        chunks_by_row = pa.ListArray.from_arrays(
            [0, *row_starts, len(headers)], chunk_results
        )
        continuation, *results = pc.binary_join(chunks_by_row, b"").to_pylist()
        pending_result += continuation
        if results:
            rows = headers.flatten()
            if pending_row is not None:
                rows, results = pa.concat_arrays([pending_row, rows]), [
                    pending_result,
                    *results,
                ]
            yield build_batch(rows[:-1], results[:-1])
            pending_row = rows[-1:]
            pending_result = bytearray(results[-1])
    if pending_row is not None:
        yield build_batch(pending_row, [pending_result])
