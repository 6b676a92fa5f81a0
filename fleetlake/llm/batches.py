"""Helpers for applying Python functions to Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType


def map_values(func: Callable, return_type: str, *input_cols: Column | str) -> Column:
    """Apply ``func`` to each row's ``input_cols``, returning a column of DDL type ``return_type``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return arrow_udf(map_batch, spark_type)(*input_cols)


def flat_map(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Map each row to zero or more rows, replacing ``input_cols`` with the ``output_ddl`` columns.

    ``func`` yields the new rows in blocks: tuples of one array or list per column.
    """
    passthrough_schema = df.drop(*input_cols).schema
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = map(func, *(batch[name].to_pylist() for name in input_cols))
            indexed_blocks = [
                (row_index, block)
                for row_index, blocks in enumerate(results)
                for block in blocks
            ]
            if not indexed_blocks:
                continue
            row_indices, blocks = zip(*indexed_blocks, strict=True)
            sizes = [len(block[0]) for block in blocks]
            output_batch = batch.select(passthrough_schema.names).take(
                np.repeat(row_indices, sizes)
            )
            for field, parts in zip(
                arrow_schema, zip(*blocks, strict=True), strict=True
            ):
                output_batch = output_batch.append_column(
                    field, pa.array(_concat_parts(parts), field.type)
                )
            yield output_batch

    return df.mapInArrow(
        expand_batches, StructType(passthrough_schema.fields + output_schema.fields)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())


def _concat_parts(parts: Sequence) -> np.ndarray | list:
    if isinstance(parts[0], np.ndarray):
        return np.concatenate(parts)
    return list(chain.from_iterable(parts))
