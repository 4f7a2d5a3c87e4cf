"""Shared helpers for preparing document DataFrames and adding operator results to them."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidesift.functions.expressions import column
from tidesift.llm.arrays import to_byte_buffers, get_list_offsets, slice_by_budget

# Composite key of two non-null BIGINT columns that identifies a document and sorts in corpus order.
DOC_KEY = ["rank", "tie"]
SLICE_BYTES = 1 << 20

_INPUT_PREFIX = "own_"


def to_working_df(docs: DataFrame) -> DataFrame:
    """Build the working DataFrame: ``doc_id``, ``text``, ``DOC_KEY`` and all input columns.

    Input columns are prefixed to avoid name collisions with working columns. The prefixed text column is an empty
    placeholder that only preserves column order.
    """
    doc_id = col("doc_id").cast("bigint")
    text = col("text").cast("string")
    return docs.select(
        doc_id.alias("doc_id"),
        make_valid_utf8(text).alias("text"),
        coalesce(doc_id, lit(2**63 - 1)).alias("rank"),
        xxhash64(doc_id.isNull(), text).alias("tie"),
        *(
            (lit("") if name.lower() == "text" else column(name)).alias(
                _INPUT_PREFIX + name
            )
            for name in docs.columns
        ),
    )


def own(name: str) -> Column:
    """Reference an input column in the working DataFrame by its original name."""
    return column(_INPUT_PREFIX + name)


def get_input_columns(working_df: DataFrame) -> list[str]:
    """Return the original names of the input columns."""
    return [
        name.removeprefix(_INPUT_PREFIX)
        for name in working_df.columns
        if name.startswith(_INPUT_PREFIX)
    ]


def with_results(working_df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the input columns, using the current ``text``, and append ``result_columns``."""
    passthrough_columns = [
        name
        for name in get_input_columns(working_df)
        if name.lower() not in result_columns
    ]
    exprs = (
        col("text") if name.lower() == "text" else own(name)
        for name in passthrough_columns
    )
    return working_df.select(
        *(expr.alias(name) for expr, name in zip(exprs, passthrough_columns)),
        *result_columns,
    )


def apply_and_filter(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], keep: Column
) -> DataFrame:
    """Apply ``operator``, filter its output on ``keep`` and return exactly the columns of ``docs``.

    ``text`` comes from the operator's output. If it was shortened and an ``n_chars`` column exists, that column is
    updated to the new length. All other values are unchanged, even if a result column has the same name.
    """
    internal_names = [
        name if name.lower() in ("doc_id", "text", "lang") else _INPUT_PREFIX + name
        for name in docs.columns
    ]
    filtered_df = operator(
        docs.toDF(*internal_names).withColumn("bytes_before", octet_length("text"))
    ).where(keep)
    if "n_chars" in docs.columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        was_shortened = octet_length("text") < col("bytes_before")
        filtered_df = filtered_df.withColumn(
            f"{_INPUT_PREFIX}n_chars",
            when(was_shortened, new_length).otherwise(own("n_chars")),
        )
    return filtered_df.select(*map(column, internal_names)).toDF(*docs.columns)


def with_columns_evaluated_once(working_df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often downstream predicates and lambdas reference them."""
    return working_df.select(
        "*",
        inline_struct(F.struct(*(expr.alias(name) for name, expr in exprs.items()))),
    )


def inline_struct(struct: Column) -> Column:
    """Expand ``struct`` into columns with a single-row generator, which blocks pushdown of later expressions."""
    return inline(F.array(struct))


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or the element count of each list."""
    return np.diff(
        get_list_offsets(values)
        if pa.types.is_list(values.type)
        else to_byte_buffers(values)[1]
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split document batches into slices with about ``SLICE_BYTES`` of text each."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_budget(
                get_value_lengths(batch["text"]), SLICE_BYTES
            )
        )


def apply_arrow_udf(
    function: Callable[..., Sequence], schema: str, *columns: Column | str
) -> Column:
    """Apply ``function`` to ``columns`` as an Arrow UDF and expand its results into the columns of ``schema``.

    Each call receives about ``SLICE_BYTES`` of the first column, and its result is streamed out of the worker
    immediately. Memory use therefore scales with the slice size or the longest text, regardless of Spark's batch size.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in slice_by_budget(get_value_lengths(arrays[0]), SLICE_BYTES):
                results = zip(
                    function(*(array[row_slice] for array in arrays)),
                    fields,
                    strict=True,
                )
                result_arrays = [
                    pa.array(values, field.type) for values, field in results
                ]
                yield pa.StructArray.from_arrays(result_arrays, fields=fields)
            pa.default_memory_pool().release_unused()

    return inline_struct(arrow_udf(process_batches, return_type)(F.struct(*columns)))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
