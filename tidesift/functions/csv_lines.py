"""Strict parsing of individual CSV lines whose schema can vary by row.

Fields are comma-delimited, quoted fields must be closed, embedded quotes are doubled, and backslashes are literal.
Spark's ``from_csv`` needs one schema for all rows and silently repairs malformed quoting, so it cannot detect
truncated lines.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is not one complete record."""
    terminated_line = concat(line, lit(","))
    is_complete = terminated_line.rlike(rf"^(?:{_FIELD_PATTERN},)++\z")
    extracted_fields = when(
        is_complete, regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"))
    )
    return when(line.contains('"'), extracted_fields).otherwise(split(line, ","))


def field_text(raw_field: Column) -> Column:
    """Unquote and unescape a field from :func:`raw_fields`. Return null if it is empty."""
    unquoted = replace(
        raw_field.substr(lit(2), length(raw_field) - 2), lit('""'), lit('"')
    )
    return (
        when(raw_field.isin("", '""'), None)
        .when(raw_field.startswith('"'), unquoted)
        .otherwise(raw_field)
    )


def extract_csv_fields(
    lines_df: DataFrame, n_fields: int, field_indices: Mapping[str, int]
) -> DataFrame:
    """Extract named fields by index from a single column of CSV lines expected to have ``n_fields`` fields.

    Arrow parses the well-formed lines with exactly that many fields; all others fall back to :func:`raw_fields`.
    Values are unquoted as in :func:`field_text`.
    """
    field_pattern = r'(?:"(?:[^"\r]|"")*"|[^",\r]*)'
    header = [f"_{index}" for index in range(n_fields)]
    selected_columns = [header[index] for index in field_indices.values()]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_types = dict.fromkeys(header, pa.string())
        convert_options = csv.ConvertOptions(
            check_utf8=False,
            column_types=column_types,
            null_values=[""],
            strings_can_be_null=True,
            include_columns=selected_columns,
        )
        for batch in batches:
            binary_lines = batch.column(0).cast(pa.binary())
            is_well_formed = pc.match_substring_regex(
                binary_lines,
                rf"^{field_pattern}{f',{field_pattern}' * (n_fields - 1)}\z",
            )
            records = pc.if_else(
                is_well_formed, binary_lines, b"," * (n_fields - 1)
            ).to_pylist()
            csv_bytes = b"\n".join([",".join(header).encode(), *records, b""])
            read_options = csv.ReadOptions(
                use_threads=False, block_size=len(csv_bytes) + 1
            )
            table = csv.read_csv(
                pa.BufferReader(csv_bytes),
                read_options,
                csv.ParseOptions(ignore_empty_lines=False),
                convert_options,
            )
            table = table.append_column(
                "irregular", pc.if_else(is_well_formed, None, batch.column(0))
            )
            yield from table.select([*selected_columns, "irregular"]).to_batches()

    parsed_df = lines_df.mapInArrow(
        parse_batches,
        ", ".join(f"{name} string" for name in [*selected_columns, "irregular"]),
    )
    return parsed_df.withColumn("fields", raw_fields(col("irregular"))).select(
        *(
            coalesce(header[index], field_text(col("fields")[index])).alias(name)
            for name, index in field_indices.items()
        )
    )
