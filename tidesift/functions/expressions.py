"""Helpers for building expressions over arbitrary schemas."""

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, lit
from pyspark.sql.types import ArrayType, DataType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that it can safely contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_of(conditions: Iterable[str]) -> str:
    """Return a SQL predicate that is true if any of the SQL ``conditions`` is true, and false (never null) otherwise."""
    return f"coalesce({' OR '.join(f'({condition})' for condition in conditions) or 'false'}, false)"


def array_literal(values: list, element_type: DataType) -> Column:
    """Build a constant array of any length from a single JSON literal. Pass struct elements as dicts."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))


def base_type_name(field: StructField) -> str:
    """Return a column's SQL type name without its parameters, e.g. ``array`` for ``array<string>``."""
    return re.match(r"\w+", field.dataType.simpleString()).group()


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so that the optimizer cannot inline it into downstream predicates."""
    return explode(array(expr))
