"""Line-level deduplication of repeated blocks such as menus, footers and quoted posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tidesift.llm.documents import (
    DOC_KEY,
    to_working_df,
    with_results,
    with_columns_evaluated_once,
)
from tidesift.llm.words import WHITE_SPACE


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every line covered by a sliding window of ``window`` lines that also occurs earlier in the corpus.

    Lines are split on LF and trimmed before comparison. Blank lines are excluded from windows and never removed.
    Occurrences are ordered by corpus order, then by start position; all windows are computed on the original input.

    Returns the documents with the deduplicated ``text``, ``n_lines`` (non-blank input lines) and ``n_lines_removed``.
    Text that is null, empty or shorter than one window is unchanged. See the package docstring for other edge cases.

    Windows are compared by 128-bit hash. Only first occurrences are joined back to their documents, and all other
    windows are treated as duplicates. This avoids join skew: a window shared by a third of the corpus is reduced by
    partial aggregation and never used as a join key.
    """
    if window < 1:
        raise ValueError("A window needs at least one line.")
    working_df = to_working_df(docs)
    joined_df = _with_lines(
        working_df.join(_find_first_occurrences(working_df, window), DOC_KEY, "left")
    )
    duplicate_starts = array_except(_window_starts(window), coalesce("firsts", array()))
    duplicate_indices = array_distinct(
        flatten(
            transform(
                duplicate_starts, lambda start: F.slice("filled", start + 1, window)
            )
        )
    )
    retained_indices = array_except(_places(size("lines")), "covered")
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    result_df = with_columns_evaluated_once(
        joined_df, covered=duplicate_indices
    ).withColumns(
        {
            "text": when(size("covered") > 0, deduplicated_text).otherwise(col("text")),
            "n_lines": size("filled").cast("bigint"),
            "n_lines_removed": size("covered").cast("bigint"),
        }
    )
    return with_results(result_df, "n_lines", "n_lines_removed")


def _places(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _window_starts(window: int) -> Column:
    return _places(size("filled") - (window - 1))


def _with_lines(working_df: DataFrame) -> DataFrame:
    """Add the ``lines`` column and ``filled``, the indices of the non-blank lines."""
    lines_df = with_columns_evaluated_once(
        working_df, lines=split(coalesce("text", lit("")), "\n")
    )
    non_blank_indices = F.filter(
        _places(size("lines")),
        lambda index: col("lines")[index].rlike(f"[^{WHITE_SPACE}]"),
    )
    return with_columns_evaluated_once(lines_df, filled=non_blank_indices)


def _find_first_occurrences(working_df: DataFrame, window: int) -> DataFrame:
    """Return ``firsts`` per document: the start indices of windows occurring for the first time in the corpus."""

    def hash_window(start: Column) -> Column:
        lines = F.slice("trimmed", start + 1, window)
        return struct(
            xxhash64(lines).alias("high"), xxhash64(lit(window), lines).alias("low")
        )

    trimmed_lines = transform(
        "filled", lambda index: btrim(col("lines")[index], lit(" \t\v\f\r"))
    )
    windows_df = with_columns_evaluated_once(
        _with_lines(working_df), trimmed=trimmed_lines
    ).select(
        *DOC_KEY,
        posexplode(transform(_window_starts(window), hash_window)).alias(
            "start", "fingerprint"
        ),
    )
    first_occurrences_df = windows_df.groupBy(
        "fingerprint.high", "fingerprint.low"
    ).agg(F.min(struct(*DOC_KEY, "start")).alias("first"))
    return (
        first_occurrences_df.select("first.*")
        .groupBy(*DOC_KEY)
        .agg(collect_list("start").alias("firsts"))
    )
