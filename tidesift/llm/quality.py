"""Text quality filtering based on divergence from per-language reference distributions.

Two histograms are compared with the reference by Jensen-Shannon distance. Character classes detect symbol-heavy text,
all-caps text and tables. Common-word frequencies detect menus, keyword lists and repetitive text.
Only built-in Spark SQL functions are used; no Python runs on the executors.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_prepend,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    expr,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from tidesift.functions.expressions import array_literal
from tidesift.llm.documents import (
    to_working_df,
    own,
    with_results,
    with_columns_evaluated_once,
)
from tidesift.llm.words import WHITE_SPACE
from tidesift.scratch import passing_tables

# Character classes, most frequent first. Any character that matches none of them counts as a symbol.
_CLASS_PATTERNS = {
    "letter": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "space": f"[{WHITE_SPACE}]+",
    "punctuation": r"""[.,;:!?'"()¿¡。、，\p{Pd}\p{Pi}\p{Pf}]+""",
    "capital": r"[\p{Lu}\p{Lt}]+",
    "digit": r"\p{N}+",
}
CHARACTER_CLASSES = (*_CLASS_PATTERNS, "symbol")

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
FILTER_RESULT_COLUMNS = ("kept", "nearest_lang", "class_distance", "word_distance")

_MIN_WORDS = 10
_REPEAT_WIDTH = 5
_MAX_REPEATED_PERCENT = 20
_TERM_PATTERN = rf"""[^{WHITE_SPACE}.,;:!?"()]+"""
# Upper bounds on the fraction of characters in each of these classes for ordinary prose in any language.
_MAX_PROSE_SHARES = {"capital": 0.2, "digit": 0.1, "symbol": 0.02}
_REFERENCE_SCHEMA = "lang string, class_shares array<double>, words array<string>, word_shares array<double>"


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over ``CHARACTER_CLASSES`` and common ``words`` (plus a final bin for other words)."""

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class DivergenceLimits:
    """Distance thresholds for long texts, and the minimum text lengths at which each check applies.

    Short texts have more sampling noise, so each threshold is relaxed by ``chance_factor`` times the expected
    divergence of a random sample whose size is the text's word count.
    """

    class_distance: float = 0.15
    word_distance: float = 0.25
    min_chars: int = 100
    min_words: int = 50
    chance_factor: float = 2.0


def judge_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    limits: DivergenceLimits = DivergenceLimits(),
) -> DataFrame:
    """Add ``BASE_METRIC_COLUMNS`` and ``FILTER_RESULT_COLUMNS``. If omitted, ``references`` are fitted on ``docs``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by 5-grams that occur more than once in the text. ``base_failed`` flags texts with fewer than ten words or
    more than 20% repeated words.

    All other texts are marked ``kept`` unless a distance to the nearest reference exceeds its threshold, so a
    mislabelled ``lang`` is harmless. Prose-like text whose ``lang`` has no reference cannot be scored and is kept with
    null distances. Non-prose text with such a ``lang`` is scored as usual. Null or empty text has zero counts and null
    distances, and fails the filter. See the package docstring for other edge cases. No shuffle is required when
    ``references`` are provided.
    """
    references = fit_references(docs) if references is None else references
    metrics_df = _with_distances(
        _with_base_metrics(_with_histogram_inputs(docs)), references
    )

    def exceeds_threshold(distance_col: str, n_bins: Column) -> Column:
        sampling_noise = try_divide(n_bins - 1, 8 * math.log(2) * col("n_words"))
        return col(distance_col) > sqrt(
            getattr(limits, distance_col) ** 2 + limits.chance_factor * sampling_noise
        )

    is_class_outlier = (col("n_chars") >= limits.min_chars) & exceeds_threshold(
        "class_distance", lit(len(CHARACTER_CLASSES))
    )
    is_word_outlier = (col("n_words") >= limits.min_words) & exceeds_threshold(
        "word_distance", col("n_word_bins")
    )
    passes_filter = ~col("base_failed") & ~coalesce(
        is_class_outlier | is_word_outlier, lit(False)
    )
    return with_results(
        metrics_df.withColumn("kept", passes_filter),
        *BASE_METRIC_COLUMNS,
        *FILTER_RESULT_COLUMNS,
    )


def fit_references(
    docs: DataFrame,
    min_word_share: float = 0.005,
    min_words: int = 2_000,
    max_languages: int = 200,
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` that has at least ``min_words`` words of prose.

    A null or missing ``lang`` is treated as its own language. Common words are those with a relative frequency of at
    least ``min_word_share``. Only prose-like texts are counted, so junk cannot skew a reference. Only the
    ``max_languages`` largest languages are fitted, so at most ``max_languages / min_word_share`` words are collected.
    """
    inputs_df = _with_histogram_inputs(docs)

    # Aggregate the totals together with the word counts, using sentinel keys that cannot collide with a real word.
    total_keys = [f" {name}" for name in ("terms", *CHARACTER_CLASSES)]
    terms_df = inputs_df.where(_is_prose_like()).withColumn(
        "totals", array_prepend("class_counts", col("n_terms"))
    )
    terms_df = terms_df.select(
        "lang",
        "totals",
        posexplode(concat(lit(total_keys), "terms")).alias("at", "term"),
    )
    with passing_tables(docs.sparkSession) as materialize:
        counts_df = materialize(
            terms_df.groupBy("lang", "term").agg(
                expr("sum(coalesce(get(totals, at), 1)) AS n")
            )
        )
        lang_sizes_df = counts_df.where(
            (col("term") == total_keys[0]) & (col("n") >= min_words)
        )
        top_langs_df = (
            lang_sizes_df.orderBy(desc("n"), "lang")
            .limit(max_languages)
            .selectExpr("lang AS largest", "n AS size")
        )
        joined_df = counts_df.join(
            broadcast(top_langs_df), col("lang").eqNullSafe(col("largest"))
        )
        rows = joined_df.where(
            col("term").isin(total_keys) | (col("n") >= min_word_share * col("size"))
        ).collect()

    references = []
    for lang in sorted({row.lang for row in rows}, key=repr):
        term_counts = {row.term: row.n for row in rows if row.lang == lang}
        n_terms, *class_counts = map(term_counts.pop, total_keys)
        words = sorted(term_counts, key=lambda word: (-term_counts[word], word))
        word_counts = [
            *map(term_counts.get, words),
            n_terms - sum(term_counts.values()),
        ]
        references.append(
            LanguageReference(
                lang,
                _normalize_counts(class_counts),
                words,
                _normalize_counts(word_counts),
            )
        )
    return references


def js_distance(counts: Column, total: Column, reference_probs: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between ``counts``, which sum to ``total``, and ``reference_probs``."""

    def bin_overlap(count: Column, q: Column) -> Column:
        p = count / total
        return when(
            (count > 0) & (q > 0), p * log2(1 + q / p) + q * log2(1 + p / q)
        ).otherwise(0.0)

    total_overlap = aggregate(
        zip_with(counts, reference_probs, bin_overlap), lit(0.0), lambda acc, x: acc + x
    )
    return sqrt(greatest(1 - total_overlap / 2, lit(0.0)))


def _is_prose_like() -> Column:
    """Check whether a text's lexical diversity and character class ratios are plausible for prose in some language."""
    is_prose = size(array_distinct("terms")) > 3 * sqrt("n_terms")
    for name, max_share in _MAX_PROSE_SHARES.items():
        is_prose &= col("class_counts")[
            CHARACTER_CLASSES.index(name)
        ] <= max_share * col("n_chars")
    return is_prose


def _normalize_counts(counts: list[int]) -> list[float]:
    return [count / sum(counts) for count in counts]


def _with_histogram_inputs(docs: DataFrame) -> DataFrame:
    """Return the working DataFrame with ``lang``, ``class_counts`` and ``terms`` (lowercased words, no punctuation).

    Character classes are stripped one after another, so only the first pattern has to scan the full text.
    """
    lang = own("lang") if "lang" in docs.columns else lit(None)
    working_df = to_working_df(docs).withColumns(
        {"lang": lang.cast("string"), "body": coalesce("text", lit(""))}
    )
    remainder_cols = ["body"]
    for name, pattern in _CLASS_PATTERNS.items():
        working_df = working_df.withColumn(
            f"after_{name}", regexp_replace(remainder_cols[-1], pattern, "")
        )
        remainder_cols.append(f"after_{name}")
    lengths = [length(col_name) for col_name in remainder_cols]
    return with_columns_evaluated_once(
        working_df,
        n_chars=lengths[0],
        class_counts=array(
            *(before - after for before, after in zip(lengths, [*lengths[1:], 0]))
        ),
        symbols=col(remainder_cols[-1]),
        terms=regexp_extract_all(lower("body"), lit(_TERM_PATTERN), 0),
    ).withColumn("n_terms", size("terms"))


def _with_base_metrics(working_df: DataFrame) -> DataFrame:
    lines = F.filter(split("body", "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    tokenized_df = with_columns_evaluated_once(
        working_df,
        words=regexp_extract_all("body", lit(f"[^{WHITE_SPACE}]+"), 0),
        lines=lines,
    )
    counts = {
        "n_words": size("words"),
        "word_chars": col("n_chars")
        - col("class_counts")[CHARACTER_CLASSES.index("space")],
        "n_symbols": length("symbols")
        - length(regexp_replace("symbols", "[#*$%&|<>]+", "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    metrics_df = _with_repeat_words(
        tokenized_df.withColumns(
            {name: count.cast("bigint") for name, count in counts.items()}
        )
    )
    failure_condition = f"n_words < {_MIN_WORDS} OR 100 * n_repeat_words > {_MAX_REPEATED_PERCENT} * n_words"
    return metrics_df.withColumn("base_failed", expr(failure_condition))


def _with_repeat_words(tokenized_df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: sort n-grams by hash to find duplicates, then count each word they cover once."""
    window_sql = ", ".join(
        f"words[start + {offset}]" for offset in range(_REPEAT_WIDTH)
    )
    starts_sql = f"IF(n_words < {_REPEAT_WIDTH}, array(), sequence(0, int(n_words) - {_REPEAT_WIDTH}))"
    column_exprs = {
        "windows": f"transform({starts_sql}, start -> xxhash64({window_sql}))",
        "alike": f"""IF(size(array_distinct(windows)) = size(windows), array(),
                        sort_array(CAST(arrays_zip(windows, {starts_sql}) AS array<struct<hash: bigint, start: int>>)))""",
        "repeated": """sort_array(filter(alike,
                        (one, at) -> one.hash IN (get(alike, at - 1).hash, get(alike, at + 1).hash)).start)""",
        "n_repeat_words": f"""aggregate(
                        transform(repeated, (start, at) -> least({_REPEAT_WIDTH}, start - get(repeated, at - 1))),
                        0L, (so_far, more) -> so_far + more)""",
    }
    for name, expression in column_exprs.items():
        tokenized_df = with_columns_evaluated_once(
            tokenized_df, **{name: expr(expression)}
        )
    return tokenized_df


def _with_distances(
    working_df: DataFrame, references: Sequence[LanguageReference]
) -> DataFrame:
    """Add the class and word distances to the nearest reference, the one that minimises their sum."""
    reference_array = array_literal(
        [asdict(reference) for reference in references],
        StructType.fromDDL(_REFERENCE_SCHEMA),
    )
    common_words = sorted(
        {word for reference in references for word in reference.words}
    )

    def build_count_entry(word: Column) -> Column:
        return struct(word, size("common") - size(array_remove("common", word)))

    def get_word_counts(reference: Column) -> Column:
        return transform(
            reference["words"],
            lambda word: coalesce(try_element_at("uses", word), lit(0)),
        )

    def compute_distances(reference: Column, counts: Column) -> Column:
        n_other_words = aggregate(
            counts, col("n_terms"), lambda acc, count: acc - count
        )
        histogram = array_append(counts, n_other_words)
        return struct(
            reference["lang"].alias("nearest_lang"),
            js_distance(
                col("class_counts"), col("n_chars"), reference["class_shares"]
            ).alias("class_distance"),
            js_distance(histogram, col("n_terms"), reference["word_shares"]).alias(
                "word_distance"
            ),
            size(reference["word_shares"]).alias("n_word_bins"),
        )

    def compare_total_distance(left: Column, right: Column) -> Column:
        left_total, right_total = (
            side["class_distance"] + side["word_distance"] for side in (left, right)
        )
        return signum(left_total - right_total).cast("int")

    has_reference = col("lang").isNull() | col("lang").isin(
        [reference.lang for reference in references]
    )
    column_exprs = {
        "common": F.filter("terms", lambda term: term.isin(common_words)),
        "uses": map_from_entries(
            transform(array_distinct("common"), build_count_entry)
        ),
        "nearest": when(
            (has_reference | ~_is_prose_like()) & (col("n_chars") > 0),
            get(
                array_sort(
                    zip_with(
                        reference_array,
                        transform(reference_array, get_word_counts),
                        compute_distances,
                    ),
                    compare_total_distance,
                ),
                0,
            ),
        ),
    }
    for name, expression in column_exprs.items():
        working_df = with_columns_evaluated_once(working_df, **{name: expression})
    return working_df.select("*", "nearest.*")
