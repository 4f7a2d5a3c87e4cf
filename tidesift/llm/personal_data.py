"""Personal data (PII) detection and masking, using rules for verifiable formats and a trained model for the rest."""

import re
from bisect import bisect_right
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tidesift.llm.documents import to_working_df, apply_arrow_udf, with_results
from tidesift.llm.personal_examples import generate_synthetic_examples
from tidesift.llm.semi_markov import SegmentModel, Span, train_segment_model

_N_EXAMPLES = 12_000
_SCHEMA = "personal_spans array<struct<kind: string, start: int, end: int, by_rule: boolean>>, masked string"


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_ipv4_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


# Each rule is a (regex, validator) pair. Optional suffixes avoid quadratic scanning: a long invalid candidate is
# consumed as a single match and rejected by the validator, instead of being retried from every character.
_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1],
    ),
    "ip": (re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
RULE_KINDS = tuple(_RULES)
_RULE_PREFILTER_PATTERN = "[0-9@]"


@cache
def default_model() -> SegmentModel:
    """Train a model to tag secrets, persons, addresses, local phones, spelled-out emails, ids, accounts and birth dates."""
    return train_segment_model(generate_synthetic_examples(_N_EXAMPLES))


def find_personal_data(docs: DataFrame, model: SegmentModel | None = None) -> DataFrame:
    """Add ``personal_spans`` and ``masked_text``, where each span is replaced by its kind, e.g. ``[EMAIL]``.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``by_rule`` flag. Rules
    detect emails, IPv4 addresses, Luhn-valid card numbers and international phone numbers. Rule spans precede model
    spans, and each group is ordered by kind and start. Model spans contained in a rule span are dropped.

    The model runs on each full text. Null or empty text has no spans. See the package docstring for other edge cases.
    No shuffle is required.
    """
    model = model or default_model()

    def detect_and_mask(texts: pa.Array) -> tuple[list, list]:
        text_list = texts.fill_null("").to_pylist()
        spans = []
        masked_texts = []
        prefilter_mask = pc.match_substring_regex(
            texts, _RULE_PREFILTER_PATTERN
        ).to_pylist()
        for text, model_spans, passes_prefilter in zip(
            text_list, model.find(text_list), prefilter_mask
        ):
            rule_spans = find_rule_spans(text) if passes_prefilter else []
            extra_spans = sorted(_drop_contained_spans(rule_spans, model_spans))
            spans.append(
                [
                    *((*span, True) for span in rule_spans),
                    *((*span, False) for span in extra_spans),
                ]
            )
            masked_texts.append(
                _mask_spans(text, rule_spans + extra_spans) if spans[-1] else None
            )
        return spans, masked_texts

    annotated_df = to_working_df(docs).select(
        "*", apply_arrow_udf(detect_and_mask, _SCHEMA, "text")
    )
    return with_results(
        annotated_df.withColumn("masked_text", coalesce("masked", "text")),
        "personal_spans",
        "masked_text",
    )


def find_rule_spans(text: str) -> list[Span]:
    """Return the spans of each rule's leftmost non-overlapping matches that pass its validator."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, validator) in _RULES.items()
        for match in filter(validator, pattern.finditer(text))
    ]


def _drop_contained_spans(existing_spans: list[Span], spans: list[Span]) -> list[Span]:
    """Return the spans that are not fully contained in any of ``existing_spans``."""
    existing_spans = sorted(existing_spans, key=lambda span: span.start)
    starts = [span.start for span in existing_spans]
    max_ends = [0, *accumulate((span.end for span in existing_spans), max)]
    return [
        span for span in spans if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
