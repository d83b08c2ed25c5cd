"""Detect and mask personal data (PII) using only built-in Spark functions, without a shuffle.

Each recognizer works in three steps: a regex finds candidate spans, a validator such as the Luhn or
mod-97 checksum confirms them, and context words raise or lower the confidence score.

The patterns use possessive quantifiers and only start matching at the boundary of a character run.
They find the same matches as their backtracking equivalents, but in linear time and without
recursion on very long runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
)

from wellbook.llm.columns import bind_once, prefix_scan
from wellbook.llm.corpus import select_id_and_text, unique_column_name, text_or_empty

MIN_SCORE = 0.5

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.35, 0.15
_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters."""
    return regexp_replace(value, "[^0-9]", "")


def _weighted_digit_sum(
    digits: Column, weight_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``weight_fn(digit, position)`` over the digits, where the last digit has position 0."""
    terms = transform(
        split(reverse(digits), ""), lambda d, i: weight_fn(d.cast("int"), i)
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum used by payment cards, which doubles every second digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _weighted_digit_sum(digits, weight_digit) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate an IBAN's mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder
    must be 1.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(account, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_card_number(value: Column) -> Column:
    digits = extract_digits(value)
    return when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(False)


def _is_routing_number(value: Column) -> Column:
    weights = lit([1, 7, 3])
    return (
        _weighted_digit_sum(
            value, lambda digit, position: digit * weights[position % 3]
        )
        % 10
        == 0
    )


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _looks_like_secret(assignment: Column) -> Column:
    """Check whether the assigned value looks like a generated key, not a word, identifier or placeholder."""
    value = regexp_extract(assignment, r"""[:=] *+["']?+([^"']*)""", 1)
    has_digits_and_letters = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    case_changes = regexp_count(value, lit("[a-z][A-Z]"))
    has_enough_distinct_chars = size(array_distinct(split(value, ""))) >= 8
    return has_enough_distinct_chars & (has_digits_and_letters | (case_changes >= 5))


# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    23: "GI",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}
# SEPA IBANs may contain spaces because their length is known; other IBANs must be contiguous.
_IBAN = "|".join(
    [
        *(
            f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
            for length, codes in _IBAN_COUNTRIES.items()
        ),
        "[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}+",
    ]
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII.

    Attributes:
        kind: Entity type assigned to matching spans.
        hint: Cheap prefilter regex. It must match every text that ``pattern`` matches.
        pattern: Regex that finds leftmost, non-overlapping candidate spans.
        score: Base score of a valid span. If below ``MIN_SCORE``, the span is only reported when a
            ``support`` word is nearby.
        support: Regex alternation of context words that raise the score.
        doubt: Regex alternation of context words that lower the score.
        is_valid: Validator for the matched text. Invalid matches are dropped and not rescanned.
    """

    kind: str
    hint: str
    pattern: str
    score: float
    support: str
    doubt: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono|móvil"
)
_SERIAL_CONTEXT_WORDS = "order|invoice|serial|tracking|isbn|sku|part"

# These four recognizers score above MIN_SCORE regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        support="e-?mail|mail|contact|write|courriel|correo|kontakt",
        doubt="git|ssh|scp",
    ),
    Recognizer(
        "ip",
        hint=r"\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.7,
        support="ip|address|host|client|server|login|adresse|dirección",
        doubt="version|release|build|section",
        is_valid=_is_ip_address,
    ),
    Recognizer(
        "card",
        hint="[0-9](?:[ -]?[0-9]){13}",
        pattern="[0-9](?:[ -]?[0-9]){13,}+",
        score=0.7,
        support="card|credit|debit|visa|mastercard|amex|carte|karte|kreditkarte|tarjeta",
        doubt=_SERIAL_CONTEXT_WORDS,
        is_valid=_is_card_number,
    ),
    Recognizer(
        "phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        support=_PHONE_CONTEXT_WORDS,
        doubt=_SERIAL_CONTEXT_WORDS,
        is_valid=lambda value: F.length(extract_digits(value)).between(10, 15),
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        hint="[A-Z][0-9]",
        pattern=rf"\b(?:{_IBAN})\b",
        score=0.8,
        support="iban|account|bank|transfer|konto|compte|cuenta",
        doubt=_SERIAL_CONTEXT_WORDS,
        is_valid=passes_mod_97,
    ),
    Recognizer(
        "ssn",
        hint="-[0-9]{2}-",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.55,
        support="ssn|social security|taxpayer",
        doubt=_SERIAL_CONTEXT_WORDS,
        is_valid=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
    ),
    Recognizer(
        "routing_number",
        hint="[0-9]{9}",
        pattern=r"(?<![\w.+-])[0-9]{9}(?![\w-])",
        score=0.3,
        support="routing|aba|rtn",
        doubt=_SERIAL_CONTEXT_WORDS,
        is_valid=_is_routing_number,
    ),
    Recognizer(
        "local_phone",
        hint="[ .-][0-9]{4}",
        pattern=r"(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        score=0.3,
        support=_PHONE_CONTEXT_WORDS,
        doubt=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        hint="[:=]",
        pattern="(?i:token|secret|key|passw(?:or)?d)"
        r"""["']?+ *+[:=] *+["']?+[\w+/.=-]{16,}+["']?""",
        score=0.6,
        support="api|auth|bearer|access|private|credentials?",
        doubt="example|public",
        is_valid=_looks_like_secret,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and its ``spans``, each with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start, then by
    recognizer order; spans of different kinds may overlap. Null or empty text has no spans.
    Duplicate input rows produce duplicate output rows, and empty input produces no rows.
    """
    spans = find_pii_spans(col("text"), recognizers, min_score)
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``, preserving other columns.

    Overlapping spans are merged and masked with the first span's tag. Nulls and text without PII
    are left unchanged.
    """
    spans_col_name = unique_column_name(docs, "spans")
    text, spans = col("text"), col(spans_col_name)
    return (
        docs.withColumn(
            spans_col_name, find_pii_spans(text_or_empty(), recognizers, min_score)
        )
        .withColumn(
            "text", when(size(spans) > 0, _mask_spans(text, spans)).otherwise(text)
        )
        .drop(spans_col_name)
    )


def find_pii_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    """Return the array of PII spans in non-null text, as described in :func:`find_personal_data`."""
    span_arrays = [
        when(
            text.rlike(recognizer.hint), _find_recognizer_spans(text, recognizer, rank)
        ).otherwise(array().cast(_SPANS_SCHEMA))
        for rank, recognizer in enumerate(recognizers)
    ]
    filtered_spans = sort_array(
        F.filter(concat(*span_arrays), lambda span: span.score >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    return transform(
        filtered_spans,
        lambda span: struct(*[span[name].alias(name) for name in fields]),
    )


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's spans, computing offsets from cumulative match and gap lengths.

    Matches that fail validation have a null score.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )

        def build_span(end: Column, i: Column) -> Column:
            score = _score_match(recognizer, before=gaps[i], after=gaps[i + 1])
            return struct(
                (end - F.length(matches[i])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                when(recognizer.is_valid(matches[i]), score).alias("score"),
            )

        return transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x), build_span
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return bind_once(build_spans, matches, split(text, recognizer.pattern))


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(_CHARS_BEFORE)), left(after, lit(_CHARS_AFTER))
    )
    has_positive_context, has_negative_context = (
        context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")
        for words in (recognizer.support, recognizer.doubt)
    )
    return F.round(
        least(
            recognizer.score
            + _SUPPORT * has_positive_context
            - _DOUBT * has_negative_context,
            lit(1.0),
        ),
        2,
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans with their tags, keeping the text between them.

    Slicing a string by code point scans from its start, which is quadratic for long text with many
    spans. Encoding as fixed-width UTF-32 gives constant-time offset lookups.
    """

    def build_masked_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte-order mark, so prepend one to keep the slice intact.
            slice_bytes = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(unhex(lit("0000FEFF")), slice_bytes), "UTF-32")

        def build_masked_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= prev_end, concat(slice_text(prev_end, span.start), tag)
            )

        suffix = slice_text(element_at(max_ends, -1), F.length(text))
        return concat(array_join(transform(spans, build_masked_segment), ""), suffix)

    max_ends = prefix_scan(spans.end, lambda acc, end: greatest(acc, end))
    return bind_once(build_masked_text, encode(text, "UTF-32"), max_ends)
