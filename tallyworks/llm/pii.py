"""PII detection: regexes find candidate spans, validators confirm them and context words adjust their score.

Detection is a single column expression over the text, so it needs no shuffle and no Python UDF. The patterns
use possessive quantifiers and match only from the start of a run of their characters, so they take linear time
and constant stack space on inputs such as a megabyte of digits.
"""

import operator
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.documents import select_id_and_text
from tallyworks.llm.expressions import let, prefix_scan

CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, -0.25
# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "tracking",
    "version",
)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    `score` is the base score of a valid match with no context words nearby. Every match contains one of the
    characters in `clues`, so texts with none of them are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: tuple[str, ...]
    clues: str = string.digits


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check whether an IBAN, which may contain spaces, has valid check digits."""
    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(....)(.*)", "$2$1")

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.when(
        F.length(_extract_digits(match)).between(min_digits, max_digits),
        passes_luhn(_extract_digits(match)),
    )


def _has_valid_octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _has_phone_length(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _accept_any_match(match: Column) -> Column:
    return match.isNotNull()


_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_DIGIT_GROUPS_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_IBAN_PATTERN = r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)"
_SSN_PATTERN = r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"
_NATIONAL_PHONE_PATTERN = r"[(2-9](?<![\w+(].|[0-9][ .-].)[0-9]{2,3}(?:\) ?|[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])"

_CARD_CONTEXT_WORDS = ("amex", "card", "credit", "debit", "mastercard", "visa")
_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

# The first five meet the default threshold regardless of context; the rest need a supporting context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        _EMAIL_PATTERN,
        _accept_any_match,
        0.9,
        ("contact", "email", "mail"),
        clues="@",
    ),
    Recognizer(
        "ip",
        _IP_PATTERN,
        _has_valid_octets,
        0.75,
        ("address", "client", "host", "ip", "server"),
    ),
    Recognizer(
        "card",
        _DIGIT_GROUPS_PATTERN,
        _make_card_validator(16, 19),
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        _PHONE_PATTERN,
        _has_phone_length,
        0.75,
        _PHONE_CONTEXT_WORDS,
        clues="+",
    ),
    Recognizer(
        "iban",
        _IBAN_PATTERN,
        passes_mod_97,
        0.85,
        ("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "short_card",
        _DIGIT_GROUPS_PATTERN,
        _make_card_validator(13, 15),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        _SSN_PATTERN,
        _is_valid_ssn,
        0.4,
        ("security", "social", "ssn", "taxpayer"),
    ),
    Recognizer(
        "national_phone",
        _NATIONAL_PHONE_PATTERN,
        _accept_any_match,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, the PII `spans` scoring at least `min_score`, and the `redacted` text.

    A span is `(kind, start, end, score)`, with zero-based code point offsets and an exclusive end. Spans are
    ordered by recognizer, then by start. Each recognizer takes its leftmost non-overlapping matches and doesn't
    retry inside one that fails validation; spans of different kinds may overlap. A null or empty text has no
    spans and is returned unchanged. Duplicate rows and rows with null ids are preserved.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.concat(*(_find_spans(text, recognizer) for recognizer in recognizers))
    with_spans = select_id_and_text(docs).withColumn(
        "spans", F.filter(spans, lambda span: span["score"] >= min_score)
    )
    return with_spans.select(
        "doc_id", "spans", redact(F.col("text"), F.col("spans")).alias("redacted")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with `<kind>`. Overlapping spans are merged and take the first one's kind."""
    spans_by_position = F.sort_array(
        F.transform(
            spans, lambda span: F.struct(span["start"], span["end"], span["kind"])
        )
    )

    def rebuild_text(
        sorted_spans: Column, running_max_ends: Column, code_points: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 allows constant-time slicing. Prepend a BOM so that decoding doesn't strip one from the text.
            slice_bytes = F.substring(code_points, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), slice_bytes), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
            segment = F.concat(
                slice_text(previous_end, span["start"]),
                F.lit("<"),
                span["kind"],
                F.lit(">"),
            )
            return F.when(span["start"] >= previous_end, segment)

        trailing_text = slice_text(F.element_at(running_max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, redact_segment), ""), trailing_text
        )

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda running_max_ends: let(
                F.encode(text, "UTF-32"),
                lambda code_points: rebuild_text(
                    sorted_spans, running_max_ends, code_points
                ),
            ),
        )

    return F.when(
        F.size(spans) > 0, let(spans_by_position, redact_sorted_spans)
    ).otherwise(text)


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the spans of one recognizer's valid matches.

    Spark doesn't report match offsets, so they are computed as a running sum of match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[i], context_chars), F.left(gaps[i + 1], context_chars)
            )
            fields = (
                F.lit(recognizer.kind),
                ends[i] - F.length(match),
                ends[i],
                _score_match(recognizer, context),
            )
            return F.when(recognizer.is_valid(match), F.struct(*fields))

        return F.filter(
            F.transform(matches, build_span), lambda span: span.isNotNull()
        ).cast(_SPANS_SCHEMA)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            prefix_scan(segment_lengths, operator.add),
            lambda ends: build_spans(matches, gaps, ends),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    has_required_char = reduce(operator.or_, map(text.contains, recognizer.clues))
    return let(
        F.when(
            has_required_char, F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
        ),
        build_spans_or_empty,
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def score_context(words: Sequence[str], weight: float) -> Column:
        return F.when(
            context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b"), weight
        ).otherwise(0.0)

    score = (
        recognizer.score
        + score_context(recognizer.supporting_words, SUPPORT)
        + score_context(NEGATIVE_CONTEXT_WORDS, DOUBT)
    )
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 6)
