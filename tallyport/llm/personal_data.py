"""Finding and masking personal data, with built-in functions only.

For each kind, a regular expression proposes spans, a validator such as the Luhn or mod-97 checksum confirms
them, and the words around a span raise or lower its score. Spans that reach a threshold are reported.

Each row is handled on its own, without a shuffle, so repeated rows give repeated results and an empty table
gives none. Null and empty texts have no spans. The patterns never backtrack over a long run, and offsets come
from running sums, so texts of any length are searched whole. Bytes that are not UTF-8 count as U+FFFD.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    conv,
    flatten,
    forall,
    format_string,
    greatest,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract_all,
    reverse,
    right,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

from tallyport.functions.names import quoted_col
from tallyport.llm.frames import pack_row, unpack_row
from tallyport.llm.spans import merge_spans, evaluate_once, replace_spans, running_sums

THRESHOLD = 0.5

# Context is this many characters on either side, as far as the next candidate of the same kind.
_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.35, 0.25

# Words that suggest that a number or address is not a person's.
_NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "invoice",
    "order",
    "serial",
    "tracking",
    "isbn",
    "version",
)
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)


@dataclass(frozen=True)
class Recogniser:
    """One kind of personal data.

    ``pattern`` is searched, leftmost and without overlaps, in the texts that ``may_occur`` lets through. A match
    that fails ``confirm`` is dropped. The others start from ``score``, which ``context`` words raise.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: Sequence[str]
    may_occur: Callable[[Column], Column] = lambda text: lit(True)


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the check of payment card numbers."""

    def weighted(digit: Column, place: Column) -> Column:
        # In every other place a digit counts as the digit sum of its double.
        return (
            when(place % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    from_right = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    return (
        aggregate(
            transform(from_right, weighted), lit(0), lambda total, term: total + term
        )
        % 10
        == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Whether ``value`` passes the check of international bank account numbers (ISO 7064)."""

    def append(remainder: Column, symbol: Column) -> Column:
        number = conv(symbol, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), append) == 1
    )


def _has_digit_count_between(value: Column, fewest: int, most: int) -> Column:
    return regexp_count(value, lit("[0-9]")).between(fewest, most)


# The kinds whose form is proof enough: no context takes their score below the default threshold.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=lambda value: lit(True),
        score=0.9,
        context=("email", "mail", "contact", "courriel", "correo"),
        may_occur=lambda text: text.contains("@"),
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        confirm=lambda value: forall(
            split(value, r"\."), lambda part: part.cast("double") <= 255
        ),
        score=0.8,
        context=("ip", "host", "client", "address", "login"),
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        confirm=lambda value: when(
            _has_digit_count_between(value, 16, 19), passes_luhn(value)
        ),
        score=0.8,
        context=_CARD_WORDS,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=lambda value: _has_digit_count_between(value, 8, 15),
        score=0.8,
        context=_PHONE_WORDS,
        may_occur=lambda text: text.contains("+"),
    ),
)

RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        confirm=passes_mod_97,
        score=0.8,
        context=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    # A card number that runs on into other digits, such as its expiry date, and so fails as a whole.
    Recogniser(
        "embedded_card",
        r"(?<=[0-9][ -])[2-6][0-9]{15}\b|\b[2-6][0-9]{15}(?=[ -][0-9])",
        confirm=passes_luhn,
        score=0.6,
        context=_CARD_WORDS,
    ),
    Recogniser(
        "short_card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        confirm=lambda value: when(
            _has_digit_count_between(value, 13, 15), passes_luhn(value)
        ),
        score=0.3,
        context=_CARD_WORDS,
    ),
    Recogniser(
        "national_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        confirm=lambda value: value.rlike(r"^\(?[2-9]"),
        score=0.3,
        context=_PHONE_WORDS,
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        confirm=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
        score=0.3,
        context=("ssn", "social security"),
    ),
)


def detect_pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = THRESHOLD,
) -> Column:
    """The personal data in a text, in the order of ``recognisers`` and then of position.

    Each span has ``kind``, ``start`` and ``end`` in code points from 0, ``byte_start`` and ``byte_end``, and
    a ``score`` from 0 to 1. Ends are exclusive. Spans of different kinds may overlap.
    """

    def search(valid: Column) -> Column:
        found = flatten(
            array_compact(
                array(*(_confirmed_spans(valid, each) for each in recognisers))
            )
        )
        return F.filter(found, lambda span: span["score"] >= threshold)

    return evaluate_once(make_valid_utf8(coalesce(text, lit(""))), search)


def find_personal_data(
    docs: DataFrame, text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``spans``, the ``personal_spans`` of each text."""
    return unpack_row(
        pack_row(docs, spans=detect_pii_spans(quoted_col(text), threshold=threshold)),
        "spans",
    )


def mask_pii(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    threshold: float = THRESHOLD,
) -> Column:
    """A text with each span replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap or touch get one marker, that of the first. Null and texts without spans stay as they are.
    """

    def in_bytes(span: Column) -> Column:
        return struct(
            span["byte_start"].alias("start"),
            span["byte_end"].alias("end"),
            span["kind"].alias("kind"),
        )

    def mask(spans: Column) -> Column:
        runs = merge_spans(transform(spans, in_bytes))
        marked = replace_spans(
            make_valid_utf8(text), runs, lambda run: format_string("[%S]", run["kind"])
        )
        return when(size(spans) > 0, marked).otherwise(text)

    return evaluate_once(detect_pii_spans(text, recognisers, threshold), mask)


def _confirmed_spans(text: Column, recogniser: Recogniser) -> Column:
    """An array with a span, or null, for each match. It is null itself if nothing matches."""

    def extent(part: Column) -> Column:
        # Code points in the upper half and bytes in the lower, so that one running sum locates both.
        return shiftleft(length(part).cast("long"), 32) + octet_length(part)

    def locate(matches: Column, gaps: Column) -> Column:
        def span(end: Column, at: Column) -> Column:
            edges = {"start": end - extent(matches[at]), "end": end}
            located = struct(
                lit(recogniser.kind).alias("kind"),
                *(
                    shiftright(edge, 32).cast("int").alias(name)
                    for name, edge in edges.items()
                ),
                *(
                    (edge % 2**32).cast("int").alias(f"byte_{name}")
                    for name, edge in edges.items()
                ),
                _score_match(recogniser, gaps[at], gaps[at + 1]).alias("score"),
            )
            return when(recogniser.confirm(matches[at]), located)

        return transform(
            running_sums(
                transform(matches, lambda match, at: extent(gaps[at]) + extent(match))
            ),
            span,
        )

    def locate_any(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            evaluate_once(
                split(text, recogniser.pattern), lambda gaps: locate(matches, gaps)
            ),
        )

    proposed = regexp_extract_all(text, lit(recogniser.pattern), 0)
    return when(recogniser.may_occur(text), evaluate_once(proposed, locate_any))


def _score_match(recogniser: Recogniser, before: Column, after: Column) -> Column:
    reach = lit(_CONTEXT_CHARACTERS)
    context = concat_ws(" ", right(before, reach), left(after, reach))

    def mentions(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else lit(0)
        )

    score = (
        recogniser.score
        + _SUPPORT * mentions(recogniser.context)
        - _DOUBT * mentions(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)
