"""Detect and redact personal data (PII) using only built-in DataFrame functions.

A regex finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms them, and nearby
context words raise or lower their score. Spans of the base kinds (email and IP addresses, card and
international phone numbers) are always reported; other kinds must reach a minimum score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.llm.corpus import bind_once, text_or_empty, with_struct_fields

_SPANS_SCHEMA = (
    "array<struct<start:int,rank:int,end:int,kind:string,base:boolean,score:double>>"
)

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_CONTEXT_WEIGHT = 0.3
# Words suggesting that a nearby number is sample data or a non-personal identifier.
_NEGATIVE_CONTEXT_PATTERN = (
    "example|sample|dummy|placeholder|version|serial|order|invoice|isbn|tracking"
)


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits has a valid Luhn check digit."""

    def weight_digit(char: Column, position: Column) -> Column:
        value = char.cast("int") * (1 + position % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(_split_characters(F.reverse(digits)), weight_digit)
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN of uppercase letters and digits has a mod-97 remainder of 1 (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
    return F.aggregate(_split_characters(rotated), F.lit(0), update_remainder) == 1


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(match: Column) -> Column:
    return bind_once(
        _extract_digits(match),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    return passes_mod_97(F.replace(match, F.lit(" ")))


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


def _accept_any(match: Column) -> Column:
    return match.isNotNull()


# SEPA country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    23: "GI",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``pattern`` finds leftmost non-overlapping matches, and those that fail the ``confirm`` validator are dropped.
    ``score`` is the initial score of a confirmed match, before adjusting for ``context``, a regex alternation
    of words. ``clue`` is a prefilter: a text is searched only if it matches with letters and spaces removed.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    clue: str = ""
    base: bool = False


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _accept_any,
        score=0.8,
        context="e-?mail|mail|contact|courriel|correo",
        clue="@",
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        score=0.6,
        context="ip|address|host|server|client",
        clue=r"[0-9]\.[0-9]++\.[0-9]",
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        score=0.7,
        context="card|visa|mastercard|amex|credit|karte|carte|tarjeta",
        clue="[0-9-]{12}",
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        score=0.6,
        context="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        clue=r"\+[0-9]",
        base=True,
    ),
    Recognizer(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        _is_iban,
        score=0.85,
        context="iban|account|bank|konto|compte|cuenta",
        clue="[0-9]{6}",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        _is_issued_ssn,
        score=0.35,
        context="ssn|social security|taxpayer",
        clue="[0-9]-[0-9]{2}-[0-9]{4}",
    ),
    Recognizer(
        "national_phone",
        r"(?<![0-9+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        _is_phone,
        score=0.3,
        context="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        clue="[0-9]{3}[).-]?[0-9]{3}[.-]?[0-9]{4}",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``, an array of structs with ``kind``, ``start``, ``end``, ``score`` and ``base``.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans are sorted by start, then by
    ``rank``, the index of their kind in ``recognizers``; spans of different kinds may overlap.

    Each row's full text is searched independently, so null ids and duplicate rows have no effect. Null or
    empty text has no spans, empty input returns no rows, and an existing ``spans`` column is overwritten.
    """
    text = text_or_empty()

    def run_recognizers(prefilter_text: Column) -> Column:
        spans_by_kind = [
            F.when(
                prefilter_text.rlike(recognizer.clue),
                _find_confirmed_spans(text, recognizer, rank),
            )
            for rank, recognizer in enumerate(recognizers)
        ]
        return F.flatten(
            F.array_compact(F.array(F.array().cast(_SPANS_SCHEMA), *spans_by_kind))
        )

    confirmed_spans = bind_once(
        F.regexp_replace(text, r"[^\x21-\x40]+", ""), run_recognizers
    )
    spans = F.sort_array(
        F.filter(
            confirmed_spans, lambda span: span["base"] | (span["score"] >= min_score)
        )
    )
    return docs.withColumn("spans", spans)


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Run ``find_personal_data`` and replace each span in ``text`` with a tag such as ``[EMAIL]``.

    Offsets in ``spans`` still refer to the original text. A span nested in an earlier one gets no
    separate tag, and text without spans, including null, is left unchanged.
    """
    spans = F.col("spans")

    def mask_spans(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(F.sequence(start, end - 1), lambda i: chars[i]), ""
            )

        def join_segments(max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                gap = F.when(
                    span["start"] > max_ends[i], slice_text(max_ends[i], span["start"])
                )
                tag = F.when(
                    span["end"] > max_ends[i],
                    F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
                )
                return F.concat_ws("", gap, tag)

            last_end = F.element_at(max_ends, -1)
            size = F.size(chars)
            return F.concat_ws(
                "",
                F.transform(spans, build_segment),
                F.when(last_end < size, slice_text(last_end, size)),
            )

        return bind_once(_prefix_scan(spans["end"], F.greatest), join_segments)

    redacted = F.when(
        F.size(spans) > 0, bind_once(F.split(text_or_empty(), ""), mask_spans)
    ).otherwise(F.col("text"))
    return with_struct_fields(
        find_personal_data(docs, recognizers, min_score),
        F.struct(redacted.alias("text")),
    )


def _find_confirmed_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's scored spans. Offsets come from a prefix sum of match and gap lengths."""

    def locate_matches(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def build_spans(ends: Column) -> Column:
            def build_span(match: Column, i: Column) -> Column:
                span = F.struct(
                    (ends[i + 1] - F.length(match)).alias("start"),
                    F.lit(rank).alias("rank"),
                    ends[i + 1].alias("end"),
                    F.lit(recognizer.kind).alias("kind"),
                    F.lit(recognizer.base).alias("base"),
                    _score_with_context(recognizer, gaps[i], gaps[i + 1]).alias(
                        "score"
                    ),
                )
                return F.when(recognizer.confirm(match), span)

            return F.array_compact(F.transform(matches, build_span))

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return bind_once(
            _prefix_scan(segment_lengths, lambda acc, x: acc + x), build_spans
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return bind_once(
        F.struct(
            matches.alias("matches"), F.split(text, recognizer.pattern).alias("gaps")
        ),
        locate_matches,
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(_CHARS_BEFORE)), F.left(after, F.lit(_CHARS_AFTER))
    )
    positive_hit, negative_hit = (
        context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")
        for words in (recognizer.context, _NEGATIVE_CONTEXT_PATTERN)
    )
    adjusted_score = F.round(
        recognizer.score + _CONTEXT_WEIGHT * (positive_hit - negative_hit), 6
    )
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), adjusted_score))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array under ``combine``, with a leading 0.

    Appending to an array copies it, so a sequential scan would be quadratic. This uses a Hillis-Steele
    scan instead, doubling the stride in each of log2(n) passes.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(padded: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(padded)).cast("int")), padded, scan_step
        )

    return bind_once(F.array_prepend(values, 0).cast("array<int>"), scan)
