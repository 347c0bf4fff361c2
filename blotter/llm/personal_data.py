"""PII detection and masking: regexes find candidate spans, validators check them, and context words adjust scores.

All logic runs as row-level Spark expressions, with no shuffle. Positions are zero-based code point offsets,
with exclusive ends. The patterns are possessive and anchored, so long runs of digits or letters match in linear
time without overflowing the stack; texts are never truncated.

Null or empty text has no spans and is unchanged by masking. Rows are processed independently, so duplicates and
null ids need no special handling, and empty input yields an empty result. Other columns are ignored.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import let, named, evaluate_once, text_or_empty

# Scores are on a scale of 0 to 100.
SCORE_THRESHOLD = 50
CONTEXT_BONUS = 35
NEGATIVE_CONTEXT_PENALTY = 20
CONTEXT_CHARS = 40
# Words suggesting that the number after them is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "sku",
    "isbn",
    "version",
    "build",
    "tracking",
    "ticket",
)

_SPANS_SCHEMA = (
    "array<struct<start:int, precedence:int, end:int, kind:string, score:int>>"
)
_SCAN_BLOCK_SIZE = 128
_UTF32_BOM = b"\x00\x00\xfe\xff"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def weight_digit(character: Column, index: Column) -> Column:
        digit = F.ascii(character) - ord("0")
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Validate the ISO 7064 mod-97 checksum of an IBAN that contains no spaces."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        letter_value = remainder * 100 + code - ord("A") + 10
        digit_value = remainder * 10 + code - ord("0")
        return F.when(code >= ord("A"), letter_value).otherwise(digit_value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid(digits: Column) -> Column:
        return F.length(digits).between(min_digits, max_digits) & passes_luhn(digits)

    return lambda value: let(_extract_digits(value), is_valid)


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])\z"),
    )


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike(r"\A(000|666|9)|-00-|-0000")


# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY DO HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII.

    Candidates are the leftmost non-overlapping matches of `pattern`; those that fail the `confirms` validator
    are dropped. The base `score` is raised by a nearby context word from `cues` and lowered by a preceding word
    from `NEGATIVE_CONTEXT_WORDS`. `hint` is a cheaper prefilter regex: texts that don't match it are skipped,
    so every match of `pattern` must contain a match of `hint`.
    """

    kind: str
    pattern: str
    hint: str
    score: int
    cues: tuple[str, ...]
    confirms: Callable[[Column], Column] = lambda value: F.lit(True)


_CARD_CONTEXT_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# The first five meet the default threshold in any context; the others require a context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=85,
        cues=("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"\.[0-9]",
        score=70,
        cues=("ip", "address", "host", "client", "login"),
        confirms=_is_ipv4_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        score=80,
        cues=_CARD_CONTEXT_WORDS,
        confirms=_make_card_validator(14, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+",
        score=70,
        cues=_PHONE_CONTEXT_WORDS,
        confirms=lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        hint="[A-Z][0-9]",
        score=80,
        cues=("iban", "account", "bank", "konto", "compte", "cuenta"),
        confirms=lambda value: passes_mod97(F.replace(value, F.lit(" "))),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        hint="-[0-9]",
        score=40,
        cues=("ssn", "social security", "taxpayer"),
        confirms=_is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint="[0-9][ .-][0-9]{4}",
        score=30,
        cues=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "short_card",
        r"4(?<![0-9]4)(?<![0-9][ -]4)(?:[ -]?[0-9]){12}(?![ -]?[0-9])",
        hint="4",
        score=30,
        cues=_CARD_CONTEXT_WORDS,
        confirms=_make_card_validator(13, 13),
    ),
)


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: int = SCORE_THRESHOLD,
) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for each row (see `detect_pii_spans`)."""
    spans = detect_pii_spans(text_or_empty(text_col), recognizers, threshold)
    return docs.select(
        named(id_col).alias("doc_id"), evaluate_once(spans).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: int = SCORE_THRESHOLD,
) -> DataFrame:
    """Replace each PII span with a label such as `[EMAIL]`. Overlapping spans are merged and use the first span's label."""
    text = named(text_col).cast("string")
    detected_spans = detect_pii_spans(text_or_empty(text_col), recognizers, threshold)
    masked = let(
        detected_spans,
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(
            text
        ),
    )
    return docs.withColumn(text_col, evaluate_once(masked))


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: int = SCORE_THRESHOLD,
) -> Column:
    """Return the spans scoring at least `threshold`, as structs of start, precedence, end, kind and score.

    Spans are sorted by start, then by `precedence` (the recognizer's index). Spans of different kinds may overlap.
    """
    spans_by_recognizer = [
        _find_scored_spans(text, recognizer, precedence)
        for precedence, recognizer in enumerate(recognizers)
    ]
    return F.sort_array(
        F.filter(F.concat(*spans_by_recognizer), lambda span: span.score >= threshold)
    )


def _find_scored_spans(text: Column, recognizer: Recognizer, precedence: int) -> Column:
    def locate_spans(values: Column) -> Column:
        # regexp_extract_all returns no offsets, so derive them from the lengths of the matches and the gaps between them.
        gaps = F.slice(F.split(text, recognizer.pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = _prefix_scan(segment_lengths, lambda acc, length: acc + length)
        matches = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(value.alias("value"), end.alias("end")),
        )
        valid_matches = F.filter(
            matches, lambda match: recognizer.confirms(match.value)
        )
        return let(
            _encode_utf32(text),
            lambda utf32_text: F.transform(
                valid_matches, lambda match: build_span(utf32_text, match)
            ),
        )

    def build_span(utf32_text: Column, match: Column) -> Column:
        start = match.end - F.length(match.value)
        left_context = _slice_utf32(
            utf32_text, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
        )
        context = F.concat_ws(
            " ",
            left_context,
            _slice_utf32(utf32_text, match.end, match.end + CONTEXT_CHARS),
        )
        bonus = CONTEXT_BONUS * _contains_any_word(context, recognizer.cues)
        penalty = NEGATIVE_CONTEXT_PENALTY * _contains_any_word(
            left_context, NEGATIVE_CONTEXT_WORDS
        )
        score = F.least(recognizer.score + bonus - penalty, F.lit(100))
        return F.struct(
            start, F.lit(precedence), match.end, F.lit(recognizer.kind), score
        )

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    spans = let(
        candidates,
        lambda values: F.when(
            F.exists(values, recognizer.confirms), locate_spans(values)
        ),
    )
    return F.coalesce(
        F.when(text.rlike(recognizer.hint), spans).cast(_SPANS_SCHEMA),
        F.array().cast(_SPANS_SCHEMA),
    )


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    alternatives = "|".join(rf"\Q{word}\E" for word in words)
    return (
        context.rlike(rf"(?iU)\b(?:{alternatives})\b").cast("int")
        if words
        else F.lit(0)
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(utf32_text: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            label = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= previous_end,
                F.concat(_slice_utf32(utf32_text, previous_end, span.start), label),
            )

        suffix = _slice_utf32(utf32_text, F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    running_max_ends = _prefix_scan(spans.end, lambda acc, end: F.greatest(acc, end))
    return let(
        _encode_utf32(text),
        lambda utf32_text: let(
            running_max_ends, lambda max_ends: build_masked_text(utf32_text, max_ends)
        ),
    )


def _encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so slicing doesn't have to scan from the start as it does in UTF-8."""
    return F.encode(text, "UTF-32")


def _slice_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
    return F.decode(
        F.concat(
            F.lit(_UTF32_BOM), F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the running sum or maximum of a non-empty array of non-negative integers.

    Appending to a Spark array copies it, so the scan runs in blocks to limit the copying.
    """

    def scan(values: Column, initial: Column) -> Column:
        def append_next(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(values, F.array(initial).cast("array<int>"), append_next)

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        initial_values = F.slice(scan(block_totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                initial_values,
                lambda block, initial: F.slice(
                    scan(block, initial), 2, _SCAN_BLOCK_SIZE
                ),
            )
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)
        )

    return let(let(numbers, split_into_blocks), scan_blocks)
