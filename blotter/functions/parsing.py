"""Strict parsers for the string fields of a raw export. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.numbers import finite_or_null

# Validate with a regex first, because Spark's casts also accept 'NaN', '34F' and '1d'.
_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_TIMESTAMP_PATTERN = (
    r"^\d\d?/\d\d?/(?!0000)\d{4} (?:0?[1-9]|1[0-2]):\d\d:\d\d [AaPp][Mm]\z"
)


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal number with optional sign, decimal point and exponent as a double."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse a whole number ('7', '7.0', '7e0') that fits the integer type `data_type`.

    Casts through decimal because a double loses precision above 2**53, which would make report numbers collide.
    """
    magnitude = F.abs(text.try_cast("double"))
    decimal_value = text.try_cast("decimal(38,18)")
    return (
        F.when(text.rlike(r"^\d++\z"), text.try_cast(data_type))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(magnitude == 0, F.lit(0).cast(data_type))
        .when(
            magnitude.between(1, 1e19) & (decimal_value % 1 == 0),
            decimal_value.try_cast(data_type),
        )
    )


def parse_clock_time(text: Column) -> Column:
    """Parse a timestamp such as '3/1/2020 12:00:00 AM', with or without leading zeros."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.try_to_timestamp(text, F.lit("M/d/yyyy h:mm:ss a")),
    )


def parse_csv_fields(line: Column) -> Column:
    """Parse one RFC 4180 line into an array of unquoted fields, or null if its quoting is malformed.

    Splitting on the quote character yields alternating unquoted and quoted segments. Commas are delimiters only
    in unquoted segments, and an empty segment between two quoted ones is an escaped (doubled) quote.
    """
    # Bind the segments to a lambda variable so that the split is evaluated only once.
    decoded = F.transform(F.array(F.split(line, '"')), _decode_pieces)
    joined = F.transform(
        decoded,
        lambda pieces: F.when(~F.exists(pieces, F.isnull), F.array_join(pieces, "")),
    )
    return F.when(~line.contains("\n"), F.split(joined[0], "\n"))


def _decode_pieces(pieces: Column) -> Column:
    """Replace delimiters with newlines, which no field can contain, and malformed segments with null."""
    last_index = F.array_size(pieces) - 1

    def decode_segment(segment: Column, index: Column) -> Column:
        is_first = index == 0
        is_last = index == last_index
        is_delimited = (is_first | segment.startswith(",")) & (
            is_last | segment.endswith(",")
        )
        return (
            F.when(index % 2 == 1, F.when(~is_last, segment))
            .when(segment == "", F.when(is_first | is_last, "").otherwise('"'))
            .when(is_delimited, F.replace(segment, F.lit(","), F.lit("\n")))
        )

    return F.transform(pieces, decode_segment)
