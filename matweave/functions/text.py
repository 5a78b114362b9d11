"""Number and whitespace parsing shared by all text formats that the library reads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\f\r"

# Java regexes. Possessive quantifiers ensure that a long malformed line is rejected in linear time.
INTEGER_PATTERN = r"[+-]?[0-9]++"
UNSIGNED_DECIMAL_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DECIMAL_PATTERN = rf"[+-]?{UNSIGNED_DECIMAL_PATTERN}"
HEX_FLOAT_PATTERN = (
    r"[+-]?0[xX](?:\p{XDigit}++\.?+\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?[0-9]++"
)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches ``pattern``, or null for null input."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Parse ``text`` as a number, returning null unless it matches ``pattern`` and fits ``data_type``."""
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))


def to_single_line(text: Column) -> Column:
    """Convert ``text`` to one line: null becomes an empty string and line feeds become carriage returns.

    A leading byte-order mark is prefixed with a carriage return, as readers drop it at the start of a file.
    """
    line = F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit("\r"))
    return F.when(text.startswith("\ufeff"), F.concat(F.lit("\r"), line)).otherwise(
        line
    )
