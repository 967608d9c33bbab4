"""Column expressions for parsing numbers, dates and ids from the feed's raw strings.

Unparsable input returns null and never raises, regardless of ANSI mode. The patterns end in ``\\z`` because
``$`` would also match before a trailing newline.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts 'NaN', 'inf', '7d' and hexadecimal. Allowing only these characters limits it to decimals.
_NUMERIC_CHARS_PATTERN = r"\A[-+.0-9eE ]++\z"
_FINITE_NUMBER_PATTERN = r"\A[-+.0-9 ]{1,300}+\z"

_US_DATE_PATTERN = r"(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) *"
_ISO_DATE_PATTERN = r"(?!0000)(\d{4})-(\d\d)-(\d\d)(?:[T ].*)?"

_MAX_BIGINT = 2**63 - 1
_LINE_NUMBER_LENGTH = 3


def number(col_name: str) -> Column:
    """Parse a string such as ``12``, ``-.5`` or ``1.2e1`` into a finite double."""
    text = F.col(col_name)
    value = text.try_cast("double")
    return F.when(
        text.rlike(_FINITE_NUMBER_PATTERN)
        | (text.rlike(_NUMERIC_CHARS_PATTERN) & (F.abs(value) < math.inf)),
        value,
    )


def truncate_to_bigint(value: Column) -> Column:
    """Truncate a double toward zero. Return null on 64-bit overflow."""
    # The cast saturates 2^63 to the maximum bigint. No in-range double equals that value, so it signals overflow.
    return F.nullif(value.try_cast("bigint"), F.lit(_MAX_BIGINT))


def parse_date(col_name: str) -> Column:
    """Parse a date formatted as ``M/d/yyyy``, or as ``yyyy-MM-dd`` with an optional time."""
    # A single regex pass normalises both formats to year-month-day, and any other input to '--'.
    pattern = rf"(?s)\A *+(?:{_US_DATE_PATTERN}|{_ISO_DATE_PATTERN}|.*)\z"
    return F.regexp_replace(col_name, pattern, "$3$4-$1$5-$2$6").try_cast("date")


def store_id(col_name: str = "store") -> Column:
    """Parse a store id as an integer, so that ``7012``, `` 7012`` and ``7012.0`` map to the same store."""
    return truncate_to_bigint(number(col_name))


def normalise_id(col_name: str) -> Column:
    """Trim an item or vendor id and strip the ``.0`` suffix that a spreadsheet may have added."""
    text = F.trim(col_name)
    return F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text)


def extract_invoice_no(col_name: str = "invoice_line_no") -> Column:
    """Extract the invoice number from an invoice line number. It is unique only within a store."""
    return F.left(col_name, F.length(col_name) - _LINE_NUMBER_LENGTH)


def is_plain_price(text: Column) -> Column:
    """Check whether a raw string is ASCII digits with at most one decimal point and one minus sign, in any position."""
    return F.coalesce(
        text.rlike(r"\A(?!.*\..*\.)(?!.*-.*-)[-.]*+\d[-.\d]*+\z"), F.lit(False)
    )


def is_plain_id(text: Column) -> Column:
    """Check whether a raw string is ASCII digits with any number of hyphens."""
    return F.coalesce(text.rlike(r"\A-*+\d[-\d]*+\z"), F.lit(False))
