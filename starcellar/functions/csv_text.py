"""The feed's CSV dialect: comma-delimited, quoted with ``"``, quotes escaped by doubling, backslashes literal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values treated as null when they match the entire field.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Only a leading quote starts a quoted field; elsewhere, as in 12" BOX, it is a literal character.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_COMPLETE_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+'

# Headroom for the parser's maxColumns limit. Records long enough to exceed it have their extra fields removed first.
_SPARE_COLUMNS = 4096


def is_blank(record: Column) -> Column:
    """Check whether a record is empty or contains only spaces."""
    return F.trim(record) == ""


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field, meaning the record continues on the next line."""
    text = F.concat(F.lit('"'), line) if starts_inside else line
    return F.when(
        line.contains('"'),
        text.rlike(
            rf"\A(?:{_COMPLETE_FIELD_PATTERN},)*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
        ),
    ).otherwise(starts_inside)


def closes_quotes_mid_field(line: Column) -> Column:
    """Check whether a line, read as the continuation of a quoted field, closes the quote before the field ends."""
    return line.contains('"') & line.rlike(r'\A(?:[^"]++|"")*+"[^,]')


def field_count(record: Column) -> Column:
    """Count the fields in a record. Commas inside quotes are not delimiters."""
    unquoted = F.regexp_replace(record, rf'(?<![^,]){_OPEN_QUOTED_FIELD_PATTERN}"', "")
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    ).cast("bigint")


def parse_fields(record: Column, width: int) -> Column:
    """Parse a record into a struct of ``width`` string fields. Missing fields are null and extra fields are ignored."""
    truncated = F.regexp_replace(
        record, rf"(?s)\A((?:{_COMPLETE_FIELD_PATTERN},){{{width}}}+).*", "$1"
    )
    parsable = F.when(F.octet_length(record) < _SPARE_COLUMNS, record).otherwise(
        truncated
    )
    schema = ", ".join(f"field_{position} string" for position in range(width))
    return F.from_csv(
        parsable, schema, CSV_OPTIONS | {"maxColumns": str(width + _SPARE_COLUMNS)}
    )


def null_if_missing(field: Column) -> Column:
    """Return the field's value, or null if it is one of ``NULL_MARKERS``."""
    return F.when(~field.isin(*NULL_MARKERS), field)
