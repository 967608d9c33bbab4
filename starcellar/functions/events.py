"""Column expressions for parsing storage event notifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENVELOPE_SCHEMA = (
    "array<struct<data: struct<bucket: variant, name: variant>, reached: variant>>"
)


def parse_notification(payload: Column) -> Column:
    """Parse a JSON payload for use with ``notification_field``.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the payload is wrapped in an array
    followed by a sentinel, which parses as the second and last element only if the payload is one well-formed value.
    """
    return F.from_json(
        F.concat(F.lit("["), payload, F.lit(',{"reached":true}]')),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )


def notification_field(notification: Column, field_name: str) -> Column:
    """Extract ``data.bucket`` or ``data.name``; null if it is missing, is not a string, or the payload is malformed."""
    is_well_formed = (F.size(notification) == 2) & F.get(notification, 1)[
        "reached"
    ].isNotNull()
    value = F.get(notification, 0)["data"][field_name]
    return F.when(
        is_well_formed & (F.schema_of_variant(value) == "STRING"), value.cast("string")
    )
