"""Validate JSON values against a JSON Schema using column expressions over Spark's VARIANT type."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcellar.functions.logic import any_of

KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "properties",
        "required",
        "additionalProperties",
        "items",
        "minItems",
        "maxItems",
    ),
}
ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
# Spark type name prefixes for each JSON type.
_SPARK_TYPE_PATTERNS = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "string": "STRING",
    "array": "ARRAY",
    "object": "OBJECT",
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return an array with a ``path:keyword`` entry for each violated rule. A missing value has no violations.

    Raises ``ValueError`` for a keyword outside ``KEYWORDS`` and ``ANNOTATIONS``, since it would not be enforced.
    """
    if unsupported := schema.keys() - KEYWORDS - ANNOTATIONS:
        raise ValueError(
            f"Unsupported schema keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    violations = [
        F.array(
            *(
                F.when(condition, f"{path}{rule}")
                for rule, condition in _violation_conditions(value, schema)
            )
        ).cast("array<string>")
    ]
    fields = _as_map(value)
    properties = schema.get("properties", {})
    for name, subschema in properties.items():
        violations.append(
            find_violations(
                F.try_element_at(fields, F.lit(name)), subschema, f"{path}.{name}"
            )
        )
    if isinstance(additional_schema := schema.get("additionalProperties"), Mapping):
        additional_values = F.map_values(
            F.map_filter(fields, lambda name, _: ~name.isin(*properties))
        )
        violations.append(
            _element_violations(additional_values, additional_schema, f"{path}.*")
        )
    if "items" in schema:
        violations.append(
            _element_violations(_as_array(value), schema["items"], f"{path}[]")
        )
    return F.array_compact(F.concat(*violations))


def _violation_conditions(
    value: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    """Yield a (rule, violation condition) pair for each rule that applies directly to the value."""
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ":type", ~any_of(
            _has_type(value, type_name) for type_name in allowed_types
        )
    if "enum" in schema:
        options = (
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        )
        yield ":enum", ~F.to_json(value).isin(*options)
    text = F.when(_has_type(value, "string"), value.try_cast("string"))
    if "pattern" in schema:
        yield ":pattern", ~text.rlike(schema["pattern"])
    for min_keyword, max_keyword, actual in (
        (
            "minimum",
            "maximum",
            F.when(_has_type(value, "number"), value.try_cast("double")),
        ),
        ("minLength", "maxLength", F.length(text)),
        ("minItems", "maxItems", F.array_size(_as_array(value))),
    ):
        if min_keyword in schema:
            yield f":{min_keyword}", actual < schema[min_keyword]
        if max_keyword in schema:
            yield f":{max_keyword}", actual > schema[max_keyword]
    field_names = F.map_keys(_as_map(value))
    for name in schema.get("required", ()):
        yield f".{name}:required", ~F.array_contains(field_names, name)
    if schema.get("additionalProperties") is False:
        yield ":additionalProperties", F.exists(
            field_names, lambda name: ~name.isin(*schema.get("properties", ()))
        )


def _has_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.schema_of_variant(value).rlike(f"^({_SPARK_TYPE_PATTERNS[type_name]})")


def _as_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _element_violations(values: Column, schema: Mapping, path: str) -> Column:
    violations = F.flatten(
        F.transform(values, lambda value: find_violations(value, schema, path))
    )
    return F.coalesce(F.array_distinct(violations), F.array())
