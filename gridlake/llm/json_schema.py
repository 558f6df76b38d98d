"""JSON Schema validation using column expressions on variant values."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import reduce
from operator import getitem
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    map_values,
    parse_json,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    when,
)

Schema = Mapping[str, Any] | bool

# Maps each keyword to a function that takes its argument and returns whether the value violates it.
Checks = dict[str, Callable[[Any], Column]]

# Keywords whose violations are reported at the nested location, and annotation-only keywords.
NESTED_KEYWORDS = {"$ref", "allOf", "properties", "required", "items"}
ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "$defs",
    "definitions",
    "title",
    "description",
    "default",
}
ANNOTATION_KEYWORDS |= {"examples", "format", "deprecated", "readOnly", "writeOnly"}

# Maps each JSON Schema type to a regex matching the output of schema_of_variant.
TYPE_PATTERNS = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
}


def parse_strict_json(text: Column) -> Column:
    """Parse text as a variant; null unless it is exactly one JSON value with no duplicate keys."""
    # Spark ignores trailing content after a value. None is valid in both an array and an object.
    in_array = try_parse_json(concat(lit("["), text, lit("]")))
    in_object = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    return when(in_array.isNotNull() & in_object.isNotNull(), try_parse_json(text))


def find_violations(value: Column, schema: Schema) -> Column:
    """Return an array with ``path: keyword`` for each ``schema`` constraint the variant violates.

    A ``pattern`` is interpreted as a Java regular expression. A ``$ref`` must be local and
    non-recursive. Other references and unsupported keywords raise an error, so that no constraint
    is silently skipped.
    """
    return _collect_violations(value, schema, _ValidationContext(schema))


@dataclass(frozen=True)
class _ValidationContext:
    """The root schema, the current value's path, and the references resolved to reach it."""

    root: Schema
    path: str = "$"
    references: tuple[str, ...] = ()

    def below(self, segment: str) -> _ValidationContext:
        return replace(self, path=self.path + segment)

    def follow(self, reference: str) -> tuple[Schema, _ValidationContext]:
        if not reference.startswith("#/") or reference in self.references:
            raise ValueError(f"remote or recursive $ref at {self.path}: {reference}")
        keys = (
            key.replace("~1", "/").replace("~0", "~")
            for key in reference.split("/")[1:]
        )
        ref_context = replace(self, references=(*self.references, reference))
        return reduce(getitem, keys, self.root), ref_context


def _collect_violations(
    value: Column, schema: Schema, context: _ValidationContext
) -> Column:
    if isinstance(schema, bool):
        schema = {} if schema else {"not": {}}
    checks = _scalar_checks(value) | _collection_checks(value, schema)
    checks |= _combinator_checks(value, context)
    if (
        unsupported := schema.keys()
        - checks.keys()
        - NESTED_KEYWORDS
        - ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"unsupported JSON Schema keywords at {context.path}: {sorted(unsupported)}"
        )
    messages = [
        when(is_violated(schema[keyword]), f"{context.path}: {keyword}")
        for keyword, is_violated in checks.items()
        if keyword in schema
    ]
    violations = array_compact(array(*messages)).cast("array<string>")
    return flatten(
        array_compact(array(violations, *_nested_violations(value, schema, context)))
    )


def _nested_violations(
    value: Column, schema: Mapping, context: _ValidationContext
) -> Iterator[Column]:
    """Yield the violations of each subschema, or null where it does not apply."""

    def validate_elements(elements: Column, subschema: Schema, segment: str) -> Column:
        violations = transform(
            elements,
            lambda element: _collect_violations(
                element, subschema, context.below(segment)
            ),
        )
        return array_distinct(flatten(violations))

    if "$ref" in schema:
        yield _collect_violations(value, *context.follow(schema["$ref"]))
    for subschema in schema.get("allOf", ()):
        yield _collect_violations(value, subschema, context)
    properties = _as_map(value)
    for name in schema.get("required", ()):
        yield when(
            ~map_contains_key(properties, name),
            lit([f"{context.path}.{name}: required"]),
        )
    for name, subschema in schema.get("properties", {}).items():
        property_violations = _collect_violations(
            properties[name], subschema, context.below(f".{name}")
        )
        yield when(map_contains_key(properties, name), property_violations)
    if isinstance(subschema := schema.get("additionalProperties"), Mapping):
        yield validate_elements(
            _additional_property_values(value, schema), subschema, ".*"
        )
    if "items" in schema:
        yield validate_elements(_as_array(value), schema["items"], "[]")


def _scalar_checks(value: Column) -> Checks:
    variant_type = coalesce(schema_of_variant(value), lit("VOID"))

    def has_type(json_type: str) -> Column:
        if json_type == "integer":
            return has_type("number") & (value.try_cast("double") % 1 == 0)
        return variant_type.rlike(f"^({TYPE_PATTERNS[json_type]})")

    number = when(has_type("number"), value.try_cast("double"))
    text = when(has_type("string"), value.try_cast("string"))

    def violates_type(json_types: str | list[str]) -> Column:
        matches = map(
            has_type, [json_types] if isinstance(json_types, str) else json_types
        )
        return ~array_contains(array(*matches), True)

    def violates_enum(choices: list) -> Column:
        allowed_json = [
            to_json(parse_json(lit(json.dumps(choice)))) for choice in choices
        ]
        return ~_to_canonical_json(value).isin(allowed_json)

    def violates_multiple_of(divisor: float) -> Column:
        # As doubles, 0.3 is not a multiple of 0.1, so use them only when the decimal overflows.
        decimal_value = when(has_type("number"), value.try_cast("decimal(38, 18)"))
        return coalesce(
            decimal_value % Decimal(str(divisor)) != 0, number % divisor != 0
        )

    return {
        "type": violates_type,
        "enum": violates_enum,
        "const": lambda expected: violates_enum([expected]),
        "minimum": lambda limit: number < limit,
        "maximum": lambda limit: number > limit,
        "exclusiveMinimum": lambda limit: number <= limit,
        "exclusiveMaximum": lambda limit: number >= limit,
        "multipleOf": violates_multiple_of,
        "minLength": lambda limit: length(text) < limit,
        "maxLength": lambda limit: length(text) > limit,
        "pattern": lambda pattern: ~text.rlike(pattern),
    }


def _collection_checks(value: Column, schema: Mapping) -> Checks:
    n_items = array_size(_as_array(value))
    n_properties = array_size(map_keys(_as_map(value)))

    def violates_unique_items(require_unique: bool) -> Column:
        distinct_items = array_distinct(transform(_as_array(value), _to_canonical_json))
        return lit(require_unique) & (array_size(distinct_items) < n_items)

    def violates_additional_properties(subschema: Schema) -> Column:
        return lit(subschema is False) & (
            array_size(_additional_property_values(value, schema)) > 0
        )

    return {
        "minItems": lambda limit: n_items < limit,
        "maxItems": lambda limit: n_items > limit,
        "uniqueItems": violates_unique_items,
        "minProperties": lambda limit: n_properties < limit,
        "maxProperties": lambda limit: n_properties > limit,
        "additionalProperties": violates_additional_properties,
    }


def _combinator_checks(value: Column, context: _ValidationContext) -> Checks:
    def count_matches(subschemas: Sequence[Schema]) -> Column:
        matches = (
            array_size(_collect_violations(value, subschema, context)) == 0
            for subschema in subschemas
        )
        return sum((is_match.cast("int") for is_match in matches), lit(0))

    return {
        "anyOf": lambda subschemas: count_matches(subschemas) == 0,
        "oneOf": lambda subschemas: count_matches(subschemas) != 1,
        "not": lambda subschema: count_matches([subschema]) == 1,
    }


def _as_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _additional_property_values(value: Column, schema: Mapping) -> Column:
    declared_names = list(schema.get("properties", ()))
    return map_values(
        map_filter(_as_map(value), lambda name, _: ~name.isin(declared_names))
    )


def _to_canonical_json(value: Column) -> Column:
    return coalesce(to_json(value), lit("null"))
