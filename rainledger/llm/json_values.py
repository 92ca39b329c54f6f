"""Column expressions for parsing and validating arbitrary JSON using Spark's variant type."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainledger.functions.costly import bind_once

# Regex matching the start of the canonical JSON for each JSON Schema type.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "number": "-?[0-9]",
    "integer": r"-?[0-9]+(\.0)?$",
    "boolean": "[tf]",
    "null": "n",
}
# Maps each min/max keyword to the type it applies to and the comparison that must hold.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    *_BOUNDS,
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_json_value(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one JSON value with no duplicate keys.

    `to_json` of a variant is canonical: sorted keys, no spaces, minimal escapes and no trailing zeros. Spark
    ignores trailing content, so the text is wrapped in an array whose second element must parse as its MD5 digest.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))
    )
    return bind_once(
        wrapped,
        lambda pair: F.when(
            member(pair, "$[1]", "string") == F.md5(text), member(pair, "$[0]")
        ),
    )


def member(value: Column, path: str, data_type: str = "variant") -> Column:
    """Extract the value at a JSON path from a variant, or null if it is missing or cannot be cast."""
    return F.try_variant_get(value, path, data_type)


def has_type(value: Column, *type_names: str) -> Column:
    """Check whether a variant has one of the given JSON Schema types. Returns null for a missing value."""
    return F.to_json(value).rlike(
        f"^({'|'.join(_TYPE_PATTERNS[name] for name in type_names)})"
    )


def schema_violations(value: Column, schema: Mapping, path: str) -> Column:
    """Validate a variant against a JSON Schema and return an array of `<path>: <keyword>` violations.

    A missing value has no violations. Unsupported keywords raise `ValueError`, so no rule is silently skipped.
    """
    unsupported = schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS
    if unsupported or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(
            f"cannot check {', '.join(sorted(unsupported)) or 'a schema for further properties'} at {path}"
        )
    fields = member(value, "$", "map<string,variant>")
    elements = member(value, "$", "array<variant>")
    direct_violations = [
        F.when(~is_valid, f"{path}{rule}")
        for rule, is_valid in _keyword_checks(value, fields, elements, schema)
    ]
    violations = [F.array_compact(F.array(*direct_violations).cast("array<string>"))]
    for name, field_schema in schema.get("properties", {}).items():
        violations.append(
            _field_violations(
                F.try_element_at(fields, F.lit(name)), field_schema, f"{path}.{name}"
            )
        )
    if "items" in schema:
        element_violations = F.transform(
            elements,
            lambda element: schema_violations(element, schema["items"], f"{path}[]"),
        )
        violations.append(
            F.coalesce(F.array_distinct(F.flatten(element_violations)), F.array())
        )
    return F.concat(*violations)


def _field_violations(value: Column, schema: Mapping, path: str) -> Column:
    return bind_once(value, lambda field: schema_violations(field, schema, path))


def _keyword_checks(
    value: Column, fields: Column, elements: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    """Yield `(rule, is_valid)` for each rule on the value itself. `is_valid` is null if the rule does not apply."""
    text = F.when(has_type(value, "string"), member(value, "$", "string"))
    number = F.when(has_type(value, "number"), member(value, "$", "double"))
    operands_by_type = {
        "number": number,
        "string": F.length(text),
        "array": F.array_size(elements),
    }
    if "type" in schema:
        yield ": type", has_type(
            value,
            *([schema["type"]] if isinstance(schema["type"], str) else schema["type"]),
        )
    if "enum" in schema:
        allowed_values = [
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        ]
        yield ": enum", F.to_json(value).isin(allowed_values)
    if "pattern" in schema:
        yield ": pattern", text.rlike(schema["pattern"])
    for keyword, (type_name, compare) in _BOUNDS.items():
        if keyword in schema:
            yield f": {keyword}", compare(operands_by_type[type_name], schema[keyword])
    for name in schema.get("required", ()):
        yield f".{name}: required", F.map_contains_key(fields, name)
    if not schema.get("additionalProperties", True):
        allowed_keys = list(schema.get("properties", {}))
        yield ": additionalProperties", F.forall(
            F.map_keys(fields), lambda key: key.isin(allowed_keys)
        )
