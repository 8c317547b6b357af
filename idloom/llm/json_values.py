"""Strict parsing, canonical serialisation and schema validation for tool call JSON."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

_JSON_TYPES = {
    "null": type(None),
    "boolean": bool,
    "integer": int,
    "string": str,
    "array": list,
    "object": dict,
}
# Maps each limit keyword to the types it applies to and the comparison for the value or its length.
_LIMIT_KEYWORDS = {
    "minimum": ((int, float), operator.ge),
    "maximum": ((int, float), operator.le),
    "exclusiveMinimum": ((int, float), operator.gt),
    "exclusiveMaximum": ((int, float), operator.lt),
    "minLength": ((str,), operator.ge),
    "maxLength": ((str,), operator.le),
    "minItems": ((list,), operator.ge),
    "maxItems": ((list,), operator.le),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    "anyOf",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_strict_json(text: str) -> Any:
    """Parse JSON, rejecting ambiguous input. Whole numbers are parsed as integers regardless of notation.

    Raises ValueError for malformed JSON, duplicate keys, non-finite numbers, unpaired surrogates and
    nesting that exceeds the recursion limit.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_reject_duplicate_keys,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
        canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("The JSON is nested too deeply") from error
    return value


def canonical_json(value: Any) -> str:
    """Serialise a value to canonical JSON: keys sorted by code point, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_schema(schema: Schema) -> None:
    """Raise ValueError if a JSON Schema uses a keyword that `iter_violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _VALIDATION_KEYWORDS
        - _LIMIT_KEYWORDS.keys()
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"Unsupported JSON Schema keywords: {', '.join(sorted(unsupported))}"
        )
    nested = schema.get("items", True), schema.get("additionalProperties", True)
    for subschema in (
        *nested,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_schema(subschema)


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield each schema violation in `value`, formatted as "path: keyword"."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}: not allowed"]
        return
    yield from (
        f"{path}: {keyword}"
        for keyword in sorted(schema)
        if not _satisfies(value, keyword, schema[keyword])
    )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[key], subschema, f"{path}.{key}")
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


def _satisfies(value: Any, keyword: str, constraint: Any) -> bool:
    match keyword:
        case "type":
            type_names = [constraint] if isinstance(constraint, str) else constraint
            return any(
                type(value)
                in ((int, float) if name == "number" else (_JSON_TYPES[name],))
                for name in type_names
            )
        case "enum" | "const":
            allowed = constraint if keyword == "enum" else [constraint]
            return any(
                value == option and isinstance(value, bool) == isinstance(option, bool)
                for option in allowed
            )
        case "pattern":
            return not isinstance(value, str) or bool(re.search(constraint, value))
        case "anyOf":
            return any(
                not any(iter_violations(value, subschema)) for subschema in constraint
            )
    types, compare = _LIMIT_KEYWORDS.get(keyword, ((), None))
    return type(value) not in types or compare(
        len(value) if isinstance(value, str | list) else value, constraint
    )


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("A key is repeated")
    return members


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
