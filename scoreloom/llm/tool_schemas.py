"""Strict JSON parsing, canonical serialization, and JSON Schema validation of tool arguments."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

# In tool arguments, ``{"$result": "call id"}`` references the result of another call.
RESULT_KEY = "$result"

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each type-specific keyword to the JSON type it applies to and its validation predicate.
_CONSTRAINT_CHECKS: dict[str, tuple[str, Callable[[Any, Any], Any]]] = {
    "minimum": ("number", lambda value, bound: value >= bound),
    "maximum": ("number", lambda value, bound: value <= bound),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "required": (
        "object",
        lambda value, required_keys: value.keys() >= set(required_keys),
    ),
}
_OTHER_KEYWORDS = {"type", "enum", "items", "properties", "additionalProperties"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "default",
    "description",
    "examples",
    "format",
    "title",
}


def canonical_json(value: Any) -> str:
    """Serialize a value as canonical JSON: sorted keys, compact separators and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_strict_json(text: str) -> Any:
    """Parse strict JSON, with whole numbers as integers. Raises ``ValueError`` if it has no canonical form."""
    try:
        value = json.loads(text, parse_float=_parse_number)
        canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def get_referenced_call_ids(value: Any) -> list[str]:
    """Return the sorted, distinct ids of the calls whose results are referenced anywhere in ``value``."""
    call_ids, stack = set(), [value]
    while stack:
        value = stack.pop()
        if _is_reference(value):
            call_ids.add(value[RESULT_KEY])
        elif isinstance(value, (dict, list)):
            stack.extend(value.values() if isinstance(value, dict) else value)
    return sorted(call_ids)


def validate_schema_keywords(schema: Mapping[str, Any] | bool) -> None:
    """Reject keywords that ``iter_violations`` does not support, so no constraint is silently ignored."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _CONSTRAINT_CHECKS.keys()
        - _OTHER_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    for keyword in ("items", "additionalProperties"):
        validate_schema_keywords(schema.get(keyword, True))
    for subschema in schema.get("properties", {}).values():
        validate_schema_keywords(subschema)


def iter_violations(
    value: Any, schema: Mapping[str, Any] | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the JSON path and keyword of each violation. A result reference satisfies any schema except ``False``."""
    if schema is False:
        yield f"{path} is not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    allowed_types = schema.get("type", list(_JSON_TYPES))
    if not any(
        type(value) in _JSON_TYPES[name]
        for name in (
            [allowed_types] if isinstance(allowed_types, str) else allowed_types
        )
    ):
        yield f"{path} breaks type"
    if "enum" in schema and canonical_json(value) not in map(
        canonical_json, schema["enum"]
    ):
        yield f"{path} breaks enum"
    for keyword, (name, predicate) in _CONSTRAINT_CHECKS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[name]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} breaks {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        for name, item in value.items():
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(item, subschema, f"{path}.{name}")


def _parse_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_KEY), str)
    )
