"""Strict JSON parsing, canonical serialisation and JSON Schema validation."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping

MAX_DEPTH = 100

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each range or length keyword to (applicable JSON type, measure function, comparator).
_BOUNDS = {
    "minimum": ("number", operator.pos, operator.ge),
    "maximum": ("number", operator.pos, operator.le),
    "exclusiveMinimum": ("number", operator.pos, operator.gt),
    "exclusiveMaximum": ("number", operator.pos, operator.lt),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
}
_SUPPORTED_KEYWORDS = {
    *_BOUNDS,
    *"type enum const pattern items properties required additionalProperties anyOf".split(),
    *"$schema $comment title description default examples format".split(),
}


def parse_json(text: str) -> object:
    """Parse JSON strictly, converting whole numbers to integers regardless of notation.

    Also raises `ValueError` for input that `json.loads` accepts: duplicate keys, non-finite
    numbers, unpaired surrogates, and nesting deeper than `MAX_DEPTH`.
    """
    try:
        value = _normalise_value(
            json.loads(text, object_pairs_hook=_reject_duplicate_keys), MAX_DEPTH
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    canonical_json(value).encode()
    return value


def canonical_json(value: object) -> str:
    """Serialise a value as compact JSON with sorted keys and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def require_supported_schema(schema: Mapping | bool) -> None:
    """Raise `ValueError` if a JSON Schema uses a keyword `find_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS:
        raise ValueError(
            f"These schema keywords are not supported: {sorted(unsupported)}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        require_supported_schema(subschema)


def find_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield `<path> <keyword>` for each JSON Schema violation in a value from `parse_json`."""
    if isinstance(schema, bool):
        yield from () if schema else [f"{path} forbidden"]
        return
    yield from (
        f"{path} {keyword}"
        for keyword, rule in schema.items()
        if not _satisfies_rule(value, keyword, rule)
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        yield from (
            f"{path}.{k} required" for k in schema.get("required", ()) if k not in value
        )
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for name, item in value.items():
            yield from find_violations(
                item, properties.get(name, additional), f"{path}.{name}"
            )


def _satisfies_rule(value: object, keyword: str, rule) -> bool:
    if keyword in _BOUNDS:
        json_type, measure, compare = _BOUNDS[keyword]
        return type(value) not in _TYPES[json_type] or compare(measure(value), rule)
    match keyword:
        case "type":
            allowed_types = [rule] if isinstance(rule, str) else rule
            return any(type(value) in _TYPES[json_type] for json_type in allowed_types)
        case "const":
            return canonical_json(value) == canonical_json(
                _normalise_value(rule, MAX_DEPTH)
            )
        case "enum":
            return any(_satisfies_rule(value, "const", option) for option in rule)
        case "pattern":
            return not isinstance(value, str) or re.search(rule, value) is not None
        case "anyOf":
            return any(not any(find_violations(value, subschema)) for subschema in rule)
    return True


def _reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _normalise_value(value: object, remaining_depth: int) -> object:
    if remaining_depth < 0:
        raise ValueError("nested too deeply")
    if isinstance(value, dict):
        return {
            name: _normalise_value(item, remaining_depth - 1)
            for name, item in value.items()
        }
    if isinstance(value, list):
        return [_normalise_value(item, remaining_depth - 1) for item in value]
    if isinstance(value, float):
        if not math.isfinite(value):
            raise ValueError("a number is not finite")
        if value.is_integer() and abs(value) <= 2**53:
            return int(value)
    return value
