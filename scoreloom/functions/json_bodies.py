"""Strict validation of JSON request bodies containing a single entity ID."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.expressions import bind
from scoreloom.functions.text import whole_number

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([-+.\deE]++)'

# Maximum number length and nesting depth accepted by Spark's JSON parser.
_PARSER_LIMIT = 1000

# Matches one strict JSON token with optional leading whitespace.
_TOKEN_PATTERN = (
    r'[ \t\r\n]*+("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
    r"|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null|[\[\]{}:,])"
)


def is_json(body: Column) -> Column:
    """Check whether the body is exactly one strict JSON value.

    ``from_json`` stops after the first value and ignores the rest. No trailing content is valid in both
    an object and an array, so the body is wrapped in each and parsed twice.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(F.lit(prefix), body, F.lit(suffix))
        return F.from_json(wrapped, "_error string", _STRICT_JSON_OPTIONS)[
            "_error"
        ].isNull()

    return (
        body.isNotNull()
        & parses_when_wrapped('{"v":', "}")
        & parses_when_wrapped('{"v":[', "]}")
    )


def decode_id(body: Column, key: str) -> Column:
    """Parse the body's top-level ``key`` as a bigint and return a struct of ``verdict`` and ``id``.

    ``verdict`` is the first match among ``bad_json``, ``not_object``, ``no_id`` (missing or null),
    ``bad_id`` (neither a 64-bit integer value nor a string of digits) and ``ok``. Duplicate keys resolve to the
    last value. The common case, a flat object of simple values, takes a fast path that skips the JSON parser.
    Long bodies are simplified first to stay within the parser's limits.
    """

    def parse(short_body: Column) -> Column:
        return (
            F.when(~is_json(short_body), _build_decode_result("bad_json"))
            .when(~short_body.rlike(r"\A\s*+\{"), _build_decode_result("not_object"))
            .otherwise(
                bind(
                    _extract_string_field(short_body, key),
                    lambda raw_id: _judge(short_body, key, raw_id),
                )
            )
        )

    parsed = bind(
        F.when(F.octet_length(body) < _PARSER_LIMIT, body).otherwise(
            _simplify_body(body, key)
        ),
        parse,
    )
    fast_path_id = F.regexp_extract(body, _flat_object_pattern(key), 1)
    return bind(
        fast_path_id,
        lambda digits: F.when(
            digits != "", _build_decode_result("ok", digits)
        ).otherwise(parsed),
    )


def _simplify_body(body: Column, key: str) -> Column:
    """Reduce the body to flat JSON with the same ``verdict`` and ``id``, or null if it is malformed.

    Runs a state machine over the tokens, tracking the bracket stack (``open``), the previous token type (``last``:
    punctuation, ``key`` or ``value``), whether the latest key is the ID key (``is_id``), and the first token of the
    ID value (``id``).
    """

    def build_state(
        stack: Column, prev_type: Column, is_id: Column, id_token: Column
    ) -> Column:
        return F.struct(
            stack.alias("open"),
            prev_type.alias("last"),
            is_id.alias("is_id"),
            id_token.alias("id"),
        )

    def consume_token(state: Column, token: Column) -> Column:
        stack, prev_type = state["open"], state["last"]
        stack_top = F.left(stack, F.lit(1))
        is_open = token.isin("{", "[")
        is_close = token.isin("}", "]")
        is_key = (stack_top == "{") & prev_type.isin("{", ",") & ~is_close
        is_valid = (
            F.when(
                is_close,
                (stack_top == F.translate(token, "}]", "{["))
                & prev_type.isin("value", "{", "["),
            )
            .when(token == ",", (prev_type == "value") & (stack_top != ""))
            .when(token == ":", prev_type == "key")
            .when(is_key, token.startswith('"'))
            .otherwise(prev_type.isin(":", ",", "["))
        )
        is_id_key = (stack == "{") & (
            F.get_json_object(F.format_string("[%s]", token), "$[0]") == key
        )
        return build_state(
            F.when(is_open, F.concat(token, stack))
            .when(is_close, F.substr(stack, F.lit(2)))
            .otherwise(stack),
            F.when(
                is_valid,
                F.when(is_key, "key")
                .when(is_open | token.isin(",", ":"), token)
                .otherwise("value"),
            ),
            F.when(is_key, is_id_key).otherwise(state["is_id"]),
            F.when(
                state["is_id"] & (prev_type == ":"),
                F.when(is_open, "[]").otherwise(token),
            ).otherwise(state["id"]),
        )

    def finish(state: Column) -> Column:
        token = state["id"]
        short_number = F.when(
            token.rlike(r"\A[-\d]"),
            F.coalesce(whole_number(token).cast("string"), F.lit("0.5")),
        )
        flat_body = F.concat(
            F.lit(f"{{{json.dumps(key)}:"),
            F.coalesce(short_number, token, F.lit("null")),
            F.lit("}"),
        )
        is_complete = (state["last"] == "value") & (state["open"] == "")
        return F.when(
            is_complete, F.when(body.rlike(r"\A\s*+\{"), flat_body).otherwise("[]")
        )

    initial_state = build_state(
        F.lit(""), F.lit(":"), F.lit(False), F.lit(None).cast("string")
    )
    simplified = F.aggregate(
        F.regexp_extract_all(body, F.lit(rf"\G{_TOKEN_PATTERN}")),
        initial_state,
        consume_token,
        finish,
    )
    return F.when(body.rlike(rf"\A(?:{_TOKEN_PATTERN})*+[ \t\r\n]*+\z"), simplified)


def _flat_object_pattern(key: str) -> str:
    """Build a regex for flat objects without escapes where ``key`` occurs once, with a short non-negative integer."""
    ws = r"[ \t\r\n]*+"
    string = r'"[^"\\\x00-\x1f]*+"'
    quoted_key = f'"{re.escape(key)}"'
    other_field = rf"{ws}(?!{quoted_key}){string}{ws}:{ws}(?:{string}|true|false|null|0|[1-9]\d*+){ws}"
    return rf"\A{ws}\{{(?:{other_field},)*+{ws}{quoted_key}{ws}:{ws}(0|[1-9]\d{{0,17}}){ws}(?:,{other_field})*+\}}{ws}\z"


def _build_decode_result(
    verdict: Column | str, entity_id: Column | None = None
) -> Column:
    return F.struct(
        F.lit(verdict).alias("verdict"), F.lit(entity_id).cast("long").alias("id")
    )


def _extract_string_field(body: Column, key: str) -> Column:
    return F.from_json(body, f"`{key}` string", _STRICT_JSON_OPTIONS)[key]


def _judge(body: Column, key: str, raw_id: Column) -> Column:
    # The parser reads 5.0 as a double and cannot distinguish it from "5.0". Rewriting every number as a
    # "#"-prefixed string first preserves its precision and records that it was numeric.
    tagged_id = _extract_string_field(
        F.regexp_replace(body, _NEXT_NUMBER_PATTERN, '$1"#$2"'), key
    )
    entity_id = F.when(raw_id.rlike(r"\A\d++\z"), raw_id.try_cast("long")).when(
        ~raw_id.startswith("#"),
        bind(F.regexp_extract(tagged_id, r"\A#(.+)", 1), whole_number),
    )
    result = bind(
        entity_id,
        lambda value: _build_decode_result(
            F.when(value.isNull(), "bad_id").otherwise("ok"), value
        ),
    )
    return F.when(raw_id.isNull(), _build_decode_result("no_id")).otherwise(result)
