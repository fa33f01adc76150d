"""Fuzz tests comparing CSV line and JSON body parsing with pure Python reference implementations."""

from __future__ import annotations

import json
import math
import random
import re
from decimal import Decimal

from scoreloom.functions.json_bodies import decode_id
from scoreloom.functions.text import finite_number, whole_number
from scoreloom.jobs.serve import decode_requests
from scoreloom.sources.csv_files import MISSING_TOKENS, parse_lines
from scoreloom.sources.schemas import BIGINT, DOUBLE, STRING, record
from tests.comparing import make_df, evaluate_expression
from tests.odd_tables import EDGE_CASE_BODIES

NUMBERS = [
    "0",
    "-0.0e999",
    "34.0",
    "3400e-2",
    ".34E+2",
    "0.0000000000000000000000034e25",
    "9223372036854775807",
    "-9223372036854775808",
    "9.223372036854775807e18",
    "9007199254740993.0",
    "1.00000000000000000000000000000000000000000001",
    "000000000000000000000000000007",
    "1e-400",
    "1e400",
    " +5. ",
    "١٢",
]


def fuzz_texts(texts: list[str], alphabet: str, count: int) -> list[str]:
    """Return the input strings plus `count` copies with random characters inserted, replaced or removed."""
    rng, results = random.Random(0), list(texts)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        results.append(text)
    return results


def decimal_in(text: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    return Decimal(re.sub(r"([eE][+-]?)0*[1-9][0-9]{5,}", r"\g<1>99999", text))


def as_bigint(number: Decimal | None) -> int | None:
    is_bigint = (
        number is not None and -(2**63) <= number < 2**63 and number == int(number)
    )
    return int(number) if is_bigint else None


def as_double(number: Decimal | None) -> float | None:
    return (
        float(number) if number is not None and math.isfinite(float(number)) else None
    )


def reference_split_fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def reference_parse_record(line: str) -> tuple:
    fields = reference_split_fields(line) or []
    parsers = (
        lambda text: as_bigint(decimal_in(text)),
        str,
        lambda text: as_double(decimal_in(text)),
    )
    values = [
        None if text in MISSING_TOKENS else parse(text)
        for text, parse in zip(fields, parsers)
    ]
    if len(fields) != 3 or any(
        value is None and text not in MISSING_TOKENS
        for text, value in zip(fields, values)
    ):
        return True, None, None, None
    return False, *values


def reference_parse_request(body: str | None) -> tuple[str, int | None]:
    try:
        document = json.loads(
            body or "", parse_int=decimal_in, parse_float=decimal_in, parse_constant=int
        )
    except ValueError:
        return "bad_json", None
    if not isinstance(document, dict):
        return "not_object", None
    value = document.get("applicant_id")
    if value is None:
        return "no_id", None
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        value = Decimal(value)
    applicant_id = as_bigint(value) if isinstance(value, Decimal) else None
    return "bad_id" if applicant_id is None else "ok", applicant_id


def test_number_parsing_matches_reference(spark):
    texts = fuzz_texts(NUMBERS, "0159.eE+- dx\n", 3000)
    assert evaluate_expression(spark, whole_number, texts, "string") == [
        as_bigint(decimal_in(text)) for text in texts
    ]
    assert evaluate_expression(spark, finite_number, texts, "string") == [
        as_double(decimal_in(text)) for text in texts
    ]


def test_csv_parsing_matches_reference(spark):
    seed_lines = [
        "1,Male,2.5",
        '"1","Male","2.5"',
        '-7,"a ""b"", c",1e3',
        "NA,None,",
        '3.0," é\\ ",NaN',
        '5,"NULL",0.1',
    ]
    lines = fuzz_texts(seed_lines, '",  .-e1NA\\\0\r#', 6000) + [
        '1,"' + 'long ""remark"", ' * 20_000 + '",2'
    ]
    schema = record(count=BIGINT, text=STRING, amount=DOUBLE)
    parsed_df = parse_lines(
        make_df(spark, [(line,) for line in lines], "line string").repartition(2),
        "line",
        schema,
    )
    assert sorted(map(tuple, parsed_df.collect())) == sorted(
        (line, *reference_parse_record(line)) for line in lines
    )


def test_json_parsing_matches_reference(spark):
    seed_bodies = [body for body in EDGE_CASE_BODIES if body and len(body) < 100]
    seed_bodies += [f'{{"applicant_id": {number}}}' for number in NUMBERS] + [
        f'{{"applicant_id": "{n}"}}' for n in NUMBERS
    ]
    seed_bodies += [
        '{"a": "1.5 \\" 2", "b": [1e2, {"applicant_id": 3}], "applicant\\u005fid": 4.0, "c": true}',
        '{"channel": "móvil", "applicant_id": 12, "retry": false, "n": 10}',
        '{"applicant_id": "#5"}',
        '{"applicant_id": 1}], "v": [{"applicant_id": 2}',
        '{"applicant_id": 1}, "w": 2',
        '{"applicant_id": 1.0, "_error": "x"}',
    ]
    bodies = [None, *fuzz_texts(seed_bodies, "{}[]\",:.-e01 \\\n\t\f/#'", 8000)]
    decoded = evaluate_expression(
        spark, lambda body: decode_id(body, "applicant_id"), bodies, "string"
    )
    assert [(body, *row) for body, row in zip(bodies, decoded)] == [
        (body, *reference_parse_request(body)) for body in bodies
    ]
    # This much leading whitespace forces the same bodies through the token-by-token parser.
    padded_bodies = [" " * 1000 + body for body in bodies[1:]]
    assert (
        evaluate_expression(
            spark, lambda body: decode_id(body, "applicant_id"), padded_bodies, "string"
        )
        == decoded[1:]
    )


def test_decodes_json_exceeding_parser_limits(spark):
    nested_array = "[" * 5000 + "]" * 5000
    digits = "1" * 1500
    cases = {
        f'{{"applicant_id": 5, "n": {nested_array}}}': ("ok", 5),
        f'{{"n": -{digits}.5, "applicant_id": "5"}}': ("ok", 5),
        f'{{"applicant_id": 5.{"0" * 1500}, "{"k" * 60_000}": []}}': ("ok", 5),
        f'{{"applicant_id": {digits}}}': ("bad_id", None),
        f'{{"applicant_id": {nested_array}}}': ("bad_id", None),
        f'{{"applicant_id": 5, "n": {nested_array[:-1]}}}': ("bad_json", None),
        nested_array: ("not_object", None),
    }
    requests_df = make_df(spark, enumerate(cases), "request_id long, body string")
    assert decode_requests(requests_df).orderBy("request_id").select(
        "verdict", "applicant_id"
    ).collect() == list(cases.values())
