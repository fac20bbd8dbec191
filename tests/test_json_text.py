"""Tests for strict JSON parsing against Python's ``json`` module. Invalid inputs are synthetic."""

import json
import random

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from coinmill.functions import json_text
from coinmill.operators.python_rows import create_small_df
from coinmill.schemas import CATALOG_FIELDS, market_fields
from tests.support import values

TEXT = st.lists(
    st.sampled_from([*'" \\{}[],:a\né🚀', "u0022", "null"]), max_size=6
).map("".join)
NUMBERS = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | NUMBERS | TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXT, children, max_size=3),
    max_leaves=5,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
INVALID_JSON = [
    "",
    " ",
    "{",
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    "1,2",
    "[1],[2]",
    "[1]]",
    "{'a': 1}",
]
INVALID_JSON += ['{"a": NaN}', "[1,]", "tru", '"open', None]
INVALID_JSON += [
    '{"a": 1},{"coinmill_end_of_text":true}] junk',
    '[1],["coinmill_end_of_text"]] junk',
]


def apply_to_texts(spark, func, texts: list[str | None]) -> list:
    rows = [{"no": i, "text": text} for i, text in enumerate(texts)]
    df = create_small_df(spark, rows, "no int, text string")
    return values(df.select("no", func(F.col("text")).alias("result")), "result")


def spelled(value: object) -> str:
    """Serialize to JSON for type-sensitive comparison, so 7, 7.0, "7" and true all differ."""
    return json.dumps(value)


@HYPOTHESIS_SETTINGS
@given(st.lists(JSON_VALUES, min_size=40, max_size=60), st.booleans())
def test_array_elements_preserves_values_and_types(spark, elements, ensure_ascii):
    body = json.dumps(elements, ensure_ascii=ensure_ascii, indent=1)
    [actual] = apply_to_texts(spark, json_text.array_elements, [body])
    assert spelled(list(map(json.loads, actual))) == spelled(elements)


@HYPOTHESIS_SETTINGS
@given(st.lists(JSON_VALUES, min_size=40, max_size=60))
def test_projection_preserves_values_and_types(spark, originals):
    def project(text: Column) -> Column:
        return json_text.project_object(
            text, {"new": "old", "again": "old", "absent": "absent"}
        )

    objects = [
        json.dumps({"OLD": 1, "old": value, "more": {"old": 2}}) for value in originals
    ]
    actual = [json.loads(text) for text in apply_to_texts(spark, project, objects)]
    assert spelled(actual) == spelled(
        [{"new": v, "again": v, "absent": None} for v in originals]
    )


def test_numeric_literals_are_preserved_verbatim(spark):
    numbers = [
        "1.10",
        "0.00001",
        "1e400",
        "-1E+2",
        "12345678.5",
        "420690000000000.123456",
        "-0",
    ]
    elements = [*numbers, '"1.10"', '"#1.10"', '{"#":[1.10,"a, 2.50]",{"b\\"":-0.0}]}']
    assert apply_to_texts(
        spark, json_text.array_elements, [f"[{' , '.join(elements)} ]"]
    ) == [elements]
    objects = [f'{{"a":{element}}}' for element in elements]
    assert (
        apply_to_texts(
            spark, lambda text: json_text.project_object(text, {"a": "a"}), objects
        )
        == objects
    )
    assert (
        apply_to_texts(
            spark, lambda text: json_text.get_text_field(text, "a"), objects[:7]
        )
        == numbers
    )

    payloads = [
        f'{{"symbol": "7.0", "name": {n}, "platforms": {{"main": {n}}}}}'
        for n in numbers
    ]
    parsed = apply_to_texts(
        spark, lambda text: json_text.parse_object(text, CATALOG_FIELDS), payloads
    )
    actual = [(row["symbol"], row["name"], row["platforms"]) for row in parsed]
    assert actual == [("7.0", number, {"main": number}) for number in numbers]


def test_quoting_numbers_does_not_make_malformed_json_valid(spark):
    malformed = [
        "[01.5]",
        "[1.]",
        "[1.5.5]",
        "[.5]",
        "[1e]",
        "[{1.5: 2}]",
        "[--1.5]",
        '["a"1.5]',
    ]
    assert apply_to_texts(spark, json_text.array_elements, malformed) == [None] * len(
        malformed
    )


def test_unicode_escaped_quotes_are_preserved(spark):
    body = r'["\u0022 a", "\\u0022 b", "\\\u0022 c", {"\u0022 ": "\u0022\u0022 "}, "\u007b}"]'
    [actual] = apply_to_texts(spark, json_text.array_elements, [body])
    assert list(map(json.loads, actual)) == json.loads(body)


def test_is_json_requires_exactly_one_valid_value(spark):
    valid = ["null", "7", '"x"', " {} ", "[[]]", '\n{"a": [1, {"b": null}]}\r\n']
    actual = apply_to_texts(spark, json_text.is_json, valid + INVALID_JSON)
    assert actual == [True] * len(valid) + [False] * len(INVALID_JSON)


def test_array_elements_returns_null_for_non_arrays(spark):
    non_arrays = [*INVALID_JSON, '{"status": {"error_code": 429}}', "null", '"[]"', "7"]
    assert apply_to_texts(spark, json_text.array_elements, ["[]", *non_arrays]) == [
        []
    ] + [None] * len(non_arrays)


def test_parsed_field_is_null_unless_object_matches_schema(spark):
    def parse_field(text: Column) -> Column:
        return json_text.parse_object(text, {"a": IntegerType()})["a"]

    invalid = [
        *INVALID_JSON,
        '[{"a": 1}]',
        "null",
        '{"A": 1}',
        '{"a": "1"}',
        '{"b": {"a": 1}}',
    ]
    assert apply_to_texts(spark, parse_field, ['{"a": 1}', *invalid]) == [1] + [
        None
    ] * len(invalid)


def test_object_validation_matches_python_on_fuzzed_messages(spark):
    rng = random.Random(1)
    valid_json = r'{"gecko_id":"x","name":"a\"b","platforms":{"a":"b"},"ath":1.5e3,"more":[{"a":true}]}'

    def mutate(text: str) -> str:
        pos = rng.randrange(len(text))
        char = rng.choice([*'{}[],:"\\ \n\t0-./', ""])
        return text[:pos] + char + text[pos + rng.randrange(2) :]

    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    def is_parseable(text: Column) -> Column:
        return json_text.parse_object(
            text, CATALOG_FIELDS | market_fields("ath")
        ).isNotNull()

    texts = [
        mutate(rng.choice([valid_json, mutate(valid_json)])) for _ in range(10_000)
    ]
    actual = dict(zip(texts, apply_to_texts(spark, is_parseable, texts)))
    assert [text for text in texts if actual[text] != is_object(text)] == []


def test_typed_keys_returns_field_names_and_json_types(spark):
    payload = {
        "null": None,
        "boolean": False,
        "number": -1,
        "string": "7",
        "array": [],
        "object": {},
    }
    [actual] = apply_to_texts(spark, json_text.typed_keys, [json.dumps(payload)])
    assert actual == [
        {"field_name": json_type, "json_type": json_type} for json_type in payload
    ]
