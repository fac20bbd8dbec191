"""Strict JSON parsing built on ``from_json``.

This module works around four limitations of ``from_json``:

* It ignores trailing content after the first value. The input is therefore wrapped in an array
  with a sentinel as the second element, and is accepted only if the sentinel is parsed back.
* It treats a syntax error in a string or map field as a type mismatch and may continue parsing.
  If such a field is null, the whole object is validated again.
* When parsed as strings, ``"7"`` and ``7`` are indistinguishable. A space is therefore inserted
  after every quote, so that only string values start with a space. Removing the padding restores
  the original value.
* When parsed as a string, a float is converted through a double, so ``1.10`` becomes ``1.1``.
  Floats are therefore quoted before parsing to preserve the original literal.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
)

from coinmill.schemas import record

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized per process so that input data cannot spoof the sentinel.
_END_SENTINEL = f"end_{uuid.uuid4().hex[-12:]}"
_CORRUPT_RECORD_COLUMN = "coinmill_faulty_text"
# Matches a Unicode-escaped quote, capturing any preceding escaped backslashes.
_UNICODE_QUOTE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\u0022"

# Matches a number that conversion to double could reformat, if followed by a value delimiter.
_FLOAT_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][-+]?\d++)?|-0)(?=\s*+[,\]}])"
)
# Captures everything since the previous match, then the next such number outside a string.
_NEXT_FLOAT_PATTERN = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\w.+-]++|(?!{_FLOAT_PATTERN})[\w.+-]++)*+)({_FLOAT_PATTERN})'
# Matches those numbers as ``from_json`` formats them, one per line.
_REFORMATTED_NUMBER_PATTERN = r'(?m)^(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity"|0)$'


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _parse_strict(
    text: Column,
    data_type: DataType,
    sentinel: object,
    is_valid: Callable[[Column, Column], Column],
) -> Column:
    """Parse ``text``, returning null unless ``is_valid`` accepts the parsed value and sentinel."""

    def extract_if_valid(items: Column) -> Column:
        value = F.get(items, 0)
        parsed_sentinel = F.get(items, 1)
        return F.when((F.size(items) == 2) & is_valid(value, parsed_sentinel), value)

    wrapped = F.concat(F.lit("["), text, F.lit(f",{json.dumps(sentinel)}]"))
    return let(
        F.from_json(wrapped, ArrayType(data_type), _STRICT_JSON_OPTIONS),
        extract_if_valid,
    )


def _pad_quotes(text: Column) -> Column:
    replaced = F.regexp_replace(text, _UNICODE_QUOTE_PATTERN, r'$1\\"')
    normalized = F.when(text.contains("\\u0022"), replaced).otherwise(text)
    return F.replace(normalized, F.lit('"'), F.lit('" '))


def _encode_floats(text: Column) -> Column:
    """Pad quotes and encode float literals as strings prefixed with ``#``."""
    return F.regexp_replace(_pad_quotes(text), _NEXT_FLOAT_PATTERN, '$1"#$2"')


def _decode_floats(encoded_json: Column) -> Column:
    return F.replace(
        F.regexp_replace(encoded_json, '"#([^"]++)"', "$1"), F.lit('" '), F.lit('"')
    )


def _to_encoded_json(encoded_value: Column) -> Column:
    """Serialize a value that ``from_json`` parsed as a string back to encoded JSON."""
    quoted = F.btrim(F.to_json(F.array(encoded_value)), F.lit("[]"))
    unquoted = F.btrim(encoded_value, F.lit("#"))
    return F.coalesce(
        F.when(encoded_value.startswith(" "), quoted), unquoted, F.lit("null")
    )


def _infer_json_type(padded_value: Column) -> Column:
    first_char = F.substring(padded_value, 1, 1)
    return (
        F.when(padded_value.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _parse_string_fields(text: Column, keys: Iterable[str]) -> Column:
    return F.from_json(
        text, record(**dict.fromkeys(keys, StringType())), _STRICT_JSON_OPTIONS
    )


def _extract_encoded_values(json_object: Column, keys: Iterable[str]) -> Column:
    """Return an array with the encoded value for each key."""
    keys = [f" {key}" for key in keys]
    parsed = _parse_string_fields(_encode_floats(json_object), keys)
    return let(parsed, lambda values: F.array(*map(values.getField, keys)))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value of any type. Never returns null."""
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return F.array_size(_parse_string_array(wrapped)).eqNullSafe(1)


def starts_with_object(text: Column) -> Column:
    """Check whether the text starts with ``{``, ignoring leading whitespace."""
    return text.rlike(r"^[ \t\r\n]*\{")


def parse_object(text: Column, fields: Mapping[str, DataType]) -> Column:
    """Parse the text into a struct of ``fields``; null unless it is exactly one valid JSON object.

    Keys are case-sensitive. A missing or mistyped value nulls only its own field. Numbers in string
    or map fields keep their original literal.
    """
    non_numeric_fields = {
        name: dtype
        for name, dtype in fields.items()
        if not isinstance(dtype, NumericType)
    }

    def is_valid(value: Column, parsed_sentinel: Column) -> Column:
        has_null_field = F.array_contains(
            F.array(*[value[name].isNull() for name in non_numeric_fields]), True
        )
        return parsed_sentinel[_END_SENTINEL] & (~has_null_field | is_json(text))

    parsed = _parse_strict(
        text,
        record(**fields, **{_END_SENTINEL: BooleanType()}),
        {_END_SENTINEL: True},
        is_valid,
    )
    return let(
        parsed, lambda value: _restore_number_literals(value, text, non_numeric_fields)
    )


def _restore_number_literals(
    parsed: Column, text: Column, fields: Mapping[str, DataType]
) -> Column:
    """Restore the number literals from ``text`` in the struct's string and map ``fields``.

    Only rows that appear to contain a reformatted number are reparsed, which is rare.
    """
    map_fields = [name for name, dtype in fields.items() if isinstance(dtype, MapType)]

    def restore_value(value: Column, original: Column) -> Column:
        return F.when(value.rlike(_REFORMATTED_NUMBER_PATTERN), original).otherwise(
            value
        )

    def restore_field(name: str, original: Column) -> Column:
        if name in map_fields:
            return F.transform_values(
                parsed[name],
                lambda key, value: restore_value(value, original[name][key]),
            )
        return restore_value(parsed[name], original[name])

    def restore_all_fields(original: Column) -> Column:
        return reduce(
            lambda acc, name: acc.withField(name, restore_field(name, original)),
            fields,
            parsed,
        )

    string_values = [
        F.map_values(parsed[name]) if name in map_fields else parsed[name]
        for name in fields
    ]
    reparsed = F.from_json(
        F.regexp_replace(text, _NEXT_FLOAT_PATTERN, '$1"$2"'),
        record(**fields),
        _STRICT_JSON_OPTIONS,
    )
    needs_reparse = F.concat_ws("\n", *string_values).rlike(_REFORMATTED_NUMBER_PATTERN)
    return F.when(needs_reparse, let(reparsed, restore_all_fields)).otherwise(parsed)


def _parse_string_array(text: Column) -> Column:
    return _parse_strict(
        text,
        ArrayType(StringType()),
        [_END_SENTINEL],
        lambda _, sentinel: sentinel == F.lit([_END_SENTINEL]),
    )


def is_array(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON array. Never returns null."""
    return _parse_string_array(text).isNotNull()


def array_elements(text: Column) -> Column:
    """Return each element as a JSON string; null unless the text is exactly one valid JSON array."""
    return F.transform(
        _parse_string_array(_encode_floats(text)),
        lambda value: _decode_floats(_to_encoded_json(value)),
    )


def is_object(element: Column) -> Column:
    """Check whether an element from `array_elements` is a JSON object."""
    return element.startswith("{")


def get_text_field(element: Column, key: str) -> Column:
    """Return a field as a string; null if it is null or missing, or the element is not an object."""
    parsed = let(
        _parse_string_fields(element, [key]),
        lambda value: _restore_number_literals(value, element, {key: StringType()}),
    )
    return F.when(is_object(element), parsed[key])


def missing_keys(json_object: Column, keys: Iterable[str]) -> Column:
    """Return the ``keys`` missing from the object, in order. Null-valued keys count as present."""
    return F.array_except(F.lit(list(keys)), F.json_object_keys(json_object))


def value_type(json_object: Column, key: str) -> Column:
    """Return the JSON type of the value for ``key``; a missing key is also reported as 'null'."""
    return F.transform(_extract_encoded_values(json_object, [key]), _infer_json_type)[0]


def has_mistyped_value(json_object: Column, fields: Mapping[str, DataType]) -> Column:
    """Check whether `parse_object` would null any of ``fields`` because of a type mismatch."""
    schema = record(**fields, **{_CORRUPT_RECORD_COLUMN: StringType()})
    parsed = F.from_json(
        json_object,
        schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    return parsed[_CORRUPT_RECORD_COLUMN].isNotNull()


def typed_keys(json_object: Column) -> Column:
    """Return the distinct top-level ``(field_name, json_type)`` pairs of an object."""
    values = F.map_values(
        F.from_json(
            _pad_quotes(json_object), "map<string,string>", _STRICT_JSON_OPTIONS
        )
    )
    pairs = F.zip_with(
        F.json_object_keys(json_object),
        values,
        lambda key, value: F.struct(
            key.alias("field_name"), _infer_json_type(value).alias("json_type")
        ),
    )
    return F.array_distinct(pairs)


def project_object(json_object: Column, key_mapping: Mapping[str, str]) -> Column:
    """Select and rename the keys of a JSON object; ``key_mapping`` maps output to source keys.

    Values keep their JSON type, so ``"7"``, ``7`` and ``7.0`` remain distinct. Missing values
    become null.
    """
    members = F.zip_with(
        F.lit([f"{json.dumps(name)}:" for name in key_mapping]),
        _extract_encoded_values(json_object, key_mapping.values()),
        lambda key_prefix, value: F.concat(key_prefix, _to_encoded_json(value)),
    )
    return _decode_floats(F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")))
