"""Strict (RFC 8259) parsing of JSON objects with `from_json`.

By default, `from_json` ignores trailing content after the first value and unwraps arrays. To detect
this, the text is wrapped in an envelope as the first element of a two-element array. The second
element is a sentinel with a random key, which is parsed at index 1 only if the text is exactly one value.
"""

import uuid

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from cohortloom.functions.numbers import WHITESPACE
from cohortloom.functions.sql import string

_SENTINEL = f"seal_{uuid.uuid4().hex[:12]}"
_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'damage',
    'maxNestingDepth', '1000000',
    'maxNumLen', '1000000'
)"""


def parse_object(text: str, schema: StructType) -> str:
    """Parse `text` as a struct, returning null unless it is exactly one valid JSON object matching `schema`."""
    element_schema = StructType([*schema.fields, StructField(_SENTINEL, BooleanType())])
    envelope_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(element_schema))
        .add("damage", StringType())
    )
    prefix = string(f'{{"{_SENTINEL}":[')
    suffix = string(f',{{"{_SENTINEL}":true}}]}}')
    parsed = f"from_json(concat({prefix}, {text}, {suffix}), {string(envelope_schema.json())}, {_JSON_OPTIONS})"
    is_valid = f"envelope.damage IS NULL AND get(envelope.{_SENTINEL}, 1).{_SENTINEL}"
    return f"transform(array({parsed}), envelope -> if({is_valid}, envelope.{_SENTINEL}[0], NULL))[0]"


def rewrite_json_literals(text: str) -> str:
    """Rewrite the member values `true`, `false` and `null` as `1`, `0` and `[]`.

    When parsed as strings, `true` is indistinguishable from "true", and `null` from a missing key.
    The rewrite keeps valid JSON valid and invalid JSON invalid. It can only alter string values
    that contain a colon, which are non-numeric both before and after the rewrite.
    """
    for literal, replacement in (("true", "1"), ("false", "0"), ("null", "[]")):
        pattern = string(f"(:[{WHITESPACE}]*+){literal}")
        text = f"regexp_replace({text}, {pattern}, '$1 {replacement} ')"
    return text
