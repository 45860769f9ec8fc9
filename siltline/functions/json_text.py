"""Strict parsing of JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Spark accepts single quotes and NaN by default, but neither is valid JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_corrupt_record"

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_END_OF_VALUE_PATTERN = r"(?=\s*+[,\]}])"
_PLAIN_INTEGER_PATTERN = r"(?!-0)-?\d++(?![.eE])"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Sentinel prefix for numbers escaped as strings. It is arbitrary, and too long to occur by chance.
_NUMBER_ESCAPE_PREFIX = "number-6f1d0c52a7e94b3b8c25d9e07a41f6b8:"


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object. The result is never null.

    ``from_json`` alone would accept the valid prefix of truncated input and ignore trailing
    content. Parsing the text as the first of two array elements ensures that it is complete.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",null]"))
    element_count = F.array_size(
        F.from_json(wrapped, "array<struct<>>", _STRICT_JSON_OPTIONS)
    )
    return F.coalesce(text.rlike(r"\A\s*\{") & (element_count == 2), F.lit(False))


def parse_json_fields(text: Column, schema: StructType, **options: str) -> Column:
    """Parse the fields of a JSON object into a struct.

    Names are case-sensitive. A missing or type-mismatched field is null and does not affect the
    others. String fields accept any value, with objects and arrays serialised as compact JSON.
    """
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS | options)


def parse_json_object(text: Column, schema: StructType, **options: str) -> Column:
    """Apply :func:`parse_json_fields` if the text passes :func:`is_json_object`, else return null.

    Valid input is validated and parsed in a single pass. The two steps run separately only if
    that pass fails, to distinguish malformed JSON from a field type mismatch.
    """
    wrapped = F.concat(F.lit('{"pair":['), text, F.lit(",null]}"))
    wrapper_schema = (
        StructType()
        .add("pair", ArrayType(schema))
        .add(_CORRUPT_RECORD_COLUMN, "string")
    )
    single_pass = parse_json_fields(
        wrapped,
        wrapper_schema,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        **options,
    )
    fallback = F.when(is_json_object(text), parse_json_fields(text, schema, **options))

    def extract_fields(parsed: Column) -> Column:
        is_valid = parsed[_CORRUPT_RECORD_COLUMN].isNull() & (
            F.array_size(parsed["pair"]) == 2
        )
        return F.when(is_valid, parsed["pair"][0]).otherwise(fallback)

    return F.transform(F.array(single_pass), extract_fields)[0]


def needs_number_escaping(text: Column) -> Column:
    """Detect JSON numbers that Spark would reformat, like ``1.10``. May return false positives."""
    return text.rlike(
        rf"[:,\[]\s*+(?!{_PLAIN_INTEGER_PATTERN}){_NUMBER_PATTERN}{_END_OF_VALUE_PATTERN}"
    )


def escape_numbers(text: Column) -> Column:
    """Escape numbers that Spark might reformat as prefixed strings, so parsing preserves them."""
    skip_pattern = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|{_PLAIN_INTEGER_PATTERN})*+)'
    return F.regexp_replace(
        text,
        rf"{skip_pattern}({_NUMBER_PATTERN}){_END_OF_VALUE_PATTERN}",
        f'$1"{_NUMBER_ESCAPE_PREFIX}$2"',
    )


def unescape_numbers(field_value: Column) -> Column:
    """Reverse :func:`escape_numbers` in a parsed string field."""
    return F.regexp_replace(
        field_value, rf'"?{_NUMBER_ESCAPE_PREFIX}({_NUMBER_PATTERN})"?', "$1"
    )


def unescape_surrogate_pairs(text: Column) -> Column:
    """Decode the surrogate pairs (e.g. emoji) that Spark escapes in serialised objects and arrays.

    All other escape sequences are double-escaped, then the text is decoded once as a JSON string.
    """
    escaped = F.replace(text, F.lit(r"\\"), F.lit(r"\u005c\u005c"))
    escaped = F.regexp_replace(
        escaped, r'("|\\(?!u005c|uD[89A-F][0-9A-F]{2}))', r"\\$1"
    )
    decoded = F.get_json_object(F.concat(F.lit('"'), escaped, F.lit('"')), "$")
    return F.when(text.contains(r"\uD") & text.rlike(r"\A[\[{]"), decoded).otherwise(
        text
    )
