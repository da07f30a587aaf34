"""Strict JSON parsing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_LOCAL_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG, _NUMBER_TAG = "s", "n"
# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)'
_TAGGED_VALUE_PATTERN = (
    rf'"{_NUMBER_TAG}([^"]*+)"|("){_STRING_TAG}((?:[^"\\]++|\\.)*+")'
)


def parse_strict_json(text: Column, schema: DataType | str) -> Column:
    """Parse standard JSON. A field of the wrong type becomes null without affecting the others."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object; return false for null.

    Spark's parsers stop after the first value, so they accept `{} junk`. To detect trailing
    content, the text is wrapped in an array followed by a sentinel holding its checksum. The
    sentinel parses as the second element only if the text is a single complete value.
    """
    checksum = F.md5(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_checksum":"'), checksum, F.lit('"}]')
    )
    elements = parse_strict_json(wrapped, "array<struct<_checksum: string>>")
    is_single_value = F.get(elements, 1)["_checksum"] == checksum
    return F.coalesce(text.rlike(r"\A[ \t\r\n]*\{") & is_single_value, F.lit(False))


def parse_iso_time(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS` with optional fraction and zone (default UTC), else null."""
    with_zone = F.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
    return with_zone.try_cast("timestamp")


def tag_strings(document: Column) -> Column:
    """Prefix every string in valid JSON, including keys, with a type tag.

    Parsed as strings, `17` and `"17"` are indistinguishable. After tagging, a value's first
    character identifies its type. VARIANT also preserves types, but rejects duplicate keys.
    """
    return F.regexp_replace(document, _JSON_STRING_PATTERN, f'"{_STRING_TAG}$1"')


def extract_fields_as_text(document: Column, keys: Sequence[str]) -> Column:
    """Extract fields of a valid JSON object into an array: strings unquoted, others as JSON text.

    Spark's reader does the same, but normalizes numbers such as `1.50` and `1e3`. Encoding them
    as tagged strings before parsing preserves their original formatting.
    """
    tagged = F.regexp_replace(
        tag_strings(document), _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"'
    )
    parsed = F.array(
        parse_strict_json(tagged, ", ".join(f"{_STRING_TAG}{k} string" for k in keys))
    )

    def strip_tags(value: Column) -> Column:
        is_tagged = F.left(value, F.lit(1)).isin(_STRING_TAG, _NUMBER_TAG)
        nested = F.regexp_replace(value, _TAGGED_VALUE_PATTERN, "$1$2$3")
        return F.when(is_tagged, F.substr(value, F.lit(2))).otherwise(nested)

    values = F.transform(
        parsed, lambda obj: F.array([obj[_STRING_TAG + key] for key in keys])
    )
    return F.transform(F.flatten(values), strip_tags)


def extract_object_entries(tagged: Column) -> Column:
    """Parse a JSON object from `tag_strings` into an array of (`key`, `kind`, `value`) structs."""
    return F.transform(
        F.map_entries(parse_strict_json(tagged, "map<string, string>")),
        lambda entry: F.struct(
            F.substr(entry["key"], F.lit(len(_STRING_TAG) + 1)).alias("key"),
            _infer_json_type(entry["value"]).alias("kind"),
            entry["value"].alias("value"),
        ),
    )


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
