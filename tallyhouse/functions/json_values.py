"""Parse JSON into ``variant`` values, which distinguish missing keys, JSON nulls and type mismatches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names returned by ``schema_of_variant`` for a JSON null, a string and a 64-bit integer.
NULL_TYPE = "VOID"
STRING_TYPE = "STRING"
INTEGER_TYPE = "BIGINT"

# JSON path of the document within the result of ``parse_with_checksum``.
DOCUMENT_PATH = "$[0]"

# Parser limits that apply even to valid JSON. Depth is bounded by the stack; the other two are built in.
MAX_DEPTH = 2000
MAX_KEY_LENGTH = 50_000
MAX_BYTES = 2**27
# Upper bound on the byte size of a parsed value relative to its source text.
_GROWTH_FACTOR = 4

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(MAX_BYTES),
    "maxNumLen": str(MAX_BYTES),
    "maxNestingDepth": str(MAX_DEPTH + 1),
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+(?:"|\\?\z)'


def parse_with_checksum(text: Column | str) -> Column:
    """Parse the array ``[<text>, <checksum of text>]``, returning null if it is invalid JSON.

    Spark's parser stops after the first value and ignores trailing content. Appending a checksum lets
    ``is_single_document`` detect that content.
    """
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )
    return F.from_json(wrapped_json, "variant", _STRICT_JSON_OPTIONS)


def exceeds_parser_limits(text: Column | str) -> Column:
    """Check whether the text looks like a JSON object but exceeds a parser limit.

    In that case, a parse failure does not imply that the JSON is malformed.
    """

    def update_depths(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("{", "["), 1).otherwise(-1)
        return F.array(depth, F.greatest(acc[1], depth))

    def is_long_key(token: Column) -> Column:
        return token.endswith(":") & (F.octet_length(token) > MAX_KEY_LENGTH)

    def check_limits(depths: Column) -> Column:
        has_long_key = F.exists(
            F.regexp_extract_all(text, F.lit(rf"{_STRING_PATTERN}\s*+:?"), 0),
            is_long_key,
        )
        is_too_large = F.octet_length(text) > MAX_BYTES // _GROWTH_FACTOR
        return (depths[0] == 0) & (
            (depths[1] > MAX_DEPTH) | is_too_large | has_long_key
        )

    brackets = F.split(
        F.regexp_replace(text, rf'{_STRING_PATTERN}|[^"\[\]{{}}]++', ""), ""
    )
    is_braced = F.regexp_like(text, F.lit(r"(?s)\A\s*+\{.*\}\s*+\z"))
    return is_braced & F.aggregate(
        brackets, F.array(F.lit(0), F.lit(0)), update_depths, check_limits
    )


def is_single_document(parsed: Column | str, text: Column | str) -> Column:
    """Check whether the text passed to ``parse_with_checksum`` was exactly one JSON value."""
    return F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def is_object(value: Column | str, path: str = "$") -> Column:
    """Check whether the value at ``path`` is a JSON object. Only objects cast to a struct, regardless of its fields."""
    return F.try_variant_get(value, path, "struct<unused:boolean>").isNotNull()


def json_type(value: Column | str) -> Column:
    """Return the JSON type name: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    type_names = {
        "VOID": "null",
        "BOOL": "boolean",
        "STRI": "string",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_by_prefix = F.create_map(
        *[F.lit(text) for pair in type_names.items() for text in pair]
    )
    return F.coalesce(
        type_by_prefix[F.substring(F.schema_of_variant(value), 1, 4)], F.lit("number")
    )
