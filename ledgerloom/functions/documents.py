"""Strict JSON helpers: full-input validation, typed extraction by path, and null-preserving serialization.

Spark's JSON readers ignore trailing content after the first value, and ``from_json`` converts numbers through
doubles. Model responses need stricter handling, so they are parsed once into a variant, which preserves each value's
type, and then read with the functions below. A variant is limited to 128 MiB and 1,000 nesting levels; ``is_json``
and ``extract_top_level_strings`` use a streaming parser instead and have no such limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import evaluate_once, bind_once

ANY_OBJECT = "struct<>"

_JSON_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def is_json(text: Column) -> Column:
    """Check whether the entire text is exactly one JSON value, of any size or depth. Only key length is limited.

    The text is parsed twice, as a field value and as the contents of an array, each time followed by a sentinel field
    containing its hash. Only a single JSON value is valid in both positions.
    """
    sentinel = F.xxhash64(text)

    def is_valid_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit('{"text":' + prefix),
            text,
            F.lit(suffix + ',"seal":'),
            sentinel,
            F.lit("}"),
        )
        parsed = F.from_json(wrapped, "seal bigint, unread string", _JSON_PARSE_OPTIONS)
        return bind_once(
            parsed,
            lambda record: record.unread.isNull() & record.seal.eqNullSafe(sentinel),
        )

    return is_valid_when_wrapped("", "") & is_valid_when_wrapped("[", "]")


def extract_top_level_strings(text: Column, *keys: str) -> Column:
    """Extract the top-level ``keys`` of a single JSON object into a struct. Non-string values become null.

    The struct itself is null if one of those values is nested too deeply for the parser to skip.
    """
    # The parser returns every value as text. Prefix each string with "s", which no other JSON value can start with.
    prefixed = F.regexp_replace(text, _JSON_STRING_PATTERN, '"s$1')
    parsed = F.from_json(
        prefixed,
        ", ".join([*(f"s{key} string" for key in keys), "unread string"]),
        _JSON_PARSE_OPTIONS,
    )

    def strip_prefixes(record: Column) -> Column:
        values = {key: record[f"s{key}"] for key in keys}
        strings = [
            F.when(value.startswith("s"), F.substr(value, F.lit(2))).alias(key)
            for key, value in values.items()
        ]
        return F.when(record.unread.isNull(), F.struct(*strings))

    return bind_once(parsed, strip_prefixes)


def with_parsed_document(df: DataFrame, text_col: str) -> DataFrame:
    """Parse ``text_col`` into a ``document`` column, which is null unless the entire text is exactly one JSON value.

    Duplicate keys resolve to the last value. Spark only exposes this behavior as a session config, so it is enabled
    here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Parse the text as the first element of an array, followed by its hash as a sentinel. The sentinel is the second
    # element only if the value has no trailing content.
    parsed = F.expr(
        f"try_parse_json(concat('[', {text_col}, ',', xxhash64({text_col}), ']'))"
    )
    validated = F.expr(
        f"CASE WHEN try_variant_get(parsed, '$[1]', 'bigint') = xxhash64({text_col}) THEN parsed END"
    )
    return (
        df.withColumn("parsed", evaluate_once(parsed))
        .withColumn("document", validated)
        .drop("parsed")
    )


def value_at(path: str, data_type: str) -> Column:
    """Extract the value at a dotted ``path`` of ``document`` (``""`` for the root). Type mismatches yield null.

    Reading as ``string`` never fails: strings are returned verbatim and other values as JSON text.
    """
    return F.try_variant_get("document", f"$[0].{path}" if path else "$[0]", data_type)


def is_object(path: str = "") -> Column:
    return value_at(path, ANY_OBJECT).isNotNull()


def only_string(value: Column) -> Column:
    """Return a variant's text if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def string_at(path: str) -> Column:
    return only_string(value_at(path, "variant"))


def to_json_text(value: Column | str) -> Column:
    """Serialize a struct or array to JSON, keeping null fields and leaving non-ASCII characters unescaped."""
    return F.to_json(value, {"ignoreNullFields": "false"})
