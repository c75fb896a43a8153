"""Strict, single-pass parsing of JSON documents.

Documents are parsed with Spark's variant type rather than ``from_json``, so a type mismatch nulls
only the affected value, whereas ``from_json`` would null the whole enclosing array.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.arrays import let, prefix_scan

ACCEPTED = "accepted"
UNREACHABLE = "unreachable"
INVALID_JSON = "invalid json"
NO_MATCHES = "no matches"
# Well-formed, but exceeds Spark's 128 MiB limit for a single parsed value.
TOO_LARGE = "too large"

_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
# Matches a string literal, a bracket, or a run of any other characters.
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^"\[\]{}]++'
# All extracted fields are nested only a few levels deep.
_MAX_NESTING_DEPTH = 100
# A parsed value is less than eight times the size of its source text.
_SAFE_SIZE_BYTES = 16 << 20


def allow_duplicate_keys(documents: DataFrame) -> DataFrame:
    """Keep the last value of a duplicate JSON key. Spark offers this only as a session setting."""
    documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return documents


def is_too_large(text: Column) -> Column:
    """Check whether a document is well-formed but too large to parse. Small ones skip parsing."""
    parse_failed = _parse_once(text, lambda _, is_parsed: ~is_parsed)[0]
    return (
        (F.octet_length(text) > _SAFE_SIZE_BYTES) & parse_failed & _is_well_formed(text)
    )


def _parse_once(text: Column, extract: Callable[[Column, Column], Column]) -> Column:
    """Return ``extract(parsed, is_parsed)`` in a one-element array; the document is at ``$[0]``.

    Spark's parser stops after the first JSON value and ignores the rest. To detect trailing
    text, the document is parsed as ``[<text>,<hash of text>]``: the sentinel hash is the second
    element only if the text was exactly one value.

    The fast parser also rejects very long strings and numbers and very deep nesting. Only the
    documents it rejects fall back to a second parse without those limits.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    fallback = F.from_json(
        _truncate_deep_nesting(wrapped), "variant", _JSON_PARSER_OPTIONS
    )
    parsed = F.coalesce(
        F.try_parse_json(wrapped), F.when(_is_well_formed(text), fallback)
    )

    def check_and_extract(value: Column) -> Column:
        return extract(
            value, F.try_variant_get(value, "$[1]", "bigint").eqNullSafe(sentinel)
        )

    return F.transform(F.array(parsed), check_and_extract)


def _is_well_formed(text: Column) -> Column:
    """Validate only the syntax, by skipping the document and reading a sentinel hash after it."""
    sentinel = F.xxhash64(text)
    wrapped = F.concat(F.lit('{"skip":'), text, F.format_string(',"end":%d}', sentinel))
    return F.from_json(wrapped, "end bigint", _JSON_PARSER_OPTIONS)["end"].eqNullSafe(
        sentinel
    )


def _truncate_deep_nesting(text: Column) -> Column:
    """Empty the containers at the depth limit of well-formed JSON, to avoid a stack overflow."""

    def drop_deep_tokens(tokens: Column) -> Column:
        def depth_delta(token: Column) -> Column:
            return token.isin("[", "{").cast("int") - token.isin("]", "}").cast("int")

        def null_if_too_deep(token: Column, depth_after: Column) -> Column:
            return F.when(
                F.least(depth_after, depth_after - depth_delta(token))
                < _MAX_NESTING_DEPTH,
                token,
            )

        depths = let(
            F.transform(tokens, depth_delta),
            lambda deltas: prefix_scan(deltas, lambda a, b: a + b),
        )
        return F.array_join(F.zip_with(tokens, depths, null_if_too_deep), "")

    return let(
        F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0), drop_deep_tokens
    )


def read_document(text: Column, schema: str, key: str | None = None) -> Column:
    """Parse a document, or the value of one top-level key, as ``schema``; null if parsing fails."""
    path = "$[0]" if key is None else f"$[0].{key}"

    def extract_value(parsed: Column, is_parsed: Column) -> Column:
        return F.when(is_parsed, F.try_variant_get(parsed, path, schema))

    return _parse_once(text, extract_value)[0]


def verdict_fields(text: Column) -> Column:
    """Generate ``verdict`` and ``matches``, the length of the matches array if there is one.

    This is a generator expression because Spark inlines a projected expression into every filter
    on it, which would parse each document several times. Filters on a generator's output are not
    pushed down.
    """

    def extract_fields(parsed: Column, is_parsed: Column) -> Column:
        # Only the length matters, so the elements are cast to the cheapest type.
        elements = F.try_variant_get(parsed, "$[0].matches", "array<boolean>")
        match_count = F.when(is_parsed, F.array_size(elements).cast("bigint"))
        # Reading the first element distinguishes a non-empty array from any other value.
        has_matches = F.try_variant_get(
            parsed, "$[0].matches[0]", "variant"
        ).isNotNull()
        verdict = (
            F.when(text.isNull(), UNREACHABLE)
            .when(
                ~is_parsed,
                F.when(_is_well_formed(text), TOO_LARGE).otherwise(INVALID_JSON),
            )
            .when(has_matches, ACCEPTED)
            .otherwise(NO_MATCHES)
        )
        return F.struct(verdict.alias("verdict"), match_count.alias("matches"))

    return F.inline(_parse_once(text, extract_fields))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, array, object, string, boolean or number."""
    # Check for containers first, since inferring their schema would traverse all their contents.
    return (
        F.when(F.is_variant_null(value), "null")
        .when(F.try_variant_get(value, "$", "array<boolean>").isNotNull(), "array")
        .when(
            F.try_variant_get(value, "$", "map<string, boolean>").isNotNull(), "object"
        )
        .when(F.schema_of_variant(value) == "STRING", "string")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .otherwise("number")
    )
