"""Parse JSON payloads against a declared schema, rejecting invalid syntax but tolerating bad field values.

Declare numbers and timestamps as `string`, since providers quote them inconsistently. Declare free text as
`variant`, which lets `text` distinguish a JSON string from a number or an object.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, isnotnull, isnull, when

from vitalstrata.sources.entries import PROVIDER_ERROR, unreadable_reason

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'mismatched'
)"""


def text(variant_expr: str) -> str:
    """Return SQL for the value of a `variant` field if it is a JSON string, otherwise null."""
    return f"IF(schema_of_variant({variant_expr}) = 'STRING', string({variant_expr}), NULL)"


class FallbackSchema(NamedTuple):
    """A looser schema (`members`) for payloads that do not match the declared one, and how to `convert` the result."""

    members: str
    convert: Callable[[str], str]


def with_parsed_document(
    landings_df: DataFrame,
    schema_ddl: str,
    payload: str = "payload",
    otherwise: FallbackSchema | None = None,
) -> DataFrame:
    """Add `document`: the payload parsed with `schema_ddl`, or null unless it is exactly one complete JSON object.

    `from_json` ignores anything after the first value, so the payload is wrapped in an array between two sentinel
    objects (`_seal`) that contain its hash. A payload cannot forge them, so the array has both sentinels and one
    element between them only if the payload is exactly one value. A single array element of the wrong type makes
    `from_json` discard the whole array; those rare payloads are reparsed as a variant, which nulls only that element.
    """
    otherwise = otherwise or FallbackSchema(
        schema_ddl, convert=lambda document: document
    )
    envelope_template = "documents array<struct<{}, _seal string>>"
    sentinel = """'{"_seal":"', seal, '"}'"""
    wrapped_payload = f"""concat('{{"documents":[', {sentinel}, ',', {payload}, ',', {sentinel}, ']}}')"""
    parse_expr = f"from_json({wrapped_payload}, '{envelope_template.format(schema_ddl)}, mismatched string', {_STRICT_JSON_OPTIONS})"
    reparse_expr = f"try_variant_get(try_parse_json(mismatched), '$', 'struct<{envelope_template.format(otherwise.members)}>')"

    def unwrap_document(array_column: str) -> Column:
        is_valid_envelope = f"size({array_column}) = 3 AND get({array_column}, 0)._seal = seal AND get({array_column}, 2)._seal = seal"
        return when(expr(is_valid_envelope), get(array_column, 1).dropFields("_seal"))

    fallback_document = when(isnotnull("salvaged"), expr(otherwise.convert("salvaged")))
    return (
        landings_df.selectExpr("*", "string(xxhash64(payload)) AS seal")
        # Parse inside a generator so that predicate pushdown cannot duplicate the parse into downstream filters.
        .selectExpr("*", f"inline(array({parse_expr}))")
        .selectExpr("*", f"{reparse_expr}.documents AS reread")
        .withColumn("salvaged", unwrap_document("reread"))
        .withColumn(
            "document",
            when(isnull("mismatched"), unwrap_document("documents")).otherwise(
                fallback_document
            ),
        )
        .drop("seal", "documents", "mismatched", "reread", "salvaged")
    )


def with_rejection_columns(
    parsed_df: DataFrame, is_error: str, error_code: str = "NULL"
) -> DataFrame:
    """Add the rejection columns to rows with a `document`. The `is_error` predicate detects provider error responses."""
    reason_expr = f"IF(document IS NULL, {unreadable_reason('payload')}, IF({is_error}, '{PROVIDER_ERROR}', NULL))"
    return parsed_df.selectExpr(
        "*",
        f"{reason_expr} AS reason",
        f"bigint(IF({is_error}, {error_code}, NULL)) AS error_code",
        f"IF(document IS NULL OR {is_error}, payload, NULL) AS rejected_text",
    )
