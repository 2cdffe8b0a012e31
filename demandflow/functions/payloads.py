"""Strict JSON parsing and validation of push event payloads.

Payloads are parsed as variants because ``from_json`` would accept single quotes and coerce the number 7 to the
path "7".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    get,
    lit,
    md5,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

# JSON allows duplicate keys. If this is set at parse time, Spark keeps the last value; otherwise parsing fails.
PARSER_OPTIONS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_document(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one well-formed JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in a
    two-element array with its own digest as a sentinel, since the text cannot contain that digest.
    """
    digest = md5(text)
    pair = try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))
    validated = F.filter(
        array(pair), lambda parsed: try_variant_get(parsed, "$[1]", "string") == digest
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def get_payload_error(document: Column) -> Column:
    """Return the first validation error that prevents routing an event, or null if the payload is valid."""

    def all_strings(modified: Column) -> Column:
        return forall(modified, lambda entry: schema_of_variant(entry) == "STRING")

    return (
        when(forall(extract_modified_paths(document, "variant"), all_strings), None)
        .when(document.isNull(), "bad_json")
        .when(~schema_of_variant(document).startswith("OBJECT"), "not_object")
        .when(
            try_variant_get(document, "$.commits", "array<variant>").isNull(),
            "no_commits",
        )
        .otherwise("bad_commit")
    )


def extract_modified_paths(document: Column, element_type: str = "string") -> Column:
    """Extract the array of modified paths from each commit."""
    return try_variant_get(
        document, "$.commits", f"array<struct<modified: array<{element_type}>>>"
    )["modified"]
