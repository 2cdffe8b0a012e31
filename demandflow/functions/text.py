"""Column helpers for input and output text formats: plain numbers, lines, CSV fields and glob patterns."""

import json
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    from_json,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

# Valid number and date formats for CSV fields. Exponents, whitespace and literals such as NaN are rejected.
INTEGER_PATTERN = "-?[0-9]{1,18}"
DECIMAL_PATTERN = "-?[0-9]+(?:[.][0-9]+)?"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = f',((?:"{_QUOTED_TEXT})?+[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
_GLOB_WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark SQL treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable[object], element_type: str) -> Column:
    """Build a constant array as a single expression, so that large arrays do not slow query planning."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_glob(path: Column, glob: str) -> Column:
    """Check whether ``path`` fully matches ``glob``. ``**`` matches across directories; ``*`` and ``?`` do not."""
    tokens = re.split(r"(\*\*|\*|\?)", glob)
    return matches(
        path,
        "(?s)"
        + "".join(_GLOB_WILDCARDS.get(token, re.escape(token)) for token in tokens),
    )


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a bigint, returning null if it is not a plain integer."""
    return when(matches(text, INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is not a plain decimal."""
    return when(matches(text, DECIMAL_PATTERN), text.try_cast("double"))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def lower(text: Column) -> Column:
    """Lowercase ``text`` with an ASCII fast path, as Spark's ``lower`` takes seconds to load its Unicode tables."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, translate(text, ascii_uppercase, ascii_lowercase)).otherwise(
        F.lower(text)
    )


def format_plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation, which readers of the training channels would reject."""
    default_format = number.cast("string")
    fixed_point = regexp_replace(format_string("%.340f", number), r"(?<![.])0+\z", "")
    has_exponent = (F.abs(number) >= 1e7) | ((F.abs(number) < 1e-3) & (number != 0))
    return when(has_exponent, fixed_point).otherwise(default_format)


def is_numeric_line(line: Column, n_fields: int) -> Column:
    """Check whether ``line`` has exactly ``n_fields`` comma-separated fields, each a plain decimal or empty."""
    return matches(
        line, f"(?:{DECIMAL_PATTERN})?+(?:,(?:{DECIMAL_PATTERN})?+){{{n_fields - 1}}}"
    )


def parse_numeric_line(line: Column) -> Column:
    """Parse a line that passed :func:`is_numeric_line` into an array of doubles. Empty fields become null."""
    return split(line, ",").try_cast("array<double>")


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF, keeping empty lines. A lone CR is not a line terminator."""
    return split(text, r"\r?\n")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into untrimmed fields using RFC 4180 quoting.

    An unquoted empty field becomes null, whereas ``""`` becomes an empty string. An unclosed quote extends to
    the end of the line. Spark's ``from_csv`` is unsuitable because it needs the number of fields in advance.
    """

    def unquote(field: Column) -> Column:
        quoted_content = replace(
            regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"')
        )
        unquoted = concat(quoted_content, regexp_extract(field, _QUOTED_FIELD, 2))
        return when(field.startswith('"'), unquoted).when(field != "", field)

    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_AFTER_COMMA)
    )
    return transform(
        when(line.contains('"'), quote_aware_fields).otherwise(split(line, ",")),
        unquote,
    )
