"""Missing-value handling and lenient parsing of strings and numbers."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StringType

from riskloom.functions.sql import quote_identifier, text

MISSING_LABEL = "<Missing>"

# Placeholders for missing values, matched after trimming and lowercasing.
MISSING_TOKENS = ("", "?", "missing", "n/a", "na", "nan", "none", "null")
# Ambiguous placeholders that may also be valid categories.
REVIEW_TOKENS = ("-", "unknown")

# The characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
    )
    + (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)

DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def finite(value: str) -> str:
    """Replace NaN and infinities with null. Spark would sort NaN and +inf above every finite number."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def non_empty(value: str) -> str:
    """Replace empty strings with null."""
    return f"IF({value} = '', NULL, {value})"


def fill_missing_label(value: str) -> str:
    """Replace nulls and empty strings with ``MISSING_LABEL``, leaving other values unchanged."""
    return f"IF({value} != '', {value}, {text(MISSING_LABEL)})"


def normalize_text(value: str) -> str:
    """Trim Unicode whitespace and convert to lowercase."""
    return f"lower(btrim({value}, {text(WHITE_SPACE)}))"


def is_placeholder(value: str) -> str:
    """Check whether ``normalize_text(value)`` is a missing or review token, without building the normalized string."""
    token_pattern = "|".join(map(re.escape, MISSING_TOKENS + REVIEW_TOKENS))
    return f"{value} RLIKE " + text(
        rf"(?i)\A\p{{IsWhite_Space}}*+(?:{token_pattern})\p{{IsWhite_Space}}*+\z"
    )


def is_decimal(value: str) -> str:
    """Check whether a string is a plain decimal number such as ``+7``, ``.35`` or ``4.8e4``."""
    return f"{value} RLIKE {text(DECIMAL_PATTERN)}"


def parse_decimal(value: str) -> str:
    """Parse a string as a double, or null if invalid. A plain cast would also accept ``NaN``, ``1f`` and hex."""
    return f"IF({is_decimal(value)}, try_cast({value} AS double), NULL)"


def missing_as_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings, NaN and infinities with null in the given columns (all columns by default)."""
    selected_columns = set(df.columns if columns is None else columns)
    cleaners = {StringType: non_empty, DoubleType: finite, FloatType: finite}

    def build_select_expr(field):
        quoted_name = quote_identifier(field.name)
        cleaner = cleaners.get(type(field.dataType))
        return (
            f"{cleaner(quoted_name)} AS {quoted_name}"
            if cleaner and field.name in selected_columns
            else quoted_name
        )

    return df.selectExpr(*map(build_select_expr, df.schema))
