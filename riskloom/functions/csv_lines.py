"""SQL expressions for parsing CSV lines with RFC 4180 quoting."""

from riskloom.functions.sql import case_when, text

# Possessive quantifiers keep matching linear-time and non-recursive, regardless of line length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def strip_carriage_return(line: str) -> str:
    """Remove a trailing carriage return from the line."""
    return f"IF(endswith({line}, char(13)), left({line}, length({line}) - 1), {line})"


def split_fields(line: str) -> str:
    """Split a line into fields, preserving their quotes. Evaluates to null if the quoting is malformed."""
    return case_when(
        [
            (f"""NOT contains({line}, '"')""", f"split({line}, ',')"),
            (
                f"{line} RLIKE {text(_RECORD_PATTERN)}",
                f"regexp_extract_all(concat({line}, ','), {text(f'({_FIELD_PATTERN}),')})",
            ),
        ]
    )


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape embedded quotes."""
    return f"""IF(startswith({field}, '"'), replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""
