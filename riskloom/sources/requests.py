"""Parse logged JSON batch requests and validate them against the request schema.

Bodies are parsed as variants, which preserve the JSON type of every value; a typed ``from_json`` would
silently coerce numbers to strings and drop unknown keys. Every step is a projection, so no shuffle is needed.
"""

from pyspark.sql import DataFrame

from riskloom.columns import (
    PRIMARY_FEATURES,
    PRIMARY_NUMERIC_FEATURES,
    PRIMARY_TEXT_FEATURES,
)
from riskloom.functions.sql import case_when, is_in, text
from riskloom.functions.values import is_decimal
from riskloom.sources.workspace import materialize, session_settings

MAX_APPLICANTS = 1000
OPTIONAL_FIELD = "person_emp_length"
LABELLED_ROUTE = "monitoring_analyze"
VALIDATION_COLUMNS = ("request_id", "status", "applicant_count", "bad_applicants")

_APPLICANT_SCHEMA = f"struct<{', '.join(f'{c}: string' if c in PRIMARY_TEXT_FEATURES else f'{c}: double' for c in PRIMARY_FEATURES)}>"
# The variant types of JSON integers; only those beyond 64 bits are read as decimals.
_INTEGER_TYPE = r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$"


def _is_applicant(entry: str) -> str:
    """Build a SQL predicate checking that a variant map has the required fields, no extras and valid types."""
    value_type = "schema_of_variant(field.value)"
    is_valid_field = case_when(
        [
            (is_in("field.key", PRIMARY_TEXT_FEATURES), f"{value_type} = 'STRING'"),
            (f"NOT {is_in('field.key', PRIMARY_NUMERIC_FEATURES)}", "false"),
            ("is_variant_null(field.value)", f"field.key = {text(OPTIONAL_FIELD)}"),
            (
                f"substring_index({value_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')",
                "true",
            ),
        ],
        is_decimal("string(field.value)"),
    )
    field_count_ok = f"size({entry}) - int(map_contains_key({entry}, {text(OPTIONAL_FIELD)})) = {len(PRIMARY_FEATURES) - 1}"
    return f"({entry} IS NOT NULL AND {field_count_ok} AND forall(map_entries({entry}), field -> {is_valid_field}))"


def _validate_requests(requests: DataFrame) -> DataFrame:
    allowed_keys = f"IF(route = {text(LABELLED_ROUTE)}, array('applicants', 'labels'), array('applicants'))"
    known_keys_only = f"size(array_except(map_keys(envelope), {allowed_keys})) = 0"
    envelope_ok = (
        f"applicant_count BETWEEN 1 AND {MAX_APPLICANTS} AND {known_keys_only}"
    )
    labels_ok = (
        "array_size(label_list) = applicant_count AND "
        f"forall(label_list, label -> schema_of_variant(label) RLIKE {text(_INTEGER_TYPE)})"
    )
    status = case_when(
        [
            ("envelope IS NULL", "'malformed'"),
            ("bad_applicants IS NULL", "'bad_envelope'"),
            ("bad_applicants > 0", "'bad_applicant'"),
            (
                "envelope['labels'] IS NULL OR is_variant_null(envelope['labels'])",
                "'accepted'",
            ),
            (labels_ok, "'accepted'"),
        ],
        "'bad_labels'",
    )
    # The parser ignores trailing content after the first JSON value. To detect it, wrap the body in an
    # array, followed by a sentinel that it cannot contain (its own hash).
    return requests.selectExpr(
        "request_id",
        "route",
        "try_cast(try_parse_json(concat('[', body, ',', xxhash64(body), ']')) AS array<variant>) AS parts",
        "array_size(parts) = 2 AND try_cast(get(parts, 1) AS bigint) = xxhash64(body) AS is_one_value",
        "IF(is_one_value, try_cast(get(parts, 0) AS map<string, variant>), NULL) AS envelope",
        "try_cast(envelope['applicants'] AS array<map<string, variant>>) AS entries",
        "try_cast(envelope['labels'] AS array<variant>) AS label_list",
        "array_size(entries) AS applicant_count",
        f"IF({envelope_ok}, size(filter(entries, entry -> NOT {_is_applicant('entry')})), NULL) AS bad_applicants",
        f"{status} AS status",
    )


def parse(requests: DataFrame, with_content: bool = True) -> DataFrame:
    """Return each request's ``route``, validation status and, if accepted, typed ``applicants`` and ``labels``."""
    content_exprs = [
        f"IF(status = 'accepted', try_cast(envelope[{text(key)}] AS array<{element_type}>), NULL) AS {key}"
        for key, element_type in (
            ("applicants", _APPLICANT_SCHEMA),
            ("labels", "bigint"),
        )
        if with_content
    ]
    # Keep the last value for duplicate keys, as most JSON parsers do.
    with session_settings(
        requests.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(
            _validate_requests(requests).selectExpr(
                *VALIDATION_COLUMNS, "route", *content_exprs
            )
        )


def applicants(parsed: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per applicant, matching labels by position."""
    return parsed.selectExpr(
        "request_id", "labels", "posexplode(applicants) AS (place, applicant)"
    ).selectExpr(
        "request_id",
        "place + 1 AS applicant_no",
        "applicant.*",
        "get(labels, place) AS loan_status",
        "labels IS NOT NULL AS is_reported",
    )


def get_rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return the requests that fail schema validation, with the first failed rule as ``reason``."""
    return (
        parsed.filter("status != 'accepted'")
        .select(*VALIDATION_COLUMNS)
        .withColumnRenamed("status", "reason")
    )
