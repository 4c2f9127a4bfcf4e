"""Read and parse uploaded portfolio CSV files, each with its own header.

Uploads are represented as a table of lines (``upload_id``, ``line_no``, ``line``). Each line is parsed
within its partition against its file's header, so even a single large upload is processed in parallel.
Quoting follows RFC 4180 with one record per line.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import (
    FORBIDDEN_COLUMNS,
    PRIMARY_FEATURES,
    PRIMARY_TEXT_FEATURES,
    TARGET_COLUMN,
)
from riskloom.errors import InputError
from riskloom.functions.csv_lines import (
    split_fields,
    unquote_field,
    strip_carriage_return,
)
from riskloom.functions.sql import array, to_columns, case_when, to_named_columns, text
from riskloom.functions.values import finite, non_empty, parse_decimal
from riskloom.operators.joins import Lookup, join_lookup
from riskloom.sources import files
from riskloom.sources.tables import read_numbered_lines, create_local_table
from riskloom.sources.workspace import materialize_with_metrics

READ_COLUMNS = (*PRIMARY_FEATURES, TARGET_COLUMN)
SUFFIXES = (".csv", ".CSV", ".csv.gz", ".csv.bz2")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV files as lines, representing an empty file as one empty line.

    ``upload_id`` is a hash of ``file_name`` and the content, so a redelivered file keeps its ID, while
    different content under a reused name gets a new one.
    """
    if not files.exists(spark, folder):
        raise InputError(f"input not found: {folder}")
    raw_lines = read_numbered_lines(
        spark.read.text(
            folder, lineSep="\n", pathGlobFilter=f"*{{{','.join(SUFFIXES)}}}"
        )
    )
    lines = raw_lines.selectExpr(
        "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS file_name",
        "*",
    )
    file_names = [
        (name,) for name in files.list_names(spark, folder) if name.endswith(SUFFIXES)
    ]
    empty_files = create_local_table(spark, file_names, "file_name string").subtract(
        lines.select("file_name").distinct()
    )
    lines = lines.unionByName(
        empty_files.selectExpr(
            "file_name", "file_name AS path", "1L AS line_no", "'' AS line"
        )
    )
    upload_id = "shiftrightunsigned(xxhash64(max(file_name), bit_xor(xxhash64(line_no, line))), 1) AS upload_id"
    uploads = lines.groupBy("path").agg(*to_columns(upload_id))
    return join_lookup(lines, uploads, ["path"]).select(
        "upload_id", "line_no", "line", "file_name"
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return one row per upload with its header ``names``, schema mismatches and ``data_lines`` count."""
    primary = array(map(text, PRIMARY_FEATURES))
    forbidden = array(map(text, FORBIDDEN_COLUMNS))
    file_key = [
        column for column in ("upload_id", "file_name") if column in lines.columns
    ]
    return (
        lines.withColumns(to_named_columns(line=strip_carriage_return("line")))
        .groupBy(*file_key)
        .agg(
            *to_columns(
                "min(line_no) AS header_no",
                "min_by(line, line_no) AS top",
                "count_if(line != '') AS filled",
            )
        )
        .selectExpr(
            *file_key,
            "header_no",
            "filled - int(top != '') AS data_lines",
            f"IF(startswith(top, {text(BYTE_ORDER_MARK)}), substr(top, 2), top) AS header",
            f"IF(header = '', NULL, {split_fields('header')}) AS fields",
            f"coalesce(transform(fields, field -> {unquote_field('field')}), array()) AS names",
            "sort_array(names) AS sorted",
            "array_distinct(filter(sorted, (name, i) -> name = get(sorted, i + 1))) AS duplicate_columns",
            f"sort_array(array_except({primary}, names)) AS missing_columns",
            f"array_intersect(sorted, {forbidden}) AS forbidden_columns",
            f"array_except(sorted, concat({primary}, {forbidden})) AS extra_columns",
        )
        .drop("header", "fields", "sorted")
    )


def validate_headers_strict(lines: DataFrame) -> DataFrame:
    """Validate each upload against the strict scoring rules, which also reject forbidden columns but allow extras."""
    column_checks = (
        (f"size({violation}_columns) > 0", text(violation))
        for violation in ("duplicate", "missing", "forbidden")
    )
    status = case_when([("data_lines = 0", "'empty'"), *column_checks], "'accepted'")
    return (
        parse_headers(lines)
        .drop("header_no", "names")
        .withColumns(to_named_columns(status=status))
    )


@dataclass(frozen=True)
class ParsedUploads:
    """The result of parsing uploads: typed rows, malformed lines and rejected files.

    ``applicants`` has the primary columns, ``loan_status`` and ``is_reported``, which indicates whether the
    file has a label column. ``uploads`` lists every file, with a ``reason`` if it was rejected.
    """

    applicants: DataFrame
    row_count: int
    malformed_lines: DataFrame
    uploads: DataFrame

    def ledgers(self) -> dict[str, DataFrame]:
        """Return audit tables of accepted uploads, rejected uploads and malformed lines."""
        accepted = self.uploads.filter("reason IS NULL").drop(
            "reason", "duplicate_columns", "missing_columns"
        )
        return {
            "accepted_uploads": accepted,
            "refused_uploads": self.uploads.filter("reason IS NOT NULL"),
            "malformed_lines": self.malformed_lines,
        }


def parse(lines: DataFrame) -> ParsedUploads:
    """Parse all lines once. Unparseable numbers and empty fields become null; empty lines are skipped."""
    rejection_reason = case_when(
        [
            ("size(names) + data_lines = 0", "'empty_file'"),
            ("size(duplicate_columns) > 0", "'doubled_columns'"),
            ("size(missing_columns) > 0", "'absent_columns'"),
        ]
    )
    column_indices = array(
        f"int(array_position(names, {text(column)})) - 1" for column in READ_COLUMNS
    )
    header_lookup = Lookup.of(
        parse_headers(lines)
        .withColumns(
            to_named_columns(
                reason=rejection_reason, width="size(names)", places=column_indices
            )
        )
        .drop("names", "forbidden_columns", "extra_columns")
    )
    line_error = case_when(
        [
            ("fields IS NULL", "'broken_quoting'"),
            ("size(fields) != width", "'wrong_field_count'"),
        ]
    )
    text_values = (
        f"transform(places, place -> {non_empty(unquote_field('get(fields, place)'))})"
    )
    numeric_values = f"transform(transform(texts, cell -> {parse_decimal('cell')}), value -> {finite('value')})"
    accepted = header_lookup.rows.filter("reason IS NULL").select(
        "upload_id", "header_no", "width", "places"
    )
    typed = (
        replace(header_lookup, rows=accepted)
        .joined_to(lines.select("upload_id", "line_no", "line"), ["upload_id"], "inner")
        .withColumns(to_named_columns(line=strip_carriage_return("line")))
        .filter("line_no != header_no AND line != ''")
        .selectExpr(
            "*",
            f"{split_fields('line')} AS fields",
            f"{text_values} AS texts",
            f"{numeric_values} AS numbers",
        )
        .selectExpr(
            "upload_id",
            "line_no",
            f"{line_error} AS reason",
            "IF(reason IS NULL, NULL, line) AS line",
            f"places[{READ_COLUMNS.index(TARGET_COLUMN)}] >= 0 AS is_reported",
            *(
                f"{'texts' if c in PRIMARY_TEXT_FEATURES else 'numbers'}[{i}] AS {c}"
                for i, c in enumerate(READ_COLUMNS)
            ),
        )
    )
    parsed, metrics = materialize_with_metrics(
        typed, "count_if(reason IS NULL) AS kept"
    )
    return ParsedUploads(
        applicants=parsed.filter("reason IS NULL").select(
            "upload_id", "line_no", *READ_COLUMNS, "is_reported"
        ),
        row_count=metrics["kept"],
        malformed_lines=parsed.filter("reason IS NOT NULL").select(
            "upload_id", "line_no", "reason", "line"
        ),
        uploads=header_lookup.rows.drop("header_no", "width", "places"),
    )
