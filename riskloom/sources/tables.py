"""Read applicant tables from Parquet or CSV, and write result tables."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.columns import NUMERIC_FEATURES, TARGET_COLUMN
from riskloom.concurrency import run_concurrently
from riskloom.errors import ArtifactError, InputError
from riskloom.functions.csv_lines import split_fields, unquote_field
from riskloom.functions.sql import to_columns, case_when
from riskloom.functions.values import parse_decimal
from riskloom.operators.joins import join_lookup
from riskloom.sources import files
from riskloom.sources.workspace import materialize

LINES_PER_CHUNK = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled applicant history."""
    return read_table(spark, data_dir, "loan_applicants")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current applications, including amendments and redeliveries."""
    return read_table(spark, data_dir, "application_feed")


def read_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the probabilities predicted by external models for backtesting."""
    return read_table(spark, data_dir, "backtest_scores")


def detect_format(spark: SparkSession, path: str) -> str:
    """Return ``parquet`` or ``csv`` based on the extension of a file, or of a folder's first data file."""
    if not files.exists(spark, path):
        raise InputError(f"input not found: {path}")
    name = (files.first_file_name(spark, path) or "").lower()
    if name.endswith(".parquet"):
        return "parquet"
    if name.endswith((".csv", ".csv.gz", ".csv.bz2")):
        return "csv"
    raise InputError(f"unsupported format, expected CSV or Parquet: {path}")


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV or Parquet file or folder, preserving the source column names."""
    if detect_format(spark, path) == "csv":
        return _read_csv(spark, path)
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        raise InputError(
            f"doubled columns: {error.getMessageParameters()['columnName']}"
        ) from error


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV, raising on malformed records and converting unparseable numbers to null.

    Duplicate column names are preserved so that they can be reported.
    """
    header = spark.read.csv(path, escape='"').first()
    if header is None:
        raise InputError(f"no header line in {path}")
    names = [name or "" for name in header]
    # Spark renames duplicate and blank columns, which would make every file fail the header check.
    has_renamed_columns = len({name.lower() for name in names if name}) < len(names)
    is_irregular_line = f"value != '' AND array_size({split_fields('value')}) IS DISTINCT FROM {len(names)}"
    if spark.read.text(path).where(is_irregular_line).isEmpty():
        raw = spark.read.csv(
            path, header=True, escape='"', enforceSchema=has_renamed_columns
        )
    else:
        # Spark's multiLine CSV reader cannot split files, so it would read each one in a single task.
        lines = _read_record_lines(spark, path)
        _check_records(lines, len(names))
        raw = _assemble_records(lines, len(names))

    def build_cast_expr(name, column):
        if name in NUMERIC_FEATURES or name == "pd":
            return parse_decimal(column)
        if name == TARGET_COLUMN:
            return f"IF({parse_decimal(column)} % 1 = 0, try_cast({parse_decimal(column)} AS int), NULL)"
        return f"try_cast({column} AS bigint)" if name == "row_id" else column

    temp_columns = [f"cell_{position}" for position in range(len(names))]
    return (
        raw.toDF(*temp_columns)
        .selectExpr(*map(build_cast_expr, names, temp_columns))
        .toDF(*names)
    )


def _read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV ``line`` with its ``ending`` and its record's first line number, as ``record``.

    A line with an odd number of quotes opens or closes a multiline field. Empty lines between records are dropped.
    """
    # By default Spark splits on any line ending and discards it, but line endings inside quotes are data.
    separator = _detect_line_separator(spark, path)
    terminated_lines = F.regexp_extract_all(
        F.concat("value", F.lit(separator)), F.lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0
    )
    text_files = spark.read.text(path, lineSep=separator).select(
        "_metadata", F.explode(terminated_lines).alias("value")
    )
    lines = read_numbered_lines(text_files).selectExpr(
        "path",
        "line_no",
        f"line_no DIV {LINES_PER_CHUNK} AS stretch",
        r"btrim(line, '\r\n') AS line",
        r"IF(endswith(line, '\r\n'), '\r\n', right(line, 1)) AS ending",
        """regexp_count(line, '"') AS quotes""",
    )
    lines = (
        _with_running_total(lines, "sum", "quotes")
        .selectExpr(
            "* EXCEPT (before, within)", "int((before + within) % 2) AS ends_inside"
        )
        .selectExpr("*", "(ends_inside + quotes) % 2 AS starts_inside")
        .where("line != '' OR starts_inside = 1")
    )
    with_record_start = _with_running_total(
        lines, "max", "IF(starts_inside = 0, line_no, 0)"
    )
    return materialize(
        with_record_start.selectExpr(
            "* EXCEPT (before, within)", "greatest(before, within) AS record"
        )
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return CR if the first line ends in a bare carriage return, otherwise LF."""
    first_line = spark.read.text(path).first().value
    # Skip longer lines while probing, or a file without line feeds would be loaded as a single line.
    reader = spark.read.option(
        "mapreduce.input.linerecordreader.line.maxlength", len(first_line.encode()) + 8
    )
    probe_row = reader.text(path, lineSep="\n").first()
    return (
        "\n" if probe_row and probe_row.value.removesuffix("\r") == first_line else "\r"
    )


def _with_running_total(lines: DataFrame, agg_func: str, value: str) -> DataFrame:
    """Add a per-file running aggregate in two parts.

    ``before`` covers all preceding chunks, and ``within`` covers the current chunk through the current line.
    """
    prior_chunks_window = "OVER (PARTITION BY path ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    chunk_window = (
        "OVER (PARTITION BY path, stretch ORDER BY line_no ROWS UNBOUNDED PRECEDING)"
    )
    chunk_totals = lines.groupBy("path", "stretch").agg(
        *to_columns(f"{agg_func}({value}) AS own")
    )
    offsets = chunk_totals.selectExpr(
        "path",
        "stretch",
        f"coalesce({agg_func}(own) {prior_chunks_window}, 0) AS before",
    )
    return join_lookup(lines, offsets, ["path", "stretch"]).selectExpr(
        "*", f"{agg_func}({value}) {chunk_window} AS within"
    )


def _check_records(lines: DataFrame, num_columns: int) -> None:
    """Refuse CSV records with broken quoting or another number of fields."""
    # Balance the quotes on each line so it can be validated independently, then sum the delimiters per record.
    # This prevents an unclosed quote from collecting the rest of the file into a single row.
    balanced = lines.selectExpr(
        "*",
        """concat(repeat('"', starts_inside), line, repeat('"', ends_inside)) AS closed""",
    )
    comma_counts = balanced.selectExpr(
        "path",
        "record",
        "ends_inside",
        f"array_size({split_fields('closed')}) - 1 AS commas",
    )
    error_cases = [
        ("count(commas) < count(*) OR min(ends_inside) = 1", "'broken quoting'"),
        (
            f"sum(commas) + 1 != {num_columns}",
            f"concat(sum(commas) + 1, ' fields instead of {num_columns}')",
        ),
    ]
    records = comma_counts.groupBy("path", "record").agg(
        *to_columns(f"{case_when(error_cases)} AS flaw")
    )
    if malformed := records.where("flaw IS NOT NULL").orderBy("path", "record").first():
        raise InputError(
            f"line {malformed.record} of {malformed.path} has {malformed.flaw}"
        )


def _assemble_records(lines: DataFrame, num_columns: int) -> DataFrame:
    """Assemble validated lines into rows in file order, dropping the headers, which must match across files.

    Empty fields become null. Inside quoted fields, the file's own line ending is normalized to LF.
    """
    parts = F.expr(
        "sort_array(collect_list(struct(line_no, line || ending AS text, ending))) AS parts"
    )
    grouped = lines.groupBy("path", "record").agg(parts)
    record_text = r"btrim(array_join(parts.text, ''), '\r\n') AS text"
    records = materialize(
        grouped.selectExpr(
            "path", "record", record_text, "element_at(parts, -1).ending AS ending"
        )
    )
    headers = records.groupBy("path").agg(
        *to_columns("min(record) AS header", "min_by(ending, record) AS line_end")
    )
    cells = (
        f"transform({split_fields('text')}, cell -> {unquote_field('cell')}) AS cells"
    )
    parsed = (
        join_lookup(records, headers, ["path"])
        .withColumn("text", F.expr(r"replace(text, line_end, '\n')"))
        .selectExpr("path", "record", "record = header AS is_header", cells)
    )
    distinct_headers = (
        parsed.where("is_header")
        .groupBy(F.lower(F.to_json("cells")))
        .agg(F.min("path").alias("path"))
    )
    if len(examples := distinct_headers.orderBy("path").take(2)) > 1:
        raise InputError(
            f"{examples[0].path} and {examples[1].path} have different headers"
        )
    ordered = parsed.where("NOT is_header").orderBy("path", "record")
    return ordered.selectExpr(
        *(f"nullif(cells[{position}], '')" for position in range(num_columns))
    )


def read_numbered_lines(text_files: DataFrame) -> DataFrame:
    """Return the lines of text files as ``path``, 1-based ``line_no`` and ``line``.

    Large files are read in blocks. Line numbers are derived from per-block line counts to avoid sorting a file.
    """
    lines = materialize(
        text_files.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS read_order",
            "value AS line",
        )
    )
    preceding_line_count = "sum(size) OVER (PARTITION BY path ORDER BY block) - size"
    offsets = (
        lines.groupBy("path", "block")
        .agg(*to_columns("count(*) AS size", "min(read_order) AS first_read"))
        .selectExpr(
            "path", "block", f"{preceding_line_count} - first_read + 1 AS shift"
        )
    )
    return join_lookup(lines, offsets, ["path", "block"]).selectExpr(
        "path", "read_order + shift AS line_no", "line"
    )


def with_row_ids(frame: DataFrame) -> DataFrame:
    """Add ``row_id`` if it is missing, materializing the result so that recomputation cannot change the IDs."""
    if "row_id" in frame.columns:
        return frame
    return materialize(frame.selectExpr("monotonically_increasing_id() AS row_id", "*"))


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small local relation of settings or fitted values that can be read without a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def store(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store_all(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables concurrently, each to a subfolder named after it."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(store, frame, f"{folder}/{name}") for name, frame in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def build_and_store_all(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and write tables concurrently. Use instead of ``store_all`` when building them triggers Spark jobs."""

    def build_and_store(name):
        return store(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, [partial(build_and_store, name) for name in builders]
            ),
        )
    )


def append_new(frame: DataFrame, path: str, key_columns: list[str]) -> DataFrame:
    """Append only rows with new keys, making reruns idempotent, and return the full table."""
    spark = frame.sparkSession
    reader = spark.read.schema(frame.schema)
    if files.exists(spark, path):
        frame = frame.join(
            reader.parquet(path).select(*key_columns), key_columns, "left_anti"
        ).select(*frame.columns)
    frame.write.mode("append").parquet(path)
    return reader.parquet(path)


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[dict]:
    """Collect a table of model parameters to the driver, raising ``ArtifactError`` if it exceeds ``max_rows``."""
    arrow_table = frame.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ArtifactError(f"a model cannot hold more than {max_rows:,} {description}")
    return arrow_table.to_pylist()


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition an input with fewer files than cores so that expensive per-row work uses every core."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    # Count in the JVM to avoid transferring every file name of a large table to Python.
    return (
        frame.repartition(parallelism)
        if 0 < len(frame._jdf.inputFiles()) < parallelism
        else frame
    )
