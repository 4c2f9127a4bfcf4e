"""Detection of duplicate records and client IDs. Missing values compare as equal throughout."""

from pyspark.sql import DataFrame

from riskloom.columns import ID_COLUMN
from riskloom.functions.sql import array, to_columns, quote_identifier
from riskloom.functions.values import finite, non_empty, fill_missing_label


def count_record_occurrences(applicants: DataFrame) -> DataFrame:
    """Return one row per distinct record with its ``client_id``, number of ``copies`` and ``first_row_id``.

    The exact client ID and a 128-bit hash of the other columns are shuffled instead of the full
    record. A hash collision only causes a false duplicate between records with the same client ID.
    """
    payload_dtypes = {
        quote_identifier(name): dtype
        for name, dtype in applicants.dtypes
        if name not in ("row_id", ID_COLUMN)
    }
    numeric_columns = [
        name
        for name, dtype in payload_dtypes.items()
        if dtype in ("int", "float", "double")
    ]
    # Hashing skips nulls, so replace missing numbers with NaN and missing strings with an empty string.
    numeric_array = array(
        f"coalesce({finite(f'double({name})')}, double('nan'))"
        for name in numeric_columns
    )
    string_array = array(
        f"coalesce(string({name}), '')"
        for name in payload_dtypes
        if name not in numeric_columns
    )
    return (
        applicants.selectExpr(
            "row_id" if "row_id" in applicants.columns else "bigint(NULL) AS row_id",
            f"{non_empty(f'string({ID_COLUMN})') if ID_COLUMN in applicants.columns else 'NULL'} AS {ID_COLUMN}",
            f"{numeric_array} AS numbers",
            f"{string_array} AS texts",
        )
        .groupBy(
            ID_COLUMN,
            *to_columns(
                "xxhash64(1, numbers, texts) AS print_1",
                "xxhash64(2, texts, numbers) AS print_2",
            ),
        )
        .agg(*to_columns("count(*) AS copies", "min(row_id) AS first_row_id"))
    )


def summarize_duplicates(applicants: DataFrame) -> DataFrame:
    """Return one row of duplicate counts, excluding (``extra_*``) and including (``repeated_*``) first occurrences."""
    per_client = (
        count_record_occurrences(applicants)
        .groupBy(ID_COLUMN)
        .agg(
            *to_columns(
                "sum(copies) AS n",
                "count(*) AS records",
                "sum(IF(copies > 1, copies, 0)) AS repeated",
            )
        )
    )
    return per_client.selectExpr(
        "coalesce(sum(n - records), 0) AS extra_records",
        "coalesce(sum(repeated), 0) AS repeated_records",
        "coalesce(sum(n - 1), 0) AS extra_ids",
        "coalesce(sum(IF(n > 1, n, 0)), 0) AS repeated_ids",
    )


def find_duplicate_records(applicants: DataFrame) -> DataFrame:
    """Return one row per record that occurs at least twice."""
    duplicates = count_record_occurrences(applicants).filter("copies > 1")
    return duplicates.selectExpr("first_row_id", ID_COLUMN, "copies AS group_size")


def find_duplicate_client_ids(applicants: DataFrame) -> DataFrame:
    """Return client IDs found on multiple rows. One distinct record means exact duplicates; more mean a conflict."""
    return (
        count_record_occurrences(
            applicants.withColumn(ID_COLUMN, *to_columns(fill_missing_label(ID_COLUMN)))
        )
        .groupBy(ID_COLUMN)
        .agg(
            *to_columns(
                "sum(copies) AS row_count",
                f"try_divide(sum(copies), {applicants.count()}) AS row_share",
                "min(first_row_id) AS first_row_id",
                "count(*) AS distinct_records",
            )
        )
        .filter("row_count > 1")
    )
