"""Tests for scoring tables, uploads and requests. All malformed files and request bodies are synthetic."""

import csv
import json

import pytest

from riskloom.columns import OUTPUT_COLUMNS, PRIMARY_FEATURES
from riskloom.errors import ArtifactError, InputError
from riskloom.models.calibrators import IsotonicCurve
from riskloom.models.credit_model import CreditModel
from riskloom.plans import scoring
from riskloom.sources import requests, uploads
from riskloom.sources.tables import read_dataset, create_local_table
from riskloom.sources.workspace import session_settings
from riskloom.sources.workspace import session_settings
from tests.support import (
    APPLICATION,
    NAN,
    collect_by_key,
    column,
    make_history,
    read_json_lines,
    get_physical_plan,
)

CSV_HEADER = ",".join(PRIMARY_FEATURES)


def make_csv_line(columns=PRIMARY_FEATURES, **overrides):
    return ",".join(str((APPLICATION | overrides)[name]) for name in columns)


def make_upload_lines_df(spark, *files):
    rows = [
        (upload_id, 10 * i, line)
        for upload_id, lines in enumerate(files, 1)
        for i, line in enumerate(lines)
    ]
    return create_local_table(
        spark, rows[::-1], "upload_id bigint, line_no bigint, line string"
    )


def make_request_body(*overrides, **envelope):
    return json.dumps(
        {"applicants": [APPLICATION | override for override in overrides], **envelope}
    )


def make_requests_df(spark, *bodies, route="monitoring_analyze"):
    rows = [(request_id, route, body) for request_id, body in enumerate(bodies)]
    return create_local_table(
        spark, rows, "request_id bigint, route string, body string"
    )


def test_scoring_runs_in_single_pass_without_shuffle(frozen, feed):
    plan = get_physical_plan(frozen.score(feed, ["portfolio_id"]))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "submitted_at" not in plan


def test_scoring_writes_raw_inputs_with_predictions_and_model_metadata(
    spark, frozen, tmp_path
):
    applications_df = make_history(
        spark, {"person_age": 144.0}, {"person_age": None}
    ).selectExpr("row_id", *PRIMARY_FEATURES[::-1], "'web' AS `sales.channel`")
    first, second = (
        scoring.run_scoring(applications_df, frozen, str(tmp_path))
        .orderBy("row_id")
        .collect()
    )
    assert (first.person_age, first["sales.channel"], first.pd) == (
        144,
        "web",
        second.pd,
    )
    assert [first[name] for name in scoring.MODEL_METADATA_COLUMNS] == [
        frozen.version,
        "isotonic",
        "frozen",
    ]
    assert json.loads((tmp_path / "summary.json").read_text())["ignored_columns"] == [
        "sales.channel"
    ]


@pytest.mark.parametrize(
    ("spoil", "refusal"),
    [
        (lambda df: df.limit(0), "no applications"),
        (lambda df: df.drop("loan_amnt"), "absent columns: loan_amnt"),
        (lambda df: df.select("*", "loan_amnt"), "doubled columns: loan_amnt"),
        (
            lambda df: df.selectExpr("*", "0 AS loan_status"),
            "forbidden columns: loan_status",
        ),
        (
            lambda df: df.selectExpr("*", "'A' AS loan_grade"),
            "forbidden columns: loan_grade",
        ),
        (lambda df: df.selectExpr("*", "1 AS channel"), "unexpected columns: channel"),
    ],
)
def test_scoring_rejects_invalid_tables(frozen, feed, tmp_path, spoil, refusal):
    with pytest.raises(InputError, match=refusal):
        scoring.run_scoring(spoil(feed), frozen, str(tmp_path), allow_extras=False)
    assert not list(tmp_path.iterdir())


def test_missing_or_malformed_model_raises_artifact_error(spark, tmp_path):
    with pytest.raises(ArtifactError, match="absent"):
        CreditModel.from_tables(spark, str(tmp_path))
    for calibrated in ((0.5, 0.4), (0.1, NAN)):
        with pytest.raises(ArtifactError, match="malformed"):
            IsotonicCurve((0.1, 0.2), calibrated)


def test_numeric_fields_parse_only_finite_decimals(spark):
    cases = {"+7": 7, ".35": 0.35, "4.8e4": 48_000, " 5. ": 5, '"12"': 12}
    cases |= dict.fromkeys(
        ['"61,500"', "41%", "NaN", "Infinity", "1e999", "1f", "0x1p3", "\t3", ""]
    )
    parsed = uploads.parse(
        make_upload_lines_df(
            spark, [CSV_HEADER, *(make_csv_line(person_income=text) for text in cases)]
        )
    )
    assert column(parsed.applicants, "person_income", "line_no") == list(cases.values())


def test_parses_quoted_fields_and_reports_malformed_lines(spark):
    note = 'a "long", note; ' * 20_000
    valid_fields = {
        '"a,b"': "a,b",
        '"say ""hi"""': 'say "hi"',
        '""': None,
        " NULL ": " NULL ",
        "back\\": "back\\",
    }
    valid_fields['"' + note.replace('"', '""') + '"'] = note
    malformed_fields = ['"open', 'in"side', '"closed"late', ' "padded"', "one,more"]
    lines = ["\N{BYTE ORDER MARK}" + CSV_HEADER + "\r", "", "\r"]
    lines += [
        make_csv_line(loan_intent=field) + "\r"
        for field in [*valid_fields, *malformed_fields]
    ]
    parsed = uploads.parse(make_upload_lines_df(spark, lines))
    assert column(parsed.applicants, "loan_intent", "line_no") == list(
        valid_fields.values()
    )
    assert column(parsed.malformed_lines, "reason", "line_no") == [
        "broken_quoting"
    ] * 4 + ["wrong_field_count"]


def test_lenient_and_strict_header_validation(spark):
    cases = {
        f"{CSV_HEADER},channel,": (None, "accepted"),
        f"{CSV_HEADER},loan_status": (None, "forbidden"),
        f'{CSV_HEADER},x,"x"': ("doubled_columns", "duplicate"),
        CSV_HEADER.replace("person_age", "Person_Age"): ("absent_columns", "missing"),
        CSV_HEADER.replace(",", ";"): ("absent_columns", "missing"),
        f'"{CSV_HEADER}': ("absent_columns", "missing"),
        "": ("absent_columns", "missing"),
    }
    lines_df = make_upload_lines_df(
        spark, *([header, "x"] for header in cases), [CSV_HEADER, "\r"]
    )
    reasons = column(uploads.parse(lines_df).uploads, "reason", "upload_id")
    statuses = column(uploads.validate_headers_strict(lines_df), "status", "upload_id")
    assert list(zip(reasons, statuses)) == [*cases.values(), (None, "empty")]


def test_ingest_uses_per_file_headers_and_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for file_name, columns in (
        ("a.csv", PRIMARY_FEATURES),
        ("b.csv", PRIMARY_FEATURES[::-1]),
    ):
        lines = [
            ",".join(columns),
            *(make_csv_line(columns, loan_amnt=line_no) for line_no in range(2, 200)),
            "short",
        ]
        (input_dir / file_name).write_text("\r\n".join(lines), encoding="utf-8-sig")
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
            ingested_df = scoring.run_upload_ingest(
                uploads.read_folder(spark, str(input_dir)), f"{tmp_path}/out"
            )
    rows = collect_by_key(ingested_df, "upload_id", "line_no")
    assert len(rows) == 2 * 198
    assert all(row.loan_amnt == row.line_no for row in rows.values())
    assert spark.read.parquet(f"{tmp_path}/out/malformed_lines").count() == 2


def test_ingest_accepts_reused_file_name_with_new_content_and_rejects_empty_file(
    spark, tmp_path
):
    for dir_name, amounts in (
        ("monday", range(3)),
        ("friday", range(10, 15)),
        ("again", range(10, 15)),
    ):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "empty.csv").touch()
        lines = [CSV_HEADER, *(make_csv_line(loan_amnt=amount) for amount in amounts)]
        (tmp_path / dir_name / "my book+1.csv").write_text("\n".join(lines))
        ingested_df = scoring.run_upload_ingest(
            uploads.read_folder(spark, str(tmp_path / dir_name)), f"{tmp_path}/out"
        )
    assert column(ingested_df, "loan_amnt", "loan_amnt") == [
        0,
        1,
        2,
        10,
        11,
        12,
        13,
        14,
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/refused_uploads").select(
        "file_name", "reason"
    )
    assert rejected_df.collect() == [("empty.csv", "empty_file")]


@pytest.mark.parametrize(
    ("line", "flaw"),
    [
        ("garbage", "1 fields instead of 18"),
        (make_csv_line(person_income="61,500"), "19 fields instead of 18"),
        (make_csv_line(loan_intent='"two\nlines",more'), "19 fields instead of 18"),
        (make_csv_line(past_delinquencies='"open'), "broken quoting"),
        (make_csv_line(loan_intent='"a"b'), "broken quoting"),
    ],
)
def test_rejects_csv_with_malformed_record(spark, tmp_path, line, flaw):
    (tmp_path / "feed.csv").write_text(
        "\n".join([CSV_HEADER, make_csv_line(), line, make_csv_line()])
    )
    with pytest.raises(InputError, match=f"line 3 of .*feed.csv has {flaw}"):
        read_dataset(spark, f"{tmp_path}/feed.csv")


def test_quoted_newline_does_not_split_record(spark, frozen, tmp_path):
    lines = [
        CSV_HEADER,
        make_csv_line(loan_intent='"roof,\n\n""urgent""\nrepair"'),
        "",
        make_csv_line(),
    ]
    (tmp_path / "feed.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    scored_df = scoring.run_scoring(
        read_dataset(spark, f"{tmp_path}/feed.csv"), frozen, f"{tmp_path}/out"
    )
    assert column(scored_df, "loan_intent", "loan_intent") == [
        "EDUCATION",
        'roof,\n\n"urgent"\nrepair',
    ]


def test_multiline_csv_is_split_across_partitions(spark, tmp_path):
    notes = [f'roof {n},\n\n"urgent"' for n in range(9_000)]
    notes[4_000] = "a long note\n" * 25_000
    with (tmp_path / "feed.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("row_id", "note"), *enumerate(notes)])
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partition_conf):
        rows = (
            read_dataset(spark, f"{tmp_path}/feed.csv")
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert [(row.row_id, row.note) for row in rows] == list(enumerate(notes))
    partition_ids = [row.task for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 2


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_only_file_line_separator_is_normalized_in_quoted_fields(
    spark, tmp_path, line_end
):
    note = "a\nb\r\nc\rd"
    (tmp_path / "feed.csv").write_text(
        line_end.join(["x,y,z", f'"{note}",,""', " e ,f,g"]), newline=""
    )
    rows = read_dataset(spark, f"{tmp_path}/feed.csv").collect()
    assert rows == [(note.replace(line_end, "\n"), None, None), (" e ", "f", "g")]


def test_multiline_csv_files_require_matching_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n1,"two\nlines"\n')
    (tmp_path / "b.csv").write_text('\n"x",Y\n2,one\n')
    assert read_dataset(spark, str(tmp_path)).collect() == [
        ("1", "two\nlines"),
        ("2", "one"),
    ]
    (tmp_path / "c.csv").write_text("y,x\none,3\n")
    with pytest.raises(InputError, match="c.csv have different headers"):
        read_dataset(spark, str(tmp_path))


def test_scored_csv_preserves_values_regardless_of_column_order(
    spark, frozen, tmp_path
):
    columns = ("loan_status", *PRIMARY_FEATURES[::-1])
    intent = '" a, ""b"" "'
    standard_line = make_csv_line(loan_intent=intent)
    reordered_line = make_csv_line(columns, loan_intent=intent, loan_status=1)
    lines_df = make_upload_lines_df(
        spark,
        [CSV_HEADER, standard_line],
        [",".join(columns), reordered_line],
        ["x", "y"],
    )
    scoring.run_upload_scoring(lines_df, frozen, str(tmp_path))
    first, second = (
        list(csv.DictReader(path.read_text().splitlines()))
        for path in tmp_path.glob("scored/*/*.csv")
    )
    assert first[0]["loan_intent"] == ' a, "b" '
    assert [first[0][name] for name in PRIMARY_FEATURES + OUTPUT_COLUMNS] == [
        second[0][name] for name in PRIMARY_FEATURES + OUTPUT_COLUMNS
    ]
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/refused_uploads"), "upload_id"
    )[3].missing_columns == sorted(PRIMARY_FEATURES)


def test_request_status_reflects_first_failed_validation_rule(spark):
    valid_body = make_request_body({})
    cases = {
        "malformed": [
            *(None, "", "null", "[]", valid_body[:-1]),
            *(valid_body + suffix for suffix in ("x", valid_body, ",1]")),
            make_request_body({"other_debt": NAN}),
        ],
        "bad_envelope": [
            "{}",
            '{"applicants": {}}',
            '{"applicants": "[1]"}',
            make_request_body(),
            make_request_body({}, more=1),
            make_request_body(*[{}] * 1001),
        ],
        "bad_applicant": [
            '{"applicants": [1, null, [], "x", {}]}',
            *(
                make_request_body({"person_age": value})
                for value in (None, True, "thirty", "NaN", "", [30])
            ),
            make_request_body({"loan_intent": 5}),
            make_request_body({"gender": "Male"}),
            valid_body.replace("person_age", "Person_Age"),
        ],
        "bad_labels": [
            make_request_body({}, labels=labels)
            for labels in ([], [0, 1], [None], [1.0], [True], ["1"], 1)
        ],
        "accepted": [
            f" \n{valid_body}\n",
            valid_body.replace('"person_emp_length": 5.0,', ""),
            valid_body.replace(
                '"person_age"', '"person_age": null, "p\\u0065rson_age"'
            ),
            make_request_body(
                {"person_emp_length": None, "person_age": "4.1e1", "loan_intent": ""},
                labels=None,
            ),
            make_request_body({"person_age": -5}, labels=[7]),
            make_request_body(*[{}] * 1000),
        ],
    }
    bodies = [body for case_bodies in cases.values() for body in case_bodies]
    results = sorted(
        requests.parse(make_requests_df(spark, *bodies), with_content=False).collect()
    )
    assert [row.status for row in results] == [
        status for status, case_bodies in cases.items() for _ in case_bodies
    ]
    assert results[bodies.index(cases["bad_applicant"][0])][2:4] == (5, 5)
    assert results[bodies.index(make_request_body())][2:4] == (0, None)
    wrong_route_df = make_requests_df(
        spark, make_request_body({}, labels=None), route="predict_batch"
    )
    assert requests.parse(wrong_route_df).first().status == "bad_envelope"


def test_responses_preserve_applicant_order(spark, frozen, tmp_path):
    overrides = [{"loan_to_income_ratio": ratio} for ratio in (0.9, 0.05, 0.3)]
    requests_df = make_requests_df(
        spark, make_request_body(*overrides, labels=[1, 0, 2]), "{"
    )
    scored_df = scoring.run_request_scoring(requests_df, frozen, str(tmp_path))
    assert column(scored_df, "loan_status", "applicant_no") == [1, 0, 2]
    [response] = read_json_lines(tmp_path / "responses")
    assert response["count"] == 3
    assert [entry["pd"] for entry in response["predictions"]] == column(
        frozen.score(make_history(spark, *overrides)), "pd"
    )
    assert spark.read.parquet(f"{tmp_path}/refused_requests").first()[:2] == (
        1,
        "malformed",
    )
