"""Test parsing of raw requests and CSV lines. All inputs are synthetic, and many are deliberately malformed."""

import json

from riskframe.plans.ingest import ingest_card_files
from riskframe.sources.card_csv import parse_card_lines
from riskframe.sources.requests import parse_requests
from riskframe.sources.schemas import REQUEST_FIELDS
from riskframe.sources.workspace import create_local_dataframe
from tests.compare import read_reports

VALID_REQUEST = dict.fromkeys(REQUEST_FIELDS, 1.5)


def payload(**overrides) -> str:
    return json.dumps(VALID_REQUEST | overrides)


def make_csv_line(time_field: str = "1", label: str = "0") -> str:
    return ",".join([time_field, *["2.5"] * 29, label])


def parsed(spark, payloads):
    return parse_requests(
        create_local_dataframe(spark, [(text,) for text in payloads], "payload string")
    ).collect()


def test_requests_are_classified_by_first_validation_error(spark):
    missing_amount = {
        name: value for name, value in VALID_REQUEST.items() if name != "Amount"
    }
    cases = {
        None: [
            payload(),
            f" \n{payload()}\t",
            json.dumps({"body": payload(), "V1": "ignored"}),
            payload(V1="-1.5e3", V2="+.5", V3="7.", V4=10**30),
            payload(extra={"body": None, "deep": [1, {"V1": "x"}]}, note="x" * 20_000),
            json.dumps({"body": payload(body=None)}),
        ],
        "malformed": [
            *(
                None,
                "",
                " ",
                "null",
                "3",
                '"text"',
                f"[{payload()}]",
                payload()[:-1],
                payload().replace('"', "'"),
            ),
            *(
                payload() + " x",
                payload() + "]",
                payload() + payload(),
                f"{payload()},{payload()}",
            ),
            *(
                payload()[:-1] + ",}",
                payload(V1=float("nan")),
                payload().replace("1.5", "01.5", 1),
            ),
            *(
                json.dumps({"body": body})
                for body in (None, VALID_REQUEST, "", "[]", 5, payload()[:-1])
            ),
            payload(body=None),
        ],
        "missing_field": [
            "{}",
            json.dumps(missing_amount | {"amount": 1}),
            json.dumps(missing_amount | {"V1": "n/a"}),
            json.dumps(missing_amount | {"V1": "1;2"}),
            json.dumps(VALID_REQUEST | {"body": json.dumps(missing_amount)}),
        ],
        "bad_value": [
            *(
                payload(V7=value)
                for value in (
                    None,
                    True,
                    [1],
                    {},
                    "",
                    "NaN",
                    "Infinity",
                    "1,5",
                    "1d",
                    "0x10",
                    "1e999",
                )
            ),
            payload().replace("1.5", "1e999", 1),
        ],
    }
    expected = {text: error for error, texts in cases.items() for text in texts}
    assert {row.payload: row.error_type for row in parsed(spark, expected)} == expected


def test_only_non_empty_strings_are_entity_ids(spark):
    first, second = parsed(
        spark,
        [
            payload(
                V1="-1.5e3", Amount=0.1, device_id=" a#b ", ip_proxy=1, email_domain=""
            ),
            json.dumps(
                {
                    "body": payload(
                        device_id=["x"], ip_proxy="1", email_domain="\U0001f4e7.example"
                    )
                }
            ),
        ],
    )
    assert (first.v1, first.amount) == (-1500.0, 0.1)
    assert (first.device_id, first.ip_proxy, first.email_domain) == (
        " a#b ",
        None,
        None,
    )
    assert (second.device_id, second.ip_proxy, second.email_domain) == (
        None,
        "1",
        "\U0001f4e7.example",
    )


def test_card_lines_are_accepted_skipped_or_quarantined_with_a_reason(spark):
    accepted = {
        make_csv_line(): 1.0,
        make_csv_line(' " +1e2 " ', '"1"'): 100.0,
        make_csv_line("-.5", " 1 "): -0.5,
    }
    accepted |= {make_csv_line(""): None, make_csv_line('""'): None}
    lines_by_reason = {
        "blank": ["", "   "],
        "header": ['"Time","V1"', "Time", "﻿Time,V1"],
        "field_count": [
            make_csv_line()[:-2],
            make_csv_line() + ",",
            make_csv_line() + make_csv_line(),
            make_csv_line("1,5"),
            "Timer",
        ],
        "bad_number": [
            make_csv_line(value)
            for value in (
                "NaN",
                "Infinity",
                "1e999",
                "1d",
                '"1,5"',
                "1 5",
                "#ERR",
                '""1""',
            )
        ],
        "bad_label": [make_csv_line(label=value) for value in ("", "2", "yes", "1.0")],
    }
    expected = {
        line: reason for reason, lines in lines_by_reason.items() for line in lines
    }
    lines_df = create_local_dataframe(
        spark, [(line,) for line in (*accepted, *expected)], "line_text string"
    )
    rows = parse_card_lines(lines_df).collect()
    assert {
        row.line_text: row.time_s for row in rows if row.outcome == "accepted"
    } == accepted
    assert {
        row.line_text: row.reason for row in rows if row.outcome != "accepted"
    } == expected
    assert {row.reason for row in rows if row.outcome == "skipped"} == {
        "blank",
        "header",
    }


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "monday.csv").write_text(
        "\n".join(
            ['"Time","V1"', make_csv_line(), make_csv_line(), make_csv_line("oops")]
        )
    )
    assert ingest_card_files(spark, str(input_dir), output_dir).count() == 2

    (input_dir / "tuesday.csv").write_bytes(f"{make_csv_line('9')}\r\n".encode())
    assert sorted(
        row.time_s
        for row in ingest_card_files(spark, str(input_dir), output_dir).collect()
    ) == [1.0, 1.0, 9.0]
    (bad_record,) = spark.read.parquet(f"{output_dir}/quarantine").collect()
    assert (
        bad_record.file_name.rpartition("/")[2],
        bad_record.line_text,
        bad_record.reason,
    ) == ("monday.csv", make_csv_line("oops"), "bad_number")
    assert (
        read_reports(output_dir, "ingest")[0].items()
        >= {"accepted": 2, "skipped": 1, "quarantined": 1}.items()
    )
