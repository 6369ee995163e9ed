"""Test column expressions, using the Python standard library as a reference."""

from __future__ import annotations

import base64
from datetime import datetime, time, timedelta
from decimal import Decimal

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tests.support import csv_text, make_df, parse_csv
from tradeloom.functions import csv, dates, ids, json, numbers

few_examples = settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
cells = st.text(alphabet='a ,"\r\n\\#é🚚', max_size=6)


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def split_body(body):
    return transform(csv.split_records(body), csv.cells)


@few_examples
@given(
    st.lists(
        st.lists(st.lists(cells, min_size=1, max_size=4), max_size=4), min_size=20
    ),
    st.sampled_from(["\n", "\r", "\r\n"]),
)
def test_csv_round_trip(spark, tables, line_terminator):
    assert (
        evaluate(
            spark, split_body, [csv_text(table, line_terminator) for table in tables]
        )
        == tables
    )


@few_examples
@given(st.lists(st.lists(cells, min_size=3, max_size=3), min_size=30))
def test_format_record_uses_minimal_quoting(spark, records):
    actual = evaluate(
        spark,
        lambda value: csv.format_record(value[0], value[1], value[2]),
        records,
        "array<string>",
    )
    assert actual == [csv_text([record]) for record in records]


def test_quotes_inside_unquoted_fields_are_literal(spark):
    body = 'a,24" desk\nb,30" desk, "x"\n\n\nc,a""b'
    assert evaluate(spark, split_body, [body]) == [parse_csv(body)]


def test_csv_parser_tolerates_large_and_malformed_fields(spark):
    # The malformed quoting is synthetic test data.
    long_field = 'x",\n' * 250_000
    valid_result, *malformed_results = evaluate(
        spark,
        split_body,
        [csv_text([["a", long_field]]), '"', 'a,"b\nc,d', '"a"b,c', '"' + "x" * 10**6],
    )
    assert valid_result == [["a", long_field]]
    assert all(malformed_results)


def test_parse_plain_decimal_rounds_and_rejects_invalid_input(spark):
    cases = {
        "1.0005": Decimal("1.001"),
        "-1.0005": Decimal("-1.001"),
        "007": 7,
        "0." + "9" * 60: 1,
    }
    cases |= dict.fromkeys(
        ["", " 1", "1\n", "+1", "1.", ".5", "1e2", "1234567890", "١"]
    )
    assert_maps(
        spark,
        lambda text: numbers.parse_plain_decimal(text, numbers.QUANTITY_TYPE),
        cases,
    )


def test_whole_units_truncates_and_rejects_invalid_input(spark):
    cases = {
        "3.9": 3,
        "-3.9": -3,
        "-0.5": 0,
        " +7 ": 7,
        "1E+2": 100,
        "12.5e-1": 1,
        ".5e1": 5,
        "5.": 5,
        "-1.25e1": -12,
    }
    cases |= {
        "0." + "9" * 30: 0,
        "999999999999.9999999": 999999999999,
        "0" * 20 + "4": 4,
        "0.001e3": 1,
    }
    cases |= {"0e99999999999": 0, "1e-99999999999": 0}
    cases |= dict.fromkeys(
        [
            "",
            " ",
            ".",
            "e1",
            "NaN",
            "Infinity",
            "1e12",
            "-1000000000000",
            "1e99999999999",
            "1d",
            "\t1",
        ]
    )
    assert_maps(spark, numbers.whole_units, cases)


def test_business_days_match_numpy(spark):
    cases = [
        (datetime(2024, 1, day, 16, 45, 1), days)
        for day in range(1, 15)
        for days in range(1, 30)
    ]
    df = make_df(spark, "start timestamp_ntz, days int", cases)
    for start, days, end in df.select(
        "*", dates.add_business_days(col("start"), col("days"))
    ).collect():
        assert end == datetime.combine(
            np.busday_offset(start.date(), days, roll="backward").item(), start.time()
        )


def test_apply_cutoff_adds_a_day_only_after_cutoff(spark):
    cutoff = datetime(2024, 1, 5, 16, 30)
    after_cutoff = cutoff + timedelta(microseconds=1)
    cases = {cutoff: cutoff, after_cutoff: after_cutoff + timedelta(days=1)}
    assert_maps(
        spark,
        lambda timestamp: dates.apply_cutoff(timestamp, time(16, 30)),
        cases,
        "timestamp_ntz",
    )


def test_wall_clock_time_ignores_the_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/London"})
    dst_gap_timestamp = datetime(2024, 3, 31, 1, 30, 0, 1500)
    cases = [
        (dates.format_wall_clock, "2024-03-31 01:30:00.001500"),
        (dates.format_seconds, "2024-03-31 01:30:00"),
        (dates.format_minutes, "2024-03-31 01:30"),
        (dates.hour_start, datetime(2024, 3, 31, 1)),
        (
            lambda timestamp: dates.parse_timestamp_ntz(
                dates.format_wall_clock(timestamp)
            ),
            dst_gap_timestamp,
        ),
    ]
    for column_fn, expected in cases:
        assert evaluate(
            spark, column_fn, [dst_gap_timestamp, None], "timestamp_ntz"
        ) == [expected, None]


def test_long_tokens_have_no_line_breaks(spark):
    ref = "é" * 100
    token = base64.b64encode(f"gid://shop/InventoryItem/{ref}".encode()).decode()
    assert evaluate(spark, lambda gid: ids.item_token(gid, "shop"), [f"x/{ref}"]) == [
        token
    ]


def test_parse_strictly_accepts_only_well_formed_json_objects(spark):
    # The malformed documents are synthetic test data.
    cases = {
        ' {"a": 1, "b": [2]} ': 1,
        **dict.fromkeys(
            ['{"a": 1, "b": [', '{"a": 1}}', '{"a": 1} x', "{'a': 1}", '[{"a": 1}]', ""]
        ),
    }
    assert_maps(
        spark, lambda text: json.parse_strictly(text, "struct<a: int>")["a"], cases
    )
