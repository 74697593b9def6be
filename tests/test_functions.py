import math
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from matchframe.functions import dates, documents, numbers
from tests.builders import make_df, settings


def evaluate(spark, data_type: str, column_fn, inputs) -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(
        zip(inputs, (row[0] for row in df.select(column_fn(F.col("value"))).collect()))
    )


def test_parse_measure_truncates_decimals_and_defaults_to_zero(spark):
    expected = {
        "3": 3,
        " 3 ": 3,
        "-1": -1,
        "3.7": 3,
        "-3.7": -3,
        "1e1": 10,
        "+2.": 2,
        "999999999": 999999999,
    }
    expected |= dict.fromkeys(
        [None, "", "x", "-", "3 OT", "NaN", "Infinity", "1e9", "3d", "0x10", "3\n"], 0
    )
    assert evaluate(spark, "string", numbers.parse_measure, expected) == expected


def test_parse_whole_preserves_precision(spark):
    expected = {
        "402": 402,
        "402.0": 402,
        "-7.00": -7,
        "9007199254740993.0": 9007199254740993,
        "4.02e2": 402,
    }
    expected |= dict.fromkeys(
        ["402.5", "g-1", "", None, "99999999999999999999", "1e400"]
    )
    assert evaluate(spark, "string", numbers.parse_whole, expected) == expected


def test_scores_round_half_to_even(spark):
    expected = {
        2.85: 2.8,
        2.75: 2.8,
        2.25: 2.2,
        3.349: 3.3,
        None: None,
        math.nan: None,
        -math.inf: None,
    }
    assert evaluate(spark, "double", numbers.round_tenth, expected) == expected


def test_safe_divide_returns_zero_unless_divisor_is_positive(spark):
    expected = {4: 0.5, 0: 0.0, -2: 0.0, None: 0.0}
    assert (
        evaluate(
            spark,
            "int",
            lambda divisor: numbers.safe_divide(F.lit(2), divisor),
            expected,
        )
        == expected
    )


def test_parse_day_accepts_only_valid_iso_dates(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2023-02-29", "2024-2-9", "2024-02-09T10:00", "TBD"]),
    }
    assert evaluate(spark, "string", dates.parse_day, expected) == expected


def test_seasons_start_in_october(spark):
    expected = {
        date(2023, 10, 1): "20232024",
        date(2023, 9, 30): "20222023",
        date(2024, 1, 1): "20232024",
        None: None,
    }
    assert evaluate(spark, "date", dates.season_of, expected) == expected


def test_timestamps_are_formatted_in_utc_during_dst_gap(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)
    expected = {
        dst_gap_ts: "20250309_023000",
        dst_gap_ts.replace(microsecond=120): "20250309_023000.00012",
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(spark, "timestamp", dates.exact_stamp, expected) == expected
    assert {ts: dates.format_folder_timestamp(ts) for ts in expected} == expected


def test_payload_must_be_a_single_valid_json_value(spark):
    # The malformed JSON strings are synthetic.
    objects = ['{"a": 1}', " {}\n", '{"a": 1, "a": 2}', '{"a": [1, {"b": "}"}]}']
    non_objects = ["[]", '[{"a": 1}]', "7", '"text"', "null"]
    malformed = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        "{}, {}",
        '{"a": 1}],"x":[1',
        '{}],"body":[{}, {"a": 1}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        "",
        None,
    ]
    inputs = objects + non_objects + malformed
    assert evaluate(spark, "string", documents.is_json, inputs) == {
        text: text not in malformed for text in inputs
    }
    assert evaluate(spark, "string", documents.is_json_object, inputs) == {
        text: text in objects for text in inputs
    }
    parsed = evaluate(
        spark,
        "string",
        lambda text: F.size(documents.parse_object(text, "struct<a: int>")),
        inputs,
    )
    assert parsed == {text: int(text in objects) for text in inputs}
