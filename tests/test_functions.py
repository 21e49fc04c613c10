from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymill.functions import dates, text
from tallymill.functions.columns import literal_struct_array, sql_in_list, quoted
from tallymill.functions.measures import exceeds_threshold, relative_change, total
from tallymill.settings import MATERIALITY_THRESHOLD
from tests.company import utc_timestamp, day
from tests.support import one, records, session_settings


def apply_parser(spark, parser, inputs) -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], "text string")
    return {
        row["text"]: row["value"]
        for row in records(df.withColumn("value", parser("text")))
    }


def test_parse_money_rounds_half_away_from_zero_and_rejects_invalid_input(spark):
    valid_inputs = {
        " 4200 ": "4200",
        "1.5e4": "15000",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "+.5": "0.5",
        "1e-10000": "0",
        "-1e-999999999999": "0",
        "0e999999999999": "0",
        f"0.{'0' * 10_000}25e10002": "25",
        "9" * 16: "9" * 16,
    }
    invalid_inputs = [
        None,
        "",
        "12,500",
        "(350)",
        "NaN",
        "1d",
        "$9",
        "5\n",
        "1e16",
        "9" * 16 + ".995",
        "1e999999999999",
    ]
    expected = {
        value: Decimal(number) for value, number in valid_inputs.items()
    } | dict.fromkeys(invalid_inputs)
    assert apply_parser(spark, text.parse_money, expected) == expected


def test_parse_double_accepts_only_finite_numbers(spark):
    expected = {
        "79.5": 79.5,
        "8e1": 80.0,
        "1e400": None,
        "Infinity": None,
        "NaN": None,
        "50%": None,
        "1f": None,
    }
    assert apply_parser(spark, text.parse_double, expected) == expected


def test_parse_digits_accepts_only_ascii_digits_in_bigint_range(spark):
    expected = {
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "-1": None,
        " 1": None,
        "1.0": None,
        "١": None,
    }
    assert apply_parser(spark, text.parse_digits, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_timestamps_default_to_utc_in_any_session_time_zone(spark, zone):
    expected = {
        " 2026-03-08 ": utc_timestamp("2026-03-08"),
        "2026-03-08 02:30:00": utc_timestamp("2026-03-08 02:30"),
        "2026-03-08T02:30:00.1234567Z": utc_timestamp("2026-03-08 02:30:00.123456"),
        "2026-03-08T02:30:00+02:00": utc_timestamp("2026-03-08 00:30"),
        **dict.fromkeys(
            [
                "2026",
                "2026-02-30",
                "0000-01-01",
                "2026-03-08T25:00:00",
                "2026-03-08T02:30",
                "now",
            ]
        ),
    }
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply_parser(spark, text.parse_timestamp, expected) == expected
        assert one(
            spark.range(1).select(
                dates.utc_date(dates.timestamp_literal(day("2026-01"))).alias("day")
            )
        ) == {"day": day("2026-01")}


def test_parses_crm_and_erp_boolean_flags(spark):
    assert apply_parser(spark, text.crm_flag, ["TRUE", " true", None]) == {
        "TRUE": True,
        " true": False,
        None: False,
    }
    assert apply_parser(spark, text.erp_flag, ["T", "F", "t"]) == {
        "T": True,
        "F": False,
        "t": None,
    }


def test_contains_any_matches_literal_substrings_case_insensitively(spark):
    expected = {
        "PreSALES": True,
        "R.D (ÉQUIPE)": True,
        "RxD (équipe)": False,
        None: None,
    }
    assert (
        apply_parser(
            spark,
            lambda column: text.contains_any(column, ["sales", "r.d (équipe"]),
            expected,
        )
        == expected
    )
    assert apply_parser(
        spark, lambda column: text.contains_any(column, []), ["any"]
    ) == {"any": False}


def test_quoting_escapes_special_characters_in_identifiers_and_literals(spark):
    name, value = "a`.b", "it's \\' ${x}"
    df = spark.createDataFrame([(value,), ("other",)], [name])
    assert records(
        df.filter(sql_in_list(name, [value])).selectExpr(f"{quoted(name)} AS kept")
    ) == [{"kept": value}]
    assert records(
        spark.range(1).select(F.inline(literal_struct_array([(value,)], kept="string")))
    ) == [{"kept": value}]


def test_elapsed_days_round_down_across_midnight(spark):
    start = utc_timestamp("2026-01-01 23:00")
    expected_days = {"2": 0, "-2": -1, "24": 1, "47": 1, "-24": -1}
    end_times = {
        hours: dates.timestamp_literal(start + timedelta(hours=int(hours)))
        for hours in expected_days
    }
    columns = [
        dates.elapsed_days(dates.timestamp_literal(start), end).alias(hours)
        for hours, end in end_times.items()
    ]
    assert one(spark.range(1).select(*columns)) == expected_days


def test_epoch_micros_respects_utc_offset():
    assert (
        dates.epoch_micros(datetime(1970, 1, 1, 2, tzinfo=timezone(timedelta(hours=2))))
        == 0
    )


@pytest.mark.parametrize(
    "holidays",
    [
        (),
        (
            day("2026-04-30"),
            day("2026-05-01"),
            day("2026-05-02"),
            day("2026-05-04"),
            day("2026-04-22"),
        ),
    ],
)
def test_add_business_days_matches_calendar_lookup(spark, holidays):
    calendar = [date(2026, 3, 1) + timedelta(days=n) for n in range(120)]
    business_days = [d for d in calendar if d.weekday() < 5 and d not in holidays]
    cases_df = spark.createDataFrame(
        [(start, n) for start in calendar[50:70] for n in range(-12, 13)],
        "start date, n int",
    )
    for row in records(
        cases_df.withColumn(
            "end", dates.add_business_days("start", F.col("n"), holidays)
        )
    ):
        start_index = sum(d <= row["start"] for d in business_days) - 1
        assert row["end"] == business_days[start_index + row["n"]]


def test_variance_must_strictly_exceed_both_thresholds(spark):
    cases = {
        ("5000", "1"): False,
        ("5000.01", "1"): True,
        ("7000.07", "70000.70"): False,
        ("-7000.08", "-70000.70"): True,
    }
    df = spark.createDataFrame(
        [tuple(map(Decimal, case)) for case in cases],
        "gap decimal(38,2), base decimal(38,2)",
    )
    assert [
        row["over"]
        for row in records(
            df.withColumn(
                "over", exceeds_threshold("gap", "base", MATERIALITY_THRESHOLD)
            )
        )
    ] == list(cases.values())


def test_totals_stay_exact_beyond_64_bits(spark):
    max_amounts_df = spark.range(1000).selectExpr("9999999999999999.99 AS amount")
    assert one(max_amounts_df.agg(total("amount").alias("sum"))) == {
        "sum": Decimal("9999999999999999990.00")
    }


def test_relative_change_handles_negative_and_zero_baselines(spark):
    changes_df = spark.range(1).select(
        relative_change("-50", "-100").alias("loss"),
        relative_change("5", "0").alias("from_zero"),
    )
    assert one(changes_df) == {"loss": 0.5, "from_zero": None}
