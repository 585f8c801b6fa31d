import re
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.functions import cells, dates, display, numbers, text
from holdfast.schemas import INT, LONG, MONEY
from tests.support import AS_OF, make_df, collect_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def results(spark, function, data_type, inputs):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return dict(collect_tuples(df.select("x", function(F.col("x")).alias("y"))))


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            text.clean_name,
            {
                " Ana ": "Ana",
                " N/A ": None,
                "(Blank)": None,
                "": None,
                "\tna": "\tna",
                None: None,
            },
        ),
        (
            text.clean_label,
            {
                "mid-MARKET": "Mid-Market",
                " SaaS": "Saas",
                "b2b": "B2b",
                "d'ÁVILA": "D'Ávila",
                "--": None,
            },
        ),
        (
            text.email_domain,
            {
                " A@X.Example ": "x.example",
                "a@b@c": "b",
                "a@": "",
                "nobody": "",
                None: None,
            },
        ),
        (
            text.usable_domain,
            {"a@none": None, "a@": None, "a@ none": " none", "a@b": "b"},
        ),
        (text.strip_whitespace, {"\xa0\t a b \n": "a b", "": ""}),
        (
            cells.missing_to_null,
            {"N/A": None, "": None, "none": "none", " NA": " NA", "#N/A N/A": None},
        ),
        (
            display.html_escaped,
            {"<a & 'b'>&lt;": "&lt;a &amp; &#x27;b&#x27;&gt;&amp;lt;"},
        ),
    ],
)
def test_string_functions(spark, function, expected):
    assert results(spark, function, "string", expected) == expected


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("aB3 -_'\t\xa0éÇ日$\\", max_size=12), min_size=40))
def test_title_case_capitalises_each_alphanumeric_token(spark, samples):
    expected = {
        sample: re.sub(r"[^\W_]+", lambda match: match[0].capitalize(), sample)
        for sample in samples
    }
    assert results(spark, text.title_case, "string", samples) == expected


UNPARSED, INVALID = (None, False), (None, True)


@pytest.mark.parametrize(
    "convert, expected",
    [
        (
            cells.to_boolean,
            {
                "True": (True, False),
                "false": (False, False),
                "TRUE": UNPARSED,
                "1": UNPARSED,
            },
        ),
        (
            cells.to_date,
            {
                "2024-02-29": (date(2024, 2, 29), False),
                **dict.fromkeys(["2024-02-30", "2024", "2024-01-01\n"], UNPARSED),
            },
        ),
        (
            lambda cell: cells.to_number(cell, INT),
            {
                **{
                    "7.0": (7, False),
                    "1e2": (100, False),
                    " -2.5 ": (-3, False),
                    "2147483647.4": (2**31 - 1, False),
                },
                **{
                    "0e99": (0, False),
                    "1e-9999999999": (0, False),
                    "2147483647.5": INVALID,
                    "1e9999999999": INVALID,
                },
                **dict.fromkeys(
                    ["abc", "1,5", "\t4", "٣", "1e", ".", "Infinity", "1d"], UNPARSED
                ),
            },
        ),
        (
            lambda cell: cells.to_number(cell, LONG),
            {str(2**63 - 1): (2**63 - 1, False), str(2**63): INVALID},
        ),
        (
            lambda cell: cells.to_number(cell, MONEY),
            {"199.995": (Decimal("200.00"), False), "99999999.995": INVALID},
        ),
        (
            cells.to_digits,
            {"+012": ("12", False), "1e20": ("1" + "0" * 20, False), "10-50": UNPARSED},
        ),
        (
            cells.to_time_of_day,
            {
                "23:59:59.50": ("23:59:59.50", False),
                "24:00:00": INVALID,
                "9:00:00": INVALID,
            },
        ),
    ],
)
def test_cell_type_conversion(spark, convert, expected):
    converted = results(
        spark, lambda cell: F.struct(*convert(cell)), "string", expected
    )
    assert {
        cell: tuple(result.values()) for cell, result in converted.items()
    } == expected


@pytest.mark.parametrize(
    "function, expected",
    [
        (
            lambda value: numbers.clamp(value, 0, 100),
            {-1: 0, 0: 0, 100: 100, 101: 100, None: None},
        ),
        (
            lambda value: numbers.null_if_out_of_range(value, 0, 10),
            {-1: None, 0: 0, 10: 10, 11: None},
        ),
        (numbers.null_if_negative, {-1: None, 0: 0}),
    ],
)
def test_out_of_range_values_are_clamped_or_nulled(spark, function, expected):
    assert results(spark, function, "int", expected) == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(-(10**17), 10**17)),
        min_size=30,
    )
)
def test_percentages_are_exact(spark, pairs):
    pairs = [
        *pairs,
        (23, 80),
        (-1, 16),
        (1, 0),
        (10**13 - 1, 2 * 10**16),
        (10**13, 2 * 10**16),
    ]
    df = make_df(spark, "a long, b long", pairs).withColumn(
        "share", numbers.percent(F.col("a"), F.col("b"))
    )
    for numerator, denominator, percentage in collect_tuples(df):
        if denominator == 0:
            assert percentage is None
        else:
            permille = Fraction(1000 * numerator, denominator)
            assert percentage * 10 == int(
                permille + Fraction(1 if permille > 0 else -1, 2)
            )


def test_currency_text_truncates_cents_towards_zero(spark):
    expected = {
        Decimal("1234567.99"): "R$ 1.234.567",
        Decimal("-1299.50"): "R$ -1.299",
        Decimal("-0.50"): "R$ 0",
        None: None,
    }
    assert results(spark, display.currency_text, "decimal(20,2)", expected) == expected


def test_report_folders_are_unique_when_report_names_collide(spark):
    owners = [
        None,
        "Resumo Geral",
        "overall",
        "Kim Ode",
        "kim ode",
        "../../x",
        "李",
        "x" * 999,
    ]
    names = results(
        spark, lambda owner: display.report_name(owner, F.lit(AS_OF)), "string", owners
    )
    assert names[None] == names["Resumo Geral"] == "churn_resumo_geral_20240331"
    folders = results(spark, display.report_folder, "string", owners).values()
    assert len(set(folders)) == len(owners)
    assert all(re.fullmatch(r"[a-z0-9_-]{1,80}", folder) for folder in folders)


def test_dates_do_not_depend_on_the_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    utc_datetime = datetime(2024, 3, 31, 0, 30, tzinfo=timezone.utc)
    df = make_df(
        spark,
        "at timestamp, day date, time string",
        [(utc_datetime, AS_OF, "00:30:00")],
    )
    derived_columns = [
        dates.utc_date("at"),
        dates.epoch_second("day", "time"),
        dates.week_start("day"),
        display.format_date("day"),
    ]
    assert collect_tuples(df.select(*derived_columns)) == [
        (AS_OF, utc_datetime.timestamp(), date(2024, 3, 25), "31/03/2024")
    ]
