"""Tests for the cleaning and formatting functions on hand-picked values. Malformed inputs are synthetic."""

from calendar import month_name, monthrange
from datetime import date, datetime
from decimal import Decimal
from itertools import product

from pyspark.sql import functions as F

from orderloom.functions import amounts, contacts, dates, display, references, text


def evaluate_expression(spark, expression, cases, input_type="string"):
    """Evaluate an expression on column ``x`` for each key of ``cases`` and return an input-to-result dict."""
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"x {input_type}"
    ).coalesce(1)
    return dict(zip(cases, (row[0] for row in input_df.select(expression).collect())))


def test_clean_amount_strips_non_digits(spark):
    cases = {
        "12,000": 12000,
        "731,0045": 7310045,
        "48oo": 48,
        "S,000": 0,
        "I350": 350,
        "7I,000": 7000,
        "-12.50": 1250,
        "٣4": 4,
        "none": 0,
        "": 0,
        None: 0,
        "9" * 16: 10**16 - 1,
        "0" * 60 + "7": 7,
        "1" + "0" * 16: None,
        "9" * 60: None,
    }
    assert evaluate_expression(spark, amounts.clean_amount("x"), cases) == cases


def test_likely_amount_preserves_sign_and_decimals_and_fixes_lookalike_letters(spark):
    cases = {
        "4,o7S": 4075,
        "-12.5": Decimal("-12.5"),
        "I 000": 1000,
        "1.234": None,
        "1O0": None,
        "$5": None,
        "5\n": None,
    }
    assert evaluate_expression(spark, amounts.likely_amount("x"), cases) == cases


def test_normalize_date_parses_all_supported_formats(spark):
    inputs = [
        "2022-7-24",
        "07/24/2022",
        "24-JUL-2022",
        "24 july 2022",
        "24.07.2022",
        "7/24/22",
        "24-Jul-22",
    ]
    inputs += [
        "24.07.22",
        "20220724",
        "07242022",
        "24jul2022",
        "24072022",
        " 24 - JUL - 2022 ",
        "24é07\t2022",
    ]
    cases = dict.fromkeys(inputs, date(2022, 7, 24))
    assert evaluate_expression(spark, dates.normalize_date("x"), cases) == cases


def test_normalize_date_uses_first_format_yielding_valid_date(spark):
    cases = {
        "03-06-2022": date(2022, 3, 6),
        "28-08-2022": date(2022, 8, 28),
        "10111213": date(1011, 12, 13),
        "1-2-99": date(2099, 1, 2),
        "29-02-2024": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    assert evaluate_expression(spark, dates.normalize_date("x"), cases) == cases


def test_normalize_date_returns_null_for_unparseable_input(spark):
    inputs = [
        None,
        "",
        "29-02-2023",
        "13-13-2022",
        "0000-01-01",
        "2022-07-24 10:00",
        "24-JUL-2022.",
        "-2022-07-24",
    ]
    inputs += [
        "2022-07-24\n",
        "24-JULY-22",
        "24-JULI-2022",
        "2022-07-1T",
        "1-1-202",
        "1-1-2o22",
        "1-1-o2",
        "2022724",
    ]
    inputs += [
        "24-ſEP-2022",
        "31-FEB-2023",
        "00-JAN-2023",
        "01-JAN-0000",
        "01-JAN-+202",
        "01-JAN- 202",
        "01-JAN-2o22",
    ]
    cases = dict.fromkeys(inputs)
    assert evaluate_expression(spark, dates.normalize_date("x"), cases) == cases


def test_normalize_date_accepts_only_valid_calendar_dates(spark):
    def date_or_none(year, month, day):
        return (
            date(year, month, day)
            if 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]
            else None
        )

    cases = {}
    for year, month, day in product(
        (400, 1011, 1900, 2000, 2023, 2024), range(1, 13), (1, 12, 28, 29, 30, 31, 32)
    ):
        name = month_name[month]
        expected = date_or_none(year, month, day)
        for text in (
            f"{year:04}/{month}/{day}",
            f"{day} {name} {year:04}",
            f"{day:02}-{name[:3].upper()}-{year:04}",
        ):
            cases[text] = expected
        cases[f"{day}.{name[:3]}.{year % 100:02}"] = date_or_none(
            2000 + year % 100, month, day
        )
        century, yy, mmdd = *divmod(year, 100), 100 * month + day
        cases[f"{year:04}{mmdd:04}"] = (
            expected
            or date_or_none(mmdd, century, yy)
            or date_or_none(mmdd, yy, century)
        )
    assert evaluate_expression(spark, dates.normalize_date("x"), cases) == cases


def test_normalize_date_accepts_custom_formats(spark):
    cases = {"03-06-2022": date(2022, 6, 3), "2022-03-06": None}
    assert (
        evaluate_expression(
            spark, dates.normalize_date("x", dates.DAY_FIRST_FORMATS), cases
        )
        == cases
    )


def test_parse_iso_date_is_strict(spark):
    cases = {
        "2022-07-24": date(2022, 7, 24),
        "2022-7-24": None,
        " 2022-07-24": None,
        "2022-02-30": None,
    }
    assert evaluate_expression(spark, dates.parse_iso_date("x"), cases) == cases


def test_epoch_micros_ignores_daylight_saving(scattered):
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 1)
    micros = (
        scattered.sql(f"SELECT TIMESTAMP_NTZ '{timestamp}' AS x")
        .select(dates.epoch_micros("x"))
        .first()[0]
    )
    assert micros == (timestamp - datetime(1970, 1, 1)) // datetime.resolution


def test_references_parse_into_parent_ref_and_line_number(spark):
    cases = {
        "PO021-5": ("PO021", 5),
        "PO9-A- 03 ": ("PO9", 3),
        "--PO9--2": ("PO9", 2),
        " po9 ": (" po9 ", None),
        "PO9-": ("PO9", None),
        "PO9-1\n": ("PO9", None),
        "PO9-1234567890": ("PO9", None),
        "-": (None, None),
    }
    assert (
        evaluate_expression(
            spark,
            F.struct(references.parent_ref("x"), references.line_number("x")),
            cases,
        )
        == cases
    )


def test_order_number_extracts_numeric_suffix(spark):
    cases = {
        "PO007": 7,
        "é€12": 12,
        "PO": None,
        "PO7B": None,
        "PO-7": None,
        "PO" + "9" * 19: None,
    }
    assert evaluate_expression(spark, references.order_number("x"), cases) == cases


def test_phone_numbers_are_split_on_delimiters(spark):
    cases = {
        "555 0100, 5555019S": ("5550100", "5555019S"),
        "55550199.": ("55550199", None),
        ",,1\\2.3": ("1", "2"),
        " , ": (None, None),
        None: (None, None),
    }
    assert (
        evaluate_expression(spark, F.struct(*contacts.phone_numbers("x")), cases)
        == cases
    )


def test_clean_address_removes_only_exact_placeholder(spark):
    cases = {
        "1, Mill Lane, -, -, Upton": "1, Mill Lane, Upton",
        "1, - , Upton": "1, - , Upton",
        "-, Upton": "-, Upton",
        " -,": None,
    }
    assert evaluate_expression(spark, contacts.clean_address("x"), cases) == cases


def test_title_case_treats_punctuation_as_word_boundary(spark):
    cases = {
        "ACME CO.LTD": "Acme Co.Ltd",
        "o'hara-ÉTOILE 24H": "O'Hara-Étoile 24h",
        "𠮷AB (X)": "𠮷ab (X)",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, text.title_case("x"), cases) == cases


def test_date_formatting(spark):
    cases = {
        date(2022, 1, 10): ("JAN-2022", "January   10, 2022"),
        date(2022, 9, 5): ("SEP-2022", "September 05, 2022"),
    }
    assert (
        evaluate_expression(
            spark,
            F.struct(display.format_period("x"), display.format_long_date("x")),
            cases,
            "date",
        )
        == cases
    )


def test_amount_formatting(spark):
    cases = {
        Decimal("750000"): ("    750,000.00", "750000"),
        Decimal("-0.50"): ("         -0.50", "-0.50"),
        Decimal("-99999999.99"): ("-99,999,999.99", "-99999999.99"),
        Decimal("100000000"): ("##############", "100000000"),
        None: (None, None),
    }
    formatted = F.struct(display.format_amount("x"), display.format_plain_amount("x"))
    assert evaluate_expression(spark, formatted, cases, "decimal(18,2)") == cases


def test_phone_formatting(spark):
    cases = {
        "5550100": "  555-0100",
        "55550199": " 5555-0199",
        "000000005550100": "  555-0100",
        "1234": "      1234",
        "000": "         0",
        "555501990": "##########",
        "555o100": None,
        "": None,
    }
    assert evaluate_expression(spark, display.format_phone("x"), cases) == cases


def test_format_count_returns_hashes_on_overflow(spark):
    cases = {99_999: "99999", 100_000: "#####"}
    assert (
        evaluate_expression(spark, display.format_count(F.col("x"), 5), cases, "long")
        == cases
    )


def test_invoice_status_maps_to_action(spark):
    cases = {
        None: "To verify",
        "Pending": "To follow up",
        "pending": "OK",
        "Rejected": "OK",
        "Paid": "OK",
    }
    assert evaluate_expression(spark, display.action_for(F.col("x")), cases) == cases
