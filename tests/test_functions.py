"""Edge case tests for column expressions."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, lit, repeat, try_parse_json

from fieldlore.functions import documents, portal, text, times
from tests.support.compare import collect_dicts
from tests.support.tables import at


@pytest.fixture
def check(spark):
    """Assert that an expression over the ``value`` column maps each input to its expected output."""

    def assert_cases(expression, cases, data_type="STRING"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        rows = collect_dicts(input_df.select("value", expression.alias("result")))
        assert {row["value"]: row["result"] for row in rows} == cases

    return assert_cases


def test_parse_time_accepts_only_iso_timestamps_and_us_dates(check):
    cases = {
        "2025-01-02T03:04:05": at("2025-01-02T03:04:05"),
        "2025-01-02T03:04:05.123456Z": at("2025-01-02T03:04:05.123456"),
        "02/29/2024": at("2024-02-29T00:00:00"),
    }
    invalid_inputs = [
        "02/29/2025",
        "2/3/2025",
        "2025-01-02",
        "2025-01-02 03:04:05",
        "2025-01-02T24:00:00",
        "2025-01-02T03:04:05.1234567",
        "2025-01-02T03:04:05+01:00",
        "2025-01-02T03:04:05ZZ",
        "2025-01-02T03:04:05\n",
        " 01/02/2025",
        "",
        None,
    ]
    check(times.parse_time("value"), cases | dict.fromkeys(invalid_inputs))


def test_epoch_to_timestamp_floors_to_seconds_and_requires_four_digit_years(check):
    cases = {
        1_999: at("1970-01-01T00:00:01"),
        -1: at("1969-12-31T23:59:59"),
        253_402_300_799_999: at("9999-12-31T23:59:59"),
        253_402_300_800_000: None,
        -(2**63): None,
    }
    check(times.epoch_to_timestamp("value", "ms"), cases, "BIGINT")


def test_format_day_uses_utc(check):
    cases = {"2025-03-01T00:00:00Z": "03/01/2025", "1969-12-31T23:59:59Z": "12/31/1969"}
    check(times.format_day(times.parse_time("value")), cases)


def test_normalize_key_lowercases_and_trims_ascii_whitespace(check):
    check(
        text.normalize_key("value"),
        {"\t Zip É\r\n": "zip é", "\xa0a": "\xa0a", None: ""},
    )


def test_escape_html_escapes_markup_and_strips_non_ascii(check):
    check(text.escape_html("value"), {'<é&amp;"\U0001f600>': '&lt;&amp;amp;"&gt;'})


def test_split_words_ignores_naming_convention(check):
    cases = dict.fromkeys(["zipCode", "ZIP_CODE", "Zip code 2"], ["zip", "code"])
    check(text.split_words("value"), cases | {None: []})


def test_parse_json_object_requires_single_complete_object(check):
    # The malformed inputs are synthetic.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}, {}',
        '{"a": ',
        "[{}]",
        '"{}"',
        "null",
        "",
        None,
    ]
    cases = {' {"a": [1]}\n': True, "{}": True} | dict.fromkeys(malformed, False)
    check(documents.parse_json_object("value").isNotNull(), cases)


def test_duplicate_json_key_uses_last_value(check):
    cases = {
        '{"id": "a", "id": "b"}': "b",
        '{"id": "a", "deep": [{"k": 1, "k": 2}]}': "a",
    }
    check(
        documents.get_json_string(documents.parse_json_object("value"), "$.id"), cases
    )


def test_oversized_json_raises_instead_of_returning_null(spark):
    def is_parsed(num_chars):
        value = concat(
            lit('{"a": "'), repeat(col("id").cast("string"), num_chars), lit('"}')
        )
        return (
            spark.range(1)
            .select(documents.parse_json_object(value).isNotNull())
            .first()[0]
        )

    assert is_parsed(19_000_000)
    with pytest.raises(PySparkException, match="too large"):
        is_parsed(21_000_000)


def test_get_json_string_returns_null_for_non_string_values(check):
    cases = {
        '{"id": "7"}': "7",
        '{"id": 7}': None,
        '{"id": ["7"]}': None,
        '{"ID": "7"}': None,
    }
    check(documents.get_json_string(try_parse_json("value"), "$.id"), cases)


def test_type_label_matches_render_types_exactly(check):
    cases = {
        "money": "numeric",
        "location": "geometry: point",
        "Text": None,
        None: None,
    }
    check(portal.type_label("value"), cases)


def test_extracts_file_name_from_url_and_checks_extension(check):
    cases = {
        "x?a=1&filename=b%20c.xlsx&filename=d": "b%20c.xlsx",
        "x?filename=a": "",
        None: "",
    }
    check(portal.attachment_file_name("value"), cases)
    extension_cases = {
        "a.XLSX": True,
        "axlsx": False,
        "a.xlsx.pdf": False,
        "a.xlsx\n": False,
    }
    check(portal.has_extension("value", "xlsx"), extension_cases)
