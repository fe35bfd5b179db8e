"""Tests for column expressions on boundary values and edge cases."""

import math
import re
import sys
from datetime import UTC, date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadloom.functions import dates, numbers, scales, text, vectors
from tests.support import AS_OF, evaluate

WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(sys.maxunicode + 1))))
EDGE_CASE_TEXTS = st.lists(
    st.text('ab É👍<>{}"\\\u200b' + WHITESPACE_CHARS, max_size=40),
    min_size=30,
    max_size=30,
)


def assert_evaluates_to(spark, expression, cases: dict, data_type: str = "STRING"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_whitespace_matches_python_isspace(spark):
    assert text.WHITESPACE == WHITESPACE_CHARS
    non_whitespace = "\x00\x1b\u180e\u200b\ufeff"
    assert_evaluates_to(
        spark,
        text.squeeze,
        {
            "x".join(WHITESPACE_CHARS): " ".join("x" * (len(WHITESPACE_CHARS) - 1)),
            non_whitespace: non_whitespace,
        },
    )


@settings(max_examples=4, deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_strip_squeeze_and_windows_match_python_string_methods(spark, texts):
    def apply_text_functions(col):
        return F.concat(
            F.array(text.strip(col), text.squeeze(col)), text.windows(col, 7, 2)
        )

    expected = [
        [t.strip(), " ".join(t.split()), *(t[i : i + 7] for i in range(0, len(t), 5))]
        for t in texts
    ]
    assert evaluate(spark, apply_text_functions, texts) == expected


def test_windows_cover_long_text_with_multibyte_characters(spark):
    long_text = "a👍é\n" * 500_000
    [windows] = evaluate(spark, lambda col: text.windows(col, 300, 50), [long_text])
    assert windows == [
        long_text[start : start + 300] for start in range(0, len(long_text), 250)
    ]


@pytest.mark.parametrize("size, overlap", [(300, 300), (300, 301), (300, -1), (0, 0)])
def test_windows_reject_invalid_overlap(spark, size, overlap):
    with pytest.raises(ValueError):
        text.windows(F.lit("text"), size, overlap)


def test_sanitize(spark):
    assert_evaluates_to(
        spark,
        text.sanitize,
        {None: "", "a < > b": "a b", ' "x"\xa0{y}\n': "'x' (y)", "a \\ b": "a \\ b"},
    )
    assert_evaluates_to(
        spark,
        lambda col: text.sanitize(col, strict=True),
        {"a \\ b": "a b", "ur\\g<e>nt": "urgent"},
    )


def test_html_entities_are_decoded_once_each_in_order(spark):
    cases = {
        "<b>a</b>&amp;lt;": "a &lt;",
        "a&amp;nbsp;b": "a b",
        "<p\nclass=x>it&#39;s</p><br>&lt;b&gt; &quot;": "it's  <b> &quot;",
        "1 <> 2 < 3": "1 <> 2 < 3",
        None: "",
    }
    assert_evaluates_to(spark, text.html_to_text, cases)


def test_tag_stripping_matches_naive_regex_in_linear_time(spark):
    texts = ["".join(characters) for characters in product("<>a", repeat=7)]
    assert evaluate(spark, text.html_to_text, texts) == [
        re.sub("<[^>]+>", " ", html).strip() for html in texts
    ]
    unclosed_tags = "<>" * 200_000 + "<" * 500_000
    assert evaluate(spark, text.html_to_text, ["<p>" + unclosed_tags]) == [
        unclosed_tags
    ]


def test_boolean_parsing_and_capitalization(spark):
    assert_evaluates_to(
        spark,
        text.reads_true,
        {" TRUE ": True, "true": True}
        | dict.fromkeys(["\ttrue", "yes", "1", None], False),
    )
    assert_evaluates_to(
        spark, text.capitalize, {"very HIGH": "Very high", "": "", "élevé": "Élevé"}
    )


def test_parses_manually_entered_dates(spark):
    valid_dates = {
        "2026-3-4": date(2026, 3, 4),
        "2026-03-04T10:00:00": date(2026, 3, 4),
        "03/04/2026": date(2026, 3, 4),
        "13/04/2025": date(2025, 4, 13),
        "2/29/2024": date(2024, 2, 29),
        "0001-01-01": date.min,
    }
    invalid_dates = [
        None,
        "",
        "2024",
        "45",
        "3/4/26",
        " 2026-03-04",
        "4.3.2026",
        "2026-02-30",
        "13/13/2026",
        "0000-01-01",
    ]
    invalid_dates += ["2026-3-4 9", "2026-3-14\n", "２０２６-03-04"]
    assert_evaluates_to(
        spark, dates.hand_typed_date, valid_dates | dict.fromkeys(invalid_dates)
    )


def test_date_arithmetic_handles_out_of_range_values(spark):
    max_days = (AS_OF.date() - date.min).days
    cases = {
        0: AS_OF.date(),
        -3: date(2026, 4, 4),
        max_days: date.min,
        max_days + 1: None,
        2**31 - 1: None,
        -(2**31): None,
    }
    assert_evaluates_to(
        spark, lambda days: dates.days_before(AS_OF, days), cases, "INT"
    )
    ages = {date(2026, 3, 1): 31, date(2027, 1, 1): 0, None: 0}
    assert_evaluates_to(spark, lambda day: dates.age_in_days(day, AS_OF), ages, "DATE")


def test_timestamps_truncate_to_utc_day_hour_and_minute(spark):
    def truncate_timestamp(col):
        return F.struct(
            dates.utc_day(col), dates.utc_hour(col), dates.format_utc_minute(col)
        )

    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, tzinfo=UTC) for year in (1969, 2025)
    ]
    expected = [
        (
            t.date(),
            t.replace(minute=0, second=0, microsecond=0),
            f"{t.year}-12-31 23:59",
        )
        for t in timestamps
    ]
    assert [
        tuple(row.values())
        for row in evaluate(spark, truncate_timestamp, timestamps, "TIMESTAMP")
    ] == expected


def test_tier_priority_and_stage_at_score_boundaries(spark):
    assert_evaluates_to(
        spark,
        scales.tier_of,
        {None: "Cold", 39: "Cold", 40: "Warm", 69: "Warm", 70: "Hot"},
        "INT",
    )
    priorities = {54: "low", 55: "medium", 79: "medium", 80: "high"}
    assert_evaluates_to(
        spark,
        lambda score: scales.route_for_score(score)["priority"],
        priorities,
        "INT",
    )
    stages = {39: "Lea", 40: "Pro", 59: "Pro", 60: "MQL", 79: "MQL", 80: "SQL"}
    assert_evaluates_to(
        spark, lambda score: scales.stage_for_score(score).substr(1, 3), stages, "INT"
    )


def test_stable_hash_matches_md5_prefix(spark):
    assert_evaluates_to(spark, numbers.stable_hash, {"": 0xD41D8CD9, "abc": 0x90015098})


def test_only_finite_nonzero_vectors_of_expected_dimension_are_valid(spark):
    valid = [[1.0, 0.0, 0.0], [0.0, -1e-30, 0.0], [3e38, -3e38, 1.0]]
    invalid = [None, [], [1.0, 1.0], [0.0, -0.0, 0.0], [0.0] * 3, [-0.0] * 3]
    invalid += [
        [1.0, bad_value, 1.0] for bad_value in (None, math.nan, math.inf, -math.inf)
    ]
    results = evaluate(
        spark,
        lambda vector: vectors.is_valid_vector(vector, 3),
        valid + invalid,
        "ARRAY<FLOAT>",
    )
    assert list(map(bool, results)) == [True] * len(valid) + [False] * len(invalid)
