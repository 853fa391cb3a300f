from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from rollbook import functions as fn
from rollbook.functions.names import disambiguate_names


@pytest.fixture(scope="module")
def check(table):
    """Return a helper asserting that an expression on column `a.b` maps each input to its expected value."""

    def check_cases(expression, cases, data_type="string"):
        result_df = table(f"`a.b` {data_type}", *zip(cases)).select(
            fn.column("a.b"), expression
        )
        assert dict(result_df.collect()) == cases

    return check_cases


def test_strip_removes_unicode_whitespace(check):
    check(
        fn.strip("a.b"),
        {" \t a b\xa0\n": "a b", "\N{EM SPACE}x": "x", "\x1fx": "\x1fx", None: None},
    )


def test_is_filled(check):
    check(
        fn.is_filled("a.b"),
        {"x": True, "": False, " \t\xa0": False, None: False, "-": True},
    )


def test_normalize_text(check):
    check(
        fn.normalize_text("a.b", {"& other": ""}),
        {" First–time Master’s & Other": "first-time master's "},
    )


def test_concat_key_is_null_if_any_part_is_null(check):
    check(fn.concat_key([F.lit("ACT"), "a.b"]), {"MATH": "ACT MATH", None: None})


def test_extract_pattern_returns_null_for_no_match(check):
    check(
        fn.extract_pattern("a.b", "Err=([^&]*)"),
        {"x?Err=E1&y": "E1", "x?Err=": None, "x": None},
    )


@pytest.mark.parametrize(
    "index, wanted", [(0, "a"), (1, "b"), (-1, "c"), (3, None), (-4, None)]
)
def test_split_token_treats_separator_as_literal(check, index, wanted):
    check(fn.split_token("a.b", ".", index), {"a. b .c": wanted})


def test_path_stem(check):
    check(fn.path_stem("a.b"), {"x.y/100% v1.2.csv": "100% v1.2", "x.y/plain": "plain"})


def test_format_summary(check):
    summary_expr = fn.format_summary(
        "{n:,} of 100% ({p:.1%})", {"n": "a.b", "p": fn.column("a.b") / 10_000}
    )
    check(
        summary_expr, {1234: "1,234 of 100% (12.3%)", None: "n/a of 100% (n/a)"}, "long"
    )


def test_flag_and_is_none_of_never_return_null(check):
    check(fn.flag(fn.column("a.b") == "x"), {"x": "Y", "z": "N", None: "N"})
    check(fn.is_none_of("a.b", ["x"]), {"x": False, "z": True, None: True})


def test_recode(check):
    check(fn.recode("a.b", {"a": "1"}), {"a": "1", "b": None})
    check(
        fn.recode("a.b", {"a": None, None: "0"}, "keep"),
        {"a": None, "b": "b", None: "0"},
    )


def test_ordinal_rank(check):
    check(
        fn.ordinal_rank("a.b", ["DOCT", "MAST"]),
        {"DOCT": 0, "MAST": 1, "JD": None, None: None},
    )


def test_classification_uses_first_matching_list_or_keyword(check):
    check(
        fn.classify_by_lists("a.b", {"x": ["a"], "y": ["a", "b"]}),
        {"a": "x", "b": "y", "c": None},
    )
    category_expr = fn.classify_by_keywords(
        "a.b", {"Bio": "life", "chem": "matter"}, "other"
    )
    check(category_expr, {"CHEM and bio": "life", "Chem": "matter", None: "other"})


def test_to_numeric(check):
    check(fn.to_numeric("a.b"), {" 12 ": 12.0, "-": None, "NaN": None})
    check(
        fn.to_numeric("a.b", "long", strict=True),
        {"400000041205": 400000041205, None: None},
    )
    with pytest.raises(SparkRuntimeException, match="not a number: pending"):
        check(fn.to_numeric("a.b", strict=True), {"pending": None})


def test_plain_number(check):
    cases = {
        " +27 ": 27.0,
        "-3.5": -3.5,
        "1e3": None,
        "5.": None,
        "7\n": None,
        "١٢": None,
        "1d": None,
    }
    check(fn.plain_number("a.b"), cases)


def test_exact_cast_returns_null_for_lossy_casts(check):
    decimal_cases = {
        "1.50": Decimal("1.5"),
        "1.505": None,
        "15E-1": Decimal("1.5"),
        "1E10": None,
        "0E-9": 0,
    }
    check(
        fn.exact_cast("a.b", DecimalType(12, 2)),
        {**decimal_cases, "1." + "0" * 40 + "1": None},
    )
    integer_cases = {
        "2020.0": 2020,
        " -7 ": -7,
        "2.5": None,
        "3000000000": None,
        "200E-2": 2,
        "0" * 50 + "1": 1,
    }
    check(fn.exact_cast("a.b", IntegerType()), integer_cases)


def test_rounding_is_half_to_even_on_the_scaled_double(check):
    check(fn.round_half_even("a.b"), {0.125: 0.12, 0.375: 0.38, 1.015: 1.01}, "double")


def test_ratio_of_full_time_equivalents(check):
    staff_fte = fn.full_time_equivalent(F.lit(100), F.lit(30))
    check(fn.rounded_ratio(staff_fte, "a.b"), {880: 0.12, 0: None, None: None}, "long")


def test_terms_are_numbered_by_year_and_season(check):
    valid_terms = {
        "2023 Spring": 6069,
        "2023 Summer": 6070,
        "2023 Fall": 6071,
        "2024 Spring": 6072,
    }
    check(
        fn.term_number("a.b"),
        {**valid_terms, "Fall 2024": None, "2024 Fall ": None, "-": None, None: None},
    )


def test_term_year_gap(check):
    check(
        fn.term_year_gap("a.b", F.lit("2021 Fall")),
        {"2023 v2": -2, "late": None, "-202": None},
    )


def test_academic_year(check):
    check(
        fn.academic_year("a.b"),
        {1920: "19-20", 910: "09-10", -5: None, 20192: None},
        "int",
    )
    check(fn.academic_year("a.b", "code"), {"Form_AY2019-20.xlsx": 1920, "notes": None})


def test_digests_map_one_to_one_to_distinct_rows(table):
    strings = [None, "", "null", 'a","b', "a", "b"]
    numbers = [0.0, -0.0, float("nan"), None]
    df = table("a string, b string, n double", *product(strings, strings, numbers))
    hashed_df = df.select("*", fn.digest(df.schema).alias("digest"))
    assert (
        hashed_df.select("digest").distinct().count()
        == hashed_df.distinct().count()
        == df.distinct().count()
    )


def test_disambiguate_names_suffixes_case_insensitive_duplicates():
    assert disambiguate_names(["a", "A", "a (2)", "b"]) == [
        "a",
        "A (2)",
        "a (2) (2)",
        "b",
    ]
