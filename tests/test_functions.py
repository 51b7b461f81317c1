"""Edge-case tests for column expressions."""

from datetime import date

import pytest

from reelrank.functions import dates, lists, numbers, text, vectors
from tests.support import make_df, plain, collect_rows

CASES = {
    numbers.parse_id: (
        "string",
        {
            "007": 7,
            "+5": 5,
            "-9223372036854775808": -(2**63),
            **dict.fromkeys(
                [
                    "9223372036854775808",
                    " 1",
                    "1\n",
                    "1.0",
                    "",
                    "-",
                    "١",
                    "1e2",
                    "1L",
                    None,
                ]
            ),
        },
    ),
    numbers.parse_seconds: (
        "string",
        {"2147483647": 2**31 - 1, "-1": -1, "2147483648": None, "1700000000000": None},
    ),
    numbers.parse_score: (
        "string",
        {
            "4": 4.0,
            "-4.": -4.0,
            ".5": 0.5,
            "\t4.5E0 ": 4.5,
            "1e-999": 0.0,
            **dict.fromkeys(
                ["NaN", "inf", "1e999", "4d", "0x1p2", ".", "", " 4", "4 5", None]
            ),
        },
    ),
    numbers.plain_decimal: (
        "double",
        {
            4.0: "4.0",
            3.25: "3.25",
            -0.00012: "-0.00012",
            1e7: "10000000.0",
            12345678.9: "12345678.9",
            None: None,
        },
    ),
    text.trimmed: ("string", {"\t a b\x00": "a b", " a ": " a ", "  ": "", None: None}),
    text.words: (
        "string",
        {
            "R2-D2's 夜": ["R2", "D2", "s", "夜"],
            "cafés ½": ["cafe", "s"],
            "": [],
            None: None,
        },
    ),
    text.comma_pieces: (
        "string",
        {",a,, b,,": ["", "a", "", " b"], "": [], ",": [], None: None},
    ),
    text.name_id: (
        "string",
        {
            "abc": 96354,
            "Aa": 2112,
            "BB": 2112,
            "polygenelubricants": -(2**31),
            "😀": 1772899,
            "": 0,
            None: None,
        },
    ),
    dates.yearmonth: (
        "bigint",
        {1260759144: 200912, 1451606399: 201512, 1451606400: 201601, -1: 196912},
    ),
    dates.utc_day: ("bigint", {86399: date(1970, 1, 1), -1: date(1969, 12, 31)}),
    dates.release_date: (
        "string",
        {
            "March 4, 2011": date(2011, 3, 4),
            "fEBRUARY 29, 2020": date(2020, 2, 29),
            "May 05, 2001": date(2001, 5, 5),
            **dict.fromkeys(
                [
                    "February 30, 2020",
                    "Mar 4, 2011",
                    "2020",
                    "2020-06-15",
                    "May 5, 2001\n",
                    "",
                    None,
                ]
            ),
        },
    ),
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_on_edge_cases(spark, function):
    dtype, expected = CASES[function]
    input_df = make_df(spark, [(value,) for value in expected], f"value {dtype}")
    assert dict(collect_rows(input_df.select("value", function("value")))) == dict(
        map(plain, expected.items())
    )


def test_sort_by_score_orders_by_rounded_or_exact_score_then_id(spark):
    recs_df = make_df(
        spark, [([(3, 0.7000001), (1, 0.5), (2, 0.7)],)], f"recs {lists.RECS_SCHEMA}"
    )
    sorted_df = recs_df.select(
        lists.sort_by_score("recs")["mid"],
        lists.sort_by_score("recs", rounded=False)["mid"],
    )
    assert collect_rows(sorted_df) == [((2, 3, 1), (3, 2, 1))]


def test_take_first_n_accepts_any_length(spark):
    recs = [(1, 1.0), (2, 0.5)]
    cases = [
        (recs, 1),
        (recs, 2**31 - 1),
        (recs, 0),
        (recs, -1),
        (recs, None),
        (None, 3),
    ]
    truncated_df = make_df(spark, cases, f"recs {lists.RECS_SCHEMA}, n int").select(
        lists.take_first_n("recs", "n")["mid"]
    )
    assert [row[0] for row in collect_rows(truncated_df)] == [
        (1,),
        (1, 2),
        (),
        (),
        (),
        (),
    ]


def test_dot_product_is_null_for_null_vector(spark):
    pairs_df = make_df(
        spark,
        [([1.0, 2.0], [3.0, -4.0]), ([1.0, 2.0], None)],
        "a array<double>, b array<double>",
    )
    assert collect_rows(pairs_df.select(vectors.dot("a", "b"))) == [(-5.0,), (None,)]
