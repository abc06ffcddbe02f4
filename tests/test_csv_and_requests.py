"""CSV line parsing and request-body validation on odd rows built here (made up for the test)."""

import pytest

from shopcast.operators import requests as R


BODIES = [
    ('{"Store": 3, "DayOfWeek": 0, "Promo": 1, "StateHoliday": 0, "SchoolHoliday": 0, '
     '"Year": 2024, "Month": 1, "Day": 8}', []),
    ('{"Store": "007", "DayOfWeek": 3.0, "Promo": 1, "StateHoliday": 0, "SchoolHoliday": 0, '
     '"Year": 2024, "Month": 1, "Day": 8, "note": "extra"}', []),
    ('{"Store": "3.0", "DayOfWeek": 3.5, "Promo": true, "StateHoliday": null, "SchoolHoliday": 0, '
     '"Year": 2024, "Month": 1}', ["Store", "DayOfWeek", "Promo", "StateHoliday", "Day"]),
    ('{"store": 3, "DayOfWeek": 0, "Promo": 1, "StateHoliday": 0, "SchoolHoliday": 0, '
     '"Year": 2024, "Month": 1, "Day": 99999999999}', ["Store", "Day"]),
    ('{"Store": 3, "DayOfWeek": 0', ["body"]),
    ('[1, 2]', ["body"]),
    ('null', ["body"]),
    ('', ["body"]),
]


def test_request_bodies(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "request_id bigint, body string")
    got = {r["request_id"]: list(r["bad_fields"]) for r in R.parse_bodies(df).collect()}
    for i, (_, expected) in enumerate(BODIES):
        assert got[i] == expected, BODIES[i][0]
    typed = R.parse_bodies(df).where("valid").orderBy("request_id").select("Store", "DayOfWeek").collect()
    assert [tuple(r) for r in typed] == [(3, 0), (7, 3)]


@pytest.mark.parametrize("line,expected", [
    ('a,"b,c",d', ["a", "b,c", "d"]),
    (',,', ["", "", ""]),
    ('"",x', ["", "x"]),
])
def test_split_fields(spark, line, expected):
    from pyspark.sql import functions as F

    from shopcast.sources.csv_lines import split_fields
    got = spark.createDataFrame([(line,)], "l string").select(split_fields(F.col("l"))).first()[0]
    assert list(got) == expected


def test_long_quoted_field_and_single_carriage_return(spark):
    from shopcast.sources.csv_lines import parse_lines
    long = '"' + "x" * 1_000_000 + '""' * 50_000 + '"'
    rows = parse_lines(spark.createDataFrame([(1, 2, f"a,{long},b"), (1, 3, "ab\r\r")],
                                             "upload_id bigint, line_no int, line string")).collect()
    fields = {r["line_no"]: r["fields"] for r in rows}
    assert [len(f) for f in fields[2]] == [1, 1_050_000, 1]
    assert fields[3] == ["ab\r"]


@pytest.mark.parametrize("after", [" garbage", "{}", ", {}", ', "x": 1', "]", "}", "], [1"])
def test_text_after_the_object_refuses_the_body(spark, after):
    body = BODIES[0][0] + after
    row = R.parse_bodies(spark.createDataFrame([(body,)], "body string")).first()
    assert row["bad_fields"] == ["body"] and row["Store"] is None


@pytest.mark.parametrize(("extra", "store"), [
    (', "note": 1, "note": 2', 3), (', "Store": 4', 4), (', "list": [{"a": 1}, {"b": "}]"}]', 3)])
def test_repeated_and_nested_extra_fields_are_ignored(spark, extra, store):
    row = R.parse_bodies(spark.createDataFrame([(BODIES[0][0][:-1] + extra + "} ",)], "body string")).first()
    assert row["valid"] and row["Store"] == store


@pytest.mark.parametrize(("old", "new"), [('"', "'"), ('"Day": 8', '"Day": 8, "x": NaN'), ('"Day": 8', '"Day": 08')])
def test_loose_json_is_refused(spark, old, new):
    row = R.parse_bodies(spark.createDataFrame([(BODIES[0][0].replace(old, new),)], "body string")).first()
    assert row["bad_fields"] == ["body"]


def test_line_break_after_digits_is_refused(spark):
    body = BODIES[0][0].replace('"Store": 3', '"Store": "3\\n"')
    assert R.parse_bodies(spark.createDataFrame([(body,)], "body string")).first()["bad_fields"] == ["Store"]
