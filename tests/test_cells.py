"""Cell rules on small rows built here, including odd ones."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivefleet.functions import annual_failure_rate, clean, csv_fields, csv_records, is_iso_date, month_of
from drivefleet.functions import whole_number


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_clean_trims_unicode_white_space_only(spark):
    # Made-up cells for the test: tab, U+3000, a trailing U+200B, blanks and NULL-like text.
    values = ["  a b ", "\tx ", "　y　", "z​", "   ", "", None, "NULL", " n/a "]
    got = [r[0] for r in one_col(spark, values).select(clean("v")).collect()]
    assert got == ["a b", "x", "y", "z​", None, None, None, "NULL", "n/a"]


def test_clean_is_idempotent(spark):
    values = ["  a  ", "b", None, " "]
    df = one_col(spark, values).select(clean("v").alias("v"))
    assert df.collect() == df.select(clean("v").alias("v")).collect()


def test_whole_number_accepts_loose_whole_numbers(spark):
    values = ["01", "+1", "1.0", "1.00", "-1", "8.001563222016E+12", "4.00079E+12", "9223372036854775807",
              "1.5", "n/a", "NULL", "9223372036854775808", "-9223372036854775808", ".0", "1e3", "1.", None]
    got = [r[0] for r in one_col(spark, values).select(whole_number("v")).collect()]
    assert got == [1, 1, 1, 1, -1, 8001563222016, 4000790000000, 9223372036854775807,
                   None, None, None, None, -9223372036854775808, 0, 1000, 1, None]


def test_whole_number_respects_smallint_range(spark):
    values = ["32767", "32768", "-32768", "2", "1.0"]
    got = [r[0] for r in one_col(spark, values).select(whole_number("v", T.ShortType())).collect()]
    assert got == [32767, None, -32768, 2, 1]


def test_dates_are_text_and_month_needs_padding(spark):
    values = ["2024-01-05", "2024-1-5", "1/5/2024", "2024-02-30", "2024-02-29", None]
    rows = one_col(spark, values).select(is_iso_date("v"), month_of("v")).collect()
    assert [tuple(r) for r in rows] == [(True, "2024-01"), (False, "unknown"), (False, "unknown"),
                                        (False, "unknown"), (True, "2024-02"), (False, "unknown")]


def test_rate_is_double_arithmetic(spark):
    df = spark.createDataFrame([(1, 7), (1, 3), (0, 5)], "f long, d long")
    got = [r[0] for r in df.select(annual_failure_rate("f", "d")).collect()]
    assert got == [(100.0 * 1) / (7 / 365.0), (100.0 * 1) / (3 / 365.0), 0.0]
    assert abs(got[0] - 5214.285714285714) < 1e-9


def parse_with_spark(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = df.select(F.transform(csv_records("body"), csv_fields).alias("p")).collect()
    return [[list(x) for x in r.p] for r in rows]


def parse_with_python(body):
    return [x for x in csv.reader(io.StringIO(body, newline="")) if x]


def test_csv_special_cases(spark):
    bodies = ['a,b\r\n"x, ""y""",2\n\n"multi\nline",3\n', 'h\n', "h1,h2\n1,\n,2", "", "a\n7,or\"d\n"]
    assert parse_with_spark(spark, bodies) == [parse_with_python(b) for b in bodies]


cell = st.one_of(
    st.text(alphabet="abc 1. ", max_size=4),
    st.builds(lambda s: '"' + s.replace('"', '""') + '"', st.text(alphabet='ab,"\n ', max_size=5)),
)
record = st.lists(cell, min_size=1, max_size=4).map(",".join)
body = st.lists(record, min_size=0, max_size=5).flatmap(
    lambda recs: st.sampled_from(["\n", "\r\n"]).map(lambda nl: nl.join(recs)))


@settings(max_examples=40, deadline=None)
@given(st.lists(body, min_size=1, max_size=6))
def test_csv_matches_python_reader(spark, bodies):
    assert parse_with_spark(spark, bodies) == [parse_with_python(b) for b in bodies]
