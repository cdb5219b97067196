"""Values at the edges: long cells, many decimals, SMART values near the BIGINT maximum,
models that retire, loads without a loadable file. All inputs are made up."""

import pytest

from drivefleet.functions.cells import whole_number
from drivefleet.functions.csv_text import csv_fields, csv_records
from drivefleet.operators import fleet, rates
from drivefleet.operators.reliability import weibull_fit
from drivefleet.plans.load import load_file_tree
from drivefleet.plans.session import unique_name
from drivefleet.plans.store import SnapshotStore

FILES = "file_id long, root string, path string, member string, member_index int, arrived_at timestamp, byte_size long, body string"
HEADER = "date,serial_number,model,capacity_bytes,failure"


def test_long_quoted_cell_and_lone_cr(spark):
    cell = 'a""b,\r\n' * 20_000
    body = f'x,y\r\n"{cell}",1\r\np\rq,2\n'
    df = spark.createDataFrame([(body,)], "body string").select(csv_records("body").alias("r"))
    records = df.selectExpr("explode(r) AS record").select(csv_fields("record").alias("f")).collect()
    assert [r.f for r in records] == [["x", "y"], [cell.replace('""', '"'), "1"], ["p\rq", "2"]]


def test_whole_numbers_are_decided_by_their_digits(spark):
    cells = {"1.00000000000000000000001": None, "1e-25": None, "0.0e-99": 0, "1500e-2": 15, "-1.20e1": -12, "9.223372036854775807e18": 2**63 - 1,
             "9223372036854775808.0": None, "1e400": None, ".5e1": 5, "100.": 100, ".": None, "1e99999999999": None}
    rows = spark.createDataFrame([(k,) for k in cells], "v string").select("v", whole_number("v").alias("n")).collect()
    assert {r.v: r.n for r in rows} == cells


def test_bands_of_huge_values(spark):
    df = spark.createDataFrame([("M", 1, v, v) for v in (2**63 - 1, 9007199254740999999, 8766, 8765, 4)],
                               "model string, failure int, smart_194_raw long, smart_9_raw long")
    assert {r.band for r in rates.afr_by_temperature(df).collect()} == {9223372036854775805, 9007199254740999995, 8765, 0}
    assert {r.age_years for r in rates.afr_by_power_on_years(df).collect()} == {v // 8766 for v in (2**63 - 1, 9007199254740999999, 8766, 4)}


def test_tiny_mean_is_exact(spark):
    df = spark.range(3_000_000).selectExpr("'M' AS model", "CAST(id = 5 AS BIGINT) AS smart_5_raw")
    assert fleet.smart_attribute_stats(df, ["smart_5_raw"]).first().mean_value == 1 / 3_000_000


def test_sketch_holds_for_every_model(spark):
    df = spark.range(60 * 50_000).selectExpr("concat('m', id % 60) AS model", "concat('s', id) AS serial_number")
    assert all(abs(r.drives - 50_000) <= 1_000 for r in fleet.distinct_drives_approx(df).collect())


def test_retired_model_has_no_drives_at_the_end_of_the_quarter(spark):
    df = spark.createDataFrame([("2024-01-05", "OLD", "a", 1), ("2024-01-05", "NEW", "b", 0), ("2024-03-31", "NEW", "b", 1)],
                               "date string, model string, serial_number string, failure int")
    assert {r.model: r.drives for r in rates.quarterly_failure_rates(df).collect()} == {"OLD": 0, "NEW": 1}


def test_weibull_without_a_maximum_has_no_row(spark):
    days = [("M", s, f"2024-01-{d:02d}", int(d == last and s < "c")) for s, last in (("a", 9), ("b", 9), ("c", 4)) for d in range(1, last + 1)]
    assert weibull_fit(spark.createDataFrame(days, "model string, serial_number string, date string, failure int")).collect() == []


@pytest.mark.parametrize("bodies, statuses", [
    ([f"{HEADER}\n2024-01-01,a\n"], ["malformed"]),
    ([f"{HEADER},nonsense\n2024-01-01,a,M,1,0,1\n"], ["bad_header"]),
    (["date,serial_number\n2024-01-01,a\n"], ["loaded"]),
    ([""], ["no_rows"]),
    ([], []),
])
def test_nothing_loadable_still_reports(spark, scratch, bodies, statuses):
    files = spark.createDataFrame([(i, "/r", f"{i}.csv", None, None, None, len(b), b) for i, b in enumerate(bodies)], FILES)
    store = SnapshotStore(spark, unique_name("none"), f"{scratch}/store").create()
    result = load_file_tree(files, store, ["/r"], load_id="one")
    assert [r.status for r in result.report.collect()] == statuses
    assert store.read().count() == 0
    good = spark.createDataFrame([(9, "/r", "9.csv", None, None, None, 1, f"{HEADER}\n2024-01-01,a,M,1,0\n")], FILES)
    for _ in range(2):  # the second is a replay of the first
        assert [r.inserted for r in load_file_tree(good, store, ["/r"], load_id="two").report.collect()] == [1]
    assert store.read().count() == 1


def test_strict_load_stores_nothing(spark, scratch):
    bodies = [f"{HEADER}\n2024-01-01,a,M,1,0\n", f"{HEADER},nonsense\n2024-01-01,b,M,1,0,1\n"]
    files = spark.createDataFrame([(i, "/r", f"{i}.csv", None, None, None, 1, b) for i, b in enumerate(bodies)], FILES)
    store = SnapshotStore(spark, unique_name("strict"), f"{scratch}/store").create()
    with pytest.raises(ValueError, match="1.csv"):
        load_file_tree(files, store, ["/r"], on_unknown="fail")
    assert store.read().count() == 0
