"""Drive warnings against a plain loop over all lines, however they fall into batches."""

from drivefleet.streaming.alerts import COUNTERS, drive_alert_stream, drive_alerts

SCHEMA = "row_id long, date string, serial_number string, model string, capacity_bytes string, failure string, " + ", ".join(
    f"{c} string" for c in COUNTERS)
BIG = 2**62
# Made-up lines: (serial number, date, counters).
LINES = [("a", "2024-01-01", "0", None, "1", "1"), ("b", "2024-01-05", "4", "0", "0", "0"), ("a", "2024-01-01", "9", "9", "9", "9"),
         ("b", "2024-01-02", "1", "0", "0", "0"), ("a", "2024-01-02", None, "5", "1", "1"), ("c", "2024-01-01", str(BIG), "0", "0", "0"),
         ("b", "2024-01-06", "4", "0", "0", "0"), ("a", "2024-1-3", "8", "8", "8", "8"), ("a", "2024-01-03", "7", "5", "2.0", " 2 "),
         ("c", "2024-01-02", str(BIG + 1), "0", "0", "n/a"), ("a", "2024-01-04", "8", "9", "9", "9"), ("", "2024-01-01", "1", "1", "1", "1")]
WANT = [("a", 8, "2024-01-03", "smart_197_raw,smart_198_raw"), ("c", 9, "2024-01-02", "smart_5_raw")]


def test_first_rise_per_drive_across_batches_and_restarts(spark, scratch):
    rows = [(n, date, serial, "M", "1", "0", *counters) for n, (serial, date, *counters) in enumerate(LINES)]
    for cuts in ([0, 12], [0, 4, 9, 12]):
        work = f"{scratch}/{len(cuts)}"
        for low, high in zip(cuts, cuts[1:]):
            spark.createDataFrame(rows[low:high], SCHEMA).write.mode("append").parquet(f"{work}/landing")
            for _ in range(2):  # a start without new lines changes nothing
                stream = spark.readStream.schema(SCHEMA).parquet(f"{work}/landing")
                drive_alert_stream(stream, f"{work}/alerts", f"{work}/checkpoint").awaitTermination()
        found = drive_alerts(spark, f"{work}/alerts").collect()
        assert sorted((r.serial_number, r.row_id, r.date, r.risen) for r in found) == WANT
