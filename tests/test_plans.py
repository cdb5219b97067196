"""Physical plans: scans read only the needed columns and the hot paths stay in the JVM."""

import os

from pyspark.sql import functions as F

from drivefleet.plans import jobs
from drivefleet.sources.file_tree import choose_files, list_file_tree
from drivefleet.sources.scan import parse_lines


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_failure_rates_reads_two_columns_once_without_python(spark, data_root):
    text = plan(jobs.failure_rates(spark, os.path.join(data_root, "sf0.01")))
    assert text.count("FileScan parquet") == 1
    assert "ReadSchema: struct<model:string,failure:smallint>" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_failure_rows_pushes_the_filter_to_the_scan(spark, data_root):
    text = plan(jobs.failure_rows(spark, os.path.join(data_root, "sf0.01")))
    assert "EqualTo(failure,1)" in text


def test_new_rows_reads_only_required_cells(spark, data_root):
    text = plan(jobs.new_rows(spark, os.path.join(data_root, "sf0.01")))
    assert "smart_" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "Python" not in text


def test_file_parse_runs_in_the_jvm(spark, data_root):
    text = plan(jobs.align_schema(spark, os.path.join(data_root, "sf0.01")))
    assert "Python" not in text and "ArrowEval" not in text


def test_file_tree_reads_each_kind_of_file_once_per_root(spark, scratch):
    roots = [os.path.join(scratch, name) for name in ("daily", "backfill")]
    for root in roots:
        os.makedirs(root)
    text = plan(choose_files(list_file_tree(spark, roots), roots))
    assert text.count("Scan binaryFile") == 4


def test_line_parse_keeps_no_parsed_file_in_a_row(spark):
    files = spark.createDataFrame([(1, "date,model\n2023-07-01,M\n")], "file_id long, body string")
    lines = parse_lines(files)
    assert lines.count() == 2
    assert not any("array<array" in kind for _, kind in lines.dtypes)


def test_each_delivery_is_dealt_out_to_several_tasks(spark):
    """Rows in row_id order put one delivery into a few neighbouring pieces of a table."""
    rows = spark.range(200_000, numPartitions=4).selectExpr("id AS row_id", "sha2(cast(id AS string), 512) AS model")
    parts = jobs.deliveries(rows, 4)
    held = [[r["count"] for r in part.groupBy(F.spark_partition_id()).agg(F.count("model").alias("count"), F.max("model")).collect()] for part in parts]
    assert sum(map(sum, held)) == 200_000
    assert all(max(counts) < 0.6 * sum(counts) for counts in held)
