"""Test row history tracking on large synthetic dumps."""

from pyspark.sql.functions import col, format_string, lit, repeat, spark_partition_id

from tests.comparison import collect_row_counts, session_settings
from wardledger.dumps.history import restore_keyed_rows


def test_restore_keyed_rows_scales_partition_count_with_input_size(spark):
    insert_template = (
        "INSERT INTO `services` (`service_id`, `name`, `note`) VALUES (%d,'%d','%s');"
    )
    line_text = format_string(
        insert_template, col("id") % 500, "id", repeat(lit("x"), 110_000)
    )
    lines_df = (
        spark.range(1000)
        .select(lit(1), "id", line_text)
        .toDF("file_id", "line_no", "line_text")
    )
    dumps_df = spark.createDataFrame([(1, 7)], "file_id int, site_id long")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        restored_df = restore_keyed_rows(dumps_df, lines_df, ["services"])
        actual = collect_row_counts(
            restored_df.select("row_id", "content.name", spark_partition_id())
        )
    assert sorted(row[:2] for row in actual.elements()) == [
        (key, str(key + 500)) for key in range(500)
    ]
    assert len({partition_id for *_, partition_id in actual}) == 4
