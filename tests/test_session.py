"""Session settings that keep jobs within their memory."""

from pyspark.sql import functions as F

from trawler.session import new_work_dir, store
from trawler.sources.progress import skip_done_rows


def test_a_table_that_is_small_only_on_disk_is_not_broadcast(spark):
    keys = spark.range(0, 1_000_000, 1, 2).select(F.lit("links/a.csv").alias("source_file"), F.col("id").alias("row_no"))
    done = store(keys.withColumn("outcome", F.lit("ok")), new_work_dir(spark, "done"))
    rows = store(keys.withColumn("link", F.lit("http://a.example/")), new_work_dir(spark, "rows"))
    left = skip_done_rows(rows, done)
    assert "BroadcastExchange" not in left._jdf.queryExecution().executedPlan().toString()
    assert left.isEmpty()
