"""Tests that the segment size study scales its partition count with the input size."""

from made_up import MIDNIGHT
from pyspark.sql.functions import spark_partition_id
from support import collect_sorted_tuples

from cabtrail.operators import studies
from cabtrail.operators.percentiles import histogram


def test_segment_count_per_partition_is_bounded(spark, monkeypatch):
    partition_sizes = []

    def histogram_spy(segments, *args):
        task_counts = (
            segments.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        partition_sizes.extend(count for _, count in task_counts.collect())
        return histogram(segments, *args)

    monkeypatch.setattr(studies, "histogram", histogram_spy)
    n = 400_000
    pings = spark.range(n).selectExpr(
        "string(id) taxi_id",
        f"{MIDNIGHT} + id % 1000 utc",
        "114 + id / 1e6 lon",
        "30D lat",
    )
    sizes = studies.compute_segment_sizes(pings)
    assert (
        collect_sorted_tuples(sizes, "n_segments", "max_points", "peak_window_points")
        == [(n, 1, n)] * 15
    )
    assert sum(partition_sizes) == 15 * n and max(partition_sizes) <= 500_000
