"""Data quality audits of the feed, terminals and stores, and segment job tuning studies."""

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators import health, occupancy, parsing, studies
from cabtrail.plans.inputs import load_city_pings, load_feed_pings
from cabtrail.sources.tables import read_table


def segment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored segment for key mismatches, out-of-order points and duplicates."""
    return health.audit_segments(read_table(spark, data_dir, "stored_segments"))


def segment_size_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure segment sizes and buffered pings across window durations and geohash precisions."""
    return studies.compute_segment_sizes(load_city_pings(spark, data_dir))


def lateness_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the late data the segment stream would drop at several watermark delays."""
    return studies.compute_late_data_loss(load_feed_pings(spark, data_dir))


def change_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pick-ups and drop-offs that differ between arrival order and event-time order."""
    return occupancy.find_delta_mismatches(load_city_pings(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed volume, invalid lines, duplicates, coverage and latency per half-hour window."""
    return health.feed_health(
        parsing.parse_lines(read_table(spark, data_dir, "ping_messages"))
    )


def terminal_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing GPS fixes, duplicates, out-of-order pings, interval and gaps per terminal."""
    return health.terminal_health(read_table(spark, data_dir, "pings"))
