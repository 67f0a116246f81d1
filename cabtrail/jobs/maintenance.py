"""Reset, rebuild and compact the four keyed stores. Stop their streaming jobs first."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from cabtrail.functions.geo import CITY_BBOX, STRIP_BBOX
from cabtrail.jobs.ingest import accepted
from cabtrail.operators import entries, filters, segments
from cabtrail.operators.parsing import FeedConfig
from cabtrail.parallel import side_by_side
from cabtrail.scratch import stage
from cabtrail.sinks import stores
from cabtrail.sinks.stores import KEYED_STORES


def reset_stores(
    spark: SparkSession, output: str, names: Iterable[str] = KEYED_STORES
) -> None:
    """Create or truncate stores. Their streams then restart from the earliest message."""
    with side_by_side(spark) as submit:
        for name in set(names):
            submit(KEYED_STORES[name](spark, output).reset)


def compact_stores(
    spark: SparkSession, output: str, names: Iterable[str] = KEYED_STORES
) -> None:
    """Compact each store's upserts into one sorted directory to avoid merge-on-read."""
    for name in names:
        table = KEYED_STORES[name](spark, output)
        if table.exists():
            table.compact()


def print_obsolete(
    spark: SparkSession, output: str, names: Iterable[str] = KEYED_STORES
) -> None:
    """Print the stores' obsolete directories for manual deletion."""
    for name in names:
        for path in KEYED_STORES[name](spark, output).obsolete_folders():
            print(path)


def count_entries(spark: SparkSession, output: str) -> DataFrame:
    """Return each store's ``existed`` flag at call time and its ``entries`` count."""
    count_dfs = []
    for name, open_store in KEYED_STORES.items():
        table = open_store(spark, output)
        count_dfs.append(
            table.read().select(
                lit(name).alias("table_name"),
                lit(table.exists()).alias("existed"),
                count_distinct(*table.key).alias("entries"),
            )
        )
    return reduce(lambda acc, df: acc.unionByName(df), count_dfs)


def rebuild_stores(
    messages: DataFrame, output: str, rules: FeedConfig = FeedConfig()
) -> DataFrame:
    """Reset all stores, reload them from the messages, and report entry counts at each step."""
    spark = messages.sparkSession
    with accepted(messages, output, "rebuild", rules) as valid_df:
        pings = stage(valid_df.drop("line"))
    strip_df = filters.filter_by_bbox(pings, STRIP_BBOX)
    city_df = filters.filter_by_bbox(pings, CITY_BBOX)

    initial_counts_df = count_entries(spark, output)
    reset_stores(spark, output)
    reset_counts_df = count_entries(spark, output)
    entries_by_store = {
        stores.point_archive: entries.build_archive_entries(strip_df),
        stores.cell_minute: entries.simple_points(city_df, rules.zone),
        stores.daily: entries.build_daily_entries(city_df, rules.zone),
    }
    with side_by_side(spark) as submit:
        for open_store, entries_df in entries_by_store.items():
            table = open_store(spark, output)
            submit(table.replace, table.last_arrivals(entries_df))
        segment_pages_df = segments.build_segments(strip_df, zone=rules.zone)
        submit(stores.segments(spark, output).replace, segment_pages_df)
    rebuilt_counts_df = count_entries(spark, output)

    return (
        initial_counts_df.withColumnRenamed("entries", "entries_before")
        .join(
            reset_counts_df.selectExpr("table_name", "entries AS entries_after_reset"),
            "table_name",
        )
        .join(
            rebuilt_counts_df.selectExpr("table_name", "entries AS entries_rebuilt"),
            "table_name",
        )
    )
