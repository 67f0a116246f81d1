"""Store, load and clean daily trajectories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, max_by, min_by

from cabtrail.functions import clock
from cabtrail.functions.geo import CITY_BBOX, BoundingBox
from cabtrail.jobs.ingest import accepted
from cabtrail.operators import entries, filters, tracks
from cabtrail.operators.parsing import FeedConfig
from cabtrail.scratch import stage
from cabtrail.sinks import stores
from cabtrail.sinks.dataset import Dataset, KeyedTable

_LOAD_LOG_SCHEMA = (
    "load_day STRING, event_day STRING, n_pings BIGINT, n_inserted BIGINT, n_matched BIGINT, "
    "n_total BIGINT"
)
_TRACK_POINT_SCHEMA = "taxi_id STRING, utc BIGINT, lon DOUBLE, lat DOUBLE"


def store_history(
    pings: DataFrame, output: str, box: BoundingBox = CITY_BBOX, zone: str = clock.UTC
) -> DataFrame:
    """Upsert historical pings as daily trajectories and return a summary row per stored one."""
    table = stores.daily(pings.sparkSession, output)
    table.upsert(
        table.last_arrivals(
            entries.build_daily_entries(filters.usable(pings, box), zone)
        )
    )
    endpoint_aggs = [
        agg_func(column, "utc").alias(f"{prefix}_{column}")
        for prefix, agg_func in (("first", min_by), ("last", max_by))
        for column in ("utc", "lon", "lat")
    ]
    return (
        table.read()
        .groupBy("traj_id")
        .agg(
            count("*").alias("n_points"),
            F.sum("n_replaced").alias("n_replaced"),
            *endpoint_aggs,
        )
    )


def load_days(
    messages: DataFrame, output: str, rules: FeedConfig = FeedConfig(CITY_BBOX)
) -> DataFrame:
    """Incrementally load each arrival day missing from the load log, and return the log.

    Each load is tagged with its message count. A day that has received more messages since its
    last load is reloaded, and its log rows then describe the latest load.
    """
    table = stores.daily(messages.sparkSession, output)
    log_path = f"{output}/daily_load_log/generation-{table.generation()}"
    load_log = KeyedTable(table.spark, log_path, _LOAD_LOG_SCHEMA, key=["load_day"])
    day_start = clock.window_start(clock.DAY_MS, "unix_millis(received_at)").alias(
        "utc"
    )
    days = (
        messages.groupBy(day_start)
        .count()
        .select("utc", clock.day_label(), "count")
        .collect()
    )
    for start_ms, load_day, n_messages in sorted(days):
        tag = f"load-{load_day}-{n_messages}"
        if load_log.has(tag):
            continue
        day_messages = messages.filter(
            f"received_at >= timestamp_millis({start_ms})"
            f" AND received_at < timestamp_millis({start_ms + clock.DAY_MS})"
        )
        with accepted(day_messages, output, f"load_{load_day}", rules) as pings:
            metrics = _upsert_entries(
                entries.build_daily_entries(pings, rules.zone), table, tag
            )
        load_log.append(metrics.withColumn("load_day", lit(load_day)), tag)
    return load_log.read()


def clean_tracks(
    pings: DataFrame, output: str, box: BoundingBox = CITY_BBOX
) -> DataFrame:
    """Write position spikes and cleaned tracks to separate datasets; return the cleaned tracks."""
    spark = pings.sparkSession
    points = tracks.deduplicate_pings(filters.usable(pings, box)).select(
        "taxi_id", "utc", "lon", "lat"
    )
    flagged = stage(tracks.flag_spikes(points, box))
    Dataset(spark, f"{output}/spikes", _TRACK_POINT_SCHEMA).replace(
        flagged.filter("is_spike")
    )
    cleaned = Dataset(
        spark, f"{output}/clean_tracks", f"{_TRACK_POINT_SCHEMA}, step_m DOUBLE"
    )
    cleaned.replace(tracks.with_step_distance(flagged.filter("NOT is_spike")))
    return cleaned.read()


def _upsert_entries(incoming: DataFrame, table: KeyedTable, tag: str) -> DataFrame:
    """Upsert entries that are new or have a higher ``seq``, and return load metrics per day."""
    incoming = stage(table.last_arrivals(incoming))
    existing = table.read_days_of(incoming, before=tag)
    joined = incoming.join(
        existing.selectExpr(*table.key, "seq AS stored_seq"), list(table.key), "left"
    )
    changes = joined.filter("stored_seq IS NULL OR stored_seq < seq")
    table.upsert(changes.repartitionByRange(*table.key), tag)
    counts = joined.groupBy(table.day.alias("day")).agg(
        expr("sum(n_replaced + 1) AS n_pings"),
        expr("count_if(stored_seq IS NULL) AS n_inserted"),
        count("stored_seq").alias("n_matched"),
    )
    return counts.join(existing.groupBy("day").count(), "day", "left").selectExpr(
        "*", "day AS event_day", "n_inserted + coalesce(count, 0) AS n_total"
    )
