"""Fleet traffic reports: utilisation, congestion, density and flows between cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from cabtrail.functions import clock, geohash
from cabtrail.functions.geo import MAX_VALID_SPEED_KMH, distance_m
from cabtrail.operators import graphs, tracks
from cabtrail.operators.communities import find_communities
from cabtrail.operators.percentiles import histogram, compute_percentiles
from cabtrail.scratch import stage

FLOW_CELL_LENGTH = 6


def compute_daily_utilisation(track: DataFrame) -> DataFrame:
    """Compute each taxi's occupied and vacant time and distance per day."""
    totals = [
        expr(f"sum(IF({condition}, leg_{unit}, 0)) AS {state}_{unit}")
        for unit in ("ms", "m")
        for state, condition in (
            ("occupied", "passenger > 0"),
            ("vacant", "passenger <= 0"),
        )
    ]
    return (
        tracks.build_legs(track)
        .filter("passenger IS NOT NULL")
        .groupBy("taxi_id", clock.day_label().alias("day_label"))
        .agg(*totals)
        .withColumn("occupied_share", expr("occupied_ms / (occupied_ms + vacant_ms)"))
    )


def compute_congestion(track: DataFrame, cell_length: int = 6) -> DataFrame:
    """Compare occupied taxi speeds per cell and hour of day with the cell's free-flow speed."""
    probes = track.filter(
        f"passenger > 0 AND speed >= 0 AND speed <= {MAX_VALID_SPEED_KMH}"
    ).select(
        geohash.cell(cell_length).alias("cell_id"),
        clock.hour_of_day().alias("hour_of_day"),
        "speed",
    )
    group_keys = ["cell_id", "hour_of_day"]
    counts = histogram(probes, group_keys, "speed")
    agg_exprs = "sum(n) AS n_points", "sum(n * speed) / sum(n) AS mean_speed"
    hourly = compute_percentiles(
        counts, group_keys, "speed", *agg_exprs, median_speed=50
    )
    free_flow = compute_percentiles(counts, ["cell_id"], "speed", free_speed=85)
    return hourly.join(free_flow, "cell_id").withColumn(
        "speed_ratio", try_divide("median_speed", "free_speed")
    )


def compute_speed_percentiles(
    pings: DataFrame, cell_length: int = 5, accuracy: int = 1_000
) -> DataFrame:
    """Estimate moving taxis' speed percentiles per cell and hour of day (rank error 1/accuracy)."""
    percents = (15, 50, 85, 99)
    estimates = percentile_approx(
        "speed", [percent / 100 for percent in percents], accuracy
    )
    return (
        pings.filter("speed > 0 AND speed < double('inf')")
        .groupBy(
            geohash.cell(cell_length).alias("cell_id"),
            clock.hour_of_day().alias("hour_of_day"),
        )
        .agg(count("*").alias("n_pings"), estimates.alias("speeds"))
        .withColumns(
            {f"p{percent}": col("speeds")[i] for i, percent in enumerate(percents)}
        )
        .drop("speeds")
    )


def taxi_sketches(
    pings: DataFrame, cell_length: int = 5, log2_buckets: int = 14
) -> DataFrame:
    """Compute the ping count and a HyperLogLog sketch of taxi ids per cell and day."""
    # The sketch ignores empty strings, so hash the id to count the empty id too.
    sketch = hll_sketch_agg(xxhash64("taxi_id"), log2_buckets)
    return pings.groupBy(
        geohash.cell(cell_length).alias("cell_id"), clock.day_label().alias("day_label")
    ).agg(count("*").alias("n_pings"), sketch.alias("sketch"))


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct taxis per cell and day, with subtotals and grand total labelled ``all``."""
    return (
        sketches.cube("cell_id", "day_label")
        .agg(
            F.sum("n_pings").alias("n_pings"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_taxis"),
        )
        .fillna("all", ["cell_id", "day_label"])
    )


def cell_pyramid(
    track: DataFrame,
    min_length: int = geohash.COARSE_PRECISION,
    max_length: int = geohash.FINE_PRECISION,
) -> DataFrame:
    """Count points and exact distinct taxis per cell at every zoom level."""
    levels = (
        track.select(geohash.cell(max_length).alias("finest"), "taxi_id", "passenger")
        .withColumn(
            "cell_length", explode(lit(list(range(min_length, max_length + 1))))
        )
        .groupBy(left("finest", "cell_length").alias("cell_id"), "cell_length")
        .agg(
            count("*").alias("n_points"),
            expr("count_if(passenger > 0) AS n_occupied"),
            count_distinct("taxi_id").alias("n_taxis"),
        )
    )
    parent_window = Window.partitionBy(expr("left(cell_id, cell_length - 1)"))
    share = col("n_points") / F.sum("n_points").over(parent_window)
    return levels.withColumn(
        "parent_share", when(col("cell_length") > min_length, share)
    )


def get_cell_moves(legs: DataFrame, cell_length: int = FLOW_CELL_LENGTH) -> DataFrame:
    """Return the legs that end in a different cell, adding ``from_cell`` and ``to_cell``."""
    start = ("lon", "lat")
    end = ("next_lon", "next_lat")
    changes_cell = geohash.cell_index(cell_length, *start) != geohash.cell_index(
        cell_length, *end
    )
    return legs.filter(changes_cell).withColumns(
        {
            "from_cell": geohash.cell(cell_length, *start),
            "to_cell": geohash.cell(cell_length, *end),
        }
    )


def build_transition_graph(
    track: DataFrame, cell_length: int = FLOW_CELL_LENGTH
) -> DataFrame:
    """Build the directed graph of moves between cells, with volumes and speeds."""
    edges = (
        get_cell_moves(tracks.build_legs(track), cell_length)
        .groupBy("from_cell", "to_cell")
        .agg(
            count("*").alias("n_moves"),
            count_distinct("taxi_id").alias("n_taxis"),
            expr(f"sum(leg_m) / (sum(leg_ms) / {clock.SECOND_MS}) AS speed_mps"),
        )
    )
    outgoing_total = F.sum("n_moves").over(Window.partitionBy("from_cell"))
    return edges.withColumn("move_share", col("n_moves") / outgoing_total)


def compute_flow_rank(transitions: DataFrame) -> DataFrame:
    """Compute each cell's PageRank in the transition graph, weighted by move share."""
    edges = transitions.selectExpr(
        "from_cell AS src", "to_cell AS dst", "move_share AS share"
    )
    return graphs.page_rank(edges).withColumnRenamed("node", "cell_id")


def flow_regions(transitions: DataFrame) -> DataFrame:
    """Group cells into regions by community detection, labelling each with its lowest cell id."""
    edges = transitions.selectExpr(
        "from_cell AS src", "to_cell AS dst", "n_moves AS weight"
    )
    return find_communities(edges).selectExpr(
        "node AS cell_id", "strength", "community region_id"
    )


def compute_travel_times(
    transitions: DataFrame, n_sources: int = 5, cell_length: int = FLOW_CELL_LENGTH
) -> DataFrame:
    """Compute shortest travel times from the busiest cells to every reachable cell.

    Edge costs are based on observed speeds.
    """
    for prefix in ("from", "to"):
        lon, lat = geohash.cell_centre(cell_length, f"{prefix}_cell")
        transitions = transitions.withColumns(
            {f"{prefix}_lon": lon, f"{prefix}_lat": lat}
        )
    edges = stage(
        transitions.select(
            col("from_cell").alias("src"),
            col("to_cell").alias("dst"),
            try_divide(distance_m("from_", "to_"), "speed_mps").alias("cost"),
            "n_moves",
        )
    )
    busiest_cells = (
        edges.groupBy(col("src").alias("source"))
        .agg(F.sum("n_moves").alias("n_moves"))
        .orderBy(desc("n_moves"), "source")
        .limit(n_sources)
    )
    return graphs.shortest_paths(edges, busiest_cells).selectExpr(
        "source AS source_cell", "node AS cell_id", "total AS travel_s"
    )
