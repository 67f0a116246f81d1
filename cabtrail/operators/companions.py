"""Detect co-travelling taxis and spatially similar trajectories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
    size,
    sort_array,
)

from cabtrail.functions import clock, geohash
from cabtrail.functions.text import trajectory_id
from cabtrail.operators.joins import blocked_join
from cabtrail.scratch import stage

# With 128 bands of 5 hashes, the false negative rate is 1.7% at a Jaccard similarity of 0.5 and
# negligible at 0.6. Only 0.1% of the pairs at 0.1 become candidates.
_HASHES_PER_BAND = 5
_BANDS_PER_SEED = 8
_SEEDS = 16


def find_co_travellers(
    pings: DataFrame,
    min_minutes: int = 5,
    cell_length: int = geohash.FINE_PRECISION,
    crowd: int = 32,
) -> DataFrame:
    """Return pairs of taxis that were in the same cell in at least ``min_minutes`` distinct minutes.

    Uses prefix filtering: a qualifying pair must also co-occur outside either taxi's
    ``min_minutes - 1`` largest (minute, cell) buckets. Those buckets are deferred if they hold more
    than ``crowd`` taxis: they are excluded from pair generation and only checked for candidate
    pairs found elsewhere. The result is exact.
    """
    bucket_key = ["minute", "cell"]
    visits = pings.select(
        "taxi_id",
        clock.window_start(clock.MINUTE_MS).alias("minute"),
        geohash.cell_index(cell_length).alias("cell"),
    )
    taxi_counts = visits.groupBy(*bucket_key).agg(
        count_distinct("taxi_id").alias("n_taxis")
    )
    shared_visits = stage(
        visits.join(stage(taxi_counts.filter("n_taxis > 1")), bucket_key).distinct()
    )
    rank_window = Window.partitionBy("taxi_id").orderBy(desc("n_taxis"), *bucket_key)
    deferred_visits = stage(
        shared_visits.filter(col("n_taxis") > crowd)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") < min_minutes)
        .select("taxi_id", *bucket_key)
    )
    prefix_visits = shared_visits.join(
        deferred_visits, ["taxi_id", *bucket_key], "left_anti"
    )
    cooccurrences = (
        blocked_join(
            prefix_visits.selectExpr("taxi_id AS taxi_a", *bucket_key),
            prefix_visits.selectExpr("taxi_id AS taxi_b", *bucket_key),
            bucket_key,
        )
        .filter("taxi_a < taxi_b")
        .select("taxi_a", "taxi_b", "minute")
    )
    if not deferred_visits.isEmpty():
        cooccurrences = stage(cooccurrences)
        deferred_matches = (
            cooccurrences.selectExpr(
                "stack(2, taxi_a, taxi_b, taxi_b, taxi_a) AS (taxi_id, partner)"
            )
            .distinct()
            .join(deferred_visits, "taxi_id")
            .join(
                shared_visits.withColumnRenamed("taxi_id", "partner"),
                ["partner", *bucket_key],
                "left_semi",
            )
        )
        cooccurrences = cooccurrences.union(
            deferred_matches.selectExpr(
                "least(taxi_id, partner)", "greatest(taxi_id, partner)", "minute"
            )
        )
    return (
        cooccurrences.groupBy("taxi_a", "taxi_b")
        .agg(
            count_distinct("minute").alias("n_minutes"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
        )
        .filter(col("n_minutes") >= min_minutes)
    )


def find_similar_trajectories(
    track: DataFrame,
    cell_length: int = 7,
    min_cells: int = 20,
    min_jaccard: float = 0.5,
) -> DataFrame:
    """Return daily trajectory pairs whose cell sets have a similarity of at least ``min_jaccard``.

    Candidates come from MinHash LSH, so a few pairs near 0.5 may be missed, but the reported values
    are exact. Identical cell sets are deduplicated before comparison. The size of a set is bounded
    by the number of cells in the area.
    """
    trajectory_cells = stage(
        track.groupBy(trajectory_id().alias("traj_id"))
        .agg(sort_array(collect_set(geohash.cell_index(cell_length))).alias("cells"))
        .filter(size("cells") >= min_cells)
        .withColumn("shape", expr("unhex(sha2(CAST(cells AS STRING), 256))"))
    )
    cell_sets = stage(
        trajectory_cells.select("shape", "cells").dropDuplicates(["shape"])
    )

    def select_with_suffix(
        df: DataFrame, suffix: str, *columns: str, keep: tuple[str, ...] = ()
    ) -> DataFrame:
        return df.select(
            *keep, *[col(name).alias(f"{name}_{suffix}") for name in columns]
        )

    bands = stage(_minhash_bands(cell_sets))
    size_filter = f"least(size_a, size_b) >= {min_jaccard} * greatest(size_a, size_b)"
    similar_pairs = (
        blocked_join(
            *[
                select_with_suffix(bands, s, "shape", "size", keep=("band",))
                for s in "ab"
            ],
            ["band"],
        )
        .filter(f"shape_a < shape_b AND {size_filter}")
        .select("shape_a", "shape_b")
        .distinct()
        .join(select_with_suffix(cell_sets, "a", "shape", "cells"), "shape_a")
        .join(select_with_suffix(cell_sets, "b", "shape", "cells"), "shape_b")
        .withColumn("n_shared", size(array_intersect("cells_a", "cells_b")))
        .withColumn(
            "jaccard", expr("n_shared / (size(cells_a) + size(cells_b) - n_shared)")
        )
        .filter(col("jaccard") >= min_jaccard)
        .select("shape_a", "shape_b", "n_shared", "jaccard")
    )
    identical_pairs = cell_sets.selectExpr("shape", "shape", "size(cells)", "1D")
    return (
        similar_pairs.union(identical_pairs)
        .join(select_with_suffix(trajectory_cells, "a", "shape", "traj_id"), "shape_a")
        .join(select_with_suffix(trajectory_cells, "b", "shape", "traj_id"), "shape_b")
        .filter("shape_a != shape_b OR traj_id_a < traj_id_b")
        .selectExpr(
            "least(traj_id_a, traj_id_b) AS traj_a",
            "greatest(traj_id_a, traj_id_b) AS traj_b",
            "CAST(n_shared AS BIGINT) AS n_shared",
            "jaccard",
        )
    )


def _minhash_bands(cell_sets: DataFrame) -> DataFrame:
    """Compute the LSH band hashes of each cell set. Similar sets are likely to share a band."""
    bands_sql = ", ".join(
        "xxhash64({})".format(
            ", ".join(
                f"min(xxhash64(seeded + {offset + i}))" for i in range(_HASHES_PER_BAND)
            )
        )
        for offset in range(0, _BANDS_PER_SEED * _HASHES_PER_BAND, _HASHES_PER_BAND)
    )
    n_partitions = int(cell_sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        cell_sets.repartition(n_partitions, "shape")
        .selectExpr("shape", "cells", f"explode(sequence(1, {_SEEDS})) AS seed")
        .selectExpr("shape", "seed", "explode(cells) AS cell")
        .withColumn("seeded", expr("shiftright(xxhash64(seed, cell), 1)"))
        .groupBy("shape", "seed")
        .agg(count("*").alias("size"), expr(f"array({bands_sql}) AS bands"))
        .selectExpr("shape", "size", "explode(bands) AS band")
    )
