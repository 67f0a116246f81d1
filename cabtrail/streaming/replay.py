"""Replay recorded messages through a streaming job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabtrail.scratch import create_scratch_dir
from cabtrail.sources.feed import read_file_stream
from cabtrail.streaming.base import StreamJob


def replay(job: StreamJob, messages: DataFrame, split_points: Sequence[int]) -> None:
    """Replay the messages in ``seq`` order, in chunks that end at the ``split_points``.

    The job stops after each chunk and resumes from its checkpoint for the next.
    """
    landing_dir = create_scratch_dir(job.spark)
    for lower_bound, upper_bound in zip([None, *split_points], [*split_points, None]):
        chunk_df = messages.select("seq", "line")
        if lower_bound is not None:
            chunk_df = chunk_df.filter(col("seq") > lower_bound)
        if upper_bound is not None:
            chunk_df = chunk_df.filter(col("seq") <= upper_bound)
        chunk_df.write.mode("append").parquet(landing_dir)
        job.catch_up(read_file_stream(job.spark, landing_dir))


def compute_even_split_points(messages: DataFrame, n_chunks: int) -> list[int]:
    """Return the split points that divide the messages' ``seq`` range into equal parts."""
    min_seq, max_seq = messages.selectExpr(
        "coalesce(min(seq), 0)", "coalesce(max(seq), 0)"
    ).first()
    return [min_seq + (max_seq - min_seq) * i // n_chunks for i in range(1, n_chunks)]
