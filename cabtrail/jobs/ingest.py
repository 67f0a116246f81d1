"""Parse raw messages into typed pings and quarantine malformed lines."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from cabtrail.operators import parsing
from cabtrail.operators.parsing import FeedConfig
from cabtrail.parallel import side_by_side
from cabtrail.schemas import PINGS
from cabtrail.sinks import stores
from cabtrail.sinks.dataset import Dataset


@contextmanager
def accepted(
    messages: DataFrame, output: str, job: str, rules: FeedConfig
) -> Iterator[DataFrame]:
    """Yield pings that pass ``rules`` while concurrently quarantining invalid lines for ``job``.

    Both branches read the messages, because parsing twice is cheaper than persisting the parsed
    rows. Each run overwrites the job's quarantine table.
    """
    spark = messages.sparkSession
    parsed_df = rules.parse(messages)
    with side_by_side(spark) as submit:
        submit(
            stores.quarantine(spark, output, job).replace,
            parsing.get_invalid_lines(parsed_df),
        )
        yield rules.kept(parsed_df)


def ingest_pings(
    messages: DataFrame, output: str, rules: FeedConfig = FeedConfig()
) -> DataFrame:
    """Write the valid messages as a typed ping table."""
    table = _get_typed_pings_dataset(messages, output)
    with accepted(messages, output, "ingest", rules) as pings:
        table.replace(pings)
    return table.read()


def ingest_zero_filled(
    messages: DataFrame, output: str, rules: FeedConfig = FeedConfig()
) -> DataFrame:
    """Write a typed ping table, zero-filling partially parsed lines instead of dropping them."""
    spark = messages.sparkSession
    parsed_df = rules.parse(messages)
    bad_arity_df = parsing.get_invalid_lines(parsed_df).filter(
        f"error = '{parsing.BAD_ARITY}'"
    )
    table = _get_typed_pings_dataset(messages, output)
    with side_by_side(spark) as submit:
        submit(stores.quarantine(spark, output, "ingest").replace, bad_arity_df)
        submit(
            table.replace,
            parsing.get_zero_filled_pings(parsed_df).filter(rules.in_area()),
        )
    return table.read()


def quarantine_lines(messages: DataFrame, output: str) -> DataFrame:
    """Write only the invalid messages, each with the reason it failed."""
    table = stores.quarantine(messages.sparkSession, output, "ingest")
    table.replace(parsing.get_invalid_lines(parsing.parse_lines(messages)))
    return table.read()


def _get_typed_pings_dataset(messages: DataFrame, output: str) -> Dataset:
    return Dataset(
        messages.sparkSession, f"{output}/typed_pings", f"{PINGS}, cell_id STRING"
    )
