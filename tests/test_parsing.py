"""Tests for raw line parsing in each error-handling mode: quarantine, zero-fill and strict."""

import math

import pytest
from made_up import BAD_LINES, MIDNIGHT, Ping, create_messages_df
from support import create_df, collect_sorted_tuples

from cabtrail.functions.geo import CITY_BBOX
from cabtrail.jobs import ingest
from cabtrail.operators import parsing
from cabtrail.operators.parsing import FeedConfig
from cabtrail.sinks import stores
from cabtrail.sources import feed

TIME, UTC = "2019-05-31 08:00:00", 1559289600000


def test_each_invalid_line_reports_first_error():
    invalid_df = parsing.get_invalid_lines(
        parsing.parse_lines(create_messages_df(BAD_LINES))
    )
    assert dict(collect_sorted_tuples(invalid_df, "line", "error")) == BAD_LINES


def test_parses_unusual_but_valid_lines():
    lines = [
        f",{TIME}, 114.36 ,+3.052e1,.5,5.,+1,x,,",
        f'"车 ",{TIME},-180,90,-Infinity,1e999,-2147483648,{"x" * 30_000}',
    ]
    pings_df = parsing.get_valid_pings(
        parsing.parse_lines(create_messages_df(lines))
    ).drop("line")
    assert collect_sorted_tuples(pings_df) == [
        (1, "", TIME, 114.36, 30.52, 0.5, 5.0, 1, UTC, "wt3m"),
        (2, '"车 "', TIME, -180.0, 90.0, -math.inf, math.inf, -(2**31), UTC, "bpbp"),
    ]


def test_zero_fill_zeroes_fields_from_first_unparseable_number_onward(spark, tmp_path):
    # Deliberately malformed test lines.
    lines = [
        f"T,{TIME},abc,30.52,90,20,1,x",
        f"T,{TIME},114.36,30.52,90,,1,x",
        "T,oops,114.36,30.52,90,20,1,x",
        f"T,{TIME},114.36,95,90,20,1,x",
        "garbage",
    ]
    pings_df = ingest.ingest_zero_filled(create_messages_df(lines), str(tmp_path))
    assert collect_sorted_tuples(pings_df.drop("taxi_id", "time_text")) == [
        (1, 0, 0, 0, 0, 0, 0, None),
        (2, 114.36, 30.52, 90, 0, 0, 0, None),
        (3, 114.36, 30.52, 90, 20, 1, 0, "wt3m"),
        (4, 114.36, 95, 90, 20, 1, UTC, None),
    ]
    quarantined_df = stores.quarantine(spark, str(tmp_path), "ingest").read()
    assert collect_sorted_tuples(quarantined_df) == [(5, "garbage", "bad_arity")]


def test_ingest_quarantines_invalid_messages_and_is_idempotent(spark, tmp_path):
    messages_df = create_messages_df([Ping("T", MIDNIGHT), *BAD_LINES])
    for _ in range(2):
        assert collect_sorted_tuples(
            ingest.ingest_pings(messages_df, str(tmp_path)), "seq"
        ) == [(1,)]
        assert stores.quarantine(spark, str(tmp_path), "ingest").read().count() == len(
            BAD_LINES
        )


@pytest.mark.parametrize("line", [None, f"T,{TIME},0,0,90,fast,1,x"])
def test_strict_ingest_fails_on_invalid_line_even_outside_bbox(tmp_path, line):
    config = FeedConfig(CITY_BBOX, strict=True)
    valid_pings = [Ping("T", MIDNIGHT), Ping("T", MIDNIGHT, 0.0, 0.0)]
    assert (
        ingest.ingest_pings(
            create_messages_df(valid_pings), str(tmp_path), config
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="Invalid line: bad_"):
        ingest.ingest_pings(
            create_messages_df([*valid_pings, line]), str(tmp_path), config
        )


def test_kafka_records_preserve_order_within_partition():
    records_df = create_df(
        [(b"b", 1, 7), (b"a", 1, 6), (None, 0, 7)],
        "value BINARY, partition INT, offset BIGINT",
    )
    assert [
        line
        for _, line, _ in collect_sorted_tuples(feed.decode_kafka_records(records_df))
    ] == ["a", None, "b"]
    # The broker address is a test placeholder.
    assert feed.build_kafka_options("broker.example:9092", "taxi", 500) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "taxi",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
