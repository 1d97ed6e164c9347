"""Monitor the latency between a comment's creation and its arrival at the broker."""

from pyspark.sql import DataFrame

from stancetide.operators.messages import get_accepted_messages
from stancetide.operators.sketches import estimate_arrival_delays
from stancetide.schemas import BIGINT, DATE, build_schema
from stancetide.sources.folders import Folder
from stancetide.sources.keyed_table import KeyedTable, ResultTable
from stancetide.streaming.jobs import Job, RunOptions
from stancetide.streaming.sinks import upsert_into

DAILY_DELAYS_SCHEMA = build_schema(
    day=DATE,
    messages=BIGINT,
    p50_ms=BIGINT,
    p95_ms=BIGINT,
    p99_ms=BIGINT,
    max_ms=BIGINT,
)


def open_delay_table(folder: Folder) -> KeyedTable:
    """Open the output table of `start_arrival_delays`."""
    return KeyedTable(folder, DAILY_DELAYS_SCHEMA, ["day"])


def start_arrival_delays(
    envelopes: DataFrame, table: ResultTable, options: RunOptions
) -> Job:
    """Upsert daily arrival delay quantiles into `table`. The state is one small sketch per day."""
    return upsert_into(
        estimate_arrival_delays(get_accepted_messages(envelopes)), table, options
    )
