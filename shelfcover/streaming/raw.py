"""Continuous ingestion: landing files into raw, and raw into bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.streaming import DataStreamWriter

from shelfcover.functions.dates import utc_now, utc_timestamp
from shelfcover.sources.landing import Landing
from shelfcover.sources.raw import RawTable, pack_payload
from shelfcover.sources.storage import Location
from shelfcover.streaming.control import run_available_now
from shelfcover.streaming.positions import LiveTable


def build_raw_stream_writer(
    landing: Landing, raw_table: RawTable, ingested_at: datetime | None = None
) -> DataStreamWriter:
    """Build an exactly-once landing-to-raw writer. `ingested_at` defaults to the batch time."""
    ingestion_time = utc_now() if ingested_at is None else utc_timestamp(ingested_at)
    return raw_table.append_stream(pack_payload(landing.stream(), ingestion_time))


def ingest(
    landing: Landing,
    raw_table: RawTable,
    live_table: LiveTable | None,
    checkpoint_root: Location,
    ingested_at: datetime | None = None,
) -> None:
    """Load new landing files into raw, then update `live_table` from raw if one is given.

    Each stage resumes from its own checkpoint, so a crash never loses or duplicates rows.
    """
    run_available_now(
        build_raw_stream_writer(landing, raw_table, ingested_at),
        checkpoint_root / "load_checkpoint",
    )
    if live_table is not None:
        run_available_now(
            live_table.follow(raw_table.stream_positions()),
            checkpoint_root / type(live_table).__name__,
        )
