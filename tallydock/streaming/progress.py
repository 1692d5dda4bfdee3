"""Run a stream over the available data, and apply each micro-batch to the warehouse exactly once.

After a crash, Spark replays the unfinished micro-batch. Each batch therefore has a ``load_id``
that is stable across replays and is committed to the warehouse together with its rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallydock.session import create_literal_df
from tallydock.sinks.warehouse import Warehouse
from tallydock.workspace import unique_name

_METADATA_FILE = "_runs.json"


class MicroBatch(NamedTuple):
    """A micro-batch's ``rows``, with its load ID and the 1-based number of the current job run."""

    rows: DataFrame
    load_id: str
    run_no: int


def run_available_now(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on all data that arrived since the job last ran, then stop.

    The checkpoint is stored inside the warehouse to keep the two in sync. A first run with no
    input still processes one empty batch, which creates the job's tables.
    """
    job_dir = warehouse.root / "_progress" / job_name
    metadata = job_dir.read_note(_METADATA_FILE) or {
        "stream_id": unique_name("stream"),
        "runs": 0,
    }
    metadata["runs"] += 1
    job_dir.write_note(_METADATA_FILE, metadata)
    empty_df = create_literal_df(warehouse.spark, [], stream.schema.toDDL())
    processed_batch_ids = []

    def on_batch(batch_df: DataFrame, batch_id: int | str) -> None:
        # Each run of a stream gets a new session, with its own Python workers and compiled code.
        # A union uses the session of its left side, so this one reuses the warehouse's session.
        process_batch(
            MicroBatch(
                empty_df.union(batch_df),
                f"{metadata['stream_id']}-{batch_id}",
                metadata["runs"],
            )
        )
        processed_batch_ids.append(batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", (job_dir / "checkpoint").uri
    ).start().awaitTermination()
    if not processed_batch_ids and metadata["runs"] == 1:
        on_batch(empty_df, "start")


def merge_batch_totals(
    warehouse: Warehouse,
    table_name: str,
    batch_totals: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    load_id: str,
) -> None:
    """Merge a micro-batch's totals into a summary table, unless the batch was already applied."""
    if warehouse.has_load(table_name, load_id):
        return
    combined = (
        batch_totals.unionByName(warehouse.read(table_name))
        if warehouse.exists(table_name)
        else batch_totals
    )
    warehouse.replace(table_name, aggregate(combined), load_id=load_id)
