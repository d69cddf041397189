"""The status feed as a continuous stream.

Request snapshots are read as a stream, reduced to usable (uuid, fetched_at,
status) rows, and grouped by uuid into ``applyInPandasWithState``: the state
per uuid is its stored status and the fetched_at of the last snapshot
processed.  Within a micro-batch a uuid's rows are taken in (fetched_at,
status) order; a snapshot older than the stored one is ignored.  Changes go
to a Parquet file sink, which commits each micro-batch exactly once, and the
state store is checkpointed, so a restart neither loses nor repeats a change.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.plans.requests import CHANGE_COLUMNS, NEXT_STATUS, complete_requests
from quarry.sources.tables import stream_path

RECORD_SCHEMA = ("uuid string, fetched_at timestamp, main map<string,string>, "
                 "extra array<struct<schema:string,payload:map<string,string>>>")
CHANGE_SCHEMA = ("uuid string, fetched_at timestamp, status string, previous_status string, "
                 "next_status string")
STATE_SCHEMA = "status string, fetched_at timestamp"


def _track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    stored_status, stored_at = (state.get if state.exists else (None, None))
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["fetched_at", "status"], kind="stable")
    out = []
    for fetched_at, status in zip(rows["fetched_at"], rows["status"]):
        if stored_at is not None and fetched_at < stored_at:
            continue
        if stored_status is None or status != stored_status:
            out.append((key[0], fetched_at, status, stored_status, NEXT_STATUS.get(status)))
            stored_status = status
        stored_at = fetched_at
    if stored_status is not None:
        state.update((stored_status, stored_at))
    yield pd.DataFrame(out, columns=CHANGE_COLUMNS)


def status_change_stream(stream: DataFrame) -> DataFrame:
    usable = complete_requests(stream).select("uuid", "fetched_at", "status")
    return usable.groupBy("uuid").applyInPandasWithState(
        _track, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_status_stream(spark: SparkSession, folder: str, sink_dir: str, checkpoint_dir: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trigger = {"availableNow": True} if available_now else {"processingTime": "5 minutes"}
    return (status_change_stream(reader.parquet(folder)).writeStream.format("parquet")
            .outputMode("append").option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger).start(sink_dir))


def run_status_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.session import input_tag, job_dir

    base = f"{job_dir(spark, 'status_change_stream')}/{input_tag(data_dir)}"
    q = start_status_stream(spark, stream_path(data_dir, "request_records"), f"{base}/changes", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/changes").select(
        *[F.col(c) for c in CHANGE_COLUMNS])
