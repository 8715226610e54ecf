"""Allowed lateness and late-row side output on a stream.

Every micro-batch is classified exactly as the batch rule does: the
watermark a row meets is the largest event time of all earlier rows minus
the delay, where "earlier" spans previous micro-batches through a carried
maximum.  The carried maximum is stored per micro-batch next to the outputs,
so a replayed micro-batch (after a failure or restart) rewrites the same
rows: accepted rows to one folder, too-late rows to a side-output folder,
each partitioned by micro-batch id.  Window results with their corrected
re-emission counts are read from the accepted rows.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.lateness import TOO_LATE, classify_lateness, late_window_counts
from tidewater.streaming.runner import run_available_batches


def _carried_max(spark: SparkSession, state_dir: str, epoch_id: int) -> int | None:
    """Largest event time seen before ``epoch_id`` (None before any row).

    Micro-batch ids are consecutive, so the previous batch's record is read
    directly; only if it is missing are all earlier records scanned.
    """
    if epoch_id == 0:
        return None
    schema = "epoch bigint, max_ts bigint"
    try:
        row = spark.read.schema(schema).json(f"{state_dir}/epoch-{epoch_id - 1}").first()
        return row["max_ts"]
    except AnalysisException:
        pass
    try:
        state = spark.read.schema(schema).json(state_dir).where(F.col("epoch") < epoch_id)
    except AnalysisException:
        return None
    row = state.orderBy(F.desc("epoch")).select("max_ts").first()
    return None if row is None else row["max_ts"]


def tag_lateness_stream(stream: DataFrame, arrival: str, ts: str, size: int, delay: int, lateness: int,
                        accepted_dir: str, late_dir: str, checkpoint: str) -> None:
    """Run the stream over the available input, writing classified rows."""
    state_dir = f"{checkpoint}/carried-max"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        before = _carried_max(spark, state_dir, epoch_id)
        tagged = classify_lateness(batch, arrival, ts, size, delay, lateness, max_seen_before=before)
        tagged = tagged.withColumn("epoch", F.lit(epoch_id)).persist()
        (tagged.where(F.col("status") != TOO_LATE).write.mode("overwrite")
         .parquet(f"{accepted_dir}/epoch={epoch_id}"))
        (tagged.where(F.col("status") == TOO_LATE).write.mode("overwrite")
         .parquet(f"{late_dir}/epoch={epoch_id}"))
        batch_max = tagged.agg(F.max(ts)).first()[0]
        new_max = before if batch_max is None else (batch_max if before is None else max(before, batch_max))
        tagged.unpersist()
        record = json.dumps({"epoch": epoch_id, "max_ts": new_max})
        state = spark.createDataFrame([(record,)], "value string").coalesce(1)
        state.write.mode("overwrite").text(f"{state_dir}/epoch-{epoch_id}")

    run_available_batches(stream, handle, checkpoint)


def window_counts_from(spark: SparkSession, accepted_dir: str, keys: list[str]) -> DataFrame:
    """Window results with corrected re-emission counts, from accepted rows."""
    return late_window_counts(spark.read.parquet(accepted_dir), keys)
