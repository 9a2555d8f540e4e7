"""Continuous cleaning of raw sales deliveries with Structured Streaming.

The stream reads raw sales files as they arrive.  Its only stateful operator
is a streaming aggregation keyed by the deduplication key (trimmed make,
trimmed body type, canonical period) that keeps the largest valid units per
key.  The key is kept for every raw row, valid or not, so the state also
holds every make name ever seen, which is what the make dimension numbers.
No watermark is set: a late or restated row for an old month still competes,
so the state is bounded by the number of keys, not by time.

The aggregate runs in complete output mode; each micro-batch hands the whole
(small) key table to ``foreachBatch``, which stores it once.  From the stored
keys it writes new versions of the clean sales table and of the reports derived
from it, and records them in a ledger.  These steps run in the caller's session:
a stream's own one has no adaptive execution, and every task that reads the
batch itself repeats the state's work and reports all its metrics.

Stream progress and the aggregation state live in the query's checkpoint
location, so a restarted stream resumes without losing or repeating rows; a
micro-batch replayed after a crash finds its ledger record and is skipped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import clean as C
from salescast.operators import insights as I
from salescast.sources.storage import path_exists
from salescast.streaming.versioned import Ledger, write_version

STATE_KEYS = C.DEDUP_KEYS
# Each task of a stateful stage reports metrics of every state partition, so what
# reaches the driver grows with their square.  The state holds keys, not rows.
STATE_PARTITIONS = 64
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder of deliveries, or a
    single file), oldest file first."""
    source = path
    if not path.endswith("/") and "." in posixpath.basename(path):
        # A single file is streamed through a glob that matches only it.
        source = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def dedup_aggregate(raw: DataFrame) -> DataFrame:
    """Per dedup key: the largest valid units (null when no valid row yet).
    Works on a stream or on a batch."""
    return C.key_table(raw)


def clean_from_state(state: DataFrame, translations: DataFrame) -> DataFrame:
    """Clean sales from a dedup key table: the dimension numbers every name
    in the state; kept keys are those with valid units and a usable period."""
    return C.clean_from_keys(state, translations)


def _commit_batch(translations: DataFrame, root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = translations.sparkSession
        ledger = Ledger(spark, root)
        latest = ledger.latest()
        if latest is not None and latest["batch_id"] >= batch_id:
            return  # already committed: a replay after a restart
        keys = spark.read.parquet(write_version(batch, ledger.new_data_path("keys", batch_id)))
        clean_path = write_version(clean_from_state(keys, translations), ledger.new_data_path("clean_sales", batch_id))
        clean = spark.read.parquet(clean_path)
        totals_path = write_version(I.monthly_totals(clean, "Make"), ledger.new_data_path("make_monthly_totals", batch_id))
        top_path = write_version(I.top_totals(clean, "Make", 10), ledger.new_data_path("top_makes", batch_id))
        ledger.commit(
            batch_id,
            {
                "batch_id": batch_id,
                "clean_sales": clean_path,
                "make_monthly_totals": totals_path,
                "top_makes": top_path,
            },
        )

    return handle


def run_clean_stream(
    spark: SparkSession,
    raw_path: str,
    translations: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> Ledger:
    """Consume every raw sales file available under ``raw_path`` and stop.

    ``work_dir`` holds the stream checkpoint and the versioned sinks; calling
    again with the same ``work_dir`` resumes from the last checkpoint and
    processes only new files.  Returns the ledger of the sinks.
    """
    schema = spark.read.parquet(raw_path).schema
    raw = stream_source(spark, raw_path, schema, max_files_per_trigger)
    sink_root = posixpath.join(work_dir, "sinks")
    stream = (
        dedup_aggregate(raw)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", posixpath.join(work_dir, "checkpoint"))
        .foreachBatch(_commit_batch(translations, sink_root))
        .trigger(availableNow=True)
    )
    # a stream copies the session's settings when it starts
    partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, min(int(partitions), STATE_PARTITIONS))
    try:
        query = stream.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, partitions)
    query.awaitTermination()
    return Ledger(spark, sink_root)


def read_sink(ledger: Ledger, name: str) -> DataFrame:
    """The latest committed version of one sink table."""
    latest = ledger.latest()
    if latest is None or not path_exists(ledger.spark, latest[name]):
        raise ValueError(f"no committed version of {name} under {ledger.root}")
    return ledger.spark.read.parquet(latest[name])
