"""Incremental upkeep of the clean sales table by load day.

Raw rows form one batch for each UTC calendar day of ``Loaded_At``; rows without
a load time form one more.  Every merged day has a record of its own in the table
``days``: its rows, their checksum, and the commit that merged it.  A run merges the
days that have no record yet and skips all others.

Merging is an upsert with "largest units wins" per deduplication key:
``union(state, batches)`` aggregated by key with ``max``.  It gives the same for
any order and any repetition, so all pending days are merged by one job and
their records are committed together with the new state.  The state does not
tell which day a figure came from; when a merged day has changed or is gone, the
state is built again from all days, so that corrected figures do not linger.
The make dimension is rewritten when names arrive or the translations change.  A run
that stops before its commit leaves the last one in force.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions import utc_day
from salescast.operators import clean as C
from salescast.operators import dimension as D
from salescast.sources.storage import table_fingerprint
from salescast.streaming.clean_stream import STATE_KEYS, dedup_aggregate
from salescast.streaming.versioned import Ledger, write_version

NO_DAY = "none"


def load_days(raw: DataFrame) -> dict[str, list]:
    """Row count and checksum of each load day of ``raw``, by ISO date; rows
    without a load time count under ``NO_DAY``.  One row per day is collected."""
    day = F.coalesce(utc_day(F.col("Loaded_At")).cast("string"), F.lit(NO_DAY))
    checksum = F.sum(F.xxhash64("Make", "Body_Type", "Year_Month", "Units_Sold").cast("decimal(38,0)"))
    days = raw.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"), checksum.cast("string").alias("checksum"))
    return {r.day: [r.n, r.checksum] for r in days.orderBy("day").collect()}


def _of_days(days: list[str]) -> Column:
    """Rows loaded on one of ``days``; their range reaches the Parquet scan."""
    loaded, dated = F.col("Loaded_At"), [dt.date.fromisoformat(d) for d in days if d != NO_DAY]
    wanted = loaded.isNull() if NO_DAY in days else F.lit(False)
    if dated:
        first, last = (
            dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (min(dated), max(dated) + dt.timedelta(days=1))
        )
        wanted |= (loaded >= F.lit(first)) & (loaded < F.lit(last)) & utc_day(loaded).isin(dated)
    return wanted


def merge_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert: per key, the larger of the stored and the new units."""
    combined = batch if state is None else state.unionByName(batch)
    return combined.groupBy(*STATE_KEYS).agg(F.max("Units_Sold").alias("Units_Sold"))


def merged_days(ledger: Ledger) -> dict[str, tuple[int, str, int]]:
    """Rows, checksum and commit number of each merged load day, by ISO date."""
    latest = ledger.latest()
    rows = ledger.spark.read.parquet(latest["days"]).collect() if latest else []
    return {r.day: (r.rows, r.checksum, r.merged_by) for r in rows}


def merge_daily_batches(raw: DataFrame, translations: DataFrame, state_dir: str) -> Ledger:
    """Bring the state under ``state_dir`` up to date with the load days of ``raw``;
    returns the ledger."""
    spark: SparkSession = raw.sparkSession
    ledger = Ledger(spark, state_dir)
    latest, merged, found = ledger.latest(), merged_days(ledger), load_days(raw)
    if any(found.get(day) != [rows, checksum] for day, (rows, checksum, _) in merged.items()):
        merged = {}
    pending = sorted(found.keys() - merged.keys())
    lookup = list(map(str, table_fingerprint(translations)))
    if latest and not pending and merged and lookup == latest["lookup"]:
        return ledger
    sequence = latest["sequence"] + 1 if latest else 0
    record = dict(latest) if latest else {}
    if pending or not merged:
        state = spark.read.parquet(latest["state"]) if merged else None
        batches = dedup_aggregate(raw.where(_of_days(pending)) if merged else raw)
        record["state"] = write_version(merge_state(state, batches), ledger.new_data_path("state", sequence))
        merged |= {day: (*found[day], sequence) for day in pending}
        days = spark.createDataFrame([(day, *facts) for day, facts in merged.items()], "day string, rows long, checksum string, merged_by long")
        record["days"] = write_version(days.coalesce(1), ledger.new_data_path("days", sequence))
    names = spark.read.parquet(record["state"]).select(F.col("_make").alias("Make")).distinct()
    known = list(map(str, table_fingerprint(names)))
    if (known, lookup) != (record.get("names"), record.get("lookup")):
        dimension = D.make_dimension(names, translations)
        record["dimension"] = write_version(dimension, ledger.new_data_path("make_dimension", sequence))
    ledger.commit(sequence, record | {"names": known, "lookup": lookup})
    return ledger


def clean_from_ledger(ledger: Ledger, translations: DataFrame) -> DataFrame:
    """Clean sales as of the last commit."""
    latest = ledger.latest()
    if latest is None:
        raise ValueError(f"nothing committed under {ledger.root}")
    spark = ledger.spark
    state = spark.read.parquet(latest["state"])
    return C.clean_from_keys(state, translations, spark.read.parquet(latest["dimension"]))
