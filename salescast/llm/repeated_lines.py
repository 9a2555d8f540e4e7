"""Removal of repeated runs of lines, by distributed prefix doubling.

Every line starts a suffix of its document's sequence of line fingerprints.
Doubling round k names the run of 2^k lines at each suffix after the names of
its two halves; suffixes of one name form a common-prefix interval of the
suffix array.  Only suffixes whose interval has several members go on to the
next round, so the rounds shrink quickly and end when no run repeats.  A run
of any other length is named after the two overlapping runs of a power of two
that cover it.

A maximal repeated run goes as a whole if any of its lines has a letter or digit.
Such a line goes wherever it is repeated, so only the other lines depend on their
run: they go if the stretch from there to the nearest line with a letter or digit
is repeated too.

Everything runs in DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.sources.storage import materialize


TELLING = r"[\p{L}\p{N}]"  # lines without a letter or digit are blank or mere marks


def _repeated(runs: DataFrame) -> DataFrame:
    """The runs whose name occurs more than once; ``later`` marks all but the first."""
    intervals = runs.groupBy("name").agg(F.min(F.struct("_doc", "at")).alias("first"), F.count("*").alias("members"))
    later = F.struct("_doc", "at") > F.col("first")
    return runs.join(intervals.where("members > 1"), "name").select(*runs.columns, later.alias("later"))


def _runs_between(repeated: DataFrame, size: int) -> DataFrame:
    """Runs of more than ``size`` and less than twice as many lines, from one telling
    line at an end over the blank ones beside it."""
    telling = F.when(F.col("n") > 0, F.struct("at", "name"))
    order = Window.partitionBy("_doc", "_text").orderBy("at")
    here = F.struct("at", "name")
    pairs = repeated.select(
        "_doc", "_text", "n", here.alias("here"),
        F.last(telling, ignorenulls=True).over(order.rangeBetween(1 - size, -1)).alias("before"),
        F.first(telling, ignorenulls=True).over(order.rangeBetween(1, size - 1)).alias("after"),
    ).where("n = 0")
    sides = F.array(F.struct(F.col("before").alias("a"), F.col("here").alias("b")), F.struct(F.col("here").alias("a"), F.col("after").alias("b")))
    pairs = pairs.select("_doc", "_text", F.inline(sides)).where("a is not null and b is not null")
    length = F.col("b.at") - F.col("a.at") + size
    return pairs.select("_doc", "_text", F.col("a.at").alias("at"), F.xxhash64(length, "a.name", "b.name").alias("name"), length.alias("length"))


def without_repeated_lines(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with later copies of repeated line runs taken out of ``text``.

    A run is removed where it also starts earlier, in a document with a smaller
    doc_id or further up in the same one, unless all its lines are blank or mere
    marks.  Runs are judged on the input.  Adds n_lines and n_removed, in place of columns of
    these names.  Missing texts stay missing and have no
    lines; documents without a doc_id come after all others.  Other columns are
    carried along.
    """
    order, text_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), F.xxhash64("text")
    lines = F.split("text", "\n", -1)
    each = documents.select(order.alias("_doc"), text_key.alias("_text"), F.posexplode(lines).alias("at", "line"))
    runs = each.select("_doc", "_text", "at", F.xxhash64("line").alias("name"), F.col("line").rlike(TELLING).cast("long").alias("n"))

    size, rounds = 1, []
    in_document = Window.partitionBy("_doc", "_text").orderBy("at")
    while True:
        repeated = materialize(_repeated(runs).distinct(), spark, "line-runs")
        ends = F.when(F.col("later") & (F.col("n") > 0), F.col("at") + size).otherwise(0)
        rounds.append(repeated.select("_doc", "_text", "at", ends.alias("end")))
        if repeated.isEmpty():
            break
        if size > 1 and not repeated.where("n = 0").isEmpty():
            between = _repeated(_runs_between(repeated, size)).where("later")
            rounds.append(between.select("_doc", "_text", "at", (F.col("at") + F.col("length")).alias("end")))
        second = in_document.rangeBetween(size, size)
        runs = repeated.select(
            "_doc", "_text", "at", "name", "n", F.first("name").over(second).alias("next"), F.first("n").over(second).alias("m")
        ).where("next is not null")
        runs = runs.select("_doc", "_text", "at", F.xxhash64("name", "next").alias("name"), (F.col("n") + F.col("m")).alias("n"))
        size *= 2

    # every line inside a repeated run is itself repeated, so it has a row here
    reach = reduce(DataFrame.unionByName, rounds).groupBy("_doc", "_text", "at").agg(F.max("end").alias("end"))
    reach = reach.withColumn("end", F.max("end").over(in_document.rowsBetween(Window.unboundedPreceding, 0)))
    gone = reach.where("end > at").groupBy("_doc", "_text").agg(F.collect_set("at").alias("_gone"))

    keyed = documents.select(F.struct("*").alias("row"), order.alias("_doc"), text_key.alias("_text"))
    text, lines = F.col("row").getField("text"), F.split(F.col("row").getField("text"), "\n", -1)
    kept = F.filter(lines, lambda line, i: ~F.array_contains("_gone", i))
    new = {
        "text": F.when(F.col("_gone").isNull(), text).otherwise(F.array_join(kept, "\n")),
        "n_lines": F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long"),
        "n_removed": F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long"),
    }
    others = {c: F.col("row").getField(c) for c in documents.columns}
    return keyed.join(gone, ["_doc", "_text"], "left").select(*(c.alias(n) for n, c in (others | new).items()))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without later copies of repeated line runs."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(spark, documents)
