"""Alerts for sensors that have gone silent.

Every reading gives its sensor a new deadline.  A sensor without another
reading by then is reported offline at once; its next reading clears the
alert.  Deadlines survive between micro-batches and restarts as one row per
sensor, and readings are scanned in blocks, so a busy sensor needs no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators.scan import First, Running
from streamlens.streaming.carry import newest
from streamlens.streaming.jobs import _start, batch_writer, carried_scan, read_rows

ALERTS = "id string, offline_at bigint, cleared_at bigint, withdrawn boolean"


def _due(silence: int) -> Column:
    return F.col("clock") + F.lit(silence)


def offline_alert_stream_job(readings: DataFrame, work: str, silence: int, clock: str = "clock", trigger: dict | None = None) -> StreamingQuery:
    """Report sensors without a reading for ``silence`` units of ``clock`` (readings: id, seq, ``clock``).

    Each micro-batch writes what it brings to light: an alert (``offline_at``)
    once the newest reading of any sensor shows that the deadline has passed,
    the same alert with ``cleared_at`` when the sensor reports again, and a
    withdrawal if an earlier reading of it turns up that had only been under way.
    """
    write = batch_writer(f"{work}/out")
    rows = readings.select("id", "seq", F.col(clock).cast("bigint").alias("clock"), F.lit(None).cast("bigint").alias("known"))

    def report(scanned: DataFrame, batch_id: int) -> None:
        spark = scanned.sparkSession
        fired = scanned.filter(F.col("now") >= F.col("before") + F.lit(silence))
        cleared = fired.select("id", (F.col("before") + F.lit(silence)).alias("offline_at"), F.col("now").alias("cleared_at"), F.lit(False).alias("withdrawn"))
        in_time = (F.col("before") == F.col("carried")) & (F.col("now") > F.col("before")) & (F.col("now") < F.col("before") + F.lit(silence))
        last = spark.read.parquet(f"{work}/carry/batch_id={batch_id}")
        open_ = last.filter(_due(silence) <= F.lit(last.agg(F.max("clock")).first()[0]))
        if batch_id:
            earlier = spark.read.parquet(f"{work}/carry/batch_id={batch_id - 1}")
            told = earlier.filter(_due(silence) <= F.lit(earlier.agg(F.max("clock")).first()[0]))
            open_ = open_.join(told, ["id", "clock"], "left_anti")
            late = scanned.filter(in_time).select("id", F.col("carried").alias("clock")).join(told, ["id", "clock"], "left_semi")
            cleared = cleared.unionByName(_alerts(late, silence, True))
        write(cleared.unionByName(_alerts(open_, silence, False)), batch_id)

    scan = carried_scan(
        work, ["id"], ["seq"],
        [Running("now", "max", "clock"), Running("before", "max", "clock", inclusive=False), First("carried", "known")],
        [F.max("clock").alias("clock"), F.max("clock").alias("known")],
        report,
    )
    return _start(rows.writeStream.foreachBatch(scan), work, trigger)


def _alerts(sensors: DataFrame, silence: int, withdrawn: bool) -> DataFrame:
    return sensors.select("id", _due(silence).alias("offline_at"), F.lit(None).cast("bigint").alias("cleared_at"), F.lit(withdrawn).alias("withdrawn"))


def offline_alerts(spark: SparkSession, work: str, silence: int, ended: bool = False) -> DataFrame:
    """All alerts so far: ``id, offline_at, cleared_at``, the last one null while the sensor is silent.

    With ``ended`` no reading will follow, so every sensor's last deadline counts as passed.
    """
    rows = read_rows(spark, f"{work}/out", ALERTS).drop("batch_id")
    last = newest(spark, f"{work}/carry") if ended else None
    if last is not None:
        rows = rows.unionByName(_alerts(last, silence, False))
    alerts = rows.groupBy("id", "offline_at").agg(F.max("cleared_at").alias("cleared_at"), F.max("withdrawn").alias("withdrawn"))
    return alerts.filter("NOT withdrawn").drop("withdrawn")
