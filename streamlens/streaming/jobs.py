"""Restartable streaming jobs with exactly-once file outputs.

Each job takes a streaming DataFrame and a work folder.  The work folder
holds the query checkpoints (offsets, commits and keyed state) and the
outputs; outputs are written per micro-batch into ``batch_id=N`` folders
with overwrite, so a batch replayed after a failure rewrites the same
files and a stop and restart neither loses nor repeats rows.

``trigger`` is passed to ``DataStreamWriter.trigger``: the default
``{"availableNow": True}`` processes what has landed and stops (a bounded
replay or a scheduled run); ``{"processingTime": "10 seconds"}`` keeps the
job running with a checkpoint every ten seconds.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.functions.text import jvm_double_text
from streamlens.functions.time import window_start
from streamlens.operators.alerts import RISING_MESSAGE, jumps, rising_deadlines
from streamlens.operators.readings import parse_readings
from streamlens.operators.scan import BROADCAST_BLOCKS_LIMIT, First, Previous, Running, keyed_scan, plan_blocks
from streamlens.operators.words import tokenize
from streamlens.sinks.text import labelled, pair_text
from streamlens.sources.landing import number_lines, split_lines
from streamlens.streaming.carry import Carried, InOrder, LatestStore, newest

AVAILABLE_NOW = {"availableNow": True}

# Batch id of what is written after the last micro-batch.
AFTER_INPUT = 1 << 40


def await_done(query: StreamingQuery) -> None:
    """Wait for a bounded run to finish, however long it takes; raises if it fails."""
    query.awaitTermination()


def _start(writer, work: str, trigger: dict | None, name: str = "checkpoint") -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{work}/{name}")
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def batch_writer(out: str, text: Column | None = None, order: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing rows (and optional text lines)
    of each micro-batch to ``out/rows/batch_id=N`` and ``out/lines/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = f"{out}/rows/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(rows)
        if text is not None:
            # Lines are rendered from the rows just written, so the
            # micro-batch (and its keyed state) is computed only once.
            written = batch.sparkSession.read.parquet(rows)
            lines = written.sortWithinPartitions(*order) if order else written
            lines.select(text.alias("value")).write.mode("overwrite").text(f"{out}/lines/batch_id={batch_id}")

    return write


def read_rows(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All rows a :func:`batch_writer` wrote, with their ``batch_id``."""
    try:
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{out}/rows")
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch_id bigint")


_NEW, _AT = "_new", "_at"

# Block of the rows that stand for earlier micro-batches.
FIRST_BLOCK = -(1 << 63)


def carried_scan(
    work: str,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[Running | Previous | First],
    carry: Sequence[Column],
    write: Callable[[DataFrame, int], None],
    position: Column | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function whose keyed scans go on where the batch before ended.

    ``carry`` folds all of a key's rows so far into one row with the columns
    that ``steps`` read.  It is kept in ``work/carry`` and scanned before the
    next batch's rows, so a busy key is still split into blocks, and a replayed
    batch starts from the same values.  ``position`` is an integer that follows
    ``order`` (default: its first column).
    """
    at = F.col(order[0]) if position is None else position
    carried = Carried(f"{work}/carry")

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = batch.select("*", F.lit(True).alias(_NEW), at.alias(_AT))
            blocks = plan_blocks(rows, _AT, min_blocks=1)
            before = carried.before(batch.sparkSession, batch_id)
            if before is not None:
                rows = rows.unionByName(before.withColumn(_NEW, F.lit(False)), allowMissingColumns=True)
            carried.write(rows.groupBy(*keys).agg(*carry), batch_id)
            block = F.when(F.col(_NEW), blocks.of(_AT)).otherwise(F.lit(FIRST_BLOCK))
            write(keyed_scan(rows, keys, [_NEW, *order], block, steps).filter(_NEW).drop(_NEW, _AT), batch_id)
        finally:
            batch.unpersist()

    return run


def _arrival(order: Sequence[str]) -> Column:
    """Order of a carried row and a batch's own rows."""
    return F.struct(_NEW, *order)


# --- word counts ------------------------------------------------------------

WORD_ROWS = "line_id bigint, pos int, word string, n bigint"


def word_count_stream_job(lines: DataFrame, work: str, label: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Running count per word occurrence; rows and ``label> (word,n)`` lines."""
    tokens = tokenize(lines, keep=("line_id",)).withColumn("one", F.lit(1).cast("bigint"))
    text = labelled(pair_text(F.col("word"), F.col("n")), label)
    write = batch_writer(f"{work}/out", text, ("line_id", "pos"))
    count = carried_scan(
        work, ["word"], ["line_id", "pos"], [Running("n", "sum", "one")], [F.sum("one").alias("one")],
        lambda rows, batch_id: write(rows.select("line_id", "pos", "word", "n"), batch_id),
    )
    return _start(tokens.writeStream.foreachBatch(count), work, trigger)


def word_count_stream_rows(spark: SparkSession, work: str) -> DataFrame:
    return read_rows(spark, f"{work}/out", WORD_ROWS).drop("batch_id")


def _totals_store(work: str) -> LatestStore:
    return LatestStore(f"{work}/store", "word", "at")


def word_totals_stream_job(lines: DataFrame, work: str, trigger: dict | None = None) -> StreamingQuery:
    """Total per word; each micro-batch puts the totals that it changed into a keyed store."""
    totals = tokenize(lines, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    store = _totals_store(work)

    def write(changed: DataFrame, batch_id: int) -> None:
        store.write(changed.withColumn("at", F.lit(batch_id).cast("bigint")), batch_id)

    return _start(totals.writeStream.outputMode("update").foreachBatch(write), work, trigger)


def word_totals_table(spark: SparkSession, work: str) -> DataFrame:
    """The result table: each word's total from its latest update."""
    return _totals_store(work).table(spark, "word string, n bigint, at bigint").drop("at")


# --- readings -----------------------------------------------------------------

ALERT_ROWS = "seq bigint, id string, prev_temperature double, temperature double"


def parsed(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Readings of a stream of raw sensor lines; bad lines skipped."""
    return parse_readings(lines, keep=keep)


def _jump_scan(
    work: str, write: Callable[[DataFrame, int], None], threshold: float, initial: float | None = None,
    order: Sequence[str] = ("seq",), carry: Sequence[str] = ("seq",), position: Column | None = None,
) -> Callable[[DataFrame, int], None]:
    last = F.max_by("temperature", _arrival(order)).alias("temperature")
    return carried_scan(
        work, ["id"], order, [Previous("prev_temperature", "temperature", initial)], [last],
        lambda rows, batch_id: write(jumps(rows, threshold).select(*carry, "id", "prev_temperature", "temperature"), batch_id),
        position,
    )


def jump_alert_stream_job(
    readings: DataFrame, work: str, threshold: float = 10.0, trigger: dict | None = None, reorder: InOrder | None = None, **options
) -> StreamingQuery:
    """Jump alerts that remember every sensor's last temperature between batches.

    Starting the job again with the same ``work`` folder resumes it: Spark
    restores the source offsets and the job the last temperatures, so the
    resumed run emits only the alerts of new readings, compared with the
    readings seen before the stop.  ``reorder`` holds readings of a topic back
    until they can be scanned in order.
    """
    scan = _jump_scan(work, batch_writer(f"{work}/out"), threshold, **options)
    return _start(readings.writeStream.foreachBatch(reorder(scan) if reorder else scan), work, trigger)


def rolling_sum_stream_job(readings: DataFrame, work: str, trigger: dict | None = None) -> StreamingQuery:
    """Running temperature sum per sensor, one row per reading, with the sensor's first timestamp."""
    write = batch_writer(f"{work}/out")
    scan = carried_scan(
        work, ["id"], ["seq"],
        [Running("_sum", "sum", "temperature"), First("_first", "timestamp")],
        [F.sum("temperature").alias("temperature"), F.min_by("timestamp", _arrival(["seq"])).alias("timestamp")],
        lambda rows, batch_id: write(
            rows.select("seq", "id", F.col("_first").alias("timestamp"), F.col("_sum").alias("temperature")), batch_id
        ),
    )
    return _start(readings.writeStream.foreachBatch(scan), work, trigger)


def _rising_scan(work: str, horizon: int, clock: str, now: Callable[[], int] | None = None) -> Callable[[DataFrame, int], None]:
    """The rising-temperature timer of a micro-batch, from where the one before left it.

    One row per sensor is carried: its last temperature, its clock and the
    deadline pending.  With ``now`` all rows of a batch have that time, and so
    have the sensors without a row, whose deadlines may have come too.
    """
    carried, write = Carried(f"{work}/carry"), batch_writer(f"{work}/out", rising_message())

    def run(batch: DataFrame, batch_id: int) -> None:
        spark, at = batch.sparkSession, now() if now else None
        time_of_row = F.lit(at).cast("bigint") if now else F.col(clock).cast("bigint")
        new = batch.filter("id IS NOT NULL").select("id", "seq", "temperature", time_of_row.alias("clock"))
        new = new.select("*", F.lit(True).alias(_NEW), F.lit(None).cast("struct<at: bigint>").alias("due")).persist()
        try:
            before = carried.before(spark, batch_id)
            blocks = plan_blocks(new, "seq", min_blocks=1)
            rows = new if before is None else new.unionByName(before.withColumn("seq", F.lit(None).cast("bigint")).withColumn(_NEW, F.lit(False)))
            block = F.when(F.col(_NEW), blocks.of("seq")).otherwise(F.lit(FIRST_BLOCK))
            deadlines = rising_deadlines(rows, block, horizon, order=(_NEW, "seq"), clock="clock", due="due").persist()
            ends = rows.groupBy("id").agg(F.max_by("temperature", _arrival(["seq"])).alias("temperature"), F.max("clock").alias("clock"))
            if now:
                ends = ends.withColumn("clock", F.lit(at).cast("bigint"))
            last = ends.join(deadlines.filter("pending").select("id", "fired_at"), "id", "left")
            waiting = F.struct(F.when(F.col("fired_at") > F.col("clock"), F.col("fired_at")).alias("at"))
            state = carried.write(last.select("id", "temperature", "clock", waiting.alias("due")), batch_id)
            left = state.filter("due.at IS NOT NULL").select("id", F.col("due.at").alias("fired_at"))
            write(deadlines.select("id", "fired_at").join(left, ["id", "fired_at"], "left_anti"), batch_id)
            deadlines.unpersist()
        finally:
            new.unpersist()

    return run


def rising_alert_stream_job(readings: DataFrame, work: str, horizon: int, trigger: dict | None = None, clock: str = "timestamp") -> StreamingQuery:
    """Rising-temperature timer; firings written as rows and as message lines."""
    return _start(readings.writeStream.foreachBatch(_rising_scan(work, horizon, clock)), work, trigger)


def rising_message() -> Column:
    """The text of a rising-temperature alert."""
    return F.concat(F.lit("sensor"), F.col("id"), F.lit(RISING_MESSAGE))


def fire_pending(spark: SparkSession, work: str) -> None:
    """Write the alerts of all deadlines still pending, once the input has ended for good."""
    batch_writer(f"{work}/out", rising_message())(pending_deadlines(spark, work), AFTER_INPUT)


def pending_deadlines(spark: SparkSession, work: str) -> DataFrame:
    """Deadlines still pending after the last micro-batch: they fire when the input has ended."""
    state = newest(spark, f"{work}/carry")
    if state is None:
        return spark.createDataFrame([], "id string, fired_at bigint")
    return state.filter("due.at IS NOT NULL").select("id", F.col("due.at").alias("fired_at"))


def latest_per_key_stream_job(
    readings: DataFrame, work: str, key: str = "id", order: str = "seq",
    values: Sequence[str] = ("seq", "timestamp", "temperature"), trigger: dict | None = None,
) -> StreamingQuery:
    """Each micro-batch puts the latest row of every key that it holds into a keyed store."""
    store = LatestStore(f"{work}/store", key, order)
    rows = readings.select(key, *dict.fromkeys([order, *values]))
    return _start(rows.writeStream.foreachBatch(store.write), work, trigger)


def latest_store_view(spark: SparkSession, work: str, schema: str, key: str = "id", order: str = "seq") -> DataFrame:
    """The store's current content: per key the row with the largest ``order``."""
    return LatestStore(f"{work}/store", key, order).table(spark, schema)


# --- event-time windows ---------------------------------------------------------


def window_min_stream_job(
    readings: DataFrame,
    work: str,
    length: int = 15,
    delay: int = 1,
    keys: Sequence[str] = ("id",),
    order: Sequence[str] = ("seq",),
    position: Column | None = None,
    ts: str = "timestamp",
    value: str = "temperature",
    trigger: dict | None = None,
    reorder: InOrder | None = None,
) -> StreamingQuery:
    """Window minimum under a watermark that advances with every reading.

    Before each reading the watermark is the largest event time of all
    earlier readings minus ``delay``.  A micro-batch goes on from what the one
    before left in the work folder: the largest event time (``newest/``) and
    one row per open window (``open/``).  Readings whose window had closed go
    to ``late/``; windows that have closed go to ``windows/``, each once.
    Event times are integers throughout.  :func:`flush_windows` emits the
    windows left open when the input ends.  ``reorder`` holds readings of a
    topic back until they can be scanned in order.
    """
    spark = readings.sparkSession
    groups = [*keys, "window_start"]
    times, still_open = Carried(f"{work}/newest"), Carried(f"{work}/open")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rows = batch.withColumn(_AT, F.col(order[0]) if position is None else position)
            before = times.before(spark, batch_id).first()[0] if batch_id else None
            latest = max((t for t in (before, rows.agg(F.max(ts)).first()[0]) if t is not None), default=None)
            blocks = plan_blocks(rows, _AT)
            scanned = keyed_scan(
                rows, [], order, blocks.of(_AT), [Running("_earlier", "max", ts, inclusive=False)],
                broadcast_blocks=blocks.count <= BROADCAST_BLOCKS_LIMIT,
            )
            watermark = F.greatest("_earlier", F.lit(before).cast("bigint")) - F.lit(delay)
            marked = scanned.select(*batch.columns, window_start(F.col(ts), length).alias("window_start"), watermark.alias("watermark"))
            late = F.coalesce(F.col("window_start") + F.lit(length) <= F.col("watermark"), F.lit(False))
            marked.filter(late).drop("window_start").write.mode("overwrite").parquet(f"{work}/late/rows/batch_id={batch_id}")
            parts = marked.filter(~late).select(
                *groups, F.struct(*order, F.col(ts).alias("_ts")).alias("_last"), F.col(value).alias("_min"), F.col(value).alias("_max")
            )
            if batch_id:
                parts = parts.unionByName(still_open.before(spark, batch_id).drop("_closed"))
            closed = F.col("window_start") + F.lit(length) <= F.lit(latest).cast("bigint") - F.lit(delay)
            merged = parts.groupBy(*groups).agg(F.max("_last").alias("_last"), F.min("_min").alias("_min"), F.max("_max").alias("_max"))
            merged = merged.withColumn("_closed", F.coalesce(closed, F.lit(False))).persist()
            try:
                still_open.write(merged.filter(~F.col("_closed")), batch_id)
                batch_writer(f"{work}/windows")(_window_result(merged.filter("_closed"), groups, ts, value), batch_id)
            finally:
                merged.unpersist()
            times.write(spark.createDataFrame([(latest,)], "value bigint"), batch_id)
        finally:
            batch.unpersist()

    return _start(readings.writeStream.foreachBatch(reorder(step) if reorder else step), work, trigger)


def _window_result(windows: DataFrame, groups: Sequence[str], ts: str, value: str) -> DataFrame:
    # NaN sorts above all numbers: the largest value tells whether there is one.
    lowest = F.when(F.isnan("_max"), F.lit(float("nan"))).otherwise(F.col("_min"))
    return windows.select(*groups, F.col("_last._ts").alias(ts), lowest.alias(value))


def flush_windows(spark: SparkSession, work: str, keys: Sequence[str] = ("id",), ts: str = "timestamp",
                  value: str = "temperature") -> None:
    """Emit the windows still open, once the input has ended for good."""
    left = newest(spark, f"{work}/open")
    if left is not None:
        batch_writer(f"{work}/windows")(_window_result(left, [*keys, "window_start"], ts, value), AFTER_INPUT)


def _event_time(ts: Column, units_per_second: int) -> Column:
    return F.timestamp_seconds(ts) if units_per_second == 1 else F.timestamp_millis(ts)


def event_time_watermark(
    readings: DataFrame, ts: str = "timestamp", delay: int = 1, units_per_second: int = 1, out: str = "event_time"
) -> DataFrame:
    """Event time from an epoch column (seconds, or milliseconds with
    ``units_per_second=1000``) and a watermark tolerating ``delay`` units of
    disorder."""
    stamped = readings.withColumn(out, _event_time(F.col(ts), units_per_second))
    return stamped.withWatermark(out, f"{delay * 1000 // units_per_second} milliseconds")


def window_rows(spark: SparkSession, work: str, keys: Sequence[str] = ("id",), ts: str = "timestamp",
                value: str = "temperature", key_type: str = "string") -> DataFrame:
    schema = ", ".join([f"{k} {key_type}" for k in keys] + ["window_start bigint", f"{ts} bigint", f"{value} double"])
    out = read_rows(spark, f"{work}/windows", schema).drop("batch_id")
    return out.filter(F.col(keys[0]).isNotNull())


def late_rows(spark: SparkSession, work: str, schema: str) -> DataFrame:
    """The readings the first stage dropped, with their watermark."""
    return read_rows(spark, f"{work}/late", f"{schema}, watermark bigint").drop("batch_id")


def native_window_min_job(
    readings: DataFrame, control: DataFrame, work: str, length: int = 15, delay: int = 1, trigger: dict | None = None
) -> StreamingQuery:
    """Window minimum with Spark's own micro-batch watermark.

    Spark advances the watermark once per micro-batch from the largest event
    time seen, so a late reading is dropped only when its window had closed
    before its micro-batch began.  ``control`` is a second stream, unioned
    in, through which an end marker closes the remaining windows.
    """
    both = readings.unionByName(control)
    events = event_time_watermark(both, "timestamp", delay, 1, "_event_time")
    agg = events.groupBy("id", F.window("_event_time", f"{length} seconds").alias("_w")).agg(
        F.max_by("timestamp", "seq").alias("timestamp"), F.min("temperature").alias("_min"), F.max("temperature").alias("_max")
    )
    rows = agg.select(
        "id",
        F.expr("unix_micros(_w.start) div 1000000").alias("window_start"),
        "timestamp",
        F.when(F.isnan("_max"), F.lit(float("nan"))).otherwise(F.col("_min")).alias("temperature"),
    )
    writer = rows.writeStream.outputMode("append").foreachBatch(batch_writer(f"{work}/windows"))
    return _start(writer, work, trigger)


# --- topic ingest ----------------------------------------------------------------------


def topic_ingest_job(decoded: DataFrame, work: str, trigger: dict | None = None) -> StreamingQuery:
    """Land decoded topic values as rows and as text lines; offsets resume
    from the checkpoint."""
    text = F.coalesce(F.col("value"), F.lit(""))
    writer = decoded.writeStream.foreachBatch(batch_writer(f"{work}/out", text, ("kafka_partition", "kafka_offset")))
    return _start(writer, work, trigger)


TEXT_LINES = "line_id bigint, file_name string, line_no int, value string"


def text_folder_job(spark: SparkSession, folder: str, work: str, trigger: dict | None = None) -> StreamingQuery:
    """Load the text files below ``folder`` into a line table; later runs add only files not loaded yet."""

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch, folder)
        lines.write.mode("overwrite").parquet(f"{work}/lines/rows/batch_id={batch_id}")

    return _start(split_lines(spark.readStream, folder).writeStream.foreachBatch(load), work, trigger)


def text_folder_table(spark: SparkSession, work: str) -> DataFrame:
    """The line table: ``file_name, line_no, value``."""
    return read_rows(spark, f"{work}/lines", TEXT_LINES).select("file_name", "line_no", "value")


def quarantine_job(bad: DataFrame, work: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the messages that are no readings in ``work/bad``."""
    return _start(bad.writeStream.foreachBatch(batch_writer(f"{work}/bad")), work, trigger, "bad-checkpoint")


def wall_clock_rising_job(readings: DataFrame, work: str, horizon_ms: int = 10_000, trigger: dict | None = None) -> StreamingQuery:
    """Rising-temperature alert with deadlines on the wall clock of the running job.

    A second stream ticks once a second, so that there are micro-batches, and
    deadlines can fire, while no reading arrives.  Readings of one micro-batch
    have its time.
    """
    ticks = readings.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    ticks = ticks.select(*[F.lit(None).cast(t).alias(c) for c, t in (("seq", "bigint"), ("id", "string"), ("temperature", "double"))])
    both = readings.select("seq", "id", "temperature").unionByName(ticks)
    scan = _rising_scan(work, horizon_ms, "clock", lambda: time.time_ns() // 1_000_000)
    return _start(both.writeStream.foreachBatch(scan), work, trigger or {"processingTime": "1 second"})


def await_input_read(query: StreamingQuery, poll: float = 0.5) -> None:
    """Wait until a live job has read all that its file sources held, or has failed."""
    while query.isActive:
        progress = query.lastProgress
        files = [s for s in progress.sources if s.description.startswith("FileStreamSource")] if progress else []
        if files and all(s.endOffset and not s.numInputRows for s in files):
            return
        query.awaitTermination(poll)


def alert_message(id_col: Column, prev: Column, temp: Column) -> Column:
    """``(id,prev,temperature)`` with JVM number text."""
    return F.concat(F.lit("("), id_col, F.lit(","), jvm_double_text(prev), F.lit(","), jvm_double_text(temp), F.lit(")"))


def alert_publish_job(
    readings: DataFrame,
    work: str,
    threshold: float = 10.0,
    bootstrap_servers: str | None = None,
    topic: str = "alerts",
    search_client_factory: Callable | None = None,
    index: str = "alerts",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Jump alerts published as text messages and indexed as documents.

    Each micro-batch's messages are first written to ``out/rows`` (the
    record of what the batch publishes), then sent to the topic keyed by
    ``seq`` and indexed with ``seq`` as document id.  A batch replayed after
    a failure sends the same keys again, so the index holds each alert once
    and topic consumers can drop repeats by key.
    """
    from streamlens.sinks.kafka import kafka_sink
    from streamlens.sinks.search import search_index_sink

    message = alert_message(F.col("id"), F.col("prev_temperature"), F.col("temperature")).alias("message")

    def publish(alerts: DataFrame, batch_id: int) -> None:
        rows = f"{work}/out/rows/batch_id={batch_id}"
        alerts.select("seq", message).write.mode("overwrite").parquet(rows)
        written = alerts.sparkSession.read.parquet(rows)
        if bootstrap_servers:
            kafka_sink(written, bootstrap_servers, topic, value="message", key="seq")
        if search_client_factory is not None:
            search_index_sink(
                written, search_client_factory, index=index, doc_type="alert", id_col="seq", fields=("message",)
            )

    return _start(readings.writeStream.foreachBatch(_jump_scan(work, publish, threshold)), work, trigger)
