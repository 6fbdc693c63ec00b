"""Jobs over raw sensor lines (the ``reading_lines`` landing table).

Every job parses the lines with the same rules, skips bad lines (the
quarantine job lists them) and uses ``seq`` (the collector's line id) as
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import jvm_double_text
from streamlens.functions.time import window_start
from streamlens.operators import aggregates, alerts, routing, sketches, windows
from streamlens.operators.readings import GOOD, bad_lines, parse_readings, tag_lines
from streamlens.operators.scan import Blocks, plan_blocks
from streamlens.sources.kafka import parse_messages
from streamlens.sources.tables import read_table

LINES = "reading_lines"


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)


def readings_of(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings ``seq, id, timestamp, temperature`` of the landing table."""
    return parse_readings(lines_of(spark, data_dir), keep=keep)


def blocks_of(spark: SparkSession, data_dir: str, keyed: bool = True) -> Blocks:
    """Arrival-order blocks over the landing table's line ids.

    Keyed scans get their parallelism from the keys and want few, large
    blocks; a scan over all readings (``keyed=False``) needs enough blocks
    to spread over the cluster.
    """
    table = read_table(spark, data_dir, LINES)
    return plan_blocks(table, "line_id", min_blocks=1 if keyed else None)


def bad_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that does not parse, with its id, file and line number."""
    return bad_lines(lines_of(spark, data_dir))


def bad_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: number of lines and of lines that fail to parse."""
    tagged = tag_lines(lines_of(spark, data_dir).select("file_name", "value"))
    return tagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col(GOOD), 0).otherwise(1)).cast("bigint").alias("bad"),
    )


def filter_id_contains(spark: SparkSession, data_dir: str, keyword: str = "7") -> DataFrame:
    """Readings whose id contains ``keyword`` literally."""
    return routing.filter_id_contains(readings_of(spark, data_dir), keyword)


def split_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings tagged ``high`` above 30 degrees, else ``low``."""
    return routing.split_by_temperature(readings_of(spark, data_dir))


def select_tags(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ("high",)) -> DataFrame:
    """Readings whose tags include any of ``names``."""
    tagged = routing.split_by_temperature(readings_of(spark, data_dir))
    return routing.select_tags(tagged, names).drop("tags")


def high_temp_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """A warning record for every reading above 30 degrees."""
    return routing.high_temp_warning(readings_of(spark, data_dir))


def connect_co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings (message dropped) and healthy low readings in one table."""
    readings = readings_of(spark, data_dir)
    return routing.connect_co_map(routing.high_temp_warning(readings), routing.low_readings(readings))


def format_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading rendered as ``SensorReading(id,timestamp,temperature)``."""
    return routing.format_readings(readings_of(spark, data_dir))


def prefix_format_publish(spark: SparkSession, data_dir: str, keyword: str = "sensor_1") -> DataFrame:
    """The messages published to the output topic: readings whose id starts
    with ``keyword``, rendered as SensorReading text (``seq, value``)."""
    return routing.format_readings(routing.filter_id_prefix(readings_of(spark, data_dir), keyword))


def low_temp_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with their channel: ``low-temp`` below 30 degrees, else ``main``."""
    return routing.side_output_low_temp(readings_of(spark, data_dir))


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running temperature sum per sensor, first timestamp repeated."""
    blocks = blocks_of(spark, data_dir)
    return aggregates.rolling_sum(readings_of(spark, data_dir), blocks.of("seq"))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arrived reading of every sensor id."""
    out = aggregates.latest_per_key(readings_of(spark, data_dir))
    return out.select("seq", "id", "timestamp", "temperature")


def tumbling_window_min(spark: SparkSession, data_dir: str, length: int = 15) -> DataFrame:
    """Per sensor and window: last-arrived timestamp and minimum, nothing dropped."""
    return windows.tumbling_window_min(readings_of(spark, data_dir), length)


def drop_late_readings(spark: SparkSession, data_dir: str, length: int = 15, delay: int = 1) -> DataFrame:
    """Readings a watermark of ``delay`` seconds discards from closed windows."""
    blocks = blocks_of(spark, data_dir, keyed=False)
    return windows.drop_late_readings(readings_of(spark, data_dir), blocks, length, delay)


def window_min_with_watermark(spark: SparkSession, data_dir: str, length: int = 15, delay: int = 1) -> DataFrame:
    """Window minimum over the readings a per-reading watermark keeps."""
    blocks = blocks_of(spark, data_dir, keyed=False)
    return windows.window_min_with_watermark(readings_of(spark, data_dir), blocks, length, delay)


def late_reading_report(spark: SparkSession, data_dir: str, length: int = 15, delay: int = 1) -> DataFrame:
    """Per landing file: readings and how many of them arrive too late."""
    blocks = blocks_of(spark, data_dir, keyed=False)
    marked = windows.mark_late(readings_of(spark, data_dir, keep=("file_name",)), blocks, length, delay)
    return marked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("late").cast("bigint")).alias("dropped")
    )


def late_share_per_collector(spark: SparkSession, data_dir: str, length: int = 15, delay: int = 1) -> DataFrame:
    """Per collector folder and hour of arrival: readings, how many arrive too late, and their share."""
    blocks = blocks_of(spark, data_dir, keyed=False)
    marked = windows.mark_late(readings_of(spark, data_dir, keep=("file_name", "received_at")), blocks, length, delay)
    folders = F.split("file_name", "/")
    collector = F.when(F.size(folders) > 1, F.get(folders, F.size(folders) - 2)).otherwise("")
    hour = F.timestamp_seconds(F.floor(F.unix_micros("received_at") / 3_600_000_000) * 3600)
    counts = marked.groupBy(collector.alias("collector"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("late").cast("bigint")).alias("dropped")
    )
    return counts.withColumn("share", F.col("dropped") / F.col("readings"))


def window_min_upsert(spark: SparkSession, data_dir: str, length: int = 15, delay: int = 1) -> DataFrame:
    """The table an upsert of closing windows converges to: per sensor, its
    window with the largest start."""
    closed = window_min_with_watermark(spark, data_dir, length, delay)
    return aggregates.latest_per_key(
        closed, keys=("id",), order=("window_start",), values=("window_start", "timestamp", "temperature")
    )


def temp_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Consecutive readings of a sensor differing by more than ``threshold``."""
    blocks = blocks_of(spark, data_dir)
    return alerts.temp_jump_alert(readings_of(spark, data_dir), blocks.of("seq"), threshold)


def temp_jump_alert_zero_init(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Jump alerts where each sensor's first reading is compared with 0.0."""
    blocks = blocks_of(spark, data_dir)
    return alerts.temp_jump_alert(readings_of(spark, data_dir), blocks.of("seq"), threshold, initial=0.0)


def hourly_jump_alert_counts(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Jump alerts per sensor and event-time hour."""
    blocks = blocks_of(spark, data_dir)
    found = alerts.temp_jump_alert(
        readings_of(spark, data_dir), blocks.of("seq"), threshold, carry=("seq", "timestamp")
    )
    hour = window_start(F.col("timestamp"), 3600)
    return found.groupBy("id", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("alerts"))


def rising_temp_alert(spark: SparkSession, data_dir: str, horizon: int = 10) -> DataFrame:
    """Rising-temperature timer firings, the clock replayed from timestamps."""
    blocks = blocks_of(spark, data_dir)
    return alerts.rising_temp_alert(readings_of(spark, data_dir), blocks.of("seq"), horizon)


def approx_distinct_sensors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct reporting sensors per event-time hour."""
    readings = readings_of(spark, data_dir)
    hourly = readings.withColumn("hour_start", window_start(F.col("timestamp"), 3600))
    return sketches.distinct_per_group(hourly, ["hour_start"], "id", "sensors")


def alert_messages(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Jump alerts as text messages ``(id,prev,temperature)`` keyed by seq."""
    found = temp_jump_alert(spark, data_dir, threshold)
    message = F.concat(
        F.lit("("), F.col("id"), F.lit(","), jvm_double_text(F.col("prev_temperature")), F.lit(","),
        jvm_double_text(F.col("temperature")), F.lit(")"),
    )
    return found.select("seq", message.alias("message"))


def temp_hash_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hash content when each reading writes field = temperature text,
    value = id; the last write of a field wins."""
    readings = readings_of(spark, data_dir).select("seq", jvm_double_text(F.col("temperature")).alias("field"), F.col("id").alias("value"))
    return aggregates.latest_per_key(readings, keys=("field",), values=("value",))


def temp_hash_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hash content keyed by sensor id: its last temperature as text."""
    readings = readings_of(spark, data_dir).select("seq", F.col("id").alias("field"), jvm_double_text(F.col("temperature")).alias("value"))
    return aggregates.latest_per_key(readings, keys=("field",), values=("value",))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One all-string document per reading: ``seq, sensor_id, temperature, ts``."""
    return readings_of(spark, data_dir).select(
        "seq",
        F.col("id").alias("sensor_id"),
        jvm_double_text(F.col("temperature")).alias("temperature"),
        F.col("timestamp").cast("string").alias("ts"),
    )


def search_documents_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with an id from the arrival sequence, so replays overwrite."""
    docs = search_documents(spark, data_dir)
    return docs.select(F.col("seq").cast("string").alias("doc_id"), "sensor_id", "temperature", "ts")


def union_file_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the landing files and of the topic in one table, duplicates kept."""
    files = readings_of(spark, data_dir).select(
        F.lit("file").alias("source"),
        F.col("seq").alias("file_seq"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
        "id",
        "timestamp",
        "temperature",
    )
    topic = parse_messages(read_table(spark, data_dir, "sensor_messages")).select(
        F.lit("topic").alias("source"),
        F.lit(None).cast("bigint").alias("file_seq"),
        "kafka_partition",
        "kafka_offset",
        "id",
        "timestamp",
        "temperature",
    )
    return routing.union_streams(files, topic)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL over the tables as views of their names,
# used to check the Spark plans.  ``READINGS_SQL`` is the parse rule.
# ---------------------------------------------------------------------------

_STRIP = "regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

def tagged_sql(source: str, columns: str, name: str = "tagged") -> str:
    """A CTE ``name``: the parse fields and ``good`` for each row of ``source``."""
    return f"""
{name} AS (
  SELECT {columns}, f1, f2, f3,
         coalesce(n >= 3
           AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
           AND regexp_full_match(f3, '[+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)'),
           false) AS good
  FROM (
    SELECT *, len(p) AS n,
           {_STRIP.format(f="p[1]")} AS f1,
           {_STRIP.format(f="coalesce(p[2], '')")} AS f2,
           {_STRIP.format(f="coalesce(p[3], '')")} AS f3
    FROM (SELECT *, string_split(value, ',') AS p FROM {source})
  )
)"""


TAGGED_LINES_SQL = tagged_sql("reading_lines", "line_id, file_name, line_no, value, received_at")

# The typed fields of a good row of ``tagged``.
TYPED_FIELDS_SQL = """f1 AS id, CAST(f2 AS BIGINT) AS "timestamp",
         CASE WHEN f3 LIKE '%NaN' THEN 'NaN'::DOUBLE
              WHEN f3 = '-Infinity' THEN '-Infinity'::DOUBLE
              WHEN f3 LIKE '%Infinity' THEN 'Infinity'::DOUBLE
              ELSE CAST(f3 AS DOUBLE) END AS temperature"""

READINGS_SQL = f"""WITH {TAGGED_LINES_SQL},
readings AS (
  SELECT line_id AS seq, {TYPED_FIELDS_SQL},
         file_name, received_at
  FROM tagged WHERE good
)"""

_HIGH = "(NOT isnan(temperature) AND temperature > 30)"


def _text(x: str) -> str:
    from streamlens.functions.text import JVM_DOUBLE_TEXT_SQL

    return JVM_DOUBLE_TEXT_SQL.format(x=x)


SENSOR_READINGS_SQL = READINGS_SQL + ' SELECT seq, id, "timestamp", temperature FROM readings'

BAD_READING_LINES_SQL = f"WITH {TAGGED_LINES_SQL} SELECT line_id, file_name, line_no, value FROM tagged WHERE NOT good"

BAD_LINE_REPORT_SQL = (
    f"WITH {TAGGED_LINES_SQL} SELECT file_name, count(*) AS lines, "
    "sum(CASE WHEN good THEN 0 ELSE 1 END)::BIGINT AS bad FROM tagged GROUP BY file_name"
)

FILTER_ID_CONTAINS_SQL = READINGS_SQL + " SELECT seq, id, \"timestamp\", temperature FROM readings WHERE contains(id, '7')"

SPLIT_BY_TEMPERATURE_SQL = (
    READINGS_SQL
    + f" SELECT seq, id, \"timestamp\", temperature, [CASE WHEN {_HIGH} THEN 'high' ELSE 'low' END] AS tags FROM readings"
)

SELECT_HIGH_TAGS_SQL = READINGS_SQL + f' SELECT seq, id, "timestamp", temperature FROM readings WHERE {_HIGH}'

HIGH_TEMP_WARNING_SQL = (
    READINGS_SQL + f" SELECT seq, id, temperature, 'high temperature warning' AS status FROM readings WHERE {_HIGH}"
)

CONNECT_CO_MAP_SQL = (
    READINGS_SQL
    + f" SELECT seq, id, temperature, CASE WHEN {_HIGH} THEN NULL ELSE 'healthy' END AS status FROM readings"
)

FORMAT_READINGS_SQL = (
    READINGS_SQL
    + " SELECT seq, 'SensorReading(' || id || ',' || CAST(\"timestamp\" AS VARCHAR) || ',' || "
    + _text("temperature")
    + " || ')' AS value FROM readings"
)

PREFIX_FORMAT_PUBLISH_SQL = (
    READINGS_SQL
    + " SELECT seq, 'SensorReading(' || id || ',' || CAST(\"timestamp\" AS VARCHAR) || ',' || "
    + _text("temperature")
    + " || ')' AS value FROM readings WHERE starts_with(id, 'sensor_1')"
)

LOW_TEMP_SIDE_OUTPUT_SQL = (
    READINGS_SQL
    + " SELECT seq, id, \"timestamp\", temperature, "
    "CASE WHEN NOT isnan(temperature) AND temperature < 30 THEN 'low-temp' ELSE 'main' END AS channel FROM readings"
)

ROLLING_SUM_SQL = (
    READINGS_SQL
    + " SELECT seq, id, first_value(\"timestamp\") OVER w AS \"timestamp\", sum(temperature) OVER w AS temperature "
    "FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)

LATEST_PER_KEY_SQL = (
    READINGS_SQL
    + " SELECT max(seq) AS seq, id, arg_max(\"timestamp\", seq) AS \"timestamp\", arg_max(temperature, seq) AS temperature "
    "FROM readings GROUP BY id"
)


def _window_min_sql(source: str, length: int, ts: str = '"timestamp"', key: str = "id", order: str = "seq") -> str:
    start = f"({ts} - ((({ts} % {length}) + {length}) % {length}))"
    return (
        f" SELECT {key}, {start} AS window_start, arg_max({ts}, {order}) AS {ts}, "
        "CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE min(temperature) END AS temperature "
        f"FROM {source} GROUP BY {key}, window_start"
    )


TUMBLING_WINDOW_MIN_SQL = READINGS_SQL + _window_min_sql("readings", 15)

_MARKED_SQL = """,
marked AS (
  SELECT *, (max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 1 AS watermark
  FROM readings
),
late AS (
  SELECT *, coalesce(("timestamp" - ((("timestamp" % 15) + 15) % 15) + 15) <= watermark, false) AS is_late FROM marked
)"""

LATE_SHARE_PER_COLLECTOR_SQL = (
    READINGS_SQL
    + _MARKED_SQL
    + """ SELECT coalesce(string_split(file_name, '/')[-2], '') AS collector, date_trunc('hour', received_at) AS hour,
  count(*) AS readings, sum(is_late::BIGINT)::BIGINT AS dropped, sum(is_late::BIGINT) / count(*) AS share
FROM late GROUP BY ALL"""
)

DROP_LATE_READINGS_SQL = (
    READINGS_SQL + _MARKED_SQL + ' SELECT seq, id, "timestamp", temperature, watermark FROM late WHERE is_late'
)

LATE_READING_REPORT_SQL = (
    READINGS_SQL + _MARKED_SQL
    + " SELECT file_name, count(*) AS readings, sum(is_late::BIGINT) AS dropped FROM late GROUP BY file_name"
)

WINDOW_MIN_WITH_WATERMARK_SQL = (
    READINGS_SQL + _MARKED_SQL + ", kept AS (SELECT * FROM late WHERE NOT is_late)" + _window_min_sql("kept", 15)
)

WINDOW_MIN_UPSERT_SQL = (
    READINGS_SQL + _MARKED_SQL + ", kept AS (SELECT * FROM late WHERE NOT is_late), wins AS ("
    + _window_min_sql("kept", 15)
    + ") SELECT id, max(window_start) AS window_start, arg_max(\"timestamp\", window_start) AS \"timestamp\", "
    "arg_max(temperature, window_start) AS temperature FROM wins GROUP BY id"
)

_JUMPS_SQL = """,
pairs AS (SELECT seq, id, "timestamp", lag(temperature{default}) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature,
                 temperature FROM readings),
jumps AS (SELECT * FROM pairs WHERE prev_temperature IS NOT NULL
          AND NOT isnan(abs(temperature - prev_temperature)) AND abs(temperature - prev_temperature) > 10)"""

TEMP_JUMP_ALERT_SQL = READINGS_SQL + _JUMPS_SQL.format(default="") + " SELECT seq, id, prev_temperature, temperature FROM jumps"

TEMP_JUMP_ZERO_INIT_SQL = (
    READINGS_SQL + _JUMPS_SQL.format(default=", 1, 0.0") + " SELECT seq, id, prev_temperature, temperature FROM jumps"
)

HOURLY_JUMP_ALERT_COUNTS_SQL = (
    READINGS_SQL + _JUMPS_SQL.format(default="")
    + " SELECT id, (\"timestamp\" - (((\"timestamp\" % 3600) + 3600) % 3600)) AS hour_start, count(*) AS alerts "
    "FROM jumps GROUP BY id, hour_start"
)

ALERT_MESSAGES_SQL = (
    READINGS_SQL + _JUMPS_SQL.format(default="")
    + " SELECT seq, '(' || id || ',' || " + _text("prev_temperature") + " || ',' || " + _text("temperature")
    + " || ')' AS message FROM jumps"
)


def rising_alert_sql(readings_sql: str, horizon: int, key: str = "id", order: str = "seq", clock: str = '"timestamp"',
                     out: str = "fired_at") -> str:
    """DuckDB form of the rising-temperature timer by recursion over each run."""
    return readings_sql + f""",
a AS (SELECT {key} AS k, {order} AS o, temperature AS t,
             lag(temperature, 1, 0.0) OVER (PARTITION BY {key} ORDER BY {order}) AS prev,
             max({clock}) OVER (PARTITION BY {key} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock
      FROM readings_for_alert),
b AS (SELECT *, sum((NOT isnan(t) AND NOT isnan(prev) AND t < prev)::INT)
                  OVER (PARTITION BY k ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM a),
ends AS (SELECT k, run, lead(min(clock)) OVER (PARTITION BY k ORDER BY run) AS run_end FROM b GROUP BY k, run),
up AS (SELECT k, run, clock FROM b WHERE NOT isnan(t) AND NOT isnan(prev) AND t > prev),
chain AS (
  SELECT k, run, min(clock) + {horizon} AS due FROM up GROUP BY k, run
  UNION ALL
  SELECT c.k, c.run, (SELECT min(u.clock) FROM up u WHERE u.k = c.k AND u.run = c.run AND u.clock >= c.due) + {horizon}
  FROM chain c
  WHERE EXISTS (SELECT 1 FROM up u WHERE u.k = c.k AND u.run = c.run AND u.clock >= c.due)
)
SELECT chain.k AS {key}, due AS {out} FROM chain JOIN ends USING (k, run) WHERE run_end IS NULL OR due <= run_end"""


RISING_TEMP_ALERT_SQL = rising_alert_sql(
    READINGS_SQL + ", readings_for_alert AS (SELECT * FROM readings)", 10
).replace("WITH ", "WITH RECURSIVE ", 1)

APPROX_DISTINCT_SENSORS_EXACT_SQL = (
    READINGS_SQL
    + " SELECT (\"timestamp\" - (((\"timestamp\" % 3600) + 3600) % 3600)) AS hour_start, count(DISTINCT id) AS sensors "
    "FROM readings GROUP BY hour_start"
)

TEMP_HASH_AS_WRITTEN_SQL = (
    READINGS_SQL + ", f AS (SELECT seq, " + _text("temperature") + " AS field, id FROM readings)"
    " SELECT field, arg_max(id, seq) AS value FROM f GROUP BY field"
)

TEMP_HASH_BY_ID_SQL = (
    READINGS_SQL + ", f AS (SELECT seq, id, " + _text("temperature") + " AS v FROM readings)"
    " SELECT id AS field, arg_max(v, seq) AS value FROM f GROUP BY id"
)

SEARCH_DOCUMENTS_SQL = (
    READINGS_SQL + " SELECT seq, id AS sensor_id, " + _text("temperature")
    + " AS temperature, CAST(\"timestamp\" AS VARCHAR) AS ts FROM readings"
)

SEARCH_DOCUMENTS_WITH_IDS_SQL = (
    READINGS_SQL + " SELECT CAST(seq AS VARCHAR) AS doc_id, id AS sensor_id, " + _text("temperature")
    + " AS temperature, CAST(\"timestamp\" AS VARCHAR) AS ts FROM readings"
)


def _union_sql() -> str:
    topic = tagged_sql(
        "(SELECT *, try(decode(msg_value)) AS value FROM sensor_messages)",
        "kafka_partition, kafka_offset, msg_time, value, msg_value",
        "topic_tagged",
    )
    return (
        READINGS_SQL + ", " + topic
        + f""", topic_readings AS (SELECT kafka_partition, kafka_offset, {TYPED_FIELDS_SQL} FROM topic_tagged WHERE good)
        SELECT 'file' AS source, seq AS file_seq, NULL::INTEGER AS kafka_partition, NULL::BIGINT AS kafka_offset,
               id, "timestamp", temperature FROM readings
        UNION ALL
        SELECT 'topic', NULL, kafka_partition, kafka_offset, id, "timestamp", temperature FROM topic_readings"""
    )


UNION_STREAMS_SQL = _union_sql()

RISING_STREAM_SQL = (
    rising_alert_sql(
        READINGS_SQL + ", readings_for_alert AS (SELECT *, epoch_us(received_at) AS clock_us FROM readings)",
        10_000_000,
        clock="clock_us",
        out="fired_us",
    ).replace("WITH ", "WITH RECURSIVE ", 1)
)
RISING_STREAM_SQL = (
    "SELECT id, make_timestamp(fired_us) AS fired_at, 'sensor' || id || '温度在10秒内连续上升' AS message FROM ("
    + RISING_STREAM_SQL
    + ")"
)
