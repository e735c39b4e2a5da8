"""Stream jobs over broker records (``topic_records``).

Each job reads the records as a stream, runs to the end of the available
input under a checkpoint below the session's checkpoint folder, and returns
what its sink holds.  Pass ``trigger={"processingTime": "15 seconds"}`` and a
broker location to the operators in :mod:`strata.streaming` to run the same
jobs continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.context import work_path
from strata.sources.tables import table_path
from strata.sources.topics import start_topic_sink, topic_stream
from strata.streaming import messages as msg
from strata.streaming import trends
from strata.streaming.runner import AVAILABLE_NOW, finish, read_batches, read_last_batch, start_batches, write_batch
from strata.streaming.state import (
    RunningCounts,
    Snapshots,
    count_min_cells,
    count_min_estimates,
    count_min_shape,
    latest_by_key,
)

MESSAGE_TOPIC = "msg.main"
TRACK_TOPICS = ("track.web", "track.app")
TRACK_PATTERN = r"track\..*"


def _records(spark: SparkSession, base: str, topics=None, pattern=None, max_files_per_trigger=None) -> DataFrame:
    return topic_stream(
        spark, table_path(base, "topic_records"), topics=topics, pattern=pattern,
        max_files_per_trigger=max_files_per_trigger,
    )


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    """The job's folder: ``root`` when given (a rerun resumes from its checkpoint), else a fresh one."""
    return root.rstrip("/") if root else work_path(spark, name)


def _run_split(spark, stream, name, decode, parts, trigger=None, root=None):
    """foreachBatch job: decode each batch once, then write several outputs from it.

    The decoded batch is persisted so every output filters materialised
    columns (a filter on a decoded column would otherwise be pushed below the
    decoding and parse every record again).  Its records are spread over all
    tasks first, as a file with one large row group is read by one task only.
    Returns the output folders.
    """
    root = _root(spark, name, root)
    folders = {p: f"{root}/{p}" for p in parts}

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch.repartition("kpartition", "offset")).persist()
        for p, fn in parts.items():
            write_batch(fn(decoded), folders[p], batch_id)
        decoded.unpersist()

    finish(start_batches(stream, handle, f"{root}/_checkpoint", trigger or AVAILABLE_NOW))
    return folders


def _extra(stream: DataFrame) -> str:
    """Schema text of the columns that a caller's step added."""
    return "".join(f", `{c}` {stream.schema[c].dataType.simpleString()}" for c in msg.added_columns(stream))


def stream_source(spark: SparkSession, base: str, topics=TRACK_TOPICS, transform=None, trigger=None,
                  root: str | None = None) -> DataFrame:
    """Values of the listed topics as text (invalid bytes replaced), keys dropped.

    ``transform`` gets that stream and returns what is written, new columns included.
    """
    s = _records(spark, base, topics=list(topics)).select(
        "topic", "kpartition", "offset", msg.lenient_text(F.col("value")).alias("value")
    )
    s = transform(s) if transform else s
    root = _root(spark, "stream_source", root)
    q = (
        s.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or AVAILABLE_NOW)).start(f"{root}/out")
    )
    finish(q)
    return spark.read.schema(s.schema).parquet(f"{root}/out")


def stream_transform(spark: SparkSession, base: str, transform=None) -> DataFrame:
    """The source stream passed through the caller's step (identity by default)."""
    return stream_source(spark, base, transform=transform)


DECODED = "kpartition int, offset bigint, mid string, clas bigint, text string, timestamp bigint, error string"


def stream_decode_messages(spark: SparkSession, base: str, trigger=None, root: str | None = None) -> DataFrame:
    f = _run_split(
        spark, _records(spark, base, topics=[MESSAGE_TOPIC]), "decoded_messages", msg.decode_messages,
        {
            "messages": lambda d: d.where(F.col("error").isNull()),
            "quarantine": lambda d: d.where(F.col("error").isNotNull()),
        },
        trigger, root,
    )
    return read_batches(spark, f["messages"], DECODED).unionByName(read_batches(spark, f["quarantine"], DECODED)).drop("batch_id")


def stream_publish_messages(spark: SparkSession, base: str, trigger=None, fmt: str = "parquet",
                            location: str | None = None, topic: str = "msg.out", root: str | None = None) -> DataFrame:
    """Decoded messages re-encoded as UTF-8 JSON records and written to an outgoing topic.

    With ``fmt="kafka"`` the records go to ``topic`` on the broker at
    ``location``; by default they land as files below the checkpoint folder,
    which is what is returned.
    """
    decoded = msg.decode_messages(_records(spark, base, topics=[MESSAGE_TOPIC])).where(F.col("error").isNull())
    root = _root(spark, "published_messages", root)
    target = location or f"{root}/topic"
    finish(start_topic_sink(msg.encode_messages(decoded), target, f"{root}/_checkpoint", topic, fmt, trigger))
    if fmt == "kafka":
        return spark.createDataFrame([], "kpartition int, offset bigint, key string, value string")
    return spark.read.schema("kpartition int, offset bigint, key string, value string").parquet(target)


def message_stream_index(spark: SparkSession, base: str, trigger=None, root: str | None = None, step=None) -> DataFrame:
    stream = msg.apply_step(_records(spark, base, topics=[MESSAGE_TOPIC]), step)
    f = _run_split(
        spark, stream, "message_index", msg.index_messages,
        {
            "collection": lambda d: d.where(F.col("error").isNull()).drop("error"),
            "quarantine": lambda d: d.where(F.col("error").isNotNull()),
        },
        trigger, root,
    )
    return read_batches(
        spark, f["collection"], "kpartition int, offset bigint, mid string, text string, timestamp string" + _extra(stream)
    ).drop("batch_id")


def stream_transform_index(spark: SparkSession, base: str, step=msg.tidy_field, root: str | None = None) -> DataFrame:
    """Tracking records indexed after the caller's step on their text; here one that tidies the action."""
    return stream_index_json(spark, base, root=root, step=step)


def stream_index_json(spark: SparkSession, base: str, topics=TRACK_TOPICS, trigger=None, root: str | None = None,
                      step=None) -> DataFrame:
    """Each JSON record's fields appended to a collection; ``step`` may change the text before (see ``apply_step``)."""
    stream = msg.apply_step(_records(spark, base, topics=list(topics)), step)
    f = _run_split(
        spark, stream, "json_index", msg.index_json,
        {
            "collection": lambda d: d.where(F.col("error").isNull()).drop("error"),
            "quarantine": lambda d: d.where(F.col("error").isNotNull()),
        },
        trigger, root,
    )
    return read_batches(
        spark, f["collection"], "topic string, kpartition int, offset bigint, fields map<string,string>" + _extra(stream)
    ).drop("batch_id")


def raw_topic_ingest(spark: SparkSession, base: str, pattern: str = TRACK_PATTERN, trigger=None, root: str | None = None,
                     step=None) -> DataFrame:
    stream = msg.apply_step(_records(spark, base, pattern=pattern), step)
    f = _run_split(
        spark, stream, "raw_ingest", msg.raw_payloads,
        {
            "collection": lambda d: d.where(F.col("accepted")),
            "rejected": lambda d: d.where(~F.col("accepted")),
        },
        trigger, root,
    )
    schema = "topic string, kpartition int, offset bigint, accepted boolean, payload string, error string" + _extra(stream)
    out = read_batches(spark, f["collection"], schema).unionByName(read_batches(spark, f["rejected"], schema))
    return out.drop("batch_id", "error")


def _update_counts(spark, stream, key, name, trigger=None, root=None):
    """Streaming count per key in the state store; returns the folder of per-batch updates."""
    root = _root(spark, name, root)
    agg = stream.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    finish(start_batches(agg, lambda b, i: write_batch(b, f"{root}/updates", i), f"{root}/_checkpoint",
                         trigger or AVAILABLE_NOW, output_mode="update"))
    return f"{root}/updates"


def stream_index_messages(spark: SparkSession, base: str, trigger=None) -> DataFrame:
    """Messages appended to a collection as ``mid, text, timestamp`` text, class dropped."""
    return message_stream_index(spark, base, trigger)


def stream_ingest_raw(spark: SparkSession, base: str, pattern: str = TRACK_PATTERN, trigger=None) -> DataFrame:
    """Payloads of topics matching a whitelist stored unchanged, each marked accepted or not."""
    return raw_topic_ingest(spark, base, pattern, trigger)


def stream_enrich_support(spark: SparkSession, base: str, field: str = "action", trigger=None) -> DataFrame:
    """Every accepted record re-emitted with ``_field``, ``_valu`` and the running count ``_supp``."""
    return live_index_with_support(spark, base, field, trigger=trigger)


def stream_value_counts(spark: SparkSession, base: str, field: str = "action", trigger=None,
                        root: str | None = None) -> DataFrame:
    values = msg.string_field(_records(spark, base, topics=list(TRACK_TOPICS)), field).where(F.col("valu").isNotNull())
    folder = _update_counts(spark, values.select(F.col("valu").alias("value")), "value", "value_counts", trigger, root)
    return latest_by_key(read_batches(spark, folder, "value string, count bigint"), "value", "count")


def stream_class_counts(spark: SparkSession, base: str, trigger=None, root: str | None = None,
                        max_files_per_trigger=None) -> DataFrame:
    classes = msg.accepted_classes(_records(spark, base, topics=[MESSAGE_TOPIC], max_files_per_trigger=max_files_per_trigger))
    folder = _update_counts(spark, classes, "clas", "class_counts", trigger, root)
    return latest_by_key(read_batches(spark, folder, "clas bigint, count bigint"), "clas", "count")


def stream_class_counts_windowed(spark: SparkSession, base: str, trigger=None, root: str | None = None,
                                 max_files_per_trigger=None) -> DataFrame:
    """Messages per class and UTC hour of their own time.

    A message over ten minutes earlier or later than its record is kept in a side
    table, and one without class or time in a quarantine.  Each message is judged by
    its own record, so neither order nor batches change a count.
    """
    root = _root(spark, "windowed_classes", root)
    stream = _records(spark, base, topics=[MESSAGE_TOPIC], max_files_per_trigger=max_files_per_trigger)
    _run_split(spark, stream, "windowed_classes", msg.timed_classes, {
        "apart": lambda d: d.where(F.col("state").isin("late", "early")),
        "quarantine": lambda d: d.where(F.col("state") == "rejected"),
    }, trigger, f"{root}/others")
    counted = msg.timed_classes(stream).where(F.col("state") == "counted")
    folder = _update_counts(spark, counted, ["hour", "clas"], "windowed_classes", trigger, root)
    counts = latest_by_key(read_batches(spark, folder, "hour bigint, clas bigint, count bigint"), ["hour", "clas"], "count")
    return counts.select(F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), "clas", "count")


def live_tracking_sessions(spark: SparkSession, base: str, gap_ms: int = 1_800_000, trigger=None, root: str | None = None,
                           max_files_per_trigger=None) -> DataFrame:
    """Visits per user: runs of tracking events without a gap of more than ``gap_ms``, open ones included.

    Visits stay in the state store for good, so an event that comes late still joins the
    visits around it, whatever the order and the batches.  Each batch writes all visits
    and the last one counts.  Records that are no events go to a quarantine.
    """
    root = _root(spark, "tracking_sessions", root)
    stream = _records(spark, base, topics=list(TRACK_TOPICS), max_files_per_trigger=max_files_per_trigger)
    _run_split(spark, stream, "tracking_sessions", msg.tracking_events, {"quarantine": lambda d: d.where("t is null")}, trigger, f"{root}/others")
    # One microsecond stands for a millisecond, as 18 digits of milliseconds are beyond any timestamp.
    window = F.session_window(F.timestamp_micros("t"), f"{gap_ms} microseconds").alias("visit")
    visits = msg.tracking_events(stream).where("t is not null").groupBy(window, "user").agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("total"))
    rows = visits.select("user", F.col("first").alias("starttime"), F.expr("(last - first) div 1000").alias("timespent"), "total")
    finish(start_batches(rows, lambda b, i: write_batch(b, f"{root}/visits", i), f"{root}/_visits_checkpoint", trigger, "complete"))
    return read_last_batch(spark, f"{root}/visits", "user string, starttime bigint, timespent bigint, total bigint")


SITE_SQL = """
select site, count(*) as events,
       count(case when lower(trim(action)) = 'buy' then 1 end) as buys,
       count(case when lower(trim(action)) = 'error' then 1 end) as errors
from track group by site
"""


def stream_sql_report(spark: SparkSession, base: str, sql: str = SITE_SQL, trigger=None, root: str | None = None,
                      max_files_per_trigger=None) -> DataFrame:
    """The caller's SQL over the tracking stream, registered as table ``track``; by default events, purchases and errors per site.

    ``track`` holds ``topic, site, action, user, ts, page`` as text.  The SQL has to
    aggregate: its groups are kept in the state store, and each batch renews the result.
    """
    root = _root(spark, "sql_report", root)
    records = _records(spark, base, topics=list(TRACK_TOPICS), max_files_per_trigger=max_files_per_trigger)
    msg.text_table(records, ["site", "action", "user", "ts", "page"]).createOrReplaceTempView("track")
    result = spark.sql(sql)
    finish(start_batches(result, lambda b, i: write_batch(b, f"{root}/result", i), f"{root}/_checkpoint", trigger, "complete"))
    return read_last_batch(spark, f"{root}/result", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in result.schema))


def stream_trending_classes(spark: SparkSession, base: str, k: int = 5, share: float = 0.001, hours: int = 24, trigger=None,
                            root: str | None = None, max_files_per_trigger=None) -> DataFrame:
    """The most frequent message classes of the last ``hours`` hours, for a window that starts at every full UTC hour.

    The state store keeps a summary of each hour.  A batch writes the summaries that it
    changed and renews the windows around them; of each window the latest row counts.
    """
    root = _root(spark, "trending_classes", root)
    records = _records(spark, base, topics=[MESSAGE_TOPIC], max_files_per_trigger=max_files_per_trigger)
    classes = msg.accepted_classes(records, F.floor(F.unix_seconds("ts") / 3600).alias("hour"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = spark.read.schema(trends.HOUR).parquet(write_batch(batch, f"{root}/hours", batch_id))
        known = read_batches(spark, f"{root}/hours", trends.HOUR).where(F.col("batch_id") <= batch_id)
        write_batch(trends.frequent_classes(latest_by_key(known, "hour", "summary"), changed, k, share, hours), f"{root}/windows", batch_id)

    finish(start_batches(trends.hourly_summaries(classes), handle, f"{root}/_checkpoint", trigger, "update"))
    windows = latest_by_key(read_batches(spark, f"{root}/windows", trends.WINDOW), "start", "top")
    return windows.select("start", F.posexplode("top").alias("place", "c")).select(
        F.timestamp_seconds(F.col("start") * 3600).alias("window_start"), (F.col("place") + 1).alias("rank"), "c.clas", (-F.col("c.less")).alias("count")
    )


def stream_distinct_count(spark: SparkSession, base: str, lg_k: int = 12, trigger=None,
                          root: str | None = None) -> DataFrame:
    """HyperLogLog of accepted classes in the state store; the latest batch's estimate."""
    classes = msg.accepted_classes(_records(spark, base, topics=[MESSAGE_TOPIC]))
    root = _root(spark, "distinct_classes", root)
    agg = classes.agg(F.hll_sketch_agg("clas", lg_k).alias("sketch"))
    finish(start_batches(agg, lambda b, i: write_batch(b, f"{root}/updates", i), f"{root}/_checkpoint",
                         trigger or AVAILABLE_NOW, output_mode="update"))
    latest = read_batches(spark, f"{root}/updates", "sketch binary").orderBy(F.col("batch_id").desc()).limit(1)
    return latest.select(F.hll_sketch_estimate("sketch").cast("bigint").alias("distinct"))


def _frequency_sketch(spark, base, eps, delta, seed, trigger=None, max_files_per_trigger=None, root=None):
    """Run the Count-Min job; returns (sketch, classes seen with their exact ``count``, width, depth)."""
    width, depth = count_min_shape(eps, delta)
    root = _root(spark, "frequency_sketch", root)
    snaps = Snapshots(spark, f"{root}/sketch", "row int, col int, count bigint")
    seen = f"{root}/seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        classes = msg.accepted_classes(batch).groupBy("clas").agg(F.count(F.lit(1)).alias("count")).persist()
        delta_cells = count_min_cells(classes, width, depth, seed)
        prev = snaps.before(batch_id)
        merged = delta_cells if prev is None else delta_cells.unionByName(prev)
        snaps.write(merged.groupBy("row", "col").agg(F.sum("count").alias("count")), batch_id)
        write_batch(classes, seen, batch_id)
        classes.unpersist()

    stream = _records(spark, base, topics=[MESSAGE_TOPIC], max_files_per_trigger=max_files_per_trigger)
    finish(start_batches(stream, handle, f"{root}/_checkpoint", trigger or AVAILABLE_NOW))
    sketch = snaps.before(1 << 62)
    if sketch is None:
        sketch = spark.createDataFrame([], "row int, col int, count bigint")
    classes = read_batches(spark, seen, "clas bigint, count bigint").groupBy("clas").agg(F.sum("count").alias("count"))
    return sketch, classes, width, depth


def stream_frequency_sketch(spark: SparkSession, base: str, eps: float = 0.001, delta: float = 0.001,
                            seed: int = 1, trigger=None, max_files_per_trigger=None,
                            root: str | None = None) -> DataFrame:
    sketch, classes, width, depth = _frequency_sketch(spark, base, eps, delta, seed, trigger, max_files_per_trigger, root)
    return count_min_estimates(sketch, classes, width, depth, seed)


def stream_heavy_hitters(spark: SparkSession, base: str, k: int = 5, share: float = 0.001, eps: float = 0.001,
                         delta: float = 0.001, seed: int = 1, trigger=None, max_files_per_trigger=None,
                         root: str | None = None) -> DataFrame:
    """Top ``k`` classes by Count-Min estimate among those that hold at least ``share`` of messages by exact count."""
    sketch, classes, width, depth = _frequency_sketch(spark, base, eps, delta, seed, trigger, max_files_per_trigger, root)
    total = sketch.where(F.col("row") < 0).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"))
    heavy = classes.join(F.broadcast(total), F.col("count") >= F.lit(share) * F.col("n"))
    heavy = count_min_estimates(sketch, heavy, width, depth, seed)
    top = heavy.orderBy(F.col("estimate").desc(), F.col("clas").asc()).limit(k)
    w = Window.orderBy(F.col("estimate").desc(), F.col("clas").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "clas", F.col("estimate").alias("count"))


def live_index_with_support(spark: SparkSession, base: str, field: str = "action", trigger=None,
                            max_files_per_trigger=None, root: str | None = None) -> DataFrame:
    """Index tracking records enriched with ``_field``, ``_valu`` and the running count ``_supp``.

    Per batch: count the batch's values, add them to the running counts, and join
    the new totals to the batch's records.  A record's count includes its whole batch.
    """
    root = _root(spark, "live_index", root)
    running = RunningCounts(spark, f"{root}/counts")
    out, quarantine = f"{root}/collection", f"{root}/quarantine"
    names = ["_field", "_valu", "_supp"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = msg.string_field(batch, field).persist()
        acc = recs.where(F.col("valu").isNotNull())
        totals = running.add(acc.groupBy("valu").agg(F.count(F.lit(1)).alias("count")), batch_id)
        enriched = acc.join(totals, "valu").select(
            "topic", "kpartition", "offset",
            F.map_concat(
                F.map_filter("fields", lambda k, v: ~k.isin(*names)),
                F.create_map(
                    F.lit("_field"), F.lit(field), F.lit("_valu"), F.col("valu"),
                    F.lit("_supp"), F.col("count").cast("string"),
                ),
            ).alias("fields"),
        )
        write_batch(enriched, out, batch_id)
        write_batch(
            recs.where(F.col("valu").isNull()).select(
                "topic", "kpartition", "offset",
                F.when(~F.col("is_object"), F.lit("value is not a JSON object"))
                .otherwise(F.lit(f"field {field} is missing or not a string")).alias("error"),
            ),
            quarantine, batch_id,
        )
        recs.unpersist()

    stream = _records(spark, base, topics=list(TRACK_TOPICS), max_files_per_trigger=max_files_per_trigger)
    finish(start_batches(stream, handle, f"{root}/_checkpoint", trigger or AVAILABLE_NOW))
    return read_batches(spark, out, "topic string, kpartition int, offset bigint, fields map<string,string>").drop("batch_id")
