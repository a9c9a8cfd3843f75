"""Message topics: read a keyed message log as a bounded batch or a stream, and publish.

A topic is either a broker topic (Spark's ``kafka`` source and sink, when its connector
is on the classpath) or a topic folder: Parquet files holding the broker's envelope
columns ``key, value, topic, partition, offset, timestamp, timestampType``. A topic
folder is what this library writes where no broker exists, and it is how a snapshot of
a log is replayed; Spark's file source then plays the broker's part, with files in
place of offsets.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwx.feeds import ENVELOPE
from emberwx.sources.tables import is_missing_table


@dataclass(frozen=True)
class Topic:
    """Where a feed's messages live.

    ``path`` and ``file_glob`` describe a topic folder; ``bootstrap_servers`` a broker
    topic. ``options`` pass through to the source (for instance security settings).
    ``rows_per_file`` limits the files written to a folder that paced streams will read: a
    stream never splits a file over two micro-batches. Leave it out for normal-sized files.
    """

    name: str
    path: str | None = None
    file_glob: str = "*.parquet"
    bootstrap_servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    rows_per_file: int | None = None

    @property
    def is_broker(self) -> bool:
        return self.bootstrap_servers is not None


def _min_partitions(spark: SparkSession) -> str:
    # A log partition can hold a large share of all messages (a keyed hot day); asking
    # for at least as many Spark partitions as the cluster has cores splits such a log
    # partition's offset range over several tasks.
    context = spark_context(spark)
    if context is not None:
        return str(context.defaultParallelism)
    return spark.conf.get("spark.sql.shuffle.partitions", "200")


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message present, earliest to latest offset of every partition, as a batch."""
    if topic.is_broker:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("minPartitions", _min_partitions(spark))
            .options(**topic.options)
            .load()
        )
    return (
        spark.read.schema(ENVELOPE)
        .option("pathGlobFilter", topic.file_glob)
        .parquet(topic.path)
    )


def stream_topic(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from its earliest offset.

    Offsets lost to retention are skipped rather than failing the query. With a broker,
    ``max_per_trigger`` caps the messages of one micro-batch; with a topic folder it caps
    the files of one micro-batch, taken to hold ``rows_per_file`` messages each
    (``PUBLISH_FILE_ROWS`` where the topic doesn't say). A file is never split, so one with more
    messages than ``max_per_trigger`` goes into a micro-batch whole and exceeds the cap.
    """
    if topic.is_broker:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
            .option("minPartitions", _min_partitions(spark))
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.options(**topic.options).load()
    reader = spark.readStream.schema(ENVELOPE).option("pathGlobFilter", topic.file_glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max(1, max_per_trigger // (topic.rows_per_file or PUBLISH_FILE_ROWS))))
    return reader.parquet(topic.path)


def feed_pace(topic: Topic, cap: int) -> int | None:
    """A feed's usual cap of messages per micro-batch, or None where the topic can't keep to it.

    Files whose number of messages isn't stated can't be counted out by messages. Taking them one by one would make
    as many micro-batches as there are files, each with its own fixed cost, so all that are present go together.
    """
    return cap if topic.is_broker or topic.rows_per_file else None


# Messages per file in a topic folder for paced streams: the smallest cap of the feeds.
PUBLISH_FILE_ROWS = 500


def _next_offset(spark: SparkSession, topic: Topic) -> int:
    """The first offset above all those in a topic folder."""
    try:
        last = read_topic(spark, topic).agg(F.max("offset")).first()[0]
    except AnalysisException as e:
        if not is_missing_table(e):
            raise
        last = None
    return 0 if last is None else last + 1


def publish(messages: DataFrame, topic: Topic, partitions: int = 3, retries: int = 3) -> None:
    """Write ``key, value`` messages to a topic.

    A broker acknowledges every write from all in-sync replicas (``acks=all``) and the
    producer retries a failed send up to ``retries`` times. A topic folder is appended in
    one Spark job, which returns only when every file is committed; a failed task is
    retried by Spark. The log partition is chosen from the key, as a broker's default
    partitioner does; unkeyed messages spread by their value. Offsets go on above
    those already in the folder, so one publisher at a time may write to it.
    """
    if topic.is_broker:
        (
            messages.select("key", "value").write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
            .option("kafka.acks", "all")
            .option("kafka.retries", str(retries))
            .options(**topic.options)
            .save()
        )
        return
    part = F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions)).cast("int")
    out = messages.select(
        "key", "value",
        F.lit(topic.name).alias("topic"),
        part.alias("partition"),
        (F.monotonically_increasing_id() + _next_offset(messages.sparkSession, topic)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    (
        out.write.mode("append")
        .option("maxRecordsPerFile", topic.rows_per_file or 0)
        .parquet(topic.path)
    )


def spark_context(spark: SparkSession):
    """The session's SparkContext, or None where there is none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None
