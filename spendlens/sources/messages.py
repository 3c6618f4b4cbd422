"""Click messages: broker records, batch and streaming.

Records have the layout of Spark's Kafka source (``key`` and ``value`` bytes,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``). The
same jobs run against a real Kafka cluster or against a folder of record
files with that layout, chosen by :class:`MessageSource`. Kafka needs the
``spark-sql-kafka-0-10`` package on the classpath; the file form needs
nothing extra and is what the tests use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
MESSAGE_COLUMNS = tuple(f.name for f in MESSAGE_SCHEMA.fields)


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD, null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast(T.StringType()))


@dataclass(frozen=True)
class MessageSource:
    """Where broker records are read from.

    ``kind="kafka"``: ``servers`` and ``topics`` (comma-separated) are
    required; ``options`` adds connector settings such as ``kafka.group.id``.
    ``kind="files"``: ``path`` is a folder of record files in ``fmt`` (or,
    with ``pattern``, the files of that folder whose names match it).
    """

    kind: str
    path: str | None = None
    pattern: str | None = None
    fmt: str = "parquet"
    servers: str | None = None
    topics: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def kafka(servers: str, topics: str, **options: str) -> "MessageSource":
        """Read ``topics`` (comma-separated) from a Kafka cluster."""
        return MessageSource(kind="kafka", servers=servers, topics=topics, options=options)

    @staticmethod
    def files(path: str, pattern: str | None = None, fmt: str = "parquet") -> "MessageSource":
        """Read record files from ``path`` (only names matching ``pattern`` when given)."""
        return MessageSource(kind="files", path=path, pattern=pattern, fmt=fmt)

    def kafka_options(self) -> dict[str, str]:
        """Options for Spark's Kafka source."""
        opts = {
            "kafka.bootstrap.servers": self.servers or "",
            "subscribe": self.topics or "",
            # Read from the earliest retained record; progress after that is the checkpoint's.
            "startingOffsets": "earliest",
        }
        opts.update(self.options)
        return opts

    def read(self, spark: SparkSession) -> DataFrame:
        """All records currently retained, as a batch DataFrame."""
        if self.kind == "kafka":
            opts = self.kafka_options()
            opts.pop("startingOffsets")
            return spark.read.format("kafka").options(**opts).load()
        reader = spark.read.schema(MESSAGE_SCHEMA).format(self.fmt)
        if self.pattern:
            reader = reader.option("pathGlobFilter", self.pattern)
        return reader.load(self.path).select(*MESSAGE_COLUMNS)

    def read_stream(self, spark: SparkSession, max_per_batch: int | None = None) -> DataFrame:
        """An unbounded stream of records, starting from the earliest one.

        ``max_per_batch`` bounds a micro-batch (offsets for Kafka, files for
        a folder) so that a backlog is worked off in steady steps.
        """
        if self.kind == "kafka":
            reader = spark.readStream.format("kafka").options(**self.kafka_options())
            if max_per_batch:
                reader = reader.option("maxOffsetsPerTrigger", str(max_per_batch))
            return reader.load()
        reader = spark.readStream.schema(MESSAGE_SCHEMA).format(self.fmt)
        if self.pattern:
            reader = reader.option("pathGlobFilter", self.pattern)
        if max_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(max_per_batch))
        return reader.load(self.path).select(*MESSAGE_COLUMNS)


def decoded_messages(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Records of ``topic`` (all topics when None) with key and value as text."""
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    return records.select(
        "topic",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "partition",
        "offset",
        "timestamp",
    )
