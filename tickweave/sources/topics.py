"""Readers and writers for topic dumps and landed tables.

A topic is read either from a broker (``format="kafka"`` with ``kafka.*``
options passed through) or from a folder of stored messages in the same
seven-column layout. Tables are parquet folders or files read with their
declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import schemas as S

# Table name -> declared schema, for the tables the jobs read.
TABLE_SCHEMAS = {
    "quote_topic": S.MESSAGE_SCHEMA,
    "spot_topic": S.MESSAGE_SCHEMA,
    "quote_ticks": S.QUOTE_TICKS_SCHEMA,
    "spot_ticks": S.SPOT_TICKS_SCHEMA,
    "trade_history": S.TRADE_SCHEMA,
    "trade_prints": S.TRADE_PRINTS_SCHEMA,
    "watchlist": S.WATCHLIST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the feed with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def topic_scan(spark: SparkSession, path_or_topic: str, format: str = "parquet",
               options: dict | None = None, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic, as a batch or as a stream.

    ``format="kafka"`` subscribes to ``path_or_topic`` on the broker named in
    ``options`` (``kafka.bootstrap.servers`` and so on). Any other format reads
    stored messages from the folder or file ``path_or_topic`` with the message
    schema; a stream over a single file watches its folder with a glob filter.
    """
    options = dict(options or {})
    if format == "kafka":
        reader = spark.readStream if streaming else spark.read
        return (reader.format("kafka").options(**options)
                .option("subscribe", path_or_topic).load()
                .select(*[f.name for f in S.MESSAGE_SCHEMA.fields]))
    if not streaming:
        return spark.read.schema(S.MESSAGE_SCHEMA).options(**options).format(format).load(path_or_topic)
    folder, glob = folder_and_glob(path_or_topic)
    reader = spark.readStream.schema(S.MESSAGE_SCHEMA).options(**options).format(format)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def folder_and_glob(path: str) -> tuple[str, str | None]:
    """Split a single-file path into its folder and a glob matching the file."""
    path = path.rstrip("/")
    name = path.rsplit("/", 1)[-1]
    if name.endswith(".parquet") or name.endswith(".json"):
        return path.rsplit("/", 1)[0], name
    return path, None


def topic_write(messages: DataFrame, path_or_topic: str, format: str = "parquet",
                options: dict | None = None, mode: str = "append") -> None:
    """Append messages to a topic.

    ``format="kafka"`` sends ``key``/``value`` (and ``topic`` when present) to
    the broker; ``options`` carries ``kafka.*`` settings. Otherwise the
    seven-column message rows are appended to the folder ``path_or_topic``.
    """
    options = dict(options or {})
    if format == "kafka":
        cols = [c for c in ("key", "value", "topic", "partition") if c in messages.columns]
        (messages.select(*cols).write.format("kafka").options(**options)
         .option("topic", path_or_topic).save())
        return
    (messages.select(*[f.name for f in S.MESSAGE_SCHEMA.fields])
     .write.mode(mode).options(**options).format(format).save(path_or_topic))
