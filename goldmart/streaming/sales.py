"""Continuous cleansing of CRM order lines into an append-only clean sales table.

The order-line rule of the clean layer reads each line's own values only, so
it applies unchanged to a stream: no state, no watermark, and arrival order
or batch boundaries cannot change a row. Progress is kept in the stream's
checkpoint folder and the Parquet file sink commits each batch atomically
in its own log, so stopping and restarting from the same checkpoint neither
loses nor repeats lines.

A stream only ever adds. When a file it has read is replaced or removed, what
it wrote is no longer the extract's contents, so :func:`cleanse_extract` notes
the files read and begins a new table with new progress then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from goldmart.plans.silver import crm_sales_details
from goldmart.sources.extracts import SOURCE_SCHEMAS
from goldmart.sources.storage import LayerStore, new_run_id


def order_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines of the Parquet extract at ``path``: one file, or a folder to which files are added.

    Read with the declared raw schema; each new file is picked up once,
    whatever its name.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS["crm_sales_details"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark takes a plain path for a folder; as a pattern it may name a file as well.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def start_sales_cleansing(
    lines: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append every arriving line, cleansed by the batch rule, to the Parquet table at ``sink_path``.

    ``available_now`` processes everything present and stops (a scheduled
    incremental run); otherwise the query keeps running with the given
    ``processing_time`` trigger.
    """
    writer = (
        crm_sales_details(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .option("path", sink_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def cleanse_available_lines(spark: SparkSession, path: str, sink_path: str, checkpoint_path: str) -> DataFrame:
    """Run the cleansing stream over all lines available now and return the clean sales table."""
    query = start_sales_cleansing(order_line_stream(spark, path), sink_path, checkpoint_path)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"sales cleansing stream failed: {query.exception()}")
    return spark.read.schema(clean_sales_schema(spark)).parquet(sink_path)


def clean_sales_schema(spark: SparkSession):
    """Schema of the clean sales table, derived from the cleansing rule itself."""
    empty = spark.createDataFrame([], SOURCE_SCHEMAS["crm_sales_details"])
    return crm_sales_details(empty).schema


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Path, time of change and length of every file at ``path``; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "modificationTime", "length")


def cleanse_extract(spark: SparkSession, path: str, store: LayerStore) -> DataFrame:
    """Clean sales table of the extract at ``path``, continued as a stream while files are only added to it."""
    layer, name = "stream", "crm_sales_details"
    now, seen = _files(spark, path), store.tables().get(f"{layer}.{name}")
    begun = seen.inputs.get("begun") if seen else None
    noted = store.read_table(seen) if seen else now.limit(0)
    if begun is None or not noted.join(now, now.columns, "left_anti").isEmpty():
        begun, noted = new_run_id(), now.limit(0)
        store.replace(layer, name, now, {"begun": begun})  # a run stopped midway goes on from here
    sink = f"{store.root}/{layer}/{name}/{begun}"
    clean = cleanse_available_lines(spark, path, f"{sink}/lines", f"{sink}/progress")
    # Files added while the stream ran may have been read as well.
    store.replace(layer, name, noted.union(now).union(_files(spark, path)).distinct(), {"begun": begun})
    return clean
