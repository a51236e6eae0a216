"""Run state maintained from a stream of run events.

The per-run aggregate (earliest start, latest finish by event time and id) is
a streaming aggregation kept in Spark's state store, so it survives restarts
through the query checkpoint, and it is idempotent, so repeated or late
events change nothing. Each micro-batch writes the runs it changed into its
own new folder and publishes it with a commit row keyed by the batch id; a
batch replayed after a restart publishes the same changes again, and readers
take one commit per batch, which makes the sink exactly-once. The current
state is the latest change per run.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.plans.runlog import EVENT_SCHEMA, finish_state, run_state_aggs
from martlake.warehouse.store import Warehouse

CHANGES_TABLE = "run_state_changes"


def start_run_state_stream(events: DataFrame, changes_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream that maintains per-run state into ``changes_path``."""
    per_run = events.groupBy("run_id").agg(*run_state_aggs())

    sink = Warehouse(events.sparkSession, changes_path)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        sink.publish_rows(CHANGES_TABLE, rows, version=batch_id)

    writer = (per_run.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_run_state(spark: SparkSession, changes_path: str) -> DataFrame:
    """The latest state of every run with a start event."""
    changes = Warehouse(spark, changes_path).published_rows(CHANGES_TABLE)
    latest = changes.withColumn(
        "_r", F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("batch_id"))))
    return finish_state(latest.filter("_r = 1").drop("_r", "batch_id"))


def read_event_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Run events arriving as Parquet files in ``landing``, oldest file first."""
    return (spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))
