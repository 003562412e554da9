"""Load newly landed data collections with Structured Streaming.

Source systems drop each data collection as new Parquet files in a landing
folder. A file stream picks them up and adds every micro-batch to the log of
submissions beside the stream's checkpoint. Of each spell the newest submission
counts, whenever it arrives; the facts of the collections in the batch are built
anew from all their current submissions. So a collection may arrive in any
number of parts, in any order, and rows delivered twice change nothing. The
checkpoint records which files were loaded; a batch that is repeated after a
failure leaves the same facts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.sinks import replace_collections
from ..sources.staging import SCHEMAS


STUDENT = "student_identifier_state"
SPELL = (STUDENT, "lea_identifier_sea_accountability", "school_identifier_sea", "enrollment_entry_date")


def newest_submissions(rows: DataFrame, collection_col: str = "data_collection_name", run_col: str = "run_date_time",
                       spell: Sequence[str] = SPELL) -> DataFrame:
    """One row per collection and spell: the latest run, then the greatest record_id.

    Keys compare exactly, nulls are equal. Rows without a student id form no spell:
    each is kept, once however often it was delivered.
    """
    row = F.struct(*rows.columns)
    no_spell = F.when(F.col(STUDENT).isNull(), row).alias("no_spell")
    newest = F.max(F.struct(run_col, "record_id", row.alias("row"))).alias("newest")
    return rows.groupBy(collection_col, *spell, no_spell).agg(newest).select("newest.row.*")


def start_collection_feed(spark: SparkSession, landing_dir: str, table: str, target_root: str,
                          checkpoint_dir: str, build: Callable[[DataFrame], DataFrame],
                          available_now: bool = True, collection_col: str = "data_collection_name",
                          run_col: str = "run_date_time", spell: Sequence[str] = SPELL) -> StreamingQuery:
    """Stream staged ``table`` files from ``landing_dir`` into collection partitions of ``target_root``.

    ``build`` maps the current submissions of whole collections to the rows to
    store; it must keep ``collection_col``. ``spell`` names the columns that tell
    the spells of a collection apart. With ``available_now`` the query loads what
    has landed and stops; otherwise it keeps watching the folder.
    """
    stream = spark.readStream.schema(SCHEMAS[table]).parquet(landing_dir)
    log = f"{checkpoint_dir}/submissions"

    def load(batch: DataFrame, batch_id: int) -> None:
        # A partition of the target holds both null and empty names, so they are rebuilt together.
        batch = batch.withColumn("log_part", F.xxhash64(F.coalesce(collection_col, F.lit(""))))
        arrived = batch.select(collection_col, "log_part").distinct().collect()
        if not arrived:
            return
        batch.write.mode("append").partitionBy("log_part").parquet(log)
        rows = spark.read.schema(batch.schema).parquet(log).where(F.col("log_part").isin([r.log_part for r in arrived]))
        rows = build(newest_submissions(rows.drop("log_part"), collection_col, run_col, spell))
        replace_collections(rows, target_root, collection_col, loaded=[r[0] for r in arrived if r[0]])

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_submission_feed(spark: SparkSession, source: str, table: str, target: str, checkpoint_dir: str,
                          available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Stream staged ``table`` files and keep the newest submission of every spell as keyed state.

    State holds one row per spell, so a batch reads and writes only the spells it
    changes, however late its rows are. Each batch stores its changed spells in a
    folder of its own under ``target``, which a repeated batch writes anew;
    ``current_submissions`` reads the present ones.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    newest = newest_submissions(reader.parquet(source))

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = newest.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_submissions(spark: SparkSession, table: str, target: str) -> DataFrame:
    """The newest submission of every spell that a submission feed has stored."""
    return newest_submissions(spark.read.schema(SCHEMAS[table]).option("recursiveFileLookup", True).parquet(target))
