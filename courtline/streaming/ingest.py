"""Incremental ingest of raw box-score batches as a Structured Streaming job.

Scrape batches land as files. Each micro-batch is cleaned with the same
operators as the batch job and its newest line per (player, date) is
written under the micro-batch id; a replayed micro-batch overwrites its own
folder. The stored game-log table is read by resolving every (player, date)
to its line from the latest batch file (then the highest rank), which is
exactly the rule of the batch job, so the final table does not depend on
how the batches were split, ordered, replayed or restarted.

After each micro-batch the profiles of the players it touched are rebuilt
from the resolved history and written under the same id; the profile table
resolves each player to their latest rebuild. Work per micro-batch grows
with the players it touches, not with the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators import cleaning, profiles
from courtline.schemas import RAW_COLUMNS

LINE_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("batch_file", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS])


def resolve_logs(spark: SparkSession, table: str) -> DataFrame:
    """The stored game-log table with every (player, date) resolved to its newest line."""
    stored = spark.read.parquet(table).drop("batch_id")
    return cleaning.newest_line_per_key(stored.select(*cleaning.GAME_LOG_COLUMNS))


def resolve_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The stored profiles with every player resolved to their latest rebuild."""
    stored = spark.read.parquet(path)
    cols = [c for c in stored.columns if c not in ("player", "batch_id")]
    return (stored.groupBy("player").agg(F.max_by(F.struct(*cols), "batch_id").alias("p"))
            .select("player", "p.*"))


def run_incremental_ingest(spark: SparkSession, landing: str, table: str, profile_path: str,
                           checkpoint: str, overrides: DataFrame,
                           files_per_batch: int = 256) -> DataFrame:
    """Stream the raw batch files under `landing` into the game-log table at `table`.

    Returns the final resolved game-log table. `files_per_batch` caps the
    files of one micro-batch: a backlog is caught up in few large triggers,
    each of which rebuilds the touched profiles once.
    """
    stream = (spark.readStream.schema(LINE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        written = f"{table}/batch_id={batch_id}"
        cleaning.clean_game_logs(batch)[0].write.mode("overwrite").parquet(written)
        # The touched players come from the written rows, not a second cleaning pass.
        touched = spark.read.parquet(written).select("player").distinct()
        history = resolve_logs(spark, table).join(touched, "player", "left_semi")
        rebuilt = profiles.player_profiles(profiles.position_override(history, overrides))
        rebuilt.write.mode("overwrite").parquet(f"{profile_path}/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return resolve_logs(spark, table)
