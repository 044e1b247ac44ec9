"""Live settlement as a Structured Streaming job.

Landed box-score snapshots stream in as files. The stream keeps, per game day and player, the
newest snapshot by `fetched_at`, however late or often others arrive, and passes on only what
is newer. The watermark follows `fetched_at`; once it is two days past a game day, a timer
removes that day from the state, so the state holds open days only.

What changes is merged into the stored result: each game day is kept as one whole version, and a
micro-batch writes new versions of the days it touches, under its batch id. A snapshot that
arrives after its day has left the state is compared there with what was stored, so it counts
only if it is newer. A replayed micro-batch writes the same version again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from courtline.functions.parse import utc_instant
from courtline.operators import settlement
from courtline.sources import feeds

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("payload_seq", T.LongType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload_seq", T.LongType()),
    T.StructField("stats", T.ArrayType(T.StringType())),
])
_KEYS = [T.StructField("game_day", T.DateType()), T.StructField("player", T.StringType())]
CHANGE_SCHEMA = T.StructType([*_KEYS, *STATE_SCHEMA.fields])
"""What the stream passes on: stats by position, as they stand in the feed."""
STATS_SCHEMA = T.StructType([*CHANGE_SCHEMA.fields[:-1], T.StructField("stats", T.MapType(T.StringType(), T.StringType()))])
STORED_SCHEMA = T.StructType([*STATS_SCHEMA.fields[1:], T.StructField("batch_id", T.LongType()), STATS_SCHEMA["game_day"]])

OPEN_DAYS = 2
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class NewestSnapshot(StatefulProcessor):
    """Keeps the newest stats of one player and game day until the day is finished."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._newest = handle.getValueState("newest", STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        best = max(rows, key=lambda r: (r.fetched_at or dt.datetime.min, r.payload_seq, -r.team_pos, -r.athlete_pos))
        known = self._newest.get()
        if known is not None and (known[0] or dt.datetime.min, known[1]) >= (best.fetched_at or dt.datetime.min, best.payload_seq):
            return
        end = dt.datetime.combine(key[0] + dt.timedelta(days=OPEN_DAYS), dt.time(), dt.timezone.utc).timestamp() * 1000
        # What comes after the end is only passed on: the stored result decides whether it is newer.
        if end > timerValues.getCurrentWatermarkInMs():
            if known is None:
                self._handle.registerTimer(int(end))
            self._newest.update((best.fetched_at, best.payload_seq, best.stats))
        yield Row(game_day=key[0], player=key[1], fetched_at=best.fetched_at, payload_seq=best.payload_seq, stats=best.stats)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self._newest.clear()
        return iter(())

    def close(self) -> None:
        pass


def snapshot_rows(payloads: DataFrame, events: DataFrame, hours: int = 6) -> DataFrame:
    """Athlete rows of the snapshots with their game day; stats are labelled once the newest are known."""
    return settlement.with_game_day(feeds.boxscore_flatten(payloads), events, hours).select(
        "game_day", "player", "fetched_at", "payload_seq", "team_pos", "athlete_pos", "stats")


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as is; a single `.parquet` file as a glob.

    The file stream source roots partition discovery at a non-glob path,
    which must be a folder; a one-file glob watches just that file.
    """
    trimmed = path.rstrip("/")
    if trimmed.endswith(".parquet"):
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return trimmed


def stored_stats(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest version of every game day stored at `path`, or the newest one before a batch."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(path)
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    # Both columns are folder names, so this reads no data.
    newest = stored.groupBy("game_day").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(newest, ["game_day", "batch_id"]).select(*STATS_SCHEMA.names)


def merge_changes(spark: SparkSession, changes: DataFrame, out: str, batch_id: int) -> None:
    """Write new versions of the game days that `changes` touch; older snapshots never replace newer ones."""
    changes = changes.persist()
    try:
        if changes.isEmpty():
            return
        before = stored_stats(spark, out, batch_id).join(changes.select("game_day").distinct(), "game_day", "left_semi")
        newest = F.max_by(F.struct(*STATE_SCHEMA.names), F.struct("fetched_at", "payload_seq"))
        merged = changes.unionByName(before).groupBy("game_day", "player").agg(newest.alias("s")).select("game_day", "player", "s.*")
        merged.repartition("game_day").write.mode("overwrite").partitionBy("game_day").parquet(f"{out}/batch_id={batch_id}")
    finally:
        changes.unpersist()


@contextmanager
def _keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which timers need."""
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(_STORE, before)


def run_live_settlement(spark: SparkSession, payload_path: str, events: DataFrame,
                        sheet: DataFrame, out: str, checkpoint: str, files_per_batch: int = 1,
                        hours: int = 6) -> DataFrame:
    """Stream the landed snapshots at `payload_path` to the end and settle the sheet.

    `out` receives the newest stats per game day and player; `checkpoint` holds the stream's
    offsets and state, so a restarted job resumes where it stopped. Returns the settled sheet.
    """
    # An empty first part lets readers find the folder even before any snapshot arrives.
    spark.createDataFrame([], STATS_SCHEMA).write.mode("ignore").partitionBy("game_day").parquet(f"{out}/batch_id=-1")
    landed = (spark.readStream.schema(PAYLOAD_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(stream_path(payload_path)))
    # The rows below don't carry `seen_at`, so none is dropped for being late.
    timed = landed.withColumn("seen_at", utc_instant("fetched_at")).withWatermark("seen_at", "0 seconds")
    newest = snapshot_rows(timed, events, hours).groupBy("game_day", "player").transformWithState(
        NewestSnapshot(), CHANGE_SCHEMA, outputMode="Update", timeMode="EventTime")
    labelled = settlement.label_stats(newest).select(*STATS_SCHEMA.names)
    with _keyed_state(spark):
        query = (labelled.writeStream.outputMode("update")
                 .foreachBatch(lambda changes, batch_id: merge_changes(spark, changes, out, batch_id))
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return settlement.settle_sheet(sheet, stored_stats(spark, out))
