"""Writing pick reports per bookmaker and game day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators import picks as pick_ops


def first_bookmaker(picks: DataFrame) -> str | None:
    """The first bookmaker name in sort order (one value reaches the driver)."""
    return picks.agg(F.min("bookmaker")).first()[0]


def write_reports(picks: DataFrame, path: str) -> None:
    """Write every bookmaker's table (CSV) and text lines, one folder per bookmaker and game day."""
    table = pick_ops.pick_table(picks, None)
    (table.write.mode("overwrite").partitionBy("bookmaker", "game_day").option("header", True)
     .csv(f"{path}/tables"))
    text = pick_ops.pick_text(picks, None)
    text.select("bookmaker", "game_day", "text").write.mode("overwrite").partitionBy("bookmaker", "game_day").text(
        f"{path}/texts")
