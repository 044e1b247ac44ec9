"""Small helpers for building raw box-score lines in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courtline.schemas import RAW_COLUMNS

LINE_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("batch_file", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

# A complete raw line with invented values; tests override the cells they need.
BASE_LINE = {
    "rk": "1", "player": "Ari Vešić", "game_date": "2024-01-05", "age": "24-101", "team": "CHO",
    "hoa": "@", "opp": "PHO", "result": "W 110-102 (OT)", "gs": "*", "mp": "32", "fg": "8",
    "fga": "16", "fg_percent": ".500", "twop": "6", "twopa": "10", "twop_percent": ".600",
    "tpm": "2", "threepa": "6", "threep_percent": ".333", "ft": "0", "fta": "0", "ft_percent": "",
    "ts_percent": ".563", "orb": "1", "drb": "5", "trb": "6", "ast": "4", "stl": "1", "blk": "0",
    "tov": "2", "pf": "3", "pts": "18", "gmsc": "12.8", "bpm": "2.1", "plus_minus": "+7",
    "pos": "G", "player_additional": "N/A",
}


def lines(spark: SparkSession, *rows: dict) -> DataFrame:
    """Raw lines from partial dicts over BASE_LINE; line_id and batch_file default per row."""
    out = []
    for i, r in enumerate(rows):
        full = {"line_id": i, "batch_file": "game_logs_20240106.csv", **BASE_LINE, **r}
        out.append(tuple(full[f.name] for f in LINE_SCHEMA.fields))
    return spark.createDataFrame(out, LINE_SCHEMA)
