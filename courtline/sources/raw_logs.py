"""Raw box-score game-log lines: reading the site's CSV export and typing its text.

Raw lines carry the 37 columns of the export as untouched text. Two loaders
live here: a headed-CSV reader that renames the export's header to working
names, and the strict typed load that splits off lines with uncastable cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions import parse
from courtline.schemas import (
    INT_COLUMNS, RATE_COLUMNS, RATE_TYPE, RATING_COLUMNS, RATING_TYPE, RAW_COLUMNS, SITE_HEADER,
)

# A string that never occurs in an export, so that empty cells stay empty text.
_NO_NULL_MARKER = "\u0000"

RAW_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for h in SITE_HEADER])


def read_site_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed game-log CSV files as text under working column names.

    No value is inferred or changed: empty cells stay empty strings and 'N/A'
    stays text. `rk` is kept; `raw_log_scan` drops it.
    """
    df = (spark.read
          .option("header", True)
          .option("nullValue", _NO_NULL_MARKER)
          .option("emptyValue", "")
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("encoding", "UTF-8")
          .schema(RAW_SCHEMA)
          .csv(path))
    return df.withColumnsRenamed(dict(zip(SITE_HEADER, RAW_COLUMNS)))


def raw_log_scan(lines: DataFrame) -> DataFrame:
    """Raw lines under working names: drop the row number, call the game date `date`."""
    return lines.drop("rk").withColumnRenamed("game_date", "date")


def _typed(name: str) -> tuple[Column, Column] | None:
    """(typed value, failed flag) for a typed staging column, None for text columns."""
    raw = parse.missing_to_null(name)
    if name == "game_date":
        value = parse.iso_date(name)
    elif name in INT_COLUMNS:
        value = parse.int_text(name)
    elif name in RATE_COLUMNS:
        value = parse.decimal_text(name, RATE_TYPE)
    elif name in RATING_COLUMNS:
        value = parse.decimal_text(name, RATING_TYPE)
    else:
        return None
    return value, raw.isNotNull() & value.isNull()


def typed_log_load(lines: DataFrame) -> DataFrame:
    """Cast raw lines to the typed staging schema and name each line's first bad cell.

    A cell is missing (NULL) when it is empty, 'None', 'N/A' or '--' after
    trimming. Integer columns take only a sign and digits, rate and rating
    columns only plain decimals, the game date only an existing ISO date. A
    present cell that fails its type makes the whole line a reject; the reason
    is the first such column in header order, and NULL for a clean line.
    Text columns are trimmed, with missing tokens as NULL.
    """
    typed = {}
    failures = []
    for name in RAW_COLUMNS:
        if name == "rk":
            continue
        t = _typed(name)
        if t is None:
            typed[name] = parse.missing_to_null(name)
        else:
            typed[name] = t[0]
            failures.append((name, t[1]))
    out_name = {"game_date": "date"}
    (first, first_failed), rest = failures[0], failures[1:]
    reason = reduce(
        lambda acc, nf: acc.when(nf[1], F.lit(out_name.get(nf[0], nf[0]))),
        rest,
        F.when(first_failed, F.lit(out_name.get(first, first))),
    )
    cols = [F.col("line_id")] if "line_id" in lines.columns else []
    cols += [F.col("batch_file")] if "batch_file" in lines.columns else []
    cols += [typed[n].alias(out_name.get(n, n)) for n in typed]
    cols.append(reason.alias("reject_reason"))
    return lines.select(*cols)
