"""From raw box-score lines to the cleaned game-log history.

The cleaning chain is one narrow projection (every cell parsed by built-in
expressions), two filters, and one aggregation that keeps the newest line of
each (player, date). Repeats are resolved with a partial aggregation, so a
key repeated in every scrape batch is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions import parse
from courtline.schemas import (
    INT_COLUMNS, LEGACY_TEAM_CODES, MARKET_PARTS, RATE_COLUMNS, RATE_TYPE, RATING_COLUMNS,
    RATING_TYPE, RAW_COLUMNS, SEASON_EPOCH, SUM_MARKETS,
)

# Columns of the stored game-log table, in order. The last three are lineage:
# which scrape batch and line a row came from.
GAME_LOG_COLUMNS = [
    "player", "date", "age", "team", "hoa", "opp", "result", "gs", "mp", "fg", "fga",
    "fg_percent", "twop", "twop_percent", "tpm", "ft", "ft_percent", "ts_percent", "orb",
    "drb", "trb", "ast", "stl", "blk", "tov", "pf", "pts", "gmsc", "bpm", "plus_minus",
    "pos", "player_additional", "total_score", "month", "days_since",
    "p_r", "p_a", "a_r", "p_r_a", "batch_file", "rk", "line_id",
]

# Columns dropped from the history: attempts and three-point rate.
_DROPPED = {"threepa", "threep_percent", "fta", "twopa"}


def combo_stats(df: DataFrame) -> DataFrame:
    """Add the four summed markets; a missing part makes the sum missing."""
    return df.withColumns({m: parse.null_safe_sum(*MARKET_PARTS[m]) for m in SUM_MARKETS})


def typed_game_lines(lines: DataFrame, epoch: str = SEASON_EPOCH,
                     team_pairs=LEGACY_TEAM_CODES) -> DataFrame:
    """Parse every raw cell leniently and flag lines that cannot become game rows.

    Numbers are trimmed; missing tokens and junk become NULL. A line without an
    ISO game date, or without a player name, gets a `reject_reason`.
    """
    date = parse.iso_date("game_date")
    player = F.trim("player")
    cols = {
        "line_id": F.col("line_id"),
        "batch_file": F.col("batch_file"),
        "rk": parse.int_text("rk").cast("long"),
        "player": player,
        "date": date,
        "age": parse.age_years("age"),
        "team": parse.fix_team_code("team", team_pairs),
        "hoa": parse.flag("hoa", "@"),
        "opp": parse.fix_team_code("opp", team_pairs),
        "result": parse.win_flag(parse.strip_overtime(F.col("result"))),
        "gs": parse.flag("gs", "*"),
        "total_score": parse.total_score("result"),
        "pos": parse.missing_to_null("pos"),
        "player_additional": parse.missing_to_null("player_additional"),
        "month": F.month(date),
        "days_since": parse.days_since(date, epoch),
    }
    for c in INT_COLUMNS:
        if c not in _DROPPED:
            cols[c] = parse.int_text(c)
    for c in RATE_COLUMNS:
        if c not in _DROPPED:
            cols[c] = parse.decimal_text(c, RATE_TYPE)
    for c in RATING_COLUMNS:
        cols[c] = parse.decimal_text(c, RATING_TYPE)
    cols["reject_reason"] = (F.when(date.isNull(), F.lit("date"))
                             .when(F.coalesce(player, F.lit("")) == "", F.lit("player")))
    return combo_stats(lines.select(*[v.alias(k) for k, v in cols.items()]))


def played_games(logs: DataFrame, keep_scoreless: bool = False) -> DataFrame:
    """Keep rows where the player played and, by default, made a field goal.

    Rows with `mp` = 0 go; NULL `mp` stays. Missing shooting rates become 0,
    and rows whose field-goal rate is then 0 go too (this also removes games
    with only free-throw points, which `keep_scoreless=True` retains).
    """
    out = (logs.filter(~F.col("mp").eqNullSafe(0))
           .withColumns({"fg_percent": F.coalesce("fg_percent", F.lit(0).cast(RATE_TYPE)),
                         "twop_percent": F.coalesce("twop_percent", F.lit(0).cast(RATE_TYPE))}))
    if keep_scoreless:
        return out
    return out.filter(F.col("fg_percent") != 0)


def newest_line_per_key(lines: DataFrame, keys=("player", "date"),
                        columns: list[str] | None = None) -> DataFrame:
    """One row per key: the line of the latest batch file, then the highest rank, then line id.

    `columns` are the non-key columns carried along (default: all of them).
    Which line wins depends only on the batch file, rank and line id, so a
    caller that needs a few columns gets the same rows with a narrow scan and
    a narrow shuffle.
    """
    payload = [c for c in (lines.columns if columns is None else columns) if c not in keys]
    if not payload:
        return lines.select(*keys).distinct()
    order = F.struct(F.col("batch_file"), F.col("rk"), F.col("line_id"))
    picked = (lines.groupBy(*keys)
              .agg(F.max_by(F.struct(*payload), order).alias("_row")))
    return picked.select(*keys, "_row.*")


def clean_game_logs(lines: DataFrame, epoch: str = SEASON_EPOCH, keep_scoreless: bool = False,
                    columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw lines -> (game logs unique on (player, date), rejected lines with a reason).

    `columns` limits the game-log columns (player and date are always kept);
    by default the table has all of GAME_LOG_COLUMNS.
    """
    typed = typed_game_lines(lines, epoch)
    rejects = typed.filter(F.col("reject_reason").isNotNull()).select(
        "line_id", "batch_file", "reject_reason")
    kept = played_games(typed.filter(F.col("reject_reason").isNull()), keep_scoreless)
    wanted = set(GAME_LOG_COLUMNS if columns is None else columns) | {"player", "date"}
    out = [c for c in GAME_LOG_COLUMNS if c in wanted]
    logs = newest_line_per_key(kept, columns=out)
    return logs.select(*out), rejects


def history_append(history: DataFrame, batch: DataFrame, keys=("player", "date")) -> DataFrame:
    """Stored history plus the batch rows whose key is not stored yet.

    Stored rows win over replays, so applying the same batch twice gives the
    same table as applying it once.
    """
    fresh = batch.join(history.select(*keys), list(keys), "left_anti")
    return history.unionByName(fresh.select(*history.columns))


# Reference SQL (DuckDB) for the cleaned game-log history, used to test the
# operators above. Tables are views named after the landed tables.
_INT = r"CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({c}) AS INTEGER) END"
_DEC = (r"CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') "
        r"THEN TRY_CAST(trim({c}) AS DECIMAL({p},{s})) END")


def _missing_sql(c: str) -> str:
    """The trimmed text, NULL for the scraper's missing-value tokens."""
    return f"(CASE WHEN trim({c}) IN ('', 'None', 'N/A', '--') THEN NULL ELSE trim({c}) END)"


def _int_sql(c: str) -> str:
    return _INT.format(c=_missing_sql(c))


def _dec_sql(c: str, p: int, s: int) -> str:
    return _DEC.format(c=_missing_sql(c), p=p, s=s)


def _fix_sql(c: str) -> str:
    return f"replace(replace(replace(trim({c}), 'CHO', 'CHA'), 'PHO', 'PHX'), 'BRK', 'BKN')"


def _flag_sql(c: str, on: str) -> str:
    return f"CASE WHEN coalesce(trim({c}), '') = '' THEN 0 WHEN trim({c}) = '{on}' THEN 1 END"


_STRIPPED_RESULT = r"regexp_replace(result, ' \([0-9]*OT\)', '', 'g')"
_PAIR = rf"nullif(regexp_extract({_STRIPPED_RESULT}, '[0-9]+-[0-9]+'), '')"

TYPED_LINES_SQL = f"""
SELECT line_id, batch_file,
  {_INT.format(c='rk')}::BIGINT AS rk,
  trim(player) AS player,
  CASE WHEN regexp_matches(trim(game_date), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
       THEN TRY_CAST(trim(game_date) AS DATE) END AS date,
  {_fix_sql('team')} AS team, {_fix_sql('opp')} AS opp,
  {_flag_sql('hoa', '@')} AS hoa, {_flag_sql('gs', '*')} AS gs,
  CASE WHEN starts_with(trim({_STRIPPED_RESULT}), 'W') THEN 1
       WHEN starts_with(trim({_STRIPPED_RESULT}), 'L') THEN 0 END AS result,
  TRY_CAST(split_part({_PAIR}, '-', 1) AS INTEGER) + TRY_CAST(split_part({_PAIR}, '-', 2) AS INTEGER)
    AS total_score,
  {_int_sql('mp')} AS mp, {_int_sql('pts')} AS pts, {_int_sql('trb')} AS trb,
  {_int_sql('ast')} AS ast, {_int_sql('tpm')} AS tpm, {_int_sql('stl')} AS stl,
  {_int_sql('blk')} AS blk, {_int_sql('tov')} AS tov,
  {_dec_sql('fg_percent', 5, 3)} AS fg_percent, {_dec_sql('twop_percent', 5, 3)} AS twop_percent,
  {_dec_sql('ft_percent', 5, 3)} AS ft_percent, {_dec_sql('bpm', 5, 1)} AS bpm,
  {_dec_sql('plus_minus', 5, 1)} AS plus_minus,
  {_missing_sql('pos')} AS pos
FROM box_score_lines
"""

def _typed_value_sql(name: str) -> str | None:
    """SQL of a raw column's typed value, None for text columns."""
    if name == "game_date":
        m = _missing_sql(name)
        return (f"CASE WHEN regexp_matches({m}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
                f"THEN TRY_CAST({m} AS DATE) END")
    if name in INT_COLUMNS:
        return _int_sql(name)
    for cols, dtype in ((RATE_COLUMNS, RATE_TYPE), (RATING_COLUMNS, RATING_TYPE)):
        if name in cols:
            p, sc = dtype[dtype.index("(") + 1:-1].split(",")
            return _dec_sql(name, int(p), int(sc))
    return None


def _typed_log_load_sql(columns=RAW_COLUMNS) -> str:
    """Strict typed load: a present cell that fails its type names the line's reject reason."""
    typed = {c: _typed_value_sql(c) for c in columns if c != "rk"}
    out_name = {"game_date": "date"}
    whens = " ".join(f"WHEN {_missing_sql(c)} IS NOT NULL AND ({v}) IS NULL "
                     f"THEN '{out_name.get(c, c)}'" for c, v in typed.items() if v is not None)
    return (f"SELECT line_id, {typed['game_date']} AS date, {typed['mp']} AS mp, "
            f"{typed['fg_percent']} AS fg_percent, CASE {whens} END AS reject_reason "
            "FROM box_score_lines")


# For raw_logs.typed_log_load.
TYPED_LOG_LOAD_SQL = _typed_log_load_sql()

CLEAN_LOGS_CTE = f"""
WITH typed AS ({TYPED_LINES_SQL}),
kept AS (
  SELECT * REPLACE (coalesce(fg_percent, 0) AS fg_percent, coalesce(twop_percent, 0) AS twop_percent)
  FROM typed
  WHERE date IS NOT NULL AND coalesce(player, '') <> '' AND (mp IS NULL OR mp <> 0)
    AND coalesce(fg_percent, 0) <> 0
),
logs AS (
  SELECT * EXCLUDE (rn), month(date) AS month, (date - DATE '2023-10-24')::INTEGER AS days_since,
    pts + trb AS p_r, pts + ast AS p_a, ast + trb AS a_r, pts + trb + ast AS p_r_a
  FROM (SELECT *, row_number() OVER (PARTITION BY player, date
                                     ORDER BY batch_file DESC, rk DESC NULLS LAST, line_id DESC) AS rn
        FROM kept)
  WHERE rn = 1
)
"""

# Needs `CLEAN_LOGS_CTE` first: the same history with the games in which a player made no field goal.
ALL_GAMES_CTE = """, all_games AS (
  SELECT *, pts + trb AS p_r, pts + ast AS p_a, ast + trb AS a_r, pts + trb + ast AS p_r_a
  FROM typed WHERE date IS NOT NULL AND coalesce(player, '') <> '' AND (mp IS NULL OR mp <> 0)
  QUALIFY row_number() OVER (PARTITION BY player, date
                             ORDER BY batch_file DESC, rk DESC NULLS LAST, line_id DESC) = 1
)"""

CLEAN_GAME_LOGS_SQL = CLEAN_LOGS_CTE + """
SELECT player, date, team, opp, hoa, result, gs, mp, pts, trb, ast, tpm, fg_percent, plus_minus,
       total_score, days_since, p_r_a
FROM logs
"""

RAW_LOG_SCAN_SQL = "SELECT line_id, player, tpm, plus_minus, pos FROM box_score_lines"

_FLOAT = (r"CASE WHEN regexp_matches({c}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
          r"THEN TRY_CAST({c} AS DOUBLE) END")

LENIENT_NUMBERS_SQL = f"""
SELECT line_id, {_int_sql('mp')} AS mp, {_int_sql('pts')} AS pts,
  {_FLOAT.format(c=_missing_sql('fg_percent'))} AS fg_percent,
  {_FLOAT.format(c=_missing_sql('plus_minus'))} AS plus_minus,
  {_int_sql("split_part(fg || '-' || fga, '-', 1)")} AS fg_pair
FROM box_score_lines
"""

RESULT_PARSE_SQL = f"""
SELECT line_id,
  CASE WHEN starts_with(trim({_STRIPPED_RESULT}), 'W') THEN 1
       WHEN starts_with(trim({_STRIPPED_RESULT}), 'L') THEN 0 END AS win,
  TRY_CAST(split_part({_PAIR}, '-', 1) AS INTEGER) + TRY_CAST(split_part({_PAIR}, '-', 2) AS INTEGER)
    AS total_score
FROM box_score_lines
"""

FLAG_ENCODE_SQL = f"""
SELECT line_id, {_flag_sql('hoa', '@')} AS hoa, {_flag_sql('gs', '*')} AS gs,
  CASE WHEN starts_with(trim(result), 'W') THEN 1 WHEN starts_with(trim(result), 'L') THEN 0 END
    AS result
FROM box_score_lines
"""

AGE_YEARS_SQL = """
SELECT line_id,
  CASE WHEN regexp_matches(substr(trim(age), 1, 2), '^[0-9]+$')
       THEN TRY_CAST(substr(trim(age), 1, 2) AS INTEGER) END AS age
FROM box_score_lines
"""

TEAM_CODE_FIX_SQL = f"SELECT line_id, {_fix_sql('team')} AS team, {_fix_sql('opp')} AS opp FROM box_score_lines"

DATE_FEATURES_SQL = """
SELECT line_id, month(d) AS month, (d - DATE '2023-10-24')::INTEGER AS days_since
FROM (SELECT line_id,
        CASE WHEN regexp_matches(trim(game_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             THEN TRY_CAST(trim(game_date) AS DATE) END AS d
      FROM box_score_lines)
WHERE d IS NOT NULL
"""

PLAYED_GAMES_SQL = CLEAN_LOGS_CTE + "SELECT player, date, mp, fg_percent, twop_percent FROM logs"

COMBO_STATS_SQL = CLEAN_LOGS_CTE + "SELECT player, date, p_r, p_a, a_r, p_r_a FROM logs"
