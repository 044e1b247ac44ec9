"""Landed JSON feed payloads flattened into rows.

Each payload table holds one response body per row. Bodies are parsed with
`from_json` against an explicit schema and flattened with `posexplode`, so
array positions become explicit ordering columns; nothing depends on
partition order. A body that is not valid JSON of the expected shape gives no
rows and is reported by the `*_quarantine` functions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.parse import utc_instant

UNKNOWN_PLAYER = "Unknown Player"
"""What an athlete without a name is called."""

OUTCOME = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    # Read as text, so that one odd value costs only itself and not the whole body.
    T.StructField("price", T.StringType()),
    T.StructField("point", T.StringType()),
])
ODDS_BODY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("commence_time", T.StringType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("bookmakers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("last_update", T.StringType()),
        T.StructField("markets", T.ArrayType(T.StructType([
            T.StructField("key", T.StringType()),
            T.StructField("outcomes", T.ArrayType(OUTCOME)),
        ]))),
    ]))),
])

INJURY_BODY = T.ArrayType(T.StructType([
    T.StructField("player", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("status", T.StringType()),
]))

BOXSCORE_BODY = T.StructType([
    T.StructField("boxscore", T.StructType([
        T.StructField("players", T.ArrayType(T.StructType([
            T.StructField("team", T.StructType([T.StructField("displayName", T.StringType())])),
            T.StructField("statistics", T.ArrayType(T.StructType([
                T.StructField("athletes", T.ArrayType(T.StructType([
                    T.StructField("athlete", T.StructType([
                        T.StructField("displayName", T.StringType())])),
                    T.StructField("stats", T.ArrayType(T.StringType())),
                ]))),
            ]))),
        ]))),
    ])),
])

_CORRUPT = "_corrupt_body"


def parse_object(body, schema: T.StructType):
    """Parse JSON object text; malformed text keeps its text in the `_corrupt_body` field."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    return F.from_json(body, with_corrupt, {"columnNameOfCorruptRecord": _CORRUPT})


def parse_array(body, schema: T.ArrayType):
    """Parse JSON array text; anything else (malformed, an object, null) is NULL."""
    return F.when(F.ltrim(body).startswith("["), F.from_json(body, schema))


def _parsed_objects(payloads: DataFrame, schema: T.StructType) -> DataFrame:
    return payloads.withColumn("b", parse_object(F.col("body"), schema)).drop("body")


def _if_parsed(array: Column) -> Column:
    """`array` of a body that parsed, NULL (no rows when exploded) for a malformed one.

    Dropping malformed bodies inside the explode, rather than with a filter,
    keeps the JSON parse in one projection: a filter pushed below it would
    repeat the parse.
    """
    return F.when(F.col(f"b.{_CORRUPT}").isNull(), array)


def odds_quarantine(payloads: DataFrame) -> DataFrame:
    """Odds payloads whose body is not a JSON object, with a reason."""
    return (_parsed_objects(payloads, ODDS_BODY)
            .filter(F.col(f"b.{_CORRUPT}").isNotNull())
            .select("payload_seq", "game_id", "market_key", "fetched_at",
                    F.lit("invalid_json").alias("reason")))


def odds_flatten(payloads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One quote per bookmaker and outcome of every parsable odds payload.

    `book_pos` is the 0-based position in `bookmakers[]`; `outcome_pos` the
    0-based position among that bookmaker's outcomes of all its markets in
    order. Game and market come from the request (the payload row), teams
    from the body. `carry` names further payload columns to keep.
    """
    parsed = _parsed_objects(
        payloads.select("payload_seq", *carry, "game_id", "market_key", "body"), ODDS_BODY)
    books = parsed.select("payload_seq", *carry, "game_id", "market_key",
                          F.col("b.home_team").alias("home_team"),
                          F.col("b.away_team").alias("away_team"),
                          F.posexplode(_if_parsed(F.col("b.bookmakers"))).alias("book_pos", "book"))
    outcomes = F.flatten(F.transform(F.coalesce("book.markets", F.array()),
                                     lambda m: F.coalesce(m["outcomes"], F.array())))
    quotes = books.select("payload_seq", *carry, "book_pos", "game_id", "market_key", "home_team",
                          "away_team", F.col("book.title").alias("bookmaker"),
                          F.posexplode(outcomes).alias("outcome_pos", "o"))
    return quotes.select(
        "payload_seq", *carry, F.col("book_pos").cast("int").alias("book_pos"),
        F.col("outcome_pos").cast("int").alias("outcome_pos"), "game_id", "market_key",
        "bookmaker", F.col("o.description").alias("description"), "home_team", "away_team",
        F.col("o.name").alias("side"), F.col("o.point").try_cast("double").alias("point"),
        F.when(F.col("o.price").rlike(r"^\s*[+-]?\d+\s*$"), F.col("o.price").try_cast("int")).alias("price"))


def injury_quarantine(payloads: DataFrame) -> DataFrame:
    """Injury payloads whose body is not a JSON array, with a reason."""
    return (payloads.filter(parse_array(F.col("body"), INJURY_BODY).isNull())
            .select("payload_seq", "fetched_at", F.lit("invalid_json").alias("reason")))


def injury_feed_scan(payloads: DataFrame) -> DataFrame:
    """One row per element of every parsable injury payload, with its 0-based position."""
    # An unparsable body is NULL. The outer explode gives it (and an empty body) one
    # row without a position, dropped after the explode: a plain explode would let
    # Spark infer a non-empty filter below the parse and parse every body twice.
    parsed = payloads.select("payload_seq", "fetched_at",
                             parse_array(F.col("body"), INJURY_BODY).alias("b"))
    elements = (parsed.select("payload_seq", "fetched_at",
                              F.posexplode_outer("b").alias("pos", "e"))
                .filter(F.col("pos").isNotNull()))
    return elements.select(
        "payload_seq", F.col("pos").cast("int").alias("pos"), "fetched_at",
        F.col("e.player").alias("player"), F.col("e.team").alias("team"),
        F.col("e.status").alias("status"))


def boxscore_flatten(payloads: DataFrame) -> DataFrame:
    """One row per athlete of every live box-score snapshot.

    `team_pos` is the position in `boxscore.players[]`; `athlete_pos` the
    position in that team's concatenated `statistics[].athletes[]`. Missing
    names become 'Unknown Team' / 'Unknown Player'. Pre-game and invalid
    bodies give no rows.
    """
    parsed = _parsed_objects(payloads.select("payload_seq", "game_id", "fetched_at", "body"),
                             BOXSCORE_BODY)
    players = _if_parsed(F.coalesce("b.boxscore.players", F.array()))
    teams = parsed.select("payload_seq", "game_id", "fetched_at",
                          F.posexplode(players).alias("team_pos", "t"))
    athletes = F.flatten(F.transform(F.coalesce("t.statistics", F.array()),
                                     lambda s: F.coalesce(s["athletes"], F.array())))
    rows = teams.select("payload_seq", "game_id", "fetched_at", "team_pos",
                        F.coalesce("t.team.displayName", F.lit("Unknown Team")).alias("team"),
                        F.posexplode(athletes).alias("athlete_pos", "a"))
    return rows.select(
        "payload_seq", "game_id", "fetched_at",
        F.col("team_pos").cast("int").alias("team_pos"),
        F.col("athlete_pos").cast("int").alias("athlete_pos"), "team",
        F.coalesce("a.athlete.displayName", F.lit(UNKNOWN_PLAYER)).alias("player"),
        F.col("a.stats").alias("stats"))


def game_day(ts, hours: int = 6):
    """The slate day of a UTC wall-clock time: the date of the time minus `hours`."""
    return F.to_date(ts - F.make_dt_interval(F.lit(0), F.lit(hours)))


def slate_cutoff(day, hour: int = 5):
    """`hour`:00 (UTC wall clock) on the calendar day after the slate day."""
    return (F.date_add(day, 1).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(hour)))


def slate_events(events: DataFrame, day=None, hours: int = 6, cutoff_hour: int = 5) -> DataFrame:
    """Games of one slate day that start by its cutoff.

    `day` defaults to the last slate day in `events`.
    """
    e = events.withColumn("_day", game_day(F.col("commence_time"), hours))
    if day is None:
        last = e.agg(F.max("_day").alias("_d"))
        e = e.join(last, F.col("_day") == F.col("_d")).drop("_d")
    else:
        e = e.filter(F.col("_day") == F.lit(day).cast("date"))
    return (e.filter(F.col("commence_time") <= slate_cutoff(F.col("_day"), cutoff_hour))
            .select("event_id", utc_instant("commence_time").alias("commence_time")))


# Reference SQL (DuckDB) for the flattened feeds, used to test the functions
# above. Tables are views named after the landed tables; `quotes` is the CTE
# of flattened odds quotes that later odds SQL builds on.
QUOTES_CTES = """_odds_bodies AS (
  SELECT payload_seq, fetched_at, game_id, market_key,
         from_json(body, '{"home_team":"VARCHAR","away_team":"VARCHAR","bookmakers":[{"title":"VARCHAR","markets":[{"outcomes":[{"name":"VARCHAR","description":"VARCHAR","price":"INTEGER","point":"DOUBLE"}]}]}]}') AS b
  FROM odds_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
_odds_books AS (
  SELECT payload_seq, fetched_at, game_id, market_key, b.home_team AS home_team, b.away_team AS away_team,
         generate_subscripts(b.bookmakers, 1) - 1 AS book_pos, unnest(b.bookmakers) AS book
  FROM _odds_bodies
),
_odds_outcomes AS (
  SELECT payload_seq, fetched_at, game_id, market_key, home_team, away_team, book_pos, book.title AS bookmaker,
         flatten(list_transform(coalesce(book.markets, []), lambda m: coalesce(m.outcomes, []))) AS o
  FROM _odds_books
),
quotes AS (
  SELECT payload_seq, fetched_at, book_pos, outcome_pos, game_id, market_key, bookmaker, q.description AS description,
         home_team, away_team, q.name AS side, q.point AS point, q.price AS price
  FROM (SELECT *, generate_subscripts(o, 1) - 1 AS outcome_pos, unnest(o) AS q FROM _odds_outcomes)
)
"""
ODDS_FLATTEN_SQL = "WITH " + QUOTES_CTES + """
SELECT payload_seq, book_pos, outcome_pos, game_id, market_key, bookmaker, description, side, point, price
FROM quotes"""

INJURY_ELEMENTS_CTES = """_injury_bodies AS (
  SELECT payload_seq, fetched_at,
         from_json(body, '[{"player":"VARCHAR","team":"VARCHAR","status":"VARCHAR"}]') AS b
  FROM injury_reports
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
injury_elements AS (
  SELECT payload_seq, fetched_at, generate_subscripts(b, 1) - 1 AS pos, unnest(b) AS e FROM _injury_bodies
)
"""
INJURY_FEED_SCAN_SQL = "WITH " + INJURY_ELEMENTS_CTES + """
SELECT payload_seq, pos::INTEGER AS pos, fetched_at, e.player AS player, e.team AS team, e.status AS status
FROM injury_elements"""
SLATE_EVENTS_SQL = """
WITH days AS (SELECT *, (commence_time - INTERVAL 6 HOUR)::DATE AS day FROM game_events)
SELECT event_id, commence_time FROM days
WHERE day = (SELECT max(day) FROM days)
  AND commence_time <= (day + INTERVAL 1 DAY)::TIMESTAMP + INTERVAL 5 HOUR"""

BOXSCORE_CTES = """_box AS (
  SELECT payload_seq, game_id, fetched_at,
         from_json(body, '{"boxscore":{"players":[{"team":{"displayName":"VARCHAR"},"statistics":[{"athletes":[{"athlete":{"displayName":"VARCHAR"},"stats":["VARCHAR"]}]}]}]}}') AS b
  FROM live_box_payloads
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
_box_teams AS (
  SELECT payload_seq, game_id, fetched_at,
         generate_subscripts(coalesce(b.boxscore.players, []), 1) - 1 AS team_pos,
         unnest(coalesce(b.boxscore.players, [])) AS t
  FROM _box
),
_box_athletes AS (
  SELECT payload_seq, game_id, fetched_at, team_pos,
         coalesce(t.team.displayName, 'Unknown Team') AS team,
         flatten(list_transform(coalesce(t.statistics, []), lambda s: coalesce(s.athletes, []))) AS a
  FROM _box_teams
),
athletes AS (
  SELECT payload_seq, game_id, fetched_at, team_pos::INTEGER AS team_pos,
         athlete_pos::INTEGER AS athlete_pos, team,
         coalesce(x.athlete.displayName, 'Unknown Player') AS player, x.stats AS stats
  FROM (SELECT *, generate_subscripts(a, 1) - 1 AS athlete_pos, unnest(a) AS x FROM _box_athletes)
)
"""
BOXSCORE_FLATTEN_SQL = ("WITH " + BOXSCORE_CTES
                        + "SELECT payload_seq, team_pos, athlete_pos, team, player, stats FROM athletes")
KEYED_JSON_SCAN_SQL = "WITH " + INJURY_ELEMENTS_CTES + """
SELECT payload_seq, pos::INTEGER AS pos, e.player AS player, e.team AS team, e.status AS status
FROM injury_elements"""
