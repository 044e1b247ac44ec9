"""From flattened odds quotes to one prop per bookmaker, market, game and player.

Quotes keep an explicit arrival order, `(payload_seq, book_pos, outcome_pos)`,
and every "first" and "last" below uses it. The pivot is one aggregation with
`min_by`/`max_by`, combined map-side, so a heavily polled game does not land
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.schemas import FEED_MARKETS
from courtline.sources.feeds import QUOTES_CTES

QUOTE_KEY = ["payload_seq", "book_pos", "outcome_pos"]
PROP_KEY = ["bookmaker", "market", "game_id", "player"]


def quote_order() -> Column:
    """Arrival order of a quote: payload, then bookmaker position, then outcome position."""
    return F.struct("payload_seq", "book_pos", "outcome_pos")


def feed_market(market_key: Column, markets: dict = FEED_MARKETS) -> Column:
    """The stat column a feed market key quotes; NULL for markets we do not use."""
    mapping = F.create_map(*[x for k, v in markets.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, market_key)


def team_codes(quotes: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the codes of both teams, NULL for unknown names."""
    names = teams.select("team_name", "team_code")
    home = names.select(F.col("team_name").alias("_hn"), F.col("team_code").alias("home_code"))
    away = names.select(F.col("team_name").alias("_an"), F.col("team_code").alias("away_code"))
    return (quotes.join(home, F.col("home_team") == F.col("_hn"), "left").drop("_hn")
            .join(away, F.col("away_team") == F.col("_an"), "left").drop("_an"))


def code_lookup(quotes: DataFrame, teams: DataFrame, markets: dict = FEED_MARKETS) -> DataFrame:
    """Map the market key to a stat column (dropping others) and team names to codes."""
    return team_codes(quotes.withColumn("market", feed_market(F.col("market_key"), markets))
                      .filter(F.col("market").isNotNull()), teams)


def name_alias(df: DataFrame, aliases: DataFrame, name_col: str = "player") -> DataFrame:
    """Replace alias spellings in `name_col` by the canonical spelling (exact match)."""
    a = aliases.select(F.col("alias").alias("_alias"), F.col("player").alias("_canonical"))
    return (df.join(a, F.col(name_col) == F.col("_alias"), "left")
            .withColumn(name_col, F.coalesce("_canonical", name_col))
            .drop("_alias", "_canonical"))


def quote_pivot(quotes: DataFrame, key=PROP_KEY) -> DataFrame:
    """One prop per key: the first quote's line and the last price of each side.

    The line is the `point` of the earliest quote; `over`/`under` are the
    prices of the latest quote whose lower-cased side is over/under (NULL if
    none). Alternate lines of the same player are not separated. Home and
    away team codes come from the earliest quote.
    """
    side = F.lower(F.col("side"))
    q = quotes.withColumn("_seq", quote_order())
    return q.groupBy(*key).agg(
        F.min_by("point", "_seq").alias("line"),
        F.max_by("price", F.when(side == "over", F.col("_seq"))).alias("over"),
        F.max_by("price", F.when(side == "under", F.col("_seq"))).alias("under"),
        F.min_by(F.struct("home_code", "away_code"), "_seq").alias("_teams"),
    ).select(*key, "line", "over", "under", "_teams.home_code", "_teams.away_code")


def prop_line_history(quotes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every distinct (side, line, price) that each prop was quoted at, in arrival order.

    `pos` numbers them from 1 by their first quote. `first_seen` and `last_seen` are the fetch
    times of the first and last quote in arrival order, `quotes` counts them all. NULLs count
    as equal; no quote of a known market is left out. Quotes are counted before the
    numbering, so a heavily polled prop is only as long as its distinct offers.
    """
    q = quotes.withColumn("market", feed_market(F.col("market_key"))).where(F.col("market").isNotNull())
    q = name_alias(q.withColumnRenamed("description", "player"), aliases)
    q = q.select(*PROP_KEY, F.lower("side").alias("side"), F.col("point").alias("line"), "price",
                 "fetched_at", quote_order().alias("_seq"))
    offers = q.groupBy(*PROP_KEY, "side", "line", "price").agg(
        F.min("_seq").alias("_first"), F.min_by("fetched_at", "_seq").alias("first_seen"),
        F.max_by("fetched_at", "_seq").alias("last_seen"), F.count(F.lit(1)).alias("quotes"))
    arrival = Window.partitionBy(*PROP_KEY).orderBy("_first", "side", "line", "price")
    return offers.select(*PROP_KEY, F.row_number().over(arrival).alias("pos"), "side", "line", "price",
                         "first_seen", "last_seen", "quotes")


def best_offers(quotes: DataFrame, aliases: DataFrame) -> DataFrame:
    """The best current price of each side of every player line, and the margin between them.

    A bookmaker's current offers on a player's market in a game are those in the newest payload
    (greatest fetched_at, then payload_seq) in which it quotes that player; older ones are void.
    Offers without bookmaker, player, line or price, and those on neither side, are left out.
    Of bookmakers with equal prices the first by name is given. `margin` is the sum of both
    implied probabilities less 1, NULL if a side is missing; below 0 it is a sure profit.
    """
    q = quotes.withColumn("market", feed_market(F.col("market_key"))).where(F.col("market").isNotNull())
    q = name_alias(q.withColumnRenamed("description", "player"), aliases)
    # Repeated offers shrink to one row before the window, so a heavily polled prop stays small.
    offers = q.groupBy(*PROP_KEY, F.lower("side").alias("side"), F.col("point").alias("line"), "price").agg(
        F.max(F.struct("fetched_at", "payload_seq")).alias("_seen"))
    newest = F.max("_seen").over(Window.partitionBy(*PROP_KEY))
    current = (offers.withColumn("_newest", newest).where(F.col("_seen") == F.col("_newest"))
               .where(F.col("side").isin("over", "under")).dropna(subset=["bookmaker", "player", "line", "price"]))

    def best(side: str) -> Column:
        rank = F.struct(-F.col("price").cast("long"), F.col("bookmaker"))
        return F.min_by(F.struct("price", "bookmaker"), F.when(F.col("side") == side, rank))

    def implied(price: Column) -> Column:
        return F.when(price >= 0, 100 / (price + 100)).otherwise(-price / (100 - price))

    return current.groupBy("game_id", "market", "player", "line").agg(
        best("over").alias("o"), best("under").alias("u"), F.countDistinct("bookmaker").alias("books"),
    ).select("game_id", "market", "player", "line", F.col("o.price").alias("over"), F.col("o.bookmaker").alias("over_book"),
             F.col("u.price").alias("under"), F.col("u.bookmaker").alias("under_book"), "books",
             F.when(F.col("o").isNotNull() & F.col("u").isNotNull(),
                    implied(F.col("o.price")) + implied(F.col("u.price")) - 1).alias("margin"))


def prop_matchup(props: DataFrame, teams_of_players: DataFrame) -> DataFrame:
    """Attach each prop's team (the player's latest), opponent and home/away flag.

    Props of players without a team are dropped. `hoa` is 0 when the team is
    the home side, else 1; the opponent is the home side when the team is
    the away side, else the away side. `team_mismatch` marks a team that is
    neither side.
    """
    t = teams_of_players.select("player", "team")
    p = props.join(t, "player")
    return p.withColumns({
        "hoa": F.when(F.col("team").eqNullSafe(F.col("home_code")), 0).otherwise(1),
        "opp": F.when(F.col("team").eqNullSafe(F.col("away_code")), F.col("home_code"))
                .otherwise(F.col("away_code")),
        "team_mismatch": ~(F.col("team").eqNullSafe(F.col("home_code"))
                           | F.col("team").eqNullSafe(F.col("away_code"))),
    })


def prop_reject_reason() -> Column:
    """Why a prop cannot be used, or NULL for a usable one."""
    missing = (F.col("player").isNull() | F.col("team").isNull() | F.col("opp").isNull()
               | F.col("market").isNull())
    return (F.when(missing, F.lit("missing_field"))
            .when(F.col("over").isNull() & F.col("under").isNull(), F.lit("missing_price"))
            .when(F.col("line").isNull() | F.isnan("line") | (F.col("line") == 0), F.lit("bad_line")))


def valid_props(props: DataFrame) -> DataFrame:
    """Every prop with a `reject_reason` column: NULL when usable."""
    return props.withColumn("reject_reason", prop_reject_reason())


def prepare_props(quotes: DataFrame, teams: DataFrame, aliases: DataFrame,
                  teams_of_players: DataFrame) -> DataFrame:
    """Flattened quotes -> props resolved to the player's team and opponent."""
    q = name_alias(code_lookup(quotes, teams).withColumnRenamed("description", "player"), aliases)
    props = prop_matchup(quote_pivot(q), teams_of_players)
    return props.select("bookmaker", "game_id", "player", "market", "team", "opp",
                        F.col("hoa").cast("int").alias("hoa"), "line", "over", "under")


# Reference SQL (DuckDB) for the steps above, used to test them. It builds on
# the `quotes` CTE of the flattened feed; the matchup part also needs the
# `logs` CTE of the cleaned game logs before it.
_MARKET_SQL = ("CASE market_key " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in FEED_MARKETS.items())
               + " END")
CODED_CTES = f""", coded AS (
  SELECT q.*, {_MARKET_SQL} AS market, h.team_code AS home_code, a.team_code AS away_code
  FROM quotes q
  LEFT JOIN teams h ON h.team_name = q.home_team
  LEFT JOIN teams a ON a.team_name = q.away_team
  WHERE {_MARKET_SQL} IS NOT NULL
),
aliased AS (
  SELECT c.*, coalesce(n.player, c.description) AS player
  FROM coded c LEFT JOIN name_aliases n ON n.alias = c.description
),
quote_props AS (
  SELECT bookmaker, market, game_id, player,
         max(CASE WHEN first_rn = 1 THEN point END) AS line,
         max(CASE WHEN lower(side) = 'over' AND side_rn = 1 THEN price END) AS over,
         max(CASE WHEN lower(side) = 'under' AND side_rn = 1 THEN price END) AS under,
         max(CASE WHEN first_rn = 1 THEN home_code END) AS home_code,
         max(CASE WHEN first_rn = 1 THEN away_code END) AS away_code
  FROM (SELECT *,
          row_number() OVER (PARTITION BY bookmaker, market, game_id, player
                             ORDER BY payload_seq, book_pos, outcome_pos) AS first_rn,
          row_number() OVER (PARTITION BY bookmaker, market, game_id, player, lower(side)
                             ORDER BY payload_seq DESC, book_pos DESC, outcome_pos DESC) AS side_rn
        FROM aliased)
  GROUP BY bookmaker, market, game_id, player
)
"""

FEED_UNION_SQL = "WITH " + QUOTES_CTES + """
SELECT row_number() OVER (ORDER BY payload_seq, book_pos, outcome_pos) AS seq, payload_seq, description, price
FROM quotes"""
CODE_LOOKUP_SQL = "WITH " + QUOTES_CTES + CODED_CTES + """
SELECT payload_seq, book_pos, outcome_pos, market, home_code, away_code FROM coded"""
NAME_ALIAS_SQL = "WITH " + QUOTES_CTES + """
SELECT q.payload_seq, q.book_pos, q.outcome_pos, coalesce(n.player, q.description) AS player
FROM quotes q LEFT JOIN name_aliases n ON n.alias = q.description"""
QUOTE_PIVOT_SQL = "WITH " + QUOTES_CTES + CODED_CTES + """
SELECT bookmaker, market, game_id, player, line, over, under FROM quote_props"""

PROP_LINE_HISTORY_SQL = "WITH " + QUOTES_CTES + CODED_CTES + """
, numbered AS (
  SELECT *, row_number() OVER (ORDER BY payload_seq, book_pos, outcome_pos) AS n FROM aliased
)
SELECT bookmaker, market, game_id, player,
       (row_number() OVER (PARTITION BY bookmaker, market, game_id, player ORDER BY min(n)))::INTEGER AS pos,
       lower(side) AS side, point AS line, price,
       arg_min_null(fetched_at, n) AS first_seen, arg_max_null(fetched_at, n) AS last_seen, count(*) AS quotes
FROM numbered GROUP BY bookmaker, market, game_id, player, lower(side), point, price"""

BEST_OFFERS_SQL = "WITH " + QUOTES_CTES + CODED_CTES + """
, newest AS (
  SELECT *, dense_rank() OVER (PARTITION BY bookmaker, market, game_id, player
                               ORDER BY fetched_at DESC, payload_seq DESC) AS age
  FROM aliased
),
current_offers AS (
  SELECT *, CASE WHEN price >= 0 THEN 100 / (price + 100) ELSE -price / (100 - price) END AS p
  FROM newest
  WHERE age = 1 AND bookmaker IS NOT NULL AND player IS NOT NULL AND point IS NOT NULL
    AND price IS NOT NULL AND lower(side) IN ('over', 'under')
)
SELECT game_id, market, player, point AS line,
       max(price) FILTER (lower(side) = 'over') AS over,
       first(bookmaker ORDER BY price DESC, bookmaker) FILTER (lower(side) = 'over') AS over_book,
       max(price) FILTER (lower(side) = 'under') AS under,
       first(bookmaker ORDER BY price DESC, bookmaker) FILTER (lower(side) = 'under') AS under_book,
       count(DISTINCT bookmaker) AS books,
       min(p) FILTER (lower(side) = 'over') + min(p) FILTER (lower(side) = 'under') - 1 AS margin
FROM current_offers GROUP BY game_id, market, player, point"""

# Needs the `logs` CTE first: each prop's team is the player's team in their newest game.
MATCHUP_CTES = f""", latest_team AS (
  SELECT player, first(team ORDER BY date DESC) AS team FROM logs GROUP BY player
),
matchup AS (
  SELECT p.*, t.team,
         CASE WHEN t.team IS NOT DISTINCT FROM p.home_code THEN 0 ELSE 1 END AS hoa,
         CASE WHEN t.team IS NOT DISTINCT FROM p.away_code THEN p.home_code ELSE p.away_code END AS opp,
         NOT (t.team IS NOT DISTINCT FROM p.home_code OR t.team IS NOT DISTINCT FROM p.away_code)
           AS team_mismatch
  FROM quote_props p JOIN latest_team t ON t.player = p.player
),
props AS (
  SELECT bookmaker, game_id, player, market, team, opp, hoa, line, over, under FROM matchup
)
"""

PROPS_CTES = ", " + QUOTES_CTES + CODED_CTES + MATCHUP_CTES
PROP_MATCHUP_SQL = PROPS_CTES + """
SELECT bookmaker, market, game_id, player, team, opp, hoa, team_mismatch FROM matchup"""
PREPARE_PROPS_SQL = PROPS_CTES + "SELECT * FROM props"
VALID_PROPS_SQL = PROPS_CTES + """
SELECT bookmaker, game_id, player, market,
  CASE WHEN player IS NULL OR team IS NULL OR opp IS NULL OR market IS NULL THEN 'missing_field'
       WHEN over IS NULL AND under IS NULL THEN 'missing_price'
       WHEN line IS NULL OR isnan(line) OR line = 0 THEN 'bad_line' END AS reject_reason
FROM props"""

# Needs the `logs` CTE first: game rows of players with props against a prop opponent.
PLAYER_HISTORY_SQL = PROPS_CTES + """
SELECT l.player, l.date, l.opp, l.pts FROM logs l
WHERE EXISTS (SELECT 1 FROM props p WHERE p.player = l.player AND p.opp = l.opp)"""


# Every quote with team codes: what nested documents give back when they are read.
QUOTE_DOCUMENTS_SQL = "WITH " + QUOTES_CTES + """
SELECT q.payload_seq, q.book_pos, q.outcome_pos, q.bookmaker, q.market_key, q.game_id, q.description, q.side AS name,
       h.team_code AS home_team, a.team_code AS away_team, q.point, q.price
FROM quotes q LEFT JOIN teams h ON h.team_name = q.home_team LEFT JOIN teams a ON a.team_name = q.away_team"""
