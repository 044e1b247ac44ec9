"""What bookmakers offered last before tip-off: the yardstick for picks and for prices.

A payload holds the quotes of one market of one game, so a bookmaker's closing offers on a
player are a short list. They are gathered per payload first; the newest payload then wins in
an aggregation that is combined map-side, so a game polled all day is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.cleaning import ALL_GAMES_CTE
from courtline.operators.odds import CODED_CTES, feed_market, name_alias, quote_order
from courtline.schemas import MARKETS
from courtline.sources.feeds import QUOTES_CTES, game_day


DAY_KEY = ["bookmaker", "game_day", "market", "player"]
GAME_KEY = [*DAY_KEY, "game_id"]


def closing_offers(quotes: DataFrame, aliases: DataFrame, events: DataFrame, key: list[str] = GAME_KEY) -> DataFrame:
    """Per key, the newest payload before tip-off that has quotes for it.

    Gives its `closed_at` and `offers` (side in lower case, line, price) in arrival order.
    Quotes of unknown markets or unlisted games are left out, as are those without a bookmaker
    or player.
    """
    starts = events.select(F.col("event_id").alias("game_id"), "commence_time", game_day(F.col("commence_time")).alias("game_day"))
    q = quotes.withColumn("market", feed_market(F.col("market_key"))).dropna(subset=["market", "bookmaker", "description"])
    early = (name_alias(q.withColumnRenamed("description", "player"), aliases).join(starts, "game_id")
             .where(F.col("fetched_at") < F.col("commence_time")))
    offer = F.struct(quote_order().alias("seq"), F.lower("side").alias("side"), F.col("point").alias("line"), "price")
    payloads = early.groupBy(*key, "fetched_at", "payload_seq").agg(F.array_sort(F.collect_list(offer)).alias("offers"))
    newest = F.max_by(F.struct(F.col("fetched_at").alias("closed_at"), "offers"), F.struct("fetched_at", "payload_seq"))
    return payloads.groupBy(*key).agg(newest.alias("c")).select(*key, "c.*")


def _last_price(side: str, line: Column) -> Column:
    """The price of the last offer on one side of a line; NULL if there is none."""
    return F.try_element_at(F.filter("offers", lambda o: (o.side == side) & (o.line == line)), F.lit(-1)).price


def closing_line_value(sheet: DataFrame, closings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each pick beside the line at which its bookmaker closed; `closings` has one row per `DAY_KEY`.

    Every pick is a bet on over, so a positive `value` means that the pick had an easier line
    than the close. The closing line is the first with a number in the closing payload; the prices are the last
    on that line. Without closing offers all of this is NULL.
    """
    picks = name_alias(sheet.select("sheet_row", "game_day", "bookmaker", F.trim("player").alias("player"),
                                    F.trim("market").alias("market"), "line"), aliases)
    lines = closings.withColumn("closing_line", F.get(F.filter("offers", lambda o: o.line.isNotNull()), 0).line).select(
        *DAY_KEY, "closed_at", "closing_line",
        _last_price("over", F.col("closing_line")).alias("closing_over"),
        _last_price("under", F.col("closing_line")).alias("closing_under"))
    return picks.join(lines, DAY_KEY, "left").select(
        "sheet_row", "player", "market", "line", "closed_at", "closing_line", "closing_over", "closing_under",
        (F.col("closing_line") - F.col("line")).alias("value"))


def bookmaker_accuracy(closings: DataFrame, logs: DataFrame) -> DataFrame:
    """Per bookmaker and market, how often the over came in against what closing prices implied.

    Counts every line that closed with a price on both sides and whose player has a value other
    than the line itself in the game log of the day. `expected` is the implied chance of the over
    without the bookmaker's margin, `observed` its share of wins; the profits are means of a unit
    bet on each side, where a price of 0 counts as none. `logs` should keep games without a field goal.
    """
    both = closings.select("bookmaker", "market", "player", "game_day", F.explode(F.array_distinct(
        F.transform(F.filter("offers", lambda o: o.line.isNotNull()), lambda o: o.line))).alias("line"), "offers")

    def priced(side: str) -> Column:
        """The last price that the side had on the line, passing over offers without one."""
        return F.try_element_at(F.filter("offers", lambda o: (o.side == side) & (o.line == F.col("line")) & o.price.isNotNull()),
                                F.lit(-1)).price

    # The history grows with the players, but looks small to the planner while it is compressed: without
    # the hint, all of it would pass through the driver to every executor.
    games = logs.select("player", F.col("date").alias("game_day"), *(F.col(m).cast("int").alias(f"_{m}") for m in MARKETS)).hint("merge")
    actual = F.coalesce(*(F.when(F.col("market") == m, F.col(f"_{m}")) for m in MARKETS))
    bets = (both.withColumns({"over": priced("over"), "under": priced("under")}).dropna(subset=["over", "under"])
            .join(games, ["player", "game_day"]).withColumn("actual", actual).where(F.col("actual") != F.col("line")))
    came_in = F.col("actual") > F.col("line")

    def implied(price: Column) -> Column:
        return F.when(price >= 0, 100 / (price + 100)).otherwise(-price / (100 - price))

    def profit(price: Column, won: Column) -> Column:
        return F.when(price != 0, F.when(~won, -1.0).when(price > 0, price / 100).otherwise(-100 / price))

    over, under = F.col("over"), F.col("under")
    return bets.groupBy("bookmaker", "market").agg(
        F.count(F.lit(1)).alias("offers"), F.count_if(came_in).alias("overs"),
        F.avg(implied(over) / (implied(over) + implied(under))).alias("expected"),
        F.avg(came_in.cast("double")).alias("observed"), F.avg(F.col("actual") - F.col("line")).alias("line_bias"),
        F.avg(profit(over, came_in)).alias("over_profit"), F.avg(profit(under, ~came_in)).alias("under_profit"))


# Reference SQL (DuckDB): quotes before tip-off with their game day.
_EARLY_CTES = QUOTES_CTES + CODED_CTES + """
, early AS (
  SELECT a.*, (e.commence_time - INTERVAL 6 HOUR)::DATE AS game_day, a.payload_seq * 1000000 + a.book_pos * 1000 + a.outcome_pos AS n
  FROM aliased a JOIN game_events e ON e.event_id = a.game_id WHERE a.fetched_at < e.commence_time
)"""

CLOSING_LINE_VALUE_SQL = "WITH " + _EARLY_CTES + """
, picks AS (
  SELECT s.sheet_row, s.game_day, s.bookmaker, s.line, trim(s.market) AS market, coalesce(n.player, trim(s.player)) AS player
  FROM pick_sheet s LEFT JOIN name_aliases n ON n.alias = trim(s.player)
),
closing AS (
  SELECT p.sheet_row, e.fetched_at, e.n, lower(e.side) AS side, e.point, e.price
  FROM picks p JOIN early e USING (bookmaker, market, player, game_day)
  QUALIFY dense_rank() OVER (PARTITION BY p.sheet_row ORDER BY e.fetched_at DESC, e.payload_seq DESC) = 1
),
lines AS (
  SELECT sheet_row, max(fetched_at) AS closed_at, arg_min(point, n) FILTER (point IS NOT NULL) AS closing_line
  FROM closing GROUP BY sheet_row
)
SELECT p.sheet_row, p.player, p.market, p.line, l.closed_at, l.closing_line,
  (SELECT arg_max_null(price, n) FROM closing c WHERE c.sheet_row = p.sheet_row AND side = 'over' AND point = l.closing_line) AS closing_over,
  (SELECT arg_max_null(price, n) FROM closing c WHERE c.sheet_row = p.sheet_row AND side = 'under' AND point = l.closing_line) AS closing_under,
  l.closing_line - p.line AS value
FROM picks p LEFT JOIN lines l USING (sheet_row)"""

# Needs the `logs` CTE first, and reads its `typed` lines for games without a field goal.
BOOKMAKER_ACCURACY_SQL = ALL_GAMES_CTE + ", " + _EARLY_CTES + f"""
, closing AS (
  SELECT * FROM early WHERE bookmaker IS NOT NULL AND player IS NOT NULL
  QUALIFY dense_rank() OVER (PARTITION BY bookmaker, game_id, market, player ORDER BY fetched_at DESC, payload_seq DESC) = 1
),
offers AS (
  SELECT bookmaker, game_day, market, player, point AS line,
         arg_max(price, n) FILTER (lower(side) = 'over') AS over, arg_max(price, n) FILTER (lower(side) = 'under') AS under
  FROM closing WHERE point IS NOT NULL GROUP BY bookmaker, game_id, game_day, market, player, point
),
settled AS (
  SELECT o.*, CASE o.market {" ".join(f"WHEN '{m}' THEN g.{m}" for m in MARKETS)} END AS actual,
         CASE WHEN over >= 0 THEN 100 / (over + 100) ELSE -over / (100 - over) END AS p_over,
         CASE WHEN under >= 0 THEN 100 / (under + 100) ELSE -under / (100 - under) END AS p_under
  FROM offers o JOIN all_games g ON g.player = o.player AND g.date = o.game_day
  WHERE over IS NOT NULL AND under IS NOT NULL
)
SELECT bookmaker, market, count(*) AS offers, count(*) FILTER (actual > line) AS overs,
  avg(p_over / (p_over + p_under)) AS expected, avg((actual > line)::INTEGER) AS observed, avg(actual - line) AS line_bias,
  avg(CASE WHEN over = 0 THEN NULL WHEN actual < line THEN -1 WHEN over > 0 THEN over / 100 ELSE -100 / over END) AS over_profit,
  avg(CASE WHEN under = 0 THEN NULL WHEN actual > line THEN -1 WHEN under > 0 THEN under / 100 ELSE -100 / under END) AS under_profit
FROM settled WHERE actual <> line GROUP BY bookmaker, market"""
