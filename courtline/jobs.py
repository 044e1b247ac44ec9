"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

Every function here reads the landed tables it needs from `data_dir`, builds one
lazy plan from the operators of the package and returns its DataFrame. Jobs
whose output is a stored table write it under the shared folder named by
`spark.checkpoint.dir` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions import parse
from courtline.operators import (
    absence, arrivals, cleaning, closing, consistency, context, defense, forecast, injuries, odds, ordering, picks, pooled,
    profiles, reconcile, reports, rotation, settlement, similarity,
)
from courtline.plans import ingest
from courtline.plans.backtest import PastSlates, plain
from courtline.schemas import MARKETS, SUM_MARKETS
from courtline.plans.slate import Slate
from courtline.sources import feeds, pages, raw_logs, sinks
from courtline.streaming import live
from courtline.sources.tables import job_dir, read_table, store


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "box_score_lines")


def game_logs(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The cleaned game-log history (lazy; not written), limited to `columns` if given."""
    return cleaning.clean_game_logs(_lines(spark, data_dir), columns=columns)[0]


# Game-log columns read by the operators of the lazy jobs below.
TEAM_COLUMNS = ["team", "pos"]
FORM_COLUMNS = ["mp", "plus_minus"]
CONSISTENCY_COLUMNS = ["team", "mp", *MARKETS]


# ---------------------------------------------------------------- raw lines

def raw_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw box-score lines as untouched text under working names."""
    return raw_logs.raw_log_scan(_lines(spark, data_dir)).select(
        "line_id", "player", "tpm", "plus_minus", "pos")


def typed_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines cast to the typed staging schema, with the first failing column named."""
    return raw_logs.typed_log_load(_lines(spark, data_dir)).select(
        "line_id", "date", "mp", "fg_percent", "reject_reason")


def lenient_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient number parsing of a few raw columns: junk becomes NULL."""
    return _lines(spark, data_dir).select(
        "line_id",
        parse.int_text("mp").alias("mp"),
        parse.int_text("pts").alias("pts"),
        parse.double_text("fg_percent").alias("fg_percent"),
        parse.double_text("plus_minus").alias("plus_minus"),
        parse.pair_first(F.concat("fg", F.lit("-"), "fga")).alias("fg_pair"),
    )


def result_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win flag and total score from the result text."""
    return _lines(spark, data_dir).select(
        "line_id",
        parse.win_flag(parse.strip_overtime(F.col("result"))).alias("win"),
        parse.total_score("result").alias("total_score"),
    )


def flag_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home/away, started and result flags as 0/1."""
    return _lines(spark, data_dir).select(
        "line_id",
        parse.flag("hoa", "@").alias("hoa"),
        parse.flag("gs", "*").alias("gs"),
        parse.win_flag("result").alias("result"),
    )


def age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in whole years from 'years-days' text."""
    return _lines(spark, data_dir).select("line_id", parse.age_years("age").alias("age"))


def team_code_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team and opponent with legacy codes replaced by current ones."""
    return _lines(spark, data_dir).select(
        "line_id", parse.fix_team_code("team").alias("team"), parse.fix_team_code("opp").alias("opp"))


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and days since the season epoch of each line with an ISO date."""
    date = parse.iso_date("game_date")
    return (_lines(spark, data_dir)
            .select("line_id", date.alias("d"))
            .filter(F.col("d").isNotNull())
            .select("line_id", F.month("d").alias("month"), parse.days_since(F.col("d")).alias("days_since")))


def played_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game rows where the player played and made a field goal, newest line per (player, date)."""
    typed = cleaning.typed_game_lines(_lines(spark, data_dir))
    kept = cleaning.played_games(typed.filter(F.col("reject_reason").isNull()))
    logs = cleaning.newest_line_per_key(kept.select(*cleaning.GAME_LOG_COLUMNS))
    return logs.select("player", "date", "mp", "fg_percent", "twop_percent")


def combo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four summed markets of each cleaned game row."""
    return game_logs(spark, data_dir, SUM_MARKETS).select("player", "date", *SUM_MARKETS)


CLEAN_COLUMNS = ["player", "date", "team", "opp", "hoa", "result", "gs", "mp", "pts", "trb", "ast",
                 "tpm", "fg_percent", "plus_minus", "total_score", "days_since", "p_r_a"]


def clean_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw lines into the stored game-log table and its rejects; return the table."""
    stored = ingest.build_game_logs(spark, _lines(spark, data_dir))
    return stored.logs.select(*CLEAN_COLUMNS)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each scheduled game and side, which box scores arrived, how late, and which were restated."""
    return arrivals.ingest_audit(read_table(spark, data_dir, "game_events"), read_table(spark, data_dir, "teams"),
                                 _lines(spark, data_dir))


# ---------------------------------------------------------------- history and profiles

def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the last scrape batch to the history of all earlier batches and store it."""
    lines = _lines(spark, data_dir)
    last = lines.agg(F.max("batch_file").alias("_last"))
    earlier = lines.join(last, F.col("batch_file") < F.col("_last"), "left_semi")
    latest = lines.join(last, F.col("batch_file") == F.col("_last"), "left_semi")
    stored = ingest.build_game_logs(spark, earlier)
    batch = cleaning.clean_game_logs(latest)[0]
    appended = ingest.append_batch(spark, stored, batch)
    return appended.select("player", "date", "pts", "team")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned game logs as headed CSV and return the rows read back."""
    out = job_dir(spark, "csv_export")
    logs = game_logs(spark, data_dir)
    sinks.write_csv(logs, out)
    return sinks.read_csv(spark, out, logs.schema).select("player", "date", "pts")


def latest_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's team and position in their newest game."""
    return profiles.latest_team(game_logs(spark, data_dir, TEAM_COLUMNS))


def _overridden_logs(spark: SparkSession, data_dir: str,
                     columns: list[str] | None = None) -> DataFrame:
    return profiles.position_override(game_logs(spark, data_dir, columns),
                                      read_table(spark, data_dir, "position_overrides"))


def position_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game logs with curated positions for the listed players."""
    return _overridden_logs(spark, data_dir, ["pos"]).select("player", "date", "pos")


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-player profile (latest team and position, 15-game means); the table is stored."""
    out = job_dir(spark, "profiles")
    profiles.player_profiles(_overridden_logs(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out).select("player", "team", "pos", "avg_pts", "avg_trb", "avg_p_r_a")


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes and plus-minus over each player's last 10 games."""
    return profiles.recent_form(game_logs(spark, data_dir, FORM_COLUMNS))


def consistency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation and cv per market, player and team over the last 20 games."""
    return consistency.consistency_stats(game_logs(spark, data_dir, CONSISTENCY_COLUMNS))


def most_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 400 most consistent player-team rows per market."""
    return consistency.most_consistent(consistency.consistency_stats(game_logs(spark, data_dir, CONSISTENCY_COLUMNS)))


def consistency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's 0-based rank in a market's consistency list."""
    return consistency.consistency_rank(
        consistency.most_consistent(consistency.consistency_stats(game_logs(spark, data_dir, CONSISTENCY_COLUMNS))))


# ---------------------------------------------------------------- odds

def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.odds_flatten(read_table(spark, data_dir, "odds_payloads"))


def odds_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quote row per bookmaker and outcome of every odds payload."""
    return _quotes(spark, data_dir).select(
        "payload_seq", "book_pos", "outcome_pos", "game_id", "market_key", "bookmaker",
        "description", "side", "point", "price")


def feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All quotes of all payloads in arrival order, duplicates kept, numbered from 1."""
    q = _quotes(spark, data_dir).select("payload_seq", "book_pos", "outcome_pos",
                                        "description", "price")
    return ordering.sequence_number(q, odds.QUOTE_KEY).select(
        "seq", "payload_seq", "description", "price")


def _coded_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.code_lookup(_quotes(spark, data_dir), read_table(spark, data_dir, "teams"))


def code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with the market as a stat column and team names as codes."""
    return _coded_quotes(spark, data_dir).select(
        "payload_seq", "book_pos", "outcome_pos", "market", "home_code", "away_code")


def name_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with alias spellings of player names replaced by the canonical one."""
    q = _quotes(spark, data_dir).withColumnRenamed("description", "player")
    return odds.name_alias(q, read_table(spark, data_dir, "name_aliases")).select(
        "payload_seq", "book_pos", "outcome_pos", "player")


def _pivoted(spark: SparkSession, data_dir: str) -> DataFrame:
    q = _coded_quotes(spark, data_dir).withColumnRenamed("description", "player")
    return odds.quote_pivot(odds.name_alias(q, read_table(spark, data_dir, "name_aliases")))


def quote_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One prop per bookmaker, market, game and player with its line and both prices."""
    return _pivoted(spark, data_dir).select(
        "bookmaker", "market", "game_id", "player", "line", "over", "under")


def prop_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line and price of each prop in arrival order, alternate lines kept apart."""
    quotes = feeds.odds_flatten(read_table(spark, data_dir, "odds_payloads"), ("fetched_at",))
    return odds.prop_line_history(quotes, read_table(spark, data_dir, "name_aliases"))


def best_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player line, the best current price of each side over all bookmakers, and the margin."""
    quotes = feeds.odds_flatten(read_table(spark, data_dir, "odds_payloads"), ("fetched_at",))
    return odds.best_offers(quotes, read_table(spark, data_dir, "name_aliases"))


def _matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.prop_matchup(_pivoted(spark, data_dir),
                             profiles.latest_team(game_logs(spark, data_dir, TEAM_COLUMNS)))


def prop_matchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Props with the player's team, opponent, home/away flag and a mismatch flag."""
    return _matchups(spark, data_dir).select(
        "bookmaker", "market", "game_id", "player", "team", "opp",
        F.col("hoa").cast("int").alias("hoa"), "team_mismatch")


def _props(spark: SparkSession, data_dir: str) -> DataFrame:
    return odds.prepare_props(_quotes(spark, data_dir), read_table(spark, data_dir, "teams"),
                              read_table(spark, data_dir, "name_aliases"),
                              profiles.latest_team(game_logs(spark, data_dir, TEAM_COLUMNS)))


def prepare_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Props from landed odds payloads; unparsable payloads are written to a quarantine table."""
    out = job_dir(spark, "prepare_props")
    feeds.odds_quarantine(read_table(spark, data_dir, "odds_payloads")).write.parquet(
        f"{out}/quarantine")
    _props(spark, data_dir).write.parquet(f"{out}/props")
    return spark.read.parquet(f"{out}/props")


def valid_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prop with the reason it cannot be used, NULL when usable."""
    return odds.valid_props(_props(spark, data_dir)).select(
        "bookmaker", "game_id", "player", "market", "reject_reason")


def keyed_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write props nested under their bookmaker as JSON documents and read them back."""
    out = job_dir(spark, "props_json")
    props = _props(spark, data_dir)
    sinks.write_keyed_json(props, "bookmaker", out, chunk=["game_id"])
    back = sinks.read_keyed_json(spark, out, "bookmaker", props.schema)
    return back.select("bookmaker", "game_id", "player", "market", "line")


QUOTE_COLUMNS = ["payload_seq", "book_pos", "outcome_pos", "bookmaker", "market_key", "game_id", "description", "name",
                 "home_team", "away_team", "point", "price"]


def quote_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all quotes as JSON documents nested by bookmaker and market, and read them back."""
    out = job_dir(spark, "quote_documents")
    quotes = odds.team_codes(_quotes(spark, data_dir), read_table(spark, data_dir, "teams")).drop("home_team", "away_team").withColumnsRenamed(
        {"side": "name", "home_code": "home_team", "away_code": "away_team"}).select(*QUOTE_COLUMNS)
    # A payload has few quotes, so a thousand payloads keep a document small, however often a game is polled.
    sinks.write_nested_json(quotes, ("bookmaker", "market_key"), out, odds.QUOTE_KEY, F.floor(F.col("payload_seq") / 1000))
    return sinks.read_nested_json(spark, out, ("bookmaker", "market_key"), quotes.schema)


def slate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game ids of the last slate day that start by its cutoff."""
    return feeds.slate_events(read_table(spark, data_dir, "game_events"))


# ---------------------------------------------------------------- injuries

def _injury_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "injury_reports")


def keyed_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each element of each injury payload as a flat row; writes the rejected payloads."""
    payloads = _injury_payloads(spark, data_dir)
    feeds.injury_quarantine(payloads).write.parquet(f"{job_dir(spark, 'keyed_json_scan')}/rejects")
    return feeds.injury_feed_scan(payloads).select(
        "payload_seq", "pos", "player", "team", "status")


def injury_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every injury payload flattened into player, team and status rows."""
    return feeds.injury_feed_scan(_injury_payloads(spark, data_dir))


def injury_report_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest injury report, one row per player; writes it nested by team and the quarantine."""
    out = job_dir(spark, "injuries")
    payloads = _injury_payloads(spark, data_dir)
    aliases = read_table(spark, data_dir, "name_aliases")
    feeds.injury_quarantine(payloads).write.parquet(f"{out}/quarantine")
    sinks.write_keyed_json(injuries.injuries_by_team(payloads, aliases)
                           .select("team", F.inline("entries")), "team", f"{out}/by_team")
    injuries.injury_report_load(payloads, aliases).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def injuries_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest report grouped by team, players in feed order."""
    return injuries.injuries_by_team(_injury_payloads(spark, data_dir),
                                     read_table(spark, data_dir, "name_aliases"))


def injury_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current injury status per player."""
    return injuries.injury_status(_injury_payloads(spark, data_dir),
                                  read_table(spark, data_dir, "name_aliases"))


def injury_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's injury status history, one row per spell."""
    return injuries.injury_timeline(_injury_payloads(spark, data_dir),
                                    read_table(spark, data_dir, "name_aliases"))


def absence_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player now out injured, every teammate's stats in games with and without them."""
    columns = ["team", "mp", *MARKETS]
    everyone = cleaning.clean_game_logs(_lines(spark, data_dir), keep_scoreless=True, columns=columns)[0]
    return absence.absence_effect(store(spark, game_logs(spark, data_dir, ["pos", *columns]), "game_logs"), everyone,
                                  injury_status(spark, data_dir))


# ---------------------------------------------------------------- screening

def hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prop, how many of the player's last 10 games reached the lowered line."""
    return consistency.hit_count(_props(spark, data_dir), game_logs(spark, data_dir, MARKETS))


def side_hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prop, how many of the last 10 games fell on the side that the player's mean favours."""
    return consistency.side_hit_count(_props(spark, data_dir), game_logs(spark, data_dir, MARKETS))


def eligible(spark: SparkSession, data_dir: str, logs: DataFrame | None = None,
             props: DataFrame | None = None) -> DataFrame:
    """Eligible props; `logs` and `props` may be passed in when already computed."""
    logs = logs if logs is not None else game_logs(spark, data_dir, CONSISTENCY_COLUMNS)
    props = props if props is not None else _props(spark, data_dir)
    aliases = read_table(spark, data_dir, "name_aliases")
    return consistency.eligible_props(
        consistency.hit_count(odds.valid_props(props), logs, keys=[*odds.PROP_KEY, "reject_reason"]),
        None,
        consistency.most_consistent(consistency.consistency_stats(logs)),
        injuries.injury_status(_injury_payloads(spark, data_dir), aliases),
        read_table(spark, data_dir, "banned_players"))


def eligible_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Props on consistent, healthy, allowed players who cleared the lowered line 7+ of 10 times."""
    return eligible(spark, data_dir)


# ---------------------------------------------------------------- game context

def _context_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Slate(spark, data_dir).logs


def distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (date, team, opp) game sides of the cleaned logs."""
    return context.distinct_games(game_logs(spark, data_dir, ["team", "opp"]))


def team_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (team, player) pairs of the cleaned logs."""
    return context.team_rosters(game_logs(spark, data_dir, ["team"]))


def _side_rosters(spark: SparkSession, logs: DataFrame) -> DataFrame:
    return context.side_rosters(logs, store(spark, context.roster_arrays(logs), "rosters"))


def roster_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rostered player of both teams of each game side, absentees at zero."""
    return context.roster_zero_fill(_side_rosters(spark, store(
        spark, game_logs(spark, data_dir, ["team", "opp", *context.ROSTER_STATS]), "roster_logs")))


def _game_stats(spark: SparkSession, logs: DataFrame) -> DataFrame:
    return store(spark, context.game_stat_maps(_side_rosters(spark, logs)), "game_stats")


def game_stat_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored game-stats table: player -> value maps per game side."""
    return _game_stats(spark, _context_logs(spark, data_dir)).select(
        "date", "team", "opp", "teammates_points", "opponents_blocks")


def roster_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """(player, date, team, opp) of every game side whose teammates map lists the player."""
    return context.roster_contains(_game_stats(spark, _context_logs(spark, data_dir)))


def position_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out position sums of teammates and opponents per player and game."""
    return Slate(spark, data_dir).totals.select(
        "player", "date", "teammates_points_G", "teammates_points_F", "opponents_blocks_C")


def map_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same position sums read from the stored per-game player maps."""
    s = Slate(spark, data_dir)
    return context.map_to_columns(_game_stats(spark, s.logs), s.logs, s.profiles).select(
        "player", "date", "teammates_points_G")


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per player, date and market with the market value as label."""
    return Slate(spark, data_dir).training().select(
        "player", "date", "market", "mp", "plus_minus", "label")


# ---------------------------------------------------------------- similar games

def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """ft_percent and bpm with NULLs filled by the player's mean, then 0."""
    logs = game_logs(spark, data_dir, ["ft_percent", "bpm"])
    return similarity.mean_impute(logs.select("player", "date", "ft_percent", "bpm"),
                                  ["ft_percent", "bpm"])


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """pts and mp imputed, then scaled to 0..1 within each player."""
    logs = game_logs(spark, data_dir, ["pts", "mp"]).select("player", "date", "pts", "mp")
    return similarity.minmax_scale(similarity.mean_impute(logs, ["pts", "mp"]), ["pts", "mp"])


def recency_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """exp(0.0025 * (days_since - the player's latest days_since)) per game row."""
    logs = game_logs(spark, data_dir, ["days_since"])
    latest = F.max("days_since").over(Window.partitionBy("player"))
    return logs.select("player", "date",
                       similarity.recency_weight(F.col("days_since"), latest).alias("weight"))


def sample_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 - exp(-0.01 * days_since) per game row."""
    return game_logs(spark, data_dir, ["days_since"]).select(
        "player", "date", similarity.sample_weight(F.col("days_since")).alias("weight"))


def _prop_requests(s: Slate) -> DataFrame:
    """Distinct (player, opp, stat) of every prop: the player's games against its opponent."""
    return s.props.select("player", "opp", F.col("market").alias("stat")).distinct()


def centroid_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each of the player's games to the centroid of their games against the
    prop's opponent, per prop request."""
    s = Slate(spark, data_dir)
    return similarity.centroid_distance(s.logs, _prop_requests(s), feats=s.similarity_features)


def nearest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 games nearest to each prop request's centroid."""
    s = Slate(spark, data_dir)
    return similarity.nearest_games(similarity.centroid_distance(
        s.logs, _prop_requests(s), feats=s.similarity_features, k=10), 10)


def similar_game_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean target of the 10 most similar games per prop request; NULL if never met."""
    s = Slate(spark, data_dir)
    return similarity.similar_game_forecast(s.logs, _prop_requests(s),
                                            feats=s.similarity_features)


# ---------------------------------------------------------------- serving context

def matchup_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast requests for both rosters of every prop matchup."""
    s = Slate(spark, data_dir)
    return s.roster_requests(s.props)


def injury_adjusted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster forecasts of every prop matchup with profile fallback and injuries applied."""
    s = Slate(spark, data_dir)
    return s.adjusted(s.props)


def position_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prop matchup, mean adjusted forecasts by position for the nine fields."""
    s = Slate(spark, data_dir)
    return s.position_means(s.props)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per prop (player, market, game)."""
    s = Slate(spark, data_dir)
    return s.serving(s.props)


def player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game rows of players with props against one of their prop opponents."""
    s = Slate(spark, data_dir)
    pairs = s.props.select("player", "opp").distinct()
    return s.logs.join(pairs, ["player", "opp"], "left_semi").select("player", "date", "opp", "pts")


def top_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prop, the top 8 teammates and top 8 opponents by mean minutes."""
    s = Slate(spark, data_dir)
    props = s.props.select("player", "game_id", "team", "opp").distinct()
    return rotation.top_rotation(props, s.logs, profiles.latest_team(s.overridden_logs))


# ---------------------------------------------------------------- models

def _split_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.holdout_split(Slate(spark, data_dir).training())


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of each (player, market)'s training rows."""
    return _split_training(spark, data_dir).select("player", "date", "market", "is_test")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """mp z-scored per (player, market) with the training rows' mean and population sd."""
    return forecast.standard_scale(_split_training(spark, data_dir), ["mp"]).select(
        "player", "date", "market", "mp_z")


def one_hot_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent one-hot over each (player, market)'s sorted training opponents."""
    return forecast.one_hot_opponent(_split_training(spark, data_dir)).select(
        "player", "date", "market", "opp_vec")


def holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of the boosted model's held-out predictions per (player, market)."""
    return forecast.holdout_error(Slate(spark, data_dir).predictions("boosted"))


GAME_FORECAST = ["game_id", "player", "market", "predicted", "error"]


def _forecasts(spark: SparkSession, data_dir: str, learner: str, s: Slate | None = None,
               **params) -> DataFrame:
    """Per (player, market, game_id) forecasts of a learner, with its error convention."""
    s = s or Slate(spark, data_dir)
    if learner == "boosted":
        return forecast.forecasts(s.predictions("boosted"), "rmse")
    if learner == "forest":
        return forecast.forecasts(s.predictions("forest"), "mae")
    if learner == "weighted_boosted":
        f = forecast.forecasts(s.predictions("weighted_boosted", weight=True), "rmse")
        return f.withColumns({"predicted": F.round("predicted", 1),
                              "error": F.ceil("error").cast("double")})
    if learner == "mlp":
        f = forecast.forecasts(s.predictions("mlp", params, features=forecast.FEATURES + ["hoa"]),
                               "rmse")
        return f.withColumns({"predicted": forecast.round_half(F.col("predicted")),
                              "error": forecast.round_half(F.col("error"))})
    raise ValueError(f"unknown learner {learner}")


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree forecast and holdout RMSE for every eligible game, player and market."""
    return _forecasts(spark, data_dir, "boosted").select(*GAME_FORECAST)


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest forecast and holdout MAE for every eligible game, player and market."""
    return _forecasts(spark, data_dir, "forest").select(*GAME_FORECAST)


def weighted_boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-weighted boosted forecast (1 dp) and ceil of its holdout RMSE."""
    return _forecasts(spark, data_dir, "weighted_boosted").select(*GAME_FORECAST)


def mlp_forecast(spark: SparkSession, data_dir: str, epochs: int = 10_000) -> DataFrame:
    """Neural-network forecast and holdout RMSE, both to the nearest 0.5."""
    return _forecasts(spark, data_dir, "mlp", epochs=epochs).select(*GAME_FORECAST)


def pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted model per market over all players, with its error beside that of the player's own model."""
    s = Slate(spark, data_dir)
    teams = sorted(r.team_code for r in s.table("teams").select("team_code").collect())
    rows = store(spark, pooled.pooled_rows(s.training(), s.serving_rows, teams), "pooled_rows")
    return pooled.pooled_forecast(pooled.pooled_fit(rows), _forecasts(spark, data_dir, "boosted", s))


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest and boosted forecasts of each eligible prop combined by which clears its margin."""
    s = Slate(spark, data_dir)
    keys = ["game_id", "player", "market"]
    lines = s.eligible.select("bookmaker", *keys, "line")
    error = F.col("error") * F.when(F.col("market") == "tpm", 0.8).otherwise(1.0)
    forest, boosted = (_forecasts(spark, data_dir, learner, s).withColumn("error", error).join(lines, keys)
                       for learner in ("forest", "boosted"))
    return picks.ensemble_vote(forest, boosted, ["bookmaker", *keys]).select(
        "bookmaker", *keys, "line", "predicted", "error")


# ---------------------------------------------------------------- picks

PICK_COLUMNS = ["bookmaker", "game_id", "player", "market", "line", "predicted", "error",
                "score", "rank", "odds", "last_ten"]


def _scored(s: Slate, learner: str = "boosted") -> DataFrame:
    """Eligible props with their forecast and the slate day of their game."""
    f = _forecasts(s.spark, s.data_dir, learner, s)
    days = s.table("game_events").select(
        F.col("event_id").alias("game_id"), feeds.game_day(F.col("commence_time")).alias("game_day"))
    return s.eligible.join(f, ["player", "market", "game_id"]).join(days, "game_id", "left")


def edge_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible props whose boosted forecast clears the line, with their edge score."""
    return picks.edge_score(_scored(Slate(spark, data_dir))).select(
        "bookmaker", "game_id", "player", "market", "score")


def _daily_picks(s: Slate) -> DataFrame:
    return picks.pick_record(picks.edge_score(_scored(s)))


def daily_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored picks of all props; written as JSON per bookmaker, with both reports."""
    s = Slate(spark, data_dir)
    stored = store(spark, _daily_picks(s), "picks")
    out = job_dir(spark, "pick_reports")
    sinks.write_keyed_json(stored.select("bookmaker", "player", "game", "market", "line", "bet",
                                         "odds", "last_ten_val", "last_ten", "game_id"),
                           "bookmaker", f"{out}/json", chunk=["game_id"])
    reports.write_reports(stored, out)
    return stored.select(*PICK_COLUMNS)


def pick_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks of every past game day, chosen with what was known before it, and how each bet ended."""
    s = PastSlates(spark, data_dir)
    names = {c: plain(c) for c in ("player", "team", "opp")}
    keys = ["bookmaker", "game_id", "player", "market"]
    chosen = store(spark, _daily_picks(s).withColumns(names), "past_picks")
    everyone = cleaning.clean_game_logs(_lines(spark, data_dir), keep_scoreless=True, columns=MARKETS)[0]
    props = chosen.select(*keys, "team", "opp", "line", "over", "under")
    ended = settlement.prop_outcomes(props, read_table(spark, data_dir, "game_events"), everyone)
    return chosen.join(ended.select(*keys, "actual", "result", F.col("over_profit").alias("profit")), keys).select(
        *keys, "game_day", "line", "predicted", "error", "score", "odds", "actual", "result", "profit")


def pick_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published record of every pick: game label, nested bet, odds of its side, 'n/10'."""
    return _daily_picks(Slate(spark, data_dir)).select(
        "bookmaker", "game_id", "player", "market", "game", "line", "bet", "odds",
        "last_ten_val", "last_ten")


def best_pick_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-scoring pick per bookmaker and player."""
    return picks.best_pick_per_player(_daily_picks(Slate(spark, data_dir))).select(
        "bookmaker", "player", "market", "score")


def _of_day(stored_picks: DataFrame, game_day: str | None) -> DataFrame:
    """The picks of one game day, or all of them."""
    return stored_picks if game_day is None else stored_picks.filter(F.col("game_day") == F.lit(game_day).cast("date"))


def pick_table_report(spark: SparkSession, data_dir: str, bookmaker: str | None = None,
                      game_day: str | None = None) -> DataFrame:
    """One bookmaker's picks, of all game days or one, as the nine-column table, written as CSV."""
    stored = store(spark, _daily_picks(Slate(spark, data_dir)), "picks")
    book = bookmaker or reports.first_bookmaker(stored)
    table = picks.pick_table(_of_day(stored, game_day), book)
    out = job_dir(spark, "pick_table")
    sinks.write_csv(table, out)
    return table.select("Player", "Market", "Predicted", "Buffer", "Line")


def pick_text_report(spark: SparkSession, data_dir: str, bookmaker: str | None = None,
                      game_day: str | None = None) -> DataFrame:
    """One bookmaker's picks, of all game days or one, as text lines, written as a text file."""
    stored = store(spark, _daily_picks(Slate(spark, data_dir)), "picks")
    book = bookmaker or reports.first_bookmaker(stored)
    lines = picks.pick_text(_of_day(stored, game_day), book)
    out = job_dir(spark, "pick_text")
    lines.select("text").write.text(out)
    return lines.select(F.lit(book).alias("bookmaker"), "game_id", "player", "market", "text")


# ---------------------------------------------------------------- live settlement

def _live_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_box_payloads")


def boxscore_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per athlete of every live box-score snapshot."""
    return feeds.boxscore_flatten(_live_payloads(spark, data_dir)).select(
        "payload_seq", "team_pos", "athlete_pos", "team", "player", "stats")


def game_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game day (label forms) and slate cutoff of every live snapshot."""
    return settlement.snapshot_days(_live_payloads(spark, data_dir),
                                    read_table(spark, data_dir, "game_events"))


def label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled live stats of every athlete row, with threes made and the four sums."""
    athletes = feeds.boxscore_flatten(_live_payloads(spark, data_dir))
    return settlement.label_stats(athletes).select(
        "payload_seq", "team_pos", "athlete_pos", "stats", "tpm")


def settle_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual stat text of each sheet row from the newest snapshot of its game day."""
    events = read_table(spark, data_dir, "game_events")
    athletes = settlement.label_stats(feeds.boxscore_flatten(_live_payloads(spark, data_dir)))
    chosen = settlement.newest_stats(settlement.with_game_day(athletes, events))
    return settlement.settle_sheet(read_table(spark, data_dir, "pick_sheet"), chosen).select(
        "sheet_row", "actual")


def prop_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable prop settled against the game logs, with the profit of a unit bet on each side."""
    logs = cleaning.clean_game_logs(_lines(spark, data_dir), keep_scoreless=True, columns=MARKETS)[0]
    return settlement.prop_outcomes(_props(spark, data_dir), read_table(spark, data_dir, "game_events"), logs)


def _all_games(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The game-log history with the games in which a player made no field goal."""
    return cleaning.clean_game_logs(_lines(spark, data_dir), keep_scoreless=True, columns=columns)[0]


def _closing_offers(spark: SparkSession, data_dir: str, key: list[str]) -> DataFrame:
    quotes = feeds.odds_flatten(read_table(spark, data_dir, "odds_payloads"), ("fetched_at",))
    return closing.closing_offers(quotes, read_table(spark, data_dir, "name_aliases"),
                                  read_table(spark, data_dir, "game_events"), key)


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pick of the sheet beside the last line that its bookmaker offered before tip-off."""
    return closing.closing_line_value(read_table(spark, data_dir, "pick_sheet"), _closing_offers(spark, data_dir, closing.DAY_KEY),
                                      read_table(spark, data_dir, "name_aliases"))


def bookmaker_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bookmaker and market, the chance of the over by closing prices and how often it came in."""
    return closing.bookmaker_accuracy(_closing_offers(spark, data_dir, closing.GAME_KEY), _all_games(spark, data_dir, MARKETS))


def defense_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each team allows opposing guards, forwards and centres in every market, and the league's mean."""
    players = profiles.latest_team(_overridden_logs(spark, data_dir, TEAM_COLUMNS))
    return defense.defense_by_position(_all_games(spark, data_dir, ["opp", *MARKETS]), players)


def box_score_reconcile(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Final live box scores against the game logs, stat by stat, to find wrong values and missing games."""
    payloads = _live_payloads(spark, data_dir)
    return reconcile.box_score_reconcile(
        settlement.label_stats(feeds.boxscore_flatten(payloads)), read_table(spark, data_dir, "game_events"),
        read_table(spark, data_dir, "teams"), read_table(spark, data_dir, "name_aliases"),
        _all_games(spark, data_dir, ["team", "opp", *reconcile.STATS]), _as_of(spark, payloads, as_of))


def _as_of(spark: SparkSession, payloads: DataFrame, as_of: str | None) -> DataFrame:
    """One row with the time `as_of`, by default that of the newest live snapshot."""
    return payloads.agg(F.max("fetched_at").alias("as_of")) if as_of is None else spark.range(1).select(
        F.lit(as_of).cast("timestamp_ntz").alias("as_of"))


def settled_pick_grades(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Win, loss or push of every sheet pick, as a bet on over, once its game day is final."""
    payloads = _live_payloads(spark, data_dir)
    now = _as_of(spark, payloads, as_of)
    sheet = read_table(spark, data_dir, "pick_sheet").select("sheet_row", "line")
    settled = settlement.settle_sheet(
        read_table(spark, data_dir, "pick_sheet"), settlement.newest_stats(settlement.with_game_day(
            settlement.label_stats(feeds.boxscore_flatten(payloads)), read_table(spark, data_dir, "game_events"))))
    return settlement.grade_picks(settled.join(sheet, "sheet_row"), now)


def live_settlement(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the landed live snapshots and settle every sheet row; the result is stored."""
    out = job_dir(spark, "live_settlement")
    return live.run_live_settlement(
        spark, f"{data_dir.rstrip('/')}/live_box_payloads.parquet",
        read_table(spark, data_dir, "game_events"), read_table(spark, data_dir, "pick_sheet"),
        f"{out}/newest", f"{out}/checkpoint", files_per_batch)


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data row of each stored page's first stats table as a raw game-log line."""
    return pages.stats_page_rows(read_table(spark, data_dir, "stats_pages"))


def stats_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw game-log rows extracted from the stored stats pages; their cleaned logs are stored."""
    page_table = read_table(spark, data_dir, "stats_pages")
    rows = store(spark, pages.stats_page_rows(page_table), "page_rows")
    ingest.build_game_logs(spark, pages.page_lines(rows, page_table))
    return rows.select("page_id", "row_pos", "player", "game_date", "pts")
