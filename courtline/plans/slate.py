"""The pick plan: from landed tables to screened props, serving rows and forecasts.

The stages are built once and shared: the cleaned game logs and the player
profiles are written to the shared folder and read back, so every later
stage starts from stored files instead of re-cleaning the raw lines. The
screen runs before any model work (survivors limit the training keys and
the matchups whose rosters are forecast), so the number of history scans
does not grow with the number of props.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators import (
    cleaning, consistency, context, forecast, injuries, matchups, odds, profiles, similarity,
)
from courtline.schemas import MARKETS, PROFILE_STATS, SIMILARITY_COLUMNS
from courtline.sources import feeds
from courtline.sources.tables import read_table, store

HISTORY = list(dict.fromkeys(["team", "opp", "pos", "hoa", "mp", "plus_minus", "days_since", "pts", "trb", "ast", "tpm", "blk", "tov",
                              *MARKETS, *PROFILE_STATS, *SIMILARITY_COLUMNS]))
"""Game-log columns that the stages read."""


@dataclass
class Slate:
    """Lazily built, shared stages of the pick plan over the tables in `data_dir`."""
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def logs(self) -> DataFrame:
        """Cleaned game logs, stored."""
        return store(self.spark, cleaning.clean_game_logs(self.table("box_score_lines"), columns=HISTORY)[0],
                     "game_logs")

    @cached_property
    def overridden_logs(self) -> DataFrame:
        return profiles.position_override(self.logs, self.table("position_overrides"))

    @cached_property
    def profiles(self) -> DataFrame:
        """Player profiles after position overrides, stored."""
        return store(self.spark, profiles.player_profiles(self.overridden_logs), "profiles")

    @cached_property
    def similarity_features(self) -> DataFrame:
        """Imputed, scaled, recency-weighted similarity columns per game.

        They go straight into the search for similar games: stored, they would be
        twice as wide as the logs and be shuffled once more.
        """
        return similarity.weighted_features(self.logs)

    @cached_property
    def teams_of_players(self) -> DataFrame:
        return profiles.latest_team(self.logs)

    @cached_property
    def quotes(self) -> DataFrame:
        return feeds.odds_flatten(self.table("odds_payloads"))

    @cached_property
    def props(self) -> DataFrame:
        """Props resolved to team and opponent, stored."""
        return store(self.spark, odds.prepare_props(
            self.quotes, self.table("teams"), self.table("name_aliases"),
            self.teams_of_players), "props")

    @cached_property
    def status(self) -> DataFrame:
        return injuries.injury_status(self.table("injury_reports"), self.table("name_aliases"))

    @cached_property
    def hits(self) -> DataFrame:
        return consistency.hit_count(self.props, self.logs)

    @cached_property
    def consistent(self) -> DataFrame:
        return consistency.most_consistent(consistency.consistency_stats(self.logs))

    @cached_property
    def eligible(self) -> DataFrame:
        """Eligible props with their prop fields, hits and rank, stored."""
        keys = ["bookmaker", "game_id", "player", "market"]
        e = consistency.eligible_props(odds.valid_props(self.props), self.hits, self.consistent,
                                       self.status, self.table("banned_players"))
        return store(self.spark, e.join(self.props, keys), "eligible")

    # ------------------------------------------------------------ serving context

    def matchups(self, props: DataFrame | None = None) -> DataFrame:
        p = self.eligible if props is None else props
        return p.select("team", "opp").distinct()

    def roster_requests(self, props: DataFrame | None = None) -> DataFrame:
        return matchups.matchup_rosters(self.matchups(props), self.teams_of_players)

    def adjusted(self, props: DataFrame | None = None) -> DataFrame:
        req = self.roster_requests(props)
        sim = similarity.similar_game_forecast(
            self.logs, req.select("player", F.col("versus").alias("opp"), "stat"),
            feats=self.similarity_features)
        return matchups.injury_adjusted_forecast(req, sim, self.profiles, self.status)

    def position_means(self, props: DataFrame | None = None) -> DataFrame:
        return matchups.position_means(self.adjusted(props), self.profiles)

    def serving(self, props: DataFrame | None = None) -> DataFrame:
        """One serving row per (player, market, game_id) of the props."""
        p = self.eligible if props is None else props
        rows = p.select("player", "market", "game_id", "team", "opp", "hoa").distinct()
        return matchups.serving_features(rows, self.position_means(p),
                                         profiles.recent_form(self.logs))

    @cached_property
    def serving_rows(self) -> DataFrame:
        """Serving rows of the eligible props, stored for all learners."""
        return store(self.spark, self.serving(), "serving_rows")

    # ------------------------------------------------------------ training

    @cached_property
    def team_sums(self) -> DataFrame:
        """Position sums of every team and date, stored."""
        return store(self.spark, context.team_sums(self.logs, self.profiles), "team_sums")

    @cached_property
    def totals(self) -> DataFrame:
        return context.position_totals(self.logs, self.profiles, sums=self.team_sums)

    def training(self, keys: DataFrame | None = None) -> DataFrame:
        """Training rows of all players or of `keys`; other players' games then only count in the position sums."""
        if keys is None:
            return context.training_table(self.logs, self.totals, MARKETS)
        # Stored, so that Spark knows how few they are.
        players = store(self.spark, keys.select("player").distinct(), "modelled_players")
        totals = context.position_totals(self.logs, self.profiles, sums=self.team_sums, players=players)
        return context.training_table(self.logs.join(players, "player", "left_semi"), totals, MARKETS, keys)

    def model_keys(self) -> DataFrame:
        return self.eligible.select("player", "market").distinct()

    def predictions(self, learner: str, params: dict | None = None,
                    weight: bool = False, features=None) -> DataFrame:
        """Grouped-fit predictions for the eligible keys: held-out and serving rows, stored."""
        features = features or forecast.FEATURES
        train = self.training(self.model_keys())
        if weight:
            # Days count from the eve of the key's first game, so every row has a positive weight.
            first = F.min("days_since").over(Window.partitionBy("player", "market"))
            train = train.withColumn("_w", similarity.sample_weight(F.col("days_since") - first + 1))
        rows = forecast.model_rows(train, self.serving_rows, features,
                                   weight="_w" if weight else None, scale_on_all=learner == "mlp")
        return store(self.spark, forecast.grouped_fit(rows, learner, params), f"fit_{learner}")
