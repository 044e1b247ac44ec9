"""Column names, market lists and other fixed vocabulary of the game-log domain.

A *market* is a statistic that bookmakers quote over/under lines on. Four are
single box-score columns; four are sums of them.
"""

from __future__ import annotations

# Header of the stats site's game-log CSV export, in file order.
SITE_HEADER = [
    "Rk", "Player", "Date", "Age", "Team", "HOA", "Opp", "Result", "GS", "MP",
    "FG", "FGA", "FG%", "2P", "2PA", "2P%", "3P", "3PA", "3P%", "FT", "FTA",
    "FT%", "TS%", "ORB", "DRB", "TRB", "AST", "STL", "BLK", "TOV", "PF", "PTS",
    "GmSc", "BPM", "+/-", "Pos.", "Player-additional",
]

# Working names of the same 37 columns, in the same order.
RAW_COLUMNS = [
    "rk", "player", "game_date", "age", "team", "hoa", "opp", "result", "gs", "mp",
    "fg", "fga", "fg_percent", "twop", "twopa", "twop_percent", "tpm", "threepa",
    "threep_percent", "ft", "fta", "ft_percent", "ts_percent", "orb", "drb", "trb",
    "ast", "stl", "blk", "tov", "pf", "pts", "gmsc", "bpm", "plus_minus", "pos",
    "player_additional",
]

# Typed staging schema: integer counts, shooting rates and one-decimal ratings.
INT_COLUMNS = [
    "mp", "fg", "fga", "twop", "twopa", "tpm", "threepa", "ft", "fta", "orb", "drb",
    "trb", "ast", "stl", "blk", "tov", "pf", "pts",
]
RATE_COLUMNS = ["fg_percent", "twop_percent", "threep_percent", "ft_percent", "ts_percent"]
RATING_COLUMNS = ["gmsc", "bpm", "plus_minus"]
RATE_TYPE = "decimal(5,3)"
RATING_TYPE = "decimal(5,1)"

# Texts that the scraper writes for a missing value.
MISSING_TOKENS = ["", "None", "N/A", "--"]

# Legacy team codes still used by the stats site, and their current codes.
LEGACY_TEAM_CODES = [("CHO", "CHA"), ("PHO", "PHX"), ("BRK", "BKN")]

# Day zero of the days_since feature.
SEASON_EPOCH = "2023-10-24"

# The eight markets: single stats, then sums (parts listed).
MARKET_PARTS = {
    "pts": ["pts"],
    "trb": ["trb"],
    "ast": ["ast"],
    "tpm": ["tpm"],
    "p_r": ["pts", "trb"],
    "p_a": ["pts", "ast"],
    "a_r": ["ast", "trb"],
    "p_r_a": ["pts", "trb", "ast"],
}
MARKETS = list(MARKET_PARTS)
SUM_MARKETS = ["p_r", "p_a", "a_r", "p_r_a"]

# Odds feed market keys and the stat column each one quotes.
FEED_MARKETS = {
    "player_points": "pts",
    "player_rebounds": "trb",
    "player_assists": "ast",
    "player_threes": "tpm",
    "player_points_rebounds": "p_r",
    "player_points_assists": "p_a",
    "player_rebounds_assists": "a_r",
    "player_points_rebounds_assists": "p_r_a",
}

# Short labels of markets in text reports; other markets are upper-cased.
MARKET_LABELS = {
    "pts": "PTS",
    "trb": "REB",
    "ast": "AST",
    "p_r": "P+R",
    "p_a": "P+A",
    "p_r_a": "P+R+A",
    "a_r": "A+R",
}

# Names of the 14 positional stats in a live box-score athlete row.
LIVE_STAT_LABELS = [
    "Minutes", "Field Goals", "Three-Point Field Goals", "Free Throws",
    "Offensive Rebounds", "Defensive Rebounds", "trb", "ast", "Steals", "Blocks",
    "Turnovers", "Personal Fouls", "Plus-Minus", "pts",
]

POSITIONS = ["G", "F", "C"]

# Stats aggregated per game side into player -> value maps, and their sources.
GAME_MAP_METRICS = {
    "points": ["pts"],
    "rebounds": ["trb"],
    "assists": ["ast"],
    "tpm": ["tpm"],
    "pr": ["pts", "trb"],
    "pa": ["pts", "ast"],
    "ar": ["ast", "trb"],
    "pra": ["pts", "trb", "ast"],
    "blocks": ["blk"],
    "turnovers": ["tov"],
}

# Position features of the forecasting model: (side, metric, source stat).
POSITION_FIELDS = [
    ("teammates", "points", "pts"),
    ("teammates", "rebounds", "trb"),
    ("teammates", "assists", "ast"),
    ("teammates", "turnovers", "tov"),
    ("opponents", "points", "pts"),
    ("opponents", "rebounds", "trb"),
    ("opponents", "assists", "ast"),
    ("opponents", "turnovers", "tov"),
    ("opponents", "blocks", "blk"),
]

# Stats averaged into player profiles.
PROFILE_STATS = ["pts", "trb", "ast", "tpm", "stl", "blk", "tov", "p_r", "p_a", "a_r", "p_r_a"]

# The 23 columns of the similar-game search.
SIMILARITY_COLUMNS = [
    "mp", "fg", "fga", "fg_percent", "twop", "twop_percent", "tpm", "ft", "ft_percent",
    "ts_percent", "trb", "ast", "stl", "blk", "tov", "pf", "gmsc", "pts", "hoa",
    "p_r", "p_a", "a_r", "p_r_a",
]

# How much a prop's line is lowered before counting recent hits.
LINE_DROP = {"tpm": 0.4, "pts": 1.0, "trb": 1.0, "ast": 1.0, "a_r": 1.0}
LINE_DROP_DEFAULT = 2.0
