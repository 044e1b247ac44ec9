"""Stored tables come back unchanged, whatever their texts hold. Odd texts are made up."""

from __future__ import annotations
from courtline.sources import feeds

ODD = ["", None, " padded\t", 'a "quoted" text', "two\nlines", "comma, semi;", "back\\slash", "é"]


def test_an_odd_price_costs_only_itself(spark):
    def outcome(price, point):
        return f'{{"name": "Over", "description": "A", "price": {price}, "point": {point}}}'

    body = ('{"bookmakers": [{"title": "B", "markets": [{"outcomes": ['
            + ", ".join([outcome("1.91", "4.5"), outcome('"-120"', '"x"'), outcome("-110", "5")]) + "]}]}]}")
    rows = spark.createDataFrame([(1, "g", "m", body)], "payload_seq long, game_id string, market_key string, body string")
    assert [(r.price, r.point) for r in feeds.odds_flatten(rows).orderBy("outcome_pos").collect()] == [(None, 4.5), (-120, None), (-110, 5.0)]
