"""Find passages of benchmark items in documents through a positional inverted index.

A benchmark item is cut into phrases of consecutive words. A phrase is looked up by its
rarest terms: their postings (document, position) are stored, moved by each term's offset
in the phrase and intersected, so common words are never joined. A document that holds the
rare terms at the right places is then compared word by word. Everything is a DataFrame
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from courtline.sources.tables import store

PHRASE_WORDS = 10
SLOP = 8
"""For proximity matches, about how many words the rare terms may be out of place."""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    low = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.filter(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _tokens(docs: DataFrame) -> DataFrame:
    words = docs.select(*_key(), words_of(F.col("text")).alias("words"))
    return words.select("doc_id", "text_hash", F.posexplode("words").alias("position", "term"))


def _key() -> list[Column]:
    """What tells documents apart, even where a doc_id repeats with another text."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def phrases_of(items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """Every run of `size` words of every item: item_id, phrase (its hash), terms.

    An item with fewer words, but not none, is one phrase.
    """
    said = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))),
                       lambda i: F.slice("words", i, size))
    return said.select("item_id", F.explode(runs).alias("terms")).select("item_id", F.xxhash64("terms").alias("phrase"), "terms")


def rare_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The two terms of each phrase that the documents have least: phrase, rank (0 or 1), offset, term.

    Phrases with a term that no document has are left out; a phrase of one word has it twice.
    """
    terms = phrases.select("phrase", "terms").dropDuplicates(["phrase"]).select(
        "phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    counts = _tokens(docs).join(terms.select("term").distinct(), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    ranked = terms.join(counts, "term").groupBy("phrase", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("found")).where(F.size("found") == F.col("size"))
    two = F.slice(F.concat("found", "found"), 1, 2)
    return ranked.select("phrase", F.posexplode(two).alias("rank", "t")).select("phrase", "rank", "t.offset", "t.term")


def intersect_postings(postings: DataFrame, rare: DataFrame) -> DataFrame:
    """Where both rare terms of a phrase stand close together, after moving each by its offset.

    Gives doc_id, text_hash, phrase and `starts`: where the terms agree exactly on the
    phrase's start, which is empty for mere proximity matches. Positions fall into cells of
    `SLOP` words and the rarest term also visits the neighbouring cells, so the work
    grows with the postings even where two words fill a document.
    """
    moved = postings.join(rare, "term").withColumn("start", F.col("position") - F.col("offset"))
    cell = F.floor(F.col("start") / SLOP).cast("int")
    cells = moved.select("doc_id", "text_hash", "phrase", "rank", "start", F.explode(
        F.when(F.col("rank") == 0, F.array(cell - 1, cell, cell + 1)).otherwise(F.array(cell))).alias("cell"))

    def starts(rank: int) -> Column:
        return F.collect_set(F.when(F.col("rank") == rank, F.col("start")))

    met = cells.groupBy("doc_id", "text_hash", "phrase", "cell").agg(starts(0).alias("a"), starts(1).alias("b"))
    return met.where((F.size("a") > 0) & (F.size("b") > 0)).select(
        "doc_id", "text_hash", "phrase", F.filter(F.array_intersect("a", "b"), lambda x: x >= 0).alias("starts"))


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document, how much of it is benchmark text and of which items.

    Gives doc_id, text_hash, n_words, n_hit (words inside any phrase), n_items, item_ids (sorted as
    text) and n_near (phrases whose rare terms stand close together, exact ones included).
    NULL and empty texts have no words and no hits; items without words match nothing.
    Repeated rows get equal results. Other columns are ignored.
    """
    spark = docs.sparkSession
    phrases = phrases_of(items)
    rare = store(spark, rare_terms(docs, phrases), "rare_terms")
    postings = store(spark, _tokens(docs).join(rare.select("term").distinct(), "term"), "postings")
    key = ["doc_id", "text_hash"]
    met = intersect_postings(postings, rare)
    sizes = phrases.select("phrase", F.size("terms").alias("size")).distinct()
    found = met.join(sizes, "phrase").groupBy(*key).agg(
        F.count_distinct("phrase").alias("n_near"),
        F.collect_list(F.when(F.size("starts") > 0, F.struct("starts", "size", "phrase"))).alias("candidates"),
    ).withColumnsRenamed({c: f"_{c}" for c in key})

    same = [docs["doc_id"].eqNullSafe(found["_doc_id"]), F.xxhash64(docs["text"]) == found["_text_hash"]]
    texts = docs.select("doc_id", "text").join(found, same, "left").select(
        *_key(), words_of(F.col("text")).alias("words"), "candidates", "n_near")
    places_of = F.flatten(F.transform("candidates", lambda c: F.transform(
        c.starts, lambda x: F.struct(x.alias("start"), c["size"].alias("size"), c.phrase.alias("phrase")))))
    exact = F.filter(places_of, lambda c: F.xxhash64(F.slice("words", c.start + 1, c["size"])) == c.phrase)
    places = F.array_distinct(F.flatten(F.transform("exact", lambda c: F.sequence(c.start, c.start + c["size"] - 1))))
    counted = store(spark, texts.select(
        *key, F.greatest(F.size("words"), F.lit(0)).cast("long").alias("n_words"), exact.alias("exact"), "n_near").select(
        *key, "n_words", F.coalesce(F.size(places), F.lit(0)).cast("long").alias("n_hit"),
        F.array_distinct("exact.phrase").alias("phrases"), F.coalesce("n_near", F.lit(0)).alias("n_near")), "benchmark_hits")
    named = (counted.where("n_hit > 0").select(*key, F.explode("phrases").alias("phrase"))
             .join(phrases.select("phrase", "item_id").distinct(), "phrase").groupBy(*key)
             .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
             .withColumnsRenamed({c: f"_{c}" for c in key}))
    items_of = F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.join(named, [counted[c].eqNullSafe(named[f"_{c}"]) for c in key], "left").select(
        "doc_id", "text_hash", "n_words", "n_hit", F.size(items_of).cast("long").alias("n_items"),
        items_of.alias("item_ids"), "n_near")


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document, how many words are benchmark text, and a digest of the items they come from."""
    return find_benchmark_passages(docs, items).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any benchmark phrase, with their own columns."""
    hit = find_benchmark_passages(docs, items).where("n_hit > 0").select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_text")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_doc"]) & (F.xxhash64(docs["text"]) == hit["_text"]), "left_anti")
