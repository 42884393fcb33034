"""Find benchmark phrases in training texts with a positional inverted index.

Every run of `length` words of a benchmark item is a phrase.  How often its words occur in the
training texts decides which two of them it is looked up by: the rarest.  Their postings
(word, document, place) are stored; shifting each list by the word's offset in the phrase and
intersecting the two leaves the few places where the phrase can stand, and the texts there decide.
A word that no training text holds rules its phrases out before any list is read.

A document holds a phrase nearly if each word lies within `slack` words of where it would stand,
counted from the place of the phrase's rarest word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fareline.llm.tables import keep, left_join, likely_in

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def folded_words(text: str) -> Column:
    """Words of digits, letters and all characters beyond ASCII, with A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), "")


def item_phrases(items: DataFrame, length: int) -> DataFrame:
    """item_id and phrase (words joined by a blank) of every window; a shorter item is one phrase."""
    own = items.select("item_id", folded_words("text").alias("_words")).filter(F.size("_words") > 0)
    last = F.greatest(F.size("_words") - length, F.lit(0))
    windows = own.select("item_id", "_words", F.explode(F.sequence(F.lit(0), last)).alias("_at"))
    return windows.select("item_id", F.array_join(F.slice("_words", F.col("_at") + 1, length), " ").alias("phrase")).distinct()


def _postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """term, doc_id and place of every word of the texts that is in `terms`."""
    # As a table of known size the terms are broadcast if they are few, before any text is shuffled.
    return documents.select("doc_id", F.posexplode(folded_words("text")).alias("place", "term")).join(keep(terms.distinct()), "term")


def _lookups(phrases: DataFrame, documents: DataFrame) -> DataFrame:
    """Each phrase that can occur, with the offsets of its rarest word and of the next."""
    terms = keep(phrases.select("phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "term")))
    # All words are counted, because a frequent one then reaches the join as one row of each task.
    counts = documents.select(F.explode(folded_words("text")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rated = terms.join(counts, "term", "left").groupBy("phrase").agg(
        F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("_by_rarity"), F.bool_and(F.col("n").isNotNull()).alias("_known"))
    return rated.filter("_known").select(
        "phrase", F.element_at("_by_rarity", 1).alias("rarest"),
        F.element_at("_by_rarity", F.least(F.size("_by_rarity"), F.lit(2))).alias("next"))


def _places(lookups: DataFrame, documents: DataFrame, slack: int) -> DataFrame:
    """doc_id, phrase and start wherever the phrase's two rarest words lie as they do in it."""
    postings = keep(_postings(documents, lookups.select(F.explode(F.array("rarest.term", "next.term")).alias("term"))))
    start = F.col("place") - F.col("rarest.offset")
    shifted = (postings.join(lookups, F.col("term") == F.col("rarest.term"))
               .select("doc_id", "phrase", start.alias("start"), F.col("next.term").alias("term"),
                       F.explode(F.sequence(start + F.col("next.offset") - slack, start + F.col("next.offset") + slack)).alias("place")))
    other = postings.select(F.col("doc_id").alias("_doc"), F.col("term").alias("_term"), F.col("place").alias("_place"))
    return shifted.join(other, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("term") == F.col("_term"))
                        & (F.col("place") == F.col("_place")), "left_semi").select("doc_id", "phrase", "start")


def phrase_matches(documents: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """doc_id, phrase, start (word number), n_words and exact of every place where a phrase stands.

    ``phrases`` has a column phrase of words joined by single blanks.  With ``slack`` places that
    hold it nearly are returned as well, exact being false; such a place may begin before the text does.
    """
    lookups = keep(_lookups(phrases.select("phrase").distinct(), documents))
    places = _places(lookups, documents, slack).groupBy("doc_id").agg(F.collect_set(F.struct("phrase", "start")).alias("_places"))
    places = keep(places)
    texts = left_join(likely_in(documents.select("doc_id", "text"), places, "doc_id"), places, "doc_id").filter("_places IS NOT NULL")
    # Used twice, the words are made once and not again for every place.
    texts = texts.select("doc_id", "_places", folded_words("text").alias("_words")).filter(F.size("_words") > 0)

    def stands(place: Column) -> Column:
        return F.array_join(F.slice("_words", F.greatest(place["start"], F.lit(0)) + 1, F.size(F.split(place["phrase"], " "))), " ") == place["phrase"]

    def near(place: Column) -> Column:
        def found(word: Column, offset: Column) -> Column:
            low, high = place["start"] + offset - slack, place["start"] + offset + slack + 1
            low = F.greatest(low, F.lit(0))
            return F.array_contains(F.slice("_words", low + 1, F.greatest(high - low, F.lit(0))), word)
        return F.forall(F.transform(F.split(place["phrase"], " "), found), lambda x: x)

    judged = F.transform("_places", lambda p: F.struct(
        p["phrase"].alias("phrase"), p["start"].alias("start"), ((p["start"] >= 0) & stands(p)).alias("exact"),
        (near(p) if slack else F.lit(False)).alias("near")))
    return (texts.select("doc_id", F.explode(F.filter(judged, lambda p: p["exact"] | p["near"])).alias("m"))
            .select("doc_id", "m.phrase", "m.start", F.size(F.split("m.phrase", " ")).alias("n_words"), "m.exact").distinct())


def contamination(documents: DataFrame, items: DataFrame, length: int = 10, slack: int = 2) -> DataFrame:
    """What every document shares with the benchmark items: one row for each row of ``documents``.

    Returns doc_id, n_words, n_hit (words inside an exact phrase match), item_ids (items with an
    exact match, sorted as text) and near_item_ids (items with a phrase that is only near).
    A null or empty text has no words.  Rows that share a doc_id, null included, count as one
    document and get what any of them shares.  An item without words matches nothing; one
    without an item_id counts for n_hit but cannot be listed; rows that share an item_id are
    one item.  Other columns are left out.  Empty tables give no rows, or rows without matches.
    """
    holders = keep(item_phrases(items, length))
    matches = keep(phrase_matches(documents, holders, slack))

    spans = matches.filter("exact").groupBy("doc_id", "start").agg(F.max(F.col("start") + F.col("n_words")).alias("end"))
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("start", F.max("end").over(before))
    hits = (spans.select("doc_id", F.greatest(F.col("end") - begin, F.lit(0)).alias("_new"))
            .groupBy("doc_id").agg(F.sum("_new").alias("n_hit")))

    held = (matches.groupBy("doc_id", "phrase").agg(F.bool_or("exact").alias("exact")).join(holders, "phrase")
            .groupBy("doc_id", F.col("item_id").cast("string").alias("item_id")).agg(F.bool_or("exact").alias("exact"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("item_ids"),
                                   F.array_sort(F.collect_list(F.when(~F.col("exact"), F.col("item_id")))).alias("near_item_ids")))
    own = documents.select("doc_id", F.coalesce(F.array_size(F.array_remove(F.split("text", BETWEEN_WORDS), "")), F.lit(0)).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return left_join(left_join(own, hits, "doc_id"), held, "doc_id").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"), F.coalesce("near_item_ids", none).alias("near_item_ids"))
