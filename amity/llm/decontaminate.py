"""Benchmark decontamination with a distributed positional inverted index.

Benchmark items are cut into phrases of ``PHRASE`` words. The index stores
where the corpus uses the words that can decide a phrase. Each phrase starts
from the postings of its rarest word, shifted by the word's place in the
phrase, and keeps the places where the shifted postings of its other words
agree, which is read from the document's own words.

Proximity matches are phrases that recur with a few words changed, dropped or
put in between. They start from several of a phrase's rarest words, of which
some must be left, and keep the places where enough of its words stand within
some slack of their own place. Every step is a Spark expression, join or
grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.common import staged

#: Words of a phrase that must recur exactly.
PHRASE = 10
#: Words of a phrase that a proximity match may lack, and how far the others may be shifted.
CHANGED, SLACK = 2, 2
#: Phrases that are sent to every task; a larger benchmark is joined by shuffling.
BROADCAST_PHRASES = 100_000
#: Lists of places in so many documents are sent to every task; more are joined by shuffling.
BROADCAST_DOCUMENTS = 300_000
#: What separates words: ASCII signs other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: runs of ASCII letters, in lower case, digits and any signs beyond ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, SEPARATORS), "")


def benchmark_phrases(items: DataFrame, phrase: int = PHRASE) -> DataFrame:
    """Distinct phrases of all items: ``phrase_words`` and the ``items`` that hold them.

    ``items`` has ``item_id`` and ``text``. An item with fewer words than a
    phrase, but not none, is one phrase; null and empty items have none.
    """
    n = F.size("all")
    return (items.select("item_id", words_of(F.col("text")).alias("all")).where(n > 0)
            .select("item_id", "all", F.explode(F.sequence(F.lit(1), F.greatest(n - (phrase - 1), F.lit(1)))).alias("at"))
            .select("item_id", F.slice("all", F.col("at"), phrase).alias("phrase_words"))
            .groupBy("phrase_words").agg(F.collect_set("item_id").alias("items")))


def _around_postings(texts: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Where the texts use each ``word`` of ``terms``: ``at``, and up to ``reach`` ``words`` to both sides from ``begin`` on."""
    postings = staged(texts.select("doc_id", F.posexplode("words").alias("at", "word")).join(terms, "word")
                      .groupBy("doc_id").agg(F.collect_set(F.col("at") + 1).alias("places")), "benchmark-postings")
    few = postings.count() <= BROADCAST_DOCUMENTS
    # Only the words that a phrase could cover, so that whole texts aren't copied for every posting.
    near = F.transform("places", lambda at: F.struct(
        at.alias("at"), F.greatest(at - reach, F.lit(1)).alias("begin"), F.element_at("words", at).alias("word"),
        F.slice("words", F.greatest(at - reach, F.lit(1)), 2 * reach + 1).alias("words")))
    return texts.join(F.broadcast(postings) if few else postings, "doc_id").select("doc_id", F.inline(near))


def phrase_hits(docs: DataFrame, items: DataFrame, phrase: int = PHRASE) -> DataFrame:
    """Where the documents repeat phrases of the benchmark.

    One row for every occurrence: ``doc_id``, ``first`` (place of its first
    word, from 1), ``length`` in words and ``items``, the ids of the items that
    hold the phrase.
    """
    phrases = staged(benchmark_phrases(items, phrase), "benchmark-phrases")
    small = phrases.count() <= BROADCAST_PHRASES
    sized = lambda df: F.broadcast(df) if small else df
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    terms = phrases.select("phrase_words", F.posexplode("phrase_words").alias("place", "word"))
    # How often the corpus uses each benchmark word.
    used = (texts.select(F.explode("words").alias("word")).join(sized(terms.select("word").distinct()), "word")
            .groupBy("word").agg(F.count("*").alias("uses")))
    # A phrase is looked up by its rarest word; one with a word that the corpus never uses can't occur.
    keys = staged(terms.join(used, "word", "left").groupBy("phrase_words").agg(
        F.min(F.struct("uses", "place", "word")).alias("rarest"), F.bool_or(F.col("uses").isNull()).alias("unused"))
        .where("not unused").join(phrases, "phrase_words")
        .select(F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place"), "phrase_words", "items"),
        "benchmark-keys")
    first = F.col("at") - F.col("place")
    inside = first - F.col("begin") + 1
    return (_around_postings(texts, sized(keys.select("word").distinct()), phrase - 1).join(sized(keys), "word")
            .where((inside >= 1) & (F.slice("words", F.greatest(inside, F.lit(1)), F.size("phrase_words")) == F.col("phrase_words")))
            .select("doc_id", first.alias("first"), F.size("phrase_words").alias("length"), "items"))


def proximity_hits(docs: DataFrame, items: DataFrame, phrase: int = PHRASE, changed: int = CHANGED,
                   slack: int = SLACK) -> DataFrame:
    """Where the documents repeat phrases of the benchmark, exactly or nearly.

    Of a phrase, all words but ``changed`` must stand at most ``slack`` words
    from their place. Items with fewer words than a phrase have no proximity
    matches. The columns are those of ``phrase_hits``, where ``first`` is the
    place that the first word would have.
    """
    phrases = staged(benchmark_phrases(items, phrase).where(F.size("phrase_words") == phrase), "near-phrases")
    small = phrases.count() <= BROADCAST_PHRASES
    sized = lambda df: F.broadcast(df) if small else df
    texts = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    terms = (phrases.select("phrase_words", F.posexplode("phrase_words").alias("place", "word"))
             .groupBy("phrase_words", "word").agg(F.collect_list("place").alias("places")))
    used = (texts.select(F.explode("words").alias("word")).join(sized(terms.select("word").distinct()), "word")
            .groupBy("word").agg(F.count("*").alias("uses")))
    # Of the rarest words, ``changed`` may be missing: two of the others are left, and one of these is looked up.
    rarest = F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "places"))), 1, changed + 2)
    keys = staged(terms.join(used, "word", "left").groupBy("phrase_words").agg(rarest.alias("rarest"))
                  .join(phrases, "phrase_words")
                  .select("phrase_words", "items", F.col("rarest.word").alias("rare"), F.explode(F.slice("rarest", 1, changed + 1)).alias("key"))
                  .where("key.uses > 0")
                  .select("phrase_words", "items", "rare", F.col("key.word").alias("word"), F.explode("key.places").alias("place")),
                  "near-keys")
    first = F.col("at") - F.col("place")
    begins = lambda i: first + i - F.col("begin") + 1 - slack  # of the words around place i, counted in ``words``
    found = F.filter("phrase_words", lambda word, i: F.array_contains(
        F.slice("words", F.greatest(begins(i), F.lit(1)), F.greatest(F.least(begins(i), F.lit(1)) + 2 * slack, F.lit(0))), word))
    return (_around_postings(texts, sized(keys.select("word").distinct()), phrase - 1 + slack).join(sized(keys), "word")
            .where(F.size(F.array_intersect("words", "rare")) >= F.greatest(F.size("rare") - changed, F.lit(1)))
            .where(F.size(found) >= phrase - changed)
            .select("doc_id", first.alias("first"), F.lit(phrase).alias("length"), "items").distinct())


def contamination(docs: DataFrame, items: DataFrame, phrase: int = PHRASE) -> DataFrame:
    """How much of every document repeats the benchmark.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_words``,
    ``n_hit`` (words inside a repeated phrase), ``item_ids`` (of the items with
    a repeated phrase, sorted as text) and ``contaminated``. Null and empty
    texts have no words and no hits; an empty benchmark contaminates nothing.
    """
    hits = phrase_hits(docs, items, phrase).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("first", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.transform("items", lambda i: i.cast("string")))))).alias("item_ids"))
    # Spans in order of their first word: each adds the words beyond the last one so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("until")),
        lambda sum, s: F.struct(
            (sum["hit"] + F.greatest(F.lit(0), s["first"] + s["length"] - 1 - F.greatest(sum["until"], s["first"] - 1))).alias("hit"),
            F.greatest(sum["until"], s["first"] + s["length"] - 1).alias("until")))
    found = hits.select("doc_id", covered["hit"].cast("long").alias("n_hit"), "item_ids")
    sizes = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def contamination_digests(docs: DataFrame, items: DataFrame, phrase: int = PHRASE) -> DataFrame:
    """``contamination`` with the number of items and the SHA-256 of their comma-joined ids."""
    return contamination(docs, items, phrase).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def uncontaminated_documents(docs: DataFrame, items: DataFrame, phrase: int = PHRASE) -> DataFrame:
    """The documents that repeat no phrase of the benchmark, exactly or nearly, with all their columns."""
    hits = phrase_hits(docs, items, phrase).select("doc_id").union(proximity_hits(docs, items, phrase).select("doc_id"))
    return docs.join(hits.distinct(), "doc_id", "left_anti")
