"""Language identification by fusing several kinds of evidence.

For every text the probability of each language combines

* the text itself: likelihoods of its byte trigrams,
* the language that the markup or the catalogue declares for it,
* the suffix of its address (``fr`` in ``site.fr``),
* its host: how often each language was found on the host, smoothed towards
  the host's suffix group and that towards the whole corpus.

The trigram table is fitted on a bounded sample of the texts that declare each
language, so that rare languages count as well. One more outcome, ``OTHER``,
stands for letters of none of these languages: there every group of three
letters is as likely as any other. The host, suffix and corpus counts cover every text and are made by
grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.common import salted_left_join, staged

#: Hashed byte trigrams with a likelihood of their own.
CELLS = 1 << 16
#: Texts of each declared language that the trigram table is fitted on, about and at most.
FIT_TEXTS = 6000
#: The outcome for texts in none of the fitted languages, and its log likelihood of any trigram of 26 letters and a separator.
OTHER, ANY_LETTERS = "und", -3 * float(np.log(27))
#: Trigrams overlap and aren't independent: their evidence counts as that of this many at most.
TEXT_WEIGHT = 40.0
#: How far a declared language is trusted, and host and suffix counts against their parent group.
DECLARED_TRUST, PARENT_WEIGHT = 0.9, 5.0


def markup_text(html: Column) -> Column:
    """The words of a page without its scripts, styles, comments, tags and entities."""
    return F.regexp_replace(html, "(?is)<script\\b.*?</script>|<style\\b.*?</style>|<!--.*?-->|<[^>]*>|&#?\\w+;", " ")


def language_code(declared: Column) -> Column:
    """The primary part of a language tag in lower case (``en`` of ``en-GB``); null if it has none."""
    return F.nullif(F.regexp_extract(F.lower(declared), "^\\s*([a-z]{2,3})(?![a-z])", 1), F.lit(""))


def _cells(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Trigram cells of all texts in one array, and where each text begins.

    Only letters count: other ASCII bytes become one separator. ASCII letters
    are taken in lower case.
    """
    table = np.full(256, 32, np.uint8)
    letters = np.arange(ord("a"), ord("z") + 1)
    table[letters] = table[letters - 32] = letters
    table[128:] = np.arange(128, 256)
    data = [("  " + t).encode("utf-8", "surrogatepass") if t else b"  " for t in texts]
    starts = np.cumsum([0, *map(len, data)])
    codes = table[np.frombuffer(b"".join(data) + b"  ", np.uint8)].astype(np.uint32)
    grams = codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]
    cells = (grams * np.uint32(2654435761)) >> np.uint32(16)
    # Separators alone, and trigrams over the border of two texts, say nothing.
    quiet = (codes[1:-1] == 32) & ((codes[:-2] == 32) | (codes[2:] == 32))
    quiet[(starts[1:, None] - np.array([1, 2])).ravel()] = True
    cells[quiet] = CELLS
    return cells, starts[:-1]


def _pieces(batch: pd.DataFrame, letters: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Parts of a batch with a bounded amount of text each (or one row)."""
    sizes = batch["text"].str.len().fillna(0).to_numpy().cumsum()
    for _, rows in batch.groupby((sizes // letters).astype(int), sort=False):
        yield rows


def fit_trigrams(texts: DataFrame, fit_texts: int = FIT_TEXTS) -> tuple[list[str], np.ndarray]:
    """Log likelihoods of trigram cells by language, from texts with a ``declared`` language.

    ``texts`` has ``id``, ``text`` and ``declared``. Every declared language
    takes part, with all its texts or about ``fit_texts`` of them, chosen by a
    hash of their id. The table has one row for each language and a last column
    of zeros for trigrams that say nothing.
    """
    labelled = texts.where(F.col("text").isNotNull() & (F.col("declared") != OTHER))
    shares = labelled.groupBy("declared").agg((F.lit(float(fit_texts)) / F.count("*")).alias("share"))
    chosen = (labelled.join(F.broadcast(shares), "declared")  # one row for each language
              .where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.col("share") * (1 << 30)))

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in _pieces(batch):
                for language, own in rows.groupby("declared"):
                    found = np.bincount(_cells(own["text"])[0], minlength=CELLS + 1)[:CELLS]
                    totals[language] = totals.get(language, 0) + found
        for language, found in totals.items():
            cells = np.flatnonzero(found)
            yield pd.DataFrame({"declared": language, "cell": [-1, *cells], "n": [1, *found[cells]]})

    counts = (chosen.select("text", "declared")
              .mapInPandas(count, "declared string, cell int, n long")
              .groupBy("declared", "cell").agg(F.sum("n").alias("n")).toPandas())  # languages times cells at most
    languages = sorted(counts["declared"].unique())
    table = np.zeros((len(languages), CELLS + 1), np.float32)
    for row, language in enumerate(languages):
        own = counts[(counts["declared"] == language) & (counts["cell"] >= 0)]
        found = np.zeros(CELLS)
        found[own["cell"]] = own["n"]
        # Trigrams not seen yet get as much as there are different ones, so that few texts are enough.
        found += max(1, len(own)) / CELLS
        table[row, :CELLS] = np.log(found / found.sum())
    return languages, table


def text_evidence(texts: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Adds ``evidence``: the log likelihood of each language given the text, and ``grams``; drops the text."""
    shared = texts.sparkSession.sparkContext.broadcast(table)  # languages times cells: a few MB
    others = [c for c in texts.columns if c != "text"]

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _pieces(batch):
                cells, starts = _cells(rows["text"])
                grams = np.add.reduceat((cells < CELLS).astype(np.int64), starts)
                sums = np.stack([np.add.reduceat(line[cells], starts, dtype=np.float64) for line in shared.value], axis=1)
                weight = np.minimum(TEXT_WEIGHT, grams) / np.maximum(1, grams)
                out = rows[others].copy()
                out["grams"] = grams
                out["evidence"] = list(sums * weight[:, None])
                yield out

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInPandas(score, f"{kept}, grams long, evidence array<double>")


def identify_languages(texts: DataFrame, fit_texts: int = FIT_TEXTS) -> DataFrame:
    """The language of every text, with its probability.

    ``texts`` has ``id``, ``text``, ``declared`` (a language code or null),
    ``suffix`` (of the address, or null) and ``host`` (or null). Returns
    ``id``, ``declared``, ``language``, ``probability`` and ``grams``, the
    number of letter groups the text offered. The language is ``OTHER`` if the
    text fits none that is declared in the corpus. A text without letters has only
    the other evidence. Without any declared language in the corpus, language
    and probability are null. Repeated rows give repeated rows.
    """
    texts = texts.select("id", "text", "declared", "suffix", "host")
    languages, table = fit_trigrams(texts, fit_texts)
    if not languages:
        return texts.select("id", "declared", F.lit(None).cast("string").alias("language"),
                            F.lit(None).cast("double").alias("probability"), F.lit(0).cast("long").alias("grams"))
    languages = [*languages, OTHER]
    table = np.vstack([table, np.append(np.full(CELLS, ANY_LETTERS, np.float32), np.float32(0))])
    n = len(languages)
    names = F.array(*map(F.lit, languages))
    likely = staged(text_evidence(texts, languages, table), "language-evidence")

    # First reading: text and declaration alone decide which language counts for the host.
    wrong = np.log((1 - DECLARED_TRUST) / (n - 1))
    said = F.transform(names, lambda name: F.when(F.col("declared").isNull() | (F.col("declared") == OTHER) | ~F.array_contains(names, F.col("declared")), 0.0)
                       .when(name == F.col("declared"), float(np.log(DECLARED_TRUST))).otherwise(float(wrong)))
    likely = likely.withColumn("evidence", F.zip_with("evidence", said, lambda a, b: a + b))
    best = F.array_position("evidence", F.array_max("evidence")).cast("int") - 1
    first = likely.select("host", "suffix", best.alias("best"))
    tally = [F.count_if(F.col("best") == i).cast("double") for i in range(n)]
    by_host = first.groupBy("host", "suffix").agg(F.array(*tally).alias("host_counts"))
    added = [F.sum(F.col("host_counts")[i]) for i in range(n)]
    by_suffix = by_host.groupBy("suffix").agg(F.array(*added).alias("suffix_counts"))
    corpus = by_suffix.agg(F.array(*[F.sum(F.col("suffix_counts")[i]) for i in range(n)]).alias("corpus_counts"))

    def smoothed(counts: str, parent: str) -> Column:
        """Shares of the counts, with some weight for the shares of the parent group."""
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, parent, lambda c, p: (c + PARENT_WEIGHT * p) / (total + PARENT_WEIGHT))

    even = F.array_repeat(F.lit(1.0 / n), n)
    # One row of shares for the whole corpus and one for each address suffix or host, never one for each text.
    suffixes = (by_suffix.join(F.broadcast(corpus)).withColumn("even", even)
                .withColumn("corpus_share", smoothed("corpus_counts", "even"))
                .withColumn("suffix_share", smoothed("suffix_counts", "corpus_share")).select("suffix", "suffix_share"))
    named = lambda c: F.coalesce(F.col(c), F.lit(""))  # texts without host or suffix share one group
    hosts = (by_host.withColumn("suffix", named("suffix"))
             .join(suffixes.withColumn("suffix", named("suffix")).dropDuplicates(["suffix"]), "suffix")
             .select(named("host").alias("host"), "suffix", smoothed("host_counts", "suffix_share").alias("prior"))
             .dropDuplicates(["host", "suffix"]))
    fused = salted_left_join(likely.withColumns({"host": named("host"), "suffix": named("suffix")}), hosts,
                             ["host", "suffix"], F.col("id"))
    logs = F.zip_with("evidence", "prior", lambda e, p: e + F.log(p))
    odds = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    return (fused.withColumn("logs", logs).withColumn("odds", odds)
            .select("id", "declared",
                    F.element_at(names, F.array_position("odds", F.array_max("odds")).cast("int")).alias("language"),
                    (F.array_max("odds") / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
                    "grams"))


def page_languages(pages: DataFrame, fit_texts: int = FIT_TEXTS) -> DataFrame:
    """Languages of web pages with ``page_id``, ``url`` and ``html``: see ``identify_languages``."""
    host = F.regexp_extract(F.lower("url"), "^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    found = identify_languages(pages.select(
        F.col("page_id").alias("id"), markup_text(F.col("html")).alias("text"),
        language_code(F.regexp_extract("html", "(?i)<html\\b[^>]*?\\blang\\s*=\\s*[\"']?([a-z-]+)", 1)).alias("declared"),
        F.nullif(F.regexp_extract(host, "\\.([a-z]+)$", 1), F.lit("")).alias("suffix"),
        F.nullif(host, F.lit("")).alias("host")), fit_texts)
    return found.withColumnRenamed("id", "page_id")


def documents_in_known_language(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """The documents whose language can be told, with all their columns.

    ``docs`` has ``doc_id``, ``text``, ``lang`` (the declared language) and
    ``source`` (its host). A document is rejected if its text holds no letters,
    is in no language that the corpus declares, or if no language reaches
    ``least_probability``.
    """
    found = identify_languages(docs.select(
        F.col("doc_id").alias("id"), "text", language_code(F.col("lang")).alias("declared"),
        F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host")))
    rejected = found.where((F.col("grams") == 0) | (F.col("language") == OTHER) | (F.col("probability") < least_probability)).select(
        F.col("id").alias("doc_id")).distinct()
    return docs.join(rejected, "doc_id", "left_anti")
