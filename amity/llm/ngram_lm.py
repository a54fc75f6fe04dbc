"""Language-model scores from an interpolated modified Kneser-Ney model.

The highest order of the model is the word pair: a word after the one before
it, or after the start of the text. What discounting takes from the counts of
pairs goes to single words, which count by how many different words they
follow. What it takes from those goes to lower orders, which spell a word
letter by letter: runs of up to ``ORDER`` bytes, each order interpolated with
the next shorter one. All words that training texts don't use are one event,
whose probability is that of every spelling outside the vocabulary; after any
word, the probabilities of known words and this event add to 1.

Words and pairs are counted in Spark over all training texts. The letter runs
are packed into sorted arrays that every worker maps into memory. Pairs are
sorted arrays of hashes, cut into ranges: each range adds up the counts of all
parts of the corpus, and answers every part with the totals of its pairs, in
the order the part has them. Probabilities of words are joined back to the
parts that use them, so no worker holds the whole vocabulary.
"""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.common import staged
from amity.session import fresh_path

#: Longest run of letters, in bytes, for vocabularies of every size. The letter model is put
#: together in Spark's driver; there are at most 2**24 runs of three bytes, and far fewer in words.
ORDER = 3
#: Stands for the end of a text among its words; no word holds white space.
END = b"\n"
#: Bytes of text that are scored together, and the files that hold them at most.
PART_BYTES, MOST_BUCKETS = 16 << 20, 20_000
#: Words of training texts for each range of pairs.
RANGE_WORDS = 1_000_000


def tokens_of(text: str | None) -> list[bytes]:
    """The words of a text, ASCII letters in lower case, split at ASCII white space; then its end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def discounts(often: Iterable[int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more; ``often`` tells how many counts are 1, 2, 3 and 4."""
    n = [max(1, int(x)) for x in often]
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(i - (i + 1) * y * n[i] / n[i - 1], 0.1, i - 0.1) for i in (1, 2, 3))])


def letter_runs(words: list[bytes], order: int) -> np.ndarray:
    """For every letter of the words and the blank after each, the last ``order`` bytes as one number."""
    blank = b" " * order
    data = np.frombuffer(blank + blank.join(words) + b" ", np.uint8)
    runs = np.zeros(len(data) - order + 1, np.uint64)
    for i in range(order):
        runs = runs << np.uint64(8) | data[i:len(data) - order + 1 + i]
    last, before = data[order - 1:], data[order - 2:-1]
    return runs[(last != 32) | (before != 32)]


class LetterModel:
    """Kneser-Ney probabilities of letters after up to ``order - 1`` others, from sorted arrays."""

    def __init__(self, arrays: list[np.ndarray], order: int):
        self.arrays, self.order = arrays, order

    @classmethod
    def fitted(cls, runs: np.ndarray, counts: np.ndarray, order: int) -> LetterModel:
        """From the distinct runs of the longest order and their counts."""
        by = np.argsort(runs)
        runs, counts, arrays = runs[by], counts[by].astype(np.float64), []
        for size in range(order, 0, -1):
            taken = discounts((counts == i).sum() for i in range(1, 5))
            take = taken[np.minimum(counts, 3).astype(int)]
            # The runs are in order, and so are their contexts.
            contexts = runs >> np.uint64(8)
            first = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]]))
            contexts, width = contexts[first], np.diff(first, append=len(runs))
            total, left = np.add.reduceat(counts, first), np.add.reduceat(take, first)
            counts -= take
            counts /= np.repeat(total, width)
            arrays += [runs, counts, contexts, left / total]
            # The next order counts the different letters before each shorter run.
            runs, counts = np.unique(runs & np.uint64((1 << 8 * (size - 1)) - 1), return_counts=True)
            counts = counts.astype(np.float64)
        return cls(arrays, order)

    def probabilities(self, runs: np.ndarray) -> np.ndarray:
        """Probability of the last byte of each run after the others."""
        out, rest = np.zeros(len(runs)), np.ones(len(runs))
        for size in range(self.order, 0, -1):
            known, own, contexts, left = self.arrays[4 * (self.order - size):4 * (self.order - size) + 4]
            runs = runs & np.uint64((1 << 8 * size) - 1)
            at = np.searchsorted(known, runs).clip(max=len(known) - 1)
            out += rest * np.where(known[at] == runs, own[at], 0)
            at = np.searchsorted(contexts, runs >> np.uint64(8)).clip(max=len(contexts) - 1)
            rest = rest * np.where(contexts[at] == runs >> np.uint64(8), left[at], 1)
        return out + rest / 256

    def words(self, words: list[bytes]) -> np.ndarray:
        """Probability of spelling each word and the blank after it."""
        runs, of = np.unique(letter_runs(words, self.order), return_inverse=True)
        logs = np.log(self.probabilities(runs))[of]
        starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
        return np.exp(np.add.reduceat(logs, starts))

    def mapped(self) -> LetterModel:
        """The same model with its arrays in a memory-mapped file that has no name and leaves nothing behind."""
        with tempfile.TemporaryFile() as file:
            places = []
            for array in self.arrays:
                places.append((array.dtype, file.tell(), len(array)))
                file.write(array.tobytes())
            file.flush()
            return LetterModel([np.memmap(file, t, "r", at, (n,)) for t, at, n in places], self.order)


def dealt_texts(docs: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with a ``part``: about ``part_bytes`` of text that one task can hold at once.

    A text's part follows from its id and contents, so it doesn't depend on
    how files are split or which executors run. The texts are saved by part
    once, in a bucketed table, and later groupings by part need no shuffle.
    """
    spark = docs.sparkSession
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // part_bytes
    buckets = min(MOST_BUCKETS, max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    path = fresh_path(spark, "dealt-texts")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    (docs.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))
     .repartition(buckets, "part").write.bucketBy(buckets, "part").option("path", path).option("compression", "zstd")
     .saveAsTable(name))
    saved = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay, and ``saved`` knows them
    return saved


def _counted(rows: pd.DataFrame) -> pd.DataFrame:
    """Words of one part of the corpus with their count in training texts."""
    used: Counter[bytes] = Counter()
    for text, held_out in zip(rows["text"], rows["held_out"]):
        words = tokens_of(text)
        used.update(dict.fromkeys(words, 0) if held_out else words)
    return pd.DataFrame({"part": rows["part"].iloc[0], "word": list(used), "n": list(used.values())})


def fit_letters(words: DataFrame, order: int = ORDER) -> LetterModel | None:
    """The letter model of the distinct words in ``word``; None without words."""
    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found, n = np.unique(letter_runs([bytes(w) for w in batch["word"]], order), return_counts=True)
                yield pd.DataFrame({"run": found.view(np.int64), "n": n})

    runs = words.select("word").mapInPandas(cut, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    rows = runs.toArrow()  # two arrays, never row objects
    return LetterModel.fitted(rows["run"].to_numpy().view(np.uint64), rows["n"].to_numpy(), order) if len(rows) else None


def word_names(words: list[bytes]) -> np.ndarray:
    """48 bits of hash for each word, the same in every process."""
    data = np.empty(len(words), object)
    data[:] = words
    return pd.util.hash_array(data, categorize=False) >> np.uint64(16)


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One number for each pair of word names, spread over all 64 bits."""
    return before * np.uint64(0x9E3779B97F4A7C15) + after * np.uint64(0xC2B2AE3D27D4EB4F)


class PairedTexts:
    """The words of some texts, and their distinct word pairs in the order of their keys.

    ``words`` are the distinct words, ``sizes`` the words of each text, and
    ``pair_of`` has the pair that ends at each word. ``before`` and ``after``
    are places in ``words``. The end of a text is what the next one starts after.
    """

    def __init__(self, texts: Iterable[str | None]):
        places: defaultdict[bytes, int] = defaultdict(count().__next__)
        runs = [np.array([places[END]], np.int32)]
        for text in texts:
            tokens = tokens_of(text)
            runs.append(np.fromiter(map(places.__getitem__, tokens), np.int32, len(tokens)))
        self.words, self.sizes = list(places), np.array([len(r) for r in runs[1:]], np.int64)
        self.names, stream = word_names(self.words), np.concatenate(runs)
        keys = pair_keys(self.names[stream[:-1]], self.names[stream[1:]])
        by = np.argsort(keys)
        keys = keys[by]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
        self.keys, first = keys[new], by[new]
        self.pair_of = np.empty(len(keys), np.int32)  # np.unique would take twice the memory
        self.pair_of[by] = np.cumsum(new, dtype=np.int32) - 1
        self.before, self.after = stream[first], stream[first + 1]


def _planes(numbers: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of the numbers, all first bytes before all second ones: they compress better."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(planes: bytes, width: int) -> np.ndarray:
    """The numbers that ``_planes`` was given."""
    data = np.frombuffer(planes, np.uint8).reshape(width, -1)
    out = np.zeros((data.shape[1], 8), np.uint8)
    out[:, :width] = data.T
    return out.view("<u8").ravel()


def count_pairs(parts: DataFrame, ranges: int) -> DataFrame:
    """Counts of word pairs in the training texts, in two kinds of rows.

    Rows with a ``part`` hold the ``totals`` of its pairs in one of the
    ``ranges``. The others tell for a word ``name`` how many pairs that begin
    with it occur once (``n1``) to four times (``n4``) or more often (``n5``),
    and how many different words it ``follows``, as far as one range knows.
    """
    borders = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        texts = PairedTexts(rows["text"])
        used = np.repeat(~rows["held_out"].to_numpy(bool), texts.sizes)
        n = np.bincount(texts.pair_of[used], minlength=len(texts.keys))
        ends = [0, *np.searchsorted(texts.keys, borders), len(texts.keys)]
        cuts = [(i, a, b) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        return pd.DataFrame({
            "part": rows["part"].iloc[0], "range": [i for i, _, _ in cuts], "n": [_planes(n[a:b], 5) for _, a, b in cuts],
            "before": [_planes(texts.names[texts.before[a:b]], 6) for _, a, b in cuts],
            "after": [_planes(texts.names[texts.after[a:b]], 6) for _, a, b in cuts]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        before, after, n = (np.concatenate([_numbers(x, w) for x in rows[c]]) for c, w in (("before", 6), ("after", 6), ("n", 5)))
        _, first, pair_of = np.unique(pair_keys(before, after), return_index=True, return_inverse=True)
        totals = np.bincount(pair_of, weights=n).astype(np.int64)
        ends = np.cumsum([len(x) // 5 for x in rows["n"]])[:-1]
        answers = pd.DataFrame({"part": rows["part"].to_numpy(), "range": rows["range"].to_numpy(),
                                "totals": [_planes(x, 5) for x in np.split(totals[pair_of], ends)]})
        first, totals = first[totals > 0], totals[totals > 0]
        names, at = np.unique(np.concatenate([before[first], after[first]]), return_inverse=True)
        begins, follows = at[:len(first)], at[len(first):]
        often = {f"n{i}": np.bincount(begins[np.minimum(totals, 5) == i], minlength=len(names)) for i in range(1, 6)}
        words = pd.DataFrame({"name": names.astype(np.int64), **often, "follows": np.bincount(follows, minlength=len(names))})
        return pd.concat([answers.astype({"part": "Int32", "range": "Int32"}), words.astype("Int64")]).reindex(columns=columns)

    columns = ["part", "range", "totals", "name", "n1", "n2", "n3", "n4", "n5", "follows"]
    return (parts.groupBy("part").applyInPandas(cut, "part int, range int, n binary, before binary, after binary").groupBy("range")
            .applyInPandas(add, "part int, range int, totals binary, name long, n1 long, n2 long, n3 long, n4 long, n5 long, follows long"))


def score_texts(docs: DataFrame, order: int = ORDER, part_bytes: int = PART_BYTES) -> DataFrame:
    """Log10 probabilities of all texts under the model and under add-one word counts.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; the model learns from
    the rows that aren't held out. Null texts are empty: only their end is
    scored. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` and ``score``. Repeated
    rows give repeated rows and are counted as often.
    """
    parts = dealt_texts(docs.select("doc_id", "text", "held_out"), part_bytes)
    asked = staged(parts.groupBy("part").applyInPandas(_counted, "part int, word binary, n long"), "words")
    totals = staged(asked.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    seen = totals.where("n > 0")
    size = seen.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    letters = fit_letters(seen, order)
    shared = docs.sparkSession.sparkContext.broadcast(letters)  # its size is bounded by ORDER
    del letters

    def spell(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value.mapped() if shared.value else None
        for batch in batches:
            if len(batch):
                words = [bytes(w) for w in batch["word"]]
                yield batch.assign(name=word_names(words).astype(np.int64), spelled=model.words(words) if model else 0.0)

    spelled = totals.mapInPandas(spell, "word binary, n long, name long, spelled double")
    pairs = staged(count_pairs(parts, 1 + size["tokens"] // RANGE_WORDS), "word-pairs")
    often = [f"n{i}" for i in range(1, 6)]
    uses = pairs.where("name is not null").groupBy("name").agg(*[F.sum(c).alias(c) for c in (*often, "follows")])
    known = staged(spelled.join(uses.withColumnRenamed("name", "used"), F.col("name") == F.col("used"), "left")
                   .select("word", "n", "spelled", *[F.coalesce(c, F.lit(0)).alias(c) for c in (*often, "follows")]), "spelled-words")
    sums = known.where("n > 0").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*often, "follows", "spelled")],
        *[F.count_if(F.col("follows") == i).alias(f"f{i}") for i in range(1, 5)]).first()
    # What is taken from the counts of pairs, and from those of the words that a word follows.
    taken, lower = (discounts(sums[f"{c}{i}"] for i in range(1, 5)) for c in "nf")
    cut_off = lambda c: F.when(c >= 3, float(lower[3])).when(c == 2, float(lower[2])).when(c == 1, float(lower[1])).otherwise(0.0)
    distinct = max(1, sums["follows"])
    left = (known.agg(F.sum(cut_off(F.col("follows")))).first()[0] or 0.0) / distinct if sums["follows"] else 1.0
    # What the spellings of known words leave is the probability of any other word.
    unknown = left * max(1e-12, 1 - sums["spelled"])
    rates = known.select(
        "word", "n",
        F.when(F.col("n") > 0, (F.col("follows") - cut_off(F.col("follows"))) / distinct + left * F.col("spelled"))
        .otherwise(unknown).alias("alone"),
        F.when(F.col("n") > 0, (taken[1] * F.col("n1") + taken[2] * F.col("n2") + taken[3] * F.expr("n3 + n4 + n5")) / F.col("n"))
        .otherwise(1.0).alias("left"))
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    answers = asked.select("part", "word").join(rates, "word").select(
        "part", "word", "n", "alone", "left", none("int", "range"), none("binary", "totals")).union(
        pairs.where("part is not null").select("part", none("binary", "word"), none("long", "n"), none("double", "alone"),
                                               none("double", "left"), "range", "totals"))
    scale = np.log10(size["tokens"] + size["words"] + 1)

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts = PairedTexts(rows["text"])
        own = answers["word"].notna()
        places = {bytes(w): i for i, w in zip(np.flatnonzero(own), answers["word"][own])}
        at = np.fromiter(map(places.__getitem__, texts.words), np.int64, len(texts.words))
        n, alone, left = (answers[c].to_numpy(np.float64)[at] for c in ("n", "alone", "left"))
        totals = np.concatenate([_numbers(x, 5) for x in answers[~own].sort_values("range")["totals"]]).astype(np.int64)
        after, before = texts.after, texts.before
        rate = np.log10((totals - taken[np.minimum(totals, 3)]) / np.maximum(1, n[before]) + left[before] * alone[after])
        starts = np.cumsum([0, *texts.sizes[:-1]])
        summed = lambda of_pair: np.add.reduceat(of_pair[texts.pair_of], starts)
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": texts.sizes,
            "n_known": summed((n[after] > 0).astype(np.int64)), "train_tokens": size["tokens"],
            "base_score": summed(np.log10(n[after] + 1) - scale), "score": summed(rate)})

    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``score_texts`` with a seventh of the documents held out: CRC-32 of the decimal id leaves 2."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")), order)
