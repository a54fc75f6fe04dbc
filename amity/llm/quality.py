"""Text quality classifier: random-indexing word vectors and a small neural network.

Every token has a fixed sparse random vector, derived from its hash. A token's
word vector is the sum of the random vectors of its neighbours in the fitting
texts, so tokens used alike lie close together without any matrix
factorization. A text is the average of its tokens' vectors; the random
vectors themselves and token shapes are pooled too, so that a text of words
never seen before still has a description. A two-layer network scores that
average, and a temperature fitted on texts that the network hasn't seen turns
the scores into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts that the classifier is fitted on, at most.
FIT_TEXTS = 4000
#: Width of a word vector, non-zero places of a random vector, neighbours on each side.
WIDTH, PLACES, REACH = 64, 4, 2
#: Tokens with a word vector of their own: seen at least this often in the fitting texts.
LEAST_SEEN = 3
#: The pooled vectors, length, variety, and immediate repeats (twice: plain and as a root).
FEATURES = 2 * WIDTH + 4
HIDDEN, EPOCHS, BATCH, RATE = 32, 60, 64, 3e-3
#: Token vectors a worker remembers before it starts afresh.
REMEMBERED = 300_000

#: Words, numbers and runs of other signs.
TOKENS = re.compile(r"[^\W\d_]+|\d+|(?:[^\w\s]|_)+")


def shape(token: str) -> str:
    """What a token looks like: its case, or a sign and whether it is repeated."""
    if token[0].isalpha():
        kind = "lower" if token.islower() else "upper" if token.isupper() and len(token) > 1 else "title" if token.istitle() else "mixed"
        return f"{kind} {min(len(token) // 4, 5)}"
    return "digits" if token[0].isdigit() else f"{token[0]} {min(len(token), 4)}"


def random_vector(name: str) -> np.ndarray:
    """Sparse vector of ones and minus ones in places given by the hash of the name."""
    vector, bits = np.zeros(WIDTH, np.float32), xxhash.xxh3_64_intdigest(name.encode("utf-8", "surrogatepass"))
    for _ in range(PLACES):
        vector[bits % WIDTH] += 1.0 if bits >> 32 & 1 else -1.0
        bits = bits * 6364136223846793005 + 1442695040888963407 & (1 << 64) - 1
        bits ^= bits >> 29
    return vector


def tokens_of(text: str | None) -> list[str]:
    return TOKENS.findall(text) if text else []


class TokenVectors(dict):
    """Random vector of a token's shape beside its word vector; made when first asked for."""

    def __init__(self, words: dict[str, np.ndarray]):
        super().__init__()
        self.words, self.none = words, np.zeros(WIDTH, np.float32)

    def __missing__(self, token: str) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[token] = np.concatenate([random_vector("shape " + shape(token)), self.words.get(token.lower(), self.none)])
        return found


def context_vectors(texts: Iterable[list[str]]) -> dict[str, np.ndarray]:
    """Word vectors of unit length: sums of the random vectors of neighbouring tokens."""
    texts = [[t.lower() for t in tokens] for tokens in texts]
    seen = Counter(t for tokens in texts for t in tokens)
    ids = {t: i for i, t in enumerate(seen)}
    base = np.stack([random_vector(t) for t in ids]) if ids else np.zeros((0, WIDTH), np.float32)
    sums = np.zeros_like(base)
    for tokens in texts:
        row = np.fromiter(map(ids.__getitem__, tokens), np.int64, len(tokens))
        for step in range(1, REACH + 1):
            np.add.at(sums, row[step:], base[row[:-step]])
            np.add.at(sums, row[:-step], base[row[step:]])
    sums /= np.maximum(1e-6, np.linalg.norm(sums, axis=1, keepdims=True))
    return {t: sums[i] for t, i in ids.items() if seen[t] >= LEAST_SEEN}


def pooled(tokens: list[str], vectors: TokenVectors) -> np.ndarray:
    """Average of the token vectors, the text's length and how much it repeats itself."""
    counts = Counter(tokens)
    out = np.zeros(FEATURES, np.float32)
    if counts:
        often = np.fromiter(counts.values(), np.float32, len(counts))
        names = list(counts)
        for at in range(0, len(names), 4096):
            out[:2 * WIDTH] += often[at:at + 4096] @ np.stack([vectors[t] for t in names[at:at + 4096]])
        out[:2 * WIDTH] /= len(tokens)
        again = sum(map(eq, tokens, islice(tokens, 1, None))) / len(tokens)
        out[2 * WIDTH:] = np.log1p(len(tokens)) / 10, len(counts) / len(tokens), again, np.sqrt(again)
    return out


@dataclass
class QualityModel:
    """A fitted classifier: word vectors, feature scale, two layers and a temperature."""

    words: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        hidden = np.maximum(0, (features - self.mean) / self.scale @ first + first_bias)
        return (hidden @ second + second_bias).ravel()

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -40, 40)))


def _trained(features: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Two layers fitted with Adam on the logistic loss; both labels weigh the same."""
    width = features.shape[1]
    layers = [rng.normal(0, np.sqrt(2 / width), (width, HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, np.sqrt(2 / HIDDEN), (HIDDEN, 1)), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    share = labels.mean()
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            x, y, w = features[rows], labels[rows, None], weights[rows, None]
            hidden = np.maximum(0, x @ layers[0] + layers[1])
            out = 1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -40, 40)))
            error = (out - y) * w / len(rows)
            back = error @ layers[2].T * (hidden > 0)
            step += 1
            for layer, slope, (m, v) in zip(
                    layers, [x.T @ back, back.sum(0), hidden.T @ error, error.sum(0)], moments):
                slope = slope + 1e-4 * layer
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                layer -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit(texts: list[str], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit on texts with labels 0 and 1; a fifth of them only sets the temperature."""
    rng = np.random.default_rng(seed)
    tokens = [tokens_of(t) for t in texts]
    words = context_vectors(tokens)
    vectors = TokenVectors(words)
    features = np.stack([pooled(t, vectors) for t in tokens])
    mean, scale = features.mean(0), features.std(0) + 1e-3
    labels = np.asarray(labels, np.float64)
    rest = rng.permutation(len(labels))
    held, used = rest[: len(rest) // 5], rest[len(rest) // 5:]
    layers = _trained((features[used] - mean) / scale, labels[used], rng)
    model = QualityModel(words, mean, scale, layers, 1.0)
    if len(held):
        logits, y = model.logits(features[held]), labels[held]
        # Label 1 may be far more frequent than the equal weights of the fit: shift to the true share as well.
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        layers[3] += np.log(share / (1 - share))
        logits = logits + np.log(share / (1 - share))
        loss = lambda t: np.mean(np.logaddexp(0, np.where(y == 1, -logits, logits) / t))
        model.temperature = float(min(np.geomspace(0.3, 20, 60), key=loss))
    return model


def fit_quality(texts: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS) -> QualityModel | None:
    """Fit on at most ``fit_texts`` labelled rows, chosen by a hash of their id.

    ``texts`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label``;
    labels other than 0 and 1 are ignored. Returns None without both labels.
    """
    # Choosing among the labels first keeps the texts out of every shuffle.
    chosen = labels.where("label in (0, 1)").orderBy(F.xxhash64("id"), "id", "label").limit(fit_texts)
    sample = texts.join(F.broadcast(chosen), "id").select("id", F.coalesce("text", F.lit("")).alias("text"), "label")
    rows = sample.toPandas().sort_values("id")  # bounded by fit_texts
    return fit(rows["text"].tolist(), rows["label"].to_numpy()) if rows["label"].nunique() == 2 else None


def score_quality(texts: DataFrame, model: QualityModel) -> DataFrame:
    """Probability of label 1 for every row of ``id`` and ``text``; null texts are scored as empty ones."""
    shared = texts.sparkSession.sparkContext.broadcast(model)  # bounded by the fitting texts

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        vectors = TokenVectors(model.words)
        for batch in batches:
            features = np.stack([pooled(tokens_of(t), vectors) for t in batch["text"]]) if len(batch) else np.zeros((0, FEATURES))
            yield pd.DataFrame({"id": batch["id"], "score": model.probabilities(features)})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInPandas(score, f"id {kind}, score double")


def document_quality(docs: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS, good_from: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality``. Rows are held out if the CRC-32 of their decimal id leaves 2
    when divided by 4. Returns ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from ``good_from`` on). Without both labels every score
    is 0.5.
    """
    held_out = F.col("crc") % 4 == 2
    crc = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    known = labels.select("doc_id", F.col("quality").alias("label")).where(crc % 4 != 2)
    rows = docs.select(F.col("doc_id").alias("id"), "text")
    model = fit_quality(rows, known.withColumnRenamed("doc_id", "id"), fit_texts)
    scored = score_quality(rows, model) if model else rows.select("id", F.lit(0.5).alias("score"))
    return (scored.withColumnRenamed("id", "doc_id").withColumn("crc", F.coalesce(crc, F.lit(0)))
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= good_from).cast("int").alias("predicted")))
