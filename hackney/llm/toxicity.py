"""Toxicity scores from a bidirectional GRU over words and their characters.

A text is read in overlapping windows, so one insult in a long document weighs as much
as in a short one; the document's score is that of its worst window. Each word enters
the network with what labelled texts say of the word itself and of its character
n-grams, which also catches new forms of known insults. These leanings are log odds
from one half of the training sample, and the network learns from the other half, so
it sees them as they are for unread texts.

Training takes a bounded sample of labelled documents: ``SAMPLE`` of each label, those
with the least hash of their id, and of texts over ``MAX_SAMPLE_CHARS`` as much in parts
spread over them. Only whole documents are labelled, so each is represented by the window
that scores worst, chosen again after a first fit. Scoring reads every text whole.

Defined cases: null and empty texts are scored like a text of unknown words; labels
other than 0 and 1 aren't used; without training texts of both labels every score is
0; repeated rows are scored alike; an empty table gives an empty result. Extra columns
pass through ``drop_toxic`` unchanged.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.gru import AttentiveGru
from hackney.llm.tables import free_name, read_table

THRESHOLD = 0.7
SAMPLE = 1500
# Longer texts are learnt from by parts spread evenly over them.
MAX_SAMPLE_CHARS = 50_000
SAMPLE_PARTS = 10
SEED = 7

WINDOW = 32
STRIDE = 24
HIDDEN = 8
FEATURES = 4
GRAMS = (3, 4, 5)
MARKS = ".,;:!?\"'()[]{}<>*-_«»¡¿"

# Texts whose windows a task holds at a time.
TEXTS_AT_ONCE = 200
# Words whose features a task remembers.
REMEMBERED = 400_000


def character_grams(word: str) -> set[str]:
    framed = f"<{word}>"
    return {framed[i : i + n] for n in GRAMS for i in range(len(framed) - n + 1)}


def leanings(texts: Iterable[set[str]], labels: list[int]) -> dict[str, float]:
    """Log odds of label 1 for what occurs in three texts or more, where they are clear."""
    with_one = sum(labels)
    without = len(labels) - with_one
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for found, label in zip(texts, labels):
        counts[label].update(found)
    odds = {}
    for item in counts[0].keys() | counts[1].keys():
        a, b = counts[1][item], counts[0][item]
        lean = math.log((a + 0.5) / (with_one + 1)) - math.log((b + 0.5) / (without + 1))
        if a + b >= 3 and abs(lean) >= 1:
            odds[item] = lean
    return odds


class WordFeatures:
    """Feature rows of words, remembered by word."""

    def __init__(self, word_odds: dict[str, float], gram_odds: dict[str, float]):
        self.word_odds, self.gram_odds = word_odds, gram_odds
        self._forget()

    def _forget(self) -> None:
        self.at: dict[str, int] = {}
        self.rows = np.zeros((1 << 12, FEATURES), np.float32)

    def __getstate__(self) -> dict:
        return {"word_odds": self.word_odds, "gram_odds": self.gram_odds}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _row(self, word: str) -> tuple[float, ...]:
        word = word.strip(MARKS)
        grams = character_grams(word)
        odds = [self.gram_odds[g] for g in grams & self.gram_odds.keys()] if grams else []
        total = sum(odds) / max(1, len(grams))
        return self.word_odds.get(word, 0.0) / 4, max(odds, default=0.0) / 4, total / 4, 1.0

    def of(self, text: str | None) -> np.ndarray:
        """A feature row per word; one row of zeros for a text without words."""
        words = (text or "").lower().split()
        if not words:
            return np.zeros((1, FEATURES), np.float32)
        if len(self.at) > REMEMBERED:
            self._forget()
        for word in set(words).difference(self.at):
            at = self.at[word] = len(self.at)
            if at == len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.rows[at] = self._row(word)
        return self.rows[list(map(self.at.__getitem__, words))]


def windows(features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping windows of some texts, their masks, and each text's first window."""
    counts = np.array([1 + max(0, -(-(len(f) - WINDOW) // STRIDE)) for f in features])
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    x = np.zeros((counts.sum(), WINDOW, FEATURES), np.float32)
    mask = np.zeros((counts.sum(), WINDOW), bool)
    for first, count, rows in zip(firsts, counts, features):
        padded = np.zeros(((count - 1) * STRIDE + WINDOW, FEATURES), np.float32)
        padded[: len(rows)] = rows
        places = np.arange(count)[:, None] * STRIDE + np.arange(WINDOW)
        x[first : first + count] = padded[places]
        mask[first : first + count] = places < len(rows)
    return x, mask, firsts


class ToxicityModel:
    """Word features and the network that reads them; without a network, all scores are 0."""

    def __init__(self, features: WordFeatures, network: AttentiveGru | None):
        self.features, self.network = features, network

    def scores(self, texts: list[str | None]) -> np.ndarray:
        found = np.zeros(len(texts))
        for at in range(0, len(texts) if self.network else 0, TEXTS_AT_ONCE):
            part = texts[at : at + TEXTS_AT_ONCE]
            x, mask, firsts = windows([self.features.of(t) for t in part])
            found[at : at + len(part)] = np.maximum.reduceat(self.network.scores(x, mask), firsts)
        return found


def train(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit word features on every other text of each label and the network on the rest."""
    order = sorted(range(len(labels)), key=labels.__getitem__)
    texts, labels = [texts[i] for i in order], [labels[i] for i in order]
    words = [{w.strip(MARKS) for w in t.lower().split()} for t in texts[::2]]
    # One document's n-grams at a time, which take far more memory than its words.
    grams = (set().union(*map(character_grams, found)) for found in words)
    features = WordFeatures(leanings(words, labels[::2]), leanings(grams, labels[::2]))
    known = np.array(labels[1::2], np.float32)
    if len(set(labels[::2])) < 2 or len(set(labels[1::2])) < 2:
        return ToxicityModel(features, None)
    x, mask, firsts = windows([features.of(t) for t in texts[1::2]])
    lasts = np.append(firsts[1:], len(x))
    network = AttentiveGru(FEATURES, HIDDEN, SEED)
    worst = x[..., :2].sum(axis=2).max(axis=1)
    for epochs in (20, 20):
        chosen = np.array([a + int(worst[a:b].argmax()) for a, b in zip(firsts, lasts)])
        # Small samples get as many steps as large ones.
        repeats = max(1, 512 // len(chosen))
        network.fit(x[chosen], mask[chosen], known, epochs * repeats, 0.02, SEED)
        worst = network.scores(x, mask)
    return ToxicityModel(features, network)


def spread_parts(text_col: str, most: int = MAX_SAMPLE_CHARS, parts: int = SAMPLE_PARTS) -> Column:
    """A text of at most ``most`` characters as it is, and of a longer one equal parts from start to end."""
    text, size = F.col(text_col), most // parts - 1
    last = F.length(text) - size
    at = lambda i: (i * last / (parts - 1)).cast("int") + 1
    spread = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.substring(text, at(i), F.lit(size)))
    return F.when(F.length(text) > most, F.array_join(spread, "\n")).otherwise(text)


def train_on(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = SAMPLE,
) -> ToxicityModel:
    """Train on at most ``sample`` documents of each label.

    A task does the training, so Spark's driver holds only the finished model.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    order = F.xxhash64("id"), F.col("id")
    picked = [known.where(F.col("label") == label).orderBy(*order).limit(sample) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), spread_parts(text_col).alias("text")).where("text IS NOT NULL")
    # At most twice the sample size, so it is always small enough to broadcast.
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    rows = texts.join(chosen, "id").select("text", "label", F.xxhash64("id").alias("at"))
    trained = rows.repartition(1).mapInPandas(trained_model, "model binary").head()
    return pickle.loads(trained["model"]) if trained else train([], [])


def trained_model(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row with the model that the rows of all parts teach; none without rows."""
    parts = list(parts)
    if parts:
        rows = pd.concat(parts).sort_values(["label", "at", "text"])
        model = train(rows["text"].tolist(), rows["label"].tolist())
        yield pd.DataFrame({"model": [pickle.dumps(model)]})


def toxicity(model: ToxicityModel, text_col: str, spark: SparkSession) -> Column:
    """The score of a text column, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    def batches(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(shared.value.scores(list(texts)))

    return F.pandas_udf(batches, "double")(F.col(text_col))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without those scored at the threshold or above."""
    model = train_on(docs, labels, id_col, text_col)
    score = free_name(docs, "score")
    scored = docs.withColumn(score, toxicity(model, text_col, docs.sparkSession))
    return scored.where(F.col(score) < THRESHOLD).select(*docs.columns)


def held_out(id_col: str) -> Column:
    """Whether a document is kept from training, a third of all by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from the rows not held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_on(docs, labels.where(~held_out("doc_id")))
    return docs.select(
        "doc_id", held_out("doc_id").alias("held_out"), toxicity(model, "text", spark).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
