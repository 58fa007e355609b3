"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log-probabilities, one row per hash bucket and one column
per language; it is broadcast (buckets x languages, whatever the corpus) and texts
are scored in batches by summing the rows of their n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adrank.llm.batches import class_sample, with_text_columns

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
# Characters scored together, times languages; a longer text is scored in parts.
CHARACTERS = 1 << 20
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all n-grams of texts, lower-cased, with a space at each end, and
    the position of the text that each belongs to, in rising order for every n."""
    padded = [f" {t.lower()} ".encode("utf-32-le", "surrogatepass") for t in texts]
    codes = np.frombuffer(b"".join(padded), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(p) // 4 for p in padded])
    found, owners = [], []
    for n in ORDERS:
        whole = text[:len(text) - n + 1] == text[n - 1:]
        mixed = np.full(len(whole), n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ codes[k:k + len(mixed)]) * MULTIPLIERS[k]
            mixed ^= mixed >> np.uint32(15)
        found.append((mixed >> np.uint32(16))[whole])
        owners.append(text[:len(whole)][whole])
    return np.concatenate(found), np.concatenate(owners)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages: log-probability of each n-gram
    prior: np.ndarray  # log-share of each language among labelled documents

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the number of the likeliest language and its posterior probability.

        Texts are scored in batches: a sparse matrix of n-grams by text, given by their
        positions, times the matrix of log-probabilities.
        """
        most = max(1, CHARACTERS // len(self.languages))
        pieces = [(i, t[at:at + most]) for i, t in enumerate(texts) for at in range(0, max(1, len(t)), most)]
        batch = np.cumsum([len(piece) for _, piece in pieces]) // most
        total = np.tile(self.prior, (len(texts), 1))
        for rows in np.split(np.arange(len(pieces)), np.flatnonzero(np.diff(batch)) + 1):
            buckets, owner = grams([pieces[i][1] for i in rows])
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sums = np.add.reduceat(self.weights[buckets], starts)
            np.add.at(total, np.array([pieces[i][0] for i in rows])[owner[starts]], sums)
        best = total.argmax(1)
        return best, 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)


def train_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                    per_language: int = 2000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from at most ``per_language`` labelled documents of each language.

    The classes' prior probabilities come from all labelled documents.  Rows with a null
    key, text or label teach nothing.  Languages are few, so their
    n-gram counts (at most BUCKETS each, summed by Spark) fit the driver.
    """
    rows = class_sample(docs.select(key, text, label).where(F.col(text).isNotNull()), key, label, per_language)

    def count(batches):
        for batch in batches:
            totals: dict[str, np.ndarray] = {}
            for value, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                own += np.bincount(grams([value])[0], minlength=BUCKETS)
            for lang, own in totals.items():
                buckets = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(buckets), pa.string()), pa.array(buckets, pa.int64()),
                     pa.array(own[buckets])], names=["lang", "bucket", "n"])

    counts = (rows.select(text, F.col(label).cast("string")).mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    matrix = np.full((BUCKETS, len(languages)), smoothing)
    matrix[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    share = {r["lang"]: r["n"] for r in docs.where(F.col(text).isNotNull()).groupBy(F.col(label).cast("string").alias("lang"))
             .agg(F.count("*").alias("n")).where(F.col("lang").isin(languages)).collect()}
    prior = np.array([share[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)), np.log(prior / prior.sum()))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability.

    A null text, one without a letter, or a model that learned no language gives
    ``und`` with score 0.  Existing columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def prepare():
        own = LanguageModel(**shared.value)

        def predict(texts: list) -> list:
            written = [i for i, t in enumerate(texts) if t and own.languages and any(map(str.isalpha, t))]
            langs, scores = ["und"] * len(texts), np.zeros(len(texts))
            if written:
                best, scores[written] = own.predict([texts[i] for i in written])
                for i, lang in zip(written, best.tolist()):
                    langs[i] = own.languages[lang]
            return [pa.array(langs, pa.string()), pa.array(scores)]

        return predict

    return with_text_columns(docs, text, "lang_pred string, score double", prepare)
