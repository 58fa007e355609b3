"""Toxicity: a support vector machine over a gap-tolerant subsequence string kernel.

Two words are alike if they share subsequences of three characters, each weighted
down by the characters it skips, so an insult with other letters slipped in stays
close to the plain one.  Nystroem landmarks turn the kernel into finite features.
Because the kernel is an inner product over (hashed) subsequences, the trained
machine folds into one weight per subsequence: a word's decision is the weighted
sum of its subsequences over its norm, exactly the landmark form.

A document labelled toxic holds toxic sentences among clean ones.  Training starts
from the words that stand far more often in toxic documents' sentences than in others,
then alternates between fitting and choosing each toxic document's most telling words.  A text scores as its
two worst words do: an insult that many toxic documents share has a wide margin and suffices
alone, while a word that merely resembles one, as some do by chance, needs a second.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adrank.llm.batches import class_sample, keep, slices, with_text_columns

BUCKETS = 1 << 17
SPAN = 6
DECAY = 0.6
# A longer run without spaces is scored in overlapping parts of this length.
LONGEST = 24
LANDMARKS = 400
TELLING = 5
# A word with this much excess over clean documents is learned whatever stands beside it; among many words it takes more.
SHARED = 5
# An insult that this part of the toxic documents share counts as much as two rare ones.
COMMON = 0.25
KNOWN_WORDS = 400_000
EDGES = ".,;:!?\"'()[]{}<>«»¿¡"
SENTENCE = re.compile(r"[.!?]+(?=\s|$)|\n+")
SPELLED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
# (second, third) character's distance from the first in every subsequence.
GAPS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]


def words_of(text: str) -> set[str]:
    """A text's distinct lower-case words; letters spelled out one by one form one more."""
    text = text.lower()
    words = set(text.split())
    if sum(len(w) == 1 for w in words) > 2:
        words.update(run.replace(" ", "") for run in SPELLED.findall(text))
    return words


def parts(word: str) -> list[str]:
    """What is scored for a word: itself, and its letters alone if other signs part them."""
    word = word.strip(EDGES)
    forms = [word] if word.isalpha() else [word, "".join(filter(str.isalpha, word))]
    return [form[i:i + LONGEST] for form in forms
            for i in range(0, max(1, len(form) - LONGEST // 2), LONGEST // 2 if len(form) > LONGEST else LONGEST)]


def slipped(words: list[str]) -> list[str]:
    """The words with one letter slipped in, so that training also sees such spellings."""
    out = []
    for word in words:
        if len(word) > 3:
            mark = zlib.crc32(word.encode("utf-8", "replace"))
            at = 1 + mark % (len(word) - 1)
            out.append(word[:at] + chr(ord("a") + mark // 64 % 26) + word[at:])
    return out


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and weight of every gapped subsequence of short words, one row per word."""
    width = max(map(len, words), default=0) + 2
    flat = "".join("^" + w + "$" + "\0" * (width - len(w) - 2 + SPAN) for w in words)
    codes = np.frombuffer(flat.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), width + SPAN)
    first = codes[:, :width] * np.uint32(0x9E3779B1)
    buckets, weights = [], []
    for j, k in GAPS:
        third = codes[:, k:k + width]
        mixed = (first ^ codes[:, j:j + width]) * np.uint32(0x85EBCA77)
        mixed = ((mixed ^ mixed >> np.uint32(13)) + third) * np.uint32(0xC2B2AE3D)
        buckets.append(mixed >> np.uint32(15))
        weights.append(np.where(third > 0, np.float32(DECAY ** (k - 2)), np.float32(0)))
    return np.concatenate(buckets, axis=1), np.concatenate(weights, axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # the machine's weight of each subsequence
    bias: float
    slope: float  # logistic scale from decision to probability
    offset: float

    def decide(self, words: list[str]) -> np.ndarray:
        """The machine's decision for each word."""
        if not words:
            return np.zeros(0)
        split = [parts(w) for w in words]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        flat = [p for own in split for p in own]
        out = np.empty(len(flat))
        order = np.argsort([len(p) for p in flat], kind="stable")
        for at in range(0, len(flat), 4096):
            rows = order[at:at + 4096]
            buckets, weights = subsequences([flat[i] for i in rows])
            norm = np.sqrt((weights * weights).sum(axis=1))
            out[rows] = (self.weights[buckets] * weights).sum(axis=1) / np.maximum(norm, 1e-9)
        return np.maximum.reduceat(out, np.cumsum(counts) - counts) + self.bias

    def probability(self, decision: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * decision + self.offset, -50, 50)))


NEVER = ToxicityModel(np.zeros(BUCKETS, np.float32), -1.0, 1.0, -4.0)


def fit_machine(positive: list[str], negative: list[str], share: np.ndarray, margin: np.ndarray,
                cost: float = 10.0) -> ToxicityModel:
    """Squared-hinge support vector machine on Nystroem features of two sets of words.

    ``share`` weighs each positive word, 1 on average; ``margin`` is the decision it should reach.
    """
    words = positive + negative
    y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
    goal = np.r_[margin, -np.ones(len(negative))]
    step = max(1, len(positive) // (LANDMARKS // 2)), max(1, len(negative) // (LANDMARKS // 2))
    landmarks = (positive[::step[0]] + negative[::step[1]])[:2 * LANDMARKS]
    buckets, weights = subsequences(landmarks)
    weights = weights / np.maximum(np.sqrt((weights * weights).sum(axis=1, keepdims=True)), 1e-9)
    # Only subsequences of some landmark have a row; the first row, of zeros, is all others'.
    used = np.unique(buckets)
    row = np.zeros(BUCKETS, np.int32)
    row[used] = np.arange(1, len(used) + 1)
    basis = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    np.add.at(basis, (row[buckets], np.arange(len(landmarks))[:, None]), weights)

    def kernel(rows: list[str]) -> np.ndarray:
        out = np.empty((len(rows), len(landmarks)))
        for at in range(0, len(rows), 256):
            own, w = subsequences(rows[at:at + 256])
            norm = np.maximum(np.sqrt((w * w).sum(axis=1, keepdims=True)), 1e-9)
            for i, (b, v) in enumerate(zip(row[own], w / norm), at):
                out[i] = v[b > 0] @ basis[b[b > 0]]
        return out

    values, vectors = np.linalg.eigh(kernel(landmarks))
    held = values > 1e-6 * values.max()
    whiten = vectors[:, held] / np.sqrt(values[held])
    x = np.c_[kernel(words) @ whiten, np.ones(len(words))]
    each = cost * np.r_[share * min(max(len(negative) / max(1, len(positive)), 0.2), 20), np.ones(len(negative))]
    u = np.zeros(x.shape[1])
    ridge = np.r_[np.ones(x.shape[1] - 1), 1e-3]
    for _ in range(30):  # Newton steps over the current support vectors
        inside = y * (x @ u - goal) < 0
        own = x[inside] * each[inside, None]
        new = np.linalg.solve(own.T @ x[inside] + np.diag(ridge), own.T @ goal[inside])
        if np.allclose(new, u, atol=1e-7):
            break
        u = new
    folded = np.zeros(BUCKETS, np.float32)
    folded[used] = basis[1:] @ (whiten @ u[:-1])
    return ToxicityModel(folded, float(u[-1]), 1.0, 0.0)


def fit_bags(bags: list[list[str]], excess: dict[str, float], plain: list[str], rounds: int = 3,
             negatives: int = 4000) -> ToxicityModel:
    """Learn from the telling words of each toxic document and from plain words.

    ``excess`` says how much more often a word stands in toxic sentences; a word weighs
    by it, so that one document's odd words count little beside what many share.  Of the
    plain words ``negatives`` are used at first, evenly chosen, and then those that come
    out wrong; all of them are checked each round.
    """
    if not bags or not plain:
        return NEVER
    harmless = set(plain)
    plain = sorted({p for w in plain if len(w) <= LONGEST for p in parts(w)})
    near = plain[::max(1, len(plain) // negatives)]
    # Of 2**n harmless words seen n times, about one stands in toxic documents alone by mere chance.
    shared = max(SHARED, np.log2(len(excess)))
    # Several insults often stand together: the first does not speak for others that many documents share.
    telling = {max(bag, key=lambda w: (excess[w], w)) for bag in bags} | {w for w in excess if excess[w] >= shared}
    for _ in range(rounds):
        heard = {}
        for w in telling:
            # An odd sign beside a plain word doesn't make the word an insult.
            for p in set(parts(w)) - harmless:
                heard[p] = max(heard.get(p, 0), excess[w])
        positive = sorted(heard)
        if not positive:
            return NEVER
        slips = slipped(positive)
        share = np.array([heard[p] for p in positive] + [heard[p] for p in positive if len(p) > 3], float)
        margin = 1 + 2 * np.minimum(1, share / (COMMON * len(bags)))
        model = fit_machine(positive + slips, near, share / share.mean(), margin)
        wrong = model.decide(plain)
        hard = np.argsort(-wrong, kind="stable")[:negatives // 4]
        near = sorted({*near, *(plain[i] for i in hard if wrong[i] > -1)} - set(positive))
        flat = model.decide([w for bag in bags for w in bag])
        ends = np.cumsum([len(bag) for bag in bags])
        telling = {bag[i] for bag, end in zip(bags, ends)
                   for own in [flat[end - len(bag):end]] for i in {int(own.argmax()), *np.flatnonzero(own > 0.5)}}
    return model


def calibrated(model: ToxicityModel, toxic: np.ndarray, clean: np.ndarray, odds: float) -> ToxicityModel:
    """Fit the logistic scale from documents' decisions to labels (Platt's targets).

    ``odds`` says how many clean labels there are to a toxic one, whatever was sampled.
    """
    x = np.concatenate([toxic, clean])
    target = np.r_[np.full(len(toxic), (len(toxic) + 1) / (len(toxic) + 2)),
                   np.full(len(clean), 1 / (len(clean) + 2))]
    weight = np.r_[np.ones(len(toxic)), np.full(len(clean), odds * len(toxic) / max(1, len(clean)))]
    a = np.c_[x, np.ones(len(x))]
    u = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ u, -30, 30)))
        grad = a.T @ (weight * (p - target)) + 1e-2 * u
        hess = (a * (weight * p * (1 - p))[:, None]).T @ a + 1e-2 * np.eye(2)
        move = np.linalg.solve(hess, grad)
        u -= move * min(1.0, 2 / np.abs(move).max())
        if np.abs(move).max() < 1e-6:
            break
    return ToxicityModel(model.weights, model.bias, float(max(u[0], 1e-3)), float(u[1]))


def sentence_words(rows: DataFrame) -> DataFrame:
    """``doc, toxic, sentence, word``: the distinct words of each sentence of ``doc, toxic, text``."""
    def split(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                found = [(d, t, zlib.crc32(s.encode("utf-8", "replace")), w) for d, t, text in zip(*(c.to_pylist() for c in part.columns))
                         for s in set(SENTENCE.split(text.lower())) for w in {w.strip(EDGES) for w in words_of(s)} if w]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                    zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.string()))] if found else [
                        pa.array([], kind) for kind in (pa.int64(), pa.int32(), pa.int64(), pa.string())],
                    names=["doc", "toxic", "sentence", "word"])

    return rows.select("doc", "toxic", "text").mapInArrow(split, "doc long, toxic int, sentence long, word string")


def text_judge(model: ToxicityModel) -> Callable[[list], np.ndarray]:
    """Decides on texts: the sum over the two worst places of words, each from -1 to 3."""
    known = {}

    def second(text: str, bag: set[str], worst: str) -> float:
        if text.lower().split().count(worst) > 1:
            return known[worst]
        return max((known[w] for w in bag if w != worst), default=-1.0)

    def judge(texts: list) -> np.ndarray:
        if len(known) > KNOWN_WORDS:
            known.clear()
        bags = [words_of(t) if t else set() for t in texts]
        fresh = list(set().union(*bags).difference(known))
        known.update(zip(fresh, np.clip(model.decide(fresh), -1, 3).tolist()))
        out = np.full(len(texts), -2.0)
        for i, (text, bag) in enumerate(zip(texts, bags)):
            worst = max(bag, key=known.__getitem__, default=None)
            if worst is not None and known[worst] > -1:
                out[i] = known[worst] + second(text, bag, worst)
        return out

    return judge


def decisions(rows: DataFrame, model: ToxicityModel) -> dict[int, np.ndarray]:
    """The decisions on both labels' documents ``doc, toxic, text``."""
    def prepare():
        judge = text_judge(model)
        return lambda texts: [pa.array(judge(texts))]

    found = (with_text_columns(rows.select("doc", "toxic", "text"), "text", "decision double", prepare)
             .groupBy("doc", "toxic").agg(F.max("decision").alias("decision")).collect())
    return {label: np.sort([r["decision"] for r in found if r["toxic"] == label]) for label in (0, 1)}


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", per_class: int = 1500, plain_words: int = 50_000) -> ToxicityModel:
    """Learn from the sentences of at most ``per_class`` whole documents of each label.

    A sentence has its document's label.  Words that stand at least TELLING times as
    often in toxic sentences as in clean ones may be insults, so a clean text that quotes one does
    not clear it.  The driver gets those words of toxic documents and at most
    ``plain_words`` others, chosen by hash; counting and scoring are done by Spark.
    Null texts and labels teach nothing; without both labels nothing is toxic.
    """
    known = labels.select(F.col(key), F.col(label).cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    chosen = class_sample(known, key, "toxic", per_class)
    rows = docs.select(key, F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), key)
    rows = keep(rows.select(F.xxhash64(key).alias("doc"), "toxic", "text"), "labelled-texts")
    words = keep(sentence_words(rows), "sentence-words")
    sizes = {r["toxic"]: r["n"] for r in words.select("toxic", "doc").distinct().groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return NEVER
    # Where toxic documents are few, a single clean one still weighs as one.
    rate = max(1.0, sizes[1] / sizes[0])
    # Neither one document's favourite word nor one sentence in many copies counts more than once.
    held = words.groupBy("word", "toxic").agg(F.least(F.count_distinct("doc"), F.count_distinct("sentence")).alias("n"))
    of = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0))
    counts = keep(held.groupBy("word").agg(of(1).alias("seen"), (of(0) * F.lit(rate)).alias("expected")), "word-counts")
    telling = counts.where(F.col("seen") > F.lit(TELLING) * F.col("expected"))
    bags, excess = {}, {}
    for r in words.where("toxic = 1").select("doc", "word").distinct().join(telling, "word").orderBy("doc", "word").toLocalIterator():
        bags.setdefault(r["doc"], []).append(r["word"])
        excess[r["word"]] = r["seen"] - r["expected"]
    plain = counts.where(F.col("seen") <= F.lit(TELLING) * F.col("expected")).orderBy(F.desc("expected"), F.xxhash64("word"), "word").limit(plain_words)
    model = fit_bags(list(bags.values()), excess, [r["word"] for r in plain.collect()])
    if model is NEVER:
        return NEVER
    decided = decisions(rows, model)
    labelled = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    return calibrated(model, decided[1], decided[0], labelled[0] / labelled[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    A null or empty text has no word and gets the score of the most harmless one.
    Existing columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def prepare():
        own = ToxicityModel(**shared.value)
        judge = text_judge(own)

        def score(texts: list) -> list:
            found = own.probability(judge(texts))
            return [pa.array(found), pa.array((found >= threshold).astype(np.int32))]

        return score

    return with_text_columns(docs, text, "score double, predicted int", prepare)
