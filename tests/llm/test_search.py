"""Ranked search against scoring every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from adrank.llm import search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
rng = random.Random(11)
WORDS = ["The", "cat", "Dog", "ÉTÉ", "x1", "2024", "rare", "a_b", "sat", "on", "mat", "zeta"]


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: list, items: list, top: int) -> set:
    counts = [(key, Counter(terms(text))) for key, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, total = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for _, c in counts for t in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = set()
    for item, own in asked.items():
        found = []
        for (key, c), n in zip(counts, sizes):
            m = 50 + 50 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if score > 0 and key is not None:
                found.append((-score, key))
        out |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def texts():
    made = [" ".join(rng.choices(WORDS, k=rng.choice([1, 3, 3, 8, 8, 40, 300]))) for _ in range(300)]
    return [*enumerate(made + [None, "", "?! ", "cat " * 5000] + ["one of many copies"] * 60), (None, "cat dog")]


@pytest.mark.parametrize("top, batch", [(50, 10000), (3, 7)])
def test_equals_scoring_every_document(spark, monkeypatch, texts, top, batch):
    items = [(1, "the cat's dog"), (2, "été 2024, rare; été"), (3, None), (4, "nowhere"), (5, "one of many"),
             (6, " ".join(WORDS)), (7, "rare"), (7, "zeta"), (None, "mat")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'x' as id", "1 as n", "2 as m").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    monkeypatch.setattr(search, "QUERY_BYTES", 40)
    got = search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), top)
    rows = [tuple(r) for r in got.collect()]
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(rows) == len(set(rows)) and set(rows) == ranked(texts, items, top)


def test_empty_tables(spark, texts):
    docs, items = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert search.rank_documents(docs, items).count() == search.rank_documents(docs, some).count() == 0
    assert search.rank_documents(spark.createDataFrame(texts, "doc_id long, text string"), items).count() == 0
