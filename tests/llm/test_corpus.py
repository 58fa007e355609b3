"""The corpus operators against plain versions on small made-up texts: nulls, empty and
long texts, ties, repeated rows, empty tables and extra columns with clashing names."""

import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from adrank.llm import (batches, bpe, language, lengths, lines, personal, phrases, simhash, substrings,
                        toxicity, vectors)

from . import plain

rng = random.Random(3)
VOCABULARY = ["".join(rng.choices("abcdeorst", k=rng.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


SHARED, PASSAGE = prose(60), prose(20)
# Made-up documents; every list of them ends with a repeated row.
TEXTS = [None, "", " \n ", "A b", prose(200), f"{prose(40)} {SHARED} {prose(50)}", f"{SHARED} {prose(10)}",
         f"{prose(9)}\n{PASSAGE}\n{SHARED}", f"{prose(5)}\n{PASSAGE}\n{SHARED}\nx", prose(30000), "Ünï çödé " * 30,
         f"X {PASSAGE.upper()}! {PASSAGE}", "a\nb\n" * 40, SHARED + " end", SHARED + " END", "z" * 3000]
ROWS = [(i, t, 7) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], 7)]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns are named like results and like names used inside."""
    return spark.createDataFrame(ROWS, "doc_id long, text string, n_words int").withColumn(
        "id", F.lit("x")).withColumn("body", F.lit(1)).withColumn("token_ids", F.lit(0)).repartition(3)


def test_encoding_equals_the_public_library_and_decodes(docs):
    known = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(bpe.read_ranks())})
    got = bpe.encode_texts(docs).collect()
    assert len(got) == len(ROWS)
    for row in got:
        assert list(row.token_ids) == known.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    counts = bpe.count_tokens(docs).collect()
    assert {(r.doc_id, r.n_tokens) for r in counts} == {(r.doc_id, len(r.token_ids)) for r in got}


def test_long_and_odd_pieces_encode_alike():
    encoder = bpe.ByteBpe(bpe.read_ranks())
    pieces = ["".join(rng.choices("aeinrst éあ", k=n)).encode() for n in (1, 2, 9, 40, 100, 127) for _ in range(20)]
    for piece, ids in zip(pieces, encoder.encode_pieces(pieces)):
        whole = encoder.rank.get(piece)
        assert ids.tolist() == ([whole] if whole is not None else encoder._merge_long(piece).tolist())


def test_encoding_takes_little_memory_beside_the_texts(spark, monkeypatch):
    texts = [TEXTS[9][:4000]] * 1000
    frame = spark.createDataFrame([("a",)], "text string")
    # The function that a task runs, called here so that its memory can be traced.
    monkeypatch.setattr(type(frame), "mapInArrow", lambda self, run, schema: run)
    for operator in bpe.encode_texts, bpe.count_tokens:
        run = operator(frame)
        tracemalloc.start()
        try:
            rows = sum(part.num_rows for part in run(iter([pa.RecordBatch.from_pydict({"text": texts})])))
            peak = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert rows == len(texts)
        assert peak < 50 << 20


def test_length_histogram_answers_every_limit(spark):
    sizes = [0, 0, 3, 5, 5, 5, 1024, 5000]
    found = lengths.length_histogram(spark.createDataFrame([(n,) for n in sizes + [None]], "n_tokens long"))
    sizes.append(0)
    for row in found.collect():
        n = row.n_tokens
        assert row.n_docs == sizes.count(n)
        assert row.docs_at_least == sum(s >= n for s in sizes)
        assert row.tokens_at_least == sum(s for s in sizes if s >= n)
        assert row.truncated_tokens == sum(min(s, n) for s in sizes)
        assert row.quantile == sum(s <= n for s in sizes) / len(sizes)
    assert tuple(lengths.tokens_within(found, 4).first()) == (3 + 4 * 5, 5)
    assert lengths.length_quantile(found, 0.5).first().n_tokens == 5


def test_simhash_groups_equal_pairwise_comparison(docs):
    prints = {i: plain.fingerprint(t) for i, t, _ in ROWS}
    groups = plain.groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(ROWS)
    assert all(r["print"] % 2**64 == prints[r.doc_id] and r.component_id == groups[r.doc_id] for r in got)


def test_trie_walk_finds_all_close_pairs(monkeypatch):
    monkeypatch.setattr(simhash, "FRONTIER", 500)
    one, two = (np.unique(np.random.default_rng(s).integers(0, 1 << 18, 900, dtype=np.uint64)) for s in (1, 2))
    got = {(i, j) for a, b in simhash.walk(one, two, 2) for i, j in zip(a.tolist(), b.tolist())}
    assert got == {(i, j) for i, j in zip(*map(np.ndarray.tolist, np.nonzero(np.bitwise_count(one[:, None] ^ two) <= 2)))}


def test_crowded_subtries_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash.subtries, "__defaults__", (16,))
    prints = [int(x) for x in np.unique(np.random.default_rng(5).integers(0, 1 << 10, 200))]
    found = simhash.components(simhash.close_prints(spark.createDataFrame([(p,) for p in prints], "print long")))
    root = {r.node: r.component for r in found.collect()}
    groups = plain.groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    assert all((groups[a] == groups[b]) == (root.get(a, a) == root.get(b, b)) for a in prints for b in prints)


def test_repeated_passages_equal_counting_all_windows(docs):
    expected = dict(zip([i for i, *_ in ROWS], plain.without_repeats([t for _, t, _ in ROWS])))
    got = substrings.remove_repeats(docs).collect()
    assert len(got) == len(ROWS)
    assert all((r.n_words, r.n_removed, r.kept) == expected[r.doc_id] for r in got)


def test_line_runs_equal_reading_in_order(docs):
    own = {i: t for i, t, _ in ROWS if t is not None}
    expected = dict(zip(own, plain.without_earlier_lines(list(own.values()))))
    got = lines.remove_repeated_lines(docs).collect()
    assert len(got) == len(ROWS)
    assert all(r.text == expected.get(r.doc_id) for r in got)


def test_runs_with_a_letter_go_and_lone_signs_stay(spark):
    """Made-up texts of few short lines; each stands in two rows."""
    draw = random.Random(8)
    texts = ["Menu\nHome\n\nfirst", "Home\n\nsecond\nMenu", "\n\n", "Menu\n \n\nHome\n",
             "if x {\n}\n}\n---\n7", "}\n---\nif x {\n}\n}\n---\n8\n}"]
    texts += ["\n".join(draw.choices(["", " ", "a", "b", "c", "}", "--"], k=draw.randint(1, 9))) for _ in range(60)]
    texts += ["\n".join(draw.choices(["", "", "}", f"own {i}", "d"], k=12)) for i in range(40)]
    texts += ["top\n" + "\n" * draw.randint(5, 40) + "end" for _ in range(12)]
    frame = spark.createDataFrame([*enumerate(texts)] * 2, "doc_id long, text string")
    got = lines.remove_repeated_lines(frame).collect()
    expected = plain.without_earlier_lines(texts)
    assert expected[1] == "second" and expected[5] == "}\n---\n8\n}" and len(got) == 2 * len(texts)
    assert all(r.text == expected[r.doc_id] for r in got)


def test_contamination_equals_trying_every_window(spark, docs):
    items = [(1, PASSAGE), (2, "a b"), (3, None), (4, "?!"), (5, PASSAGE + " more"), (5, PASSAGE)]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = plain.benchmark_hits({i: t for i, t, _ in ROWS}, items)
    got = phrases.contamination(docs, table).collect()
    assert len(got) == len(ROWS)
    assert all((r.n_words, r.n_hit, r["items"]) == expected[r.doc_id] for r in got)
    near = PASSAGE.split()
    near.insert(7, "inserted")
    changed = spark.createDataFrame([(1, " ".join(near)), (2, prose(50))], "doc_id long, text string")
    assert {r.doc_id for r in phrases.proximity_matches(changed, table).collect()} == {1}


def test_vectors_link_like_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(12, 8))
    rows = [(i, [float(x) for x in base[i % 12] + 0.12 * draw.normal(size=8)], i % 2) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 8, 0), (303, [float("nan")] * 8, 0), (304, rows[0][1], None)]
    got = {r.vec_id: r for r in vectors.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), recall=1.0).collect()}
    m = np.array([v for i, v, _ in rows[:301]], np.float32).astype(float)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    label = np.array([x for *_, x in rows[:301]])
    near = (m @ m.T >= 0.93) & (label[:, None] == label)
    groups = plain.groups(list(range(301)), lambda a, b: near[a, b])
    assert all((got[i].n_links, got[i].component_id) == (near[i].sum() - 1, groups[i]) for i in range(301))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(301, 305))


@pytest.mark.parametrize("group", [0, 40, 1500])
def test_index_finds_links_without_comparing_all(spark, monkeypatch, group):
    """Scattered vectors with no links, few links or a hot group of near copies."""
    draw = np.random.default_rng(6)
    scattered = draw.normal(size=(3000, 32))
    near = scattered[:group // 10 or 1][np.arange(group) % (group // 10 or 1) if group < 1000 else np.zeros(group, int)]
    rows = np.concatenate([scattered, near + 0.25 * draw.normal(size=near.shape)]).astype(np.float32)
    m = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    monkeypatch.setattr(vectors, "CELL", 16)
    placed, place = [], vectors.placed_vectors
    monkeypatch.setattr(vectors, "placed_vectors", lambda *a: placed.append(place(*a)) or placed[-1])
    got = vectors.near_vectors(spark.createDataFrame(
        [(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, label int"))
    true = int((m @ m.T >= 0.93).sum()) - len(m)
    outside = (m[:3000] @ m[:3000].T >= 0.93).sum() - 3000
    found = {r.vec_id: r.n_links for r in got.collect()}
    assert 0.9 * true <= sum(found.values()) <= true and outside == 0 and (true > 0) == (group > 0)
    sizes = placed[0].groupBy("cell").agg(F.count("*").alias("members"))
    compared = (placed[0].select(F.explode("visits").alias("cell"), "id").where("id < 3000").join(sizes, "cell")
                .agg(F.sum("members")).first()[0])
    assert compared < 0.25 * 3000 * len(rows)


def test_sample_of_a_label_with_millions_of_rows(spark):
    rows = spark.range(9_000_000).withColumn("lang", F.when(F.col("id") < 30, "rare").otherwise("common"))
    got = batches.class_sample(rows, "id", "lang", 100).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in got} == {"rare": 30, "common": 100}


def test_held_out_languages_and_odd_texts(spark):
    letters = {"xx": "abcde ", "yy": "defgh "}
    rows = [(i, "".join(rng.choices(letters[k], k=80)), k) for i in range(60) for k in letters]
    frame = spark.createDataFrame(rows + [(0, None, "xx"), (1, "123", None)], "doc_id long, text string, lang string")
    model = language.train_languages(frame.where("doc_id < 40"))
    got = language.predict_languages(frame, model).collect()
    assert all(r.lang_pred == (r.lang if r.text and r.lang else "und") for r in got)
    assert all(0 <= r.score <= 1 for r in got)


def test_languages_equal_plain_naive_bayes(spark, monkeypatch):
    texts = [prose(n) for n in (3, 50, 4000, 1, 7)] + ["Ünï çödé", "x"]
    frame = spark.createDataFrame([(i, t, "ab"[i % 2] * 2) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.train_languages(frame)
    monkeypatch.setattr(language, "CHARACTERS", 1 << 40)
    best, score = model.predict(texts)
    for i, text in enumerate(texts):
        total = model.prior + sum(model.weights[b] for b in language.grams([text])[0])
        assert best[i] == total.argmax() and score[i] == pytest.approx(1 / np.exp(total - total.max()).sum())
    monkeypatch.setattr(language, "CHARACTERS", 5000)
    assert (model.predict(texts)[0] == best).all()
    assert np.allclose(np.exp(model.prior), [4 / 7, 3 / 7])


@pytest.mark.parametrize("quoting", [False, True])
def test_held_out_toxic_documents(spark, quoting):
    """Made-up insults with changing endings among made-up words, 60 documents of each label to
    learn from; in the second case a clean text names every insult that they use."""
    endings = ["", "er", "ix"] if quoting else [w[:3] for w in VOCABULARY]
    insult = lambda ends: rng.choice(["zxkolp", "wuqmif"]) + rng.choice(ends)
    toxic = [f"{prose(30)} {insult(ends)} {prose(20)}. {insult(ends)} {prose(5)}"
             for ends, n in ((endings, 60), ([w[:3] for w in VOCABULARY], 30)) for _ in range(n)]
    clean = [prose(60) for _ in range(90)]
    learn = [(i, t, 1) for i, t in enumerate(toxic[:60])] + [(100 + i, t, 0) for i, t in enumerate(clean[:60])]
    if quoting:
        learn.append((200, "They said " + " ".join(s + e for s in ("zxkolp", "wuqmif") for e in endings), 0))
    rows = spark.createDataFrame(learn + [(300, None, 1), (None, "x", 0), (301, "", 0)], "doc_id long, text string, toxic int").repartition(3)
    model = toxicity.train_toxicity(rows.drop("toxic"), rows.drop("text"))
    held = spark.createDataFrame([(t, y, "x") for y, own in ((1, toxic[60:]), (0, clean[60:])) for t in own]
                                 + [("so w.u.q.m.i.f it is", 1, "x"), (None, 0, "x"), ("", 0, "x"), (clean[61] * 300, 0, "x")],
                                 "text string, label int, score string")
    got = toxicity.score_toxicity(held, model).groupBy("label").agg(F.avg("predicted").alias("p")).collect()
    share = {r.label: r.p for r in got}
    assert share[1] > 0.9 and share[0] < 0.1


def test_insults_that_stand_together_are_all_learned():
    """Made-up insults; one of them is the most frequent in every text, and a plain word carries odd signs."""
    together = ["zxkolp", "wuqmif", "hyvvug"]
    plain_words = sorted(set(VOCABULARY))
    bags = [[*together, f"{plain_words[7]}###"] for _ in range(30)]
    model = toxicity.fit_bags(bags, {"zxkolp": 30, "wuqmif": 29, "hyvvug": 28, f"{plain_words[7]}###": 1}, plain_words)
    assert (model.decide(together) > 0).all() and (model.decide(plain_words) < 0).all()


def test_words_frequent_by_chance_are_not_insults():
    """Made-up insults among thousands of made-up words, of which many happen to stand in toxic texts only."""
    own = random.Random(5)
    syllables = [a + b for a in "bdlmnrst" for b in "aeio"]
    words = sorted({"".join(own.choices(syllables, k=own.randint(2, 4))) for _ in range(12_000)})
    own.shuffle(words)
    chance, plain_words, unseen = words[:4000], words[4000:8000], words[8000:]
    insults = ["zxkolp", "wuqmif", "hyvvug"]
    excess = dict.fromkeys(insults, 100) | {w: 5 + i % 4 if i < 1000 else 1 for i, w in enumerate(chance)}
    bags = [[insults[i % 3], *own.sample(chance, 40)] for i in range(300)]
    model = toxicity.fit_bags(bags, excess, plain_words)
    assert (model.decide(insults) > 0).all() and (model.decide(unseen) < 0).mean() > 0.99


def test_shared_insults_count_alone_and_rare_ones_in_pairs():
    """Made-up insults: one is in every toxic text, the others are in few."""
    plain_words = sorted(set(VOCABULARY))
    rare = ["".join(random.Random(i).choices("fghjkquvwxyz", k=8)) for i in range(10)]
    bags = [["zxkolp", rare[i % 10], rare[(i + 1) % 10]] for i in range(60)]
    model = toxicity.fit_bags(bags, {"zxkolp": 60} | dict.fromkeys(rare, 6), plain_words)
    judge = toxicity.text_judge(model)
    text = " ".join(plain_words[:50])
    shared, one, two, twice, none, empty, null = judge(
        [f"{text} Zxkolp", f"{text} {rare[0]}", f"{rare[1]} {text} {rare[0]}", f"{rare[0]} {text} {rare[0]}", text, "", None])
    assert min(shared, two, twice) > one + 1 and one > none >= empty == null == -2


def test_personal_data_keeps_plain_matches_and_adds_others(spark):
    """All persons, cards and numbers here are made up."""
    kinds = ["mail {}.x@m{}.example.com", "call +1 ({}) 555-{:04d}", "host 10.0.{}.{}"]
    texts = [f"{prose(6)} {rng.choice(kinds).format(rng.randint(200, 250), rng.randint(1, 9))} {prose(6)}" for _ in range(150)]
    model = personal.fit_spans([e for t in texts for e in personal.examples(t)])
    rows = [(1, "so 4111 1111 1111 1111, a@b@c.de 1.2.3.400"), (2, None), (3, ""), (4, "call (212) 555-0007 now please"), (5, "1" * 20000)]
    got = {r.doc_id: r for r in personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert got[1].base_spans == "email:26:32,card:3:22" and set(got[1].base_spans.split(",")) <= set(got[1].spans.split(","))
    assert got[2].spans == got[3].spans == got[5].base_spans == ""
    assert got[4].base_spans == "" and got[4].spans == "phone:5:19"


def test_added_personal_data_held_out(spark):
    """Made-up addresses and numbers in unusual forms, next to figures that are no personal data."""
    name, digits = lambda: rng.choice(VOCABULARY), lambda n: "".join(rng.choices("0123456789", k=n))
    usual = lambda: rng.choice([f"{name()}.{name()}@{name()}.example.com", f"+1 ({digits(3)}) {digits(3)}-{digits(4)}"])
    figures = lambda: rng.choice([f"{digits(3)} {name()}", f"v{digits(1)}.{digits(2)}", f"{digits(4)}-{digits(2)}", f"{name()} at {name()}"])
    rows = [(i, f"{prose(5)} {usual()} {prose(5)} {figures()} {prose(6)}") for i in range(300)]
    model = personal.train_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    hidden = lambda: rng.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{name()} at {name()} dot com"])
    held, true = [], set()
    for i in range(200):
        before, span = f"{prose(6)} {figures()} {prose(6)} ", hidden()
        held.append((i, f"{before}{span} {prose(6)}"))
        true.add((i, len(before), len(before) + len(span)))
    got = personal.find_personal_data(spark.createDataFrame(held, "doc_id long, text string"), model).collect()
    found = {(r.doc_id, *map(int, s.split(":")[1:])) for r in got for s in r.spans.split(",") if s}
    assert len(found & true) > 0.8 * len(true) and len(found & true) > 0.8 * len(found)


@pytest.mark.parametrize("line", ["a1b\n", "7 ", "x" * 300 + "9\n", "a@b\t"])
def test_long_texts_are_searched_in_linear_time(line):
    def seconds(n):
        start = time.perf_counter()
        personal.stretches(line * n, [])
        return time.perf_counter() - start
    assert min(seconds(40_000) for _ in range(3)) < 4 * min(seconds(20_000) for _ in range(3)) + 0.05


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert all(x.count() == 0 for x in (
        bpe.encode_texts(none), simhash.near_duplicates(none), substrings.remove_repeats(none),
        lines.remove_repeated_lines(none), phrases.contamination(none, items), lengths.length_histogram(bpe.count_tokens(none)),
        vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
        personal.find_personal_data(none, personal.train_spans(none)),
        toxicity.score_toxicity(none, toxicity.train_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))),
        language.predict_languages(none, language.train_languages(none.withColumn("lang", F.lit("x"))))))
    assert phrases.contamination(docs, items).where("contaminated").count() == 0
