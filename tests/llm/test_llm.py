"""Corpus operators against brute force, exact round trips and held-out texts.
All texts, addresses and numbers here are made up for the tests."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from datalathe.llm import jobs, language_model
from datalathe.llm.components import connected_components
from datalathe.llm.decontamination import benchmark_leaks
from datalathe.llm.language_model import fit_language_model, score_texts
from datalathe.llm.line_quality import line_quality, measure
from datalathe.llm.mixing import mix_sources
from datalathe.llm.near_duplicates import near_duplicates
from datalathe.llm.personal_data import SpanTagger, find_all_spans, find_spans, mask, pattern_spans, personal_data, train_tagger
from datalathe.llm.quotations import passages, reply_order
from datalathe.llm.shards import balanced_shards, cut_points
from datalathe.llm.toxicity import ToxicityModel, fit_toxicity, matched_clauses, score_toxicity, without_toxic
from datalathe.llm.web_archive import read_archive, write_archive
from datalathe.llm.words import shingle_set

RANDOM = random.Random(1)
VOCABULARY = ["".join(RANDOM.choice("abcdefgh") for _ in range(5)) for _ in range(400)]


def prose(n, rng=RANDOM):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def edited(text, edits, rng=RANDOM):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


ODD = [(901, None), (902, ""), (903, " \n\t "), (904, "one"), (905, "one"), (906, "é ß x"), (907, "word " * 30_000), (None, "one")]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, size string, place int")


def test_components_match_a_walk_over_all_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 70), (70, 50), (80, 80), (90, None)]
    links = spark.createDataFrame(links, "a long, b long")
    for task_links in (1_000_000, 10):
        found = [(r.node, r.component) for r in connected_components(links, task_links).collect()]
        assert sorted(found) == [(i, 1) for i in range(1, 41)] + [(50, 50), (60, 50), (70, 50)]


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    bases = [prose(rng.choice([6, 40, 120])) for _ in range(12)]
    rows = [(i, edited(bases[i % 12], rng.choice([0, 0, 1, 2, 4]), rng)) for i in range(150)] + ODD
    sets = {i: set(shingle_set(t).tolist()) for i, t in rows if i is not None}
    best = {i: i for i in sets}

    def root(i):
        while best[i] != i:
            i = best[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            best[y] = x
    found = near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == {i: root(i) for i in sets}
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)


def test_corpus_stages_tell_rows_with_one_id_apart(spark, tmp_path):
    copied, clean, item, alone = prose(60), prose(60), prose(40), prose(60)
    rows = [(1, copied), (2, copied), (2, clean), (3, alone), (3, alone), (3, alone), (4, item), (4, prose(60)), (None, item), (5, None), (6, "")]
    found = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted(
        [(1, copied), (2, clean), (3, alone), (4, item), (4, rows[7][1]), (5, ""), (6, "")])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.drop_benchmark_leaks(spark, documents(spark, rows), str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((i, t or "") for i, t in rows if t != item)


def test_benchmark_leaks_match_exact_containment(spark):
    items = [(i, prose(n)) for i, n in enumerate([5, 20, 60, 300, 40, 40])] + [(6, None), (7, ""), (8, "one")]
    rows = [(i, prose(200) + " " + edited(items[i % 6][1], i // 12) + " " + prose(50)) for i in range(60)] + ODD
    found = benchmark_leaks(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    wanted = set()
    for (d, text), (i, item) in itertools.product(rows, items):
        a, b = set(shingle_set(text).tolist()), set(shingle_set(item).tolist())
        if d is not None and b and 100 * len(a & b) >= 75 * len(b):
            wanted.add((d, i, len(b), len(a & b)))
    assert {(r.doc_id, r.item_id, r.item_shingles, r.shared) for r in found} == wanted
    assert len(found) == len(wanted) > 20


def test_benchmark_leaks_use_no_python(spark, sf001, capsys):
    jobs.document_benchmark_leaks(spark, sf001).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_cut_points_match_every_way_to_cut():
    rng = random.Random(3)
    for _ in range(40):
        sizes, shards = [rng.randint(1, 20) for _ in range(9)], rng.randint(1, 4)
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cut, 9]))
                   for n in range(shards) for cut in itertools.combinations(range(1, 9), n))
        cuts = cut_points(np.array(sizes), shards)
        assert len(cuts) <= shards and cuts[-1] == 9
        assert max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts])) == best


def test_shards_keep_copies_together_and_number_rows(spark):
    rows = [(i, prose(30)) for i in range(300)] + [(1000 + i, "the same text") for i in range(100)] + ODD
    found = balanced_shards(documents(spark, rows), 4).toPandas()
    assert len(found) == len(rows) and found["place"].eq(1).all()
    assert found.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert balanced_shards(documents(spark, []), 4).count() == 0


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, prose(rng.randint(1, 60)), rng.choice(["a", "b", "b", "b", "b", "c", None]))
                                  for i in range(900)] + [(901, None, "a"), (902, "", "d")], "doc_id long, text string, source string")
    found = mix_sources(docs).toPandas()
    assert len(found) == 902 and found["copies"].between(0, 3).all()
    found["taken"] = found["size"] * found["copies"]
    totals = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert totals["target"].sum() == pytest.approx(found["size"].sum())
    assert ((totals["taken"] - totals["target"]).abs() <= 0.002 * totals["target"]).all() and (totals["target"] <= 3 * totals["size"]).all()
    again = mix_sources(docs.repartition(5)).toPandas()
    assert dict(zip(found["doc_id"], found["copies"], strict=True)) == dict(zip(again["doc_id"], again["copies"], strict=True))
    assert mix_sources(docs.limit(0)).count() == 0


def test_toxicity_learns_inflected_insults_and_reads_clauses(spark):
    rng = random.Random(5)
    rows = [(f"{prose(20, rng)} zorkel{rng.choice(['', 'en', 'ish'])}. {prose(20, rng)}" if i % 5 == 0 else prose(40, rng), int(i % 5 == 0))
            for i in range(400)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score("what a zorkelhood that is") > 0.5 > 0.3 > model.score(prose(50)) and model.score(None) == model.score("")
    insults = frozenset({"idio"})
    assert matched_clauses("You are an idiot.", insults) == {"aimed insult": 1}
    assert matched_clauses("Fine day. She is not an idiot!", insults) == {"negated insult": 1}
    assert matched_clauses("He said idiot; kill the lights", insults) == {"reported insult": 1, "threat": 1}
    docs = documents(spark, [(1, "a zorkel"), *ODD])
    assert {r.doc_id for r in without_toxic(docs, model).collect()} == {i for i, _ in ODD}
    assert score_toxicity(docs, model).where("score BETWEEN 0 AND 1").count() == 1 + len(ODD)
    assert fit_toxicity(spark.createDataFrame([], "text string, toxic int")).score("x") < 0.3
    assert isinstance(model, ToxicityModel)


def test_language_model_beats_word_counts_on_unseen_texts(spark):
    rng = random.Random(6)
    # A few words are frequent and many are rare, as in any language.
    rows = [(i, " ".join("".join(VOCABULARY[int(400 * rng.random() ** 3)][:3] for _ in range(rng.choice([1, 1, 2]))) for _ in range(80))) for i in range(300)]
    docs = spark.createDataFrame(rows + ODD[:6], "doc_id long, text string")
    held = F.coalesce(F.col("doc_id") % 4 == 0, F.lit(False))
    model = fit_language_model(docs.where(~held))
    found = score_texts(docs, model).toPandas()
    unseen = found[found["doc_id"] % 4 == 0]
    assert unseen["score"].sum() > unseen["base_score"].sum()
    total = model.words.agg(F.sum("chance")).first()[0] + model.unknown
    assert total == pytest.approx(1.0, abs=1e-6)
    counts = model.words.toPandas().set_index("key")["n"]
    assert model.tokens == counts.sum() and model.vocabulary == len(counts)
    assert found.loc[found["doc_id"].isin([901, 902, 903]), "n_tokens"].eq(1).all()
    # Looked up in many small runs, words give the same sums as where every task knows them.
    apart = score_texts(docs, model, common=20, run_words=1000).toPandas()
    assert len(apart) == len(found) == docs.count()
    both = found.merge(apart, on="doc_id")
    for column in ("n_tokens", "n_known", "base_score", "score"):
        assert both[column + "_x"].to_numpy() == pytest.approx(both[column + "_y"].to_numpy(), rel=1e-6)


def test_language_model_brings_little_to_the_driver(spark, monkeypatch):
    rng = random.Random(8)
    # Made-up words with many different spellings.
    texts = [(i, " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(40))) for i in range(150)]
    docs, brought, to_pandas = documents(spark, texts).select("doc_id", "text"), [], type(spark.range(1)).toPandas

    def counted(frame):
        found = to_pandas(frame)
        brought.append(len(found))
        return found

    monkeypatch.setattr(type(docs), "toPandas", counted)
    model = fit_language_model(docs)
    few = score_texts(docs, model, shared=100)
    # No more than pairs of bytes, the end and the start of a word included.
    assert max(brought) <= 17 * 17 + 1
    monkeypatch.undo()
    found = few.toPandas().merge(score_texts(docs, model).toPandas(), on="doc_id")
    assert len(found) == 150 and found["score_x"].to_numpy() == pytest.approx(found["score_y"].to_numpy(), rel=1e-6)


def test_language_model_knows_which_words_follow_others(spark):
    rng = random.Random(7)

    def chain(n):
        words = [rng.randrange(40)]
        while len(words) < n:
            words.append((7 * words[-1] + rng.randrange(3)) % 40 if rng.random() < 0.9 else rng.randrange(40))
        return [VOCABULARY[w] for w in words]

    texts = [chain(60) for _ in range(240)]
    model = fit_language_model(documents(spark, [(i, " ".join(t)) for i, t in enumerate(texts[:200])]))
    shuffled = [(i + 1000, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(texts[200:])]
    found = score_texts(documents(spark, [(i, " ".join(t)) for i, t in enumerate(texts[200:])] + shuffled).select("doc_id", "text"), model)
    score = {r.doc_id: r.score for r in found.collect()}
    assert all(score[i] > score[i + 1000] + 10 for i in range(40))
    # What a context's restaurant gives to single words, and what known words take from it, add up to one.
    known = model.words.toPandas()
    taken = sum(np.bincount(np.frombuffer(c, np.int16), np.frombuffer(o, np.float32), len(model.contexts))
                for c, o in zip(known["contexts"], known["own"], strict=True))
    assert taken + model.left[:-1] == pytest.approx(1.0, abs=1e-5) and (model.left > 0).all() and model.left[-1] == 1


def test_language_model_knows_which_words_follow_rare_ones(spark):
    rng = random.Random(9)
    # Made-up names, each seen five times in some 30,000 words and always before the same word.
    names = ["".join(rng.choices("klmnopqrst", k=8)) for _ in range(60)]
    texts = [f"{prose(60, rng)} {names[i % 60]} {VOCABULARY[i % 60]} {prose(40, rng)}" for i in range(300)]
    model = fit_language_model(documents(spark, list(enumerate(texts))))
    assert not {n.encode() for n in names} & set(model.contexts)
    told = [(j, f"{names[j]} {VOCABULARY[j]}") for j in range(60)] + [(100 + j, f"{names[(j + 1) % 60]} {VOCABULARY[j]}") for j in range(60)]
    score = {r.doc_id: r.score for r in score_texts(documents(spark, told).select("doc_id", "text"), model).collect()}
    assert all(score[j] > score[100 + j] + 1.5 for j in range(60))
    # What the restaurants of rarer words leave to single words, and what the words seen there take, add up to one.
    rare = model.words.where(F.col("n") * 4000 < model.tokens)
    taken = rare.agg(F.sum((1 - F.col("leaves")) * (F.col("n") + 0.5))).first()[0]
    assert taken == pytest.approx(model.pairs.agg(F.sum(F.col("n") - model.discount)).first()[0])


def test_language_model_keeps_no_row_for_each_pair(spark, monkeypatch):
    rng = random.Random(10)
    # Made-up words in many different pairs.
    texts = [" ".join(f"w{int(900 * rng.random() ** 2)}" for _ in range(100)) for _ in range(400)]
    docs, kept, stored = documents(spark, list(enumerate(texts))).select("doc_id", "text"), [], language_model.stored

    def counted(df, job):
        found = stored(df, job)
        kept.append(found.count())
        return found

    monkeypatch.setattr(language_model, "stored", counted)
    monkeypatch.setattr(language_model, "FREQUENT", 200)
    usual = language_model._PART
    monkeypatch.setattr(language_model, "_PART", 100)
    model = fit_language_model(docs.where("doc_id < 20"))
    tokens = [w for t in texts[:20] for w in [*t.split(), "\n"]]
    counts, pairs = Counter(tokens), Counter(zip(["\n", *tokens], tokens, strict=False))
    expected = sorted(n for (before, _), n in pairs.items() if counts[before] * 200 < len(tokens))
    assert sorted(r.n for r in model.pairs.collect()) == expected
    assert model.parts > 1 and max(kept) <= model.vocabulary < len(expected)
    # Many texts share the work of a part; that changes no score.
    shared = score_texts(docs, model, run_words=1000).toPandas()
    monkeypatch.setattr(language_model, "_PART", usual)
    both = shared.merge(score_texts(docs, model).toPandas(), on="doc_id")
    assert len(both) == 400 and both["score_x"].to_numpy() == pytest.approx(both["score_y"].to_numpy(), rel=1e-6)


def test_measure_counts():
    assert measure("a b c a b c\n\na b c\nx\nx") == (11, 11, 0, 1, 9)
    assert measure("a a a a") == (4, 4, 0, 0, 4)
    assert measure("#é *b|") == (2, 5, 3, 0, 0) and measure(None) == measure("") == (0, 0, 0, 0, 0)


def test_shared_lines_are_removed_per_host(spark):
    footer = "Read our terms, " + prose(60)
    rows = [(i, "h", f"{footer}\n{prose(5)}") for i in range(12)] + [(50 + i, "h", prose(80)) for i in range(3)]
    rows += [(100 + i, None, f"{footer}\n{prose(5)}") for i in range(5)] + [(200 + i, "h", "a copy " + " ".join(VOCABULARY)) for i in range(20)]
    rows += [(i, "h", t) for i, t in ODD]
    kept = {r.doc_id: (r.base_failed, r.kept) for r in line_quality(spark.createDataFrame(rows, "doc_id long, host string, text string")).collect()}
    assert all(kept[i] == (False, False) for i in range(12))
    assert all(kept[i] == (False, True) for i in [50, 51, 52, *range(100, 105)])
    assert all(kept[i] == (False, False) for i in range(200, 220))
    assert kept[901] == kept[902] == (True, False)


def test_texts_come_back_without_their_shared_lines(spark):
    rows = [(i, "h", f"{VOCABULARY[i]} first\n\nShare: page {10 + i}!\n{VOCABULARY[i]} last\nSHARE page {10 + i}") for i in range(12)]
    rows += [(i, "other", t) for i, _, t in rows[:3]] + [(901, "h", None), (902, "h", "")]
    found = {(r.doc_id, r.host): (r.text, r.removed_words) for r in line_quality(spark.createDataFrame(rows, "doc_id long, host string, text string")).collect()}
    assert all(found[i, "h"] == (f"{VOCABULARY[i]} first\n\n{VOCABULARY[i]} last", 6) for i in range(12))
    assert all(found[i, "other"] == (rows[i][2], 0) for i in range(3))
    assert found[901, "h"] == (None, 0) and found[902, "h"] == ("", 0)


def test_lines_count_documents_not_rows_or_texts(spark):
    copied, repeated = prose(60), prose(60)
    rows = [(i, "h", copied) for i in range(11)] + [(50, "h", repeated)] * 30 + [(51, "h", f"{repeated}\n{i}{prose(3)}") for i in range(30)]
    found = line_quality(spark.createDataFrame(rows, "doc_id long, host string, text string")).collect()
    assert {r.text for r in found if r.doc_id < 50} == {""} and len(found) == len(rows)
    assert all(r.kept and r.removed_words == 0 for r in found if r.doc_id >= 50)


def test_archive_round_trip_with_chunks_and_revisits(spark, tmp_path):
    rows = [(1, "http://a.example/", "<p>é\r\n\r\nWARC/1.1\r\nx" * 9), (2, None, None), (3, "u\nv", ""), (4, "u", "same\n"), (5, "u", "same\n"),
            (6, "u", "\n"), (7, "u", "é" * 1000), (7, "u", "é" * 1000), (None, "u", "z")]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"), chunk=16)
    found = {r.page_id: r for r in read_archive(spark, str(tmp_path / "w")).collect()}
    assert {i: r.payload_bytes for i, r in found.items()} == {i: len((h or "").encode()) for i, _, h in rows}
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {2: 3, 4: 5}
    assert found[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "e"))
    assert read_archive(spark, str(tmp_path / "e")).count() == 0


def test_patterns_and_mask():
    text = "Mail ann.b@mail.example.com, 4539 5787 6362 1486 or +1 (415) 555-0199 at 10.0.0.255 not 10.0.0.256"
    spans = pattern_spans(text)
    assert [k for k, _, _ in spans] == ["email", "card", "phone", "ip"]
    assert mask(text, spans) == "Mail [email], [card] or [phone] at [ip] not 10.0.0.256"


def test_tagger_gradient_and_looser_forms(spark):
    rng = np.random.default_rng(1)
    tagger, x, tags = SpanTagger(), rng.integers(0, 12, (3, 7)), rng.integers(0, 5, (3, 7))
    slopes = tagger.slopes(x, tags)[1]
    for name, weight in tagger.weights.items():
        at = tuple(rng.integers(0, n) for n in weight.shape)
        if name in ("fx", "bx"):
            at = (int(x[0, 0]), at[1])
        before = weight[at]
        weight[at] = before + 1e-5
        up = tagger.slopes(x, tags)[0]
        weight[at] = before - 1e-5
        down = tagger.slopes(x, tags)[0]
        weight[at] = before
        assert slopes[name][at] == pytest.approx((up - down) / 2e-5, abs=1e-5)
    texts = [f"{prose(15)} +1 ({200 + i}) 555-0{100 + i} {prose(15)} in 2019, item {i} of 40 {prose(30)}" for i in range(150)]
    tagger = train_tagger(texts, [pattern_spans(t) for t in texts])
    text = f"{prose(12)} (415) 555-0199 {prose(12)}"
    assert find_spans(text, tagger)[1] == [("phone", text.index("("), text.index("99 ") + 2)]
    assert list(find_all_spans([text, "", text, *texts], tagger)) == [find_spans(t, tagger) for t in (text, "", text, *texts)]
    assert find_spans(prose(50) + " in 2019", tagger) == ([], []) and train_tagger([], []) is None
    assert personal_data(documents(spark, ODD), tagger).where("size(spans) = 0").count() == len(ODD)


def test_windows_of_many_texts_are_tagged_together(monkeypatch):
    # Phone numbers made up for the test.
    texts = ["", "no numbers", "2019", *[f"{prose(i)} ({200 + i}) 555-01{i:02} {prose(40)} {i}" for i in range(60)], "7" * 20_000, "é 5", "2019"]
    tagger, runs, tag = SpanTagger(), [], SpanTagger.tag
    alone, raw = [find_spans(t, tagger) for t in texts], [next(tagger.spans([t])) for t in texts]
    monkeypatch.setattr(SpanTagger, "tag", lambda self, x: runs.append(len(x)) or tag(self, x))
    assert list(tagger.spans(texts)) == raw and raw[:2] == [[], []] and sum(map(len, raw)) > 100
    assert len(runs) < 6 and max(runs) <= 256
    assert list(find_all_spans(texts, tagger)) == alone
    assert list(find_all_spans(texts, None)) == [(pattern_spans(t), pattern_spans(t)) for t in texts]


def test_quotes_order_a_conversation(spark):
    assert passages("> > deep\n> near  Here\n>\n> more\nown\n\nwords")[0] == "own\n\nwords"
    rows = [(1, 0, "u", "Shall we meet?"), (1, 1, "a", "> Shall we  meet?\nYes."), (1, 2, "u", "Other topic"),
            (1, 3, "u", "> > Shall we meet?\n> yes.\nWhere?"), (1, 4, "u", "> never said\nHm"), (2, 1, "u", "> Yes.\nNo"), (3, None, None, None)]
    found = {(r.conv_id, r.turn): (r.thread, r.depth, r.reply_to, r.text) for r in
             reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1, 1] == (0, 1, 0, "Yes.") and found[1, 3] == (0, 2, 1, "Where?")
    assert found[1, 2] == (2, 0, None, "Other topic") and found[1, 4] == (4, 0, None, "Hm") and found[2, 1] == (1, 0, None, "No")
    assert found[3, None] == (None, 0, None, "")


def test_trimmed_interleaved_and_deeper_quotes_find_their_origin(spark):
    rows = [(0, "Good morning. The bridge opens\nat nine. Who brings\nthe keys?\n\nAnd lunch?"), (1, "Yes. I have them."), (2, "Yes."),
            (3, "> The bridge opens at nine.\nFine."), (4, "> the keys?\nMine.\n> And lunch?\nSoup."),
            (5, "> Yes.\nGood."), (6, "> a lost message\n> > I have them.\nThanks."), (7, "> Mine.\n> > And lunch?\nOh."), (8, "> bridge\nHm")]
    found = {r.turn: r for r in reply_order(spark.createDataFrame(
        [(1, t, "u", x) for t, x in rows], "conv_id long, turn long, role string, text string")).collect()}
    assert {t: r.reply_to for t, r in found.items()} == {0: None, 1: None, 2: None, 3: 0, 4: 0, 5: 2, 6: 1, 7: 4, 8: None}
    assert found[4].text == "Mine.\nSoup." and found[4].n_quotes == 2 and found[7].depth == 2
