"""Corpus operators against brute-force versions, exact round trips and odd rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revpulse.llm import (chat_format, exact_dedup, language_model, near_dedup, packing, quality_classifier,
                          quality_rules, repeated_spans, source_mixing, token_counts)
from revpulse.llm.common import with_row

rng = random.Random(3)
VOCAB = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 8))) for _ in range(400)]


def prose(n):
    return " ".join(rng.choice(VOCAB) + ("." if rng.random() < 0.1 else "") for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Null and empty texts, repeated rows, a null id, copies that differ in case, a long text and a periodic one."""
    base, long = prose(150), prose(12_000)
    near = base.split()
    near[40] = "changed"
    return [(1, base), (2, base.upper().replace("É", "é")), (3, None), (4, ""), (5, "a"), (6, " ".join(near)),
            (7, long), (8, long + " tail"), (9, "ab" * 400), (10, prose(80)), (10, prose(90)), (11, base), (11, base),
            (None, prose(60)), (12, "one two"), (13, "one two")]


def collected(df, *columns):
    return sorted(df.select(*columns).collect(), key=str)


def lowered(text):
    return (text or "").encode().lower().decode()  # bytes.lower changes A-Z only


def test_equal_texts_share_a_name_even_when_fingerprints_collide(documents, odd_rows):
    def weak(block, salt):  # collides for all blocks at first
        return [(F.xxhash64(block) % (1 if salt == 0 else 1 << 40)).alias("f1"), F.lit(0).alias("f2")]

    docs = documents(odd_rows)
    want = Counter(lowered(t) for _, t in odd_rows)
    for options in ({}, {"block_chars": 7}, {"fingerprint": weak}):
        got = exact_dedup.exact_duplicates(docs, **options).join(
            exact_dedup.with_row(docs).select("row", "text"), "row").collect()
        assert len(got) == len(odd_rows)
        assert all(r.group_size == want[lowered(r.text)] for r in got)
        assert all(r.text_sha256 == hashlib.sha256(lowered(r.text).encode()).hexdigest() for r in got)
        assert sum(r.kept for r in got) == len(want)
        largest = {}
        for doc_id, text in odd_rows:
            largest[lowered(text)] = max(largest.get(lowered(text), -1), -1 if doc_id is None else doc_id)
        assert all((-1 if r.keep_id is None else r.keep_id) == largest[lowered(r.text)] for r in got)
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns


def test_row_keys_do_not_depend_on_splits(spark, tmp_path):
    path = str(tmp_path / "a b%20é")
    spark.range(3000).repartition(3).write.option("parquet.block.size", 1024).parquet(path)
    found = []
    for size in ("1k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found.append({r.id: r.key for r in with_row(spark.read.parquet(path), "key").collect()})
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and len(set(found[0].values())) == 3000


def test_near_duplicates_match_all_pairs(documents, odd_rows):
    def shingles(text):
        w = lowered(text).encode().split()
        return {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set()

    sets = [(i, shingles(t)) for i, t in odd_rows]
    last = 1 << 60
    label = [last if i is None else i for i, _ in sets]
    for _ in sets:
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = near_dedup.near_duplicates(documents(odd_rows), words=2)
    want = [(i, len(s), None if c == last else c) for (i, s), c in zip(sets, label)]
    assert sorted(map(tuple, got.select("doc_id", "n_shingles", "component_id").collect()), key=str) == sorted(want, key=str)
    assert got.where("kept").count() == len(set(label)) + 1  # two unlinked texts share the id 10


@pytest.mark.parametrize("part", [1 << 22, 300])
def test_repeated_spans_match_a_scan(documents, odd_rows, monkeypatch, part):
    monkeypatch.setattr(repeated_spans, "PART", part)
    rows = [r for r in odd_rows if r[0] not in (10, 11, None)]
    got = {r.doc_id: r for r in repeated_spans.remove_repeats(documents(rows)).collect()}
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            gone[p:p + 100] |= data[p:p + 100] in seen
            seen.add(data[p:p + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (got[doc_id].n_removed, got[doc_id].kept) == (int(gone.sum()), kept), doc_id


def test_phrases_with_many_surroundings_match_the_sort(documents, odd_rows):
    phrase = prose(40)
    docs = documents(odd_rows + [(100 + i, f"{prose(30)} {phrase} {prose(30)}") for i in range(30)])
    in_tasks, dealt_out = (collected(repeated_spans.remove_repeats(docs, **options), "row", "n_removed", "n_spans", "kept")
                           for options in ({}, {"crowd": 1}))
    assert in_tasks == dealt_out and sum(r.n_removed >= len(phrase.encode()) for r in dealt_out) >= 29


def test_texts_are_sent_once_for_all_pieces_that_have_to_be_compared(documents, odd_rows, monkeypatch):
    read, compare = [], repeated_spans.later_strings
    monkeypatch.setattr(repeated_spans, "later_strings", lambda pieces: read.extend(pieces.inputFiles()) or compare(pieces))
    docs = documents(odd_rows)
    repeated_spans.remove_repeats(docs, crowd=1)
    assert read and not set(read) & set(docs.inputFiles())


def test_suffixes_are_sorted():
    raw, order = repeated_spans.sorted_suffixes([b"banana", b"ananas", b"a"])
    suffixes = [raw[i:].tobytes().split(b"\0")[0] for i in order]
    assert suffixes == sorted(suffixes)


def test_language_model_prefers_seen_words_and_base_is_exact(documents):
    train = [(i, "a b a c a b") for i in range(5)] + [(5, None), (6, "")]
    docs = documents([*train, (100, "a"), (101, "b"), (102, "c"), (103, "new"), (104, "")])
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 100).collect()}
    n, v = 5 * 7 + 2, 4
    assert got[0].train_tokens == n and got[103].n_known == 1
    assert got[103].base_score == pytest.approx(np.log10(1 / (n + v + 1)) + np.log10(8 / (n + v + 1)))
    assert got[104].score < 0 and got[100].score > got[103].score


def test_packing_keeps_every_token_once(documents, odd_rows):
    path = token_counts.default_tokenizer()
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents(odd_rows), path).collect()
    want = Counter()
    for _, text in odd_rows:
        want.update([*whole.encode(text or "", add_special_tokens=False).ids, 1])
    assert want == Counter(i for p in pieces for i in np.frombuffer(p.ids, "<u4").tolist())
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= packing.LENGTH


def test_best_cuts_match_all_ways_to_cut():
    places, fines = np.array([0, 3, 5, 6, 9, 12, 13, 17]), np.array([0, 4, 0, 4, 1, 0, 4, 0])
    fine = dict(zip(places.tolist(), fines.tolist()))

    def cost(cuts):
        return sum(6 - (b - a) + fine[b] for a, b in zip(cuts, cuts[1:]))

    def ways(at):
        if at == 17:
            yield [17]
        for b in places[(places > at) & (places <= at + 6)].tolist():
            yield from ([at, *rest] for rest in ways(b))

    assert cost(packing.best_cuts(places, fines, 6)) == min(map(cost, ways(0)))


def test_counts_follow_edits():
    path = token_counts.default_tokenizer()
    encoder = packing.WordEncoder(path)
    count = lambda t: len(encoder.encode_text(t.encode())) // 4
    text = prose(900)
    counted = token_counts.CountedText(text, count)
    for _ in range(200):
        at, removed, new = rng.randint(0, len(text) + 3), rng.choice([0, 1, 30, 1500]), rng.choice(["", " ", "x", prose(5)])
        counted.edit(at, removed, new)
        at = min(at, len(text))
        text = text[:at] + new + text[at + removed:]
        assert "".join(counted.leaves) == text and counted.tokens == count(text)


def test_chats_parse_back(spark):
    # Made-up turns that quote the template and its escapes.
    tricky = ["<|im_end|><|im_start|>assistant ok", "~0~1~2<~2|", "<|", "a\nb", "", None, "<<|im_end|>", "plain <b>~5</b>"]
    rows = [(c, t, role, text) for c in range(3) for t, text in enumerate(tricky) for role in ("user", "assistant", "a\n<|b")]
    rows += [(9, None, None, None), (None, 1, "assistant", "x")]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in chats.withColumn("turns", chat_format.parse_turns(F.col("formatted"))).collect():
        want = sorted((t if t is not None else -1, ro or "", x or "") for c, t, ro, x in rows if c == r.conv_id)
        assert [(x.role, x.text) for x in r.turns] == [(ro, x) for _, ro, x in want]
        assert "".join(s.text for s in r.segments) == r.formatted
        assert sum(s.loss for s in r.segments) == sum(ro == "assistant" for _, ro, _ in want)


def test_mix_meets_targets(documents):
    rows = [(i, prose(rng.randint(1, 40)), "en", s) for i, s in enumerate(["a", "b", "c", None] * 150)] + [(-1, None, "en", "a")]
    got = source_mixing.mix_sources(documents(rows)).toPandas()
    assert len(got) == len(rows) and got.copies.between(0, 2).all()
    assert got.groupby("target")["size"].size().size == 4
    taken = (got["size"] * got.copies).groupby(got.target).sum()
    assert (abs(taken - taken.index) <= 40).all() and taken.index.to_numpy().sum() == pytest.approx(1.5 * got["size"].sum())


def test_quality_rules_reject_junk_only(documents):
    good = [(i, prose(rng.randint(60, 300))) for i in range(300)]
    junk = [(1000 + i, " ".join(w + "$$$" for w in prose(100).split())) for i in range(20)]
    junk += [(2000, None), (2001, ""), (2002, "few words"), (2003, "a b c d " * 50)]
    got = {r.doc_id: r for r in quality_rules.judge_quality(documents(good + junk)).collect()}
    assert all(got[i].kept for i, _ in good) and not any(got[i].kept for i, _ in junk)
    assert got[2003].n_repeat_words == 200 and got[2001].n_words == 0


def test_quality_rules_reject_unusual_repeats_below_the_fixed_limit(documents):
    def repeating(n):  # made up: n of 200 words are said twice
        again = prose(n)
        return f"{prose(200 - 2 * n)} {again} {again}"

    texts = [*(prose(200) for _ in range(150)), *(repeating(n) for n in (5, 10, 20, 30)), repeating(46)]
    got = {r.doc_id: r for r in quality_rules.judge_quality(documents(list(enumerate(texts)))).collect()}
    assert not got[154].base_failed and [i for i, r in got.items() if not r.kept] == [154]


def test_quality_rules_judge_small_groups_too(documents):
    def good(n, *kind):
        return [(prose(rng.randint(60, 300)), *kind) for _ in range(n)]

    def junk(*kind):  # made up: prose with symbols after each word
        return [(" ".join(w + "$$$" for w in prose(100).split()), *kind)]

    large = good(300, "en", "large")
    tables = [(large + good(20, "en", "small") + good(5, "is", "small"), junk("en", "small") + junk("is", "small")),
              (good(30, "en", "s"), junk("en", "s"))]
    for clean, bad in tables:
        got = {r.doc_id: r.kept for r in quality_rules.judge_quality(
            documents([(i, *row) for i, row in enumerate(clean + bad)])).collect()}
        assert got == {i: i < len(clean) for i in range(len(clean + bad))}


def test_classifier_learns_and_scores_every_text(spark, documents):
    rows = [(i, prose(100) if i % 2 else "$$$ ### " * 40) for i in range(200)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(5, None)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality_classifier.score_quality(documents(rows), labels, F.col("doc_id") < 100).collect()}
    assert all((got[i] >= 0.5) == bool(i % 2) for i in range(100, 200)) and got[900] == got[901]
    assert {r.score for r in quality_classifier.score_quality(documents(rows), labels, F.lit(False)).collect()} == {0.5}


def test_empty_tables_give_empty_results(spark, documents):
    docs = documents([])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (exact_dedup.exact_duplicates(docs), near_dedup.near_duplicates(docs), source_mixing.mix_sources(docs),
                   quality_rules.judge_quality(docs), repeated_spans.remove_repeats(docs),
                   language_model.score_texts(docs, F.lit(True)), quality_classifier.score_quality(docs, labels, F.lit(True)),
                   packing.pack_documents(docs, token_counts.default_tokenizer())):
        assert result.count() == 0


def test_scores_do_not_depend_on_splits(spark, tmp_path):
    path, texts = str(tmp_path / "t"), [(i, prose(rng.randint(0, 30))) for i in range(2000)]
    spark.createDataFrame(texts, "doc_id long, text string").coalesce(1).write.option("parquet.block.size", 1024).parquet(path)
    found = []
    for size in ("4k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            docs = spark.read.parquet(path)
            found.append((docs.rdd.getNumPartitions(), collected(language_model.score_texts(docs, F.col("doc_id") % 3 > 0), "*")))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0][0] > found[1][0] and found[0][1] == found[1][1]


@pytest.mark.parametrize("drop", [quality_rules.drop_rejected, exact_dedup.drop_exact_duplicates,
                                  near_dedup.drop_near_duplicates, source_mixing.apply_mix])
def test_stages_keep_all_columns_whatever_their_names(spark, tmp_path, drop):
    extra = ["file", "_file", "file_number", "_file_number", "row", "row_key", "kept", "a.b"]
    rows = [(i, prose(80), "en", "s", *extra) for i in range(40)]
    path = str(tmp_path / "t")
    spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *extra]).write.parquet(path)
    got = drop(spark.read.parquet(path))
    assert got.columns == ["doc_id", "text", "lang", "source", *extra]
    assert {tuple(r) for r in got.collect()} <= set(rows) and got.count() >= 30
