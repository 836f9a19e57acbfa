"""Topic model: numerics against brute force, and the two fit plans against each other."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from revpulse.operators import topics
from revpulse.plans.topic_jobs import fit_category_topics, fit_weights, numbered_corpus, stored_topic_rows, tag_rows, topic_corpus
from revpulse.sources.storage import run_dir
from revpulse.sources.tables import SCHEMAS


def test_digamma_known_values():
    got = topics.digamma(np.array([0.5, 1.0, 2.0, 10.0, 100.0]))
    want = np.array([-1.9635100260214235, -0.5772156649015329, 0.42278433509846713, 2.251752589066721,
                     4.600161852738087])
    assert np.allclose(got, want, atol=1e-9)


def _one_doc_estep(cts, exp_elog_beta, alpha, max_iter=100, tol=1e-3):
    """The textbook per-document variational update, one document at a time."""
    k = exp_elog_beta.shape[1]
    gamma = np.full(k, alpha) + cts.sum() / k
    for _ in range(max_iter):
        exp_theta = np.exp(topics.digamma(gamma) - topics.digamma(np.array([gamma.sum()]))[0])
        phinorm = exp_elog_beta @ exp_theta + 1e-100
        new = alpha + exp_theta * ((cts / phinorm) @ exp_elog_beta)
        done = np.abs(new - gamma).mean() < tol
        gamma = new
        if done:
            break
    return gamma


def test_batched_estep_matches_one_document_at_a_time():
    rng = np.random.default_rng(7)
    k, n_docs = 4, 6
    lengths = [1, 3, 5, 2, 8, 4]
    doc_index = np.repeat(np.arange(n_docs), lengths)
    cts = rng.integers(1, 4, len(doc_index)).astype(float)
    beta = rng.uniform(0.01, 1.0, (len(doc_index), k))
    gamma, share = topics._estep(doc_index, n_docs, cts, beta, 0.25)
    for d in range(n_docs):
        rows = doc_index == d
        assert np.allclose(gamma[d], _one_doc_estep(cts[rows], beta[rows], 0.25), rtol=1e-12)
    assert share.shape == (len(doc_index), k)


def test_documents_are_updated_in_blocks_that_fit_a_cores_cache(monkeypatch):
    rng = np.random.default_rng(5)
    doc_index = np.repeat(np.arange(4000), rng.integers(1, 40, 4000))
    cts, beta = rng.integers(1, 4, len(doc_index)).astype(float), rng.uniform(0.01, 1.0, (len(doc_index), 5))
    update, sizes = topics._block_gamma, []
    monkeypatch.setattr(topics, "_block_gamma", lambda c, b, *args: sizes.append(b.nbytes) or update(c, b, *args))
    gamma = topics._estep(doc_index, 4000, cts, beta, 0.2)[0]
    assert len(sizes) > 1 and max(sizes) < 1 << 20
    assert np.allclose(gamma, topics._estep(doc_index, 4000, cts, beta, 0.2, block_cells=1 << 16)[0], rtol=1e-9)


def test_batches_are_regrouped_by_whole_documents_with_null_keys():
    # Rows sorted by the document key; nulls in the key compare equal, and
    # documents run across the batch borders.
    rows = pd.DataFrame({
        "category": ["a"] * 7,
        "source": [None, None, None, "s", "s", "s", "s"],
        "review_id": [np.nan, np.nan, 1.0, 1.0, 1.0, 2.0, 2.0],
        "text_hash": [5, 5, 5, 5, 5, 5, 5],
        "term": list("pqrstuv"),
    })
    batches = [rows.iloc[:1], rows.iloc[1:4], rows.iloc[4:6], rows.iloc[6:]]
    seen = []
    for frame, codes in topics._complete_docs(iter(batches)):
        assert len(frame) == len(codes)
        for c in np.unique(codes):
            seen.append("".join(frame["term"][codes == c]))
    assert seen == ["pq", "r", "st", "uv"]


def _made_up_reviews(spark):
    # Made-up review texts: two categories with two clear themes each, plus
    # odd rows (a repeated review, a null review id, an empty text).
    themes = {
        "phones": [["battery", "charge", "drain", "hours", "power"], ["screen", "display", "bright", "pixel", "glass"]],
        "shoes": [["size", "fit", "tight", "narrow", "comfort"], ["sole", "grip", "heel", "leather", "stitch"]],
    }
    rng = np.random.default_rng(3)
    rows = []
    rid = 0
    for cat, groups in themes.items():
        for i in range(40):
            words = rng.choice(groups[i % 2], size=6)
            rid += 1
            rows.append((cat, "amazon", rid, " ".join(words)))
    rows.append(rows[0])
    rows.append(("phones", "flipkart", None, "battery power screen glass"))
    rows.append(("shoes", "flipkart", 999, ""))
    return spark.createDataFrame(rows, "category string, source string, review_id long, cleaned_text string")


def test_broadcast_and_shuffle_fits_agree(spark):
    topic_rows = _made_up_reviews(spark)
    a = fit_category_topics(topic_rows, run_dir(spark, "test_fit_broadcast"), k=2, max_iter=5)
    b = fit_category_topics(topic_rows, run_dir(spark, "test_fit_shuffle"), k=2, max_iter=5, broadcast_limit=0)
    wa = a.weights.toPandas().sort_values(["category", "topic", "term"]).reset_index(drop=True)
    wb = b.weights.toPandas().sort_values(["category", "topic", "term"]).reset_index(drop=True)
    assert len(wa) and (wa[["category", "topic", "term"]] == wb[["category", "topic", "term"]]).all().all()
    assert np.allclose(wa["weight"], wb["weight"], rtol=1e-9)
    sums = wa.groupby(["category", "topic"])["weight"].sum()
    assert np.allclose(sums, 1.0)
    da = a.documents.toPandas().sort_values(topics.DOC_KEY, na_position="first").reset_index(drop=True)
    db = b.documents.toPandas().sort_values(topics.DOC_KEY, na_position="first").reset_index(drop=True)
    assert (da["lda_topic"] == db["lda_topic"]).all()
    assert np.allclose(da["lda_topic_confidence"], db["lda_topic_confidence"])


def test_documents_are_numbered_where_they_lie(spark, capsys):
    docs, vocab = topic_corpus(_made_up_reviews(spark), run_dir(spark, "test_numbering"))
    numbered = topics.numbered_vocabulary(vocab, 2, 1).localCheckpoint()
    got = topics.numbered_documents(docs, numbered)
    ids = {(r.category, r.term): r.term_id for r in numbered.collect()}
    want = {}
    for r in docs.collect():
        counts = Counter(ids[r.category, t] for t in r.terms if (r.category, t) in ids)
        if counts:
            want[tuple(r[c] for c in topics.DOC_KEY)] = (r.weight, sorted(counts.items()))
    assert want == {tuple(r[c] for c in topics.DOC_KEY): (r.weight, list(zip(r.term_ids, r.counts))) for r in got.collect()}
    got.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_fits_of_several_topic_counts_share_numbered_documents(spark):
    path = run_dir(spark, "test_shared_corpus")
    docs, vocab = topic_corpus(_made_up_reviews(spark), path)
    prepared = numbered_corpus(docs, vocab, path, 4)
    for k in (2, 4):
        own, shared = ({(r.category, r.topic, r.term): r.weight for r in fit_weights(
            docs, vocab, f"{path}/{k}/{bool(p)}", k, max_iter=2, prepared=p)[0].collect()} for p in (None, prepared))
        assert own == pytest.approx(shared, rel=1e-9) and {topic for _, topic, _ in own} == set(range(k))


def test_fit_separates_themes_and_tags_every_row(spark):
    topic_rows = _made_up_reviews(spark)
    fit = fit_category_topics(topic_rows, run_dir(spark, "test_fit_themes"), k=2, max_iter=10)
    tagged = tag_rows(topic_rows, fit).toPandas()
    assert len(tagged) == topic_rows.count()
    themed = tagged[tagged["review_id"].between(1, 80)].copy()
    themed["theme"] = (themed["review_id"] - 1) % 2
    for _, grp in themed.groupby("category"):
        agree = (grp["theme"] == grp["lda_topic"]).mean()
        assert agree in (0.0, 1.0) or agree > 0.9 or agree < 0.1
    kw = fit.keywords.toPandas()
    assert (kw["keywords"].str.split(", ").map(len) <= 10).all()


def test_keywords_break_ties_by_term(spark):
    w = spark.createDataFrame([("c", 0, t, 0.5 if t in ("b", "a") else 0.1) for t in "edcba"],
                              "category string, topic int, term string, weight double")
    got = topics.topic_keywords(w, n=3).collect()[0]["keywords"]
    assert got == "a, b, c"


@pytest.mark.parametrize("gamma,topic", [([1.0, 3.0, 2.0], 1), ([2.0, 2.0], 0)])
def test_assignment_is_first_most_likely_topic(spark, gamma, topic):
    df = spark.createDataFrame([("c", "s", 1, 2, gamma)], topics.GAMMA_SCHEMA)
    row = topics.assign_topics(df).collect()[0]
    assert row["lda_topic"] == topic
    assert row["lda_topic_confidence"] == pytest.approx(max(gamma) / sum(gamma))


def test_corpus_size_sets_broadcast_and_task_count(spark):
    vocab = spark.createDataFrame([("cat", "ab", 3, 4), ("cat", "abcd", 600_000, 700_000)],
                                  "category string, term string, doc_freq bigint, term_count bigint")
    size = topics.corpus_size(vocab)
    assert (size.terms, size.chars, size.max_entries) == (2, 12, 600_003)
    assert size.lambda_bytes(5) == 2 * (16 * 5 + 64) + 12
    assert size.partitions(250_000, 8) == 8
    assert size.partitions(100_000, 2) == 7
    empty = topics.corpus_size(vocab.limit(0))
    assert empty.max_entries == 0 and empty.partitions(250_000, 0) == 1


def test_coherence_counts_pairs_of_keywords(spark):
    topic_rows = _made_up_reviews(spark)
    docs, _ = topic_corpus(topic_rows, run_dir(spark, "test_coherence"))
    words = {("phones", 0): ["battery", "charge", "power"], ("phones", 1): ["screen", "battery"], ("shoes", 0): ["grip", "nowhere"]}
    keywords = spark.createDataFrame([(*key, terms) for key, terms in words.items()], "category string, topic_key int, keywords array<string>")
    texts = {c: [set(r.cleaned_text.split()) for r in topic_rows.collect() if r.category == c] for c in ("phones", "shoes")}
    for r in topics.topic_coherence(docs, keywords).collect():
        pairs = list(itertools.combinations(words[r.category, r.topic_key], 2))
        held = [sum({a, b} <= t for t in texts[r.category]) / len(texts[r.category]) for a, b in pairs]
        assert r.coherence == pytest.approx(sum(held) / len(pairs)) and r.n_docs == len(texts[r.category])


def test_texts_are_cleaned_once_for_all_steps(spark, tmp_path):
    # Made-up reviews: only those with a category and some text are topic documents.
    market = [(i, "Lamp", text, "5", None, category, None) for i, (text, category) in enumerate(
        [("Bright light!", "lamps"), ("...", "lamps"), (None, "lamps"), ("Too dim", None)])]
    spark.createDataFrame(market, SCHEMAS["market_reviews"]).write.parquet(f"{tmp_path}/market_reviews.parquet")
    spark.createDataFrame([(9, "Lamp", "Fine", "Works", "4")], SCHEMAS["shop_reviews"]).write.parquet(f"{tmp_path}/shop_reviews.parquet")
    path = run_dir(spark, "test_topic_rows")
    rows = stored_topic_rows(spark, str(tmp_path), path, "product")
    assert [tuple(r) for r in rows.collect()] == [(0, "amazon", "lamps", "bright light", "lamp")]
    assert rows.inputFiles() and all(path in f for f in rows.inputFiles())


def test_terms_are_counted_in_one_pass_over_the_documents(spark):
    docs, _ = topic_corpus(_made_up_reviews(spark), run_dir(spark, "test_one_pass"))
    counted = topics.term_counts(docs, min_df=1, max_df="1")
    assert not set(counted.inputFiles()) & set(docs.inputFiles())
    doc_freq, term_count = Counter(), Counter()
    for r in docs.collect():
        doc_freq.update({(r.category, t): r.weight for t in set(r.terms)})
        for t in r.terms:
            term_count[r.category, t] += r.weight
    assert {(r.category, r.term): (r.doc_freq, r.term_count) for r in counted.collect()} == {
        t: (doc_freq[t], term_count[t]) for t in doc_freq}
