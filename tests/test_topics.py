import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyard.operators import terms, topics
from tallyard.operators.topics import TopicModel, fit_topics
from tallyard.plans.definitions import sql_definition
from tallyard.plans.reviews import jobs, queries
from tallyard.runtime.staging import stage
from tests.compare import assert_same_rows, settings


@pytest.fixture(scope="module")
def planted(table):
    """Build a corpus where each document samples one of three topics, plus one rare term from it."""
    rng = np.random.default_rng(0)
    occurrences = [
        (doc_id, f"{doc_id % 3}-{word}")
        for doc_id in range(150)
        for word in rng.integers(0, 8, 30)
    ]
    occurrences += [(doc_id, f"{doc_id % 3}-rare-{doc_id}") for doc_id in range(150)]
    counts_df = terms.term_counts(
        table("doc int, term string", occurrences), "doc", "term"
    )
    vocabulary_df = stage(terms.build_vocabulary(counts_df, "term"))
    return (
        stage(
            terms.build_document_term_matrix(counts_df, vocabulary_df, "doc", "term")
        ),
        vocabulary_df,
    )


@pytest.mark.parametrize("classes", [512, 24])
def test_recovers_synthetic_topics_even_when_terms_share_a_class(
    planted, classes, monkeypatch
):
    monkeypatch.setattr(topics, "_CLASSES", classes)
    betas = fit_topics(*planted, "doc", "term", 3, seed=1).toPandas()
    beta_matrix = betas.pivot(index="term", columns="topic", values="beta")
    assert beta_matrix.shape == (24 + 150, 3)
    np.testing.assert_allclose(beta_matrix.sum(), 1)
    topic_pairs = set(zip(beta_matrix.index.str[0], beta_matrix.idxmax(axis=1)))
    assert len(topic_pairs) == len({topic for _, topic in topic_pairs}) == 3


def test_topics_do_not_depend_on_partitioning(planted, monkeypatch):
    matrix_df, vocabulary_df = planted
    single_partition_df = fit_topics(
        matrix_df.coalesce(1), vocabulary_df, "doc", "term", 4, seed=1
    )
    monkeypatch.setattr(topics, "_BLOCK_WORDS", (500, 1000))
    multi_partition_df = fit_topics(
        matrix_df.repartition(5), vocabulary_df, "doc", "term", 4, seed=1
    )
    assert_same_rows(single_partition_df, multi_partition_df, tolerance=0)


def test_packing_one_arrow_batch_per_row_preserves_results(spark, planted):
    single_batch_model = TopicModel(*planted, "doc", 3, seed=1, max_scans=2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        multi_batch_model = TopicModel(*planted, "doc", 3, seed=1, max_scans=2)
    assert (
        single_batch_model._documents.count(),
        multi_batch_model._documents.count(),
    ) == (1, 3)
    assert_same_rows(single_batch_model.mixes(), multi_batch_model.mixes(), tolerance=0)


def test_warns_when_fit_does_not_converge(planted, caplog):
    assert not TopicModel(*planted, "doc", 3, seed=1, max_scans=1).converged
    assert "still improving" in caplog.text


def test_e_step_does_not_copy_input_block():
    docs_per_batch = 1000
    doc_length = 100
    num_batches = 20
    term_indexes = np.arange(doc_length, dtype=np.int32) * 7
    batch = pa.record_batch(
        {
            "term_indexes": [term_indexes] * docs_per_batch,
            "term_counts": [np.ones_like(term_indexes)] * docs_per_batch,
        }
    )
    block = pa.Table.from_batches([batch] * num_batches)
    word_counts = np.zeros(docs_per_batch * num_batches)
    tracemalloc.start()
    try:
        for doc_indexes, _, topic_counts in topics._run_e_step(
            block, term_indexes, np.full((doc_length, 2), 1 / doc_length)
        ):
            word_counts[doc_indexes] += topic_counts.sum(axis=(1, 2))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (word_counts == doc_length).all()
    assert peak_bytes < batch.nbytes * num_batches / 8


def compute_max_mixture_log_likelihood(counts: np.ndarray, betas: np.ndarray) -> float:
    mixtures = np.full((len(counts), betas.shape[1]), 1 / betas.shape[1])
    for _ in range(10):
        mixtures *= (counts / (mixtures @ betas.T)) @ betas
        mixtures /= mixtures.sum(axis=1, keepdims=True)
    return float((counts * np.log(mixtures @ betas.T)).sum() / counts.sum())


@pytest.mark.parametrize(
    "job, model, source, term, variety",
    [
        (jobs.review_topics, "topic_betas", "review_words", "word", 100),
        (
            jobs.review_topics_uncleaned,
            "uncleaned_topic_betas",
            "review_tokens",
            "token",
            45,
        ),
    ],
)
def test_review_topics_outperform_unigram_baseline(
    spark, odd_dir, odd_db, tmp_path, job, model, source, term, variety
):
    top_terms = job(spark, odd_dir, tmp_path).toPandas()
    betas = pd.read_parquet(tmp_path / model)
    expected = (
        betas.sort_values(["beta", "term"], ascending=[False, True])
        .groupby("topic")
        .head(15)
    )
    expected = expected.assign(rank_no=expected.groupby("topic").cumcount() + 1)
    assert_same_rows(top_terms.to_dict("records"), expected.to_dict("records"))
    assert len(top_terms) == 225 and top_terms.term.nunique() >= variety

    occurrences = odd_db.sql(sql_definition(source)).df()
    counts = occurrences.groupby(["review_id", term]).size().unstack(fill_value=0)
    beta_matrix = betas.pivot(index="term", columns="topic", values="beta")
    assert list(beta_matrix.index) == list(counts.columns) and (beta_matrix > 0).all(
        axis=None
    )
    np.testing.assert_allclose(beta_matrix.sum(), 1)
    unigram_probs = counts.sum().to_numpy() / len(occurrences)
    assert (
        compute_max_mixture_log_likelihood(counts.to_numpy(), beta_matrix.to_numpy())
        > unigram_probs @ np.log(unigram_probs) + 0.2
    )
    if job is jobs.review_topics:
        mixtures = (
            queries.review_topic_mix(spark, odd_dir).toPandas().sort_values("review_id")
        )
        topic_shares = np.stack(mixtures.topic_shares)
        assert (
            mixtures.set_index("review_id").word_uses.to_dict()
            == counts.sum(axis=1).to_dict()
        )
        assert (mixtures.main_topic == topic_shares.argmax(axis=1) + 1).all()
        np.testing.assert_allclose(topic_shares.sum(axis=1), 1)
        log_likelihood = (
            counts.to_numpy() * np.log(topic_shares @ beta_matrix.to_numpy().T)
        ).sum() / len(occurrences)
        assert log_likelihood > unigram_probs @ np.log(unigram_probs) + 0.2
