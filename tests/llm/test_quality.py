"""Tests for the byte-level network and quality classifier. Low-quality texts are synthetic."""

import numpy as np
import pytest

from flatwise.llm import byte_network, quality
from flatwise.llm.byte_network import ByteNetwork, Texts
from flatwise.llm.quality import QualityTrainingConfig, fit_quality_model
from tests.llm.corpora import random_prose, table, random_words

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed):
    add_noise = (" | ".join, lambda words: "!! ".join(words).upper(), "### ".join)[
        seed % 3
    ]
    return add_noise(random_words(60, seed))


@pytest.fixture(scope="module")
def network():
    return ByteNetwork(
        *(w.astype(float) for w in ByteNetwork.untrained(np.random.default_rng(0)))
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = table(
        spark,
        [
            (n, random_prose(60, n) if n % 4 else generate_low_quality_text(n))
            for n in range(200)
        ],
    )
    labels = table(spark, [(n, int(n % 4 > 0)) for n in range(200)], LABEL_SCHEMA)
    return fit_quality_model(docs, labels, QualityTrainingConfig(steps=200))


def test_chunks_cover_every_filter_window():
    lengths = [0, 5, 128, 129, 251, 252, 1000]
    text_indices, offsets = Texts.of([bytes(n) for n in lengths]).covering_chunks()
    for index, length in enumerate(lengths):
        starts = offsets[text_indices == index]
        covered = {
            start + step for start in starts for step in range(byte_network.STRIDE)
        }
        assert len(starts) and covered >= set(
            range(length - byte_network.FILTER_BYTES + 1)
        )


def test_convolution_matches_reference(network):
    symbols = np.random.default_rng(1).integers(257, size=byte_network.CHUNK_BYTES)
    patches = (
        symbols[i : i + byte_network.FILTER_BYTES] for i in range(byte_network.STRIDE)
    )
    pooled = np.max(
        [network.embedding[patch].ravel() @ network.filters for patch in patches], 0
    )
    hidden = np.maximum(
        (pooled + network.pool_bias) @ network.hidden + network.hidden_bias, 0
    )
    assert network.log_odds(symbols[None]) == pytest.approx(hidden @ network.output)


def test_full_text_scores_match_reference(network):
    size = byte_network.CHUNK_BYTES
    stride = byte_network.STRIDE
    texts = [random_prose(n, n).encode() for n in (0, 3, 21, 22, 50, 20_000)]
    expected = []
    for text in texts:
        last_start = max(len(text) - size, 0)
        chunks = [
            [*text[i : i + size], *[256] * size]
            for i in [*range(0, last_start, stride), last_start]
        ]
        log_odds = np.mean(
            [network.log_odds(np.array([chunk[:size]])) for chunk in chunks]
        )
        expected.append(1 / (1 + np.exp(-log_odds)))
    assert network.probabilities(Texts.of(texts)) == pytest.approx(expected)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    symbols = rng.integers(257, size=(4, byte_network.CHUNK_BYTES))
    labels = np.array([0, 1])

    def loss(name, weights):
        log_odds = (
            network._replace(**{name: weights})
            .log_odds(symbols)
            .reshape(2, 2)
            .mean(axis=1)
        )
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for name, grad in network.gradient(symbols, labels)._asdict().items():
        weights, step = getattr(network, name), 1e-7 * rng.normal(size=grad.shape)
        loss_delta = (loss(name, weights + step) - loss(name, weights - step)) / 2
        assert loss_delta == pytest.approx((grad * step).sum(), rel=1e-4)


def test_classifies_unseen_documents(spark, model):
    docs = table(
        spark,
        [
            (n, random_prose(60, n) if n % 2 else generate_low_quality_text(n))
            for n in range(1000, 1100)
        ],
    )
    scores = docs.select("doc_id", model.score()).collect()
    assert all((score >= 0.7) == bool(doc_id % 2) for doc_id, score in scores)


def test_score_uses_full_text_and_handles_edge_cases(spark, model):
    prefix = random_prose(5000, "opening")
    texts = [
        prefix,
        prefix + generate_low_quality_text(0) * 2000,
        None,
        "",
        "😀",
        prefix,
    ]
    scores = dict(
        table(spark, enumerate(texts)).select("doc_id", model.score()).collect()
    )
    assert scores[1] < 0.7 <= scores[0] == scores[5]
    assert scores[2] == scores[3]
    assert all(0 <= score <= 1 for score in scores.values())


def test_sampling_respects_limits_and_skips_null_or_conflicting_labels(spark):
    texts = [*((n, bytes(100)) for n in range(30)), (5, bytes(100)), (None, b"")]
    labels = [*((n, 1) for n in range(2, 40)), (1, None), (2, 0), (5, 1), (None, 1)]
    input_dfs = (
        spark.createDataFrame(texts, "id long, text binary"),
        spark.createDataFrame(labels, "id long, label int"),
    )

    def sample_ids(**limits):
        return (
            quality._sample_examples(*input_dfs, QualityTrainingConfig(**limits))
            .toPandas()
            .id.tolist()
        )

    all_ids = sample_ids()
    assert sorted(all_ids) == list(range(3, 30))
    assert sample_ids(sample_rows=7) == sample_ids(sample_bytes=799) == all_ids[:7]


@pytest.mark.parametrize("labels, score", [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_score_is_constant_without_both_classes(spark, labels, score):
    docs = table(spark, [(1, "a text"), (2, None)])
    model = fit_quality_model(docs, table(spark, labels, LABEL_SCHEMA))
    assert [row[0] for row in docs.select(model.score()).collect()] == [score, score]
