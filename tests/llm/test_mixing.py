import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelworks.llm.mixing import (
    TRAINING_MIXTURE,
    DomainClassifier,
    Mixture,
    domain_totals,
    fit_domain_classifier,
    fit_rates,
    resample_to_mixture,
    build_mixing_plan,
)
from parcelworks.llm.texts import sample_by_hash
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, random_words, table, text

DOMAINS = ("code", "news", "web")
LABEL_SCHEMA = "doc_id long, domain string"


def fit_sampling_rates(spark, token_counts, posteriors, mixture):
    memberships_df = spark.createDataFrame(
        pa.table({"n_tokens": token_counts, "posteriors": list(posteriors)})
    )
    return np.array(
        [row.rate for row in fit_rates(memberships_df, DOMAINS, mixture).collect()]
    )


def make_soft_memberships():
    rng = np.random.default_rng(7)
    return rng.integers(1, 500, 400), rng.dirichlet([0.1, 0.2, 0.6], 400)


def test_expected_tokens_match_targets_under_soft_membership(spark):
    token_counts, posteriors = make_soft_memberships()
    mixture = Mixture({"code": 4, "news": 4, "web": 2}, 50_000, max_rate=4)
    rates = fit_sampling_rates(spark, token_counts, posteriors, mixture)
    assert (token_counts * rates) @ posteriors == pytest.approx(
        [20_000, 20_000, 10_000], rel=0.02
    )
    assert rates.min() == 0 and rates.max() <= 4


def test_infeasible_targets_yield_least_squares_solution(spark):
    (token_counts, posteriors), targets = make_soft_memberships(), np.array(
        [25_000, 20_000, 5_000]
    )
    contributions = token_counts[:, None] * posteriors
    available_tokens = token_counts @ posteriors
    best_rates = np.zeros(len(token_counts))
    residual = targets.astype(float)
    for _ in range(300):
        for i, row in enumerate(contributions):
            rate = np.clip(
                best_rates[i]
                + (row / available_tokens)
                @ residual
                / ((row / available_tokens) @ row),
                0,
                4,
            )
            residual, best_rates[i] = residual - (rate - best_rates[i]) * row, rate
    mixture = Mixture(dict(zip(DOMAINS, targets)), 50_000, max_rate=4)
    rates = fit_sampling_rates(spark, token_counts, posteriors, mixture)
    assert abs(residual).max() > 1_000
    assert rates @ contributions == pytest.approx(best_rates @ contributions, rel=0.02)


def test_caps_rare_domain_at_max_rate_and_excludes_unlisted_domain(spark):
    mixture = Mixture(
        {"code": 1, "news": 1, "unknown": 5}, total_tokens=200, max_rate=3
    )
    rates = fit_sampling_rates(
        spark, [10, 400, 90, 0], np.eye(3)[[0, 1, 2, 1]], mixture
    )
    assert rates == pytest.approx([3, 0.25, 0, 0], abs=1e-9)


def test_training_mixture_upsamples_rare_domain_to_target(spark, caplog):
    domains = tuple(TRAINING_MIXTURE.weights)
    token_counts = [920, 20, 20, 40]
    memberships_df = spark.createDataFrame(
        pa.table({"n_tokens": token_counts, "posteriors": list(np.eye(4))})
    )
    rate_rows = fit_rates(memberships_df, domains, TRAINING_MIXTURE).collect()
    assert [row.n_tokens * row.rate for row in rate_rows] == pytest.approx(
        [500, 440, 20, 40]
    )
    assert "lacks" not in caplog.text


def test_logs_domain_token_shortfall(spark, caplog):
    mixture = Mixture({"code": 1, "news": 1}, total_tokens=200, max_rate=3)
    fit_sampling_rates(spark, [10, 400, 90], np.eye(3), mixture)
    assert caplog.messages == ["code lacks about 70 of its 100 tokens"]


def test_resampled_true_domain_proportions_match_target_weights(spark):
    rng = random.Random(8)
    true_domains = rng.choices(DOMAINS, [1, 2, 7], k=900)
    rows = [
        (i, text(rng.choices(random_words(d, 30) + random_words("all", 30), k=40)))
        for i, d in enumerate(true_domains)
    ]
    docs = corpus.with_colliding_columns(table(spark, [*rows, (900, None), (901, "")]))
    labels = table(
        spark,
        [*enumerate(true_domains[:300]), (0, None), (None, "x"), (999, "absent")],
        LABEL_SCHEMA,
    )
    classifier = fit_domain_classifier(docs, labels, max_examples=250)
    assert classifier.domains == DOMAINS

    mixture = Mixture({"code": 0.3, "news": 0.3, "web": 0.4})
    plan = build_mixing_plan(docs, classifier, mixture)
    planned_proportions = {
        row.domain: row.expected_tokens / 36_000
        for row in domain_totals(plan).collect()
    }
    assert planned_proportions == pytest.approx(mixture.weights, abs=0.005)
    plan_by_id = collect_by_id(plan)
    assert all(plan_by_id[i].posteriors[true_domains[i]] > 0.5 for i in range(300, 900))

    sampled_df = resample_to_mixture(docs, classifier, mixture)
    corpus.assert_colliding_columns_preserved(sampled_df.drop("rate_", "copy_"), docs)
    copies = sorted(sampled_df.select("doc_id", "copy_").collect())
    assert copies == [
        (i, copy + 1) for i in range(902) for copy in range(plan_by_id[i].copies)
    ]
    sampled_proportions = {
        d: np.mean([true_domains[doc_id] == d for doc_id, _ in copies]) for d in DOMAINS
    }
    assert sampled_proportions == pytest.approx(mixture.weights, abs=0.05)


@pytest.mark.parametrize("labels", [[], [(1, "web"), (1, "web")]])
def test_rate_is_uniform_with_fewer_than_two_domains(spark, labels):
    docs = table(spark, [(1, "a b"), (1, "a b"), (None, "c " * 200_000), (2, None)])
    classifier = fit_domain_classifier(docs, table(spark, labels, LABEL_SCHEMA))
    plan = build_mixing_plan(docs, classifier, Mixture({"web": 1})).select(
        "n_tokens", "rate", "copies"
    )
    assert sorted(plan.collect()) == [(0, 0, 0), (2, 1, 1), (2, 1, 1), (200_000, 1, 1)]
    assert (
        build_mixing_plan(table(spark, []), classifier, Mixture({"web": 1})).collect()
        == []
    )


def test_posteriors_match_reference_softmax(spark):
    rng = np.random.default_rng(2)
    vocabulary = ("def", "the", "é", "():", "!", "42")
    weights = rng.normal(size=(3, 6))
    intercepts = rng.normal(size=3)
    fragments = [
        "Def",
        "the",
        "THE",
        "é",
        "É",
        "():",
        "!",
        "42",
        "rare",
        " ",
        " ",
        "\n",
    ]
    texts = [None, "", *("".join(rng.choice(fragments, size)) for size in range(1, 60))]
    classifier = DomainClassifier(DOMAINS, vocabulary, weights, intercepts)
    posteriors = classifier.posteriors(F.col("text"))
    for body, actual in (
        table(spark, enumerate(texts)).select("text", posteriors).collect()
    ):
        terms = corpus.words_of(body, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        terms += re.findall(r"[!-/:-@\[-`{-~]+", body or "")
        term_indices = [index for index, term in enumerate(vocabulary) if term in terms]
        exp_logits = np.exp(
            intercepts
            + sum(weights[:, i] / math.sqrt(len(term_indices)) for i in term_indices)
        )
        assert actual == pytest.approx(exp_logits / exp_logits.sum())


@pytest.mark.parametrize("size", [1, 300, 5_000])
def test_sample_by_hash_returns_rows_with_smallest_hashes(spark, size):
    df = spark.range(3_000)
    hash_col = F.xxhash64(F.floor(F.col("id") / 7))
    assert sample_by_hash(df, hash_col, size).collect() == df.orderBy(
        hash_col, "id"
    ).take(size)


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Mixture({"web": -1})
