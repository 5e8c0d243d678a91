"""Resample a corpus to target domain weights, given probabilistic domain assignments.

A document with n tokens, posterior p and sampling rate r contributes n * r * p[d] expected tokens
to domain d. The rates are fitted by least squares so that these totals match the targets. Each
projected gradient descent step is one distributed pass that returns only per-domain sums.

Each domain's squared error is normalized by its token count, and each document's gradient by its
own token count. Since posteriors sum to 1, a step size of 1 is then always stable. The fit starts
from a uniform rate and deviates from it only as far as the targets require.
"""

import logging
import math
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.texts import (
    NOT_ALPHANUMERIC,
    count_words,
    distinct,
    sample_by_hash,
    select_keyed_texts,
    to_list_array,
    make_text_udf,
    row_key,
    split_words,
    unique_column_name,
)
from parcelworks.workspace import SETTINGS, stored

logger = logging.getLogger(__name__)

_NOT_PUNCTUATION = bytes(code for code in range(256) if chr(code) not in punctuation)
_MAX_TERM_LENGTH = 100
_RIDGE_PENALTY = 0.05
_FITTING_TASKS = 4
# L2 regularization makes the problem strictly convex, so rely on the tolerance to stop the fit.
_UNLIMITED = 2**31 - 1
# Warn when a domain falls short of its target by more than this fraction.
_SHORTFALL_THRESHOLD = 0.02


# Domain classification: estimate each text's posterior probability for each domain.


def _find_term_occurrences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the terms (words and punctuation runs) and the distinct (text, term) index pairs."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    punct = split_words(texts, _NOT_PUNCTUATION)
    term_ids = np.append(words.ids, punct.ids + len(words.vocabulary))
    pairs = distinct(np.append(words.owners(), punct.owners()) << 32 | term_ids)
    return (
        pa.concat_arrays([words.vocabulary, punct.vocabulary]),
        pairs >> 32,
        pairs & (2**32 - 1),
    )


def _terms(texts: pa.Array) -> pa.ListArray:
    terms, doc_indices, term_ids = _find_term_occurrences(texts)
    return to_list_array(
        doc_indices.searchsorted(np.arange(len(texts) + 1)), terms.take(term_ids)
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on L2-normalized binary bag-of-words vectors over ``vocabulary``."""

    domains: tuple[str, ...]
    vocabulary: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def posteriors(self, text: Column) -> Column:
        """Return the full text's probabilities in ``domains`` order. Null is treated as empty."""
        vocabulary = pa.array(self.vocabulary, pa.large_binary())

        def predict_posteriors(texts: pa.Array) -> pa.ListArray:
            terms, doc_indices, term_ids = _find_term_occurrences(texts)
            feature_ids = (
                pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[term_ids]
            )
            doc_indices = doc_indices[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            norms = np.sqrt(np.bincount(doc_indices, minlength=len(texts)))[doc_indices]
            logits = np.tile(self.intercepts, (len(texts), 1))
            for i, weights in enumerate(self.weights):
                logits[:, i] += np.bincount(
                    doc_indices, weights[feature_ids] / norms, len(texts)
                )
            probs = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
            probs /= probs.sum(axis=1, keepdims=True)
            return to_list_array(
                np.arange(len(texts) + 1) * len(self.domains), probs.ravel()
            )

        return make_text_udf(predict_posteriors, "array<double>")(text)


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    vocabulary_size: int = 3_000,
) -> DomainClassifier:
    """Train on up to ``max_examples`` hash-sampled ``doc_id, domain`` rows from ``labels``.

    The features are the ``vocabulary_size`` terms with the highest document frequency in the
    sample. Labels with a null field or no matching document are ignored. Labels are deduplicated,
    and a document with two domains is an example of both. If there is nothing to distinguish the
    domains by, the posteriors are uniform.
    """
    valid_labels = labels.select("doc_id", "domain").dropna().distinct()
    valid_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = sample_by_hash(valid_labels, F.xxhash64("doc_id"), max_examples)
    examples = stored(
        select_keyed_texts(docs)
        .join(F.broadcast(sample), "doc_id")
        .withColumn("terms", make_text_udf(_terms, "array<string>")("text"))
        .groupBy("doc_id", "domain")
        .agg(F.min_by("terms", "key").alias("terms"))
    )
    domains = sorted(
        row.domain for row in examples.select("domain").distinct().collect()
    )
    doc_freq = examples.select(F.explode("terms").alias("term")).groupBy("term").count()
    doc_freq = doc_freq.filter(F.length("term") <= _MAX_TERM_LENGTH)
    vocabulary = [
        row.term
        for row in doc_freq.orderBy(F.desc("count"), "term").take(vocabulary_size)
    ]
    if len(domains) < 2 or not vocabulary:
        empty_weights = np.zeros((len(domains), 0))
        return DomainClassifier(
            tuple(domains), (), empty_weights, np.zeros(len(domains))
        )

    stages = [
        CountVectorizerModel.from_vocabulary(vocabulary, "terms", "present"),
        Normalizer(inputCol="present", outputCol="features"),
        LogisticRegression(
            family="multinomial", regParam=_RIDGE_PENALTY, tol=1e-4, maxIter=_UNLIMITED
        ),
    ]
    sorted_examples = examples.repartition(_FITTING_TASKS).sortWithinPartitions(
        "doc_id", "domain"
    )
    label = F.array_position(F.lit(domains), F.col("domain")) - 1
    model = (
        Pipeline(stages=stages)
        .fit(sorted_examples.withColumn("label", label))
        .stages[-1]
    )
    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    return DomainClassifier(tuple(domains), tuple(vocabulary), weights, intercepts)


# Resampling: fit per-document sampling rates to the targets and sample the mixture.


@dataclass(frozen=True)
class Mixture:
    """Target token proportions by domain. The weights do not need to sum to 1.

    Unlisted domains get a weight of 0. Domains unknown to the classifier are ignored and the
    remaining weights are renormalized; if none remain, all documents get the same rate. The output
    size is ``total_tokens``, which defaults to the corpus size. Underrepresented domains are
    oversampled to meet their targets, subject to ``max_rate``. The fit converges when a step
    changes the rates by less than ``tolerance``.
    """

    weights: Mapping[str, float]
    total_tokens: float | None = None
    max_rate: float = math.inf
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        values = [*self.weights.values(), self.total_tokens or 0]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError("weights and total_tokens must be finite and not negative")
        if not (self.max_rate > 0 and self.tolerance > 0):
            raise ValueError("max_rate and tolerance must be positive")


@dataclass(frozen=True)
class _DescentHistory:
    """The per-domain gradient and momentum coefficient of each completed descent step.

    Tasks replay the steps to recompute their documents' rates, so no per-document state is stored
    between passes and executor loss does not lose progress.
    """

    start: float
    max_rate: float
    steps: tuple[tuple[np.ndarray, float], ...] = ()

    def replay(
        self, posteriors: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rates, the lookahead point, and the last update excluding momentum."""
        rates = lookahead = np.full(len(posteriors), min(self.start, self.max_rate))
        update = np.zeros(len(posteriors))
        for gradient, momentum in self.steps:
            new_rates = np.clip(
                lookahead - _posterior_matrix(posteriors) @ gradient, 0, self.max_rate
            )
            rates, lookahead, update = (
                new_rates,
                new_rates + momentum * (new_rates - rates),
                new_rates - lookahead,
            )
        return rates, lookahead, update

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum expected tokens per domain at the lookahead, then token-weighted squared updates."""
        for batch in filter(len, batches):
            _, lookahead, update = self.replay(batch["posteriors"])
            n_tokens = batch["n_tokens"].to_numpy()
            sums = np.append(
                (n_tokens * lookahead) @ _posterior_matrix(batch["posteriors"]),
                n_tokens @ update**2,
            )
            yield pa.record_batch({"sums": [sums]})


def _posterior_matrix(posteriors: pa.ListArray) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), -1)


def _run_gradient_descent(
    scored_docs: DataFrame, domains: tuple[str, ...], mixture: Mixture
) -> _DescentHistory:
    """Run gradient descent with Nesterov momentum. The problem is convex, so it converges."""
    domain_sums = (
        F.sum(F.col("n_tokens") * F.col("posteriors")[i]) for i in range(len(domains))
    )
    corpus_tokens, *domain_tokens = scored_docs.agg(
        F.sum("n_tokens"), *domain_sums
    ).first()
    if not corpus_tokens or mixture.total_tokens == 0:
        return _DescentHistory(0.0, mixture.max_rate)
    history = _DescentHistory(
        (mixture.total_tokens or corpus_tokens) / corpus_tokens, mixture.max_rate
    )
    weights = np.array([mixture.weights.get(domain, 0.0) for domain in domains])
    if not weights.any():
        return history

    targets = history.start * corpus_tokens * weights / weights.sum()
    agg_exprs = [F.sum(F.col("sums")[i]) for i in range(len(domains) + 1)]
    inputs = scored_docs.select("n_tokens", "posteriors")
    while True:
        partial_sums = inputs.mapInArrow(history.sums, "sums array<double>")
        *expected_tokens, squared_updates = partial_sums.agg(*agg_exprs).first()
        n_steps = len(history.steps)
        if (
            n_steps
            and math.sqrt(squared_updates / corpus_tokens)
            <= mixture.tolerance * history.start
        ):
            break
        gradient = (np.array(expected_tokens) - targets) / np.maximum(
            domain_tokens, 1e-12 * corpus_tokens
        )
        steps = (*history.steps, (gradient, n_steps / (n_steps + 3)))
        history = _DescentHistory(history.start, history.max_rate, steps)

    for domain, target, shortfall in zip(domains, targets, targets - expected_tokens):
        if shortfall > _SHORTFALL_THRESHOLD * target > 0:
            logger.warning(
                "%s lacks about %.0f of its %.0f tokens", domain, shortfall, target
            )
    return history


def fit_rates(
    scored_docs: DataFrame, domains: tuple[str, ...], mixture: Mixture
) -> DataFrame:
    """Fit per-document sampling rates and add them as a ``rate`` column.

    ``scored_docs`` must have non-null ``n_tokens`` and ``posteriors``, and is scanned repeatedly.
    Rows without tokens get a rate of 0. Infeasible targets are approximated as closely as the rate
    bounds allow, and a warning is logged for each domain that falls short.
    """
    history = _run_gradient_descent(scored_docs, domains, mixture)

    @F.arrow_udf("double")
    def compute_rate(posteriors: pa.Array) -> pa.Array:
        return pa.array(history.replay(posteriors)[0])

    return scored_docs.withColumn(
        "rate", compute_rate("posteriors") * (F.col("n_tokens") > 0).cast("int")
    )


def _build_plan(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    n_tokens: Column | None,
    seed: int,
) -> DataFrame:
    """Score each text once, fit rates on the narrow score table, and round them to copy counts."""
    n_tokens = (
        make_text_udf(count_words, "long")("text")
        if n_tokens is None
        else n_tokens.cast("long")
    )
    scored_docs = docs.select(
        "doc_id",
        row_key(docs).alias("key"),
        F.greatest(n_tokens, F.lit(0)).alias("n_tokens"),
        classifier.posteriors(docs["text"]).alias("posteriors"),
    )
    doc_rates = fit_rates(stored(scored_docs), classifier.domains, mixture)
    uniform_draw = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 16) / 2**48
    domain_names = F.lit(list(classifier.domains)).cast("array<string>")
    posteriors = F.map_from_arrays(domain_names, "posteriors")
    return doc_rates.withColumns(
        {"posteriors": posteriors, "copies": F.floor(F.col("rate") + uniform_draw)}
    )


def build_mixing_plan(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    n_tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, n_tokens, posteriors, rate, copies`` for each row.

    ``n_tokens`` is the document size and defaults to the word count of the full text.
    ``posteriors`` maps domains to probabilities. ``copies`` is the rate after unbiased stochastic
    rounding, using a hash of the ID, text and ``seed``. Null or empty texts, and null or negative
    sizes, get zero copies. IDs may be null. Duplicate rows are each counted and get identical
    results. Extra columns are ignored regardless of name. Empty input produces empty output.
    """
    return _build_plan(docs, classifier, mixture, n_tokens, seed).drop("key")


def domain_totals(plan: DataFrame) -> DataFrame:
    """Aggregate a mixing plan into ``domain, corpus_tokens, expected_tokens, drawn_tokens``."""
    doc_domains = plan.select(
        "n_tokens", "rate", "copies", F.explode("posteriors").alias("domain", "p")
    )
    domain_tokens = F.col("n_tokens") * F.col("p")
    return doc_domains.groupBy("domain").agg(
        F.sum(domain_tokens).alias("corpus_tokens"),
        F.sum(domain_tokens * F.col("rate")).alias("expected_tokens"),
        F.sum(domain_tokens * F.col("copies")).alias("drawn_tokens"),
    )


def resample_to_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    mixture: Mixture,
    n_tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample rows according to ``build_mixing_plan``, adding ``rate`` and a 1-based ``copy``.

    All input columns are preserved. On a name collision, the new column is suffixed with ``_``.
    """
    key_col = unique_column_name(docs, "key")
    sample_col = unique_column_name(docs, "draw")
    plan = _build_plan(docs, classifier, mixture, n_tokens, seed)
    samples = plan.groupBy(F.col("key").alias(key_col)).agg(
        F.max(F.struct("copies", "rate")).alias(sample_col)
    )
    samples = stored(samples.filter(F.col(sample_col)["copies"] > 0))
    # Use a shuffle hash join with the narrow table as the build side to avoid sorting the texts.
    sampled_docs = docs.join(
        samples.hint("shuffle_hash"), row_key(docs) == F.col(key_col)
    )
    copy_number = F.explode(F.sequence(F.lit(1), F.col(sample_col)["copies"])).alias(
        unique_column_name(docs, "copy")
    )
    rate = F.col(sample_col)["rate"].alias(unique_column_name(docs, "rate"))
    return sampled_docs.select("*", rate, copy_number).drop(key_col, sample_col)


# Job entry points that read tables from a data directory.


TRAINING_MIXTURE = Mixture(
    {"english": 0.5, "other_languages": 0.44, "junk": 0.02, "toxic": 0.04}
)


def training_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id, domain`` for labelled documents, using the ``TRAINING_MIXTURE`` domains."""
    is_clean = (F.col("quality") == 1) & (F.col("toxic") == 0)
    domain = (
        F.when(F.col("quality") == 0, "junk")
        .when(F.col("toxic") == 1, "toxic")
        .when(is_clean & (F.col("lang") == "en"), "english")
        .when(is_clean & (F.col("lang") != "en"), "other_languages")
    )
    return (
        labels.select("doc_id", "quality", "toxic")
        .distinct()
        .join(docs.select("doc_id", "lang").distinct(), "doc_id")
        .select("doc_id", domain.alias("domain"))
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's domain posteriors and sampling rate for ``TRAINING_MIXTURE``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    classifier = fit_domain_classifier(docs, training_domains(docs, labels))
    return build_mixing_plan(docs, classifier, TRAINING_MIXTURE)


def main(data_dir: str, output_dir: str) -> None:
    """Write the mixing rates as Parquet. The output directory must not already exist."""
    spark = SparkSession.builder.appName("mixing").config(map=SETTINGS).getOrCreate()
    mixing_rates(spark, data_dir).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
