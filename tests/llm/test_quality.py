import random
import re
from collections import Counter

from pyspark.sql import functions as F

from parcelworks.llm import quality
from parcelworks.llm.quality import Threshold, evaluate_quality, filter_by_quality
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, random_words, word_ngrams, table, text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force(body):
    words = re.findall(WORD_PATTERN, body or "")
    lines = [line for line in (body or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = word_ngrams(words, 5)
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", body or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_sentence(seed):
    return text(["The"], random_words(seed, 6), ["(and)"], random_words(f"{seed}+", 4))


def test_counts_match_brute_force(spark):
    rng = random.Random(5)
    fragments = ["a ", "a ", "A\n", "😀é\t", "#|\r\n", "\n", " \x0b", "b\xa0c "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(200)]
    texts += [
        None,
        "",
        "a a a a a",
        "a a a a a a",
        "a " * 100_000,
        text(random_words(1, 50_000) * 2),
    ]
    results = collect_by_id(evaluate_quality(table(spark, enumerate(texts))))
    assert [results[i][1:6] for i in range(len(texts))] == [*map(brute_force, texts)]


def test_each_threshold_rejects_only_the_document_that_violates_it(spark):
    lines = [make_sentence(seed) for seed in range(10)]
    failing_texts = {
        "n_words": "the end",
        "mean_word_length": text(["the"], [word * 4 for word in random_words(1, 12)]),
        "symbol_ratio": text(lines).replace(" ", "# "),
        "stop_word_ratio": text(random_words(1, 60)),
        "repeat_word_ratio": text(lines[:3] * 2),
        "dup_line_ratio": "\n".join(lines[:5]) + "\nmenu" * 5 + "\nup\nup",
        "bullet_line_ratio": "\n".join(f" • {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... " for line in lines),
    }
    results = evaluate_quality(
        table(spark, enumerate([*failing_texts.values(), "\n".join(lines)]))
    ).collect()
    assert [row.failed_rules for row in results] == [
        *([name] for name in failing_texts),
        [],
    ]
    assert [row.kept for row in results] == [False] * len(failing_texts) + [True]


def test_bounds_are_inclusive_and_null_or_duplicate_rows_are_evaluated_independently(
    spark,
):
    rows = [
        (1, "a"),
        (None, "a b"),
        (3, "a b c"),
        (3, "a b c"),
        (4, "a b c d"),
        (5, None),
    ]
    docs = corpus.with_colliding_columns(table(spark, rows))
    rules = [Threshold("n_words", 2, 3)]
    filtered_df = filter_by_quality(docs, rules)
    corpus.assert_colliding_columns_preserved(filtered_df, docs)
    assert [row.doc_id for row in filtered_df.collect()] == [None, 3, 3]
    assert all(row.kept for row in evaluate_quality(docs, []).collect())
    assert evaluate_quality(table(spark, [])).collect() == []


def test_verdicts_match_quality_labels_without_udfs_or_shuffles(spark, typical_market):
    verdicts = quality.quality_verdicts(spark, typical_market)
    assert not re.search("Python|Arrow|Exchange", corpus.physical_plan(verdicts))
    labelled_df = verdicts.join(
        spark.read.parquet(f"{typical_market}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.95
