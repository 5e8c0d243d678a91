import random

import pytest

from parcelworks.llm import near_duplicates
from parcelworks.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import corpus
from tests.llm.corpus import (
    edit_words,
    sort_rows,
    random_words,
    word_shingles,
    table,
    text,
)


def reference_near_duplicates(rows, threshold_percent):
    shingles = {doc_id: word_shingles(body) for doc_id, body in rows}
    group_ids = {doc_id: doc_id for doc_id in shingles}
    for a, x in shingles.items():
        for b, y in shingles.items():
            if (
                x
                and group_ids[a] != group_ids[b]
                and 100 * len(x & y) >= threshold_percent * len(x | y)
            ):
                min_id, max_id = sorted([group_ids[a], group_ids[b]])
                group_ids = {
                    doc_id: min_id if g == max_id else g
                    for doc_id, g in group_ids.items()
                }
    return sort_rows(
        (i, len(shingles[i]), group_ids[i], group_ids[i] == i) for i in shingles
    )


def make_near_duplicate_groups():
    """Build copies above and below the threshold, a transitive chain, and footer-heavy texts."""
    rng = random.Random(1)
    texts = [None, "", " \n", "One two", "one\tTWO ", "one two three", "É b", "é b"]
    for seed, size in enumerate([30, 60, 120, 400]):
        base_words = random_words(seed, size)
        for copy in range(25):
            edit_positions = rng.sample(range(size), rng.randint(0, 1 + size // 50))
            texts.append(
                text(
                    edit_words(base_words, *edit_positions, tag=rng.choice(["x", copy]))
                )
            )
    chain_words = random_words("chain", 300)
    texts += [text(chain_words[start : start + 100]) for start in range(0, 200, 7)]
    texts += [
        text(random_words(100 + i, rng.randint(3, 40)), random_words("footer", 70))
        for i in range(50)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent, block", [(80, 500), (85, 4)])
def test_groups_match_reference_regardless_of_block_size(
    spark, monkeypatch, percent, block
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    result_df = find_near_duplicate_groups(
        table(spark, make_near_duplicate_groups()), SimilarityConfig(percent / 100)
    )
    assert sort_rows(result_df.collect()) == reference_near_duplicates(
        make_near_duplicate_groups(), percent
    )


def test_threshold_is_inclusive_and_long_texts_are_compared_in_full(spark):
    at_threshold = random_words(1, 24)
    below_threshold = random_words(2, 25)
    long_doc = random_words(3, 60_000)
    texts = [
        at_threshold,
        at_threshold[:21],
        below_threshold,
        below_threshold[:21],
        long_doc,
        edit_words(long_doc, 9),
        long_doc[:30_000] + random_words(4, 30_000),
    ]
    result_df = find_near_duplicate_groups(
        table(spark, enumerate(map(text, texts))), SimilarityConfig(0.85)
    )
    assert [row.component_id for row in sorted(result_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_handles_null_or_duplicate_ids_and_colliding_columns(spark):
    a, b, c = (text(random_words(seed, 50)) for seed in range(3))
    rows = [
        (None, a),
        (7, a),
        (7, a),
        (9, a + " more"),
        (None, b),
        (7, c),
        (3, None),
        (4, None),
    ]
    docs = corpus.with_colliding_columns(table(spark, rows))
    assert sort_rows(find_near_duplicate_groups(docs).collect()) == sort_rows(
        [(None, 46, 7, False), (9, 47, 7, False), (None, 46, None, True)]
        + [(7, 46, 7, True)] * 3
        + [(3, 0, 3, True), (4, 0, 4, True)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    corpus.assert_colliding_columns_preserved(deduplicated_df, docs)
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[1], *rows[4:]]
    )


def test_report_keeps_all_rows_whose_doc_id_matches_component_id(spark, tmp_path):
    body = text(random_words(1, 50))
    rows = [(1, body), (1, body + " more"), (2, body), (None, "alone")]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = near_duplicates.near_duplicate_components(spark, str(tmp_path))
    expected = [
        (1, 46, 1, True),
        (1, 47, 1, True),
        (2, 46, 1, False),
        (None, 1, None, True),
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


def test_estimate_cutoff_increases_with_sketch_size():
    cutoffs = [
        SimilarityConfig(sketch_size=size).least_estimate() for size in (1, 64, 1024)
    ]
    assert cutoffs[0] == 0 < cutoffs[1] < cutoffs[2] < 0.8
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=85)
