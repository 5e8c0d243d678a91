import math
import random

import pytest

from parcelworks.llm import decontamination
from parcelworks.llm.decontamination import (
    ContaminationRule,
    contamination_report,
    drop_contaminated,
)
from tests.llm import corpus
from tests.llm.corpus import (
    edit_words,
    sort_rows,
    random_words,
    word_ngrams,
    table,
    text,
    words_of,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"


def reference_contamination(doc_id, body, items, containment):
    words = words_of(body, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words_of(item_text, WORD_PATTERN)) for item_id, item_text in items
    ):
        size = min(len(item_words), 13)
        doc_windows = [
            word_ngrams(window, min(size, 5)) for window in word_ngrams(words, size)
        ]
        for window in word_ngrams(item_words, size) if item_words else ():
            item_shingles = word_ngrams(window, min(size, 5))
            for start, doc_shingles in enumerate(doc_windows):
                n_matches = sum(a == b for a, b in zip(item_shingles, doc_shingles))
                if n_matches >= math.ceil(containment * len(item_shingles)):
                    matched_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
    contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(words)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        contaminated,
        sorted(map(str, matched_ids - {None})),
        sorted(matched_positions),
    )


@pytest.mark.parametrize(
    "containment, filter_bits", [(1.0, 2**28), (1.0, 64), (0.6, 2**28)]
)
def test_report_matches_reference_even_with_saturated_filter(
    spark, monkeypatch, containment, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(3)
    passages = [
        random_words(size, size) for size in (1, 2, 4, 5, 6, 12, 13, 14, 30)
    ] + [["é", "2"] * 9]
    items = [(5 * i, text(words).title()) for i, words in enumerate(passages)]
    items += [(100, items[8][1]), items[7], (None, "no id here"), (7, None), (8, "?!")]
    rows = [
        (None, "No-id_HERE"),
        (90, None),
        (91, ""),
        (92, "É 2 " * 9),
        *[(93, items[6][1])] * 2,
    ]
    for doc_id in range(60):
        parts = [
            edit_words(p, rng.randrange(40))[rng.randrange(2) :]
            for p in rng.sample(passages, 2)
        ]
        rows.append(
            (
                doc_id,
                text(
                    parts[0],
                    random_words(-doc_id - 99, rng.choice([0, 3, 90])),
                    parts[1],
                ),
            )
        )
    rule = ContaminationRule(containment=containment)
    report = contamination_report(
        table(spark, rows), table(spark, items, ITEM_SCHEMA), rule
    )
    assert sort_rows(report.collect()) == sort_rows(
        reference_contamination(*r, items, containment) for r in rows
    )


def test_drops_long_document_with_five_percent_overlap_at_end(spark):
    item_words = random_words("item", 2_000)
    rows = [
        (1, text(random_words(1, 38_000), item_words)),
        (2, text(random_words(2, 38_001), item_words)),
        (3, None),
    ]
    docs = corpus.with_colliding_columns(table(spark, rows))
    cleaned_df = drop_contaminated(
        docs,
        corpus.with_colliding_columns(
            table(spark, [(1, text(item_words))], ITEM_SCHEMA)
        ),
    )
    corpus.assert_colliding_columns_preserved(cleaned_df, docs)
    assert sorted(row.doc_id for row in cleaned_df.collect()) == [2, 3]


def test_empty_tables(spark):
    report = contamination_report(
        table(spark, [(1, "a b")]), table(spark, [], ITEM_SCHEMA)
    )
    assert report.collect() == [(1, 2, 0, False, [], [])]
    assert (
        contamination_report(
            table(spark, []), table(spark, [(1, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )
