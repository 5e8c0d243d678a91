import os
import random
from pathlib import Path

import pytest
import tokenizers
from pyspark.sql import functions as F

from parcelworks.llm.token_counts import (
    ALLOCATION_STRATEGIES,
    Tokenizer,
    count_tokens,
    concat_fields,
)
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, sort_rows, random_words, table, text

LENGTHS = [3, 0, 1, 7, 2, 11, 5]


@pytest.fixture(scope="module")
def offsets():
    """Return a function that computes token offsets with another library and the same vocabulary."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    reference_tokenizer.post_processor = tokenizers.processors.ByteLevel(
        trim_offsets=False
    )
    return lambda body: reference_tokenizer.encode(
        body, add_special_tokens=False
    ).offsets


def make_sections(lengths):
    return F.array(
        *(F.struct(F.lit("s").alias("name"), F.lit(n).alias("length")) for n in lengths)
    )


@pytest.mark.parametrize("allocation", ALLOCATION_STRATEGIES)
def test_allocation_matches_per_character_reference(spark, offsets, allocation):
    rng = random.Random(6)
    fragments = [
        " international",
        " the",
        "é",
        "語",
        "😀",
        "\n\n",
        "  ",
        "42",
        "'s",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(30)]
    docs = table(spark, enumerate(texts))
    results = collect_by_id(
        count_tokens(docs, Tokenizer(), make_sections(LENGTHS), allocation)
    )
    for doc_id, body in enumerate(texts):
        char_to_section = [
            i for i, n in enumerate([*LENGTHS, len(body)]) for _ in range(n)
        ]
        token_sections = [char_to_section[start:end] for start, end in offsets(body)]
        expected = [0.0] * (len(LENGTHS) + 1)
        for section_ids in token_sections:
            targets_by_strategy = {
                "first": section_ids[:1],
                "last": section_ids[-1:],
                "majority": [max(section_ids, key=section_ids.count)],
            }
            for section_id in (
                targets := targets_by_strategy.get(allocation, section_ids)
            ):
                expected[section_id] += 1 / len(targets)
        assert [
            section.n_tokens for section in results[doc_id].sections
        ] == pytest.approx(expected)
        assert results[doc_id][1:3] == (
            len(token_sections),
            sum(ids[0] != ids[-1] for ids in token_sections),
        )


def test_default_line_sections_and_edge_cases(spark):
    rows = [(None, "Hi there\nmore"), (1, None), (2, ""), (2, "")]
    results = count_tokens(
        corpus.with_colliding_columns(table(spark, rows)), Tokenizer()
    ).collect()
    assert results[0] == (None, 4, 0, [("title", 0, 9, 3.0), ("body", 9, 13, 1.0)])
    assert sort_rows(results[1:]) == [(1, 0, 0, []), (2, 0, 0, []), (2, 0, 0, [])]
    assert count_tokens(table(spark, []), Tokenizer()).collect() == []
    clamped_row = count_tokens(
        table(spark, [(1, "ab")]), Tokenizer(), make_sections([None, -3, 9])
    ).first()
    assert [section[1:] for section in clamped_row.sections] == [
        (0, 0, 0),
        (0, 0, 0),
        (0, 2, 1),
    ]


def test_concatenated_fields_are_tokenized_as_one_text(spark):
    df = table(
        spark,
        [(1, "Hello", "world"), (2, None, "world")],
        "doc_id long, q string, a string",
    )
    text_col, sections = concat_fields(["q", "a"], " ")
    results = count_tokens(
        df.withColumn("text", text_col), Tokenizer(), sections
    ).collect()
    assert results[0] == (
        1,
        2,
        1,
        [("q", 0, 5, 1.0), (None, 5, 6, 0.0), ("a", 6, 11, 1.0)],
    )
    assert results[1] == (
        2,
        1,
        1,
        [("q", 0, 0, 0.0), (None, 0, 1, 0.0), ("a", 1, 6, 1.0)],
    )


def test_very_long_texts_are_not_truncated(spark, offsets):
    long_text = text(random_words(1, 30_000))
    results = count_tokens(
        table(spark, [(1, long_text), (2, " " * 1_200_000 + "x")]), Tokenizer()
    ).collect()
    assert [row.n_tokens for row in results] == [len(offsets(long_text)), 1_200_000]
