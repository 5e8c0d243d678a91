import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from parcelworks.workspace import stored
from tests.llm import corpus
from tests.llm.corpus import edit_words, random_words, table, text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM_WORDS = random_words("item", 20)


def documents():
    texts = {i: text(random_words(i, 100)) + f"\nPage {i} of 20" for i in range(20)}
    texts |= {20: None, 21: "", 22: "1234 5678", 23: "Page 99 of 20"}
    texts |= {
        24: text(edit_words(random_words(3, 100), 50)),
        25: text(random_words(25, 80), ITEM_WORDS),
    }
    texts |= {26: text(random_words(26, 30_000)), None: text(random_words("no id", 50))}
    rows = [
        (i, body, "de" if i in (1, 2) else "en", "web", len(body or ""))
        for i, body in texts.items()
    ]
    return [*rows, rows[5], (27, text(random_words(27, 50)), None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [*((i, int(i < 15), 0) for i in range(20)), (None, 1, 0), (26, None, None)]
    tables = {
        "documents": table(spark, documents(), DOCUMENT_SCHEMA),
        "benchmark": table(spark, [(1, text(ITEM_WORDS))], "item_id long, text string"),
        "labels": table(spark, labels, "doc_id long, quality long, toxic long"),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = input_df = corpus.with_colliding_columns(
        table(spark, documents(), DOCUMENT_SCHEMA)
    )
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs = docs, stored(stage(spark, docs, folder))
        dropped_ids[name] = sorted(
            r[0] for r in previous_df[["doc_id"]].exceptAll(docs[["doc_id"]]).collect()
        )
        corpus.assert_colliding_columns_preserved(docs, input_df)
        assert docs.dtypes == input_df.dtypes
    assert dropped_ids == {
        "language_id": [20, 21, 22],
        "line_dedup": [23],
        "near_dedup": [5, 24],
        "decontamination": [25],
    }
    assert [
        row.doc_id for row in docs.filter(F.col("text").contains("Page")).collect()
    ] == [0]
    assert all(row.n_chars == len(row.text) for row in docs.collect())

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    corpus.assert_colliding_columns_preserved(mixed_df.drop("rate_", "copy_"), input_df)
    sampled_rows = corpus.sort_rows(mixed_df.select("doc_id", "copy_").collect())
    assert sampled_rows == corpus.sort_rows(
        corpus_pipeline.run(spark, folder)[["doc_id", "copy"]].collect()
    )
    assert (1, 2) in sampled_rows and sum(
        doc_id in range(15, 20) for doc_id, _ in sampled_rows
    ) < 5


def test_drops_boilerplate_without_n_chars_column(spark, folder):
    docs = table(
        spark, [(i, f"{text(random_words(i, 9))}\nPage {i}") for i in range(5)]
    )
    cleaned_df = corpus_pipeline.drop_boilerplate(spark, docs, folder)
    assert sorted(cleaned_df.collect())[1:] == [
        (i, text(random_words(i, 9))) for i in range(1, 5)
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    result_df = stage(spark, stored(table(spark, [], DOCUMENT_SCHEMA)), folder)
    assert result_df.collect() == [] and result_df.columns[:2] == ["doc_id", "text"]
