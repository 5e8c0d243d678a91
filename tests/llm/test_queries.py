import pytest

from parcelworks.llm import (
    clustering,
    decontamination,
    fill_in_middle,
    line_templates,
    mixing,
    near_duplicates,
    passages,
    quality,
    sql,
    token_counts,
    url_rules,
)
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            near_duplicates.near_duplicate_components,
            sql.NEAR_DUPLICATE_COMPONENTS,
            id="copies",
        ),
        pytest.param(url_rules.url_verdicts, sql.URL_VERDICTS, id="urls"),
        pytest.param(
            decontamination.benchmark_contamination,
            sql.BENCHMARK_CONTAMINATION,
            id="benchmark",
        ),
        pytest.param(quality.quality_verdicts, sql.QUALITY_VERDICTS, id="quality"),
        pytest.param(
            fill_in_middle.infilling_manifest, sql.INFILLING_MANIFEST, id="infilling"
        ),
        pytest.param(
            clustering.embedding_clusters, sql.EMBEDDING_CLUSTERS, id="clusters"
        ),
    ],
)
def test_query_matches_reference_sql(spark, typical_market, query, statement):
    assert_matches_sql(query(spark, typical_market), statement, typical_market)


@pytest.mark.parametrize(
    "query",
    [
        mixing.mixing_rates,
        token_counts.line_token_counts,
        passages.repeated_passages,
        line_templates.texts_without_boilerplate,
    ],
)
def test_query_returns_one_row_per_document(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    result_df = query(spark, data_dir)
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert sorted(result_df.select("doc_id").collect()) == sorted(
        input_df.select("doc_id").collect()
    )
