from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelworks.llm import language
from parcelworks.llm.language import fit_profiles, identify_languages, keep_languages
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, table

LABELLED_SCHEMA = "lang string, text string"
SAMPLES = {
    "de": "Der schnelle braune Fuchs springt über den faulen Hund, und die Katze schläft nicht.",
    "en": "The quick brown fox jumps over the lazy dog, and the cat is watching them with joy.",
    "ru": "Быстрая бурая лиса прыгает через ленивую собаку, а кошка не спит.",
}


def rank_ngrams(text, size):
    normalized = f" {' '.join(''.join(c if c.isalpha() else ' ' for c in text.lower()).split())} "
    counts = Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def rank_similarity(text, sample, size):
    lang_profile = rank_ngrams(sample, size)
    doc_profile = rank_ngrams(text, size)
    costs = [
        abs(lang_profile.index(g) - rank) if g in lang_profile else size
        for rank, g in enumerate(doc_profile)
    ]
    return 1 - sum(costs) / (size * len(doc_profile))


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*SAMPLES.items(), (None, "zzz zzz"), ("xx", None), ("yy", "123")]
    return fit_profiles(table(spark, rows, LABELLED_SCHEMA), size=150)


def test_scores_match_out_of_place_measure_on_full_text(spark, profiles):
    long_text = "the dog " * 20_000 + "und der Hund " * 90_000
    texts = ["THE lazy cat!", "der Hund schläft", "кошка и лиса", "a", long_text]
    predictions = collect_by_id(
        identify_languages(table(spark, enumerate(texts)), profiles)
    )
    for doc_id, text in enumerate(texts):
        scores = sorted(
            (-rank_similarity(text, sample, 150), lang)
            for lang, sample in SAMPLES.items()
        )
        assert predictions[doc_id].lang_pred == scores[0][1]
        assert predictions[doc_id].score == pytest.approx(-scores[0][0])
        assert predictions[doc_id].margin == pytest.approx(scores[1][0] - scores[0][0])


def test_drops_texts_without_letters_or_known_script(spark, profiles):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? ²"),
        (4, "日本語"),
        *[(None, SAMPLES["en"])] * 2,
    ]
    docs = corpus.with_colliding_columns(table(spark, [*rows, (5, SAMPLES["de"])]))
    predictions = collect_by_id(identify_languages(docs, profiles))
    assert [predictions[i][1:] for i in (1, 2, 3, 4)] == [("und", 0, 0)] * 3 + [
        ("de", 0, 0)
    ]
    filtered_df = keep_languages(docs, profiles)
    corpus.assert_colliding_columns_preserved(filtered_df, docs)
    assert [row.doc_id for row in filtered_df.collect()] == [None, None, 5]
    assert [
        row.doc_id for row in keep_languages(docs, profiles, ("de",)).collect()
    ] == [5]


def test_empty_profiles_drop_only_texts_without_letters(spark, profiles):
    empty_profiles = fit_profiles(table(spark, [], LABELLED_SCHEMA))
    docs = table(spark, [(1, "word"), (2, "7")])
    assert [
        row.lang_pred for row in identify_languages(docs, empty_profiles).collect()
    ] == ["und", "und"]
    assert keep_languages(docs, empty_profiles).collect() == [(1, "word")]
    assert identify_languages(table(spark, []), profiles).collect() == []


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_profiles(table(spark, SAMPLES.items(), LABELLED_SCHEMA))


def test_held_out_accuracy(spark, typical_market):
    predictions_df = language.document_languages(spark, typical_market).filter(
        F.col("held_out")
    )
    labelled_df = predictions_df.join(
        spark.read.parquet(f"{typical_market}/documents.parquet"), "doc_id"
    )
    n_rows, n_correct = labelled_df.agg(
        F.count("*"), F.count_if(F.col("lang") == F.col("lang_pred"))
    ).first()
    assert n_rows > 100 and n_correct >= 0.97 * n_rows


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2
    lang = F.when(held_out, "secret").otherwise("open")
    docs = spark.range(40).select("id", lang, lang).toDF("doc_id", "lang", "text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = language.document_languages(spark, str(tmp_path)).collect()
    assert {(row.held_out, row.lang_pred) for row in predictions} == {
        (True, "open"),
        (False, "open"),
    }
