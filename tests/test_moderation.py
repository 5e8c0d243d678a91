"""Tests for advert takedown and listing scoring. All listings and reviews are synthetic."""

import datetime as dt
import random
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from parcelworks.moderation import classifier, evidence, takedown
from parcelworks.moderation.evidence import build_listing_evidence
from parcelworks.moderation.scores import (
    run_suspicious_listing_scores,
    score_suspicious_listings,
)
from parcelworks.rentals.cleaning import prepare_market_listings
from parcelworks.sources.saved_tables import SavedTables
from tests.comparison import duckdb_frame
from tests.helpers import (
    collect_sorted_by_id,
    read_files_recursively,
    listings,
    timestamp_at_day,
    physical_plan,
    read_csv_parts,
    reviews,
    rows,
    run_command,
    table,
)

SCORES_SCHEMA = "label string, bait_probability double, mistyped_probability double"
LABELS_SQL = """
SELECT row_id, arg_max(verdict, (reviewed_at, review_id)) AS label,
    coalesce(min(reviewed_at) < '2025-01-01', false) AS is_example
FROM rental_listings
LEFT JOIN (FROM listing_reviews WHERE verdict IN ('genuine', 'bait', 'mistyped')) USING (row_id)
GROUP BY row_id
"""


def compute_pairwise_auc(pdf, positive_label, score_col):
    positives, negatives = (
        pdf[pdf.label == label][score_col].values
        for label in (positive_label, "genuine")
    )
    return (
        (positives[:, None] > negatives) + (positives[:, None] == negatives) / 2
    ).mean()


@pytest.fixture
def portal(spark):
    raw_df = listings(
        spark,
        {"address": "Lure", "latitude": nan},
        {"address": "Lure", "latitude": None, "posted_date": "2024-02-02"},
        {"address": "lure", "latitude": None},
        {"address": "Cleared"},
        {"address": "Cleared", "age_of_listing_in_days": 1},
        {"address": "Tied"},
    )
    reviews_df = reviews(
        spark,
        (1, 2, timestamp_at_day(1), "bait"),
        (2, 1, timestamp_at_day(2), "unclear"),
        (3, 5, timestamp_at_day(5), "genuine"),
        (4, 4, timestamp_at_day(4), "bait"),
        (6, 6, timestamp_at_day(1), "mistyped"),
        (5, 6, timestamp_at_day(1), "genuine"),
        (7, None, timestamp_at_day(1), "bait"),
        (8, 99, timestamp_at_day(1), "bait"),
        (9, 3, timestamp_at_day(1), "BAIT"),
    )
    return raw_df, reviews_df


def test_latest_review_applies_to_all_postings_of_an_advert(spark, portal, tmp_path):
    remaining_df, quarantined_df = takedown.take_down(*portal, str(tmp_path))
    columns = "row_id", "advert_id", "review_id", "verdict"
    expected_quarantined = [(1, 1, 1, "bait"), (2, 1, 1, "bait"), (6, 6, 6, "mistyped")]
    assert collect_sorted_by_id(quarantined_df, *columns) == expected_quarantined
    assert collect_sorted_by_id(remaining_df, *columns[:3]) == [
        (3, 3, None),
        (4, 4, 3),
        (5, 4, 3),
    ]
    assert str(collect_sorted_by_id(quarantined_df, "latitude")) == "[nan, None, 25.0]"
    assert collect_sorted_by_id(prepare_market_listings(remaining_df), "row_id") == [4]
    unusable_df = SavedTables(spark, str(tmp_path)).read(takedown.UNUSABLE_REVIEWS)
    assert dict(rows(unusable_df, "review_id", "reason")) == {
        2: "no_verdict",
        7: "no_posting",
        8: "unknown_posting",
        9: "no_verdict",
    }


def test_takedown_rerun_can_overwrite_its_input_table(spark, portal, tmp_path):
    takedown.take_down(*portal, str(tmp_path))
    reviews_path = str(tmp_path / "later reviews")
    reviews(spark, (10, 4, timestamp_at_day(9), "bait")).write.parquet(reviews_path)
    run_command(
        spark, "takedown", tmp_path / takedown.REMAINING_TABLE, reviews_path, tmp_path
    )
    assert collect_sorted_by_id(spark.table(takedown.REMAINING_TABLE), "row_id") == [3]
    assert collect_sorted_by_id(spark.table(takedown.QUARANTINE_TABLE), "row_id") == [
        4,
        5,
    ]


def test_takedown_publishes_nothing_when_reconciliation_fails(
    portal, tmp_path, monkeypatch
):
    takedown.take_down(*portal, str(tmp_path))
    files_before = read_files_recursively(tmp_path)
    original_fn = takedown.with_decisions
    monkeypatch.setattr(
        takedown, "with_decisions", lambda *args: original_fn(*args).where("row_id > 1")
    )
    with pytest.raises(
        takedown.TakedownReconciliationError, match="listing 1 would be removed"
    ):
        takedown.take_down(*portal, str(tmp_path))
    assert read_files_recursively(tmp_path) == files_before


def test_takedown_writes_full_listings_without_intermediate_copies(
    portal, tmp_path, monkeypatch
):
    stored_tables = capture_stored_tables(takedown, monkeypatch)
    takedown.take_down(*portal, str(tmp_path))
    assert not any("posted_date" in df.columns for df in stored_tables)
    assert not read_files_recursively(tmp_path / "_staging")


@pytest.mark.parametrize("ids", [[], [None, 2, 2]], ids=["none", "null and repeated"])
def test_empty_tables_are_published_with_schema_and_success_marker(
    spark, tmp_path, ids
):
    raw_df = listings(spark, *({"row_id": row_id} for row_id in ids))
    reviews_df = reviews(
        spark,
        (1, 2, timestamp_at_day(1), "bait"),
        (2, None, timestamp_at_day(2), "genuine"),
    )
    takedown.take_down(raw_df, reviews_df, str(tmp_path))
    table_paths = [
        tmp_path / name
        for name in (takedown.REMAINING_TABLE, takedown.QUARANTINE_TABLE)
    ]
    remaining_df, quarantined_df = (
        spark.read.parquet(str(path)) for path in table_paths
    )
    assert (
        remaining_df.columns
        == quarantined_df.columns
        == [*raw_df.columns, *takedown.DECISION_COLUMNS]
    )
    assert (
        remaining_df.isEmpty() and collect_sorted_by_id(quarantined_df, "row_id") == ids
    )
    assert all((path / "_SUCCESS").exists() for path in table_paths)


@pytest.mark.parametrize(
    "digests", [2**31, 1], ids=["distinct digests", "equal digests"]
)
def test_only_reposted_or_reviewed_adverts_are_joined_back(spark, monkeypatch, digests):
    raw_df = listings(
        spark,
        {"address": None, "rent": 0.0, "latitude": nan},
        {"address": None, "rent": -0.0, "latitude": None},
        {"address": "Reviewed"},
        {"address": "Alone"},
        {"address": "Without id", "row_id": None},
        *[{"address": "Twice", "row_id": 6}] * 2,
    )
    stored_tables = capture_stored_tables(takedown, monkeypatch)
    original_hash = F.hash
    monkeypatch.setattr(F, "hash", lambda advert: original_hash(advert) % digests)
    decisions_df = takedown.with_decisions(
        raw_df, reviews(spark, (9, 3, timestamp_at_day(1), "bait"))
    )
    assert collect_sorted_by_id(decisions_df, "advert_id") == [None, 1, 1, 3, 4, 6, 6]
    assert rows(decisions_df.dropna(subset="verdict"), "row_id", "review_id") == [
        (3, 9)
    ]
    assert [rows(df, "advert_id", by=["advert_id"]) for df in stored_tables] == [
        [1, 3, 6]
    ]


def test_fair_rent_adjusts_for_property_type_and_building(spark):
    def make_listing(index, building, rent_factor):
        property_type, premium = [("Apartment", 1), ("Penthouse", 1.5)][index % 2]
        rent = (100_000 + index) * rent_factor * premium
        return {"address": f"{building}, Marina", "type": property_type, "rent": rent}

    fair_listings = [
        make_listing(i, *spec)
        for spec in [("Dear", 1.1), ("Cheap", 0.9)]
        for i in range(60)
    ]
    discounts = collect_sorted_by_id(
        build_listing_evidence(
            listings(spark, make_listing(1, "Dear", 0.88), *fair_listings)
        ),
        "discount",
    )
    assert (
        discounts[0] == pytest.approx(0.22, abs=0.02)
        and max(map(abs, discounts[1:])) < 0.02
    )


def capture_stored_tables(module, monkeypatch):
    original_stored, stored_tables = module.stored, []

    def stored_spy(df):
        stored_tables.append(stored_df := original_stored(df))
        return stored_df

    monkeypatch.setattr(module, "stored", stored_spy)
    return stored_tables


def test_evidence_materializes_listings_once_without_address(spark, monkeypatch):
    stored_tables = capture_stored_tables(evidence, monkeypatch)
    same_home = [{}, {"posted_date": "2024-02-01"}, {"address": " tower 1"}]
    other_listings = [
        {"beds": 3},
        {"beds": None},
        {"address": " "},
        {"area_in_sqft": 0.0},
    ]
    evidence_df = build_listing_evidence(listings(spark, *same_home, *other_listings))
    counts = collect_sorted_by_id(evidence_df, "home_postings", "advert_postings")
    assert counts == [(3, 2), (3, 2), (3, 1), (1, 1), (None, 1), (None, 1), (None, 1)]
    columns = [name for df in stored_tables for name in df.columns]
    assert columns.count("row_id") == 1 and "address" not in columns


def test_injected_anomalies_score_high_with_expected_main_signal(spark):
    anomalies = {
        "rent": {"rent": 11_010.0, "rent_per_sqft": 11.01},
        "size": {"area_in_sqft": 0.0},
        "stated_rate": {"rent_per_sqft": 300.0},
        "rooms": {"baths": 11},
        "position": {"latitude": 55.0, "longitude": 25.0},
        "reposting": {"address": "Bait Tower"},
        "lure": {"address": "Lure Court", "rent": 60_000.0, "rent_per_sqft": 60.0},
    }
    monthly_listing = {
        "rent": 9_175.0,
        "rent_per_sqft": 9.18,
        "frequency": "monthly",
        "address": None,
    }
    normal_listings = [
        {"address": f"House {i}", "rent": 105_000.0 + 500 * i} for i in range(20)
    ]
    reposts = [anomalies["reposting"]] * 25 + [anomalies["lure"]] * 2
    raw_df = listings(
        spark, *anomalies.values(), monthly_listing, *normal_listings, *reposts
    )
    actual = collect_sorted_by_id(
        score_suspicious_listings(raw_df), "main_signal", "score"
    )
    assert [signal for signal, score in actual[:7] if score > 0.9] == list(anomalies)
    assert all(0 <= score < 0.05 for _, score in actual[7:28])


def test_nan_and_null_coordinates_are_not_flagged(spark):
    raw_df = listings(spark, {"latitude": nan}, {"latitude": None})
    assert collect_sorted_by_id(
        score_suspicious_listings(raw_df), "position_doubt"
    ) == [0, 0]


def test_unsupervised_scores_meet_auc_thresholds_for_bait_and_mistyped(
    spark, typical_market
):
    scores_pdf = (
        run_suspicious_listing_scores(spark, typical_market).toArrow().to_pandas()
    )
    labelled_pdf = scores_pdf.merge(duckdb_frame(LABELS_SQL, typical_market))
    assert compute_pairwise_auc(labelled_pdf, "bait", "score") > 0.8
    assert compute_pairwise_auc(labelled_pdf, "mistyped", "score") > 0.93


def test_classifier_predicts_verdicts_after_cutoff(spark, typical_market, tmp_path):
    input_paths = (
        f"{typical_market}/{name}.parquet"
        for name in ("rental_listings", "listing_reviews")
    )
    run_command(spark, "rate", *input_paths, tmp_path, "--cutoff", "2025-01-01")
    ratings_pdf = (
        spark.table(classifier.RATINGS_TABLE).orderBy("row_id").toArrow().to_pandas()
    )
    expected_pdf = duckdb_frame(
        f"FROM ({LABELS_SQL}) WHERE NOT is_example ORDER BY 1", typical_market
    )
    assert ratings_pdf[["row_id", "label"]].equals(expected_pdf[["row_id", "label"]])
    _, report = read_csv_parts(tmp_path / "reports" / classifier.QUALITY_REPORT)
    assert [row[0] for row in report] == ["bait", "mistyped"]
    labelled_pdf = ratings_pdf.dropna()
    for positive_label, auc, *counts in report:
        probability_col = f"{positive_label}_probability"
        assert float(auc) == pytest.approx(
            compute_pairwise_auc(ratings_pdf, positive_label, probability_col)
        )
        assert float(auc) > 0.82
        assert counts == [
            str((ratings_pdf.label == label).sum())
            for label in (positive_label, "genuine")
        ]
        assert labelled_pdf[probability_col].mean() == pytest.approx(
            (labelled_pdf.label == positive_label).mean(), abs=0.03
        )


def test_ratings_are_independent_of_post_cutoff_reviews_and_partitioning(
    spark, awkward_market
):
    raw_df = spark.read.parquet(f"{awkward_market}/rental_listings.parquet")
    reviews_df = spark.read.parquet(f"{awkward_market}/listing_reviews.parquet")
    pre_cutoff_df = reviews_df.where(F.year("reviewed_at") < 2025)
    baseline, repartitioned = (
        collect_sorted_by_id(
            classifier.rate_listings(*inputs, classifier.REVIEW_CUTOFF).drop("label")
        )
        for inputs in [
            (raw_df, reviews_df),
            (raw_df.repartition(7), pre_cutoff_df.repartition(3)),
        ]
    )
    assert baseline == repartitioned and len(baseline) > 1000
    assert all(
        0 < bait and 0 < mistyped and bait + mistyped < 1
        for _, bait, mistyped in baseline
    )


def test_classifier_works_with_one_training_review_and_returns_no_rows_with_none(spark):
    null_listing = dict.fromkeys(listings(spark).columns[1:])
    extreme_listing = {
        "rent": 1e308,
        "area_in_sqft": 5e-324,
        "beds": 2**63 - 1,
        "latitude": inf,
    }
    raw_df = listings(spark, {}, null_listing, extreme_listing)
    reviews_df = reviews(spark, (1, 1, timestamp_at_day(0), "genuine"))
    actual = collect_sorted_by_id(
        classifier.rate_listings(
            raw_df, reviews_df, timestamp_at_day(0) + dt.timedelta(microseconds=1)
        )
    )
    assert [row[:2] for row in actual] == [(2, None), (3, None)]
    assert all(0 < probability < 0.5 for row in actual for probability in row[2:])
    assert classifier.rate_listings(raw_df, reviews_df, timestamp_at_day(0)).isEmpty()


def test_classifier_rematerializes_only_training_rows_and_uses_hash_joins(
    spark, monkeypatch
):
    stored_tables = capture_stored_tables(classifier, monkeypatch)
    raw_df = listings(spark, {}, {}, {"beds": 3})
    reviews_df = reviews(spark, (1, 1, timestamp_at_day(0), "bait"))
    ratings_df = classifier.rate_listings(raw_df, reviews_df, timestamp_at_day(1))
    duplicate_probability, unrelated_probability = collect_sorted_by_id(
        ratings_df, "bait_probability"
    )
    assert duplicate_probability > unrelated_probability
    assert [df.count() for df in stored_tables if "row_id" in df.columns] == [3, 1]
    assert physical_plan(ratings_df).count("ShuffledHashJoin") == 2


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    rng = random.Random(5)
    labels = ["genuine", "genuine", "bait", None]
    data = [
        (rng.choice(labels), rng.choice([0.5, rng.random()]), 0.1) for _ in range(900)
    ]
    df = table(spark, SCORES_SCHEMA, data)
    expected = compute_pairwise_auc(
        df.toArrow().to_pandas(), "bait", "bait_probability"
    )
    actual = rows(classifier.rating_quality(df), "kind", "auc")
    assert actual == [("bait", pytest.approx(expected)), ("mistyped", None)]
    assert (
        rows(classifier.rating_quality(df.limit(0)), "auc", "listings")
        == [(None, 0)] * 2
    )
