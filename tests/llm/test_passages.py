import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelworks.llm import passage_crowds, passages
from parcelworks.llm.compact_windows import compact_windows
from parcelworks.llm.passage_pairs import PassageMatch, verified
from parcelworks.llm.passages import remove_repeated_passages
from parcelworks.llm.texts import sizes_to_offsets, mix64
from tests.llm import corpus
from tests.llm.corpus import (
    collect_by_id,
    edit_words,
    sort_rows,
    random_words,
    word_ngrams,
    table,
    text,
    words_of,
)

EXCERPTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=30).map(b" ".join)
# Each edit is (position, number of words deleted, number of words inserted).
EDITS = st.lists(
    st.tuples(st.integers(0, 120), st.integers(0, 9), st.integers(0, 9)), max_size=3
)


def apply_edits(words, edits):
    for edit_idx, (pos, n_deleted, n_inserted) in enumerate(edits):
        words = (
            words[:pos]
            + [f"new{edit_idx}.{i}" for i in range(n_inserted)]
            + words[pos + n_deleted :]
        )
    return words


def pad_with_random_words(bodies, n_prefix_words=30):
    return [
        text(random_words(i, n_prefix_words), body, random_words(f"after {i}", 30))
        for i, body in enumerate(bodies)
    ]


def reference_repeated_positions(words, source, max_runs=5):
    """Brute-force the word positions of repeats spanning up to ``max_runs`` runs of shared text."""
    shingles = word_ngrams(words, 5)
    source_shingles = word_ngrams(source, 5)
    source_index = defaultdict(list)
    repeated = set()
    for pos, shingle in enumerate(source_shingles):
        source_index[shingle].append(pos)
    groups = groupby(range(len(shingles)), lambda pos: shingles[pos] in source_index)
    runs = [list(run) for is_shared, run in groups if is_shared]
    for run_idx, (first, *_) in enumerate(runs):
        for *_, last in runs[run_idx : run_idx + max_runs]:
            span_set = set(shingles[first : last + 1])
            source_spans = [
                (a, b)
                for a in source_index[shingles[first]]
                for b in source_index[shingles[last]]
                if b - a >= 45
            ]
            source_sets = (set(source_shingles[a : b + 1]) for a, b in source_spans)
            if last - first >= 45 and any(
                5 * len(span_set & s) >= 4 * len(span_set | s) for s in source_sets
            ):
                repeated.update(range(first, last + 5))
    return repeated


def get_removed_positions(body, row):
    word_spans = (
        [len(words_of(body[:offset])) for offset in (p.start, p.end)]
        for p in row.passages
    )
    return {pos for first, stop in word_spans for pos in range(first, stop)}


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), max_size=4), st.integers(1, 8)
)
@settings(deadline=None)
def test_compact_windows_cover_each_window_once_with_its_min_hash(texts, width):
    hashes = mix64(np.array([token for tokens in texts for token in tokens], np.uint64))
    bounds = sizes_to_offsets([*map(len, texts)])
    nodes = zip(*compact_windows(hashes, bounds, width))
    actual = [
        (start, hashes[root]) for root, a, b in nodes for start in range(a, b + 1)
    ]
    starts = [
        start for a, b in zip(bounds, bounds[1:]) for start in range(a, b - width + 1)
    ]
    assert actual == [(start, hashes[start : start + width].min()) for start in starts]


@given(st.lists(st.tuples(EXCERPTS, st.none() | EXCERPTS), min_size=1, max_size=5))
@settings(deadline=None)
def test_batch_verification_matches_single_pair_verification(pairs):
    match = PassageMatch(min_words=5, shingle_words=2)
    excerpts, sources = (pa.array(side, pa.binary()) for side in zip(*pairs))
    single_results = [
        match.verify(excerpts[i : i + 1], sources[i : i + 1])[0]
        for i in range(len(pairs))
    ]
    assert match.verify(excerpts, sources).to_pylist() == [
        result.as_py() for result in single_results
    ]


def test_removes_only_exact_and_near_duplicate_passages(spark):
    shared = random_words("shared", 50)
    long_passage = random_words("longer", 300)
    huge_passage = random_words("huge", 40_000)
    texts = [
        text(random_words(0, 30), shared, random_words(10, 30), long_passage),
        text(["Ünï語"], [word.upper() for word in shared], ["énd"]),
        text(random_words(2, 30), shared[:49], random_words(12, 30)),
        text(
            random_words(3, 5),
            edit_words(long_passage, 75, 150, 225),
            random_words(13, 5),
        ),
        text(edit_words(long_passage, *range(0, 300, 12))),
        text(random_words(5, 80), random_words(5, 80)),
        text(huge_passage),
        text(["own"], huge_passage, ["words"]),
        text(["again"] * 30_000),
    ]
    results = collect_by_id(remove_repeated_passages(table(spark, enumerate(texts))))
    assert [i for i in sorted(results) if results[i].shares_passage] == [0, 1, 3, 6, 7]
    assert all(results[i].text == texts[i] for i in (0, 2, 4, 5, 6, 8))
    assert results[1].text == "Ünï語  énd"
    assert results[1].passages == [(5, 5 + len(text(shared)), [0], 1.0)]
    assert results[3].text.split() == random_words(3, 5) + random_words(13, 5)
    assert 0.8 <= results[3].passages[0].similarity < 1
    assert (results[7].text, results[7].n_removed_chars) == (
        "own  words",
        len(text(huge_passage)),
    )


@pytest.mark.parametrize(
    "match", [PassageMatch(), PassageMatch(bands=1, band_hashes=1)]
)
def test_finds_all_exact_duplicates_despite_common_phrases(spark, match):
    rng = random.Random(2)
    phrases = [random_words(i, rng.randint(10, 45)) for i in range(12)]
    texts = [
        text(random_words(99 + i, 9), *rng.choices(phrases, k=4)) for i in range(120)
    ]
    results = collect_by_id(
        remove_repeated_passages(table(spark, enumerate(texts)), match)
    )
    seen, n_repeats = set(), 0
    for doc_id, body in enumerate(texts):
        removed_spans = [
            [len(body[:offset].split()) for offset in (p.start, p.end)]
            for p in results[doc_id].passages
        ]
        windows = word_ngrams(words_of(body), 50)
        for start in (i for i, window in enumerate(windows) if window in seen):
            n_repeats += 1
            assert any(
                first <= start and start + 50 <= stop for first, stop in removed_spans
            )
        assert all(first >= 9 and stop - first >= 50 for first, stop in removed_spans)
        assert len(results[doc_id].text) + results[doc_id].n_removed_chars == len(body)
        seen.update(windows)
    assert n_repeats > 500


def test_finds_near_duplicates_despite_an_older_partial_match(spark):
    texts = []
    for i in range(200):
        phrase = random_words(f"phrase {i}", 48)
        passage = phrase + random_words(f"ending {i}", 4)
        for body in (phrase, passage, edit_words(passage, 25)):
            texts.append(
                text(
                    random_words(len(texts), 30),
                    body,
                    random_words(f"after {len(texts)}", 30),
                )
            )
    results = collect_by_id(remove_repeated_passages(table(spark, enumerate(texts))))
    removed = {doc_id: row.passages for doc_id, row in results.items() if row.passages}
    for doc_id, (passage,) in removed.items():
        assert doc_id % 3 == 2 and passage.source_ids == [doc_id - 1]
        assert 0.8 <= passage.similarity < 1
    assert len(removed) >= 0.9 * 200


def test_finds_near_duplicates_when_older_documents_contain_all_fragments(spark):
    texts = []
    for i in range(100):
        passage = random_words(f"passage {i}", 52)
        for body in (passage[:48], passage[4:], passage, edit_words(passage, 25)):
            texts.append(
                text(
                    random_words(len(texts), 30),
                    body,
                    random_words(f"after {len(texts)}", 30),
                )
            )
    rows = list(enumerate(texts))
    results = collect_by_id(remove_repeated_passages(table(spark, rows)))
    removed = {doc_id: row.passages for doc_id, row in results.items() if row.passages}
    for doc_id, (passage,) in removed.items():
        assert doc_id % 4 == 3 and passage.source_ids == [doc_id - 1]
        assert 0.8 <= passage.similarity < 1
    assert len(removed) >= 0.9 * 100
    without_fragments = remove_repeated_passages(
        table(spark, rows[2::4] + rows[3::4])
    ).collect()
    assert {row.doc_id for row in without_fragments if row.passages} <= set(removed)


def test_finds_near_duplicate_among_hundreds_of_partial_matches(spark):
    passage = random_words("passage", 52)
    bodies = [passage[:48], passage[4:]] * 150 + [passage, edit_words(passage, 25)]
    texts = [
        text(random_words(i, 30), body, random_words(f"after {i}", 30))
        for i, body in enumerate(bodies)
    ]
    results = remove_repeated_passages(table(spark, enumerate(texts))).collect()
    assert [(row.doc_id, p.source_ids) for row in results for p in row.passages] == [
        (301, [300])
    ]


@given(st.integers(50, 130), EDITS)
@settings(deadline=None, max_examples=300)
def test_pair_verification_is_consistent_with_brute_force(n_words, edits):
    source = random_words("source", n_words)
    body = text(apply_edits(source, edits))
    (matches,) = (
        PassageMatch().verify(pa.array([body]), pa.array([text(source)])).to_pylist()
    )
    word_spans = (
        [len(body[: p[field]].split()) for field in ("start", "end")] for p in matches
    )
    matched_positions = {
        pos for first, stop in word_spans for pos in range(first, stop)
    }
    assert matched_positions >= reference_repeated_positions(body.split(), source)
    source_sets = [
        set(word_ngrams(source[a:b], 5))
        for b in range(n_words + 1)
        for a in range(b - 49)
    ]
    for passage in matches:
        shingles = corpus.word_shingles(body[passage["start"] : passage["end"]])
        max_jaccard = max(
            len(shingles & other) / len(shingles | other)
            for other in source_sets
            if shingles & other
        )
        assert 0.8 <= passage["similarity"] <= max_jaccard


@pytest.mark.parametrize(
    "match", [PassageMatch(), PassageMatch(12, 0.6, shingle_words=3)]
)
@given(
    st.integers(12, 130),
    EDITS,
    st.lists(st.integers(0, 900), max_size=2),
    st.integers(0, 5),
)
@settings(deadline=None, max_examples=300)
def test_source_matching_unremoved_text_contains_a_probe_token(
    match, n_words, edits, removed_starts, skew_exponent
):
    source = text(random_words("source", n_words))
    excerpt = text(apply_edits(source.split(), edits))
    removed_spans = [(start, start + 100) for start in removed_starts]
    ranges = pa.array(
        [removed_spans], pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    )
    excerpt_batch, source_batch = (
        passage_crowds._ExcerptBatch(pa.array([side]), pa.array([0]), ranges, match)
        for side in (excerpt, source)
    )
    seed_size, min_seeds = passage_crowds.seed_bounds(match)
    (excerpt_shingles, excerpt_seeds), (source_shingles, source_seeds) = (
        [set(side.runs(size)[1].tolist()) for size in (1, seed_size)]
        for side in (excerpt_batch, source_batch)
    )
    # Sort the source's tokens last, which is the worst case for the filter.
    tokens = sorted(
        excerpt_shingles | excerpt_seeds,
        key=(source_shingles | source_seeds).__contains__,
    )
    frequencies = [(rank**skew_exponent, token) for rank, token in enumerate(tokens, 2)]
    frequency_array = pa.array(
        [frequencies], pa.list_(pa.struct({"holders": pa.int64(), "token": pa.int64()}))
    )
    (probes,) = excerpt_batch.probes(frequency_array).to_pylist()
    for passage in match.verify(pa.array([excerpt]), pa.array([source]))[0].as_py():
        assert len(excerpt_seeds & source_seeds) >= min_seeds
        if all(
            end <= passage["start"] or passage["end"] <= start
            for start, end in removed_spans
        ):
            assert {tokens[idx] for idx in probes} & (source_shingles | source_seeds)


def test_finds_duplicates_across_insertions_deletions_and_clustered_edits(spark):
    scenarios = {
        "six inserted": (90, [(45, 0, 6)]),
        "twelve inserted": (98, [(49, 0, 12)]),
        "eight deleted": (98, [(45, 8, 0)]),
        "two changed": (96, [(45, 1, 1), (50, 1, 1)]),
        "six replaced": (95, [(45, 6, 6)]),
        "short tail": (100, [(80, 3, 3)]),
    }
    cases = [
        (name, random_words(f"{name} {i}", scenarios[name][0]))
        for name in scenarios
        for i in range(60)
    ]
    # The prefix is long enough that about half of the passages cross a page boundary.
    bodies = (
        body
        for name, original in cases
        for body in (original, apply_edits(original, scenarios[name][1]))
    )
    texts = pad_with_random_words(bodies, 620)
    n_detected = Counter()
    results = collect_by_id(remove_repeated_passages(table(spark, enumerate(texts))))
    for (name, _), edited_id in zip(cases, range(1, len(texts), 2)):
        expected = reference_repeated_positions(
            texts[edited_id].split(), texts[edited_id - 1].split()
        )
        removed = get_removed_positions(texts[edited_id], results[edited_id])
        assert (
            len(expected) >= 90
            and removed <= expected
            and not results[edited_id - 1].passages
        )
        n_detected[name] += removed == expected
    assert all(n_detected[name] >= 0.9 * 60 for name in scenarios), n_detected


def test_passage_with_swapped_halves_is_a_near_duplicate():
    words = random_words("halves", 56)
    matches = PassageMatch().verify(
        pa.array([text(words[28:], words[:28])]), pa.array([text(words)])
    )
    assert matches.to_pylist() == [
        [{"start": 0, "end": len(text(words)), "similarity": 48 / 56}]
    ]


def test_templated_documents_avoid_all_pairs_verification(spark, monkeypatch):
    def count_and_verify(candidates, *args):
        n_verified[-1] += candidates.count()
        return verified(candidates, *args)

    for module in (passages, passage_crowds):
        monkeypatch.setattr(module, "verified", count_and_verify)
    rng = random.Random(4)
    template = random_words("form", 72)
    n_verified = []
    forms = [
        [
            word if pos % 9 != 8 else f"value{rng.randrange(30)}"
            for pos, word in enumerate(template)
        ]
        for _ in range(3200)
    ]
    for n_forms in (800, 3200):
        n_verified.append(0)
        bodies = forms[:n_forms] + [edit_words(words, 35) for words in forms[700:800]]
        results = collect_by_id(
            remove_repeated_passages(table(spark, enumerate(map(text, bodies))))
        )
        assert all(results[doc_id].passages for doc_id in range(n_forms, n_forms + 100))
    assert n_verified[1] < 5 * n_verified[0] < 5 * 20 * 800


def test_recall_on_the_sample_documents(spark, typical_market):
    docs = spark.read.parquet(f"{typical_market}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    results = collect_by_id(remove_repeated_passages(docs))
    inverted_index = defaultdict(list)
    seen_windows = set()
    near = set()
    exact = set()
    removed = set()
    for doc_id, body in sorted(texts.items()):
        words = words_of(body)
        shingles, doc_windows = set(word_ngrams(words, 5)), word_ngrams(words, 50)
        overlap_counts = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        for source_id in (
            other_id for other_id, count in overlap_counts.items() if count >= 10
        ):
            near.update(
                (doc_id, pos)
                for pos in reference_repeated_positions(
                    words, words_of(texts[source_id])
                )
            )
        for start in (
            pos for pos, window in enumerate(doc_windows) if window in seen_windows
        ):
            exact.update((doc_id, pos) for pos in range(start, start + 50))
        removed.update(
            (doc_id, pos) for pos in get_removed_positions(body, results[doc_id])
        )
        seen_windows.update(doc_windows)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    assert exact <= removed and len(near - exact) > 500
    assert len((near - exact) & removed) >= 0.9 * len(near - exact)
    assert len(removed - near - exact) <= 0.02 * len(removed)


def test_handles_nulls_duplicate_rows_and_empty_input(spark):
    body = text(random_words(1, 70))
    rows = [
        (None, body),
        (1, body),
        (1, body),
        (2, body),
        (2, body),
        (3, None),
        (4, ""),
    ]
    result_df = remove_repeated_passages(
        corpus.with_colliding_columns(table(spark, rows))
    ).select("doc_id", "text")
    assert sort_rows(result_df.collect()) == sort_rows(
        [*rows[:3], (2, ""), (2, ""), *rows[5:]]
    )
    assert remove_repeated_passages(table(spark, [])).collect() == []
