import hashlib
import random
import re

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from parcelworks.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    build_infilling_examples,
    restored,
    with_digests,
)
from parcelworks.llm.seekable_texts import Codec, Framing, get_last_frame
from tests.llm.corpus import sort_rows, physical_plan, table, with_colliding_columns

UNIT_PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}
TEXT_FRAGMENTS = ["a", "word ", "\n", "\n", "\r\n", "é", "😀", "<", "P>", " ", "\x00"]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fill_in_middle(doc_id, text, config):
    """Compute ``n, form, prefix_chars, middle_chars, output`` from the uncompressed text."""
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.framing.unit], text)
    digest = sha256(f"{config.seed}:{doc_id}")
    first_hash, second_hash, sample_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    has_sentinel = any(sentinel in text for sentinel in config.sentinels)
    if (
        doc_id is None
        or not text
        or has_sentinel
        or sample_hash % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(
        split_hash % (len(units) + 1) for split_hash in (first_hash, second_hash)
    )
    parts = ["".join(part) for part in (units[:start], units[start:end], units[end:])]
    prefix, middle, suffix = map(str.__add__, config.sentinels, parts)
    if form_hash % 100 < config.spm_percent:
        return len(units), "spm", len(parts[0]), len(parts[1]), suffix + prefix + middle
    return len(units), "psm", len(parts[0]), len(parts[1]), prefix + suffix + middle


def make_edge_case_rows():
    rng = random.Random(3)
    rows = [
        (i - 20, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))))
        for i in range(200)
    ]
    rows += [(300, None), (301, ""), (302, "\n"), (303, "x <M> y\nz"), (None, "no\nid")]
    return [*rows, (304, "same\nrow"), (304, "same\nrow"), (2**63 - 1, "last\nid\n")]


@pytest.mark.parametrize(
    "rules",
    [
        InfillingConfig(),
        InfillingConfig(framing=Framing(frame_bytes=5)),
        InfillingConfig(
            3, 70, 20, ("[pre]", "[mid]", "[suf]"), Framing("character", 9)
        ),
    ],
    ids=["default", "tiny frames", "characters"],
)
def test_examples_match_uncompressed_reference(spark, rules):
    rows = make_edge_case_rows()
    result_df = with_digests(
        build_infilling_examples(with_colliding_columns(table(spark, rows)), rules),
        rules,
    )
    expected = []
    for doc_id, text in rows:
        *metadata, output = reference_fill_in_middle(doc_id, text, rules)
        expected.append((doc_id, *metadata, sha256(output), sha256(text or "")))
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert "Exchange" not in physical_plan(result_df)


def test_decoded_examples_round_trip_including_long_texts(spark):
    rows = [
        *make_edge_case_rows(),
        (400, "a line é\n" * 300_000),
        (401, "😀" * 500_000),
    ]
    examples = fill_in_middle(table(spark, rows))
    result_df = examples.select(
        "doc_id", "text", restored(F.col("text"), F.col("form"))
    )
    expected = [
        (i, reference_fill_in_middle(i, text, InfillingConfig())[-1], text or "")
        for i, text in rows
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_empty_input_returns_no_examples(spark):
    assert with_digests(build_infilling_examples(table(spark, []))).collect() == []


def test_restore_raises_when_sentinels_do_not_match_form(spark):
    with pytest.raises(PythonException, match="not in the form psm"):
        table(spark, [(1, "<S>a<P>b<M>c")]).select(
            restored(F.col("text"), F.lit("psm"))
        ).collect()


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>", "<S>"), ("aa", "b", "c"), ("", "b", "c")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError):
        InfillingConfig(sentinels=marks)


@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    st.sampled_from(list(UNIT_PATTERNS)),
    st.data(),
)
def test_frames_decompress_independently_and_track_offsets(text, unit, data):
    framing = Framing(unit, data.draw(st.integers(4, 12)))
    codec = Codec(framing)
    units = re.findall(UNIT_PATTERNS[unit], text)
    frames = codec.encode(text.encode())
    assert (
        "".join(zstandard.decompress(frame.data).decode() for frame in frames) == text
    )
    assert get_last_frame(frames)[:3] == (len(units), len(text), len(text.encode()))
    start, end = sorted(data.draw(st.integers(0, len(units))) for _ in range(2))
    sliced_frames = codec.assemble(
        codec.between(frames, codec.seek(frames, start), codec.seek(frames, end))
    )
    assert b"".join(codec.stream(sliced_frames)).decode() == "".join(units[start:end])
    assert get_last_frame(sliced_frames).units == end - start


def test_unsplit_frames_are_reordered_without_decompression():
    config = InfillingConfig(framing=Framing(frame_bytes=20))
    codec = Codec(config.framing)
    frames = codec.encode(b"123456789\n" * 20)
    # Deliberately corrupt every frame except the last and the two containing split points.
    frames = [
        f if i in (2, 5, 9) else f._replace(data=b"junk") for i, f in enumerate(frames)
    ]
    prefix_chars, middle_chars, output = config.rearrange(
        codec, frames, {"form": "psm", "cuts": [5, 11]}
    )
    assert (prefix_chars, middle_chars, get_last_frame(output).chars) == (50, 60, 209)
    assert [frame.data for frame in output].count(b"junk") == 7
