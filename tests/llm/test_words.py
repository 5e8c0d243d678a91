import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelworks.llm.texts import NOT_ALPHANUMERIC, split_words
from tests.llm.corpus import word_ngrams, words_of

TEXTS = st.lists(
    st.none() | st.text("abAÉé語 \n\t\x0b\xa0,\x00", max_size=30), max_size=6
)


def unpack_words(words):
    flat = [word.decode() for word in words.vocabulary.take(words.ids).to_pylist()]
    return [flat[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_words_and_offsets_match_regex_reference(texts):
    sliced = pa.array(["ignored", *texts], pa.string())[1:]
    words = split_words(sliced)
    assert unpack_words(words) == [words_of(text) for text in texts]
    words_from_offsets = [
        texts[i].encode()[a:b].lower()
        for i, a, b in zip(words.owners(), words.starts, words.ends)
    ]
    assert words_from_offsets == words.vocabulary.take(words.ids).to_pylist()
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    assert unpack_words(split_words(sliced, NOT_ALPHANUMERIC)) == [
        words_of(t, pattern) for t in texts
    ]


@given(TEXTS)
@settings(deadline=None)
def test_shingles_map_one_to_one_to_ids_and_hashes(texts):
    words = split_words(pa.array(texts, pa.string())).padded(3)
    padded = [
        doc_words + [""] * (3 - len(doc_words))
        for doc_words in map(words_of, texts)
        if doc_words
    ]
    shingles = [ngram for doc_words in padded for ngram in word_ngrams(doc_words, 3)]
    for codes in (words.shingle_ids(3), words.shingle_hashes(3)):
        assert (
            len(set(zip(shingles, codes, strict=True)))
            == len(set(shingles))
            == len(set(codes))
        )
