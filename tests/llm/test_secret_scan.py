"""Secret scanning tests. All credentials are fake and come from a seeded random generator."""

import base64
import hashlib
import math
import random
import uuid
from collections import Counter
from itertools import groupby, pairwise, takewhile
from string import ascii_letters, digits

import pytest
from pyspark.ml.functions import vector_to_array

from parcelworks.llm import secret_scan
from parcelworks.llm.secret_scan import (
    find_common_words,
    find_candidates,
    fit_secret_filter,
    redact_secrets,
    scan_for_secrets,
)
from parcelworks.operators.metrics import RowCounter
from tests.llm import corpus
from tests.llm.corpus import sort_rows, random_words, table, text

FINDING_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)
WORDS = random_words("dictionary", 60)


def make_fake_key(rng, alphabet=ascii_letters + digits):
    return "".join(rng.choices(alphabet, k=rng.choice([20, 32, 40])))


def make_findings(seed, count):
    """Yield labelled findings in pairs differing only in characters, words, context or path."""
    rng = random.Random(seed)
    for _ in range(count):
        before = f"{rng.choice(WORDS)} "
        after = f" {rng.choice(WORDS)}"
        yield make_fake_key(rng), before, after, "app.py", True
        yield make_fake_key(rng, digits), before, after, "app.py", False
        yield make_fake_key(
            rng, ascii_letters[:26]
        ), f"{before}password=", after, "app.py", True
        yield "".join(
            rng.sample(WORDS, 5)
        ), f"{before}password=", after, "app.py", False
        yield make_fake_key(
            rng, "abcdef" + digits
        ), f"{before}token: ", after, None, True
        yield make_fake_key(
            rng, "abcdef" + digits
        ), f"{before}commit: ", after, None, False
        yield make_fake_key(rng), before, after, "tests/example.py", False


@pytest.fixture(scope="module")
def model(spark):
    rows_with_nulls = [(None, None, None, None, False), ("x", "", "", "", None)]
    return fit_secret_filter(
        table(spark, [*make_findings(1, 80), *rows_with_nulls], FINDING_SCHEMA),
        tuple(WORDS),
    )


def test_accuracy_on_held_out_findings(spark, model):
    scored = model.score(table(spark, make_findings(2, 40), FINDING_SCHEMA)).collect()
    assert sum((row.score >= 0.5) == row.is_secret for row in scored) >= 0.97 * len(
        scored
    )


def test_scores_findings_in_a_session_with_observed_metrics(spark, model):
    RowCounter(spark.range(1)).rows.collect()
    assert (
        len(model.score(table(spark, make_findings(2, 1), FINDING_SCHEMA)).collect())
        == 7
    )


def test_detects_secret_formats_not_seen_in_training(spark, model):
    rng, rows = random.Random(4), []
    for _ in range(40):
        encoded = base64.b64encode(rng.randbytes(30)).decode()
        identifier_parts = rng.sample(WORDS, 5)
        secrets = [
            f"Authorization: Bearer {encoded}",
            f'"client_secret": "{make_fake_key(rng)}"',
            f"export SERVICE_KEY=live_{make_fake_key(rng)}",
            f"aws_credential = {rng.randbytes(20).hex()}",
        ]
        non_secrets = [
            f"checksum {rng.randbytes(16).hex()}",
            f"uuid {uuid.UUID(bytes=rng.randbytes(16))}",
            f"see {'_'.join(identifier_parts)}",
            f"call {''.join(identifier_parts)}",
        ]
        rows += [(int(body in secrets), body) for body in secrets + non_secrets]
    findings = scan_for_secrets(table(spark, rows), model).collect()
    flagged = [row.doc_id for row in findings if row.is_secret]
    precision = sum(flagged) / len(flagged)
    recall = sum(flagged) / 160
    assert len(findings) == 320 and precision >= 0.9 and recall >= 0.9, (
        precision,
        recall,
    )


def reference_candidates(body):
    """Return the character positions of all candidates by scanning the text without regexes."""
    positions, pos = set(), 0
    for is_token, run in groupby(body, (ascii_letters + digits + "_+/-").__contains__):
        start, pos = pos, pos + len([*run])
        if is_token and pos - start >= 16:
            padded_ends = (
                pos + size for size in (2, 1) if body.startswith("=" * size, pos)
            )
            valid_ends = (
                e
                for e in padded_ends
                if (body + " ")[e] not in ascii_letters + digits + "_\"'"
            )
            positions.update(range(start, next(valid_ends, pos)))
    match_end = 0
    for separator_pos in (
        pos for pos, character in enumerate(body) if character in "=:"
    ):
        prefix = (
            body[max(separator_pos - 48, 0) : separator_pos]
            .rstrip(" ")
            .removesuffix('"')
        )
        name = "".join(takewhile(lambda c: c.isalnum() or c == "_", prefix[::-1]))[
            ::-1
        ].lower()
        rest = body[separator_pos + 1 :].lstrip(" ").removeprefix('"')
        value = "".join(takewhile(lambda c: c not in ' \n"', rest))
        has_secret_hint = any(hint in name for hint in secret_scan.SECRET_HINTS)
        if (
            separator_pos >= match_end
            and has_secret_hint
            and len(value) >= 6
            and value[0] not in "=:"
        ):
            match_end = len(body) - len(rest) + len(value)
            positions.update(range(len(body) - len(rest), match_end))
    return positions


def test_candidates_match_reference_scanner(spark):
    rng = random.Random(5)
    fragments = [
        "Key",
        "pwd_2",
        "abcdefgh",
        "0123/+-",
        "é",
        "=",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "!",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    candidates = find_candidates(table(spark, enumerate(texts))).collect()
    expected = [
        (i, pos) for i, body in enumerate(texts) for pos in reference_candidates(body)
    ]
    actual = [
        (row.doc_id, pos) for row in candidates for pos in range(row.start, row.end)
    ]
    assert sorted(actual) == sorted(expected) and len(candidates) > 200


def test_features_match_their_definitions(spark):
    def get_char_class(character):
        return [
            character.islower(),
            character.isupper(),
            character.isdigit(),
            True,
        ].index(True)

    features = vector_to_array(secret_scan._build_feature_vector(tuple(WORDS)))
    features_df = table(spark, make_findings(6, 10), FINDING_SCHEMA).select(
        "candidate", "before", "path", features
    )
    for candidate, before, path, values in features_df.collect():
        n, char_classes = len(candidate), [*map(get_char_class, candidate)]
        transitions = Counter(pairwise(char_classes))
        spans = [range(a, b) for b in range(n + 1) for a in range(b)]
        word_spans = [
            span for span in spans if candidate[span.start : span.stop].lower() in WORDS
        ]
        counts = [
            sum(character in "0123456789abcdef" for character in candidate.lower()),
            sum(0 <= ord(b) - ord(a) <= 1 for a, b in pairwise(candidate)),
            len([*groupby(char_classes)]) - 1,
            *map(char_classes.count, range(4)),
            *(transitions[a, b] for a in range(4) for b in range(4)),
            len({pos for span in word_spans for pos in span}),
            max(map(len, word_spans), default=0),
        ]
        entropy = (
            sum(math.log2(n / candidate.count(character)) for character in candidate)
            / n
        )
        hints = ["password=" in before or "token:" in before, "commit:" in before]
        assert values[:27] == pytest.approx(
            [n, entropy, *(count / n for count in counts)]
        )
        assert values[27:29] == hints
        path_hints = [hint in (path or "") for hint in secret_scan.PATH_HINTS]
        assert values[-len(path_hints) :] == path_hints


def test_min_score_is_inclusive(spark, model):
    docs = table(spark, [(1, f"token: {make_fake_key(random.Random(7))}")])
    score = scan_for_secrets(docs, model).first().score
    for min_score, is_secret in [(score, True), (math.nextafter(score, 2), False)]:
        assert (
            scan_for_secrets(docs, model, min_score=min_score).first().is_secret
            == is_secret
        )
        redacted = redact_secrets(docs, model, min_score=min_score).first().text
        assert (redacted == "token: [SECRET]") == is_secret


def test_candidates_are_long_tokens_and_assigned_values(spark):
    body = 'é "Db_Pass": "p@ss!w0rd" size=1234567 abcdefghijklmnopqrs== key=abcdefghijklmnop.q end'
    candidates = find_candidates(table(spark, [(1, body)])).collect()
    expected = ["p@ss!w0rd", "abcdefghijklmnopqrs==", "abcdefghijklmnop.q"]
    assert (
        [row.candidate for row in candidates]
        == [body[r.start : r.end] for r in candidates]
        == expected
    )


def test_reports_and_redacts_secrets_in_edge_case_rows(spark, model):
    key = make_fake_key(random.Random(3))
    long_text = text(WORDS * 2_000)
    secret_text = f"é {key} and {key}"
    clean_text = f"order {'1209384756' * 2} shipped"
    rows = [
        (None, secret_text),
        (2, clean_text),
        (2, clean_text),
        (3, None),
        (4, ""),
        (5, f"{long_text} {key}"),
    ]
    docs = corpus.with_colliding_columns(table(spark, rows))
    findings = scan_for_secrets(docs, model).collect()
    assert sort_rows(
        (row.doc_id, row.start, row.is_secret) for row in findings
    ) == sort_rows(
        [
            (None, 2, True),
            (None, len(key) + 7, True),
            (5, len(long_text) + 1, True),
            *[(2, 6, False)] * 2,
        ]
    )
    assert {r.sha256 for r in findings if r.is_secret} == {
        hashlib.sha256(key.encode()).hexdigest()
    }
    redacted = redact_secrets(docs, model)
    corpus.assert_colliding_columns_preserved(redacted, docs)
    expected = [
        (doc_id, body and body.replace(key, "[SECRET]")) for doc_id, body in rows
    ]
    assert sort_rows(redacted.select("doc_id", "text").collect()) == sort_rows(expected)
    assert scan_for_secrets(table(spark, []), model).collect() == []


def test_find_common_words_returns_most_frequent_words(spark):
    docs = table(spark, [(1, "Beta beta, alpha gamma to to to x9y"), (2, None)])
    assert find_common_words(docs, 2) == ("beta", "alpha")


def test_rejects_single_class_training_data(spark):
    with pytest.raises(ValueError, match="false positives"):
        fit_secret_filter(table(spark, [("a", "", "", "", True)], FINDING_SCHEMA), ())
