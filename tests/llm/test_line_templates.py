import random
import re
from collections import Counter, defaultdict

import pytest

from parcelworks.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_templates,
    strip_recurring_lines,
    texts_without_boilerplate,
)
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, sort_rows, random_words, table, text

AUTHORS = ["Ada", "Ada", "Ada", "Bo", "Cy", "Di"]


def page(doc_id):
    return [
        f"Posted by {AUTHORS[doc_id]} in General News",
        text(random_words(doc_id, 20)),
        "",
        f"{doc_id} {doc_id + 10} {doc_id + 20}",
        text(["Posted", "by"], random_words(50 + doc_id, 4)),
        f"Page {doc_id}  of 9\r",
        "only four have this" if doc_id < 4 else text(random_words(70 + doc_id, 4)),
    ]


def make_pages_df(spark):
    return table(spark, [(doc_id, "\n".join(page(doc_id))) for doc_id in range(6)])


def masked(line):
    tokens = re.findall(r"[^ \t-\r]+", line)
    digit_flags = [bool(re.search("[0-9]", token)) for token in tokens]
    if 2 * sum(digit_flags) > len(tokens) and digit_flags[0]:
        return tokens
    return [
        "<*>" if has_digit else token for token, has_digit in zip(tokens, digit_flags)
    ]


def reference_strip_templates(texts):
    """Strip recurring lines using a single in-memory parse tree and the default settings."""
    lines_by_doc = {doc_id: body.split("\n") for doc_id, body in sorted(texts.items())}
    leaves = defaultdict(list)
    templates = defaultdict(list)
    for doc_id, lines in lines_by_doc.items():
        for line_no, tokens in enumerate(map(masked, lines)):
            if tokens:
                leaves[len(tokens), *tokens[:2]].append((doc_id, line_no, tokens))
    for members in leaves.values():
        support = Counter(
            indexed_token
            for *_, tokens in members
            for indexed_token in enumerate(tokens)
        )
        for doc_id, line_no, tokens in members:
            counts = [support[indexed_token] for indexed_token in enumerate(tokens)]
            min_support = sorted(counts)[len(tokens) // 3]
            template = tuple(
                t if count >= min_support else "<*>" for t, count in zip(tokens, counts)
            )
            templates[template].append((doc_id, line_no))
    recurring = (
        occurrences
        for occurrences in templates.values()
        if len({doc_id for doc_id, _ in occurrences}) >= 5
    )
    dropped_keys = {
        line_key for occurrences in recurring for line_key in sorted(occurrences)[1:]
    }
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if (doc_id, line_no) not in dropped_keys
        ]
        yield doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)


@pytest.mark.parametrize("seed", range(3))
def test_matches_reference_on_random_corpora(spark, seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "A", "é", "7", "x9", *random_words(seed, 4 + 30 * seed)]

    def make_line():
        weights = [len(tokens)] * 2 + [1] * (len(tokens) - 2)
        sampled_tokens = rng.choices(tokens, weights, k=rng.randrange(9))
        return rng.choice([" ", "\t", " \r"]).join(sampled_tokens)

    texts = {
        i: "\n".join(make_line() for _ in range(rng.randrange(12))) for i in range(300)
    }
    expected = list(reference_strip_templates(texts))
    assert 300 < sum(n_dropped for *_, n_dropped in expected) < 1200
    assert (
        sorted(strip_recurring_lines(table(spark, texts.items())).collect()) == expected
    )


def test_matches_reference_on_sample_documents(spark, typical_market):
    docs = spark.read.parquet(f"{typical_market}/documents.parquet")
    expected = reference_strip_templates(
        dict(docs.select("doc_id", "text").dropna().collect())
    )
    result_df = texts_without_boilerplate(spark, typical_market).dropna()
    assert sorted(result_df.collect()) == list(expected)


def test_detects_short_templates_with_names_or_mostly_digits(spark):
    def generate_lines(doc_id):
        name, first_name, last_name = random_words(doc_id, 3)
        yield f"Written by {name}"
        yield f"Posted by {first_name} {last_name} in News"
        yield f"Updated 2024-03-{doc_id} 10:{doc_id}"
        yield text(random_words(f"own {doc_id}", 3))

    docs = table(
        spark, [(doc_id, "\n".join(generate_lines(doc_id))) for doc_id in range(40)]
    )
    assert sort_rows(
        find_recurring_templates(docs).select("template", "n_lines").collect()
    ) == [
        ("Posted by <*> <*> in News", 40),
        ("Updated <*> <*>", 40),
        ("Written by <*>", 40),
    ]


def test_replaces_variable_fields_with_wildcards(spark):
    assert sort_rows(find_recurring_templates(make_pages_df(spark)).collect()) == [
        ("Page <*> of <*>", 6, 6, 0),
        ("Posted by <*> in General News", 6, 6, 0),
    ]


def test_removes_only_recurring_lines_and_keeps_first_occurrence(spark):
    actual = collect_by_id(strip_recurring_lines(make_pages_df(spark).repartition(5)))
    assert actual[0] == (0, "\n".join(page(0)), 0)
    for doc_id in range(1, 6):
        assert actual[doc_id] == (
            doc_id,
            "\n".join(page(doc_id)[1:5] + page(doc_id)[6:]),
            2,
        )


def test_ignores_repeats_within_doc_id_and_compares_long_lines_in_full(spark):
    long_line = random_words(1, 20_000)
    rows = [
        (1, "echo\n" * 9),
        (1, "echo\n" * 9),
        (2, text(long_line)),
        (3, text(long_line) + "\nrest"),
    ]
    rows += [(4, text(long_line[:5_000], random_words(2, 15_000))), (5, None), (6, "")]
    result_df = strip_recurring_lines(
        table(spark, rows), TemplateTree(min_documents=2), False
    )
    unchanged_rows = [(*row, 0) for row in rows[:2] + rows[4:]]
    assert sort_rows(result_df.collect()) == sort_rows(
        [*unchanged_rows, (2, "", 1), (3, "rest", 1)]
    )


def test_drops_boilerplate_only_documents_and_preserves_other_columns(spark):
    rows = [(None, "menu\nown"), (1, "menu\nmenu"), (2, "menu\n "), (3, None), (4, "")]
    docs = corpus.with_colliding_columns(table(spark, rows))
    cleaned_df = drop_recurring_lines(docs, TemplateTree(min_documents=3))
    corpus.assert_colliding_columns_preserved(cleaned_df, docs)
    expected = [(None, "own"), (1, "menu"), (3, None), (4, "")]
    assert sort_rows(cleaned_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_handles_empty_input_and_blank_text(spark):
    assert strip_recurring_lines(table(spark, [])).collect() == []
    assert strip_recurring_lines(table(spark, [(1, "\n")])).collect() == [(1, "\n", 0)]
