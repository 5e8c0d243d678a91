import random
import re

import pytest

from parcelworks.llm.url_rules import (
    drop_blocked_urls,
    evaluate_urls,
    create_rule_table,
)
from tests.llm import corpus
from tests.llm.corpus import sort_rows, table

PAGE_SCHEMA = "page_id long, url string"


def reference_url_verdict(page_id, url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(h + p), len(h), verdict, h + p)
        for verdict, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_despite_prefix_collisions(spark, prefix_bytes):
    rng = random.Random(4)

    def make_host_and_path(max_depth):
        host = ".".join(
            rng.choices(["a", "b", "ab", "com"], k=rng.randint(1, max_depth))
        )
        return host, "".join(
            rng.choices(["/", "/a", "/ab", "/B"], k=rng.randint(0, max_depth))
        )

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path(3)) for _ in range(150)
    ]
    urls = [
        f"http://{''.join(make_host_and_path(4))}{rng.choice(['', '?q=/a', '#/a'])}"
        for _ in range(400)
    ]
    urls += [
        None,
        "",
        "a.com/a",
        "://",
        "x://É.A.COM/a",
        "?u=ftp://a/://b",
        "s://a.com:80/\n",
    ]
    urls.append("http://" + "a." * 20_000 + "com" + "/a" * 20_000)
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    result_df = evaluate_urls(
        table(spark, pages, PAGE_SCHEMA),
        create_rule_table(spark, rules),
        "allow",
        prefix_bytes,
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_url_verdict(*page, rules) for page in pages
    )
    assert not re.search("Python|Arrow|Pandas", corpus.physical_plan(result_df))


def test_handles_incomplete_rules_defaults_and_column_name_collisions(spark):
    rules = [
        ("block", "A.com", None),
        ("allow", "b.com", "/"),
        (None, "org", "/"),
        ("block", None, ""),
    ]
    rows = [(1, "http://a.com"), (2, "http://b.com/"), (3, "http://c.org/"), (4, None)]
    pages, rules = corpus.with_colliding_columns(
        table(spark, rows, PAGE_SCHEMA)
    ), create_rule_table(spark, rules)
    allowed_df = drop_blocked_urls(pages, rules)
    corpus.assert_colliding_columns_preserved(allowed_df, pages)
    assert sorted(row.page_id for row in allowed_df.collect()) == [2, 3, 4]
    assert [
        row.page_id for row in drop_blocked_urls(pages, rules, "block").collect()
    ] == [2]
    assert min(evaluate_urls(pages, rules).collect()) == (
        1,
        "a.com",
        "",
        "a.com",
        "block",
    )


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages = table(spark, [(1, "http://a/")], PAGE_SCHEMA)
    assert evaluate_urls(pages, create_rule_table(spark, [])).collect() == [
        (1, "a", "/", None, "allow")
    ]
    assert (
        evaluate_urls(
            pages.limit(0), create_rule_table(spark, [("block", "a", "/")])
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="deny"):
        evaluate_urls(pages, create_rule_table(spark, [("deny", "a", "/")]))
