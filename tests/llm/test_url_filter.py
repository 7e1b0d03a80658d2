"""Test URL rule matching against a linear scan of all rules."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.llm.queries import URL_RULES
from sensorgrid.llm.url_filter import ALLOW, BLOCK, RuleTrie, apply_url_rules
from sensorgrid.runtime import create_local_df
from tests.llm.corpora import CONFLICTING_COLUMNS, create_documents_df
from tests.support import collect_rows

RULE_SCHEMA = "host string, path string, verdict string"
HOSTS = st.text("ab.", max_size=5)
PATHS = st.text("ab/", max_size=5)

LONG_PATH = "/es" * 100_000
VERDICTS = {
    "http://WWW.Example.com/en/1?x=/#y": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
    "http://example.com/en": ("example.com", "/en", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://anexample.com/en/": ("anexample.com", "/en/", "com/", ALLOW),
    "http://example.com?/en/": ("example.com", "", None, "unsure"),
    "http://Ü.net/fr/a\nb://c": ("Ü.net", "/fr/a\nb://c", "net/fr/", BLOCK),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "unsure"),
    f"ftp://net{LONG_PATH}": ("net", LONG_PATH, "net/es/", BLOCK),
    "example.com/en/": ("", "", None, "unsure"),
    "": ("", "", None, "unsure"),
    None: ("", "", None, "unsure"),
}


def find_longest_matching_rule(rules, host, path):
    matches = [
        (len(host_suffix), len(path_prefix), verdict, host_suffix + path_prefix)
        for host_suffix, path_prefix, verdict in rules
        if (not host_suffix or f".{host}".endswith(f".{host_suffix}"))
        and path.startswith(path_prefix)
    ]
    return max(matches, default=None)


@given(st.lists(st.tuples(HOSTS, PATHS, st.sampled_from([ALLOW, BLOCK]))), HOSTS, PATHS)
@settings(deadline=None)
def test_trie_finds_longest_matching_rule(rules, host, path):
    assert RuleTrie(rules).longest_match(host, path) == find_longest_matching_rule(
        rules, host, path
    )


def test_large_skewed_rule_set_is_matched_without_collecting_to_driver(
    either_spark, monkeypatch
):
    rng = random.Random(0)

    def generate_host_path():
        host, path = (
            "".join(rng.choices(alphabet, k=rng.randrange(7)))
            for alphabet in ("ab.", "ab/")
        )
        return "a.b" if rng.random() < 0.4 else host, f"/{path}"

    rules = [(*generate_host_path(), rng.choice([ALLOW, BLOCK])) for _ in range(400)]
    host_paths = [generate_host_path() for _ in range(1500)]
    pages_df = create_local_df(
        either_spark,
        [(f"x://{host}{path}",) for host, path in host_paths],
        "url string",
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            type(pages_df), "toArrow", lambda _: pytest.fail("the rules were collected")
        )
        verdicts_df = apply_url_rules(
            pages_df,
            create_local_df(either_spark, rules, RULE_SCHEMA),
            shard_bytes=1000,
        )
    matches = [
        find_longest_matching_rule(rules, *host_path) or (0, 0, ALLOW, None)
        for host_path in host_paths
    ]
    expected = [
        (*host_path, rule, verdict)
        for host_path, (*_, verdict, rule) in zip(host_paths, matches)
    ]
    assert sorted(collect_rows(verdicts_df.drop("url")), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 50])
def test_verdicts_are_independent_of_rule_sharding(spark, shard_bytes):
    rows = [*enumerate(VERDICTS), (0, ""), (0, ""), (None, None)]
    pages_df = create_documents_df(spark, rows).selectExpr(
        "*", "1 AS host", "2 AS verdict"
    )
    rules = [
        *URL_RULES,
        ("NET", "/fr/", ALLOW),
        ("com", "/", ALLOW),
        (None, None, None),
    ]
    verdicts_df = apply_url_rules(
        pages_df,
        create_local_df(spark, rules, RULE_SCHEMA),
        "unsure",
        "text",
        shard_bytes,
    )
    expected = [(*row, *CONFLICTING_COLUMNS, *VERDICTS[row[1]]) for row in rows]
    assert sorted(collect_rows(verdicts_df), key=str) == sorted(expected, key=str)


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages_df = create_local_df(spark, [("http://a.com/",)], "url string")
    empty_rules_df = create_local_df(spark, [], RULE_SCHEMA)
    assert collect_rows(apply_url_rules(pages_df, empty_rules_df)) == [
        ("http://a.com/", "a.com", "/", None, ALLOW)
    ]
    assert collect_rows(apply_url_rules(pages_df.limit(0), empty_rules_df)) == []
    with pytest.raises(ValueError, match="neither allow nor block"):
        RuleTrie([("com", "/", "maybe")])
    with pytest.raises(ValueError, match="neither allow nor block"):
        apply_url_rules(
            pages_df,
            create_local_df(spark, [("org", "/", "maybe")], RULE_SCHEMA),
            shard_bytes=1,
        )
    rules_df = create_local_df(spark, URL_RULES, RULE_SCHEMA)
    assert (
        collect_rows(apply_url_rules(pages_df.limit(0), rules_df, shard_bytes=50)) == []
    )
