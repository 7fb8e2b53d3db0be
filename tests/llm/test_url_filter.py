import math
import random
from collections import Counter

import pytest

from linkloom.llm.queries import URL_RULES
from linkloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModelSettings,
    UrlRule,
    apply_rules,
    compute_ngram_log_ratios,
    classify_urls,
)
from tests.builders import make_dataframe, rows
from tests.llm.builders import (
    WORDS,
    collect_column,
    collect_sorted_null_safe,
    with_conflicting_columns,
)


def pages(spark, urls):
    return make_dataframe(spark, enumerate(urls), "page_id bigint, url string")


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "x://com/de/http://a.org/": ("com", "/de/http://a.org/", "com/de/", BLOCK),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://Écom:80/fr/\n1": ("Écom:80", "/fr/\n1", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    assert [
        row[2:] for row in rows(apply_rules(pages(spark, expected), URL_RULES))
    ] == list(expected.values())


def test_ngram_log_ratios_use_witten_bell_with_backoff_for_rare_contexts(scattered):
    rng = random.Random(0)
    class_counts = [
        Counter("".join(rng.choices(letters, k=3)) for _ in range(60))
        for letters in ("aab😀", "abbc")
    ]
    ngrams = sorted({*class_counts[0], *class_counts[1], "zzz"})

    def estimate_probability(ngram: str, counts: Counter) -> float:
        if not ngram:
            return 1 / 5
        next_char_counts = Counter(
            observed[-1]
            for observed in counts.elements()
            if observed[:-1].endswith(ngram[:-1])
        )
        backoff_prob = estimate_probability(ngram[1:], counts)
        num_distinct = len(next_char_counts)
        if next_char_counts.total() < 3:
            return backoff_prob
        return (next_char_counts[ngram[-1]] + num_distinct * backoff_prob) / (
            next_char_counts.total() + num_distinct
        )

    count_rows = [
        (ngram, class_counts[0][ngram], class_counts[1][ngram]) for ngram in ngrams
    ]
    counts_df = make_dataframe(
        scattered, count_rows, "gram string, allow bigint, block bigint"
    )
    assert dict(
        rows(compute_ngram_log_ratios(counts_df, UrlModelSettings(context=2)))
    ) == pytest.approx(
        {
            ngram: math.log(
                estimate_probability(ngram, class_counts[0])
                / estimate_probability(ngram, class_counts[1])
            )
            for ngram in ngrams
        }
    )


def test_classifies_unmatched_urls_by_similarity_to_rule_matches(scattered):
    rng = random.Random(1)

    def make_url(tld: str, is_spam: bool) -> str:
        words = rng.choices(
            ["xxx", "casino", "win4u", "777", "pillz"] if is_spam else WORDS, k=4
        )
        return f"http://{words[0]}.{tld}/{'-'.join(words[1:])}"

    urls = [make_url("test", i % 2) for i in range(60)]
    urls += [make_url("example", False) for _ in range(150)] + [
        make_url("invalid", True) for _ in range(150)
    ]
    classified_df = classify_urls(
        pages(scattered, urls),
        [UrlRule(ALLOW, "example", "/"), UrlRule(BLOCK, "invalid", "/")],
    )
    assert (
        collect_column(classified_df, "verdict", "page_id")
        == [ALLOW, BLOCK] * 30 + [ALLOW] * 150 + [BLOCK] * 150
    )


def test_handles_edge_case_rows_when_no_allow_rule_matches(spark):
    edge_cases = [
        (None, None),
        (1, ""),
        (2, "x://com/de/"),
        (2, "x://com/de/"),
        (3, "x://net/" + "é/" * 200_000),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, edge_cases, "page_id bigint, url string"),
        "rule",
        "ratio",
        "gram",
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    assert collect_sorted_null_safe(
        classified_df.select("page_id", "verdict", "allow_probability", "gram")
    ) == collect_sorted_null_safe(
        (page_id, BLOCK if page_id == 2 else ALLOW, 0.5, "gram")
        for page_id, _ in edge_cases
    )


def test_handles_empty_input(spark):
    assert rows(classify_urls(pages(spark, []), [])) == []
