"""All addresses, numbers and identifiers in these tests are synthetic."""

import random

from linkloom.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    redact_personal_data,
)
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.builders import (
    collect_column,
    documents,
    make_documents_with_ids,
    collect_sorted_null_safe,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"a@.+-_ (😀é\n",
    *(
        "ann@example.org",
        "10.0.0.1",
        "256.1.1.1",
        "00000000000007.2.3.4",
        "4111 1111 1111 1111",
        "4111111111111112",
    ),
    *("+1 (555) 010-0199", "+44", "79927398713", "0"),
]


def collect_spans(spans_df) -> list[list[tuple]]:
    return [
        [tuple(span.values()) for span in spans]
        for spans in collect_column(spans_df, "spans")
    ]


def test_rule_based_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(10))) for _ in range(3000)]
    detected_spans = collect_spans(
        find_personal_data(documents(spark, texts), BootstrapSettings(iterations=1))
    )
    rule_spans = [
        [span for span in spans if span[0] != "identifier"] for spans in detected_spans
    ]
    assert rule_spans == list(map(brute_force.ruled_spans, texts))


def test_bootstrapping_learns_new_patterns_from_earlier_matches(scattered):
    texts = [f"Please reach me at user{n}@example.org today" for n in range(40)]
    texts += [
        f"You can reach me at {handle}." for handle in map("@handle{}".format, range(8))
    ]
    texts += [f"My account name @handle{n} is new" for n in range(8)]
    texts += [f"It was sent on {n + 10}.03.2024 by post" for n in range(9)] + [
        "It was sent on 10.0.0.1 by post"
    ]
    unseen = [
        "So reach me at 555 010 0199!",
        "An account name XK-77421",
        "It was sent on XK-77421 by post",
    ]
    unseen += ["Model XK-90001"]
    docs = documents(scattered, texts + unseen)
    redacted = [
        "So reach me at <IDENTIFIER>!",
        "An account name <IDENTIFIER>",
        *unseen[2:],
    ]
    assert collect_column(redact_personal_data(docs), "text")[-4:] == redacted
    assert collect_column(
        redact_personal_data(docs, BootstrapSettings(iterations=1)), "text"
    )[-4:] == [redacted[0], *unseen[1:]]


def test_confidence_propagates_transitively_from_seeds(spark):
    keywords = ["contact", "account", "handle", "login", "member", "badge", "ticket"]
    texts = [f"contact user{n}@example.org" for n in range(40)]
    for step in range(len(keywords) - 1):
        texts += [
            f"{keyword} XK-{step}-77{n}"
            for keyword in keywords[step : step + 2]
            for n in range(60 - 8 * step)
        ]
    docs = documents(
        spark,
        [
            *texts,
            *(f"{keyword} ZZ-9000{n}" for n, keyword in enumerate(keywords)),
            "model ZZ-12345",
        ],
    )
    expected = [*(f"{keyword} <IDENTIFIER>" for keyword in keywords), "model ZZ-12345"]
    assert collect_column(redact_personal_data(docs), "text")[len(texts) :] == expected


def test_pattern_can_match_more_identifiers_than_seeds(spark):
    texts = [f"write to user{n}@example.org" for n in range(10)] + [
        f"write to XK-774{n}" for n in range(15)
    ]
    assert (
        collect_column(redact_personal_data(documents(spark, texts)), "text")[10:]
        == ["write to <IDENTIFIER>"] * 15
    )


def test_trusted_pattern_does_not_redact_dates_or_invalid_matches(spark):
    non_pii = ["noted as 2024-03-10", "noted as 4111111111111112", "noted as 999.1.1.1"]
    texts = [
        "noted as XK-77421",
        *non_pii,
        *(f"noted as user{n}@example.org" for n in range(40)),
    ]
    assert collect_column(redact_personal_data(documents(spark, texts)), "text")[
        :4
    ] == ["noted as <IDENTIFIER>", *non_pii]


def test_duplicate_seeds_do_not_increase_pattern_confidence(spark):
    docs = documents(spark, ["write to ann@example.org"] * 50 + ["write to XK-77421"])
    assert collect_column(redact_personal_data(docs), "text")[-2:] == [
        "write to <EMAIL>",
        "write to XK-77421",
    ]


def test_handles_edge_case_rows_overlapping_spans_and_conflicting_columns(spark):
    edge_cases = [
        (1, None, None),
        (2, "", ""),
        (None, "\ufeff😀 a@b.cd\ufeff é 1.2.3.4", "\ufeff😀 <EMAIL>\ufeff é <IP>"),
        *[(3, "x 10.0.0.1@example.org, +4222222222222!", "x <EMAIL>, <PHONE>!")] * 2,
        (3, "4111-1111-1111-1111", "<CARD>"),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, [row[:2] for row in edge_cases]),
        "spans",
        "redacted",
        "pattern",
    )
    redacted = redact_personal_data(docs)
    assert redacted.columns == docs.columns
    assert collect_sorted_null_safe(
        redacted.select("doc_id", "text", "spans")
    ) == collect_sorted_null_safe((*row[::2], "spans") for row in edge_cases)
    assert sorted(collect_spans(find_personal_data(docs))) == sorted(
        brute_force.ruled_spans(row[1]) for row in edge_cases
    )


def test_redacts_long_adversarial_texts_in_linear_time(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "x@" + "b." * 100_000 + "c",
        "é a@b.cd " * 30_000,
    ]
    redacted = collect_column(redact_personal_data(documents(spark, texts)), "text")
    assert redacted == [*texts[:3], "<EMAIL>", "é <EMAIL> " * 30_000]


def test_handles_empty_input(spark):
    assert rows(find_personal_data(documents(spark, []))) == []
