"""A small wiki dataset made up mostly of edge cases. All names and the malformed markup are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq

from linkloom.sources.tables import SCHEMAS
from tests.builders import make_arrow_table

# The first two titles sort in opposite orders in UTF-8 and UTF-16.
EDGE_CASE_TITLES = [
    "Ａ_wide",
    "\U0001d400_bold",
    "@@",
    "R&amp;D",
    "\\N",
    "\\E",
    "50%_$1\\",
    "O'Neil",
    "Café",
    "café",
]
EDGE_CASE_TITLES += [
    "İstanbul",
    "ΟΔΟΣ",
    "Talk:Hub",
    "talk:Hub",
    "Novel:_A_title",
    "User:Hub",
    "___",
    "a_a_A",
]
CATEGORIES = [
    f"Category:{name}"
    for name in ("Root", "Left", "Right", "Loop_a", "Loop_b", "Loop_c", "Unused")
]
PLAIN_TITLES = [f"Page_{index}" for index in range(40)]
CHAIN_TITLES = [f"Part_{index}" for index in range(7)]
LINKED_TITLES = ["Hub", "List_of_all", *EDGE_CASE_TITLES, *PLAIN_TITLES]
TITLES = [
    *LINKED_TITLES,
    *CATEGORIES,
    *CHAIN_TITLES,
    "Trap_a",
    "Trap_b",
    "Isle_a",
    "Isle_b",
    "Alone",
    "Twin_a",
    "Twin_b",
    "Twin_c",
]
RED_LINK_TARGETS = [
    "Nowhere",
    "hub",
    "Hub#Top",
    ":Hub",
    "_Hub_",
    "Cafe\u0301",
    "#Only",
    "",
    "Category:Missing",
]
START_TIME = datetime(2024, 7, 31, 22, 30, tzinfo=UTC)


def write(rows_by_table: dict[str, list[tuple]], output_dir: Path) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    links = _generate_links(rng) + [
        (None, "Hub"),
        ("Hub", None),
        (None, None),
        ("Ghost", "Hub"),
        ("Ghost", "Nowhere"),
    ]
    return {
        "dump_blocks": _generate_blocks(_generate_records(rng)[5:], rng),
        "page_records": list(
            enumerate(_generate_records(rng)[:-3] + _generate_redirects())
        ),
        "wiki_titles": list(enumerate([*TITLES, "Hub", None, None])),
        "wiki_links": links,
        "edge_lines": [(line,) for line in _generate_edge_lines(rng)],
        "adjacency_lines": [(line,) for line in _generate_adjacency_lines(rng)],
        "saved_ranks": _generate_saved_ranks(rng),
        "page_edits": _generate_edits(rng),
        "page_reviews": _generate_reviews(rng),
        "wiki_namespaces": [(0, ""), (1, "Talk"), (2, "User"), (14, "Category")],
        "topic_portals": [
            ("a", "Hub"),
            ("a", "Hub"),
            ("a", "Isle_a"),
            ("b", "Hub"),
            ("b", None),
            ("c", "Nowhere"),
        ],
    }


def _generate_links(rng: random.Random) -> list[tuple[str, str]]:
    links = [
        (src, dst)
        for src in LINKED_TITLES[2:-4]
        for dst in rng.choices(LINKED_TITLES + RED_LINK_TARGETS + CATEGORIES[:6], k=6)
    ]
    links += [
        (src, "Hub") for src in LINKED_TITLES[:-4] for _ in range(rng.randrange(1, 3))
    ]
    links += [("List_of_all", dst) for dst in LINKED_TITLES] + [
        ("Hub", dst) for dst in PLAIN_TITLES[:3]
    ]
    links += [
        (src, dst) for src in ("Twin_a", "Twin_b", "Twin_c") for dst in PLAIN_TITLES[:8]
    ]
    links += [("Twin_c", "Hub"), ("Twin_c", "@@"), ("Isle_a", "Isle_b")]
    links += pairwise(["Page_1", *CHAIN_TITLES, "Trap_a", "Trap_b", "Trap_a"])
    root, left, right, *cycle, _ = CATEGORIES
    return [
        *links,
        (left, root),
        (right, root),
        (cycle[0], left),
        (cycle[0], right),
        *pairwise([*cycle, cycle[0]]),
    ]


def _generate_adjacency_lists(rng: random.Random) -> dict[str, list[str]]:
    links = _generate_links(rng)
    return {title: [dst for src, dst in links if src == title] for title in TITLES}


def _generate_markup(targets: list[str], rng: random.Random) -> str:
    templates = ["[[{}]]", "[[{}|A Label ]]", "[[{}|]]", "[[{}|a|b]]", "[[{}| ]]"]
    noise = ["[[]]", "[[|x]]", "[[open\n", "[[Hub\u2028]]", "[[Hub\x85]]", "[[Hub\r]]"]
    noise += ["[[File|see [[Hub]] here]]", "[[[Hub]]]"]
    mentions = [
        rng.choice(templates).format(rng.choice([target, target.replace("_", " ")]))
        for target in targets
    ]
    return " and ".join(mentions + rng.sample(noise, 2))


def _format_record(title: str, body: str) -> str:
    return f"<page>\n<title>{title.replace('_', ' ')}</title>\n<comment>[[Alone]]</comment>\n{body}\n</page>"


def _generate_records(rng: random.Random) -> list[str]:
    edge_cases = [
        "<page>\n<text>[[Hub]]</text>\n</page>",
        "<page></title><title>Never closed<text>[[Hub]]</text></page>",
        _format_record("Page_3", "<text>[[Page 4]]</text>\n<text>[[Alone]]</text>"),
        _format_record("Blank", '<text bytes="0" />'),
        _format_record("Blank", '<text bytes="0" />'),
        _format_record("Unclosed", "</text><text>[[Hub]]"),
        _format_record("", "<text>[[Hub]]</text>"),
    ]
    pages = [
        _format_record(title, f"<text>{_generate_markup(links, rng)}</text>")
        for title, links in _generate_adjacency_lists(rng).items()
    ]
    return pages[20:25] + edge_cases + pages[:20] + pages[25:]


def _generate_redirects() -> list[str]:
    redirects = [*pairwise([*(f"Old_{index}" for index in range(9)), "hub", "Hub"])]
    redirects += [
        *pairwise(["Into_loop", "Loop_1", "Loop_2", "Loop_3", "Loop_1"]),
        ("Itself", "Itself"),
    ]
    redirects += [
        ("Dead_1", "Dead_2"),
        ("Dead_2", "Gone for good"),
        ("To_nothing", ""),
        ("Page_5", "Page 6"),
    ]
    return [
        _format_record(
            title, f'<redirect title="{target}" />\n<text>[[{target}]]</text>'
        )
        for title, target in redirects
    ]


def _generate_blocks(records: list[str], rng: random.Random) -> list[tuple]:
    header = "<export>\n<title>Export of [[Hub]]</title>"
    records[12] = records[12].removesuffix("</page>")
    records[15] = records[15].replace("<page>", '<page id="9">')
    files = {
        "whole.xml": [header, *records[:40], "</export>"],
        "cut off=100%.xml": [
            header,
            *records[40:],
            records[41].removesuffix("</page>"),
        ],
        "no records.xml": [header, "</page>", "</export>"],
    }
    rows = []
    for name, parts in files.items():
        lines = "\n".join(parts).split("\n")
        rows += [
            (name, start - 9, "\n".join(lines[start : start + 7]))
            for start in range(0, len(lines), 7)
        ]
    return rng.sample(rows, len(rows))


def _generate_edge_lines(rng: random.Random) -> list[str]:
    edge_cases = [
        "",
        "no tab",
        "Hub\t",
        "\tHub",
        "Hub\t\tThird",
        "Hub\tPage_9\tThird",
        "@@\tHub",
        "Hub\t@@",
        " \t ",
    ]
    return (
        edge_cases
        + [f"{src}\t{dst}" for src, dst in _generate_links(rng)]
        + [f"{title}\t@@" for title in TITLES[10:]]
    )


def _generate_adjacency_lines(rng: random.Random) -> list[str]:
    edge_cases = [
        "",
        "no tab",
        "\t",
        "Alone\t\t\t",
        "Two\tA",
        "Two\tA\tB",
        "Two\tA_",
        "Gaps\t\tHub\t\tGaps\t",
        "Hub\tHub",
    ]
    return edge_cases + [
        f"{title}\t" + "\t".join(links)
        for title, links in _generate_adjacency_lists(rng).items()
    ]


def _generate_saved_ranks(rng: random.Random) -> list[tuple]:
    extra_links = [[], [], [None], [""], ["", "Hub", "", ""], [None, "\\\\N"]]
    ranks = [0.15, 0.15, 1 / 3, 1.0, 5.0, 5.000001, 7.5, 7.5, 1e-7]
    adjacency = _generate_adjacency_lists(rng) | {"Ghost": ["Hub"]}
    return [
        (title, rng.choice(ranks), adjacency[title] + rng.choice(extra_links))
        for title in adjacency
        if title != "Page_7"
    ]


def _generate_edits(rng: random.Random) -> list[tuple]:
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    gap = timedelta(minutes=30)
    rows, event_time = [], START_TIME
    for edit_id in rng.sample(range(1000), 150):
        event_time += rng.choice(
            [0 * gap, gap / 3, gap, gap, gap + microsecond, 2 * day]
            if len(rows) > 4
            else [gap]
        )
        title = rng.choice(
            [
                "Hub",
                "Hub",
                "Nowhere",
                "New page",
                "New_page",
                *rng.sample(LINKED_TITLES, 4),
            ]
        )
        markup = rng.choice(
            [
                None,
                "",
                *[
                    _generate_markup(
                        rng.sample(LINKED_TITLES[:12] + RED_LINK_TARGETS, 6), rng
                    )
                ]
                * 4,
            ]
        )
        delay = rng.choice(
            [microsecond, microsecond, gap, day, day + microsecond, 9 * day]
        )
        edit_type = rng.choice(["edit", "edit", "create", "delete"])
        editor = rng.choice(["Bot"] * 4 + ["bot", "", None])
        rows.append(
            (edit_id, title, edit_type, event_time, event_time + delay, editor, markup)
        )
    return rows + rng.sample(rows, 20)


def _generate_reviews(rng: random.Random) -> list[tuple]:
    review_dates = [datetime(2024, month, 1, tzinfo=UTC) for month in (1, 7, 7, 8)]
    label_choices = (
        [None, 1, 2, 3, 4],
        [None, True, False, False],
        [None, "rivers", "stars"],
    )
    return [
        (
            review_id,
            rng.choice([*TITLES, "Ghost"]),
            rng.choice(review_dates),
            *map(rng.choice, label_choices),
        )
        for review_id in range(120)
    ]
