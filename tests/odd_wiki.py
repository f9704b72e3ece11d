"""Small input tables of edge-case rows, skewed so that one page accounts for about a third of the data.

All names and texts are synthetic, and the markup is intentionally malformed.
"""

from __future__ import annotations

import itertools
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.helpers import write_tables

HUB = "Hub"
EDGE_CASE_NAMES = [
    "$",
    "1999",
    "NaN",
    "null",
    "a",
    "A",
    "Paris,_Texas",
    "AT&amp;T",
    "Ｚ_é",
    "🌲_tree",
    "it's",
    "x\xa0y",
]
PREFIXED_NAMES = [
    "Talk:Hub",
    "File:x.png",
    "User:a:b",
    "Template:",
    "Category",
    "category:low",
]
CATEGORIES = [f"Category:{i}" for i in range(6)]
LONG_NAME = "Long_" + "name_" * 20
NAMES = [
    HUB,
    *EDGE_CASE_NAMES,
    *PREFIXED_NAMES,
    *CATEGORIES,
    LONG_NAME,
    *(f"Page_{i}" for i in range(30)),
]
NEAR_MISSES = [
    "hub",
    "Hu",
    "Hubs",
    "Hob",
    "H,u_b",
    "Paris_Texas",
    "🌳_tree",
    "_tree",
    "Ｚ_É",
    "b",
    "Page_1_",
    "Huuub",
]
NEAR_MISSES += [
    LONG_NAME[:50] + LONG_NAME[51:],
    LONG_NAME + "x",
    LONG_NAME[:50] + "XX" + LONG_NAME[52:],
]

_LINK_TEMPLATES = ["[[{}]]"] * 6 + [
    "[[{}|label]]",
    "[[{}#part| a|b ]]",
    "[[{}|no #1]]",
    "[[{}|]]",
    "[[{}\n]]",
    "[[[{}]]",
]
_LINK_TEMPLATES += [
    "[[File:x.png|see [[{}]] here]]",
    "[[#{}]]",
    "[[{}]x]]",
    "[[{}",
    "[[]] [[{}\u2028]]",
]
_START_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def write(output_dir: Path) -> str:
    rng = random.Random(7)
    titles, links = _generate_pages_and_links(rng)
    records = _generate_records(rng)
    return write_tables(
        output_dir,
        dump_blocks=_split_into_blocks(records),
        dump_records=zip(itertools.count(1, 3), records),
        page_edits=_generate_edits(rng),
        inlink_lines=enumerate(_generate_lines(rng, "{}")),
        outlink_lines=enumerate(_generate_lines(rng, "{}")),
        state_lines=enumerate(_generate_lines(rng, "{}, {}")),
        page_titles=enumerate(titles),
        page_links=links,
        prior_ranks=[
            (page, rng.choice([0.001, 0.001, 0.25, rng.random()]))
            for page in [*NAMES[:-5], "Gone"]
        ],
        page_labels=[_generate_label(rng, page) for page in [*NAMES[::2], "Gone"]],
        topic_portals=[
            ("art", HUB),
            ("art", HUB),
            ("art", "a"),
            ("sport", "a"),
            ("sport", "In_0"),
            ("none", "Gone"),
        ],
    )


def _generate_label(rng: random.Random, page: str) -> tuple:
    topic = rng.choice(["art", "sport", None])
    is_spam = rng.choice([True, False, False, None])
    return page, topic, is_spam, rng.random() < 0.3


def _choose_page_name(rng: random.Random) -> str:
    return HUB if rng.random() < 1 / 3 else rng.choice(NAMES)


def _choose_link_target(rng: random.Random) -> str:
    return rng.choice(NEAR_MISSES) if rng.random() < 0.1 else _choose_page_name(rng)


def _randomize_separator(rng: random.Random, name: str) -> str:
    return name.replace("_", rng.choice("  _\t\x0b"))


def _generate_body(rng: random.Random) -> str:
    mentions = (
        rng.choice(_LINK_TEMPLATES).format(
            _randomize_separator(rng, _choose_link_target(rng))
        )
        for _ in range(rng.randrange(9))
    )
    return rng.choice([" and ", "\r\n", ""]).join(mentions)


def _generate_records(rng: random.Random) -> list[str | None]:
    redirects = {f"R{hop}": f"R{hop + 1}" for hop in range(6)}
    redirects |= {
        "R6": HUB,
        "Self": "Self",
        "Ping": "Pong",
        "Pong": "Ping",
        "Into_loop": "Ping",
        "Broken": "Gone",
    }
    bodies = [
        (page, f"#reDirect [[#top]] [[{target}]] [[a]]")
        for page, target in redirects.items()
    ]
    bodies += [
        ("Not_first", " #REDIRECT [[a]]"),
        ("No_target", "#REDIRECT"),
        ("R0", "[[A]]"),
    ]
    bodies += [
        (
            "Uses_redirects",
            "[[R0]] [[R5]] [[Hub]] [[Ping]] [[Broken]] [[Category:None]]",
        )
    ]
    bodies += [
        (child, f"[[{parent}]]")
        for child, parent in itertools.pairwise([*CATEGORIES, CATEGORIES[2]])
    ]
    bodies += [
        (page, _generate_body(rng))
        for page in [*NAMES, *(_choose_page_name(rng) for _ in range(60))]
    ]

    ids = ["7", "007", "-1", "", "1" * 19, "٣", "12\n"]
    timestamps = [
        "2024-03-09T07:05:00Z",
        "2024-02-30T07:05:00Z",
        "2024-03-09 07:05:00",
        "2024-03-09T24:00:00Z",
        "",
    ]
    text_templates = ['<text xml:space="preserve">{}</text>'] * 8 + [
        "<text>{}",
        "<text />{}<text>[[a]]</text>",
        "<text/>",
    ]
    records = [
        f"<page>\n<title>{_randomize_separator(rng, page)}</title><id>{rng.choice(ids)}</id>\r\n<revision>"
        f"<timestamp>{rng.choice(timestamps)}</timestamp><comment>[[A]]</comment>"
        f"{(text_templates[0] if index < 25 else rng.choice(text_templates)).format(body)}</revision>\n</page>"
        for index, (page, body) in enumerate(bodies)
    ]
    untitled = [
        "<page><title></title><text>[[a]]</text></page>",
        "<page><title>Open<text>[[a]]</text></page>",
        None,
    ]
    return [*records, *untitled, records[30], "<page><title>Two\nlines</title></page>"]


def _split_into_blocks(records: list[str | None]) -> list[tuple[str, int, str]]:
    non_empty = [record for record in records if record]
    files = {
        "plain 100%+.xml": "<dump>\n"
        + "\n".join(non_empty[:60])
        + "\n<page><title>Cut</title><revision>",
        "a.xml.gz": '<page kind="draft">x</page></</page><'
        + "".join(non_empty[60:100]),
        "b.xml.bz2": "<page><title>Merged</title>"
        + " é ".join(non_empty[100:])
        + "</dump>",
        "cut [1].xml.gz": "<page><title>Cut</title>",
        "none.xml.bz2": "",
    }
    blocks = [
        (name, 2 * index, line)
        for name, text in files.items()
        for index, line in enumerate(text.split("\n"))
    ]
    return blocks[::-1]


def _generate_edits(rng: random.Random) -> list[tuple]:
    edits = []
    for edit_id in rng.sample(range(1000), 150):
        is_unknown_page = rng.random() < 0.15
        title = (
            rng.choice([None, "", *NEAR_MISSES[:3]])
            if is_unknown_page
            else _randomize_separator(rng, _choose_page_name(rng))
        )
        event_time = _START_TIME + timedelta(
            minutes=30 * rng.randrange(70), microseconds=rng.choice([0, 0, 0, 1])
        )
        delay = rng.choice(
            [timedelta(0)] * 4
            + [timedelta(hours=24), timedelta(hours=24, microseconds=1)]
        )
        edit_type = rng.choice(["save", "save", "save", "restore", "delete"])
        body = None if rng.random() < 0.1 else _generate_body(rng)
        edits.append(
            (
                edit_id,
                title,
                edit_type,
                body,
                rng.choice(["ed", "Ed", "", None]),
                event_time,
                event_time + delay,
            )
        )
    return edits + rng.sample(edits, 20)


def _generate_lines(rng: random.Random, key_template: str) -> list[str | None]:
    ranks = ["0.25", "1.0E-4", "0.001", "0.001", "123456789.5", repr(rng.random())]
    lines = [
        key_template.format(page, rng.choice(ranks))
        + "\t"
        + "\t".join(_choose_link_target(rng) for _ in range(rng.randrange(7)))
        for page in [*NAMES, *(_choose_page_name(rng) for _ in range(20))]
    ]
    lines += [
        key_template.format("List", "0.5")
        + "\t"
        + "\t\t".join([*NAMES, "a name, 0.5", "with space"])
        + "\t"
    ]
    malformed = [None, "", "\t", "\tHub", "No_tab", "No_tab, 0.5", ", 0.5\ta"]
    malformed += ["B, NaN\ta", "B, -0.5\ta", "B, 1\ta", "B c, 0.5\t"]
    return [*lines, *malformed, lines[0], lines[1][:-1]]


def _generate_pages_and_links(
    rng: random.Random,
) -> tuple[list[str | None], list[tuple]]:
    def make_names(prefix: str, count: int) -> list[str]:
        return [f"{prefix}_{i}" for i in range(count)]

    in_chain = make_names("In", 4)
    out_chain = make_names("Out", 4)
    cycle = make_names("Ring", 5)
    disconnected = make_names("Island", 3)
    link_farm = make_names("Farm", 10)
    duplicates = make_names("Copy", 5)
    edges = [(rng.choice(NAMES), _choose_link_target(rng)) for _ in range(330)]
    edges += (
        [(HUB, page) for page in NAMES[::2]]
        + [("a", page) for page in NAMES[::3]]
        + [("A", HUB)] * 25
    )
    edges += [(HUB, page) for page in NEAR_MISSES] + list(
        itertools.permutations(link_farm, 2)
    )
    edges += itertools.product(duplicates, link_farm[1:])
    for path in (
        [*in_chain, HUB],
        [HUB, *out_chain],
        [HUB, *cycle, cycle[0]],
        disconnected,
        [in_chain[1], "Tendril"],
    ):
        edges += itertools.pairwise(path)
    edges += [("Selfish", "Selfish"), ("Gone", HUB), ("Gone", "Lost")]
    edges += [(None, HUB), (HUB, None), (None, None), (HUB, "")]
    quarter_start = datetime(2024, 4, 1, tzinfo=UTC)
    timestamps = [None, quarter_start, quarter_start - timedelta(microseconds=1)]
    timestamps += [datetime(2024, month, 15, tzinfo=UTC) for month in range(1, 13)]
    titles = [
        *NAMES,
        *in_chain,
        *out_chain,
        *cycle,
        *disconnected,
        *link_farm,
        *duplicates,
    ]
    titles += ["Tendril", "Selfish", "Alone", "", None, *[HUB] * 30]
    return titles, [(src, dst, rng.choice(timestamps)) for src, dst in edges]
