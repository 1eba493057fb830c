"""Small input tables that cover edge cases.

All names, pages and text in this module are synthetic test data, including the deliberately malformed values.
"""

import random
from datetime import date, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from boardmood.schemas import INPUT_TABLES
from boardmood.sources.tables import get_table_path

SITE = "https://forum.example/bbs"
NOON = datetime(2026, 6, 2, 12)
DAY = NOON.date()


def entry(href, date_text=" 6/02", title="a title", author="ann", badge="7") -> str:
    link = "(deleted)" if href is None else f'<a href="{href}">{title}</a>'
    return (
        f'<div class="r-ent"><div class="nrec"><span>{badge}</span></div><div class="title">{link}</div>'
        f'<div class="meta"><div class="author">{author}</div><div class="date">{date_text}</div></div></div>'
    )


def listing(older_href, *entries) -> str:
    button = (
        "<a>older</a>" if older_href is None else f'<a href="{older_href}">older</a>'
    )
    return (
        f'<div class="btn-group-paging"><a href="index1.html">oldest</a>{button}</div>'
        + "".join(entries)
    )


def article(body, timestamp="Tue Jun  2 12:34:56 2026") -> str:
    values = ["ann", "board", "a title"] + ([] if timestamp is None else [timestamp])
    header = "".join(
        f'<div><span class="article-meta-value">{value}</span></div>'
        for value in values
    )
    return (
        f'<div id="main-content">{header}{body}<div class="push">a comment</div></div>'
    )


def comment(commenter, text) -> str:
    return f'<div class="push"><span class="who">{commenter}</span><span class="says">{text}</span></div>'


def fetches(pages) -> list[dict]:
    """Build fetch rows in descending fetch_id order, with timestamps that decrease as fetch_id increases."""
    rows = [
        {
            "fetch_id": fetch_id,
            "url": url,
            "html": html,
            "fetched_at": NOON + timedelta(hours=18, seconds=-fetch_id),
        }
        for fetch_id, (url, html) in enumerate(pages)
    ]
    return rows[::-1]


LISTINGS = [
    (f"{SITE}/A/index.html", None),
    (
        f"{SITE}/A/index.html",
        listing(
            "index3.html", entry("new.html", "6/03"), entry("/bbs/pinned.html", "12/31")
        ),
    ),
    (f"{SITE}/A/index.html", listing(None, entry("only-in-a-later-fetch.html"))),
    (
        f"{SITE}/A/index3.html",
        listing(
            "../A/./index2.html",
            entry("1.html", title="x &amp; y<b>hidden</b> tail", badge=""),
            entry("1.html", title="listed twice"),
            entry(
                "//www.forum.example/bbs/A/1.html",
                "\n06/2/2026\N{IDEOGRAPHIC SPACE}",
                title="",
                badge="爆",
            ),
            entry("2.html?a=1&amp;b=2", author=""),
            entry("3.html", title="t" * 256),
            entry("4.html"),
            entry("5.html"),
            entry("never-fetched.html"),
            entry("failed.html"),
            entry("https://user@M.Forum.Example:8443/x.html.html/"),
            entry("https://notforum.example/6.html"),
            entry("stored.html", title="edited"),
            entry(None),
            *(
                entry("undated.html", date_text)
                for date_text in [
                    "",
                    "2/29",
                    "6/",
                    "6-02",
                    "13/01",
                    "０6/02",
                    "6/" + "9" * 30,
                ]
            ),
        ),
    ),
    (
        f"{SITE}/A/index2.html",
        listing("index1.html", entry("old.html", "5/29"), entry(None)),
    ),
    (f"{SITE}/A/index1.html", listing(None, entry("unreached.html"))),
    (
        f"{SITE}/Loop/index.html",
        listing("index1.html", entry("/bbs/A/1.html", title="from another board")),
    ),
    (
        f"{SITE}/Loop/index1.html",
        listing("index2.html", entry("/bbs/pinned.html", "12/31")),
    ),
    (
        f"{SITE}/Loop/index2.html",
        listing("index1.html", entry("/bbs/pinned.html", "12/31")),
    ),
    (
        f"{SITE}/Joins/index.html",
        listing("/bbs/A/index3.html", entry("new.html", "6/04")),
    ),
    (
        f"{SITE}/Away/index.html",
        listing("https://forum.example.mirror.test/i.html", entry("new.html", "6/03")),
    ),
    (f"{SITE}/Gap/index.html", listing("index9.html", entry("new.html", "6/03"))),
    (f"{SITE}/Gap/index9.html", None),
    (f"{SITE}/Gap/index9.html", None),
    (f"{SITE}/Last/index.html", listing("", entry("new.html", "6/03"))),
    (f"{SITE}/Blank/index.html", ""),
    (
        f"{SITE}/Cut/index.html",
        f"<!-- {entry('c.html')} --><script>'{entry('s.html')}'</script><DIV CLASS=r-ent><br>",
    ),
    ("no host at all", listing("next", entry("a.html"))),
]
BOARDS = ["A", "A", "Loop", "Joins", "Away", "Gap", "Last", "Blank", "Unknown"]

COMMENTS = [
    ("ann", ": 多頭"),
    ("ann", ": 多頭"),
    ("ann ", "> 空頭"),
    ("", "擦鞋童"),
    ("bob", ""),
    ("cy", "空<b>x</b>頭"),
]
ARTICLE_PAGES = [
    (f"{SITE}/A/1.html", None),
    (
        f"{SITE}/A/1.html",
        article("\n漲停<span>lost</span>&lt;多頭&gt;<br>\n<!-- <div> -->tail&nbsp;"),
    ),
    (f"{SITE}/A/1.html", article("an edit that comes too late")),
    (
        "https://www.forum.example/bbs/A/1.html",
        article("the same post under another URL"),
    ),
    (f"{SITE}/A/2.html?a=1&b=2", article("空頭", "SUN MAR 8 2:30:0 2026")),
    (f"{SITE}/A/3.html", article("its title is too long")),
    (f"{SITE}/A/4.html", article("no time", None)),
    (f"{SITE}/A/5.html", ""),
    (f"{SITE}/A/failed.html", None),
    ("https://user@M.Forum.Example:8443/x.html.html/", article("cut off")[:-40]),
    ("https://notforum.example/6.html", article("off the site")),
    (f"{SITE}/A/stored.html", article("a body that must not replace the stored one")),
    (f"{SITE}/A/old.html", article("old", "Fri May 29 23:59:59 2026")),
    (f"{SITE}/A/unreached.html", article("beyond the end of the walk")),
    (f"{SITE}/A/only-in-a-later-fetch.html", article("withdrawn")),
    (
        f"{SITE}/A/discussed.html",
        comment("outside", "多頭")
        + article(
            "空頭" + "".join(comment(*fields) for fields in COMMENTS)
        ).removesuffix("</div>")
        + '<div class="push"><span class="who">cut off</span><span class="says">空頭',
    ),
    (f"{SITE}/A/unlisted.html", article("x", "Tue Jun  2 12:34:60 2026")),
]

BODIES = [
    None,
    "",
    "！？…",
    "台積電多頭 the 2330\n--\n空頭 in the signature",
    '少年股神可以買ETF基金s "quoted", back\\slash\r\nsecond\rline \N{CHART WITH UPWARDS TREND} ',
    "> 多頭\n空頭割韭菜 https://news.example/多頭 ※ 編輯: ann\n神秘語",
    "擦鞋童說多頭",
    "研究生命起源 神秘語 神秘語",
    "x" * 299 + "空頭",
    "x" * 298 + "空頭\n" + "神秘語的" * 500,
    "#\N{IDEOGRAPHIC SPACE}多頭空頭多頭 神秘語\x1b[1;31m",
    "神秘語\x1c神秘語多",
]
DAYS = [
    date(2026, 5, 26),
    date(2026, 5, 27),
    date(2026, 5, 28),
    date(2026, 6, 3),
    date(2026, 6, 4),
]


def stored(article_id, table_day=DAY, **columns) -> dict:
    defaults = {
        "title": "stored",
        "author": "bob",
        "created_at": NOON,
        "push_count": "1",
        "url": "u",
        "content": "多頭",
    }
    return {"table_day": table_day, "article_id": article_id} | defaults | columns


STORED_ROWS = [
    *(stored(f"body {i}", content=body) for i, body in enumerate(BODIES)),
    *(
        stored("on many days", day, created_at=datetime.combine(day, NOON.time()))
        for day in DAYS
    ),
    stored("stored"),
    stored("stored ", title="an id that differs only by a trailing space"),
    stored("", title="", author="", url="", push_count=""),
    stored(
        "#it's",
        title=' \N{ROCKET}, "x" ',
        created_at=datetime(2026, 3, 8, 2, 30, 0, 123456),
    ),
    stored(
        "stored before there were limits " * 5,
        title="t" * 2000,
        author="a" * 300,
        push_count="1" * 30,
    ),
    stored(
        "nulls", title=None, author=None, created_at=None, push_count=None, url=None
    ),
]


def item(seq, article_id, **columns) -> dict:
    defaults = {
        "title": f"title {seq}",
        "author": f"author {seq}",
        "date_text": str(NOON),
        "content": f"空頭 {seq}",
    }
    metadata = {
        "push_count": str(seq % 100),
        "url": f"url {seq}",
        "scraped_at": datetime(2026, 6, 3, 7),
    }
    return {"seq": seq, "article_id": article_id} | defaults | metadata | columns


INVALID_TIMESTAMPS = [
    "",
    "6/02",
    "12/31",
    "2/29",
    " 6/02",
    "6/02\n",
    "unknown",
    "2026-02-30 00:00:00",
    "2026-06-02 24:00:00",
]
INVALID_TIMESTAMPS += [
    "2026-06-02 12:00:60",
    "2026-06-02 12:00:00\n",
    "2026-6-2 12:00:00",
    "0000-01-01 00:00:00",
]
ITEMS = [
    item(3, "new", title=None),
    item(1, "new", author=None),
    item(2, "new"),
    item(2, "new"),
    item(4, "new", title="t" * 256),
    item(5, "stored", push_count=None),
    item(6, "body 3", title="changed"),
    item(7, "body 3", title="stored", push_count="1"),
    item(8, "nulls", title=None, push_count=None),
    item(9, "", title=None),
    item(10, " "),
    item(11, None, title="t" * 256),
    item(12, "i" * 51),
    item(
        13,
        "\N{ROCKET}" * 50,
        title="\N{ROCKET}" * 255,
        author="\N{ROCKET}" * 100,
        push_count="\N{ROCKET}" * 10,
    ),
    item(14, "x", author="a" * 100 + " "),
    item(15, "x", push_count="1" * 11),
    item(16, "new", date_text=None),
    item(17, "in the daylight-saving gap", date_text="2026-03-08 02:30:00"),
    item(18, "leap day", date_text="2/29", scraped_at=datetime(2027, 3, 1)),
    item(19, "tie", date_text="9/1", scraped_at=datetime(2028, 3, 2)),
    *(item(20 + i, "x", date_text=text) for i, text in enumerate(INVALID_TIMESTAMPS)),
]

TOKEN_LISTS = [
    None,
    "",
    "[]",
    "['Chip', 'chip', 'chip', 'Chips', 'CHIPS', 'chipss', '2330', '可以', 'THE']",
    "['newS', 'news', 'News', 's', 'ss', 'as', 'a', 'É', 'és', '２３']",
    "['it's',\N{IDEOGRAPHIC SPACE}'a,b' , 'x\ty'] ",
    "['\N{ROCKET}', '\N{FULLWIDTH TILDE}']",
    str(["Blue", "7", "chips", "the", "blue", "chip", "可以"] * 12),
    str(["哈哈"] * 40),
    str([f"w{i}" for i in range(120)]),
]
LABELS = [
    "Positive",
    "Negative",
    "NEUTRAL",
    "ERROR",
    "POSITIVE",
    "Very Negative",
    "PositiveNegative",
    "",
    None,
]
TITLES = [
    "[新聞] ZELVO",
    "Re: [a[b] zelvo]",
    None,
    "",
    ' ÉVORQ, "x" \\',
    "[]Zelvo\nsecond line",
    "[open zelvo",
]
TIMES = [
    NOON,
    datetime(2026, 6, 2),
    datetime(2026, 6, 1, 23, 59, 59, 999999),
    datetime(2026, 5, 27),
    None,
]
TIMES += [
    datetime(2026, 5, 26),
    datetime(2026, 6, 20),
    datetime(2026, 5, 4),
    datetime(2026, 3, 8, 2, 30),
    NOON,
    NOON,
]
PUSH_COUNTS = [
    "0",
    "07",
    "99",
    "100",
    "爆",
    "X1",
    "X9",
    "X0",
    "XX",
    " 5",
    "5\n",
    "",
    None,
]
SNAPSHOT = [
    {
        "row_id": -row_id,
        "article_id": f"id {row_id % 9}",
        "title": title,
        "author": author,
        "created_at": created_at,
    }
    | {
        "push_count": push_count,
        "url": None,
        "tokens": tokens,
        "sentiment_label": label,
        "sentiment_score": score,
    }
    for row_id, title, author, created_at, push_count, tokens, label, score in zip(
        range(150),
        *map(
            cycle,
            [
                TITLES,
                ["ann", "ann ", "", None],
                TIMES,
                PUSH_COUNTS,
                TOKEN_LISTS,
                LABELS,
            ],
        ),
        cycle([0.5, 0.1 + 0.2, None, float("nan"), 1e-7, 1.0, 0.75, 0.0]),
    )
]

KEYWORDS = [
    None,
    "",
    "zelvo",
    "zelvo",
    "évorq",
    "[新高]",
    r"\[新聞\]",
    "^re:",
    "o.s",
    "(a",
    "[a",
    " ",
    "nothing",
]
DICTIONARY = [
    "台積電 5",
    " 少年 9 n\r",
    "少年股神 5",
    "",
    "\N{IDEOGRAPHIC SPACE}",
    "可以",
    "多頭 0",
    "空頭 x",
    "的 90",
    "多 3",
]
DICTIONARY += [
    "ETF基金 4",
    "研究 50",
    "研究生 5",
    "生命 40",
    "起源 7",
    "割韭菜 3",
    "割韭菜",
    "big " + "9" * 19,
    "th 2",
]
CUES = {
    "多頭": "positive",
    "少年": "positive",
    "少年股神": "positive",
    "空頭": "negative",
    "頭割": "negative",
}
CUES |= {"擦鞋童": "fail", "": "fail", "研究": "unheard of"}
HAND_LABELS = [
    ("body 3", "Negative"),
    ("body 3", "Positive"),
    ("body 5", "Negative"),
    ("body 6", "Positive"),
]
HAND_LABELS += [
    ("body 1", "Negative"),
    ("body 4", "Positive"),
    ("body 4", None),
    ("body 7", "odd"),
]
HAND_LABELS += [("gone", "Positive")]


def _build_line_rows(texts: list[str]) -> list[dict]:
    return [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(texts)
    ][::-1]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a data directory and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, get_table_path(str(data_dir), name))
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    return write_tables(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    return write_tables(
        data_dir,
        start_urls=[{"start_url": f"{SITE}/{board}/index.html"} for board in BOARDS],
        listing_pages=fetches(LISTINGS),
        article_pages=fetches(ARTICLE_PAGES),
        scraped_items=ITEMS,
        daily_articles=STORED_ROWS,
        report_snapshot=SNAPSHOT,
        report_filters=[
            {"filter_id": filter_id, "range_days": days, "keyword": keyword}
            for filter_id, days, keyword in zip(
                range(-1, 25), cycle([None, 1, 7, 7, 30, 0]), cycle(KEYWORDS)
            )
        ],
        article_labels=[
            {
                "label_id": label_id,
                "article_id": article_id,
                "table_day": DAY,
                "hand_label": label,
            }
            for label_id, (article_id, label) in enumerate(HAND_LABELS)
        ],
        dictionary_lines=_build_line_rows(DICTIONARY),
        stopword_lines=_build_line_rows(
            ["可以\r", " The", "the", "the", "", "\N{IDEOGRAPHIC SPACE}", "two words"]
        ),
        sentiment_cues=[{"cue": cue, "effect": effect} for cue, effect in CUES.items()],
    )


def write_random_archive(data_dir: Path, seed: int) -> str:
    """Write a random archive with listings that change between fetches and pagination chains that merge and cycle."""
    rng = random.Random(seed)

    def generate_entry():
        href = (
            rng.choice(["", "//www.forum.example/bbs/"])
            + f"post{rng.randrange(25)}.html"
        )
        return entry(
            href,
            rng.choice(["6/01", "6/02", "6/02", "6/03"]),
            title=f"title {rng.random()}",
        )

    def generate_listing():
        page = listing(
            f"list{rng.randrange(32)}",
            *(generate_entry() for _ in range(rng.randrange(6))),
        )
        return f"{SITE}/list{rng.randrange(30)}", rng.choice([page, page, page, None])

    def generate_article():
        page = article(
            f"body {rng.random()}",
            f"Tue Jun {rng.choice([2, 2, 2, 1, 31])} 10:00:00 2026",
        )
        site = rng.choice([SITE, "https://www.forum.example/bbs"])
        return f"{site}/post{rng.randrange(25)}.html", rng.choice(
            [page, page, page, None]
        )

    return write_tables(
        data_dir,
        start_urls=[{"start_url": f"{SITE}/list{rng.randrange(32)}"} for _ in range(8)],
        listing_pages=fetches([generate_listing() for _ in range(120)]),
        article_pages=fetches([generate_article() for _ in range(100)]),
        daily_articles=[stored(f"post{i}") for i in range(8)],
    )
