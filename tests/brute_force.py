"""Brute-force Python reference implementations for logic that SQL cannot express. They share no code with the library."""

import math
import re
from contextlib import suppress
from datetime import date, datetime
from fractions import Fraction
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit
from xml.dom import minidom

from tests.support import read_table_rows

TARGET_DAY = date(2026, 6, 2)
HAN_RUN = re.compile("[\N{CJK UNIFIED IDEOGRAPH-4E00}-\N{CJK UNIFIED IDEOGRAPH-9FA5}]+")
ASCII_RUN = re.compile("[A-Za-z0-9]+")


class _PositionedText(minidom.Text):
    def __init__(self, data, place):
        super().__init__()
        self.data, self.place = data, place


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.document = minidom.Document()
        self.path = [self.document.createElement("page")]

    def handle_starttag(self, tag, attrs):
        element = self.path[-1].appendChild(self.document.createElement(tag))
        for name, value in reversed(attrs):
            element.setAttribute(name, value or "")
        if tag not in ("br", "img", "meta", "link", "hr"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tagName == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].appendChild(_PositionedText(data, self.getpos()))


def _parse_dom(html):
    builder = _DomBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def _find_elements(scopes, tag, css_class=None):
    elements = [
        element for scope in scopes for element in scope.getElementsByTagName(tag)
    ]
    return [
        element
        for element in elements
        if not css_class or css_class in element.getAttribute("class").split()
    ]


def _extract_texts(elements):
    nodes = {
        node
        for element in elements
        for node in element.childNodes
        if node.nodeType == node.TEXT_NODE
    }
    return [node.data for node in sorted(nodes, key=lambda node: node.place)]


def _first_or_none(values):
    return values[0] if values else None


def _resolve_link(page_url, link):
    return (
        urljoin(page_url, link.getAttribute("href"))
        if link and link.getAttribute("href")
        else None
    )


def entries(fetch):
    for pos, block in enumerate(
        _find_elements([_parse_dom(fetch["html"])], "div", "r-ent")
    ):
        links = _find_elements(_find_elements([block], "div", "title"), "a")
        meta = _find_elements([block], "div", "meta")
        url = _resolve_link(fetch["url"], _first_or_none(links))
        yield {
            "fetch_id": fetch["fetch_id"],
            "pos": pos,
            "title": _first_or_none(_extract_texts(links)),
            "url": url,
            "article_id": url and re.sub(r".*/|\.html", "", url),
            "author": _first_or_none(
                _extract_texts(_find_elements(meta, "div", "author"))
            ),
            "list_date": _first_or_none(
                _extract_texts(_find_elements(meta, "div", "date"))
            ),
            "push_count": _first_or_none(
                _extract_texts(
                    _find_elements(_find_elements([block], "div", "nrec"), "span")
                )
            )
            or "0",
        }


def older_url(fetch):
    def is_second_child(link):
        return [
            node
            for node in link.parentNode.childNodes
            if node.nodeType == node.ELEMENT_NODE
        ].index(link) == 1

    links = _find_elements(
        _find_elements([_parse_dom(fetch["html"])], "div", "btn-group-paging"), "a"
    )
    return _resolve_link(
        fetch["url"],
        _first_or_none(
            [
                link
                for link in links
                if is_second_child(link) and link.hasAttribute("href")
            ]
        ),
    )


def extract_header_values(fetch):
    return _extract_texts(
        _find_elements([_parse_dom(fetch["html"])], "span", "article-meta-value")
    )


def comments(fetch):
    root = _parse_dom(fetch["html"])
    main_blocks = _find_elements(
        [
            node
            for node in _find_elements([root], "*")
            if node.getAttribute("id") == "main-content"
        ],
        "div",
        "push",
    )
    blocks = [
        block for block in _find_elements([root], "div", "push") if block in main_blocks
    ]
    return [
        tuple(
            _first_or_none(_extract_texts(_find_elements([block], "span", name)))
            for name in ("who", "says")
        )
        for block in blocks
    ]


def header_time(fetch):
    with suppress(IndexError, ValueError):
        return datetime.strptime(extract_header_values(fetch)[3], "%c")


def body(fetch):
    main = [
        node
        for node in _find_elements([_parse_dom(fetch["html"])], "*")
        if node.getAttribute("id") == "main-content"
    ]
    return None if fetch["html"] is None else "".join(_extract_texts(main[:1])).strip()


def parse_listing_date(entry, year=TARGET_DAY.year):
    if match := re.match(
        r"\s*([0-9]+)\s*/\s*([0-9]+)\s*(/|$)", entry["list_date"] or ""
    ):
        with suppress(ValueError, OverflowError):
            return date(year, int(match[1]), int(match[2]))


def day_class(entry):
    day = parse_listing_date(entry)
    return (
        "invalid"
        if day is None
        else "newer" if day > TARGET_DAY else "target" if day == TARGET_DAY else "older"
    )


def is_allowed(url):
    return f".{urlsplit(url).hostname}".endswith(".forum.example")


class Archive:
    """Simulates a crawl over the saved pages in a data directory."""

    def __init__(self, data_dir):
        self.starts = {
            row["start_url"] for row in read_table_rows(data_dir, "start_urls")
        }
        self.fetches = {
            kind: read_table_rows(data_dir, f"{kind}_pages")
            for kind in ("listing", "article")
        }
        self.saved = {
            kind: {
                row["url"]: row
                for row in sorted(rows, key=lambda row: -row["fetch_id"])
                if row["html"] is not None
            }
            for kind, rows in self.fetches.items()
        }

    def linked_entries(self, page_urls):
        pages = [
            self.saved["listing"][url]
            for url in set(page_urls) & self.saved["listing"].keys()
        ]
        entries_with_url = [
            entry for page in pages for entry in entries(page) if entry["url"]
        ]
        return sorted(
            entries_with_url, key=lambda entry: (entry["fetch_id"], entry["pos"])
        )

    def walk(self, start_url):
        """Follow pagination from ``start_url`` and return the visited URLs and the stop reason."""
        visited = [start_url]
        while page := self.saved["listing"].get(visited[-1]):
            if not {"newer", "target"} & set(
                map(day_class, self.linked_entries([page["url"]]))
            ):
                return visited, "no_recent_entry"
            link = older_url(page)
            if link is None or not is_allowed(link) or link in visited:
                return visited, (
                    "no_older_link"
                    if link is None
                    else "loop" if is_allowed(link) else "off_domain"
                )
            visited.append(link)
        return visited, "not_fetched"

    def reached(self):
        return {url for start_url in self.starts for url in self.walk(start_url)[0]}

    def requests(self, page_urls, first_day=TARGET_DAY):
        requests = {}
        for entry in self.linked_entries(page_urls):
            if first_day <= (
                parse_listing_date(entry) or date.min
            ) <= TARGET_DAY and is_allowed(entry["url"]):
                fields = {
                    name: entry[name]
                    for name in "url article_id title author list_date push_count".split()
                }
                request = requests.setdefault(
                    entry["url"], fields | {"list_date": entry["list_date"].strip()}
                )
                request["n_listings"] = request.get("n_listings", 0) + 1
        return requests

    def items(self, page_urls, first_day=TARGET_DAY):
        items = []
        for url, request in self.requests(page_urls, first_day).items():
            if page := self.saved["article"].get(url):
                item = {"url": url, "fetch_id": page["fetch_id"]}
                item |= {
                    name: request[name] for name in ("article_id", "title", "author")
                }
                item |= {
                    "date_text": str(header_time(page) or request["list_date"]),
                    "content": body(page),
                }
                items.append(item | {"push_count": request["push_count"]})
        return sorted(items, key=lambda item: item["fetch_id"])


def apply_upserts(existing_rows, items):
    """Upsert the valid items in order and return the resulting store rows."""
    columns = [
        "table_day",
        "article_id",
        "title",
        "author",
        "created_at",
        "push_count",
        "url",
        "content",
    ]
    max_lengths = {"article_id": 50, "title": 255, "author": 100, "push_count": 10}
    rows = {(row["table_day"], row["article_id"]): dict(row) for row in existing_rows}
    for item in items:
        if ":" in item["date_text"] and all(
            len(item[name] or "") <= limit for name, limit in max_lengths.items()
        ):
            created_at = datetime.fromisoformat(item["date_text"])
            new_row = item | {"table_day": created_at.date(), "created_at": created_at}
            row = rows.setdefault((created_at.date(), item["article_id"]), new_row)
            row.update(title=item["title"], push_count=item["push_count"])
    return [{name: row[name] for name in columns} for row in rows.values()]


def segment_longest_match(text, vocabulary):
    """Return the tokens found by forward maximum matching and the unmatched runs of Chinese characters."""
    tokens, unmatched = [], ""
    while text:
        ascii_match = ASCII_RUN.match(text)
        token = max(
            (word for word in vocabulary if text.startswith(word)),
            key=len,
            default=ascii_match[0] if ascii_match else None,
        )
        tokens.append(token or "")
        unmatched += " " if token else text[0]
        text = text[len(token or " ") :]
    return [token for token in tokens if len(token) > 1], [
        gap for gap in HAN_RUN.findall(unmatched) if len(gap) > 1
    ]


def segment_max_probability(text, frequencies, total):
    """Return the tokens and log-probability of the best segmentation, using fractions so rounding cannot affect ties."""
    tie_threshold = Fraction(math.exp(-1e-9))

    @cache
    def get_best_segmentations(run):
        if not run:
            return [(Fraction(1), ())]
        prefixes = [
            run[:size]
            for size in range(1, len(run) + 1)
            if size == 1 or run[:size] in frequencies
        ]
        candidates = [
            (Fraction(frequencies.get(prefix) or 1, total) * prob, (prefix, *segments))
            for prefix in prefixes
            for prob, segments in get_best_segmentations(run[len(prefix) :])
        ]
        return [
            candidate
            for candidate in candidates
            if candidate[0] >= max(candidates)[0] * tie_threshold
        ]

    tokens, log_prob = [], 0.0
    for run in re.findall(f"{HAN_RUN.pattern}|{ASCII_RUN.pattern}", text):
        if run.isascii():
            tokens.append(run)
        else:
            for start in reversed(range(len(run))):
                best_prob = max(get_best_segmentations(run[start:]))[0]
            log_prob += math.log(best_prob.numerator) - math.log(best_prob.denominator)
            tokens += max(
                (segments for _, segments in get_best_segmentations(run)),
                key=lambda segments: list(map(len, segments)),
            )
    return [token for token in tokens if len(token) > 1], log_prob
