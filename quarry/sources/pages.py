"""Stored web pages: page selection by URL and record extraction from HTML.

Parsing HTML needs Python, so extraction runs per partition inside
``mapInArrow``: pages stream in Arrow batches, each page is parsed once, and
records stream out. Everything around it (page selection, numbering,
cleaning) stays in Spark expressions.

The parser is the standard library's ``html.parser`` with a small tree
builder for real-world markup: an unclosed ``p`` ends where a ``p``,
``div``, ``h3`` or ``ul`` starts or its parent closes; an unclosed ``li``
ends at the next ``li`` or when its list closes; void tags never open an
element; comments, scripts and styles hold no elements or text. An
element's text is each descendant text node, entities decoded and stripped
of outer white space, concatenated with no separator.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package, spread


@dataclass(frozen=True)
class Selector:
    """A tag with one required class, like ``h3.title``."""

    tag: str
    cls: str

    @classmethod
    def parse(cls, text: str) -> Selector:
        tag, _, klass = text.partition(".")
        return cls(tag.lower(), klass)


# The record element of a bestseller listing and the selectors of its fields.
LISTING_RECORD = "div.item-info"
LISTING_FIELDS = {
    "title": "h3.title",
    "author": "p.author",
    "publication_date": "p.published",
    "format": "p.format",
    "current_price": "span.sale-price",
    "original_price": "span.rrp",
}

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
P_CLOSERS = frozenset(["p", "div", "h3", "ul"])
LIST_TAGS = frozenset(["ul", "ol"])
RAW_TEXT = frozenset(["script", "style"])
PAGES_TOGETHER = 64


class _Element:
    __slots__ = ("tag", "classes", "record", "fields")

    def __init__(self, tag: str, classes: frozenset[str]):
        self.tag = tag
        self.classes = classes
        self.record = None  # the record this element starts, if any
        self.fields = []  # (record, field name) pairs this element is the first match of


class _Record:
    __slots__ = ("texts", "fields", "claimed")

    def __init__(self, field_names: Sequence[str]):
        self.texts: list[str] = []
        self.fields: dict[str, list[str] | None] = {f: None for f in field_names}
        self.claimed: set[str] = set()


class RecordParser(HTMLParser):
    """Collects records (elements matching a selector) and their field texts."""

    def __init__(self, record: Selector, fields: dict[str, Selector]):
        super().__init__(convert_charrefs=True)
        self.record_sel = record
        self.field_sels = fields
        self.stack: list[_Element] = []
        self.open_records: list[_Record] = []
        self.records: list[_Record] = []
        self.raw_depth = 0
        self.text: list[str] = []  # pieces of the text node being read

    # -- tree building
    def _end_text(self) -> None:
        """A text node ends at the next tag or comment; a stray ``<`` inside it only splits its pieces."""
        text = "".join(self.text).strip()
        self.text = []
        if not text:
            return
        for rec in self.open_records:
            rec.texts.append(text)
        for el in self.stack:
            for rec, name in el.fields:
                rec.fields[name].append(text)

    def _close_to(self, index: int) -> None:
        while len(self.stack) > index:
            el = self.stack.pop()
            if el.record is not None:
                self.open_records.remove(el.record)
            for rec, name in el.fields:
                rec.claimed.add(name)

    def _find(self, tag: str, stop: frozenset[str] = frozenset()) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            t = self.stack[i].tag
            if t == tag:
                return i
            if t in stop:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        self._end_text()
        tag = tag.lower()
        if tag in RAW_TEXT:
            self.raw_depth += 1
            return
        if tag in P_CLOSERS:
            i = self._find("p", stop=frozenset(["div", "li", "td", "th", "table", "body"]))
            if i >= 0:
                self._close_to(i)
        if tag == "li":
            i = self._find("li", stop=LIST_TAGS)
            if i >= 0:
                self._close_to(i)
        if tag in VOID_TAGS:
            return
        classes = frozenset()
        for k, v in attrs:
            if k == "class" and v:
                classes = frozenset(v.split())
                break
        el = _Element(tag, classes)
        for rec in self.open_records:
            for name, sel in self.field_sels.items():
                if (
                    rec.fields[name] is None
                    and name not in rec.claimed
                    and sel.tag == tag
                    and sel.cls in classes
                ):
                    rec.fields[name] = []
                    el.fields.append((rec, name))
        if self.record_sel.tag == tag and self.record_sel.cls in classes:
            rec = _Record(list(self.field_sels))
            el.record = rec
            self.records.append(rec)
            self.open_records.append(rec)
        self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag.lower() not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_comment(self, data):
        self._end_text()

    def handle_endtag(self, tag):
        self._end_text()
        tag = tag.lower()
        if tag in RAW_TEXT:
            self.raw_depth = max(0, self.raw_depth - 1)
            return
        i = self._find(tag)
        if i >= 0:
            self._close_to(i)

    def handle_data(self, data):
        if not self.raw_depth:
            self.text.append(data)

    def finish(self) -> list[_Record]:
        self.close()
        self._end_text()
        self._close_to(0)
        return self.records


def extract_records(
    html: str | None, record: str = LISTING_RECORD, fields: dict[str, str] = LISTING_FIELDS
) -> list[tuple[str, dict[str, str | None]]]:
    """(record text, {field: text or None}) for each record of one page, in order."""
    if not html:
        return []
    parser = RecordParser(
        Selector.parse(record), {k: Selector.parse(v) for k, v in fields.items()}
    )
    parser.feed(html)
    out = []
    for rec in parser.finish():
        values = {}
        for name, parts in rec.fields.items():
            joined = "".join(parts) if parts is not None else ""
            values[name] = joined or None
        out.append(("".join(rec.texts), values))
    return out


def records_schema(fields: Sequence[str]) -> str:
    return "page_id bigint, pos int, text string, " + ", ".join(f"{f} string" for f in fields)


def page_records(
    pages: DataFrame, record: str = LISTING_RECORD, fields: dict[str, str] = LISTING_FIELDS
) -> DataFrame:
    """One row per record of each page: page_id, pos, text and one column per field."""
    names = list(fields)
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a few pages at a time: only their text is held as Python strings
        for b in (b.slice(at, PAGES_TOGETHER) for b in batches for at in range(0, b.num_rows, PAGES_TOGETHER)):
            ids = b.column("page_id").to_pylist()
            docs = b.column("html").to_pylist()
            cols: dict[str, list] = {"page_id": [], "pos": [], "text": [], **{n: [] for n in names}}
            for pid, doc in zip(ids, docs):
                for pos, (text, values) in enumerate(extract_records(doc, record, fields)):
                    cols["page_id"].append(pid)
                    cols["pos"].append(pos)
                    cols["text"].append(text)
                    for n in names:
                        cols[n].append(values[n])
            arrays = [
                pa.array(cols["page_id"], pa.int64()),
                pa.array(cols["pos"], pa.int32()),
                pa.array(cols["text"], pa.string()),
                *[pa.array(cols[n], pa.string()) for n in names],
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=["page_id", "pos", "text", *names])

    return spread(pages.select("page_id", "html")).mapInArrow(run, records_schema(names))


def page_number(url: Column) -> Column:
    """The integer ``page`` query parameter, 1 when absent, NULL when not an integer."""
    # read from the text itself: a URL need not be well-formed for its page to count
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    raw = F.regexp_extract(query, r"(?:^|&)page=([^&]*)", 1)
    return F.when(~query.rlike(r"(?:^|&)page="), F.lit(1)).otherwise(
        F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast("int"))
    )


def listing_of(url: Column) -> Column:
    """The listing a page belongs to: its URL before any ``?``."""
    return F.substring_index(url, "?", 1)


def select_pages(pages: DataFrame, n_pages: int = 34) -> DataFrame:
    """Pages 1 to ``n_pages`` of every listing, with listing and page_no added."""
    return (
        pages.withColumn("page_no", page_number(F.col("url")))
        .where(F.col("page_no").between(1, n_pages))
        .withColumn("listing", listing_of(F.col("url")))
    )
