"""Download links on fetched web pages."""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark import cloudpickle

# The Python code of this module runs inside executor tasks; ship it with the
# task so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never hold text and have no end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr"})


class _LabelFinder(HTMLParser):
    """Finds the first text node equal to a label and the attributes of the
    element directly containing it."""

    def __init__(self, label: str):
        super().__init__(convert_charrefs=True)
        self.label = label
        self.stack: list[tuple[str, dict]] = []
        self.text = ""
        self.found = False
        self.href: str | None = None

    def end_text(self):
        """Compare the text up to here, which the parser may hand over in pieces."""
        if not self.found and self.text == self.label:
            self.found = True
            if self.stack:
                self.href = self.stack[-1][1].get("href")
        self.text = ""

    def handle_starttag(self, tag, attrs):
        self.end_text()
        if tag not in VOID_ELEMENTS:
            self.stack.append((tag, dict(attrs)))

    def handle_startendtag(self, tag, attrs):
        self.end_text()

    def handle_comment(self, data):
        self.end_text()

    def handle_endtag(self, tag):
        self.end_text()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        self.text += data


def _find_href(html: str | None, label: str) -> str | None:
    if html is None:
        return None
    finder = _LabelFinder(label)
    try:
        finder.feed(html)
        finder.close()
        finder.end_text()
    except Exception:
        return finder.href
    return finder.href


def labelled_href(html: Column, label: str) -> Column:
    """``href`` of the element directly holding the first text node equal to
    ``label`` (exact, case-sensitive); null when there is none.

    Pages are parsed in Arrow batches on the executors.  A cheap JVM-side
    ``contains`` check replaces every page that cannot hold the label by a
    null before the batch is built, so only candidate pages are shipped to
    Python and parsed.  Pages with character references may spell the label in them.
    """
    @F.pandas_udf("string")
    def find(pages: pd.Series) -> pd.Series:
        return pages.map(lambda h: _find_href(h, label))

    return find(F.when(html.contains(label) | html.contains("&"), html))


def download_link(html: Column, label: str, base_url: str) -> Column:
    """``base_url`` followed by the labelled link's ``href`` as written."""
    return F.concat(F.lit(base_url), labelled_href(html, label))
