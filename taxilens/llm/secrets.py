"""Secret scans that link the parts of a credential.

Strong patterns report on their own: assigned passwords and tokens, access key ids and long hex
strings. Weak candidates (bare key-like strings, account names, endpoints) are common in harmless
text, so one is reported only when its complement stands within reach in the same document: an
interval join of identifiers, secrets and endpoints, each stretched by the reach. A document is the
scope, so the join runs inside the scan and nothing is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.rows import annotate, with_text

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ACCOUNT = re.compile(r"""\b(?i:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]{3,})""", re.ASCII)
BARE_KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/_=-])")
SCHEME_START = re.compile(r"\b[a-z]")
NOT_SCHEME = re.compile(r"[^a-z0-9+]")
ADDRESS = re.compile(r"""://[^\s"'<>]+""")

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "account", "key", "endpoint")
SHORTEST_VALUE = 6
REACH = 200

FOUND = "spans array<struct<kind: string, start: bigint, end: bigint>>, clean string"


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of every match that is reported on its own."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= SHORTEST_VALUE]
    return found + [(m.start(), kind, m.end()) for kind, pattern in ((1, ACCESS), (2, HEX)) for m in pattern.finditer(text)]


def endpoints(text: str) -> list[tuple[int, int]]:
    """Start and end of every address with a scheme, each found from its ``://`` outwards.

    A scheme holds letters, digits and plus signs, so no stretch of text is looked at twice.
    """
    found, at, colon = [], 0, text.find("://")
    while colon >= 0:
        start = colon
        while start > at and not NOT_SCHEME.match(text, start - 1):
            start -= 1
        scheme = SCHEME_START.search(text, start, colon)
        address = ADDRESS.match(text, colon) if scheme else None
        if address:
            found.append((scheme.start(), address.end()))
        at = address.end() if address else colon + 1
        colon = text.find("://", at)
    return found


class _Reach:
    """Spans by start, with the furthest end among each one and those before it."""

    def __init__(self, spans: list[tuple[int, int]]):
        spans = sorted(spans)
        self.starts = [a for a, _ in spans]
        self.ends = list(accumulate((b for _, b in spans), max))

    def near(self, start: int, end: int, reach: int) -> bool:
        """Whether one of the spans comes within ``reach`` characters of start..end."""
        k = bisect_right(self.starts, end + reach)
        return k > 0 and self.ends[k - 1] >= start - reach


def linked_spans(text: str, strong: list[tuple[int, int, int]], reach: int) -> list[tuple[int, int, int]]:
    """Weak candidates whose complementary parts stand within ``reach`` characters.

    An account name needs a secret, a bare key an identifier, an endpoint both.
    """
    keys = [(m.start(), 4, m.end()) for m in BARE_KEY.finditer(text)]
    if not strong and not keys:
        return []
    accounts = [(m.start(), 3, m.end()) for m in ACCOUNT.finditer(text)]
    parts = {
        "secret": _Reach([(a, b) for a, kind, b in [*strong, *keys] if kind != 1]),
        "id": _Reach([(a, b) for a, kind, b in [*strong, *accounts] if kind in (1, 3)]),
    }
    needs = {3: ("secret",), 4: ("id",), 5: ("id", "secret")}
    weak = [*accounts, *keys, *((a, 5, b) for a, b in endpoints(text))]
    return [x for x in weak if all(parts[name].near(x[0], x[2], reach) for name in needs[x[1]])]


def secrets(docs: DataFrame, keep: list[str], text: str = "text", reach: int = REACH, clean: bool = False) -> DataFrame:
    """Per document, ``found.spans``: kind, start and end (exclusive) in code points, in text order.

    Null and empty texts have no spans. Spans of different kinds may overlap; repeated rows each
    get their result. With ``clean``, ``found.clean`` is the redacted text where there are spans.
    """

    def scan(document: bytes | None) -> dict:
        own = (document or b"").decode("utf-8", "replace")
        strong = strong_spans(own)
        spans = [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(strong + linked_spans(own, strong, reach))]
        return {"spans": spans, "clean": redacted(own, spans) if clean and spans else None}

    return annotate(docs, text, lambda: scan, FOUND, keep)


def redacted(text: str, spans: list[dict], mark: str = "[secret]") -> str:
    """The text with every run of overlapping spans replaced by ``mark``."""
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])


def without_secrets(docs: DataFrame, text: str = "text", reach: int = REACH) -> DataFrame:
    """All documents in their own columns, with every found span replaced by a mark."""
    return with_text(secrets(docs, docs.columns, text, reach, clean=True), docs.columns, text, F.col("found.clean"))
