"""Secret scans: single credentials, and multipart credentials linked by place.

Some texts are secrets by their form alone: a value assigned to a password or
token name, an access key id, a long run of hexadecimal digits.  Other parts
of a credential are weak on their own: a bare 40-character key, a user or
client id, the address of a service.  Those are reported only where parts
that complement each other stand within one scope: an identifier and a
secret, or an address with either of them.

A scope is a stretch of one text, so the interval join of its parts needs no
shuffle: each text's parts are sorted by place, and a weak part looks up the
nearest part of each other role on both sides.

Defined cases: a null text counts as empty; an empty text has no spans; equal
rows get equal results; places are counted in code points, end exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm.tables import read_table, text_function

#: Code points between the ends of two parts of one credential at most.
SCOPE = 200
#: kind -> (role, pattern); each is a secret by itself.  The order breaks ties.
STRONG = {
    "assign": ("secret", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)),
    "access": ("identifier", re.compile(r"AKIA[A-Z0-9]+")),
    "hex": ("secret", re.compile(r"[0-9a-f]+")),
}
#: Characters that a find must have (of an assignment: its value).
LEAST = {"assign": 6, "access": 20, "hex": 24}
#: Reported only beside complementary parts.
WEAK = {
    "key": ("secret", re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")),
    "user": ("identifier", re.compile(r"""(?i:user(?:name)?|login|(?:user|client|account|tenant)_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.A)),
    "endpoint": ("endpoint", re.compile(r"(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]+")),
}
KINDS = [*STRONG, *WEAK]
#: What must stand near a weak part of each role: any one of these roles.
COMPLEMENTS = {"secret": ("identifier", "endpoint"), "identifier": ("secret",), "endpoint": ("secret",)}
#: The hexadecimal runs that are long enough, found in one pass.
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
SPAN = "array<struct<kind:string,start:int,end:int>>"


def _strong(text: str) -> Iterator[tuple[int, int, str, str]]:
    for kind, (role, pattern) in STRONG.items():
        if kind == "access" and "AKIA" not in text:
            continue
        for found in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(found[found.lastindex or 0]) >= LEAST[kind]:
                yield found.start(), found.end(), kind, role


def _weak(text: str) -> Iterator[tuple[int, int, str, str]]:
    for kind, (role, pattern) in WEAK.items():
        if kind == "endpoint" and "://" not in text:
            continue
        for found in pattern.finditer(text):
            yield found.start(), found.end(), kind, role


class _Places:
    """Parts by place: whether one begins at or before one point and ends at or after another."""

    def __init__(self, parts: list[tuple[int, int, str, str]]):
        self.starts, self.furthest, furthest = [], [], 0
        for start, end, *_ in sorted(parts):
            furthest = max(furthest, end)
            self.starts.append(start)
            self.furthest.append(furthest)

    def any(self, begins_by: int, ends_from: int) -> bool:
        upto = bisect_left(self.starts, begins_by + 1)
        return upto > 0 and self.furthest[upto - 1] >= ends_from


def credential_spans(text: str | None, scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every reported span, by start and then kind."""
    strong = list(_strong(text or ""))
    weak = list(_weak(text or ""))
    if weak:
        known = _Places(strong)
        weak = [part for part in weak if not known.any(part[0], part[1])]  # inside a strong one: nothing new
        by_role = {role: _Places([part for part in (*strong, *weak) if part[3] == role]) for role in COMPLEMENTS}
        weak = [
            (start, end, kind, role)
            for start, end, kind, role in weak
            if any(by_role[other].any(end + scope, start - scope) for other in COMPLEMENTS[role])
        ]
    found = sorted((start, KINDS.index(kind), end) for start, end, kind, _ in (*strong, *weak))
    return [(KINDS[kind], start, end) for start, kind, end in found]


def secret_spans(text: Column) -> Column:
    """All reported spans of a text, as an array of (kind, start, end)."""
    return text_function(lambda whole: [dict(zip(("kind", "start", "end"), span)) for span in credential_spans(whole)], SPAN)(text)


def masked(text: str, mask: str = "[secret]") -> str:
    """The text with a mark in place of each stretch of reported spans."""
    parts, done = [], 0
    for _, start, end in credential_spans(text):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_secrets(text: Column) -> Column:
    """The text with every reported span masked; null stays null."""
    return F.when(text.isNotNull(), text_function(masked, "string")(text))


def _listed(spans: str) -> Column:
    one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.concat_ws(",", one)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the secrets in its whole text: counts of those that stand alone, and all spans."""
    spans = read_table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    alone = spans.withColumn("alone", F.filter("spans", lambda s: s["kind"].isin(*STRONG)))
    return alone.select(
        "doc_id", *[count(kind) for kind in STRONG],
        F.sha2(_listed("alone").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"),
    )
