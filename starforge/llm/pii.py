"""Personal data in texts, found by weak supervision.

Strict patterns give the base spans, which always stay. Where a pattern ran over the end of
one item into the next and failed its check, the well-formed items inside are candidates. So
is whatever might be a phone number without country code or a mail address in words ("ann
[at] example [dot] com"), most of which are dates, amounts and other numbers. Every base span
and candidate gets votes from simple labelers: its form, a gazetteer, its context, its check
digits and the strict patterns. Expectation-maximisation estimates from all votes how
reliable each labeler is, and so how likely each pattern of votes is personal data. Those
estimates train a final classifier on the span and its surroundings, which decides the
candidates.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import Row

from starforge.session import new_job_dir

KINDS = ("email", "ip", "card", "phone")
LABELERS = 5
MAX_TRAINED = 20_000
LOG_FEATURES = 12
NO, YES, ABSTAIN = 0, 1, 2

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The test after the first digit keeps a long run of digits from being tried at each of them.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_INNER = {
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])"),
    "phone": re.compile(r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])"),
}
_FORM = {
    "email": re.compile(r"[A-Za-z0-9][\w.%+-]*@[\w.-]+\.[A-Za-z]{2,}"),
    "ip": re.compile(r"(?:0|[1-9][0-9]{0,2})(?:\.(?:0|[1-9][0-9]{0,2})){3}"),
} | {kind: _INNER[kind] for kind in ("card", "phone")}
# Wide patterns: groups of digits with single separators, and mail addresses in words.
_NUMBER = re.compile(r"[(0-9](?<![\w.,:+/$-].)(?<![0-9]\x20.)[0-9]{1,12}+\)?(?:[\x20./-]{1,2}[0-9]{2,8}+){0,4}(?![\w/:%]|[.,\x20-][0-9])")
_AT, _DOT = r"(?:\x20?[\[(]at[\])]\x20?)", r"(?:\x20?[\[(]dot[\])]\x20?|\x20dot\x20)"
_SPELLED = re.compile(
    rf"(?i)[a-z0-9](?<![a-z0-9._%+-].)[a-z0-9._%+-]{{0,63}}+(?:{_AT}[a-z0-9-]{{1,63}}+(?:(?:\.|{_DOT})[a-z0-9-]{{1,63}}+)+"
    rf"|\x20at\x20[a-z0-9-]{{1,63}}+(?:{_DOT}[a-z0-9-]{{1,63}}+)+)"
)
_WIDE_FORM = {
    "email": re.compile(r"(?i)[a-z].*[a-z]{2,}"),
    "phone": re.compile(r"(?!(?:19|20)[0-9]{2}[./-])(?:\([0-9]{2,5}\)|[0-9]{3,5})[\x20./-]{1,2}[0-9]{3,4}[\x20.-]?[0-9]{2,4}(?:[\x20.-]?[0-9]{2,4})?"),
}
# Area codes in brackets, with a leading 0, or of three digits that start with 2 to 9; 978 and 979 begin book numbers.
_AREA = re.compile(r"\(|0[1-9]|(?!97[89])[2-9][0-9]{2}[^0-9]")
# Common endings of mail domains, country calling codes, first digits of card issuers, and
# the first parts of addresses that name no single machine on the internet.
_DOMAINS = frozenset("com org net edu gov io info de fr es it uk nl eu ch at".split())
_CALLING = re.compile(r"\+(?:1|7|2[07]|3[0-4]|36|39|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])")
_ISSUERS = "3456"
_RESERVED = re.compile(r"(?:0|10|127|255)\.|192\.168\.|169\.254\.|2(?:2[4-9]|3[0-9])\.")
_CUE = re.compile(r"(?i)mail|phone|tel|call|fax|mobile|contact|address|host|login|card|visa|pay|kontakt|courriel|correo")
_OTHER_CUE = re.compile(r"(?i)order|invoice|date|version|release|licen[sc]e|isbn|page|figure|section|chapter")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


_CHECKS: dict[str, Callable[[str], bool]] = {
    "email": lambda found: True,
    "ip": lambda found: all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split(".")),
    "card": lambda found: 14 <= len(d := _digits(found)) <= 19 and _luhn(d),
    "phone": lambda found: 10 <= len(_digits(found)) <= 15,
}


def _emails(text: str) -> Iterator[re.Match[str]]:
    """Matches of the mail pattern, tried only where there is an @."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            yield found
            end = found.end()
        at = text.find("@", max(end, at + 1))


def find_spans(text: str) -> list[Span]:
    """Base spans and further candidates, by start and then kind."""
    spans = [Span("email", *m.span(), True) for m in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for m in pattern.finditer(text):
            if kind == "card" and m.end() - m.start() < 14:
                continue
            if _CHECKS[kind](m[0]):
                spans.append(Span(kind, *m.span(), True))
            else:
                spans += [Span(kind, *x.span(), False) for x in _INNER[kind].finditer(text, *m.span())]
    spans.sort(key=lambda s: (s.start, KINDS.index(s.kind), s.end))
    return sorted(spans + _wide_spans(text, spans), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def _wide_spans(text: str, strict: list[Span]) -> list[Span]:
    """What the wide patterns find outside of the ``strict`` spans, which are sorted by start."""
    starts, ends = [s.start for s in strict], list(accumulate((s.end for s in strict), max))
    found = [Span("phone", *m.span(), False) for m in _NUMBER.finditer(text) if 7 <= len(_digits(m[0])) <= 15]
    if "at" in text.lower():
        found += [Span("email", *m.span(), False) for m in _SPELLED.finditer(text)]
    before = [bisect_left(starts, s.end) for s in found]
    return [s for s, k in zip(found, before, strict=True) if k == 0 or ends[k - 1] <= s.start]


def votes(text: str, span: Span) -> list[int]:
    """What each labeler says about a span: its form, the gazetteer, the context, its digits, the strict patterns."""
    found = text[span.start : span.end]
    wide = "@" not in found if span.kind == "email" else span.kind == "phone" and found[0] != "+"
    domestic = wide and span.kind == "phone"
    known = bool(_AREA.match(found)) if domestic else {
        "email": lambda: re.split(r"[^A-Za-z0-9]", found)[-1].lower() in _DOMAINS,
        "ip": lambda: not _RESERVED.match(found),
        "card": lambda: found[0] in _ISSUERS,
        "phone": lambda: bool(_CALLING.match(found)),
    }[span.kind]()
    before, after = text[max(0, span.start - 24) : span.start], text[span.end : span.end + 1]
    if before[-1:].isalnum() or after.isalnum() or _OTHER_CUE.search(before):
        context = NO
    else:
        context = YES if _CUE.search(before) else ABSTAIN
    checked = ABSTAIN if span.kind == "email" else int(len(_digits(found)) <= 11 if domestic else _CHECKS[span.kind](found))
    form = (_WIDE_FORM if wide else _FORM)[span.kind]
    return [int(bool(form.fullmatch(found))), int(known), context, checked, YES if span.base else NO if wide else ABSTAIN]


def span_features(text: str, span: Span, voted: list[int]) -> list[int]:
    """Hashed features: kind, votes, shape, and the words to either side."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: str(len(m[0])), text[span.start : span.end]))[:60]
    before = text[max(0, span.start - 40) : span.start].split()[-1:]
    after = text[span.end : span.end + 40].split()[:1]
    named = [f"vote {k} {v}" for k, v in enumerate(voted)] + [f"shape {shape}", f"before {before}", f"after {after}"]
    return [_bucket(f"{span.kind} {name}") for name in ("", *named)]


def _bucket(name: str) -> int:
    value = 0
    for byte in name.lower().encode():
        value = (value * 1_000_003 + byte + 1) & 0xFFFFFFFF
    return (value ^ value >> 15) & ((1 << LOG_FEATURES) - 1)


_SPANS = "array<struct<kind:string,start:int,end:int,base:boolean,votes:string,features:array<int>>>"


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]
        + [("votes", pa.string()), ("features", pa.list_(pa.int32()))]
    )
    for batch in batches:
        found = []
        for value in batch.column("text"):
            text = value.as_py() or ""
            rows = []
            for span in find_spans(text):
                voted = votes(text, span)
                rows.append(span._asdict() | {"votes": "".join(map(str, voted)), "features": span_features(text, span, voted)})
            found.append(rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "spans"])


def label_model(patterns: list[Row], steps: int = 50) -> dict[tuple[str, str], float]:
    """How likely each kind and pattern of votes is personal data, from counts (kind, votes, n).

    Estimates by turns the truth of each pattern and, for each labeler, how often it is right on
    true and on false spans. Small prior counts say that a labeler is right more often than not.
    """
    said = np.array([[int(v) for v in r.votes] for r in patterns]).reshape(-1, LABELERS)
    count = np.array([r.n for r in patterns], float)
    group = np.array([KINDS.index(r.kind) for r in patterns], int)
    truth = (said == YES).sum(1) / np.maximum((said != ABSTAIN).sum(1), 1)
    for _ in range(steps):
        odds = np.zeros(len(count))
        for sign, weight in ((1, truth * count), (-1, (1 - truth) * count)):
            share = (np.bincount(group, weight, len(KINDS)) + 1) / (np.bincount(group, count, len(KINDS)) + 2)
            odds += sign * np.log(share[group])
            for k in range(LABELERS):
                right = YES if sign > 0 else NO
                hits, all_said = weight[said[:, k] == right].sum() + 4, weight[said[:, k] != ABSTAIN].sum() + 5
                rate = hits / all_said
                odds += sign * np.where(said[:, k] == ABSTAIN, 0, np.log(np.where(said[:, k] == right, rate, 1 - rate)))
        truth = 1 / (1 + np.exp(-odds))
    return {(r.kind, r.votes): float(p) for r, p in zip(patterns, truth, strict=True)}


def _train(features: np.ndarray, truth: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression on soft labels."""
    weights = np.zeros(1 << LOG_FEATURES)
    for _ in range(steps):
        miss = 1 / (1 + np.exp(-weights[features].sum(1))) - truth
        slope = np.bincount(features.ravel(), np.repeat(miss, features.shape[1]), len(weights))
        weights -= 0.5 * (slope / max(1, len(truth)) + 1e-4 * weights)
    return weights


def find_personal_data(docs: DataFrame, max_trained: int = MAX_TRAINED) -> DataFrame:
    """doc_id and spans (kind, start, end, base) of each row of ``docs`` (doc_id, text).

    Positions count code points; the end is exclusive. Spans are sorted by start and kind. The
    labelers' reliabilities come from all spans. The classifier is trained on at most
    ``max_trained`` of them, picked by a hash. Null and empty texts have no spans.
    """
    spark = docs.sparkSession
    folder = new_job_dir(spark, "pii")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _candidates, f"doc_id long, spans {_SPANS}"
    ).write.parquet(f"{folder}/candidates")
    rows = spark.read.parquet(f"{folder}/candidates")
    spans = rows.select("doc_id", F.explode("spans").alias("s")).select("doc_id", "s.*")
    likely = label_model(spans.groupBy("kind", "votes").agg(F.count("*").alias("n")).orderBy("kind", "votes").collect())
    picked = (
        spans.orderBy(F.xxhash64("doc_id", "start", "kind"), "doc_id", "start", "kind")
        .select("kind", "votes", "features")
        .limit(max_trained)
        .collect()
    )
    size = len(picked[0].features) if picked else 1
    weights = _train(
        np.array([r.features for r in picked], int).reshape(-1, size), np.array([likely[r.kind, r.votes] for r in picked])
    )
    scores = spark.sparkContext.broadcast(weights)

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        for batch in batches:
            kept = [
                [s for s in own or [] if s["base"] or scores.value[s["features"]].sum() > 0] for own in batch.column("spans").to_pylist()
            ]
            kept = [[{k: s[k] for k in ("kind", "start", "end", "base")} for s in own] for own in kept]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.list_(kind))], ["doc_id", "spans"])

    return rows.mapInArrow(decided, "doc_id long, spans array<struct<kind:string,start:int,end:int,base:boolean>>")
