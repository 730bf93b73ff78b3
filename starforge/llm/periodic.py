"""Periodic runs of words, found with a dictionary of basic factors.

The dictionary names every stretch of 1, 2, 4, ... words of a text, equal stretches alike: the
name of a stretch combines those of its halves. Where a stretch occurs again within a window
of twice its length, the distance to that next occurrence is a period of the words between.
Neighbouring places with the same distance continue each other, so a whole progression of them
proposes one run together with its bounds. A run of at least four periods shows in full at the
least power of two that isn't below its period, and only distances above half the stretch are
taken at each length, so every run is proposed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.words import BASE, mix, pieces, split_words

MIN_LENGTH = 6
MIN_PERIODS = 4


class Runs(NamedTuple):
    """Runs by their first word, number of words and smallest period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Find the periodic runs of each row of ``docs`` (doc_id, text), and collapse them.

    A run is a stretch of words in which words ``period`` apart are equal. It holds at least
    ``min_length`` words and MIN_PERIODS periods, its period is the smallest one, and no
    neighbouring word continues it. Words are runs without white space, compared exactly. Returns
    doc_id, runs (start, length and period of each, by start and period; words count from 0) and
    collapsed: the words joined by single spaces, without those that some run holds after its first
    period. A null or blank text has no runs and collapses to an empty one. Other columns are
    ignored, and repeated rows are handled one by one.
    """
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in pieces(batch.column("text")):
                words, _ = split_words(data, bounds, "space")
                runs = find_runs(words.hash, words.first, min_length)
                row = np.searchsorted(words.first, runs.start, "right") - 1
                rows = pa.StructArray.from_arrays(
                    [pa.array(runs.start - words.first[row]), pa.array(runs.length), pa.array(runs.period)], fields=list(kind)
                )
                offsets = np.searchsorted(row, np.arange(len(bounds))).astype(np.int32)
                text, ends = joined_words(data, words, kept_words(runs, len(words.hash)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(bounds) - 1),
                        pa.ListArray.from_arrays(pa.array(offsets), rows),
                        pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(ends), pa.py_buffer(text)).cast(pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        found, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )


def find_runs(words: np.ndarray, first: np.ndarray, min_length: int = MIN_LENGTH) -> Runs:
    """The runs among the hashes ``words`` of one or more texts, by start and period.

    ``first`` holds where each text starts, and last the number of words. No run crosses texts.
    """
    count = len(words)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    stop = first[1:][row]
    # Names of the stretches that start at ``at`` and occur more than once; others can't be part of a repeated one.
    names, at = mix(words + row.astype(np.uint64) * np.uint64(BASE)), np.arange(count)
    starts, lengths, periods = [at[:0]], [at[:0]], [at[:0]]
    size = 1
    while len(at):
        order = np.argsort(names, kind="stable")
        again = np.flatnonzero(names[order[1:]] == names[order[:-1]])
        here, gap = at[order[again]], at[order[again + 1]] - at[order[again]]
        taken = (gap <= size) & (2 * gap > size)
        order_taken = np.argsort(here[taken])
        here, gap = here[taken][order_taken], gap[taken][order_taken]
        if len(here):
            new = np.flatnonzero(np.concatenate([[True], (np.diff(here) != 1) | (np.diff(gap) != 0)]))
            last = np.concatenate([new[1:], [len(here)]]) - 1
            starts.append(here[new])
            periods.append(gap[new])
            lengths.append(here[last] - here[new] + gap[new] + size)
        held = np.zeros(count + 1, bool)
        held[at[order[again]]] = held[at[order[again + 1]]] = True
        name = np.zeros(count, np.uint64)
        name[at] = names
        at = np.flatnonzero(held)
        at = at[at + 2 * size <= stop[at]]
        at = at[held[at + size]]
        names = mix(name[at] * np.uint64(BASE) + name[at + size])
        size *= 2
    start, length, period = (np.concatenate(x) for x in (starts, lengths, periods))
    long = np.flatnonzero(length >= np.maximum(min_length, MIN_PERIODS * period))
    long = long[np.lexsort((period[long], start[long]))]
    return Runs(start[long], length[long], period[long])


def kept_words(runs: Runs, count: int) -> np.ndarray:
    """False for each word that some run holds after its first period."""
    depth = np.zeros(count + 1, np.int64)
    np.add.at(depth, runs.start + runs.period, 1)
    np.add.at(depth, runs.start + runs.length, -1)
    return np.cumsum(depth[:-1]) == 0


def joined_words(data: np.ndarray, words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each row's kept words joined by single spaces, and where each row's end."""
    start, end, row = words.start[kept], words.end[kept], words.row[kept]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[start] += 1
    inside[end] -= 1
    taken = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    # A word that another follows in its row is followed by white space, which serves as the space.
    gaps = end[:-1][row[1:] == row[:-1]]
    text = data.copy()
    text[gaps], taken[gaps] = 32, True
    sizes = np.bincount(row, end - start, len(words.first) - 1) + np.maximum(np.bincount(row, minlength=len(words.first) - 1) - 1, 0)
    return text[taken], np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
