"""Token sequences written in training order as fixed-stride binary shards.

Documents are encoded, joined by an end token and cut into sequences of one length. A
keyed Feistel permutation gives every sequence its slot in the training order without a
sort: it maps the numbers below a power of four onto themselves, and values beyond the
number of sequences are mapped again until they fall inside. Each shard holds a range of
slots, so a reader that stopped at any slot seeks there and reads on.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.words import mix

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# The splitter can't take back a step in a very long run of white space. Before a word, where it has
# to leave the last character to the word, the text is therefore cut there first.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LONG_GAP = re.compile(f"(?<![{_WHITE}])[{_WHITE}]{{10000,}}+(?=.)", re.DOTALL)
ROUNDS = 6


class Layout(NamedTuple):
    """How sequences are cut, ordered and stored. Tokens are little-endian uint16."""

    ranks_file: str
    end_token: int = 50256
    length: int = 2048
    per_shard: int = 8192
    key: int = 0

    @property
    def stride(self) -> int:
        return 2 * self.length


@lru_cache(maxsize=2)
def encoder(ranks_file: str) -> tiktoken.Encoding:
    """A byte-level BPE encoding from a file of base64 tokens and ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("shards", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text of any length and any content, without special tokens."""
    tokens, start = [], 0
    for gap in _LONG_GAP.finditer(text):
        tokens += encoding.encode_ordinary(text[start : gap.end() - 1])
        start = gap.end() - 1
    return tokens + encoding.encode_ordinary(text[start:])


def slots(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """A keyed permutation of the numbers 0 to ``total`` - 1, evaluated at ``index``."""
    half = np.uint64(max(1, (max(1, total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)) * np.uint64(ROUNDS))
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def write_shards(docs: DataFrame, folder: str, layout: Layout) -> DataFrame:
    """Write all texts of ``docs`` (doc_id, text) under ``folder`` and return the index.

    The index has a row per sequence: slot, shard, byte_offset in the shard's file, n_tokens
    (the rest of the sequence is end tokens) and doc_ids (of the documents with tokens in
    it, in order; a null id stays null). Every document ends with an end token, also a null
    or empty one. ``docs`` has to read a stored table: it is scanned once to count tokens
    and once to write them, and both scans must deliver the same partitions. A partition
    that differs stops the job.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sum(len(ids) + 1 for batch in batches for ids in _encoded(batch, layout))
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({"part": [part], "sequences": [-(-tokens // layout.length)]})

    counts = {r.part: r.sequences for r in docs.mapInArrow(counted, "part long, sequences long").collect()}
    first = dict(zip(sorted(counts), np.cumsum([0, *(counts[p] for p in sorted(counts))]).tolist(), strict=False))
    total = sum(counts.values())
    shards = max(1, -(-total // layout.per_shard))

    def sequenced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        number = first[part]
        for tokens, sizes, ids in _packed(batches, layout):
            index = np.arange(number, number + len(sizes))
            number += len(sizes)
            if number > first[part] + counts[part]:
                raise ValueError(f"partition {part} differs between the two scans")
            slot = slots(index, total, layout.key)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(slot),
                    pa.array((slot // layout.per_shard).astype(np.int32)),
                    pa.array(sizes, pa.int32()),
                    pa.array(ids, pa.list_(pa.int64())),
                    pa.array(tokens, pa.binary()),
                ],
                ["slot", "shard", "n_tokens", "doc_ids", "tokens"],
            )
        if number != first[part] + counts[part]:
            raise ValueError(f"partition {part} differs between the two scans")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Place each sequence of one shard in a buffer of the shard's size, then store it."""
        buffer, shard, high, index = bytearray(), None, 0, []
        for batch in batches:
            offsets = batch.column("slot").to_numpy() % layout.per_shard * layout.stride
            for offset, tokens in zip(offsets.tolist(), batch.column("tokens"), strict=True):
                buffer = buffer or bytearray(layout.per_shard * layout.stride)
                buffer[offset : offset + layout.stride] = tokens.as_buffer()
                high = max(high, offset + layout.stride)
            if len(batch):
                shard = batch.column("shard")[0].as_py()
                columns = [*batch.columns[:2], pa.array(offsets), *batch.columns[2:4]]
                index.append(pa.RecordBatch.from_arrays(columns, ["slot", "shard", "byte_offset", "n_tokens", "doc_ids"]))
        if shard is not None:
            _store(folder, shard, memoryview(buffer)[:high])
        yield from index

    sequences = docs.mapInArrow(
        sequenced, "slot long, shard int, n_tokens int, doc_ids array<long>, tokens binary"
    ).repartitionById(shards, "shard")
    sequences.mapInArrow(
        written, "slot long, shard int, byte_offset long, n_tokens int, doc_ids array<long>"
    ).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_sequences(folder: str, layout: Layout, slot: int = 0) -> Iterator[np.ndarray]:
    """The sequences from ``slot`` on, in training order."""
    store, root = pa.fs.FileSystem.from_uri(folder)
    shard, at = divmod(slot, layout.per_shard)
    while store.get_file_info(path := _shard_file(root, shard)).type == pa.fs.FileType.File:
        with store.open_input_file(path) as file:
            file.seek(at * layout.stride)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, "<u2")
        shard, at = shard + 1, 0


def _encoded(batch: pa.RecordBatch, layout: Layout) -> Iterator[list[int]]:
    encoding = encoder(layout.ranks_file)
    for text in batch.column("text"):
        yield encode_text(encoding, text.as_py() or "")


def _packed(
    batches: Iterator[pa.RecordBatch], layout: Layout, limit: int = 256
) -> Iterator[tuple[list[bytes], list[int], list[list[int]]]]:
    """Up to ``limit`` sequences at a time: their tokens, how many are real, and their documents."""
    tokens, sizes, ids = [], [], []
    room, own = np.full(layout.length, layout.end_token, "<u2"), []
    used = 0
    for batch in batches:
        for doc_id, found in zip(batch.column("doc_id").to_pylist(), _encoded(batch, layout), strict=True):
            rest = np.array([*found, layout.end_token], "<u2")
            while len(rest):
                step = min(len(rest), layout.length - used)
                room[used : used + step] = rest[:step]
                rest, used = rest[step:], used + step
                own.append(doc_id)
                if used == layout.length:
                    tokens.append(room.tobytes())
                    sizes.append(used)
                    ids.append(own)
                    room[:], used, own = layout.end_token, 0, []
            if len(tokens) >= limit:
                yield tokens, sizes, ids
                tokens, sizes, ids = [], [], []
    if used:
        tokens.append(room.tobytes())
        sizes.append(used)
        ids.append(own)
    if tokens:
        yield tokens, sizes, ids


def _shard_file(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:06d}.bin"


def _store(folder: str, shard: int, data: memoryview) -> None:
    """Write a shard under a name of this attempt's own, then move it into place."""
    store, root = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    draft = f"{root}/.draft-{shard:06d}-{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(draft) as file:
        file.write(data)
    store.move(draft, _shard_file(root, shard))
