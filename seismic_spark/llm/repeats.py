"""Removing long passages that repeat across a corpus, in words or in bytes.

Both operators share one plan. Windows of a fixed length are grouped into segments around
anchors (see ``anchors``), and segments are compared by hash where they are equal
as a whole. Only where one anchor has segments with different content does the text
itself decide: one copy of each such segment is sent to the anchor's shard, whose index
tells which of its windows also occur elsewhere. Copies of whole documents or pages
therefore cost a few numbers per segment, however many there are.

Rows are told apart by id and text, so different texts may share an id or have none. A null
id counts as the smallest id, and null texts as empty.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismic_spark.llm.anchors import segments
from seismic_spark.llm.arrow_text import SLICE_BYTES, ragged, slices, utf8

Items = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
SHARD_BYTES = 2 << 20
_NO_ID = np.iinfo(np.int64).min


class Shard(NamedTuple):
    """Segments of one shard: their bytes, the n + 1 offsets between them, the number of windows and the document of each."""

    data: np.ndarray
    offsets: np.ndarray
    windows: np.ndarray
    document: np.ndarray


def keyed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, the id as a number that is never null (``_key``), and a hash of id and text (``_row``)."""
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID))
    return documents.select("doc_id", "text", key.alias("_key"), F.xxhash64("doc_id", "text").alias("_row"))


def repeated_ranges(
    documents: DataFrame,
    items: Items,
    length: int,
    run: int,
    find: Callable[[Shard], np.ndarray],
    earlier_only: bool,
) -> DataFrame:
    """``_row`` and ``_ranges``, arrays of (start, end) in items, covered by windows that also occur elsewhere.

    ``items`` gives hashes, text offsets, and first and last bytes of a text's items.
    ``find`` marks the windows of a shard that occur elsewhere in it. With
    ``earlier_only``, only occurrences in documents with a smaller id count.
    """

    def cut(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                values, offsets, _, _ = items(*utf8(part.column("text")))
                found = segments(values, offsets, length, run)
                owner = [part.column(c).take(pa.array(found.text)) for c in ("_row", "_key")]
                yield pa.RecordBatch.from_arrays([*owner, *map(pa.array, found[1:])], names=["_row", "_key", *found._fields[1:]])

    kind = "_row bigint, _key bigint, start bigint, windows bigint, anchor bigint, content bigint"
    rows = documents.select("_row", "_key", "text").mapInArrow(cut, kind)
    rows = rows.select("_row", "_key", F.col("start").cast("int"), F.col("windows").cast("int"), "anchor", "content")
    # Counted before they meet, so that a passage found everywhere is one row per task and not a crowd in one task.
    nameless = F.col("_key") == _NO_ID
    if earlier_only:
        # Texts that share the smallest id each need the index's answer; those without an id do not, so one stands for all.
        firsts = [F.min("_key").alias("_first"), F.min(F.when(nameless, F.col("_row"))).alias("_one")]
        whole: Column = F.col("_key") > F.col("_first")
        speaks: Column = (F.col("_key") == F.col("_first")) & (~nameless | (F.col("_row") == F.col("_one")))
    else:
        firsts = [F.min("_row").alias("_one")]
        whole, speaks = F.col("_copies") > 1, F.col("_row") == F.col("_one")
    same = rows.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("_copies"), *firsts)
    anchor = Window.partitionBy("anchor")
    differ = F.min("content").over(anchor) != F.max("content").over(anchor)
    shared = same.withColumn("_differ", differ).filter("_differ OR _copies > 1")
    rows = rows.join(shared, ["anchor", "content"])
    sent = F.col("_differ") & speaks
    segment = F.struct("start", "windows", "anchor", whole.alias("whole"), sent.alias("sent"))
    per_document = rows.filter(whole | sent).groupBy("_row").agg(F.collect_set(segment).alias("_segments"))

    def send(batches):
        """The text of segments to compare; for segments that repeat as a whole no text but their range."""
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                data, texts = utf8(part.column("text"))
                _, offsets, begin, end = items(data, texts)
                lists = part.column("_segments")
                start, windows, anchors, whole, sent = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
                text = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                first = offsets[text] + start
                fits = first + windows + length - 1 <= offsets[text + 1]  # not so only if two rows' hashes were equal
                for chosen, with_text in ((whole & fits, False), (sent & fits, True)):
                    at = np.flatnonzero(chosen)
                    if not len(at):
                        continue
                    low = begin[first[at]]
                    size = end[first[at] + windows[at] + length - 2] - low if with_text else np.zeros(len(at), np.int64)
                    cuts = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                    content = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(cuts), pa.py_buffer(data[ragged(low, size)])])
                    yield pa.RecordBatch.from_arrays(
                        [
                            *(part.column(c).take(pa.array(text[at])) for c in ("_row", "_key")),
                            *(pa.array(c[at]) for c in (start, windows, anchors)),
                            content,
                        ],
                        names=["_row", "_key", "start", "windows", "anchor", "content"],
                    )

    kind = "_row bigint, _key bigint, start int, windows int, anchor bigint, content binary"
    # All columns go along: the same exchange of the texts then serves the caller's join too.
    dealt = documents.join(per_document, "_row").mapInArrow(send, kind)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(parts, "anchor", F.when(F.length("content") == 0, F.col("_row"))).sortWithinPartitions("anchor")

    def compare(batches):
        held, size, last = [], 0, None
        for batch in batches:
            for part in slices(batch, "content", SHARD_BYTES // 4):
                anchors = part.column("anchor").to_numpy()
                if size >= SHARD_BYTES:
                    border = int(np.searchsorted(anchors, last, "right"))  # an anchor's segments stay together
                    if border < len(part):
                        yield _ranges([*held, part.slice(0, border)], length, find)
                        part, held, size = part.slice(border), [], 0
                held.append(part)
                size += part.column("content").nbytes
                last = anchors[-1]
        if held:
            yield _ranges(held, length, find)

    found = dealt.mapInArrow(compare, "_row bigint, start int, end int")
    return found.groupBy("_row").agg(F.collect_set(F.struct("start", "end")).alias("_ranges"))


def _ranges(parts: list[pa.RecordBatch], length: int, find: Callable[[Shard], np.ndarray]) -> pa.RecordBatch:
    """Ranges covered by the windows that ``find`` marks, and by segments without text."""
    table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    row, key, start, windows = (table.column(c).to_numpy() for c in ("_row", "_key", "start", "windows"))
    data, offsets = utf8(table.column("content"))
    texts = np.diff(offsets) > 0
    out = [(row[~texts], start[~texts], start[~texts] + windows[~texts] + length - 1)]
    if texts.any():
        row, key, start, windows = row[texts], key[texts], start[texts], windows[texts]
        marked = find(Shard(data, np.append(offsets[:-1][texts], offsets[-1]), windows, key))
        owner = np.repeat(np.arange(len(windows)), windows)
        border = np.concatenate([[True], owner[1:] != owner[:-1], [True]])
        before, after = np.concatenate([[False], marked[:-1]]), np.concatenate([marked[1:], [False]])
        low = np.flatnonzero(marked & (~before | border[:-1]))
        high = np.flatnonzero(marked & (~after | border[1:]))
        first = start[owner[low]] - (np.cumsum(windows) - windows)[owner[low]]
        out.append((row[owner[low]], first + low, first + high + length))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0]), pa.array(columns[1].astype(np.int32)), pa.array(columns[2].astype(np.int32))], names=["_row", "start", "end"]
    )


def covered(ranges: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Which items of a slice of texts lie in their texts' ranges."""
    steps = np.zeros(offsets[-1] + 1, np.int64)
    start, end = (c.to_numpy() for c in ranges.flatten().flatten())
    text = np.repeat(np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy())
    np.add.at(steps, np.minimum(offsets[text] + start, offsets[text + 1]), 1)
    np.add.at(steps, np.minimum(offsets[text] + end, offsets[text + 1]), -1)
    return np.cumsum(steps[:-1]) > 0
