"""Finding windows of text that occur more than once in a corpus.

Every window of ``window`` units (bytes or words) has an anchor: the run of
``gram`` units inside it whose hash is smallest.  Equal windows have equal
anchors at equal places, so only windows with a common anchor need comparing.
Neighbouring windows mostly share their anchor; such a stretch is one row here.

1. ``scan`` turns texts into stretches.  Stretches that are equal within one
   batch of documents are settled at once, so a passage that stands in a third
   of all documents reaches the shuffle once per batch only.
2. One shuffle by anchor settles equal stretches of different batches.
3. What is left are stretches that share an anchor and yet differ, mostly at
   the edges of repeated passages.  Their text is cut out and compared exactly,
   window by window, by the method the caller passes in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstar.llm.texts import blocks, mixed, powers, prefix_sums, run_hash, text_buffer

Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Windows of a group in the order of their text: True where a window counts as repeated.
Matcher = Callable[[np.ndarray], np.ndarray]

SEGMENT = 1 << 22       # units scanned at once; longer documents overlap by a window
LARGE_GROUP = 1 << 14   # stretches of one anchor beyond which windows are dealt out by their own text
ROWS_BYTES = 48 << 20   # windows compared at once

STRETCHES = "doc_id long, at long, windows int, key long, context long"
PIECES = "doc_id long, at long, windows int, key long, piece binary"
SPANS = "doc_id long, at long, until long"


def _stretches(units: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Document, first window, number of windows, anchor hash and content hash of each stretch."""
    count = len(units) - window + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    sums = prefix_sums(units)
    grams = mixed((sums[gram:] - sums[:-gram]) * powers(len(units) - gram + 1)[1])
    places = np.uint64((1 << 24) - 1)
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    width, size = window - gram + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    starts = np.flatnonzero(offsets[1:][document] >= np.arange(window, window + count))
    anchors = (least[starts] & places).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    at, windows = starts[first], np.diff(np.append(first, len(starts)))
    context = run_hash(sums, at, at + windows + window - 1)
    context = mixed(context + (anchors[first] - at).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + windows.astype(np.uint64))
    return document[at], at, windows, grams[anchors[first]], context


def _all_stretches(ids: np.ndarray, texts: pa.Array, units: Units, window: int, gram: int) -> tuple[np.ndarray, ...]:
    found = []
    for row, data, offsets in blocks(texts):
        codes, places = units(data, offsets)
        if len(codes) <= SEGMENT:
            document, at, *rest = _stretches(codes, places, window, gram)
            found.append((ids[row + document], at - places[document], *rest))
            continue
        for document in range(len(places) - 1):
            own = codes[places[document]:places[document + 1]]
            for start in range(0, max(len(own) - window + 1, 0), SEGMENT):
                part = own[start:start + SEGMENT + window - 1]
                _, at, *rest = _stretches(part, np.array([0, len(part)]), window, gram)
                found.append((np.full(len(at), ids[row + document]), at + start, *rest))
    if not found:
        return _stretches(np.zeros(0, np.uint64), np.zeros(1, np.int64), window, gram)
    return tuple(np.concatenate(x) for x in zip(*found))


def _groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by the columns, last first as in lexsort; where a new value of the last begins; group sizes."""
    order = np.lexsort(columns)
    last = columns[-1][order]
    new = np.ones(len(order), bool)
    new[1:] = last[1:] != last[:-1]
    return order, new, np.diff(np.append(np.flatnonzero(new), len(order)))


def merged(doc: np.ndarray, at: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans with those that touch or overlap within a document made one."""
    if not len(doc):
        return doc, at, until
    order = np.lexsort((at, doc))
    doc, at, until = doc[order], at[order], until[order]
    new_doc = np.append(True, doc[1:] != doc[:-1])
    lift = np.cumsum(new_doc) * (int(until.max()) + 1)
    reach = np.maximum.accumulate(until + lift)
    new = np.append(True, (at + lift)[1:] > reach[:-1])
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1
    return doc[new], at[new], (reach - lift)[last]


def _batch(schema: str, *columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, kinds[kind])
                                       for x, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def scan(units: Units, window: int, gram: int, keep_first: bool):
    """Batches of (doc_id, text) into open stretches and, with a null key, settled spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, at, windows, key, context = _all_stretches(
                batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("text"), units, window, gram)
            order, new, sizes = _groups(at, doc, key ^ (context << np.uint64(1)))
            doc, at, windows, key, context = (x[order] for x in (doc, at, windows, key, context))
            settled = ~new if keep_first else np.repeat(sizes > 1, sizes)
            spans = merged(doc[settled], at[settled], (at + windows + window - 1)[settled])
            yield _batch(STRETCHES, spans[0], spans[1], spans[2] - spans[1],
                         pa.nulls(len(spans[0]), pa.int64()), pa.nulls(len(spans[0]), pa.int64()))
            yield _batch(STRETCHES, doc[new], at[new], windows[new], key[new].view(np.int64),
                         context[new].view(np.int64))
    return run


def cut(units: Units, code: type, window: int, keep_first: bool, large_group: int):
    """Batches of (doc_id, text, stretches) into pieces of text to compare.

    A stretch whose anchor is very frequent becomes single windows, dealt out
    by their own content and made distinct within the batch.
    """
    wide = np.dtype(code).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            stretches = batch.column("stretches")
            bounds = stretches.offsets.to_numpy().astype(np.int64)
            at, windows, key, peers = (x.to_numpy(zero_copy_only=False) for x in stretches.values.flatten())
            for row, data, offsets in blocks(batch.column("text")):
                codes, places = units(data, offsets)
                low, high = bounds[row], bounds[row + len(offsets) - 1]
                document = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds[row:row + len(offsets)]))
                doc, here = ids[row + document], slice(low, high)
                start, size = at[here] + places[document], windows[here].astype(np.int64)
                large = peers[here] > large_group
                raw = (codes if wide == 8 else data).tobytes()
                small = np.flatnonzero(~large)
                pieces = [raw[wide * a:wide * (a + n + window - 1)] for a, n in zip(start[small].tolist(), size[small].tolist())]
                yield _batch(PIECES, doc[small], at[here][small], windows[here][small], key[here][small],
                             pa.array(pieces, pa.binary()))
                if large.any():
                    yield from single(codes, raw, doc[large], at[here][large], start[large], size[large])

    def single(codes, raw, doc, at, start, size) -> Iterator[pa.RecordBatch]:
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        doc, at, start = (np.repeat(x, size) for x in (doc, at, start))
        at, start = at + step, start + step
        content = run_hash(prefix_sums(codes), start, start + window)
        order, new, sizes = _groups(at, doc, content)
        doc, at, start, content = (x[order] for x in (doc, at, start, content))
        settled = ~new if keep_first else np.repeat(sizes > 1, sizes)
        yield _batch(PIECES, doc[settled], at[settled], np.ones(settled.sum(), np.int32),
                     pa.nulls(int(settled.sum()), pa.int64()), pa.nulls(int(settled.sum()), pa.binary()))
        pieces = [raw[wide * a:wide * (a + window)] for a in start[new].tolist()]
        yield _batch(PIECES, doc[new], at[new], np.ones(new.sum(), np.int32), content[new].view(np.int64),
                     pa.array(pieces, pa.binary()))
    return run


def compare(code: type, window: int, match: Matcher):
    """Batches of pieces in the order of their keys into spans that ``match`` finds repeated."""
    wide = np.dtype(code).itemsize

    def spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, at, size = (batch.column(x).to_numpy() for x in ("doc_id", "at", "windows"))
        size = size.astype(np.int64)
        data, offsets = text_buffer(batch.column("piece"))
        step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        start = np.repeat(offsets[:-1], size) + wide * step
        doc, at = np.repeat(doc, size), np.repeat(at, size) + step
        order = np.lexsort((at, doc))
        rows = np.lib.stride_tricks.sliding_window_view(data, wide * window)[start[order]]
        hit = match(rows)
        doc, at = doc[order][hit], at[order][hit]
        return _batch(SPANS, *merged(doc, at, at + window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if kept is None else [kept, batch]).combine_chunks()
            kept = table.to_batches()[0] if len(table) else None
            if kept is None:
                continue
            keys = kept.column("key").to_numpy()
            ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
            weight = np.append(0, np.cumsum(kept.column("windows").to_numpy().astype(np.int64) * wide * window))
            first = 0
            for before, end in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
                if weight[end] - weight[first] > ROWS_BYTES and before > first:
                    yield spans(kept.slice(first, before - first))
                    first = before
            last = int(ends[-2]) if len(ends) > 1 else 0
            if last > first:
                yield spans(kept.slice(first, last - first))
            kept = kept.slice(last)
        if kept is not None and len(kept):
            yield spans(kept)
    return run


def repeated_spans(docs: DataFrame, units: Units, code: type, window: int, gram: int,
                   keep_first: bool, match: Matcher, large_group: int = LARGE_GROUP) -> DataFrame:
    """Spans (``doc_id``, ``at``, ``until``, in units) covered by repeated windows.

    With ``keep_first`` the earliest place of a window (smallest ``doc_id``, then
    position) does not count as repeated.  ``docs`` has ``doc_id`` and ``text``.
    """
    found = docs.mapInArrow(scan(units, window, gram, keep_first), STRETCHES)
    settled = found.where("key is null").selectExpr("doc_id", "at", "at + windows as until")
    anchor, same = Window.partitionBy("key"), Window.partitionBy("key", "context")
    shared = (found.where("key is not null").withColumn("peers", F.count("*").over(anchor)).where("peers > 1")
              .withColumn("place", F.row_number().over(same.orderBy("doc_id", "at")))
              .withColumn("copies", F.count("*").over(same)))
    equal = shared.where("place > 1" if keep_first else "copies > 1").selectExpr(
        "doc_id", "at", f"at + windows + {window - 1} as until")
    differing = (shared.where("place = 1 and peers > copies")
                 .groupBy("doc_id").agg(F.collect_list(F.struct(
                     "at", "windows", "key", "peers")).alias("stretches")))
    pieces = docs.join(differing, "doc_id").select("doc_id", "text", "stretches").mapInArrow(
        cut(units, code, window, keep_first, large_group), PIECES)
    compared = (pieces.where("key is not null").repartition("key").sortWithinPartitions("key")
                .mapInArrow(compare(code, window, match), SPANS))
    single = pieces.where("key is null").selectExpr("doc_id", "at", f"at + {window} as until")
    return settled.unionByName(equal).unionByName(compared).unionByName(single)
