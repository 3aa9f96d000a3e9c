"""Linking near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents and n-grams form a sparse incidence matrix, and its product with its
transpose holds all overlaps.  Only few of its cells can reach the similarity:

* The matrix is dealt out in blocks of columns to find the n-grams that stand in one
  text only.  A document with more of them than its size allows can't be similar to
  any other, so it leaves the product.  Most documents do.
* Two similar documents share an n-gram among the first fifth of each one's
  n-grams, rarest first.
* Their sizes differ by a fifth at most.
* The first n-gram that they share leaves room in both for the overlap needed.

The cells left are computed in blocks of pairs.  Copies of a text count once, and
documents that are known to hang together aren't compared with each other again,
so a large group of near copies costs about as many comparisons as it has members.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.llm.components import connected_components
from airstar.llm.texts import blocks, distinct_documents, lower_ascii, prefix_sums, run_hash, word_units
from airstar.session import work_dir
from airstar.sources.tables import read_table

NGRAM = 5
SIMILARITY = 80          # per cent
ROUNDS = 2               # of comparing neighbours, before all pairs that are left
PAIR_BYTES = 16 << 20    # n-grams multiplied at once
BLOCK_NGRAMS = 2 << 20   # about as many stand in a block of columns, and in a part of the documents
NO_OWNER = 65535         # of an n-gram that several documents of a part hold
MARKS = 1 << 26          # bits of the mask that tells scans which documents are wanted
SETS = "doc_id long, n_shingles long, low long, high long"


def ngram_sets(texts: pa.Array, size: int = NGRAM) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, distinct n-gram hashes of the rows in ascending order, and offsets into them."""
    for row, data, offsets in blocks(texts):
        words, bounds = word_units(lower_ascii(data), offsets)
        counts = np.diff(bounds)
        starts = np.arange(max(len(words) - size + 1, 0))
        document = np.repeat(np.arange(len(counts)), counts)
        inside = starts + size <= bounds[1:][document[:len(starts)]]
        starts = starts[inside]
        short = np.flatnonzero((counts > 0) & (counts < size))  # the whole text is one n-gram
        lows = np.concatenate([starts, bounds[short]])
        highs = np.concatenate([starts + size, bounds[short + 1]])
        keys = run_hash(prefix_sums(words), lows, highs)
        owner = np.concatenate([document[starts], short])
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])) if len(keys) else np.zeros(0, bool)
        yield row, keys[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size of each set of n-grams and a digest of it."""
    for batch in batches:
        columns: list[list] = [[], [], []]
        for _, keys, offsets in ngram_sets(batch.column("text")):
            total = np.append(np.uint64(0), np.cumsum(keys))
            crossed = np.append(np.uint64(0), np.cumsum(keys * (keys >> np.uint64(17) | np.uint64(1))))
            for column, values in zip(columns, (np.diff(offsets), *(x[offsets[1:]] - x[offsets[:-1]] for x in (total, crossed)))):
                column.append(values.view(np.int64))
        joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in columns]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, joined)], [x.split()[0] for x in SETS.split(", ")])


def spare(sizes: np.ndarray, similarity: int) -> np.ndarray:
    """How many n-grams of a document a similar one may lack."""
    return sizes - -(-similarity * sizes // 100)


def _marks(doc_ids: np.ndarray) -> np.ndarray:
    return (doc_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(MARKS)


def _wanted(mask: bytes, batch: pa.RecordBatch) -> pa.RecordBatch:
    """The documents that the mask marks, and the few that share a mark with one."""
    bits, marks = np.frombuffer(zlib.decompress(mask), np.uint8), _marks(batch.column("doc_id").to_numpy())
    return batch.filter(pa.array(bits[marks >> np.uint64(3)] >> (marks & np.uint64(7)).astype(np.uint8) & 1 == 1))


def _wanted_sets(mask: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All n-grams of the documents that the mask marks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _wanted(mask, batch)
            sets = [keys[a:b].tobytes() for _, keys, offsets in ngram_sets(batch.column("text"))
                    for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "ngrams"])
    return run


def marked(docs: DataFrame) -> bytes:
    """A compressed bit mask of fixed size that marks every ``doc_id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(MARKS // 8, np.uint8)
        for batch in batches:
            marks = _marks(batch.column("doc_id").to_numpy())
            np.bitwise_or.at(bits, marks >> np.uint64(3), np.uint8(1) << (marks & np.uint64(7)).astype(np.uint8))
        yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(bits.tobytes(), 1)])], ["bits"])

    mask = np.zeros(MARKS // 8, np.uint8)
    for row in docs.select("doc_id").mapInArrow(run, "bits binary").toLocalIterator():
        mask |= np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
    return zlib.compress(mask.tobytes(), 1)


PARTS = "block long, part long, ngrams binary, owners binary"


def _part(keys: np.ndarray, owners: np.ndarray, docs: np.ndarray, spares: np.ndarray, width: int) -> pa.RecordBatch:
    """The incidence matrix of some documents, a row for each block of columns, and a row that names the documents.

    Half of an n-gram's hash chooses the block and the other half stands for it there.
    One that several of the documents hold is sent once, without an owner.
    """
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    several = np.diff(np.append(first, len(keys))) > 1
    keys, owners = keys[first], np.where(several, NO_OWNER, owners[first]).astype(np.uint16)
    column = (keys >> np.uint64(32)).astype(np.int64) % width
    order = np.argsort(column << 16 | owners)
    column, low, owners = column[order], keys[order].astype(np.uint32), owners[order]
    used, starts = np.unique(column, return_index=True)
    ends = np.append(starts[1:], len(column))
    part = int.from_bytes(hashlib.blake2b(docs.tobytes(), digest_size=8).digest(), "little", signed=True)
    return pa.RecordBatch.from_arrays([
        pa.array(np.append(used, -1 - part % width)), pa.array(np.full(len(used) + 1, part)),
        pa.array([low[a:b].tobytes() for a, b in zip(starts, ends)] + [docs.tobytes()], pa.binary()),
        pa.array([owners[a:b].tobytes() for a, b in zip(starts, ends)] + [spares.tobytes()], pa.binary())],
        [x.split()[0] for x in PARTS.split(", ")])


def _column_blocks(mask: bytes, width: int, similarity: int, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The incidence matrix of the marked documents, cut into parts of them and ``width`` blocks of columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            batch = _wanted(mask, batch)
            docs = batch.column("doc_id").to_numpy()
            for row, keys, offsets in ngram_sets(batch.column("text")):
                for low in range(0, len(offsets) - 1, NO_OWNER):
                    cut = offsets[low:low + NO_OWNER + 1]
                    if held and (sum(len(x[0]) for x in held) + cut[-1] - cut[0] > limit
                                 or sum(len(x[1]) for x in held) + len(cut) - 1 > NO_OWNER):
                        yield joined(held)
                        held = []
                    held.append((keys[cut[0]:cut[-1]], np.diff(cut), docs[row + low:row + low + len(cut) - 1]))
        if held:
            yield joined(held)

    def joined(held: list[tuple]) -> pa.RecordBatch:
        keys, sizes, docs = (np.concatenate(x) for x in zip(*held))
        return _part(keys, np.repeat(np.arange(len(sizes)), sizes), docs, spare(sizes, similarity), width)
    return run


def _lone_ngrams(block: pa.Table) -> pa.Table:
    """For each part the owners of n-grams that no other document holds; rows that name documents stay as they are."""
    if block.column("block")[0].as_py() < 0:
        return block
    ngrams, owners = (block.column(x).to_pylist() for x in ("ngrams", "owners"))
    ends = np.cumsum([len(x) // 2 for x in owners])
    keys, owner = np.frombuffer(b"".join(ngrams), np.uint32), np.frombuffer(b"".join(owners), np.uint16)
    order = np.argsort(keys)
    turns = np.append(True, keys[order][1:] != keys[order][:-1])
    lone = np.zeros(len(keys), bool)
    lone[order] = turns & np.append(turns[1:], True)
    lone &= owner != NO_OWNER
    found = [owner[a:b][lone[a:b]].tobytes() for a, b in zip(np.append(0, ends), ends)]
    return pa.table([block.column("block"), block.column("part"), pa.nulls(len(found), pa.binary()), pa.array(found, pa.binary())],
                    block.column_names)


def _unlike_others(part: pa.Table) -> pa.Table:
    """Documents with more n-grams of their own than a similar one may lack."""
    docs, spares, lone = np.zeros(0, np.int64), np.zeros(0, np.int64), []
    for block, ngrams, owners in zip(*(part.column(x).to_pylist() for x in ("block", "ngrams", "owners"))):
        if block < 0:
            docs, spares = np.frombuffer(ngrams, np.int64), np.frombuffer(owners, np.int64)
        else:
            lone.append(owners)
    counts = np.bincount(np.frombuffer(b"".join(lone), np.uint16), minlength=len(docs))[:len(docs)]
    return pa.table([pa.array(docs[counts > spares])], ["doc_id"])


def _incidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each n-gram of each document."""
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            sets = part.column("ngrams").to_pylist()
            sizes = np.array([len(x) // 8 for x in sets])
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(sets), np.int64)), *(
                pa.array(np.repeat(x, sizes)) for x in (part.column("doc_id").to_numpy(), sizes))], ["key", "doc_id", "size"])


def overlaps(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Number of common n-grams of each pair: the wanted cells of the matrix product."""
    pairs = np.arange(len(left))
    keys = np.concatenate([np.frombuffer(b"".join(x), np.uint64) for x in (left, right)])
    owner = np.concatenate([np.repeat(pairs, [len(x) // 8 for x in side]) for side in (left, right)])
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    return np.bincount(owner[1:][(keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1])], minlength=len(left))


def _linked(similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = max(1, PAIR_BYTES * batch.num_rows // max(batch.nbytes, 1))
            for low in range(0, batch.num_rows, width):
                part = batch.slice(low, width)
                left, right = (part.column(x).to_pylist() for x in ("left", "right"))
                common = overlaps(left, right)
                union = np.array([(len(a) + len(b)) // 8 for a, b in zip(left, right)]) - common
                near = pa.array(100 * common >= similarity * union)
                yield part.select(["a", "b"]).filter(near)
    return run


def joined_components(known: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components of the links together with those known already."""
    if known is not None:
        if links.isEmpty():
            return known
        links = links.unionByName(known.where("node != component").toDF("a", "b"))
    return connected_components(links).checkpoint()


def link_near_duplicates(docs: DataFrame, folder: str, similarity: int = SIMILARITY,
                         block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """Each document with its number of distinct n-grams and the least ``doc_id`` it hangs together with.

    Two documents link if the Jaccard similarity of their sets of lower-case
    five-word runs is at least ``similarity`` per cent; shorter texts are one run.
    ``component_id`` is the smallest ``doc_id`` reachable by links.

    Texts that are null or without words link with nothing.  Rows without a
    ``doc_id`` are left out; rows with the same one count as one (see
    ``distinct_documents``); an empty table gives an empty one.  Columns other than
    ``doc_id`` and ``text`` are ignored.  Tables in between are kept below ``folder``.
    """
    spark, docs = docs.sparkSession, distinct_documents(docs)

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sets = stored(docs.mapInArrow(_sets, SETS), "sets")
    # Equal sets: the first document stands for all.
    same = ["n_shingles", "low", "high"]
    groups = stored(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id")), "groups")

    ngrams = groups.agg(F.sum("n_shingles")).first()[0] or 0
    width = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ngrams // block_ngrams)
    unlike = (docs.mapInArrow(_column_blocks(marked(groups), width, similarity, block_ngrams), PARTS)
              .groupBy("block").applyInArrow(_lone_ngrams, PARTS)
              .groupBy("part").applyInArrow(_unlike_others, "doc_id long"))
    kept = stored(groups.select("doc_id").join(unlike, "doc_id", "left_anti"), "kept")
    full = stored(docs.mapInArrow(_wanted_sets(marked(kept)), "doc_id long, ngrams binary").join(kept, "doc_id", "left_semi"), "full")

    # The first n-grams of each document, rarest first: a similar one has one of them among its own first ones.
    by_key, by_doc = Window.partitionBy("key"), Window.partitionBy("doc_id")
    shared = stored(full.mapInArrow(_incidence, "key long, doc_id long, size long")
                    .withColumn("documents", F.count("*").over(by_key)).where("documents > 1")
                    .withColumn("room", F.count("*").over(by_doc) - F.row_number().over(by_doc.orderBy("documents", "key")) + 1)
                    .where(100 * F.col("room") >= similarity * F.col("size")).select("key", "doc_id", "size", "room"), "shared")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        left, right = (full.select(F.col("doc_id").alias(x), F.col("ngrams").alias(side)) for x, side in (("a", "left"), ("b", "right")))
        return stored(pairs.join(left, "a").join(right, "b").mapInArrow(_linked(similarity), "a long, b long"), name)

    def may_link(least: str, most: str, room: str, others_least: str, others_most: str, others_room: str) -> F.Column:
        """Whether sizes and the room from a shared n-gram on allow the similarity."""
        return ((100 * F.col(most) >= similarity * F.col(others_least)) & (100 * F.col(others_most) >= similarity * F.col(least))
                & ((100 + similarity) * F.least(room, others_room) >= similarity * (F.col(least) + F.col(others_least))))

    known = None
    grouped = shared.withColumn("component", F.col("doc_id"))
    for turn in range(ROUNDS):
        # One document of each component for each n-gram, next to one of about its size and to the one with the
        # most room: in a group of near copies that is the text they all come from, which is similar to most.
        alone = grouped.groupBy("key", "component").agg(F.min(F.struct(
            F.xxhash64("doc_id", F.lit(turn)).alias("order"), "doc_id", "size", "room")).alias("x")).select("key", "x.*")
        near = [F.struct(*[pick(x).over(rows).alias(x) for x in ("doc_id", "size", "room")]) for pick, rows in (
            (F.lag, by_key.orderBy("size", "order")),
            (F.first, Window.partitionBy("key", "scale").orderBy(F.desc("room"), "order")))]
        pairs = (alone.withColumn("scale", F.floor(4 * F.log("size"))).withColumn("near", F.array(*near))
                 .select("doc_id", "size", "room", F.explode("near").alias("x"))
                 .where("x.doc_id != doc_id").where(may_link("size", "size", "room", "x.size", "x.size", "x.room"))
                 .select(F.greatest("doc_id", "x.doc_id").alias("a"), F.least("doc_id", "x.doc_id").alias("b"))
                 .distinct())
        known = joined_components(known, verified(pairs, f"links-{turn}"))
        grouped = (shared.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                   .withColumn("component", F.coalesce("component", "doc_id")))
        several = grouped.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
        grouped = stored(grouped.join(several.select("key"), "key"), f"open-{turn}")

    # Every pair that is left: two components first, then their documents.
    parts = grouped.groupBy("key", "component").agg(F.min("size").alias("least"), F.max("size").alias("most"), F.max("room").alias("room"))
    others = parts.select("key", *[F.col(x).alias(f"other_{x}") for x in ("component", "least", "most", "room")])
    across = (parts.join(others, "key").where("component < other_component")
              .where(may_link("least", "most", "room", "other_least", "other_most", "other_room"))
              .select("key", "component", "other_component"))
    one = grouped.select("key", "component", *[F.col(x).alias(f"{x}_a") for x in ("doc_id", "size", "room")])
    two = grouped.select("key", F.col("component").alias("other_component"),
                         *[F.col(x).alias(f"{x}_b") for x in ("doc_id", "size", "room")])
    pairs = (across.join(one, ["key", "component"]).join(two, ["key", "other_component"])
             .where(may_link("size_a", "size_a", "room_a", "size_b", "size_b", "room_b"))
             .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())
    known = joined_components(known, verified(pairs, "links-last"))
    first = groups.join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(*same, F.coalesce("component", "doc_id").alias("first_id"))
    return sets.join(first, same, "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the group of near duplicates they belong to."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"), work_dir(spark, "near-duplicates"))
