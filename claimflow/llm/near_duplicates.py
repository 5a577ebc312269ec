"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Its sketch holds, per register, the
smallest of the shingles' pseudo-random exponential values, cut to a whole power
of ``BASE``. Registers of similar sets mostly agree, and the sketch of a union is
the register-wise extreme of the sketches, so parts can be sketched apart.

1. Documents with equal sets become one node (exact copies never form pairs).
2. Bands of registers are hashed; documents that share a band are candidates.
3. Each candidate pair's similarity is estimated from its registers by maximum
   likelihood, and pairs far below the threshold are dropped.
4. The rest are confirmed on their full shingle sets.

A band shared by very many documents never yields all its pairs. Every document is
first compared with one pivot, the smallest id it shares a band with, which joins most
groups of copies. Bands that still hold documents of two components are then compared
inside the tasks, in blocks of bounded size, and only confirmed links leave a task. No
link that a band offers is lost, unless its documents are already in one component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm import hashing as H
from claimflow.operators.components import connected_components
from claimflow.session import Workspace

BASE = 1.001
RATE = 20.0
ROWS = 5
BLOCK_ROWS = 512

SKETCH_SCHEMA = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, registers binary, bands array<bigint>"


def band_count(similarity: float, missed: float = 1e-6) -> int:
    """Bands of ``ROWS`` registers that miss a pair of this similarity with chance ``missed``."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(missed) / math.log1p(-similarity ** ROWS))


def registers(minima: np.ndarray) -> np.ndarray:
    """Exponentially spaced register values from the minima of uniform 64-bit hashes."""
    uniform = (minima.astype(np.float64) + 0.5) / 2.0 ** 64
    value = -np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(value) / math.log(BASE)), 0, 65535).astype(np.uint16)


def shingles(block: H.Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of every text of a block, repeats included, and each text's range."""
    block.data = H.LOWER[block.data]
    starts, ends, bounds = H.runs(block, H.NOT_SPACE)
    return H.grams(H.text_hashes(block.data, starts, ends), bounds, words)


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in order, and its range of them."""
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    count = np.zeros(len(hashes) + 1, np.int64)
    np.cumsum(new, out=count[1:])
    return hashes[new], count[bounds]


def _sketch(words: int, bands: int):
    factors = H.constants(bands * ROWS, 3)
    joins = H.constants(ROWS, 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in H.blocks(batch["text"]):
                ids = batch["id"].slice(block.first, len(block))
                found, bounds = distinct(*shingles(block, words))
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                sums = np.zeros((2, len(block)), np.uint64)
                values = np.zeros((len(block), bands * ROWS), np.uint16)
                keys = np.zeros((len(full), bands), np.uint64)
                if len(full):
                    begins = bounds[:-1][full]
                    sums[0, full] = np.add.reduceat(H.mix(found), begins)
                    sums[1, full] = np.add.reduceat(H.mix(found ^ np.uint64(0x5851F42D4C957F2D)), begins)
                    least, scratch = np.empty((bands * ROWS, len(full)), np.uint64), np.empty_like(found)
                    for i, factor in enumerate(factors):
                        np.multiply(found, factor, out=scratch)
                        np.minimum.reduceat(scratch, begins, out=least[i])
                    values[full] = registers(least).T
                    wide = values[full].astype(np.uint64).reshape(len(full), bands, ROWS)
                    keys = H.mix((wide * joins).sum(axis=2) * np.uint64(bands) + np.arange(bands, dtype=np.uint64))
                ends = np.zeros(len(block) + 1, np.int32)
                np.cumsum((counts > 0) * bands, out=ends[1:])
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(counts), pa.array(H.signed(sums[0])), pa.array(H.signed(sums[1])),
                    pa.array([v.tobytes() for v in values], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(H.signed(keys.ravel())))],
                    names=["id", "n_shingles", "set_a", "set_b", "registers", "bands"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in H.blocks(batch["text"]):
                found, bounds = distinct(*shingles(block, words))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(block.first, len(block)),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(H.signed(found)))],
                    names=["id", "shingles"])
    return run


def reaches(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray, least: float) -> np.ndarray:
    """Whether the most likely Jaccard similarity of set pairs is ``least`` or more.

    Registers above, below and equal to their counterparts have known chances, given the
    similarity and the set sizes. That likelihood has one peak, so its slope at ``least``
    tells on which side the peak lies.
    """
    above, below = (left > right).sum(axis=-1), (left < right).sum(axis=-1)
    equal = left.shape[-1] - above - below
    u, v = n_left / (n_left + n_right), n_right / (n_left + n_right)

    def chance(x):
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / math.log(BASE)

    def likelihood(j):
        a, b = chance(u - v * j), chance(v - u * j)
        return above * np.log(a) + below * np.log(b) + equal * np.log(np.maximum(1 - a - b, 1e-9))

    return likelihood(least + 1e-4) >= likelihood(least - 1e-4)


def _registers_of(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _plausible(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = [batch[c].to_numpy().astype(float) for c in ("n_a", "n_b")]
                near = reaches(_registers_of(batch["registers_a"]), _registers_of(batch["registers_b"]), *sizes, least)
                yield batch.select(["a", "b"]).filter(pa.array(near))
    return run


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each (band, block, asks) of a sorted partition, which is never held whole."""
    kept: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = np.stack([table[c].to_numpy() for c in ("band", "block", "asking")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            part = table.slice(start, stop - start)
            if kept and part.num_rows and any(kept[-1][c][0] != part[c][0] for c in ("band", "block", "asking")):
                yield pa.concat_tables(kept)
                kept = []
            if part.num_rows:
                kept.append(part)
    if kept:
        yield pa.concat_tables(kept)


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that ask, rows that answer, and every row's component."""
    asks = table["asks"].to_numpy()
    return np.flatnonzero(asks), np.flatnonzero(~asks), table["component"].to_numpy()


def _plausible_groups(least: float):
    """Links that join all documents of a block that may be similar: one per document at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_block(batches):
            asking, others, component = _sides(table)
            values, sizes = _registers_of(table["registers"]), table["n"].to_numpy().astype(float)
            ids = table["id"].to_numpy()
            group = ids.copy()
            for i in asking.tolist():
                apart = others[component[others] != component[i]]
                found = apart[reaches(values[apart], values[i], sizes[apart], sizes[i], least)]
                if len(found):
                    merged = np.unique(np.append(group[found], group[i]))
                    group[np.isin(group, merged)] = merged[0]
            linked = group != ids
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(group[linked])], names=["a", "b"])
    return run


def _block_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_block(batches):
            asking, others, component = _sides(table)
            ids, sets = table["id"].to_numpy(), table["shingles"].combine_chunks()
            offsets, values = sets.offsets.to_numpy(), sets.values.to_numpy()
            sizes = np.diff(offsets)
            # An inverted index of the answering rows: shingles in order, each with its row.
            held = np.concatenate([values[offsets[j]:offsets[j + 1]] for j in others.tolist()] or [values[:0]])
            owner = np.repeat(np.arange(len(others)), sizes[others])
            order = np.argsort(held, kind="stable")
            held, owner = held[order], owner[order]
            links: list[tuple[int, int]] = []
            for i in asking.tolist():
                own = values[offsets[i]:offsets[i + 1]]
                low, high = np.searchsorted(held, own), np.searchsorted(held, own, "right")
                counts = high - low
                at = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
                shared = np.bincount(owner[at], minlength=len(others))
                linked = (shared * 100 >= (sizes[others] + len(own) - shared) * percent) & (component[others] != component[i])
                links += [(int(ids[i]), int(j)) for j in ids[others[linked]]]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])
    return run


def blocks(work: Workspace, groups: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Deal the members of groups that hold several components into blocks of bounded size.

    ``groups`` holds ``band, id``, ``labels`` the component of every linked id. All but the
    members of a group's largest component ask; everybody answers. What is known of each
    group is written as table ``name`` before it is joined, so Spark can split a group that
    holds very many documents.
    """
    labelled = groups.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = labelled.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("band").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"),
        F.max("n").alias("most")).filter("most < n")
    dealt = labelled.join(work.save(mixed.select(
        "band", "largest", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"),
        F.ceil((F.col("n") - F.col("most")) / BLOCK_ROWS).alias("turns")), name), "band")
    answers = dealt.select("band", F.expr("pmod(xxhash64(id), blocks)").alias("block"),
                           F.explode(F.expr("sequence(0L, turns - 1)")).alias("asking"), "id", "component",
                           F.lit(False).alias("asks"))
    return answers.union(dealt.filter("component != largest").select(
        "band", F.explode(F.expr("sequence(0L, blocks - 1)")), F.expr("pmod(xxhash64(id), turns)"), "id", "component",
        F.lit(True)))


def together(df: DataFrame) -> DataFrame:
    """The rows of each block next to each other in one task."""
    return df.repartition("band", "block", "asking").sortWithinPartitions("band", "block", "asking")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity_percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have at least this Jaccard similarity.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (it is that smallest one).
    ASCII letters are lower-cased and words end at ASCII white space. A text of
    fewer words than a shingle is one shingle. Null, empty and blank texts have
    no shingles and are linked with nothing. Rows with a null id are kept and have
    a null component. Rows that share an id each get a row, and a link of one counts
    for the id. Other columns are ignored.
    """
    similarity = similarity_percent / 100
    bands = band_count(similarity)
    spread = math.sqrt(similarity * (1 - similarity) / (bands * ROWS))
    source = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    work = Workspace(docs.sparkSession, "near-duplicates")

    sketches = work.save(source.mapInArrow(_sketch(shingle_words, bands), SKETCH_SCHEMA), "sketches")
    usable = sketches.filter("n_shingles > 0 and id is not null")
    key = ["n_shingles", "set_a", "set_b"]
    nodes = work.save(usable.groupBy(*key).agg(
        F.min("id").alias("id"), F.first("registers").alias("registers"), F.first("bands").alias("bands")), "nodes")

    least = similarity - 6 * spread

    def sets_of(ids: DataFrame, name: str) -> DataFrame:
        return work.save(source.join(ids, "id", "left_semi").mapInArrow(
            _sets(shingle_words), "id bigint, shingles array<bigint>"), name)

    banded = nodes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).filter("pivot < last")
    members = work.save(banded.join(work.save(shared.drop("last"), "shared-bands"), "band"), "members")

    def side(x: str) -> DataFrame:
        return nodes.select(F.col("id").alias(x), F.col("registers").alias(f"registers_{x}"), F.col("n_shingles").alias(f"n_{x}"))

    pairs = members.groupBy(F.col("id").alias("b")).agg(F.min("pivot").alias("a")).filter("a < b")
    likely = work.save(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(
        _plausible(least), "a bigint, b bigint"), "likely")
    sets = sets_of(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "sets-of-pairs")
    common = F.size(F.array_intersect("x", "y"))
    links = work.save(
        likely.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
              .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
              .filter(common * 100 >= (F.size("x") + F.size("y") - common) * similarity_percent).select("a", "b"), "links")
    labels = work.save(connected_components(work, links, "first-components"), "first-labels")

    # First by registers, band by band, then by full sets, each document in one group only.
    sketched = blocks(work, members.drop("pivot"), labels, "mixed-bands").join(nodes.select("id", "registers", F.col("n_shingles").alias("n")), "id")
    near = work.save(together(sketched).mapInArrow(_plausible_groups(least), "a bigint, b bigint").distinct(), "near")
    groups = work.save(connected_components(work, near, "near-groups").withColumnRenamed("component", "band"), "groups")
    sets = sets_of(groups.select("id"), "sets-of-groups")
    more = work.save(together(blocks(work, groups, labels, "mixed-groups").join(sets, "id")).mapInArrow(
        _block_links(similarity_percent), "a bigint, b bigint").distinct(), "more-links")
    if not more.isEmpty():
        labels = work.save(connected_components(work, links.union(more), "components"), "labels")

    named = nodes.join(labels, "id", "left").select(*key, F.coalesce("component", "id").alias("component"))
    out = sketches.join(named, key, "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
    return work.finish(out.withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_column), F.lit(True))))
