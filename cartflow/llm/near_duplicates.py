"""Classes of near-duplicate documents.

Documents are sets of five-word shingles weighted by TF-IDF. Improved
consistent weighted sampling (Ioffe 2010) draws from each set a fixed number of
samples; two sets agree on a sample with a chance equal to their weighted
Jaccard similarity. Documents that agree on all samples of a band become
candidates, candidates are compared exactly, and linked documents form classes.

As many bands again are drawn from the sets without weights, so that texts
alike in either way become candidates.

All documents of a bucket are compared, except where links already join them.
A bucket that is too large for one task is cut into parts: documents meet
within their part first, and then those outside the bucket's largest class meet
the other parts. So no pair that shares a band is missed; where many documents
share a passage without being alike, the work grows with their pairs, but a
task never holds more than two parts.
Copies of one text are a single document throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cartflow.llm.spans import Slice, mix, runs, slices
from cartflow.session import shared_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bands of weighted samples, and as many of plain ones. Two sets of a similarity of exactly 0.8 agree on no band of
#: one kind in one of 11,000 cases.
BANDS, BAND_SAMPLES = 13, 3
#: Characters of the texts that are compared in one task at a time.
LANE_SIZE = 1 << 22
#: Counters that shingles are hashed to, and the parts in which these are added up.
COUNTERS, COUNTER_PARTS = 1 << 21, 64

#: Shingles in a smaller share of documents have full weight; more common ones weigh less, down to half.
COMMON_SHARE = 0.001
LEAST_WEIGHT = 0.5

#: Gamma(2, 1) variates at 4096 even quantiles, from which the sampler draws.
_GRID = np.linspace(0, 40, 400_001)
_GAMMA = np.interp((np.arange(4096) + 0.5) / 4096, 1 - np.exp(-_GRID) * (1 + _GRID), _GRID).astype(np.float32)
_UNIT = np.float32(1 / 4096)


def shingle_sets(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row with their counts, and where each row's begin.

    Shingles are 40-bit numbers, in ascending order within a row. A text of
    one to four words is a single shingle; one without words has none.
    """
    words = part.words()
    found, begin = runs(words, SHINGLE_WORDS)
    row = words.row
    rows = row[begin]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if len(short):
        place = np.arange(len(row)) - words.first[row]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words.hash + place.astype(np.uint64)), dtype=np.uint64)))
        found = np.concatenate((found, mix(sums[words.first[short + 1]] - sums[words.first[short]])))
        rows = np.concatenate((rows, short))
    keys = np.sort((rows.astype(np.uint64) << np.uint64(40)) | (found >> np.uint64(24)))
    fresh = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(fresh, len(keys)))
    keys = keys[fresh]
    first = np.searchsorted(keys, np.arange(part.rows + 1, dtype=np.uint64) << np.uint64(40))
    return keys & np.uint64((1 << 40) - 1), counts, first


class Weights:
    """TF-IDF weight of shingles: their count, lowered for those that many documents share."""

    def __init__(self, common: np.ndarray, factors: np.ndarray):
        order = np.argsort(common)
        self.common, self.factors = common[order], factors[order]

    def of(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = counts.astype(np.float32)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
            known = self.common[at] == shingles
            weights[known] *= self.factors[at[known]]
        return weights


def band_hashes(part: Slice, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """The rows that have words, and for each of them one hash a band: weighted bands, then plain ones."""
    shingles, counts, first = shingle_sets(part)
    full = np.flatnonzero(np.diff(first))
    out = np.zeros((len(full), 2 * BANDS), np.uint64)
    if not len(full):
        return full, out
    starts, sizes = first[full], np.diff(first)[full]
    log_weight = np.log(weights.of(shingles, counts))
    plain = not log_weight.any()
    for sample in range(BANDS * BAND_SAMPLES):
        bits = mix(shingles, sample + 1)
        r = _GAMMA[(bits & np.uint64(4095)).astype(np.int32)]
        beta = ((bits >> np.uint64(12)) & np.uint64(4095)).astype(np.float32) * _UNIT
        u = (((bits >> np.uint64(24)) & np.uint64(0xFFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-20)
        v = ((bits >> np.uint64(44)).astype(np.float32) + np.float32(0.5)) * np.float32(2**-20)
        level = np.float32(0) if plain else np.floor(log_weight / r + beta)
        cost = np.log(-np.log(u * v)) - r * (level - beta + 1)
        least = np.repeat(np.minimum.reduceat(cost, starts), sizes)
        hit = np.flatnonzero(cost == least)
        of = np.searchsorted(starts, hit, "right") - 1
        hit = hit[np.concatenate(([True], of[1:] != of[:-1]))]
        drawn = shingles[hit] if plain else shingles[hit] + (level[hit].astype(np.int64).view(np.uint64) << np.uint64(40))
        band = sample // BAND_SAMPLES
        out[:, band] = mix(out[:, band] + drawn, sample)
        out[:, BANDS + band] = mix(out[:, BANDS + band] + np.minimum.reduceat(bits, starts), sample)
    return full, out


def counter_of(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) % np.uint64(COUNTERS)).astype(np.int64)


def shingle_counters(docs: DataFrame, shingles_of: Callable[[pa.Array], Iterator[np.ndarray]]) -> DataFrame:
    """Rows (part, counts) of int32 counters over all of ``docs`` (one column).

    A counter holds the documents of every shingle hashed to it, so it is never
    below the document frequency of one of them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for shingles in shingles_of(batch.column(0)):
                counts += np.bincount(counter_of(shingles), minlength=COUNTERS).astype(np.int32)
        if counts.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(COUNTER_PARTS), pa.int32()), pa.array([c.tobytes() for c in np.split(counts, COUNTER_PARTS)])],
                names=["part", "counts"])

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in parts:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())],
                                         names=["part", "counts"])

    kinds = "part int, counts binary"
    return docs.mapInArrow(count, kinds).repartition("part").mapInArrow(add, kinds)


def gathered(counters: DataFrame) -> np.ndarray:
    """All counters as one array."""
    out = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.int32)
    for row in counters.collect():
        out[row["part"]] = np.frombuffer(row["counts"], np.int32)
    return out.ravel()


def common_shingles(docs: DataFrame) -> Weights:
    """Weights from the document frequencies of all of ``docs`` (text).

    A first pass finds the counters that reach ``COMMON_SHARE`` of the texts;
    a second counts each shingle of these counters, over all texts.
    """
    texts = docs.count()
    least = max(2, COMMON_SHARE * texts)
    full = gathered(shingle_counters(docs.select("text"), lambda column: (shingle_sets(part)[0] for part in slices(column)))) >= least

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for part in slices(batch.column(0)):
                shingles = shingle_sets(part)[0]
                found.append(shingles[full[counter_of(shingles)]])
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], names=["shingle", "n"])

    rows = (docs.select("text").mapInArrow(tally, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).toPandas())
    share = rows["n"].to_numpy(float) / max(texts, 1)
    factors = np.maximum(LEAST_WEIGHT, np.log(1 / share) / -np.log(COMMON_SHARE))
    return Weights(rows["shingle"].to_numpy(np.int64).view(np.uint64), np.minimum(factors, 1).astype(np.float32))


def _pack(shingles: np.ndarray, counts: np.ndarray) -> bytes:
    """A shingle set as bytes: 40 bits of each shingle and 24 of its count."""
    return ((shingles << np.uint64(24)) | np.minimum(counts, (1 << 24) - 1).astype(np.uint64)).tobytes()


def links_within(ids: np.ndarray, probe: np.ndarray, packed: np.ndarray, first: np.ndarray, weights: Weights,
                 threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, to) that join all rows of at least ``threshold`` similarity, if need be over other rows.

    Two sets are as similar as their weighted or their plain Jaccard similarity,
    whichever is higher. Each ``probe`` is compared with all rows. If all rows
    are probes, those of the largest class can wait for the others: of two rows
    in different classes one is outside it.
    """
    shingles, counts = packed >> np.uint64(24), (packed & np.uint64((1 << 24) - 1)).astype(np.int64)
    starts, sizes = first[:-1], np.diff(first)
    known, place = np.unique(shingles, return_inverse=True)
    weight = weights.of(shingles, counts)
    heft = np.add.reduceat(weight, starts, dtype=np.float64)
    own, root, left, all_probes = np.zeros(len(known), np.float32), np.arange(len(ids)), probe.copy(), probe.all()
    while True:
        waiting = left & (root != np.bincount(root).argmax()) if all_probes and not left.all() else left
        if not waiting.any():
            break
        row = int(waiting.argmax())
        left[row] = False
        mine = slice(first[row], first[row + 1])
        own[place[mine]] = weight[mine]
        met = own[place]
        own[place[mine]] = 0
        shared = np.add.reduceat(met > 0, starts, dtype=np.int64)
        both = np.add.reduceat(np.minimum(met, weight), starts, dtype=np.float64)
        alike = (shared >= threshold * (sizes + sizes[row] - shared)) | (both >= threshold * (heft + heft[row] - both))
        joined = np.zeros(len(ids), bool)
        joined[root[alike]] = True
        root[joined[root]] = root[row]
    apart = ids != ids[root]
    return ids[apart], ids[root][apart]


def lane_links(rows: DataFrame, weights: Weights, threshold: float) -> DataFrame:
    """Links (id, to) between rows (lane, id, probe, set) of one ``lane``; a task holds one lane at a time."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.RecordBatch, cuts: np.ndarray) -> pa.RecordBatch:
            ids, probe = np.asarray(rows.column("id"), np.int64), np.asarray(rows.column("probe").to_numpy(zero_copy_only=False), bool)
            sets = rows.column("set").cast(pa.large_binary())
            _, offsets, data = sets.buffers()
            first = np.frombuffer(offsets, np.int64)[sets.offset: sets.offset + len(sets) + 1]
            packed = np.frombuffer(data, np.uint64, (first[-1] - first[0]) // 8, first[0])
            first = (first - first[0]) // 8
            links = [links_within(ids[a:b], probe[a:b], packed[first[a]:first[b]], first[a:b + 1] - first[a], shared.value, threshold)
                     for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
            both = np.concatenate([np.stack(x) for x in links], axis=1) if links else np.zeros((2, 0), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["id", "to"])

        rest = None
        for batch in batches:
            rest = pa.concat_batches([rest, batch]) if rest else batch
            lane = np.asarray(rest.column("lane"), np.int64)
            cuts = np.concatenate(([0], np.flatnonzero(lane[1:] != lane[:-1]) + 1))
            if cuts[-1]:
                yield found(rest, cuts)
                rest = rest.slice(cuts[-1])
        if rest:
            yield found(rest, np.array([0, len(rest)]))

    return (rows.select("lane", "id", "probe", "set").repartition("lane").sortWithinPartitions("lane")
            .mapInArrow(link, "id long, to long").distinct())


def linked_classes(texts: DataFrame, signed: DataFrame, weights: Weights, threshold: float) -> DataFrame:
    """Classes (id, class_id) of documents that links of at least ``threshold`` similarity join.

    ``texts`` has (doc_id, text), ``signed`` (id, copy, size, bands) for each document that takes part.
    """
    def pack(column: pa.Array) -> pa.Array:
        out = []
        for part in slices(column):
            shingles, counts, first = shingle_sets(part)
            out += [_pack(shingles[a:b], counts[a:b]) for a, b in zip(first[:-1], first[1:])]
        return pa.array(out, pa.binary())

    def alike(lanes: DataFrame) -> DataFrame:
        """Links between the documents (id, lane, probe) of one lane; each text is fetched once."""
        of_id = lanes.groupBy(F.col("id").alias("doc_id")).agg(F.collect_list(F.struct("lane", "probe")).alias("lanes"))
        sets = texts.join(of_id, "doc_id").select(F.col("doc_id").alias("id"), "lanes", F.arrow_udf(pack, "binary")("text").alias("set"))
        rows = sets.where(F.length("set") > 0).select("id", "set", F.explode("lanes").alias("at")).select("id", "set", "at.*")
        return lane_links(rows, weights, threshold).checkpoint()

    def part(of: str) -> Column:
        """A document's part of its bucket, another one in each bucket."""
        return F.pmod(F.xxhash64("id", "bucket"), F.col(of))

    parts = lambda size: F.ceil(size / LANE_SIZE).cast("long")
    members = (signed.select("id", "copy", "size", F.posexplode("bands").alias("band", "hash"))
               .select("id", "copy", "size", F.xxhash64("band", "hash").alias("bucket")))
    # Buckets of the same documents are compared once.
    same = [F.count("*").alias("n"), *(F.bit_xor(F.xxhash64("copy", F.lit(i))).alias(f"x{i}") for i in range(2))]
    buckets = (members.groupBy("bucket").agg(*same, F.sum("size").alias("size")).where("n > 1")
               .groupBy("n", "x0", "x1").agg(F.min(F.struct("bucket", "size")).alias("b"))
               .select("b.bucket", parts(F.col("b.size")).alias("parts")).checkpoint())
    members = members.join(buckets, "bucket")
    links = alike(members.select("id", F.xxhash64("bucket", part("parts")).alias("lane"), F.lit(True).alias("probe")))
    classes = components(links)
    if buckets.where("parts > 1").isEmpty():
        return classes

    # Between the parts of a bucket, documents outside its largest class meet all others.
    crowd = (members.where("parts > 1").join(classes, "id", "left")
             .select("id", "size", "bucket", "parts", F.coalesce("class_id", "id").alias("class_id")))
    largest = (crowd.groupBy("bucket", "class_id").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
               .groupBy("bucket").agg(F.max(F.struct("n", "class_id", "size")).alias("most"), F.sum("size").alias("size"))
               .select("bucket", F.col("most.class_id").alias("largest"), parts(F.col("size") - F.col("most.size")).alias("probes"))
               .where("probes > 0"))
    crowd = crowd.join(largest, "bucket").checkpoint()
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    probes = crowd.where("class_id != largest").select("id", "bucket", part("probes").alias("i"), every("parts").alias("j"), F.lit(True).alias("probe"))
    others = crowd.select("id", "bucket", every("probes").alias("i"), part("parts").alias("j"), F.lit(False).alias("probe"))
    return components(links.unionByName(alike(probes.unionByName(others).select("id", F.xxhash64("bucket", "i", "j").alias("lane"), "probe"))))


def components(links: DataFrame) -> DataFrame:
    """(id, class_id) for every id of ``links`` (id, to): the smallest id that links lead to.

    Each round takes the smallest class among neighbours, then the class of
    that class, so that rounds grow with the logarithm of a chain's length.
    """
    edges = links.unionByName(links.select(F.col("to").alias("id"), F.col("id").alias("to"))).distinct().checkpoint()
    classes = edges.groupBy("id").agg(F.min("to").alias("m")).select("id", F.least("id", "m").alias("class_id")).checkpoint()
    while True:
        near = (edges.join(classes.select(F.col("id").alias("to"), "class_id"), "to")
                .groupBy("id").agg(F.min("class_id").alias("near")))
        lower = classes.join(near, "id").select("id", F.least("class_id", "near").alias("next"), "class_id")
        jumps = lower.select(F.col("id").alias("next"), F.col("next").alias("jump"))
        moved = (lower.join(jumps, "next", "left")
                 .select("id", F.coalesce("jump", "next").alias("class_id"), (F.coalesce("jump", "next") != F.col("class_id")).alias("moved"))
                 .checkpoint())
        classes = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return classes


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every document of ``docs`` (doc_id, text).

    Two documents share a class if links lead from one to the other; the class
    is named by its smallest doc_id. Equal texts, also null and empty ones,
    share a class. A row without a doc_id gets none. Other columns are ignored.
    """
    shared_root(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    weights = common_shingles(texts)

    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def bands(column: pa.Array) -> pa.Array:
        hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int32)]
        for part in slices(column):
            full, found = band_hashes(part, shared.value)
            hashes.append(found.ravel())
            sizes.append(np.where(np.isin(np.arange(part.rows), full), 2 * BANDS, 0))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
                                        pa.array(np.concatenate(hashes).view(np.int64)))

    signed = texts.select("doc_id", F.md5("text").alias("copy"), F.length("text").alias("size"),
                          F.arrow_udf(bands, "array<long>")(F.col("text")).alias("bands")).checkpoint()
    firsts = signed.groupBy("copy").agg(F.min("doc_id").alias("id"))
    single = (signed.where("doc_id IS NOT NULL").groupBy("copy")
              .agg(F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands")))
    classes = linked_classes(texts, single, weights, threshold)
    of_copy = firsts.join(classes, "id", "left").select("copy", F.coalesce("class_id", "id").alias("class_id"))
    return signed.join(of_copy, "copy").select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))
