"""Near-duplicate documents by one-permutation MinHash over word shingles.

Each document is hashed once: its distinct shingle hashes are dealt into bins by
value, a bin keeps its smallest hash, and an empty bin borrows from the first
non-empty one in a fixed random order of its own (optimal densification), so a
single permutation serves the whole signature. Bands of bins name buckets. A
bucket never lists its pairs: its members link to two hubs only, the member with
the fullest buckets overall and one drawn at random per bucket, and again within the
bucket's parts that agree in the next band too, so the pair count stays linear in a
group of any size. Every candidate link is then confirmed on the
full shingle sets, and connected components give the groups.

An exact search then joins groups that hashing left apart. Two similar sets differ in few
shingles, so when the range of hashes is cut into more parts than that, some parts hold the
same shingles in both. Only documents that agree in a whole part meet; a shared passage alone
rarely fills one. Parts that many documents have are looked up last, and mostly not at all. The
names of parts travel in packed runs, once, and only those that several groups have become rows.

Sets that differ in fewer shingles than they have parts agree in a part from which on, going round, any
run of parts differs in fewer shingles than it has parts. So a name brings tiny sketches of the parts that follow,
and documents that share a long passage, but are not similar, rarely become a pair.

A sketch of each set tells at least how much two of them differ. It rules out most pairs that are
not similar before any full set is moved. It has about a bit per shingle: a short one says nothing on long texts.

Documents with equal sets are folded into one before the search and unfolded after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.functions.random import uniform
from sparkwright.llm.words import mix, shingle_sets
from sparkwright.operators.components import connected_components
from sparkwright.operators.relational import broadcast_if_small
from sparkwright.session import checkpointed, ship_package, shuffle_partitions

BANDS, ROWS = 30, 5
_BINS = BANDS * ROWS
_random = np.random.default_rng(20)
# _ORDER[i, j]: when bin i is empty, how late it tries to borrow from bin j.
_ORDER = np.argsort(_random.random((_BINS, _BINS)), axis=1).argsort(axis=1)
_EDGES = np.array([(i << 64) // _BINS for i in range(_BINS)], np.uint64)
_FACTORS = _random.integers(1, 1 << 63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SEEDS = _random.integers(1, 1 << 63, BANDS, dtype=np.uint64)
# Documents that tell which parts of sets are common, and how many parts are remembered as such.
# They set the order of the exact search, and so its speed, never its result.
SAMPLE, MOST_COMMON = 5_000, 1 << 17
# 64-bit words of a set's short sketch.
SKETCH_WORDS = 8
# Parts after a named one that are sketched beside its name, in eight parities each.
FOLLOWING = 4
# Names that a worker gathers before it passes them on, and about how many one of their slices holds.
PACKED_NAMES, SLICE_NAMES = 1 << 18, 1 << 21


def signature(shingles: np.ndarray) -> np.ndarray:
    """One value per bin from sorted distinct shingle hashes (at least one)."""
    at = np.searchsorted(shingles, _EDGES)
    full = np.diff(at, append=len(shingles)) > 0
    values = shingles[np.minimum(at, len(shingles) - 1)]
    if not full.all():
        source = np.flatnonzero(full)
        empty = np.flatnonzero(~full)
        values[empty] = values[source[_ORDER[np.ix_(empty, source)].argmin(axis=1)]]
    return values


def bucket_names(shingles: np.ndarray) -> np.ndarray:
    """The bucket of each band, the same for two documents when all bins of the band agree."""
    rows = signature(shingles).reshape(BANDS, ROWS)
    return mix((rows * _FACTORS).sum(axis=1, dtype=np.uint64) ^ _BAND_SEEDS)


def sketch(shingles: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """Parity of the number of shingles per bit. Two sketches differ in no more bits than their sets in shingles."""
    bits = words * 64
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


@lru_cache
def size_classes(similarity_percent: int) -> np.ndarray:
    """The largest set size of each class. Similar sets lie in the same class or in neighbouring ones."""
    ends, first = [], 1
    while first < 1 << 40:
        following = first * 100 // similarity_percent + 1
        ends.append(following - 1)
        first = following
    return np.array(ends, np.int64)


def _parts(shingles: np.ndarray, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A name for the content of each of ``n`` equal ranges of hashes, and sketches of the ``FOLLOWING`` next ones.

    Ranges without a shingle are left out. The first range follows the last.
    """
    at = np.append(np.searchsorted(shingles, np.arange(n, dtype=np.uint64) * np.uint64((1 << 64) // n)), len(shingles))
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles ^ np.uint64(seed)), out=sums[1:])
    odd = np.zeros(len(shingles) + 1, np.uint8)
    np.bitwise_xor.accumulate(np.uint8(1) << (shingles % np.uint64(8)).astype(np.uint8), out=odd[1:])
    odd = (odd[at[1:]] ^ odd[at[:-1]]).astype(np.uint32)
    following = np.zeros(n, np.uint32)
    for ahead in range(min(FOLLOWING, n - 1)):
        following |= np.roll(odd, -1 - ahead) << np.uint32(8 * ahead)
    full = np.diff(at) > 0
    return mix((sums[at[1:]] - sums[at[:-1]])[full]), following[full]


def lookups(shingles: np.ndarray, similarity_percent: int, common: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
    """Names under which a sorted set meets every other, unequal one that reaches the threshold.

    Sets of one size class and the next are cut into the same parts: one more than they can differ in, and some to
    spare. Each set leaves out as many as there are to spare, those most common in ``common`` first, and two similar
    sets still have one in common. Empty parts count as the most common. Where too many are empty, the set is
    cut once more in another way. Sets too small for parts use their single shingles. Without ``common`` all
    names are returned.
    """
    return lookups_ahead(shingles, similarity_percent, common)[0]


def lookups_ahead(shingles: np.ndarray, similarity_percent: int,
                  common: tuple[np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    """The names of ``lookups``, each with the sketches of the parts that follow it (0 for a single shingle).

    Under at least one name that two similar sets share, the first ``k`` of these differ in no more than ``k`` bits,
    for every ``k``.
    """
    nothing = shingles[:0], np.zeros(0, np.uint32)
    if similarity_percent >= 100 or not len(shingles):
        return nothing
    ends = size_classes(similarity_percent)
    own = int(np.searchsorted(ends, len(shingles)))
    found = []
    for family in (own, own + 1):
        differing = int(2 * ends[family] * (100 - similarity_percent) // (100 + similarity_percent))
        if not differing:
            continue
        spare = 1 + differing // 4
        smallest = int(ends[family - 2]) + 1 if family > 1 else 1
        if smallest < 2 * (differing + 1 + spare):
            needed = len(shingles) + 1 - max(1, -(-len(shingles) * similarity_percent // 100))
            found.append(_rarest(mix(shingles ^ np.uint64(family)), np.zeros(len(shingles), np.uint32), needed, common))
            continue
        cut, attempt = shingles, 0
        while True:
            names, following = _parts(cut, differing + 1 + spare, family << 16 | attempt)
            found.append(_rarest(names, following, differing + 1, common))
            if len(names) > differing:
                break
            attempt += 1
            cut = np.sort(mix(shingles + np.uint64(attempt)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else nothing


def _rarest(names: np.ndarray, following: np.ndarray, n: int,
            common: tuple[np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    if common is None:
        return names, following
    keys, counts = common
    if len(keys):
        at = np.minimum(np.searchsorted(keys, names), len(keys) - 1)
        order = np.argsort(np.where(keys[at] == names, counts[at], 0), kind="stable")[:n]
        return names[order], following[order]
    return names[:n], following[:n]


def common_parts(docs: DataFrame, size: int, similarity_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Parts of sets that several documents of a sample have, sorted, and how many have each."""
    share = min(1.0, SAMPLE / max(docs.count(), 1))
    drawn = docs.where(uniform("common parts", "doc_id") < share)
    counts = (drawn.mapInArrow(_lookups(size, similarity_percent), "doc_id long, names array<long>")
              .select(F.explode("names").alias("name")).groupBy("name").count().where("count > 1")
              .orderBy(F.desc("count"), "name").limit(MOST_COMMON).toPandas())
    names = counts["name"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    return names[order], counts["count"].to_numpy(np.int64)[order]


def _lookups(size: int, similarity_percent: int, common: Broadcast | None = None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [lookups(s, similarity_percent, common and common.value).view(np.int64)
                     for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.list_(pa.int64()))], ["doc_id", "names"])
    return run


_PACKED = "slice int, names binary, lengths array<int>, doc_ids array<long>, groups array<long>"


def _packed_lookups(size: int, similarity_percent: int, common: Broadcast, slices: int):
    """From ``doc_id, text, group`` to the names of many documents per row, dealt into slices.

    A name keeps 32 bits besides its slice, and the sketches of the parts that follow take 32 more. Names that only
    look equal bring together a few sets more.
    """
    def packed(found: list[tuple[np.ndarray, np.ndarray]], owners: list[tuple[int, int]]) -> pa.RecordBatch:
        names, following = (np.concatenate(x) for x in zip(*found))
        ids = np.array(owners, np.int64)
        slice_of = ((names >> np.uint64(32)) % np.uint64(slices)).astype(np.int64)
        order = np.argsort(slice_of, kind="stable")
        owner = np.repeat(np.arange(len(found)), [len(x) for x, _ in found])[order]
        names = (names & np.uint64(0xFFFFFFFF) | following.astype(np.uint64) << np.uint64(32))[order].astype("<u8")
        slice_of = slice_of[order]
        begins = np.flatnonzero(np.diff(slice_of, prepend=-1))
        rows = []
        for at, end in zip(begins, [*begins[1:], len(names)]):
            runs = np.flatnonzero(np.diff(owner[at:end], prepend=-1))
            who = ids[owner[at:end][runs]]
            rows.append((slice_of[at], names[at:end].tobytes(), np.diff(runs, append=end - at), who[:, 0], who[:, 1]))
        types = pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          ["slice", "names", "lengths", "doc_ids", "groups"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, owners, waiting = [], [], 0
        for batch in batches:
            ids = zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())
            for owner, s in zip(ids, shingle_sets(batch.column(1), size)):
                names, following = lookups_ahead(s, similarity_percent, common.value)
                if len(names):
                    found.append((names, following)), owners.append(owner)
                    waiting += len(names)
                if waiting >= PACKED_NAMES:
                    yield packed(found, owners)
                    found, owners, waiting = [], [], 0
        if found:
            yield packed(found, owners)
    return run


def _of_several_groups(slice_: pa.Table) -> pa.Table:
    """The names of a slice that more than one group has, each with every document that has it."""
    def column(name: str) -> np.ndarray:
        return slice_.column(name).combine_chunks().flatten().to_numpy()

    names, following = np.frombuffer(b"".join(slice_.column("names").to_pylist()), "<u4").reshape(-1, 2).T
    order = np.argsort(names, kind="stable")
    names, owner = names[order], np.repeat(np.arange(len(column("lengths"))), column("lengths"))[order]
    groups = column("groups")[owner]
    begins = np.flatnonzero(np.diff(names.astype(np.int64), prepend=-1))
    several = np.repeat(np.minimum.reduceat(groups, begins) < np.maximum.reduceat(groups, begins), np.diff(begins, append=len(names)))
    key = names[several].astype(np.int64) | np.int64(slice_.column("slice")[0].as_py() << 32)
    return pa.table({"doc_id": column("doc_ids")[owner[several]], "name": key,
                     "following": following[order[several]].astype(np.int64)})


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums, mixed, buckets, sketches = [], [], [], [], []
            for s in shingle_sets(batch.column(1), size):
                counts.append(len(s))
                sums.append(int(s.sum(dtype=np.uint64)) if len(s) else 0)
                mixed.append(int(np.bitwise_xor.reduce(mix(s))) if len(s) else 0)
                buckets.append(bucket_names(s).view(np.int64) if len(s) else None)
                # Large sets have a second sketch behind the short one.
                words = 1 << (len(s) // 64).bit_length()
                sketches.append(np.concatenate([sketch(s), sketch(s, words)]) if words > SKETCH_WORDS else sketch(s))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()),
                pa.array(np.array(sums, np.uint64).view(np.int64)),
                pa.array(np.array(mixed, np.uint64).view(np.int64)),
                pa.array(buckets, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "buckets", "sketch"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                             ["doc_id", "shingles"])
    return run


def _shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members`` whose bucket has others, with their number."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return checkpointed(members.join(sizes, "bucket"))


def _star_links(shared: DataFrame) -> DataFrame:
    """Pairs ``(a, b)``, a below b: each member with its bucket's two hubs."""
    # Central documents meet many others in many buckets; the low bits settle ties.
    fullness = shared.groupBy("doc_id").agg(F.sum("members").alias("fullness"))
    rank = F.shiftleft("fullness", 20) + F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 20) - 1))
    hubs = (shared.join(fullness, "doc_id").groupBy("bucket")
            .agg(F.max_by("doc_id", rank).alias("central"),
                 F.min_by("doc_id", F.xxhash64("doc_id", "bucket")).alias("drawn")))
    return (shared.join(hubs, "bucket")
            .select("doc_id", F.explode(F.array("central", "drawn")).alias("hub"))
            .where("doc_id <> hub")
            .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")))


def candidate_links(signatures: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)``, a below b, from rows ``(doc_id, buckets)``.

    Buckets where the two hubs don't meet every pair are split by the next band as well:
    the parts hold closer documents, so one that resembles few of a large bucket meets those.
    """
    following = F.get("buckets", (F.col("band") + 1) % BANDS)
    members = (signatures.select("doc_id", "buckets", F.posexplode("buckets").alias("band", "bucket"))
               .select("doc_id", "bucket", F.xxhash64("bucket", following).alias("part")))
    shared = _shared_buckets(members)
    parts = _shared_buckets(shared.where("members > 2").select("doc_id", F.col("part").alias("bucket")))
    return _star_links(shared).unionByName(_star_links(parts)).distinct()


def _agree_ahead(following: str) -> Column:
    ahead = F.col(f"x.{following}").bitwiseXOR(F.col(f"y.{following}"))
    return reduce(and_, (F.bit_count(ahead.bitwiseAND(F.lit((1 << 8 * k) - 1))) <= k for k in range(1, FOLLOWING + 1)))


def links_between_groups(names: DataFrame, sets: DataFrame, groups: DataFrame, similarity_percent: int) -> DataFrame:
    """Distinct pairs ``(a, b)``, a below b, of different groups: all that can reach the threshold.

    ``names`` has rows ``(doc_id, names)`` from ``lookups``, or ``(doc_id, names, following)`` from ``lookups_ahead``,
    which gives far fewer pairs that are not similar. ``sets`` has ``(doc_id, n_shingles, sketch)`` for the
    documents to search, and ``groups`` has ``(node, component)``.
    """
    # Most documents bear the id of their group, so only the others are sent to every task.
    moved = broadcast_if_small(checkpointed(groups.where("component <> node").select(F.col("node").alias("doc_id"), "component")))
    following = F.col("following") if "following" in names.columns else F.transform("names", lambda _: F.lit(0).cast("long"))
    names = names.select("doc_id", F.explode(F.arrays_zip(F.col("names").alias("name"), following.alias("following"))).alias("found"))
    entries = names.join(moved, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("group"), "found.name", "found.following")
    # Most names belong to one group; partial minimums keep a name of very many documents out of any single task.
    mixed = checkpointed(entries.groupBy("name").agg(F.min("group").alias("least"), F.max("group").alias("main"))
                         .where("least <> main").select("name", "main"))
    # These names grow with the documents, so they are dealt out and not gathered by the driver.
    met = entries.join(mixed, "name").join(sets.dropDuplicates(["doc_id", "sketch"]), "doc_id")
    # Documents that share a name often share the one before it too, and met there already.
    earlier = Window.partitionBy("doc_id", "sketch").orderBy("name", "following")
    met = checkpointed(met.withColumn("before", F.lag("name").over(earlier)).withColumn("before_following", F.lag("following").over(earlier)))
    # Of two groups at least one is not the main one there, so the members of that need not meet each other.
    one, other = met.where("group <> main").alias("x"), met.alias("y")
    once = F.expr("x.name = y.name and x.group <> y.group and (y.group = y.main or x.group < y.group)")
    differing = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    allowed = (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - similarity_percent)
    near = (_agree_ahead("following") & ~F.coalesce(F.expr("x.before = y.before") & _agree_ahead("before_following"), F.lit(False))
            & (F.least("x.n_shingles", "y.n_shingles") * 100 >= F.greatest("x.n_shingles", "y.n_shingles") * similarity_percent)
            & (differing * (100 + similarity_percent) <= allowed))
    return (one.join(other, once & near)
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def _near_enough(similarity_percent: int):
    """Keep the pairs whose sketches don't show that the sets differ too much."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, x, y in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4)):
                x, y = (o.values.to_numpy().view(np.uint64) for o in (x, y))
                x, y = sorted((o[SKETCH_WORDS:] if len(o) > SKETCH_WORDS else o for o in (x, y)), key=len)
                # The longer sketch folds onto the shorter one.
                differing = int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())
                keep.append(differing * (100 + similarity_percent) <= n * (100 - similarity_percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def plausible(pairs: DataFrame, prints: DataFrame, similarity_percent: int) -> DataFrame:
    """The distinct ``pairs`` that can reach the threshold by the ``n_shingles`` and ``sketch`` of their sets."""
    sets = prints.where("n_shingles > 0").select("doc_id", "n_shingles", "sketch")
    both = pairs.join(sets.toDF("a", "n_a", "of_a"), "a").join(sets.toDF("b", "n_b", "of_b"), "b")
    smaller, larger = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    return (both.where(smaller * 100 >= larger * similarity_percent)
            .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "of_a", "of_b")
            .mapInArrow(_near_enough(similarity_percent), "a long, b long").distinct())


def _confirmed(pairs: DataFrame, docs: DataFrame, similarity_percent: int, shingle_words: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    # While they are few, the ids go to the texts and not the texts to the ids.
    wanted = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = (docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(shingle_words), "doc_id long, shingles array<long>"))
    both = (pairs.join(sets.toDF("a", "set_of_a"), "a").join(sets.toDF("b", "set_of_b"), "b")
            .withColumn("shared", F.size(F.array_intersect("set_of_a", "set_of_b"))))
    union = F.size("set_of_a") + F.size("set_of_b") - F.col("shared")
    return both.where(F.col("shared") * 100 >= union * similarity_percent).select("a", "b")


def near_duplicates(docs: DataFrame, similarity_percent: int = 80, shingle_words: int = 5,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of at
    least ``similarity_percent``; ``component_id`` is the smallest id reachable over
    links and ``kept`` marks the document that bears it. Null, empty and wordless
    texts have an empty set and stand alone. Rows that share an id count as one
    document. A row with a null id stands alone, is kept, and has a null component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prints = checkpointed(docs.mapInArrow(_fingerprints(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, "
                                          "buckets array<long>, sketch array<long>"))

    distinct = checkpointed(prints.where("doc_id is not null and n_shingles > 0").groupBy("set_a", "set_b")
                            .agg(F.min("doc_id").alias("same_as")))
    same = checkpointed(prints.where("doc_id is not null and n_shingles > 0").select("doc_id", "set_a", "set_b").join(distinct, ["set_a", "set_b"]))
    copies = broadcast_if_small(same.where("doc_id <> same_as").select("doc_id", "set_a", "set_b").distinct())
    searched = prints.where("doc_id is not null and n_shingles > 0").join(copies, ["doc_id", "set_a", "set_b"], "left_anti")
    pairs = checkpointed(plausible(candidate_links(searched.select("doc_id", "buckets")), prints, similarity_percent))
    links = checkpointed(_confirmed(pairs, docs, similarity_percent, shingle_words))

    groups = checkpointed(connected_components(links, "a", "b"))
    # Most documents are searched and bear the id of their group, so only the others are listed.
    others = (prints.select("doc_id").distinct().join(searched.select("doc_id", F.lit(True).alias("searched")).distinct(), "doc_id", "left")
              .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").where("searched is null or component <> doc_id")
              .select("doc_id", F.when(F.col("searched"), F.coalesce("component", "doc_id")).alias("group"), F.lit(True).alias("listed")))
    grouped = (docs.where("doc_id is not null").join(broadcast_if_small(checkpointed(others)), "doc_id", "left")
               .where("listed is null or group is not null").select("doc_id", "text", F.coalesce("group", "doc_id").alias("group")))
    common = spark.sparkContext.broadcast(common_parts(docs, shingle_words, similarity_percent))
    slices = max(shuffle_partitions(spark), (prints.agg(F.sum("n_shingles")).first()[0] or 0) // SLICE_NAMES)
    names = checkpointed(grouped.mapInArrow(_packed_lookups(shingle_words, similarity_percent, common, slices), _PACKED)
                         .groupBy("slice").applyInArrow(_of_several_groups, "doc_id long, name long, following long"))
    sets = searched.select("doc_id", "n_shingles", F.slice("sketch", 1, SKETCH_WORDS).alias("sketch"))
    names = names.select("doc_id", F.array("name").alias("names"), F.array("following").alias("following"))
    missed = links_between_groups(names, sets, groups, similarity_percent)
    missed = checkpointed(plausible(missed, prints, similarity_percent))
    links = links.unionByName(_confirmed(missed, docs, similarity_percent, shingle_words))

    # Ids are the nodes, so sets that share an id end in one component as well.
    groups = connected_components(links, "a", "b")
    found = (same.select("doc_id", "same_as").join(groups.withColumnRenamed("node", "same_as"), "same_as", "left")
             .groupBy("doc_id").agg(F.min(F.coalesce("component", "same_as")).alias("component_id")))
    result = prints.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
