"""Near-duplicate documents: an exact join on the overlap of their sets of word shingles.

In any order that all sets follow, sets that overlap by 75% share one of the
first quarter of their shingles, and as many more of them as are added to that
part. Here a sixteenth is added, and rare shingles come first. An index lists,
for each shingle, the sets that have it in their first part and at which
position; sizes, positions and the number of listed items before them tell which
entries of a list can be skipped.

Equal sets count as one. Of the others, each first compares itself with one
set that shares its earliest shingles. Sets close to such an anchor then take
over its answers: how far the anchor is from a third set bounds how far they
are, so groups of near copies are told apart by their anchors alone, and only
pairs that the bounds leave open are compared. No link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trawler.llm.counters import count_hashes
from trawler.llm.words import blocks_of, find_words, from_planes, mixed, ngrams, planes, slices
from trawler.operators.links import linked_groups
from trawler.session import new_work_dir, store

SHINGLE = 5
COUNTERS = 1 << 21
LEVELS = 16  # levels of frequency for each doubling of a shingle's counter
MORE = 16  # one in so many shingles is added to a set's first part, and must be shared on top
BLOCK_ITEMS = 4_000_000  # shingles of all sets for each block of the index, about a third of them listed
HELD_PAIRS = 1_000_000  # pairs that a task adds up before it hands them on
EARLY = 8  # lists that decide on a set's anchor
SPARE = np.uint64(15)  # 48 bits are enough to tell the shingles of two sets apart
FAR = 0.25  # the largest distance of a link: 1 less the shared part of the union


def _cells(items: np.ndarray) -> np.ndarray:
    """A counter for each 63-bit number."""
    return (items >> np.uint64(63 - (COUNTERS.bit_length() - 1))).astype(np.int64)


def shingle_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Each text's distinct shingles, as sorted 63-bit numbers."""
    words = find_words(batch.column("text"), lower=True)
    hashes, doc = ngrams(words, SHINGLE)
    hashes >>= np.uint64(1)
    first = np.searchsorted(doc, np.arange(batch.num_rows + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    size = np.diff(words.first)
    for row in np.flatnonzero((size > 0) & (size < SHINGLE)):  # a short text is one shingle
        value = mixed(size[row:row + 1].astype(np.uint64))
        for word in range(words.first[row], words.first[row + 1]):
            value = mixed(value ^ words.hashes[word:word + 1])
        sets[row] = value >> np.uint64(1)
    return sets


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key of each set; equal sets have equal keys."""
    sizes = np.array([len(s) for s in sets], np.uint64)
    total = np.concatenate([[0], np.cumsum(mixed(np.concatenate([*sets, np.empty(0, np.uint64)])), dtype=np.uint64)]).astype(np.uint64)
    ends = np.cumsum(sizes).astype(np.int64)
    return mixed(total[ends] - total[ends - sizes.astype(np.int64)] + sizes).view(np.int64)


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """A level from 0 to 255 for each counter, higher for fuller ones; the mean is at 64.

    Other shingles on the same counter add about the mean, so levels are narrow enough to show small excesses.
    """
    above_mean = np.log2((counts + 1) / (counts.mean() + 1))
    return np.clip(64 + LEVELS * above_mean, 0, 255).astype(np.uint8)


def _index_requests(batch: pa.RecordBatch, levels: np.ndarray, blocks: int) -> Iterator[pa.RecordBatch]:
    """The first parts of the slice's distinct sets, for each block of the index."""
    sets = shingle_sets(batch)
    keys, rows = np.unique(set_keys(sets), return_index=True)
    sets = [sets[row] for row in rows]
    sizes = np.array([len(s) for s in sets], np.int64)
    firsts = np.where(sizes > 0, sizes - (3 * sizes + 3) // 4 + 1 + sizes // MORE, 0)
    if not firsts.sum():
        return
    hashes = np.concatenate([s[np.argsort(levels[_cells(s)], kind="stable")[:n]] for s, n in zip(sets, firsts, strict=True)])
    owner = np.repeat(np.arange(len(sets)), firsts)
    position = np.arange(len(hashes)) - np.repeat(np.cumsum(firsts) - firsts, firsts)
    spread = mixed(hashes)  # first parts hold low numbers, which must not decide on the block
    order = np.argsort(spread)
    spread, owner, position = spread[order], owner[order], position[order]
    ends = np.searchsorted(blocks_of(spread, blocks), np.arange(blocks + 1))
    for b in range(blocks):
        part = slice(ends[b], ends[b + 1])
        if ends[b] < ends[b + 1]:
            used, local = np.unique(owner[part], return_inverse=True)
            yield pa.record_batch({
                "block": pa.array([b], pa.int32()), "keys": pa.array([keys[used].tobytes()]),
                "sizes": pa.array([sizes[used].tobytes()]),
                "hashes": pa.array([planes(np.diff(spread[part], prepend=np.uint64(0)))]),
                "owner": pa.array([local.astype(np.uint16).tobytes()]),
                "position": pa.array([np.minimum(position[part], 65535).astype(np.uint16).tobytes()])})


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``shingle, key, size, position, least`` where several sets list a shingle.

    ``least`` is the smallest size in the list that is large enough for a link.
    """
    blocks: dict[int, list[dict]] = {}
    for batch in batches:
        for row in range(batch.num_rows):
            blocks.setdefault(batch.column("block")[row].as_py(), []).append(
                {name: batch.column(name)[row] for name in batch.schema.names})
    for requests in blocks.values():
        read = lambda name, kind: [np.frombuffer(r[name].as_buffer(), kind) for r in requests]
        owner = read("owner", np.uint16)
        key, size = (np.concatenate([x[o] for x, o in zip(read(name, np.int64), owner, strict=True)]) for name in ("keys", "sizes"))
        hashes = np.concatenate([np.cumsum(from_planes(r["hashes"]), dtype=np.uint64) for r in requests])
        position = np.concatenate(read("position", np.uint16)).astype(np.int64)
        order = np.argsort(hashes, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
        order = order[np.repeat(np.diff(np.append(first, len(order))) > 1, np.diff(np.append(first, len(order))))]
        order = order[np.lexsort((key[order], size[order], hashes[order]))]
        hashes, key, size, position = hashes[order], key[order], size[order], position[order]
        new = np.append(True, (np.diff(hashes) != 0) | (np.diff(key) != 0))[:len(key)]
        hashes, key, size, position = hashes[new], key[new], size[new], position[new]
        first = np.flatnonzero(np.append(True, np.diff(hashes) != 0)[:len(key)])
        counts = np.diff(np.append(first, len(key)))
        several = np.repeat(counts > 1, counts)
        start = np.repeat(np.arange(len(first)), counts) * (size.max(initial=0) + 1)
        least = size[np.searchsorted(start + size, start + (3 * size + 3) // 4)]
        yield pa.record_batch({"shingle": pa.array(hashes.view(np.int64)[several]), "key": pa.array(key[several]),
                               "size": pa.array(size[several]), "position": pa.array(position[several]),
                               "least": pa.array(least[several])})


def _marks(keys: DataFrame) -> np.ndarray:
    """A table of fixed size that marks the set keys in column ``key``, packed to bits."""
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield _marks_of(batch.column("key").to_numpy())

    return np.packbits(count_hashes(keys.select("key"), wanted, COUNTERS) > 0)


def _marks_of(keys: np.ndarray) -> np.ndarray:
    return _cells(mixed(keys.view(np.uint64)) >> np.uint64(1))


def _listed_sets(texts: DataFrame, lists: DataFrame) -> DataFrame:
    """``key, items``: the full sets that ``lists`` mention, and few others."""
    shared = texts.sparkSession.sparkContext.broadcast(_marks(lists))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, seen = np.unpackbits(shared.value).astype(bool), set()
        for batch in slices(batches):
            sets = shingle_sets(batch)
            keys = set_keys(sets)
            rows = []
            for row in np.flatnonzero(marked[_marks_of(keys)]):
                if keys[row] not in seen:
                    seen.add(keys[row])
                    rows.append(row)
            yield pa.record_batch({"key": pa.array(keys[rows]), "items": pa.array(
                [planes(np.diff(sets[r] >> SPARE, prepend=np.uint64(0))) for r in rows], pa.binary())})

    return texts.mapInArrow(full_sets, "key long, items binary")


def _only(sets: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``sets`` that ``keys`` mention, and few others, so that the rest need not be shuffled."""
    shared = sets.sparkSession.sparkContext.broadcast(_marks(keys))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(marked[_marks_of(batch.column("key").to_numpy())]))

    return sets.mapInArrow(select, sets.schema)


def _overlaps(sets: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """``pairs`` of set keys ``a, b`` with ``distance`` and ``linked``, from the full ``sets``.

    A set with many partners is copied once for every 64.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for one, other in zip(batch.column("items"), batch.column("others"), strict=True):
                both = np.concatenate([np.cumsum(from_planes(items), dtype=np.uint64) for items in (one, other)])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                union = len(both) - common
                found.append((1 - common / union, 100 * common >= 75 * union))
            distance, linked = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"),
                                   "distance": pa.array(distance, pa.float64()), "linked": pa.array(linked, pa.bool_())})

    many = store(pairs.groupBy("a").count().filter("count > 64")
                 .select("a", F.ceil(F.col("count") / 64).cast("int").alias("parts")), f"{folder}/many")
    dealt = pairs.select("a", "b").join(many, "a", "left").select(
        "a", "b", F.pmod(F.xxhash64("b"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"))
    firsts = (_only(sets, pairs.select(F.col("a").alias("key"))).withColumnsRenamed({"key": "a"}).join(many, "a", "left")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts"))
    seconds = _only(sets, pairs.select(F.col("b").alias("key")))
    joined = (dealt.join(firsts, ["a", "part"])
              .join(seconds.select(F.col("key").alias("b"), F.col("items").alias("others")), "b")
              .select("a", "b", "items", "others"))
    # Equal sets of several tasks give a pair several times.
    return store(joined.mapInArrow(compare, "a long, b long, distance double, linked boolean").distinct(), f"{folder}/overlaps")


def _merged_lists(entries: DataFrame, by: str) -> DataFrame:
    """Lists with the same members as one, with the number of ``lists`` merged.

    A passage that several sets share gives a list for each of its shingles, all
    alike. Two hashes of all its members tell a list from others.
    """
    members = Window.partitionBy("shingle")
    first, second = (F.bit_xor(F.xxhash64(by, F.lit(n))).over(members) for n in (1, 2))
    return (entries.withColumn("first", first).withColumn("second", second)
            .groupBy("first", "second", by, "component").agg(
                F.count("*").alias("lists"), F.max("before").alias("before"), F.max("rest").alias("rest"),
                F.min("smallest").alias("smallest"), F.max("largest").alias("largest")))


def _pairs_on_lists(columns: dict[str, np.ndarray]) -> Iterator[np.ndarray]:
    """Positions ``i, j`` of entries on the same list that may hold a link.

    Entries come by list and size. All are compared with the next one, then with
    the one after that, and so on. An entry drops out at its first partner that is
    too large, so the rest of the list, which is larger still, is skipped.
    """
    on, smallest, largest = columns["list"], columns["smallest"], columns["largest"]
    at, step = np.arange(len(on)), 1
    while True:
        at = at[at + step < len(on)]
        at = at[(on[at] == on[at + step]) & (4 * largest[at] >= 3 * smallest[at + step])]
        if not len(at):
            return
        i, j = at, at + step
        most = np.minimum(columns["before"][i], columns["before"][j]) + np.minimum(columns["rest"][i], columns["rest"][j])
        near = (columns["component"][i] != columns["component"][j]) & (7 * most >= 3 * (smallest[i] + smallest[j]))
        yield np.stack([i[near], j[near]])
        step += 1


def _added_up(found: list[np.ndarray]) -> np.ndarray:
    """Rows ``a, b, lists, smallest_a, smallest_b, largest`` with one column for each pair."""
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort(rows[1::-1])]
    first = np.flatnonzero(np.append(True, (np.diff(rows[:2]) != 0).any(0))[:rows.shape[1]])
    if not len(first):
        return rows
    return np.stack([rows[0, first], rows[1, first], np.add.reduceat(rows[2], first), np.minimum.reduceat(rows[3], first),
                     np.minimum.reduceat(rows[4], first), np.maximum.reduceat(rows[5], first)])


def _walk_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that lists bring together, with what their common lists say of them.

    A pair comes once, or once for each time that the task holds too many.
    """
    names = ["a", "b", "lists", "smallest_a", "smallest_b", "largest"]
    found, held, waiting = [np.empty((6, 0), np.int64)], 0, None
    for batch in chain(batches, [None]):
        if batch is not None:
            new = {name: batch.column(name).to_numpy() for name in batch.schema.names}
            waiting = new if waiting is None else {name: np.concatenate([waiting[name], new[name]]) for name in new}
        if waiting is None:
            continue
        new_list = np.append(True, (np.diff(waiting["first"]) != 0) | (np.diff(waiting["second"]) != 0))[:len(waiting["first"])]
        upto = len(new_list) if batch is None else int(np.flatnonzero(new_list)[-1]) if new_list.any() else 0  # the last list may go on
        whole = {name: column[:upto] for name, column in waiting.items()} | {"list": np.cumsum(new_list)[:upto]}
        waiting = {name: column[upto:] for name, column in waiting.items()}
        for i, j in _pairs_on_lists(whole):
            i, j = np.where(whole["component"][i] < whole["component"][j], (i, j), (j, i))
            found.append(np.stack([whole["member"][i], whole["member"][j], whole["lists"][i], whole["smallest"][i], whole["smallest"][j],
                                   np.maximum(whole["largest"][i], whole["largest"][j])]))
            held += len(i)
            if held > HELD_PAIRS:
                found = [_added_up(found)]
                held = found[0].shape[1]
                if held > HELD_PAIRS // 2:
                    yield pa.record_batch([pa.array(column) for column in found[0]], names=names)
                    found, held = [np.empty((6, 0), np.int64)], 0
    yield pa.record_batch([pa.array(column) for column in _added_up(found)], names=names)


def _candidates(entries: DataFrame, by: str) -> DataFrame:
    """Pairs ``by_a, by_b`` of different components that may hold a link, for entries of a set or a group of sets.

    An entry has the range of its sets' sizes, the most listed items ``before`` it
    and the longest ``rest``. Those skip list entries: two sets that share an item
    can have no more in common than the fewer items before it and the shorter rest.
    A pair's shared lists and all that the larger set has outside its first part
    must be enough for a link.
    """
    unlisted = 3 / 4 - 1 / MORE
    tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = _merged_lists(entries, by).withColumnRenamed(by, "member").repartition(tasks, "first", "second")
    pairs = lists.sortWithinPartitions("first", "second", "smallest").mapInArrow(
        _walk_lists, "a long, b long, lists long, smallest_a long, smallest_b long, largest long")
    return (pairs.groupBy("a", "b").agg(F.sum("lists").alias("shared"), F.min("smallest_a").alias("smallest_a"),
                                        F.min("smallest_b").alias("smallest_b"), F.max("largest").alias("largest"))
            .filter(7 * (F.col("shared") + 1 + unlisted * F.col("largest")) >= 3 * (F.col("smallest_a") + F.col("smallest_b")))
            .select(F.col("a").alias(f"{by}_a"), F.col("b").alias(f"{by}_b")))


def group_near_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents``.

    Texts are split at ASCII white space, with A-Z in lower case. A text's set
    holds its runs of five words; a shorter text is one run. Two documents link
    when their sets share at least 75% of their union. ``component_id`` is the
    least ``doc_id`` reachable over links, itself included.

    A null text, and one without words, has no shingle and no link. Rows
    without an id link like others; a group without any id has none. Repeated
    rows, and all rows of equal text, are in one group. Other columns are
    ignored.
    """
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "near-documents")
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slices(batches):
            yield _cells(np.concatenate([*shingle_sets(batch), np.empty(0, np.uint64)]))

    counts = count_hashes(texts, items, COUNTERS)
    shared = spark.sparkContext.broadcast(frequency_levels(counts))
    # A task holds a whole block, so there are more blocks for more texts, not larger ones.
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(counts.sum()) // BLOCK_ITEMS + 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield from _index_requests(batch, shared.value, blocks)

    listed = texts.mapInArrow(ask, "block int, keys binary, sizes binary, hashes binary, owner binary, position binary")
    lists = listed.repartitionById(blocks, "block").mapInArrow(
        _shared, "shingle long, key long, size long, position long, least long")
    # Only listed items can be shared. Where those before an entry and all after it are too
    # few for a link with even the smallest possible partner, the entry is skipped.
    # A set with a link shares the items that were added to its first part, so it is on that many lists.
    earlier = F.count("*").over(Window.partitionBy("key").orderBy("position")) - 1
    lists = lists.withColumn("before", earlier).withColumn("listed_on", F.count("*").over(Window.partitionBy("key")))
    lists = store(lists.withColumn("rest", F.col("size") - F.col("position"))
                  .filter(MORE * (F.col("listed_on") + 1) >= F.col("size")).filter(7 * (F.col("before") + F.col("rest")) >= 3 * (F.col("size") + F.col("least")))
                  .select("shingle", "key", "size", "before", "rest", (F.col("position") - F.col("before")).alias("own")),
                  f"{folder}/lists")

    sets = store(_listed_sets(texts, lists), f"{folder}/sets")

    # Each set's anchor, from its earliest lists: of the sets of about its size, the one
    # with the fewest items of its own, which is the middle of a group of edited copies.
    early = lists.filter(F.col("before") < EARLY).withColumn("scale", F.floor(F.log("size") / F.log(F.lit(4 / 3))))
    middle = early.groupBy("shingle", "scale").agg(F.min_by("key", F.struct("own", "key")).alias("lead"))
    votes = early.join(middle, ["shingle", "scale"]).filter("key != lead").groupBy("key", "lead").count()
    chosen = votes.groupBy(F.col("key").alias("b")).agg(F.max_by("lead", F.struct("count", "lead")).alias("a"))
    stars = _overlaps(sets, store(chosen, f"{folder}/chosen"), f"{folder}/stars").filter("linked")
    groups = linked_groups(stars.select("a", "b"))
    members = store(groups.join(stars.select(F.col("b").alias("id"), F.col("a").alias("anchor"), "distance"), "id", "left")
                    .select(F.col("id").alias("key"), "component", F.coalesce("anchor", "id").alias("anchor"),
                            F.coalesce("distance", F.lit(0.0)).alias("distance")), f"{folder}/members")

    # Lists that hold more than one group so far.
    entries = (lists.join(members, "key", "left")
               .select("shingle", "key", "before", "rest", F.col("size").alias("smallest"), F.col("size").alias("largest"),
                       F.coalesce("component", "key").alias("component"), F.coalesce("anchor", "key").alias("anchor"),
                       F.coalesce("distance", F.lit(0.0)).alias("distance")))
    mixed_lists = (entries.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .filter("low < high").select("shingle"))
    entries = store(entries.join(mixed_lists, "shingle"), f"{folder}/entries")
    by_anchor = entries.groupBy("shingle", "anchor", "component").agg(
        F.max("before").alias("before"), F.max("rest").alias("rest"), F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"))
    pairs = _candidates(by_anchor, "anchor").withColumnsRenamed({"anchor_a": "a", "anchor_b": "b"})
    between = _overlaps(sets, store(pairs, f"{folder}/pairs"), f"{folder}/anchors")
    links = stars.unionByName(between.filter("linked")).select("a", "b")
    groups = linked_groups(links)

    # Distances obey the triangle inequality: sets of two groups can be near only if their anchors are near enough.
    reach = store(members.groupBy("anchor").agg(F.max("distance").alias("reach")), f"{folder}/reach")
    reached = lambda end: reach.select(F.col("anchor").alias(end), F.col("reach").alias(f"reach_{end}"))
    grouped = lambda end: groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}"))
    slack = F.coalesce("reach_a", F.lit(0.0)) + F.coalesce("reach_b", F.lit(0.0))
    unsure = (between.filter(~F.col("linked")).join(reached("a"), "a", "left").join(reached("b"), "b", "left")
              .filter((slack > 0) & (F.col("distance") - slack <= FAR + 1e-9))
              .join(grouped("a"), "a", "left").join(grouped("b"), "b", "left")
              .filter(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b", "distance"))
    unsure = store(unsure, f"{folder}/unsure")
    if not unsure.isEmpty():
        anchors = unsure.select(F.explode(F.array("a", "b")).alias("anchor")).distinct()
        open_pairs = _candidates(entries.join(anchors, "anchor"), "key").withColumnsRenamed({"key_a": "a", "key_b": "b"})
        own = lambda end: entries.select(F.col("key").alias(end), F.col("anchor").alias(f"anchor_{end}"),
                                         F.col("distance").alias(f"distance_{end}")).distinct()
        near = (open_pairs.join(own("a"), "a").join(own("b"), "b")
                .join(unsure.withColumnsRenamed({"a": "anchor_a", "b": "anchor_b"}), ["anchor_a", "anchor_b"])
                .filter(F.col("distance") - F.col("distance_a") - F.col("distance_b") <= FAR + 1e-9).select("a", "b"))
        rest = _overlaps(sets, store(near, f"{folder}/near"), f"{folder}/rest")
        groups = linked_groups(links.unionByName(rest.filter("linked").select("a", "b")))
    return _labelled(texts, groups, folder)


def _labelled(texts: DataFrame, groups: DataFrame, folder: str) -> DataFrame:
    """Each row with its group's least ``doc_id``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                                   "key": pa.array(set_keys(sets))})

    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = store(texts.mapInArrow(measure, f"doc_id {kind}, n_shingles long, key long"), f"{folder}/rows")
    classes = rows.filter("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("least"))
    named = store(classes.join(groups.withColumnRenamed("id", "key"), "key", "left")
                  .select("key", "least", F.coalesce("component", "key").alias("component")), f"{folder}/classes")
    least = store(named.groupBy("component").agg(F.min("least").alias("component_id")), f"{folder}/least")
    labels = store(named.join(least, "component").select("key", "component_id"), f"{folder}/labels")
    return rows.join(labels, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
