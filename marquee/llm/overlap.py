"""Groups of documents whose sets of word n-grams overlap strongly (exact Jaccard join).

N-grams are hashed into groups.  Two sets that differ in at most d n-grams
agree fully on at least one of any d + 1 groups, so sharing a group's content is a
search key that misses no pair.  The numbers of n-grams in each group make a
set a point of small counts: the sum of the smaller coordinates of two points
bounds the overlap of their sets from above and rules out most other
candidates, before the rest are compared n-gram by n-gram.

Similar sets mostly share more keys than one, so each set can spare its most
common keys, which chance puts into many unrelated sets.

Equal sets are joined as one.  Sets that share a key are compared with one or
two of them first.  Where some are still apart, the points go into an R-tree,
which finds the pairs left to compare, so large groups of near copies never
become rows of all their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.text import byte_texts, mix, name_windows, read_documents, text_blocks, word_hashes
from marquee.session import Steps, stored

COORDINATES = 192
PAGE = 512


def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each class, and how far a pair may differ whose smaller set is in it.

    Sets that are similar enough lie in the same class or in neighbouring ones.
    """
    starts, differences = [1], []
    while starts[-1] <= largest:
        last = starts[-1] * 100 // percent
        differences.append((100 - percent) * (last + last * 100 // percent) // (100 + percent))
        starts.append(last + 1)
    return np.array(starts), np.array(differences + [0])


def text_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram names of all texts and how many each has; a shorter text is one n-gram."""
    hashes, counts = word_hashes([text.lower() for text in texts])
    owner = np.repeat(np.arange(len(counts)), counts)
    names = name_windows(hashes, width)
    inside = owner[: len(names)] == owner[width - 1 :][: len(names)]
    names, owner = names[inside], owner[: len(inside)][inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        ends = np.cumsum(counts)
        whole = np.array([name_windows(hashes[ends[i] - counts[i] : ends[i]], int(counts[i]))[0] + np.uint64(counts[i]) for i in short], np.uint64)
        names, owner = np.concatenate([names, mix(whole)]), np.concatenate([owner, short])
    order = np.lexsort((names, owner))
    names, owner = names[order], owner[order]
    fresh = np.append(True, (names[1:] != names[:-1]) | (owner[1:] != owner[:-1]))[: len(names)]
    return names[fresh], np.bincount(owner[fresh], minlength=len(texts))


def group_keys(names: np.ndarray, size_class: int, least: int, difference: int) -> tuple[np.ndarray, int]:
    """Keys for the contents of groups of n-grams, and how many groups are filled.

    Sets that differ in up to ``difference`` n-grams share a key.  The last bit
    of a key tells odd size classes from even ones.

    Empty groups are alike in many sets.  There are some more groups than
    ``difference + 1``, enough for sets of ``least`` n-grams or more to nearly
    always fill over ``difference`` of them.  One of these is then the same in
    any set that is close enough, and the empty ones need no key.
    """
    groups = difference + 1 + math.ceil(3 * difference * math.exp(-least / (difference + 1)))
    seed = np.uint64(size_class * 0x1000193 + 1)
    with np.errstate(over="ignore"):
        group = (((mix(names ^ seed) >> np.uint64(33)) * np.uint64(groups)) >> np.uint64(31)).astype(np.int64)
        content = np.zeros(groups, dtype=np.uint64)
        np.add.at(content, group, mix(names + seed))
        # 48 bits travel lighter; a chance match only adds a candidate.
        keys = mix(content + mix(np.arange(groups, dtype=np.uint64) + (seed << np.uint64(32)))) >> np.uint64(17)
    keys = keys << np.uint64(1) | np.uint64(size_class % 2)
    filled = np.bincount(group, minlength=groups) > 0
    count = int(filled.sum())
    return keys[filled] if count > difference else keys, count


def set_keys(names: np.ndarray, starts: np.ndarray, differences: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """All keys of a set, and how many of its even and of its odd ones it can spare.

    Each difference between two sets changes one group at most.  So they share
    all filled groups but as many as their sizes let them differ in, and one
    shared key is enough.
    """
    size = len(names)
    at = int(np.searchsorted(starts, size, side="right")) - 1
    keys, spare = [], [0, 0]
    for size_class, largest_other in ((at - 1, int(starts[at]) - 1), (at, size * 100 // percent)):
        if size_class >= 0:
            own, filled = group_keys(names, size_class, int(starts[size_class]), int(differences[size_class]))
            keys.append(own)
            spare[size_class % 2] = max(0, filled - 1 - (100 - percent) * (size + largest_other) // (100 + percent))
    return np.concatenate(keys), spare


def set_name(names: np.ndarray) -> int:
    """One 64-bit name for a whole set of n-grams."""
    return int(mix(np.add.reduce(mix(names), keepdims=True) + np.uint64(len(names))).view(np.int64)[0])


def row_name() -> Column:
    """Tells rows apart by id and text, as an id may be null or stand for several texts."""
    return F.xxhash64("doc_id", "text").alias("row_name")


def sign_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``row_name``, ``n_shingles``, ``set_id`` (null for an empty set), packed ``keys`` and ``spare`` of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            names, sizes = text_sets(byte_texts(batch), width)
            starts, differences = size_classes(percent, int(sizes.max(initial=1)))
            ends = np.cumsum(sizes)
            set_ids, keys, spare = [], [], []
            for size, end in zip(sizes, ends):
                own = names[end - size : end]
                if not size:
                    set_ids.append(None)
                    keys.append(np.empty(0, np.uint64))
                    spare.append([0, 0])
                    continue
                set_ids.append(set_name(own))
                for column, value in zip((keys, spare), set_keys(own, starts, differences, percent)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_name"), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.int64()), pa.array([own.tobytes() for own in keys], pa.binary()), pa.array(spare, pa.list_(pa.int32()))],
                names=["doc_id", "row_name", "n_shingles", "set_id", "keys", "spare"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", row_name()).mapInArrow(sign, f"doc_id {kind}, row_name long, n_shingles long, set_id long, keys binary, spare array<int>")


def once_each(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows``, with only one of those that share a ``row_name`` listed in ``repeated``.

    Few names repeat, so only their rows are gathered; the long rest stays in place.
    """
    single = rows.join(repeated, "row_name", "left_anti")
    return single.unionByName(rows.join(repeated, "row_name", "left_semi").dropDuplicates(["row_name"]))


def key_rows(sets: DataFrame) -> DataFrame:
    """One row (``key``, ``set_id``) for each packed key."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                keys = part.column("keys").to_pylist()
                counts = np.fromiter((len(own) // 8 for own in keys), np.int64, len(keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(b"".join(keys), np.int64)), part.column("set_id").take(pa.array(np.repeat(np.arange(len(keys)), counts)))],
                    names=["key", "set_id"],
                )

    return sets.select("set_id", "keys").mapInArrow(unpack, "key long, set_id long")


def set_contents(docs: DataFrame, chosen: DataFrame, repeated: DataFrame, width: int) -> DataFrame:
    """``set_id``, ``size``, ``point`` (group counts) and ``text`` of the rows whose ``row_name`` is in ``chosen``.

    Texts stand for their n-grams here, because they compress far better.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            names, sizes = text_sets(byte_texts(batch), width)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            group = (names % np.uint64(COORDINATES)).astype(np.int64)
            points = np.bincount(owner * COORDINATES + group, minlength=len(sizes) * COORDINATES).astype(np.int32)
            point = pa.ListArray.from_arrays(np.arange(0, len(points) + 1, COORDINATES, dtype=np.int32), pa.array(points))
            set_ids = [set_name(own) for own in np.split(names, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(set_ids, pa.int64()), pa.array(sizes, pa.int64()), point, batch.column("text")], names=["set_id", "size", "point", "text"])

    texts = once_each(docs.select("text", row_name()).join(chosen, "row_name", "left_semi"), repeated)
    return texts.select("text").mapInArrow(describe, "set_id long, size long, point array<int>, text string")


def similar_enough(overlap: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (F.col("a_size") + F.col("b_size") - overlap)


def verify_pairs(pairs: DataFrame, contents: DataFrame, width: int, percent: int, steps: Steps) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose sets are similar enough."""

    def side(name: str, *columns: str) -> DataFrame:
        return contents.select(F.col("set_id").alias(name), *(F.col(column).alias(f"{name}_{column}") for column in columns))

    bound = F.aggregate(F.zip_with("a_point", "b_point", lambda a, b: F.least(a, b)), F.lit(0), lambda total, least: total + least)
    near = pairs.join(side("a", "size", "point"), "a").join(side("b", "size", "point"), "b").filter(similar_enough(bound, percent)).select("a", "b")
    # Stored, their size is known, and only texts that they name are moved.
    near = steps.store(near, "near-pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "b_text"):
            # Many pairs have the same first text, which is read once.
            first = batch.column("a_text").dictionary_encode()
            sides = []
            for texts in (first.dictionary, batch.column("b_text")):
                names, sizes = text_sets(texts.cast(pa.binary()).to_pylist(), width)
                sides.append(np.split(names, np.cumsum(sizes)[:-1]))
            keep = []
            for one, other in zip(first.indices.to_pylist(), sides[1]):
                one = sides[0][one]
                overlap = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * overlap >= percent * (len(one) + len(other) - overlap))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    others = side("b", "text").join(near.select("b"), "b", "left_semi")
    return near.join(side("a", "text"), "a").join(others, "b").mapInArrow(compare, "a long, b long")


def tree_candidates(points: DataFrame, percent: int, steps: Steps, page_size: int = PAGE) -> DataFrame:
    """Pairs (a, b) of ``points`` in one cluster, with different labels, whose counts allow enough overlap.

    ``points`` has ``set_id``, ``label``, ``cluster``, ``size`` and ``point``.
    Each cluster's points are the leaves of an R-tree: dealt by size into pages
    of about ``page_size`` and described by the largest coordinates of each page.  Page pairs
    whose largest coordinates rule out enough overlap are skipped; the others
    are compared point by point within a task, so that no row is made for a
    pair that the counts rule out.
    """
    # Places follow from how many sets of a cluster have each size, so no task orders a whole cluster.
    sizes = points.groupBy("cluster", "size").agg(F.count("*").alias("alike"))
    smaller = F.sum("alike").over(Window.partitionBy("cluster").orderBy("size")) - F.col("alike")
    placed = points.join(sizes.withColumn("smaller", smaller), ["cluster", "size"])
    place = F.col("smaller") + F.col("alike") * F.pmod(F.xxhash64("set_id"), F.lit(1 << 20)) / (1 << 20)
    entry = F.struct("set_id", "label", "size", "point")
    corner = F.array(*(F.max(F.get("point", F.lit(i))) for i in range(COORDINATES)))
    pages = (
        placed.withColumn("page", F.floor(place / page_size))
        .groupBy("cluster", "page")
        .agg(F.collect_list(entry).alias("entries"), corner.alias("corner"), F.min("size").alias("least"), F.max("size").alias("most"))
    )
    pages = steps.store(pages, "pages")
    one, other = (pages.select("cluster", *(F.col(name).alias(f"{side}_{name}") for name in pages.columns[1:])) for side in ("a", "b"))
    bound = F.aggregate(F.zip_with("a_corner", "b_corner", lambda a, b: F.least(a, b)), F.lit(0), lambda total, least: total + least)
    # Pages are in order of size, so b's smallest set is no smaller than a's.
    fits = (100 * F.col("a_most") >= percent * F.col("b_least")) & ((100 + percent) * bound >= percent * (F.col("a_least") + F.col("b_least")))
    met = one.drop("a_entries").join(other.drop("b_entries"), "cluster").filter((F.col("a_page") <= F.col("b_page")) & fits).select("cluster", "a_page", "b_page")
    # Entries come by page, so the pairs of a large cluster are spread over many tasks.
    for side, table in (("a", one), ("b", other)):
        met = met.join(table.select("cluster", f"{side}_page", f"{side}_entries"), ["cluster", f"{side}_page"])
    met = met.select("a_entries", "b_entries")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = []
                for column in ("a_entries", "b_entries"):
                    entries = batch.column(column)[row].values
                    ids, labels, sizes = (entries.field(name).to_numpy() for name in ("set_id", "label", "size"))
                    sides.append((ids, labels, sizes, entries.field("point").flatten().to_numpy().reshape(-1, COORDINATES)))
                (a, a_label, a_size, a_point), (b, b_label, b_size, b_point) = sides
                overlap = sum(np.minimum(a_point[:, i, None], b_point[None, :, i]) for i in range(COORDINATES))
                near = (100 + percent) * overlap >= percent * (a_size[:, None] + b_size[None, :])
                left, right = np.nonzero(near & (a_label[:, None] != b_label[None, :]))
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a[left], b[right])), pa.array(np.maximum(a[left], b[right]))], names=["a", "b"])

    return met.mapInArrow(compare, "a long, b long")


def connected(links: DataFrame, result: Steps) -> DataFrame:
    """``set_id`` and ``label``, the least set that links (a, b) lead to, of every linked set.

    In each round every set joins its least neighbour, and that one's.  Links
    within what has joined are dropped, so later rounds have few left.  The
    labels are stored as a step of ``result``.
    """
    steps = Steps(links.sparkSession)
    links = steps.store(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "links")
    labels = links.select(F.col("a").alias("set_id"), F.col("a").alias("label")).distinct()
    while not links.isEmpty():
        nearest = links.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("old"), F.least("a", "near").alias("near"))
        further = nearest.select(F.col("old").alias("near"), F.col("near").alias("new"))
        moves = steps.store(nearest.join(further, "near").select("old", "new"), "moves")
        labels = labels.join(moves, F.col("label") == F.col("old"), "left").select("set_id", F.coalesce("new", "label").alias("label"))
        for end in ("a", "b"):
            links = links.join(moves.withColumnRenamed("old", end), end).drop(end).withColumnRenamed("new", end)
        links = steps.store(links.filter("a != b").distinct(), "links")
    labels = result.store(labels, "labels")
    steps.clear()
    return labels


def link_sets(docs: DataFrame, sets: DataFrame, repeated: DataFrame, width: int, percent: int, steps: Steps) -> DataFrame:
    """``set_id`` and ``label``, equal for connected sets, of all sets linked to another one.

    ``sets`` has one row (``set_id``, ``row_name``, ``keys``, ``spare``) for each set, and
    ``repeated`` the names that several rows of ``docs`` share.
    """
    every = Window.partitionBy("key")
    rows = key_rows(sets).withColumn("n", F.count("*").over(every)).filter("n > 1").join(sets.select("set_id", "spare"), "set_id")
    # All sets agree on which keys are the most common, so two of them never spare all that they share.
    odd = F.col("key").bitwiseAND(F.lit(1)).cast("int")
    common = Window.partitionBy("set_id", odd).orderBy(F.desc("n"), "key")
    rows = rows.withColumn("place", F.row_number().over(common)).filter(F.col("place") > F.get("spare", odd)).select("key", "set_id")
    # The first set of a key stands for it; keys with no second set drop out.
    shared = rows.withColumn("first", F.min("set_id").over(every)).filter("set_id != first").distinct()
    shared = steps.store(shared, "shared-keys")
    members = shared.select("key", "set_id").union(shared.select("key", F.col("first").alias("set_id")).distinct())
    chosen = sets.select("row_name", "set_id").join(members.select("set_id").distinct(), "set_id", "left_semi")
    chosen = steps.store(chosen.select("row_name"), "chosen-rows")
    contents = steps.store(set_contents(docs, chosen, repeated, width), "contents")

    def ordered(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    def with_labels(rows: DataFrame, labels: DataFrame, column: str, to: str) -> DataFrame:
        own = labels.select(F.col("set_id").alias(column), F.col("label").alias("found"))
        return rows.join(own, column, "left").withColumn(to, F.coalesce("found", column)).drop("found")

    def join_groups(labels: DataFrame | None, pairs: DataFrame) -> DataFrame:
        """Labels after the similar ones of ``pairs`` are linked; sets linked before hang on their label alone."""
        links = verify_pairs(pairs, contents, width, percent, steps)
        if labels is not None:
            links = links.union(labels.filter("set_id != label").select("label", "set_id"))
        return connected(links, steps)

    labels = join_groups(None, shared.select(*ordered("set_id", "first")).distinct())

    # Keys whose members are not all connected yet.  Two members have been compared already.
    def apart(labels: DataFrame) -> DataFrame:
        rows = with_labels(members, labels, "set_id", "label")
        split = rows.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("set_id").alias("first"), F.count("*").alias("n"))
        return steps.store(rows.join(split.filter("low != high AND n > 2").drop("low", "high"), "key"), "apart")

    rows = apart(labels)
    if rows.isEmpty():
        return labels
    # Compare with each key's most central member: the original of many near copies shares the most keys with them.
    weights = rows.groupBy("set_id").agg(F.sum("n").alias("weight"))
    centres = rows.join(weights, "set_id").groupBy("key").agg(F.max(F.struct("weight", F.col("set_id").alias("hub"), F.col("label").alias("hub_label"))).alias("centre")).select("key", "centre.*")
    pairs = rows.join(centres, "key").filter("label != hub_label").select(*ordered("set_id", "hub")).distinct()
    labels = join_groups(labels, pairs)
    rows = apart(labels)
    if rows.isEmpty():
        return labels
    # A set hangs on the least first set among its own few keys, and that one on the others: many sets repeat these links.
    star = rows.select("set_id", "first", F.min("first").over(Window.partitionBy("set_id")).alias("least"))
    links = star.select(F.col("set_id").alias("a"), F.col("least").alias("b")).union(star.select("first", "least")).distinct()
    clusters = connected(links, steps).withColumnRenamed("label", "cluster")
    points = with_labels(clusters, labels, "set_id", "label").join(contents.select("set_id", "size", "point"), "set_id")
    return join_groups(labels, tree_candidates(points, percent, steps).distinct())


def other_rows(signed: DataFrame, kept: DataFrame) -> DataFrame:
    """``row_name`` of the rows of ``signed`` that have words and are not in ``kept``."""
    return signed.filter("set_id is not null").select("row_name").distinct().join(kept, "row_name", "left_anti")


def repeated_rows(signed: DataFrame) -> DataFrame:
    """Each ``row_name`` that several rows with words share."""
    return signed.filter("set_id is not null").groupBy("row_name").count().filter("count > 1").select("row_name")


def grouped_sets(docs: DataFrame, signed: DataFrame, repeated: DataFrame, width: int, percent: int) -> DataFrame:
    """``set_id``, ``label`` (equal for connected sets) and ``first`` row (no_id, doc_id, row_name) of every set of ``signed``."""
    # Rows without an id come last.
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_name")).alias("first")
    sets = stored(signed.filter("set_id is not null").groupBy("set_id").agg(first), "sets")
    steps = Steps(docs.sparkSession)
    # The long keys stay in place: the copies, which are few, are taken out.
    copies = steps.store(other_rows(signed, sets.select("first.row_name")), "copies")
    keyed = signed.filter("set_id is not null").select("set_id", "row_name", "keys", "spare").join(copies, "row_name", "left_anti")
    labels = stored(link_sets(docs, once_each(keyed, repeated), repeated, width, percent, steps), "set-labels")
    steps.clear()
    return sets.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (doc_id, text).

    A text's set holds its distinct runs of ``width`` words, in which only A to
    Z are lower-cased; a text with fewer words is one run, and one without
    words has an empty set and no link.  Two texts are linked if their sets
    have a Jaccard similarity of at least ``percent`` hundredths (over 33), and
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Rows with
    the same id are judged each; null ids never name a component of others.
    """
    signed = stored(sign_documents(docs, width, percent), "signed")
    known = grouped_sets(docs, signed, stored(repeated_rows(signed), "repeated"), width, percent)
    components = known.groupBy("label").agg(F.min("first.doc_id").alias("component_id"))
    named = known.join(components, "label").select("set_id", "component_id")
    return signed.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of similar texts in ``docs``, columns unchanged, and every row without words.

    The row with the smallest ``doc_id`` stays.  Ids may be null or repeated:
    only similar texts replace each other, whatever their ids.
    """
    steps = Steps(docs.sparkSession)
    signed = steps.store(sign_documents(docs, width, percent), "signed")
    repeated = stored(repeated_rows(signed), "repeated")
    kept = grouped_sets(docs, signed, repeated, width, percent).groupBy("label").agg(F.min("first").alias("first")).select("first.row_name")
    dropped = stored(other_rows(signed, kept), "dropped")
    # The keys of all texts take about as much room as the texts, and nothing below reads them.
    steps.clear()
    # Whole rows travel in one column, so their own names clash with nothing.
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_name()).join(dropped, "row_name", "left_anti")
    return once_each(rows, repeated).select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word sets have a similarity of at least 0.9."""
    return group_similar(read_documents(spark, folder), width=3, percent=90)
