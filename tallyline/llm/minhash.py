"""Near-duplicate texts by weighted MinHash.

A text is a weighted set of five-word shingles.  A shingle weighs the dampened
count in the text times the dampened rarity of its words in the corpus, so that
similarities stay close to those of plain sets.  Improved consistent
weighted sampling (Ioffe, 2010) draws samples that two texts share with a
probability equal to their weighted Jaccard similarity.  Bands of samples form
buckets.  Each bucket first compares its members with a few centres, the members
that share most buckets with others, by the exact similarity; this joins large
groups of copies at little cost.  Where a bucket still holds several classes,
all its texts of different classes are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallyline.operators.graphs import connected_components
from tallyline.llm.frequencies import buckets, inverse_frequencies
from tallyline.llm.texts import mixed, slices, word_hashes
from tallyline.sources.workspace import checkpoint_root

WIDTH = 5
RARITY_SHARE = np.float32(0.25)
BANDS, ROWS = 12, 4
#: Members of a bucket that all the others are compared with first.
CENTRES = 4
BLOCK = 1 << 14
MEMBERS_PER_COPY = 1000
#: Members of a bucket that are dealt together when classes are compared.
PART = 250


def shingles(texts: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their weights, and the offsets of each text's shingles.

    A text of one to four words forms one shingle.  A weight is one plus the
    logarithm of the count, raised by up to a quarter by the words' rarity.
    """
    hashes, offsets = word_hashes(texts)
    lengths = np.diff(offsets)
    padded = np.where(lengths > 0, np.maximum(lengths, WIDTH), 0)
    begins = np.concatenate(([0], np.cumsum(padded)))
    owner = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(hashes)) - offsets[:-1][owner] + begins[:-1][owner]
    word, rare = np.zeros(begins[-1] + WIDTH, np.uint64), np.zeros(begins[-1] + WIDTH, np.float32)
    word[at] = mixed(hashes)
    rare[at] = rarity[buckets(hashes)]
    n = begins[-1]
    ids, weight = np.zeros(n, np.uint64), np.zeros(n, np.float32)
    for k in range(WIDTH):
        ids = ids * np.uint64(0x9E3779B97F4A7C15) + word[k : k + n]
        weight += rare[k : k + n]
    whole = np.repeat(begins[1:], padded) - np.arange(n) >= WIDTH
    owner = np.repeat(np.arange(len(lengths)), padded)[whole].astype(np.int64)
    ids, weight = ids[whole], 1 + RARITY_SHARE * weight[whole] / WIDTH
    # Equal shingles of one text are put together; texts stay in order.
    order = np.argsort(ids ^ mixed(owner.astype(np.uint64) + np.uint64(1)), kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = (ids[order[1:]] != ids[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
    groups = np.flatnonzero(new)
    count = np.diff(np.append(groups, len(order)))
    first = order[groups]
    back = np.argsort(first)
    first, count = first[back], count[back]
    return ids[first], weight[first] * (1 + np.log(count, dtype=np.float32)), np.searchsorted(owner[first], np.arange(len(lengths) + 1))


def samples(ids: np.ndarray, weights: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """``count`` consistent weighted samples of each text; all texts must have shingles."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    log_weight = np.log(weights)
    value, level = np.empty(len(ids), np.float32), np.empty(len(ids), np.float32)
    drawn = np.empty((len(offsets) - 1, count), np.uint64)
    turns = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
    mantissa, scale = np.uint64(0xFFFFFF), np.float32(2.0**-24)
    for turn in range(count):
        for start in range(0, len(ids), BLOCK):
            part = slice(start, start + BLOCK)
            one = mixed(ids[part] + turns[turn])
            two = mixed(one + np.uint64(1))
            # Gamma(2, 1) variates r and c from two uniform variates each, and a uniform shift.
            r = -np.log((((one >> np.uint64(40)).astype(np.float32) + 0.5) * scale) * ((((one >> np.uint64(16)) & mantissa).astype(np.float32) + 0.5) * scale))
            c = -np.log((((two >> np.uint64(40)).astype(np.float32) + 0.5) * scale) * ((((two >> np.uint64(16)) & mantissa).astype(np.float32) + 0.5) * scale))
            shift = ((one ^ two) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2.0**-16)
            steps = np.floor(log_weight[part] / r + shift)
            value[part] = np.log(c) - r * (steps - shift + 1)
            level[part] = steps
        least = np.minimum.reduceat(value, offsets[:-1])
        chosen = np.flatnonzero(value == least[owner])[::-1]
        drawn[owner[chosen], turn] = mixed(ids[chosen] + level[chosen].astype(np.int64).astype(np.uint64))
    return drawn


def band_keys(texts: pa.Array, rarity: np.ndarray) -> list[list[int] | None]:
    """The bucket keys of each text, one for each band; null for texts without words."""
    ids, weights, offsets = shingles(texts, rarity)
    filled = np.flatnonzero(np.diff(offsets))
    keys: list[list[int] | None] = [None] * len(texts)
    if len(filled):
        drawn = samples(ids, weights, np.append(offsets[:-1][filled], offsets[-1]), BANDS * ROWS)
        folded = np.tile(np.arange(BANDS, dtype=np.uint64), (len(filled), 1))
        for row in range(ROWS):
            folded = mixed(folded * np.uint64(3) + drawn[:, row::ROWS])
        for i, k in zip(filled.tolist(), folded.view(np.int64).tolist(), strict=True):
            keys[i] = k
    return keys


def similarities(left: pa.Array, right: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the texts at each position; 0 if either has no words."""
    ids, weights, owner = [], [], []
    for texts in (left, right):
        i, w, offsets = shingles(texts, rarity)
        ids.append(i)
        weights.append(w)
        owner.append(np.repeat(np.arange(len(texts)), np.diff(offsets)))
    i, w, o = map(np.concatenate, (ids, weights, owner))
    order = np.lexsort((i, o))
    i, w, o = i[order], w[order], o[order]
    both = np.flatnonzero((i[1:] == i[:-1]) & (o[1:] == o[:-1]))
    common = np.bincount(o[both], np.minimum(w[both], w[both + 1]), minlength=len(left))
    total = np.bincount(o, w, minlength=len(left)) - common
    return np.divide(common, total, out=np.zeros(len(left)), where=total > 0)


def links_between(texts: pa.Array, classes: np.ndarray, rarity: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Similar texts of different classes, as pairs of positions; pairs that others connect already are left out."""
    ids, weights, offsets = shingles(texts, rarity)
    _, ids = np.unique(ids, return_inverse=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    total = np.bincount(owner, weights, minlength=len(texts))
    order = np.argsort(ids, kind="stable")
    holders, held = owner[order], weights[order]
    ends = np.cumsum(np.bincount(ids))
    begins = np.concatenate(([0], ends[:-1]))
    classes, links = classes.copy(), []
    for i in range(len(texts) - 1):
        if (classes[i + 1 :] == classes[i]).all():
            continue
        own = slice(offsets[i], offsets[i + 1])
        first, count = begins[ids[own]], (ends - begins)[ids[own]]
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        common = np.bincount(holders[at], np.minimum(held[at], np.repeat(weights[own], count)), minlength=len(texts))
        # Divided as in ``similarities``, so that both judge a pair alike.
        union = total[i] + total - common
        close = np.divide(common, union, out=np.zeros(len(texts)), where=union > 0) >= threshold
        for j in (i + 1 + np.flatnonzero(close[i + 1 :])).tolist():
            if classes[j] != classes[i]:
                links.append((i, j))
                classes[classes == classes[j]] = classes[i]
    return links


def _similar_pairs(pairs: DataFrame, texts: DataFrame, rarity: object, threshold: float) -> DataFrame:
    """The pairs ``a``, ``b`` of text keys whose texts reach the similarity.

    A ``b`` with many partners is copied, so its pairs spread over several tasks.
    """
    # Written apart from the joins below, so that Spark can split a centre's many pairs.
    copies = pairs.groupBy("b").agg(F.ceil(F.count("*") / MEMBERS_PER_COPY).cast("int").alias("copies")).checkpoint()
    right = texts.join(copies, texts["key"] == copies["b"]).select(
        "b", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), F.col("text").alias("right")
    )
    placed = pairs.join(copies, "b").select("a", "b", F.pmod(F.xxhash64("a"), "copies").cast("int").alias("copy"))
    left = placed.join(texts, placed["a"] == texts["key"]).select("a", "b", "copy", F.col("text").alias("left"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "left", "right"):
                close = similarities(piece.column("left"), piece.column("right"), rarity.value) >= threshold
                yield piece.select(["a", "b"]).filter(pa.array(close))

    return left.join(right, ["b", "copy"]).select("a", "b", "left", "right").mapInArrow(compare, "a binary, b binary")


def _pairs_to_compare(members: DataFrame) -> DataFrame:
    """Each bucket's members paired with its centres; pairs are distinct.

    The members are dealt into ``CENTRES`` parts by a hash, and the most
    connected one of each part is a centre.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = members.join(sizes, "bucket").checkpoint()
    reach = shared.groupBy("key").agg(F.sum("n").alias("reach"))
    part = F.pmod(F.xxhash64("key"), F.lit(CENTRES)).alias("part")
    ranked = shared.join(reach, "key").select("bucket", "key", part, F.struct("reach", "key").alias("rank"))
    centres = ranked.groupBy("bucket", "part").agg(F.max("rank").getField("key").alias("b")).drop("part")
    return ranked.join(centres, "bucket").where("key != b").select(F.col("key").alias("a"), "b").distinct()


def _links_between_classes(members: DataFrame, roots: DataFrame, texts: DataFrame, rarity: object, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` that join all similar texts of different classes in one bucket.

    A bucket's members are dealt into parts, and every two parts meet in a group
    of their own.  A large class has parts to itself, which do not meet each other.
    """
    placed = members.join(roots, members["key"] == roots["node"], "left").select("bucket", "key", F.coalesce("root", "key").alias("root"))
    mixed_buckets = placed.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most")
    left = placed.join(mixed_buckets.select("bucket"), "bucket").checkpoint()
    sizes = left.groupBy("bucket", "root").agg(F.count("*").alias("n")).withColumn("own", F.when(F.col("n") > PART, F.col("root")))
    small = sizes.where("own is null").groupBy("bucket").agg(F.sum("n").alias("n_small"))
    dealt = sizes.join(small, "bucket", "left").select(
        "bucket", "root", "own", F.ceil(F.when(F.col("own").isNull(), F.col("n_small")).otherwise(F.col("n")) / PART).alias("parts")
    )
    number = F.pmod(F.xxhash64(F.when(F.col("own").isNull(), F.col("root")).otherwise(F.col("key"))), "parts")
    left = left.join(dealt, ["bucket", "root"]).select("bucket", "key", "root", F.struct("own", number.alias("number")).alias("part")).checkpoint()
    parts = left.select("bucket", "part").distinct()
    other = parts.withColumnRenamed("part", "other")
    meetings = parts.join(other, "bucket").where("part <= other and (part.own is null or other.own is null or part.own != other.own)")
    meetings = meetings.select("bucket", F.xxhash64("bucket", "part", "other").alias("meeting"), F.explode(F.array_distinct(F.array("part", "other"))).alias("part"))
    groups = left.join(meetings, ["bucket", "part"]).select("meeting", "key", "root").join(texts, "key").select("meeting", "key", "root", "text")

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        classes = group["root"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        found = links_between(group["text"].combine_chunks(), classes, rarity.value, threshold)
        a, b = (pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1))
        return pa.table({"a": group["key"].take(a), "b": group["key"].take(b)})

    return groups.groupBy("meeting").applyInArrow(compare, "a binary, b binary")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id of its near-duplicates.

    Texts are linked if the weighted Jaccard similarity of their five-word
    shingles is at least ``threshold``; classes are the connected groups.  Equal
    texts are always in one class, empty ones too.  Null texts form no class:
    ``class_id`` is their own id.  ``key`` is the text's MD5 digest, and
    ``is_first`` marks the document that stands for its class.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source = docs.select(F.col(id).alias("id"), F.unhex(F.md5(F.col(text).cast("string"))).alias("key"), F.col(text).cast("string").alias("text"))
    rarity = inverse_frequencies(source)
    shared = spark.sparkContext.broadcast(rarity / max(float(rarity.max(initial=0)), 1e-9))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                keys = pa.array(band_keys(piece.column("text"), shared.value), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([piece.column("id"), piece.column("key"), keys], ["id", "key", "buckets"])

    id_type = source.schema["id"].dataType.simpleString()
    signed = source.mapInArrow(sign, f"id {id_type}, key binary, buckets array<bigint>").checkpoint()
    members = signed.select("key", F.explode("buckets").alias("bucket")).distinct()
    pairs = _pairs_to_compare(members).checkpoint()
    # The text of a key is taken from one document, the one with the smallest id; its row may be repeated.
    ends = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    chosen = signed.groupBy("key").agg(F.min("id").alias("id")).join(ends, "key").alias("chosen")
    texts = source.alias("source").join(
        chosen, F.col("source.id").eqNullSafe(F.col("chosen.id")) & (F.col("source.key") == F.col("chosen.key"))
    ).select("source.key", "source.text").dropDuplicates(["key"]).checkpoint()
    roots = connected_components(_similar_pairs(pairs, texts, shared, threshold).distinct())
    further = _links_between_classes(members, roots, texts, shared, threshold)
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(further))
    labelled = signed.select("id", "key").join(roots.withColumnRenamed("node", "key"), "key", "left")
    labelled = labelled.select("id", "key", F.coalesce("root", "key").alias("root"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first")
    # Kept apart from the join below, so that Spark can split a class with very many documents.
    classes = labelled.where("root is not null").groupBy("root").agg(first, F.count("*").alias("n")).where("n > 1").checkpoint()
    alone = F.col("first").isNull()
    return labelled.join(classes, "root", "left").select(
        F.col("id").alias(id),
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("class_id"),
        "key",
        (alone | (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key")))).alias("is_first"),
    )


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near-duplicates, the one with the smallest id.

    Rows that agree in id and text count as copies, so one of them stays.
    Documents with null text all stay.
    """
    found = near_duplicate_classes(docs, threshold, id, text).where("is_first and key is not null")
    first = found.groupBy(F.col(id).alias("first id"), F.col("key").alias("first key")).agg(F.count("*").alias("times")).checkpoint()
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id).alias("id"), F.unhex(F.md5(F.col(text).cast("string"))).alias("key"))
    kept = whole.join(first, F.col("id").eqNullSafe(F.col("first id")) & (F.col("key") == F.col("first key")))
    # Most rows occur once and need no grouping.
    once, repeated = kept.where("times = 1").select("row"), kept.where("times > 1").groupBy("id", "key").agg(F.first("row").alias("row")).select("row")
    return once.unionAll(repeated).unionAll(whole.where("key is null").select("row")).select("row.*")
