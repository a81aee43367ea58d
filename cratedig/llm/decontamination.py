"""Benchmark items that documents contain, found by fingerprints of windows of an item's size.

Texts are seen as shingles of five words. A shingle weighs the less the more benchmark items have it, so
phrases that many questions share prove little. A window of a document is a leak of an item if both have as
many words and the weight of their common shingles is at least ``similarity`` of that of all their shingles.

* A window can only get there if it has one of an item's rarest shingles. So windows are placed where a
  document has one of these, aligned with the item. Where an item would begin before the document or end
  behind it, as when its first words are missing, the window is what lies inside.
* Each window and each item gets a SimHash of 64 bits: the majority of its shingles' hashes, bit by bit.
* The fingerprints are cut into eight blocks. If two differ in at most ``RADIUS`` bits, they differ in at most
  two bits of some block. An index with all such variants of the items' blocks finds every pair within the radius.
* The exact weighted similarity decides on each pair that is found.

All steps are DataFrame operations. Only the benchmark's rarest shingles and the ids of documents that have one
are broadcast, and only while there are at most ``BROADCAST_ROWS`` of them; beyond that both sides are shuffled.

Null texts and texts without words have no shingles and no leaks; a text of fewer than five words is one
shingle. Rows with a null id are left out, and rows that repeat an id are looked at one by one.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.sources.tables import checkpoint_folder

WORDS = 5
BLOCKS = 8
# Two texts at a similarity of 0.8 differ in about 10 bits, and in more than this once in a thousand cases.
RADIUS = 19
BROADCAST_ROWS = 1_000_000
_LANES = 0x0000000100000001


def shingles(text: Column) -> Column:
    """The hashes of all runs of five words of a text, in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def runs(w: Column) -> Column:
        return F.when(F.size(w) > 0, F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - WORDS + 1, F.lit(1))), lambda n: F.xxhash64(F.slice(w, n, WORDS))
        ))

    # (as a lambda's variable, the array of words is made once a text, not once a run)
    return F.transform(F.array(hashed), runs)[0]


def simhash(hashes: Column) -> Column:
    """Aggregate: for each bit, whether most of the hashes have it set."""
    total = F.count(hashes)
    bits = []
    for n in range(32):
        # Two bits, 32 places apart, are counted in the two halves of one sum.
        lane = F.sum(F.shiftrightunsigned(hashes, n).bitwiseAND(F.lit(_LANES)))
        for half in range(2):
            count = F.shiftrightunsigned(lane, 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
            bits.append(F.when(count * 2 > total, F.shiftleft(F.lit(1).cast("long"), n + 32 * half)).otherwise(F.lit(0).cast("long")))
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _blocks(fingerprint: Column, variants: bool) -> Column:
    """The fingerprint's blocks as ``(block, value)``, with all values within the reach of a block on request."""
    width = 64 // BLOCKS
    flips = [0]
    if variants:
        flips += [sum(1 << n for n in c) for k in range(1, RADIUS // BLOCKS + 1) for c in combinations(range(width), k)]
    mask = F.lit((1 << width) - 1)

    def values(n: int) -> Column:
        block = F.shiftrightunsigned(fingerprint, n * width).bitwiseAND(mask)
        return F.transform(
            F.array(*map(F.lit, flips)), lambda flip: F.struct(F.lit(n).alias("block"), block.bitwiseXOR(flip).alias("value"))
        )

    return F.explode(F.flatten(F.array(*map(values, range(BLOCKS)))))


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", similarity: float = 0.8,
) -> DataFrame:
    """All leaks as ``(id, item, at, similarity)``; ``at`` is the first word of the window, from 0."""
    checkpoint_folder(docs.sparkSession)
    items = benchmark.select(F.col(item_id).alias("item"), shingles(F.col(item_text)).alias("s")).where("item is not null")
    items = items.select("item", F.size("s").alias("size"), F.posexplode("s").alias("place", "shingle"))
    weights = items.groupBy("shingle").agg((1 / F.count_distinct("item")).alias("weight"))
    items = items.join(weights, "shingle").groupBy("item", "size", "shingle").agg(
        F.min("place").alias("place"), F.first("weight").alias("weight"), F.count("place").alias("times")
    ).checkpoint()
    by_weight = Window.partitionBy("item", "size").orderBy(F.desc("weight"), "shingle")
    rare = items.withColumn("before", F.sum("weight").over(by_weight) - F.col("weight")).withColumn(
        "all", F.sum("weight").over(Window.partitionBy("item", "size"))
    ).where(F.col("before") <= (1 - similarity) * F.col("all") + 1e-9).select("shingle", "size", "place").distinct().checkpoint()
    anchors = rare.select("shingle").distinct()
    if anchors.count() <= BROADCAST_ROWS:
        anchors = F.broadcast(anchors)

    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id is not null")
    hits = texts.select("id", F.posexplode(shingles(F.col("text"))).alias("found", "shingle")).join(anchors, "shingle")
    at = F.col("found") - F.col("place")
    # (a window that begins before the document is also tried at full size from the document's start)
    windows = hits.join(rare, "shingle").select(
        "id", "size", F.explode(F.array_distinct(F.array(at, F.greatest(at, F.lit(0))))).alias("at")
    ).distinct().checkpoint()

    # Few documents have a window. While their ids are few too, the other texts are dropped where they lie.
    placed = windows.select("id").distinct().checkpoint()
    if placed.count() <= BROADCAST_ROWS:
        texts = texts.join(F.broadcast(placed), "id", "left_semi")
    inside = texts.join(windows, "id").select("id", "at", "size", shingles(F.col("text")).alias("s")).select(
        "id", "at", "size", F.explode(
            F.slice("s", F.greatest("at", F.lit(0)) + 1, F.col("size") + F.least("at", F.lit(0)))
        ).alias("shingle")
    ).checkpoint()
    window = ["id", "at", "size"]
    marked = inside.groupBy(window).agg(simhash(F.col("shingle")).alias("print"))
    item_marks = items.select("item", "size", F.explode(F.array_repeat("shingle", F.col("times").cast("int"))).alias("shingle")).groupBy(
        "item", "size").agg(simhash(F.col("shingle")).alias("item_print"))
    index = item_marks.select("item", "size", "item_print", _blocks(F.col("item_print"), variants=True).alias("b")).select(
        "item", "size", "item_print", "b.*").checkpoint()
    near = marked.select(*window, "print", _blocks(F.col("print"), variants=False).alias("b")).select(*window, "print", "b.*").join(
        index, ["size", "block", "value"]
    ).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select(*window, "item").distinct().checkpoint()

    known = items.select("shingle", "weight").distinct()
    own = inside.distinct().join(known, "shingle", "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    own_weight = own.groupBy(window).agg(F.sum("weight").alias("own"))
    item_weight = items.groupBy("item").agg(F.sum("weight").alias("of_item"))
    common = near.join(own, window).join(items.select("item", "shingle"), ["item", "shingle"]).groupBy(*window, "item").agg(
        F.sum("weight").alias("common"))
    share = F.col("common") / (F.col("own") + F.col("of_item") - F.col("common"))
    return common.join(own_weight, window).join(item_weight, "item").select(
        "id", "item", "size", F.greatest("at", F.lit(0)).alias("at"), F.least(share, F.lit(1.0)).alias("similarity")
    ).where(F.col("similarity") >= similarity).groupBy("id", "item", "size", "at").agg(F.max("similarity").alias("similarity")).select(
        F.col("id").alias(id), F.col("item").alias(item_id), "at", "similarity"
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item; rows with a null id are kept."""
    leaks = benchmark_leaks(docs, benchmark, id=id, text=text).select(F.col(id).alias("_leak")).distinct()
    return docs.join(leaks, docs[id] == leaks["_leak"], "left_anti")
