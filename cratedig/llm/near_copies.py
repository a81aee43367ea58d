"""Near copies of texts, found by order-sensitive MinHash sketches and confirmed by banded alignment.

A text is seen as its runs of five words. The n-th time a run occurs in a text it counts as a run of its
own, so padding does not look like content. Two texts are near copies if the runs that they share in the
same order make up at least ``similarity`` of all their runs.

* Texts with the same words are put together first, and one of them stands for all.
* Each sketch takes the few runs with the least hashes and keeps them in the order of the text, so it
  agrees for two texts about as often as they are similar in content and order.
* Texts that share a sketch are compared with one text of their group, the one with most copies. That
  joins most groups without looking at pairs.
* Where a group is still in several parts, the texts outside its largest part are compared with all others
  of the group that are in another part. Both sides come in blocks of bounded size, and each block counts
  the runs that its texts share in one go, so a large group is spread over many tasks.

No group is capped, and texts that are already known to belong together are never compared.

A null text or a text without words is only alike to equal texts; each null text is a class of its own.
Rows that repeat an id are one document. Rows with a null id are left out.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.functions.graph import connected_components
from cratedig.llm.text import in_parts, mix, run_hashes, send_fewer_rows, words
from cratedig.sources.tables import checkpoint_folder

RUN = 5
SKETCHES = 10
# Runs that a sketch keeps in order.
KEPT = 2
# Runs, over all texts, in a block of a group that is compared as a whole.
BLOCK_RUNS = 1 << 17


def labelled_runs(texts: list[str], run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of words, in order and labelled by occurrence, and the texts' offsets.

    A text with fewer words than a run has one run of all its words.
    """
    hashes, offsets = words(texts)
    sizes = np.diff(offsets)
    counts = np.where(sizes >= run, sizes - run + 1, np.minimum(sizes, 1))
    limits = np.concatenate([[0], np.cumsum(counts)])
    of_text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(limits[-1]) - limits[:-1][of_text] + offsets[:-1][of_text]
    out = mix(np.minimum(sizes, run).astype(np.uint64))[of_text]
    padded = np.append(hashes, np.zeros(run, dtype=np.uint64))
    for n in range(run):
        out = mix(out * np.uint64(31) + np.where(n < sizes[of_text], padded[start + n], np.uint64(0)))
    own = out ^ mix(of_text.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    same = np.append(False, own[order[1:]] == own[order[:-1]])[:len(own)]
    place = np.arange(len(own))
    occurrence = np.zeros(len(own), dtype=np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    return np.where(occurrence > 0, mix(out + occurrence), out), limits


def sketches(runs: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """A row of order-sensitive sketches for each text; texts without runs get zeros."""
    out = np.zeros((len(limits) - 1, SKETCHES), dtype=np.uint64)
    full = np.flatnonzero(np.diff(limits))
    if not len(full):
        return out
    starts, sizes = limits[full], np.diff(limits)[full]
    for k in range(SKETCHES):
        rank = (runs ^ np.uint64(k * 0x5851F42D4C957F2D % (1 << 64))) * np.uint64(0x2545F4914F6CDD1D + 2 * k)
        places = []
        for _ in range(KEPT):
            least = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, starts), sizes))
            place = least[np.searchsorted(least, starts)]
            places.append(place)
            rank[place] = np.iinfo(np.uint64).max
        sketch = np.full(len(full), k, dtype=np.uint64)
        for place in np.sort(places, axis=0):
            sketch = mix(sketch * np.uint64(31) + runs[place])
        out[full, k] = sketch
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, similarity: float) -> float:
    """The share of the labelled runs of two texts that a common order aligns; 0 where it is surely too low.

    Runs can't move further than the number of runs that a pair at this similarity may lack, so only
    matches within that band count. The longest increasing chain of matches is the best alignment.
    """
    total = len(a) + len(b)
    enough = similarity / (1 + similarity) * total
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    inside = np.abs(at - to) <= total - 2 * enough + 1
    if np.count_nonzero(inside) < enough:
        return 0.0
    chain: list[int] = []
    for x in to[inside][np.argsort(at[inside])].tolist():
        if not chain or x > chain[-1]:
            chain.append(x)
        else:
            chain[bisect_left(chain, x)] = x
    return len(chain) / (total - len(chain))


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose texts reach the similarity."""

    @F.arrow_udf("boolean")
    def confirmed(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(left), 256):
            both = left[i:i + 256].to_pylist() + right[i:i + 256].to_pylist()
            runs, limits = labelled_runs(both)
            part = [runs[limits[k]:limits[k + 1]] for k in range(len(both))]
            half = len(both) // 2
            out += [aligned_similarity(part[k], part[half + k], similarity) >= similarity for k in range(half)]
        return pa.array(out, type=pa.bool_())

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(confirmed("text_a", "text_b")).select("a", "b")


def near_copy_classes(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """The class of each document, as ``(id, class_id, same_words)``.

    A class holds all documents that are linked by near copies; its id is the least id of its
    documents. ``same_words`` is the number of documents with the same words, the document included.
    """
    checkpoint_folder(docs.sparkSession)
    send_fewer_rows(docs.sparkSession)
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    sketched = _sketched(texts).dropDuplicates(["id"]).checkpoint()
    same = sketched.groupBy("key_1", "key_2").agg(
        F.min("id").alias("first"), F.count("id").alias("same_words"), F.min_by("sketches", "id").alias("sketches")
    ).checkpoint()
    first_texts = texts.join(same.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    grouped = same.select("first", "same_words", F.posexplode("sketches").alias("k", "sketch")).checkpoint()
    lead = grouped.groupBy("k", "sketch").agg(
        F.count("first").alias("size"), F.min_by("first", F.struct(-F.col("same_words"), "first")).alias("b")
    ).where("size > 1").select("k", "sketch", "b").checkpoint()
    led = grouped.join(lead, ["k", "sketch"]).checkpoint()
    links = _alike(led.select(F.col("first").alias("a"), "b").where("a != b").distinct(), first_texts, similarity).checkpoint()

    more = _links_in_open_groups(led.join(_parts(same, links), "first"), first_texts, similarity)
    part = _parts(same, links.unionByName(more))
    return sketched.join(same.select("key_1", "key_2", "first", "same_words").join(part, "first").checkpoint(), ["key_1", "key_2"]).select(
        F.col("id").alias(id), F.col("part").alias("class_id"), "same_words"
    )


def _sketched(texts: DataFrame) -> DataFrame:
    """Two keys that only documents with the same words share, and the sketches, of each document."""

    @F.arrow_udf("key_1 long, key_2 long, sketches array<long>")
    def sketch(ids: pa.Array, texts: pa.Array) -> pa.Array:
        # (a text without words has no runs; its characters make its keys)
        values = texts.to_pylist()
        own, keys, found = ids.to_pylist(), [], []
        step = 512
        for i in range(0, len(values), step):
            block = [t or "" for t in values[i:i + step]]
            hashes, offsets = words(block)
            full = np.flatnonzero(np.diff(offsets))
            key = np.zeros((len(block), 2), dtype=np.uint64)
            for c, seen in enumerate((hashes, mix(hashes))):
                key[full, c] = run_hashes(seen, offsets[:-1][full], offsets[1:][full])
            for k in np.flatnonzero(np.diff(offsets) == 0):
                key[k] = np.frombuffer(_digest(values[i + k], own[i + k]), dtype=np.uint64)
            keys.append(key.view(np.int64))
            marks = sketches(*labelled_runs(block)).view(np.int64)
            found += [row if size else [] for row, size in zip(marks.tolist(), np.diff(offsets), strict=True)]
        keys = np.concatenate(keys) if keys else np.zeros((0, 2), dtype=np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(found, type=pa.list_(pa.int64()))],
            names=["key_1", "key_2", "sketches"],
        )

    return texts.select("id", sketch("id", "text").alias("s")).select("id", "s.*")


def _digest(text: str | None, own: int) -> bytes:
    import hashlib

    kind = f"null {own}" if text is None else f"text {text}"
    return hashlib.blake2b(kind.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _parts(same: DataFrame, links: DataFrame) -> DataFrame:
    """The part ``(first, part)`` that each text is in so far."""
    found = connected_components(links).select(F.col("node").alias("first"), "component").checkpoint()
    return same.select("first").join(found, "first", "left").select("first", F.coalesce("component", "first").alias("part"))


def _links_in_open_groups(led: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` between texts that share a sketch and are in different parts.

    The text that leads a group has been compared with all of it, so it takes no part here.
    """
    group = ["k", "sketch"]
    led = led.where("first != b").select(*group, "first", "part")
    several = led.groupBy(group).agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most")
    unsettled = led.join(several.select(group).checkpoint(), group).checkpoint()

    @F.arrow_udf("array<int>")  # half of each hash is enough to tell the runs of two texts apart
    def runs_of(values: pa.Array) -> pa.Array:
        def convert(part: list[str | None]) -> pa.Array:
            runs, limits = labelled_runs([t or "" for t in part])
            return pa.ListArray.from_arrays(pa.array(limits, type=pa.int32()), pa.array(runs.astype(np.uint32).view(np.int32)))

        return in_parts(values, convert)

    runs = texts.join(unsettled.select(F.col("first").alias("id")).distinct(), "id").select(
        F.col("id").alias("first"), runs_of("text").alias("runs")
    ).withColumn("size", F.size("runs")).checkpoint()
    members = unsettled.join(runs.select("first", "size"), "first")
    parts = members.groupBy(*group, "part").agg(F.sum("size").alias("size"))
    blocks = parts.groupBy(group).agg(
        F.max_by("part", F.struct("size", "part")).alias("main"), F.sum("size").alias("all"), F.max("size").alias("most")
    ).select(
        *group, "main", F.ceil(F.col("all") / BLOCK_RUNS).cast("int").alias("columns"),
        F.ceil((F.col("all") - F.col("most")) / BLOCK_RUNS).cast("int").alias("rows"),
    ).checkpoint()
    placed = unsettled.join(blocks, group)

    def dealt(own: str, other: str) -> list:
        """The text's block along its own side, and all blocks along the other."""
        return [
            F.pmod(F.xxhash64("first"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
        ]

    keep = [*group, "first", "part"]
    others = placed.where("part != main").select(*keep, *dealt("rows", "columns"))
    everyone = placed.select(*keep, *dealt("columns", "rows"))
    block = [*group, "rows", "columns"]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _block_links(left, right, similarity) if len(left) and len(right) else []
        return pa.table([pa.array([x[n] for x in found], type=pa.int64()) for n in (0, 1)], names=["a", "b"])

    renamed = everyone.join(runs, "first")
    return (
        others.join(runs, "first").groupBy(block)
        .cogroup(renamed.toDF(*renamed.columns).groupBy(block))
        .applyInArrow(compare, "a long, b long").distinct().checkpoint()
    )


def _block_links(left: pa.Table, right: pa.Table, similarity: float) -> list[tuple[int, int]]:
    """A link from each left text to each part that has a text like it on the right."""

    def columns(t: pa.Table):
        runs = t["runs"].combine_chunks()
        return t["first"].to_pylist(), t["part"].to_numpy(), runs.offsets.to_numpy(), runs.values.to_numpy()

    ids_a, part_a, limits_a, runs_a = columns(left)
    ids_b, part_b, limits_b, runs_b = columns(right)
    order = np.argsort(runs_b, kind="stable")
    ranked, owner = runs_b[order], np.repeat(np.arange(len(ids_b)), np.diff(limits_b))[order]
    sizes, links = np.diff(limits_b), []
    for k, own in enumerate(ids_a):
        runs = runs_a[limits_a[k]:limits_a[k + 1]]
        first, last = np.searchsorted(ranked, runs), np.searchsorted(ranked, runs, side="right")
        count = last - first
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        shared = np.bincount(owner[at], minlength=len(ids_b))
        near = (shared >= similarity * (sizes + len(runs) - shared)) & (part_b != part_a[k])
        linked: set[int] = set()
        for m in np.flatnonzero(near)[np.argsort(-shared[near], kind="stable")].tolist():
            if part_b[m] not in linked and aligned_similarity(runs, runs_b[limits_b[m]:limits_b[m + 1]], similarity) >= similarity:
                linked.add(part_b[m])
                links.append((own, ids_b[m]))
    return links


def one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """The documents without near copies of another: of each class, the one with the least id stays.

    Of rows that repeat an id one stays. Rows with a null id all stay.
    """
    classes = near_copy_classes(docs, id=id, text=text, similarity=similarity)
    first = classes.where(F.col(id) == F.col("class_id")).select(F.col(id).alias("_first"))
    kept = docs.join(first, docs[id] == first["_first"], "left_semi").dropDuplicates([id])
    return kept.unionByName(docs.where(F.col(id).isNull()))
