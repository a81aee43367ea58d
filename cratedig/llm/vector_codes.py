"""Product quantisation of vectors in exact integers, with pivots that save distance evaluations.

A vector's components become integers, and the vector is cut into equal parts. A codebook per part position
is refined in rounds, as in k-means. The distances of each part to a few fixed pivots are computed once and
stored with it. In a round, the difference between a part's and an entry's distance to the same pivot is a
lower bound of the distance between the two. Entries are tried in the order of these bounds, and a part is
done when the next bound exceeds the best distance so far. Distances that decide are sums of integers, so
results do not depend on how rows are dealt to tasks.

Odd input:

* A null vector, and one with null or non-finite components, is left out.
* All other vectors take part if they have the commonest size that the number of parts divides (of equally
  common sizes, the largest). The rest keep their rows, with a null code and error.
* Repeated rows count as often as they occur. With fewer vectors than entries, the codebooks are smaller.
* An empty table gives an empty result and empty codebooks.
* Components beyond ``LARGEST`` fail, since squared distances would not fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.sources.tables import stored

SCALE = 4096
LARGEST = 1 << 13
PIVOTS = 4


def is_usable(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_numbers(values: np.ndarray) -> np.ndarray:
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST}")
    return np.floor(values.astype(np.float64) * SCALE).astype(np.int64)


def spread_out(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` entries that are far from each other, to serve as pivots."""
    chosen, far = [0], ((entries - entries[0]) ** 2).sum(axis=1)
    while len(chosen) < count and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((entries - entries[chosen[-1]]) ** 2).sum(axis=1))
    return entries[np.resize(chosen, count)]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each point to each pivot."""
    out = np.empty((len(points), len(pivots)), dtype=np.float32)
    for n, pivot in enumerate(pivots):
        gap = points - pivot
        out[:, n] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    return out


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, the lower one of equals, and its squared distance."""
    of_entries = distances(entries, pivots)
    bounds = np.zeros((len(points), len(entries)), dtype=np.float32)
    for n in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, n, None] - of_entries[None, :, n]), out=bounds)
    # What rounding to 32-bit floats may add to a bound.
    bounds -= np.float32(1e-6) * (to_pivots.max(initial=0) + of_entries.max())
    order = np.argsort(bounds, axis=1)
    best, at = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), dtype=np.int64)
    open_ = np.arange(len(points))
    for turn in range(len(entries)):
        entry = order[open_, turn]
        near = bounds[open_, entry] <= np.sqrt(best[open_])
        open_, entry = open_[near], entry[near]
        if not len(open_):
            break
        gap = points[open_] - entries[entry]
        found = np.einsum("ij,ij->i", gap, gap)
        better = (found < best[open_]) | ((found == best[open_]) & (entry < at[open_]))
        best[open_[better]], at[open_[better]] = found[better], entry[better]
    return at, best


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position of a batch: its points, their nearest entries and the squared distances."""
    parts, _, length = codebooks.shape
    points = _rows(batch["_points"], parts * length).astype(np.int64)
    to_pivots = _rows(batch["_to_pivots"], parts * pivots.shape[1])
    for part in range(parts):
        own = points[:, part * length:(part + 1) * length]
        yield own, *nearest(own, to_pivots[:, part * pivots.shape[1]:][:, :pivots.shape[1]], codebooks[part], pivots[part])


def _measured(vectors: DataFrame, vector: str, pivots: np.ndarray) -> DataFrame:
    """All rows, with their vectors as integers and the distances of the parts to the pivots."""
    parts, count, length = pivots.shape

    @F.arrow_udf("_points array<int>, _to_pivots array<float>")
    def measured(values: pa.Array) -> pa.Array:
        points = whole_numbers(_rows(values, parts * length))
        near = np.hstack([distances(points[:, n * length:(n + 1) * length], pivots[n]) for n in range(parts)])

        def lists(data: np.ndarray, width: int) -> pa.Array:
            return pa.ListArray.from_arrays(np.arange(0, (len(values) + 1) * width, width, dtype=np.int32), data.ravel())

        return pa.StructArray.from_arrays([lists(points.astype(np.int32), parts * length), lists(near, parts * count)], names=["_points", "_to_pivots"])

    row = F.struct(*[F.col(c) for c in vectors.columns if c != vector]).alias("_row")
    return vectors.select(row, measured(vector).alias("_found")).select("_row", "_found.*")


def _refined(points: DataFrame, codebooks: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean of its parts, rounded down."""
    parts, size, length = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, size, length + 1), dtype=np.int64)
        for batch in batches:
            for part, (own, at, _) in enumerate(_assigned(batch, codebooks, pivots)):
                order = np.argsort(at, kind="stable")
                used, first = np.unique(at[order], return_index=True)
                if len(used):
                    total[part, used, :length] += np.add.reduceat(own[order], first, axis=0)
                    total[part, :, length] += np.bincount(at, minlength=size)
        yield pa.record_batch([np.arange(total.size), total.ravel()], names=["place", "total"])

    found = np.zeros(parts * size * (length + 1), dtype=np.int64)
    for place, total in points.select("_points", "_to_pivots").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        found[place] = total
    found = found.reshape(parts, size, length + 1)
    count = found[:, :, length:]
    return np.where(count > 0, found[:, :, :length] // np.maximum(count, 1), codebooks)


def compress(
    vectors: DataFrame, folder: str, id: str = "vec_id", vector: str = "embedding", parts: int = 8, size: int = 16, rounds: int = 6,
) -> tuple[DataFrame, np.ndarray]:
    """Write each vector's code to ``folder`` and return the written table and the codebooks.

    ``code`` has a byte for each part, the number of its entry; ``error`` is the sum of the parts' squared
    distances to their entries. Both replace columns of those names; the vector's column goes and all
    others stay. The codebooks are an array by part, entry and place, and start from the vectors with the
    smallest ids.
    """
    if not 0 < size <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    usable = vectors.where(is_usable(vector))
    length = F.size(vector)
    common = usable.where((length > 0) & (length % parts == 0)).groupBy(length.alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    width = common.n if common else parts
    fits = length == width
    first = usable.where(fits).orderBy(F.col(id).asc_nulls_last(), vector).select(vector).limit(size).collect()
    codebooks = whole_numbers(np.array([r[0] for r in first]).reshape(len(first), parts, width // parts)).swapaxes(0, 1)
    others = usable.where(~fits).drop(vector).withColumns({"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")})
    if not first:
        others.write.parquet(folder)
        return vectors.sparkSession.read.schema(others.schema).parquet(folder), codebooks
    pivots = np.array([spread_out(entries) for entries in codebooks])

    with stored(_measured(usable.where(fits), vector, pivots), "vector-parts") as points:
        for _ in range(rounds):
            codebooks = _refined(points, codebooks, pivots)

        @F.arrow_udf("code binary, error long")
        def coded(part_points: pa.Array, to_pivots: pa.Array) -> pa.Array:
            found = list(_assigned({"_points": part_points, "_to_pivots": to_pivots}, codebooks, pivots))
            code = np.column_stack([at for _, at, _ in found]).astype(np.uint8)
            packed = pa.Array.from_buffers(pa.binary(), len(code), [
                None, pa.py_buffer(np.arange(0, code.size + 1, parts, dtype=np.int32)), pa.py_buffer(code.tobytes())])
            return pa.StructArray.from_arrays([packed, pa.array(sum(best for *_, best in found))], names=["code", "error"])

        codes = points.select("_row.*", coded("_points", "_to_pivots").alias("_found"))
        codes = codes.withColumns({"code": F.col("_found.code"), "error": F.col("_found.error")}).drop("_found")
        codes.unionByName(others).write.parquet(folder)
    return vectors.sparkSession.read.schema(codes.schema).parquet(folder), codebooks
