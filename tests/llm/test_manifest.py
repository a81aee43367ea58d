"""Proofs of a manifest against a tree that is hashed by plain loops, on rows made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cratedig.llm import manifest

ROWS = "tree string, id long, text string, digest string, size string, number string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def grown(nodes):
    """All levels of a tree, from the leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][n:n + 8]) for n in range(0, len(levels[-1]), 8)])
    return levels


def path(levels, at):
    """The siblings on each level, to the left and to the right."""
    for nodes in levels[:-1]:
        first = at - at % 8
        yield nodes[first:at], nodes[at + 1:first + 8]
        at //= 8


def check(spark, folder, rows):
    frame = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], ROWS).repartition(7)
    frame = frame.select("*", manifest.row_digest("id", "text").alias("leaf"), manifest.row_digest("id", F.lower("text")).alias("claim"))
    got = {r.id: r for r in manifest.write_manifest(frame, folder).collect()}
    assert len(got) == len(rows)

    def leaf(key, text):
        return sha(f"{len(str(key))}:{key}", "-" if text is None else f"{len(text.encode())}:{text}")

    trees = {}
    for tree, key, text in sorted(rows, key=lambda r: r[1]):
        trees.setdefault(tree, []).append((key, text))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    levels = {t: grown([leaf(*r) for r in trees[t]]) for t in names}
    top = grown([levels[t][-1][0] for t in names])
    for number, name in enumerate(names):
        for at, (key, text) in enumerate(trees[name]):
            sides = [*path(levels[name], at), *path(top, number)]
            node = leaf(key, text and text.lower())
            for left, right in sides:
                node = sha(*left, node, *right)
            proof = sha(*(s for left, right in sides for s in [*left, *right]))
            assert tuple(got[key]) == (key, leaf(key, text), levels[name][-1][0], top[-1][0], proof, node)
            assert (node == top[-1][0]) == (text == (text and text.lower()))


@pytest.mark.parametrize(("count", "names"), [(9000, ["en", None, "", "é"]), (700, [f"t{n}" for n in range(90)]), (1, ["en"]), (9, ["en"])])
def test_proofs_equal_a_tree_of_plain_loops(spark, scratch, count, names):
    rng = random.Random(count)
    # The first tree holds most rows.
    check(spark, scratch, [(rng.choice([names[0], *names]), 3 * n, rng.choice([None, "", "abc", f"T{n} é"])) for n in range(count)])


def test_repeated_rows_and_empty_tables(spark, scratch):
    frame = spark.createDataFrame([("a", 1)] * 20 + [("a", None)], "tree string, id long").withColumn("leaf", F.sha2(F.coalesce(F.col("id").cast("string"), F.lit("")), 256))
    frame = frame.withColumn("claim", F.col("leaf"))
    rows = manifest.write_manifest(frame, f"{scratch}/a").collect()
    assert len(rows) == 21 and {r.folded_root for r in rows} == {rows[0].root}
    assert manifest.write_manifest(frame.limit(0), f"{scratch}/b").count() == 0
