"""Pattern mining over baskets: tracks bought together, genre sets, near-duplicate playlists.

All three prune before they pair: a pair can only be frequent if both of its
tracks are, and two playlists can only be similar if they share a track in
their short "prefix" of rarest tracks. The pruning is exact; it removes only
candidates that cannot qualify.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def co_purchase_track_pairs(invoice_line: DataFrame, min_support: int = 20) -> DataFrame:
    """Unordered track pairs found together on at least ``min_support`` invoices.

    The largest invoices, one fewer than ``min_support``, are never paired out: a frequent pair must also be
    on another invoice. Each track carries the set of them that it is on as bits, and the bits that two tracks
    share add to their count. So an invoice with a tenth of all lines costs no more than its lines.
    """
    items = invoice_line.select("invoice_id", "track_id").where(
        F.col("invoice_id").isNotNull() & F.col("track_id").isNotNull()
    ).distinct()
    # Repeated lines may count here: whichever invoices are set aside, the pairs' counts are exact.
    sizes = invoice_line.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").count()
    largest = [r.invoice_id for r in sizes.orderBy(F.desc("count"), "invoice_id").limit(min(min_support - 1, 63)).collect()]
    set_aside = F.col("invoice_id").isin(largest)
    bit = F.coalesce(*[F.when(F.col("invoice_id") == n, 1 << place) for place, n in enumerate(largest)], F.lit(0)).cast("long")
    on_largest = F.when(set_aside, bit).otherwise(0)
    frequent = items.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"), F.sum(on_largest).alias("bits")).where(F.col("n") >= min_support)
    kept = items.where(~set_aside).join(frequent.select("track_id", "bits"), "track_id")
    a, b = (kept.select("invoice_id", F.col("track_id").alias(f"track_{s}"), F.col("bits").alias(f"bits_{s}")) for s in "ab")
    return (
        a.join(b, "invoice_id")
        .where(F.col("track_a") < F.col("track_b"))
        .groupBy("track_a", "track_b", F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b"))).alias("on_largest"))
        .agg(F.count(F.lit(1)).alias("others"))
        .select("track_a", "track_b", (F.col("others") + F.col("on_largest")).alias("invoices_together"))
        .where(F.col("invoices_together") >= min_support)
    )


def frequent_genre_sets(fact: DataFrame, min_fraction: float = 0.2) -> DataFrame:
    """Genre sets contained in at least ``min_fraction`` of the customers' genre baskets.

    Baskets are the distinct non-NULL genres of each customer (a customer who
    bought only unknown genres has an empty basket and still counts). Mining
    uses Spark's parallel FP-growth, which finds the same sets a level-wise
    search would.
    """
    baskets = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.collect_set("genre_id").alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min_fraction, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("genres"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("customers"),
    )


def similar_playlists(playlist_track: DataFrame, min_jaccard: float = 0.8) -> DataFrame:
    """Playlist pairs whose track sets have Jaccard similarity of at least ``min_jaccard``.

    Tracks are ordered rarest first; a playlist of ``n`` tracks can only reach
    the threshold with another playlist if they share one of its first
    ``n - ceil(t * n) + 1`` tracks (prefix filtering). Only those prefixes are
    joined, and each candidate pair is then verified by an exact intersection.
    """
    members = playlist_track.select("playlist_id", "track_id").where(
        F.col("playlist_id").isNotNull() & F.col("track_id").isNotNull()
    ).distinct()
    sizes = members.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("size"))
    popularity = members.groupBy("track_id").agg(F.count(F.lit(1)).alias("pop"))
    t = float(min_jaccard)
    eps = 1e-9
    ordered = members.join(popularity, "track_id").join(sizes, "playlist_id").withColumn(
        "pos", F.row_number().over(Window.partitionBy("playlist_id").orderBy("pop", "track_id"))
    )
    prefix_len = F.col("size") - F.ceil(F.col("size") * F.lit(t) - F.lit(eps)) + 1
    prefix = ordered.where(F.col("pos") <= prefix_len).select("playlist_id", "track_id", "size")
    a = prefix.select(F.col("playlist_id").alias("playlist_a"), "track_id", F.col("size").alias("size_a"))
    b = prefix.select(F.col("playlist_id").alias("playlist_b"), "track_id", F.col("size").alias("size_b"))
    candidates = (
        a.join(b, "track_id")
        .where(F.col("playlist_a") < F.col("playlist_b"))
        .where((F.col("size_b") >= F.col("size_a") * F.lit(t) - F.lit(eps))
               & (F.col("size_a") >= F.col("size_b") * F.lit(t) - F.lit(eps)))
        .select("playlist_a", "playlist_b", "size_a", "size_b")
        .distinct()
    )
    ma = members.select(F.col("playlist_id").alias("playlist_a"), "track_id")
    mb = members.select(F.col("playlist_id").alias("playlist_b"), "track_id")
    shared = (
        candidates.join(ma, "playlist_a")
        .join(mb, ["playlist_b", "track_id"])
        .groupBy("playlist_a", "playlist_b", "size_a", "size_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    jac = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.select("playlist_a", "playlist_b", "shared", jac.cast("double").alias("jaccard")).where(
        F.col("jaccard") >= F.lit(t)
    )

