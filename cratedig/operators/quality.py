"""Data-quality checks: foreign keys, duplicate labels, duplicate rows and records of one person.

The checks read the raw tables and report what they find; they change nothing.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from cratedig.functions import graph
from cratedig.sources.tables import Store


class ForeignKeyViolation(RuntimeError):
    """A child table holds keys that name no parent row."""


def check_foreign_key(name: str, child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row ``(constraint_name, child_rows, null_keys, orphan_rows)`` for one link.

    Parent keys are de-duplicated before the join, so a parent key present
    twice still counts once and the join cannot multiply child rows.
    """
    keys = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    joined = child.select(F.col(child_key).alias("_ck")).join(keys, F.col("_ck") == F.col("_pk"), "left")
    return joined.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count_if(F.col("_ck").isNull()).alias("null_keys"),
        F.count_if(F.col("_ck").isNotNull() & F.col("_pk").isNull()).alias("orphan_rows"),
    ).select(F.lit(name).alias("constraint_name"), "child_rows", "null_keys", "orphan_rows")


def orphans(name: str, child: DataFrame, child_id: str, child_key: str, parent: DataFrame,
            parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key names no parent row, as ``(constraint_name, child_id, orphan_key)``."""
    keys = parent.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull())
    return (
        child.where(F.col(child_key).isNotNull())
        .join(keys, child_key, "left_anti")
        .select(F.lit(name).alias("constraint_name"), F.col(child_id).alias("child_id"),
                F.col(child_key).alias("orphan_key"))
    )


def store_links(store: Store) -> list[tuple[str, DataFrame, str, str, DataFrame, str]]:
    """The store's declared foreign keys: (name, child, child id, child key, parent, parent key)."""
    return [
        ("fk_customer_employee", store.store_customer, "customer_id", "support_rep_id", store.employee, "employee_id"),
        ("fk_invoice_customer", store.invoice, "invoice_id", "customer_id", store.store_customer, "customer_id"),
        ("fk_line_invoice", store.invoice_line, "invoice_line_id", "invoice_id", store.invoice, "invoice_id"),
        ("fk_line_track", store.invoice_line, "invoice_line_id", "track_id", store.track, "track_id"),
    ]


def referential_integrity_audit(store: Store) -> DataFrame:
    """Counts of child rows, NULL keys and orphans for every declared foreign key."""
    parts = [check_foreign_key(n, c, ck, p, pk) for n, c, _cid, ck, p, pk in store_links(store)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_orphans(store: Store) -> DataFrame:
    """Every child row that breaks a declared foreign key."""
    parts = [orphans(n, c, cid, ck, p, pk) for n, c, cid, ck, p, pk in store_links(store)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_foreign_keys(store: Store) -> DataFrame:
    """Run the audit and fail when any link has orphans (strict mode); returns the audit."""
    audit = referential_integrity_audit(store)
    bad = [r.constraint_name for r in audit.where(F.col("orphan_rows") > 0).select("constraint_name").collect()]
    if bad:
        raise ForeignKeyViolation("orphan rows in " + ", ".join(sorted(bad)))
    return audit


def member_counts(df: DataFrame, group: str, member: str) -> DataFrame:
    """Per group: member rows (repeats included) and distinct members."""
    return df.groupBy(group).agg(
        F.count(member).alias("total_tracks_count"), F.count_distinct(member).alias("distinct_tracks_count")
    )


def label_counts(df: DataFrame, label: str, key: str, distinct: bool = True) -> DataFrame:
    """Ids per label: distinct non-NULL ids, or a plain count of non-NULL ids."""
    agg = F.count_distinct(key) if distinct else F.count(key)
    return df.groupBy(label).agg(agg.alias("cnt"))


def duplicate_rows(df: DataFrame, label: str, key: str) -> DataFrame:
    """Full rows whose label is shared with a row of a different id; NULL labels never match."""
    shared = (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
        .where(F.col("_lo") != F.col("_hi"))
        .select(label)
    )
    return df.join(shared, label, "left_semi").select(*df.columns)


def duplicate_pairs(df: DataFrame, key: str, label: str, same: Iterable[str]) -> DataFrame:
    """Ordered pairs of rows with different keys and equal ``label`` and ``same`` columns.

    Each side carries every column, prefixed ``t1_``/``t2_``, and ``cnt``: the
    number of rows with a non-NULL key sharing that side's label. The join is
    on all compared columns, so only true duplicates are paired.
    """
    same = list(same)
    counts = df.groupBy(label).agg(F.count(key).alias("cnt"))
    rows = df.join(counts, label, "left").select(*df.columns, "cnt")
    cols = rows.columns
    left = rows.select(*[F.col(c).alias(f"t1_{c}") for c in cols])
    right = rows.select(*[F.col(c).alias(f"t2_{c}") for c in cols])
    cond = [F.col(f"t1_{c}") == F.col(f"t2_{c}") for c in [label, *same]]
    cond.append(F.col(f"t1_{key}") != F.col(f"t2_{key}"))
    on = cond[0]
    for c in cond[1:]:
        on = on & c
    return left.join(right, on, "inner")


def dedup_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key value, for tables where rows with an equal key are copies."""
    return df.dropDuplicates([key])


def label_counts_ignore_case(df: DataFrame, label: str, key: str) -> DataFrame:
    """Ids and spellings per label, comparing labels lower-cased and without trailing spaces."""
    # Lower-casing a whole text gives these two letters other forms than they have alone.
    norm = F.rtrim(F.lower(F.translate(F.col(label), "Σİ", "σi")))
    return df.groupBy(norm.alias("name_key")).agg(
        F.count_distinct(key).alias("cnt"), F.count_distinct(label).alias("spellings")
    )


@pandas_udf(StringType())
def _email_key(s: pd.Series) -> pd.Series:
    def norm(v):
        if v is None:
            return None
        k = unicodedata.normalize("NFC", v.strip().lower())
        return k or None

    return s.map(norm)


def contact_keys(customer: DataFrame) -> DataFrame:
    """``(customer_id, key)`` pairs: a normalised email and a phone's digits (7 or more)."""
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    email = customer.select("customer_id", F.concat(F.lit("e:"), _email_key("email")).alias("key"))
    phone = customer.select(
        "customer_id", F.when(F.length(digits) >= 7, F.concat(F.lit("p:"), digits)).alias("key")
    )
    return email.unionByName(phone).where(F.col("key").isNotNull() & F.col("customer_id").isNotNull()).distinct()


def connected_components(pairs: DataFrame, node: str = "customer_id", key: str = "key") -> DataFrame:
    """Label each node with the smallest node reachable through shared keys.

    Each node is linked to the least node of each of its keys, so a key shared by many nodes is a star and
    never all pairs.
    """
    least = pairs.groupBy(key).agg(F.min(node).alias("least"))
    found = graph.connected_components(pairs.join(least, key), node, "least")
    return pairs.select(node).distinct().join(found, F.col(node) == F.col("node"), "left").select(
        node, F.coalesce("component", node).alias("label")
    )


def customer_duplicate_clusters(customer: DataFrame) -> DataFrame:
    """Customers linked through a shared email or phone, grouped transitively."""
    keys = contact_keys(customer)
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("key")
    linked = keys.join(shared, "key", "left_semi")
    labels = connected_components(linked)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").where(F.col("cluster_size") > 1).select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size"
    )

