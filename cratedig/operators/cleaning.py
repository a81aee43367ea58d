"""Cleaning rules for the raw store tables.

Every rule is a pure, row-wise projection or filter: it returns the whole
table with the same columns, changes only the rows its rule selects and never
shuffles. Rules are idempotent, so a cleaned table cleans to itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.sources.tables import Store

# Playlist ids removed as hand-picked duplicates of other playlists.
DUPLICATE_PLAYLIST_IDS = (2, 4, 6, 7)

# Composer names that contain a slash themselves; a value containing any of
# them is left exactly as it is.
PROTECTED_COMPOSERS = ("AC/DC", "Mundo Livre S/A", "Luciana Souza/Romero Lubambo")

# Sentinel texts that replace missing customer contact fields.
CUSTOMER_FILLS = {"company": "NA", "state": "None", "phone": "None", "fax": "None", "postal_code": "None"}


def delete_keys(df: DataFrame, key: str, ids: Iterable[int]) -> DataFrame:
    """Drop the rows whose ``key`` is one of ``ids``; rows with a NULL key stay."""
    ids = list(ids)
    if not ids:
        return df
    return df.where(~F.coalesce(F.col(key).isin(ids), F.lit(False)))


def delete_playlists(playlist: DataFrame, ids: Iterable[int] = DUPLICATE_PLAYLIST_IDS) -> DataFrame:
    """Remove hand-picked duplicate playlists; memberships are left as they are."""
    return delete_keys(playlist, "playlist_id", ids)


def _contains_any(c: Column, needles: Iterable[str]) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | c.contains(n)
    return cond


def replace_delimiter(
    df: DataFrame, column: str, old: str = "/", new: str = ", ", protected: Iterable[str] = PROTECTED_COMPOSERS
) -> DataFrame:
    """Replace every ``old`` in ``column`` by ``new`` unless the value contains a protected text."""
    c = F.col(column)
    changed = F.when(_contains_any(c, protected), c).otherwise(F.replace(c, F.lit(old), F.lit(new)))
    return df.withColumn(column, changed)


def normalize_composer(track: DataFrame, protected: Iterable[str] = PROTECTED_COMPOSERS) -> DataFrame:
    """Turn slash-separated composer lists into comma-separated ones, nothing trimmed."""
    return replace_delimiter(track, "composer", "/", ", ", protected)


def fill_missing(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Replace NULL (only NULL, not empty text) in the given columns by fixed texts."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def fill_composer(track: DataFrame, missing: str = "Unknown") -> DataFrame:
    return fill_missing(track, {"composer": missing})


def ensure_prefix(df: DataFrame, column: str, prefix: str = "+", also: Iterable[str] = ("fax",)) -> DataFrame:
    """Prefix ``column`` where it is not NULL and lacks ``prefix`` anywhere.

    The same rows also get ``prefix`` in front of each column in ``also``
    (a NULL there becomes the bare prefix). All new values are derived from the
    old value of ``column`` in one projection.
    """
    c = F.col(column)
    needs = c.isNotNull() & ~c.contains(prefix)
    targets = [column, *also]
    return df.withColumns(
        {t: F.when(needs, F.concat_ws("", F.lit(prefix), F.col(t))).otherwise(F.col(t)) for t in targets}
    )


def prefix_employee_phones(employee: DataFrame) -> DataFrame:
    """Give phone numbers without a '+' a leading '+', and prefix the fax of those rows."""
    return ensure_prefix(employee, "phone", "+", also=("fax",))


def clean_customer_contacts(customer: DataFrame, fills: Mapping[str, str] = CUSTOMER_FILLS) -> DataFrame:
    """Fill missing company, state, phone, fax and postal code with the store's sentinels."""
    return fill_missing(customer, fills)


def clean_store(store: Store) -> Store:
    """Apply every cleaning rule with its defaults; other tables are passed through."""
    return store.with_tables(
        playlist=lambda: delete_playlists(store.playlist),
        track=lambda: fill_composer(normalize_composer(store.track)),
        employee=lambda: prefix_employee_phones(store.employee),
        store_customer=lambda: clean_customer_contacts(store.store_customer),
    )


def changed_rows(before: DataFrame, after_columns: Mapping[str, Column]) -> Column:
    """Aggregate counting rows where any rewritten column differs (NULL-safe) from its old value."""
    differs = F.lit(False)
    for name, new in after_columns.items():
        differs = differs | ~F.col(name).eqNullSafe(new)
    return F.count_if(differs)
