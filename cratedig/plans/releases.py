"""Releases of albums: the year an album came out, and albums that are worth pressing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig.functions.columns import MONEY, line_amount, percent
from cratedig.functions.ranking import global_rank
from cratedig.plans.geography import entry_city_per_country
from cratedig.sources.tables import read_table, table_path, write_snapshot

PHYSICAL = ("Compact disc", "Vinyl record", "Cassette tape")
DATE = r"^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?$"


def date_fault(released: Column) -> Column:
    """Why a text is no year, month or day of the calendar, or NULL if it is one."""
    year, month, day = (F.regexp_extract(released, DATE, n).try_cast("int") for n in (1, 2, 3))
    last = F.dayofmonth(F.last_day(F.make_date(F.greatest(year, F.lit(1)), F.greatest(F.least(month, F.lit(12)), F.lit(1)), F.lit(1))))
    return (
        F.when(F.coalesce(released, F.lit("")) == "", "no_date")
        .when(~released.rlike(DATE), "not_a_date")
        .when((year < 1) | (month < 1) | (month > 12) | (day < 1) | (day > last), "impossible_date")
    )


def checked_releases(release: DataFrame, album: DataFrame) -> DataFrame:
    """All releases with their year and the reason why they can't be used, NULL for usable ones."""
    date = F.trim("released")
    known = album.select("album_id").distinct().withColumn("_known", F.lit(True))
    reason = F.when(F.col("_known").isNull(), "missing_album").otherwise(date_fault(date))
    return release.join(known, "album_id", "left").select(
        *release.columns, F.substring(date, 1, 4).try_cast("int").alias("year"), reason.alias("reason")
    )


def album_release_years(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the album table with each album's first release year, and set unusable releases aside with a reason.

    Albums without a usable release have no year. A column ``release_year`` that is already there is filled anew.
    """
    album = read_table(spark, source, "album", validate=True).drop("release_year")
    checked = checked_releases(read_table(spark, source, "album_release", validate=True), album)
    write_snapshot(checked.where("reason IS NOT NULL").drop("year"), table_path(target, "album_release_quarantine"))
    years = checked.where("reason IS NULL").groupBy("album_id").agg(F.min("year").alias("release_year"))
    write_snapshot(album.join(years, "album_id", "left").select(*album.columns, "release_year"), table_path(target, "album"))
    return spark.read.parquet(table_path(target, "album"))


def physical_release_candidates(fact: DataFrame, track: DataFrame, album: DataFrame, artist: DataFrame, media_type: DataFrame,
                                physical: tuple[str, ...] = PHYSICAL) -> DataFrame:
    """Albums that sell but of which no track exists in a physical format, ranked by revenue over all markets."""
    formats = media_type.where(F.col("name").isin(*physical)).select("media_type_id")
    pressed = track.join(formats, "media_type_id", "left_semi").select("album_id")
    # Pressed albums go before any sum; over the sales join, Spark drops their tracks before it joins the lines.
    # Lines are summed per buyer first, so a hot album is not counted in one task.
    sold = fact.where("album_id IS NOT NULL").join(pressed, "album_id", "left_anti").groupBy("album_id", "customer_id").agg(
        F.sum(line_amount()).alias("amount"), F.sum("quantity").alias("units")
    ).groupBy("album_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.count("customer_id").alias("buyers"),
    )
    named = album.select("album_id", F.col("title").alias("album_title"), "artist_id").join(
        artist.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left"
    )
    candidates = sold.join(named, "album_id")
    return global_rank(candidates, "revenue", "priority").select("album_id", "album_title", "artist_name", "revenue", "units", "buyers", "priority")


def physical_launch_plan(fact: DataFrame, customer: DataFrame, track: DataFrame, album: DataFrame, artist: DataFrame, media_type: DataFrame,
                         top_countries: int = 10, physical: tuple[str, ...] = PHYSICAL) -> DataFrame:
    """For each entry city, the pressing candidates that its customers buy, and the share of local demand covered down to each."""
    cities = entry_city_per_country(fact, customer, top_countries).select(F.col("country").alias("in_country"), F.col("city").alias("in_city"))
    local = customer.select("customer_id", "country", "city").join(
        cities, (F.col("country") == F.col("in_country")) & F.col("city").eqNullSafe(F.col("in_city")), "left_semi"
    )
    names = physical_release_candidates(fact, track, album, artist, media_type, physical).select("album_id", "album_title", "artist_name")
    # Only lines of local customers and of candidates are summed; over the sales join, both drop invoices and tracks before the lines meet them.
    bought = fact.join(local, "customer_id", "left_semi").join(names, "album_id", "left_semi")
    sold = bought.groupBy("customer_id", "album_id").agg(F.sum(line_amount()).alias("amount"), F.sum("quantity").alias("units")).join(
        local, "customer_id"
    ).groupBy("country", "city", "album_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.count(F.lit(1)).alias("buyers"),
    ).join(names, "album_id")
    city = Window.partitionBy("country", "city")
    best_first = city.orderBy(F.desc("revenue"))  # equal revenues are covered together
    return sold.select(
        "country", "city", "album_id", "album_title", "artist_name", "revenue", "units", "buyers",
        F.rank().over(best_first).cast("int").alias("priority"),
        percent(F.sum("revenue").over(best_first), F.sum("revenue").over(city)).alias("cumulative_percent"),
    )
