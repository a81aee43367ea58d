"""Whether customers come back: cohorts by first purchase, customers won and lost per country, and offers to win them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.functions.columns import MONEY, line_amount, percent
from cratedig.plans.risk import high_risk_customer


def customer_retention_cohorts(fact: DataFrame) -> DataFrame:
    """For the customers won in each month, how many buy again in each later month, and what share that is.

    A customer has at most one row a month before any window, so a wholesaler weighs no more than others.
    """
    month = (F.year("invoice_date") * 12 + F.month("invoice_date") - 1).alias("month")
    active = fact.where("customer_id IS NOT NULL").select("customer_id", month).distinct()
    since = active.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    counts = since.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        "months_since", "cohort_size", "active_customers", percent("active_customers", "cohort_size").alias("retention_percent"),
    )


def regional_churn(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Per home country and year: customers won, kept, regained and lost.

    Each active year of a customer says what the customer is in that year. If the next year is not active too, it
    adds a loss to that next year, up to the last year with sales.
    """
    active = fact.select("customer_id", F.year("invoice_date").alias("years")).distinct().join(
        customer.select("customer_id", "country"), "customer_id"
    )
    history = Window.partitionBy("customer_id", "country").orderBy("years")
    years = active.withColumns({"before": F.lag("years").over(history), "next": F.lead("years").over(history)}).withColumn(
        "last", F.lit(fact.agg(F.max(F.year("invoice_date"))).scalar()))
    before, next_, yes, no = F.col("before"), F.col("next"), F.lit(True), F.lit(False)
    names = ("active", "new", "retained", "returned", "lost", "earlier")

    def counted_in(year: Column, *marks: Column) -> Column:
        return F.struct(year.alias("years"), *[F.coalesce(m, no).cast("long").alias(n) for n, m in zip(names, marks, strict=True)])

    this = F.col("years")
    own = counted_in(this, yes, before.isNull(), before == this - 1, before < this - 1, no, no)
    following = counted_in(this + 1, no, no, no, no, next_.isNull() | (next_ > this + 1), yes)
    counted = years.select("country", "last", F.inline(F.array(own, following))).where("years <= last").groupBy("country", "years").agg(
        *[F.sum(n).alias(f"{n}_customers") for n in names]
    )
    return counted.select(
        "country", F.col("years").cast("int").alias("years"), "active_customers", "new_customers", "retained_customers", "returned_customers",
        "lost_customers", percent("lost_customers", "earlier_customers").alias("churn_rate"),
    )


def retention_offers(fact: DataFrame, customer: DataFrame, album: DataFrame, year: int = 2020) -> DataFrame:
    """For each high-risk customer, the best-selling album of their favourite genre that they do not have.

    Albums are numbered by revenue within their genre. The numbers that a customer has are in order, and as long as
    the n-th of them is n, there is no gap; the first gap is the offer. So no customer meets the albums they lack.
    """
    risky = high_risk_customer(fact, customer, year).select("customer_id", "email", "support_rep_id")
    amount = F.coalesce(F.sum(line_amount()), F.lit(0)).cast(MONEY).alias("amount")
    own = fact.join(risky.select("customer_id"), "customer_id", "left_semi")
    favourite = own.where("genre_id IS NOT NULL").groupBy("customer_id", "genre_id").agg(amount).groupBy("customer_id").agg(
        F.min_by("genre_id", F.struct(-F.col("amount"), "genre_id")).alias("genre_id")
    )
    by_sales = Window.partitionBy("genre_id").orderBy(F.desc("amount"), "album_id")
    listed = fact.where("genre_id IS NOT NULL").groupBy("genre_id", "album_id").agg(amount).join(
        album.select("album_id", F.col("title").alias("album_title")), "album_id"
    ).withColumn("place", F.row_number().over(by_sales))
    have = own.select("customer_id", "album_id").distinct().join(favourite, "customer_id").join(listed, ["genre_id", "album_id"])
    in_order = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    gap = have.select("customer_id", (F.col("place") == in_order).alias("no_gap")).groupBy("customer_id").agg((F.count_if("no_gap") + 1).alias("place"))
    wanted = favourite.join(gap, "customer_id", "left").withColumn("place", F.coalesce("place", F.lit(1)))
    offers = wanted.join(listed, ["genre_id", "place"], "left").select("customer_id", "genre_id", "album_id", "album_title")
    return risky.join(offers, "customer_id", "left")
