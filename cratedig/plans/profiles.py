"""Who the buyers are: sales and risk by age, gender, payment method and tenure.

A customer or sale counts once under each factor. The factors are stacked as
``(factor, value)`` rows over one pass of the customers or invoices, so each
factor totals the same. What is not known has the value NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.functions.columns import MONEY, half_up_ratio, line_amount, percent
from cratedig.plans.customers import customer_segmentation
from cratedig.plans.risk import risky_customer_ids


def _plain(text: str) -> Column:
    return F.lower(F.trim(text))


def age_group(year: int | Column, birth_year: str) -> Column:
    """The age in a year, rounded down to a multiple of ten, as text."""
    age = (F.lit(year) if isinstance(year, int) else year) - F.col(birth_year)
    return (F.floor(age / 10) * 10).cast("int").cast("string")


def _stacked(rows: DataFrame, name: str, factors: dict[str, Column], *keep: str) -> DataFrame:
    """One row for each row and factor, with the factor's name and value."""
    pairs = F.array(*[F.struct(F.lit(f).alias(name), v.alias("value")) for f, v in factors.items()])
    return rows.select(*keep, F.inline(pairs))


def usual_payment_method(invoice: DataFrame, payment: DataFrame) -> DataFrame:
    """The method on most of each customer's invoices; of equally frequent ones the first in binary order."""
    used = invoice.where("customer_id IS NOT NULL").select("invoice_id", "customer_id").join(
        payment.select("invoice_id", _plain("method").alias("method")).where("method IS NOT NULL"), "invoice_id"
    )
    counts = used.groupBy("customer_id", "method").agg(F.count_distinct("invoice_id").alias("n"))
    return counts.groupBy("customer_id").agg(F.min_by("method", F.struct(-F.col("n"), F.col("method"))).alias("method"))


def churn_risk_factors(fact: DataFrame, line_invoice: DataFrame, customer: DataFrame, invoice: DataFrame, demographic: DataFrame,
                       payment: DataFrame, year: int = 2020) -> DataFrame:
    """How common high risk is among customers of each age, gender, usual payment method and tenure type."""
    risky = risky_customer_ids(fact, year).withColumn("risky", F.lit(1))
    people = (
        customer.select("customer_id")
        .join(demographic.select("customer_id", "birth_year", "gender"), "customer_id", "left")
        .join(usual_payment_method(invoice, payment), "customer_id", "left")
        .join(customer_segmentation(line_invoice).select("customer_id", "customer_type"), "customer_id", "left")
        .join(risky, "customer_id", "left")
    )
    factors = {
        "age": age_group(year, "birth_year"), "gender": _plain("gender"), "payment_method": F.col("method"),
        "customer_type": F.col("customer_type"),
    }
    groups = _stacked(people, "factor", factors, "risky").groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("customers"), F.count("risky").alias("risky_customers")
    )
    whole = Window.partitionBy("factor")  # a row for each value
    everyone, at_risk = F.sum("customers").over(whole), F.sum("risky_customers").over(whole)
    ratio = F.when(at_risk > 0, (F.col("risky_customers") / F.col("customers")) / (at_risk / everyone))
    return groups.select(
        "factor", "value", "customers", "risky_customers",
        percent("risky_customers", "customers").alias("percent_of_risky_customer"), ratio.alias("risk_ratio"),
    )


def market_profile_breakdown(fact: DataFrame, demographic: DataFrame, payment: DataFrame, market: str = "USA") -> DataFrame:
    """One market's buyers, invoices and revenue by the buyers' age and gender and by payment method."""
    invoices = fact.where(F.col("billing_country") == market).groupBy("invoice_id", "customer_id", "invoice_date").agg(
        F.sum(line_amount()).alias("amount")
    )
    known = invoices.join(demographic.select("customer_id", "birth_year", "gender"), "customer_id", "left").join(
        payment.select("invoice_id", "method"), "invoice_id", "left"
    )
    factors = {"age": age_group(F.year("invoice_date"), "birth_year"), "gender": _plain("gender"), "payment_method": _plain("method")}
    groups = _stacked(known, "attribute", factors, "customer_id", "invoice_id", "amount").groupBy("attribute", "value").agg(
        F.count_distinct("customer_id").alias("customers"), F.count("invoice_id").alias("invoices"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"),
    )
    return groups.withColumn("avg_order_value", half_up_ratio("revenue", "invoices"))
