"""Ready-to-run jobs: each takes a Spark session and a store folder and returns a DataFrame.

A store folder holds the eleven raw tables as Parquet (``<folder>/<table>.parquet``).
Quality checks read the raw tables; cleaning jobs return the cleaned table;
every report reads the tables after all cleaning rules, exactly as the cleaned
snapshot would hold them. The jobs use the default parameters of the
operators they wrap; call the operators directly for other markets, years or
thresholds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cratedig.operators import cleaning, learning, mining, quality, sketches
from cratedig.plans import customers, facts, forecast, geography, merging, products, profiles, releases, retention, risk, rollups, snapshots
from cratedig.sources.tables import Store, checkpoint_folder, describe_table, read_table, table_path, work_folder
from cratedig.sources.tables import write_snapshot as write_snapshot_to
from cratedig.streaming import sales_stream


def raw_store(spark: SparkSession, folder: str) -> Store:
    return Store.read(spark, folder)


def clean_store(spark: SparkSession, folder: str) -> Store:
    return cleaning.clean_store(Store.read(spark, folder))


def _fact(store: Store) -> DataFrame:
    return facts.sales_fact(store)


def _sales_by_country(store: Store) -> DataFrame:
    return facts.track_sales_by_country(
        facts.billed_lines(store.invoice_line, store.invoice), store.track, store.album, store.artist, store.genre
    )


def _billing_details(store: Store) -> DataFrame:
    return facts.customer_billing_details(store.store_customer, _fact(store))


def _line_invoice(store: Store) -> DataFrame:
    return facts.customer_track_invoice(store.invoice_line, store.invoice)


# Schema and cleaning -------------------------------------------------------------------------

def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The raw track table, its file schema checked against the declared one."""
    return read_table(spark, folder, "track", validate=True)


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned customer table persisted to a fresh folder and read back."""
    path = table_path(work_folder(spark, "customer"), "store_customer")
    write_snapshot_to(cleaning.clean_customer_contacts(raw_store(spark, folder).store_customer), path)
    return spark.read.parquet(path)


def describe_album(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the album table: ordinal, name and SQL type."""
    return describe_table(read_table(spark, folder, "album", validate=True))


def delete_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Playlists without the hand-picked duplicates."""
    return cleaning.delete_playlists(raw_store(spark, folder).playlist)


def normalize_composer(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks with slash-separated composers turned comma-separated."""
    return cleaning.normalize_composer(raw_store(spark, folder).track)


def fill_composer(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks with missing composers set to 'Unknown'."""
    return cleaning.fill_composer(raw_store(spark, folder).track)


def prefix_employee_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with '+'-prefixed phones (and faxes of the same rows)."""
    return cleaning.prefix_employee_phones(raw_store(spark, folder).employee)


def clean_customer_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with missing contact fields filled by the store's sentinels."""
    return cleaning.clean_customer_contacts(raw_store(spark, folder).store_customer)


def fill_company(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a missing company set to 'NA'."""
    return cleaning.fill_missing(raw_store(spark, folder).store_customer, {"company": cleaning.CUSTOMER_FILLS["company"]})


def fill_state(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a missing state set to the text 'None'."""
    return cleaning.fill_missing(raw_store(spark, folder).store_customer, {"state": cleaning.CUSTOMER_FILLS["state"]})


def fill_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a missing phone set to the text 'None'."""
    return cleaning.fill_missing(raw_store(spark, folder).store_customer, {"phone": cleaning.CUSTOMER_FILLS["phone"]})


def fill_fax(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a missing fax set to the text 'None'."""
    return cleaning.fill_missing(raw_store(spark, folder).store_customer, {"fax": cleaning.CUSTOMER_FILLS["fax"]})


def fill_postal_code(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with a missing postal code set to the text 'None'."""
    return cleaning.fill_missing(
        raw_store(spark, folder).store_customer, {"postal_code": cleaning.CUSTOMER_FILLS["postal_code"]}
    )


def invoice_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines with repeated deliveries removed."""
    return quality.dedup_by_key(raw_store(spark, folder).invoice_line, "invoice_line_id")


# Quality checks ------------------------------------------------------------------------------

def referential_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL keys and orphans of the four declared foreign keys."""
    return quality.referential_integrity_audit(raw_store(spark, folder))


def _foreign_key(spark: SparkSession, folder: str, name: str) -> DataFrame:
    link = {n: (c, ck, p, pk) for n, c, _cid, ck, p, pk in quality.store_links(raw_store(spark, folder))}[name]
    return quality.check_foreign_key(name, *link)


def fk_customer_employee(spark: SparkSession, folder: str) -> DataFrame:
    """Customers' support representatives checked against the employees."""
    return _foreign_key(spark, folder, "fk_customer_employee")


def fk_invoice_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices' customers checked against the customers."""
    return _foreign_key(spark, folder, "fk_invoice_customer")


def fk_line_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines' invoices checked against the invoices."""
    return _foreign_key(spark, folder, "fk_line_invoice")


def fk_line_track(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines' tracks checked against the tracks."""
    return _foreign_key(spark, folder, "fk_line_track")


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Every child row breaking a declared foreign key."""
    return quality.foreign_key_orphans(raw_store(spark, folder))


def playlist_track_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Member rows against distinct tracks per playlist."""
    return quality.member_counts(raw_store(spark, folder).playlist_track, "playlist_id", "track_id")


def duplicate_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Playlists whose name another playlist id also uses."""
    return quality.duplicate_rows(raw_store(spark, folder).playlist, "name", "playlist_id")


def artist_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct artist ids per artist name."""
    return quality.label_counts(raw_store(spark, folder).artist, "name", "artist_id")


def media_type_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Media type rows per name."""
    return quality.label_counts(raw_store(spark, folder).media_type, "name", "media_type_id", distinct=False)


def genre_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct genre ids per genre name."""
    return quality.label_counts(raw_store(spark, folder).genre, "name", "genre_id")


def album_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct album ids per album title."""
    return quality.label_counts(raw_store(spark, folder).album, "title", "album_id")


def duplicate_albums(spark: SparkSession, folder: str) -> DataFrame:
    """Albums whose title another album id also uses."""
    return quality.duplicate_rows(raw_store(spark, folder).album, "title", "album_id")


def track_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct track ids per track name."""
    return quality.label_counts(raw_store(spark, folder).track, "name", "track_id")


def track_name_counts_ignore_case(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct track ids and spellings per name, ignoring case and trailing spaces."""
    return quality.label_counts_ignore_case(raw_store(spark, folder).track, "name", "track_id")


def duplicate_track_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of different track ids that are the same recording."""
    return quality.duplicate_pairs(
        raw_store(spark, folder).track, "track_id", "name", ["album_id", "genre_id", "milliseconds"]
    )


def customer_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records of one person, linked through email or phone."""
    return quality.customer_duplicate_clusters(raw_store(spark, folder).store_customer)


# Views ---------------------------------------------------------------------------------------

def track_invoice_details(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact: every invoice line with its track and invoice attributes."""
    return _fact(clean_store(spark, folder))


def album_artist_details(spark: SparkSession, folder: str) -> DataFrame:
    """Albums with their artist's name."""
    s = clean_store(spark, folder)
    return facts.album_artist_details(s.album, s.artist)


def track_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per billing country and track, with catalogue names."""
    return _sales_by_country(clean_store(spark, folder))


def customer_billing_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with lifetime revenue (NULL for non-buyers)."""
    return _billing_details(clean_store(spark, folder))


def customer_track_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice line with its invoice's customer, date and billing place."""
    return _line_invoice(clean_store(spark, folder))


def country_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Home countries ranked by revenue."""
    s = clean_store(spark, folder)
    return geography.country_sales_rank(_fact(s), s.store_customer)


def entry_city_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The first city to enter in each of the top ten home countries."""
    s = clean_store(spark, folder)
    return geography.entry_city_per_country(_fact(s), s.store_customer)


def customer_yearly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and year: lines, revenue and their change."""
    return risk.customer_yearly_change(_fact(clean_store(spark, folder)))


def high_risk_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose yearly purchases keep falling."""
    s = clean_store(spark, folder)
    return risk.high_risk_customer(_fact(s), s.store_customer)


def invoice_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice: tracks, value, gap and running totals of its customer."""
    return customers.invoice_timeline(_fact(clean_store(spark, folder)))


def customer_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: tenure type and purchase profile."""
    return customers.customer_segmentation(_line_invoice(clean_store(spark, folder)))


# Reports -------------------------------------------------------------------------------------

def top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten tracks of the USA market, ties kept."""
    return products.top_tracks(_sales_by_country(clean_store(spark, folder)))


def top_track_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Artists of the USA top tracks."""
    return products.top_track_artists(_sales_by_country(clean_store(spark, folder)))


def top_track_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Genres of the USA top tracks."""
    return products.top_track_genres(_sales_by_country(clean_store(spark, folder)))


def customer_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each home country's whole-percent share of customers."""
    return geography.customer_share_by_country(_billing_details(clean_store(spark, folder)))


def customer_share_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each home city's whole-percent share of customers."""
    return geography.customer_share_by_city(_billing_details(clean_store(spark, folder)))


def customer_share_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Company-associated against private customers."""
    return geography.customer_share_by_company(_billing_details(clean_store(spark, folder)))


def revenue_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and invoices per billing location."""
    return geography.revenue_by_location(_fact(clean_store(spark, folder)))


def top_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Five highest-spending customers per home country."""
    return geography.top_customers_by_country(_billing_details(clean_store(spark, folder)))


def top_track_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's top track by spend."""
    s = clean_store(spark, folder)
    return customers.top_track_per_customer(_line_invoice(s), s.track)


def purchase_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, genres, spend and averages per order."""
    return customers.purchase_behavior(_fact(clean_store(spark, folder)))


def yearly_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per year and their net fall."""
    return customers.yearly_churn(_fact(clean_store(spark, folder)))


def monthly_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per month and their net fall."""
    return customers.monthly_churn(_fact(clean_store(spark, folder)))


def genre_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each genre's percent of USA sales."""
    return products.genre_sales_share(_sales_by_country(clean_store(spark, folder)))


def top_genre_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Artists ranked by USA sales within the genres above a tenth of the market."""
    return products.top_genre_artists(_sales_by_country(clean_store(spark, folder)))


def multi_genre_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who bought from four or more genres."""
    s = clean_store(spark, folder)
    return customers.multi_genre_customers(_fact(s), s.store_customer)


def genre_rank(spark: SparkSession, folder: str) -> DataFrame:
    """USA genres dense-ranked by sales."""
    return products.genre_rank(_sales_by_country(clean_store(spark, folder)))


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with no purchase in the last three months of sales."""
    s = clean_store(spark, folder)
    return customers.inactive_customers(_fact(s), s.store_customer)


def album_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Albums to stock for the USA market."""
    s = clean_store(spark, folder)
    return products.album_recommendations(_fact(s), _sales_by_country(s))


def genre_market_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Genre sales and ranks in the USA against the other markets."""
    return products.genre_market_comparison(_sales_by_country(clean_store(spark, folder)))


def segment_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """New against Long-Term customers."""
    return customers.segment_comparison(_line_invoice(clean_store(spark, folder)))


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Units and buyers per genre, album and artist."""
    s = clean_store(spark, folder)
    return products.product_affinity(_line_invoice(s), s.track, s.album, s.artist, s.genre)


def risk_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Share of high-risk customers per home country."""
    s = clean_store(spark, folder)
    return risk.risk_by_country(_fact(s), s.store_customer)


def risk_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Share of high-risk buyers per genre."""
    s = clean_store(spark, folder)
    return risk.risk_by_genre(_fact(s), s.store_customer, s.genre)


def risk_by_album(spark: SparkSession, folder: str) -> DataFrame:
    """Share of high-risk buyers per album."""
    s = clean_store(spark, folder)
    return risk.risk_by_album(_fact(s), s.store_customer, s.album)


def risky_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase history of the high-risk customers."""
    s = clean_store(spark, folder)
    return risk.risky_customer_history(_fact(s), s.store_customer)


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """One historical profile per buyer."""
    s = clean_store(spark, folder)
    return risk.customer_lifetime_value(_fact(s), s.store_customer, s.album, s.artist, s.genre)


def country_customer_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, spend and units per buyer for each home country."""
    s = clean_store(spark, folder)
    return geography.country_customer_averages(s.invoice_line, s.invoice, s.store_customer)


# Extensions: sketches, mining, rollups and models ----------------------------------------------

def approx_distinct_buyers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per billing country."""
    return sketches.approx_distinct_buyers_by_country(raw_store(spark, folder).invoice)


def approx_invoice_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 invoice value per billing country."""
    s = raw_store(spark, folder)
    return sketches.approx_invoice_value_quantiles(s.invoice_line, s.invoice)


def heavy_hitter_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks on at least 1% of all invoice lines."""
    return sketches.heavy_hitter_tracks(raw_store(spark, folder).invoice_line)


def co_purchase_track_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Track pairs bought together on at least 20 invoices."""
    return mining.co_purchase_track_pairs(raw_store(spark, folder).invoice_line)


def frequent_genre_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Genre sets bought by at least a fifth of the customers."""
    return mining.frequent_genre_sets(_fact(clean_store(spark, folder)))


def similar_playlists(spark: SparkSession, folder: str) -> DataFrame:
    """Playlist pairs with Jaccard similarity of at least 0.8."""
    return mining.similar_playlists(raw_store(spark, folder).playlist_track)


def revenue_rollup_year_genre_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by year, genre and billing country with subtotals."""
    s = clean_store(spark, folder)
    return rollups.revenue_rollup_year_genre_country(_fact(s), s.genre)


def market_entry_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One row per top home country combining the market-entry measures."""
    s = clean_store(spark, folder)
    return rollups.market_entry_scorecard(_fact(s), s.invoice_line, s.invoice, s.store_customer)


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's probability of not buying in the last six months."""
    s = clean_store(spark, folder)
    return learning.churn_prediction(_fact(s), s.store_customer)


def track_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten tracks per customer that the customer has not bought."""
    return learning.track_recommendations(_fact(clean_store(spark, folder)))


def customer_spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's forecast revenue for the next calendar year."""
    s = clean_store(spark, folder)
    return learning.customer_spend_forecast(_fact(s), s.store_customer)


# Jobs that write tables (outputs go to a fresh folder under the shared checkpoint folder) -------

def ingest_store_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Typed snapshot of the raw tables, with per-table row and key counts."""
    return snapshots.ingest_store_tables(spark, folder, work_folder(spark, "ingest"))


def clean_store_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned snapshot of the store, with per-table changed-row counts."""
    return snapshots.clean_store_snapshot(spark, folder, work_folder(spark, "clean"))


def sales_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact written by sale year from a freshly cleaned snapshot."""
    base = work_folder(spark, "fact")
    snapshots.clean_store_snapshot(spark, folder, f"{base}/snapshot")
    return snapshots.sales_fact_build(spark, f"{base}/snapshot", f"{base}/fact")


def market_entry_report(spark: SparkSession, folder: str) -> DataFrame:
    """All market-entry reports for the USA and 2020, written, with their row counts."""
    return snapshots.market_entry_report(spark, folder, work_folder(spark, "market-entry"))


def customer_profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """The buyer profile table of a store, refreshed in its own place under the shared folder and read back."""
    store = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return snapshots.customer_profile_table(spark, folder, f"{checkpoint_folder(spark).rstrip('/')}/profiles-{store}")


def add_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """The album table widened by an empty ``release_year INT`` column, written and read back."""
    return snapshots.add_release_year(spark, folder, work_folder(spark, "album"))


# Streaming jobs over the store's tables as arriving files ----------------------------------------

def _files(folder: str, table: str) -> str:
    # A glob matching the table's Parquet dataset, whether it is one file or a folder of files.
    return f"{folder.rstrip('/')}/{table}.[p]arquet"


def streaming_revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines per billing country, kept by a streaming aggregate."""
    return sales_stream.streaming_revenue_by_country(
        spark, _files(folder, "invoice_line"), table_path(folder, "invoice"), work_folder(spark, "stream-revenue")
    )


def streaming_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily invoices, lines and revenue from the line stream."""
    return sales_stream.streaming_daily_sales(
        spark, _files(folder, "invoice_line"), table_path(folder, "invoice"), work_folder(spark, "stream-daily")
    )


def streaming_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable arriving lines with their reason."""
    return sales_stream.streaming_line_quarantine(
        spark, _files(folder, "invoice_line"), table_path(folder, "invoice"), table_path(folder, "track"),
        work_folder(spark, "stream-quarantine"),
    )


def streaming_active_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying customers and invoices per month from the invoice stream."""
    return sales_stream.streaming_active_customers_by_month(
        spark, _files(folder, "invoice"), work_folder(spark, "stream-active")
    )


def sales_fact_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact kept current by merging arriving lines by line id."""
    return sales_stream.sales_fact_incremental_merge(
        spark, _files(folder, "invoice_line"), table_path(folder, "invoice"), table_path(folder, "track"),
        work_folder(spark, "stream-fact"),
    )


def city_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue and growth per home city in the top ten countries."""
    s = clean_store(spark, folder)
    return geography.city_revenue_growth(_fact(s), s.store_customer)


def sales_by_media_type(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of each media type in the USA."""
    s = clean_store(spark, folder)
    return products.sales_by_media_type(_fact(s), s.media_type)


def support_rep_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """What each support representative's customers spend, and how many are at risk."""
    s = clean_store(spark, folder)
    return risk.support_rep_portfolio(_fact(s), s.store_customer, s.employee)


# Buyers, retention, releases and merged duplicates ------------------------------------------------

def churn_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    """How common high risk is among customers of each age, gender, payment method and tenure type."""
    s = clean_store(spark, folder)
    return profiles.churn_risk_factors(
        _fact(s), _line_invoice(s), s.store_customer, s.invoice, read_table(spark, folder, "customer_demographic"),
        read_table(spark, folder, "invoice_payment"),
    )


def market_profile_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """The USA's buyers, invoices and revenue by age, gender and payment method."""
    return profiles.market_profile_breakdown(
        _fact(clean_store(spark, folder)), read_table(spark, folder, "customer_demographic"), read_table(spark, folder, "invoice_payment")
    )


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """What share of the customers won in each month buys in later months."""
    return retention.customer_retention_cohorts(_fact(clean_store(spark, folder)))


def regional_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Customers won, kept, regained and lost per home country and year."""
    s = clean_store(spark, folder)
    return retention.regional_churn(_fact(s), s.store_customer)


def physical_release_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Albums that sell but exist in no physical format yet."""
    s = clean_store(spark, folder)
    return releases.physical_release_candidates(_fact(s), s.track, s.album, s.artist, s.media_type)


def album_release_years(spark: SparkSession, folder: str) -> DataFrame:
    """The album table with release years, written beside a quarantine of unusable releases."""
    return releases.album_release_years(spark, folder, work_folder(spark, "release-years"))


def merge_store_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines after customers and tracks that were entered twice are merged."""
    return merging.merge_store_duplicates(spark, folder, work_folder(spark, "merged-store"))


def merge_catalogue_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The ids that merging genres, media types, artists and albums replaced."""
    return merging.merge_catalogue_duplicates(spark, folder, work_folder(spark, "merged-catalogue"))


def retention_offers(spark: SparkSession, folder: str) -> DataFrame:
    """One album for each high-risk customer, to win them back."""
    s = clean_store(spark, folder)
    return retention.retention_offers(_fact(s), s.store_customer, s.album)


def physical_launch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The albums to press and stock first in each entry city."""
    s = clean_store(spark, folder)
    return releases.physical_launch_plan(_fact(s), s.store_customer, s.track, s.album, s.artist, s.media_type)


def cleaning_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that cleaning the store changes, old and new."""
    return snapshots.cleaning_change_log(spark, folder, work_folder(spark, "change-log"))


def market_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of each billing country for the next half year, beside the last half year."""
    return forecast.market_revenue_forecast(_fact(clean_store(spark, folder)))
