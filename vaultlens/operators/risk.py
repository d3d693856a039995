"""Credit risk: default rates, sector exposure and concentration, the composite risk index.

The loan book is read once: distinct loans are grouped by canonical sector (a handful of rows),
and every book-level measure, the Herfindahl index included, is a sum over those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import risk_level
from ..functions.numeric import pct_or_null, round2, safe_pct
from ..functions.text import canonical_sector
from ..model import DEFAULT_PARAMS, Params, Tables
from .balance import deposit_totals, ldr_expr
from .cleaning import distinct_customers, distinct_loans, distinct_rows
from .combine import attach_total, side_by_side


def sector_totals(loans: DataFrame) -> DataFrame:
    """Per canonical sector over distinct loans: counts, exposure and defaulted exposure."""
    bad = F.col("default_flag") == 1
    return (
        distinct_loans(loans, ["sector", "loan_amount", "default_flag"])
        .withColumn("sector", canonical_sector("sector"))
        .groupBy("sector")
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            F.coalesce(F.sum("loan_amount"), F.lit(0.0)).alias("total_exposure"),
            F.coalesce(F.sum(F.when(bad, F.col("loan_amount"))), F.lit(0.0)).alias("defaulted_exposure"),
            F.count_if(bad).alias("defaulted_count"),
        )
    )


def sector_exposure(t: Tables) -> DataFrame:
    """Per sector: loan_count, total_exposure, defaulted_exposure, defaulted_count, default_rate
    (by count) and exposure_pct (share of all exposure, NULL when that is 0), unrounded,
    largest exposure first."""
    return ordered_sectors(sector_rows(t.loans))


def ordered_sectors(rows: DataFrame) -> DataFrame:
    """Sector rows, largest exposure first, then by sector."""
    return rows.orderBy(F.desc("total_exposure"), F.asc_nulls_first("sector"))


def sector_rows(loans: DataFrame) -> DataFrame:
    """The unordered rows of sector_exposure: a handful of rows, one per sector."""
    per = sector_totals(loans)
    total = F.sum("total_exposure").over(Window.partitionBy())
    return (
        per.withColumns(
            {
                "default_rate": safe_pct(F.col("defaulted_count"), F.col("loan_count")),
                "exposure_pct": pct_or_null(F.col("total_exposure"), total),
            }
        )
        .select(
            "sector",
            "loan_count",
            "total_exposure",
            "defaulted_exposure",
            "defaulted_count",
            "default_rate",
            "exposure_pct",
        )
    )


def loan_book(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: book totals and counts, the Herfindahl index and its concentration score."""
    return book_from_sectors(sector_rows(t.loans), p)


def book_from_sectors(sectors: DataFrame, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The one-row loan book summed from the sector rows.

    hhi is the sum of squared sector shares (0 to 10000), NULL without loans; the score is
    hhi / 10000 x 10, or the maximum 10 when there are no loans at all. When loans exist but
    no amount is positive, every share is undefined and both are 0.
    """
    agg = sectors.agg(
        F.coalesce(F.sum("total_exposure"), F.lit(0.0)).alias("total_loans"),
        F.coalesce(F.sum("defaulted_exposure"), F.lit(0.0)).alias("defaulted_amount"),
        F.coalesce(F.sum("loan_count"), F.lit(0)).cast("long").alias("loan_count"),
        F.coalesce(F.sum("defaulted_count"), F.lit(0)).cast("long").alias("defaulted_count"),
        F.count(F.lit(1)).alias("n_sectors"),
        F.sum(F.col("exposure_pct") * F.col("exposure_pct")).alias("_hhi"),
    )
    none = F.col("n_sectors") == 0
    hhi = F.when(none, F.lit(None).cast("double")).otherwise(F.coalesce(F.col("_hhi"), F.lit(0.0)))
    return (
        agg.withColumn("hhi", hhi)
        .withColumn(
            "concentration_score",
            F.when(none, F.lit(p.concentration_cap)).otherwise(F.col("hhi") / 10000.0 * p.concentration_cap),
        )
        .drop("_hhi")
    )


def rate_by_value_expr():
    total = F.col("total_loans")
    return round2(F.when(total > 0, F.try_divide(F.col("defaulted_amount"), total) * 100.0).otherwise(F.lit(0.0)))


def npl_expr():
    return round2(safe_pct(F.col("defaulted_amount"), F.col("total_loans")))


def default_rate(t: Tables) -> DataFrame:
    """One row: share of distinct loans in default by count and by amount, each rounded.

    A NULL flag is not a default; by amount is 0 unless the total principal is above 0.
    """
    from .balance import loan_totals

    return loan_totals(t.loans).select(
        round2(safe_pct(F.col("defaulted_count"), F.col("loan_count"))).alias("rate_by_count"),
        rate_by_value_expr().alias("rate_by_value"),
    )


def npl_ratio(t: Tables) -> DataFrame:
    """One row: defaulted principal as a percent of all principal, rounded."""
    from .balance import loan_totals

    return loan_totals(t.loans).select(npl_expr().alias("npl_ratio"))


def sector_concentration(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: Herfindahl index of sector exposure and its 0 to 10 risk score."""
    return loan_book(t, p).select("hhi", "concentration_score")


def risk_inputs(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: deposits, the loan book and the rounded npl, ldr and rate-by-value inputs."""
    return risk_inputs_from(deposit_totals(t.accounts), loan_book(t, p))


def risk_inputs_from(deposits: DataFrame, book: DataFrame) -> DataFrame:
    """The risk inputs from the one-row deposit total and loan book."""
    return side_by_side(deposits, book).select(
        "*", npl_expr().alias("npl"), ldr_expr().alias("ldr"), rate_by_value_expr().alias("rate_by_value")
    )


def with_risk_index(df: DataFrame, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Add the four component scores and the composite index (0 to 100, rounded).

    npl, ldr and rate_by_value enter already rounded to 2 places; a loan-to-deposit ratio
    between 80 and 100 scores 0.
    """
    ldr = F.col("ldr")
    npl_score = F.least(F.col("npl") * p.npl_slope, F.lit(p.npl_cap))
    ldr_score = F.least(
        F.greatest(F.lit(p.ldr_low) - ldr, ldr - F.lit(p.ldr_high), F.lit(0.0)) * p.ldr_slope, F.lit(p.ldr_cap)
    )
    default_score = F.least(F.col("rate_by_value") * p.default_slope, F.lit(p.default_cap))
    total = npl_score + ldr_score + default_score + F.col("concentration_score")
    return df.select(
        "*",
        npl_score.alias("npl_score"),
        ldr_score.alias("ldr_score"),
        default_score.alias("default_score"),
        round2(F.least(total, F.lit(100.0))).alias("risk_index"),
    )


def risk_index(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: the four component scores and the composite risk index."""
    return with_risk_index(risk_inputs(t, p), p).select(
        "npl_score", "ldr_score", "default_score", "concentration_score", "risk_index"
    )


def risk_chart_components(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The four scores as charted on the risk page: liquidity measured from an ideal of 90 and a
    constant concentration of 10, so they need not add up to the index."""
    return chart_from(risk_inputs(t, p), p)


def chart_from(inputs: DataFrame, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The charted components from the one-row risk inputs."""
    scores = inputs.select(
        F.least(F.col("npl") * p.npl_slope, F.lit(p.npl_cap)).alias("npl"),
        F.least(F.abs(F.col("ldr") - p.ldr_chart_ideal) * p.ldr_slope, F.lit(p.ldr_cap)).alias("liquidity"),
        F.least(F.col("rate_by_value") * p.default_slope, F.lit(p.default_cap)).alias("default"),
        F.lit(p.concentration_cap).cast("double").alias("concentration"),
    )
    return scores.unpivot([], ["npl", "liquidity", "default", "concentration"], "component", "score")


def risk_overview(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: rate by value, NPL ratio, risk index and risk level."""
    return risk_overview_from(risk_inputs(t, p), p)


def risk_overview_from(inputs: DataFrame, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The headline risk row from the one-row risk inputs."""
    return with_risk_index(inputs, p).select(
        "rate_by_value",
        F.col("npl").alias("npl_ratio"),
        "risk_index",
        risk_level("risk_index", p).alias("risk_level"),
    )


def top_borrowers(t: Tables, k: int = 20) -> DataFrame:
    """The k borrowers with the largest exposure over distinct loans and their share of the book.

    Per-borrower totals are a partial-then-final aggregate; only the k winners (a top-k, no full
    sort) meet the one-row book total.
    """
    loans = distinct_loans(t.loans, ["customer_id", "loan_amount", "default_flag"])
    bad = F.col("default_flag") == 1
    per = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("num_loans"),
        F.coalesce(F.sum("loan_amount"), F.lit(0.0)).alias("exposure"),
        F.coalesce(F.sum(F.when(bad, F.col("loan_amount"))), F.lit(0.0)).alias("defaulted_exposure"),
    )
    top = per.orderBy(F.desc("exposure"), F.asc("customer_id")).limit(k)
    book = loans.agg(F.sum("loan_amount").alias("book"))
    ranked = attach_total(top, book, "book").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("exposure"), F.asc("customer_id")))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        "num_loans",
        "exposure",
        "defaulted_exposure",
        pct_or_null(F.col("exposure"), F.col("book")).alias("share_pct"),
    ).orderBy("rank")


def approx_loan_amount_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per canonical sector: exact loan count and approximate p50, p90 and p99 of loan amount.

    ``percentile_approx`` keeps a bounded-size summary per sector and returns values present in
    the data with a rank error of about n / accuracy, so a hot sector never gathers its rows.
    """
    loans = distinct_loans(t.loans, ["sector", "loan_amount"]).where(F.col("loan_amount").isNotNull())
    q = F.percentile_approx("loan_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        loans.withColumn("sector", canonical_sector("sector"))
        .groupBy("sector")
        .agg(F.count(F.lit(1)).alias("n_loans"), q.alias("_q"))
        .select(
            "sector",
            "n_loans",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def default_rate_by_rate_band(t: Tables, band_width: float = 0.02) -> DataFrame:
    """Per borrower segment and interest-rate band: loans, defaults, principal and default rate.

    Checks that pricing tracks risk: defaults should rise with the rate. Bands are
    ``band_width`` wide (2 percentage points by default) and labelled by their lower edge in
    percent; loans without a rate form a NULL band, loans of unknown customers a NULL segment.
    Over distinct loans; the loans are aggregated per customer and band before they meet the
    customers, so no borrower becomes a hot key.
    """
    from .cleaning import filter_customers

    loans = distinct_loans(t.loans, ["customer_id", "interest_rate", "loan_amount", "default_flag"])
    # Rates carry 4 decimals: band on whole basis points so 0.12 is not read as 0.11999...
    width_bp = int(round(band_width * 10000))
    bp = F.round(F.col("interest_rate") * 10000).cast("long")
    band = (F.floor(bp / width_bp) * width_bp / 100.0).cast("double")
    per_customer = loans.groupBy("customer_id", band.alias("rate_band_pct")).agg(
        F.count(F.lit(1)).alias("num_loans"),
        F.count_if(F.col("default_flag") == 1).alias("defaulted_loans"),
        F.coalesce(F.sum("loan_amount"), F.lit(0.0)).alias("total_loans"),
    )
    segments = filter_customers(t.customers).select("customer_id", "segment")
    grouped = (
        per_customer.join(segments, "customer_id", "left")
        .groupBy("segment", "rate_band_pct")
        .agg(
            F.sum("num_loans").alias("num_loans"),
            F.sum("defaulted_loans").alias("defaulted_loans"),
            F.sum("total_loans").alias("total_loans"),
        )
    )
    return grouped.withColumn("default_rate", safe_pct(F.col("defaulted_loans"), F.col("num_loans"))).orderBy(
        F.asc_nulls_first("segment"), F.asc_nulls_first("rate_band_pct")
    )


def loan_vintage_default_rates(t: Tables, originations: DataFrame) -> DataFrame:
    """Default rates by the loans' year of origination, the borrowers' join year and the sector.

    Shows how cohorts of loans age. ``originations`` holds an origination_date per loan_id. A loan
    without an origination or borrower counts under a NULL year. Loans are aggregated per customer
    before they meet the customers, so no borrower becomes a hot key.
    """
    loans = distinct_loans(t.loans, ["customer_id", "sector", "loan_amount", "default_flag"]).withColumn("sector", canonical_sector("sector"))
    started = distinct_rows(originations, "loan_id", ["origination_date"])
    started = started.select("loan_id", F.year("origination_date").alias("origination_year"))
    defaulted = F.coalesce(F.col("default_flag") == 1, F.lit(False))
    per_customer = loans.join(started, "loan_id", "left").groupBy("customer_id", "origination_year", "sector").agg(
        F.count(F.lit(1)).alias("num_loans"),
        F.count_if(defaulted).alias("defaulted_loans"),
        F.coalesce(F.sum("loan_amount"), F.lit(0.0)).alias("total_loans"),
        F.coalesce(F.sum(F.when(defaulted, F.col("loan_amount"))), F.lit(0.0)).alias("defaulted_amount"),
    )
    joined = distinct_customers(t.customers).select("customer_id", F.year("join_date").alias("join_year"))
    sums = ("num_loans", "defaulted_loans", "total_loans", "defaulted_amount")
    vintages = per_customer.join(joined, "customer_id", "left").groupBy("origination_year", "join_year", "sector").agg(*[F.sum(c).alias(c) for c in sums])
    return vintages.select(
        "origination_year",
        "join_year",
        "sector",
        "num_loans",
        "defaulted_loans",
        safe_pct("defaulted_loans", "num_loans").alias("default_rate"),
        "total_loans",
        "defaulted_amount",
        F.when(F.col("total_loans") > 0, safe_pct("defaulted_amount", "total_loans")).otherwise(0.0).alias("default_rate_by_value"),
    )
