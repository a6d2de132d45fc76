"""Extract the company list from web pages, scraped rows and cached files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from quotemill.functions.dates import utc_day
from quotemill.operators import companies
from quotemill.operators.keys import deduplicate_latest
from quotemill.schemas import COMPANY_COLUMNS, PAGE_RECENCY
from quotemill.session import run_concurrently, spread, stage
from quotemill.sources import csv_files, csv_text, html_tables
from quotemill.sources.inputs import Folders, Inputs, open_inputs_and_workspace
from quotemill.sources.workspace import Workspace


def _parse_first_tables(pages: DataFrame) -> DataFrame:
    return html_tables.parse_first_tables(spread(pages, "page_id"))


def parse_company_pages(
    workspace: Workspace, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse index constituent pages and return the cleaned company rows and the usable pages.

    Company rows include their source page's columns and ``row_no``. Pages missing a required header are
    reported; rows without a symbol or founding year are quarantined.
    """
    tables = stage(
        _parse_first_tables(pages)
        .withColumn("positions", companies.header_positions("header"))
        .withColumn(
            "usable",
            expr("forall(positions, position -> position IS NOT NULL) IS TRUE"),
        )
    )
    lineage_columns = ["page_id", "url", "fetched_at"]
    listings = companies.listings_from_tables(tables.filter("usable"), lineage_columns)
    run_concurrently(
        workspace.spark,
        lambda: workspace.report(
            "unusable_pages",
            tables.filter("NOT usable").select("page_id", "url", "header"),
        ),
        lambda: workspace.quarantine(
            "page_rows", companies.rejected_listings(listings)
        ),
    )
    return companies.clean_listings(
        listings, [*lineage_columns, "row_no"]
    ), tables.filter("usable")


def filter_to_latest_pages(df: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter ``df`` to rows from the latest page for each URL in ``pages``."""
    latest_pages = deduplicate_latest(
        pages.select("url", *PAGE_RECENCY), ["url"], PAGE_RECENCY
    )
    return df.join(latest_pages.select("page_id"), "page_id", "left_semi")


def load_cached_companies(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Load valid records, with line numbers, from all cached company files and quarantine invalid ones."""
    company_files = files.filter(col("file_name") == csv_text.COMPANY_FILE).drop(
        "file_name"
    )
    records = csv_text.stage_records(
        csv_text.parse_company_files(spread(company_files, "file_id"))
    )
    workspace.quarantine("company_records", csv_text.rejected(records))
    return csv_text.filter_valid_records(records, numbered=True).drop("file_id")


def html_first_table(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Parse the first table of every stored page into cells labelled with their headers."""
    return html_tables.explode_labelled_cells(
        _parse_first_tables(Inputs(spark, data_dir).pages)
    )


def extract_companies(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Extract cleaned company rows from the stored index constituent pages and export them.

    The current company CSV uses the latest usable page per URL, and a snapshot is written for each fetch date.
    Pages missing a required header are reported; rows without a symbol or founding year are quarantined.
    """
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    company_rows, usable_pages = parse_company_pages(workspace, inputs.pages)
    snapshots = company_rows.withColumn("snapshot_date", utc_day("fetched_at"))
    run_concurrently(
        spark,
        lambda: csv_files.write_companies(
            filter_to_latest_pages(snapshots, usable_pages), workspace.exports
        ),
        lambda: csv_files.write_company_snapshots(snapshots, workspace.exports),
    )
    return snapshots.select("page_id", "row_no", "snapshot_date", *COMPANY_COLUMNS)


def clean_companies(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate scraped company rows, and quarantine those without a symbol or founding year."""
    listings = Inputs(spark, data_dir).listings
    Workspace.at(spark, out_dir).quarantine(
        "listings", companies.rejected_listings(listings)
    )
    return companies.clean_listings(listings).distinct()


def company_snapshots(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Export a company snapshot per scrape date and the latest as the current list, then read the snapshots back."""
    exports = Workspace.at(spark, out_dir).exports
    listings = Inputs(spark, data_dir).listings
    run_concurrently(
        spark,
        lambda: csv_files.write_company_snapshots(
            companies.daily_company_lists(listings), exports
        ),
        lambda: csv_files.write_companies(
            companies.current_company_list(listings), exports
        ),
    )
    return csv_files.read_company_snapshots(spark, exports)


def offline_extract_companies(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Read every watchlist's cached company file instead of scraping again, and quarantine invalid records."""
    inputs, workspace = open_inputs_and_workspace(spark, data_dir, out_dir)
    return load_cached_companies(workspace, inputs.cache_files).drop("line_no")
