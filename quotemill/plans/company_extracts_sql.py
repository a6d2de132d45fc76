"""Reference SQL for the company extracts, except those that parse HTML or quoted CSV."""

from quotemill.plans import common_sql as sql

CLEAN_COMPANIES = f"SELECT * FROM {sql.CLEAN_LISTINGS}"

COMPANY_SNAPSHOTS = f"""
    SELECT snapshot_date, ticker, nullif(company, '') AS company, nullif(sector, '') AS sector,
        nullif(location, '') AS location, founded_year, nullif(date_added, '') AS date_added
    FROM {sql.DAILY_COMPANY_LISTS}
"""
