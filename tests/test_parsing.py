"""Test HTML table and quoted CSV parsing against Python's standard library parsers."""

import csv
import io
import re
from html.parser import HTMLParser

from quotemill.plans import company_extracts
from quotemill.schemas import COMPANY_COLUMNS
from quotemill.sources import csv_text
from quotemill.sources.workspace import Workspace
from tests.support import assert_same_rows, day, read_table


class FirstTableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rows = []
        self.tables_seen = 0
        self.in_table = False
        self.in_cell = False

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables_seen += 1
            self.in_table = self.tables_seen == 1
        elif self.in_table and tag == "tr":
            self.rows.append([])
            self.in_cell = False
        elif self.in_table and tag in ("td", "th"):
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_table &= tag != "table"
        self.in_cell &= tag not in ("table", "tr", "td", "th")

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data


def reference_table_rows(data_dir):
    """Yield ``(page, row_number, [(header, cell), ...])`` for each data row in each page's first table."""
    for page in read_table(data_dir, "listing_pages"):
        parser = FirstTableParser()
        parser.feed(page["html"] or "")
        parser.close()
        rows = [[" ".join(cell.split()) or None for cell in row] for row in parser.rows]
        for row_number, row in enumerate(rows[1:], start=1):
            yield page, row_number, list(zip(rows[0], row + [None] * len(rows[0])))


def reference_companies(data_dir):
    header_patterns = "symbol|ticker security|company gics_sector|sector headquarters_location founded date_added".split()
    for page, row_number, pairs in reference_table_rows(data_dir):
        fields = [
            ((header or "").lower().replace(" ", "_"), cell) for header, cell in pairs
        ]
        matches = [
            [cell for header, cell in fields if re.fullmatch(pattern, header)]
            for pattern in header_patterns
        ]
        if all(matches):
            symbol, company, sector, headquarters, founded, date_added = (
                cells[0] for cells in matches
            )
            if symbol and re.match("[0-9]{4}", founded or ""):
                details = (
                    company,
                    sector,
                    headquarters and headquarters.split(", ")[-1],
                    int(founded[:4]),
                    date_added,
                )
                yield page["page_id"], row_number, page[
                    "fetched_at"
                ].date(), symbol.replace(".", "-"), *details


def test_first_table_cells(spark, any_data):
    expected = [
        (page["page_id"], row_number, column_number, *pair)
        for page, row_number, pairs in reference_table_rows(any_data)
        for column_number, pair in enumerate(pairs, start=1)
    ]
    assert_same_rows(company_extracts.html_first_table(spark, any_data), expected)


def test_cached_company_files(spark, any_data, tmp_path):
    expected, n_records = [], 0
    for file in read_table(any_data, "cache_files"):
        if file["file_name"] == "snp500.csv" and file["content"]:
            header, *records = filter(
                None, csv.reader(io.StringIO(file["content"], newline=""))
            )
            n_records += len(records)
            for fields in (
                dict(zip(header, record))
                for record in records
                if len(record) == len(header)
            ):
                if fields["ticker"] and re.fullmatch(
                    r"[0-9][0-9.e]*", fields["founded_year"]
                ):
                    fields["founded_year"] = int(float(fields["founded_year"]))
                    expected.append(
                        (
                            file["watchlist_id"],
                            *(fields.get(name) or None for name in COMPANY_COLUMNS),
                        )
                    )
    assert_same_rows(
        company_extracts.offline_extract_companies(spark, any_data, tmp_path), expected
    )
    assert Workspace.at(spark, tmp_path).quarantined(
        "company_records"
    ).count() == n_records - len(expected)


def test_long_fields_are_not_truncated(spark):
    name = 'a "b", ' * 50_000
    content = io.StringIO()
    csv.writer(content).writerows(
        [["ticker", "founded_year", "company"], ["A", "1999", name]]
    )
    files_df = spark.createDataFrame([(content.getvalue(),)], "content STRING")
    assert csv_text.parse_company_files(files_df).first().company == name


def test_parses_price_files_from_directory(spark, tmp_path):
    (tmp_path / "7").mkdir()
    (tmp_path / "7/tickers_prices.csv").write_text(
        "close,ticker,date\n1.5,A,2024-01-01\n"
    )
    (tmp_path / "7/tickers_2024-01-01-2024-01-03.csv").write_text(
        "date,ticker,close\n2024-01-02,B,2\n"
    )
    files_df = csv_text.read_files(spark, str(tmp_path))
    for end_date, expected_bar in {
        day(2): (7, day(1), "B", 2.0),
        day(3): (7, day(0), "A", 1.5),
    }.items():
        parsed_df = csv_text.parse_price_files(
            csv_text.select_preferred_price_files(files_df, day(0), end_date)
        )
        assert_same_rows(
            parsed_df.select("watchlist_id", "date", "ticker", "close"), [expected_bar]
        )
