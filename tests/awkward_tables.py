"""Small input tables covering edge cases. All names, pages and malformed files are synthetic."""

import datetime as dt
import random

from tests.support import NAN, day, make_timestamp

TICKERS = [
    "KVQR",
    "kvqr",
    "KVQR ",
    "",
    "^ZQX",
    "SPY",
    "VOO",
    "AB1-USD",
    "ABCDE-USD",
    "X.DE",
    'Q,"/%é',
    "007",
    "ONE",
]
TEXTS = [
    None,
    "",
    "  ",
    " padded ",
    "Technology",
    "technology",
    'Say "hi", ok',
    "two\nlines",
    "back\\slash",
    "#商会",
]
# The stored bars span 600 days, so both cutoffs of the time split fall exactly on a bar's date.
LAST_DAY = 600


def _generate_bar(rng, base_price):
    """Generate an OHLCV tuple in which each value is occasionally missing or zero."""
    prices = [round(base_price * rng.uniform(0.97, 1.03), 7) for _ in range(4)]
    prices = [
        rng.choice([None, NAN, 0.0]) if rng.random() < 0.015 else price
        for price in prices
    ]
    return (*prices, rng.choice([None, 0, 2**40, *range(1000, 1020)]))


def _generate_prices(rng):
    rows = [(day(LAST_DAY), "ONE", 1.0, 2.0, 3.0, 4.0, 5)]
    rows += [(day(i), "FLAT", 0.1, 0.1, 0.1, 0.1, 7) for i in range(450, LAST_DAY + 1)]
    rows += [(day(i), "VOID", None, None, None, None, None) for i in range(300, 340)]
    for ticker in TICKERS[:-1]:
        base_price = rng.choice([0.001, 5.0, 12345.0])
        start, end = (
            (0, LAST_DAY)
            if ticker in ("KVQR", "^ZQX")
            else sorted(rng.sample(range(LAST_DAY), 2))
        )
        for i in range(start, end + 1):
            base_price *= rng.uniform(0.97, 1.031)
            if ticker == "^ZQX" or rng.random() < 0.9:
                rows.append((day(i), ticker, *_generate_bar(rng, base_price)))
    return rows


def _generate_quotes(rng, prices):
    dates = [
        None,
        dt.date(1970, 1, 1),
        dt.date(2014, 12, 31),
        dt.date(2015, 1, 1),
        *map(day, range(580, 636)),
    ]
    rows = []
    for quote_id in range(-40, 900):
        fetched_at = make_timestamp(
            rng.choice([0, 1, 3, 11]), rng.choice([0, 0.5, 12, 23.999])
        )
        if rng.random() < 0.1:
            bar = rng.choice(prices)
        elif rng.random() < 0.35:
            bar = (day(590), "^ZQX", *_generate_bar(rng, 50.0))
        else:
            bar = (
                rng.choice(dates),
                rng.choice([None, "NEW", *TICKERS[:-2]]),
                *_generate_bar(rng, 50.0),
            )
        rows += [(quote_id, rng.randrange(9), fetched_at, *bar)] * rng.choice(
            [1, 1, 1, 3]
        )
    return [
        *rows,
        (5000, 99, make_timestamp(6), None, None, None, None, None, None, None),
    ]


def _generate_companies(rng):
    dates_added = [
        None,
        "unknown",
        "1999",
        "2001-02-03[4]",
        "2020-01-01",
        "99",
        "１９９９",
    ]
    return [
        (
            ticker,
            rng.choice(TEXTS),
            sector,
            rng.choice(TEXTS),
            rng.choice([None, 1900, 1924, 2020]),
            rng.choice(dates_added),
        )
        for ticker, sector in [
            *zip(
                ["KVQR", "kvqr", "", "SPY", "VOO", "X.DE"],
                ["Technology", "", "Technology", None, " ", "\t"],
            ),
            *((f"C{i}", rng.choice(TEXTS)) for i in range(25)),
        ]
    ]


def _generate_listings(rng):
    symbols = [
        None,
        "",
        " ",
        "KVQR",
        "kvqr",
        "X.DE",
        "X-DE",
        "A.B.C",
        "NEW",
        "C1",
        "C2",
    ]
    locations = [
        None,
        "",
        "Town",
        "Town, Region",
        "A, B, C",
        "Tight,Comma",
        "Trailing, ",
    ]
    years = [
        None,
        "",
        "1987",
        "1987 (1950)",
        "20200",
        "c. 1901",
        " 1999",
        "0042",
        "１９９９",
    ]
    rows = []
    for listing_id in range(150):
        cells = (
            rng.choice(choices)
            for choices in (
                symbols,
                TEXTS,
                TEXTS,
                TEXTS,
                locations,
                TEXTS,
                TEXTS,
                years,
            )
        )
        rows += [
            (
                listing_id,
                make_timestamp(rng.randrange(3), rng.choice([0, 23.9])),
                *cells,
            )
        ] * rng.choice([1, 2])
    return [
        *rows,
        (999, make_timestamp(9), "LATE", None, None, None, None, None, None, "n.d."),
    ]


def _generate_scores(rng, prices):
    bar_keys = [(date, ticker) for date, ticker, *_ in prices]
    scores = [None, NAN, 0.0, 0.3, 0.5, 0.55, 0.6, 0.62, 0.75, 1.0]
    unmatched_keys = [(day(-30), "KVQR"), *((day(605), f"GHOST{i}") for i in range(7))]
    same_day_keys = [(day(604), f"GHOST{i}") for i in range(40)]
    return [
        *(
            ("broad", *key, rng.choice(scores))
            for key in [*rng.sample(bar_keys, 1500), *unmatched_keys, *same_day_keys]
        ),
        *(
            ("timid/v2", *key, rng.choice([0.1, 0.61]))
            for key in rng.sample(bar_keys, 300)
        ),
        *(
            ("flat", date, ticker, 0.9)
            for date, ticker in bar_keys
            if ticker == "FLAT" and date < day(500)
        ),
        ("", day(100), "^ZQX", 0.7),
        ("blind", day(LAST_DAY), "ONE", 0.8),
        ("mute", day(5), "KVQR", NAN),
    ]


_HEADER = "<th>Symbol<th>Security<th>GICS&nbsp;Sector<th>Headquarters\n Location<th>Date added<th>Founded"
PAGES = [
    None,
    "",
    "<p>1 < 2, and no table",
    f"<table><tr>{_HEADER}</table>",
    "<table></table><table><tr><td>second<tr><td>table</table>",
    f"<table><tr><td>Notice<tr><td>Moved</table><table><tr>{_HEADER}<tr><td>Z<td><td><td><td><td>2000</table>",
    f"""<!-- <table><tr><td>old<tr><td>gone</table> --><script>let t = "<table><tr><td>no";</script>
    <TABLE title="a > b" class='<td>'><caption>Members</caption><THEAD><TR>{_HEADER}</TR></THEAD><tbody>
    <tr><td><a href="/x?a=1&amp;b=2" title="<tr>">A.B</a>\n</td> <td>It&apos;s &lt;td&gt; &amp;amp; <b>Co</b>.</td>
        <td>Caf&eacute;&#32;&#x5546;<td>Town,\xa0 Region<td>2001<!-- <td> --><td>1987 (1950)<td>extra
    <tr></tr><tr><td>SHORT<td>1 < 2<tr><td> <td>x<td>x<td>x<td>x<td>1999<tr><td>Y<td>x<td>x<td>x<td>x<td>c. 1901
    <tr><th>a.b<td>&nbsp;<td><td>Nowhere<td><td>2020</tbody></TABLE><table><tr><td>later</table>""",
    """<table><tr><th>FOUNDED<th>Ticker<th>Symbol<th><th>Company<th>Sector<th>Date Added<th>Headquarters Location
    <tr><td>1950<td>LEFT<td>RIGHT<td>?<td>Name<td>Media<td>1999<td>A, B, C
    <tr><td>1950<td>LEFT<td>RIGHT<td>?<td>Name<td>Media<td>1999<td>never closed""",
]

_PRICE_CSV = (
    "ticker,volume,date,close,open,adj_close\r\nKVQR,1.2e+06,2015-01-01,1.5,nan,2\r\nKVQR,-7.9,2014-12-31,-,,1e-3\r\n"
    "KVQR,5,2020-02-30,1,1,1\r\nKVQR,5,2020-1-05,1,1,1\r\n,5,2020-01-05,1,1,1\r\n\r\nC1,5,2020-01-05,.5,5.,x\r\n"
    "C1,5,2020-01-05,.5,5.,x\r\nkvqr,1e30,2020-01-05,1d,1,1\r\nZZZ,1,2020-01-05,1,1,1\r\n"
    "KVQR,1,2020-01-05,1,1,1,1\r\nKVQR,5,20"
)
_DATED_PRICE_CSV = "date,ticker,open,high,low,close,volume\n2021-03-04,KVQR,1,2,3,4,\n2021-03-04,SPY,1,2,3,4,5\n"
_COMPANY_CSV = (
    'cik,ticker,"company",founded_year,sector,location\r\n1,A,"Say ""hi"", ok",1987.0, padded ,\r\n'
    '2,B,"two\nlines",1e3,"",商会\r\n3,,x,1990,x,x\r\n4,C,x,n.d.,x,x\r\n5,D,5" disk,1990,"""",back\\\r\n\r\n'
    '6,E,x,1990,x\r\n7,F,x,1990,x,x,x\r\n8,G,x,,x,x\r\n9,H,x,2001,x,x\r\n9,H,x,2001,x,x\r\n10,I,"cut, off'
)
_DATED_FILE_NAME = "tickers_2015-01-01-2025-08-30.csv"
FILES = [
    (1, "tickers_prices.csv", _PRICE_CSV),
    (1, _DATED_FILE_NAME, ""),
    (2, "tickers_prices.csv", _PRICE_CSV),
    (2, _DATED_FILE_NAME, None),
    (3, "tickers_prices.csv", _PRICE_CSV),
    (5, "tickers_prices.csv", _PRICE_CSV),
    (5, _DATED_FILE_NAME, _DATED_PRICE_CSV),
    (6, "tickers_prices.csv", _PRICE_CSV),
    (6, _DATED_FILE_NAME, "date,ticker"),
    (77, "tickers_2010-01-01-2025-08-30.csv", _DATED_PRICE_CSV),
    (77, "tickers_prices.txt", _DATED_PRICE_CSV),
    (1, "snp500.csv", _COMPANY_CSV),
    (2, "snp500.csv", None),
    (3, "snp500.csv", ""),
    (4, "SNP500.csv", _COMPANY_CSV),
]

WATCHLISTS = [
    ["KVQR", "KVQR", None, "", "kvqr", "NOPE"],
    [],
    None,
    [None],
    [],
    ["NEW", *TICKERS],
]
MARKETS = [
    ("KVQR", "INDIA"),
    ("KVQR", "EU"),
    ("KVQR", "EU"),
    ("SPY", "EU"),
    ("SPY", "US"),
    ("AB1-USD", "MARS"),
]


def build_tables():
    """Return the shuffled rows of every input table, keyed by table name."""
    rng = random.Random(7)
    prices = _generate_prices(rng)
    quote = {"open": NAN, "high": 2.0, "low": None, "close": 0.0, "volume": 3}
    tables = {
        "tickers_prices": prices,
        "quote_feed": _generate_quotes(rng, prices),
        "tickers_info": _generate_companies(rng),
        "company_feed": _generate_listings(rng),
        "model_scores": _generate_scores(rng, prices),
        "listing_pages": [
            (i, f"example.org/{i % 3}", make_timestamp(i // 2, 23), html)
            for i, html in enumerate(PAGES)
        ],
        "cache_files": [(i, *file) for i, file in enumerate(FILES)],
        "watchlists": [
            (i, "list", tickers) for i, tickers in enumerate(WATCHLISTS, start=1)
        ],
        "market_lists": list(MARKETS),
        "wide_quotes": [
            (1, day(0), quote, None),
            (1, day(0), quote, None),
            (2, day(1), {}, quote),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
