"""A small market dataset covering edge cases. All data, including corrupt strings, is synthetic."""

import datetime as dt
from math import inf, nan
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barlake.queries.inputs import RAW_TABLES

D = dt.date.fromisoformat
T = dt.datetime.fromisoformat
INVALID_DATES = [
    None,
    "",
    "junk",
    "2025-02-30",
    "2025-1-2",
    " 2025-01-02",
    "2025-01-02 00:00:00",
]
INVALID_DATES += [
    "2025-01-2 ",
    "2025-01-02\n",
    "0000-01-01",
    "02/01/2025",
    "２０２５-01-02",
]
OHLCV = [["Open"], ["High"], ["Low"], ["Close"], ["Volume"]]


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write each raw table to Parquet from tuples in schema column order."""
    for name, schema in RAW_TABLES.items():
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_market(output_dir: Path) -> str:
    bronze = _make_bronze_bars()
    return write_tables(
        output_dir,
        bronze_bars=bronze,
        ticker_list=_make_ticker_list(),
        provider_frames=_make_provider_frames(),
        bar_feed=_make_bar_feed(bronze),
        imported_bars=_make_imported_bars(),
        dashboard_selections=_make_selections(),
        exchange_calendar=_make_calendar(),
        ticker_exchanges=_make_listings(),
    )


def _make_price_history(ticker, days, closes, rng):
    volumes = np.exp(rng.normal(8, 0.8, len(days))).astype(int).tolist()
    return [
        (
            ticker,
            f"{day:%Y-%m-%d}",
            close - 0.25,
            close + 1,
            close - 1,
            close,
            volume,
            day.year,
            1,
        )
        for day, close, volume in zip(days, np.round(closes, 2).tolist(), volumes)
    ]


def _make_bronze_bars():
    rng = np.random.default_rng(7)
    days = pd.bdate_range("2024-09-02", "2025-12-31")
    market_returns = rng.normal(0, 0.02, len(days))
    rows = []
    full_span = slice(None)
    spans = {
        "AAA": full_span,
        "aaa": slice(150, None),
        "0700": slice(300),
        "A/B=C %2F+": full_span,
    }
    for i, (ticker, span) in enumerate(spans.items(), start=1):
        closes = 80 * np.cumprod(
            1 + market_returns + rng.normal(0, 0.003 * i**1.5, len(days))
        )
        rows += _make_price_history(ticker, days[span], closes[span], rng)
    calendar_days = pd.date_range("2025-06-01", "2025-12-31")
    volatile_closes = 30 * np.cumprod(1 + rng.normal(0, 0.05, len(calendar_days)))
    volatile_closes[[20, 60, 90, 140]] *= [100, 0, -1, 1.45]
    volatile_closes[100:135] = 12.34
    rows += _make_price_history("Ünï𝔠ode", calendar_days, volatile_closes, rng)
    rows += _make_price_history("ﬀLAT", days[:-20], np.full(len(days), 50.1), rng)
    del rows[40:52]

    valid_ohlcv = (10.0, 11.0, 9.0, 10.5, 10**9)
    rows += [("AAA", date, *valid_ohlcv, 2025, 1) for date in INVALID_DATES]
    for idx, invalid_value in [
        (0, None),
        (1, nan),
        (2, -inf),
        (3, inf),
        (3, None),
        (4, None),
    ]:
        rows.append(
            (
                "AAA",
                "2025-03-03",
                *valid_ohlcv[:idx],
                invalid_value,
                *valid_ohlcv[idx + 1 :],
                None,
                None,
            )
        )
    rows += rows[:30] * 3
    rows += [(*row[:5], row[5] + 0.01, *row[6:]) for row in rows[5:10]]
    rows += [
        ("AAA", "1970-01-01", *valid_ohlcv, 2025, 1),
        ("0700", "2099-12-31", *valid_ohlcv, 2025, 1),
        ("ONE", "2025-12-15", 0.0, 1.0, 2.0, -0.001, -5, 1999, 13),
        ("NEVER CLEAN", "junk", *valid_ohlcv, 2025, 1),
        ("GONE", "2025-12-30", *valid_ohlcv, 2025, 12),
        ("", "2025-12-30", *valid_ohlcv, 2025, 12),
    ]
    return [rows[idx] for idx in rng.permutation(len(rows))]


def _make_ticker_list():
    tickers = [
        "AAA",
        "AAA",
        " AAA",
        None,
        "",
        "0700",
        "aaa",
        "NEW",
        "GONE",
        "ONE",
        "ﬀLAT",
    ]
    return list(enumerate([*tickers, "NEVER ANSWERED"]))


def _make_provider_frames():
    def make_bars(*days):
        return [
            {"bar_date": day and D(day), "cells": [5.0, 6.0, 4.0, 5.5, 100.9]}
            for day in days
        ]

    boundary_bars = make_bars(
        "2021-12-31", "2022-01-01", None, "2025-03-03", "2025-03-03"
    )
    boundary_bars += make_bars("2026-01-07", "2026-01-08")
    edge_case_bars = [
        {"bar_date": D("2025-01-02"), "cells": [nan, 1.0, 1.0, 1.0, 1.0, 2.0]},
        {"bar_date": D("2025-01-03"), "cells": [2.0**63, None]},
        {"bar_date": D("2025-01-06"), "cells": None},
        {"bar_date": D("2025-01-07"), "cells": [-7.9, 3.0, 4.0, 2.0, 9.0, 1.0]},
        None,
    ]
    edge_case_headers = [
        ["VOLUME", "X"],
        ["close"],
        ["Close"],
        ["Open"],
        ["High"],
        ["Low"],
        [],
        None,
    ]
    earlier_ts = T("2026-01-08T05:00")
    later_ts = T("2026-01-08T06:00")
    return [
        ("AAA", None, "Date", OHLCV, make_bars("2025-01-02"), 9, earlier_ts),
        ("AAA", "timeout", None, None, None, 1, later_ts),
        ("AAA", None, "Price", OHLCV, boundary_bars, 2, later_ts),
        (
            "0700",
            "throttled\nretry later",
            "Date",
            OHLCV,
            make_bars("2025-01-02"),
            3,
            later_ts,
        ),
        ("aaa", None, "Datetime", OHLCV, make_bars("2025-01-02"), 4, later_ts),
        ("NEW", None, "date", edge_case_headers, edge_case_bars, 5, later_ts),
        (
            "GONE",
            None,
            "Date",
            OHLCV[:4] + [[" Volume"]],
            make_bars("2025-01-02"),
            6,
            later_ts,
        ),
        ("ONE", None, "Date", OHLCV, make_bars("2020-01-02"), 7, later_ts),
        ("ﬀLAT", None, "Date", None, None, 8, later_ts),
        ("UNLISTED", None, "Date", OHLCV, make_bars("2025-01-02"), 10, later_ts),
    ]


def _make_bar_feed(bronze):
    rng = np.random.default_rng(8)
    days = pd.bdate_range("2026-01-01", "2026-03-10")
    bars = []
    for ticker in ("AAA", "0700", "FED ONLY"):
        history = _make_price_history(
            ticker, days, 70 + 9 * np.sin(np.arange(len(days)) / 4), rng
        )
        bars += [(day + pd.Timedelta(hours=21), row) for day, row in zip(days, history)]
        for day, row in zip(days[::5], history[::5]):
            bars.append((day + pd.Timedelta(hours=15), (*row[:3], 999.0, *row[4:])))
    bronze_bar = next(row for row in bronze if row[:2] == ("AAA", "2025-12-01"))
    dst_gap_ts = T("2026-03-08T02:30")
    bars += [
        (dst_gap_ts, bronze_bar),
        (dst_gap_ts, bronze_bar),
        (dst_gap_ts, (*bronze_bar[:5], 500.0, 1)),
        (T("2026-03-09T10:00"), (*bronze_bar[:5], 500.0, 1)),
        (T("2026-03-09T11:00"), (*bronze_bar[:5], nan, 1)),
        (T("2026-03-09T11:00"), ("AAA", "2024-12-31", 1.0, 2.0, 0.5, 0.0, 7)),
        (T("2026-03-09T11:00"), ("AAA", "2026-01-05", 1.0, 2.0, 0.5, 1.5, None)),
        (T("2026-03-09T11:59"), (None, *bronze_bar[1:])),
        (T("2026-03-09T12:00"), ("", "junk", *bronze_bar[2:])),
        *(
            (T("2026-03-09T13:00"), ("AAA", date, *bronze_bar[2:]))
            for date in INVALID_DATES
        ),
    ]
    ids = rng.permutation(len(bars)).tolist()
    messages = [
        (message_id, sent_at, *bar[:7]) for message_id, (sent_at, bar) in zip(ids, bars)
    ]
    messages += messages[::7] + messages[-25:]
    return [messages[idx] for idx in rng.permutation(len(messages))]


def _make_imported_bars():
    paths = ["x/ticker=AAA/a.parquet", "ticker=0700/ticker=AAA/a.parquet"]
    paths += [
        "x/ticker=/ticker=AAA/a.parquet",
        "x/ticker=AAA/a.PARQUET",
        "x/ticker=AAA.parquet",
    ]
    paths += ["ticker=A%2FB=C/a.parquet", "x/old_ticker=AAA/a.parquet"]
    rows = [
        (None, "2021-05-03", "1", "2", "0.5", "1.5", "10", path, None) for path in paths
    ]
    raw_numbers = [
        " 12.5 ",
        "+3",
        "-2.7",
        "1.5e+03",
        ".5",
        "5.",
        "1E2",
        "NaN",
        "Infinity",
        "1,000",
    ]
    raw_numbers += ["", None, "n/a", "1e999", "9" * 25, "1d", "0x10", "\t1"]
    raw_numbers += ["1 2", ".", "e5", "1e", "$5"]
    for day, text in enumerate(raw_numbers, start=1):
        rows.append(
            (
                "AAA",
                f"2024-11-{day:02d}",
                "1",
                "2",
                "1",
                text,
                "5",
                paths[1],
                "a remark",
            )
        )
        rows.append(
            ("TEXT", f"2024-11-{day:02d}", "1", "2", "1", "2", text, paths[0], None)
        )
    rows += [
        ("AAA", date, "1", "2", "1", "2", "5", paths[0], None) for date in INVALID_DATES
    ]
    return rows + rows[:2] + [("", *rows[0][1:]), (*rows[0][:6], "11", *rows[0][7:])]


def _make_selections():
    tickers = ["Ünï𝔠ode", "ﬀLAT", "AAA", "aaa", "0700", "A/B=C %2F+", "ONE"]
    return [
        (1, tickers, None, None, None),
        (2, None, None, None, "AAA"),
        (3, [], None, None, None),
        (4, [None], None, None, None),
        (5, [None, "UNKNOWN", "AAA", "AAA"], None, None, "aaa"),
        (6, ["AAA", "aaa"], D("2025-06-02"), D("2025-06-02"), "aaa"),
        (7, ["AAA", "aaa"], D("2025-07-01"), D("2025-06-01"), None),
        (8, tickers, D("2025-09-12"), D("2025-10-11"), "AAA"),
        (9, ["0700", "AAA"], None, D("2024-11-09"), None),
        (10, ["AAA"], None, D("1970-01-01"), None),
    ]


def _make_calendar():
    days = pd.date_range("2021-12-01", "2026-02-01").date
    rows = [(1, day, day.weekday() < 5 and day.day != 1) for day in days]
    rows += [(2, day, True) for day in days[1300:1400]] + [
        (3, day, False) for day in days[:9]
    ]
    rows += [(1, None, True), (3, None, True), (1, days[-40], None), (4, days[0], True)]
    return (
        rows
        + rows[1000:1100]
        + [(1, D("2025-03-01"), True), (1, D("2025-12-31"), False)]
    )


def _make_listings():
    entries = [
        ("AAA", 2),
        ("AAA", 1),
        ("AAA", None),
        ("0700", 1),
        ("aaa", 2),
        ("ONE", 3),
    ]
    entries += [
        ("GONE", 4),
        ("ﬀLAT", 99),
        ("Ünï𝔠ode", 1),
        (None, 1),
        (" AAA", 2),
        ("", None),
    ]
    return [(idx, *entry) for idx, entry in enumerate(entries)]
