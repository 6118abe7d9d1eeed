"""A small market dataset covering edge cases. All names, prices and malformed files are synthetic test data."""

import math
import random
from datetime import date, timedelta
from pathlib import Path

from tests.support import NOON, append_parquet_file, day

NAN, INF = math.nan, math.inf
HEADER = "timestamp,open,high,low,close,volume"


def random_walk(
    seed: object, length: int, start_price: float = 50.0, stddev: float = 0.03
) -> list[float]:
    """Generate a price series from a seeded geometric random walk."""
    rng = random.Random(str(seed))
    prices = [start_price]
    while len(prices) < length:
        prices.append(prices[-1] * math.exp(rng.gauss(0, stddev)))
    return prices


def build_price_csv(
    closes: list[float], first_day: int = 0, newline: str = "\n"
) -> str:
    """Return the contents of a well-formed price CSV in descending date order."""
    lines = [
        f"{day(first_day + n)},{c:.4f},{c + 1:.4f},{c - 1:.4f},{c:.4f},{1000 + n}"
        for n, c in enumerate(closes)
    ]
    return newline.join([HEADER, *reversed(lines), ""])


def daily_prices() -> list[tuple]:
    closes_by_symbol = {
        "HOT": random_walk("HOT", 100),
        "ECHO": [
            a * b / 50
            for a, b in zip(
                random_walk("HOT", 100), random_walk("ECHO", 100, stddev=0.01)
            )
        ],
        "BRK.B": [
            close * (10 if n == 70 else 1)
            for n, close in enumerate(random_walk("BRK.B", 100, 400))
        ],
        "ÉCU-W": [
            None if n % 17 == 3 else close
            for n, close in enumerate(random_walk("ECU", 90, 2))
        ],
        "hot": random_walk("hot", 5),
        "FLAT": [5.0] * 70,
        "ZERO": [10.0, 0.0, 5.0],
        "HOLES": [10.0, None, 12.0, 13.0, None],
        "SUNK": [10.0, 11.0, 12.0, -1.0, -2.0, 0.0],
        "BLANK": [None, NAN, INF],
        "ONE": [7.0],
    }
    bars = [
        (
            symbol,
            day(n),
            close,
            close and close + 1,
            close and close - 1,
            close,
            3_000_000_000 + n,
            NOON,
        )
        for symbol, closes in closes_by_symbol.items()
        for n, close in enumerate(closes)
    ]
    bars += [
        (
            "OLD",
            date(1969, 12, 20) + timedelta(3 * n),
            None,
            1.0,
            2.0,
            close,
            None,
            NOON,
        )
        for n, close in enumerate(random_walk("OLD", 35))
    ]
    for hours, close in ((-1, 1.0), (0, 52.0), (1, 51.0), (1, NAN)):
        bars += [
            ("HOT", day(n), -INF, 60.0, 40.0, close, 7, NOON + timedelta(hours=hours))
            for n in (hours + 2, 50)
        ]
    bars += [
        (symbol, None, 1.0, 1.0, 1.0, 1.0, 1, NOON) for symbol in ("HOT", "UNDATED")
    ]
    bars_with_ids = [(index - 100, *bar) for index, bar in enumerate(bars)]
    return bars_with_ids + bars_with_ids[::7] + bars_with_ids[:1] * 300


def price_files() -> list[tuple]:
    malformed_csv = "\n".join(
        [
            "",
            f"\N{BYTE ORDER MARK}{HEADER}",
            "2024-01-09,1,2,0.5,1.5,10",
            "",
            "2024-01-09,1,2,0.5,1.6,11",
            "2024-01-09,9,9,9,9",
            "2024-01-08,1f,0x1p3,NaN,1.4,12.0,extra",
            '2024-01-05,1e39,-,"1",1.,99999999999',
            "2024-02-30,1,1,1,1,1",
            "2024-1-4,1,1,1,1,1",
            " 2024-01-04,1,1,1,1,1",
            "2024-01-03T00:00,1,1,1,1,1",
            HEADER,
            "2024-01-02,.5,+2,-1,13e-1,-5",
            "2024-01-01",
            " ",
            "2023-12-2",
        ]
    )
    contents_by_path = {
        "a/daily_HOT.csv": build_price_csv(random_walk("new HOT", 20), 90),
        "a/daily_FLAT.csv": build_price_csv([5.0] * 4, newline="\r\n"),
        "a/daily_BRK.B.csv": malformed_csv,
        "a/daily_ÉCU-W.csv": build_price_csv(random_walk("new ECU", 9, 2.5), 85),
        "a/daily_EMPTY.csv": "",
        "a/daily_BARE.csv": f"{HEADER}\r\n",
        "a/daily_ERROR.csv": '{\n  "problem": "try again"\n}',
        "a/daily_ONE.csv": f"{HEADER}\n{day(0)},7,8,6,7,3000000000",
        "a/daily_low.csv": build_price_csv(random_walk("low", 5)),
        "a/daily_HOT.csv.bak": build_price_csv([1.0]),
        "a/daily_.csv": build_price_csv([1.0]),
        "a/DAILY_X.CSV": build_price_csv([1.0]),
        "daily_TOP.csv": build_price_csv(random_walk("top", 3)),
        "_b 100%/.c+d=e/daily_HOT.csv": build_price_csv(
            random_walk("other HOT", 8), 105
        ),
        "/../up//x:y*/daily_HOT.csv": build_price_csv(random_walk("third HOT", 8), 108),
    }
    files = [
        (path, NOON + timedelta(hours=1), text)
        for path, text in contents_by_path.items()
    ]
    return [
        *files,
        (
            "z/daily_HOT.csv",
            NOON - timedelta(microseconds=1),
            build_price_csv(random_walk("stale", 30), -10),
        ),
    ]


def sim_jobs() -> list[tuple]:
    valid_args = ["a/", "HOT,BRK.B", "6", "4", "1000"]
    arg_overrides = [
        (0, "a"),
        (0, " a/ "),
        (0, ""),
        (0, "nowhere/"),
        (1, " écu-w ,, hot,HOT"),
        (1, "FLAT"),
        (1, " , "),
        (1, None),
        (1, "HOT,EMPTY"),
        (1, "BARE"),
        (1, "ERROR,NOPE"),
        (1, "ONE"),
        (1, "low"),
        (2, "1"),
        (2, "007"),
        (2, "0"),
        (2, "6\n"),
        (2, "٦"),
        (3, "1"),
        (3, "-1"),
        (3, "1234567890"),
        (4, "0.5"),
        (4, "0.0"),
        (4, "1e3"),
        (4, "5."),
        (4, "9" * 400),
    ]
    requests = [
        ("--simulate", [*valid_args[:index], value, *valid_args[index + 1 :]])
        for index, value in arg_overrides
    ]
    requests += [
        ("--simulate", [folder, "hot", "3", "2", "500"])
        for folder in ("_b 100%/.c+d=e", "/../up//x:y*/")
    ]
    requests += [
        (" --SIMULATE ", [*valid_args, "--verbose"]),
        ("--simulate", valid_args[:4]),
        ("--simulate", None),
    ]
    requests += [
        ("--simulate", []),
        ("simulate", valid_args),
        (None, valid_args),
        ("--simulate", valid_args),
    ]
    return [
        (n - 2, *request, NOON + timedelta(minutes=37 * n))
        for n, request in enumerate(requests)
    ]


def portfolios() -> list[tuple]:
    rows = [
        ("HOT,ECHO,BRK.B", 10_000.0, None, None),
        ("HOT,ECHO,BRK.B", 10_000.0, day(20), day(60)),
        (" flat,,Hot,FLAT ", 100.0, day(-5), day(10)),
        ("écu-w,hot", 2_500_000.5, day(3), None),
        ("BRK.B", 50.0, None, day(40)),
        ("HOT,NOPE", 1000.0, None, None),
        ("HOT", 1000.0, day(30), day(10)),
        ("HOT,OLD", 1000.0, None, None),
        ("ONE,SUNK,ZERO,HOLES", 1000.0, None, day(2)),
        ("HOT,BLANK", 1000.0, None, None),
        ("HOT\t,ECHO", 1000.0, None, None),
        ("ECHO", 1000.0, None, day(-1)),
        *((symbols, 1000.0, None, None) for symbols in (None, "", " , ")),
        *(("HOT", funds, None, None) for funds in (None, NAN, INF, 0.0, -5.0)),
    ]
    return [(index * 7 - 7, *row) for index, row in enumerate(rows)]


def scenario_paths() -> list[tuple]:
    paths = [("HOT", enumerate(random_walk(n, 15), 1)) for n in range(40)]
    for symbol in ("ECHO", "ÉCU-W"):
        paths += [
            (symbol, enumerate(random_walk((symbol, n), 10 + 9 * n, 30), 1))
            for n in range(3)
        ]
    paths += [
        (
            "BRK.B",
            [
                (-1, 400.0),
                (2, 410.0),
                (3, NAN),
                (4, 410.0),
                (9, 0.0),
                (12, 380.0),
                (2**31 - 1, 390.0),
            ],
        ),
        ("FLAT", enumerate([20.125] * 8, 1)),
        (
            "OLD",
            enumerate(
                [100.0, 99.999, 101.0, 101.0, 100.5, 100.5, 100.5, 100.5, -1.0], 3
            ),
        ),
        ("ONE", [(1, 123456.785)]),
        ("BLANK", [(1, None), (2, INF)]),
    ]
    rows = [
        ((n - 5) * 10**15, symbol, *point)
        for n, (symbol, points) in enumerate(paths)
        for point in points
    ]
    rows.append((0, "ECHO", 40, 31.0))
    return rows + rows[::5]


def random_draws() -> list[tuple]:
    edge_case_draws = [
        [0.5, 1e-300, 1 - 1e-16, 0.075],
        [0.0, 1.0, None, 0.925],
        [NAN, -0.1],
        [0.3, 0.4, 0.6, 0.7, INF],
    ]
    rows = [(1, "HOT", 2 * n, draws) for n, draws in enumerate(edge_case_draws)]
    rows += [
        (2, "FLAT", 1, [0.1, 0.9]),
        (2, "FLAT", 2, None),
        (2, "FLAT", 3, []),
        (2, "ECHO", 4, [0.2]),
    ]
    rows += [(3, "HOT", 1, []), (4, "NOPE", 1, [0.2]), (5, "ONE", 1, [0.2])]
    rows += [(6, "ECHO", n, [(n + k) / 20 for k in range(12)]) for n in range(1, 5)]
    return rows + rows[:3]


def write_edge_case_market(folder: Path) -> None:
    """Write all nine tables, each in random row order and split across two files."""
    sheets = [
        (1, "HOT", 1, *[1.0] * 10),
        (1, "HOT", 2, 0.0, None, NAN, -1.0, *[None] * 6),
        (2, "HOT", 1, *[None] * 10),
    ]
    payments = [
        (0, 1, 500.0),
        (0, 5, 0.1),
        (0, 5, 0.2),
        (14, 15, 70.0),
        (14, 16, 1e6),
        (28, 3, 900.0),
        (28, 4, 1.0),
    ]
    payments += [(0, 0, 5.0), (0, None, 5.0), (999, 1, 5.0)]
    payments += [(0, 2, amount) for amount in (None, NAN, INF, 0.0, -5.0)]
    contributions = [(index, *payment) for index, payment in enumerate(payments)]
    tables = {
        "daily_prices": daily_prices(),
        "price_files": price_files(),
        "sim_jobs": sim_jobs(),
        "portfolios": portfolios(),
        "scenario_paths": scenario_paths(),
        "random_draws": random_draws(),
        "scenario_sheets": sheets + sheets[:2],
        "contributions": contributions + contributions[:2],
        "companies": [
            (1, "HOT", "Hot Old", "Energy", "Oil"),
            (2, " hot ", None, " Energy ", "N/A"),
            (3, "ECHO", "Écho & Fils", "Energy", "ALL"),
            (4, "FLAT", "Flat", "", "Banks"),
            (5, "UNPRICED", "Unpriced", None, None),
            (6, " ", "Blank", "Energy", "Oil"),
            (7, None, "Null", "Energy", "Oil"),
        ],
    }
    for name, rows in tables.items():
        random.Random(name).shuffle(rows)
        append_parquet_file(folder, name, rows[::2])
        append_parquet_file(folder, name, rows[1::2])
