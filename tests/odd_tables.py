"""Small synthetic tables for edge-case tests. Much of the data is intentionally invalid."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
N_USERS, N_ITEMS, HOT_ITEM = 40, 16, 3
START_TIME = datetime(2025, 3, 8, 12)

TRIPLE_LINES = [
    *("1,1,5", "1,2,3", "2,1,4", "2,1,1", "2,4,2", "3,2,0", "5,4,4", "5,4,4"),
    *(
        " 4 ,\t2\x0b, +3\r",
        "007,3,-2,extra,très bien",
        "6,1,2,",
        "6,2,1\r\r",
        "6,3,2,\rx",
    ),
    *(
        "user,item,rating",
        "",
        "  ",
        "1,2",
        "1;2;3",
        "1,,3",
        '"1","2","3"',
        "1,2,3.5",
        "1,2,NaN",
    ),
    *(
        "1,2,1e0",
        "1,2,４",
        " 1,2,3",
        "1,2,3\u0085",
        "1,2,1234567890123456789",
        "1 1,2,3",
    ),
    *("0,2,3", "1,-2,3", "-0,2,3", "+000,1,1", "1,2,+-3", "1,2\r,3\r4"),
]
ITEM_FILES = {
    "a.txt": "1:\n1,5,2005-09-06\n2,4,2005-05-13\n",
    "b c%.txt": "movie 0002:\r\n1,3,2005-01-01\r\n9,9\r\n9,9,x,y\r\n3:\r\n5,1,not-a-date",
    "_second.gz": "nº 1 (cut 2):\n1,5,\n\n 7 , -1 ,x\nguest,5,x\n-4,2,x\n3,4.5,x\n\n",
    "header_only.txt": "3:\n",
    "no_line_feed.txt": "4",
    "header_like_a_rating.txt": "5,4,2005\n5,4,2005\n",
    "untitled.txt": "untitled:\n1,2,x\n",
    "zero.txt": "0:\n1,2,x\n",
    "long.txt": "0000000000000000006:\n1,2,x\n",
    "blank_header.txt": "\n7:\n1,2,x\n",
    "empty.txt": "",
}

COLUMN_TYPES = {
    "rating": pa.float64(),
    "beta": pa.float64(),
    "reg": pa.float64(),
    "rated_on": pa.date32(),
    "features": pa.list_(pa.float64()),
    **dict.fromkeys(("rated_at", "received_at", "requested_at"), pa.timestamp("us")),
    **dict.fromkeys(("file_name", "file_text", "line", "side"), pa.string()),
    **dict.fromkeys(("num_factors", "num_blocks", "num_epochs"), pa.int32()),
}


def write_edge_case_tables(folder: Path, *, empty: bool = False) -> str:
    """Write all tables as Parquet (schema only if `empty`) and return the directory path."""
    rng = random.Random(5)
    events = _generate_events(rng)
    tables = {
        "ratings": ("user_id item_id rating rated_on", _ratings(rng)),
        "rating_feed": ("event_id user_id item_id rating rated_at received_at", events),
        "score_requests": (
            "request_id user_id item_id requested_at",
            _generate_requests(rng, events),
        ),
        "user_factors": ("user_id features", _vectors(rng, N_USERS + 5)),
        "item_factors": ("item_id features", _vectors(rng, N_ITEMS + 9)),
        "triple_lines": (
            "line_id file_name line",
            [(n, f"t{n % 2}.csv", line) for n, line in enumerate(TRIPLE_LINES)],
        ),
        "item_files": ("file_name file_text", list(ITEM_FILES.items())),
        "factor_csv": ("side line_no first_col line", _generate_exported_model(rng)),
        "run_configs": (
            "config_id num_factors num_blocks num_epochs beta reg",
            [(1, 2, 2, 1, 0.8, 0.1), (2, 3, 2, 0, 0.8, 0.0), (3, 4, 2, 1, 0.0, 0.1)]
            + [
                (4, 0, 2, 1, 0.8, 0.1),
                (5, 2, None, 1, 0.8, 0.1),
                (6, 2, 2, 1, INF, 0.1),
            ],
        ),
    }
    for name, (columns, rows) in tables.items():
        types = {
            column: COLUMN_TYPES.get(column, pa.int64()) for column in columns.split()
        }
        schema = pa.schema(types)
        rng.shuffle(rows)
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _ratings(rng: random.Random) -> list[tuple]:
    dates = [None, *(date(2024, 1, 25) + timedelta(9 * n) for n in range(6))]
    rows = [
        (user, item, rng.randint(2, 10) / 2, rng.choice(dates))
        for user in range(1, N_USERS + 1)
        for item in range(1, N_ITEMS + 1)
        if user != 4
        and item != 9
        and (item == HOT_ITEM or user == 1 or rng.random() < 0.35)
    ]
    duplicates = rows[:6] + [(*row[:2], 1.0, rng.choice(dates)) for row in rows[20:40]]
    disconnected = [
        (N_USERS + 1, N_ITEMS + 1, 4.0, None),
        (N_USERS + 2, N_ITEMS + 1, 2.0, None),
    ]
    edge_cases = [(2, 5, 0.0), (3, 2, -1.0), (3, 2, 1.0), (6, 6, 10.0)]
    invalid = [
        (None, 1, 3.0),
        (1, None, 3.0),
        (0, 1, 3.0),
        (1, -1, NAN),
        (None, None, None),
    ]
    invalid += [(900, 900, rating) for rating in (None, NAN, INF, -INF)]
    return (
        rows
        + duplicates
        + disconnected
        + [(*row, rng.choice(dates)) for row in edge_cases + invalid * 2]
    )


def _generate_events(rng: random.Random) -> list[tuple]:
    delays = [None, *(timedelta(hours=hours) for hours in (0, 0, 1, 24, 25, 300, -2))]
    events = []
    for event_id in range(1, 121):
        received_at = START_TIME + timedelta(hours=event_id // 2)
        delay = rng.choice(delays)
        user = rng.choice(
            [None, 0, 2, 2, 2, 2, 70, *rng.sample(range(1, N_USERS + 9), 9)]
        )
        item = rng.choice(
            [None, HOT_ITEM, HOT_ITEM, *rng.sample(range(1, N_ITEMS + 12), 9)]
        )
        rating = rng.choice([None, NAN, 0.0, 1.0, 2.5, 3.0, *[4.0, 5.0] * 5])
        rated_at = None if delay is None else received_at - delay
        events.append((event_id, user, item, rating, rated_at, received_at))
    return events + events[::7] + events[:3]


def _generate_requests(rng: random.Random, events: list[tuple]) -> list[tuple]:
    rows = [
        (request_id, user, rng.choice([None, -1, *range(1, N_ITEMS + 12)]), START_TIME)
        for request_id, user in enumerate([None, 0, 1, 2, 2, 7, 10, 70])
        for _ in range(12)
    ]
    rows += [(0, 5, 1, START_TIME), (50, 3, None, START_TIME)]
    for event_id, user, item, _, rated_at, _ in events[:60]:
        for hours in rng.sample([-1, 0, 3, 5, 23.5, 24], 2) if rated_at else ():
            rows.append((100 + event_id, user, item, rated_at - timedelta(hours=hours)))
    return rows + rows[::5]


def _vectors(rng: random.Random, n_ids: int) -> list[tuple]:
    vectors = {
        n: [rng.randint(-2, 10) / 8 for _ in range(8)] for n in range(-1, n_ids + 1)
    }
    vectors |= {
        5: vectors[2],
        6: [2 * value for value in vectors[2]],
        7: [0.0] * 8,
        10: None,
    }
    vectors |= {11: [1.0] * 7 + [NAN], 12: [1.0] * 7, 13: [None] + [1.0] * 7}
    vectors |= {n_ids - 1: [], n_ids - 2: [-INF] + [1.0] * 7, n_ids - 3: [1.0] * 9}
    del vectors[8]
    return list(vectors.items())


def _generate_exported_model(rng: random.Random) -> list[tuple]:
    def make_csv_line(n_values: int) -> str:
        return ",".join(str(rng.randint(-8, 16) / 8) for _ in range(n_values))

    user_lines = {
        line_no: make_csv_line(4) for line_no in range(1, N_USERS) if line_no != 9
    }
    user_lines |= {
        1: " +1.,.5e1 ,-2E-1,3\r",
        3: "1,2,3",
        5: "1,nan,inf,1e999",
        6: "1,2,3,4,",
    }
    user_lines |= {7: "1d,0x1p3,,Infinity", 10: "1,2", 11: ""}
    rows = [("W", line_no, 1, line) for line_no, line in user_lines.items()]
    rows += [("W", 10, 3, "3,4"), ("W", 12, 4, "1"), ("X", 1, 1, "1,2,3,4")]
    for line_no in range(1, 5):
        rows += [("H", line_no, 1, make_csv_line(5 if line_no == 2 else 6))]
        rows += [("H", line_no, 7, make_csv_line(N_ITEMS - 4 - line_no) + "\r")]
    return rows
