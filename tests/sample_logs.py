"""Small synthetic test logs with a high density of edge cases."""

import csv
import random
from datetime import datetime, timedelta

from worthline.sources.schemas import Logs

HOT_KEY_UID = 2**62 + 1
DEVICES = ["desktop", "touch", "touch ", "Desktop", "táctil", 'a,"b"', None]
RAW_CSV_HEADERS = Logs(
    visits=["Uid", "Start Ts", "End Ts", "Device", "Source Id"],
    orders=["Uid", "Buy Ts", "Revenue"],
    costs=["Source Id", "dt", "costs"],
)


def make_edge_case_logs(seed=7):
    """Generate typed logs with nulls, NaN, duplicates, ties and a hot uid in a third of the rows.

    Timestamps lie on a coarse grid, so they often coincide or are exactly 30, 31 or 181 days apart,
    and some fall into the hour that daylight saving time skips in New York.
    """
    rng = random.Random(seed)
    day_offsets = [0, 1, 29, 30, 31, 59, 60, 61, 180, 181, 182, 211, 212, 222, 253]
    time_offsets = [
        timedelta(0),
        timedelta(hours=2, minutes=30),
        timedelta(days=1, microseconds=-1),
    ]

    def random_timestamp():
        return (
            datetime(2017, 8, 1)
            + timedelta(days=rng.choice(day_offsets))
            + rng.choice(time_offsets)
        )

    def random_uid(min_uid, max_uid):
        return HOT_KEY_UID if rng.random() < 1 / 3 else rng.randint(min_uid, max_uid)

    def random_amount():
        return rng.choice(
            [0.0, -2.5, float("nan"), *(rng.randint(1, 400) / 4 for _ in range(9))]
        )

    def random_visit():
        start = random_timestamp()
        end = start + timedelta(seconds=rng.choice([-90, 0, 0.001, 45, 3600, 86_400]))
        return (
            random_uid(-5, 90),
            start,
            end,
            rng.choice(DEVICES),
            rng.choice([1, 1, 2, 3, 4]),
        )

    def add_nulls_and_duplicates(rows):
        with_nulls = [
            tuple(None if rng.random() < 0.02 else value for value in row)
            for row in rows
        ]
        return rng.sample(
            with_nulls + with_nulls[:30] + with_nulls[:1] * 20, len(rows) + 50
        )

    visits = add_nulls_and_duplicates([random_visit() for _ in range(400)])
    return Logs(
        visits=[(3 * index + 1, *row) for index, row in enumerate(visits)],
        orders=add_nulls_and_duplicates(
            [
                (random_uid(30, 100), random_timestamp(), random_amount())
                for _ in range(200)
            ]
        ),
        costs=add_nulls_and_duplicates(
            [
                (rng.choice([1, 2, 3, 9]), random_timestamp(), random_amount())
                for _ in range(150)
            ]
        ),
    )


def write_raw_csv(output_dir, logs):
    """Write each log to a CSV file with its raw header and return the three paths."""
    output_dir.mkdir(parents=True, exist_ok=True)
    paths = Logs(*(str(output_dir / f"{name}.csv") for name in Logs._fields))
    for path, header, records in zip(paths, RAW_CSV_HEADERS, logs):
        with open(path, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([header, *records])
    return paths
