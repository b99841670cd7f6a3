"""Generate a small dataset of edge cases and malformed records.

All rows are synthetic, including the deliberately corrupted text lines. Ids are shuffled, negative or wider than
32 bits, and every table is skewed: one product, customer, file, area, set or position has a third of the rows.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farreach.sources.tables import SCHEMAS, table_path

COUNTRIES = [
    "Great_Marlend",
    "GREAT_MARLEND",
    "Great_Marlend ",
    "Ölvaria",
    "ÖLVARIA",
    "Olvaria",
    "all",
    "",
    None,
]
PRODUCTS = [
    "9",
    "10",
    "9A",
    "9a",
    "09",
    "9 ",
    "",
    "é",
    "～",
    "\U0001f600",
    None,
    *map(str, range(100, 190)),
]
DESCRIPTIONS = ["MUG", " MUG ", "mug", "CUP, TALL", "\tCUP", "  ", "", None]
BAD_NUMBERS = [
    "",
    " 4",
    "4 ",
    "+4",
    "-0",
    "007",
    "1.0",
    "1e2",
    "٤",
    "2147483648",
    "9223372036854775808",
    "4L",
]
BAD_TIMES = [
    "2024-02-30 10:00:00",
    "2024-1-05 10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05T10:00:00",
    "epoch",
    "",
]
BAD_PRICES = ["1.", ".5", "+1", "1.234", "12345678901", "1e2", " 1", "-0.5"]
EDGE_CASE_POINT_LINES = [
    *[
        "",
        " ",
        ",",
        "x,y,z",
        "1,,2",
        "1,2, ,",
        "NaN,1,2",
        "1,-Infinity,2",
        "1e999,1,2",
        "1d,2,3",
        "0x1p3,2,3",
        "1;2;3",
    ],
    *[
        "1 2,3,4",
        "e,1,2",
        "1e,2,3",
        "--1,2,3",
        "1,2",
        "1,2,3,4",
        " 1 ,\t2, 3,,",
        "+1.,.2e1,3E0",
        "-0,0,0",
        "0,0.0,0e5",
    ],
    ",".join(["1.5"] * 5000),
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Generate all tables and write each as multiple Parquet files."""
    rng = random.Random(seed)
    tables = {
        "invoice_lines": _generate_invoice_lines(rng),
        "invoice_text": _assign_lines_to_files(rng, _generate_invoice_text(rng)),
        "point_text": _assign_lines_to_files(rng, _generate_point_text(rng)),
        "pickups": _assign_ids(
            rng, [_generate_location(rng, _generate_timestamp(rng)) for _ in range(900)]
        ),
        "sites": _assign_ids(rng, [_generate_location(rng) for _ in range(240)]),
        "feature_points": _assign_ids(
            rng, [_generate_measurement(rng) for _ in range(900)]
        ),
        "weighted_points": _assign_ids(
            rng, [_generate_weighted_point(rng) for _ in range(400)]
        ),
        "center_plans": _assign_ids(rng, _generate_center_plans(rng)),
        "popularity_runs": _assign_ids(
            rng,
            [
                (2, top_h, country)
                for top_h in (0, 3, 2**31 - 1)
                for country in ("ALL", "ölvaria", "", "Nowhere")
            ]
            + [
                (2, 3, "ALL"),
                (0, 3, "all"),
                (2, -1, "all"),
                (None, 3, "all"),
                (2, None, "all"),
                (2, 3, None),
            ],
        ),
        "cluster_runs": _assign_ids(
            rng,
            [
                (3, 4, 3),
                (3, 4, 3),
                (1, 0, 1),
                (0, 1, 1),
                (1, -1, 1),
                (1, 1, 0),
                (None, 1, 1),
            ],
        ),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(data_dir, name, rows)


def write_table(data_dir: Path, name: str, rows: list[tuple], n_files: int = 3) -> None:
    """Write rows as a Parquet table under ``data_dir``, split across ``n_files`` files."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir()
    for part in range(n_files):
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows[part::n_files]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f"part-{part}.parquet"
        )


def _choose_with_skew(
    rng: random.Random, hot_value: object, other_value: object
) -> object:
    return hot_value if rng.random() < 1 / 3 else other_value


def _maybe_edge_case(
    rng: random.Random, edge_cases: list, default: object, probability: float = 0.04
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_skewed_ids(rng: random.Random, count: int) -> list[int]:
    """Return ascending, non-contiguous ids, a third of which fall into the same bucket."""
    base_ids = sorted(rng.sample(range(-(2**56), 2**58, 2**40), count))
    return [
        base_id + _choose_with_skew(rng, 0, rng.randrange(64)) for base_id in base_ids
    ]


def _assign_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return [
        (row_id, *row)
        for row_id, row in zip(_generate_skewed_ids(rng, len(rows)), rows)
    ]


def _generate_timestamp(rng: random.Random) -> datetime | None:
    day = _choose_with_skew(
        rng, rng.randrange(345, 366), rng.choice([*range(0, 60), *range(130, 366)])
    )
    return _maybe_edge_case(
        rng,
        [None],
        datetime(2023, 11, 1) + timedelta(days=day, minutes=rng.randrange(1440)),
    )


def _maybe_corrupt_features(rng: random.Random, features: list[float]) -> list | None:
    corrupted = [
        [*features[1:], value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return _maybe_edge_case(
        rng, [None, [], features[1:], [*features, 1.0], *corrupted], features
    )


def _generate_invoice_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for index in range(260):
        invoice_ts = _maybe_edge_case(
            rng,
            [datetime(2031, 1, 1), datetime(1969, 12, 31, 23, 59)],
            _generate_timestamp(rng),
            0.02,
        )
        day = (
            invoice_ts.date()
            if invoice_ts and invoice_ts.year in (2023, 2024)
            else date(2023, 12, 5)
        )
        customer = _choose_with_skew(
            rng, 2**40, _maybe_edge_case(rng, [None], rng.randrange(-3, 90))
        )
        invoice = f"T{index % 200}"
        country = _choose_with_skew(rng, COUNTRIES[0], rng.choice(COUNTRIES))
        for _ in range(_maybe_edge_case(rng, [60, 150], rng.randint(1, 6), 0.03)):
            product = _choose_with_skew(
                rng, "100", PRODUCTS[int(len(PRODUCTS) * rng.random() ** 2)]
            )
            quantity = _maybe_edge_case(
                rng, [None, 0, -2, 2**31 - 1], rng.randint(1, 9), 0.15
            )
            loaded_on = day + timedelta(days=_maybe_edge_case(rng, [7, 8, 60], 1, 0.2))
            line = (
                invoice,
                product,
                rng.choice(DESCRIPTIONS),
                quantity,
                invoice_ts,
                Decimal("1.25"),
                customer,
            )
            rows += [(*line, country, loaded_on)] * _maybe_edge_case(rng, [2, 3], 1)
    return rows


def _generate_invoice_text(rng: random.Random) -> list[str]:
    lines = []
    for index in range(700):
        fields = [
            f"T{index // 4}",
            _choose_with_skew(rng, "100", rng.choice(PRODUCTS[:30]) or ""),
            _maybe_edge_case(rng, ["CUP, TALL", '"MUG', ""], "MUG "),
            _maybe_edge_case(rng, BAD_NUMBERS, str(rng.randint(-2, 9)), 0.1),
            _maybe_edge_case(rng, BAD_TIMES, "2024-02-29 23:59:59", 0.1),
            _maybe_edge_case(rng, BAD_PRICES, "3.4", 0.1),
            _maybe_edge_case(rng, BAD_NUMBERS, str(rng.randrange(40)), 0.1),
            rng.choice(COUNTRIES) or "",
            "extra",
        ]
        lines.append(
            _maybe_edge_case(
                rng,
                ["", "   ", "\t"],
                ",".join(fields[: _maybe_edge_case(rng, [3, 6, 7, 9], 8, 0.1)]),
            )
        )
    return lines


def _generate_point_text(rng: random.Random) -> list[str]:
    def generate_line() -> str:
        cluster_offset = 1000 * rng.randrange(5)
        return ",".join(
            str(
                cluster_offset
                + _maybe_edge_case(rng, [9999], rng.randrange(12) / 4, 0.01)
            )
            for _ in range(3)
        )

    return [
        _maybe_edge_case(rng, EDGE_CASE_POINT_LINES, generate_line(), 0.12)
        for _ in range(600)
    ]


def _assign_lines_to_files(rng: random.Random, lines: list[str]) -> list[tuple]:
    file_names = sorted(
        f"file_{_choose_with_skew(rng, 7, int(60 * rng.random() ** 3)):02}.txt"
        for _ in lines
    )
    return _assign_ids(
        rng,
        [
            *zip(file_names, lines),
            ("only_bad.txt", "x"),
            *[("one_place.txt", "5,5,5")] * 9,
        ],
    )


def _generate_location(rng: random.Random, *extra_fields: object) -> tuple:
    area = _choose_with_skew(rng, 2**35, rng.randrange(9))
    stddev = _choose_with_skew(rng, 0.0004, 0.02)
    position = [
        round(rng.gauss(mean, stddev), 4) for mean in (area % 5 - 2, -(area % 3))
    ]
    position = _maybe_edge_case(
        rng, [[0.0, 0.0], [-0.0, 0.0], [0.0, 0.00105], position[::-1]], position, 0.15
    )
    position = _maybe_edge_case(rng, [[1e30, 0.0], [-3e18, 2e18]], position, 0.003)
    return (
        _maybe_edge_case(rng, [None, 100 + rng.randrange(30)], area),
        *extra_fields,
        _maybe_corrupt_features(rng, position),
    )


def _generate_profile(rng: random.Random, cluster: int) -> list[float]:
    return [
        400.0 * (cluster >> axis % 4 & 1) + rng.randrange(-24, 25) / 4
        for axis in range(8)
    ]


def _generate_measurement(rng: random.Random) -> tuple:
    cluster = rng.randrange(9)
    duplicate = [0.0] * 7 + [rng.choice([0.0, 0.0, 0.1, 0.125])]
    outlier = [1e6 * rng.random()] * 8
    features = _maybe_edge_case(
        rng,
        [outlier],
        _maybe_edge_case(rng, [duplicate], _generate_profile(rng, cluster), 0.2),
        0.01,
    )
    label = _maybe_edge_case(
        rng, [None, None, None, ""], "low" if features[0] < 200 else "Low", 0.2
    )
    return _generate_timestamp(rng), _maybe_corrupt_features(rng, features), label


def _generate_weighted_point(rng: random.Random) -> tuple:
    set_id = _choose_with_skew(rng, -(2**40), int(40 * rng.random() ** 2))
    position = [float(60 * rng.randrange(3) + rng.randrange(9)) for _ in range(2)]
    weight = _maybe_edge_case(rng, [None, -1, 0, 0, 2**53 + 1], rng.randint(1, 4), 0.15)
    return (
        set_id,
        _maybe_corrupt_features(rng, [1.0, 1.0] if set_id == 1 else position),
        0 if set_id == 2 else weight,
    )


def _generate_center_plans(rng: random.Random) -> list[tuple]:
    plans = {
        "depots_now": [_generate_location(rng)[-1] for _ in range(8)]
        + [[0.0, 0.0], [0.0, 0.0], [80.0, 80.0], None],
        "depots_next": [_generate_location(rng)[-1] for _ in range(8)]
        + [[1.0, 0.0], [1.0, 0.0], [80.0, 80.0], [1.0]],
        "hubs_now": [[0.0, 0.0], [34.0, 4.0], [120.0, 120.0], [math.nan, 0.0]],
        "profiles_now": [_generate_profile(rng, cluster) for cluster in range(8)]
        + [[0.0] * 8] * 2
        + [[-1e9] * 8, []],
        "profiles_draft_1": [[1.0] * 8],
        "profiles_draft_5": [
            _generate_profile(rng, cluster % 7) for cluster in range(10)
        ]
        + [[-1e9] * 8],
        "unusable": [None],
    }
    return [(name, features) for name, centers in plans.items() for features in centers]
