"""Small synthetic test tables covering edge cases, including malformed input lines."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from subpop.sources.tables import SCHEMAS

MONDAY = datetime(2025, 3, 3)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def write_parquet_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to `folder` as Parquet. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        write_parquet_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def generate_values(n: int, seed: int = 0) -> np.ndarray:
    """Values from four overlapping subpopulations."""
    return generate_labelled_values(n, seed)[0]


def generate_labelled_values(n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    labels = rng.choice(4, n, p=[0.1, 0.2, 0.4, 0.3])
    values = rng.normal(
        np.array([95, 150, 210, 300])[labels], np.array([9, 14, 15, 35])[labels]
    )
    return values.round(6), labels


def at(hours: float = 0, minutes: float = 0) -> datetime:
    return MONDAY + timedelta(hours=hours, minutes=minutes)


def awkward() -> dict[str, list[tuple]]:
    return {
        "observations": observations(),
        "value_lines": _value_lines(),
        "fit_settings": _fit_settings(),
        "series_models": _series_models(),
        "candidate_models": [
            (50 - i, *model) for i, model in enumerate(_MODELS + _MODELS[:1])
        ],
        "density_vectors": _vectors(1e-200),
        "membership_vectors": _vectors(1.0),
        "labelled_values": _labelled_values(),
        "events": _events(),
        "embeddings": _embeddings(),
        "lineitem": _line_items(),
    }


def observations() -> list[tuple]:
    values_by_series = {
        1: generate_values(900, 1),
        2: [*generate_values(120, 2), 2000.0, 2150.5, -40.0, -3.0, -10.0],
        3: generate_values(300, 3).round(-1),
        4: [171.3] * 40,
        5: [None, nan, inf, -inf],
        6: [0.0, -0.0, 0.0],
        7: [101.0, 207.5, 330.25] * 5,
        8: [250.0],
        9: generate_values(60, 9),
        10: generate_values(60, 10),
        11: generate_values(25, 11),
        12: generate_values(45, 12),
        -13: generate_values(80, 13),
        None: [*generate_values(30, 14), None, 1900.0],
    }
    rng = np.random.default_rng(0)
    readings = [
        (series_id, at(hours=rng.uniform(120, 216)), None if x is None else float(x))
        for series_id, values in values_by_series.items()
        for x in values
    ]
    # Bursts: gaps of exactly and just over 30 minutes, and one burst spanning a DST transition.
    readings += [
        (2, at(10, minute), 700.0 + minute) for minute in (0, 30, 60, 90.0001, 100, 110)
    ]
    readings += [(9, at(145, minutes), -80.0) for minutes in range(40, 160, 20)]
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    readings += [
        (9, before_epoch + timedelta(minutes=minutes), 900.0)
        for minutes in (-20, 0, 25)
    ]
    readings += [(1, None, 180.0), (1, None, 950.0), (11, at(24 * 23), 140.0)]

    rows = [
        (
            obs_id,
            series_id,
            observed_at,
            (observed_at or MONDAY) + timedelta(hours=obs_id % 50),
            x,
        )
        for obs_id, (series_id, observed_at, x) in enumerate(readings, start=-20)
    ]
    delay = timedelta(days=9)
    rows += [row for row in rows[::40] + rows[-15:-12]]
    rows += [(*row[:3], row[3] + delay, row[4]) for row in rows[3::70]]
    rows += [
        (*row[:3], row[3] + delay, x)
        for row, x in zip(rows[5::90], [None, nan, 123.0, inf])
    ]
    rows += [(*row[:4], x) for row, x in zip(rows[7::90], [None, nan, 1.0, 400.0, inf])]
    return [rows[index] for index in rng.permutation(len(rows))]


def _value_lines() -> list[tuple]:
    literals = [
        "7",
        "7.",
        ".5",
        "-007.5",
        "+1e3",
        "1E-3",
        "12.5d",
        "3F",
        "0x1.8p3",
        "-0X.8P+1f",
    ]
    literals += ["  42 ", "\t9.25\r", "\x0b6\x1f", "1." + "3" * 400]
    malformed = [
        "inf",
        "nan",
        "infinity",
        "NaNd",
        "1_000",
        "74,18",
        "5 mm",
        '"60"',
        "1e",
        ".",
        "-",
    ]
    malformed += ["0x1.8", "0xp3", "1.5dd", "1 2", "1," * 900]
    malformed += ["３５.５", "−31.2", "\xa014.5", "\N{BOM}8"]
    valid = [repr(float(x)) for x in generate_values(300, 20)]
    files = {
        1: valid,
        2: valid[:60] + literals,
        3: valid[:9] + [""] + valid[9:20],
        4: ["NaN", "-Infinity", "+NaN", "1e999", "0x1p2000"] + valid[:20],
        5: ["\N{BOM}12.5", *valid[:5], *malformed, " \t", "\r"],
        6: ["1", "2", "3", "1.0", "2e0"],
        7: ["5"],
    }
    return [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _fit_settings() -> list[tuple]:
    return [
        (1, 4, 0.01),
        (2, 5, None),
        (3, None, 1.0),
        (4, 1, 0.1),
        (7, 4, 0.1),
        (9, 0, nan),
        (10, 2, nan),
        (11, 1, 0.1),
        (12, 2_000_000_000, 0.1),
        (90, 3, 0.0),
        (91, -1, 0.1),
        (92, 2, inf),
        (93, None, None),
    ]


_MODELS = [
    ([95.0, 150.0, 210.0, 300.0], [9.0, 14.0, 15.0, 35.0], [0.1, 0.2, 0.4, 0.3]),
    ([300.0, 100.0, 200.0], [40.0, 0.03, 20.0], [3.0, 5.0, 7.0]),
    ([200.0, 200.0, 120.0], [25.0, 25.0, 10.0], [0.4, 0.4, 0.0]),
    ([-1.2341, 1.25e7, -0.0], [0.9999, 1.005, 0.0004], [0.25, 100.0, 1.0]),
    ([208.15], [60.0], [1.0]),
    ([60.0 + 8 * j for j in range(40)], [4.0 + j % 3 for j in range(40)], [0.025] * 40),
    (None, [1.0], [1.0]),
    ([1.0, 2.0], [1.0], [0.5, 0.5]),
    ([], [], []),
    ([1.0, None], [1.0, 1.0], [0.5, 0.5]),
    ([1.0], [nan], [1.0]),
    ([1.0], [1.0], [inf]),
    ([1.0, 2.0], [1.0, 0.0], [-1.0, 0.5]),
    ([1.0, 2.0], [1.0, 1.0], [-0.1, 0.5]),
    ([1.0, 2.0], [1.0, 1.0], [0.0, 0.0]),
]


def _series_models() -> list[tuple]:
    rng = np.random.default_rng(1)
    # Series 1 has a long version history with tied timestamps, and its latest version is invalid.
    versions = [
        (1, at(int(rng.integers(130, 200))), _MODELS[i % 8]) for i in range(150)
    ]
    versions += [(1, at(201), _MODELS[0]), (1, at(210), _MODELS[7])]
    versions += [(-13, at(150 + i / 2), _MODELS[i % 2]) for i in range(70)]
    versions += [(-13, datetime(1900, 1, 1), _MODELS[4])]
    versions += [
        (2, at(150), _MODELS[1]),
        (2, at(150), _MODELS[2]),
        (2, at(0), _MODELS[4]),
    ]
    versions += [(3, at(-500), _MODELS[0]), (3, at(9000), _MODELS[0])]
    versions += [
        (4, at(0), _MODELS[4]),
        (7, at(0), _MODELS[0]),
        (9, at(146.5), _MODELS[1]),
    ]
    versions += [(10, at(i), model) for i, model in enumerate(_MODELS[6:])]
    versions += [
        (11, at(0), _MODELS[5]),
        (12, at(0), _MODELS[3]),
        (99, at(0), _MODELS[2]),
    ]
    return [
        (i, series_id, valid_from, *model)
        for i, (series_id, valid_from, model) in enumerate(versions)
    ]


def _vectors(scale: float) -> list[tuple]:
    rng = np.random.default_rng(2)
    rows = [
        (i % 3 or None, float(x), (rng.dirichlet([1] * 4) * scale).tolist())
        for i, x in enumerate(generate_values(60, 30))
    ]
    rows += [
        (4, 5.0, vector)
        for vector in (None, [], [1.0, None, 1.0, 1.0], [nan, 1.0, 1.0, 1.0])
    ]
    rows += [
        (4, 5.0, [inf, 1.0, 1.0, 1.0]),
        (5, 5.0, [-0.1, 1.0, 1.0, 1.0]),
        (5, 7.0, [0.0] * 4),
    ]
    rows += [
        (6, 5.0, [1.0, 4.0, 3.0]),
        (6, 8.0, [0.5] * 250),
        (6, -9.0, [2.0, 0.0, 3.0, 0.0]),
    ]
    rows += [(7, None, [0.1, 0.2, 0.3, 0.4]), (7, nan, [0.4, 0.3, 0.2, 0.1])]
    rows = [(i, *row) for i, row in enumerate(rows)]
    return rows + rows[::9]


def _labelled_values() -> list[tuple]:
    rows = list(zip(*(array.tolist() for array in generate_labelled_values(500, 40))))
    rows += [(None, 1), (nan, 2), (140.0, None), (305.0, None), (500.0, 7), (520.0, 7)]
    rows += [(77.0, -1), (77.0, -1), (300.0, 0)]
    return [(i, i % 5 or None, x, label) for i, (x, label) in enumerate(rows)]


def _events() -> list[tuple]:
    rng = np.random.default_rng(3)
    event_types = ["buy", "Buy", "buy ", None]
    rows = [
        (event_types[i % 4], float(x))
        for i, x in enumerate(rng.lognormal(3, 1, 400).round(2))
    ]
    rows += [("buy", value) for value in (None, nan, inf, 0.0, -5.0)]
    rows += [("flat", 0.1)] * 7 + [("void", None), ("narrow", 1.0), ("narrow", 1.01)]
    return [(i // 2, *row) for i, row in enumerate(rows)]


def _embeddings() -> list[tuple]:
    vectors = np.random.default_rng(4).normal(size=(40, 64)).tolist()
    vectors += [
        None,
        [],
        vectors[0][:10],
        vectors[1] + [0.5],
        vectors[2],
        [nan] + vectors[3][1:],
    ]
    vectors += [[None] + vectors[4][1:], vectors[5][:-1] + [inf]]
    return list(enumerate(vectors))


def _line_items() -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = [
        (float(quantity), float(quantity * x), i % 11 / 100, i % 2 / 100)
        for i, (quantity, x) in enumerate(
            zip(rng.integers(1, 30, 400), generate_values(400, 50))
        )
    ]
    rows += [(0.5, 90.0, None, nan), (0.0, 90.0, nan, 0.0), (-2.0, 90.0, 0.0, None)]
    rows += [(None, 90.0, inf, 0.0), (3.0, None, 0.0, 0.0)]
    return rows + [(inf, 5.0, 0.0, 0.0), (nan, nan, 0.0, 0.0)]
