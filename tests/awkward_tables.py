"""Copies of the smallest sample tables with edge-case values injected wherever their keys allow.

All corrupted strings, files and collisions here are synthetic test data.
"""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")

EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    "NA",
    "Unknown",
    "unknown",
    "Undefined",
    "-1",
    "Car ",
    "é😀",
    "￮",
]
EDGE_CASE_NUMERIC_STRINGS = [
    None,
    "-1",
    "-1.0",
    " 42 ",
    "1e3",
    "+7",
    "7.",
    "0",
    "-5",
    "12\n",
    "٤٢",
    "NaN",
]
EDGE_CASE_VALUES = {
    "accident_time": [
        None,
        "",
        "8:15",
        "24:00",
        "12:60",
        "08:15\n",
        "00:00",
        "23:59",
        "Unknown",
    ],
    "accident_date": [
        None,
        "31/02/2021",
        "1/2/2022",
        "2021-03-04",
        "1/2/22",
        " 1/2/2022",
    ],
    "accident_date_x": [
        None,
        "2021-02-29",
        "2020-02-29",
        "2021-3-4",
        "2021-03-04 ",
        "2021",
    ],
    "site_note": [
        'a "b", c',
        "\\",
        '\\"',
        " x ",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#",
        '"',
        "\t",
        "NA",
    ],
    "number_of_vehicles": [None, -1, 0, 1, 1, 2, 9],
    "fatal_score": [None, NAN, 0.0, -0.0, 0.03, 0.5, 0.75, 1.0],
    "vehicle_type": [
        *EDGE_CASE_STRINGS,
        "Pedal cycle",
        "pedal cycle",
        "1",
        "88",
        "Cargo goods trike",
    ],
}
NUMERIC_STRING_PREFIXES = ("longitude", "latitude", "location_", "age_of_", "engine_")

# Maps each table to its deduplication key and its other non-nullable columns.
KEYS = {
    "accidents": (["accident_index"], ["accident_year", "received_at"]),
    "vehicles": (
        ["accident_index", "vehicle_reference"],
        ["accident_year", "received_at"],
    ),
    "casualties": (
        ["accident_index", "casualty_reference"],
        ["accident_year", "received_at"],
    ),
    "cycle_extract": (
        ["accident_index", "vehicle_reference", "casualty_reference"],
        ["accident_year"],
    ),
    "model_scores": (["score_id"], ["model_name", "scored_at"]),
    "weather_hours": ([], ["cell_x", "cell_y", "reading_date", "reading_hour"]),
    "traffic_counts": ([], ["count_point_id", "count_date", "count_hour"]),
    "cyclist_cases": (["case_id"], ["accident_year"]),
    "search_trials": (["trial_id"], ["search_id", "learner", "metric", "params"]),
}
UNIQUE_TABLES = ("cyclist_cases", "search_trials")

EDGE_CASE_FILES = {
    "w_clash.csv": ["Accident Index,accident_index,vehicle_reference", "A,A,1"],
    "w_empty_header.csv": ["", "A"],
    "w_open_header.csv": ['"accident_index,vehicle_reference', "A,1"],
    "w_one_column.csv": ["accident_index", "", "202012E00000001"],
    "x_typed.csv": [
        '"Accident ""Index""",Vehicle-Reference,ACCIDENT_YEAR,2nd Café,age_of_driver,'
        "was_checked,checked_on,keyed_at,clerk_note,",
        'A,1,2020,x, 41.5 ,TRUE,2021-02-28,2021-02-28 23:59:59,"a ""b"", c\\",',
        'A,2,2020,x,1e3,true,2021-02-29,2021-02-28T23:59:59,"NA",',
        'A,2,2021,x,-1,FALSE,2021-2-28,2021-02-28 24:00:00,"",',
        "A,99999999999999999999,2020,x,,,,, spaced ,",
        "A,3,99999999999,x,,,,,,",
        'A,4,2020,x,,,,,"' + 'long "" text, ' * 2000 + '",',
        'A,5,2020,x,,,,,a"b,',
        'A,6,2020,x,,,,,"a"b,',
        "A,7,2020,x,,,,,",
        "",
    ],
}


def _get_edge_case_values(field: pa.Field) -> list:
    if pa.types.is_date(field.type):
        return [None]
    if field.name in EDGE_CASE_VALUES:
        return EDGE_CASE_VALUES[field.name]
    if pa.types.is_string(field.type):
        return (
            EDGE_CASE_NUMERIC_STRINGS
            if field.name.startswith(NUMERIC_STRING_PREFIXES)
            else EDGE_CASE_STRINGS
        )
    return (
        [None, NAN, -1.0, -0.0, 0.0, -999.0]
        if pa.types.is_floating(field.type)
        else [None, -1]
    )


def _build_extra_rows(name: str, base_row: dict) -> list[dict]:
    if name == "accidents":
        dst_transition_times = [
            (day, time)
            for day in ("27/3/2022", "30/10/2022")
            for time in ("00:59", "01:00", "01:30", "02:00")
        ]
        return [
            {
                **base_row,
                "accident_index": day + time,
                "accident_date": day,
                "accident_time": time,
            }
            for day, time in dst_transition_times
        ]
    if name == "cycle_extract":
        hot_key_row = {
            **base_row,
            "accident_index": "Unknown",
            "vehicle_type": "Pedal cycle",
        }
        return [
            {
                **hot_key_row,
                "vehicle_reference": vehicle,
                "casualty_reference": vehicle // 2 - 1,
            }
            for vehicle in range(200)
        ]
    if name == "traffic_counts":
        coordinates = [
            (51.1, 0.0),
            (51.1, -0.0),
            (51.2, 0.3),
            (51.21, 0.1),
            (51.15, NAN),
        ] * 3
        return [
            {**base_row, "latitude": lat, "longitude": lon} for lat, lon in coordinates
        ]
    if name == "search_trials":
        duplicate_param = {"param_name": "depth", "param_value": None}
        params = [
            duplicate_param,
            None,
            duplicate_param,
            {"param_name": None, "param_value": "1"},
        ]
        return [
            {**base_row, "trial_id": -1, "params": params},
            {**base_row, "trial_id": -2, "search_id": -1, "mean_test": NAN},
        ]
    if name == "model_scores":
        monday = dt.datetime(2023, 5, 1)
        boundary_times = [monday, monday - dt.timedelta(microseconds=1)]
        return [
            {**base_row, "score_id": -1 - i, "scored_at": ts}
            for i, ts in enumerate(boundary_times)
        ]
    return []


def _corrupt_records(name: str, table: pa.Table, rng: random.Random) -> list[dict]:
    key_columns, non_null_columns = KEYS[name]
    records = table.to_pylist()
    if key_columns:
        records = list(
            {
                tuple(row[column] for column in key_columns): row for row in records
            }.values()
        )
    records += _build_extra_rows(name, records[0])
    for field in table.schema:
        if field.name not in key_columns + non_null_columns:
            for row in rng.sample(records, len(records) // 60 + 8):
                row[field.name] = rng.choice(_get_edge_case_values(field))
    if name not in UNIQUE_TABLES:
        records += rng.choices(records, k=len(records) // 10)
    rng.shuffle(records)
    return records


def _build_edge_case_lines(vehicles: pa.Table) -> list[dict]:
    vehicle_2019 = next(
        row for row in vehicles.to_pylist() if row["accident_year"] == 2019
    )
    key = f"{vehicle_2019['accident_index']},{vehicle_2019['vehicle_reference']}"
    header = "accident_index,vehicle_reference,accident_year"
    files = {**EDGE_CASE_FILES, "y_moved.csv": [header, f"{key},2020"]}
    return [{"file_name": "w_no_header.csv", "line_no": 2, "line_text": "A,1"}] + [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_edge_case_tables(source_dir: str, target_dir: Path, seed: int = 1) -> None:
    def read_source(name: str) -> pa.Table:
        return pq.read_table(f"{source_dir}/{name}.parquet")

    rng = random.Random(seed)
    records = {name: _corrupt_records(name, read_source(name), rng) for name in KEYS}
    for name in ("code_labels", "variable_types", "vehicle_file_lines"):
        records[name] = read_source(name).to_pylist()[::-1]
    records["vehicle_file_lines"] += _build_edge_case_lines(read_source("vehicles"))
    for name, rows in records.items():
        pq.write_table(
            pa.Table.from_pylist(rows, read_source(name).schema),
            target_dir / f"{name}.parquet",
        )
