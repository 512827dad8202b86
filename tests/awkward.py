"""A small edge-case dataset. All values, including the corrupted text, are synthetic."""

import math
from datetime import datetime, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatcast.sources import schemas
from tests.support import day

FEATURES = [f"f{i:02d}" for i in range(1, 61)]
MATRIX_SCHEMA = {
    "row_id": "bigint",
    **schemas.LABELLED,
    **dict.fromkeys(FEATURES, "double"),
}
# Maps each route to its travel days and its region and tier attributes. The full-width letter
# sorts before the emoji in code point order, but after it in UTF-16 order.
ROUTES = {
    (1, 2): (range(170, 375), ("North", "Ａ", "metro", "town")),
    (1, 3): (range(300, 375, 3), ("North", "north ", "metro", "only a destination")),
    (2, 1): (range(340, 375, 2), ("Ａ", "North", "town", "metro")),
    (-4, 2**40): (range(355, 370), ("🚌", "", None, "town")),
    (5, 2): ([364], ("", None, "town", "town")),
    (6, 2): (range(360, 366), ('Hill, "Old"', "North", "halt", "town")),
}
MEMBERS = {
    "t1": "trees",
    "t2": "trees",
    "T3": "trees",
    "c1": "context",
    "c2": "context",
}


def write_table(path: Path, table_name: str, rows) -> None:
    """Write rows to a single Parquet file. Values must be in schema column order."""
    schema = to_arrow_schema(
        StructType.fromDDL(
            schemas.to_ddl(schemas.TABLES.get(table_name, MATRIX_SCHEMA))
        )
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _maybe_replace(rng, value, replacement=None, chance=0.1):
    return replacement if rng.random() < chance else value


def _ledger_rows(rng):
    for route, (days, attributes) in ROUTES.items():
        for doj in days:
            seats = searches = 0.0
            lead_times = [15, 16] if route == (1, 2) else []
            lead_times += rng.choice(
                [3, 14, 17, 18, 21, 26, 28, 31, 35, 44, 45, 80], 6
            ).tolist()
            for lead_time in sorted(set(lead_times), reverse=True):
                seats = max(0.0, seats + rng.choice([0, 0, 0, 1, 4, -2]))
                searches += float(rng.choice([0, 5, 900]))
                counts = [_maybe_replace(rng, seats), _maybe_replace(rng, searches)]
                counts = [None, None] if route == (6, 2) else counts
                row_attributes = (
                    (*attributes[:1], None, *attributes[2:])
                    if doj % 11 == 0
                    else attributes
                )
                stored_lead_time = _maybe_replace(rng, lead_time, lead_time + 1, 0.05)
                yield day(doj), day(
                    doj - lead_time
                ), *route, *row_attributes, *counts, stored_lead_time
    yield day(350), day(345), 8, 9, "Late", "North", "halt", "halt", 3.0, 4.0, 5
    yield day(301), day(280), 2, 1, "Ａ", "North", "town", "metro", 3.0, 4.0, 21


def _update_rows(rng, ledger):
    def timestamp_at(hour):
        return datetime(2025, 2, 1, hour, tzinfo=timezone.utc)

    for i, row in enumerate(ledger[::40]):
        yield 10 * i + 5, timestamp_at(1), *row[:8], 1.0, 1.0, row[10]
        yield 10 * i + 1, timestamp_at(2), *row[:8], 2.0, 2.0, row[10]
        yield 10 * i + 2, timestamp_at(2), *row[:8], _maybe_replace(
            rng, 3.0, chance=0.4
        ), 3.0, row[10]
    yield -1, timestamp_at(1), *ledger[-1][:10], 2
    yield -2, timestamp_at(1), day(200), day(
        150
    ), 70, 71, None, None, None, None, 9.0, None, 50


def _journey_rows():
    journeys = [
        (doj, route) for route, (days, _) in ROUTES.items() for doj in days if doj % 13
    ]
    return journeys + [(301, (1, 3)), (364, (1, 3)), (330, (90, 91)), (370, (90, 91))]


def _matrix_rows(rng, labels):
    rows = []
    for doj, route in _journey_rows():
        label = labels.get((doj, route))
        values = (rng.normal(size=60) * 10.0 ** (np.arange(60) % 7 - 2)).tolist()
        values[0] = (label or 500) + rng.normal()
        values[1:4] = 0.1, None, 2.5 if not rows else None
        values[4] = rng.choice([1.0, 2e6, math.inf, -math.inf])
        values[5] = _maybe_replace(rng, values[5], math.nan)
        values[7] = _maybe_replace(rng, float(doj))
        rows.append((day(doj), *route, label, *values))
    rows += [
        (day(374), 1, 2, None, *rows[3][4:]),
        rows[3],
        rows[3],
        rows[190],
        rows[200],
    ]
    return [(1000 - 3 * i, *row) for i, row in enumerate(rows)]


def _ranking_rows():
    feature_names = [
        "doj",
        "year",
        "week",
        "days_since_route_start",
        "F01",
        *FEATURES[:55],
    ]
    filler_rows = [(f"g{i}", float(i % 9)) for i in range(6100)]
    edge_case_rows = [
        (' padded, "quoted" ', 9.0),
        ("🚌", 9.0),
        ("Ａ", 9.0),
        ("", 9.0),
        ("a\nb", 9.0),
    ]
    return (
        [(name, 9.0 - i // 8) for i, name in enumerate(feature_names)]
        + filler_rows
        + edge_case_rows
    )


def _experiment_rows():
    gains = {
        "t1": [("a", 3.0), ("a", 1.0), ("b", -2.0), None, (None, 5.0), ("A", 4.0)],
        "t2": [("a", 0.0), ("c", None)],
        "c1": [("z", 1.0)],
    }
    for i, (name, stage) in enumerate({**MEMBERS, "idle": "spare/stage"}.items()):
        yield name, stage, "kind", "1k", 0.2 * i or None, [("rate", 0.1)], gains.get(
            name
        )


def _prediction_rows(rng):
    for doj, route in _journey_rows():
        phase = "score" if doj > 365 else "holdout" if doj > 320 else "val"
        for name in [*MEMBERS, "unlisted"]:
            value = 0.1 if name == "c2" else float(rng.integers(-400, 3000)) / 2
            invalid_value = rng.choice([None, math.nan, math.inf])
            yield name, phase, day(doj), *route, _maybe_replace(
                rng, value, invalid_value, 0.04
            )
    yield "only scores", "score", day(370), 1, 2, 5.0


def _stored_model_rows():
    features = ["f05", "f06", "f02", "f08"]
    yield from (("raw", 0.5, False, features), ("clean", -20.0, True, features))
    yield from (("bare", 2.5, False, []), ("misnamed", 1.0, False, ["f01", "F02"]))


def _stored_tree_rows():
    """Yield tree nodes that split on infinities, NaN, nulls and a value equal to the threshold.

    Some leaves have only one of the feature and threshold set to null.
    """
    splits = [
        (0, 1e6, False),
        (0, -1e7, True),
        (1, 0.0, False),
        (2, 0.1, False),
        (3, -1.0, True),
    ]
    for model in ("raw", "clean", "RAW"):
        for tree, split in enumerate(splits, start=-1):
            yield model, 7 * tree, 1, *split, 999.0
            yield model, 7 * tree, 2, 1, None, True, 2.0**tree
            yield model, 7 * tree, 3, 3, 300.0, False, 999.0
            yield model, 7 * tree, 6, None, 5.0, False, 10.0
            yield model, 7 * tree, 7, None, None, True, -3.0
        yield model, 100, 1, None, None, False, 0.25


def _forecast_rows(rng, extra_rows):
    common_key_rows = [(f"key {i}", int(rng.integers(-3, 12))) for i in range(40)]
    edge_case_rows = [
        (None, 1),
        ("", 2),
        ('a,"b"', 3),
        (" padded ", 4),
        ("back\\slash", 5),
    ]
    return (
        common_key_rows
        + edge_case_rows
        + [("aaa", value) for value in (2, 2, 3)]
        + extra_rows
    )


def _csv_line_rows():
    valid_line = '2024-03-01,2024-02-01,1,2,"Hill, ""Old""", spaced ,"",town,3,4.50,29'
    header = ",".join(schemas.LEDGER)
    replacements = {
        "2024-03-01": ["2023-02-29", "2024-3-01", "0000-01-01", '""'],
        ",1,": [
            f",{text},"
            for text in ("+1", " 1", "1.0", "١", "-007", 2**63, -(2**63), "")
        ],
        "4.50": ["1e3", "4.", ".5", "NaN", "9" * 400, "-0.0", '"4"'],
        ",29": [f",{2**31}", ",29,", ""],
        "town": ['"' + 'x""' * 9000 + '"'],
    }
    mutated_lines = [
        valid_line.replace(old, new)
        for old, variants in replacements.items()
        for new in variants
    ]
    files = {
        ("ledger", "a.csv"): [
            header,
            valid_line,
            valid_line,
            "",
            header,
            *mutated_lines,
        ],
        ("ledger", "twice.csv"): [header + ",dbd", valid_line + ",1"],
        ("labelled", "b.csv"): [
            'x,"destid",srcid,final_seatcount,doj,x',
            "!,2,1,,2024-01-31,",
        ],
        ("labelled", "short.csv"): ["doj,srcid,destid", "2024-01-31,1,2"],
        ("scoring", "c.csv"): [
            "doj,route_key,srcid,destid",
            '2024-01-31,"k,1",1,',
            ",,,",
        ],
        ("scoring", "headless.csv"): [None, "k,2024-01-31,1,2"],
        ("other", "ignored.csv"): ["a", "b,c"],
    }
    lines = [
        (feed, file_name, line_number, line)
        for (feed, file_name), content in files.items()
        for line_number, line in enumerate(content, start=1)
        if line is not None
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def write_all_tables(output_dir: Path) -> None:
    """Write every input table in random row order, adding duplicates where they are allowed."""
    rng = np.random.default_rng(7)
    ledger = list(_ledger_rows(rng))
    labels = {
        journey: _maybe_replace(rng, float(rng.integers(0, 1000)), chance=0.05)
        for journey in _journey_rows()
        if journey[0] <= 365
    }
    scoring_rows = [
        (f"key {doj} {route}", day(doj), *route)
        for doj, route in _journey_rows()
        if doj >= 364
    ]
    tables_allowing_duplicates = {
        "booking_ledger": ledger + [ledger[5]] * 800,
        "ledger_updates": list(_update_rows(rng, ledger)),
        "labelled_journeys": [
            (day(doj), *route, label) for (doj, route), label in labels.items()
        ],
        "scoring_journeys": [*scoring_rows, ("key 1", *scoring_rows[-3][1:])],
        "holiday_calendar": [
            (day(-190),),
            (day(304),),
            (day(305),),
            (day(359),),
            (None,),
        ],
        "member_predictions": list(_prediction_rows(rng)),
        "stored_trees": list(_stored_tree_rows()),
        "forecast_a": _forecast_rows(rng, [("KEY 1", 7), ("only a", 1)]),
        "forecast_b": _forecast_rows(rng, [("key 2 ", 7), ("aaa", 5)]),
    }
    tables = {
        name: rows + rows[::9] for name, rows in tables_allowing_duplicates.items()
    } | {
        "stored_matrix": _matrix_rows(rng, labels),
        "feature_ranking": _ranking_rows(),
        "experiments": list(_experiment_rows()),
        "csv_lines": _csv_line_rows(),
        "stored_models": list(_stored_model_rows()),
    }
    for name, rows in tables.items():
        shuffled_rows = [rows[index] for index in rng.permutation(len(rows))]
        write_table(output_dir / f"{name}.parquet", name, shuffled_rows)
