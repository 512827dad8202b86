"""Schemas of the input tables."""

LEDGER = {
    "doj": "date",
    "doi": "date",
    "srcid": "bigint",
    "destid": "bigint",
    "srcid_region": "string",
    "destid_region": "string",
    "srcid_tier": "string",
    "destid_tier": "string",
    "cumsum_seatcount": "double",
    "cumsum_searchcount": "double",
    "dbd": "int",
}
_JOURNEY = {"doj": "date", "srcid": "bigint", "destid": "bigint"}
LABELLED = {**_JOURNEY, "final_seatcount": "double"}
SCORING = {"route_key": "string", **_JOURNEY}
FORECAST = {"route_key": "string", "final_seatcount": "bigint"}
STORED_MODELS = {
    "model": "string",
    "base": "double",
    "clean_inputs": "boolean",
    "features": "array<string>",
}
STORED_TREES = {
    "model": "string",
    "tree": "bigint",
    "node": "bigint",
    "slot": "int",
    "threshold": "double",
    "missing_left": "boolean",
    "value": "double",
}

# stored_matrix has no declared schema because its feature columns vary between runs.
TABLES = {
    "booking_ledger": LEDGER,
    "ledger_updates": {"update_id": "bigint", "issued_at": "timestamp", **LEDGER},
    "labelled_journeys": LABELLED,
    "scoring_journeys": SCORING,
    "holiday_calendar": {"holiday_date": "date"},
    "csv_lines": {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_no": "int",
        "line": "string",
    },
    "feature_ranking": {"feature": "string", "importance": "double"},
    "experiments": {
        "experiment": "string",
        "stage": "string",
        "model_type": "string",
        "feature_config": "string",
        "weight": "double",
        "params": "array<struct<setting: string, amount: double>>",
        "features": "array<struct<feature: string, gain: double>>",
    },
    "member_predictions": {
        "experiment": "string",
        "phase": "string",
        **_JOURNEY,
        "prediction": "double",
    },
    "forecast_a": FORECAST,
    "forecast_b": FORECAST,
    "stored_models": STORED_MODELS,
    "stored_trees": STORED_TREES,
}
FEEDS = {"ledger": LEDGER, "labelled": LABELLED, "scoring": SCORING}


def require_columns(
    path: str, actual_columns: list[str], columns: dict[str, str]
) -> None:
    """Raise ``ValueError`` if any declared column is missing from ``actual_columns``."""
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")


def to_ddl(columns: dict[str, str]) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
