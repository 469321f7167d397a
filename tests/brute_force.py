"""Naive pure-Python reference implementations of column rules and runs, used to verify Spark."""

import csv
import json
import math
import posixpath
import re
import statistics
import string
from collections import defaultdict
from datetime import UTC, date, datetime

import pyarrow.parquet as pq

from feedworks.jobs.extract import VENDOR_COLUMNS, table_path

TEXT_TYPES = ("string", "str", "varchar")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def read_deduplicated_feed(data_dir: str) -> list[dict]:
    """Return the carrier feed deduplicated on ``row_id``."""
    return list(
        {row["row_id"]: row for row in table(data_dir, "carrier_feed")}.values()
    )


def clean(text: str | None) -> str | None:
    allowed_chars = string.ascii_lowercase + string.digits + "_@.-" + string.whitespace
    return text and "".join(
        char for char in text.strip(" ").lower() if char in allowed_chars
    )


def pattern(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def money(text: str | None) -> float | None:
    return _try_parse(float, text and text.replace("$", "").replace(",", ""))


def instant(text: str | None) -> datetime | None:
    def parse_timestamp(value: str) -> datetime:
        padded = re.sub(r"(?<=[-: T])(\d)(?!\d)", r"0\1", value)
        timestamp = datetime.fromisoformat(padded if padded[4:5] == "-" else "")
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)

    return _try_parse(parse_timestamp, text)


def day(text: str | None) -> date | None:
    return _try_parse(
        lambda t: datetime.strptime(re.split("[ T]", t)[0], "%Y-%m-%d").date(), text
    )


def yes_or_no(text: str) -> bool | None:
    true_values = dict.fromkeys("true t yes y 1".split(), True)
    return (true_values | dict.fromkeys("false f no n 0".split(), False)).get(
        text.strip(" ").lower()
    )


def _try_parse(parser, text: str | None):
    try:
        return (
            parser(text.strip(string.whitespace)) if text and text.isascii() else None
        )
    except ValueError:
        return None


def _parse_int32(text: str) -> int | None:
    value = _try_parse(int, text)
    return value if value is not None and -(2**31) <= value < 2**31 else None


_CLEANING_RULES = {
    "phone": (lambda text: re.sub("[^0-9]", "", text), "string"),
    "postal": (lambda text: re.sub(r"(?a)\s", "", text.upper()), "string"),
    "date": (instant, "timestamp"),
    "currency": (money, "double"),
    "boolean": (yes_or_no, "boolean"),
}
_CASTS = {"int": _parse_int32, "date": day, "timestamp": instant}


def expected_silver_types(mapping: dict) -> dict[str, str]:
    """Return the column types a mapping document produces from string input, excluding lineage."""
    column_names = [*mapping["column_mappings"].values(), *mapping["data_types"]]
    column_types = {}
    for name in [*column_names, *mapping["default_values"]]:
        _, default_type = _CLEANING_RULES.get(
            mapping["semantic_types"].get(name, "").lower(), (None, "string")
        )
        declared_type = mapping["data_types"].get(name, default_type).lower()
        if name not in ("source_name", "ingestion_timestamp", "run_id"):
            column_types[name] = (
                "string" if declared_type in TEXT_TYPES else declared_type
            )
    return column_types


def standardize(records: list[dict], mapping: dict) -> list[dict]:
    """Convert raw string records to silver rows, keeping the last record per primary key."""
    column_types = expected_silver_types(mapping)
    source_by_target = {
        target: source for source, target in mapping["column_mappings"].items()
    }
    keys = [key for key in mapping["primary_keys"] if key in column_types]

    def standardize_value(record: dict, name: str):
        value = record.get(source_by_target.get(name))
        default = mapping["default_values"].get(name)
        if value is None and default is None:
            return None
        if value is None:
            value = default if isinstance(default, str) else json.dumps(default)
        rule = mapping["semantic_types"].get(name, "").lower()
        if mapping["data_types"].get(name, "").lower() in TEXT_TYPES and rule != "date":
            value = clean(value)
        value = (
            _CLEANING_RULES[rule][0](value)
            if rule in _CLEANING_RULES
            else _CASTS.get(column_types[name], str)(value)
        )
        return "NaN" if value != value else value

    rows = [
        {name: standardize_value(record, name) for name in column_types}
        for record in records
    ]
    return (
        list({tuple(row[key] for key in keys): row for row in rows}.values())
        if keys
        else rows
    )


def bronze(data_dir: str, source_name: str) -> list[dict]:
    """Return a source's carrier feed rows in arrival order."""
    rows = [
        row
        for row in table(data_dir, "carrier_feed")
        if row["source_name"] == source_name
    ]
    rows.sort(key=lambda row: row["row_id"])
    return [{name: row[name] for name in VENDOR_COLUMNS} for row in rows]


def path_covers_file(path: str | None, file_path: str) -> bool:
    parent_dir = posixpath.dirname(file_path)
    return path in (file_path, parent_dir, parent_dir + "/")


def read_csv_records(data_dir: str, path: str) -> list[dict] | None:
    """Return the records of the landing files that match ``path``, or None if none match."""
    lines = table(data_dir, "landing_lines")
    return parse_csv_lines(
        [line for line in lines if path_covers_file(path, line["file_path"])]
    )


def parse_csv_lines(numbered_lines: list[dict]) -> list[dict] | None:
    """Parse CSV lines into records ordered by file path and line number, or None if no lines."""
    lines_by_file = defaultdict(list)
    for line in sorted(
        numbered_lines, key=lambda line: (line["file_path"], line["line_no"])
    ):
        lines_by_file[line["file_path"]].append(line["line_text"])
    records = []
    for lines in lines_by_file.values():
        csv_rows = list(
            csv.reader((line for line in lines if line.strip(" ")), escapechar="\\")
        )
        for fields in csv_rows[1:]:
            records.append(
                {
                    name: field or None
                    for name, field in [*zip(csv_rows[0], fields)][::-1]
                }
            )
    return records if lines_by_file else None


def sigma_clip(amounts: list[float]) -> tuple[int, int, float, float]:
    """Return the inlier count, outlier count and bounds of three-sigma clipping on a log scale."""
    log_amounts = [math.log(amount) for amount in amounts]
    while True:
        mean, max_deviation = statistics.fmean(log_amounts), 3 * statistics.pstdev(
            log_amounts
        )
        inliers = [
            value for value in log_amounts if abs(value - mean) <= max_deviation + 1e-12
        ]
        if len(inliers) == len(log_amounts):
            outlier_count = len(amounts) - len(log_amounts)
            return (
                len(log_amounts),
                outlier_count,
                math.exp(mean - max_deviation),
                math.exp(mean + max_deviation),
            )
        log_amounts = inliers


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_costs[j] + (left_char != right_char)
            costs.append(
                min(substitution_cost, previous_costs[j + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]
