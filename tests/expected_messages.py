"""Pure-Python reference implementation that derives expected messages from raw API responses."""

import json

from coinmill.operators.responses import HEALTHY_PING, PING_KEY
from coinmill.schemas import CATALOG_FIELDS, TOPIC_FIELDS, service_key
from tests.support import read_input_rows, to_records


def _parse_body(response: dict) -> object:
    try:
        return json.loads(response["body"]) if response["status"] == 200 else None
    except (TypeError, ValueError):
        return None


def usable_responses(data_dir: str) -> list[dict]:
    """Return successful JSON array responses, oldest first, with the array in ``elements``."""
    responses = [
        row | {"elements": _parse_body(row)}
        for row in read_input_rows(data_dir, "api_responses")
    ]
    array_responses = [row for row in responses if isinstance(row["elements"], list)]
    return sorted(array_responses, key=lambda row: row["response_id"])


def healthy_runs(data_dir: str) -> set[int]:
    pings = [
        row
        for row in read_input_rows(data_dir, "api_responses")
        if row["endpoint"] == "ping"
    ]
    parsed_pings = [
        (row["run_id"], _parse_body(row))
        for row in pings
        if isinstance(_parse_body(row), dict)
    ]
    return {
        run_id for run_id, body in parsed_pings if body.get(PING_KEY) == HEALTHY_PING
    }


def extract_messages(response: dict) -> list[dict]:
    topic = "lists" if response["endpoint"] == "coins/list" else "markets"
    required_keys = set(map(service_key, CATALOG_FIELDS)) if topic == "lists" else set()

    def build_message(pos: int, element: dict) -> dict:
        fields = {name: element.get(service_key(name)) for name in TOPIC_FIELDS[topic]}
        metadata = {"topic": topic, "batch_no": response["request_no"], "pos": pos}
        return response | metadata | {"message": json.dumps(fields)}

    return [
        build_message(pos, element)
        for pos, element in enumerate(response["elements"])
        if isinstance(element, dict) and required_keys <= element.keys()
    ]


def crawled_messages(data_dir: str) -> list[dict]:
    """Return the messages expected from both crawlers, ignoring pings."""
    catalogs, pages = {}, {}
    for row in usable_responses(data_dir):
        if row["endpoint"] == "coins/list":
            catalogs[row["run_id"], row["crawler"]] = row
        elif row["endpoint"] == "coins/markets":
            pages[row["run_id"], row["request_no"]] = row
    run_ids = {run["run_id"] for run in read_input_rows(data_dir, "crawl_runs")}
    request_keys = {
        (run_id, pos // 50)
        for (run_id, crawler), catalog in catalogs.items()
        if crawler == "markets" and run_id in run_ids
        for pos, element in enumerate(catalog["elements"])
        if isinstance(element, dict) and element.get("id") is not None
    }
    responses = [row for (_, crawler), row in catalogs.items() if crawler == "lists"]
    responses += [
        row for request_key, row in pages.items() if request_key in request_keys
    ]
    return [message for row in responses for message in extract_messages(row)]


def normalize_rows(rows, *columns: str) -> list[dict]:
    """Select ``columns`` from each row, normalizing the JSON formatting of the last column."""
    *passthrough_columns, json_column = columns
    return [
        {name: row[name] for name in passthrough_columns}
        | {json_column: json.dumps(json.loads(row[json_column]))}
        for row in to_records(rows)
    ]
