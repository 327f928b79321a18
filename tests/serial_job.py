"""Sequential Python reference implementation of the job, used to validate the Spark version."""

from __future__ import annotations

import json
import re
from datetime import datetime
from html.parser import HTMLParser

import pyarrow.parquet as pq

from tests.handmade import INPUT_TABLES, SITE

MATCH_DATA_VARIABLE = 'require.config.params["args"]'
_TOKEN_PATTERN = re.compile(
    r"""("(?:[^"\\]|\\.)*")|'((?:[^'\\]|\\.)*)'|([A-Za-z_]\w*)(?= ?:)"""
)


class PageParser(HTMLParser):
    """Extract a page's scripts and the ``[value, label]`` options of its season selector."""

    def __init__(self, html: str):
        super().__init__()
        self.scripts = []
        self.options = None
        self._selecting = False
        self._open = None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        if (
            tag == "select"
            and self.options is None
            and attributes.get("id") == "seasons"
        ):
            self.options, self._selecting = [], True
        elif tag == "option" and self._selecting:
            self._open = [attributes.get("value") or "", ""]
            self.options.append(self._open)
        elif tag == "script":
            self._open = [""]
            self.scripts.append(self._open)

    def handle_endtag(self, tag):
        self._selecting &= tag != "select"
        if tag in ("select", "option", "script"):
            self._open = None

    def handle_data(self, data):
        if self._open:
            self._open[-1] += data


def parse_match_document(html: str) -> dict | None:
    """Parse a page's match document, mapping NaN to None. Return None if missing or invalid."""

    def token_to_json(token: re.Match) -> str:
        double_quoted, single_quoted, key = token.groups()
        return double_quoted or json.dumps(key or single_quoted.replace("\\'", "'"))

    script = next(
        (text for (text,) in PageParser(html).scripts if MATCH_DATA_VARIABLE in text),
        "",
    )
    code = re.sub(r"\s+", " ", script).partition(MATCH_DATA_VARIABLE)[2].lstrip(" =")
    try:
        decoder = json.JSONDecoder(parse_constant=lambda _: None)
        document = decoder.raw_decode(_TOKEN_PATTERN.sub(token_to_json, code))[0]
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def event_count(document: dict) -> int:
    return len((document.get("matchCentreData") or {}).get("events") or [])


class SerialJob:
    """Run the seasons, matches and events steps against an in-memory store."""

    def __init__(self, folder: str, history: bool = True):
        inputs = {
            name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            for name in INPUT_TABLES
        }
        self.captures = sorted(
            inputs["captures"], key=lambda c: (c["captured_at"], c["capture_id"])
        )
        self.responses = _group_responses_by_capture(
            inputs["network_log"], inputs["response_bodies"]
        )
        history_tables = inputs if history else {name: [] for name in inputs}
        self.seasons = history_tables["seasons"]
        self.routes = history_tables["season_matches"]
        self.fixtures = sorted(
            history_tables["monthly_matches"],
            key=lambda row: (row["written_at"], row["run_id"], row["pos"]),
        )
        self.paths = {row["path"] for row in history_tables["stored_objects"]}
        self.documents = {}
        self.statuses = {}
        self.items = set()

    def run(
        self, run_id: str, as_of: datetime, force=False, before=datetime.max, **filters
    ):
        """Run all steps. ``filters`` accepts ``tournament``, ``season`` and ``match``."""
        self.run_id, self.force, self.only, self.statuses = run_id, force, filters, {}
        self.visible = [
            capture for capture in self.captures if capture["captured_at"] < before
        ]
        self._seasons()
        self._matches()
        self._events(as_of)
        return self

    def starts(self) -> dict:
        return {
            row["id"]: row["starttime"]
            for row in self.fixtures
            if row["id"] is not None
        }

    def _wanted(self, **values: object) -> bool:
        return all(
            self.only.get(name, value) == value for name, value in values.items()
        )

    def _chosen_seasons(self) -> list[dict]:
        return [
            row
            for row in self.seasons
            if self._wanted(tournament=row["tournament_name"], season=row["id"])
        ]

    def _newest(self, step: str, key_column: str) -> dict:
        return {
            c[key_column]: c
            for c in self.visible
            if c["step"] == step and c[key_column] is not None
        }

    def _loaded(self, capture: dict | None, prefix: str, suffix: str = "") -> list:
        responses = self.responses.get(capture and capture["capture_id"], [])
        prefix = SITE + prefix
        return [
            (url, body)
            for url, body in responses
            if url.startswith(prefix) and url.endswith(suffix)
        ]

    def _seasons(self) -> None:
        existing_tournaments = {row["tournament_name"] for row in self.seasons}
        for name, capture in self._newest("seasons", "tournament_name").items():
            if (name in existing_tournaments and not self.force) or not self._wanted(
                tournament=name
            ):
                continue
            responses = self._loaded(capture, "/regions/")
            pages = [
                body for url, body in responses if len(url) > 100 and body is not None
            ]
            try:
                options = [
                    (re.search("Seasons/([^/]+)", value)[1], int(label.split("/")[0]))
                    for value, label in PageParser(pages[0]).options
                ]
            except (IndexError, TypeError, ValueError):
                continue
            for season_id in {season_id for season_id, year in options if year >= 2013}:
                row = {"id": season_id, "season_prefix": f"{name}/{season_id}/"}
                self.seasons.append(
                    {**row, "tournament_name": name, "run_id": self.run_id}
                )
                self.items.add((self.run_id, "season", row["season_prefix"]))

    def _matches(self) -> None:
        latest_captures = self._newest("matches", "season_id")
        month_batches = []
        existing_months = {(row["season_id"], row["date"]) for row in self.routes}
        seasons = {(row["id"], row["season_prefix"]) for row in self._chosen_seasons()}
        for season_id, prefix in seasons:
            capture = latest_captures.get(season_id)
            responses = self._loaded(capture, "/tournaments/", "&isAggregate=false")
            url_by_month = {}
            for url, _ in responses:
                if month := re.search(r"d=(\d{6})", url):
                    url_by_month.setdefault(month[1], url)
            for month, url in url_by_month.items():
                if self.force or (season_id, month) not in existing_months:
                    sort_key = (
                        capture["captured_at"],
                        capture["capture_id"],
                        month,
                        prefix,
                    )
                    month_batches.append(
                        (sort_key, season_id, _listed(_first_body(responses, url)))
                    )
        for (*_, month, prefix), season_id, matches in sorted(month_batches):
            for match in matches:
                match_id = match.get("id")
                run_fields = {"run_id": self.run_id}
                path = f"{prefix.removesuffix('/')}/{month}/{match_id}"
                route_fields = {
                    "match_path": path,
                    "date": month,
                    "season_id": season_id,
                }
                fixture_fields = {
                    name: match.get(name) for name in ("id", "starttime", "status")
                }
                self.fixtures.append(fixture_fields | run_fields)
                self.routes.append({"match_id": match_id, **route_fields, **run_fields})
                self.items.add((self.run_id, "month", f"{season_id}/{month}"))

    def _events(self, as_of: datetime) -> None:
        latest_captures = self._newest("events", "match_id")
        start_times = self.starts()
        existing_paths = set(self.paths)
        season_ids = {row["id"] for row in self._chosen_seasons()}
        for route in (row for row in self.routes if row["season_id"] in season_ids):
            key = match_id, path = route["match_id"], route["match_path"]
            if not self._wanted(match=match_id):
                continue
            status = _status_by_time(start_times.get(match_id), as_of)
            if (
                not status
                and f"{path}/events.json" in existing_paths
                and not self.force
            ):
                status = "skipped"
            if not status:
                responses = self._loaded(
                    latest_captures.get(match_id), "/matches/", "/live"
                )
                document = parse_match_document(
                    responses and _first_body(responses, responses[-1][0]) or ""
                )
                status = "failed" if document is None else "saved"
            if status == "saved":
                self.documents[path] = document
                self.paths.add(f"{path}/events.json")
                self.items.add((self.run_id, "artifact", path))
            self.statuses[key] = status


def _group_responses_by_capture(
    network_log: list[dict], bodies: list[dict]
) -> dict[int, list]:
    """Map each capture ID to its ``(url, body)`` responses, in log order."""
    body_by_request = {
        (row["capture_id"], row["request_id"]): row["body"] for row in bodies
    }
    responses = {}
    for row in sorted(network_log, key=lambda row: row["pos"]):
        try:
            message = json.loads(row["message"])["message"]
            method, url = message["method"], message["params"]["response"]["url"]
        except (ValueError, KeyError, TypeError):
            continue
        if method == "Network.responseReceived":
            body = body_by_request.get(
                (row["capture_id"], message["params"].get("requestId"))
            )
            responses.setdefault(row["capture_id"], []).append((url, body))
    return responses


def _first_body(responses: list, target_url: str) -> str | None:
    return next(
        (body for url, body in responses if url == target_url and body is not None),
        None,
    )


def _listed(payload: str | None) -> list[dict]:
    try:
        return json.loads(payload)["tournaments"][0]["matches"]
    except (ValueError, LookupError, TypeError):
        return []


def _status_by_time(start_time: str | None, as_of: datetime) -> str | None:
    if not start_time:
        return None
    try:
        parsed_time = datetime.strptime(start_time, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return "failed"
    if parsed_time.isoformat() != start_time:
        return "failed"
    return "skipped" if parsed_time >= as_of else None
