"""Hand-built input tables. All data is synthetic, including the malformed payloads."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import sample_folder

INPUT_TABLES = (
    "run_settings",
    "captures",
    "network_log",
    "response_bodies",
    "seasons",
    "season_matches",
    "monthly_matches",
    "scrape_runs",
    "stored_objects",
)
SITE = "https://stats.example"
EARLY = datetime(2025, 3, 2, 23, 59, 59)
LATE = datetime(2025, 3, 9, 5, 45)
STORED_AT = datetime(2024, 11, 3, 4, 30)
PLAYED_AT = "2025-02-01T15:00:00"


def season_url(length: int = 101) -> str:
    return f"{SITE}/regions/".ljust(length, "x")


def month_url(date: str, stage: int = 1) -> str:
    return f"{SITE}/tournaments/{stage}/data/?d={date}&isAggregate=false"


def match_url(match_id: int | None) -> str:
    return f"{SITE}/matches/{match_id}/live"


def season_page(**years: object) -> str:
    options = "".join(
        f'<option value="/Seasons/{key}/x">{year}/99' for key, year in years.items()
    )
    decoy_select = '<select id="stages"><option value="/Seasons/0">2020</select>'
    return f'{decoy_select}<select id="seasons">{options}</select>'


def month_payload(*matches: dict) -> str:
    records = [
        {"starttime": PLAYED_AT, "incidents": [], "bets": None, **match}
        for match in matches
    ]
    return json.dumps(
        {"tournaments": [{"matches": records}, {"matches": [{"id": -1}]}]}
    )


def match_data(*events: dict, **overrides: object) -> dict:
    home = {
        "teamId": 1,
        "name": "N'Golé\u00a0  Town 😀",
        "formations": [
            {"formationId": 2, "startMinute": 0},
            {"startMinute": 9, "endMinute": 4},
        ],
        "players": [
            {"playerId": 2**40, "name": "O'Hara; Jr", "rating": float("nan")},
            {},
        ],
    }
    return {
        "elapsed": "FT",
        "home": home,
        "away": {},
        "events": list(events),
        **overrides,
    }


def match_page(match_id: int | None, data: dict | None) -> str:
    literal = (
        f"{{\r\n matchId:{json.dumps(match_id)},\r\n"
        f" matchCentreData:\u00a0{json.dumps(data, ensure_ascii=False)},\r\n"
        " formationIdNameMappings: {'2':'442'}\r\n }"
    )
    assignment = f'require.config.params["args"] = {literal};'
    return f"<script>var a;</script><script>\r\n {assignment}\r\n</script>"


def artifact(match_id: object, data: dict | None) -> str:
    event_type_codes = {"touch": 1, "goal": 2, "brace": 2}
    return json.dumps(
        {
            "matchId": match_id,
            "matchCentreData": data,
            "matchCentreEventTypeJson": event_type_codes,
        }
    )


def event(event_id: int | None, kind: str = "Pass", **fields: object) -> dict:
    return {"id": event_id, "type": kind, "teamId": 1, "playerId": 11, **fields}


class InputTablesBuilder:
    """Collects rows for the input tables."""

    def __init__(self):
        self.rows = defaultdict(list)

    def add(self, table: str, copies: int = 1, **row: object) -> None:
        self.rows[table] += [row] * copies

    def capture(
        self, step: str, subject: object, *pages: tuple, at: datetime = EARLY
    ) -> int:
        """Add a page load with one response per ``(url, body)`` and return its capture ID."""
        capture_id = 900_000 + len(self.rows["captures"])
        column = {
            "seasons": "tournament_name",
            "matches": "season_id",
            "events": "match_id",
        }[step]
        fields = {
            "run_id": "007",
            "step": step,
            "page_url": f"{SITE}/t",
            column: subject,
        }
        self.add("captures", capture_id=capture_id, captured_at=at, **fields)
        for url, body in pages:
            self.response(capture_id, url, body, at=at)
        return capture_id

    def entry(
        self, capture_id: int, message: str | dict, at=EARLY, run_id="007", copies=1
    ) -> None:
        self.add(
            "network_log",
            copies,
            capture_id=capture_id,
            pos=len(self.rows["network_log"]),
            run_id=run_id,
            timestamp=int(at.replace(tzinfo=UTC).timestamp() * 1000),
            level="INFO",
            message=(
                message
                if isinstance(message, str)
                else json.dumps({"message": message})
            ),
        )

    def response(
        self, capture_id, url, body, at=EARLY, lag=timedelta(seconds=2), **fields
    ) -> None:
        """Add a response log entry and its body, each twice to simulate duplicate delivery."""
        request_id = f"7.{len(self.rows['network_log'])}"
        params = {
            "requestId": request_id,
            "response": {"url": url, "status": 200, **fields},
        }
        message = {"method": "Network.responseReceived", "params": params}
        self.entry(capture_id, message, at, copies=2)
        body_row = {
            "request_id": request_id,
            "url": url,
            "body": body,
            "fetched_at": at + lag,
        }
        self.add("response_bodies", 2, capture_id=capture_id, **body_row)

    def season(
        self, name: str | None, season_id: str, run_id="old", prefix=None
    ) -> None:
        self.add(
            "seasons",
            id=season_id,
            url=f"{SITE}/t/Seasons/{season_id}",
            season_prefix=prefix or f"{name}/{season_id}/",
            tournament_prefix=f"{name}/",
            tournament_name=name,
            run_id=run_id,
        )

    def route(
        self, match_id: int | None, date="202502", season_id="9", name="Cup"
    ) -> str:
        path = f"{name}/{season_id}/{date}/{match_id}"
        fields = {
            "match_path": path,
            "date": date,
            "season_id": season_id,
            "run_id": "0042",
        }
        self.add(
            "season_matches",
            2,
            match_id=match_id,
            match_url=match_url(match_id),
            **fields,
        )
        return path

    def fixture(
        self, match_id: int | None, starttime: str | None = PLAYED_AT, **fields
    ) -> None:
        version = {
            "run_id": "1e3",
            "pos": len(self.rows["monthly_matches"]),
            "written_at": STORED_AT,
        }
        self.add(
            "monthly_matches", 2, id=match_id, starttime=starttime, **(version | fields)
        )

    def stored(self, path: str, content: str | None, at: datetime = STORED_AT) -> None:
        self.add("stored_objects", path=path, content=content, modified_at=at)

    def write(self, folder: Path, base_folder: str | None = None) -> str:
        """Write all tables as Parquet, prepending the rows from ``base_folder`` if given."""
        for name in INPUT_TABLES:
            base_table = pq.read_table(
                f"{base_folder or sample_folder('sf0.001')}/{name}.parquet"
            )
            new_table = pa.Table.from_pylist(self.rows[name], base_table.schema)
            table = (
                pa.concat_tables([base_table, new_table]) if base_folder else new_table
            )
            pq.write_table(table, folder / f"{name}.parquet")
        return str(folder)


def build_edge_case_tables() -> InputTablesBuilder:
    tables = InputTablesBuilder()
    for add_rows in (
        _add_run_settings,
        _add_store_history,
        _add_season_captures,
        _add_month_captures,
        _add_match_captures,
        _add_log_noise,
    ):
        add_rows(tables)
    return tables


def _add_run_settings(tables: InputTablesBuilder) -> None:
    variants = [
        {},
        {"start_date": "2025-02-28", "end_date": "2025-02-01", "season_filter": "10"},
        {"start_date": "2025-03-01", "end_date": "2025-01-01"},
        {"start_date": "2", "end_date": "9"},
        {
            "start_date": "2025-01-01",
            "end_date": "",
            "season_filter": "9",
            "match_filter": "1",
        },
        {"season_filter": "011"},
        {"season_filter": "", "match_filter": "1"},
        {"match_filter": "01"},
        {"tournament_name": None},
    ]
    for run_index, variant in enumerate(variants):
        flags = {
            f"force_refresh_{step}": run_index % 4 == step_index
            for step_index, step in enumerate(["seasons", "matches", "events"])
        }
        row = {
            "run_id": f"0{run_index}",
            "created_ts": STORED_AT,
            "run_type": "DAILY",
            **flags,
        }
        tables.add("run_settings", **{"tournament_name": "Cup", **row, **variant})


def _add_store_history(tables: InputTablesBuilder) -> None:
    for season_id in ("9", "10", "011", "9b", "1" * 19):
        tables.season("Cup", season_id)
    tables.season("CUP", "10", run_id="00")
    tables.season(None, "12", prefix="bare")
    tables.route(99, season_id="unknown")
    tables.route(None)
    for date in ("202411", "202413", "189912", "x"):
        tables.route(1, date)
    start_times = [
        PLAYED_AT,
        None,
        "",
        "2025-03-15T15:00:00",
        "2025-03-15T14:59:59",
        "2025-02-30T10:00:00",
    ]
    start_times += [
        f"{PLAYED_AT}\n",
        "2025-2-1T15:00:00",
        "2025-03-09T02:30:00",
        "2025-02-01T24:00:00",
    ]
    for match_id, start_time in enumerate(start_times, 1):
        tables.route(match_id)
        tables.fixture(match_id, "2024-10-31T23:00:00", status="live", note="first")
        tables.fixture(match_id, start_time)
    tables.fixture(None, attendance=3, run_id="")
    # Future-dated version: rows written by the current run must still sort after it.
    tables.fixture(21, "2031-01-01T00:00:00", written_at=datetime(2030, 1, 1))
    goals = [
        event(1, "Goal", tags=[2, 7, None]),
        event(1, "Goal"),
        event(None, "Goal"),
        {},
    ]
    documents = {
        11: artifact(11, match_data(*goals, event(2, minute=3), event(3, teamId=None))),
        12: artifact(12, None),
        13: artifact(13, match_data())[:-1],
        14: artifact(14, match_data()) + " x",
        15: artifact("15", match_data()),
        16: artifact(16, match_data(elapsed="45")),
        17: artifact(17, match_data()),
        19: artifact(19, match_data(*_build_edge_case_actions())),
        18: None,
    }
    for match_id, content in documents.items():
        teams = {"home_team_id": 1, "away_team_id": 1 + match_id % 3}
        tables.fixture(
            match_id, status="finished", home_score=1, away_score=match_id % 2, **teams
        )
        tables.stored(f"{tables.route(match_id)}/events.json", content)
    tables.stored("/events.json", artifact(11, None), at=STORED_AT - timedelta(days=1))
    tables.stored("Cup/9/202502/1/events.json.bak", artifact(1, None))
    tables.stored("Cup/9/202502/2/EVENTS.JSON", artifact(2, None))
    outcomes = [
        (1, True, 0),
        (1, False, 0),
        (1, False, 1),
        (9, True, 0),
        (None, None, 0),
    ]
    for match_id, is_scraped, days in outcomes:
        created_ts = STORED_AT + timedelta(days, microseconds=5)
        row = {
            "match_id": match_id,
            "is_scrapped": is_scraped,
            "created_ts": created_ts,
        }
        tables.add("scrape_runs", 2, scrape_run_id="unlisted", **row)


def _build_edge_case_actions() -> list[dict]:
    """Build passes and shots with valid, boundary and invalid coordinates, some with null IDs."""
    coordinates = [
        (0, 0),
        (100, 100),
        (25, 12.5),
        (100.5, 50),
        (-1, 50),
        (float("nan"), 50),
        (50, None),
    ]
    id_variants = [
        {"receiverId": 12},
        {"receiverId": 11},
        {"teamId": None},
        {"playerId": None},
    ]
    actions = []
    for x, y in coordinates:
        actions.append(
            event(1, "Goal", x=x, y=y, qualifiers=[{"name": "Head"}], teamId=None)
        )
        actions.append(event(2, x=90, y=50, endX=x, endY=y, receiverId=12))
        for overrides in id_variants:
            fields = {"successful": True, "receiverId": 13, **overrides}
            actions.append(event(3, x=x, y=y, endX=100, endY=100, **fields))
    return actions


def _add_season_captures(tables: InputTablesBuilder) -> None:
    url = season_url()
    page = season_page(s1=2024, s2=2013, s0=2012)
    tables.capture(
        "seasons", "Coupe d'Été", (url, season_page(s9=2020)), at=EARLY - timedelta(1)
    )
    responses = [(season_url(100), "x"), (url, None), (url, page), (url, "")]
    tables.capture("seasons", "Coupe d'Été", *responses)
    tables.capture(
        "seasons", "Cup", (url, season_page(**{"9": 2024, "10": 2023, "13": 2025}))
    )
    tables.capture("seasons", "../up", (url, season_page(s3=2024)), at=LATE)
    tables.capture("seasons", "bad option", (url, season_page(s4=2024, s5="Earlier")))
    tables.capture("seasons", "empty page", (url, ""), (url, page))
    tables.capture("seasons", "only old", (url, season_page(s6=1999)))
    tables.capture("seasons", "no log")
    tables.capture("seasons", None, (url, page))


def _add_month_captures(tables: InputTablesBuilder) -> None:
    tables.capture(
        "matches",
        "9",
        (
            month_url("202502"),
            month_payload({"id": 1}, {"id": 2, "status": "finished"}),
        ),
        (month_url("202503"), None),
        (month_url("202503", stage=2), month_payload({"id": 98})),
        (
            month_url("202503"),
            month_payload({"id": 21}, {"id": 21}, {"coverage": 2, "pos": 1}),
        ),
        (month_url("2025W1"), month_payload({"id": 97})),
        (month_url("202504"), month_payload({"id": 96})[:-3]),
        (month_url("202505"), '{"tournaments": []}'),
    )
    january = month_url("202501")
    february = month_url("202502")
    tables.capture(
        "matches", "10", (january, month_payload({"id": 22, "Coverage": "a"}))
    )
    tables.capture(
        "matches", "12", (january, month_payload({"id": 23})), (february, "[]")
    )
    tables.capture(
        "matches", "9b", (january, month_payload({"id": 24})), (february, None)
    )
    tables.capture("matches", "011", (month_url("202501"), month_payload({"id": 25})))
    tables.capture("matches", "011", at=LATE)
    between_runs = {"id": 27, "starttime": "2025-03-10T12:00:00"}
    tables.capture(
        "matches", "s1", (month_url("202503"), month_payload({"id": 26}, between_runs))
    )
    payload_without_bets = (
        '{"tournaments": [{"matches": [{"id": 28, "incidents": null}]}]}'
    )
    tables.capture("matches", "s3", (month_url("202503"), payload_without_bets))


def _add_match_captures(tables: InputTablesBuilder) -> None:
    data = match_data(
        event(1, "Goal"), event(2, minute=4), event(2, minute=3), event(4)
    )
    for match_id in (1, 4, 6, 11, 13, 21, 22, 26, 27, 28):
        stale_response = (match_url(95), match_page(95, None))
        responses = [
            (match_url(match_id), body)
            for body in (None, match_page(match_id, data), "")
        ]
        tables.capture("events", match_id, stale_response, *responses)
    tables.capture("events", 2, (match_url(2), match_page(None, None)))
    tables.capture(
        "events", 3, (match_url(3), '<p>require.config.params["args"] = {};</p>')
    )
    tables.capture(
        "events", 5, (match_url(5), match_page(5, data)), (match_url(94), None)
    )
    malformed_page = match_page(12, data).replace('"events"', '"events')
    tables.capture("events", 12, (match_url(12), malformed_page))
    tables.capture("events", 9, *((f"{SITE}/{i % 7}", None) for i in range(25)))
    tables.capture("events", None, (match_url(None), match_page(93, data)))


def _add_log_noise(tables: InputTablesBuilder) -> None:
    capture_id = tables.capture("events", 92)
    hour = timedelta(hours=1)
    for lag in (
        hour,
        -hour,
        hour + timedelta(microseconds=1),
        -hour - timedelta(microseconds=1),
    ):
        tables.response(capture_id, match_url(92), "é", lag=lag, responseBody="logged")
    tables.response(
        capture_id, month_url("202501"), "{}", lag=timedelta(days=2_900_000)
    )
    for url in (
        "",
        "s",
        "92/l",
        SITE,
        "data:,x",
        "http://A.Example:80?x",
        "HTTP://a",
        "http://",
    ):
        tables.response(capture_id, url, None, status=429)
    escaped = (
        json.dumps({"url": match_url(92)}).replace("/", "\\/").replace("li", "\\u006ci")
    )
    messages = [
        '{"message": {"method": "Network.response\\u0052eceived",'
        f' "params": {{"response": {escaped}}}}}}}',
        '{"message": {"method": "Log.added", "params": {}}} trailing',
        '{"message": {"method": "Log.added", "par',
        "[1]",
        {"method": "Log.added", "params": [1]},
        {"params": {}},
        {
            "method": "Log",
            "webview": "w",
            "params": {"level": None, "method": "m", "Level": "{"},
        },
        {
            "method": "Network.responseReceived",
            "params": {"requestId": "r", "response": {}},
        },
        {"method": "Network.loadingFinished", "params": {"requestId": "r"}},
        {
            "method": "Network.loadingFinished",
            "params": {"requestId": "r", "encodedDataLength": 5},
        },
        {"method": "Network.requestWillBeSent", "params": {"requestId": "r"}},
    ]
    for seconds, message in enumerate(messages):
        tables.entry(
            capture_id, message, EARLY + timedelta(seconds=seconds), run_id="other"
        )
    tables.entry(999_999, {"method": "Log.added", "params": {}})
