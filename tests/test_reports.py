"""Test reports and statistics on a small synthetic season against hand-calculated results."""

import json
from datetime import datetime

import pytest

from pitchlake.catalog import get_all_queries
from tests import handmade
from tests.handmade import event
from tests.support import assert_same_rows

KICKOFF = datetime.fromisoformat(handmade.PLAYED_AT)
ARTIFACT_PATH = "Cup/9/202502/1/events.json"

EXPECTED = {
    "season_coverage": [("Cup", "9", 3, 2, 1, 0.5)],
    "artifact_validation": [
        (ARTIFACT_PATH, "ok", 1, 7, 1),
        ("Cup/9/202502/3/events.json", "unreadable", None, None, None),
    ],
    "team_match_stats": [
        (1, 1, 3, 2, 2 / 3, 1, 1, 0.75),
        (1, 2, 1, 1, 1.0, 0, 0, 0.25),
    ],
    "player_season_stats": [
        ("9", 11, 1, 3, 2, 0, 0, 2),
        ("9", 12, 1, 0, 0, 1, 1, 1),
        ("9", 21, 1, 1, 1, 0, 0, 2),
    ],
    "league_tables": [
        ("9", 1, 1, 1, 0, 0, 1, 0, 3, 1),
        ("9", 3, 1, 0, 1, 0, 2, 2, 1, 2),
        ("9", 2, 2, 0, 1, 1, 2, 3, 1, 3),
    ],
    "event_tag_counts": [(1, "touch", 3, 1), (1, None, 1, 1)],
    "team_formations": [(1, "442", 2, 1, 1, 70)],
    "possession_chains": [
        (1, 1, 1, 10, 20, 2, 1, 50.0, "goal"),
        (1, 2, 1, 60, 60, 1, 1, None, "lost"),
        (1, 3, 2, 60, 125, 2, 1, None, "end"),
    ],
    "match_star_schema": [
        (1, 11, "Ada", 1, "Reds", 2, True, KICKOFF, 1, 0, 4),
        (1, 22, None, 2, None, 1, None, KICKOFF, 0, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def season_folder(tmp_path_factory):
    tables = handmade.InputTablesBuilder()
    tables.season("Cup", "9")
    first_event = event(1, minute=0, second=10, successful=True, x=50, tags=[1])
    events = [
        event(2, "Goal", minute=0, second=20, playerId=12, tags=[1, 9]),
        first_event,
        first_event,
        event(3, minute=1, second=0, successful=False, x=float("nan")),
        event(4, "Tackle", minute=1, second=0, teamId=2, playerId=21),
        event(5, minute=2, second=5, teamId=2, playerId=21, successful=True),
        event(6, "Card"),
    ]
    formations = [
        {"formationId": 2, "startMinute": a, "endMinute": b}
        for a, b in ((0, 30), (50, 90))
    ]
    starter = {"playerId": 11, "name": "Ada", "isFirstEleven": True}
    home = {"teamId": 1, "name": "Reds", "formations": formations, "players": [starter]}
    away = {
        "teamId": 2,
        "players": [{"playerId": 11, "name": "Twin"}, {"playerId": 22}, {}],
    }
    document = json.loads(
        handmade.artifact(1, handmade.match_data(*events, home=home, away=away))
    )
    text = json.dumps(document | {"formationIdNameMappings": {"2": "442"}})
    # The first document has duplicate keys, which are tolerated. The second has trailing data.
    duplicate_key_json = text.replace('{"2":', '{"2": "old", "2":').replace(
        "{", '{"n": 1, "n": 2, ', 1
    )
    tables.stored(f"{tables.route(1)}/events.json", duplicate_key_json)
    tables.stored(
        f"{tables.route(3)}/events.json", '{"matchId": 3}],"whole":true} junk'
    )
    tables.route(2)
    for match_id, (home_score, away_score) in {1: (1, 0), 2: (2, 2)}.items():
        teams = {
            "home_team_id": match_id,
            "away_team_id": match_id + 1,
            "status": "finished",
        }
        tables.fixture(match_id, home_score=home_score, away_score=away_score, **teams)
    return tables.write(tmp_path_factory.mktemp("season"))


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, season_folder, name):
    assert_same_rows(get_all_queries()[name](spark, season_folder), EXPECTED[name])


def test_events_table_contains_all_events_from_valid_document(spark, season_folder):
    events_df = get_all_queries()["match_events_table"](spark, season_folder)
    assert_same_rows(
        events_df.select("event_pos", "event_id"), enumerate([2, 1, 1, 3, 4, 5, 6])
    )


def test_approx_distinct_urls_returns_total_row_without_responses(spark, season_folder):
    assert_same_rows(
        get_all_queries()["approx_distinct_urls"](spark, season_folder), [(None, 0, 0)]
    )
