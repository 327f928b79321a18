"""Schemas of the raw capture and store tables. All timestamps are timezone-naive UTC."""

# Match fields in the monthly payload that have a fixed type.
FIXTURE_FIELDS = """
    id bigint, starttime string, status string,
    home_team_id bigint, home_team_name string, away_team_id bigint, away_team_name string,
    home_score int, away_score int,
    venue struct<name: string, capacity: int>, attendance int, note string
"""

TABLE_SCHEMAS = {
    "run_settings": """
        run_id string, created_ts timestamp_ntz, run_type string,
        tournament_name string, tournament_url string, season_filter string, match_filter string,
        start_date string, end_date string,
        force_refresh_seasons boolean, force_refresh_matches boolean, force_refresh_events boolean
    """,
    "captures": """
        capture_id bigint, run_id string, step string, tournament_name string, season_id string,
        match_id bigint, page_url string, captured_at timestamp_ntz
    """,
    "network_log": """
        capture_id bigint, pos bigint, run_id string, timestamp bigint, level string,
        message string
    """,
    "response_bodies": """
        capture_id bigint, request_id string, url string, body string, fetched_at timestamp_ntz
    """,
    "seasons": """
        id string, url string, season_prefix string, tournament_prefix string,
        tournament_name string, run_id string
    """,
    "season_matches": """
        match_id bigint, match_path string, match_url string, date string, season_id string,
        run_id string
    """,
    "monthly_matches": f"""
        {FIXTURE_FIELDS}, run_id string, pos bigint, written_at timestamp_ntz,
        new_fields map<string, variant>
    """,
    "scrape_runs": """
        scrape_run_id string, tournaments string, season_id string, date string, match_id bigint,
        is_scrapped boolean, created_ts timestamp_ntz
    """,
    "stored_objects": "path string, modified_at timestamp_ntz, content string",
    "step_reports": """
        step string, saved bigint, skipped bigint, failed bigint, rows_written bigint,
        seconds double, options string, run_id string
    """,
    "tournament_outcomes": """
        tournament_name string, known boolean, status string, reason string,
        seasons_written bigint, capture_id bigint, run_id string
    """,
    "month_outcomes": """
        season_id string, season_prefix string, date string, status string, reason string,
        match_rows bigint, capture_id bigint, run_id string
    """,
    "match_outcomes": """
        match_id bigint, match_path string, status string, reason string, replaced boolean,
        event_count bigint, capture_id bigint, run_id string
    """,
    "run_failures": """
        step string, item string, match_id bigint, reason string, capture_id bigint, run_id string
    """,
}

# Version ordering columns: the row that sorts highest is the record's latest version.
FIXTURE_VERSION = ("written_at", "run_id", "pos")
BODY_VERSION = ("fetched_at", "capture_id", "request_id")
OBJECT_VERSION = ("modified_at", "path")

# Deduplication keys: rows with equal values in these columns are duplicates.
ENTRY_KEY = ("capture_id", "pos")
BODY_KEY = ("capture_id", "request_id")
