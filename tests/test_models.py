"""Test models against brute-force reference solutions and on holdout data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitchlake.models import (
    centrality,
    expected_goals,
    forecast,
    queries,
    ratings,
    threat,
)
from pitchlake.models.expected_goals import GoalModel
from pitchlake.sources.inputs import read_table
from pitchlake.sources.tables import create_small_table
from pitchlake.specifications import load_specification
from tests import handmade
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    sample_folder,
    written_plans,
)

pytestmark = pytest.mark.usefixtures("scalable_writes")

SHOT_SCHEMA = (
    "match_id bigint, x double, y double, qualifiers array<string>, is_goal boolean"
)


def read_records(folder, name):
    columns, rows = run_duckdb_query(folder, load_specification(name))
    return [dict(zip(columns, row)) for row in rows]


@pytest.fixture(scope="module")
def events(mixed_folder):
    return read_records(mixed_folder, "extract/current_events")


def reference_cell(x, y):
    if x is not None and y is not None and 0 <= x <= 100 and 0 <= y <= 100:
        return min(math.floor(12 * x / 100), 11), min(math.floor(8 * y / 100), 7)
    return None


def test_threat_grid_and_pass_values_match_value_iteration(spark, mixed_folder, events):
    actions, goals, passes = Counter(), Counter(), []
    for event in events:
        start = reference_cell(event["x"], event["y"])
        end = reference_cell(event["end_x"], event["end_y"])
        if start and (event["is_shot"] or (event["type"] == "Pass" and end)):
            actions[start] += 1
            goals[start] += event["type"] == "Goal"
            if event["type"] == "Pass" and event["successful"]:
                passes.append((event["player_id"], start, end))
    xt = defaultdict(float)
    for _ in range(300):
        xt_sums = Counter(goals)
        for _, start, end in passes:
            xt_sums[start] += xt[end]
        xt = defaultdict(
            float, {cell: xt_sums[cell] / actions[cell] for cell in actions}
        )

    cells = [(x, y) for x in range(12) for y in range(8)]
    expected_grid = [(*cell, actions[cell], goals[cell], xt[cell]) for cell in cells]
    assert_same_rows(queries.expected_threat_grid(spark, mixed_folder), expected_grid)

    deltas_by_player = defaultdict(list)
    for player, start, end in passes:
        deltas_by_player[player].append(xt[end] - xt[start])
    expected_totals = [
        (
            player,
            len(deltas),
            sum(max(0.0, v) for v in deltas),
            sum(max(0.0, -v) for v in deltas),
        )
        for player, deltas in deltas_by_player.items()
        if player is not None
    ]
    assert_same_rows(queries.player_threat_added(spark, mixed_folder), expected_totals)


def test_closed_pass_cycles_have_zero_threat(spark, tmp_path):
    actions_df = spark.sql(
        """VALUES (0, 1, false), (1, 0, false), (2, 0, false), (2, 95, false), (95, NULL, true)
           AS t(cell, end_cell, is_goal)"""
    )
    threat.fit_grid(actions_df, f"{tmp_path}/grid")
    assert threat.load_grid(spark, f"{tmp_path}/grid") == [0, 0, 0.5, *[0] * 92, 1]


def reference_ratings(folder):
    results = read_records(folder, "analytics/team_results")
    teams = sorted({result["team_id"] for result in results})
    matrix = 2 * np.eye(len(teams))
    margins = np.zeros(len(teams), int)
    for result in results:
        team_idx = teams.index(result["team_id"])
        matrix[team_idx, team_idx] += 1
        matrix[team_idx, teams.index(result["opponent_id"])] -= 1
        margins[team_idx] += result["scored"] - result["conceded"]
    games = (matrix.diagonal() - 2).astype(int)
    solution = np.linalg.solve(matrix, 200 + margins)
    return zip(teams, games.tolist(), margins.tolist(), solution.tolist())


def test_ratings_match_reference_solution(spark, mixed_folder):
    ratings_df = queries.team_strength_ratings(spark, mixed_folder)
    assert_same_rows(ratings_df, reference_ratings(mixed_folder))


def test_ratings_on_graph_with_hub_chain_and_disconnected_pair(spark, tmp_path):
    tables = handmade.InputTablesBuilder()
    rng = random.Random(2)
    games = (
        [(0, team) for team in range(1, 7)] + [(1, 2)] * 40 + [(6, 7), (7, 8), (20, 21)]
    )
    for match_id, (home, away) in enumerate(games):
        scores = {"home_score": rng.randrange(5), "away_score": rng.randrange(3)}
        tables.fixture(
            match_id, status="finished", home_team_id=home, away_team_id=away, **scores
        )
    folder = tables.write(tmp_path)
    ratings_df = ratings.compute_team_ratings(
        read_table(spark, folder, "monthly_matches")
    )
    assert_same_rows(ratings_df, reference_ratings(folder))


def test_ratings_iterations_avoid_broadcast_joins(spark):
    games_df = spark.sql(
        "VALUES (1L, 2L, 4L), (2L, 1L, -4L) AS t(team_id, opponent_id, margin)"
    )
    with written_plans() as plans:
        assert_same_rows(
            ratings.solve_ratings(games_df), [(1, 1, 4, 101.0), (2, 1, -4, 99.0)]
        )
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def reference_centrality(passes):
    for team in {team for team, _, _ in passes}:
        edges = [
            (passer, receiver)
            for pass_team, passer, receiver in passes
            if pass_team == team
        ]
        players = sorted({player for edge in edges for player in edge})
        out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
        n = len(players)
        transition = np.array(
            [[0.0 if out_degree[player] else 1 / n for player in players]] * n
        )
        for passer, receiver in edges:
            transition[players.index(receiver), players.index(passer)] += (
                1 / out_degree[passer]
            )
        solution = np.linalg.solve(np.eye(n) - 0.85 * transition, np.full(n, 0.15 / n))
        for player, pagerank in zip(players, solution.tolist()):
            yield team, player, out_degree[player], in_degree[player], pagerank


def test_centrality_matches_reference_solution(spark, mixed_folder, events):
    completed = (
        event for event in events if event["type"] == "Pass" and event["successful"]
    )
    passes = [
        (event["team_id"], event["player_id"], event["receiver_id"])
        for event in completed
    ]
    passes = [edge for edge in passes if None not in edge and edge[1] != edge[2]]
    centrality_df = queries.pass_network_centrality(spark, mixed_folder)
    assert_same_rows(centrality_df, reference_centrality(passes))


def test_centrality_handles_dangling_nodes(spark):
    passes = [
        (1, 1, 2),
        (1, 2, 1),
        (1, 4, 1),
        *[(1, 1, 3)] * 9,
        *[(1, 2, 3)] * 7,
        (2, 1, 2),
    ]
    columns = ("team_id", "player_id", "receiver_id", "passes")
    rows = [
        dict(zip(columns, (*edge, count))) for edge, count in Counter(passes).items()
    ]
    edges_df = create_small_table(
        spark, rows, ", ".join(f"{name} bigint" for name in columns)
    )
    assert_same_rows(
        centrality.compute_pagerank(edges_df), reference_centrality(passes)
    )


def log_loss(outcomes):
    return -sum(math.log(xg if goal else 1 - xg) for goal, xg in outcomes) / len(
        outcomes
    )


def test_expected_goals_beat_baseline_on_holdout(spark, mixed_folder, events, tmp_path):
    scored = queries.expected_goals_training(
        spark, mixed_folder, location=str(tmp_path)
    ).collect()
    shots = [
        event
        for event in events
        if event["is_shot"] and None not in (event["x"], event["y"])
    ]
    assert_same_rows(
        [row[:4] for row in scored],
        [
            (
                shot["match_id"],
                shot["event_pos"],
                shot["type"] == "Goal",
                shot["match_id"] % 5 == 0,
            )
            for shot in shots
        ],
    )
    train, test = (
        [row for row in scored if row.is_test == is_test] for is_test in (False, True)
    )
    base_rate = np.mean([row.is_goal for row in train])
    assert all(0 < row.xg < 1 for row in scored)
    assert np.mean([row.xg for row in train]) == pytest.approx(base_rate, abs=0.001)
    loss = log_loss([(row.is_goal, row.xg) for row in test])
    baseline = log_loss([(row.is_goal, base_rate) for row in test])
    assert loss < baseline
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/evaluation"), [(len(test), loss, baseline)]
    )

    xg_by_shot = {row[:2]: row.xg for row in scored}
    per_team = defaultdict(lambda: np.zeros(3))
    for shot in shots:
        xg = xg_by_shot[shot["match_id"], shot["event_pos"]]
        per_team[shot["match_id"], shot["team_id"]] += (1, shot["type"] == "Goal", xg)
    assert_same_rows(
        queries.expected_goals_by_team(
            spark, mixed_folder, model_path=f"{tmp_path}/model"
        ),
        [
            (*key, int(n), int(goals), float(total))
            for key, (n, goals, total) in per_team.items()
        ],
    )


def test_team_totals_are_calibrated(spark, mixed_folder):
    totals_df = queries.expected_goals_by_team(spark, mixed_folder).select(
        "shots", "goals", "xg"
    )
    shots, goals, xg = np.array(totals_df.collect()).T
    assert xg.sum() == pytest.approx(goals.sum(), rel=0.001)
    assert ((xg - goals) ** 2).sum() < (
        (shots * goals.sum() / shots.sum() - goals) ** 2
    ).sum()


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        {
            "match_id": n,
            "x": x,
            "y": 50.0,
            "qualifiers": [],
            "is_goal": rng.random() < x / 200,
        }
        for n, x in enumerate(rng.uniform(-20, 120) for _ in range(300))
    ]
    flipped_rows = [
        {**row, "is_goal": row["is_goal"] ^ (row["match_id"] % 5 == 0)} for row in rows
    ]
    original_df, flipped_df = (
        expected_goals.train_with_holdout(
            create_small_table(spark, shots, SHOT_SCHEMA), f"{tmp_path}/{n}"
        )
        for n, shots in enumerate((rows, flipped_rows))
    )
    assert sorted(original_df.select("match_id", "xg").collect()) == sorted(
        flipped_df.select("match_id", "xg").collect()
    )


@pytest.mark.parametrize(
    "outcomes",
    [
        [],
        [(90, False)],
        [(90, True)],
        [(90, True), (90, False)],
        [(100, True), (0, False)],
    ],
)
def test_probabilities_stay_in_range_on_degenerate_training_data(spark, outcomes):
    rows = [
        {"x": x, "y": 50.0, "qualifiers": ["Head"], "is_goal": goal}
        for x, goal in outcomes
    ]
    model = GoalModel.fit(create_small_table(spark, rows, SHOT_SCHEMA))
    unseen_rows = [
        {"x": x, "y": x, "qualifiers": ["New"]} for x in (-1e300, 50.0, math.inf)
    ]
    scored_df = model.score(create_small_table(spark, unseen_rows, SHOT_SCHEMA))
    assert all(0 < row.xg < 1 for row in scored_df.collect())


def test_rarest_of_many_qualifiers_affects_xg(spark):
    coords = {"x": 90.0, "y": 50.0}
    common = [f"common{number}" for number in range(100)]
    rows = [
        {**coords, "qualifiers": common, "is_goal": n % 10 == 0} for n in range(100)
    ]
    rows += [{**coords, "qualifiers": [*common, "rare"], "is_goal": True}] * 20
    shots_df = create_small_table(spark, rows, SHOT_SCHEMA)
    common_xg, rare_xg = sorted(
        {row.xg for row in GoalModel.fit(shots_df).score(shots_df).collect()}
    )
    assert common_xg < 0.2 and rare_xg > 0.6


def test_outcome_forecasts_beat_class_priors_on_holdout(spark, tmp_path):
    folder = sample_folder("sf0.1")
    rows = queries.match_outcome_forecast(
        spark, folder, location=str(tmp_path)
    ).collect()
    expected = []
    for match in read_records(folder, "sources/latest_fixtures"):
        home = match["home_score"]
        away = match["away_score"]
        if len({match["home_team_id"], match["away_team_id"]} - {None}) < 2:
            continue
        if match["status"] == "finished" and None not in (home, away):
            outcome = "draw" if home == away else "home" if home > away else "away"
            expected.append((match["id"], outcome, match["id"] % 5 == 0))
        elif match["status"] == "scheduled":
            expected.append((match["id"], None, False))
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(min(row[3:]) > 0 and sum(row[3:]) == pytest.approx(1) for row in rows)
    class_counts = Counter(
        row.outcome for row in rows if row.outcome and not row.is_test
    )
    test = [row for row in rows if row.is_test]
    loss = -np.mean([math.log(row[f"p_{row.outcome}"]) for row in test])
    baseline = -np.mean(
        [math.log(class_counts[row.outcome] / class_counts.total()) for row in test]
    )
    assert loss < 0.99 * baseline
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/evaluation"), [(len(test), loss, baseline)]
    )
    model = forecast.OutcomeModel.load(spark, f"{tmp_path}/model")
    assert model.ratings.groupBy().sum("games").first()[0] == 2 * class_counts.total()
