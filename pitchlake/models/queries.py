"""Model jobs over input tables or a store. Outputs go to ``location``, or to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.models import centrality, expected_goals, forecast, ratings, threat
from pitchlake.sources.inputs import Source, read_table
from pitchlake.sources.tables import write_table
from pitchlake.workspace import scratch_folder, stage


def _read_stored_objects(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "stored_objects")


def expected_threat_grid(
    spark: SparkSession, source: Source, *, location: str | None = None
) -> DataFrame:
    """Fit and save the probability that play from each pitch cell ends in a goal."""
    location = location or scratch_folder(spark, "threat")
    return threat.fit_grid(
        threat.actions(_read_stored_objects(spark, source)), f"{location}/grid"
    )


def player_threat_added(
    spark: SparkSession,
    source: Source,
    *,
    grid_path: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Aggregate threat from completed passes per player, fitting a grid if none is given."""
    location = location or scratch_folder(spark, "threat")
    actions_df = threat.actions(_read_stored_objects(spark, source))
    if grid_path is None:
        actions_df = stage(actions_df)
        grid_path = f"{location}/grid"
        threat.fit_grid(actions_df, grid_path)
    passes = threat.value_passes(actions_df, threat.load_grid(spark, grid_path))
    return threat.aggregate_threat_by_player(write_table(passes, f"{location}/passes"))


def team_strength_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Rate teams by goal margin, adjusted for the strength of their opponents."""
    return ratings.compute_team_ratings(read_table(spark, source, "monthly_matches"))


def pass_network_centrality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each player's PageRank centrality in their team's passing network."""
    return centrality.compute_pagerank(
        centrality.build_pass_edges(_read_stored_objects(spark, source))
    )


def expected_goals_training(
    spark: SparkSession, source: Source, *, location: str | None = None
) -> DataFrame:
    """Train and save an expected-goals model with a holdout set of matches; score every shot."""
    shots = stage(expected_goals.shots(_read_stored_objects(spark, source)))
    scored = expected_goals.train_with_holdout(
        shots, location or scratch_folder(spark, "goals")
    )
    return scored.select("match_id", "event_pos", "is_goal", "is_test", "xg")


def expected_goals_by_team(
    spark: SparkSession,
    source: Source,
    *,
    model_path: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Aggregate expected goals per match and team, fitting a model if none is given."""
    location = location or scratch_folder(spark, "goals")
    shots = stage(expected_goals.shots(_read_stored_objects(spark, source)))
    if model_path is None:
        model_path = f"{location}/model"
        expected_goals.GoalModel.fit(shots).save(model_path)
    scored = expected_goals.score_with_saved_model(
        shots, model_path, f"{location}/shots"
    )
    return expected_goals.team_totals(scored)


def match_outcome_forecast(
    spark: SparkSession, source: Source, *, location: str | None = None
) -> DataFrame:
    """Train with a holdout set; predict outcome probabilities of finished and scheduled matches."""
    fixtures = read_table(spark, source, "monthly_matches")
    forecasts = forecast.train_with_holdout(
        fixtures, location or scratch_folder(spark, "outcomes")
    )
    return forecasts.select(
        "match_id", "outcome", "is_test", "p_home", "p_draw", "p_away"
    )
