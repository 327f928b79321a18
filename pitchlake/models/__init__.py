"""Models fitted on the store: expected goals, expected threat, team strength, pass networks."""
