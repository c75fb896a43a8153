"""Models trained on match results: team ratings, forecasts and playing styles."""
