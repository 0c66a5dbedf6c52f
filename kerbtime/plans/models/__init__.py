"""Models trained on arrivals and GPS tracks: forecasts, delay patterns, trips and paths."""
