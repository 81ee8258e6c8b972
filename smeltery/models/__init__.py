"""Models learned from the warehouse: segments, scores, forecasts and suggestions."""
