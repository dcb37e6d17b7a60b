"""Models trained on rides. Each pre-aggregates all training rows and fits on the weighted aggregates."""
