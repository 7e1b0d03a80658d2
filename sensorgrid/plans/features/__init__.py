"""Feature engineering jobs that build training and scoring datasets from readings."""
