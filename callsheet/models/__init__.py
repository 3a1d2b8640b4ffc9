"""MLlib models trained on historical outcomes. Each reports metrics on held-out data."""
