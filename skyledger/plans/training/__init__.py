"""Training, comparison and diagnostics for the temperature models."""
