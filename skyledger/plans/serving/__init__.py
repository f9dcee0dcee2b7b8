"""Batch inference over forecast and backtest request logs using the saved models."""
