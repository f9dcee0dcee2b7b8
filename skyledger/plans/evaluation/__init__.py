"""Evaluation and ensembling of forecasts issued by external models."""
