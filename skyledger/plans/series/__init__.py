"""Daily time series per country, and the feature tables and windows derived from them."""
