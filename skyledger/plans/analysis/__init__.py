"""Climate, spatial, correlation and outlier analyses of the readings."""
