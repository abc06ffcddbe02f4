"""DataFrame operators: splits, metrics, profiles, drift statistics and sketches."""
