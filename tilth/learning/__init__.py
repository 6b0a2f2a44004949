"""Models trained on the star schema. Each is evaluated on a time-based holdout and saved under ``out``."""
