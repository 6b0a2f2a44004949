"""Generic DataFrame operators that contain no business logic and preserve parallelism under key skew."""
