"""Column expressions: text cleaning, time bucketing and labels."""
