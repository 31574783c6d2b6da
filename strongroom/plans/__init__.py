"""Load plans: define, validate and execute source-to-target load specifications."""
