"""DataFrame operators: cleaning, derived measures, state, windows and similarity."""
