"""DataFrame-in, DataFrame-out operators over raw and cleaned report tables."""
