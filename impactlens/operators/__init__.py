"""Building blocks of the impact analysis, each a DataFrame-to-DataFrame function."""
