"""The propensity model: fitted preprocessing and a boosted-tree classifier as
one MLlib pipeline."""
