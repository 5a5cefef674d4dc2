"""DataFrame transformations for churn scoring, independent of storage paths."""
