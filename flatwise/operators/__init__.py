"""Table operators: DataFrame transformations and estimators that learn state from data."""
