"""Price regression on Spark ML: training, tuning, persistence, evaluation and explainability."""
