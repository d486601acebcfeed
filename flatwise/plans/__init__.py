"""End-to-end jobs built from the operators: cleaning pipelines, reports, training and scoring."""
