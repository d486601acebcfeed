"""DuckDB reference query for the only `modelling` job that involves no random sampling."""

FEATURE_ARRAYS = """
SELECT sample_id, gia AS label,
    list_value(*COLUMNS(* EXCLUDE (sample_id, gia))) AS features
FROM (SELECT sample_id, COLUMNS(* EXCLUDE (sample_id))::DOUBLE FROM model_rows)
WHERE isfinite(COLUMNS(* EXCLUDE (sample_id)))
"""
