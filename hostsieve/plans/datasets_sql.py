"""DuckDB reference SQL for the dataset queries that don't use random sampling."""

VALIDATED_EXAMPLES = """
SELECT example_id, task, kind,
    CASE WHEN kind = 'domain' THEN 'domain_name' WHEN kind IN ('dns', 'rdap', 'geo') THEN 'input_string' END
        AS text_column,
    coalesce(input_text, 'nan') AS input_text, label,
    CASE WHEN text_column IS NULL THEN 'unknown_kind' WHEN label IN (0, 1) THEN 'ok' ELSE 'bad_label' END AS status
FROM training_texts
"""

STORED_SUBSETS = """
SELECT example_id, split_name, task, kind, input_text, label, count(*) OVER (PARTITION BY example_id) > 1 AS in_several
FROM (SELECT DISTINCT * FROM stored_splits) JOIN training_texts USING (example_id)
"""
