"""DuckDB reference SQL for the domain list CSV round trip."""

LISTS_AFTER_CSV = """
SELECT entry_id, feed, nullif(domain_name, '') AS domain_name, nullif(url, '') AS url FROM domain_lists
"""
