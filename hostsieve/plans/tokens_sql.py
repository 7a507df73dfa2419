"""DuckDB reference SQL for the character-level token queries."""

_TOKENIZED_NAMES = """
SELECT example_id, task, kind, label, strategy,
    example_id IN (SELECT example_id FROM stored_splits WHERE split_name = 'train') AS is_train,
    example_id IN (SELECT example_id FROM stored_splits WHERE split_name = 'val') AS is_val,
    [substring(text, place, size) FOR place IN range(1, length(text) - size + 2)] AS units
FROM (SELECT *, coalesce(input_text, 'nan') AS text FROM training_texts),
    (VALUES ('char', 1), ('ngram', 3)) strategies(strategy, size)
"""

_VOCABULARY = f"""
WITH train AS (SELECT * FROM ({_TOKENIZED_NAMES}) WHERE is_train AND strategy = '{{strategy}}')
SELECT task, kind, (1 + row_number() OVER (PARTITION BY task, kind ORDER BY token))::INT AS token_id, token
FROM (SELECT DISTINCT task, kind, unnest(units) AS token FROM train)
UNION ALL SELECT DISTINCT task, kind, 0, '<pad>' FROM train
UNION ALL SELECT DISTINCT task, kind, 1, '<unk>' FROM train
"""

CHAR_VOCABULARY = _VOCABULARY.format(strategy="char")
NGRAM_VOCABULARY = _VOCABULARY.format(strategy="ngram")

_ENCODED_NAMES = f"""
WITH places AS (
    SELECT example_id, task, kind, label, place, units[place] AS token
    FROM ({_TOKENIZED_NAMES}), range(1, 33) places(place) WHERE kind = 'domain' AND strategy = '{{strategy}}'
)
SELECT example_id, task, label, list(if(token IS NULL, 0, coalesce(token_id, 1)) ORDER BY place) AS input_ids,
    list((token IS NOT NULL)::INT ORDER BY place) AS attention_mask
FROM places LEFT JOIN ({_VOCABULARY}) USING (task, kind, token) GROUP BY example_id, task, label
"""

NAMES_AS_CHAR_IDS = _ENCODED_NAMES.format(strategy="char")
NAMES_AS_NGRAM_IDS = _ENCODED_NAMES.format(strategy="ngram")

VOCABULARY_COVERAGE = f"""
WITH occurrences AS (
    SELECT *, bool_or(is_train) OVER (PARTITION BY task, kind, strategy, unit) AS is_known
    FROM (SELECT task, kind, strategy, is_train, is_val, unnest(list_append(units, NULL)) AS unit FROM ({_TOKENIZED_NAMES}))
)
SELECT task, kind, strategy, 2 + count(DISTINCT unit) FILTER (is_train) AS vocab_size,
    count(unit) FILTER (is_val) AS val_units, count(unit) FILTER (is_val AND NOT is_known) AS unknown_units,
    unknown_units / nullif(val_units, 0) AS unknown_rate
FROM occurrences GROUP BY task, kind, strategy
"""

LENGTH_HISTOGRAM = f"""
SELECT *, sum(examples) OVER (dataset ORDER BY n_tokens) / sum(examples) OVER dataset AS share_up_to
FROM (SELECT task, kind, strategy, len(units)::INT AS n_tokens, count(*) AS examples FROM ({_TOKENIZED_NAMES}) GROUP BY ALL)
WINDOW dataset AS (PARTITION BY task, kind, strategy)
"""
