"""Common table expressions (CTEs) shared by the reference DuckDB statements."""

from __future__ import annotations

# DuckDB lowercases characters one-to-one, but Unicode maps a dotted capital I to two characters.
# DuckDB also ignores the Greek final sigma rule, which affects only `UNICODE_WORDS`.
LOWER_TEXT = "lower(replace(text, chr(304), 'i' || chr(775)))"
WORDS = f"coalesce(regexp_extract_all({LOWER_TEXT}, '[a-z0-9_]+'), [])"
UNICODE_WORDS = rf"coalesce(regexp_extract_all({LOWER_TEXT}, '[\p{{L}}\p{{N}}_]+'), [])"
ZEROS = "[0, 0, 0, 0, 0, 0, 0, 0, 0, 0]::DOUBLE[]"

DISTINCT_LINES = "lines AS (SELECT DISTINCT * FROM corpus_lines)"

FILE_LINES = r"""
bodies AS (
    SELECT path, modified_at, regexp_replace(content, '^\x{FEFF}', '') AS body
    FROM corpus_files WHERE path[1] NOT IN ('_', '.')),
split_bodies AS (
    SELECT *,
           regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS texts
    FROM bodies WHERE body <> ''),
lines AS (
    SELECT path, modified_at, generate_subscripts(texts, 1) - 1 AS line_no, unnest(texts) AS text
    FROM split_bodies)"""

LINE_TOKENS = f"""
trimmed AS (SELECT *, regexp_replace({LOWER_TEXT}, '[^a-z0-9_]+$', '') AS head FROM lines),
pieces AS (
    SELECT *, string_split(regexp_replace(head, '[^a-z0-9_]+', ' ', 'g'), ' ') AS pieces
    FROM trimmed WHERE text = '' OR head <> ''),
tokens AS (
    SELECT * EXCLUDE (text, head, pieces), generate_subscripts(pieces, 1) - 1 AS token_idx,
           unnest(pieces) AS token
    FROM pieces)"""

LINE_WORDS = f"""
{DISTINCT_LINES},
occurrences AS (
    SELECT *, word NOT IN (SELECT word FROM word_vectors) AS is_oov
    FROM (SELECT * EXCLUDE (text), unnest({WORDS}) AS word FROM lines))"""

FINAL_STEPS = """
steps AS (
    SELECT * FROM worker_steps
    QUALIFY row_number() OVER (PARTITION BY run_id, worker, iteration ORDER BY attempt DESC) = 1)"""

FINITE_LOSS = """
sum(loss * n_examples) FILTER (isfinite(loss)) / sum(n_examples) FILTER (isfinite(loss))"""

VALID_WEIGHTS = """
usable AS (
    SELECT DISTINCT * FROM worker_weights
    WHERE len(weights) = list_product(list_append(shape, 1))
      AND len(list_filter(weights, lambda value: isfinite(value))) = len(weights)),
numbers AS (
    SELECT run_id, round_no, name, worker, sent_at, generate_subscripts(weights, 1) - 1 AS pos,
           unnest(weights) AS weight
    FROM usable)"""


def parsed_vectors_cte(table: str = "vector_lines", dims: int = 10) -> str:
    """Build CTEs for a vector file's `parsed` lines and the `accepted` line for each word."""
    return rf"""
split_lines AS (
    SELECT line_no, coalesce(regexp_extract_all(text, '[^ \t]+'), []) AS fields FROM {table}),
parsed AS (
    SELECT *, fields[1] AS word, list_transform(fields[2:], lambda field: CASE
        WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END) AS vector
    FROM split_lines),
accepted AS (
    SELECT * FROM parsed WHERE len(vector) = {dims} AND list_count(vector) = {dims}
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY line_no) = 1)"""


PARSED_VECTOR_LINES = parsed_vectors_cte()


def packed_blocks_cte(
    order_by: str, extra_columns: str = "", block_len: int = 1000
) -> str:
    """Build CTEs that number `tokens` by `order_by` (`indexed`) and pack them into `blocks`."""
    return f"""
indexed AS (SELECT *, row_number() OVER (ORDER BY {order_by}, token_idx) - 1 AS pos FROM tokens),
blocks AS (
    SELECT pos // {block_len} AS block_id, list(token ORDER BY pos) AS tokens,
           count(*) AS n_tokens {extra_columns}
    FROM indexed GROUP BY 1)"""


def windows_cte(
    source: str, min_length: int = 301, span: int = 301, stride: int = 150
) -> str:
    """Build the `windows` CTE: anchored windows over the `tokens` of each row in `source`."""
    return f"""
numbered AS (
    SELECT *, len(tokens) AS n,
           unnest(range(ceil(greatest(len(tokens) - {span}, 0) / {stride})::BIGINT + 1))
               AS window_idx
    FROM {source} WHERE len(tokens) >= {min_length}),
windows AS (
    SELECT * EXCLUDE (tokens), greatest(least({stride} * window_idx, n - {span}), 0) AS start_pos,
           tokens[start_pos + 1 : start_pos + {span}] AS items
    FROM numbered)"""


def examples_cte(
    vector_table: str = "word_vectors", context: int = 300, dims: int = 10
) -> str:
    """Build the `examples` CTE from `windows`, with `features` [dimension, time] and `label`."""
    feature_exprs = ", ".join(
        f"list_transform(context, lambda v: v[{d + 1}])" for d in range(dims)
    )
    return f"""
looked_up AS (
    SELECT item.*, vector IS NULL AS is_oov, coalesce(vector, {[0] * dims}::DOUBLE[]) AS vector
    FROM (SELECT block_id, window_idx, start_pos, n, generate_subscripts(items, 1) - 1 AS t,
                 unnest(items) AS word FROM windows) AS item
    LEFT JOIN {vector_table} USING (word)),
contexts AS (
    SELECT block_id, window_idx, start_pos, n, list(vector ORDER BY t)[:{context}] AS context,
           arg_max(word, t) AS target, arg_max(vector, t) AS label
    FROM looked_up GROUP BY ALL),
examples AS (SELECT *, [{feature_exprs}] AS features FROM contexts)"""


def embedded_tokens_cte(vector_table: str = "word_vectors") -> str:
    """Build the `embedded` CTE: one row per token in `token_blocks`, with its vector."""
    return f"""
embedded AS (
    SELECT item.*, vector IS NULL AS is_oov, coalesce(vector, {ZEROS}) AS vector
    FROM (SELECT block_id, generate_subscripts(tokens, 1) - 1 AS token_idx, unnest(tokens) AS token
          FROM token_blocks) AS item
    LEFT JOIN {vector_table} ON token = word)"""
