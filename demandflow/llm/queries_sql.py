"""DuckDB reference queries for the parts of the corpus queries expressible in SQL. Tests compare against them."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5"""

# The verdict is null when no rule matches; those URLs are classified by the model.
URL_RULE_VERDICTS = """
    WITH rules(verdict, host, path) AS (VALUES
        ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
    rests AS (SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest FROM pages),
    parts AS (
        SELECT page_id, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path, translate(
            regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM rests)
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, verdict
    FROM parts p LEFT JOIN rules r
        ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

BASE_LICENSE_POSITIONS = r"""
    WITH names(name, n_words, label) AS (VALUES
        ('under the mit license', 4, 'mit'), ('apache license version 2', 4, 'apache-2'), ('cc by nc', 3, 'cc-by-nc')),
    texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    places AS (
        SELECT doc_id, label, unnest(
            [i FOR i IN range(len(words)) IF array_to_string(words[i + 1:i + n_words], ' ') = name]) AS place
        FROM texts JOIN names ON contains(array_to_string(words, ' '), name))
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
        min(place) AS first_word, max(place) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id"""
