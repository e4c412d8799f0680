"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

TEXTS_WITHOUT_REPEATED_WINDOWS = r"""
    WITH words AS (
        SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM documents),
    placed AS (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place FROM words),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS spelled, count(*) OVER ahead AS size
        FROM placed
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
    judged AS (
        SELECT doc_id, place, word,
               size = 20 AND row_number() OVER (PARTITION BY spelled ORDER BY doc_id, place) > 1
                   AS is_copy
        FROM windows),
    covered AS (
        SELECT *, bool_or(is_copy) OVER (
                      PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
                      AS is_removed
        FROM judged)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id"""
