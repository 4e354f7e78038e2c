"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

from functools import reduce

from ratewright.llm.host_rules import (
    LIKELIHOOD_TOLERANCE,
    MARKUP_PATTERNS,
    PRIOR_WEIGHTS,
)

HOST_RULE_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [x FOR x IN string_split(body, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER following || ' ' || lead(word, 2) OVER following AS three
    FROM placed WINDOW following AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS inside FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n, count_if(base_failed OR 10 * n_symbols > word_chars) AS failed
    FROM measured WHERE host IS NOT NULL GROUP BY host
), trials AS (
    SELECT *, sum(failed / (n + weight)) OVER alike / sum(n / (n + weight)) OVER alike AS mean
    FROM (SELECT *, unnest({PRIOR_WEIGHTS}::DOUBLE[]) AS weight FROM hosts)
    WINDOW alike AS (PARTITION BY weight)
), likeliest AS (
    SELECT weight, sum(if(mean IN (0, 1), 0,
        lgamma(mean * weight + failed) - lgamma(mean * weight)
        + lgamma((1 - mean) * weight + n - failed) - lgamma((1 - mean) * weight)
        - lgamma(weight + n) + lgamma(weight))) AS likelihood
    FROM trials GROUP BY weight QUALIFY likelihood >= max(likelihood) OVER () - {LIKELIHOOD_TOLERANCE}
), rates AS (
    SELECT host, (failed + weight * mean) / (n + weight) AS rate
    FROM trials WHERE weight = (SELECT max(weight) FROM likeliest)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND coalesce(rate <= 0.5, true) AS kept,
    host, rate AS host_failure_rate, coalesce(rate > 0.5, false) AS host_rejected
FROM measured LEFT JOIN rates USING (host)
"""

_PAGE_TEXT = reduce(
    lambda expr, rule: "regexp_replace({}, '{}', '{}', 'g')".format(expr, *rule),
    MARKUP_PATTERNS,
    "html",
)

PAGE_HOST_VERDICTS = rf"""
WITH documents AS (
    SELECT page_id AS doc_id, {_PAGE_TEXT} AS text,
        regexp_extract(lower(url), '^[a-z]+://([^/@]*@)?([a-z0-9.-]+)([:/?#]\S*)?$', 2) AS name,
        regexp_replace(nullif(name, ''), '^(www|m)\.|\.$', '', 'g') AS source
    FROM pages
)
SELECT doc_id AS page_id, * EXCLUDE (doc_id) FROM ({HOST_RULE_VERDICTS})
"""

TRAINING_TRIPLES = """
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
        list_dot_product(a.vector, b.vector)::BIGINT AS score
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id WHERE a.vec_id % 50 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
    (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT
        AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT is_alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
"""

COLLOCATIONS_BY_LANGUAGE = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
), phrases AS (
    SELECT lang, unnest(flatten(
        [[words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)] FOR size IN [1, 2, 3]]
    )) AS words
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f FROM phrases GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), holders AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3
), cuts AS (
    SELECT c.*, unnest(range(1, len(c.words))) AS k FROM candidates c
    ANTI JOIN holders h ON h.lang = c.lang AND h.words = c.words AND 100 * h.a >= 50 * c.a
), weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
        (1000000 * a::HUGEINT * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang) QUALIFY rank <= 2000
"""

CHAT_DIGESTS = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), measured AS (
    SELECT *, length('<|turn|><|text|></s>' || role || text) + len(regexp_extract_all(
        role || ' ' || text, '\\|<\|turn\|>|<\|text\|>|</?s>|\[/?INST\]|<\|endoftext\|>'
    )) AS n_chars
    FROM turns
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text))
        AS turns_sha256,
    sum(if(role = 'assistant', length(text), 0))::BIGINT AS loss_chars,
    sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text))
        AS loss_sha256,
    sum(n_chars)::BIGINT AS formatted_chars
FROM measured GROUP BY conv_id
"""
