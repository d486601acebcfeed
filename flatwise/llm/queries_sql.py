"""Naive DuckDB SQL reference implementations of the corpus jobs, used by the tests."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (
        SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words,
            least(13, len(words)) AS width
        FROM benchmark
    ), windows AS (
        SELECT item, width, unnest([
            array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS phrase
        FROM items WHERE width > 0
    ), runs AS (
        SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word, unnest([
            array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS phrase
        FROM docs, (SELECT DISTINCT width FROM windows)
    ), hit_words AS (
        SELECT doc_id, item, unnest(range(first_word, first_word + width)) AS word
        FROM runs JOIN windows USING (width, phrase)
    ), hits AS (
        SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item)) AS found
        FROM hit_words GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
        coalesce(len(found), 0) AS n_items,
        sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""

EXACT_DUPLICATES = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept, sha256(normal) AS text_sha256
    FROM (SELECT doc_id, {_LOWER_TEXT} AS normal FROM documents)
    WINDOW copies AS (PARTITION BY normal)
"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE shingled AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[i : i + 4], ' ')
            FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
        ]) AS shingles
        FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)
    ), postings AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM shingled),
    links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.n, b.n
        HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
    ), reach AS (
        SELECT doc_id, doc_id AS reached FROM shingled
        UNION SELECT reach.doc_id, other FROM reach JOIN links ON reached = links.doc_id
    )
    SELECT doc_id, len(shingles) AS n_shingles,
        (SELECT min(reached) FROM reach WHERE reach.doc_id = shingled.doc_id) AS component_id
    FROM shingled
"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest,
            min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
            payload_bytes >= 100 AND page_id <> original AS revisits
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
        if(revisits, 'revisit', 'response') AS record_type,
        if(revisits, original, NULL) AS refers_to
    FROM payloads
"""

RANKED_DOCUMENTS = f"""
    WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS terms FROM documents),
    corpus AS (
        SELECT count(*) AS n_docs, sum(len(terms)) AS n_terms FROM docs WHERE len(terms) > 0
    ), postings AS (
        SELECT doc_id, n, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
        FROM (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM docs)
        GROUP BY doc_id, n, term
    ), asked AS (SELECT DISTINCT item_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM benchmark),
    scores AS (
        SELECT item_id, doc_id, sum(
            floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_docs // n_terms)))
        )::BIGINT AS score
        FROM asked JOIN postings USING (term), corpus GROUP BY item_id, doc_id
    )
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank,
        doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 50
"""

EMBEDDING_DUPLICATES = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x <> 0]) > 0
    ), pairs AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other, a.v, b.v AS w
        FROM usable a JOIN usable b
            ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
    ), links AS (SELECT vec_id, other FROM pairs WHERE list_cosine_similarity(v, w) >= 0.98),
    reach AS (
        SELECT vec_id, vec_id AS reached FROM embeddings
        UNION SELECT reach.vec_id, other FROM reach JOIN links ON reached = links.vec_id
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
        min(reached) AS component_id, vec_id = min(reached) AS kept
    FROM reach GROUP BY vec_id
"""
