"""DuckDB reference queries for the dump jobs."""

from plotseek.plans.inputs_sql import (
    BOOKS,
    INDEX,
    NORMALIZED_REQUESTS,
    RANKING,
    build_analysis_ctes,
    build_statement,
)

EXPORT_DUMP = build_statement(
    BOOKS,
    INDEX,
    """
dense AS (
    SELECT dataset, feature, coalesce(idf, ln(sizes.num_docs + 1)) AS idf
    FROM sizes CROSS JOIN range(100000) all_features(feature)
    LEFT JOIN model USING (dataset, feature))""",
    """
SELECT * FROM (
    SELECT dataset, count(*) AS vectors, sum(features)::BIGINT AS entries,
        sum(weight_sum) AS value_sum
    FROM vectors GROUP BY ALL)
JOIN (
    SELECT dataset, count(*)::INT AS model_size, sum(idf) AS idf_sum,
        sum(idf * feature) AS idf_moment
    FROM dense GROUP BY ALL) USING (dataset)""",
)

_VECTOR_ENTRIES = """
entries AS (
    SELECT vector_id, dataset, feature, if(isfinite(number), number, NULL) AS weight
    FROM (
        SELECT vector_id, dataset, unnest(tfidf_indices) AS feature, unnest(tfidf_values) AS number
        FROM dump_vectors)),
models AS (
    SELECT dataset, generate_subscripts(idf, 1) - 1 AS feature, unnest(idf) AS idf
    FROM dump_models),
usable AS (SELECT * FROM entries WHERE feature BETWEEN 0 AND 99999 AND weight IS NOT NULL),
restored AS (
    SELECT vector_id, dataset, title, author, link,
        (SELECT count(DISTINCT feature)::INT FROM usable e WHERE e.vector_id = v.vector_id)
            AS features,
        (SELECT coalesce(sum(weight), 0) FROM usable e WHERE e.vector_id = v.vector_id)
            AS weight_sum,
        (SELECT coalesce(sqrt(sum(weight * weight)), 0) FROM entries e
            WHERE e.vector_id = v.vector_id) AS norm
    FROM dump_vectors v
    WHERE dataset IN (SELECT dataset FROM dump_models WHERE len(idf) = 100000))"""

RESTORE_DUMP = build_statement(_VECTOR_ENTRIES, "SELECT * FROM restored")

AUDIT_DUMP_VECTORS = build_statement(
    _VECTOR_ENTRIES,
    """
foreign_vectors AS (
    SELECT vector_id FROM entries JOIN models USING (dataset, feature)
    WHERE isfinite(idf) AND abs(weight - idf * greatest(1, round(weight / nullif(idf, 0)))) > 1e-6),
described AS (
    SELECT *, coalesce(tfidf_indices, []) AS indices, coalesce(tfidf_values, []) AS numbers,
        [i FOR i IN indices IF i IS NOT NULL] AS given,
        vector_id IN (SELECT vector_id FROM foreign_vectors) AS is_foreign
    FROM dump_vectors
    LEFT JOIN (SELECT dataset, len(idf) AS size FROM dump_models) USING (dataset))""",
    """
SELECT * FROM (
    SELECT vector_id, unnest([
        if(size IS NULL, 'no_model', NULL),
        if(size <> 100000, 'feature_count', NULL),
        if(tfidf_indices IS NULL OR tfidf_values IS NULL, 'null_array', NULL),
        if(len(indices) <> len(numbers), 'unequal_lengths', NULL),
        if(len(given) < len(indices) OR len([x FOR x IN numbers IF isfinite(x)]) < len(numbers),
            'null_entry', NULL),
        if(list_min(given) < 0 OR list_max(given) > 99999, 'out_of_range', NULL),
        if(given <> list_sort(list_distinct(given)), 'not_ascending', NULL),
        if(is_foreign, 'other_build', NULL)]) AS problem, dataset
    FROM described)
WHERE problem IS NOT NULL""",
)

RECOVER_IDF_MODELS = build_statement(
    _VECTOR_ENTRIES,
    f"""
faults AS (
    SELECT dataset, max(problem) FILTER (problem IN ('no_model', 'other_build')) AS reason
    FROM ({AUDIT_DUMP_VECTORS})
    GROUP BY dataset HAVING reason IS NOT NULL AND NOT bool_or(problem = 'feature_count')),
sizes AS (SELECT dataset, count(*) AS num_docs FROM dump_vectors GROUP BY ALL),
frequencies AS (
    SELECT dataset, feature, count(DISTINCT vector_id) AS doc_freq
    FROM entries WHERE feature BETWEEN 0 AND 99999 GROUP BY ALL)""",
    """
SELECT dataset, frequencies.feature, reason, doc_freq, ln((num_docs + 1) / (doc_freq + 1)) AS idf,
    if(isfinite(models.idf), models.idf, NULL) AS delivered_idf
FROM frequencies JOIN faults USING (dataset) JOIN sizes USING (dataset)
LEFT JOIN models USING (dataset, feature)""",
)

DATASET_HEALTH = """
SELECT dataset, (SELECT count(*) FROM dump_vectors v WHERE v.dataset = k.dataset) AS documents,
    idf IS NOT NULL AS idf_model,
    dataset IN (SELECT dataset FROM dump_vectors) AND coalesce(len(idf), 0) = 100000 AS searchable,
    dataset IN (SELECT dataset FROM dump_vectors) AND coalesce(len(idf), 0) = 100000 AND preload
        AS loaded,
    dataset = '500' AS is_default,
    row_number() OVER (ORDER BY
        if(regexp_full_match(dataset, '[0-9]+'), try_cast(dataset AS HUGEINT), NULL) NULLS LAST,
        dataset)::INT AS list_order
FROM known_datasets k LEFT JOIN dump_models USING (dataset)"""

SEARCH_STORED_VECTORS = build_statement(
    _VECTOR_ENTRIES,
    NORMALIZED_REQUESTS,
    build_analysis_ctes("""SELECT 'query', dataset, request_id, 0, q FROM normalized
        WHERE dataset IN (SELECT dataset FROM known_datasets)"""),
    """
weights AS (
    SELECT kind, dataset, id, part, feature, sum(n * if(isfinite(idf), idf, 0)) AS weight
    FROM terms JOIN models USING (dataset, feature) GROUP BY ALL
    UNION ALL SELECT 'book', dataset, vector_id, 0, feature, weight FROM usable),
vectors AS (
    SELECT kind, dataset, id, part, count(*) AS features, sqrt(sum(weight * weight)) AS norm
    FROM weights WHERE kind = 'query' GROUP BY ALL
    UNION ALL SELECT 'book', dataset, vector_id, 0, features, norm FROM restored)""",
    RANKING,
    """
SELECT request_id, rank, ranked.dataset, vector_id, title, author, link, similarity
FROM ranked JOIN normalized ON id = request_id JOIN restored ON doc_id = vector_id
WHERE rank <= top_n""",
)
