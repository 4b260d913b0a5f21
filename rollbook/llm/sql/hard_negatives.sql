WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
           coalesce(list_sum(list_transform(list_zip(anchor.vector, other.vector),
                                            lambda pair: pair[1] * pair[2])), 0)::BIGINT AS score
    FROM vectors anchor JOIN vectors other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 50 = 0
), positives AS (
    FROM scored WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive.vec_id
                          ORDER BY negative.score DESC, negative.vec_id)::INTEGER AS rank,
       negative.vec_id AS negative_id,
       positive.score AS positive_score, negative.score AS negative_score
FROM positives positive JOIN scored negative USING (anchor_id)
WHERE NOT negative.is_alike
  AND 100 * negative.score BETWEEN 50 * positive.score AND 95 * positive.score
QUALIFY rank <= 3
