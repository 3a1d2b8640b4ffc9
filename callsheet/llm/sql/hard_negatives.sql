WITH quantised AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM {{labelled_vectors}}
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
           list_dot_product(anchor.vector, other.vector)::BIGINT AS score
    FROM quantised anchor JOIN quantised other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    FROM scored WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positives.vec_id AS positive_id,
       row_number() OVER (
           PARTITION BY anchor_id, positives.vec_id ORDER BY negatives.score DESC, negatives.vec_id
       )::INTEGER AS rank,
       negatives.vec_id AS negative_id, positives.score AS positive_score,
       negatives.score AS negative_score
FROM positives JOIN scored negatives USING (anchor_id)
WHERE NOT negatives.same_label
  AND 100 * negatives.score BETWEEN 80 * positives.score AND 100 * positives.score
QUALIFY rank <= 5
