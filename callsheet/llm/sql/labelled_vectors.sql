-- The rows that negatives are mined from.
FROM embeddings
