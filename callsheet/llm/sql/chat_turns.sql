-- The turns that are formatted.
FROM conversations
