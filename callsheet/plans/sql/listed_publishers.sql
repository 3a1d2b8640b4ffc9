-- The publishers that have a signal.
SELECT * FROM {{product_signals}} WHERE signal IS NOT NULL
