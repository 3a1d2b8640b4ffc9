-- The sales motion for each established kind of account.
SELECT *
FROM (VALUES ('Customer', 'existing_customer'), ('Churned', 'win_back'), ('Partner', 'partner'))
     rules (account_type, due_motion)
