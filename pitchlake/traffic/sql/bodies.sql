-- Every non-null body once.
SELECT DISTINCT * FROM response_bodies WHERE body IS NOT NULL
