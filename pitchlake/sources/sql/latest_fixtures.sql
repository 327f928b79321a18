SELECT DISTINCT ON (id) * FROM monthly_matches WHERE id IS NOT NULL
ORDER BY written_at DESC, run_id DESC, pos DESC
