-- uses: sources/starts
SELECT known.match_id, starttime, starts.match_id IS NOT NULL AS found,
       coalesce(starttime, '') = '' OR kickoff < TIMESTAMP '2025-03-15 15:00:00' AS has_happened
FROM (SELECT DISTINCT match_id FROM season_matches WHERE match_id IS NOT NULL) known
LEFT JOIN starts ON starts.match_id = known.match_id
