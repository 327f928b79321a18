-- uses: plans/events_step
SELECT DISTINCT listed.match_id, listed.match_path, date, season_id, status, event_count
FROM season_matches listed
JOIN seasons ON season_id = id
JOIN events_step done
    ON done.match_path = listed.match_path AND done.match_id IS NOT DISTINCT FROM listed.match_id
WHERE tournament_name = 'grand-amateur-league' AND date BETWEEN '202410' AND '202501'
