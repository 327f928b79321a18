-- uses: plans/listed_seasons
SELECT tournament_name, id, url, season_prefix, run_id,
       EXISTS (FROM seasons WHERE tournament_name = listed.tournament_name) AS known_tournament
FROM listed_seasons listed ANTI JOIN seasons USING (tournament_name, id)
