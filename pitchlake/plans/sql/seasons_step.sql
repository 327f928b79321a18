-- uses: plans/listed_seasons
SELECT * FROM listed_seasons ANTI JOIN seasons USING (tournament_name)
