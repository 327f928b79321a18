-- uses: extract/match_pages
SELECT capture_id, request_id,
       if(script IS NULL, 'no_script', if(doc IS NULL, 'bad_payload', 'ok')) AS verdict, match_id,
       doc ->> '$.matchCentreData.elapsed' AS elapsed, doc ->> '$.matchCentreData.score' AS score,
       event_count
FROM match_pages
