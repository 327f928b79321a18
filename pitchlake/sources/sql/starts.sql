-- uses: sources/latest_fixtures
-- Each match's latest start; kickoff is null unless the text is valid.
SELECT id AS match_id, starttime,
       if(strftime(try_cast(starttime AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = starttime,
          try_cast(starttime AS TIMESTAMP), NULL) AS kickoff
FROM latest_fixtures
