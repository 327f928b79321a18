SELECT run_id, run_id[:8] AS short_id, force_refresh_seasons AS force_seasons,
       force_seasons OR force_refresh_matches AS force_matches,
       force_matches OR force_refresh_events AS force_events,
       CASE WHEN length(start_date) > 0 AND length(end_date) > 0 THEN 'range'
            WHEN length(season_filter) > 0 THEN 'season'
            WHEN length(match_filter) > 0 THEN 'match' ELSE 'all' END AS selection,
       if(selection = 'range', replace(start_date, '-', '')[:6], NULL) AS first_month,
       if(selection = 'range', replace(end_date, '-', '')[:6], NULL) AS last_month
FROM run_settings
