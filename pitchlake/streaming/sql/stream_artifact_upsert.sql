-- uses: extract/newest_pages
SELECT match_id, capture_id, request_id, doc ->> '$.matchCentreData.home.name' AS home_name,
       event_count
FROM newest_pages
