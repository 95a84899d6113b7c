SELECT streaming_id, if(lost IS NULL, movie_id, NULL) AS movie_id,
    if(lost IS NULL, match_status, 'unmatched') AS match_status, lost AS lost_movie_id
FROM load_fact_streaming LEFT JOIN (SELECT movie_id AS lost FROM last_movie_changes WHERE is_deleted) ON lost = movie_id
