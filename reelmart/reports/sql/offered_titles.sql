SELECT platform_name, titles.* FROM load_movie_platforms JOIN load_fact_streaming AS titles USING (streaming_id)
