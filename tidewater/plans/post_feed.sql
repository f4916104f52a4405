select distinct post_id as seq, arrival_ts, text from posts
