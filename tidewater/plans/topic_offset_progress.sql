select topic, "partition", min("offset") as min_offset, max("offset") as max_offset,
       count(distinct "offset") as records, count(*) - count(distinct "offset") as redelivered,
       max("timestamp") as last_ts
from topic_records group by 1, 2
