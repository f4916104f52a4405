select segment, count(*) as rows, count(distinct seq) as distinct_seq,
       count(*) - count(distinct seq) as repeated
from access_lines group by segment
