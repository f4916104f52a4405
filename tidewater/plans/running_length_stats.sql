with

p as (select distinct post_id, arrival_ts, text from posts),
b as (select *, to_timestamp(floor(epoch(arrival_ts)) + 1) as batch_time,
             length(text) + length(regexp_replace(text, '[\x{0}-\x{FFFF}]', '', 'g')) as len
      from p),
per as (select batch_time, count(*) as n, sum(len) as chars from b group by 1),
run as (select batch_time, sum(n) over (order by batch_time) as total_posts,
               sum(chars) over (order by batch_time) as total_chars from per)
select batch_time, cast(total_posts as bigint) as total_posts, cast(total_chars as bigint) as total_chars,
       cast(total_chars // total_posts as bigint) as avg_length from run
