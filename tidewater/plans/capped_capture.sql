with

p as (select distinct post_id, arrival_ts, text from posts),
b as (select *, to_timestamp(floor(epoch(arrival_ts)) + 1) as batch_time,
             length(text) + length(regexp_replace(text, '[\x{0}-\x{FFFF}]', '', 'g')) as len
      from p),
per as (select batch_time, count(*) as n from b group by 1),
run as (select batch_time, n, sum(n) over (order by batch_time) as total from per),
kept as (select batch_time from run where total - n <= 1000)
select post_id, batch_time from b where batch_time in (select batch_time from kept)
