with

p as (select distinct post_id, arrival_ts, text from posts),
b as (select *, to_timestamp(floor(epoch(arrival_ts)) + 1) as batch_time,
             length(text) + length(regexp_replace(text, '[\x{0}-\x{FFFF}]', '', 'g')) as len
      from p),
select post_id, cast(len as bigint) as length from b
