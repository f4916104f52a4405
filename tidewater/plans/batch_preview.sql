with

p as (select distinct post_id, arrival_ts, text from posts),
b as (select *, to_timestamp(floor(epoch(arrival_ts)) + 1) as batch_time,
             length(text) + length(regexp_replace(text, '[\x{0}-\x{FFFF}]', '', 'g')) as len
      from p),
ranked as (select batch_time, row_number() over (partition by batch_time order by post_id) as pos, post_id, text from b)
select batch_time, cast(pos as int) as pos, post_id, text from ranked where pos <= 10
