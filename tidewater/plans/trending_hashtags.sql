with
-- Distinct posts and their one-second batches.
p as (select distinct post_id, arrival_ts, text from posts),
b as (select post_id, text, to_timestamp(floor(epoch(arrival_ts)) + 1) as batch_time from p),
-- Words split at U+0020, lower-cased by the full Unicode mapping (capital I
-- with dot above becomes i and a combining dot); hashtags start with # and
-- are longer than one character.
w as (select batch_time, lower(replace(unnest(string_split(text, ' ')), 'İ', 'i̇')) as tag from b),
tags as (select tag, batch_time, count(*) as c from w
         where starts_with(tag, '#') and length(tag) > 1 group by 1, 2),
bounds as (select min(batch_time) as first_tick, max(batch_time) as last_tick from b),
ticks as (select unnest(generate_series(first_tick, last_tick, interval 1 second)) as window_end from bounds),
counts as (
  select t.window_end, g.tag, sum(g.c) as n
  from ticks t join tags g
    on g.batch_time between t.window_end - interval 299 second and t.window_end
  group by 1, 2),
ranked as (select *, row_number() over (partition by window_end order by n desc, tag) as rank from counts)
select window_end, cast(rank as int) as rank, tag, n from ranked where rank <= 10
