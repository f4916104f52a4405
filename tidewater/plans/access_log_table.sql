with
-- Access-log grammar in RE2 syntax: Java's '.' excludes line terminators and
-- Java's \S is the complement of ASCII white space, spelled out here.
lines as (
  select distinct seq, arrival_ts, value from access_lines
),
m as (
  select seq, arrival_ts, value,
         coalesce(regexp_full_match(value, '^([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})? ([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) (\[[^\n\r\x{85}\x{2028}\x{2029}]+?\]) "([^\n\r\x{85}\x{2028}\x{2029}]*?)" ([0-9]{3}) ([^ \t\n\x0B\f\r]+) "([^\n\r\x{85}\x{2028}\x{2029}]*?)" "([^\n\r\x{85}\x{2028}\x{2029}]*?)"$'), false) as is_valid,
         regexp_extract(value, '^([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})? ([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) (\[[^\n\r\x{85}\x{2028}\x{2029}]+?\]) "([^\n\r\x{85}\x{2028}\x{2029}]*?)" ([0-9]{3}) ([^ \t\n\x0B\f\r]+) "([^\n\r\x{85}\x{2028}\x{2029}]*?)" "([^\n\r\x{85}\x{2028}\x{2029}]*?)"$',
           ['ip', 'client', 'user', 'time_text', 'request', 'status', 'bytes', 'referer', 'agent']) as f
  from lines
),
parsed as (
  select seq, arrival_ts, value, is_valid,
         case when is_valid then nullif(f.ip, '') end as ip,
         case when is_valid then f.client end as client,
         case when is_valid then f.user end as "user",
         case when is_valid then f.time_text end as time_text,
         case when is_valid then f.request end as request,
         case when is_valid then f.status end as status,
         case when is_valid then f.bytes end as bytes,
         case when is_valid then f.referer end as referer,
         case when is_valid then f.agent end as agent,
         to_timestamp(floor(epoch(arrival_ts)) + 1) as batch_time
  from m
),
timed as (
  select *,
         case when regexp_full_match(regexp_extract(time_text, '\[([^\n\r\x{85}\x{2028}\x{2029}]*?) [^\n\r\x{85}\x{2028}\x{2029}]+\]', 1),
                                     '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              then timezone('UTC', try_strptime(regexp_extract(time_text, '\[([^\n\r\x{85}\x{2028}\x{2029}]*?) [^\n\r\x{85}\x{2028}\x{2029}]+\]', 1), '%d/%b/%Y:%H:%M:%S'))
         end as event_time,
         string_split(rtrim(request, ' '), ' ') as pieces
  from parsed
),
rows as (
  select *,
         case when is_valid and len(pieces) = 3 then pieces[2] else '[error]' end as strict_url,
         case when not is_valid then 'error' when len(pieces) >= 2 then pieces[2] else '[error]' end as lenient_url,
         case when is_valid and try_cast(status as int) between 200 and 299 then 'Success'
              when is_valid and try_cast(status as int) between 500 and 599 then 'Failure'
              else 'Other' end as status_class
  from timed
),
result as (select seq, arrival_ts, is_valid, ip, client, "user", time_text, request, status, bytes, referer, agent from rows)
select * from result
