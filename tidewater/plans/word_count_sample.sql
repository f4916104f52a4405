with

-- Words split at U+0020, trailing empty pieces dropped; lower case by the
-- full Unicode mapping, where capital I with dot above becomes i and a
-- combining dot.
w0 as (
  select line_id, value,
         case when value = '' then [''] when rtrim(value, ' ') = '' then []
              else string_split(rtrim(value, ' '), ' ') end as pieces
  from book_lines),
words as (
  select line_id, unnest(pieces) as w, generate_subscripts(pieces, 1) as pos from w0),
folded as (select line_id, pos, lower(replace(w, 'İ', 'i̇')) as word from words),
counts as (select word, count(*) as n from folded group by 1),
ranked as (select row_number() over (order by n desc, word) as rank, word, n from counts)
select cast(rank as int) as rank, word, n from ranked where rank <= 200000
