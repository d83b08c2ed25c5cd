-- Each document's basic counts, and whether it is too short or too repetitive to be judged.
with texts as (
    select doc_id, coalesce(text, '') as text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
),
numbered as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts
),
windows as (
    select doc_id, place, word || ' ' || lead(word, 1) over w || ' ' || lead(word, 2) over w as words
    from numbered
    window w as (partition by doc_id order by place)
),
repeated as (
    select doc_id, place from windows
    where words is not null
    qualify count(*) over (partition by doc_id, words) > 1
),
covered as (
    select doc_id, count(distinct word) as n_repeat_words
    from (select doc_id, unnest([place, place + 1, place + 2]) as word from repeated)
    group by doc_id
),
lines as (
    select *, list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) as lines
    from texts
)
select doc_id,
    len(words) as n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(covered.n_repeat_words, 0) as n_repeat_words,
    len(words) < 50 or 100 * coalesce(covered.n_repeat_words, 0) > 50 * len(words) as base_failed
from lines left join covered using (doc_id)
