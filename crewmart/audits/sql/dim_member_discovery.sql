SELECT dimension, member, sum(n)::BIGINT AS row_count, count(text) AS spellings,
       first(text ORDER BY n DESC, text) AS usual_spelling, bool_or(usable) AS usable, lookup_id
FROM (SELECT dimension, member, text, usable, count(*) AS n FROM staged_mentions GROUP BY ALL)
LEFT JOIN lookup_ids USING (dimension, member)
GROUP BY dimension, member, lookup_id
