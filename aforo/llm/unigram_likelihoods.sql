-- All that document_likelihoods takes from exact word counts. A space stands for the end token.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM (
        SELECT doc_id, translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS lowered
        FROM documents
    )
), folds AS (
    -- CRC-32 a bit at a time; 3988292384 is its reflected polynomial.
    SELECT doc_id, xor(4294967295, list_reduce(
        [4294967295] || flatten([
            [(ord(digit) >> place) & 1 FOR place IN range(8)] FOR digit IN split(doc_id::TEXT, '')
        ]),
        lambda crc, next_bit: xor(crc >> 1, xor(crc & 1, next_bit) * 3988292384)
    )) % 10 = 0 AS held_out
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens JOIN folds USING (doc_id) WHERE NOT held_out GROUP BY ALL
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id,
       held_out,
       count(*) AS n_tokens,
       count(seen) AS n_known,
       train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))) AS base_score
FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token), totals
GROUP BY ALL
