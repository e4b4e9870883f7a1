-- uses: accepted_records
SELECT
    file_id, count(*) AS records, sum(50 - list_count(fields))::BIGINT AS null_fields,
    coalesce(sum(list_sum([length(field) FOR field IN fields])), 0)::BIGINT AS text_length
FROM accepted_records
GROUP BY file_id
