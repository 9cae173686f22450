WITH
-- include plans/sql/quarantine_load.sql
SELECT src_seq,
    CASE
        WHEN f.kind = 'ignored' THEN 'ignored'
        WHEN refusal IS NOT NULL THEN refusal
        WHEN f.is_line AND src_seq NOT IN (SELECT src_seq FROM good_line) THEN 'bad_line'
        WHEN src_seq IN (SELECT src_seq FROM inserted_order UNION ALL SELECT src_seq FROM inserted_line) THEN 'inserted'
        ELSE 'skipped'
    END AS outcome
FROM typed_feed f LEFT JOIN checked_header USING (src_seq)
