WITH
-- include plans/sql/main_feed.sql
, marked AS (
    SELECT *, [address, contact_number_1, contact_number_2, contact_person, email_address] AS details,
        details IS DISTINCT FROM lag(details) OVER (PARTITION BY name ORDER BY src_seq) AS starts_version
    FROM header WHERE name IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts_version) OVER (PARTITION BY name ORDER BY src_seq) AS version_no FROM marked
)
SELECT name, version_no, address, contact_number_1, contact_number_2, contact_person, email_address,
    min(src_seq) AS from_seq, lead(min(src_seq)) OVER (PARTITION BY name ORDER BY version_no) AS to_seq,
        count(*) AS header_count
FROM numbered GROUP BY name, version_no, address, contact_number_1, contact_number_2, contact_person, email_address
