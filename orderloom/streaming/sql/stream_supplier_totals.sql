WITH
-- include plans/sql/main_feed.sql
SELECT name AS supplier_name, date_trunc('month', ordered_on)::DATE AS period, count(*) AS order_count,
    sum(total)::DECIMAL(28, 2) AS order_total
FROM first_header WHERE name IS NOT NULL AND ordered_on IS NOT NULL AND total IS NOT NULL GROUP BY ALL
