raw_feed AS (SELECT 'po_feed' AS feed, * FROM po_feed UNION ALL SELECT 'branch_feed', * FROM branch_feed),
-- include plans/sql/typed_feed.sql
