raw_feed AS (FROM branch_feed),
-- include plans/sql/typed_feed.sql
