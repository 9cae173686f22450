raw_feed AS (FROM po_feed),
-- include plans/sql/typed_feed.sql
