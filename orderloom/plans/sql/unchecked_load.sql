-- include plans/sql/unchecked_feed.sql
,
-- include plans/sql/stored_ledger.sql
,
-- include plans/sql/strict_load.sql
