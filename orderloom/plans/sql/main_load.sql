-- include plans/sql/main_feed.sql
,
-- include plans/sql/stored_ledger.sql
,
-- include plans/sql/strict_load.sql
