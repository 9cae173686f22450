SELECT * FROM po_feed
