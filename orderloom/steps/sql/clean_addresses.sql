SELECT src_seq, supp_address, nullif(replace(supp_address, ' -,', ''), '') AS address FROM po_feed
