SELECT DISTINCT * EXCLUDE (src_seq, delivered_at) FROM inspection_feed
