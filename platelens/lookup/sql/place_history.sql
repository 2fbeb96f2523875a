-- uses: page_rows, clicks
SELECT place_key, line_no, src_seq, line FROM page_rows SEMI JOIN clicks USING (place_key)
