-- uses: latest_by_place
SELECT * EXCLUDE (recency_no) FROM latest_by_place
