-- uses: folded_texts
SELECT folded AS folded_q, count(*) AS requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM search_requests JOIN folded_texts ON text = q
WHERE folded <> ''
GROUP BY folded
QUALIFY requests * 500 >= total_requests
