WITH /*pipe_records*/, /*window_counts*/
SELECT * FROM window_counts ORDER BY cnt DESC, window_start ASC, client_ip ASC LIMIT 10
